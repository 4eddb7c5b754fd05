"""Profiles of many corpora in one run: per version, object, bucket, collection or day.

The original job profiled one file per run.  Here every group is profiled as
if it were alone, in one distributed plan: the grouping columns are added to
every aggregate, ranking window and join.  Rankings use the range-partitioned
rank (``operators.ranking``), so a group holding a large share
of the lines (one version holds about a tenth of all lines) is spread over
many tasks rather than sorted in one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexprofile.functions.text import tidy_label, utc_day
from lexprofile.operators.bands import threshold_columns
from lexprofile.operators.frequency import word_frequency
from lexprofile.operators.profile import (
    band_profile,
    group_sizes,
    ranked_letters,
    ranked_words,
    unit_band_bounds,
)
from lexprofile.plans import sql
from lexprofile.sources.tables import (
    current_versions,
    lines_with_bucket,
    read_buckets,
    read_lines,
    read_objects,
)


def _bucket_lines(spark: SparkSession, folder: str) -> DataFrame:
    lines = read_lines(spark, folder, ("line_id", "version_id", "text"))
    return lines_with_bucket(lines, read_objects(spark, folder, ("version_id", "bucket_id")))


def version_band_profile(spark: SparkSession, folder: str) -> DataFrame:
    """(version_id, unit, band, rank, term, frequency) for every version."""
    lines = read_lines(spark, folder, ("line_id", "version_id", "text"))
    return band_profile(lines, ["version_id"])


def word_rank_by_version(spark: SparkSession, folder: str) -> DataFrame:
    """(version_id, rank, word, frequency): each version's full word ranking."""
    lines = read_lines(spark, folder, ("line_id", "version_id", "text"))
    return ranked_words(lines, ["version_id"]).select("version_id", "rank", "word", "frequency")


def letter_rank_by_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """(bucket_id, rank, letter, frequency): each bucket's letter ranking."""
    return ranked_letters(_bucket_lines(spark, folder), ["bucket_id"]).select(
        "bucket_id", "rank", "letter", "frequency"
    )


def top_words_by_bucket(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """(bucket_id, rank, word, frequency): the ``k`` most frequent words of each bucket."""
    counts = word_frequency(_bucket_lines(spark, folder), ["bucket_id"])
    best = Window.partitionBy("bucket_id").orderBy(F.desc("frequency"), "word")
    # Spark keeps only the first k of each bucket in every task before it moves them.
    ranked = counts.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("bucket_id", F.col("rank").cast("long").alias("rank"), "word", "frequency")


def bucket_band_profile(spark: SparkSession, folder: str) -> DataFrame:
    """(bucket_id, bucket_name, unit, band, rank, term, frequency) per bucket."""
    bands = band_profile(_bucket_lines(spark, folder), ["bucket_id"])
    names = read_buckets(spark, folder, ("bucket_id", "bucket_name"))
    return bands.join(names, "bucket_id", "left").select(
        "bucket_id", "bucket_name", "unit", "band", "rank", "term", "frequency"
    )


def collection_band_profile(spark: SparkSession, folder: str) -> DataFrame:
    """(collection, unit, band, rank, term, frequency) per tidied collection label."""
    lines = read_lines(spark, folder, ("line_id", "version_id", "text"))
    labels = read_objects(spark, folder, ("version_id", "collection")).select(
        "version_id", tidy_label("collection").alias("collection")
    )
    return band_profile(lines.join(labels, "version_id"), ["collection"])


def ingest_day_band_profile(spark: SparkSession, folder: str) -> DataFrame:
    """(day, unit, band, rank, term, frequency) per UTC day of ingestion."""
    lines = read_lines(spark, folder, ("line_id", "ingested_at", "text"))
    return band_profile(lines.withColumn("day", utc_day("ingested_at")), ["day"])


def live_object_band_profile(spark: SparkSession, folder: str) -> DataFrame:
    """(bucket_id, object_key, version_id, unit, band, rank, term, frequency) per live object."""
    live = (
        current_versions(read_objects(spark, folder))
        .where(~F.col("is_delete_marker"))
        .select("bucket_id", "object_key", "version_id")
    )
    # The current version id names a live object, so the profile is keyed by
    # that one integer and the bucket and key are attached to the bands.
    lines = read_lines(spark, folder, ("line_id", "version_id", "text")).join(
        live.select("version_id"), "version_id", "left_semi"
    )
    bands = band_profile(lines, ["version_id"])
    return bands.join(live, "version_id").select(
        "bucket_id", "object_key", "version_id", "unit", "band", "rank", "term", "frequency"
    )


def version_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Report statistics of every stored version, including empty ones and delete markers."""
    lines = read_lines(spark, folder, ("line_id", "version_id", "text"))
    versions = read_objects(spark, folder, ("version_id",))
    sizes = group_sizes(lines, ["version_id"], groups=versions)
    counts = lines.groupBy("version_id").agg(F.count(F.lit(1)).alias("lines"))
    out = sizes.join(counts, "version_id", "left")
    return out.select(
        "version_id",
        F.coalesce(F.col("lines"), F.lit(0)).cast("long").alias("lines"),
        "total_words",
        "distinct_words",
        "total_letters",
        "distinct_letters",
        *threshold_columns("distinct_words", "word_"),
        *threshold_columns("distinct_letters", "letter_"),
    )


def version_band_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """(version_id, unit, band, lo, hi, n_terms): six rows per stored version."""
    lines = read_lines(spark, folder, ("line_id", "version_id", "text"))
    versions = read_objects(spark, folder, ("version_id",))
    sizes = group_sizes(lines, ["version_id"], groups=versions)
    return unit_band_bounds(sizes, ["version_id"])


# Reference SQL (DuckDB).

_TERMS = """terms AS (
  SELECT line_id, 'word' AS unit, word AS term FROM words
  UNION ALL SELECT line_id, 'letter', letter FROM letters)"""


def _grouped_bands(group_cte: str, keys: str, out_cols: str) -> str:
    ranked = sql.ranked_cte("r", "g", keys + ", unit")
    return (
        sql.with_corpus(_TERMS, group_cte, ranked)
        + "\n"
        + sql.bands_union("r", out_cols)
    )


VERSION_BAND_PROFILE_SQL = _grouped_bands(
    "g AS (SELECT l.version_id, t.unit, t.term FROM terms t JOIN lines l USING (line_id))",
    "version_id",
    "version_id, unit, {band} AS band, rank, term, frequency",
)

BUCKET_BAND_PROFILE_SQL = _grouped_bands(
    "g AS (SELECT o.bucket_id, t.unit, t.term FROM terms t JOIN lines l USING (line_id) "
    "JOIN text_objects o ON o.version_id = l.version_id)",
    "bucket_id",
    "bucket_id, (SELECT bucket_name FROM store_buckets b WHERE b.bucket_id = r.bucket_id) AS bucket_name, "
    "unit, {band} AS band, rank, term, frequency",
)

_TIDY = "nullif(lower(trim(regexp_replace(o.collection, '\\s+', ' ', 'g'))), '')"

COLLECTION_BAND_PROFILE_SQL = _grouped_bands(
    f"g AS (SELECT {_TIDY} AS collection, t.unit, t.term FROM terms t JOIN lines l USING (line_id) "
    "JOIN text_objects o ON o.version_id = l.version_id)",
    "collection",
    "collection, unit, {band} AS band, rank, term, frequency",
)

INGEST_DAY_BAND_PROFILE_SQL = _grouped_bands(
    "g AS (SELECT CAST(timezone('UTC', l.ingested_at) AS DATE) AS day, t.unit, t.term "
    "FROM terms t JOIN lines l USING (line_id))",
    "day",
    "day, unit, {band} AS band, rank, term, frequency",
)

_CURRENT = """cur AS (
  SELECT bucket_id, object_key, arg_max(version_id, version_no) AS version_id,
         arg_max(is_delete_marker, version_no) AS dm
  FROM text_objects GROUP BY bucket_id, object_key)"""

LIVE_OBJECT_BAND_PROFILE_SQL = (
    sql.with_corpus(
        _TERMS,
        _CURRENT,
        "g AS (SELECT c.bucket_id, c.object_key, c.version_id, t.unit, t.term FROM terms t "
        "JOIN lines l USING (line_id) JOIN cur c ON c.version_id = l.version_id WHERE NOT c.dm)",
        sql.ranked_cte("r", "g", "bucket_id, object_key, version_id, unit"),
    )
    + "\n"
    + sql.bands_union("r", "bucket_id, object_key, version_id, unit, {band} AS band, rank, term, frequency")
)

WORD_RANK_BY_VERSION_SQL = (
    sql.with_corpus(sql.ranked_cte("r", "(SELECT version_id, word AS term FROM words)", "version_id"))
    + "\nSELECT version_id, rank, term AS word, frequency FROM r"
)

LETTER_RANK_BY_BUCKET_SQL = (
    sql.with_corpus(
        sql.ranked_cte(
            "r",
            "(SELECT o.bucket_id, l.letter AS term FROM letters l "
            "JOIN text_objects o ON o.version_id = l.version_id)",
            "bucket_id",
        )
    )
    + "\nSELECT bucket_id, rank, term AS letter, frequency FROM r"
)

TOP_WORDS_BY_BUCKET_SQL = (
    sql.with_corpus(
        sql.ranked_cte(
            "r",
            "(SELECT o.bucket_id, w.word AS term FROM words w "
            "JOIN text_objects o ON o.version_id = w.version_id)",
            "bucket_id",
        )
    )
    + "\nSELECT bucket_id, rank, term AS word, frequency FROM r WHERE rank <= 20"
)

_VERSION_SIZES = """vs AS (
  SELECT o.version_id,
         (SELECT count(*) FROM lines l WHERE l.version_id = o.version_id) AS lines,
         coalesce((SELECT count(*) FROM words w WHERE w.version_id = o.version_id), 0) AS tw,
         (SELECT count(DISTINCT word) FROM words w WHERE w.version_id = o.version_id) AS nw,
         coalesce((SELECT count(*) FROM letters x WHERE x.version_id = o.version_id), 0) AS tl,
         (SELECT count(DISTINCT letter) FROM letters x WHERE x.version_id = o.version_id) AS nl
  FROM text_objects o)"""

VERSION_SUMMARY_SQL = (
    sql.with_corpus(_VERSION_SIZES)
    + """
SELECT version_id, lines, tw AS total_words, nw AS distinct_words, tl AS total_letters, nl AS distinct_letters,
       (nw + 19) // 20 AS word_popular_max, (19 * nw) // 40 AS word_common_min,
       (21 * nw + 39) // 40 AS word_common_max, (19 * nw) // 20 AS word_rare_min,
       (nl + 19) // 20 AS letter_popular_max, (19 * nl) // 40 AS letter_common_min,
       (21 * nl + 39) // 40 AS letter_common_max, (19 * nl) // 20 AS letter_rare_min
FROM vs"""
)

VERSION_BAND_SIZES_SQL = (
    sql.with_corpus(_VERSION_SIZES)
    + """,
u AS (SELECT version_id, 'word' AS unit, nw AS n FROM vs UNION ALL SELECT version_id, 'letter', nl FROM vs),
b AS (SELECT version_id, unit, 'popular' AS band, 1 AS lo, (n + 19) // 20 AS hi FROM u
      UNION ALL SELECT version_id, unit, 'common', (19 * n) // 40, (21 * n + 39) // 40 FROM u
      UNION ALL SELECT version_id, unit, 'rare', (19 * n) // 20, n FROM u)
SELECT version_id, unit, band, lo, hi, greatest(hi - greatest(lo, 1) + 1, 0) AS n_terms FROM b"""
)
