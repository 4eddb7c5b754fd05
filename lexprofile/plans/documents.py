"""Profiles of a general document table (``documents``: doc_id, text, source ...).

Every document row counts, repeated texts included.  The per-source summary
and the all-sources summary come from one scan: grouping sets
((source, term), (term)) count each term once per source and once overall in
a single expanded aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexprofile.functions.text import letters_of, words_of
from lexprofile.operators.bands import threshold_columns
from lexprofile.operators.profile import band_profile, ranked_words
from lexprofile.operators.ranking import null_safe_join
from lexprofile.plans import sql
from lexprofile.sources.tables import read_documents


def documents_word_rank(spark: SparkSession, folder: str) -> DataFrame:
    """(rank, word, frequency) over every document."""
    docs = read_documents(spark, folder, ("text",))
    return ranked_words(docs).select("rank", "word", "frequency")


def documents_source_profile(spark: SparkSession, folder: str) -> DataFrame:
    """(source, unit, band, rank, term, frequency) per source value (null is a group)."""
    docs = read_documents(spark, folder, ("source", "text"))
    return band_profile(docs, ["source"])


def _sizes_by_source(occurrences: DataFrame, term: str, prefix: str) -> DataFrame:
    """Distinct and total counts per source and over all sources.

    Terms are counted per source first, so that only counts are doubled for the total.
    """
    per_source = occurrences.groupBy("source", term).agg(F.count(F.lit(1)).alias("n"))
    per_term = per_source.groupingSets([["source", term], [term]], "source", term).agg(
        F.sum("n").alias("frequency"), F.grouping("source").alias("_all")
    )
    return per_term.groupBy("source", "_all").agg(
        F.count(F.lit(1)).alias(f"distinct_{prefix}"),
        F.sum("frequency").cast("long").alias(f"total_{prefix}"),
    ).select("source", (F.col("_all") == 1).alias("all_sources"), f"distinct_{prefix}", f"total_{prefix}")


def documents_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Report statistics per source and for all sources together."""
    docs = read_documents(spark, folder, ("source", "text"))
    words = docs.select("source", F.explode(words_of("text")).alias("word"))
    letters = docs.select("source", F.explode(letters_of("text")).alias("letter"))
    w = _sizes_by_source(words, "word", "words")
    x = _sizes_by_source(letters, "letter", "letters")
    groups = docs.select("source").distinct().withColumn("all_sources", F.lit(False)).unionByName(
        spark.range(1).select(F.lit(None).cast("string").alias("source"), F.lit(True).alias("all_sources"))
    )
    out = null_safe_join(groups, w, ["source", "all_sources"], "left")
    out = null_safe_join(out, x, ["source", "all_sources"], "left")
    out = out.select(
        "source",
        "all_sources",
        F.coalesce("total_words", F.lit(0)).cast("long").alias("total_words"),
        F.coalesce("distinct_words", F.lit(0)).cast("long").alias("distinct_words"),
        F.coalesce("distinct_letters", F.lit(0)).cast("long").alias("distinct_letters"),
    )
    return out.select(
        "source",
        "all_sources",
        "total_words",
        "distinct_words",
        "distinct_letters",
        *threshold_columns("distinct_words"),
    )


_DOCS = (
    "WITH d AS (SELECT doc_id, source, text FROM documents),\n"
    "dw AS (SELECT source, token AS word FROM (SELECT source, unnest(regexp_split_to_array("
    + sql.lower(sql.strip_bom("text"))
    + ", '"
    + sql.DELIMS_RE2
    + "')) AS token FROM d) WHERE regexp_full_match(token, '[a-z]+')),\n"
    "dl AS (SELECT source, unnest(regexp_extract_all(" + sql.lower("text") + ", '[a-z]')) AS letter FROM d)"
)

DOCUMENTS_WORD_RANK_SQL = (
    _DOCS + ",\n" + sql.ranked_cte("r", "(SELECT word AS term FROM dw)")
    + "\nSELECT rank, term AS word, frequency FROM r"
)

DOCUMENTS_SOURCE_PROFILE_SQL = (
    _DOCS
    + ",\n"
    + sql.ranked_cte(
        "r", "(SELECT source, 'word' AS unit, word AS term FROM dw UNION ALL SELECT source, 'letter', letter FROM dl)",
        "source, unit",
    )
    + "\n"
    + sql.bands_union("r", "source, unit, {band} AS band, rank, term, frequency")
)

DOCUMENTS_SUMMARY_SQL = (
    _DOCS
    + """,
g AS (SELECT DISTINCT source, false AS all_sources FROM d UNION ALL SELECT NULL, true),
s AS (
  SELECT g.source, g.all_sources,
         (SELECT count(*) FROM dw WHERE g.all_sources OR dw.source IS NOT DISTINCT FROM g.source) AS tw,
         (SELECT count(DISTINCT word) FROM dw WHERE g.all_sources OR dw.source IS NOT DISTINCT FROM g.source) AS nw,
         (SELECT count(DISTINCT letter) FROM dl WHERE g.all_sources OR dl.source IS NOT DISTINCT FROM g.source) AS nl
  FROM g)
SELECT source, all_sources, tw AS total_words, nw AS distinct_words, nl AS distinct_letters,
       (nw + 19) // 20 AS popular_max, (19 * nw) // 40 AS common_min,
       (21 * nw + 39) // 40 AS common_max, (19 * nw) // 20 AS rare_min
FROM s"""
)
