"""Vocabulary studies: where words occur, how vocabularies change, what the filter drops.

All are aggregates over word (or token) occurrences of the distinct lines.
Occurrences are aggregated per (version, word) first, a partial aggregate
close to the scan, so later joins and groupings see one row per version and
word instead of one per occurrence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexprofile.functions.text import is_word, lower_text, strip_bom, tokens_of
from lexprofile.operators.bands import band_filter
from lexprofile.operators.frequency import letter_frequency, word_frequency, word_occurrences
from lexprofile.operators.ranking import rank_terms, top_k
from lexprofile.plans import sql
from lexprofile.session import stage_table
from lexprofile.sources.tables import lines_with_bucket, read_lines, read_objects


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_lines(spark, folder, ("line_id", "version_id", "text"))


def word_version_spread(spark: SparkSession, folder: str) -> DataFrame:
    """(word, frequency, versions, buckets): how widely each word is spread."""
    per_version = word_frequency(_lines(spark, folder), ["version_id"])
    versions = read_objects(spark, folder, ("version_id", "bucket_id"))
    with_bucket = per_version.join(versions, "version_id", "left")
    return with_bucket.groupBy("word").agg(
        F.sum("frequency").cast("long").alias("frequency"),
        F.count(F.lit(1)).alias("versions"),
        F.countDistinct("bucket_id").alias("buckets"),
    )


def long_words(spark: SparkSession, folder: str, min_length: int = 101) -> DataFrame:
    """(word, length, frequency, versions) of words of at least ``min_length`` characters."""
    occ = word_occurrences(_lines(spark, folder), ["version_id"]).where(F.length("word") >= min_length)
    per_version = occ.groupBy("word", "version_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_version.groupBy("word").agg(
        F.length("word").cast("long").alias("length"),
        F.sum("_n").cast("long").alias("frequency"),
        F.count(F.lit(1)).alias("versions"),
    ).select("word", "length", "frequency", "versions")


def dropped_tokens(lines: DataFrame) -> DataFrame:
    """Token occurrences that the word filter drops: (token)."""
    toks = lines.select(F.explode(tokens_of(lower_text(strip_bom("text")))).alias("token"))
    return toks.where(~is_word("token"))


def drop_reason(token: str = "token") -> F.Column:
    """Why a token is not a word, first that applies: digit, apostrophe, non_ascii, other."""
    t = F.col(token)
    return (
        F.when(t.rlike("[0-9]"), F.lit("digit"))
        .when(t.rlike("['\\u2019]"), F.lit("apostrophe"))
        .when(t.rlike("[^\\x00-\\x7f]"), F.lit("non_ascii"))
        .otherwise(F.lit("other"))
    )


def dropped_token_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """(reason, occurrences, distinct_tokens) of dropped tokens."""
    per_token = dropped_tokens(_lines(spark, folder)).groupBy("token").agg(F.count(F.lit(1)).alias("_n"))
    return per_token.groupBy(drop_reason().alias("reason")).agg(
        F.sum("_n").cast("long").alias("occurrences"), F.count(F.lit(1)).alias("distinct_tokens")
    )


def top_dropped_tokens(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """(rank, token, occurrences): the ``k`` most frequent dropped tokens."""
    freq = dropped_tokens(_lines(spark, folder)).groupBy("token").agg(F.count(F.lit(1)).alias("frequency"))
    return top_k(freq, k, term="token").select("rank", "token", F.col("frequency").alias("occurrences"))


def letter_share_by_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """(bucket_id, letter, frequency, share): each bucket's letter distribution."""
    lines = lines_with_bucket(_lines(spark, folder), read_objects(spark, folder, ("version_id", "bucket_id")))
    freq = letter_frequency(lines, ["bucket_id"])
    total = F.sum("frequency").over(Window.partitionBy("bucket_id"))
    return freq.select("bucket_id", "letter", "frequency", (F.col("frequency") / total).alias("share"))


def version_letter_drift(spark: SparkSession, folder: str) -> DataFrame:
    """(version_id, previous_version_id, letter, previous_share, share, change) between versions of an object.

    Delete markers are passed over.  A share is null in a version without letters.
    """
    objects = read_objects(spark, folder, ("version_id", "bucket_id", "object_key", "version_no", "is_delete_marker"))
    earlier = Window.partitionBy("bucket_id", "object_key").orderBy("version_no", "version_id")
    pairs = (
        objects.where(~F.col("is_delete_marker"))
        .select("version_id", F.lag("version_id").over(earlier).alias("previous_version_id"))
        .where("previous_version_id is not null")
    )
    counts = letter_frequency(_lines(spark, folder), ["version_id"])
    total = F.sum("frequency").over(Window.partitionBy("version_id"))
    shares = stage_table(counts.select("version_id", "letter", (F.col("frequency") / total).alias("share")), "letter-shares")
    versions = shares.select("version_id").distinct()
    sides = [
        pairs.join(shares.select(F.col("version_id").alias(side), "letter", F.col("share").alias("_share")), side)
        .select(*pairs.columns, "letter", "_share", F.lit(side).alias("side"))
        for side in pairs.columns
    ]

    def share(side: str) -> F.Column:
        return F.sum(F.when(F.col("side") == side, F.col("_share")))

    found = sides[0].unionByName(sides[1]).groupBy(*pairs.columns, "letter").agg(
        share("version_id").alias("_share"), share("previous_version_id").alias("_previous")
    )
    for side in pairs.columns:
        known = versions.select(F.col("version_id").alias(side), F.lit(0.0).alias(f"_none_{side}"))
        found = found.join(known, side, "left")
    now, before = F.coalesce("_share", "_none_version_id"), F.coalesce("_previous", "_none_previous_version_id")
    return found.select(
        *pairs.columns, "letter", before.alias("previous_share"), now.alias("share"), (now - before).alias("change")
    )


def bucket_rank_shift(spark: SparkSession, folder: str) -> DataFrame:
    """(bucket_id, word, bucket_rank, corpus_rank, shift) for each bucket's popular words."""
    per_version = stage_table(word_frequency(_lines(spark, folder), ["version_id"]), "version-words")
    total = F.sum("frequency").alias("frequency")
    corpus = rank_terms(per_version.groupBy("word").agg(total), [], term="word").select(
        "word", F.col("rank").alias("corpus_rank")
    )
    with_bucket = lines_with_bucket(per_version, read_objects(spark, folder, ("version_id", "bucket_id")))
    ranked = rank_terms(with_bucket.groupBy("bucket_id", "word").agg(total), ["bucket_id"], term="word")
    popular = ranked.where(band_filter("popular")).select("bucket_id", "word", F.col("rank").alias("bucket_rank"))
    out = popular.join(corpus, "word")
    return out.select(
        "bucket_id", "word", "bucket_rank", "corpus_rank", (F.col("corpus_rank") - F.col("bucket_rank")).alias("shift")
    )


def _vocabularies(lines: DataFrame, objects: DataFrame) -> DataFrame:
    """Distinct (version_id, word) of versions that are not delete markers."""
    live = objects.where(~F.col("is_delete_marker")).select("version_id")
    return word_occurrences(lines.join(live, "version_id", "left_semi"), ["version_id"]).distinct()


def version_vocabulary_diff(spark: SparkSession, folder: str) -> DataFrame:
    """(bucket_id, object_key, version_no, word, change): words added or removed per version."""
    objects = read_objects(spark, folder, ("version_id", "bucket_id", "object_key", "version_no", "is_delete_marker"))
    vocab = _vocabularies(_lines(spark, folder), objects)
    cur = objects.select("bucket_id", "object_key", "version_no", F.col("version_id").alias("cur_id"))
    prev = objects.select(
        "bucket_id", "object_key", (F.col("version_no") + 1).alias("version_no"), F.col("version_id").alias("prev_id")
    )
    pairs = cur.join(prev, ["bucket_id", "object_key", "version_no"])
    added = pairs.join(vocab, pairs.cur_id == vocab.version_id).select(
        "bucket_id", "object_key", "version_no", "word", F.lit("added").alias("change")
    )
    removed = pairs.join(vocab, pairs.prev_id == vocab.version_id).select(
        "bucket_id", "object_key", "version_no", "word", F.lit("removed").alias("change")
    )
    both = added.unionByName(removed).groupBy("bucket_id", "object_key", "version_no", "word").agg(
        F.count(F.lit(1)).alias("_sides"), F.first("change").alias("change")
    )
    return both.where(F.col("_sides") == 1).select("bucket_id", "object_key", "version_no", "word", "change")


def popular_word_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Popular words of each live object's current and previous version, side by side."""
    objects = read_objects(spark, folder, ("version_id", "bucket_id", "object_key", "version_no", "is_delete_marker"))
    cur = (
        objects.groupBy("bucket_id", "object_key")
        .agg(F.max(F.struct("version_no", "version_id", "is_delete_marker")).alias("c"))
        .where(~F.col("c.is_delete_marker") & (F.col("c.version_no") > 1))
        .select("bucket_id", "object_key", F.col("c.version_no").alias("version_no"), F.col("c.version_id").alias("cur_id"))
    )
    prev = objects.select(
        "bucket_id", "object_key", (F.col("version_no") + 1).alias("version_no"), F.col("version_id").alias("prev_id")
    )
    pairs = cur.join(prev, ["bucket_id", "object_key", "version_no"])
    roles = pairs.select("bucket_id", "object_key", F.col("cur_id").alias("version_id"), F.lit(True).alias("is_cur")).unionByName(
        pairs.select("bucket_id", "object_key", F.col("prev_id").alias("version_id"), F.lit(False).alias("is_cur"))
    )
    lines = _lines(spark, folder).join(roles.select("version_id"), "version_id", "left_semi")
    ranked = rank_terms(word_frequency(lines, ["version_id"]), ["version_id"], term="word")
    popular = ranked.where(band_filter("popular")).select("version_id", "word", "rank")
    tagged = popular.join(roles, "version_id")
    out = tagged.groupBy("bucket_id", "object_key", "word").agg(
        F.max(F.when(F.col("is_cur"), F.col("rank"))).alias("current_rank"),
        F.max(F.when(~F.col("is_cur"), F.col("rank"))).alias("previous_rank"),
    )
    return out.select(
        "bucket_id",
        "object_key",
        "word",
        F.col("current_rank").isNotNull().alias("in_current"),
        F.col("previous_rank").isNotNull().alias("in_previous"),
        "current_rank",
        "previous_rank",
    )


# Reference SQL (DuckDB).

WORD_VERSION_SPREAD_SQL = sql.with_corpus() + """
SELECT w.word, count(*) AS frequency, count(DISTINCT w.version_id) AS versions,
       count(DISTINCT o.bucket_id) AS buckets
FROM words w LEFT JOIN text_objects o USING (version_id) GROUP BY w.word"""

LONG_WORDS_SQL = sql.with_corpus() + """
SELECT word, length(word) AS length, count(*) AS frequency, count(DISTINCT version_id) AS versions
FROM words WHERE length(word) > 100 GROUP BY word"""

_DROPPED = "dropped AS (SELECT token FROM tokens WHERE NOT regexp_full_match(token, '[a-z]+'))"

DROPPED_TOKEN_REASONS_SQL = sql.with_corpus(_DROPPED) + """
SELECT CASE WHEN regexp_matches(token, '[0-9]') THEN 'digit'
            WHEN regexp_matches(token, '[''\\x{2019}]') THEN 'apostrophe'
            WHEN regexp_matches(token, '[^\\x00-\\x7f]') THEN 'non_ascii'
            ELSE 'other' END AS reason,
       count(*) AS occurrences, count(DISTINCT token) AS distinct_tokens
FROM dropped GROUP BY 1"""

TOP_DROPPED_TOKENS_SQL = sql.with_corpus(_DROPPED) + """
SELECT * FROM (SELECT row_number() OVER (ORDER BY count(*) DESC, token) AS rank, token, count(*) AS occurrences
               FROM dropped GROUP BY token) WHERE rank <= 100"""

LETTER_SHARE_BY_BUCKET_SQL = sql.with_corpus() + """
SELECT bucket_id, letter, count(*) AS frequency, count(*) / sum(count(*)) OVER (PARTITION BY bucket_id) AS share
FROM letters JOIN text_objects USING (version_id) GROUP BY bucket_id, letter"""

BUCKET_RANK_SHIFT_SQL = sql.with_corpus(
    sql.ranked_cte("c", "(SELECT word AS term FROM words)"),
    sql.ranked_cte("b", "(SELECT o.bucket_id, w.word AS term FROM words w JOIN text_objects o USING (version_id))", "bucket_id"),
) + """
SELECT b.bucket_id, b.term AS word, b.rank AS bucket_rank, c.rank AS corpus_rank, c.rank - b.rank AS shift
FROM b JOIN c USING (term) WHERE b.rank <= (b.n + 19) // 20"""

VERSION_VOCABULARY_DIFF_SQL = sql.with_corpus() + """,
vocab AS (SELECT DISTINCT w.version_id, w.word FROM words w JOIN text_objects o USING (version_id)
          WHERE NOT o.is_delete_marker),
pairs AS (SELECT c.bucket_id, c.object_key, c.version_no, c.version_id AS cur_id, p.version_id AS prev_id
          FROM text_objects c JOIN text_objects p
            ON p.bucket_id = c.bucket_id AND p.object_key = c.object_key AND p.version_no = c.version_no - 1)
SELECT bucket_id, object_key, version_no, word, 'added' AS change FROM pairs JOIN vocab v ON v.version_id = cur_id
WHERE word NOT IN (SELECT word FROM vocab v2 WHERE v2.version_id = prev_id)
UNION ALL
SELECT bucket_id, object_key, version_no, word, 'removed' FROM pairs JOIN vocab v ON v.version_id = prev_id
WHERE word NOT IN (SELECT word FROM vocab v2 WHERE v2.version_id = cur_id)"""

POPULAR_WORD_CHURN_SQL = sql.with_corpus(
    sql.ranked_cte("r", "(SELECT version_id, word AS term FROM words)", "version_id")
) + """,
cur AS (SELECT bucket_id, object_key, max(version_no) AS version_no, arg_max(version_id, version_no) AS cur_id,
               arg_max(is_delete_marker, version_no) AS dm FROM text_objects GROUP BY bucket_id, object_key),
pairs AS (SELECT c.bucket_id, c.object_key, c.cur_id, p.version_id AS prev_id FROM cur c JOIN text_objects p
            ON p.bucket_id = c.bucket_id AND p.object_key = c.object_key AND p.version_no = c.version_no - 1
          WHERE NOT c.dm),
pop AS (SELECT version_id, term AS word, rank FROM r WHERE rank <= (n + 19) // 20),
x AS (SELECT bucket_id, object_key, word, rank AS cr, NULL::BIGINT AS pr FROM pairs JOIN pop ON pop.version_id = cur_id
      UNION ALL
      SELECT bucket_id, object_key, word, NULL, rank FROM pairs JOIN pop ON pop.version_id = prev_id)
SELECT bucket_id, object_key, word, max(cr) IS NOT NULL AS in_current, max(pr) IS NOT NULL AS in_previous,
       max(cr) AS current_rank, max(pr) AS previous_rank
FROM x GROUP BY bucket_id, object_key, word"""

VERSION_LETTER_DRIFT_SQL = sql.with_corpus() + """,
pairs AS (SELECT version_id, lag(version_id) OVER (PARTITION BY bucket_id, object_key ORDER BY version_no, version_id) AS previous_version_id
          FROM text_objects WHERE NOT is_delete_marker),
counts AS (SELECT version_id, letter, count(*) AS n FROM letters GROUP BY ALL),
totals AS (SELECT version_id, sum(n) AS total FROM counts GROUP BY ALL),
found AS (SELECT DISTINCT p.version_id, previous_version_id, letter
         FROM pairs p JOIN counts c ON c.version_id IN (p.version_id, previous_version_id) WHERE previous_version_id IS NOT NULL)
SELECT b.version_id, b.previous_version_id, b.letter, coalesce(p.n, 0) / pt.total AS previous_share,
       coalesce(c.n, 0) / ct.total AS share, coalesce(c.n, 0) / ct.total - coalesce(p.n, 0) / pt.total AS change
FROM found b LEFT JOIN counts c ON c.version_id = b.version_id AND c.letter = b.letter
LEFT JOIN counts p ON p.version_id = b.previous_version_id AND p.letter = b.letter
LEFT JOIN totals ct ON ct.version_id = b.version_id LEFT JOIN totals pt ON pt.version_id = b.previous_version_id"""
