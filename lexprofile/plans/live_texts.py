"""Look-ups in the live texts: the current version of every object that is not deleted.

Counting works on ``version_id``, a single integer; bucket and key are attached
to the finished rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexprofile.operators.frequency import word_frequency, word_occurrences
from lexprofile.plans import sql
from lexprofile.session import run_folder, stage_table
from lexprofile.sources.tables import current_versions, in_blocks, read_lines, read_objects


def live_objects(spark: SparkSession, folder: str) -> DataFrame:
    """(bucket_id, object_key, version_id) of the current versions that are not delete markers."""
    current = current_versions(read_objects(spark, folder)).where(~F.col("is_delete_marker"))
    return current.select("bucket_id", "object_key", "version_id")


def object_word_weights(spark: SparkSession, folder: str) -> DataFrame:
    """(bucket_id, object_key, word, frequency, objects, weight): how typical each word is of an object.

    The weight is the word's frequency there times the logarithm of the share
    of objects with words over those with this one, so a word of all objects
    weighs nothing.
    """
    live = live_objects(spark, folder)
    lines = read_lines(spark, folder).join(live.select("version_id"), "version_id", "left_semi")
    counts = stage_table(word_frequency(lines, ["version_id"]), "object-words")
    with_words = counts.select("version_id").distinct().count()
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("objects"))
    return counts.join(spread, "word").join(live, "version_id").select(
        "bucket_id",
        "object_key",
        "word",
        "frequency",
        "objects",
        (F.col("frequency") * F.log(F.lit(with_words) / F.col("objects"))).alias("weight"),
    )


def index_words(spark: SparkSession, folder: str) -> DataFrame:
    """(word, bucket_id, object_key, frequency, line_nos): where in the live texts every word occurs.

    ``line_nos`` has the number of each line with the word once, in order.
    """
    live = live_objects(spark, folder)
    lines = read_lines(spark, folder, ("line_id", "version_id", "line_no", "text"), dedupe=False)
    lines = in_blocks(lines.join(live.select("version_id"), "version_id", "left_semi"))
    per_block = word_occurrences(lines, ["version_id", "block", "line_no"]).groupBy("word", "version_id", "block").agg(
        F.count(F.lit(1)).alias("frequency"), F.collect_set("line_no").alias("line_nos")
    )
    per_object = per_block.groupBy("word", "version_id").agg(
        F.sum("frequency").alias("frequency"), F.array_sort(F.flatten(F.collect_list("line_nos"))).alias("line_nos")
    )
    return per_object.join(live, "version_id").select("word", "bucket_id", "object_key", "frequency", "line_nos")


def write_word_index(index: DataFrame, path: str) -> None:
    """Write the index in ranges of words, replacing an earlier one, so that a look-up reads few files."""
    order = ["word", "bucket_id", "object_key"]
    index.repartitionByRange(*order).sortWithinPartitions(*order).write.mode("overwrite").parquet(path)


def look_up(spark: SparkSession, path: str, word: str) -> DataFrame:
    """The written index's rows for a word; case doesn't matter."""
    return spark.read.parquet(path).where(F.col("word") == F.lower(F.lit(word)))


def word_index(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Write the index of the live texts and return it as stored."""
    path = path or run_folder(spark, "word-index")
    write_word_index(index_words(spark, folder), path)
    return spark.read.parquet(path)


# Reference SQL (DuckDB).

_LIVE = """live AS (
  SELECT bucket_id, object_key, version_id FROM text_objects
  QUALIFY row_number() OVER (PARTITION BY bucket_id, object_key ORDER BY version_no DESC, version_id DESC) = 1
      AND NOT is_delete_marker)"""

OBJECT_WORD_WEIGHTS_SQL = sql.with_corpus(
    _LIVE,
    "f AS (SELECT bucket_id, object_key, word, count(*) AS frequency FROM words JOIN live USING (version_id) GROUP BY ALL)",
    "d AS (SELECT count(DISTINCT (bucket_id, object_key)) AS n FROM f)",
) + """
SELECT bucket_id, object_key, word, frequency, count(*) OVER (PARTITION BY word) AS objects,
       frequency * ln(d.n / count(*) OVER (PARTITION BY word)) AS weight
FROM f, d"""

WORD_INDEX_SQL = sql.with_corpus(_LIVE) + """
SELECT word, bucket_id, object_key, count(*) AS frequency, list_sort(list(DISTINCT line_no)) AS line_nos
FROM words JOIN lines USING (line_id) JOIN live ON live.version_id = lines.version_id
GROUP BY word, bucket_id, object_key"""
