"""Cheap estimates with stated error bounds.

* Vocabulary sizes per bucket or version: HyperLogLog++ sketches
  (``approx_count_distinct``) merged per group; no shuffle of words, and the
  line de-duplication is skipped because a repeated line adds no new word.
* Heavy-hitter words: Spark's frequent-items sketches, which track a fixed
  number of words and overestimate each by at most ``ITEMS_ERROR`` / that
  number of all words, whatever the data size.  The tasks' sketches are merged
  in groups, and these in groups again, so no task merges more than a few dozen; the word total comes from the same pass.
* Line-length quantiles per bucket: Spark's ``percentile_approx`` sketch,
  which returns lengths of actual lines.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexprofile.functions.text import words_of
from lexprofile.operators.frequency import word_occurrences
from lexprofile.sources.tables import lines_with_bucket, read_lines, read_objects, read_table

# HLL++ relative standard deviation: 1 % keeps a 5 % bound at five sigma.
DISTINCT_RSD = 0.01
# Largest error of a frequent-items sketch, as a share of all items, times the items that it tracks.
ITEMS_ERROR = 3.5
SKETCH_GROUPS = (1024, 32)


def approx_distinct_words_by_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """(bucket_id, distinct_words_est) for every bucket with lines."""
    lines = read_table(spark, folder, "text_lines", ("version_id", "text"))
    with_bucket = lines_with_bucket(lines, read_objects(spark, folder, ("version_id", "bucket_id")))
    occ = with_bucket.select("bucket_id", F.explode_outer(words_of("text")).alias("word"))
    return occ.groupBy("bucket_id").agg(
        F.approx_count_distinct("word", DISTINCT_RSD).cast("long").alias("distinct_words_est")
    )


def approx_distinct_words_by_version(spark: SparkSession, folder: str) -> DataFrame:
    """(version_id, distinct_words_est) for every version with lines (0 without words)."""
    lines = read_table(spark, folder, "text_lines", ("version_id", "text"))
    occ = lines.select("version_id", F.explode_outer(words_of("text")).alias("word"))
    return occ.groupBy("version_id").agg(
        F.approx_count_distinct("word", DISTINCT_RSD).cast("long").alias("distinct_words_est")
    )


def approx_frequent_words(
    spark: SparkSession, folder: str, support: float = 0.001, error: float = 0.0001
) -> DataFrame:
    """(word, frequency_est) of every word with frequency at least ``support`` * T.

    T is the corpus word total.  Estimates are within ``error`` * T of the
    exact frequency, every word at or above ``support`` * T is returned and
    none below (``support`` - ``error``) * T.
    """
    most_words, tracked = math.ceil(1 / (support - error)), math.ceil(ITEMS_ERROR / error)
    words = word_occurrences(read_lines(spark, folder, ("line_id", "text")))
    many, few = SKETCH_GROUPS
    sketches = words.groupBy((F.spark_partition_id() % many).alias("group")).agg(
        F.expr(f"approx_top_k_accumulate(word, {tracked})").alias("sketch"), F.count(F.lit(1)).alias("total")
    )
    combined = F.expr(f"approx_top_k_combine(sketch, {tracked})").alias("sketch"), F.sum("total").alias("total")
    merged = sketches.groupBy(F.col("group") % few).agg(*combined).agg(*combined)
    return (
        merged.select("total", F.expr(f"inline(approx_top_k_estimate(sketch, {most_words}))"))
        .where(F.col("count") >= support * F.col("total"))
        .select(F.col("item").alias("word"), F.col("count").alias("frequency_est"))
    )


def approx_line_length_quantiles(
    spark: SparkSession, folder: str, accuracy: int = 10_000
) -> DataFrame:
    """(bucket_id, p50, p90, p99) of line length in code points, per bucket."""
    lines = read_lines(spark, folder, ("line_id", "version_id", "text")).where(F.col("text").isNotNull())
    with_bucket = lines_with_bucket(lines, read_objects(spark, folder, ("version_id", "bucket_id")))
    q = with_bucket.groupBy("bucket_id").agg(
        F.percentile_approx(F.length("text"), [0.5, 0.9, 0.99], accuracy).alias("_q")
    )
    return q.select(
        "bucket_id",
        F.col("_q")[0].cast("long").alias("p50"),
        F.col("_q")[1].cast("long").alias("p90"),
        F.col("_q")[2].cast("long").alias("p99"),
    )
