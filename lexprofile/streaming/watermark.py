"""Hourly word counts closed by an event-time watermark.

Each UTC hour of ``ingested_at`` is a tumbling window.  The watermark trails
the latest event time seen by ``lateness``; once it passes the end of an
hour, that hour's counts are final, emitted once (append mode) and its state
dropped, and rows arriving later for that hour are discarded.  State is
bounded by the hours still open, not by the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexprofile.functions.text import words_of


def hourly_counts_stream(lines: DataFrame, lateness: str = "2 hours") -> DataFrame:
    distinct = lines.withWatermark("ingested_at", lateness).dropDuplicatesWithinWatermark(["line_id"])
    occ = distinct.select("ingested_at", F.explode(words_of("text")).alias("word"))
    counts = occ.groupBy(F.window("ingested_at", "1 hour").alias("w"), "word").agg(
        F.count(F.lit(1)).alias("frequency")
    )
    return counts.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word", "frequency"
    )


def run_watermark_counts(
    lines: DataFrame, table_dir: str, checkpoint_dir: str, lateness: str = "2 hours", available_now: bool = True
):
    query = (
        hourly_counts_stream(lines, lateness)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", table_dir)
        .option("checkpointLocation", checkpoint_dir)
    )
    if available_now:
        query = query.trigger(availableNow=True)
    started = query.start()
    if available_now:
        started.awaitTermination()
    return started


def read_closed_hours(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.parquet(table_dir)
