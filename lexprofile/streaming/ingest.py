"""Landing the line stream into a clean line table.

Lines are de-duplicated on ``line_id`` in streaming state (kept in the
checkpoint, so ids landed before a restart are still skipped), normalised
(byte-order mark removed, split at line breaks) and appended to a Parquet
table by the file sink, which commits each batch exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexprofile.plans.inventory import normalize_lines


def run_line_ingest(lines: DataFrame, table_dir: str, checkpoint_dir: str, available_now: bool = True):
    clean = normalize_lines(lines.dropDuplicates(["line_id"]))
    query = (
        clean.writeStream.outputMode("append")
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


def read_clean_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.parquet(table_dir)
