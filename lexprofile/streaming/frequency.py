"""Running word and letter frequency tables kept up to date from a line stream.

The stream is de-duplicated on ``line_id`` with Structured Streaming state,
so a line delivered again, however late, counts once.  A streaming
aggregate keeps the running counts in the state store; each micro-batch
emits the counts it changed (update mode) and ``foreachBatch`` appends them
to a stored table under the batch id, replacing that batch's folder when a
batch is replayed after a failure.  The current table is, per term, the row
of the highest batch id.  Restarting with the same checkpoint folder resumes
from the committed offsets without losing or double counting lines.

For very large streams configure the RocksDB state store provider
(``spark.sql.streaming.stateStore.providerClass``) so the seen line ids and
counts live on disk rather than in executor memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexprofile.functions.text import letters_of, words_of


def _upsert_batch(store_dir: str, key: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(store_dir)
        )

    return write


def running_counts(lines: DataFrame, unit: str) -> DataFrame:
    """Streaming (term, frequency) over distinct line ids of a line stream."""
    distinct = lines.select("line_id", "text").dropDuplicates(["line_id"])
    extract = words_of("text") if unit == "word" else letters_of("text")
    occ = distinct.select(F.explode(extract).alias(unit))
    return occ.groupBy(unit).agg(F.count(F.lit(1)).alias("frequency"))


def run_frequency_stream(
    lines: DataFrame, unit: str, store_dir: str, checkpoint_dir: str, available_now: bool = True
):
    """Start (and with ``available_now`` run to completion) the running count of ``unit``."""
    query = (
        running_counts(lines, unit)
        .writeStream.outputMode("update")
        .foreachBatch(_upsert_batch(store_dir, unit))
        .option("checkpointLocation", checkpoint_dir)
    )
    if available_now:
        query = query.trigger(availableNow=True)
    started = query.start()
    if available_now:
        started.awaitTermination()
    return started


def read_running_table(spark: SparkSession, store_dir: str, key: str) -> DataFrame:
    """The current table: for each key the row written by the latest batch."""
    log = spark.read.parquet(store_dir)
    return log.groupBy(key).agg(F.max_by("frequency", "batch_id").cast("long").alias("frequency"))
