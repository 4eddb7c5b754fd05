"""Readers for the stored tables the profiler works on.

* ``store_buckets``  one row per storage bucket.
* ``text_objects``   one row per stored version of a text file.
* ``text_lines``     one row per line delivered by the line reader; a line may
  be delivered more than once (same ``line_id``, same values).
* ``job_steps``      one row per submitted profiling run.
* ``documents``      a general document table with a ``text`` column.

Every table is one Parquet file or folder ``<folder>/<name>.parquet``.
Readers select only the columns a job needs so the Parquet scan prunes the
rest, and they leave filters to the caller so Catalyst can push them into the
scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BLOCK_LINES = 20_000


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, folder: str, name: str, columns: Sequence[str] | None = None
) -> DataFrame:
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*columns) if columns else df


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per ``line_id``: repeated deliveries of a line count once.

    Copies of a line are equal in every column, so a plain ``distinct`` over
    the selected columns keeps exactly one row per line id.  It plans as a
    hash aggregate on a uniformly spread key (no hot key even when one
    version holds a large share of the lines), and being deterministic its
    exchange can be reused by every branch of a plan.
    """
    return lines.distinct()


def read_lines(
    spark: SparkSession,
    folder: str,
    columns: Sequence[str] = ("line_id", "version_id", "text"),
    dedupe: bool = True,
) -> DataFrame:
    """Delivered lines, de-duplicated by ``line_id`` unless ``dedupe`` is off."""
    cols = list(columns)
    if "line_id" not in cols:
        cols = ["line_id", *cols]
    df = read_table(spark, folder, "text_lines", cols)
    return distinct_lines(df) if dedupe else df


def in_blocks(lines: DataFrame) -> DataFrame:
    """De-duplicated lines with a ``block`` number, neighbouring lines of a version together in one partition.

    A version's lines are cut at every ``BLOCK_LINES`` line numbers, so no task
    gets a very large version whole.  Steps grouped by ``version_id`` and
    ``block`` need no further shuffle of the text.
    """
    return distinct_lines(lines.withColumn("block", block_of("line_no")).repartition("version_id", "block"))


def block_of(line_no: str) -> Column:
    return F.floor(F.col(line_no) / BLOCK_LINES)


def read_objects(
    spark: SparkSession, folder: str, columns: Sequence[str] | None = None
) -> DataFrame:
    return read_table(spark, folder, "text_objects", columns)


def read_buckets(
    spark: SparkSession, folder: str, columns: Sequence[str] | None = None
) -> DataFrame:
    return read_table(spark, folder, "store_buckets", columns)


def read_steps(
    spark: SparkSession, folder: str, columns: Sequence[str] | None = None
) -> DataFrame:
    return read_table(spark, folder, "job_steps", columns)


def read_documents(
    spark: SparkSession, folder: str, columns: Sequence[str] = ("doc_id", "source", "text")
) -> DataFrame:
    return read_table(spark, folder, "documents", columns)


def lines_with_bucket(lines: DataFrame, objects: DataFrame) -> DataFrame:
    """Attach each line's ``bucket_id``; lines of unknown versions are left out.

    ``text_objects`` has one row per version, far fewer rows than lines; the
    join is an inner equi-join on ``version_id`` that AQE turns into a
    broadcast hash join when the version table is small at run time, and a
    sort-merge join otherwise.
    """
    versions = objects.select("version_id", "bucket_id")
    return lines.join(versions, "version_id", "inner")


def current_versions(objects: DataFrame) -> DataFrame:
    """The current (highest ``version_no``) row of every (bucket_id, object_key).

    Computed with a max over a struct, a hash aggregate, rather than a
    window, so no object's versions need to sit in one sorted partition.
    """
    latest = objects.groupBy("bucket_id", "object_key").agg(
        F.max(
            F.struct(
                "version_no",
                "version_id",
                "is_delete_marker",
                "uploaded_at",
            )
        ).alias("cur"),
        F.count(F.lit(1)).alias("versions"),
        F.max("uploaded_at").alias("last_uploaded_at"),
    )
    return latest.select(
        "bucket_id",
        "object_key",
        F.col("cur.version_id").alias("version_id"),
        F.col("cur.version_no").alias("version_no"),
        F.col("cur.is_delete_marker").alias("is_delete_marker"),
        "versions",
        "last_uploaded_at",
    )


def file_name_of(key: F.Column | str) -> F.Column:
    """The part of an object key after its last '/', or the whole key."""
    k = F.col(key) if isinstance(key, str) else key
    return F.regexp_extract(k, "([^/]*)\\z", 1)
