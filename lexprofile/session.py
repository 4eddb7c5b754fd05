"""Session helpers: where jobs keep the tables they write between steps.

Jobs that persist intermediate tables or streaming state write them under the
cluster's shared checkpoint folder, the ``spark.checkpoint.dir`` setting of
the session, so that any executor can read them and a lost executor loses
nothing.  Each run takes a fresh sub-folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

_staged: ContextVar[list[str] | None] = ContextVar("staged", default=None)


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; fails when it is not set."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for the session"
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stage_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it back.

    Cuts the lineage: later steps read the stored copy instead of
    recomputing the plan, and a lost executor loses nothing.  The table stays
    until the ``temporary_tables`` block around the call ends.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    tables = _staged.get()
    if tables is not None:
        tables.append(path)
    df.write.parquet(path)
    return spark.read.parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[list[str]]:
    """Remove the tables that ``stage_table`` writes inside the block when it ends.

    Write the final result inside the block too, as it may read those tables
    until then::

        with temporary_tables(spark):
            near_duplicates(docs).write.parquet(target)

    Gives the list of their folders; a caller may add one that it wrote itself.
    """
    tables: list[str] = []
    outer = _staged.set(tables)
    try:
        yield tables
    finally:
        _staged.reset(outer)
        for path in tables:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
