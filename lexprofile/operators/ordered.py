"""Running sums and previous rows over a whole table in order, without one task sorting it.

``in_order`` cuts the table into ranges of about equal size and stores them with
their number.  Windows then run within each range, and what a range needs from
those before it comes from a table with one row for each range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexprofile.session import stage_table


def in_order(df: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Store ``df`` in ranges of the ``order`` columns, which must tell all rows apart."""
    return stage_table(df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()), name)


def with_previous(ordered: DataFrame, order: Sequence[str], columns: Sequence[str], name: str) -> DataFrame:
    """Add a struct of the previous row's ``columns``, null for the first row."""
    row = F.struct(*columns)
    last = ordered.groupBy("_part").agg(F.max_by(row, F.struct(*order)).alias("_last"))
    before = last.select("_part", F.lag("_last").over(Window.orderBy("_part")).alias("_before"))
    within = F.lag(row).over(Window.partitionBy("_part").orderBy(*order))
    return ordered.withColumn("_within", within).join(before, "_part").select(
        *ordered.columns, F.coalesce("_within", "_before").alias(name)
    )


def with_running_sum(ordered: DataFrame, order: Sequence[str], value: str, name: str) -> DataFrame:
    """Add the sum of ``value`` over all rows up to and including this one."""
    sums = ordered.groupBy("_part").agg(F.sum(value).alias("_sum"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select("_part", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return ordered.withColumn("_within", F.sum(value).over(within)).join(before, "_part").select(
        *ordered.columns, (F.col("_before") + F.col("_within")).alias(name)
    )
