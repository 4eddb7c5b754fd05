"""Running totals over rows in a reproducible random order, without one task sorting them all.

Rows are ordered by a 64-bit hash key.  Its leading bits cut the order into
ranges of about equal size; the ranges' totals are summed first, and each
range then only adds its own rows to the total of the ranges before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANGE_BITS = 12


def running_total(
    df: DataFrame,
    key: str,
    value: str,
    result: str,
    by: Sequence[str] = (),
    ties: Sequence[str] = (),
) -> DataFrame:
    """Add ``result``: the sum of ``value`` over the rows that come before a row.

    The order is that of ``key`` (a well-mixed 64-bit hash, read as unsigned),
    then of ``ties``, within rows that are equal in the ``by`` columns, which
    must not be null.  Rows equal in all of these follow each other in any
    order.  An empty table stays empty.
    """
    ranged = df.withColumn("_range", F.shiftrightunsigned(key, 64 - RANGE_BITS))
    groups = [*by, "_range"]
    earlier = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ranged.groupBy(*groups)
        .agg(F.sum(value).alias("_total"))
        .select(*groups, F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_offset"))
    )
    within = (
        Window.partitionBy(*groups)
        .orderBy(key, *ties)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        ranged.withColumn("_within", F.coalesce(F.sum(value).over(within), F.lit(0)))
        .join(offsets, groups)
        .withColumn(result, F.col("_offset") + F.col("_within"))
        .drop("_range", "_within", "_offset")
    )
