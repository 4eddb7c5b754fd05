"""Exact frequency ranking without a single-task sort.

A ranking numbers the N distinct terms of a group 1..N by frequency
descending, then term ascending; ties never share a rank and no number is
skipped.  The obvious plan, ``row_number()`` over a window ordered by
frequency, puts the whole vocabulary of a group into one sorted partition:
with no grouping keys that is one task for the entire corpus, and a group
holding a large share of the data becomes one huge task.

``rank_terms`` computes the same numbers in a distributed way:

1. The terms are range-partitioned by (keys, frequency descending, term).
   Spark chooses the borders from a sample so that parts are about equal in
   size, however many terms share a frequency or a beginning.
2. Each row is stored with the number of its part, so later steps agree on
   the parts even when an executor is lost.
3. A running sum over the counts of (keys, part), one row for each part that
   a group touches, tells how many terms of the group rank before the part.
4. A window numbers the terms within each part; the sum is added.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on ``on`` where null keys match each other (a null group is a group)."""
    if not on:
        raise ValueError("null_safe_join needs at least one key column")
    r = right.select(
        *[F.col(c).alias(f"__r_{c}") for c in on],
        *[c for c in right.columns if c not in on],
    )
    cond = None
    for c in on:
        term = left[c].eqNullSafe(r[f"__r_{c}"])
        cond = term if cond is None else cond & term
    joined = left.join(r, cond, how)
    if how in ("right", "right_outer", "full", "full_outer", "outer"):
        for c in on:
            joined = joined.withColumn(c, F.coalesce(left[c], r[f"__r_{c}"]))
    return joined.drop(*[f"__r_{c}" for c in on])


def in_ranked_parts(freq: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition rows by ``order`` and add the number of each row's part as ``_part``."""
    return freq.repartitionByRange(*order).withColumn("_part", F.spark_partition_id())


def rank_terms(
    freq: DataFrame, keys: Sequence[str] = (), term: str = "term", size_col: str = "n_terms"
) -> DataFrame:
    """Add ``rank`` (long) and the group's distinct-term count ``size_col``.

    ``freq`` holds one row per (keys..., term) with a ``frequency`` column.
    It is checkpointed once; Spark removes the files when the result is no
    longer used if ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on.
    Null grouping keys form their own group, as in any window.
    """
    keys = list(keys)
    order = [F.desc("frequency"), F.asc(term)]
    stored = in_ranked_parts(freq, [*keys, *order]).checkpoint()
    part = [*keys, "_part"]
    group = Window.partitionBy(*keys)
    earlier = group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = stored.groupBy(*part).agg(F.count(F.lit(1)).alias("_size")).select(
        *part,
        F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"),
        F.sum("_size").over(group).alias(size_col),
    )
    numbered = stored.withColumn("_n", F.row_number().over(Window.partitionBy(*part).orderBy(*order)))
    return null_safe_join(numbered, parts, part).select(
        *freq.columns, (F.col("_before") + F.col("_n")).alias("rank"), size_col
    )


def rank_small_terms(
    freq: DataFrame, keys: Sequence[str] = (), term: str = "term", size_col: str = "n_terms"
) -> DataFrame:
    """Plain-window ranking for rankings known to be tiny (at most 26 letters per group)."""
    keys = list(keys)
    order = Window.partitionBy(*keys).orderBy(F.desc("frequency"), F.asc(term))
    whole = Window.partitionBy(*keys)
    return freq.withColumn("rank", F.row_number().over(order).cast("long")).withColumn(
        size_col, F.count(F.lit(1)).over(whole)
    )


def top_k(freq: DataFrame, k: int, term: str = "term") -> DataFrame:
    """The ``k`` best-ranked terms of an ungrouped ranking, ranks 1..k.

    ``orderBy().limit()`` plans as a take-ordered: every task keeps its own
    best ``k`` rows and only those are merged, so no task sorts the whole
    vocabulary.  The final numbering runs over at most ``k`` rows.
    """
    best = freq.orderBy(F.desc("frequency"), F.asc(term)).limit(k)
    order = Window.orderBy(F.desc("frequency"), F.asc(term))
    return best.withColumn("rank", F.row_number().over(order).cast("long"))
