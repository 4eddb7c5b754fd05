"""Mix the sources of a collection to target shares of its total size.

Each source has a weight and a target: its share by weight of the size of all
documents together, but at most ``max_epochs`` times its own size; what a
source cannot take goes to the others by weight.  Documents get a random but
reproducible key.  A source is taken whole as often as its target holds it,
and a last time up to the key at which the running total of sizes reaches the
rest.  Only (source, key, size) rows are sorted; the documents themselves are
compared with their source's cut and are not moved.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexprofile.llm.columns import carried, restored
from lexprofile.llm.ordering import running_total
from lexprofile.session import stage_table


def source_targets(sizes: DataFrame, weights: Sequence[int], max_epochs: int) -> DataFrame:
    """Add ``source_no``, ``weight`` and ``target`` to (``source``, ``source_size``) rows.

    The weights go to the sources by code point, a null source last, and
    repeat.  A target is ``min(max_epochs * source_size, level * weight)``;
    the level is the one at which the targets sum to the total size.  With the
    sources ordered by the level that fills them up, assuming the first k full
    gives a level for each k; it rises while the next source really is full
    and falls after that, so the right one is the largest.
    """
    limit = F.col("source_size") * max_epochs
    numbered = sizes.withColumn(
        "source_no", F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))
    ).withColumn(
        "weight", F.get(F.array(*map(F.lit, weights)), (F.col("source_no") - 1) % len(weights))
    )
    every = Window.partitionBy()
    full = Window.orderBy(limit / F.col("weight"), "source_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    left = F.sum("source_size").over(every) - F.coalesce(F.sum(limit).over(full), F.lit(0))
    weight_left = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(full), F.lit(0))
    return (
        numbered.withColumn("_level", left / weight_left)
        .withColumn("_level", F.max("_level").over(every))
        .withColumn("target", F.least(limit.cast("double"), F.col("_level") * F.col("weight")))
        .drop("_level")
    )


def mixed(
    docs: DataFrame,
    size: Column,
    id_columns: Sequence[str],
    weights: Sequence[int] = (1,),
    max_epochs: int = 3,
    source: str = "source",
    seed: int = 0,
) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies``, how often the mix takes each document.

    ``size`` is a document's size as a whole number; null counts as 0.  Null
    is a source of its own.  Documents are taken whole, so a source misses its
    target by half a document at most; rows with the same ``id_columns`` are
    taken or left together.  An empty table stays empty, and documents without
    size are taken like the others around them.
    """
    key = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *id_columns), 1)
    rows = stage_table(
        docs.select(
            F.col(source).alias("source"), key.alias("key"), F.coalesce(size, F.lit(0)).alias("size")
        ),
        "mix-sizes",
    )
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, max_epochs).withColumn(
        "epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    ).withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
    targets = stage_table(targets, "mix-targets")

    numbered = rows.join(
        targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))
    )
    ordered = running_total(numbered, "key", "size", "before", by=["source_no"])
    fits = F.col("before") + F.col("size") / 2 <= F.col("rest")
    cuts = ordered.where(fits).groupBy("source_no").agg(F.max("key").alias("cut"))
    plan = stage_table(
        targets.join(cuts, "source_no", "left").select(
            F.col("source").alias("_source"), "source_size", "target", "epochs", "cut"
        ),
        "mix-cuts",
    )
    last = F.coalesce((F.col("key") <= F.col("cut")).cast("long"), F.lit(0))
    return restored(
        docs.select(carried(docs), F.col(source).alias("source"), key.alias("key"))
        .join(plan, F.col("source").eqNullSafe(F.col("_source")), "left")
        .withColumn("copies", F.col("epochs") + last),
        ["source_size", "target", "copies"],
    )
