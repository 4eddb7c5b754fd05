"""Rank bands: the popular, common and rare terms of a ranking.

For a ranking of N distinct terms the four cut points are

* ``popular_max = ceil(N / 20)``        popular: ranks 1 .. popular_max
* ``common_min  = floor(19 N / 40)``    common:  ranks common_min .. common_max
* ``common_max  = ceil(21 N / 40)``
* ``rare_min    = floor(19 N / 20)``    rare:    ranks rare_min .. N

Bounds are inclusive and a lower bound of 0 is read as 1.  They are computed
with exact integer arithmetic.  For N <= 4 the bands overlap and a term
belongs to every band whose range holds its rank, so band labels come from
an array of independent tests, never from a first-match ``CASE``.  A band
boundary may fall inside a run of equal frequencies; ranks, not frequencies,
decide membership, so ``ntile`` or percentiles cannot replace these cuts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BANDS = ("popular", "common", "rare")


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def popular_max(n: str) -> Column:
    return F.expr(f"({_q(n)} + 19) div 20").cast("long")


def common_min(n: str) -> Column:
    return F.expr(f"(19 * {_q(n)}) div 40").cast("long")


def common_max(n: str) -> Column:
    return F.expr(f"(21 * {_q(n)} + 39) div 40").cast("long")


def rare_min(n: str) -> Column:
    return F.expr(f"(19 * {_q(n)}) div 20").cast("long")


def threshold_columns(n: str, prefix: str = "") -> list[Column]:
    """The four cut points of a ranking whose size is in column ``n``."""
    return [
        popular_max(n).alias(f"{prefix}popular_max"),
        common_min(n).alias(f"{prefix}common_min"),
        common_max(n).alias(f"{prefix}common_max"),
        rare_min(n).alias(f"{prefix}rare_min"),
    ]


def band_labels(rank: str = "rank", n: str = "n_terms", rare_cap: Column | None = None) -> Column:
    """Array of the bands holding ``rank`` in a ranking of size ``n``.

    ``rare_cap`` optionally lowers the rare band's upper bound (the original
    job cut rare letters at the distinct word count).
    """
    r = F.col(rank)
    size = F.col(n)
    rare_hi = size if rare_cap is None else F.least(size, rare_cap)
    return F.array_compact(
        F.array(
            F.when(r <= popular_max(n), F.lit("popular")),
            F.when(
                (r >= F.greatest(common_min(n), F.lit(1))) & (r <= common_max(n)),
                F.lit("common"),
            ),
            F.when((r >= F.greatest(rare_min(n), F.lit(1))) & (r <= rare_hi), F.lit("rare")),
        )
    )


def cut_bands(
    ranked: DataFrame, rank: str = "rank", n: str = "n_terms", rare_cap: Column | None = None
) -> DataFrame:
    """One row per ranked term and band it belongs to, with a ``band`` column.

    Terms in no band disappear; a term in several bands appears once per band.
    """
    return ranked.withColumn("band", F.explode(band_labels(rank, n, rare_cap)))


def band_filter(band: str, rank: str = "rank", n: str = "n_terms", rare_cap: Column | None = None) -> Column:
    """Predicate keeping the ranks of one band."""
    r = F.col(rank)
    if band == "popular":
        return r <= popular_max(n)
    if band == "common":
        return (r >= F.greatest(common_min(n), F.lit(1))) & (r <= common_max(n))
    if band == "rare":
        hi = F.col(n) if rare_cap is None else F.least(F.col(n), rare_cap)
        return (r >= F.greatest(rare_min(n), F.lit(1))) & (r <= hi)
    raise ValueError(f"unknown band {band!r}")


def band_bounds(sizes: DataFrame, keys: Sequence[str] = (), n: str = "n") -> DataFrame:
    """Six-row-per-group bounds table: (keys..., [unit,] band, lo, hi, n_terms).

    ``sizes`` has one row per group (and unit) with the ranking size ``n``.
    ``lo`` and ``hi`` are the cut points as computed, even 0; ``n_terms`` is
    the number of ranks r with max(lo, 1) <= r <= hi, never below 0.
    """
    lo_hi = F.array(
        F.struct(F.lit("popular").alias("band"), F.lit(1).cast("long").alias("lo"), popular_max(n).alias("hi")),
        F.struct(F.lit("common").alias("band"), common_min(n).alias("lo"), common_max(n).alias("hi")),
        F.struct(F.lit("rare").alias("band"), rare_min(n).alias("lo"), F.col(n).cast("long").alias("hi")),
    )
    out = sizes.select(*keys, F.inline(lo_hi))
    return out.withColumn(
        "n_terms",
        F.greatest(F.col("hi") - F.greatest(F.col("lo"), F.lit(1)) + 1, F.lit(0)).cast("long"),
    )
