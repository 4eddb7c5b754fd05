"""Reproducible global shuffle into shards by a keyed permutation of row numbers.

Every row first gets a global number from 0 to N-1.  A Feistel network, a
bijection on the smallest range of whole bits that holds N, permutes the
numbers; values that fall at or beyond N walk on along their cycle until they
come back below it, which leaves a bijection on 0 to N-1.  The permuted number
``p`` gives shard ``p mod shards`` and slot ``p div shards``, so shards differ
by one row at most, slots have no gaps, and anyone who knows a row's number, N
and the seed can compute its place.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexprofile.llm.ordering import running_total

ROUNDS = 6


def _mixed(values: np.ndarray, key: int) -> np.ndarray:
    """A 64-bit mix of each value and the round's key."""
    with np.errstate(over="ignore"):
        x = values + np.uint64(key)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def permuted(numbers: np.ndarray, n: int, seed: int) -> np.ndarray:
    """Where the permutation of 0 to n-1 that belongs to ``seed`` sends each number."""
    half = max(1, ((n - 1).bit_length() + 1) // 2)
    mask = np.uint64((1 << half) - 1)
    shift = np.uint64(half)
    keys = np.random.default_rng(seed).integers(0, 2**63, ROUNDS)

    def once(x: np.ndarray) -> np.ndarray:
        left, right = x >> shift, x & mask
        for key in keys:
            left, right = right, left ^ (_mixed(right, int(key)) & mask)
        return (left << shift) | right

    out = once(numbers.astype(np.uint64))
    while (beyond := out >= np.uint64(n)).any():
        out[beyond] = once(out[beyond])
    return out.astype(np.int64)


def shuffled_shards(
    df: DataFrame, shards: int, order_by: Sequence[str], seed: int = 0
) -> DataFrame:
    """Add ``row_number``, ``shard`` and ``slot`` to every row.

    Row numbers follow a hash of the ``order_by`` columns and then the columns
    themselves, so they do not depend on how the table is stored.  Rows equal
    in all of them, nulls included, get different places in any order.
    """
    n = df.count()
    keyed = df.withColumn("_key", F.xxhash64(*order_by)).withColumn("_one", F.lit(1))
    numbered = running_total(keyed, "_key", "_one", "row_number", ties=order_by)

    @F.pandas_udf("long")
    def place(numbers: pd.Series) -> pd.Series:
        return pd.Series(permuted(numbers.to_numpy(), n, seed))

    return (
        numbered.drop("_key", "_one")
        .withColumn("_place", place("row_number"))
        .withColumn("shard", (F.col("_place") % shards).cast("int"))
        .withColumn("slot", F.floor(F.col("_place") / shards).cast("long"))
        .drop("_place")
    )
