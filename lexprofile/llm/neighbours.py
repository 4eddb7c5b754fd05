"""Nearest vectors by cosine, found with randomly rotated one-bit codes.

Vectors are scaled to length one, centred, turned by several random rotations
and stored as the signs of all the coordinates, one bit each, with three
scalars that correct for what the signs lose.  A query's inner product with a
vector is estimated from the bits and scalars; the rotations make the estimate
unbiased, with a known bound on its error.

Codes are made once.  A first pass over them finds each query's nearest vectors
by estimate, and their exact cosines set how near the others must be.  A second
pass chooses the vectors whose upper bound reaches that, and only these are
fetched and compared exactly, in double precision.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexprofile.session import stage_table

BLOCK_ROWS = 16_384
QUERIES_AT_ONCE = 256
# A code has at least so many bits, from as many rotations as that takes.
CODE_BITS = 1024
# Errors beyond this many standard deviations are left to chance: about one in 16,000.
DEVIATIONS = 4.0
CODE = "bits binary, scale double, shift double, loss double"


@lru_cache(maxsize=4)
def _rotations(size: int) -> np.ndarray:
    """Random rotations side by side, scaled so that together they keep lengths."""
    rng, count = np.random.default_rng(size), -(-CODE_BITS // size)
    turns = [np.linalg.qr(rng.normal(size=(size, size)))[0] for _ in range(count)]
    return np.concatenate(turns, axis=1) / np.sqrt(count)


def _from_bits(bits: np.ndarray, size: int) -> np.ndarray:
    """The signs as vectors of length one, turned back."""
    turns = _rotations(size)
    signs = 2 * np.unpackbits(bits, axis=1, count=turns.shape[1]).astype(np.float32) - 1
    return signs @ (turns.T / np.sqrt(turns.shape[1])).astype(np.float32)


def encoded(units: np.ndarray, center: np.ndarray) -> pd.DataFrame:
    """Codes of vectors of length one."""
    size = units.shape[1]
    rest = units - center
    bits = np.packbits(rest @ _rotations(size) > 0, axis=1)
    back = _from_bits(bits, size).astype(np.float64)
    squared, kept = (rest**2).sum(axis=1), (back * rest).sum(axis=1)
    scale = np.divide(squared, kept, out=np.zeros(len(units)), where=kept > 0)
    aside = np.maximum(0, scale**2 * (back**2).sum(axis=1) - squared)
    return pd.DataFrame(
        {"bits": list(map(bytes, bits)), "scale": scale, "shift": rest @ center, "loss": np.sqrt(aside / max(1, size - 1))}
    )


def estimated(queries: np.ndarray, codes: pd.DataFrame, center: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated inner products (queries x vectors) of vectors of length one, and bounds on their errors."""
    bits = np.frombuffer(b"".join(codes["bits"]), dtype=np.uint8).reshape(len(codes), -1)
    back = _from_bits(bits, queries.shape[1]) * codes["scale"].to_numpy(dtype=np.float32)[:, None]
    rest = queries - center
    guess = rest.astype(np.float32) @ back.T + codes["shift"].to_numpy() + (queries @ center)[:, None]
    error = DEVIATIONS * np.linalg.norm(rest, axis=1)[:, None] * codes["loss"].to_numpy() + 1e-5
    return guess, error


def usable(vector: str) -> Column:
    """Whether a vector has only finite components, not all of them zero."""
    good = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(good & F.exists(vector, lambda x: x != 0), F.lit(False))


def _center(units: DataFrame, size: int) -> list[float]:
    means = units.where(F.size("v") == size).select(F.posexplode("v")).groupBy("pos").agg(F.avg("col").alias("mean"))
    return [r["mean"] for r in means.orderBy("pos").collect()]


def _dot(a: str, b: str) -> Column:
    products = F.zip_with(a, b, lambda x, y: x * y)
    return F.aggregate(products, F.lit(0.0), lambda total, x: total + x)


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 5, vec_id: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest of ``vectors`` for each of ``queries``.

    Nearest is the largest cosine, ties go to the smaller id, and a vector with
    the query's own id is left out.  Queries get fewer rows when there are
    fewer vectors.  Null, zero and non-finite vectors take no part, and vectors
    only meet others of their length.  Repeated ids count once.

    Of equal vectors only the ``k + 1`` smallest ids can be among anyone's
    nearest, so no more are searched.  Codes and queries meet in blocks of
    bounded size.
    """

    def prepared(df: DataFrame) -> DataFrame:
        ids = df.where(usable(vector)).select(F.col(vec_id).alias("id"), F.col(vector).cast("array<double>").alias("v"))
        return ids.dropDuplicates(["id"]).withColumn("length", F.sqrt(_dot("v", "v"))).withColumn("size", F.size("v"))

    copies = Window.partitionBy("v").orderBy("id")
    table = prepared(vectors).withColumn("n", F.row_number().over(copies)).where(f"n <= {k + 1}").drop("n")
    table, asked = stage_table(table, "vectors"), stage_table(prepared(queries), "vector-queries")
    common = table.groupBy("size").count().orderBy(F.desc("count"), "size").first()
    size = common["size"] if common else 0
    unit = F.transform("v", lambda x: x / F.col("length"))
    mean = np.array(_center(table.select(unit.alias("v")), size))

    def center(of: int) -> np.ndarray:
        return mean if of == size else np.zeros(of)

    @F.pandas_udf(CODE)
    def code(units: pd.Series) -> pd.DataFrame:
        codes = [
            encoded(np.stack(part.to_numpy()), center(of)).set_index(part.index) for of, part in units.groupby(units.map(len))
        ]
        return pd.concat(codes).loc[units.index] if codes else pd.DataFrame(columns=["bits", "scale", "shift", "loss"])

    blocks, query_blocks = (1 + df.count() // BLOCK_ROWS for df in (table, asked))
    block, query_block = (F.pmod(F.xxhash64("id"), F.lit(n)) for n in (blocks, query_blocks))
    codes = stage_table(
        table.select("id", "size", block.alias("block"), code(unit).alias("code")).select("id", "size", "block", "code.*"),
        "vector-codes",
    )
    codes = codes.withColumn("query_block", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1)).cast("array<long>")))
    asked_in_blocks = asked.select("id", "size", unit.alias("unit"), query_block.alias("query_block")).withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>"))
    )
    key = ["size", "block", "query_block"]

    def chosen(asked: DataFrame, first_pass: bool) -> DataFrame:
        """(query_id, vec_id): the best by estimate, or in the second pass all that may reach the ``least`` cosine."""

        def search(asked: pd.DataFrame, codes: pd.DataFrame) -> pd.DataFrame:
            ids, found = codes["id"].to_numpy(), []
            for start in range(0, len(asked) if len(codes) else 0, QUERIES_AT_ONCE):
                part = asked.iloc[start : start + QUERIES_AT_ONCE]
                units = np.stack(part["unit"].to_numpy())
                guess, error = estimated(units, codes, center(units.shape[1]))
                own = part["id"].to_numpy()
                guess[ids == own[:, None]] = -np.inf
                if first_pass:
                    columns = np.argpartition(-guess, min(k, len(ids)) - 1, axis=1)[:, :k]
                    rows = np.repeat(np.arange(len(part)), columns.shape[1])
                    near = rows, columns.ravel()
                else:
                    near = np.nonzero(guess + error >= part["least"].to_numpy()[:, None])
                found.append(pd.DataFrame({"query_id": own[near[0]], "vec_id": ids[near[1]]}))
            return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": []})

        pairs = asked.groupBy(*key).cogroup(codes.groupBy(*key)).applyInPandas(search, "query_id long, vec_id long")
        return (
            pairs.where("query_id <> vec_id")
            .join(table.select(F.col("id").alias("vec_id"), "v", "length"), "vec_id")
            .join(asked_vectors, "query_id")
            .select("query_id", "vec_id", (_dot("v", "query") / (F.col("length") * F.col("query_length"))).alias("score"))
        )

    asked_vectors = asked.select(
        F.col("id").alias("query_id"), F.col("v").alias("query"), F.col("length").alias("query_length")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    seeds = stage_table(chosen(asked_in_blocks, True).withColumn("rank", rank).where(f"rank <= {k}"), "vector-seeds")
    # With fewer than k seeds there are no other vectors: any cosine will do.
    least = seeds.where(f"rank = {k}").select(F.col("query_id").alias("id"), F.col("score").alias("least"))
    bounded = asked_in_blocks.join(least, "id", "left").withColumn("least", F.coalesce("least", F.lit(-2.0)))
    found = seeds.drop("rank").union(chosen(bounded, False)).dropDuplicates(["query_id", "vec_id"])
    return found.withColumn("rank", rank).where(f"rank <= {k}").select("query_id", "rank", "vec_id", "score")
