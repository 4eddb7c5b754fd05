"""Whiten vectors: turn and scale them so that their components are uncorrelated with variance one.

The centred vectors are the rows of an MLlib ``BlockMatrix``.  Its transpose
times itself, summed over splits of the rows, is the scatter matrix: one row
and column for each dimension, however many vectors there are.  The driver
takes that small matrix apart into components of falling variance, and a
second product of block matrices projects every row on them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexprofile.llm.columns import carried, restored
from lexprofile.session import stage_table

BLOCK_NUMBERS = 65_536
# Components with less than this share of the largest variance count as constant.
NO_VARIANCE = 1e-12


@dataclass
class Whitening:
    """What was learned from the vectors: their number and mean, and all components' share of the variance.

    ``axes`` has a column for each component kept: its unit eigenvector over
    the square root of its variance, or zeros where nothing varies.
    """

    rows: int
    mean: list[float]
    explained: list[float]
    axes: np.ndarray


def finite(vector: str) -> Column:
    """Whether a vector is there and has only finite components."""
    good = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(good & (F.size(vector) > 0), F.lit(False))


def with_row_numbers(df: DataFrame, name: str) -> DataFrame:
    """Number the rows of a stored table from 0 without gaps, in the order in which it is read."""
    marked = df.withColumn("_id", F.monotonically_increasing_id())
    part, place = F.shiftright("_id", 33), F.col("_id").bitwiseAND((1 << 33) - 1)
    # One row for each partition of the table.
    sizes = marked.groupBy(part.alias("part")).count().orderBy("part").collect()
    starts = np.cumsum([0, *(r["count"] for r in sizes)])
    known = {r["part"]: int(start) for r, start in zip(sizes, starts, strict=False)}
    if not known:
        return marked.withColumn(name, F.col("_id")).drop("_id")
    offsets = F.create_map(*(F.lit(x) for pair in known.items() for x in pair))
    return marked.withColumn(name, offsets[part] + place).drop("_id")


def _block_matrix(rows: DataFrame, number: str, vector: Column, size: int) -> BlockMatrix:
    indexed = rows.select(F.col(number).alias("index"), array_to_vector(vector).alias("vector"))
    matrix = IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(indexed, "vector"))
    return matrix.toBlockMatrix(max(1, BLOCK_NUMBERS // size), size).cache()


def _scatter(matrix: BlockMatrix) -> np.ndarray:
    """The transpose of a matrix times the matrix, with its rows split over many tasks."""
    turned, splits = matrix.transpose(), matrix.blocks.getNumPartitions()
    product = turned._java_matrix_wrapper.call("multiply", matrix._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, turned.rowsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def whitened(
    df: DataFrame, vector: str = "embedding", components: int = 8
) -> tuple[DataFrame, Whitening]:
    """Add ``whitened``, the first ``components`` whitened components of each vector, and return what was learned.

    Everything is learned from all vectors of ``df``.  Rows whose vector is
    null, empty or has a null or non-finite component are left out, and so are
    vectors of another length than most.  There are at most as many components
    as dimensions; a component in which nothing varies is 0 in every row.
    Without any vector the result is empty.
    """
    used = stage_table(
        df.where(finite(vector)).select(carried(df), F.col(vector).cast("array<double>").alias("_vector")),
        "whitening-vectors",
    )
    lengths = used.groupBy(F.size("_vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if lengths is None:
        empty = used.withColumn("whitened", F.lit(None).cast("array<double>"))
        return restored(empty, ["whitened"]), Whitening(0, [], [], np.zeros((0, 0)))
    size, n = lengths["size"], lengths["count"]
    used = with_row_numbers(used.where(F.size("_vector") == size), "_row")
    sums = used.select(F.posexplode("_vector")).groupBy("pos").agg(F.avg("col").alias("mean")).orderBy("pos")
    mean = [r["mean"] for r in sums.collect()]
    centred = F.zip_with("_vector", F.lit(mean), lambda x, m: x - m)
    matrix = _block_matrix(used, "_row", centred, size)

    variances, vectors = np.linalg.eigh(_scatter(matrix) / n)
    variances, vectors = np.maximum(variances[::-1], 0), vectors[:, ::-1]
    varies = variances > NO_VARIANCE * variances[0]
    axes = vectors * np.divide(1, np.sqrt(variances), out=np.zeros(size), where=varies)
    axes = axes[:, :components]
    explained = variances / variances.sum() if varies.any() else np.zeros(size)

    local = DenseMatrix(size, axes.shape[1], axes.ravel(order="F"))
    spark = df.sparkSession
    turn = BlockMatrix(spark.sparkContext.parallelize([((0, 0), local)], 1), size, axes.shape[1])
    rows = matrix.multiply(turn).toIndexedRowMatrix().rows
    projected = spark.createDataFrame(
        rows.map(lambda r: (r.index, r.vector.toArray().tolist())), "_row long, whitened array<double>"
    )
    learned = Whitening(n, mean, explained.tolist(), axes)
    return restored(used.join(projected, "_row"), ["whitened"]), learned


def identity_error(df: DataFrame, column: str, components: int) -> float:
    """Largest difference between the covariance of an array column's components and the identity matrix."""
    pairs = [(i, j) for i in range(components) for j in range(i + 1)]
    value = [F.get(column, F.lit(i)) for i in range(components)]
    if not pairs:
        return 0.0
    found = df.agg(*(F.covar_pop(value[i], value[j]) for i, j in pairs)).first()
    return max(abs((c or 0.0) - (i == j)) for c, (i, j) in zip(found, pairs, strict=True))
