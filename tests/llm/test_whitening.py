"""Whitened vectors against numpy, and tables that leave little to learn."""

from __future__ import annotations

import math

import numpy as np
import pytest

from lexprofile.llm.queries import whitened_vectors
from lexprofile.llm.whitening import identity_error, whitened

SCHEMA = "id long, whitened string, v array<double>"


def test_components_match_numpy(spark):
    rng = np.random.default_rng(4)
    data = rng.normal(size=(500, 12)) @ rng.normal(size=(12, 12)) + 1000
    rows = [(i, "own", row.tolist()) for i, row in enumerate(data)]
    odd = [(900, "x", None), (901, "x", []), (902, "x", [1.0, None]), (903, "x", [math.nan] * 12), (904, "x", [1.0])]
    found, learned = whitened(spark.createDataFrame(rows + odd, SCHEMA).repartition(7), "v", 5)
    found = {r["id"]: r["whitened"] for r in found.collect()}
    assert sorted(found) == list(range(500)) and learned.rows == 500
    rest = data - data.mean(axis=0)
    variances, vectors = np.linalg.eigh(rest.T @ rest / 500)
    want = (rest @ vectors / np.sqrt(variances))[:, ::-1][:, :5]
    got = np.array([found[i] for i in range(500)])
    assert np.allclose(np.abs(got), np.abs(want), atol=1e-8)
    assert np.allclose(got.T @ got / 500, np.eye(5), atol=1e-9)
    assert np.allclose(learned.explained, variances[::-1] / variances.sum())


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 3, [[1.0, 5.0], [2.0, 5.0]]])
def test_tables_without_variance_give_zeros(spark, vectors):
    df = spark.createDataFrame([(1, "x", v) for v in vectors], SCHEMA)
    found, learned = whitened(df, "v")
    rows = sorted(r["whitened"] for r in found.select("whitened").collect())
    if vectors[:1] == [[1.0, 5.0]]:
        assert [abs(x) for row in rows for x in row] == [1.0, 0.0, 1.0, 0.0] and learned.explained == [1.0, 0.0]
    else:
        assert rows == [[0.0, 0.0] for v in vectors if v]
    assert identity_error(found, "whitened", learned.axes.shape[1]) == (1.0 if rows else 0.0)


def test_figures_of_stored_vectors(spark, tmp_path):
    rng = np.random.default_rng(5)
    data = rng.normal(size=(300, 10)).astype(np.float32)
    rows = [(i, row.tolist()) for i, row in enumerate(data)] + [(999, None)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    steps = np.floor(1024 * data.astype(np.float64)).astype(int) + 100_000
    deviation = ((300 * steps - steps.sum(axis=0)) ** 2).sum(axis=1)
    found = whitened_vectors(spark, str(tmp_path)).collect()
    assert sorted((r["vec_id"], r["component"]) for r in found) == [(i, c) for i in range(300) for c in range(1, 9)]
    assert all(r["deviation"] == deviation[r["vec_id"]] and r["n"] == 300 for r in found)
    assert all(r["identity_error"] < 1e-9 for r in found)
