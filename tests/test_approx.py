"""Approximate queries checked against exact answers computed in DuckDB, within their bounds."""

from __future__ import annotations

import math

import pytest

from lexprofile.plans import approx
from lexprofile.plans import sql as refsql
from tests.conftest import data_dir, duck

EXACT_BY_VERSION = refsql.with_corpus() + """
SELECT l.version_id, count(DISTINCT w.word) AS n
FROM (SELECT DISTINCT version_id FROM text_lines) l LEFT JOIN words w USING (version_id) GROUP BY l.version_id"""

EXACT_BY_BUCKET = refsql.with_corpus() + """
SELECT o.bucket_id, count(DISTINCT w.word) AS n
FROM (SELECT DISTINCT version_id FROM text_lines) l JOIN text_objects o USING (version_id)
LEFT JOIN words w ON w.version_id = l.version_id GROUP BY o.bucket_id"""

EXACT_FREQ = refsql.with_corpus() + "\nSELECT word, count(*) AS f FROM words GROUP BY word"

EXACT_LENGTHS = "WITH " + refsql.LINES_CTE + """
SELECT o.bucket_id, length(l.text) AS n FROM lines l JOIN text_objects o USING (version_id) WHERE l.text IS NOT NULL"""


def _within(est: int, exact: int) -> bool:
    return abs(est - exact) <= max(0.05 * exact, 2)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_by_version_within_bound(spark, scale):
    folder = data_dir(scale)
    exact = dict(duck(folder).sql(EXACT_BY_VERSION).fetchall())
    got = {r.version_id: r.distinct_words_est for r in approx.approx_distinct_words_by_version(spark, folder).collect()}
    assert set(got) == set(exact)
    assert all(_within(got[v], exact[v]) for v in exact)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_by_bucket_within_bound(spark, scale):
    folder = data_dir(scale)
    exact = dict(duck(folder).sql(EXACT_BY_BUCKET).fetchall())
    got = {r.bucket_id: r.distinct_words_est for r in approx.approx_distinct_words_by_bucket(spark, folder).collect()}
    assert set(got) == set(exact)
    assert all(_within(got[b], exact[b]) for b in exact)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_frequent_words_bounds(spark, scale):
    folder = data_dir(scale)
    exact = dict(duck(folder).sql(EXACT_FREQ).fetchall())
    total = sum(exact.values())
    got = {r.word: r.frequency_est for r in approx.approx_frequent_words(spark, folder).collect()}
    must = {w for w, f in exact.items() if f >= 0.001 * total}
    assert must <= set(got)
    assert all(exact[w] >= 0.0009 * total for w in got)
    assert all(abs(got[w] - exact[w]) <= 0.0001 * total for w in got)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_line_length_quantiles_rank_error(spark, scale):
    folder = data_dir(scale)
    lengths: dict[int, list[int]] = {}
    for b, n in duck(folder).sql(EXACT_LENGTHS).fetchall():
        lengths.setdefault(b, []).append(n)
    rows = approx.approx_line_length_quantiles(spark, folder).collect()
    assert {r.bucket_id for r in rows} == set(lengths)
    for r in rows:
        xs = sorted(lengths[r.bucket_id])
        n = len(xs)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks, (r.bucket_id, q, v)
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9
