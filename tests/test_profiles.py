"""Ranking, thresholds and bands on small built inputs, and their properties."""

from __future__ import annotations

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from lexprofile.operators.bands import band_bounds
from lexprofile.operators.profile import band_profile, corpus_sizes, group_sizes, ranked_words
from lexprofile.operators.ranking import in_ranked_parts, rank_small_terms, rank_terms

# (N, popular_max, common_min, common_max, rare_min, band rows popular / common / rare)
THRESHOLDS = [
    (7, 1, 3, 4, 6, (1, 2, 2)),
    (11, 1, 5, 6, 10, (1, 2, 2)),
    (22, 2, 10, 12, 20, (2, 3, 3)),
    (25, 2, 11, 14, 23, (2, 4, 3)),
    (26, 2, 12, 14, 24, (2, 3, 3)),
    (45, 3, 21, 24, 42, (3, 4, 4)),
    (47, 3, 22, 25, 44, (3, 4, 4)),
    (0, 0, 0, 0, 0, (0, 0, 0)),
    (1, 1, 0, 1, 0, (1, 1, 1)),
    (2, 1, 0, 2, 1, (1, 2, 2)),
    (4, 1, 1, 3, 3, (1, 3, 2)),
    (40, 2, 19, 21, 38, (2, 3, 3)),
    (100, 5, 47, 53, 95, (5, 7, 6)),
]


def test_threshold_vectors(spark):
    sizes = spark.createDataFrame([(t[0],) for t in THRESHOLDS], "n long")
    got = {}
    for r in band_bounds(sizes, ["n"], "n").collect():
        got.setdefault(r.n, {})[r.band] = (r.lo, r.hi, r.n_terms)
    for n, pmax, cmin, cmax, rmin, counts in THRESHOLDS:
        assert got[n]["popular"] == (1, pmax, counts[0])
        assert got[n]["common"] == (cmin, cmax, counts[1])
        assert got[n]["rare"] == (rmin, n, counts[2])


def _freq(spark, pairs, keys=()):
    cols = ", ".join([f"{k} string" for k in keys] + ["term string", "frequency long"])
    return spark.createDataFrame(pairs, cols)


def test_rank_ties_alphabetical_and_dense_numbering(spark):
    freq = _freq(spark, [("b", 3), ("a", 3), ("ab", 3), ("c", 1), ("aa", 5), ("z", 1)])
    got = [(r.rank, r.term) for r in rank_terms(freq).orderBy("rank").collect()]
    assert got == [(1, "aa"), (2, "a"), (3, "ab"), (4, "b"), (5, "c"), (6, "z")]


@pytest.fixture
def whole_partitions(spark):
    """Small partitions stay as they are, as large ones do."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_words_alike_in_frequency_and_beginning_are_ranked_in_many_parts(spark, whole_partitions):
    freq = spark.range(20_000).select(F.format_string("same%06d", "id").alias("term"), F.lit(1).alias("frequency"))
    sizes = [r["count"] for r in in_ranked_parts(freq, ["frequency", "term"]).groupBy("_part").count().collect()]
    assert len(sizes) == 8 and max(sizes) < 2 * 20_000 / 8
    ranked = rank_terms(freq)
    assert ranked.count() == 20_000
    assert ranked.where("rank <> cast(substring(term, 5) as int) + 1 or n_terms <> 20000").isEmpty()


def test_distributed_rank_equals_plain_window(spark, whole_partitions):
    # A made-up vocabulary with many ties and two groups.
    rows = [(g, f"{chr(97 + i % 7)}{chr(97 + (i * 3) % 11)}{i}", (i * 7) % 5 + 1) for g in ("x", "y") for i in range(300)]
    freq = spark.createDataFrame(rows, "g string, term string, frequency long").repartition(7)
    a = {(r.g, r.term): r.rank for r in rank_terms(freq, ["g"]).collect()}
    b = {(r.g, r.term): r.rank for r in rank_small_terms(freq, ["g"]).collect()}
    assert a == b
    for g in ("x", "y"):
        assert sorted(v for (k, _), v in a.items() if k == g) == list(range(1, 301))


def _lines(spark, rows):
    return spark.createDataFrame([Row(source=s, text=t) for s, t in rows], "source string, text string")


def test_empty_corpus_gives_zero_sizes_and_no_bands(spark):
    lines = _lines(spark, [])
    assert band_profile(lines).count() == 0
    (row,) = corpus_sizes(lines).collect()
    assert (row.total_words, row.distinct_words, row.total_letters, row.distinct_letters) == (0, 0, 0, 0)


def test_single_term_is_in_every_band(spark):
    got = {(r.unit, r.band, r.term) for r in band_profile(_lines(spark, [("s", "a")])).collect()}
    assert got == {(u, b, "a") for u in ("word", "letter") for b in ("popular", "common", "rare")}


def test_group_without_words_keeps_its_summary_row(spark):
    lines = _lines(spark, [("s", "r2d2")])
    (row,) = group_sizes(lines, ["source"]).collect()
    assert (row.source, row.total_words, row.distinct_words, row.distinct_letters) == ("s", 0, 0, 2)
    letters = [r.term for r in band_profile(lines, ["source"]).where("unit = 'letter' AND band = 'popular'").collect()]
    assert letters == ["d"]


def test_grouped_run_equals_separate_runs_and_null_key_is_a_group(spark):
    rows = [("s", "b a"), ("t", "b b a"), (None, "c"), ("s", "a")]
    grouped = ranked_words(_lines(spark, rows), ["source"])
    top = {r.source: r.word for r in grouped.where("rank = 1").collect()}
    assert top == {"s": "a", "t": "b", None: "c"}
    for key in ("s", "t"):
        alone = ranked_words(_lines(spark, [r for r in rows if r[0] == key]))
        want = {(r.word, r.rank, r.frequency) for r in alone.collect()}
        got = {(r.word, r.rank, r.frequency) for r in grouped.where(F.col("source") == key).collect()}
        assert got == want


def test_repartitioning_changes_nothing(spark):
    rows = [("s", " ".join(f"w{chr(97 + i % 13)} v{chr(97 + i % 5)}" for i in range(k))) for k in range(1, 40)]
    base = {(r.word, r.rank) for r in ranked_words(_lines(spark, rows)).collect()}
    assert len(base) == 18
    shuffled = {(r.word, r.rank) for r in ranked_words(_lines(spark, rows).repartition(5)).collect()}
    assert base == shuffled


def test_long_word_kept_whole_in_tables(spark):
    word = "x" * 101
    got = [r.word for r in ranked_words(_lines(spark, [("s", word)])).collect()]
    assert got == [word]
