"""Operators on whole tables: mixing, sharding, URL rules, quality and vector search."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lexprofile.llm.mixing import mixed
from lexprofile.llm.neighbours import encoded, estimated, nearest_neighbours
from lexprofile.llm.quality import repeated_words, with_quality
from lexprofile.llm.sharding import permuted, shuffled_shards
from lexprofile.llm.url_filter import UrlRule, judged, mined_rules


def water_levels(sizes: list[int], weights: list[int], cap: int) -> list[float]:
    """Targets by handing out what is left, by weight, until no source is over its limit."""
    targets, open_ = [0.0] * len(sizes), set(range(len(sizes)))
    left = float(sum(sizes))
    while open_:
        level = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if level * weights[i] > cap * sizes[i]}
        if not full:
            for i in open_:
                targets[i] = level * weights[i]
            break
        for i in full:
            targets[i] = cap * sizes[i]
            left -= targets[i]
        open_ -= full
    return targets


def test_mix_reaches_targets(spark):
    random.seed(2)
    rows = [
        (i, random.choice(["a", "b", "b", "b", "c", None]), random.randint(0, 9)) for i in range(4000)
    ] + [(9000, "tiny", 5), (9001, "empty", 0), (9002, "empty", None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, n int")
    # Columns whose names the operator uses itself.
    docs = docs.withColumn("cut", F.lit(1)).withColumn("key", F.lit("k")).withColumn("target", F.lit("old"))
    taken = mixed(docs, F.col("n"), ["doc_id"], weights=(1, 2, 3)).collect()
    assert len(taken) == len(rows) and taken[0]["cut"] == 1 and taken[0]["key"] == "k"
    names = ["a", "b", "c", "empty", "tiny", None]
    sizes = [sum(r[2] or 0 for r in rows if r[1] == s) for s in names]
    for name, size, target in zip(names, sizes, water_levels(sizes, [1, 2, 3, 1, 2, 3], 3), strict=True):
        own = [r for r in taken if r["source"] == name]
        assert all(r["source_size"] == size and math.isclose(r["target"], target) for r in own)
        assert max(r["copies"] for r in own) <= 3
        assert abs(sum((r["n"] or 0) * r["copies"] for r in own) - target) <= 9
    again = mixed(docs.repartition(7), F.col("n"), ["doc_id"], weights=(1, 2, 3)).collect()
    assert {(r["doc_id"], r["copies"]) for r in again} == {(r["doc_id"], r["copies"]) for r in taken}


def test_mix_of_nothing(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, n int")
    assert mixed(docs, F.col("n"), ["doc_id"]).count() == 0


@pytest.mark.parametrize("n", [1, 2, 3, 5, 64, 1000, 4097])
def test_permutation_is_a_bijection(n):
    places = permuted(np.arange(n), n, seed=3)
    assert sorted(places) == list(range(n))
    if n > 60:
        assert (places != permuted(np.arange(n), n, seed=4)).any()


def test_shards_differ_by_one_row(spark):
    rows = [(i % 900 or None, "x") for i in range(1003)]
    df = spark.createDataFrame(rows, "id long, slot string")
    placed = shuffled_shards(df, 7, ["id"]).collect()
    sizes = [sorted(r["slot"] for r in placed if r["shard"] == s) for s in range(7)]
    assert all(slots == list(range(len(slots))) for slots in sizes)
    assert {len(slots) for slots in sizes} <= {143, 144}
    again = shuffled_shards(df.repartition(5), 7, ["id"]).collect()
    assert {(r["id"], r["shard"], r["slot"]) for r in again} == {(r["id"], r["shard"], r["slot"]) for r in placed}
    assert shuffled_shards(df.limit(0), 7, ["id"]).count() == 0


RULES = [UrlRule("allow", "org", "/"), UrlRule("block", "bad.org", "/x"), UrlRule("block", "com", "/spam/")]


def test_written_rules_and_mined_rules(spark):
    urls = [
        ("http://a.Bad.ORG/x/1?q", "a.bad.org", "/x/1", "bad.org/x", "block"),
        ("http://bad.org/y#f", "bad.org", "/y", "org/", "allow"),
        ("http://notbad.org/x", "notbad.org", "/x", "org/", "allow"),
        ("http://x.org", "x.org", "", None, "allow"),
        ("u?a://b/c://d", "b", "/c://d", None, "allow"),
        ("no scheme", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        ("http://y.net/spam/7", "y.net", "/spam/7", None, "block"),
    ]
    known = [(f"http://s{i}.com/spam/{i}", f"s{i}.com", f"/spam/{i}", "com/spam/", "block") for i in range(30)]
    known += [(f"http://s{i}.org/news/{i}", f"s{i}.org", f"/news/{i}", "org/", "allow") for i in range(30)]
    pages = spark.createDataFrame([(u[0], 1) for u in urls + known], "url string, mined int")
    found = judged(pages, RULES).collect()
    want = {tuple(u) for u in urls + known}
    assert {(r["url"], r["host"], r["path"], r["rule"], r["verdict"]) for r in found} == want
    assert len(found) == len(urls + known) and found[0]["mined"] == 1
    assert judged(pages.limit(0), RULES).count() == 0


def test_every_page_of_a_host_counts_for_its_rule(spark):
    words = ["".join(w) for w in itertools.product("abcdef", repeat=3)]
    urls = [f"http://shop.com/spam/{i}" for i in range(100)] + [f"http://{w}.org/{w}" for w in words]
    pages = spark.createDataFrame([(u,) for u in [*urls, "http://shop.net/7"]], "url string")
    found = judged(pages, RULES).where("url = 'http://shop.net/7'").first()
    assert (found["rule"], found["verdict"], found["confidence"]) == (None, "block", 1.0)


def test_pages_with_long_titles_give_rules(spark):
    words = ["".join(w) for w in itertools.product("abcdef", repeat=3)]
    title = "-".join(words[:40])
    urls = [f"http://shop.com/spam/{title}-{w}x" for w in words] + [f"http://{w}.org/{title}" for w in words]
    pages = spark.createDataFrame([(u,) for u in [*urls, "http://shop.net/7"]], "url string")
    found = judged(pages, RULES).where("url = 'http://shop.net/7'").first()
    assert (found["rule"], found["verdict"], found["confidence"]) == (None, "block", 1.0)


def test_tokens_that_always_come_together_stand_for_each_other(spark):
    urls = [f"http://s{i}.com/spam/one-two-{'red' if i % 2 else 'blue'}" for i in range(60)]
    urls += [f"http://s{i}.org/news/one-{i}" for i in range(60)]
    pages = spark.createDataFrame([(u,) for u in [*urls, "http://y.net/two", "http://y.net/one"]], "url string")
    found = {r["url"]: r for r in judged(pages, RULES).where("rule is null").collect()}
    assert (found["http://y.net/two"]["verdict"], found["http://y.net/two"]["confidence"]) == ("block", 1.0)
    assert (found["http://y.net/one"]["verdict"], found["http://y.net/one"]["confidence"]) == ("allow", None)


def test_mined_rules_match_brute_force(spark):
    rng = random.Random(8)
    rows = []
    for _ in range(400):
        tokens = sorted(rng.sample("abcdefg", rng.randint(1, 6)))
        sure = "a" in tokens and "c" in tokens or "e" not in tokens
        rows.append((tokens, "block" if sure and rng.random() < 0.97 else "allow"))
    rules = {}
    for size in range(1, 7):
        for needs in itertools.combinations("abcdefg", size):
            verdicts = [v for tokens, v in rows if set(needs) <= set(tokens)]
            for verdict in ("allow", "block"):
                fits = verdicts.count(verdict)
                parts = [c for (p, v), (c, _) in rules.items() if v == verdict and set(p) < set(needs)]
                if fits >= 8 and fits / len(verdicts) >= max(0.7, *parts, 0) and fits / len(verdicts) not in parts:
                    rules[needs, verdict] = (fits / len(verdicts), fits / 400)
    found = mined_rules(spark.createDataFrame(rows, "tokens array<string>, verdict string"), 0.02, 0.7).collect()
    assert {(tuple(r["needs"]), r["mined"]): (r["confidence"], r["support"]) for r in found} == rules
    assert len(found) == len(rules) and max(len(r["needs"]) for r in found) > 2


def test_repeated_words_counts_covered_words():
    rng = random.Random(4)
    for _ in range(200):
        words = [rng.choice([b"a", b"b", b"c"]) for _ in range(rng.randint(0, 25))]
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        covered = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
        assert repeated_words(words) == len(covered)


def test_quality_rules_agree_on_poor_texts(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(3000)]
    good = [" ".join(rng.choices(words, k=120)) + "." for _ in range(300)]
    poor = ["$$ ".join(rng.choices(words, k=120)) for _ in range(30)]
    odd = [None, "", "word", "same words here " * 60]
    texts = spark.createDataFrame(list(enumerate(good + poor + odd)), "doc_id long, text string")
    found = {r["doc_id"]: r for r in with_quality(texts).collect()}
    assert all(found[i]["kept"] for i in range(300))
    assert not any(found[i]["kept"] or found[i]["base_failed"] for i in range(300, 330))
    assert all(found[i]["base_failed"] and not found[i]["kept"] for i in range(330, 334))
    assert with_quality(texts.limit(0)).count() == 0


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(6)
    centers = rng.normal(size=(4, 24))
    vectors = (centers[rng.integers(0, 4, 600)] + 0.4 * rng.normal(size=(600, 24))).astype(np.float32)
    vectors[100:140] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(700, None), (710, []), (720, [0.0] * 24), (730, [float("nan")] * 24), (740, [None] * 24), (750, [1.0, 2.0])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = nearest_neighbours(df, df.where("vec_id % 10 = 0"), k=5).collect()
    exact = vectors.astype(float)
    lengths = np.sqrt((exact**2).sum(axis=1))
    want = set()
    for q in range(0, 600, 10):
        scores = (exact * exact[q]).sum(axis=1) / (lengths * lengths[q])
        scores[q] = -2
        best = np.lexsort((np.arange(600), -scores))[:5]
        want |= {(q, rank, int(v)) for rank, v in enumerate(best, 1)}
    got = {(r["query_id"], r["rank"], r["vec_id"]) for r in found}
    assert len(got & want) >= 0.98 * len(want) and len(found) == len(want)
    assert nearest_neighbours(df.limit(0), df).count() == 0


def test_one_bit_estimates_stay_within_bounds():
    rng = np.random.default_rng(7)
    units = rng.normal(size=(500, 64))
    units /= np.linalg.norm(units, axis=1)[:, None]
    center = units.mean(axis=0)
    guess, error = estimated(units[:50], encoded(units, center), center)
    exact = units[:50] @ units.T
    assert (np.abs(guess - exact) <= error).mean() > 0.999
    # The bounds rule out most vectors that are far from being the fifth nearest.
    assert (guess + error >= np.sort(exact, axis=1)[:, -6:-5]).mean() < 0.1
