"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from lexprofile.llm import variants
from lexprofile.llm.variants import near_words, one_edit_apart, spelling_variants


def edits(word: str, letters: str) -> set[str]:
    """All words one edit away."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    shorter = {a + b[1:] for a, b in cuts if b}
    return (shorter | {a + x + b for a, b in cuts for x in letters} | {a + x + b[1:] for a, b in cuts if b for x in letters}) - {word}


def made_up_words(count: int, letters: str = "abcé", longest: int = 9) -> list[str]:
    rng = random.Random(3)
    return sorted({"".join(rng.choices(letters, k=rng.randint(1, longest))) for _ in range(count)})


def all_pairs(words: list[str]) -> set[frozenset[str]]:
    return {frozenset((w, v)) for w in words for v in edits(w, "abcé") & set(words)}


def test_composed_machines_accept_exactly_the_near_pairs():
    words = made_up_words(400)
    found = one_edit_apart(words)
    assert {frozenset(pair) for pair in found} == all_pairs(words)
    assert all(len(a) <= len(b) for a, b in found)
    assert one_edit_apart([]) == one_edit_apart([""]) == one_edit_apart(["abc"]) == set()


@pytest.mark.parametrize("group_words,group_letters", [(4000, 200), (50, 200), (1, 200), (4000, 2)])
def test_splitting_groups_loses_no_pair(spark, monkeypatch, group_words, group_letters):
    monkeypatch.setattr(variants, "GROUP_WORDS", group_words)
    monkeypatch.setattr(variants, "GROUP_LETTERS", group_letters)
    words = made_up_words(500)
    long = ["a" * 900 + "b" * 900, "a" * 901 + "b" * 900, "a" * 900 + "c" + "b" * 899]
    df = spark.createDataFrame([(w,) for w in [*words, *words[:9], *long, None]], "word string")
    found = [frozenset(r) for r in near_words(df).collect()]
    assert len(found) == len(set(found))
    assert set(found) == all_pairs(words) | {frozenset(long[:2]), frozenset(long[::2])}


def test_variants_lead_to_their_most_frequent_form(spark):
    texts = ["Colour " * 200, "color " * 20 + "colour\n" * 50, "Colr Über-colr ÜBER", "colors " * 4, None, "", "7!"]
    texts += ["colur " * 5, "street streets " * 6, "trees2trees " * 3]
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, word string")
    found = {r["word"]: tuple(r)[1:] for r in spelling_variants(docs, least_letters=4, least_count=1).collect()}
    assert found == {
        "colour": (None, "colour", 250, 2, None),
        "color": ("colour", "colour", 20, 4, 250),
        "colur": ("colour", "colour", 5, 3, 250),
        "colr": ("color", "colour", 2, 2, 20),
        "colors": ("color", "colour", 4, 1, 20),
        "street": (None, "street", 6, 1, None),
        "streets": (None, "streets", 6, 1, None),
        "trees": (None, "trees", 6, 0, None),
        "Über": (None, "Über", 2, 0, None),
    }
    assert spelling_variants(docs.limit(0)).count() == 0
