"""Tokenizer rules: which tokens are words, which characters are letters."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lexprofile.functions import text as tx

# (input, words, letters joined)
CASES = [
    ("Red,green;BLUE", ["red", "green", "blue"], "redgreenblue"),
    ("don't stop", ["stop"], "dontstop"),
    ("well-known snake_case", ["well", "known", "snake", "case"], "wellknownsnakecase"),
    ("r2d2 42 go", ["go"], "rdgo"),
    ("café olé tea", ["tea"], "cafoltea"),
    ("a/b x@y.org", ["org"], "abxyorg"),
    ('(a)[b]{c}"d"!e?f:g', ["a", "b", "c", "d", "e", "f", "g"], "abcdefg"),
    ("one\ttwo\nthree\r\nfour", ["one", "two", "three", "four"], "onetwothreefour"),
    ("ab\xa0cd ef\x0cgh", [], "abcdefgh"),
    ("xyz\x85 ok", ["ok"], "xyzok"),
    ("\u201chi\u201d yes\u2014no", [], "hiyesno"),
    ("İt \N{KELVIN SIGN}ey", ["key"], "itkey"),
    ("... --", [], ""),
    ("", [], ""),
    (None, [], ""),
    ("\ufeffHello world", ["hello", "world"], "helloworld"),
    ("zero\u200bwidth", [], "zerowidth"),
]


@pytest.fixture(scope="module")
def tokenized(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "i int, text string")
    rows = df.select(
        "i",
        tx.words_of("text").alias("words"),
        F.array_join(tx.letters_of("text"), "").alias("letters"),
        F.filter(tx.tokens_of(tx.lower_text(tx.strip_bom("text"))), tx.is_word).alias("split_words"),
    ).collect()
    return {r.i: r for r in rows}


@pytest.mark.parametrize("i", range(len(CASES)), ids=[repr(c[0])[:20] for c in CASES])
def test_words_and_letters(tokenized, i):
    _, words, letters = CASES[i]
    row = tokenized[i]
    assert list(row.words or []) == words
    assert (row.letters or "") == letters


@pytest.mark.parametrize("i", range(len(CASES)), ids=[repr(c[0])[:20] for c in CASES])
def test_single_pass_extractor_equals_split_and_filter(tokenized, i):
    row = tokenized[i]
    assert list(row.words or []) == list(row.split_words or [])


ALPHABET = "abcXYZ '\t\r\n!\"(),-.:;?[]_{}0\u00e9\u2019\xa0\u0130/@"


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=30), min_size=1, max_size=20))
def test_extractor_property(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    rows = df.select(
        tx.words_of("text").alias("a"),
        F.filter(tx.tokens_of(tx.lower_text(tx.strip_bom("text"))), tx.is_word).alias("b"),
    ).collect()
    for r in rows:
        assert list(r.a) == list(r.b)


def test_split_line_breaks(spark):
    df = spark.createDataFrame(
        [("a\r\nb\rc\nd",), ("end\r",), ("",), ("x\r\r",), ("\n",)], "text string"
    )
    got = [r.p for r in df.select(tx.split_line_breaks("text").alias("p")).collect()]
    assert got == [["a", "b", "c", "d"], ["end"], [""], ["x", ""], [""]]


def test_tidy_label(spark):
    df = spark.createDataFrame([(" Poetry ",), ("PROSE",), ("a  \t b",), ("   ",), (None,)], "l string")
    got = [r.c for r in df.select(tx.tidy_label("l").alias("c")).collect()]
    assert got == ["poetry", "prose", "a b", None, None]
