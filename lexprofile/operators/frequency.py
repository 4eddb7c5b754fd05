"""Counting words and letters, for a whole corpus or per group.

Each function takes a DataFrame with a raw ``text`` column plus optional
grouping columns (``keys``) and returns one row per group and term with its
``frequency``.  The counts are hash aggregates with a map-side partial
aggregate, so a very frequent term (``the``) is combined within each input
partition before the shuffle and never becomes a hot key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexprofile.functions.text import letters_of, words_of

WORD = "word"
LETTER = "letter"


def word_occurrences(df: DataFrame, keys: Sequence[str] = (), text: str = "text") -> DataFrame:
    """One row per word occurrence: (keys..., word)."""
    return df.select(*keys, F.explode(words_of(text)).alias("word"))


def letter_occurrences(df: DataFrame, keys: Sequence[str] = (), text: str = "text") -> DataFrame:
    """One row per letter occurrence: (keys..., letter)."""
    return df.select(*keys, F.explode(letters_of(text)).alias("letter"))


def word_frequency(df: DataFrame, keys: Sequence[str] = (), text: str = "text") -> DataFrame:
    """(keys..., word, frequency) over the words of ``text``."""
    return (
        word_occurrences(df, keys, text)
        .groupBy(*keys, "word")
        .agg(F.count(F.lit(1)).alias("frequency"))
    )


def letter_frequency(df: DataFrame, keys: Sequence[str] = (), text: str = "text") -> DataFrame:
    """(keys..., letter, frequency); letters that never occur get no row."""
    return (
        letter_occurrences(df, keys, text)
        .groupBy(*keys, "letter")
        .agg(F.count(F.lit(1)).alias("frequency"))
    )


def term_frequency(df: DataFrame, keys: Sequence[str] = (), text: str = "text") -> DataFrame:
    """Words and letters in one table: (keys..., unit, term, frequency).

    Two generators over the same input, each followed by its own partial
    aggregate; plain ``explode`` of built-in array functions stays in
    generated code, which is faster than building tagged structs with
    higher-order functions in one pass.
    """
    words = word_frequency(df, keys, text).select(
        *keys, F.lit(WORD).alias("unit"), F.col("word").alias("term"), "frequency"
    )
    letters = letter_frequency(df, keys, text).select(
        *keys, F.lit(LETTER).alias("unit"), F.col("letter").alias("term"), "frequency"
    )
    return words.unionByName(letters)


def unit_sizes(freq: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """(keys..., n, total): distinct terms and occurrences per group."""
    return freq.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.sum("frequency").cast("long").alias("total")
    )
