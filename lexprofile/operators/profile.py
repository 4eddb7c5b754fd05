"""Whole profiles: ranked words and letters, their bands and summary figures.

These compose the counting, ranking and banding operators for a DataFrame of
text with optional grouping keys.  With no keys the result is one corpus
profile; with keys (version, bucket, day, source ...) every group is profiled
as if it were alone, in the same distributed run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexprofile.operators.bands import band_bounds, cut_bands, threshold_columns
from lexprofile.operators.frequency import (
    LETTER,
    WORD,
    letter_frequency,
    term_frequency,
    word_frequency,
)
from lexprofile.operators.ranking import null_safe_join, rank_small_terms, rank_terms


def ranked_words(df: DataFrame, keys: Sequence[str] = (), text: str = "text") -> DataFrame:
    """(keys..., rank, word, frequency, n_terms) with exact distributed ranks."""
    return rank_terms(word_frequency(df, keys, text), keys, term="word")


def ranked_letters(df: DataFrame, keys: Sequence[str] = (), text: str = "text") -> DataFrame:
    """(keys..., rank, letter, frequency, n_terms); at most 26 rows per group."""
    return rank_small_terms(letter_frequency(df, keys, text), keys, term="letter")


def ranked_terms(df: DataFrame, keys: Sequence[str] = (), text: str = "text") -> DataFrame:
    """Both rankings in one table: (keys..., unit, term, frequency, rank, n_terms)."""
    freq = term_frequency(df, keys, text)
    return rank_terms(freq, [*keys, "unit"], term="term")


def band_profile(df: DataFrame, keys: Sequence[str] = (), text: str = "text") -> DataFrame:
    """(keys..., unit, band, rank, term, frequency): the six bands of every group."""
    ranked = ranked_terms(df, keys, text)
    return cut_bands(ranked).select(*keys, "unit", "band", "rank", "term", "frequency")


def corpus_sizes(df: DataFrame, text: str = "text") -> DataFrame:
    """One row: total_words, distinct_words, total_letters, distinct_letters.

    Global aggregates always return one row, so an empty corpus gives zeros.
    """
    w = word_frequency(df, (), text).agg(
        F.count(F.lit(1)).alias("distinct_words"),
        F.coalesce(F.sum("frequency"), F.lit(0)).cast("long").alias("total_words"),
    )
    letters = letter_frequency(df, (), text).agg(
        F.count(F.lit(1)).alias("distinct_letters"),
        F.coalesce(F.sum("frequency"), F.lit(0)).cast("long").alias("total_letters"),
    )
    # Two one-row tables: joining them on a constant is a one-row broadcast.
    return w.withColumn("_k", F.lit(1)).join(
        F.broadcast(letters.withColumn("_k", F.lit(1))), "_k"
    ).drop("_k")


def group_sizes(
    df: DataFrame, keys: Sequence[str], groups: DataFrame | None = None, text: str = "text"
) -> DataFrame:
    """Per group: total_words, distinct_words, total_letters, distinct_letters.

    ``groups`` lists the groups to report (for example every stored version,
    including those without lines); by default the groups present in ``df``.
    Groups without words or letters get zeros.
    """
    keys = list(keys)
    w = word_frequency(df, keys, text).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("distinct_words"),
        F.sum("frequency").cast("long").alias("total_words"),
    )
    letters = letter_frequency(df, keys, text).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("distinct_letters"),
        F.sum("frequency").cast("long").alias("total_letters"),
    )
    if groups is None:
        groups = df.select(*keys).distinct()
    out = null_safe_join(groups, w, keys, "left")
    out = null_safe_join(out, letters, keys, "left")
    return out.select(
        *keys,
        *[
            F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
            for c in ("total_words", "distinct_words", "total_letters", "distinct_letters")
        ],
    )


def with_thresholds(sizes: DataFrame) -> DataFrame:
    """Add word_* and letter_* cut points from distinct_words / distinct_letters."""
    return sizes.select(
        "*",
        *threshold_columns("distinct_words", "word_"),
        *threshold_columns("distinct_letters", "letter_"),
    )


def unit_band_bounds(sizes: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """(keys..., unit, band, lo, hi, n_terms) from a sizes table."""
    keys = list(keys)
    per_unit = sizes.select(
        *keys,
        F.inline(
            F.array(
                F.struct(F.lit(WORD).alias("unit"), F.col("distinct_words").alias("n")),
                F.struct(F.lit(LETTER).alias("unit"), F.col("distinct_letters").alias("n")),
            )
        ),
    )
    return band_bounds(per_unit, [*keys, "unit"], "n")
