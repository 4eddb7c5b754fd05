"""Corpus-wide profile of the delivered lines.

The corpus is every distinct line of ``text_lines`` (a line delivered more
than once counts once).  These jobs count and rank its words and letters,
compute the report's summary figures and cut the popular, common and rare
bands.  Each function takes the Spark session and the folder holding the
tables and returns a lazy DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexprofile.operators.bands import band_filter, cut_bands, threshold_columns
from lexprofile.operators.frequency import letter_frequency, word_frequency
from lexprofile.operators.profile import (
    corpus_sizes,
    ranked_letters,
    ranked_terms,
    ranked_words,
    unit_band_bounds,
)
from lexprofile.plans import sql
from lexprofile.sources.tables import read_lines


def corpus_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct lines of the corpus: (line_id, text)."""
    return read_lines(spark, folder, ("line_id", "text"))


def word_frequency_table(spark: SparkSession, folder: str) -> DataFrame:
    """How often each word occurs in the corpus: (word, frequency)."""
    return word_frequency(corpus_lines(spark, folder))


def letter_frequency_table(spark: SparkSession, folder: str) -> DataFrame:
    """How often each letter a-z occurs in the raw text: (letter, frequency)."""
    return letter_frequency(corpus_lines(spark, folder))


def word_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct word ranked 1..N: (rank, word, frequency)."""
    return ranked_words(corpus_lines(spark, folder)).select("rank", "word", "frequency")


def letter_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Every occurring letter ranked 1..N: (rank, letter, frequency)."""
    return ranked_letters(corpus_lines(spark, folder)).select("rank", "letter", "frequency")


def _word_band(spark: SparkSession, folder: str, band: str) -> DataFrame:
    ranked = ranked_words(corpus_lines(spark, folder))
    return ranked.where(band_filter(band)).select("rank", "word", "frequency")


def _letter_band(spark: SparkSession, folder: str, band: str, rare_cap=None) -> DataFrame:
    ranked = ranked_letters(corpus_lines(spark, folder))
    return ranked.where(band_filter(band, rare_cap=rare_cap)).select("rank", "letter", "frequency")


def popular_words(spark: SparkSession, folder: str) -> DataFrame:
    """Words ranked 1..ceil(N/20)."""
    return _word_band(spark, folder, "popular")


def common_words(spark: SparkSession, folder: str) -> DataFrame:
    """Words ranked floor(19N/40)..ceil(21N/40)."""
    return _word_band(spark, folder, "common")


def rare_words(spark: SparkSession, folder: str) -> DataFrame:
    """Words ranked floor(19N/20)..N."""
    return _word_band(spark, folder, "rare")


def popular_letters(spark: SparkSession, folder: str) -> DataFrame:
    return _letter_band(spark, folder, "popular")


def common_letters(spark: SparkSession, folder: str) -> DataFrame:
    return _letter_band(spark, folder, "common")


def rare_letters(spark: SparkSession, folder: str) -> DataFrame:
    return _letter_band(spark, folder, "rare")


def rare_letters_capped(spark: SparkSession, folder: str) -> DataFrame:
    """Rare letters as the original job printed them: also cut at the distinct word count.

    The distinct word count is a one-row aggregate joined to the at most 26
    ranked letters (a one-row broadcast).
    """
    lines = corpus_lines(spark, folder)
    distinct_words = word_frequency(lines).agg(F.count(F.lit(1)).alias("_w"))
    ranked = ranked_letters(lines).withColumn("_k", F.lit(1)).join(
        F.broadcast(distinct_words.withColumn("_k", F.lit(1))), "_k"
    )
    return ranked.where(band_filter("rare", rare_cap=F.col("_w"))).select(
        "rank", "letter", "frequency"
    )


def corpus_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row of report statistics: totals, distinct counts and cut points."""
    sizes = corpus_sizes(corpus_lines(spark, folder))
    return sizes.select(
        "total_words",
        "distinct_words",
        "total_letters",
        "distinct_letters",
        *threshold_columns("distinct_words", "word_"),
        *threshold_columns("distinct_letters", "letter_"),
    )


def corpus_band_profile(spark: SparkSession, folder: str) -> DataFrame:
    """All six bands, words and letters: (unit, band, rank, term, frequency)."""
    ranked = ranked_terms(corpus_lines(spark, folder))
    return cut_bands(ranked).select("unit", "band", "rank", "term", "frequency")


def band_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Bounds and term counts of the six corpus bands: (unit, band, lo, hi, n_terms)."""
    return unit_band_bounds(corpus_sizes(corpus_lines(spark, folder)))


# Reference SQL (DuckDB) for the queries above.

_RANKED = sql.with_corpus(
    sql.ranked_cte("wr", "(SELECT word AS term FROM words)"),
    sql.ranked_cte("lr", "(SELECT letter AS term FROM letters)"),
)

WORD_FREQUENCY_SQL = sql.with_corpus() + "\nSELECT word, count(*) AS frequency FROM words GROUP BY word"

LETTER_FREQUENCY_SQL = (
    sql.with_corpus() + "\nSELECT letter, count(*) AS frequency FROM letters GROUP BY letter"
)

WORD_RANK_SQL = _RANKED + "\nSELECT rank, term AS word, frequency FROM wr"

LETTER_RANK_SQL = _RANKED + "\nSELECT rank, term AS letter, frequency FROM lr"

_BANDS = sql.band_where()

POPULAR_WORDS_SQL = _RANKED + f"\nSELECT rank, term AS word, frequency FROM wr WHERE {_BANDS['popular']}"
COMMON_WORDS_SQL = _RANKED + f"\nSELECT rank, term AS word, frequency FROM wr WHERE {_BANDS['common']}"
RARE_WORDS_SQL = _RANKED + f"\nSELECT rank, term AS word, frequency FROM wr WHERE {_BANDS['rare']}"
POPULAR_LETTERS_SQL = _RANKED + f"\nSELECT rank, term AS letter, frequency FROM lr WHERE {_BANDS['popular']}"
COMMON_LETTERS_SQL = _RANKED + f"\nSELECT rank, term AS letter, frequency FROM lr WHERE {_BANDS['common']}"
RARE_LETTERS_SQL = _RANKED + f"\nSELECT rank, term AS letter, frequency FROM lr WHERE {_BANDS['rare']}"
RARE_LETTERS_CAPPED_SQL = (
    _RANKED
    + "\nSELECT rank, term AS letter, frequency FROM lr"
    + "\nWHERE rank BETWEEN greatest((19 * n) // 20, 1) AND least(n, (SELECT count(*) FROM wr))"
)

_SIZES = """sizes AS (
  SELECT (SELECT count(*) FROM wr) AS nw, (SELECT coalesce(sum(frequency), 0) FROM wr)::BIGINT AS tw,
         (SELECT count(*) FROM lr) AS nl, (SELECT coalesce(sum(frequency), 0) FROM lr)::BIGINT AS tl)"""

CORPUS_SUMMARY_SQL = (
    _RANKED
    + ",\n"
    + _SIZES
    + """
SELECT tw AS total_words, nw AS distinct_words, tl AS total_letters, nl AS distinct_letters,
       (nw + 19) // 20 AS word_popular_max, (19 * nw) // 40 AS word_common_min,
       (21 * nw + 39) // 40 AS word_common_max, (19 * nw) // 20 AS word_rare_min,
       (nl + 19) // 20 AS letter_popular_max, (19 * nl) // 40 AS letter_common_min,
       (21 * nl + 39) // 40 AS letter_common_max, (19 * nl) // 20 AS letter_rare_min
FROM sizes"""
)

CORPUS_BAND_PROFILE_SQL = (
    sql.with_corpus(
        sql.ranked_cte(
            "r",
            "(SELECT 'word' AS unit, word AS term FROM words UNION ALL "
            "SELECT 'letter', letter FROM letters)",
            "unit",
        )
    )
    + "\n"
    + sql.bands_union("r", "unit, {band} AS band, rank, term, frequency")
)

BAND_SIZES_SQL = (
    _RANKED
    + ",\n"
    + _SIZES
    + """,
u AS (SELECT 'word' AS unit, nw AS n FROM sizes UNION ALL SELECT 'letter', nl FROM sizes),
b AS (SELECT unit, 'popular' AS band, 1 AS lo, (n + 19) // 20 AS hi FROM u
      UNION ALL SELECT unit, 'common', (19 * n) // 40, (21 * n + 39) // 40 FROM u
      UNION ALL SELECT unit, 'rare', (19 * n) // 20, n FROM u)
SELECT unit, band, lo, hi, greatest(hi - greatest(lo, 1) + 1, 0) AS n_terms FROM b"""
)
