"""Line-level views of the tokenizer: tokens, words, letter runs and letter counts.

These expose what the profiler counts, line by line, so a reader can check
the tokenizer on real text.  They are narrow transformations of the
de-duplicated lines (one ``explode`` each); letters are counted within
their row, so removing repeated lines is the only shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexprofile.functions.text import (
    is_word,
    letter_runs_of,
    letters_of,
    lower_text,
    strip_bom,
    tokens_of,
    words_of,
)
from lexprofile.plans import sql
from lexprofile.sources.tables import read_lines


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_lines(spark, folder, ("line_id", "text"))


def line_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """(line_id, pos, token, is_word): every non-empty token of every line."""
    toks = _lines(spark, folder).select(
        "line_id", F.posexplode(tokens_of(lower_text(strip_bom("text")))).alias("p", "token")
    )
    return toks.select(
        "line_id", (F.col("p") + 1).cast("long").alias("pos"), "token", is_word("token").alias("is_word")
    )


def line_words(spark: SparkSession, folder: str) -> DataFrame:
    """(line_id, pos, word): the kept words of every line, numbered from 1."""
    words = _lines(spark, folder).select("line_id", F.posexplode(words_of("text")).alias("p", "word"))
    return words.select("line_id", (F.col("p") + 1).cast("long").alias("pos"), "word")


def letter_runs(spark: SparkSession, folder: str) -> DataFrame:
    """(line_id, pos, run): maximal runs of a-z of every line, numbered from 1."""
    runs = _lines(spark, folder).select("line_id", F.posexplode(letter_runs_of("text")).alias("p", "run"))
    return runs.select("line_id", (F.col("p") + 1).cast("long").alias("pos"), "run")


def line_letter_counts(spark: SparkSession, folder: str) -> DataFrame:
    """(line_id, letter, frequency): how often each letter occurs in each line."""
    found = _lines(spark, folder).select("line_id", letters_of("text").alias("letters"))
    each = found.select("line_id", "letters", F.explode(F.array_distinct("letters")).alias("letter"))
    rest = F.array_remove("letters", F.col("letter"))
    return each.select("line_id", "letter", (F.size("letters") - F.size(rest)).cast("long").alias("frequency"))


LINE_TOKENS_SQL = (
    sql.with_corpus()
    + "\nSELECT line_id, pos, token, regexp_full_match(token, '[a-z]+') AS is_word FROM tokens"
)

LINE_WORDS_SQL = (
    sql.with_corpus()
    + "\nSELECT line_id, row_number() OVER (PARTITION BY line_id ORDER BY pos) AS pos, word FROM words"
)

LETTER_RUNS_SQL = (
    sql.with_corpus()
    + "\nSELECT line_id, generate_subscripts(r, 1) AS pos, unnest(r) AS run FROM ("
    + "SELECT line_id, regexp_extract_all("
    + sql.lower("text")
    + ", '[a-z]+') AS r FROM lines)"
)

LINE_LETTER_COUNTS_SQL = (
    sql.with_corpus() + "\nSELECT line_id, letter, count(*) AS frequency FROM letters GROUP BY line_id, letter"
)
