"""How words are used and written: set phrases and likely misspellings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexprofile.functions.text import is_word, lower_text, strip_bom, tokens_of
from lexprofile.operators.bands import band_filter
from lexprofile.operators.profile import ranked_words
from lexprofile.plans import sql
from lexprofile.session import stage_table
from lexprofile.sources.tables import block_of, in_blocks, read_lines


def word_pairs(lines: DataFrame) -> DataFrame:
    """(first_word, second_word) for every two words that follow each other in a version's text.

    ``lines`` has version_id, line_no, line_id and text; copies of a line count
    once.  The last token of a line comes before the first of the next line that
    has any.  A token that is not a word keeps its place, so its neighbours are
    no pair.  Lines are put in order within blocks of a version; the tokens at
    the borders of the blocks are paired on their own.
    """

    def with_tokens(lines: DataFrame) -> DataFrame:
        tokens = tokens_of(lower_text(strip_bom("text"))).alias("tokens")
        return lines.select("version_id", "block", "line_no", "line_id", tokens).where(F.size("tokens") > 0)

    block = Window.partitionBy("version_id", "block").orderBy("line_no", "line_id")
    before = F.lag(F.element_at("tokens", -1)).over(block)
    follow = with_tokens(in_blocks(lines)).select("tokens", before.alias("before"))
    joined = follow.select(F.when(F.col("before").isNull(), F.col("tokens")).otherwise(F.concat(F.array("before"), "tokens")).alias("t"))
    within = joined.select(
        F.explode(F.arrays_zip(F.col("t").alias("first_word"), F.slice("t", F.lit(2), F.size("t")).alias("second_word")))
    ).select("col.*")

    place = F.struct("line_no", "line_id")
    borders = with_tokens(lines.withColumn("block", block_of("line_no"))).groupBy("version_id", "block").agg(
        F.min_by(F.col("tokens")[0], place).alias("first"), F.max_by(F.element_at("tokens", -1), place).alias("last")
    )
    across = borders.select(
        F.lag("last").over(Window.partitionBy("version_id").orderBy("block")).alias("first_word"),
        F.col("first").alias("second_word"),
    )
    return within.unionByName(across).where(is_word("first_word") & is_word("second_word"))


def word_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """(first_word, second_word, frequency, association) of all pairs of words that follow each other.

    ``association`` is 1 when the two words only occur together, in this order.
    """
    lines = read_lines(spark, folder, ("line_id", "version_id", "line_no", "text"), dedupe=False)
    pairs = stage_table(
        word_pairs(lines).groupBy("first_word", "second_word").agg(F.count(F.lit(1)).alias("frequency")), "word-pairs"
    )
    begins = pairs.groupBy("first_word").agg(F.sum("frequency").alias("_begins"))
    ends = pairs.groupBy("second_word").agg(F.sum("frequency").alias("_ends"))
    association = 2 * F.col("frequency") / (F.col("_begins") + F.col("_ends"))
    return pairs.join(begins, "first_word").join(ends, "second_word").select(
        "first_word", "second_word", "frequency", association.alias("association")
    )


def _shortened(word: str) -> Column:
    """Hashes of a word and of all that is left of it without one letter.

    Two words that are close have one of these in common.
    """
    parts = F.transform(
        F.sequence(F.lit(0), F.length(word)),
        lambda i: F.xxhash64(F.concat(F.substring(word, F.lit(1), i), F.substring(word, i + 2, F.length(word)))),
    )
    return F.explode(F.array_distinct(parts))


def _is_swapped(a: str, b: str) -> Column:
    """Whether ``b`` is ``a`` with two adjacent letters swapped."""

    def swapped(i: Column) -> Column:
        one = F.lit(1)
        return F.concat(
            F.substring(a, one, i - 1), F.substring(a, i + 1, one), F.substring(a, i, one), F.substring(a, i + 2, F.length(a))
        )

    places = F.slice(F.sequence(F.lit(0), F.length(a)), 2, F.length(a) - 1)
    return (F.length(a) == F.length(b)) & F.exists(places, lambda i: swapped(i) == F.col(b))


def misspelling_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """(word, frequency, suggestion, suggestion_frequency): the popular word that a rarer one may stand for.

    Words are close when adding, leaving out or replacing one letter, or
    swapping two adjacent ones, turns one into the other.  The best-ranked
    close popular word is suggested.
    """
    ranked = stage_table(ranked_words(read_lines(spark, folder, ("line_id", "text"))), "ranked-words")
    popular = ranked.where(band_filter("popular")).select(
        F.col("word").alias("suggestion"), F.col("frequency").alias("suggestion_frequency"), "rank",
        _shortened("word").alias("part"),
    )
    others = ranked.where(~band_filter("popular")).select("word", "frequency", _shortened("word").alias("part"))
    near = F.levenshtein("word", "suggestion", 1) >= 0
    best = F.min(F.struct("rank", "suggestion", "suggestion_frequency")).alias("best")
    found = others.join(popular, "part").where(near | _is_swapped("word", "suggestion"))
    return found.groupBy("word", "frequency").agg(best).select(
        "word", "frequency", "best.suggestion", "best.suggestion_frequency"
    )


# Reference SQL (DuckDB).

WORD_COLLOCATIONS_SQL = sql.with_corpus() + """,
ordered AS (SELECT token AS first_word, lead(token) OVER (PARTITION BY t.version_id ORDER BY line_no, line_id, pos) AS second_word
            FROM tokens t JOIN lines USING (line_id)),
pairs AS (SELECT first_word, second_word, count(*) AS frequency FROM ordered
          WHERE regexp_full_match(first_word, '[a-z]+') AND regexp_full_match(second_word, '[a-z]+') GROUP BY ALL)
SELECT first_word, second_word, frequency,
       2 * frequency / (sum(frequency) OVER (PARTITION BY first_word) + sum(frequency) OVER (PARTITION BY second_word)) AS association
FROM pairs"""

MISSPELLING_CANDIDATES_SQL = sql.with_corpus(sql.ranked_cte("r", "(SELECT word AS term FROM words)")) + """,
parts AS (SELECT term, frequency, rank, rank <= (n + 19) // 20 AS popular,
                 unnest(list_transform(range(0, length(term) + 1), lambda i: term[1:i] || term[i + 2:])) AS part FROM r),
near AS (SELECT DISTINCT o.term AS word, o.frequency, p.term AS suggestion, p.frequency AS suggestion_frequency, p.rank
         FROM parts o JOIN parts p USING (part) WHERE p.popular AND NOT o.popular)
SELECT word, any_value(frequency) AS frequency, arg_min(suggestion, rank) AS suggestion,
       arg_min(suggestion_frequency, rank) AS suggestion_frequency
FROM near WHERE damerau_levenshtein(word, suggestion) = 1 GROUP BY word"""
