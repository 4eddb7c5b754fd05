"""Document quality from rules that vote, weighed by their estimated accuracy.

Rules look at simple counts of a document and vote for or against it, or
abstain where the count says little.  Most defects show in several rules, and
their agreement is what tells good rules from poor ones.  ``weak_labels`` estimates from all
documents that pass two fixed limits how far each rule can be trusted, and a document is kept when its
probability of being good is high enough, also if single rules object.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexprofile.llm.weak_labels import fit_votes
from lexprofile.llm.words import text_bytes
from lexprofile.session import stage_table

SPACES = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(65, 91))
SMALL = bytes(range(97, 123))
MARKS = bytes(c for c in range(33, 127) if not chr(c).isalnum())
COUNTS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_lines", "n_capitals", "n_small", "n_marks", "n_exclaimed",
)


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window found at least twice."""
    n = len(words)
    if n < 4:
        return 0
    seen: dict[bytes, int] = {}
    ids = np.fromiter(map(seen.setdefault, words, range(n)), dtype=np.int64, count=n)
    pairs = np.unique(ids[:-1] * n + ids[1:], return_inverse=True)[1]
    _, window, count = np.unique(pairs[:-1] * n + ids[2:], return_inverse=True, return_counts=True)
    covered = np.zeros(n, dtype=bool)
    again = count[window] > 1
    for offset in range(3):
        covered[offset : n - 2 + offset] |= again
    return int(covered.sum())


def counts_of(data: bytes) -> tuple[int, ...]:
    """The ``COUNTS`` of a text in UTF-8."""
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]

    def count(characters: bytes) -> int:
        return len(data) - len(data.translate(None, characters))

    return (
        len(words),
        len(data.decode()) - count(SPACES),
        count(SYMBOLS),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
        count(CAPITALS),
        count(SMALL),
        count(MARKS),
        sum(w.endswith(b"!") for w in words),
    )


def text_counts(text: Column | str) -> Column:
    """Struct of the ``COUNTS`` of a text; all 0 for null text."""

    @F.pandas_udf(", ".join(f"{name} long" for name in COUNTS))
    def count(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(counts_of, texts), columns=COUNTS, dtype="int64")

    return count(text_bytes(text))


def _vote(good: Column, bad: Column) -> Column:
    return F.when(bad, -1).when(good, 1).otherwise(0)


def rule_votes(counts: str) -> list[Column]:
    """The rules' votes on a struct column of ``COUNTS``."""
    n = {name: F.col(f"{counts}.{name}") for name in COUNTS}
    letters = n["n_capitals"] + n["n_small"]
    return [
        _vote(n["n_words"] >= 100, n["n_words"] < 50),
        _vote(
            n["word_chars"].between(3 * n["n_words"], 10 * n["n_words"]) & (n["n_words"] > 0),
            ~n["word_chars"].between(2 * n["n_words"], 15 * n["n_words"]),
        ),
        _vote(50 * n["n_symbols"] < n["n_words"], 10 * n["n_symbols"] > n["n_words"]),
        _vote(100 * n["n_marks"] < 6 * n["word_chars"], 10 * n["n_marks"] > n["word_chars"]),
        _vote(10 * n["n_dup_lines"] < n["n_lines"], 10 * n["n_dup_lines"] > 3 * n["n_lines"]),
        _vote(5 * n["n_repeat_words"] < n["n_words"], 2 * n["n_repeat_words"] > n["n_words"]),
        _vote(5 * n["n_capitals"] < letters, 5 * n["n_capitals"] > 2 * letters),
        _vote(20 * n["n_exclaimed"] < n["n_words"], 5 * n["n_exclaimed"] > n["n_words"]),
    ]


def with_quality(
    docs: DataFrame, text: str = "text", prior_good: float = 0.9, least: float = 0.5
) -> DataFrame:
    """Add ``counts``, ``quality`` (0 to 1), ``base_failed`` and ``kept`` to every document.

    ``base_failed`` marks texts of fewer than 50 words and texts of which over
    half the words lie in repeated three-word windows; they are never kept.
    Others are kept when ``quality`` is at least ``least``.  Null text counts
    as empty.  An empty table stays empty.  The documents are stored once with
    their counts, as both the estimate and the result need them.
    """
    counted = docs.drop("counts", "quality", "base_failed", "kept").withColumn("counts", text_counts(text))
    counted = stage_table(counted, "quality-counts")
    votes = rule_votes("counts")
    failed = (F.col("counts.n_words") < 50) | (
        100 * F.col("counts.n_repeat_words") > 50 * F.col("counts.n_words")
    )
    model = fit_votes(counted.where(~failed), votes, prior_good)
    return (
        counted.withColumn("quality", model.probability(votes))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= least))
    )
