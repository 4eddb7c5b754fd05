"""Group spelling variants: words one letter apart, each led to its most frequent form.

Pairs of near words come from finite-state machines.  The minimal acceptor of a
set of words shares all common beginnings and endings.  Composed with a
transducer that makes exactly one edit (a letter inserted, deleted or replaced)
and with itself again, it accepts just the pairs of near words, which are read
off without comparing words one by one.

A vocabulary grows with the corpus, so it is cut into groups that fit one
task.  If two words differ by one edit, either their first halves are equal or
their last halves are.  A group with too many words is therefore split twice,
by its words' next letters and by their last ones, and so on until all groups
are small: each starts its machines in the state that its letters lead to.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexprofile.session import stage_table

LETTERS = r"[A-Za-zÀ-ÿ]+"
GROUP_WORDS = 4_000
# Longer open parts are split too, as the machines are walked by recursion.
GROUP_LETTERS = 200


class Acceptor:
    """Minimal acceptor of a set of words: for each state, whether a word may end there, and its arcs."""

    def __init__(self, words: list[str]) -> None:
        self.ends: list[bool] = []
        self.arcs: list[dict[str, int]] = []
        self._known: dict[tuple, int] = {}
        self._shared: dict[tuple[int, int], list[str]] = {}
        self.start = self._state(sorted(set(words)), 0)

    def _state(self, words: list[str], depth: int) -> int:
        """The state from which the words are accepted whose first ``depth`` letters are read."""
        ends = bool(words) and len(words[0]) == depth
        following: dict[str, list[str]] = {}
        for word in words[ends:]:
            following.setdefault(word[depth], []).append(word)
        arcs = {letter: self._state(part, depth + 1) for letter, part in following.items()}
        key = (ends, *arcs.items())
        if key not in self._known:
            self._known[key] = len(self.ends)
            self.ends.append(ends)
            self.arcs.append(arcs)
        return self._known[key]

    def shared(self, one: int, other: int) -> list[str]:
        """All endings accepted from both states."""
        key = (one, other) if one < other else (other, one)
        if key not in self._shared:
            found = [""] if self.ends[one] and self.ends[other] else []
            others = self.arcs[other]
            for letter, state in self.arcs[one].items():
                if letter in others:
                    found += [letter + rest for rest in self.shared(state, others[letter])]
            self._shared[key] = found
        return self._shared[key]


def one_edit_apart(words: list[str]) -> set[tuple[str, str]]:
    """The pairs that acceptor, one-edit transducer and acceptor accept together.

    Before the edit both acceptors are in the same state.  After it they read
    equal letters.  Of two words of different length the shorter comes first.
    """
    machine = Acceptor(words)
    pairs_from: dict[int, set[tuple[str, str]]] = {}

    def pairs(state: int) -> set[tuple[str, str]]:
        if state in pairs_from:
            return pairs_from[state]
        found, arcs = set(), list(machine.arcs[state].items())
        for i, (letter, after) in enumerate(arcs):
            found.update((letter + a, letter + b) for a, b in pairs(after))
            found.update((rest, letter + rest) for rest in machine.shared(state, after))
            for replaced, other in arcs[:i]:
                found.update((replaced + rest, letter + rest) for rest in machine.shared(other, after))
        pairs_from[state] = found
        return found

    return pairs(machine.start)


def _near_in_groups(groups: Column, length: Column) -> Column:
    """Pairs of near words within each group, of which the first has the group's length."""

    @F.pandas_udf("array<struct<a:string,b:string>>")
    def near(groups: pd.Series, lengths: pd.Series) -> pd.Series:
        return pd.Series(
            [
                [{"a": a, "b": b} for a, b in one_edit_apart(list(words)) if len(a) == length]
                for words, length in zip(groups, lengths, strict=True)
            ]
        )

    return near(groups, length)


def near_words(words: DataFrame) -> DataFrame:
    """(a, b): all pairs of different words of ``words`` (word) that are one edit apart, each pair once.

    Null words are passed over and repeated ones count once.
    """
    length = F.length("word")
    # A word meets those of its own length and those with one letter less.
    rows = words.where("word is not null").distinct().select(
        F.explode(F.array(length, length - 1)).alias("length"),
        F.lit("").alias("before"), F.col("word").alias("open"), F.lit("").alias("after"),
    )
    key = ["length", "before", "after"]
    left = F.col("length") - F.length("before") - F.length("after")
    done = None
    while True:
        rows = stage_table(rows, "near-words")
        groups = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("words")).where("words > 1")
        large = (left > 1) & ((F.col("words") > GROUP_WORDS) | (left > GROUP_LETTERS))
        rows = rows.join(groups.withColumn("large", large), key)
        small = rows.where("not large").select(*key, "open")
        done = small if done is None else done.union(small)
        rows = rows.where("large").withColumn("half", F.floor(left / 2).cast("int"))
        if rows.isEmpty():
            break
        kept = F.length("open") - left + F.col("half")
        by_next = F.struct(
            F.concat("before", F.substring("open", F.lit(1), F.col("half"))).alias("before"),
            F.substring("open", F.col("half") + 1, F.length("open")).alias("open"),
            F.col("after"),
        )
        by_last = F.struct(
            F.col("before"),
            F.substring("open", F.lit(1), kept).alias("open"),
            F.concat(F.substring("open", kept + 1, F.length("open")), "after").alias("after"),
        )
        rows = rows.select("length", F.inline(F.array(by_next, by_last)))
    found = done.groupBy(*key).agg(F.collect_list("open").alias("open")).select(
        "before", "after", F.explode(_near_in_groups(F.col("open"), left)).alias("pair")
    )
    return found.select(
        *(F.concat("before", f"pair.{word}", "after").alias(word) for word in ("a", "b"))
    ).distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): follow ``forms`` (word, form) to the last; twice as far in every pass."""
    reached = stage_table(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = reached.join(further, "root", "left")
        if joined.where("next is not null").isEmpty():
            return reached
        reached = stage_table(joined.select("word", F.coalesce("next", "root").alias("root")), "word-roots")


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """(word, n): runs of letters up to U+00FF in all texts; only A-Z become small letters."""
    runs = F.explode(F.regexp_extract_all(F.col(text), F.lit(LETTERS), F.lit(0))).alias("word")
    small = F.translate("word", ascii_uppercase, ascii_lowercase)
    return docs.select(runs).groupBy("word").count().groupBy(small.alias("word")).agg(F.sum("count").alias("n"))


def spelling_variants(
    docs: DataFrame, text: str = "text", least_letters: int = 6, least_count: int = 5, times: int = 5
) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word with enough letters and occurrences.

    ``n_near`` counts the other words one edit away.  ``form`` is the most
    frequent of them, the first in code-point order among equals, if it occurs
    at least ``times`` as often as the word, else null; ``form_n`` is its count.
    ``root`` is the last word reached by following forms, the word itself
    without one.  Null and empty texts have no words, and no words give no rows.
    """
    counted = word_counts(docs, text).where(
        (F.length("word") >= least_letters) & (F.col("n") >= least_count)
    )
    words = stage_table(counted, "frequent-words")
    pairs = near_words(words.select("word"))
    both = pairs.union(pairs.select("b", "a")).toDF("word", "near")
    best = F.min(F.struct((-F.col("near_n")).alias("minus_n"), F.col("near").alias("form")))
    near = (
        both.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
        .groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    )
    leads = -F.col("best.minus_n") >= times * F.col("n")
    found = stage_table(
        words.join(near, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(leads, F.col("best.form")).alias("form"), F.when(leads, -F.col("best.minus_n")).alias("form_n"),
        ),
        "word-forms",
    )
    return found.join(_roots(found.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
