"""Passages that repeat within or across documents, found by a count-min prefilter.

A window is a fixed number of consecutive words.  Every word that lies in a
window found at least twice anywhere can be removed.

Counting all windows of a large collection exactly would move more data than
the texts themselves, so a sketch first finds out which can repeat at all.
Each window is known by its least gram, the shorter run of words inside it
with the smallest hash.  Equal windows have equal least grams at different
places, and neighbouring windows mostly share theirs, so about a twelfth as
many grams as words need counting.  Each partition counts them in the cells of
a count-min sketch and the partitions' sketches are added up.  A gram counts
as often as its emptiest cell says, which can be too often but never too
rarely: every window that repeats has a gram estimated to repeat.  Only windows
with such grams are then grouped exactly, by 128-bit hashes.

Equal texts are looked at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexprofile.llm.columns import CARRIED, carried, restored
from lexprofile.llm.words import text_bytes
from lexprofile.session import stage_table

GRAM = 12
CELL_BITS = 48
REMEMBERED = 500_000
ROWS_AT_ONCE = 200_000
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)


class WordHashes(dict):
    """The 64-bit hash of a word, kept for the words seen lately."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


HASHES = WordHashes()


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of each value over all 64."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def run_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` neighbouring values, from running sums."""
    if len(values) < length:
        return np.empty(0, dtype=np.uint64)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(values * _powers(INVERSE, len(values)))])
    return mixed((sums[length:] - sums[:-length]) * _powers(BASE, len(sums) - length))


def _sliding(best: Callable, x: np.ndarray, width: int) -> np.ndarray:
    """``best`` (minimum or maximum) of every ``width`` neighbouring values."""
    span = 1
    while 2 * span <= width:
        x = best(x[:-span], x[span:])
        span *= 2
    return best(x[: len(x) - width + span], x[width - span :])


def least_grams(values: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The least gram of every window, and the grams at each place where one is the least."""
    if len(values) < window:
        return np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.uint64)
    grams, width = run_hashes(values, GRAM), window - GRAM + 1
    least = _sliding(np.minimum, grams, width)
    edge = np.zeros(width - 1, dtype=np.uint64)
    highest = _sliding(np.maximum, np.concatenate([edge, least, edge]), width)
    return least, grams[highest == grams]


def _values(data: bytes) -> np.ndarray:
    words = data.split()
    return np.fromiter(map(HASHES.__getitem__, words), dtype=np.uint64, count=len(words))


def _outlines(text: Column, window: int) -> Column:
    @F.pandas_udf("n_words long, words_sha256 string, grams array<long>")
    def outline(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for data in texts:
            grams = least_grams(_values(data), window)[1]
            words = data.split()
            rows.append((len(words), sha256(b" ".join(words)).hexdigest(), grams.view(np.int64)))
        return pd.DataFrame(rows, columns=["n_words", "words_sha256", "grams"])

    return outline(text)


def _estimated_repeats(grams: DataFrame) -> DataFrame:
    """The rows of ``grams`` (``gram``) whose count-min estimate is at least 2.

    The sketch is a table with one row for each cell in use; its two rows of
    cells are addressed by different bits of a gram's hash.  Full cells are
    stored before they are joined: Spark only splits the partition of a hot
    cell when both sides of a join come straight from a shuffle.
    """
    for shift in (0, 64 - CELL_BITS):
        grams = grams.withColumn("cell", F.shiftright("gram", shift).bitwiseAND(F.lit((1 << CELL_BITS) - 1)))
        full = stage_table(grams.groupBy("cell").count().where("count > 1").select("cell"), "repeat-cells")
        grams = grams.join(full, "cell", "left_semi").drop("cell")
    return grams


def _windows(texts: DataFrame, window: int) -> DataFrame:
    """(text_no, at, high, low): place and hash of each window whose least gram is in ``grams``."""

    def list_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, rows = [], 0
        for batch in batches:
            for no, data, grams in zip(batch["text_no"], batch["data"], batch["grams"], strict=True):
                values = _values(data)
                at = np.flatnonzero(np.isin(least_grams(values, window)[0], np.asarray(grams).view(np.uint64)))
                high, low = run_hashes(values, window)[at], run_hashes(mixed(values), window)[at]
                found.append((np.full(len(at), no), at, high.view(np.int64), low.view(np.int64)))
                rows += len(at)
                if rows > ROWS_AT_ONCE:
                    yield _frame(found)
                    found, rows = [], 0
        if found:
            yield _frame(found)

    return texts.mapInPandas(list_windows, "text_no long, at int, high long, low long")


def _frame(found: list[tuple[np.ndarray, ...]]) -> pd.DataFrame:
    columns = map(np.concatenate, zip(*found, strict=True))
    return pd.DataFrame(dict(zip(("text_no", "at", "high", "low"), columns, strict=True)))


def _kept(data: Column, starts: Column, window: int) -> Column:
    @F.pandas_udf("n_removed long, kept_text string")
    def cut(texts: pd.Series, starts: pd.Series) -> pd.DataFrame:
        rows = []
        for data, at in zip(texts, starts, strict=True):
            words = data.split()
            change = np.zeros(len(words) + 1, dtype=np.int64)
            np.add.at(change, at, 1)
            np.add.at(change, np.asarray(at) + window, -1)
            keep = np.cumsum(change[:-1]) == 0
            kept = b" ".join(w for w, k in zip(words, keep.tolist(), strict=True) if k)
            rows.append((len(words) - int(keep.sum()), kept.decode()))
        return pd.DataFrame(rows, columns=["n_removed", "kept_text"])

    return cut(data, starts)


def repeated_passages(docs: DataFrame, text: str = "text", window: int = 35) -> DataFrame:
    """Replace ``text`` by what is left of it without the words of repeated windows.

    Adds ``n_words``, ``n_removed``, ``kept_text``, the words left joined by
    one space, and ``words_sha256``, the digest of all words joined so.  Where
    nothing is removed ``kept_text`` is null, so that unchanged texts need not
    be moved.  Windows are judged on the input.  Null and short texts have no
    windows and lose nothing; an empty table stays empty.
    """
    data = text_bytes(text)
    keys = {"key_a": F.xxhash64(data), "key_b": F.xxhash64(F.lit(1), data)}
    rows = stage_table(
        docs.select(
            carried(docs, without=text),
            *(key.alias(name) for name, key in keys.items()),
            F.monotonically_increasing_id().alias("text_no"),
            _outlines(data, window).alias("outline"),
        ).select(CARRIED, *keys, "text_no", "outline.*"),
        "text-outlines",
    )
    texts = rows.where(F.size("grams") > 0).groupBy(*keys).agg(F.min("text_no").alias("text_no"), F.count("*").alias("copies"))
    first = rows.join(texts.select("text_no"), "text_no", "left_semi")
    repeats = _estimated_repeats(first.select("text_no", F.explode("grams").alias("gram")))
    suspects = repeats.groupBy("text_no").agg(F.collect_set("gram").alias("grams"))
    suspects = stage_table(first.select(*keys, "text_no").join(suspects, "text_no"), "repeat-grams")
    found = stage_table(
        docs.select(data.alias("data")).withColumns({"key_a": F.xxhash64("data"), "key_b": F.xxhash64(F.lit(1), "data")})
        .join(suspects.hint("shuffle_hash"), [*keys])
        .dropDuplicates(["text_no"]),
        "repeat-suspects",
    )
    windows = _windows(found.select("text_no", "data", "grams"), window)
    twice = stage_table(
        windows.groupBy("high", "low").count().where("count > 1").select("high", "low"), "repeat-windows"
    )
    starts = windows.join(twice, ["high", "low"], "left_semi").groupBy("text_no").agg(F.collect_list("at").alias("starts"))
    cut = (
        found.select("text_no", "data")
        .join(starts, "text_no")
        .select("text_no", _kept(F.col("data"), F.col("starts"), window).alias("cut"))
        .select("text_no", "cut.*")
    )
    changed = stage_table(
        texts.join(cut, "text_no", "left").where("copies > 1 or n_removed > 0").drop("text_no"), "changed-texts"
    )
    whole = F.col("copies") > 1
    return restored(
        rows.join(changed, [*keys], "left")
        .withColumn("n_removed", F.when(whole, F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0))))
        .withColumn("kept_text", F.when(whole, "").otherwise(F.col("kept_text"))),
        ["n_words", "n_removed", "kept_text", "words_sha256"],
    )
