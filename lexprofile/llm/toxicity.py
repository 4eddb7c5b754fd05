"""Toxic passages by maximum-scoring segments, calibrated with extreme values.

Labelled documents give every word and word beginning its log-odds between
toxic and clean texts, with a Dirichlet prior from the overall frequency so
that rare ones need evidence.  Significant log-odds are a word's score, less a
constant that makes every other word cost something.  A linear scan then finds every maximal segment of a
text, a passage whose score cannot be raised by making it longer or shorter.

In clean text the best segment's score follows an extreme-value distribution,
which tells how many passages as good as a given one a clean text of the same
length would hold.  Passages expected less than ``SIGNIFICANT`` times are
reported; their evidence sums to that of the document, and a logistic curve
fitted on the labelled documents turns it into a probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexprofile.llm.words import text_bytes
from lexprofile.session import stage_table

SAMPLE_ROWS = 20_000
PRIOR_WORDS = 10_000.0
LEAST_Z = 4.0
# A scored token comes before so many different words of toxic texts: copies of one text don't count.
LEAST_CONTEXTS = 5
DRIFT = 1.0
SIGNIFICANT = 0.05
REMEMBERED = 500_000
PASSAGES = "start int, end int, score double, evidence double"
# Small ASCII letters stay, capitals become small, other ASCII characters separate words.
FOLDED = bytes(c | 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def folded_words(data: bytes) -> list[bytes]:
    return data.translate(FOLDED).split()


def tokens_of(word: bytes) -> set[bytes]:
    """The word and its beginnings, which catch inflected and compound forms."""
    return {word, word[:6], word[:4]}


class WordScores(dict):
    """Score of a word: that of its longest token with one, else 0, less ``DRIFT``."""

    def __init__(self, tokens: dict[bytes, float]) -> None:
        super().__init__()
        self.tokens = tokens

    def __missing__(self, word: bytes) -> float:
        if len(self) >= REMEMBERED:
            self.clear()
        known = [self.tokens[t] for t in (word, word[:6], word[:4]) if t in self.tokens]
        self[word] = score = (known[0] if known else 0.0) - DRIFT
        return score


def maximal_segments(scores: list[float]) -> list[tuple[int, int, float]]:
    """All maximal segments (start, end, score) of a sequence of scores, end exclusive.

    Each candidate remembers the running total before and after it.  A new one
    joins back to the nearest earlier candidate that began lower, if
    everything up to now then ends higher.  Candidates also remember which one
    that was for them: none in between can matter to a later search, so the
    time is in proportion to the length.
    """
    found: list[tuple[int, int, float, float, int]] = []
    totals = [0.0, *accumulate(scores)]
    for i, score in enumerate(scores):
        if score <= 0:
            continue
        start, low, high = i, totals[i], totals[i + 1]
        lower = len(found) - 1
        while lower >= 0:
            began, _, total, reached, before = found[lower]
            if total < low:
                if reached >= high:
                    break
                start, low = began, total
                del found[lower:]
            lower = before
        found.append((start, i + 1, low, high, lower))
    return [(start, end, high - low) for start, end, low, high, _ in found]


@dataclass
class ToxicityModel:
    """Word scores, the extreme-value parameters of clean text and the logistic curve."""

    tokens: dict[bytes, float]
    decay: float = 1.0
    rate: float = 1.0
    base: float = 0.0
    slope: float = 1.0

    def __post_init__(self) -> None:
        self.scores = WordScores(self.tokens)

    def segments(self, data: bytes) -> tuple[int, list[tuple[int, int, float]]]:
        """Number of words and maximal segments of a text in UTF-8."""
        scores = list(map(self.scores.__getitem__, folded_words(data)))
        return len(scores), maximal_segments(scores)

    def passages(self, data: bytes) -> list[tuple[int, int, float, float]]:
        """Significant passages (start word, end word, score, evidence) of a text in UTF-8."""
        n, segments = self.segments(data)
        chance = math.log(self.rate * max(1, n))
        return [
            (start, end, score, self.decay * score - chance)
            for start, end, score in segments
            if self.decay * score - chance > -math.log(SIGNIFICANT)
        ]


def _token_scores(sample: DataFrame) -> tuple[dict[bytes, float], float]:
    """Log-odds of significant tokens, and the decay of segment scores in clean text."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table: dict[bytes, list[int]] = {}
        for batch in batches:
            for data, toxic in zip(batch["data"], batch["toxic"], strict=True):
                words = folded_words(data)
                for word, following in zip(words, [*words[1:], b""], strict=False):
                    for token in tokens_of(word):
                        row = table.setdefault(token, [0, 0, 0])
                        row[toxic] += 1
                        row[2] |= toxic << crc32(following) % 63
        clean, toxic, contexts = zip(*table.values(), strict=True) if table else ((), (), ())
        yield pd.DataFrame({"token": list(table), "toxic": toxic, "clean": clean, "contexts": contexts})

    counts = stage_table(
        sample.mapInPandas(count, "token binary, toxic long, clean long, contexts long")
        .groupBy("token")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"), F.bit_or("contexts").alias("contexts")),
        "toxicity-counts",
    )
    total = counts.agg(F.sum("toxic"), F.sum("clean")).first()
    if not total[0] or not total[1]:
        return {}, 1.0
    toxic, clean = map(float, total)
    prior = PRIOR_WORDS * (F.col("toxic") + F.col("clean")) / (toxic + clean)
    in_toxic, in_clean = F.col("toxic") + prior, F.col("clean") + prior
    odds = F.log(in_toxic / (toxic + PRIOR_WORDS - in_toxic)) - F.log(
        in_clean / (clean + PRIOR_WORDS - in_clean)
    )
    known = (
        counts.where(F.bit_count("contexts") >= LEAST_CONTEXTS)
        .select("token", odds.alias("odds"), (in_clean / (clean + PRIOR_WORDS)).alias("share"),
                (1 / in_toxic + 1 / in_clean).alias("variance"))
        .where((F.abs("odds") >= LEAST_Z * F.sqrt("variance")) & (F.abs("odds") > DRIFT))
        .collect()
    )
    tokens = {bytes(r["token"]): r["odds"] for r in known}
    score = np.array([r["odds"] - DRIFT for r in known] + [-DRIFT])
    share = np.array([r["share"] for r in known])
    share = np.append(share, max(0, 1 - share.sum()))
    low, high = 0.0, 50.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if share @ np.exp(middle * score) < 1 else (low, middle)
    return tokens, max(low, 1e-3)


def fit_toxicity(docs: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id") -> ToxicityModel:
    """Learn from ``labels`` (``doc_id``, ``toxic`` 0 or 1) and the texts they belong to.

    Uses at most ``SAMPLE_ROWS`` labels, chosen by a hash of the id; that also
    bounds the words that can be scored.  Rows without a label or id are not
    used.  Without labels of both kinds no word has a score.
    """
    chosen = (
        labels.where("toxic in (0, 1)")
        .select(F.col(doc_id).alias("_id"), F.col("toxic").cast("long").alias("toxic"))
        .where("_id is not null")
        .orderBy(F.xxhash64("_id"), "_id")
        .limit(SAMPLE_ROWS)
    )
    sample = stage_table(
        docs.select(F.col(doc_id).alias("_id"), text_bytes(text).alias("data"))
        .join(F.broadcast(chosen), "_id")
        .select("data", "toxic"),
        "toxicity-sample",
    )
    model = ToxicityModel(*_token_scores(sample))

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(n, len(segments)) for n, segments in map(model.segments, batch["data"])]
            yield pd.DataFrame(found, columns=["words", "segments"], dtype="int64").assign(toxic=batch["toxic"])

    clean = (
        sample.mapInPandas(measure, "words long, segments long, toxic long")
        .where("toxic = 0")
        .agg(F.sum("words"), F.sum("segments"))
        .first()
    )
    model.rate = ((clean[1] or 0) + 1) / ((clean[0] or 0) + 1)
    rows = sample.select("toxic", evidence(passages(F.col("data"), model)).alias("x")).toPandas()
    model.base, model.slope = _logistic(rows["x"].to_numpy(), rows["toxic"].to_numpy())
    return model


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of a logistic curve, by Newton steps with a weak pull towards 0."""
    design = np.stack([np.ones(len(x)), x], axis=1)
    weights, pull = np.zeros(2), 0.1 * np.eye(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        slope = design.T @ (y - p) - pull @ weights
        weights = weights + np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + pull, slope)
    return float(weights[0]), float(weights[1])


def passages(data: Column, model: ToxicityModel) -> Column:
    """Array of the significant toxic passages of a text in UTF-8."""

    @F.pandas_udf(f"array<struct<{PASSAGES.replace(' ', ':')}>>".replace(",:", ","))
    def find(texts: pd.Series) -> pd.Series:
        names = ("start", "end", "score", "evidence")
        return texts.map(lambda t: [dict(zip(names, p, strict=True)) for p in model.passages(t)])

    return find(data)


def evidence(found: Column) -> Column:
    """Logarithm of the sum of a text's passages' evidence, from 0 for none."""
    return F.log1p(F.aggregate(found, F.lit(0.0), lambda total, p: total + p["evidence"]))


def with_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``passages`` and ``toxicity``, the probability that a document is toxic.

    Passages are word positions.  Null and empty texts have none and get the
    probability of a text without passages.
    """
    found = docs.drop("passages", "toxicity").withColumn("passages", passages(text_bytes(text), model))
    return found.withColumn(
        "toxicity", 1 / (1 + F.exp(-(model.base + model.slope * evidence(F.col("passages")))))
    )
