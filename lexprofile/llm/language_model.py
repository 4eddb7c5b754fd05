"""Probability of texts under a log-bilinear neural language model.

The model predicts the next token from the four before it.  Each token belongs
to one of ``CLASSES`` classes: the most frequent tokens have one of their own,
others share one with tokens of the same ending.  A class has a learned vector.
The vectors before a token, each turned by a matrix for its distance, add up to
a prediction, and its inner products with all classes' vectors, normalised, are
the probabilities of the next class.  Within a class, tokens have their share
of its occurrences, less what is set aside for tokens never seen.

Training is noise-contrastive: the model learns to tell real tokens from random
ones, which takes no normalisation.  Every task trains on the texts that it
reads, all from the same start, and the results are averaged.

Token counts are a Spark table that grows with the corpus.  Tasks hold only the
``KNOWN_TOKENS`` most frequent ones; other tokens of a text are joined with the table.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexprofile.llm.columns import carried, restored
from lexprofile.llm.words import text_bytes
from lexprofile.session import stage_table

CLASSES = 256
OWN_CLASS = 128
KNOWN_TOKENS = 50_000
BEFORE = 4
SIZE = 16
NOISE = 32
BATCH = 1024
# Rows of class probabilities worked on together, few enough for a processor's cache.
CACHED = 128
# A token lowers a later class's log odds by at most this much, so that a product of all stays above zero.
LEAST = -20.0
RATE = 0.05
# Texts are taken together up to so many tokens, and counted up to so many different ones.
BLOCK = 100_000
COUNTED = 500_000
# No word is empty, so this stands for the end of a text.
END = b""
END_CLASS = 0
OTHER = CLASSES - 1


@dataclass
class Block:
    """Some texts' tokens: the ``rare`` ones and where they are, and for all the row of ``known`` and the class."""

    lengths: np.ndarray
    rows: np.ndarray
    classes: np.ndarray
    rare: list[bytes]
    rare_at: np.ndarray

    @property
    def starts(self) -> np.ndarray:
        return np.cumsum(self.lengths) - self.lengths

    def rare_by_text(self) -> list[list[bytes]]:
        ends = np.searchsorted(self.rare_at, np.cumsum(self.lengths)).tolist()
        return [self.rare[a:b] for a, b in zip([0, *ends], ends, strict=False)]


@dataclass
class Vocabulary:
    """What tasks know of the tokens; logarithms are to base 10.

    ``known`` has a row for each frequent token: its class, log count and log
    share of its class.  ``endings`` gives the class of other tokens by their
    last two bytes.  ``unseen`` is each class's log share of new tokens.
    """

    known: dict[bytes, int]
    class_of: np.ndarray
    log_count: np.ndarray
    log_share: np.ndarray
    endings: dict[bytes, int]
    unseen: np.ndarray
    frequency: np.ndarray
    log_total: float

    def blocks(self, texts: Iterable[bytes]) -> Iterator[Block]:
        """Texts taken together in blocks; tokens that are not ``known`` get row -1."""
        tokens: list[bytes] = []
        lengths: list[int] = []
        for text in texts:
            words = text.lower().split()
            tokens += words
            tokens.append(END)
            lengths.append(len(words) + 1)
            if len(tokens) >= BLOCK:
                yield self._numbered(tokens, lengths)
                tokens, lengths = [], []
        if lengths:
            yield self._numbered(tokens, lengths)

    def _numbered(self, tokens: list[bytes], lengths: list[int]) -> Block:
        rows = np.fromiter(map(self.known.get, tokens, repeat(-1)), dtype=np.int32, count=len(tokens))
        classes, rare_at = self.class_of[rows], np.flatnonzero(rows < 0)
        rare = [tokens[i] for i in rare_at.tolist()]
        endings = [token[-2:] for token in rare]
        classes[rare_at] = np.fromiter(map(self.endings.get, endings, repeat(OTHER)), dtype=np.int16, count=len(rare))
        return Block(np.array(lengths), rows, classes, rare, rare_at)


def _contexts(block: Block) -> np.ndarray:
    """Classes of the tokens before each token, the nearest first; before a text there are ends."""
    place = np.arange(len(block.classes)) - np.repeat(block.starts, block.lengths)
    context = np.zeros((BEFORE, len(place)), dtype=np.int16)
    for i in range(BEFORE):
        context[i, i + 1 :] = block.classes[: max(0, len(place) - i - 1)]
        context[i, place <= i] = END_CLASS
    return context


def _summed_by(ids: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """For each line of class ``ids``, the sum of ``rows`` for every class."""
    places = (ids + np.arange(len(ids), dtype=np.int16)[:, None] * CLASSES).ravel()
    counts = np.bincount(places, minlength=len(ids) * CLASSES)
    found = np.flatnonzero(counts)
    first = (np.cumsum(counts) - counts)[found]
    total = np.zeros((len(counts), rows.shape[1]), dtype=np.float32)
    total[found] = np.add.reduceat(rows.take(np.argsort(places, kind="stable") % len(rows), axis=0), first, axis=0)
    return total.reshape(len(ids), CLASSES, -1)


@dataclass
class LogBilinearModel:
    """Class vectors, a matrix for each distance, and biases that begin as the classes' log frequencies."""

    frequency: np.ndarray
    vectors: np.ndarray = field(init=False)
    turns: np.ndarray = field(init=False)
    bias: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        rng = np.random.default_rng(0)
        self.vectors = rng.normal(0, 0.3, (CLASSES, SIZE)).astype(np.float32)
        self.turns = rng.normal(0, 0.3 / np.sqrt(SIZE), (BEFORE, SIZE, SIZE)).astype(np.float32)
        self.bias = np.log(self.frequency).astype(np.float32)

    @property
    def weights(self) -> tuple[np.ndarray, ...]:
        return self.vectors, self.turns, self.bias

    def packed(self) -> np.ndarray:
        return np.concatenate([w.ravel() for w in self.weights])

    def unpack(self, packed: np.ndarray) -> None:
        parts = np.split(packed.astype(np.float32), np.cumsum([w.size for w in self.weights])[:-1])
        self.vectors, self.turns, self.bias = (p.reshape(w.shape) for p, w in zip(parts, self.weights, strict=True))

    def predictions(self, context: np.ndarray) -> np.ndarray:
        turned = self.vectors @ self.turns
        return sum(turned[i].take(context[i], axis=0) for i in range(BEFORE))

    def log_probabilities(self, context: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """Log to base 10 of each token's class given those before it.

        Scores are sums over the distances, so their exponentials are products:
        one table for each distance has all factors, and no token needs
        exponentials of its own.
        """
        added = self.vectors @ self.turns @ self.vectors.T
        added = np.maximum(added - added.max(axis=2, keepdims=True), LEAST)
        bias = self.bias - self.bias.max()
        own = bias[classes] + sum(added[i][context[i], classes] for i in range(BEFORE))
        factors, total = np.exp(added), np.empty(len(classes))
        factors[0] *= np.exp(bias)
        for start in range(0, len(classes), CACHED):
            part = slice(start, start + CACHED)
            first, *others = (factor.take(at, axis=0) for factor, at in zip(factors, context[:, part], strict=True))
            for other in others[:-1]:
                first *= other
            total[part] = np.einsum("ij,ij->i", first, others[-1])
        return (own - np.log(total)) / np.log(10)

    def train(self, blocks: Iterable[tuple[np.ndarray, np.ndarray]]) -> int:
        """One pass over blocks of (contexts, classes), in random order within each; returns the number of tokens."""
        rng, tokens = np.random.default_rng(1), 0
        squares = [np.full(w.shape, 1e-6, dtype=np.float32) for w in self.weights]
        for context, classes in blocks:
            tokens += len(classes)
            order = rng.permutation(len(classes))
            for start in range(0, len(order), BATCH):
                chosen = order[start : start + BATCH]
                noise = rng.choice(CLASSES, NOISE, p=self.frequency)
                changes = self._gradient(context.take(chosen, axis=1), classes.take(chosen), noise)
                for weight, change, square in zip(self.weights, changes, squares, strict=True):
                    square += change * change
                    weight += RATE * change / np.sqrt(square)
        return tokens

    def _gradient(self, context: np.ndarray, real: np.ndarray, noise: np.ndarray) -> tuple[np.ndarray, ...]:
        """How the chance to tell real from random tokens grows with each weight."""
        expected = np.log(NOISE * self.frequency).astype(np.float32)
        guess = self.predictions(context)
        of_real, of_noise = self.vectors.take(real, axis=0), self.vectors[noise]
        real_odds = (guess * of_real).sum(axis=1) + (self.bias - expected)[real]
        noise_odds = guess @ of_noise.T + (self.bias - expected)[noise]
        missed = 1 / (1 + np.exp(np.clip(real_odds, -30, 30)))[:, None]
        fooled = -1 / (1 + np.exp(np.clip(-noise_odds, -30, 30)))
        to_guess = missed * of_real + fooled @ of_noise
        with_bias = _summed_by(real[None], np.hstack([missed * guess, missed]))[0]
        np.add.at(with_bias, noise, np.hstack([fooled.T @ guess, fooled.sum(axis=0)[:, None]]))
        summed = _summed_by(context, to_guess)
        vectors = with_bias[:, :-1] + (summed @ self.turns.transpose(0, 2, 1)).sum(axis=0)
        return vectors / len(real), self.vectors.T @ summed / len(real), with_bias[:, -1] / len(real)


def token_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """(token, n) of all texts: their words with A-Z as small letters, and one end for each text."""

    def table(counts: Counter[bytes]) -> pd.DataFrame:
        return pd.DataFrame({"token": list(counts), "n": list(counts.values())})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for data in batch["data"]:
                counts.update(data.lower().split())
                counts[END] += 1
                if len(counts) >= COUNTED:
                    yield table(counts)
                    counts.clear()
        yield table(counts)

    counted = docs.select(text_bytes(text).alias("data")).mapInPandas(count, "token binary, n long")
    return counted.groupBy("token").agg(F.sum("n").alias("n"))


@dataclass
class LanguageModel:
    """A trained model with the table of token counts that it needs for rare tokens."""

    vocabulary: Vocabulary
    classes: LogBilinearModel
    # (token, count_gain, share_gain): what a rare token adds over one never seen.
    rare: DataFrame
    train_tokens: int


def _vocabulary(counts: DataFrame) -> tuple[Vocabulary, DataFrame, int]:
    total = counts.agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("types")).first()
    n = total["n"] or 0
    first = [F.desc("n"), "token"]
    top = counts.orderBy(*first).limit(KNOWN_TOKENS).collect()
    own = {END: END_CLASS} | {t: i + 1 for i, t in enumerate([bytes(r["token"]) for r in top if r["token"]][: OWN_CLASS - 1])}
    ending = F.substring("token", -2, 2)
    others = counts.where(~F.col("token").isin(list(own)))
    shared = others.groupBy(ending.alias("ending")).agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "ending")
    endings = {bytes(r["ending"]): OWN_CLASS + i for i, r in enumerate(shared.limit(OTHER - OWN_CLASS).collect())}

    spark = counts.sparkSession
    named = spark.createDataFrame(list(endings.items()), "ending binary, class int")
    classed = others.withColumn("ending", ending).join(F.broadcast(named), "ending", "left").select(
        "token", "n", F.coalesce("class", F.lit(OTHER)).alias("class")
    )
    size, once = np.zeros(CLASSES), np.zeros(CLASSES)
    for row in classed.groupBy("class").agg(F.sum("n").alias("n"), F.count_if(F.col("n") == 1).alias("once")).collect():
        size[row["class"]], once[row["class"]] = row["n"], row["once"]
    # Tokens seen once tell how often the next token is a new one.
    unseen = np.where(np.arange(CLASSES) < OWN_CLASS, 1e-9, (once + 1) / (size + 2))
    for r in top:
        if bytes(r["token"]) in own:
            size[own[bytes(r["token"])]] = r["n"]
    frequency = (size + 1) / (size + 1).sum()
    seen = np.log10((1 - unseen) / np.maximum(size, 1))

    tokens = [bytes(r["token"]) for r in top]
    class_of = np.array([own.get(t, endings.get(t[-2:], OTHER)) for t in tokens] + [OTHER], dtype=np.int16)
    log_count = np.log10(np.array([r["n"] for r in top] + [1], dtype=float))
    vocabulary = Vocabulary(
        dict(zip(tokens, range(len(tokens)), strict=True)), class_of, np.log10(10**log_count + 1),
        np.where(class_of < OWN_CLASS, 0.0, log_count + seen[class_of]), endings, np.log10(unseen), frequency,
        float(np.log10(n + total["types"] + 1)),
    )
    gain = F.get(F.lit((seen - np.log10(unseen)).tolist()), F.col("class"))
    last = top[-1] if len(top) == KNOWN_TOKENS else None
    rest = classed.where(
        F.lit(False) if last is None
        else (F.col("n") < last["n"]) | ((F.col("n") == last["n"]) & (F.col("token") > F.lit(bytes(last["token"]))))
    )
    rare = rest.select("token", F.log10(F.col("n") + 1).alias("count_gain"), (F.log10("n") + gain).alias("share_gain"))
    return vocabulary, stage_table(rare, "rare-tokens"), n


def fit_language_model(docs: DataFrame, text: str = "text") -> LanguageModel:
    """Count the tokens of all texts and train on every one of them.

    Null texts count as empty.  Without any text all tokens are new ones.
    """
    vocabulary, rare, n = _vocabulary(stage_table(token_counts(docs, text), "token-counts"))
    start = LogBilinearModel(vocabulary.frequency)

    def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = LogBilinearModel(vocabulary.frequency)
        texts = (data for batch in batches for data in batch["data"])
        tokens = model.train((_contexts(block), block.classes) for block in vocabulary.blocks(texts))
        yield pd.DataFrame({"tokens": [tokens], "weights": [model.packed().tobytes()]})

    trained = docs.select(text_bytes(text).alias("data")).mapInPandas(train, "tokens long, weights binary")
    summed = (
        trained.where("tokens > 0")
        .rdd.map(lambda r: (r["tokens"], r["tokens"] * np.frombuffer(r["weights"], dtype=np.float32).astype(float)))
        .treeAggregate((0, 0.0), _added, _added)
    )
    if summed[0]:
        start.unpack(summed[1] / summed[0])
    return LanguageModel(vocabulary, start, rare, n)


def _added(a: tuple, b: tuple) -> tuple:
    return a[0] + b[0], a[1] + b[1]


SCORED = "n_tokens long, n_known long, base_score double, score double, rare array<binary>"


def _scores(data: Column, model: LanguageModel) -> Column:
    """Scores of a text as if its rare tokens were new ones, with the list of these."""
    vocabulary, classes_model = model.vocabulary, model.classes

    @F.pandas_udf(SCORED)
    def score(texts: pd.Series) -> pd.DataFrame:
        parts = []
        for block in vocabulary.blocks(texts):
            known, first = block.rows >= 0, block.starts
            base = np.where(known, vocabulary.log_count[block.rows], 0.0) - vocabulary.log_total
            own = np.where(known, vocabulary.log_share[block.rows], vocabulary.unseen[block.classes])
            own += classes_model.log_probabilities(_contexts(block), block.classes)
            parts.append(
                pd.DataFrame(
                    {
                        "n_tokens": block.lengths,
                        "n_known": np.add.reduceat(known.astype(np.int64), first),
                        "base_score": np.add.reduceat(base, first),
                        "score": np.add.reduceat(own, first),
                        "rare": block.rare_by_text(),
                    }
                )
            )
        return pd.concat(parts) if parts else pd.DataFrame(columns=["n_tokens", "n_known", "base_score", "score", "rare"])

    return score(data)


def with_probability(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Replace the text by ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    ``score`` is the log to base 10 of the text's probability, with its end as
    last token; ``base_score`` is that under token counts plus one alone, in
    which all tokens never seen are one.  ``n_known`` counts the tokens seen in
    training.  Null texts count as empty: they only have an end.
    """
    scored = stage_table(
        docs.select(carried(docs, text), _scores(text_bytes(text), model).alias("s"))
        .withColumn("_row", F.monotonically_increasing_id()),
        "text-scores",
    )
    gains = (
        scored.select("_row", F.explode("s.rare").alias("token")).join(model.rare, "token")
        .groupBy("_row")
        .agg(*(F.sum(g).alias(g) for g in ("count_gain", "share_gain")), F.count(F.lit(1)).alias("_found"))
    )

    def plus(name: str, gain: str) -> Column:
        return (F.col(f"s.{name}") + F.coalesce(gain, F.lit(0))).alias(name)

    joined = scored.join(gains, "_row", "left")
    added = [
        F.col("s.n_tokens"), plus("n_known", "_found"), plus("base_score", "count_gain"), plus("score", "share_gain")
    ]
    return restored(joined.select("_input", *added), ["n_tokens", "n_known", "base_score", "score"])
