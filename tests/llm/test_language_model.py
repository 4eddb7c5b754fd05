"""The language model: counts against a plain version, sums of probabilities, and held-out texts."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from lexprofile.llm import language_model
from lexprofile.llm.language_model import (
    BEFORE,
    CLASSES,
    LogBilinearModel,
    fit_language_model,
    token_counts,
    with_probability,
)

ODD = [None, "", " \n", "Tee\ttee  É é é", "\x0bnew\x0c", "the " * 5000, "x" * 50_000]


def made_up_texts(count: int) -> list[str]:
    """Texts in two made-up languages, with rare words."""
    rng = random.Random(6)
    languages = [["".join(rng.choices(letters, k=4)) for _ in range(300)] for letters in ("abcde", "vwxyz")]
    return [
        " ".join(rng.choice(languages[i % 2]) if rng.random() < 0.9 else str(rng.randrange(10**6)) for _ in range(60))
        for i in range(count)
    ]


def tokens_of(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), b""]


@pytest.mark.parametrize("known", [50_000, 40])
def test_base_scores_match_a_plain_count(spark, monkeypatch, known):
    monkeypatch.setattr(language_model, "KNOWN_TOKENS", known)
    rows = [(i, t, "own") for i, t in enumerate([*made_up_texts(200), *ODD, *ODD])]
    docs = spark.createDataFrame(rows, "id long, text string, score string")
    train = docs.where("id % 3 > 0")
    counts = Counter(t for i, text, _ in rows if i % 3 for t in tokens_of(text))
    assert {bytes(r["token"]): r["n"] for r in token_counts(train).collect()} == counts
    model = fit_language_model(train)
    assert model.train_tokens == counts.total()
    whole = math.log10(counts.total() + len(counts) + 1)
    found = with_probability(docs, model).collect()
    assert len(found) == len(rows)
    for row in found:
        tokens = tokens_of(rows[row["id"]][1])
        assert (row["n_tokens"], row["n_known"]) == (len(tokens), sum(t in counts for t in tokens))
        assert row["base_score"] == pytest.approx(sum(math.log10(counts[t] + 1) - whole for t in tokens), rel=1e-9)
        assert math.isfinite(row["score"]) and row["score"] < 0
    held_out = [r for r in found if r["id"] % 3 == 0 and r["id"] < 200]
    assert sum(r["score"] for r in held_out) > sum(r["base_score"] for r in held_out)


def test_probabilities_of_all_tokens_sum_to_one(spark):
    docs = spark.createDataFrame([(t,) for t in made_up_texts(100)], "text string")
    model = fit_language_model(docs)
    context = np.random.default_rng(2).integers(0, CLASSES, (BEFORE, 1)).repeat(CLASSES, axis=1)
    assert (10 ** model.classes.log_probabilities(context, np.arange(CLASSES))).sum() == pytest.approx(1, abs=1e-5)
    known = model.vocabulary
    shares = 10.0**known.unseen
    np.add.at(shares, known.class_of[:-1], 10 ** known.log_share[:-1])
    assert shares[np.unique(known.class_of[:-1])] == pytest.approx(1, abs=1e-6)


def test_context_lowers_the_surprise():
    rng = np.random.default_rng(3)
    classes = np.where(np.arange(40_000) // 50 % 2, rng.integers(0, 100, 40_000), rng.integers(100, 200, 40_000))
    context = np.stack([np.roll(classes, i + 1) for i in range(BEFORE)])
    frequency = (np.bincount(classes, minlength=CLASSES) + 1) / (len(classes) + CLASSES)
    model = LogBilinearModel(frequency)
    assert model.train([(context[:, :30_000], classes[:30_000])]) == 30_000
    test = slice(30_000, None)
    assert model.log_probabilities(context[:, test], classes[test]).mean() > np.log10(frequency[classes[test]]).mean() + 0.1


def test_without_training_texts_every_token_is_new(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "id long, text string")
    model = fit_language_model(docs.limit(0))
    found = with_probability(docs, model).orderBy("id").collect()
    assert [(r["n_tokens"], r["n_known"], r["base_score"]) for r in found] == [(3, 0, 0.0), (1, 0, 0.0)]
    assert with_probability(docs.limit(0), model).count() == 0
