"""Combine votes of noisy labelers into a probability, without labelled data.

Each labeler votes yes (1) or no (-1) on a row or abstains (0).  Expectation
maximisation estimates, from how the labelers agree, how often each of them
votes no on rows that are no (its hits) and on rows that are yes (its false
alarms).  Only counts of different vote patterns matter, at most
``3 ** labelers`` rows, so the estimate runs on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PASSES = 100
# What is assumed of a labeler before its votes are seen, and how many rows that counts for.
HITS, FALSE_ALARMS, ASSUMED_ROWS = 0.2, 0.005, 10


@dataclass
class VoteModel:
    """Log-odds of yes: ``base``, plus a labeler's weight for its yes or no; abstaining adds nothing."""

    base: float
    yes: list[float]
    no: list[float]

    def probability(self, votes: Sequence[Column]) -> Column:
        """Probability of yes given the labelers' votes."""
        total = F.lit(self.base)
        for vote, yes, no in zip(votes, self.yes, self.no, strict=True):
            total += F.when(vote > 0, yes).when(vote < 0, no).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def estimate(table: np.ndarray, rows: np.ndarray, prior_yes: float) -> tuple[VoteModel, np.ndarray]:
    """A model, and the probability of yes of each vote pattern.

    ``table`` has a pattern in each row and a labeler in each column, ``rows``
    counts how often each pattern occurs.
    """
    yes, no = (table > 0).astype(float), (table < 0).astype(float)
    hits, alarms = np.full(table.shape[1], HITS), np.full(table.shape[1], FALSE_ALARMS)
    share = prior_yes
    for _ in range(PASSES):
        base = np.log(share / (1 - share))
        for_yes, for_no = np.log((1 - alarms) / (1 - hits)), np.log(alarms / hits)
        truth = 1 / (1 + np.exp(-(base + yes @ for_yes + no @ for_no)))
        is_yes, is_no = rows * truth, rows * (1 - truth)
        share = (is_yes.sum() + ASSUMED_ROWS * prior_yes) / (rows.sum() + ASSUMED_ROWS)
        hits = (is_no @ no + ASSUMED_ROWS * HITS) / (is_no @ (yes + no) + ASSUMED_ROWS)
        alarms = (is_yes @ no + ASSUMED_ROWS * FALSE_ALARMS) / (is_yes @ (yes + no) + ASSUMED_ROWS)
        hits = np.maximum(hits, alarms)
    return VoteModel(float(base), for_yes.tolist(), for_no.tolist()), truth


def fit_votes(df: DataFrame, votes: Sequence[Column], prior_yes: float) -> VoteModel:
    """Estimate a model from the votes on all rows of ``df``.

    ``prior_yes`` is the share of yes expected beforehand.  No labeler is
    taken to be worse than chance.  Without rows the assumed rates remain.
    """
    counted = df.groupBy(F.array(*votes).alias("votes")).count().collect()
    table = np.array([r["votes"] for r in counted], dtype=int).reshape(len(counted), len(votes))
    return estimate(table, np.array([r["count"] for r in counted], dtype=float), prior_yes)[0]
