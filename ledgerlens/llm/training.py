"""Bounded samples of labelled documents, and probability calibration."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(labels: DataFrame, target: str, rows: int) -> DataFrame:
    """At most ``rows`` labelled ids, half of each class, as ``doc_id, target``.

    The ids with the smallest hashes are taken, so the choice does not depend on
    row order.  Repeated labels of one id count once, as 1 if any of them is 1;
    null ids and labels are left out.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(target).isin(0, 1)).groupBy("doc_id").agg(F.max(target).cast("int").alias("target"))
    halves = [known.where(F.col("target") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows // 2) for k in (0, 1)]
    return halves[0].unionByName(halves[1])


def class_odds(labels: DataFrame, target: str) -> float:
    """Log odds of label 1 over all labels, smoothed by one count each."""
    counts = {r["k"]: r["n"] for r in labels.groupBy(F.col(target).alias("k")).agg(F.count("*").alias("n")).collect()}
    return float(np.log((counts.get(1, 0) + 1) / (counts.get(0, 0) + 1)))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def calibration(scores: np.ndarray, target: np.ndarray, odds: float) -> tuple[float, float]:
    """Slope and offset that turn raw scores into log odds, for a population with the given class odds.

    A logistic curve is fitted with smoothed targets (so separable data keep finite
    slopes); the offset then moves from the sample's class odds to the population's.
    """
    ones = target.sum()
    zeros = len(target) - ones
    if not ones or not zeros:
        return 0.0, odds
    middle, spread = scores.mean(), scores.std() or 1.0
    x = np.stack([(scores - middle) / spread, np.ones(len(scores))])
    wanted = np.where(target == 1, (ones + 1) / (ones + 2), 1 / (zeros + 2))
    weights = np.array([0.0, np.log((ones + 1) / (zeros + 1))])
    for _ in range(50):
        p = sigmoid(weights @ x)
        step = np.linalg.solve((x * (p * (1 - p))) @ x.T + 1e-3 * np.eye(2), x @ (p - wanted) + 1e-3 * weights * [1, 0])
        weights -= np.clip(step, -5, 5)
        if abs(step).max() < 1e-6:
            break
    slope = weights[0] / spread
    return float(slope), float(weights[1] - slope * middle - np.log(ones / zeros) + odds)
