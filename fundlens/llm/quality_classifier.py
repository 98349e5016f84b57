"""Quality classifier: support vectors over naive Bayes features.

Every text is a set of n-grams: runs of one to three bytes, and the pattern
of equal and different words in each run of four words.  An n-gram's
indicator is scaled by the log ratio of its frequency in good and in bad
documents, and a linear model with hinge loss is fitted to the scaled
indicators by dual coordinate descent.  Margins become probabilities by a
logistic fit.

The model is fitted on a bounded sample: at most ``per_class`` labelled rows
of each class, those of smallest hash.  The fitted table has a fixed size and
travels with the scoring function, which reads every whole text once.

Null texts count as empty and get a score like any other.  Rows with a null
label teach nothing.  With no labels at all every score is 0.5; with labels
of one class only, every score is that class's smoothed share.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 18


def ngrams(text: str | None) -> np.ndarray:
    """Sorted distinct n-gram numbers of one text, each below ``2 ** BITS``."""
    raw = (text or "").encode()
    data = np.frombuffer(raw, np.uint8).astype(np.uint32)
    pair = data[:-1] << np.uint32(8) | data[1:]
    triple = pair[:-1] << np.uint32(8) | data[2:]
    words = np.fromiter(map(hash, raw.lower().split()), np.int64)
    parts = [data, pair + np.uint32(1 << 8), triple + np.uint32(1 << 17)]
    if len(words) > 3:
        a, b, c, d = words[:-3], words[1:-2], words[2:-1], words[3:]
        equal = [a == b, a == c, a == d, b == c, b == d, c == d]
        same = sum(e.astype(np.uint32) << np.uint32(k) for k, e in enumerate(equal))
        parts.append(same + np.uint32(1 << 25))
    mixed = np.concatenate(parts) * np.uint32(2654435761) >> np.uint32(32 - BITS)
    seen = np.zeros(1 << BITS, bool)
    seen[mixed] = True
    return np.flatnonzero(seen).astype(np.int32)


@dataclass(frozen=True)
class Model:
    weights: np.ndarray
    bias: float
    slope: float
    offset: float

    def probability(self, grams: np.ndarray) -> float:
        margin = self.weights[grams].sum() / np.sqrt(max(1, len(grams))) + self.bias
        return float(1 / (1 + np.exp(-np.clip(self.slope * margin + self.offset, -500, 500))))


def log_count_ratios(rows: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    counts = np.ones((2, 1 << BITS))
    for grams, label in zip(rows, good, strict=True):
        counts[int(label), grams] += 1
    shares = counts / np.array([[(~good).sum() + 2.0], [good.sum() + 2.0]])
    return np.log(shares[1] / shares[0])


def fit_hinge(rows: list[np.ndarray], good: np.ndarray, ratios: np.ndarray,
              cost: float = 1.0, tolerance: float = 0.05) -> tuple[np.ndarray, float]:
    """Dual coordinate descent for a linear support vector machine.

    Every row's ratios are scaled by the root of its n-gram count, and one
    constant feature carries the bias.  Both classes weigh the same in
    total.  Ends when no dual variable can gain more than ``tolerance``.
    """
    signs = np.where(good, 1.0, -1.0)
    limits = cost * np.where(good, len(good) / (2 * good.sum()), len(good) / (2 * (~good).sum()))
    values = [ratios[g] / np.sqrt(max(1, len(g))) for g in rows]
    squares = np.array([v @ v + 1.0 for v in values])
    weights, bias, duals = np.zeros(1 << BITS), 0.0, np.zeros(len(rows))
    order, worst = np.random.default_rng(0), np.inf
    while worst > tolerance:
        worst = 0.0
        for i in order.permutation(len(rows)):
            slack = signs[i] * (weights[rows[i]] @ values[i] + bias) - 1
            new = min(max(duals[i] - slack / squares[i], 0.0), limits[i])
            step = new - duals[i]
            if step:
                worst = max(worst, abs(step) * squares[i])
                duals[i] = new
                weights[rows[i]] += step * signs[i] * values[i]
                bias += step * signs[i]
    return weights, bias


def fit_logistic(margins: np.ndarray, good: np.ndarray, weights: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn margins into probabilities, by Newton
    steps with a small pull of the slope towards 1."""
    x, beta = np.stack([margins, np.ones_like(margins)], 1), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        gradient = x.T @ (weights * (p - good)) + [beta[0] - 1, 0.01 * beta[1]]
        curve = (x * (weights * p * (1 - p))[:, None]).T @ x + np.diag([1.0, 0.01])
        step = np.linalg.solve(curve, gradient)
        beta = beta - step
        if np.abs(step).max() < 1e-6:
            break
    return float(beta[0]), float(beta[1])


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
        label: str = "quality", per_class: int = 4000) -> Model:
    """Fit the model on at most ``per_class`` labelled rows of each class.

    The sample is drawn from the narrow label table, so only its few rows
    travel, and each text is read where it lies.
    """
    table = labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label"))
    totals = {r["label"]: r["count"] for r in table.groupBy("label").count().collect()}
    bad, good = (
        table.where(F.col("label") == value).orderBy(F.xxhash64("key"), "key").limit(per_class)
        for value in (0, 1))
    found = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(
        F.broadcast(bad.union(good)), "key").select("label", _packed_ngrams("text").alias("grams")).collect()
    rows = [np.frombuffer(r["grams"], np.int32) for r in found]
    good = np.array([r["label"] for r in found], bool)
    n_bad, n_good = totals.get(0, 0), totals.get(1, 0)
    if good.all() or not good.any():
        share = (n_good + 0.5) / (n_bad + n_good + 1)
        return Model(np.zeros(1 << BITS), 0.0, 1.0, float(np.log(share / (1 - share))))
    ratios = log_count_ratios(rows, good)
    weights, bias = fit_hinge(rows, good, ratios)
    weights = weights * ratios
    margins = np.array([weights[g].sum() / np.sqrt(max(1, len(g))) + bias for g in rows])
    # The sample holds the classes in other proportions than the table.
    standing = np.where(good, n_good / good.sum(), n_bad / (~good).sum())
    slope, offset = fit_logistic(margins, good, standing * len(good) / standing.sum())
    return Model(weights.astype(np.float32), bias, slope, offset)


def _packed_ngrams(text: str) -> Column:
    @F.pandas_udf("binary")
    def packed(texts: pd.Series) -> pd.Series:
        return pd.Series([ngrams(t).tobytes() for t in texts], dtype=object)

    return packed(F.col(text))


def quality_score(model: Model, text: str = "text") -> Column:
    """Probability between 0 and 1 that each text is a good one."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.probability(ngrams(t)) for t in texts], dtype="float64")

    return score(F.col(text))
