"""Whitening of embeddings by a repeated Cholesky QR factorisation.

Every entry is first rounded down to a whole number of steps, which makes the
sums, and so the means, exact.  A pass over the centred rows A gives their
Gram matrix, whose shifted Cholesky factor R orthogonalises them roughly: the
rows of the next pass are those of A solved through R.  After a few passes the
columns are orthonormal but for rounding, and A equals them times the product
of all factors.  That product is as small as the vectors are long, and its
singular vectors and values are the components and their deviations.  Unlike
an eigenvalue solver on the covariance, this doesn't square the condition.

Rows whose vector is null, or holds a null or an entry that isn't finite, are
left out.  So are vectors of another length than the longest.  Directions in
which the vectors don't vary give no component; a single row, or equal rows
only, thus give no rows, and so does an empty table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Entries become whole numbers of ``1 / STEPS``, plus ``OFFSET``.
STEPS, OFFSET = 64, 1_000_000
#: Passes that orthogonalise; the last Gram matrix shows what they left.
PASSES = 2
_ROWS = 4096


class Whitening(NamedTuple):
    """``components`` has one unit vector per column, by falling variance."""
    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float


def usable(vector: Column, length: int) -> Column:
    """Whether a vector has ``length`` finite entries."""
    return vector.isNotNull() & (F.size(vector) == length) & F.forall(
        vector, lambda e: e.isNotNull() & ~F.isnan(e) & (F.abs(e) < float("inf")))


def whole_steps(vectors: np.ndarray) -> np.ndarray:
    return np.floor(STEPS * vectors.astype(np.float64)).astype(np.int64) + OFFSET


def _from_mean(steps: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """``n`` times each row's difference from the mean, exactly."""
    widest = max(int(np.abs(steps).max(initial=0)) * n, int(np.abs(sums).max(initial=0)))
    kind = np.int64 if widest < 1 << 62 else object
    return steps.astype(kind) * n - sums.astype(kind)


def _vector_length(vectors: DataFrame, vector: str) -> int:
    return vectors.agg(F.max(F.size(vector))).first()[0] or 0


def _gram(vectors: DataFrame, vector: str, rows_of: Callable[[np.ndarray], np.ndarray],
          width: int) -> np.ndarray:
    """The Gram matrix of what ``rows_of`` makes of all vectors.  Each task
    sends one value per cell, and Spark adds them up."""
    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width, width))
        for batch in batches:
            for start in range(0, len(batch), _ROWS):
                rows = rows_of(whole_steps(np.stack(batch[vector].iloc[start:start + _ROWS])))
                total += rows.T @ rows
        yield pd.DataFrame({"cell": np.arange(width * width), "value": total.ravel()})

    cells = vectors.select(vector).mapInPandas(partial, "cell int, value double").groupBy("cell").agg(
        F.sum("value").alias("value")).toPandas()
    found = np.zeros(width * width)
    found[cells["cell"]] = cells["value"]
    return found.reshape(width, width)


def _factor(gram: np.ndarray, n: int) -> np.ndarray:
    """An upper triangular R with R'R near ``gram``.  The shift is above any
    rounding error, so that dependent columns don't end the factorisation."""
    width = len(gram)
    shift = 11 * (n * width + width * (width + 1)) * np.finfo(float).eps / 2 * np.trace(gram)
    return np.linalg.cholesky(gram + shift * np.eye(width)).T


def fit_whitening(vectors: DataFrame, vector: str = "embedding") -> Whitening | None:
    """Learn the components of all usable vectors; None without variance."""
    length = _vector_length(vectors, vector)
    if length < 1:
        return None
    vectors = vectors.where(usable(F.col(vector), length))

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            steps = whole_steps(np.stack(batch[vector]))
            yield pd.DataFrame({"at": np.arange(length), "value": steps.sum(0), "n": len(batch)})

    sums = vectors.select(vector).mapInPandas(add, "at int, value long, n long").groupBy("at").agg(
        F.sum("value"), F.sum("n")).orderBy("at").collect()
    if not sums:
        return None
    n, mean_sums = sums[0][2], np.array([s[1] for s in sums], np.int64)
    factor = np.eye(length)

    def centred(steps: np.ndarray) -> np.ndarray:
        return (_from_mean(steps, n, mean_sums) / n).astype(np.float64)

    gram = _gram(vectors, vector, centred, length)
    total = float(np.trace(gram)) / n
    if total == 0:
        return None
    for _ in range(PASSES):
        factor = _factor(gram, n) @ factor

        def solved(steps: np.ndarray, upper: np.ndarray = factor) -> np.ndarray:
            return np.linalg.solve(upper.T, centred(steps).T).T

        gram = _gram(vectors, vector, solved, length)
    # What is left between the last columns and orthonormal ones.  Its root
    # also holds for directions without variance, which have no inverse.
    rest, turn = np.linalg.eigh(gram)
    factor = (turn * np.sqrt(np.maximum(rest, 0))) @ turn.T @ factor
    _, deviations, components = np.linalg.svd(factor)
    kept = deviations > deviations[0] * length * 1e-9
    components, variances = components[kept].T, deviations[kept] ** 2 / n
    whitened = _gram(vectors, vector, lambda s: centred(s) @ components / np.sqrt(variances), kept.sum())
    error = float(np.abs(whitened / n - np.eye(kept.sum())).max())
    return Whitening(n, mean_sums, components, variances, total, error)


def whiten(vectors: DataFrame, fitted: Whitening | None, most: int = 32,
           vector: str = "embedding", into: str = "white") -> DataFrame:
    """Add to every usable row a struct ``into`` of ``n``, ``deviation`` (the
    exact sum of squares of n times its difference from the mean) and
    ``components``: for up to ``most`` components their ``component`` number,
    ``whitened`` value, ``explained`` share of the variance, and the
    ``identity_error`` of all.  An existing column of that name goes."""
    kind = "struct<n:long,deviation:decimal(38,0),whitened:array<double>>"
    if fitted is None:
        return vectors.where(F.lit(False)).withColumn(into, F.lit(None).cast(
            "struct<n:long,deviation:decimal(38,0),components:array<struct<component:int,whitened:double,"
            "explained:double,identity_error:double>>>"))
    n, sums = fitted.n, fitted.sums
    scaled = fitted.components[:, :most] / np.sqrt(fitted.variances[:most])

    @F.pandas_udf(kind)
    def project(batch: pd.Series) -> pd.DataFrame:
        from decimal import Decimal

        steps = _from_mean(whole_steps(np.stack(batch)), n, sums)
        narrow = steps.dtype == np.int64 and np.abs(steps).max() < (1 << 31) / np.sqrt(len(sums))
        squares = ((steps if narrow else steps.astype(object)) ** 2).sum(1)
        return pd.DataFrame({"n": n, "deviation": [Decimal(int(s)) for s in squares],
                             "whitened": list((steps / n).astype(np.float64) @ scaled)})

    explained = F.array(*map(F.lit, (fitted.variances[:most] / fitted.total_variance).tolist()))
    found = vectors.where(usable(F.col(vector), len(sums))).withColumn(into, project(vector))
    return found.withColumn(into, F.struct(
        F.col(into)["n"].alias("n"), F.col(into)["deviation"].alias("deviation"),
        F.transform(F.col(into)["whitened"], lambda w, i: F.struct(
            (i + 1).alias("component"), w.alias("whitened"), explained[i].alias("explained"),
            F.lit(fitted.identity_error).alias("identity_error"))).alias("components")))
