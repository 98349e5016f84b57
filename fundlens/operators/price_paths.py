"""Securities whose prices moved alike over the whole history.

A price path is a security's logarithmic price per exchange day, less its
mean.  Paths are dealt to the nearest of some reference paths, which makes
balls of known radius.  A first search in the nearest balls bounds how far a
path's neighbours can be; a second one goes only to balls that reach within
that bound.  Inside a ball, means over segments of days give a lower bound of
every distance, and paths are compared in its order until it exceeds the
farthest neighbour so far.  All of this is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.operators.prices import bar_dedup
from fundlens.session import materialize

#: Reference paths are as many as the root of all, at most so many.
BALLS = 1000
#: Paths in one task's group, searching or searched.
GROUP = 4000
_SEGMENTS, _STEP, _SLACK = 16, 64, 1e-6


def price_paths(bars: DataFrame) -> DataFrame:
    """``symbol, path`` with one value per day of the common calendar; days
    without a price take the last one before, or else the first after."""
    dated = F.unix_date("trade_date")
    calendar = np.array([r[0] for r in bars.select(dated).distinct().orderBy(dated).collect()])

    @F.pandas_udf("array<double>")
    def path(days: pd.Series, prices: pd.Series) -> pd.Series:
        def one(known: np.ndarray, price: np.ndarray) -> np.ndarray:
            at = np.searchsorted(known, calendar, side="right") - 1
            logs = np.log(price)[np.maximum(at, 0)]
            return logs - logs.mean()

        return pd.Series([one(d, p) for d, p in zip(days, prices, strict=True)])

    prices = bar_dedup(bars).where("adj_close > 0").groupBy("symbol").agg(
        F.array_sort(F.collect_list(F.struct(dated.alias("day"), "adj_close"))).alias("p"))
    return prices.select("symbol", path("p.day", "p.adj_close").alias("path"))


def _distances(one: np.ndarray, many: np.ndarray) -> np.ndarray:
    return np.sqrt(((many - one) ** 2).mean(-1))


def _segment_means(paths: np.ndarray) -> np.ndarray:
    """Means over segments, scaled so that no distance between them exceeds
    that of the whole paths."""
    starts = np.unique(np.linspace(0, paths.shape[1], _SEGMENTS, endpoint=False).astype(int))
    lengths = np.diff([*starts, paths.shape[1]])
    return np.add.reduceat(paths, starts, axis=1) / np.sqrt(lengths * paths.shape[1])


def nearest(path: np.ndarray, low: np.ndarray, others: np.ndarray, most: int,
            reach: float) -> Iterator[tuple[int, float]]:
    """The ``most`` of ``others`` nearest to ``path``, and ties, as far as
    they lie within ``reach``.  ``low`` bounds each distance from below; an
    infinite bound rules the other path out."""
    order, found = np.argsort(low, kind="stable")[:np.isfinite(low).sum()], np.empty(0)
    for start in range(0, len(order), _STEP):
        if low[order[start]] > reach + _SLACK:
            break
        found = np.concatenate([found, _distances(path, others[order[start:start + _STEP]])])
        if len(found) >= most:
            reach = min(reach, np.partition(found, most - 1)[most - 1])
    for i in np.flatnonzero(found <= reach + _SLACK):
        yield order[i], found[i]


def _search(visits: DataFrame, members: DataFrame, most: int) -> DataFrame:
    """``symbol, similar_symbol, distance`` of the nearest members of each
    ball that a path visits; ``visits`` has ``ball, symbol, path, reach``."""
    def parts(rows: DataFrame) -> DataFrame:
        return rows.groupBy("ball").agg(F.ceil(F.count("*") / GROUP).alias("parts"))

    def dealt(rows: DataFrame, other: DataFrame, own: str, across: str) -> DataFrame:
        # Both sides come from the same table, so their columns get new names.
        rows = rows.select(*[F.col(c).alias(c) for c in rows.columns])
        return rows.join(parts(rows), "ball").withColumn(own, F.pmod(F.xxhash64("symbol"), "parts")).drop(
            "parts").join(parts(other), "ball").withColumn(
            across, F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).drop("parts")

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(asked) and len(held):
            names, others = held["symbol"].to_numpy(), np.stack(held["path"])
            means = _segment_means(others)
            for symbol, path, reach in zip(asked["symbol"], asked["path"], asked["reach"], strict=True):
                low = np.sqrt(((means - _segment_means(path[None])) ** 2).sum(1))
                low[names == symbol] = np.inf
                rows += [(symbol, names[i], d) for i, d in nearest(path, low, others, most, reach)]
        return pd.DataFrame(rows, columns=["symbol", "similar_symbol", "distance"])

    keys = ["ball", "asking", "holding"]
    return dealt(visits, members, "asking", "holding").groupBy(*keys).cogroup(
        dealt(members, visits, "holding", "asking").groupBy(*keys)).applyInPandas(
        search, "symbol string, similar_symbol string, distance double")


def similar_price_paths(bars: DataFrame, most: int = 10) -> DataFrame:
    """``symbol, rank, similar_symbol, distance`` of each security's ``most``
    nearest others by the root of the mean squared difference of paths."""
    paths = materialize(price_paths(bars), "price-paths")
    count = paths.count()
    drawn = paths.orderBy(F.xxhash64("symbol")).limit(min(BALLS, int(count ** 0.5) + 1)).toPandas()
    centres = np.stack(drawn["path"]) if count else np.zeros((1, 1))

    @F.pandas_udf("array<double>")
    def to_centres(path: pd.Series) -> pd.Series:
        return pd.Series([_distances(p, centres) for p in path])

    far = paths.withColumn("far", to_centres("path"))
    own = F.array_position("far", F.array_min("far")).cast("int") - 1
    members = materialize(far.withColumn("ball", own).withColumn("from_centre", F.array_min("far")), "price-balls")
    sizes, radii = np.zeros(len(centres), int), np.full(len(centres), -np.inf)
    for ball, size, radius in members.groupBy("ball").agg(F.count("*"), F.max("from_centre")).collect():
        sizes[ball], radii[ball] = size, radius

    @F.pandas_udf("array<int>")
    def first_balls(far: pd.Series) -> pd.Series:
        def one(distances: np.ndarray) -> np.ndarray:
            order = np.argsort(distances, kind="stable")
            enough = np.searchsorted(np.cumsum(sizes[order]), most + 1)
            return order[:enough + 1]

        return pd.Series([one(f) for f in far])

    @F.pandas_udf("array<int>")
    def further_balls(far: pd.Series, first: pd.Series, reach: pd.Series) -> pd.Series:
        return pd.Series([np.setdiff1d(np.flatnonzero(f - radii <= r + _SLACK), b)
                          for f, b, r in zip(far, first, reach, strict=True)])

    held = members.select("ball", "symbol", "path")
    asked = members.select("symbol", "path", "far", first_balls("far").alias("first"))
    near = materialize(_search(asked.select(
        F.explode("first").alias("ball"), "symbol", "path", F.lit(float("inf")).alias("reach")), held, most), "near-paths")
    by_distance = Window.partitionBy("symbol").orderBy(F.round("distance", 9), "similar_symbol")
    # The last of the nearest so far; without enough of them, all balls count.
    reach = near.withColumn("rank", F.row_number().over(by_distance)).where(F.col("rank") == most).select(
        "symbol", F.col("distance").alias("reach"))
    asked = asked.join(reach, "symbol", "left").fillna(float("inf"), "reach")
    further = _search(asked.select(
        F.explode(further_balls("far", "first", "reach")).alias("ball"), "symbol", "path", "reach"), held, most)
    return near.union(further).withColumn("rank", F.row_number().over(by_distance)).where(F.col("rank") <= most).select(
        "symbol", "rank", "similar_symbol", "distance")
