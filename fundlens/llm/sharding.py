"""Even shards by sampled splitters.

Records are sampled with a chance in proportion to their size; quantiles of
the sampled keys then cut the key range into ranges of about equal bytes.
Each range is summed exactly, and ranges that came out overfull are divided
again, by fresh splitters drawn inside them or, where one key repeats too
often for that, by a running number.  Shard borders are placed at exact
fractions of the total size, so shards differ by about one record.

Only the sampled keys (``SAMPLES_PER_RANGE`` per range) and one row per range
reach the driver.  A null key sorts first.  Repeated rows are separate
records.  An empty table gives no rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlens.session import materialize

ROWS_PER_RANGE = 500_000
SAMPLES_PER_RANGE = 32


def _range_of(splitters: np.ndarray, key: str) -> Column:
    """Number of the range between ``splitters`` that holds each key."""
    @F.pandas_udf("int")
    def locate(keys: pd.Series) -> pd.Series:
        known = keys.notna().to_numpy()
        found = np.zeros(len(keys), np.int32)
        found[known] = np.searchsorted(splitters, keys[known].to_numpy(splitters.dtype), "right")
        return pd.Series(found)

    return locate(F.col(key))


def _splitters(records: DataFrame, bytes_in_all: int, ranges: int, seed: int) -> np.ndarray:
    """``ranges - 1`` or fewer distinct borders of about equal bytes."""
    chance = F.col("size") * float(ranges * SAMPLES_PER_RANGE / bytes_in_all)
    draw = F.pmod(F.xxhash64("key", "uid", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    drawn = records.where(F.col("key").isNotNull() & (draw < chance)).select("key").toPandas()["key"]
    keys = np.sort(drawn.to_numpy(np.int64))
    picks = np.arange(1, ranges) * len(keys) // ranges
    return np.unique(keys[picks]) if len(keys) else keys


def assign_shards(table: DataFrame, key: str, size: str, shards: int,
                  rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """``table`` with its rows dealt into ``shards`` of near equal ``size``.

    Adds ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard, in key
    order).  ``table`` should be narrow: it is written once and sorted.
    ``key`` holds whole numbers, ``size`` positive ones.
    """
    records = materialize(
        table.select(F.struct("*").alias("row"), F.col(key).cast("long").alias("key"),
                     F.col(size).cast("long").alias("size"),
                     F.monotonically_increasing_id().alias("uid")), "shard-records")
    total = records.agg(F.count(F.lit(1)).alias("rows"), F.sum("size").alias("bytes")).first()
    if not total["rows"]:
        return table.withColumns({"shard": F.lit(0), "slot": F.lit(0).cast("long")})
    ranges = max(4 * shards, -(-total["rows"] // rows_per_range))
    borders = _splitters(records, total["bytes"], ranges, 0)
    target = max(total["bytes"] / ranges, 1.0)
    turn = 0
    while True:
        ranged = records.withColumn("range", _range_of(borders, "key"))
        found = ranged.groupBy("range").agg(
            F.sum("size").alias("bytes"), F.min("key").alias("low"), F.max("key").alias("high")
        ).where(F.col("bytes") > 2 * target).collect()
        overfull = [r for r in found if r["high"] is not None and r["low"] != r["high"]]
        turn += 1
        inside = [
            _splitters(ranged.where(F.col("range") == r["range"]), r["bytes"],
                       1 + int(r["bytes"] / target), turn) for r in overfull
        ]
        finer = np.unique(np.concatenate([borders, *inside, *[[r["high"]] for r in overfull]]))
        if len(finer) == len(borders):
            break
        borders = finer.astype(np.int64)
    # A key that alone overfills its range is cut by its rows' running number.
    pieces = F.lit(1)
    for r in found:
        pieces = F.when(F.col("range") == r["range"], 1 + int(r["bytes"] / target)).otherwise(pieces)
    cut = materialize(
        ranged.withColumn("piece", F.pmod(F.xxhash64("uid"), pieces).cast("int")), "shard-ranges")

    order = Window.orderBy("range", "piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = cut.groupBy("range", "piece").agg(
        F.count(F.lit(1)).alias("n"), F.sum("size").alias("bytes")
    ).select("range", "piece", F.coalesce(F.sum("n").over(order), F.lit(0)).alias("rows_before"),
             F.coalesce(F.sum("bytes").over(order), F.lit(0)).alias("bytes_before"))
    inside = Window.partitionBy("range", "piece").orderBy("key", "uid")
    middle = (F.col("bytes_before") + F.sum("size").over(inside) - F.col("size") / 2)
    placed = cut.join(offsets, ["range", "piece"]).select(
        "row",
        F.least(F.floor(middle * shards / float(total["bytes"])), F.lit(shards - 1))
        .cast("int").alias("shard"),
        (F.col("rows_before") + F.row_number().over(inside) - 1).alias("place"),
    )
    placed = materialize(placed, "shard-places")
    firsts = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return placed.join(F.broadcast(firsts), "shard").select(
        "row.*", "shard", (F.col("place") - F.col("first")).alias("slot"))
