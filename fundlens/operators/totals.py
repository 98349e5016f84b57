"""Cross-fund totals, weights, per-fund maps and matrices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def security_totals(positions: DataFrame) -> DataFrame:
    """Per ``(period, symbol)``: sums of holding, movement and score over the
    funds' kept positions, the number of funds, and when it was first seen."""
    aggs = [
        F.sum("holding").alias("total_holdings"),
        F.sum("movement").alias("total_movement"),
        F.sum("score").alias("total_score"),
        F.count(F.lit(1)).alias("n_funds"),
    ]
    if "first_seen" in positions.columns:
        aggs.append(F.min("first_seen").alias("first_seen"))
    return positions.groupBy("period", "symbol").agg(*aggs)


def normalise_holdings(totals: DataFrame) -> DataFrame:
    """Add ``normalised_holdings = 100 * total / period total`` (0 if the
    period total is 0).  Period totals are one row per month and broadcast."""
    grand = totals.groupBy("period").agg(F.sum("total_holdings").alias("grand_total"))
    weight = F.when(
        F.col("grand_total") == 0, F.lit(0.0)
    ).otherwise(100.0 * F.col("total_holdings") / F.col("grand_total"))
    return (
        totals.join(F.broadcast(grand), "period")
        .withColumn("normalised_holdings", weight)
        .drop("grand_total")
    )


def fund_maps(positions: DataFrame) -> DataFrame:
    """Per ``(period, symbol)``: fund name to holding, movement and score."""
    def as_map(value: str) -> F.Column:
        return F.map_from_entries(
            F.array_sort(F.collect_list(F.struct("fund_name", value)))
        )

    return positions.groupBy("period", "symbol").agg(
        as_map("holding").alias("holdings"),
        as_map("movement").alias("movements"),
        as_map("score").alias("scores"),
    )


def pivot_wide(long: DataFrame, row_cols: list[str], value: str,
               funds: list[tuple[int, str]]) -> DataFrame:
    """Spread ``value`` into one column per fund, in the given fund order.

    ``funds`` is the explicit ``(fund_ord, fund_name)`` list, so the pivot
    needs no extra pass to find its values and columns keep manifest order
    even when names hold dots or differ only in case.
    """
    ords = [o for o, _ in funds]
    wide = long.groupBy(*row_cols).pivot("fund_ord", ords).agg(F.first(value))
    return wide.select(
        *row_cols, *[F.col(f"`{o}`").alias(name) for o, name in funds]
    )
