"""Position rules: number coercion, filters, movement scores and the three
duplicate rules (last row per symbol, first row per name, case merge)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOLDING_NUMBERS = ["holding", "cur", "prev"]


def coerce_positions(holdings: DataFrame) -> DataFrame:
    """Null numbers become 0; ``bad_cells`` counts how many did."""
    bad = sum(F.col(c).isNull().cast("int") for c in HOLDING_NUMBERS)
    return holdings.select(
        *[c for c in holdings.columns if c not in HOLDING_NUMBERS],
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in HOLDING_NUMBERS],
        bad.cast("int").alias("bad_cells"),
    )


def drop_empty_positions(positions: DataFrame) -> DataFrame:
    """Drop rows showing no position in either month (cur = prev = 0)."""
    return positions.where(~((F.col("cur") == 0) & (F.col("prev") == 0)))


def exclude_securities(holdings: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Drop rows whose raw name is on the exclusion list, compared exactly.

    The exclusion list is a small configuration table and is broadcast.
    """
    return holdings.join(
        F.broadcast(exclusions.select("raw_name").distinct()), "raw_name", "left_anti"
    )


def movement_case(cur, prev):
    """``(score, movement)`` columns for one position; the first case wins."""
    c, p = cur, prev
    entry = (p == 0) & (c > 0)
    exit_ = (c == 0) & (p > 0)
    up = (p > 0) & (c > p)
    down = (p > 0) & (c > 0) & (c < p)
    score = (
        F.when(entry, 1.0).when(exit_, -1.0).when(up, 0.5).when(down, -0.5).otherwise(0.0)
    )
    movement = (
        F.when(entry, c).when(exit_, -p).when(up | down, c - p).otherwise(0.0)
    )
    return score, movement


def score_movement(positions: DataFrame) -> DataFrame:
    """Add ``score`` and ``movement``: entry 1, exit -1, increase 0.5,
    decrease -0.5, anything else 0 with no movement."""
    score, movement = movement_case(F.col("cur"), F.col("prev"))
    return positions.withColumn("score", score).withColumn("movement", movement)


def live_scored_positions(holdings: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Coerced, non-excluded, non-empty, scored holding rows."""
    rows = coerce_positions(holdings)
    rows = exclude_securities(rows, exclusions)
    return score_movement(drop_empty_positions(rows))


def keep_last_position(resolved: DataFrame) -> DataFrame:
    """Per ``(period, fund_ord, symbol)`` keep the row with the largest
    ``row_ord``; earlier rows are overwritten, not summed.

    A grouped ``max_by`` with partial aggregation, so a fund that lists one
    security many times never sends all those rows to one task unreduced.
    Rows of numbers alone are aggregated by hash, without a sort.
    """
    keep = [c for c in resolved.columns if c not in ("period", "fund_ord", "symbol")]
    return (
        resolved.groupBy("period", "fund_ord", "symbol")
        .agg(*[F.max_by(c, "row_ord").alias(c) for c in keep], F.min("row_ord").alias("first_row"))
        .select("period", "fund_ord", "symbol", *keep,
                F.struct("fund_ord", F.col("first_row").alias("row_ord")).alias("first_seen"))
    )


def overwritten_positions(resolved: DataFrame) -> DataFrame:
    """Resolved rows that a later row of the same fund, month and symbol
    overwrote, with the kept row's ``row_ord``."""
    kept = resolved.groupBy("period", "fund_ord", "symbol").agg(
        F.max("row_ord").alias("kept_row_ord")
    )
    return (
        resolved.join(kept, ["period", "fund_ord", "symbol"])
        .where(F.col("row_ord") < F.col("kept_row_ord"))
        .select("period", "fund_ord", "row_ord", "symbol", "raw_name", "holding", "kept_row_ord")
    )


def position_change(rows: DataFrame) -> DataFrame:
    """Headerless-read rows with a number in ``cur``; ``change = cur - prev``,
    or ``cur`` when ``prev`` is null."""
    return rows.where(F.col("cur").isNotNull()).withColumn(
        "change", F.col("cur") - F.coalesce(F.col("prev"), F.lit(0.0))
    )


def keep_first_position(named: DataFrame) -> DataFrame:
    """Per ``(period, fund_ord, name)``, case-sensitive, keep the row with the
    smallest ``row_ord``."""
    keep = [c for c in named.columns if c not in ("period", "fund_ord", "name")]
    return named.groupBy("period", "fund_ord", "name").agg(*[F.min_by(c, "row_ord").alias(c) for c in keep])


def merge_case_variants(first_rows: DataFrame) -> DataFrame:
    """Merge names equal but for case into one label per period.

    The label is the spelling of the group's row with the smallest
    ``(fund_ord, row_ord)``; within one fund, the variant with the largest
    ``row_ord`` supplies the values.  One shuffle by name serves both.
    """
    spellings = Window.partitionBy("period", "name_lower").orderBy("fund_ord", "row_ord")
    labelled = first_rows.withColumn("name_lower", F.lower("name")).withColumn(
        "label", F.first("name").over(spellings))
    keep = [c for c in first_rows.columns if c not in ("period", "fund_ord", "name")]
    return labelled.groupBy("period", "name_lower", "fund_ord", "label").agg(
        *[F.max_by(c, "row_ord").alias(c) for c in keep]
    ).select("period", F.col("label").alias("name"), "fund_ord", *keep)
