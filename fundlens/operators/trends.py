"""Month-to-month measures of funds, securities and sectors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlens.operators.profiles import VENDOR_SUFFIX, latest_sectors


def _month_number(period: Column) -> Column:
    return F.year(period) * 12 + F.month(period)


def _share(part: Column, whole: Column) -> Column:
    return F.when(whole == 0, 0.0).otherwise(part / whole)


def fund_turnover(scored: DataFrame) -> DataFrame:
    """Per fund and month, the share of the portfolio bought and sold.

    Quantities of different securities don't add up, so a movement counts as
    its part of the position's percentage of assets: this month's ``holding``
    for purchases, ``last_holding`` for sales.
    """
    bought = F.when(F.col("movement") > 0, F.col("holding") * F.col("movement") / F.col("cur"))
    sold = F.when(F.col("movement") < 0, F.col("last_holding") * -F.col("movement") / F.col("prev"))
    funds = scored.withColumn("last_holding", F.coalesce("last_holding", F.lit(0.0))).groupBy(
        "period", "fund_ord").agg(
        F.min("fund_name").alias("fund_name"),
        _share(F.coalesce(F.sum(bought), F.lit(0.0)), F.sum("holding")).alias("bought_share"),
        _share(F.coalesce(F.sum(sold), F.lit(0.0)), F.sum("last_holding")).alias("sold_share"),
    ).withColumn("turnover", F.col("bought_share") + F.col("sold_share"))
    order = Window.partitionBy("period").orderBy(F.round("turnover", 9).desc(), "fund_ord")
    return funds.withColumn("activity_rank", F.row_number().over(order))


def consensus_stability(report: DataFrame, k: int = 20) -> DataFrame:
    """Per security, how long it stayed among a month's ``k`` largest weights."""
    rank = Window.partitionBy("period").orderBy(F.round("normalised_holdings", 9).desc(), "symbol")
    top = report.where(F.col("normalised_holdings") > 0).withColumn("r", F.row_number().over(rank)).where(
        F.col("r") <= k)
    # Successive months minus their rank among the symbol's months are equal.
    turn = F.row_number().over(Window.partitionBy("symbol").orderBy("period"))
    runs = top.select("symbol", "period", (_month_number(F.col("period")) - turn).alias("run")).groupBy(
        "symbol", "run").agg(
        F.count(F.lit(1)).alias("n"), F.min("period").alias("start"), F.max("period").alias("end"))
    latest = report.agg(F.max("period").alias("latest"))
    return runs.crossJoin(F.broadcast(latest)).groupBy("symbol").agg(
        F.sum("n").alias("months_in_top"),
        F.max(F.struct("n", "start")).alias("longest"),
        F.coalesce(F.max(F.when(F.col("end") == F.col("latest"), F.col("n"))), F.lit(0)).alias("current_run"),
    ).select("symbol", "months_in_top", F.col("longest.n").alias("longest_run"),
             F.col("longest.start").alias("longest_from"), "current_run")


def sector_consensus(report: DataFrame, profiles: DataFrame, suffix: str = VENDOR_SUFFIX) -> DataFrame:
    """Each month's consensus weights and scores by the vendor's sector; what
    has no sector there goes under the empty string."""
    known = report.withColumn("vendor_symbol", F.concat("symbol", F.lit(suffix))).join(
        latest_sectors(profiles), "vendor_symbol", "left")
    return known.groupBy("period", F.coalesce("sector", F.lit("")).alias("sector")).agg(
        F.count(F.lit(1)).alias("n_securities"),
        F.sum("normalised_holdings").alias("total_weight"),
        F.sum("total_score").alias("total_score"),
    )


def fund_style_drift(positions: DataFrame) -> DataFrame:
    """Per fund, how much of its portfolio is that of the month before.

    ``overlap`` sums the smaller weight of every security held in both months.
    Each position counts for its own month and, as the earlier one, for the
    next, so both sides meet in one aggregate instead of a join.
    """
    held = positions.where(F.col("holding") > 0)
    totals = held.groupBy("period", "fund_ord").agg(F.sum("holding").alias("total"))
    weights = held.join(totals, ["period", "fund_ord"]).select(
        "fund_ord", "fund_name", "symbol", "period", (F.col("holding") / F.col("total")).alias("weight"))
    month, none = _month_number(F.col("period")), F.lit(None)
    sides = weights.select("fund_ord", "symbol", month.alias("month"), "period", "fund_name",
                           F.col("weight").alias("now"), none.cast("double").alias("before")).union(
        weights.select("fund_ord", "symbol", month + 1, none.cast("date"), none.cast("string"),
                       none.cast("double"), "weight"))
    both = sides.groupBy("month", "fund_ord", "symbol").agg(
        *[F.max(c).alias(c) for c in ("period", "fund_name", "now", "before")])
    return both.groupBy("month", "fund_ord").agg(
        F.max("period").alias("period"), F.max("fund_name").alias("fund_name"),
        F.sum(F.when(F.col("now").isNotNull() & F.col("before").isNotNull(), F.least("now", "before"))
              .otherwise(0.0)).alias("overlap"),
        F.count_if(F.col("now").isNotNull() & F.col("before").isNotNull()).alias("n_kept"),
        F.count_if(F.col("before").isNull()).alias("n_added"),
        F.count_if(F.col("now").isNull()).alias("n_dropped"),
    ).where((F.col("n_kept") + F.col("n_added") > 0) & (F.col("n_kept") + F.col("n_dropped") > 0)).select(
        "period", "fund_ord", "fund_name", "overlap", "n_kept", "n_added", "n_dropped",
        (F.round("overlap", 9) < 0.5).alias("changed"))


def unresolved_name_trend(rows: DataFrame, missed: DataFrame, agreement: DataFrame) -> DataFrame:
    """Per raw name without a prefix match, its months and what exact-then-
    fuzzy matching makes of it, to show which listing fixes pay off."""
    names = rows.join(missed.select("raw_name", "reason"), "raw_name").groupBy("raw_name", "reason").agg(
        F.array_sort(F.collect_set("period")).alias("months"),
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("fund_ord").alias("n_funds"))
    return names.join(
        agreement.select("raw_name", F.col("cascade_symbol").alias("symbol"), "method"), "raw_name", "left")
