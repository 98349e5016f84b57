"""How a portfolio at the consensus weights would have done, month by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.operators.prices import bar_dedup


def month_prices(bars: DataFrame) -> DataFrame:
    """``symbol, month, start_price, end_price``: the last known adjusted
    close before each calendar month with bars, and before the next month.

    Each symbol's bars are first reduced to its last price per month, so
    prices are carried forward over months, never over days.
    """
    dated = bars.withColumn("month", F.trunc("trade_date", "month"))
    # One row with the short list of months.
    months = dated.agg(F.array_sort(F.collect_set("month")).alias("months"))
    last = bar_dedup(bars).where("adj_close is not null").groupBy(
        "symbol", F.trunc("trade_date", "month").alias("month")).agg(
        F.max_by("adj_close", "trade_date").alias("price"))
    grid = last.groupBy("symbol").agg(F.min("month").alias("first")).join(F.broadcast(months)).select(
        "symbol", F.explode(F.filter("months", lambda m: m >= F.col("first"))).alias("month"))
    upto = Window.partitionBy("symbol").orderBy("month")
    return grid.join(last, ["symbol", "month"], "left").withColumn(
        "end_price", F.last("price", ignorenulls=True).over(upto)).select(
        "symbol", "month", F.lag("end_price").over(upto).alias("start_price"), "end_price")


def consensus_backtest(vintages: DataFrame, bars: DataFrame, most: int = 50) -> DataFrame:
    """``month, period, n_securities, portfolio_return, market_return``.

    Each month holds the ``most`` largest weights of the latest period known
    when it began.  ``vintages`` has ``as_of, period, symbol`` and
    ``normalised_holdings``.
    """
    gains = month_prices(bars).where("start_price > 0").withColumn(
        "gain", F.col("end_price") / F.col("start_price") - 1)
    market = gains.groupBy("month").agg(F.avg("gain").alias("market_return"))
    known = vintages.groupBy("as_of").agg(F.max("period").alias("period"))
    held = vintages.where("normalised_holdings > 0").join(known, ["as_of", "period"]).select(
        F.col("as_of").alias("month"), "period", "symbol", "normalised_holdings").join(gains, ["month", "symbol"])
    best = Window.partitionBy("month").orderBy(F.desc("normalised_holdings"), "symbol")
    weight = F.sum("normalised_holdings")
    return held.withColumn("place", F.row_number().over(best)).where(F.col("place") <= most).groupBy(
        "month", "period").agg(
        F.count("*").alias("n_securities"),
        (F.sum(F.col("normalised_holdings") * F.col("gain")) / weight).alias("portfolio_return"),
    ).join(market, "month")
