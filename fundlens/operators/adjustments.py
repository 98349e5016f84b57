"""When past prices were adjusted for dividends and splits, and by how much."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlens.operators.prices import bar_dedup


def price_adjustment_events(bars: DataFrame, within: float = 0.01) -> DataFrame:
    """Stretches of days whose adjusted closes come from one factor.

    A factor fits a day if ``close * factor`` is ``within`` of ``adj_close``,
    so every day allows a range of factors.  Going back from the latest day, a
    stretch ends where the ranges of its days no longer overlap, which gives
    the fewest stretches.  Returns ``symbol, from_date, to_date, n_days,
    factor, adjustment``; the last is what the prices before ``from_date``
    were multiplied by then, null for the first stretch.  A security's days
    are as many as its calendar has, and are folded in one row.
    """
    low, high = ((F.col("adj_close") + s * within) / F.col("close") for s in (-1, 1))
    day = F.struct(F.col("trade_date").alias("from_date"), F.col("trade_date").alias("to_date"),
                   F.lit(1).cast("long").alias("n_days"), low.alias("low"), high.alias("high"))
    days = bar_dedup(bars).where("close > 0 and adj_close > 0").groupBy("symbol").agg(
        F.reverse(F.array_sort(F.collect_list(day))).alias("days"))
    kind = days.schema["days"].dataType

    def take(state: Column, day: Column) -> Column:
        now = state["now"]
        low, high = F.greatest(now["low"], day["low"]), F.least(now["high"], day["high"])
        longer = F.struct(day["from_date"].alias("from_date"), now["to_date"].alias("to_date"),
                          (now["n_days"] + 1).alias("n_days"), low.alias("low"), high.alias("high"))
        return F.when(low <= high, F.struct(state["done"].alias("done"), longer.alias("now"))).otherwise(
            F.struct(F.concat(state["done"], F.array(now)).alias("done"), day.alias("now")))

    first = F.struct(F.array().cast(kind).alias("done"), F.get("days", F.lit(0)).alias("now"))
    folded = F.aggregate(F.slice("days", 2, F.size("days")), first, take,
                         lambda state: F.concat(state["done"], F.array(state["now"])))
    stretches = days.select("symbol", F.explode(folded).alias("s")).select(
        "symbol", "s.from_date", "s.to_date", "s.n_days", ((F.col("s.low") + F.col("s.high")) / 2).alias("factor"))
    before = F.lag("factor").over(Window.partitionBy("symbol").orderBy("from_date"))
    return stretches.withColumn("adjustment", before / F.col("factor"))
