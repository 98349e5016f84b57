"""Daily price bars: deduplication, calendar alignment, returns, quality.

Per-symbol windows here hold one row per exchange day of that symbol, so a
window partition is bounded by the length of the calendar, not by the
volume of landed data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BAR_COLUMNS = ["open", "high", "low", "close", "adj_close", "volume", "ingested_at"]
TRADING_DAYS = 252


def utc_date(ts):
    """Calendar day (UTC) of a timestamp, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def bar_dedup(bars: DataFrame) -> DataFrame:
    """One bar per ``(symbol, trade_date)``: the latest ingested version."""
    latest = F.max_by(F.struct(*BAR_COLUMNS), F.col("ingested_at")).alias("b")
    return bars.groupBy("symbol", "trade_date").agg(latest).select(
        "symbol", "trade_date", *[F.col(f"b.{c}").alias(c) for c in BAR_COLUMNS]
    )


def aligned_prices(bars: DataFrame, calendar_bars: DataFrame | None = None) -> DataFrame:
    """Adjusted closes on the common calendar, forward-filled per symbol.

    The calendar is the distinct trade dates of ``calendar_bars`` (by
    default ``bars``), so a job that aligns a few symbols still uses every
    exchange day.  It is a short list bounded by the time span and travels
    as one broadcast row; each symbol takes the calendar days between its
    first and last bar.
    """
    dedup = bar_dedup(bars).select("symbol", "trade_date", "adj_close")
    source = bars if calendar_bars is None else calendar_bars
    calendar = source.agg(F.array_sort(F.collect_set("trade_date")).alias("days"))
    spans = dedup.groupBy("symbol").agg(
        F.min("trade_date").alias("first_day"), F.max("trade_date").alias("last_day")
    )
    days = spans.crossJoin(F.broadcast(calendar)).select(
        "symbol",
        F.explode(
            F.filter("days", lambda d: (d >= F.col("first_day")) & (d <= F.col("last_day")))
        ).alias("trade_date"),
    )
    joined = days.join(dedup, ["symbol", "trade_date"], "left")
    upto = Window.partitionBy("symbol").orderBy("trade_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return joined.select(
        "symbol",
        "trade_date",
        F.last("adj_close", ignorenulls=True).over(upto).alias("adj_close"),
        F.col("adj_close").isNull().alias("filled"),
    )


def log_returns(aligned: DataFrame) -> DataFrame:
    """``ln(p_t / p_{t-1})`` on the aligned calendar; null unless both are
    positive numbers."""
    w = Window.partitionBy("symbol").orderBy("trade_date")
    prev = F.lag("adj_close").over(w)
    first = F.row_number().over(w) == 1
    ok = (F.col("adj_close") > 0) & (prev > 0)
    out = aligned.select(
        "symbol", "trade_date", first.alias("is_first"),
        F.when(ok, F.ln(F.col("adj_close") / prev)).alias("log_return"),
    )
    return out.where(~F.col("is_first")).drop("is_first")


def bar_quality_report(bars: DataFrame) -> DataFrame:
    """Per symbol: repeats, corrected days, late rows, null closes, bad ranges."""
    distinct_rows = bars.dropDuplicates(["symbol", "trade_date", "ingested_at"])
    per_symbol = bars.groupBy("symbol").agg(F.count(F.lit(1)).alias("rows"))
    per_day = distinct_rows.groupBy("symbol", "trade_date").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_if(utc_date(F.col("ingested_at")) > F.col("trade_date")).alias("late"),
    )
    day_stats = per_day.groupBy("symbol").agg(
        F.sum("versions").alias("distinct_rows"),
        F.count_if(F.col("versions") >= 2).alias("corrected_days"),
        F.sum("late").alias("late_rows"),
    )
    dedup = bar_dedup(bars)
    bad = (F.col("high") < F.greatest("open", "close")) | (F.col("low") > F.least("open", "close"))
    final = dedup.groupBy("symbol").agg(
        F.count_if(F.col("close").isNull()).alias("null_close"),
        F.count_if(bad).alias("bad_range"),
    )
    return (
        per_symbol.join(day_stats, "symbol").join(final, "symbol")
        .select(
            "symbol", "rows",
            (F.col("rows") - F.col("distinct_rows")).alias("repeats"),
            "corrected_days", "late_rows", "null_close", "bad_range",
        )
    )
