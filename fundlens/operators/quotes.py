"""Quote pages: extraction, latest fetch per address, and report enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.functions.html import extract_quote

URL_TEMPLATE = "https://quotes.example.test/company/%s/"
QUOTE_COLUMNS = ["current_price", "high_52w", "low_52w"]


def _parsable():
    return (F.col("status").isNull() | (F.col("status") != 429)) & F.col("html").isNotNull()


def extract_quotes(pages: DataFrame) -> DataFrame:
    """``fetch_id, url, current_price, high_52w, low_52w`` per page; status
    429 or a missing page body gives nulls.  Row-local, no shuffle."""
    quote = F.when(_parsable(), extract_quote(F.col("html")))
    return pages.select("fetch_id", "url", quote.alias("q")).select(
        "fetch_id", "url", *[F.col(f"q.{c}").alias(c) for c in QUOTE_COLUMNS]
    )


def latest_pages(pages: DataFrame) -> DataFrame:
    """The latest fetch of every url (greatest fetched_at, then fetch_id)."""
    latest = pages.groupBy("url").agg(
        F.max_by(
            F.struct("fetch_id", "fetched_at", "status", "html"),
            F.struct("fetched_at", "fetch_id"),
        ).alias("p"),
        F.count(F.lit(1)).alias("fetches"),
    )
    return latest.select("url", "p.*", "fetches")


def quote_url(symbol):
    return F.format_string(URL_TEMPLATE, symbol)


def enrich_with_quotes(report: DataFrame, pages: DataFrame,
                       url_template: str = URL_TEMPLATE) -> DataFrame:
    """Every report row, plus the quote fields of its symbol's latest page.

    Only the latest fetch of each page is parsed; a report row without a
    usable page keeps null quote fields.  A report that has quote columns
    already keeps their values wherever its page gives none.
    """
    latest = extract_quotes(latest_pages(pages).select("fetch_id", "url", "status", "html"))
    keyed = report.withColumn("url", F.format_string(url_template, F.col("symbol")))
    had = [c for c in QUOTE_COLUMNS if c in report.columns]
    joined = keyed.withColumnsRenamed({c: f"old_{c}" for c in had}).join(
        latest.drop("fetch_id"), "url", "left")
    return joined.withColumns({c: F.coalesce(c, f"old_{c}") for c in had}).select(
        *[c for c in report.columns if c not in had], *QUOTE_COLUMNS)


def refresh_quotes(report: DataFrame, pages: DataFrame, url_template: str = URL_TEMPLATE) -> DataFrame:
    """Apply ``pages`` in the order they were fetched to the quotes of
    ``report``; each value stays until a later page gives another.

    The report may come with or without quote columns and ``quoted_at``, the
    time of the last page that gave a value, so later pages can be applied to
    what an earlier run wrote.  Pages shrink to their values before any
    shuffle.
    """
    order = ["fetched_at", "fetch_id"]
    values = pages.select("url", *order, F.when(_parsable(), extract_quote(F.col("html"))).alias("q")).select(
        "url", *order, *[F.col(f"q.{c}").alias(c) for c in QUOTE_COLUMNS]
    ).where(F.coalesce(*QUOTE_COLUMNS).isNotNull())
    new = values.groupBy("url").agg(
        F.max("fetched_at").alias("quoted_at"),
        *[F.max(F.when(F.col(c).isNotNull(), F.struct(*order, c)))[c].alias(c) for c in QUOTE_COLUMNS])
    columns = [*QUOTE_COLUMNS, "quoted_at"]
    had = [c for c in columns if c in report.columns]
    joined = report.withColumn("url", F.format_string(url_template, F.col("symbol"))).withColumnsRenamed(
        {c: f"old_{c}" for c in had}).join(new, "url", "left")
    return joined.withColumns({c: F.coalesce(c, f"old_{c}") for c in had}).select(
        *[c for c in report.columns if c not in had], *columns)


def quote_coverage(symbols: DataFrame, pages: DataFrame,
                   url_template: str = URL_TEMPLATE) -> DataFrame:
    """Why each symbol has, or lacks, a usable quote."""
    latest = latest_pages(pages)
    parsed = extract_quotes(latest.select("fetch_id", "url", "status", "html"))
    info = latest.select("url", "fetches", F.col("status").alias("latest_status")).join(
        parsed.select("url", "current_price"), "url"
    )
    keyed = symbols.select("symbol").distinct().withColumn(
        "url", F.format_string(url_template, F.col("symbol"))
    )
    out = keyed.join(info, "url", "left")
    outcome = (
        F.when(F.col("fetches").isNull(), "no_page")
        .when(F.col("latest_status").isNull(), "timeout")
        .when(F.col("latest_status") == 429, "rate_limited")
        .when(F.col("current_price").isNotNull(), "priced")
        .when(F.col("latest_status") != 200, "error_status")
        .otherwise("no_price")
    )
    return out.select(
        "symbol",
        F.coalesce(F.col("fetches"), F.lit(0)).alias("fetches"),
        "latest_status",
        outcome.alias("outcome"),
    )


def price_range_position(enriched: DataFrame) -> DataFrame:
    """Where the current price sits within the 52-week range."""
    ok = enriched.where(
        F.col("current_price").isNotNull() & F.col("high_52w").isNotNull()
        & F.col("low_52w").isNotNull() & (F.col("high_52w") > F.col("low_52w"))
    )
    return ok.select(
        "period", "symbol", "current_price",
        ((F.col("current_price") - F.col("low_52w")) / (F.col("high_52w") - F.col("low_52w")))
        .alias("range_position"),
        F.when(F.col("high_52w") != 0,
               100.0 * (F.col("high_52w") - F.col("current_price")) / F.col("high_52w"))
        .alias("pct_below_high"),
    )
