"""Past states of the consensus, its backtest and resumable quotes."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from table_rows import rows_of

from fundlens import catalog
from fundlens.operators.backtest import consensus_backtest, month_prices
from fundlens.operators.quotes import refresh_quotes
from fundlens.plans.consensus import REPORT_COLUMNS, Consensus
from fundlens.plans.pipelines import run_quote_refresh
from fundlens.session import scratch_path
from fundlens.sources.tables import Tables

BARS = ("symbol string, trade_date date, open double, high double, low double, close double, adj_close double,"
        " volume long, ingested_at timestamp")


def rounded(df, cols):
    return sorted([tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in rows_of(df, cols)], key=repr)


def test_every_state_equals_a_report_on_what_had_landed(spark, odd_dir):
    t = Tables(spark, odd_dir)
    vintages = catalog.consensus_vintages(spark, odd_dir).cache()
    as_ofs = sorted(r[0] for r in vintages.select("as_of").distinct().collect())
    first, last = t.disclosure_lines.agg(F.min("landed_at"), F.max("landed_at")).first()
    months = (last.year - first.year) * 12 + last.month - first.month
    assert len(as_ofs) <= months + 1 and as_ofs[-1] == (last.replace(day=1) + dt.timedelta(32)).date().replace(day=1)
    assert rounded(vintages.where(F.col("as_of") == as_ofs[-1]), REPORT_COLUMNS) == rounded(
        catalog.consensus_report(spark, odd_dir), REPORT_COLUMNS)
    for as_of in (as_ofs[0], as_ofs[len(as_ofs) // 2]):
        landed = t.disclosure_lines.where(F.col("landed_at") < F.lit(as_of).cast("timestamp"))
        report = Consensus(t.fund_manifest, landed, t.listed_securities, t.excluded_names).report
        assert rounded(vintages.where(F.col("as_of") == as_of), REPORT_COLUMNS) == rounded(report, REPORT_COLUMNS)
    vintages.unpersist()


def bar(symbol, day, price, ingested=1):
    return symbol, day, 1.0, 1.0, 1.0, 1.0, price, 1, dt.datetime(2026, 9, ingested)


def test_prices_are_those_known_at_the_month_start(spark):
    rows = [bar("A", dt.date(2026, 1, 5), 10.0), bar("A", dt.date(2026, 1, 30), 20.0), bar("A", dt.date(2026, 1, 30), 21.0, 2),
            bar("A", dt.date(2026, 2, 27), None), bar("A", dt.date(2026, 4, 1), 42.0), bar("B", dt.date(2026, 2, 2), 0.0),
            bar("B", dt.date(2026, 4, 2), 3.0), bar("C", dt.date(2026, 2, 2), 8.0), bar("C", dt.date(2026, 4, 30), 4.0)]
    bars = spark.createDataFrame(rows, BARS)
    jan, feb, apr = (dt.date(2026, m, 1) for m in (1, 2, 4))
    assert rows_of(month_prices(bars)) == sorted([
        ("A", jan, None, 21.0), ("A", feb, 21.0, 21.0), ("A", apr, 21.0, 42.0), ("B", feb, None, 0.0),
        ("B", apr, 0.0, 3.0), ("C", feb, None, 8.0), ("C", apr, 8.0, 4.0)], key=repr)
    weights = [(apr, feb, "A", 30.0), (apr, feb, "B", 50.0), (apr, feb, "C", 10.0), (apr, feb, "D", 10.0),
               (apr, jan, "A", 100.0), (jan, jan, "A", 100.0), (feb, jan, "A", 100.0), (feb, jan, "C", 0.0)]
    vintages = spark.createDataFrame(weights, "as_of date, period date, symbol string, normalised_holdings double")
    assert sorted(map(tuple, consensus_backtest(vintages, bars).collect())) == [
        (feb, jan, 1, 0.0, 0.0), (apr, feb, 2, pytest.approx((30 * 1 - 10 * .5) / 40), pytest.approx(.25))]
    assert consensus_backtest(vintages, bars, most=1).where(F.col("month") == apr).first()["portfolio_return"] == 1.0


def test_landed_backtest_has_one_row_per_month(spark, small_dir):
    rows = catalog.consensus_backtest(spark, small_dir).collect()
    assert rows and len({r["month"] for r in rows}) == len(rows) and all(1 <= r["n_securities"] <= 50 for r in rows)


def test_quotes_applied_in_runs_equal_one_run(spark, odd_dir):
    report = catalog.consensus_report(spark, odd_dir)
    pages = Tables(spark, odd_dir).quote_pages
    whole = refresh_quotes(report, pages)
    cut = pages.agg(F.percentile_approx(F.unix_micros("fetched_at"), 0.4)).first()[0]
    folder = scratch_path(spark, "quotes")
    for part in (F.unix_micros("fetched_at") < cut, F.unix_micros("fetched_at") >= cut):
        written = run_quote_refresh(report, pages.where(part), folder)["report"]
        report = spark.read.parquet(written)
    assert rows_of(report, whole.columns) == rows_of(whole)
    known = whole.where("current_price is not null").count()
    assert known >= catalog.quote_enrichment(spark, odd_dir).where("current_price is not null").count() > 0


def test_a_page_without_a_value_keeps_the_old_one(spark):
    def page(n, day, price=None, high=None, status=200):
        items = [("Current Price", [price]), ("High / Low", [high, 1])]
        html = "".join(f'<li class="flex flex-space-between"><span class="name">{k}</span>'
                       + "".join(f'<span class="number">{v}</span>' for v in vs) + "</li>"
                       for k, vs in items if vs[0])
        return n, "https://quotes.example.test/company/ELM/", dt.datetime(2026, 1, day), status, html

    pages = spark.createDataFrame(
        [page(1, 1, 5, 9), page(3, 2, 6), page(2, 2, 7), page(4, 3), page(5, 4, 8, 8, 429), (6, page(1, 5)[1], dt.datetime(2026, 1, 5), None, None)],
        "fetch_id long, url string, fetched_at timestamp, status int, html string")
    report = spark.createDataFrame([("ELM",), ("OAK",)], "symbol string")
    assert {tuple(r) for r in refresh_quotes(report, pages).collect()} == {
        ("ELM", 6.0, 9.0, 1.0, dt.datetime(2026, 1, 2)), ("OAK", None, None, None, None)}
