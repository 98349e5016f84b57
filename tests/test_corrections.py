"""Late files, shared files and repeated runs leave the right rows behind.

All file lines, reports and pages here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import tempfile

from fundlens.functions.cells import csv_cells
from fundlens.operators.clusters import component_labels
from fundlens.operators.quotes import enrich_with_quotes
from fundlens.plans.history import overwrite_periods
from fundlens.sources.disclosures import scan_fund_files
from pyspark.sql import functions as F

JAN, FEB = dt.date(2026, 1, 1), dt.date(2026, 2, 1)


def test_funds_that_share_a_file_both_count_from_zero(spark):
    manifest = spark.createDataFrame([(1, "A B"), (2, "A/B")], "fund_ord long, fund_name string")
    lines = spark.createDataFrame(
        [("A_B.csv", JAN, dt.datetime(2026, 2, 1), n, f"line {n}") for n in range(5)],
        "file_name string, period date, landed_at timestamp, line_no long, line string")
    rows = scan_fund_files(manifest, lines).collect()
    assert sorted((r["fund_ord"], r["pos"]) for r in rows) == [(f, n) for f in (1, 2) for n in range(5)]


def test_long_quoted_cell(spark):
    text = "x" * 50_000
    row = spark.createDataFrame([(f'a,"{text}"",",c',)], "line string").select(csv_cells(F.col("line"))).first()
    assert row[0] == ["a", text + '",', "c"]


def test_enriching_again_keeps_old_quotes_without_a_page(spark):
    report = spark.createDataFrame(
        [("ELM", 5.0, 6.0, 4.0)], "symbol string, current_price double, high_52w double, low_52w double")
    none = spark.createDataFrame(
        [], "fetch_id long, url string, fetched_at timestamp, status int, html string")
    assert [tuple(r) for r in enrich_with_quotes(report, none).collect()] == [("ELM", 5.0, 6.0, 4.0)]


def test_a_month_that_becomes_empty_is_cleared(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/table"
    table = spark.createDataFrame([(JAN, 1), (FEB, 2)], "period date, n int")
    overwrite_periods(table, path, [JAN, FEB])
    overwrite_periods(table.limit(0), path, [JAN])
    assert [(r["period"], r["n"]) for r in spark.read.parquet(path).collect()] == [(FEB, 2)]


def test_long_chain_is_one_component(spark):
    chain = spark.range(500).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    more = spark.createDataFrame([(900, 901), (901, 900), (950, 950), (None, 3)], "a long, b long")
    found = {r["node"]: r["component"] for r in component_labels(chain.union(more)).collect()}
    assert found == {**dict.fromkeys(range(501), 0), 900: 900, 901: 900, 950: 950}
