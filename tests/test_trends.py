"""Month-to-month measures, on rows made up for the tests and against plain
Python over the landed tables."""

from __future__ import annotations

from collections import defaultdict
from datetime import date

import pytest
from pyspark.sql import functions as F

from fundlens import catalog
from fundlens.functions.cells import plain_number
from fundlens.functions.names import canonical_words
from fundlens.operators import trends

JAN, FEB, MAR, MAY = (date(2024, m, 1) for m in (1, 2, 3, 5))


def test_turnover_weighs_movements_by_assets(spark):
    rows = [(JAN, 1, "A", 60.0, 40.0, 10.0, 5.0, 5.0), (JAN, 1, "A", 40.0, 60.0, 5.0, 10.0, -5.0),
            (JAN, 2, "B", 0.0, None, 7.0, 7.0, 0.0)]
    table = spark.createDataFrame(rows, "period date, fund_ord long, fund_name string, holding double,"
                                        " last_holding double, cur double, prev double, movement double")
    got = {r["fund_ord"]: tuple(r)[3:] for r in trends.fund_turnover(table).collect()}
    assert got[1] == pytest.approx((0.3, 0.3, 0.6, 1))
    assert got[2] == (0.0, 0.0, 0.0, 2)


def test_runs_end_where_a_month_is_missing(spark):
    rows = [(p, s, w) for p in (JAN, FEB, MAR, MAY) for s, w in (("X", 9.0), ("Y", 5.0 if p != FEB else 0.0))]
    table = spark.createDataFrame(rows, "period date, symbol string, normalised_holdings double")
    got = {tuple(r) for r in trends.consensus_stability(table, 2).collect()}
    assert got == {("X", 4, 3, JAN, 1), ("Y", 3, 1, MAY, 1)}


def test_drift_compares_successive_months_only(spark):
    rows = [(JAN, 1, "A", "X", 1.0), (JAN, 1, "A", "Y", 1.0), (FEB, 1, "A", "X", 2.0), (FEB, 1, "A", "Z", 6.0),
            (MAY, 1, "A", "X", 2.0), (FEB, 2, "B", "X", 2.0)]
    table = spark.createDataFrame(
        rows, "period date, fund_ord long, fund_name string, symbol string, holding double")
    assert [tuple(r) for r in trends.fund_style_drift(table).collect()] == [(FEB, 1, "A", 0.25, 1, 1, 1, True)]


def test_cut_records_equal_the_dropped_rows(spark, odd_dir):
    cut = catalog.quarantined_records(spark, odd_dir).collect()
    files = catalog.truncate_at_incomplete_row(spark, odd_dir).join(
        catalog.read_fund_manifest(spark, odd_dir).select("fund_ord", "file_name"), "fund_ord")
    counted = defaultdict(int)
    for row in cut:
        counted[row["period"], row["file_name"]] += 1
    assert cut and counted == {
        (r["period"], r["file_name"]): r["dropped_rows"] for r in files.collect() if r["dropped_rows"]}
    assert {r["reason"] for r in cut} <= {"blank_row", "incomplete_row", "after_end"}


def test_sectors_share_out_the_report(spark, small_dir):
    report = catalog.consensus_report(spark, small_dir).groupBy("period").count()
    sectors = catalog.sector_consensus(spark, small_dir).groupBy("period").agg(
        F.sum("n_securities").alias("n"), F.sum("total_weight").alias("weight"))
    rows = report.join(sectors, "period", "full").collect()
    assert rows and all(r["count"] == r["n"] and r["weight"] == pytest.approx(100) for r in rows)


def test_unresolved_names_over_all_months(spark, odd_dir):
    months = defaultdict(set)
    for r in catalog.unresolved_names(spark, odd_dir).collect():
        months[r["raw_name"]].add(r["period"])
    got = catalog.unresolved_name_trend(spark, odd_dir).collect()
    assert len(got) == len(months) and all(r["months"] == sorted(months[r["raw_name"]]) for r in got)


def test_optional_cleaners(spark):
    texts = [("1,200", 1200.0), ("12,00,000.5", 1200000.5), ("1,2", None), ("7", 7.0), (None, None)]
    table = spark.createDataFrame(texts, "text string, want double")
    for row in table.select("want", plain_number(F.col("text"), thousands=True), plain_number(F.col("text"))).collect():
        assert row[1] == row[0] and row[2] in (None, 7.0)
    names = [("EQUINOX BANK Ltd.", "EQUINOXBANK"), ("EQ - Elm Limited", "Elm"), ("Limited Oak", "LimitedOak")]
    table = spark.createDataFrame(names, "name string, want string")
    assert all(r[0] == r[1] for r in table.select("want", canonical_words(F.col("name"))).collect())


def test_unresolved_names_read_the_lines_once(spark, small_dir, monkeypatch):
    from fundlens.plans import consensus

    reads, file_read = [], consensus.FileRead
    monkeypatch.setattr(consensus, "FileRead", lambda *tables: reads.append(1) or file_read(*tables))
    assert catalog.unresolved_name_trend(spark, small_dir).count() > 0
    assert len(reads) == 1
