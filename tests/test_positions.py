"""Movement scores, the duplicate rules and the consensus totals."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fundlens.operators.positions import (
    coerce_positions,
    keep_first_position,
    keep_last_position,
    merge_case_variants,
    score_movement,
)
from fundlens.operators.totals import normalise_holdings, security_totals

P = dt.date(2026, 1, 1)

SCORE_CASES = [
    (10.0, 0.0, 1.0, 10.0),     # entry
    (0.0, 7.0, -1.0, -7.0),     # exit
    (12.0, 10.0, 0.5, 2.0),     # increase
    (8.0, 10.0, -0.5, -2.0),    # decrease
    (5.0, 5.0, 0.0, 0.0),       # unchanged
    (-3.0, 0.0, 0.0, 0.0),      # negative current
    (4.0, -2.0, 0.0, 0.0),      # negative previous
    (0.0, -2.0, 0.0, 0.0),
]


@pytest.mark.parametrize("cur, prev, score, movement", SCORE_CASES)
def test_score_cases(spark, cur, prev, score, movement):
    df = spark.createDataFrame([(cur, prev)], "cur double, prev double")
    row = score_movement(df).first()
    assert (row["score"], row["movement"]) == (score, movement)


def test_coerce_counts_bad_cells(spark):
    df = spark.createDataFrame([(None, 1.0, None), (1.0, 2.0, 3.0)], "holding double, cur double, prev double")
    got = [tuple(r) for r in coerce_positions(df).collect()]
    assert got == [(0.0, 1.0, 0.0, 2), (1.0, 2.0, 3.0, 0)]


def test_last_row_wins_not_summed(spark):
    rows = [(P, 1, "ELM", 3, "Elm A", 1.0, 10.0, 1.0), (P, 1, "ELM", 9, "Elm B", 2.0, 20.0, 0.5),
            (P, 2, "ELM", 1, "Elm", 4.0, 5.0, 1.0)]
    df = spark.createDataFrame(rows, "period date, fund_ord bigint, symbol string, row_ord bigint, "
                                     "raw_name string, holding double, movement double, score double")
    got = sorted((r["fund_ord"], r["row_ord"], r["holding"]) for r in keep_last_position(df).collect())
    assert got == [(1, 9, 2.0), (2, 1, 4.0)]
    totals = security_totals(keep_last_position(df)).first()
    assert (totals["total_holdings"], totals["total_movement"], totals["total_score"], totals["n_funds"]) == (6.0, 25.0, 1.5, 2)


def test_normalise_zero_total(spark):
    df = spark.createDataFrame([(P, "A", 0.0), (P, "B", 0.0), (dt.date(2026, 2, 1), "A", 3.0),
                                (dt.date(2026, 2, 1), "B", 1.0)], "period date, symbol string, total_holdings double")
    got = sorted((str(r["period"]), r["symbol"], r["normalised_holdings"]) for r in normalise_holdings(df).collect())
    assert got == [("2026-01-01", "A", 0.0), ("2026-01-01", "B", 0.0),
                   ("2026-02-01", "A", 75.0), ("2026-02-01", "B", 25.0)]


def test_first_row_then_case_merge(spark):
    rows = [(P, 1, "Elm", 1, 1.0, 0.1), (P, 1, "ELM", 2, 2.0, 0.2), (P, 1, "Elm", 3, 3.0, 0.3),
            (P, 2, "elm", 0, 9.0, 0.9), (P, 2, "Oak", 5, 4.0, 0.4)]
    df = spark.createDataFrame(rows, "period date, fund_ord bigint, name string, row_ord bigint, "
                                     "holding double, change double")
    first = keep_first_position(df)
    assert first.count() == 4
    got = sorted((r["name"], r["fund_ord"], r["row_ord"], r["holding"]) for r in merge_case_variants(first).collect())
    # Label from the smallest (fund_ord, row_ord); value from the fund's largest row_ord.
    assert got == [("Elm", 1, 2, 2.0), ("Elm", 2, 0, 9.0), ("Oak", 2, 5, 4.0)]


def test_totals_survive_repartitioning(spark, small_dir):
    from fundlens import catalog

    base = catalog.consensus_report(spark, small_dir)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = catalog.consensus_report(spark, small_dir)
        a = sorted((str(r.period), r.symbol, round(r.total_holdings, 6)) for r in base.collect())
        b = sorted((str(r.period), r.symbol, round(r.total_holdings, 6)) for r in again.collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b
    sums = base.groupBy("period").agg(F.sum("normalised_holdings").alias("s")).collect()
    assert all(abs(r["s"] - 100.0) < 1e-6 for r in sums)


def test_last_positions_of_numbers_need_no_sort(spark):
    df = spark.createDataFrame(
        [(1, 1, "ELM", 4, 1.0), (1, 1, "ELM", 9, None), (1, 2, "ELM", 3, 2.0)],
        "period int, fund_ord bigint, symbol string, row_ord bigint, holding double")
    last = keep_last_position(df)
    assert "SortAggregate" not in last._jdf.queryExecution().executedPlan().toString()
    assert sorted((r["fund_ord"], r["row_ord"], r["holding"], r["first_seen"]["row_ord"]) for r in last.collect()) == [
        (1, 9, None, 4), (2, 3, 2.0, 3)]


def test_case_variants_meet_in_one_shuffle(spark):
    rows = [(P, 1, "Elm", 3, 1.0), (P, 1, "ELM", 5, 2.0), (P, 2, "elm", 1, None), (P, 2, "Oak", 2, 4.0)]
    df = spark.createDataFrame(rows, "period date, fund_ord bigint, name string, row_ord bigint, holding double")
    merged = merge_case_variants(df)
    got = sorted((r["name"], r["fund_ord"], r["row_ord"], r["holding"]) for r in merged.collect())
    assert got == [("Elm", 1, 5, 2.0), ("Elm", 2, 1, None), ("Oak", 2, 2, 4.0)]
    plan = merge_case_variants(df)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
