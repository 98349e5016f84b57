"""Reading hand-built disclosure files: copies, layouts, truncation, cells."""

from __future__ import annotations

import datetime as dt

import pytest

from fundlens.operators.layout import FileRead
from fundlens.sources.disclosures import missing_fund_files, scan_fund_files
from fundlens.sources.manifest import read_fund_manifest

JAN = dt.date(2026, 1, 1)
FEB = dt.date(2026, 2, 1)
T0 = dt.datetime(2026, 2, 3, 10, 0, 0)
T1 = dt.datetime(2026, 2, 6, 10, 0, 0)

# The funds, file lines and holdings below are made up for the test.
MANIFEST = [
    (1, "Alpha Fund"),
    (2, "Beta/Gamma Fund"),
    (3, "Alpha Fund"),  # listed twice: the smaller fund_ord is kept
    (4, "Missing Fund"),
    (5, "Delta Fund"),
]

# Marker layout: the month line is record 3 and record 4 holds the header.
ALPHA = [
    "Alpha Fund",
    "Monthly portfolio statement",
    "as of 31 January 2026",
    ",Jan,,Dec,,,,",
    "Name of the Instrument,% of AUM,Quantity,% of AUM,Quantity,ISIN,Industry,Market Value",
    '"Elm, Corp Ltd",1.5,"1,200",1.0,1000,INE1,Banks,99',
    "",
    "Oak Ltd,2.0,500,2.0,400,INE2,Auto,10",
    "Pine Ltd,NA,5,1,4,INE3,IT,1",
    "Fir Ltd,1,1,1,1,INE4,IT,1",
]
# Plain layout with a six-cell header.
BETA = [
    "Beta/Gamma Fund",
    "January 2026",
    "Name,% of AUM,Qty,% of AUM,Qty,ISIN",
    "Elm Corp,1,10,1,0,X",
    "Oak, 2 ,-,2,5e1,Y",
    "Short,1,2",
    "Late,1,1,1,1,Z",
]
DELTA = ["Delta Fund", "", "header,only"]  # cut short: two records, so no header record


def _lines(spark):
    rows = []
    # An older copy of Alpha's file that a later landing supersedes.
    for i, line in enumerate(["old", "copy", "x", "y", "z", "Gone Ltd,1,1,1,1,Q,R,S"]):
        rows.append(("Alpha_Fund.csv", JAN, T0, i, line))
    for i, line in enumerate(ALPHA):
        rows.append(("Alpha_Fund.csv", JAN, T1, i * 3, line))  # line numbers with gaps
    rows.append(("Alpha_Fund.csv", JAN, T1, 15, ALPHA[5]))  # an exact repeat of a row
    for i, line in enumerate(BETA):
        rows.append(("Beta_Gamma_Fund.csv", JAN, T0, i, line))
    for i, line in enumerate(DELTA):
        rows.append(("Delta_Fund.csv", JAN, T0, i, line))
    rows.append(("alpha_fund.csv", FEB, T0, 0, "case differs"))
    rows.append(("Stray.csv", JAN, T0, 0, "belongs to no fund"))
    return spark.createDataFrame(
        rows, "file_name string, period date, landed_at timestamp, line_no bigint, line string"
    )


@pytest.fixture(scope="module")
def inputs(spark):
    manifest = spark.createDataFrame(
        [(o, n, "amc", None, T0) for o, n in MANIFEST],
        "fund_ord bigint, fund_name string, amc string, category string, added_at timestamp",
    )
    return manifest, _lines(spark)


def test_manifest_file_names(inputs):
    manifest, _ = inputs
    got = sorted(tuple(r) for r in read_fund_manifest(manifest).collect())
    assert got == [
        (1, "Alpha Fund", "Alpha_Fund.csv"),
        (2, "Beta/Gamma Fund", "Beta_Gamma_Fund.csv"),
        (4, "Missing Fund", "Missing_Fund.csv"),
        (5, "Delta Fund", "Delta_Fund.csv"),
    ]


def test_scan_numbers_lines_of_latest_copy(inputs):
    manifest, lines = inputs
    rows = scan_fund_files(manifest, lines).where("fund_ord = 1").orderBy("pos").collect()
    assert [r["line"] for r in rows] == ALPHA
    assert [r["pos"] for r in rows] == list(range(len(ALPHA)))
    assert [r["record_no"] for r in rows] == [0, 1, 2, 3, 4, 5, None, 6, 7, 8]


def test_repeated_lines_count_once_however_often_they_landed(spark, inputs):
    """Made-up lines 0 to 129 of one file; some landed twice, three or four times."""
    manifest, _ = inputs
    times = {3: 2, 64: 3, 65: 2, 127: 4, 128: 2}
    lines = spark.createDataFrame(
        [("Alpha_Fund.csv", JAN, T0, i, "" if i % 10 == 9 else f"line {i}")
         for i in range(130) for _ in range(times.get(i, 1))],
        "file_name string, period date, landed_at timestamp, line_no bigint, line string")
    df = scan_fund_files(manifest, lines)
    got = sorted((r["line_no"], r["pos"], r["record_no"]) for r in df.collect())
    assert got == [(i, i, None if i % 10 == 9 else i - i // 10) for i in range(130)]
    # Lines that landed once stay where they are.
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan


def test_layouts(inputs):
    manifest, lines = inputs
    got = {r["fund_ord"]: (r["layout"], r["header_record"], r["body_start"], r["width"])
           for r in FileRead(manifest, lines).layout.collect()}
    assert got == {1: ("marker", 3, 4, 8), 2: ("plain", 2, 3, 6), 5: ("plain", 2, 3, 0)}


def test_holdings_and_truncation(inputs):
    manifest, lines = inputs
    read = FileRead(manifest, lines)
    got = sorted(
        (r["fund_ord"], r["row_ord"], r["raw_name"], r["holding"], r["cur"], r["prev"])
        for r in read.holdings().collect()
    )
    assert got == [
        (1, 4, "Name of the Instrument", None, None, None),
        (1, 5, "Elm, Corp Ltd", 1.5, None, 1000.0),
        (1, 6, "Oak Ltd", 2.0, 500.0, 400.0),
        (2, 3, "Elm Corp", 1.0, 10.0, 0.0),
        (2, 4, "Oak", 2.0, None, 50.0),
    ]
    trunc = {r["fund_ord"]: (r["stop_record"], r["kept_rows"], r["dropped_rows"])
             for r in read.truncation().collect()}
    assert trunc == {1: (7, 3, 2), 2: (5, 2, 2), 5: (None, 0, 0)}
    cut = sorted((r["fund_ord"], r["record_no"], r["reason"]) for r in read.quarantine().collect())
    assert cut == [(1, 7, "incomplete_row"), (1, 8, "after_incomplete_row"),
                   (2, 5, "incomplete_row"), (2, 6, "after_incomplete_row")]


def test_skip_preamble_counts_physical_lines(inputs):
    manifest, lines = inputs
    got = sorted(
        (r["fund_ord"], r["row_ord"], r["raw_name"], r["holding"], r["cur"], r["prev"])
        for r in FileRead(manifest, lines).skip_preamble().collect()
    )
    # Alpha: pos 4 (the header) sets width 8; the empty line at pos 6 is no
    # record; pos 8 holds 'NA' and ends the file.  Beta: the first holding
    # is lost with the preamble; 'Short' ends the file.
    assert got == [
        (1, 4, "Name of the Instrument", None, None, None),
        (1, 5, "Elm, Corp Ltd", 1.5, None, 1000.0),
        (1, 7, "Oak Ltd", 2.0, 500.0, 400.0),
        (2, 4, "Oak", 2.0, None, 50.0),
    ]


def test_missing_files(inputs):
    manifest, lines = inputs
    got = sorted((str(r["period"]), r["fund_ord"], r["near_file"]) for r in missing_fund_files(manifest, lines).collect())
    assert ("2026-01-01", 4, None) in got
    assert ("2026-02-01", 1, "alpha_fund.csv") in got
    assert all(f != 1 for p, f, _ in got if p == "2026-01-01")


def test_lines_of_several_blocks_are_numbered_through_and_shuffled_once(spark, small_dir, monkeypatch):
    from fundlens.session import materialize
    from fundlens.sources import disclosures
    from fundlens.sources.tables import Tables

    t = Tables(spark, small_dir)
    copies = materialize(disclosures.fund_copies(t.fund_manifest, t.disclosure_lines), "copies")
    whole = disclosures.scan_lines(t.fund_manifest, t.disclosure_lines, copies)
    plan = whole._jdf.queryExecution().executedPlan().toString()
    # Only lines that landed more than once.
    assert plan.count("Exchange hashpartitioning") == 1
    want = sorted(map(tuple, whole.collect()), key=repr)
    monkeypatch.setattr(disclosures, "BLOCK_SIZE", 16)
    got = disclosures.scan_lines(t.fund_manifest, t.disclosure_lines, copies)
    assert sorted(map(tuple, got.collect()), key=repr) == want


def test_holdings_are_read_without_splitting_lines_again(inputs):
    read = FileRead(*inputs)
    for rows in (read.holdings(), read.skip_preamble()):
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert "split(" not in plan and "regexp_extract_all" not in plan
