"""End-to-end jobs write outputs that read back to the job results."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest

from fundlens import catalog
from fundlens.plans import pipelines
from fundlens.sources.tables import Tables


def _rows(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def tables(spark, small_dir):
    return Tables(spark, small_dir)


@pytest.fixture()
def out_dir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_ingest_writes_holdings_quarantine_and_missing(spark, small_dir, tables, out_dir):
    paths = pipelines.run_disclosure_ingest(tables.fund_manifest, tables.disclosure_lines, out_dir)
    want = catalog.disclosure_ingest(spark, small_dir)
    got = spark.read.parquet(paths["holdings"])
    assert _rows(got, want.columns) == _rows(want)
    quarantined = spark.read.parquet(paths["quarantine"])
    dropped = catalog.truncate_at_incomplete_row(spark, small_dir).agg({"dropped_rows": "sum"}).first()[0]
    assert quarantined.count() == dropped
    assert set(quarantined.select("reason").distinct().toPandas()["reason"]) <= {
        "incomplete_row", "after_incomplete_row"}
    missing = spark.read.parquet(paths["missing_files"])
    assert missing.count() == catalog.missing_fund_files(spark, small_dir).count()
