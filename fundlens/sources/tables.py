"""Explicit schemas for the landed tables, and a loader that applies them.

Reading with a declared schema keeps every job's plan stable and lets the
Parquet scan prune columns and push filters without sampling files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "fund_manifest": (
        "fund_ord bigint, fund_name string, amc string, category string, "
        "added_at timestamp"
    ),
    "disclosure_lines": (
        "file_name string, period date, landed_at timestamp, line_no bigint, "
        "line string"
    ),
    "listed_securities": (
        "listing_ord bigint, symbol string, company_name string, series string, "
        "isin string, listed_on date"
    ),
    "vendor_profiles": "vendor_symbol string, fetched_at timestamp, payload string",
    "quote_pages": (
        "fetch_id bigint, url string, fetched_at timestamp, status int, html string"
    ),
    "daily_bars": (
        "symbol string, trade_date date, open double, high double, low double, "
        "close double, adj_close double, volume bigint, ingested_at timestamp"
    ),
    "excluded_names": "raw_name string",
    "alias_rules": "rule_ord int, old string, new string",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class Tables:
    """Lazy access to the landed tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
