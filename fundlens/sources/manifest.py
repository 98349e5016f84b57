"""The ordered fund list and the exchange listing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def expected_file_name(fund_name):
    """Disclosure file name of a fund: spaces and '/' become '_', plus .csv."""
    return F.concat(F.translate(fund_name, " /", "__"), F.lit(".csv"))


def read_fund_manifest(manifest: DataFrame) -> DataFrame:
    """One row per distinct fund name; a repeated name keeps its first row.

    Returns ``fund_ord, fund_name, file_name``.
    """
    return (
        manifest.groupBy("fund_name")
        .agg(F.min("fund_ord").alias("fund_ord"))
        .select("fund_ord", "fund_name", expected_file_name(F.col("fund_name")).alias("file_name"))
    )


def read_security_master(listing: DataFrame) -> DataFrame:
    """The listing as an ordered master: ``master_ord, symbol, company_name``."""
    return listing.select(
        F.col("listing_ord").alias("master_ord"), "symbol", "company_name"
    )


def filter_symbols(listing: DataFrame, start: str = "N") -> DataFrame:
    """Distinct non-empty symbols whose upper-cased first character >= start.

    There is no upper bound, so lower-case and punctuation-led symbols that
    sort after ``start`` are kept.
    """
    first = F.upper(F.substring("symbol", 1, 1))
    return (
        listing.select("symbol")
        .where((F.col("symbol") != "") & (first >= F.lit(start)))
        .distinct()
    )
