"""End-to-end jobs that read landed tables and write their outputs.

Each function takes the input DataFrames (read with the declared schemas of
:mod:`fundlens.sources.tables`) and an output folder, writes every output
the job owes, and returns a small summary: the written paths and the counts
a run reports.  Summaries are single aggregate rows, so nothing large ever
reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.operators.layout import FileRead
from fundlens.operators.profiles import build_security_master, profile_gaps
from fundlens.operators.quotes import enrich_with_quotes, latest_pages, refresh_quotes
from fundlens.plans.consensus import Consensus
from fundlens.plans.exports import CSV_OPTIONS, write_report, write_wide_by_period
from fundlens.plans.history import overwrite_periods
from fundlens.plans.names import NameMatrices
from fundlens.sources.disclosures import missing_fund_files
from fundlens.sources.manifest import read_fund_manifest


def _months(lines: DataFrame) -> list:
    return [r["period"] for r in lines.select("period").distinct().collect()]


def run_disclosure_ingest(manifest: DataFrame, lines: DataFrame, out_dir: str) -> dict:
    """Validated holdings by month, the quarantined records and the funds
    with no file.

    Superseded file copies are ignored and exact repeated lines count once;
    records cut off by an incomplete row go to the quarantine with their
    file and reason instead of the holdings.
    """
    read = FileRead(manifest, lines)
    paths = {
        "holdings": f"{out_dir}/holdings",
        "quarantine": f"{out_dir}/quarantine",
        "missing_files": f"{out_dir}/missing_files",
    }
    months = _months(lines)
    overwrite_periods(read.holdings(), paths["holdings"], months)
    overwrite_periods(read.quarantine(), paths["quarantine"], months)
    overwrite_periods(missing_fund_files(manifest, lines), paths["missing_files"], months)
    return paths


def run_consensus(manifest: DataFrame, lines: DataFrame, listing: DataFrame,
                  exclusions: DataFrame, out_dir: str) -> dict:
    """The monthly consensus report with its matrices and the names that
    could not be resolved.

    Writes one headed report CSV per month (rows in first-seen order), the
    wide holdings and movement matrices per month, and the unresolved names
    as a table; a name that does not resolve is reported, never fatal, and
    manifest funds without a file simply contribute nothing.
    """
    c = Consensus(manifest, lines, listing, exclusions)
    names = read_fund_manifest(manifest).select("fund_ord", "fund_name")
    row_cols = ["period", "symbol", "company_name"]
    paths = {
        "report": f"{out_dir}/report",
        "holdings_matrix": f"{out_dir}/holdings_matrix",
        "movement_matrix": f"{out_dir}/movement_matrix",
        "unresolved": f"{out_dir}/unresolved_names",
    }
    write_report(c.report_with_order, paths["report"])
    write_wide_by_period(c.matrix("holding"), row_cols, "holding", names, paths["holdings_matrix"])
    write_wide_by_period(c.matrix("movement"), row_cols, "movement", names, paths["movement_matrix"])
    overwrite_periods(c.unresolved(), paths["unresolved"], _months(lines))
    return paths


def run_name_matrices(manifest: DataFrame, lines: DataFrame, listing: DataFrame,
                      rules: DataFrame, out_dir: str, threshold: int = 85) -> dict:
    """Wide name-by-fund holdings and change matrices, one CSV per month.

    Each month's file has one row per cleaned name, a column per fund whose
    file exists that month (in manifest order), then the symbol: exact then
    fuzzy for holdings, exact only for change.
    """
    n = NameMatrices(manifest, lines, listing, rules, threshold)
    files = n.files_with_rows()
    paths = {"holdings": f"{out_dir}/name_holdings", "change": f"{out_dir}/name_change"}
    write_wide_by_period(n.holdings_matrix(), ["period", "name"], "holding", n.fund_names,
                         paths["holdings"], trailing=["symbol"], columns_from=files)
    write_wide_by_period(n.change_matrix(), ["period", "name"], "change", n.fund_names,
                         paths["change"], trailing=["symbol"], columns_from=files)
    return paths


def run_quote_enrichment(report: DataFrame, pages: DataFrame, out_dir: str) -> dict:
    """The report with current price and 52-week range from landed pages.

    Writes the enriched report as headed CSVs per month and returns how many
    latest pages were skipped for rate limiting (status 429) or a timeout.
    """
    path = f"{out_dir}/report_with_quotes"
    write_report(enrich_with_quotes(report, pages), path)
    skipped = latest_pages(pages).agg(
        F.count_if(F.col("status") == 429).alias("rate_limited"),
        F.count_if(F.col("status").isNull()).alias("timed_out"),
    ).first()
    return {"report": path, "rate_limited": skipped["rate_limited"], "timed_out": skipped["timed_out"]}


def run_quote_refresh(report: DataFrame, pages: DataFrame, out_dir: str) -> dict:
    """Apply newly landed pages to a report's quotes and write it as a table
    by month.  To go on later, read that table and pass it in as ``report``;
    it may be the one in ``out_dir``."""
    path = f"{out_dir}/report_with_latest_quotes"
    overwrite_periods(refresh_quotes(report, pages), path, [])
    return {"report": path}


def run_security_master(listing: DataFrame, profiles: DataFrame, out_dir: str) -> dict:
    """The symbol-to-company-name master as a headed CSV, with how many
    symbols had no profile or an unreadable one."""
    path = f"{out_dir}/security_master"
    (
        build_security_master(listing, profiles)
        .select(F.col("symbol").alias("Symbol"), F.col("company_name").alias("CompanyName"))
        .write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    )
    gaps = profile_gaps(listing, profiles).agg(
        F.count_if(F.col("source") == "missing").alias("missing"),
        F.count_if(F.col("source") == "invalid_json").alias("invalid_json"),
    ).first()
    return {"master": path, "missing": gaps["missing"], "invalid_json": gaps["invalid_json"]}
