"""Each job with a plain-SQL statement of its result equals that SQL.

The SQL runs in DuckDB over the same Parquet tables, registered as views
under their table names; Spark runs the job.  Rows are compared as sorted
multisets, doubles to six decimals and timestamps to the second.
"""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pytest

from fundlens import catalog
from fundlens.operators import listing_sql
from fundlens.plans import consensus_sql

JOBS = {
    "read_fund_manifest": consensus_sql.READ_FUND_MANIFEST_SQL,
    "disclosure_ingest": consensus_sql.DISCLOSURE_INGEST_SQL,
    "detect_header": consensus_sql.DETECT_HEADER_SQL,
    "truncate_at_incomplete_row": consensus_sql.TRUNCATE_AT_INCOMPLETE_ROW_SQL,
    "coerce_positions": consensus_sql.COERCE_POSITIONS_SQL,
    "drop_empty_positions": consensus_sql.DROP_EMPTY_POSITIONS_SQL,
    "exclude_securities": consensus_sql.EXCLUDE_SECURITIES_SQL,
    "score_movement": consensus_sql.SCORE_MOVEMENT_SQL,
    "normalise_names": consensus_sql.NORMALISE_NAMES_SQL,
    "prepare_master": consensus_sql.PREPARE_MASTER_SQL,
    "prefix_index": consensus_sql.PREFIX_INDEX_SQL,
    "match_prefix": consensus_sql.MATCH_PREFIX_SQL,
    "attach_company_name": consensus_sql.ATTACH_COMPANY_NAME_SQL,
    "keep_last_position": consensus_sql.KEEP_LAST_POSITION_SQL,
    "overwritten_positions": consensus_sql.OVERWRITTEN_POSITIONS_SQL,
    "security_totals": consensus_sql.SECURITY_TOTALS_SQL,
    "normalise_holdings": consensus_sql.NORMALISE_HOLDINGS_SQL,
    "consensus_report": consensus_sql.CONSENSUS_REPORT_SQL,
    "holdings_matrix": consensus_sql.HOLDINGS_MATRIX_SQL,
    "movement_matrix": consensus_sql.MOVEMENT_MATRIX_SQL,
    "security_fund_count": consensus_sql.SECURITY_FUND_COUNT_SQL,
    "fund_activity_summary": consensus_sql.FUND_ACTIVITY_SUMMARY_SQL,
    "unresolved_names": consensus_sql.UNRESOLVED_NAMES_SQL,
    "excluded_positions": consensus_sql.EXCLUDED_POSITIONS_SQL,
    "top_consensus_moves": consensus_sql.TOP_CONSENSUS_MOVES_SQL,
    "consensus_weight_change": consensus_sql.CONSENSUS_WEIGHT_CHANGE_SQL,
    "read_security_master": listing_sql.READ_SECURITY_MASTER_SQL,
    "filter_symbols": listing_sql.FILTER_SYMBOLS_SQL,
    "bar_dedup": listing_sql.BAR_DEDUP_SQL,
    "file_corrections": listing_sql.FILE_CORRECTIONS_SQL,
    "missing_fund_files": listing_sql.MISSING_FUND_FILES_SQL,
    "aligned_prices": listing_sql.ALIGNED_PRICES_SQL,
    "log_returns": listing_sql.LOG_RETURNS_SQL,
    "bar_quality_report": listing_sql.BAR_QUALITY_REPORT_SQL,
    "security_master_build": listing_sql.SECURITY_MASTER_BUILD_SQL,
    "profile_gaps": listing_sql.PROFILE_GAPS_SQL,
    "fund_overlap": consensus_sql.FUND_OVERLAP_SQL,
    "fund_concentration": consensus_sql.FUND_CONCENTRATION_SQL,
    "fund_holding_history": consensus_sql.FUND_HOLDING_HISTORY_SQL,
    "fund_file_audit": consensus_sql.FUND_FILE_AUDIT_SQL,
    "approx_top_held_securities": consensus_sql.APPROX_TOP_HELD_SECURITIES_SQL,
    "skip_preamble": consensus_sql.SKIP_PREAMBLE_SQL,
    "position_change": consensus_sql.POSITION_CHANGE_SQL,
    "canonicalise_names": consensus_sql.CANONICALISE_NAMES_SQL,
    "apply_aliases": consensus_sql.APPLY_ALIASES_SQL,
    "keep_first_position": consensus_sql.KEEP_FIRST_POSITION_SQL,
    "merge_case_variants": consensus_sql.MERGE_CASE_VARIANTS_SQL,
    "match_exact": consensus_sql.MATCH_EXACT_SQL,
    "name_change_matrix": consensus_sql.NAME_CHANGE_MATRIX_SQL,
    "scan_fund_files": consensus_sql.SCAN_FUND_FILES_SQL,
    "report_csv_export": consensus_sql.REPORT_CSV_EXPORT_SQL,
    "report_csv_reload": consensus_sql.REPORT_CSV_RELOAD_SQL,
    "consensus_watchlist": consensus_sql.CONSENSUS_WATCHLIST_SQL,
    "watchlist_bars": consensus_sql.WATCHLIST_BARS_SQL,
    "return_covariance": consensus_sql.RETURN_COVARIANCE_SQL,
    "consensus_portfolio_performance": consensus_sql.CONSENSUS_PORTFOLIO_PERFORMANCE_SQL,
}


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if hasattr(v, "isoformat"):
        return str(v)[:19]
    return v


def _duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("job", sorted(JOBS))
def test_job_equals_sql(spark, folder, job):
    df = getattr(catalog, job)(spark, folder)
    got = sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)
    cur = _duck(folder).execute(JOBS[job])
    assert [c[0] for c in cur.description] == df.columns
    want = sorted((tuple(_norm(x) for x in r) for r in cur.fetchall()), key=repr)
    assert len(got) == len(want)
    assert got == want
