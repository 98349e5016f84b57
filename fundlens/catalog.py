"""Named jobs over a folder of landed tables.

Each function takes a SparkSession and the folder holding the landed
Parquet tables, and returns the job's result as a DataFrame.  They are the
entry points a scheduler or notebook calls; the work lives in
``fundlens.operators`` and ``fundlens.plans``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.operators import layout, positions as pos, trends
from fundlens.operators.matching import (
    match_prefix as _match_prefix,
    prefix_index as _prefix_index,
    prepare_master as _prepare_master,
)
from fundlens.functions.names import name_key
from fundlens.plans.consensus import Consensus
from fundlens.sources import disclosures, manifest as man
from fundlens.sources.tables import Tables


def _consensus(spark: SparkSession, data_dir: str) -> Consensus:
    t = Tables(spark, data_dir)
    return Consensus(t.fund_manifest, t.disclosure_lines, t.listed_securities, t.excluded_names)


# ------------------------------------------------------------ sources ---

def read_fund_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered fund list, one row per distinct fund, with its file name."""
    return man.read_fund_manifest(Tables(spark, data_dir).fund_manifest)


def read_security_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exchange listing as the ordered security master."""
    return man.read_security_master(Tables(spark, data_dir).listed_securities)


def filter_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed symbols from the letter N upward."""
    return man.filter_symbols(Tables(spark, data_dir).listed_securities)


def scan_fund_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each manifest fund's file lines per month, numbered."""
    t = Tables(spark, data_dir)
    return disclosures.scan_fund_files(t.fund_manifest, t.disclosure_lines)


def detect_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header record and body start of every fund file."""
    t = Tables(spark, data_dir)
    read = layout.FileRead(t.fund_manifest, t.disclosure_lines)
    return read.layout.select("period", "fund_ord", "layout", "header_record", "body_start", "width")


def truncate_at_incomplete_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file, where the body is cut and how many rows survive."""
    t = Tables(spark, data_dir)
    read = layout.FileRead(t.fund_manifest, t.disclosure_lines)
    return read.truncation().select("period", "fund_ord", "stop_record", "kept_rows", "dropped_rows")


def disclosure_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated holdings: one row per kept body record per fund and month."""
    return _consensus(spark, data_dir).holdings


def skip_preamble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headerless read of every fund file after four physical lines."""
    t = Tables(spark, data_dir)
    return layout.skip_preamble(t.fund_manifest, t.disclosure_lines)


def missing_fund_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest funds without a file per month, with a near-miss file name."""
    t = Tables(spark, data_dir)
    return disclosures.missing_fund_files(t.fund_manifest, t.disclosure_lines)


# ----------------------------------------------------------- positions ---

def coerce_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdings with unparseable numbers set to 0 and a count of bad cells."""
    rows = pos.coerce_positions(_consensus(spark, data_dir).holdings)
    return rows.select("period", "fund_ord", "row_ord", "raw_name", "holding", "cur", "prev", "bad_cells")


def drop_empty_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coerced holdings that show a position in at least one month."""
    rows = pos.drop_empty_positions(pos.coerce_positions(_consensus(spark, data_dir).holdings))
    return rows.select("period", "fund_ord", "row_ord", "raw_name", "holding", "cur", "prev")


def exclude_securities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdings minus rows whose raw name is excluded."""
    t = Tables(spark, data_dir)
    c = _consensus(spark, data_dir)
    rows = pos.exclude_securities(c.holdings, t.excluded_names)
    return rows.select("period", "fund_ord", "row_ord", "raw_name", "holding", "cur", "prev")


def score_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entry, exit, increase and decrease scores of live positions."""
    return _consensus(spark, data_dir).scored.select(
        "period", "fund_ord", "row_ord", "raw_name", "holding", "score", "movement"
    )


def keep_last_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fund's last resolved row per security and month."""
    return pos.keep_last_position(_consensus(spark, data_dir).resolved).select(
        "period", "fund_ord", "symbol", "row_ord", "raw_name", "holding", "movement", "score"
    )


def overwritten_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolved rows overwritten by a later row of the same symbol."""
    return pos.overwritten_positions(_consensus(spark, data_dir).resolved)


# ------------------------------------------------------------ matching ---

def normalise_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upper-case alphanumeric match key of every raw holding name."""
    names = _consensus(spark, data_dir).holdings.select("raw_name").distinct()
    return names.withColumn("name_key", name_key(F.col("raw_name")))


def prepare_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing rows with their prefix-matching name key."""
    return _consensus(spark, data_dir).prepared


def prefix_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts per name-key prefix of length 2 to 20."""
    return _consensus(spark, data_dir).index


def match_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbol of each raw holding name by its shortest unique prefix."""
    c = _consensus(spark, data_dir)
    return _match_prefix(c.holdings.select("raw_name"), c.index)


def attach_company_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company name of every prefix-matched symbol."""
    c = _consensus(spark, data_dir)
    matched = _match_prefix(c.holdings.select("raw_name"), c.index).where(
        F.col("symbol").isNotNull()
    )
    from fundlens.operators.matching import attach_company_name as attach

    return attach(matched, c.prepared)


# -------------------------------------------------------------- totals ---

def security_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and security: totals over funds' kept positions."""
    from fundlens.operators.totals import security_totals as totals

    return totals(_consensus(spark, data_dir).positions).select(
        "period", "symbol", "total_holdings", "total_movement", "total_score", "n_funds"
    )


def normalise_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each security's share of the month's total holdings."""
    return _consensus(spark, data_dir).report_with_order.select(
        "period", "symbol", "total_holdings", "normalised_holdings"
    )


def consensus_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and security: total score, movement, holdings and weight."""
    return _consensus(spark, data_dir).report


def holdings_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long form of the security-by-fund holdings matrix."""
    return _consensus(spark, data_dir).matrix("holding")


def movement_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long form of the security-by-fund movement matrix."""
    return _consensus(spark, data_dir).matrix("movement")


def fund_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per security and month: fund name to holding, movement and score."""
    return _consensus(spark, data_dir).breakdown()


def unresolved_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw names prefix matching cannot resolve, per month."""
    return _consensus(spark, data_dir).unresolved()


# -------------------------------------------------------- name matrices ---

def _names(spark: SparkSession, data_dir: str):
    from fundlens.plans.names import NameMatrices

    t = Tables(spark, data_dir)
    return NameMatrices(t.fund_manifest, t.disclosure_lines, t.listed_securities, t.alias_rules)


def position_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain change in quantity of each headerless-read row."""
    return pos.position_change(_names(spark, data_dir).rows).select(
        "period", "fund_ord", "row_ord", "raw_name", "cur", "prev", "change"
    )


def canonicalise_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case-preserving cleaned name of every headerless-read raw name."""
    return _names(spark, data_dir).canonical


def apply_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alias rules applied to every cleaned holding and master name."""
    return _names(spark, data_dir).aliases


def keep_first_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """First row per fund, month and exactly-spelled cleaned name."""
    return _names(spark, data_dir).first_rows.select(
        "period", "fund_ord", "name", "row_ord", "holding", "change"
    )


def merge_case_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """One label per month for names equal but for case, one value per fund."""
    return _names(spark, data_dir).merged.select(
        "period", "name", "fund_ord", "row_ord", "holding", "change"
    )


def match_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbol of each label by exact equality with a cleaned master name."""
    return _names(spark, data_dir).exact


def match_fuzzy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best similar master name of each label, accepted at 85."""
    return _names(spark, data_dir).fuzzy


def resolve_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact, then fuzzy for the misses, with the method that succeeded."""
    return _names(spark, data_dir).cascade


def name_holdings_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long form of the cleaned-name-by-fund holdings matrix."""
    return _names(spark, data_dir).holdings_matrix()


def name_change_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long form of the cleaned-name-by-fund change matrix."""
    return _names(spark, data_dir).change_matrix()


def match_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: how many labels were resolved, by method."""
    return _names(spark, data_dir).coverage()


# -------------------------------------------------------------- quotes ---

def extract_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current price and 52-week high and low of every landed quote page."""
    from fundlens.operators.quotes import extract_quotes as extract

    return extract(Tables(spark, data_dir).quote_pages)


def quote_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The consensus report with quote fields from the latest pages."""
    from fundlens.operators.quotes import enrich_with_quotes

    return enrich_with_quotes(_consensus(spark, data_dir).report, Tables(spark, data_dir).quote_pages)


def quote_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reported symbol, whether a usable quote was found and why not."""
    from fundlens.operators.quotes import quote_coverage as coverage

    return coverage(_consensus(spark, data_dir).report, Tables(spark, data_dir).quote_pages)


def price_range_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reported security's current price within its 52-week range."""
    from fundlens.operators.quotes import price_range_position as position

    return position(quote_enrichment(spark, data_dir))


def security_master_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbol-to-company-name master from listed symbols and profiles."""
    from fundlens.operators.profiles import build_security_master

    t = Tables(spark, data_dir)
    return build_security_master(t.listed_securities, t.vendor_profiles)


def profile_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source of each master symbol's company name, or why it is missing."""
    from fundlens.operators.profiles import profile_gaps as gaps

    t = Tables(spark, data_dir)
    return gaps(t.listed_securities, t.vendor_profiles)


# -------------------------------------------------------------- prices ---

def bar_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One bar per symbol and day, the latest ingested version."""
    from fundlens.operators.prices import bar_dedup as dedup

    return dedup(Tables(spark, data_dir).daily_bars)


def aligned_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjusted closes on the exchange calendar, forward-filled."""
    from fundlens.operators.prices import aligned_prices as aligned

    return aligned(Tables(spark, data_dir).daily_bars)


def log_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily log returns on the aligned calendar."""
    from fundlens.operators.prices import aligned_prices as aligned, log_returns as returns

    return returns(aligned(Tables(spark, data_dir).daily_bars))


def bar_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Defects of each symbol's landed bars."""
    from fundlens.operators.prices import bar_quality_report as quality

    return quality(Tables(spark, data_dir).daily_bars)


def _watch(spark: SparkSession, data_dir: str):
    from fundlens.operators.portfolio import watchlist
    from fundlens.session import materialize

    report = _consensus(spark, data_dir).report
    return materialize(watchlist(report, Tables(spark, data_dir).daily_bars), "watchlist")


def _watch_returns(spark: SparkSession, data_dir: str):
    from fundlens.operators.prices import aligned_prices as aligned, log_returns as returns
    from fundlens.operators.portfolio import watch_returns

    watch = _watch(spark, data_dir)
    all_bars = Tables(spark, data_dir).daily_bars
    bars = all_bars.join(F.broadcast(watch.select("symbol")), "symbol", "left_semi")
    return returns(aligned(bars, calendar_bars=all_bars)), watch


def consensus_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 50 securities of the latest month by consensus weight with bars."""
    return _watch(spark, data_dir)


def watchlist_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated bars of the watchlist securities."""
    from fundlens.operators.prices import bar_dedup as dedup

    watch = _watch(spark, data_dir)
    return dedup(Tables(spark, data_dir).daily_bars).join(
        F.broadcast(watch.select("symbol")), "symbol", "left_semi"
    ).drop("ingested_at")


def return_covariance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annualised covariance of daily log returns for watchlist pairs."""
    from fundlens.operators.portfolio import return_covariance as cov

    r, watch = _watch_returns(spark, data_dir)
    return cov(r, watch)


def consensus_portfolio_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, volatility and Sharpe ratio of the watchlist at its weights."""
    from fundlens.operators.portfolio import portfolio_performance

    r, watch = _watch_returns(spark, data_dir)
    return portfolio_performance(r, watch)


def max_sharpe_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-only watchlist weights with the greatest Sharpe ratio."""
    from fundlens.operators.portfolio import max_sharpe_weights as solve, moments

    r, watch = _watch_returns(spark, data_dir)
    return solve(moments(r, watch))


def efficient_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest volatility at 50 target returns of the watchlist."""
    from fundlens.operators.portfolio import efficient_frontier as frontier, moments

    r, watch = _watch_returns(spark, data_dir)
    return frontier(moments(r, watch))


# ----------------------------------------------------------- analytics ---

def fund_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fund and month: counts of entries, exits, increases, decreases."""
    from fundlens.operators.analytics import fund_activity_summary as summary

    return summary(_consensus(spark, data_dir).scored)


def top_consensus_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, the 20 most bought and 20 most sold securities."""
    from fundlens.operators.analytics import top_consensus_moves as top

    return top(_consensus(spark, data_dir).report)


def consensus_weight_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of each security's weight from the previous month."""
    from fundlens.operators.analytics import consensus_weight_change as change

    return change(_consensus(spark, data_dir).report)


def security_fund_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per security and month: funds holding, buying and selling it."""
    from fundlens.operators.analytics import security_fund_count as count

    return count(_consensus(spark, data_dir).positions)


def fund_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fund and month: position count, top-ten share and Herfindahl."""
    from fundlens.operators.analytics import fund_concentration as conc

    return conc(_consensus(spark, data_dir).positions)


def fund_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fund and month, the five funds whose holdings overlap it most."""
    from fundlens.operators.overlap import fund_overlap as overlap

    return overlap(_consensus(spark, data_dir).positions)


def excluded_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, the excluded names that appeared and their holdings."""
    from fundlens.operators.analytics import excluded_positions as excluded

    return excluded(_consensus(spark, data_dir).holdings, Tables(spark, data_dir).excluded_names)


def fund_holding_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fund and security: months held, first and last, gaps."""
    from fundlens.operators.analytics import fund_holding_history as history

    return history(_consensus(spark, data_dir).positions)


def file_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disclosure files that landed more than once."""
    from fundlens.operators.analytics import file_corrections as corrections

    return corrections(Tables(spark, data_dir).disclosure_lines)


def fund_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and fund: file presence, copies, layout and survival."""
    from fundlens.operators.analytics import fund_file_audit as audit

    t = Tables(spark, data_dir)
    read = _consensus(spark, data_dir).file_read
    lines = t.disclosure_lines
    funds = man.read_fund_manifest(t.fund_manifest)
    periods = lines.select("period").distinct()
    return audit(
        funds, lines, read.layout, read.truncation(),
        lambda f: disclosures.funds_by_period(f, periods),
    )


def approx_distinct_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct raw names per fund and month."""
    from fundlens.operators.analytics import approx_distinct_names as approx

    return approx(_consensus(spark, data_dir).holdings)


def approx_position_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 of position size per month."""
    from fundlens.operators.analytics import approx_position_quantiles as approx

    return approx(_consensus(spark, data_dir).scored)


def approx_top_held_securities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, the 20 securities held by the most funds."""
    from fundlens.operators.analytics import approx_top_held_securities as approx

    return approx(_consensus(spark, data_dir).positions)


# ---------------------------------------------------- names across jobs ---

def _cleaned_ingest_names(t: Tables, c: Consensus):
    """Distinct ingest raw names with prefix symbol and cleaned name."""
    from fundlens.functions.names import canonical_name, with_aliases
    from fundlens.operators.matching import master_keys
    from fundlens.session import materialize

    prefix = _match_prefix(c.holdings.select("raw_name"), c.index)
    cleaned = with_aliases(
        prefix.withColumn("canonical", canonical_name(F.col("raw_name"))), "canonical", "name", t.alias_rules)
    # Written once, as names are matched and then joined to what they match.
    return materialize(cleaned.drop("canonical"), "ingest-names"), master_keys(t.listed_securities, t.alias_rules)


def matcher_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prefix-match symbol against exact-then-fuzzy symbol, per raw name."""
    return _matcher_agreement(Tables(spark, data_dir), _consensus(spark, data_dir))


def _matcher_agreement(t: Tables, c: Consensus) -> DataFrame:
    from fundlens.operators.matching import resolve_cascade as cascade

    cleaned, keys = _cleaned_ingest_names(t, c)
    resolved = cascade(cleaned.select("name").distinct(), keys)
    out = cleaned.join(resolved, "name", "left").select(
        "raw_name",
        cleaned["symbol"].alias("prefix_symbol"),
        resolved["symbol"].alias("cascade_symbol"),
        "method",
    )
    agree = F.when(
        F.col("prefix_symbol").isNotNull() & F.col("cascade_symbol").isNotNull(),
        F.col("prefix_symbol") == F.col("cascade_symbol"),
    )
    return out.withColumn("agree", agree)


def name_variant_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of raw names that spell the same security."""
    from fundlens.operators.clusters import name_variant_clusters as clusters

    cleaned, _ = _cleaned_ingest_names(Tables(spark, data_dir), _consensus(spark, data_dir))
    return clusters(
        cleaned.select("raw_name", "name_key", F.lower("name").alias("cleaned"), "symbol")
    )


def approx_fuzzy_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted similarity matches only, from the lossless blocked join."""
    return _names(spark, data_dir).fuzzy.where(F.col("symbol").isNotNull())


# ------------------------------------------------------------- exports ---

def _scratch(spark: SparkSession, label: str) -> str:
    import uuid

    from fundlens.session import checkpoint_dir

    return f"{checkpoint_dir(spark)}/fundlens-{label}-{uuid.uuid4().hex}"


def report_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the monthly reports as headed CSV files and read them back."""
    from fundlens.plans.exports import read_report, write_report

    path = _scratch(spark, "report-csv")
    write_report(_consensus(spark, data_dir).report_with_order, path)
    return read_report(spark, path).drop("current_price", "high_52w", "low_52w")


def report_csv_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload written report files, adding absent quote columns as null."""
    from fundlens.plans.exports import read_report, write_report

    path = _scratch(spark, "report-csv")
    write_report(_consensus(spark, data_dir).report_with_order, path)
    return read_report(spark, path)


def holdings_matrix_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Security-by-fund holdings in wide form, one column per fund."""
    from fundlens.plans.exports import wide_matrix

    t = Tables(spark, data_dir)
    long = _consensus(spark, data_dir).matrix("holding")
    names = man.read_fund_manifest(t.fund_manifest).select("fund_ord", "fund_name")
    return wide_matrix(long, ["period", "symbol", "company_name"], "holding", names)


def name_matrix_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned-name-by-fund holdings and change matrices in wide form."""
    from fundlens.plans.exports import wide_matrix

    n = _names(spark, data_dir)
    names = n.fund_names
    hold = wide_matrix(n.holdings_matrix(), ["period", "name"], "holding", names, ["symbol"])
    change = wide_matrix(n.change_matrix(), ["period", "name"], "change", names, ["symbol"])
    return hold.withColumn("matrix", F.lit("holding")).unionByName(
        change.withColumn("matrix", F.lit("change")), allowMissingColumns=True
    )


# --------------------------------------------------------------- trends ---

def quarantined_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records cut off from a fund's file by an incomplete row, and why."""
    t = Tables(spark, data_dir)
    return layout.FileRead(t.fund_manifest, t.disclosure_lines).cut_records()


def fund_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fund and month, the share of its portfolio bought and sold."""
    t = Tables(spark, data_dir)
    rows = layout.FileRead(t.fund_manifest, t.disclosure_lines).holdings_of_two_months()
    return trends.fund_turnover(pos.live_scored_positions(rows, t.excluded_names))


def consensus_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per security, its months among the 20 largest consensus weights."""
    return trends.consensus_stability(_consensus(spark, data_dir).report)


def sector_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's consensus weights and scores by sector."""
    return trends.sector_consensus(
        _consensus(spark, data_dir).report, Tables(spark, data_dir).vendor_profiles)


def fund_style_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fund, how much of its portfolio stayed since the month before."""
    return trends.fund_style_drift(_consensus(spark, data_dir).positions)


def unresolved_name_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names without a prefix match: their months, and their other match."""
    c = _consensus(spark, data_dir)
    return trends.unresolved_name_trend(
        c.scored, c.matches.where(F.col("symbol").isNull()), _matcher_agreement(Tables(spark, data_dir), c))


# ------------------------------------------------------- past and future ---

def _written_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    from fundlens.plans.vintages import consensus_vintages, write_vintages
    from fundlens.session import scratch_path

    t = Tables(spark, data_dir)
    path = scratch_path(spark, "vintages")
    found = consensus_vintages(t.fund_manifest, t.disclosure_lines, t.listed_securities, t.excluded_names)
    write_vintages(found, path)
    return spark.read.schema(found.schema).parquet(path).select(found.columns)


def consensus_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every month's report as it stood at each month start."""
    return _written_vintages(spark, data_dir)


def consensus_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly returns of a portfolio at the consensus weights known then."""
    from fundlens.operators.backtest import consensus_backtest as backtest

    return backtest(_written_vintages(spark, data_dir), Tables(spark, data_dir).daily_bars)


def quote_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report with the last value that any landed page gave each quote."""
    from fundlens.operators.quotes import refresh_quotes

    return refresh_quotes(_consensus(spark, data_dir).report, Tables(spark, data_dir).quote_pages)


def publish_month_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every month's report and matrices and list the files' columns."""
    from fundlens.plans.month_files import file_columns, publish_month_files as publish
    from fundlens.session import scratch_path

    t, path = Tables(spark, data_dir), scratch_path(spark, "month-files")
    publish(t.fund_manifest, t.disclosure_lines, t.listed_securities, t.excluded_names, t.alias_rules, path)
    return file_columns(spark, path)


# ------------------------------------------------------- funds together ---

def co_bought_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of securities that many funds bought in the same month."""
    from fundlens.operators.co_bought import co_bought_groups as groups

    return groups(_consensus(spark, data_dir).positions)


def fund_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funds ranked by how far others enter the same securities after them."""
    from fundlens.operators.lead_lag import fund_lead_lag as rank

    return rank(_consensus(spark, data_dir).positions)


# -------------------------------------------------------- price history ---

def similar_price_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten securities whose prices moved most like each one's."""
    from fundlens.operators.price_paths import similar_price_paths as similar

    return similar(Tables(spark, data_dir).daily_bars)


def price_adjustment_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each security's adjusted prices changed, and by what factor."""
    from fundlens.operators.adjustments import price_adjustment_events as events

    return events(Tables(spark, data_dir).daily_bars)
