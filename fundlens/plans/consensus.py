"""The consensus job: which securities are funds buying, and how much of
their combined holdings is each?

Disclosure lines are read into validated holdings; rows are filtered by the
exclusion list and for empty positions, scored, resolved to symbols by
unique-prefix matching, reduced to each fund's last row per symbol, and
totalled per month with a normalised weight.  The same positions feed the
holdings and movement matrices and the per-fund breakdown.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.operators.layout import FileRead
from fundlens.operators.matching import (
    attach_company_name,
    match_prefix,
    prefix_index,
    prepare_master,
)
from fundlens.operators.positions import keep_last_position, live_scored_positions
from fundlens.operators.totals import fund_maps, normalise_holdings, security_totals
from fundlens.session import broadcast_if_small, materialize
from fundlens.sources.manifest import read_fund_manifest, read_security_master

REPORT_COLUMNS = [
    "period", "symbol", "company_name", "total_score", "total_movement",
    "total_holdings", "normalised_holdings",
]


class Consensus:
    """Every intermediate of the consensus job, built lazily from inputs."""

    def __init__(self, manifest: DataFrame, lines: DataFrame, listing: DataFrame,
                 exclusions: DataFrame):
        self.manifest = manifest
        self.lines = lines
        self.listing = listing
        self.exclusions = exclusions

    @cached_property
    def file_read(self) -> FileRead:
        return FileRead(self.manifest, self.lines)

    @cached_property
    def holdings(self) -> DataFrame:
        return self.file_read.holdings()

    @cached_property
    def prepared(self) -> DataFrame:
        return prepare_master(read_security_master(self.listing))

    @cached_property
    def index(self) -> DataFrame:
        return prefix_index(self.prepared)

    @cached_property
    def scored(self) -> DataFrame:
        """Coerced, non-excluded, non-empty rows with score and movement."""
        return live_scored_positions(self.holdings, self.exclusions)

    @cached_property
    def matches(self) -> DataFrame:
        """Prefix-match result for every name that reaches scoring.

        Written once: names are few next to rows, so they come to the rows.
        """
        return materialize(match_prefix(self.scored.select("raw_name"), self.index), "matches")

    @cached_property
    def resolved(self) -> DataFrame:
        symbols = self.matches.where(F.col("symbol").isNotNull()).select("raw_name", "symbol")
        return self.scored.join(broadcast_if_small(symbols), "raw_name")

    @cached_property
    def positions(self) -> DataFrame:
        """One kept row per fund, month and symbol, with ``first_seen``.

        Written once: totals, company names, matrices and analytics read it.
        Fund names are added to the kept rows, so they aren't shuffled.
        """
        rows = self.resolved.select(
            "period", "fund_ord", "symbol", "row_ord", "holding", "score", "movement")
        funds = read_fund_manifest(self.manifest).select("fund_ord", "fund_name")
        return materialize(
            keep_last_position(rows).join(broadcast_if_small(funds), "fund_ord"), "positions", "zstd")

    @cached_property
    def company_names(self) -> DataFrame:
        return attach_company_name(self.positions.select("symbol"), self.prepared)

    @cached_property
    def report_with_order(self) -> DataFrame:
        totals = normalise_holdings(security_totals(self.positions))
        return totals.join(self.company_names, "symbol", "left")

    @cached_property
    def report(self) -> DataFrame:
        return self.report_with_order.select(*REPORT_COLUMNS)

    def matrix(self, value: str) -> DataFrame:
        """Long form of the symbol-by-fund matrix of ``value``."""
        return self.positions.join(self.company_names, "symbol", "left").select(
            "period", "symbol", "company_name", "fund_ord", "fund_name", value
        )

    def breakdown(self) -> DataFrame:
        return fund_maps(self.positions)

    def unresolved(self) -> DataFrame:
        """Per month, names prefix matching cannot resolve, with counts."""
        missed = self.matches.where(F.col("symbol").isNull())
        return (
            self.scored.join(broadcast_if_small(missed), "raw_name")
            .groupBy("period", "raw_name", "name_key", "reason")
            .agg(
                F.count(F.lit(1)).alias("n_rows"),
                F.count_distinct("fund_ord").alias("n_funds"),
            )
            .select("period", "raw_name", "name_key", "reason", "n_rows", "n_funds")
        )
