"""The name-keyed job: cleaned-name-by-fund matrices of holdings and change.

Files are read the headerless way (four physical lines skipped, numbers
parsed leniently to null).  Names are cleaned case-preservingly, passed
through the ordered alias rules, deduplicated per fund (first row wins),
merged across case variants per month, and resolved to symbols: exactly,
then by similarity for the misses (holdings matrix) or exactly only
(change matrix).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.functions.names import canonical_name, with_aliases
from fundlens.operators.layout import FileRead
from fundlens.operators.matching import master_keys, match_exact, match_fuzzy, resolve_cascade
from fundlens.operators.positions import keep_first_position, merge_case_variants, position_change
from fundlens.session import broadcast_if_small, materialize
from fundlens.sources.manifest import read_fund_manifest


class NameMatrices:
    """Every intermediate of the name-keyed job, built lazily."""

    def __init__(self, manifest: DataFrame, lines: DataFrame, listing: DataFrame,
                 rules: DataFrame, threshold: int = 85, file_read: FileRead | None = None):
        self.manifest = manifest
        self.lines = lines
        self.listing = listing
        self.rules = rules
        self.threshold = threshold
        self._file_read = file_read

    @cached_property
    def file_read(self) -> FileRead:
        return self._file_read or FileRead(self.manifest, self.lines)

    @cached_property
    def rows(self) -> DataFrame:
        """Headerless-read rows: ``period, fund_ord, fund_name, row_ord,
        raw_name, holding, cur, prev``."""
        return self.file_read.skip_preamble()

    @cached_property
    def canonical(self) -> DataFrame:
        """``raw_name, name`` for every distinct headerless-read raw name."""
        return self.rows.select("raw_name").distinct().withColumn(
            "name", canonical_name(F.col("raw_name"))
        )

    @cached_property
    def aliases(self) -> DataFrame:
        """``name, aliased`` for distinct cleaned holding and master names."""
        listed = self.listing.where(F.col("company_name").isNotNull()).select(
            canonical_name(F.col("company_name")).alias("name")
        )
        names = self.canonical.select("name").unionByName(listed).distinct()
        return with_aliases(names, "name", "aliased", self.rules)

    @cached_property
    def named(self) -> DataFrame:
        """Change rows with their final cleaned ``name``."""
        mapping = materialize(with_aliases(self.canonical, "name", "aliased", self.rules).select(
            "raw_name", F.col("aliased").alias("name")
        ), "clean-names")
        return position_change(self.rows).join(broadcast_if_small(mapping), "raw_name")

    @cached_property
    def first_rows(self) -> DataFrame:
        return keep_first_position(
            self.named.select("period", "fund_ord", "name", "row_ord", "holding", "change")
        )

    @cached_property
    def merged(self) -> DataFrame:
        """Written once: labels, both resolvers and both matrices read it."""
        return materialize(merge_case_variants(self.first_rows), "name-rows")

    @cached_property
    def labels(self) -> DataFrame:
        return self.merged.select("name").distinct()

    @cached_property
    def keys(self) -> DataFrame:
        return master_keys(self.listing, self.rules)

    @cached_property
    def exact(self) -> DataFrame:
        return match_exact(self.labels, self.keys)

    @cached_property
    def fuzzy(self) -> DataFrame:
        return match_fuzzy(self.labels, self.keys, self.threshold)

    @cached_property
    def cascade(self) -> DataFrame:
        return resolve_cascade(self.labels, self.keys, self.threshold)

    @cached_property
    def fund_names(self) -> DataFrame:
        return read_fund_manifest(self.manifest).select("fund_ord", "fund_name")

    def holdings_matrix(self) -> DataFrame:
        """Long form: ``period, name, fund_ord, fund_name, holding, symbol``."""
        return (
            self.merged.join(self.fund_names, "fund_ord")
            .join(self.cascade.select("name", "symbol"), "name", "left")
            .select("period", "name", "fund_ord", "fund_name", "holding", "symbol")
        )

    def change_matrix(self) -> DataFrame:
        """Long form: ``period, name, fund_ord, fund_name, change, symbol``."""
        return (
            self.merged.join(self.fund_names, "fund_ord")
            .join(self.exact, "name", "left")
            .select("period", "name", "fund_ord", "fund_name", "change", "symbol")
        )

    def coverage(self) -> DataFrame:
        """Per month: labels resolved, by method, against all labels."""
        per_period = self.merged.select("period", "name").distinct()
        return (
            per_period.join(self.cascade, "name", "left")
            .groupBy("period")
            .agg(
                F.count("symbol").alias("matched"),
                F.count(F.lit(1)).alias("total"),
                F.count_if(F.col("method") == "exact").alias("exact"),
                F.count_if(F.col("method") == "fuzzy").alias("fuzzy"),
            )
        )

    def files_with_rows(self) -> DataFrame:
        """Funds whose file exists, per period (a matrix column each)."""
        return self.file_read.copies.select("period", "fund_ord", "fund_name")
