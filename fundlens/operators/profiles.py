"""The security master built from listed symbols and vendor profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.sources.manifest import filter_symbols

VENDOR_SUFFIX = ".NS"


def _string_field(v, name: str):
    """The JSON field as text when it is a JSON string, else null."""
    field = F.try_variant_get(v, f"$.{name}", "variant")
    return F.when(
        F.schema_of_variant(field) == "STRING", F.try_variant_get(v, f"$.{name}", "string")
    )


def latest_profiles(profiles: DataFrame) -> DataFrame:
    """Latest fetch per vendor symbol with its fetch count and parsed names."""
    latest = profiles.groupBy("vendor_symbol").agg(
        F.max_by("payload", "fetched_at").alias("payload"),
        F.count(F.lit(1)).alias("fetches"),
    )
    v = F.try_parse_json(F.col("payload"))
    return latest.select(
        "vendor_symbol",
        "fetches",
        F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False)).alias("is_object"),
        _string_field(v, "longName").alias("long_name"),
        _string_field(v, "shortName").alias("short_name"),
    )


def latest_sectors(profiles: DataFrame) -> DataFrame:
    """``vendor_symbol, sector`` from each symbol's latest fetch."""
    latest = profiles.groupBy("vendor_symbol").agg(F.max_by("payload", "fetched_at").alias("payload"))
    return latest.select("vendor_symbol", _string_field(F.try_parse_json("payload"), "sector").alias("sector"))


def _with_profiles(listing: DataFrame, profiles: DataFrame, suffix: str) -> DataFrame:
    symbols = filter_symbols(listing)
    keyed = symbols.withColumn("vendor_symbol", F.concat("symbol", F.lit(suffix)))
    return keyed.join(latest_profiles(profiles), "vendor_symbol", "left")


def build_security_master(listing: DataFrame, profiles: DataFrame,
                          suffix: str = VENDOR_SUFFIX) -> DataFrame:
    """``symbol, company_name``: longName, else shortName, else empty."""
    joined = _with_profiles(listing, profiles, suffix)
    usable = F.col("is_object")
    name = F.coalesce(
        F.when(usable, F.nullif(F.col("long_name"), F.lit(""))),
        F.when(usable, F.nullif(F.col("short_name"), F.lit(""))),
        F.lit(""),
    )
    return joined.select("symbol", name.alias("company_name"))


def profile_gaps(listing: DataFrame, profiles: DataFrame,
                 suffix: str = VENDOR_SUFFIX) -> DataFrame:
    """Where each symbol's company name came from, or why it is missing."""
    joined = _with_profiles(listing, profiles, suffix)
    source = (
        F.when(F.col("fetches").isNull(), "missing")
        .when(~F.col("is_object"), "invalid_json")
        .when(F.coalesce(F.col("long_name"), F.lit("")) != "", "long_name")
        .when(F.coalesce(F.col("short_name"), F.lit("")) != "", "short_name")
        .otherwise("empty")
    )
    return joined.select(
        "symbol", F.coalesce("fetches", F.lit(0)).alias("fetches"), source.alias("source")
    )
