"""Resolving security names to exchange symbols.

Three resolvers are offered:

* unique-prefix matching of the upper-case name key (``match_prefix``),
  written as an equi-join of each name's prefixes against a prefix index;
* exact matching of the case-preserving cleaned name (``match_exact``);
* a top-1 similarity join by token-sort ratio (``match_fuzzy``), made
  scalable by comparing letter counts of whole blocks of names first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlens.functions.lcs import similar_strings
from fundlens.functions.names import canonical_name, name_key, token_sorted, with_aliases
from fundlens.session import BROADCAST_MAX_ROWS, broadcast_if_small, materialize

MIN_PREFIX = 2
MAX_PREFIX = 20


# ---------------------------------------------------------------- prefix ---

def prepare_master(master: DataFrame) -> DataFrame:
    """Master rows with a usable name: ``master_ord, symbol, company_name,
    name_key``; null names and empty keys are dropped."""
    return (
        master.where(F.col("company_name").isNotNull())
        .withColumn("name_key", name_key(F.col("company_name")))
        .where(F.col("name_key") != "")
    )


def _prefixes(key: Column) -> Column:
    """Array of ``(n, prefix)`` for n = 2 .. min(len, 20); empty if shorter."""
    top = F.least(F.length(key), F.lit(MAX_PREFIX))
    return F.when(
        F.length(key) >= MIN_PREFIX,
        F.transform(
            F.sequence(F.lit(MIN_PREFIX), top),
            lambda n: F.struct(n.alias("n"), key.substr(F.lit(1), n).alias("prefix")),
        ),
    ).otherwise(F.array())


def prefix_index(prepared: DataFrame) -> DataFrame:
    """``prefix, n, symbol``: how many master rows hold each key prefix, with
    the row's symbol when exactly one does."""
    exploded = prepared.select(
        "symbol", F.explode(_prefixes(F.col("name_key"))).alias("p")
    )
    return exploded.groupBy(F.col("p.prefix").alias("prefix")).agg(
        F.count(F.lit(1)).alias("n"),
        F.when(F.count(F.lit(1)) == 1, F.min("symbol")).alias("symbol"),
    )


def match_prefix(names: DataFrame, index: DataFrame) -> DataFrame:
    """Resolve distinct ``raw_name`` values by their shortest unique prefix.

    Counts shrink as prefixes grow, so every prefix held by exactly one row
    points to the same row, and the scan equals an equi-join against those
    prefixes.  Returns ``raw_name, name_key, symbol, reason``.
    """
    keyed = names.select("raw_name").distinct().withColumn(
        "name_key", name_key(F.col("raw_name"))
    )
    # A name without prefixes keeps one row, with a null prefix.
    probes = keyed.select(
        "raw_name", "name_key", F.explode_outer(_prefixes(F.col("name_key"))).alias("p")
    ).select("raw_name", "name_key", F.col("p.prefix").alias("prefix"))
    out = probes.join(index, "prefix", "left").groupBy("raw_name", "name_key").agg(
        F.max(F.when(F.col("n") == 1, F.col("symbol"))).alias("symbol"),
        F.max(F.col("prefix").isNotNull() & F.col("n").isNull()).alias("has_gap"),
    )
    reason = (
        F.when(F.length("name_key") < MIN_PREFIX, "too_short")
        .when(F.col("symbol").isNotNull(), "matched")
        .when(F.col("has_gap"), "no_match")
        .otherwise("ambiguous")
    )
    return out.select("raw_name", "name_key", "symbol", reason.alias("reason"))


def attach_company_name(symbols: DataFrame, prepared: DataFrame) -> DataFrame:
    """``symbol, company_name`` from each symbol's first prepared master row."""
    first = prepared.groupBy("symbol").agg(
        F.min_by("company_name", "master_ord").alias("company_name")
    )
    return symbols.select("symbol").distinct().join(first, "symbol", "left")


# ----------------------------------------------------------------- exact ---

def aliased_names(names: DataFrame, rules: DataFrame) -> DataFrame:
    """``name, aliased`` for distinct cleaned names."""
    distinct = names.select("name").distinct()
    return with_aliases(distinct, "name", "aliased", rules)


def clean_and_alias(df: DataFrame, raw_col: str, out_col: str, rules: DataFrame) -> DataFrame:
    """Add ``out_col`` = aliases applied to the canonical name of ``raw_col``.

    Cleaning and the rule fold run once per distinct raw text, and the
    result joins back to the rows.
    """
    distinct = df.select(raw_col).distinct().withColumn("_canon", canonical_name(F.col(raw_col)))
    mapped = with_aliases(distinct, "_canon", out_col, rules).drop("_canon")
    return df.join(mapped, raw_col, "left") if raw_col in df.columns else df


def master_keys(listing: DataFrame, rules: DataFrame) -> DataFrame:
    """Distinct cleaned master names: ``key, symbol, first_ord``.

    ``symbol`` comes from the key's row with the largest listing order and
    ``first_ord`` is its smallest listing order.
    """
    named = listing.where(F.col("company_name").isNotNull()).select(
        "listing_ord", "symbol", "company_name"
    )
    keyed = clean_and_alias(named, "company_name", "key", rules)
    return (
        keyed.where(F.col("key") != "")
        .groupBy("key")
        .agg(
            F.max_by("symbol", "listing_ord").alias("symbol"),
            F.min("listing_ord").alias("first_ord"),
        )
    )


def match_exact(labels: DataFrame, keys: DataFrame) -> DataFrame:
    """``name, symbol`` by case-sensitive equality of label and master key."""
    return labels.select("name").distinct().join(
        keys.select(F.col("key").alias("name"), "symbol"), "name", "left"
    )


# ----------------------------------------------------------------- fuzzy ---

# Strings packed into one row; two rows are compared at a time.
STRINGS_PER_BLOCK = 4096


def _string_blocks(strings: DataFrame, column: str) -> tuple[DataFrame, int]:
    """The distinct strings ``s`` in arrays of about ``STRINGS_PER_BLOCK``,
    spread over as many partitions, with their ``block``; and how many."""
    distinct = materialize(strings.select("s").where(F.col("s").isNotNull()).distinct(), "fuzzy-strings")
    blocks = distinct.count() // STRINGS_PER_BLOCK + 1
    block = F.pmod(F.xxhash64("s"), F.lit(blocks)).alias("block")
    packed = distinct.select(block, "s").repartition(blocks + 1, "block").groupBy("block").agg(
        F.collect_list("s").alias(column))
    return packed, blocks


def score_pairs(names: DataFrame, keys: DataFrame, threshold: int = 85) -> DataFrame:
    """``name, key, match_score`` of every pair whose token-sort ratio meets
    the threshold.

    Blocks of strings are compared by their letter counts, which rules out
    nearly all pairs that can't reach the threshold and no others; the rest
    are scored exactly.  Only the packed strings travel, never pairs.
    """
    if not (0 < threshold <= 100 and float(threshold).is_integer()):
        raise ValueError("threshold must be a whole number in 1..100")
    a = names.select("name").distinct().withColumn("s", token_sorted(F.col("name")))
    b = keys.select("key").distinct().withColumn("s", token_sorted(F.col("key")))
    left, _ = _string_blocks(a, "a")
    right, blocks = _string_blocks(b, "b")
    # Each block of names meets every block of keys.
    meeting = left.select("a", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")).join(
        broadcast_if_small(right, BROADCAST_MAX_ROWS // STRINGS_PER_BLOCK), "block")
    scored = meeting.select("a", "b").mapInPandas(
        similar_strings(int(threshold)), "a string, b string, score double")
    return a.join(scored, a["s"] == scored["a"]).drop("s", "a").join(
        b, scored["b"] == b["s"]).select("name", "key", F.col("score").alias("match_score"))


def match_fuzzy(labels: DataFrame, keys: DataFrame, threshold: int = 85) -> DataFrame:
    """Best master key per label by token-sort ratio, accepted at the
    threshold.  Ties go to the key listed first.  Returns ``name,
    matched_name, match_score, symbol``; all null when nothing qualifies."""
    accepted = score_pairs(labels, keys, threshold).join(keys, "key")
    best = accepted.groupBy("name").agg(
        F.max_by(
            F.struct(F.col("key").alias("matched_name"), "match_score", "symbol"),
            F.struct(F.col("match_score"), -F.col("first_ord")),
        ).alias("best")
    )
    return (
        labels.select("name").distinct()
        .join(best, "name", "left")
        .select("name", "best.matched_name", "best.match_score", "best.symbol")
    )


def resolve_cascade(labels: DataFrame, keys: DataFrame, threshold: int = 85) -> DataFrame:
    """Exact match first; fuzzy match only for the labels exact matching
    missed.  Returns ``name, symbol, method``."""
    exact = match_exact(labels, keys)
    hits = exact.where(F.col("symbol").isNotNull()).withColumn("method", F.lit("exact"))
    misses = exact.where(F.col("symbol").isNull()).select("name")
    fuzzy = match_fuzzy(misses, keys, threshold).select(
        "name", "symbol",
        F.when(F.col("symbol").isNotNull(), F.lit("fuzzy")).alias("method"),
    )
    return hits.unionByName(fuzzy)
