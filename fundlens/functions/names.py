"""The two security-name cleaners and the ordered alias rules.

``name_key`` is the upper-case alphanumeric key used for prefix matching.
``canonical_name`` is the case-preserving cleaner used by the name-keyed
matrices, whose output then goes through the caller's alias rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def name_key(name: Column) -> Column:
    """Upper-case alphanumeric match key of a raw security name.

    In order: drop a leading ``EQ`` (any case) followed by white space or a
    hyphen; drop a leading ``EQ``, optional white space and ``(RTS-PP)``;
    spell ``&`` as ``and``; delete everything but ASCII letters and digits;
    upper-case.  Legal suffixes such as LIMITED stay in the key.
    """
    s = F.regexp_replace(name, r"(?iU)^EQ(?=\s|-)", "")
    s = F.regexp_replace(s, r"(?iU)^EQ\s*\(RTS-PP\)", "")
    s = F.replace(s, F.lit("&"), F.lit("and"))
    s = F.regexp_replace(s, r"[^A-Za-z0-9]", "")
    return F.upper(s)


def canonical_words(name: Column, rule_array: Column | None = None) -> Column:
    """Like :func:`canonical_name`, but suffix and alias rules see words.

    In order: drop a leading ``EQ`` that is a word of its own; drop a last
    word ``Ltd`` or ``Limited``; apply the alias rules, if given; delete
    everything but ASCII letters and digits.  So ``EQUINOX`` stays whole and
    ``Elm Ltd.`` becomes ``Elm``.
    """
    s = F.regexp_replace(name, r"(?iU)^EQ(?:\s*\(RTS-PP\)|(?=\s|-))", "")
    s = F.regexp_replace(s, r"(?iU)\s+(?:ltd|limited)\.?\s*$", "")
    if rule_array is not None:
        s = apply_alias_array(s, rule_array)
    return F.regexp_replace(s, r"[^A-Za-z0-9]", "")


def canonical_name(name: Column) -> Column:
    """Case-preserving alphanumeric name with the legal-suffix rule applied.

    In order: drop a leading upper-case ``EQ`` with the white space and
    hyphens after it (no word boundary, so ``EQUINOX`` loses its ``EQ``);
    drop a leading ``EQ (RTS-PP)``; delete everything but ASCII letters and
    digits; then a result that is, ignoring case, ``limited``, ``lt``
    followed only by ``d`` letters, or ``ltd`` plus one character becomes
    empty.  Suffixes inside a longer name are kept.
    """
    s = F.regexp_replace(name, r"(?U)^EQ\s*-*\s*", "")
    s = F.regexp_replace(s, r"^EQ \(RTS-PP\)", "")
    s = F.regexp_replace(s, r"[^A-Za-z0-9]", "")
    return F.regexp_replace(s, r"(?i)^(?:ltd.|ltd*|limited)$", "")


def alias_rule_array(rules: DataFrame) -> DataFrame:
    """One-row frame holding the alias rules as an array in rule order.

    Alias rules are a configuration table a few dozen rows long; packing
    them into one row lets every task apply them without a join.
    """
    return rules.agg(
        F.array_sort(
            F.collect_list(F.struct("rule_ord", "old", "new"))
        ).alias("alias_rules")
    )


def apply_alias_array(name: Column, rule_array: Column) -> Column:
    """Apply literal, case-sensitive replacements in rule order.

    Each rule replaces every non-overlapping occurrence of ``old``, left to
    right, and sees the previous rule's output.  An empty ``old`` is a no-op.
    """
    return F.aggregate(
        rule_array,
        name,
        lambda acc, r: F.when(r["old"] == "", acc).otherwise(
            F.replace(acc, r["old"], r["new"])
        ),
    )


def with_aliases(df: DataFrame, name_col: str, out_col: str, rules: DataFrame) -> DataFrame:
    """Add ``out_col``: the alias rules applied to ``name_col``.

    The rule row is broadcast; run this on distinct names, since the rule
    fold is interpreted rather than code-generated.
    """
    packed = F.broadcast(alias_rule_array(rules))
    return (
        df.crossJoin(packed)
        .withColumn(out_col, apply_alias_array(F.col(name_col), F.col("alias_rules")))
        .drop("alias_rules")
    )


def token_sorted(s: Column) -> Column:
    """Split on white space, sort tokens by code point, join with one space."""
    tokens = F.filter(F.split(s, r"(?U)\s+"), lambda t: t != "")
    return F.array_join(F.array_sort(tokens), " ")
