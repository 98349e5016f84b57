"""Golden cases for the two name cleaners and the ordered alias rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fundlens.functions.names import apply_alias_array, canonical_name, name_key, token_sorted, with_aliases

KEY_CASES = [
    ("EQ - Elm Company Ltd.", "ELMCOMPANYLTD"),
    ("eq Elm & Oak Limited", "ELMANDOAKLIMITED"),
    ("EQ (RTS-PP) Elm", "RTSPPELM"),  # the spaced EQ goes first, so RTS-PP stays
    ("EQ(RTS-PP) Elm", "ELM"),
    ("Eq-Birch", "BIRCH"),
    ("EQUINOX BANK", "EQUINOXBANK"),  # EQ followed by a letter stays
    ("Café Holdings Ltd", "CAFHOLDINGSLTD"),
    ("  spaced  name  ", "SPACEDNAME"),
    ("", ""),
]

CANON_CASES = [
    ("EQ - Elm Company Ltd.", "ElmCompanyLtd"),
    ("EQUINOX BANK", "UINOXBANK"),  # no word boundary after EQ
    ("Elm & Oak", "ElmOak"),
    ("Ltd.", ""),
    ("Limited", ""),
    ("LT", ""),
    ("Ltddd", ""),
    ("Ltdx", ""),
    ("Ltdxy", "Ltdxy"),
    ("Elm Ltd", "ElmLtd"),
    ("eq - lower", "eqlower"),  # only an upper-case EQ is removed
]


@pytest.mark.parametrize("raw, want", KEY_CASES)
def test_name_key(spark, raw, want):
    got = spark.createDataFrame([(raw,)], "raw string").select(name_key(F.col("raw"))).first()[0]
    assert got == want


@pytest.mark.parametrize("raw, want", CANON_CASES)
def test_canonical_name(spark, raw, want):
    got = spark.createDataFrame([(raw,)], "raw string").select(canonical_name(F.col("raw"))).first()[0]
    assert got == want


def test_null_name_stays_null(spark):
    df = spark.createDataFrame([(None,)], "raw string")
    row = df.select(name_key(F.col("raw")), canonical_name(F.col("raw"))).first()
    assert row[0] is None and row[1] is None


def test_aliases_apply_in_rule_order(spark):
    # The second rule undoes part of the first, and the third is shadowed.
    rules = spark.createDataFrame(
        [(3, "Bank", "Never"), (1, "Bank", "Bk"), (2, "Bk", "Bank Corp"), (4, "ElmElm", "Elm")],
        "rule_ord int, old string, new string",
    )
    names = spark.createDataFrame(
        [("FooBank",), ("ElmElmElm",), ("Plain",), ("",)], "name string"
    )
    got = dict(with_aliases(names, "name", "aliased", rules).select("name", "aliased").collect())
    # Python model: literal replace-all in rule order.
    ordered = sorted(r for r in rules.collect())
    for name in ("FooBank", "ElmElmElm", "Plain", ""):
        want = name
        for _, old, new in ordered:
            want = want.replace(old, new) if old else want
        assert got[name] == want
    assert got["FooBank"] == "FooNever Corp"
    assert got["ElmElmElm"] == "ElmElm"


def test_empty_old_text_is_a_no_op(spark):
    df = spark.createDataFrame([("Elm",)], "name string")
    rules = F.array(F.struct(F.lit(1).alias("rule_ord"), F.lit("").alias("old"), F.lit("X").alias("new")))
    assert df.select(apply_alias_array(F.col("name"), rules)).first()[0] == "Elm"


def test_token_sorted(spark):
    df = spark.createDataFrame([("b a  c",), ("single",), ("",), ("B a",)], "s string")
    got = [r[0] for r in df.select(token_sorted(F.col("s"))).collect()]
    assert got == ["a b c", "single", "", "B a"]
