"""Prefix, exact and similarity joins against brute-force models."""

from __future__ import annotations

import random

import pandas as pd
import pytest

from pyspark.sql import functions as F

from fundlens.functions.lcs import lcs_length, similar_strings
from fundlens.functions.names import name_key
from fundlens.operators.matching import (
    master_keys,
    match_exact,
    match_fuzzy,
    match_prefix,
    prefix_index,
    prepare_master,
    resolve_cascade,
)


def lcs_dp(a: str, b: str) -> int:
    prev = [0] * (len(b) + 1)
    for ch in a:
        cur = [0]
        for j, d in enumerate(b):
            cur.append(prev[j] + 1 if ch == d else max(prev[j + 1], cur[j]))
        prev = cur
    return prev[-1]


def test_lcs_bit_parallel_equals_dynamic_program():
    rng = random.Random(7)
    for _ in range(2000):
        a = "".join(rng.choice("abcAB ") for _ in range(rng.randint(0, 40)))
        b = "".join(rng.choice("abcAB ") for _ in range(rng.randint(0, 70)))
        assert lcs_length(a, b) == lcs_dp(a, b)


# Company names in these tests are generated or made up for the test.
def _listing(spark, rows):
    return spark.createDataFrame(rows, "listing_ord bigint, symbol string, company_name string")


def prefix_model(raw_key: str, master: list[tuple[str, str]]):
    """Shortest prefix of length 2..20 held by exactly one master row."""
    if len(raw_key) < 2:
        return None
    for n in range(2, min(len(raw_key), 20) + 1):
        p = raw_key[:n]
        holders = [s for k, s in master if len(k) >= n and k.startswith(p)]
        if not holders:
            return None
        if len(holders) == 1:
            return holders[0]
    return None


def test_prefix_match_equals_scan(spark):
    rng = random.Random(11)
    stems = ["ELM", "ELMWOOD", "OAK", "OAKLEY", "PINE", "PINEAPPLE", "FIR", "ASH"]
    master = []
    for i in range(60):
        name = rng.choice(stems) + "".join(rng.choice("AB") for _ in range(rng.randint(0, 3)))
        master.append((i, f"S{i}", name + rng.choice([" Ltd", " Limited", ""])))
    master.append((100, "DUP1", "Elm Twin"))  # duplicated key
    master.append((101, "DUP2", "Elm Twin"))
    master.append((102, "LONG", "Z" * 25))  # shares its first 20 characters
    master.append((103, "LONG2", "Z" * 24 + "Y"))
    listing = _listing(spark, master)
    prepared = prepare_master(listing.withColumnRenamed("listing_ord", "master_ord"))
    pm = [(r["name_key"], r["symbol"]) for r in prepared.collect()]
    raws = [m[2] for m in master] + ["EQ - " + rng.choice(stems) + "X" for _ in range(20)]
    raws += ["E", "", "ZZ", "Z" * 30, "Elm Twin", "Unknown Co", "EQ - Oakley Ltd"]
    names = spark.createDataFrame([(r,) for r in raws], "raw_name string")
    got = {r["raw_name"]: r["symbol"] for r in match_prefix(names, prefix_index(prepared)).collect()}
    keys = dict(names.distinct().select("raw_name", name_key(F.col("raw_name"))).collect())
    for raw in set(raws):
        assert got[raw] == prefix_model(keys[raw], pm), raw


def test_prefix_match_reasons(spark):
    listing = _listing(spark, [(1, "ELM", "Elm Ltd"), (2, "ELW", "Elwood"), (3, "OK1", "Oak"), (4, "OK2", "Oak")])
    prepared = prepare_master(listing.withColumnRenamed("listing_ord", "master_ord"))
    names = spark.createDataFrame([("Elm Corp",), ("Oak",), ("X",), ("Birch",)], "raw_name string")
    got = {r["raw_name"]: (r["symbol"], r["reason"]) for r in match_prefix(names, prefix_index(prepared)).collect()}
    assert got["Elm Corp"] == ("ELM", "matched")  # the rest of the name is never checked
    assert got["Oak"] == (None, "ambiguous")
    assert got["X"] == (None, "too_short")
    assert got["Birch"] == (None, "no_match")


def _mutate(rng, s):
    s = list(s)
    for _ in range(rng.randint(0, 3)):
        op = rng.random()
        i = rng.randrange(len(s) + 1)
        if op < 0.4 and s:
            s[min(i, len(s) - 1)] = rng.choice("aeiouXY")
        elif op < 0.7:
            s.insert(i, rng.choice("aeiou "))
        elif s:
            del s[min(i, len(s) - 1)]
    return "".join(s)


def fuzzy_model(name, keys, threshold=85):
    """Best key by token-sort ratio, ties to the smallest first_ord."""
    a = " ".join(sorted(t for t in name.split() if t))
    best = None
    for key, symbol, first in keys:
        b = " ".join(sorted(t for t in key.split() if t))
        s = len(a) + len(b)
        lcs = lcs_dp(a, b)
        if s == 0 or 200 * lcs < threshold * s:
            continue
        cand = (200.0 * lcs / s, -first, key, symbol)
        if best is None or cand[:2] > best[:2]:
            best = cand
    return None if best is None else (best[2], round(best[0], 9), best[3])


def test_fuzzy_match_equals_brute_force(spark):
    rng = random.Random(5)
    words = ["Elmwood", "Oakridge", "Pinecrest", "Birchfield", "Ashgrove", "Cedarline", "Maple"]
    listing = []
    for i in range(80):
        name = rng.choice(words) + rng.choice(["", "Bank", "Steel", "Agro", "Pharma"]) + rng.choice(["", "Ltd", "Co"])
        listing.append((i, f"S{i % 50}", name))
    listing += [(200, "T1", "Ab"), (201, "T2", "A"), (202, "T3", "two words")]
    rules = spark.createDataFrame([], "rule_ord int, old string, new string")
    keys = master_keys(_listing(spark, listing), rules)
    key_rows = [(r["key"], r["symbol"], r["first_ord"]) for r in keys.collect()]
    names = sorted({_mutate(rng, rng.choice(listing)[2]) for _ in range(150)} | {"Ab", "A", "B", "words two", "Zzzz"})
    labels = spark.createDataFrame([(n,) for n in names], "name string")
    got = {r["name"]: (r["matched_name"], None if r["match_score"] is None else round(r["match_score"], 9), r["symbol"])
           for r in match_fuzzy(labels, keys).collect()}
    assert len(got) == len(names)
    accepted = 0
    for n in names:
        want = fuzzy_model(n, key_rows)
        if want is None:
            assert got[n] == (None, None, None), n
        else:
            accepted += 1
            assert got[n] == want, n
    assert accepted > 30


def test_exact_match_last_listing_row_wins_and_cascade(spark):
    listing = _listing(spark, [
        (1, "OLD", "Elm Bank Ltd"), (2, "NEW", "EQ - Elm Bank Ltd"),
        (3, "OAK", "Oakridge Steel"), (4, "NUL", None), (5, "EMP", "Limited"),
    ])
    rules = spark.createDataFrame([], "rule_ord int, old string, new string")
    keys = master_keys(listing, rules)
    labels = spark.createDataFrame([("ElmBankLtd",), ("elmbankltd",), ("OakridgeSteell",), ("",), ("Nothing",)], "name string")
    exact = dict(match_exact(labels, keys).collect())
    assert exact == {"ElmBankLtd": "NEW", "elmbankltd": None, "OakridgeSteell": None, "": None, "Nothing": None}
    cascade = {r["name"]: (r["symbol"], r["method"]) for r in resolve_cascade(labels, keys).collect()}
    assert cascade["ElmBankLtd"] == ("NEW", "exact")
    assert cascade["OakridgeSteell"] == ("OAK", "fuzzy")
    assert cascade["Nothing"] == (None, None)
    assert cascade["elmbankltd"] == (None, None)  # case-sensitive scorer: below the threshold


@pytest.mark.parametrize("threshold", [70, 90, 100])
def test_fuzzy_other_thresholds(spark, threshold):
    rng = random.Random(threshold)
    base = ["Elmwood", "Oakridge", "Pinecrest", "Birchfield", "Ashgrove"]
    listing = [(i, f"S{i}", w + s) for i, (w, s) in enumerate((w, s) for w in base for s in ["", "Bank", "Co"])]
    rules = spark.createDataFrame([], "rule_ord int, old string, new string")
    keys = master_keys(_listing(spark, listing), rules)
    key_rows = [(r["key"], r["symbol"], r["first_ord"]) for r in keys.collect()]
    names = sorted({_mutate(rng, rng.choice(listing)[2]) for _ in range(60)})
    labels = spark.createDataFrame([(n,) for n in names], "name string")
    got = {r["name"]: (r["matched_name"], None if r["match_score"] is None else round(r["match_score"], 9), r["symbol"])
           for r in match_fuzzy(labels, keys, threshold).collect()}
    for n in names:
        want = fuzzy_model(n, key_rows, threshold)
        assert got[n] == (want if want else (None, None, None)), n


def test_block_comparison_finds_every_similar_pair():
    rng = random.Random(3)
    names = ["".join(rng.choice("aabcdeAB é") for _ in range(rng.randint(0, 30))) for _ in range(60)]
    names += [_mutate(rng, n) for n in names] + ["a" * 40, "a" * 45]
    block = pd.DataFrame({"a": [names], "b": [names[::-1]]})
    got = {(r.a, r.b) for r in pd.concat(similar_strings(80)(iter([block]))).itertuples()}
    assert got == {(a, b) for a in names for b in names if 200 * lcs_dp(a, b) >= 80 * (len(a) + len(b))}


def test_strings_of_any_length_are_compared():
    """Made-up names of 0 to 40 letters, at the edge of what lengths allow."""
    import pandas as pd

    from fundlens.functions.lcs import lcs_length, similar_strings

    a = ["ab" * 20, "abcdefghij" * 4] + ["x" * n for n in range(41)] + ["abc", "Elm", "elm"]
    b = ["x" * n for n in range(40, -1, -1)] + ["abcdefghij" * 3, "Elm"]
    for threshold in (1, 50, 85, 100):
        got = pd.concat(similar_strings(threshold)(iter([pd.DataFrame({"a": [a], "b": [b]})])))
        want = {(x, y) for x in a for y in b if 200 * lcs_length(x, y) >= threshold * (len(x) + len(y))}
        assert len(got) == len(want) and set(zip(got["a"], got["b"], strict=True)) == want
