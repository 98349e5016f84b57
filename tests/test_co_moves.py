"""What funds buy together and after each other, against plain versions."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from fundlens import catalog
from fundlens.operators.lead_lag import fund_lead_lag

JAN, FEB, MAR = (dt.date(2026, m, 1) for m in (1, 2, 3))


def plain_groups(rows, min_funds, parts):
    bought = defaultdict(lambda: defaultdict(set))
    for period, fund, symbol, movement in rows:
        if movement > 0:
            bought[period][symbol].add(fund)
    out = set()
    for period, buyers in bought.items():
        sets = {}
        for size in range(2, len(buyers) + 1):
            for group in combinations(sorted(buyers), size):
                funds = set.intersection(*(buyers[s] for s in group))
                if len(funds) >= min_funds and all(parts * len(funds) >= len(buyers[s]) for s in group):
                    sets[frozenset(group)] = len(funds)
        out |= {(period, tuple(sorted(g)), len(g), n) for g, n in sets.items() if not any(g < h for h in sets)}
    return out


def plain_scores(entries):
    funds = sorted({f for _, f, _ in entries})
    credit = np.zeros((len(funds), len(funds)))
    for period, fund, symbol in entries:
        before = dt.date(period.year, period.month - 1, 1) if period.month > 1 else None
        led = [f for p, f, s in entries if (p, s) == (before, symbol) and f != fund]
        for f in led:
            credit[funds.index(fund), funds.index(f)] += 1 / len(led)
    given = credit.sum(1)
    share = np.where(given[:, None] > 0, credit / np.maximum(given, 1e-9)[:, None], 1 / len(funds))
    score = np.linalg.solve(np.eye(len(funds)) - .85 * share.T, np.full(len(funds), .15 / len(funds)))
    return {f: (given[i], credit[:, i].sum(), score[i]) for i, f in enumerate(funds)}


def test_scores_solve_their_equations(spark):
    draw = random.Random(7)
    rows = [(p, f, s) for p in (JAN, FEB, MAR) for f in range(12) for s in draw.sample("ABCDEFG", draw.randint(0, 3))]
    rows += [(MAR, 50, "NEW"), (FEB, 3, "NEW")]
    table = spark.createDataFrame([(*r, f"fund {r[1]}", 1.0) for r in set(rows)] + [(JAN, 99, "A", "none", 0.5)],
                                  "period date, fund_ord long, symbol string, fund_name string, score double")
    found = {r["fund_ord"]: r for r in fund_lead_lag(table).collect()}
    want = plain_scores(sorted(set(rows)))
    assert found.keys() == want.keys()
    for fund, (given, credit, score) in want.items():
        r = found[fund]
        assert (r["n_following"], r["credit"], r["lead_score"]) == pytest.approx((given, credit, score), abs=1e-9)
    assert sum(r["lead_score"] for r in found.values()) == pytest.approx(1)
    assert fund_lead_lag(table.where("score = 7")).collect() == []


def test_landed_positions(spark, small_dir):
    ranked = catalog.fund_lead_lag(spark, small_dir).collect()
    assert ranked and sum(r["lead_score"] for r in ranked) == pytest.approx(1)
    assert sum(r["credit"] for r in ranked) == pytest.approx(sum(r["n_following"] for r in ranked))
    assert catalog.co_bought_groups(spark, small_dir).columns == ["period", "symbols", "n_symbols", "n_funds"]
