"""Similar price paths and adjustment factors, against plain versions."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import numpy as np
import pytest

from fundlens import catalog
from fundlens.operators import price_paths
from fundlens.operators.adjustments import price_adjustment_events
from fundlens.sources.tables import SCHEMAS

DAY = dt.date(2026, 1, 1)


def bars_of(spark, rows):
    """Made-up bars from ``symbol, day, close, adj_close``."""
    return spark.createDataFrame([(s, DAY + dt.timedelta(d), 1.0, 1.0, 1.0, c, a, 1, dt.datetime(2026, 9, 1))
                                  for s, d, c, a in rows], SCHEMAS["daily_bars"])


def plain_paths(rows):
    days, prices = sorted({d for _, d, _, _ in rows}), defaultdict(dict)
    for s, d, _, a in rows:
        if a and a > 0:
            prices[s][d] = a
    paths = {}
    for s, known in prices.items():
        last, path = known[min(known)], []
        for d in days:
            last = known.get(d, last)
            path.append(np.log(last))
        paths[s] = np.array(path) - np.mean(path)
    out = []
    for s, p in paths.items():
        near = sorted((round(float(np.sqrt(((p - q) ** 2).mean())), 9), t) for t, q in paths.items() if t != s)
        out += [(s, i + 1, t, d) for i, (d, t) in enumerate(near[:10])]
    return sorted(out)


@pytest.mark.parametrize("count, group", [(1, 4000), (6, 4000), (150, 4000), (150, 20)])
def test_nearest_paths_equal_a_full_comparison(spark, monkeypatch, count, group):
    monkeypatch.setattr(price_paths, "GROUP", group)
    draw = np.random.default_rng(count)
    trends = draw.normal(size=(6, 40)).cumsum(1) / 20
    rows = [(f"S{n:03}", d, 1.0, float(np.exp(trends[n % 6, d] * (1 + n % 4) + draw.normal() / 50 * (n % 5 > 0)) * (n + 1)))
            for n in range(count) for d in range(40) if draw.random() < .9]
    rows += [("GONE", 3, 1.0, None), ("GONE", 4, 1.0, 0.0)]
    found = price_paths.similar_price_paths(bars_of(spark, rows)).collect()
    want = plain_paths(rows)
    assert [(r[0], r[1], r[2]) for r in sorted(found)] == [w[:3] for w in want]
    assert [r[3] for r in sorted(found)] == pytest.approx([w[3] for w in want], abs=1e-8)


def test_no_bars(spark):
    assert price_paths.similar_price_paths(bars_of(spark, [])).collect() == []
    assert price_adjustment_events(bars_of(spark, [("A", 1, None, 1.0), ("A", 2, 0.0, 1.0)])).collect() == []


def test_stretches_of_one_factor(spark):
    closes = [100.0, 101.0, 99.5, 98.0, 49.5, 50.0, 51.25]
    factors = [0.45, 0.45, 0.45, 0.5, 1.0, 1.0, 1.0]
    rows = [("A", d, c, round(c * f, 2)) for d, (c, f) in enumerate(zip(closes, factors))] + [("B", 2, 10.0, 10.0)]
    found = sorted(price_adjustment_events(bars_of(spark, rows)).collect())
    assert [(r[0], (r[1] - DAY).days, (r[2] - DAY).days, r[3]) for r in found] == [
        ("A", 0, 2, 3), ("A", 3, 3, 1), ("A", 4, 6, 3), ("B", 2, 2, 1)]
    assert [r["factor"] for r in found] == pytest.approx([.45, .5, 1, 1], abs=2e-4)
    assert [r["adjustment"] for r in found][1:3] == pytest.approx([.9, .5], abs=1e-3)
    assert found[0]["adjustment"] is None and found[3]["adjustment"] is None


def test_factors_rebuild_landed_prices(spark, odd_dir):
    stretches = defaultdict(list)
    for r in catalog.price_adjustment_events(spark, odd_dir).collect():
        stretches[r["symbol"]].append(r)
    bars = catalog.bar_dedup(spark, odd_dir).where("close > 0 and adj_close > 0").collect()
    assert bars and sum(r["n_days"] for s in stretches.values() for r in s) == len(bars)
    for b in bars:
        [s] = [r for r in stretches[b["symbol"]] if r["from_date"] <= b["trade_date"] <= r["to_date"]]
        assert abs(b["close"] * s["factor"] - b["adj_close"]) <= 0.01 + 1e-9
