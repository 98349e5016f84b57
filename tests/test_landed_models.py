"""Jobs over the landed tables against plain-Python models of their rules.

The similarity join is compared with a scan of every (name, key) pair, and
quote extraction with a reading of each page by the standard library's
HTML tokenizer.
"""

from __future__ import annotations

import os
from html.parser import HTMLParser

import pytest

from fundlens.operators.matching import match_fuzzy
from fundlens.operators.quotes import extract_quotes
from fundlens.plans.names import NameMatrices
from fundlens.sources.tables import Tables


def lcs(a: str, b: str) -> int:
    prev = [0] * (len(b) + 1)
    for ch in a:
        cur = [0]
        for j, d in enumerate(b):
            cur.append(prev[j] + 1 if ch == d else max(prev[j + 1], cur[j]))
        prev = cur
    return prev[-1]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_fuzzy_match_on_landed_names(spark, data_root, folder):
    t = Tables(spark, os.path.join(data_root, folder))
    n = NameMatrices(t.fund_manifest, t.disclosure_lines, t.listed_securities, t.alias_rules)
    labels = [r["name"] for r in n.labels.collect()]
    keys = [(r["key"], r["symbol"], r["first_ord"]) for r in n.keys.collect()]
    got = {r["name"]: (r["matched_name"], r["match_score"], r["symbol"])
           for r in match_fuzzy(n.labels, n.keys).collect()}
    ts = {k: " ".join(sorted(x for x in k.split() if x)) for k, _, _ in keys}
    for name in labels:
        a = " ".join(sorted(x for x in name.split() if x))
        best = None
        for key, symbol, first in keys:
            b = ts[key]
            s = len(a) + len(b)
            if s == 0 or 200 * min(len(a), len(b)) < 85 * s:
                continue
            m = lcs(a, b)
            if 200 * m >= 85 * s:
                cand = (200.0 * m / s, -first, key, symbol)
                if best is None or cand[:2] > best[:2]:
                    best = cand
        want = (None, None, None) if best is None else (best[2], best[0], best[3])
        assert got[name][0] == want[0] and got[name][2] == want[2], name
        if want[1] is not None:
            assert abs(got[name][1] - want[1]) < 1e-9


class _Quotes(HTMLParser):
    """Quote fields of one page by walking its element tree."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.stack = []          # open tags, with class lists
        self.items = []          # (label, numbers) per quote item
        self.item = None         # [depth, name_text or None, numbers, open span]
        self.span = None         # [kind, depth, text]

    def handle_starttag(self, tag, attrs):
        cls = dict(attrs).get("class")
        self.stack.append(tag)
        if tag == "li" and cls == "flex flex-space-between" and self.item is None:
            self.item = [len(self.stack), None, [], False]
        elif tag == "span" and self.item is not None and self.span is None and cls is not None:
            classes = cls.split()
            if "name" in classes and self.item[1] is None:
                self.span = ["name", len(self.stack), ""]
            elif "number" in classes:
                self.span = ["number", len(self.stack), ""]

    def handle_endtag(self, tag):
        while self.stack:
            depth = len(self.stack)
            top = self.stack.pop()
            if self.span is not None and depth == self.span[1]:
                kind, _, text = self.span
                if kind == "name":
                    self.item[1] = text.strip()
                else:
                    self.item[2].append(text.strip())
                self.span = None
            if self.item is not None and depth == self.item[0]:
                if self.item[1] is not None and self.item[2]:
                    self.items.append((self.item[1], self.item[2]))
                self.item = None
            if top == tag:
                break

    def handle_data(self, data):
        if self.span is not None:
            self.span[2] += data


def _number(text):
    import re

    t = text.replace(",", "").strip()
    ok = re.fullmatch(r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?", t)
    return float(t) if ok else None


def quote_model(status, html):
    if status == 429 or html is None:
        return (None, None, None)
    p = _Quotes()
    p.feed(html)
    p.close()
    price = high = low = None
    for label, numbers in p.items:
        if "Current Price" in label:
            price = _number(numbers[0])
        elif "High / Low" in label:
            high = _number(numbers[0])
            low = _number(numbers[1]) if len(numbers) > 1 else None
            break
    return (price, high, low)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_extract_quotes_matches_tree_reading(spark, data_root, folder):
    pages = Tables(spark, os.path.join(data_root, folder)).quote_pages
    want = {r["fetch_id"]: quote_model(r["status"], r["html"]) for r in pages.collect()}
    got = {r["fetch_id"]: (r["current_price"], r["high_52w"], r["low_52w"])
           for r in extract_quotes(pages).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_cascade_and_coverage_follow_exact_then_fuzzy(spark, data_root, folder):
    from pyspark.sql import functions as F

    t = Tables(spark, os.path.join(data_root, folder))
    n = NameMatrices(t.fund_manifest, t.disclosure_lines, t.listed_securities, t.alias_rules)
    exact = dict(n.exact.collect())
    fuzzy = {r["name"]: r["symbol"] for r in n.fuzzy.collect()}
    want = {}
    for name, sym in exact.items():
        if sym is not None:
            want[name] = (sym, "exact")
        elif fuzzy.get(name) is not None:
            want[name] = (fuzzy[name], "fuzzy")
        else:
            want[name] = (None, None)
    got = {r["name"]: (r["symbol"], r["method"]) for r in n.cascade.collect()}
    assert got == want
    # Coverage counts labels per month against the cascade.
    per_period = {}
    for r in n.merged.select("period", "name").distinct().collect():
        c = per_period.setdefault(r["period"], [0, 0, 0, 0])
        sym, method = want[r["name"]]
        c[1] += 1
        if sym is not None:
            c[0] += 1
            c[2 if method == "exact" else 3] += 1
    cov = {r["period"]: [r["matched"], r["total"], r["exact"], r["fuzzy"]] for r in n.coverage().collect()}
    assert cov == per_period
    # The holdings matrix carries the cascade symbol, the change matrix the exact one.
    h = n.holdings_matrix().select("name", "symbol").distinct().collect()
    assert all(r["symbol"] == want[r["name"]][0] for r in h)
    c = n.change_matrix().select("name", "symbol").distinct().collect()
    assert all(r["symbol"] == exact[r["name"]] for r in c)
    assert n.holdings_matrix().where(F.col("holding").isNull() & F.col("name").isNull()).count() == 0


def test_fund_breakdown_maps_sum_to_totals(spark, data_root):
    from fundlens import catalog

    d = os.path.join(data_root, "sf0.001")
    maps = {(r["period"], r["symbol"]): r for r in catalog.fund_breakdown(spark, d).collect()}
    totals = {(r["period"], r["symbol"]): r for r in catalog.security_totals(spark, d).collect()}
    assert maps.keys() == totals.keys()
    for key, m in maps.items():
        tot = totals[key]
        assert len(m["holdings"]) == tot["n_funds"]
        assert abs(sum(m["holdings"].values()) - tot["total_holdings"]) < 1e-6
        assert abs(sum(m["movements"].values()) - tot["total_movement"]) < 1e-6
        assert abs(sum(m["scores"].values()) - tot["total_score"]) < 1e-9


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approximate_jobs_meet_their_error_bounds(spark, data_root, folder):
    import math

    from pyspark.sql import functions as F

    from fundlens import catalog

    d = os.path.join(data_root, folder)
    est = {(r.period, r.fund_ord): r.distinct_names_est
           for r in catalog.approx_distinct_names(spark, d).collect()}
    exact = {(r.period, r.fund_ord): r.n for r in catalog.disclosure_ingest(spark, d)
             .groupBy("period", "fund_ord").agg(F.count_distinct("raw_name").alias("n")).collect()}
    assert est.keys() == exact.keys()
    errs = [abs(est[k] - exact[k]) / exact[k] for k in exact]
    assert max(errs) <= 0.15
    assert sum(e > 0.05 for e in errs) <= 0.05 * len(errs)
    assert all(est[k] == exact[k] for k in exact if exact[k] < 100)

    values = {}
    for r in catalog.score_movement(spark, d).where("holding > 0").select("period", "holding").collect():
        values.setdefault(r.period, []).append(r.holding)
    for r in catalog.approx_position_quantiles(spark, d).collect():
        v = sorted(values[r.period])
        n = len(v)
        assert r.n_positions == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert ranks and min(abs(k - math.ceil(q * n)) for k in ranks) <= 0.01 * n


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_quote_jobs_follow_the_latest_page(spark, data_root, folder):
    from fundlens import catalog

    d = os.path.join(data_root, folder)
    pages = Tables(spark, d).quote_pages.collect()
    by_url = {}
    for p in pages:
        by_url.setdefault(p["url"], []).append(p)
    latest = {u: max(ps, key=lambda p: (p["fetched_at"], p["fetch_id"])) for u, ps in by_url.items()}
    report = catalog.consensus_report(spark, d).collect()

    def url(symbol):
        return f"https://quotes.example.test/company/{symbol}/"

    enriched = {(r["period"], r["symbol"]): (r["current_price"], r["high_52w"], r["low_52w"])
                for r in catalog.quote_enrichment(spark, d).collect()}
    assert len(enriched) == len(report)
    for r in report:
        page = latest.get(url(r["symbol"]))
        want = (None, None, None) if page is None else quote_model(page["status"], page["html"])
        assert enriched[(r["period"], r["symbol"])] == want

    coverage = {r["symbol"]: (r["fetches"], r["latest_status"], r["outcome"])
                for r in catalog.quote_coverage(spark, d).collect()}
    for symbol in {r["symbol"] for r in report}:
        page = latest.get(url(symbol))
        if page is None:
            want = (0, None, "no_page")
        else:
            status = page["status"]
            price = quote_model(status, page["html"])[0]
            outcome = ("timeout" if status is None else "rate_limited" if status == 429
                       else "priced" if price is not None else "error_status" if status != 200
                       else "no_price")
            want = (len(by_url[url(symbol)]), status, outcome)
        assert coverage[symbol] == want, symbol

    positions = {(r["period"], r["symbol"]): (r["range_position"], r["pct_below_high"])
                 for r in catalog.price_range_position(spark, d).collect()}
    expected = {}
    for key, (price, high, low) in enriched.items():
        if None not in (price, high, low) and high > low:
            expected[key] = ((price - low) / (high - low), None if high == 0 else 100.0 * (high - price) / high)
    assert positions.keys() == expected.keys()
    for key, (rp, pb) in expected.items():
        assert abs(positions[key][0] - rp) < 1e-12
        assert (pb is None and positions[key][1] is None) or abs(positions[key][1] - pb) < 1e-9
