"""Quote extraction from hand-written quote pages.

The pages below are made up for the test; they imitate the item markup of
a quote site, with the defects landed pages carry.
"""

from __future__ import annotations

from fundlens.operators.quotes import enrich_with_quotes, extract_quotes


def item(label, *numbers, cls="flex flex-space-between", q='"'):
    spans = "".join(f'<span class="nowrap value">&#8377; <span class="number">{n}</span></span>' for n in numbers)
    return f"<li class={q}{cls}{q}><span class={q}name{q}> {label} </span>{spans}</li>"


PAGES = {
    1: (200, "<ul>" + item("Market Cap", "12,345") + item("Current Price", "1,234.5")
        + item("High / Low", "1,500", "900") + item("Current Price", "7") + "</ul>"),
    2: (200, item("High / Low", "50", "40") + item("Current Price", "45")),  # swapped: scan stops
    3: (200, item("Current Price", "10") + item("High / Low", "20")),       # low missing
    4: (429, item("Current Price", "10")),
    5: (None, None),                                                         # timed out
    6: (200, "<!-- " + item("Current Price", "99") + " -->" + "<script>var s='"
        + item("Current Price", "98") + "';</script>" + item("Current Price", "11", q="'")),
    7: (200, item("Current Price", "12", cls="flex flex-space-between extra") + item("High/Low", "5", "1")),
    8: (404, item("Current Price") + item("Current Price", "-") + item("High / Low", "3", "2")),
    9: (500, "<li class=\"flex flex-space-between\"><span class=\"name\">Current Price</span></li>"),
}

WANT = {
    1: (1234.5, 1500.0, 900.0),
    2: (None, 50.0, 40.0),
    3: (10.0, 20.0, None),
    4: (None, None, None),
    5: (None, None, None),
    6: (11.0, None, None),
    7: (None, None, None),
    8: (None, 3.0, 2.0),
    9: (None, None, None),
}


def _pages(spark, pages):
    return spark.createDataFrame(
        [(i, f"https://quotes.example.test/company/S{i}/", s, h) for i, (s, h) in pages.items()],
        "fetch_id bigint, url string, status int, html string",
    )


def test_extract_quotes(spark):
    got = {r["fetch_id"]: (r["current_price"], r["high_52w"], r["low_52w"])
           for r in extract_quotes(_pages(spark, PAGES)).collect()}
    assert got == WANT


def test_enrichment_uses_latest_fetch_only(spark):
    import datetime as dt

    t = dt.datetime(2026, 3, 1)
    pages = spark.createDataFrame(
        [
            (1, "https://quotes.example.test/company/ELM/", t, 200, item("Current Price", "5")),
            (2, "https://quotes.example.test/company/ELM/", t + dt.timedelta(days=1), 429, None),
            (3, "https://quotes.example.test/company/OAK/", t, 200, item("Current Price", "6")),
            (4, "https://quotes.example.test/company/OAK/", t, 200, item("Current Price", "7")),
        ],
        "fetch_id bigint, url string, fetched_at timestamp, status int, html string",
    )
    report = spark.createDataFrame([("ELM", 1.0), ("OAK", 2.0), ("oak", 3.0), ("FIR", 4.0)],
                                   "symbol string, total_holdings double")
    got = {r["symbol"]: r["current_price"] for r in enrich_with_quotes(report, pages).collect()}
    assert got == {"ELM": None, "OAK": 7.0, "oak": None, "FIR": None}
