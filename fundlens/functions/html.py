"""Quote fields from stored quote pages, with regular expressions.

Pages are parsed without building a tree: comments and scripts are removed
first (markup inside them is not an element), then each ``li`` whose class
attribute is exactly ``flex flex-space-between`` is visited in document
order.  Its first ``span`` with class ``name`` gives the label and every
``span`` with class ``number`` gives a value.  A ``Current Price`` item
sets the price (a later one overwrites it); the first ``High / Low`` item
sets the 52-week high and low and ends the scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fundlens.functions.cells import plain_number

_COMMENT = r"(?s)<!--.*?-->"
_SCRIPT = r"(?is)<script(?=[\s>])[^>]*>.*?</script\s*>"
_ITEM = (
    r"(?is)<li(?=[\s>])[^>]*?\sclass\s*=\s*([\"'])flex flex-space-between\1[^>]*>(.*?)</li\s*>"
)


def _span(cls: str) -> str:
    """Pattern of a span whose class list contains ``cls``; group 2 is text."""
    return (
        r"(?is)<span(?=[\s>])[^>]*?\sclass\s*=\s*([\"'])(?:[^\"']*\s)?"
        + cls
        + r"(?:\s[^\"']*)?\1[^>]*>(.*?)</span\s*>"
    )


NAME_SPAN = _span("name")
NUMBER_SPAN = _span("number")

# Character entities decoded in label and number text.
ENTITIES = [("&nbsp;", " "), ("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'),
            ("&#39;", "'"), ("&amp;", "&")]


def _text(markup: Column) -> Column:
    """Element text: inner tags dropped, entities decoded, white space trimmed."""
    s = F.regexp_replace(markup, r"<[^>]*>", "")
    for entity, char in ENTITIES:
        s = F.replace(s, F.lit(entity), F.lit(char))
    return F.regexp_replace(s, r"(?U)^\s+|\s+$", "")


def _number(markup: Column) -> Column:
    return plain_number(F.replace(_text(markup), F.lit(","), F.lit("")))


def quote_items(html: Column) -> Column:
    """Array of ``(has_name, label, numbers)`` per quote item, in order."""
    clean = F.regexp_replace(F.regexp_replace(html, _COMMENT, ""), _SCRIPT, "")
    items = F.regexp_extract_all(clean, F.lit(_ITEM), 2)
    return F.transform(
        items,
        lambda it: F.struct(
            it.rlike(NAME_SPAN).alias("has_name"),
            _text(F.regexp_extract(it, NAME_SPAN, 2)).alias("label"),
            F.transform(F.regexp_extract_all(it, F.lit(NUMBER_SPAN), 2), _number).alias("numbers"),
        ),
    )


def extract_quote(html: Column) -> Column:
    """Struct ``(current_price, high_52w, low_52w)`` of one page."""
    start = F.struct(
        F.lit(None).cast("double").alias("current_price"),
        F.lit(None).cast("double").alias("high_52w"),
        F.lit(None).cast("double").alias("low_52w"),
        F.lit(False).alias("done"),
    )

    def step(acc: Column, it: Column) -> Column:
        usable = it["has_name"] & (F.size(it["numbers"]) > 0) & ~acc["done"]
        price = usable & it["label"].contains("Current Price")
        high_low = usable & ~it["label"].contains("Current Price") & it["label"].contains("High / Low")
        return F.struct(
            F.when(price, F.get(it["numbers"], 0)).otherwise(acc["current_price"]).alias("current_price"),
            F.when(high_low, F.get(it["numbers"], 0)).otherwise(acc["high_52w"]).alias("high_52w"),
            F.when(high_low, F.get(it["numbers"], 1)).otherwise(acc["low_52w"]).alias("low_52w"),
            (acc["done"] | high_low).alias("done"),
        )

    folded = F.aggregate(quote_items(html), start, step)
    return F.struct(folded["current_price"], folded["high_52w"], folded["low_52w"])
