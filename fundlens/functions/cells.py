"""Splitting raw CSV lines into cells and parsing cell values.

Disclosure files land one physical line per row, so each line is split here
with a regular expression rather than by a file-level CSV reader; that keeps
the work row-local and lets Spark spread one large file over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One cell per match: a double-quoted cell (quotes doubled inside) or plain
# text up to the next comma.  Every match starts with the comma that a
# leading comma added to the line provides, so no match is empty.  Possessive
# repeats keep the matcher from recursing, however long a quoted cell is.
_CELL = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*)'

# Cell texts that count as missing, besides the empty string.
NULL_MARKERS = ("NA", "N/A", "null", "NaN", "None")

# A plain decimal number: optional sign, digits with an optional fraction, or
# a bare fraction, an optional exponent, and optional surrounding white space.
PLAIN_NUMBER = r"(?U)^\s*[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\s*$"


def _unquote(cell: Column) -> Column:
    quoted = cell.startswith('"') & cell.endswith('"') & (F.length(cell) >= 2)
    inner = F.replace(cell.substr(F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"'))
    return F.when(quoted, inner).otherwise(cell)


def csv_cells(line: Column) -> Column:
    """Array of the line's cells, with quoting removed."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CELL), 1)
    # Most lines have no quotes, and are split several times faster.
    return F.when(line.contains('"'), F.transform(raw, _unquote)).otherwise(F.split(line, ",", -1))


def is_missing(cell: Column) -> Column:
    """True for an absent, empty or null-marker cell."""
    return cell.isNull() | (cell == "") | cell.isin(*NULL_MARKERS)


def incomplete(cells: Column, width: Column) -> Column:
    """True when any of the first ``width`` cells is absent or missing."""
    head = F.slice(cells, 1, F.greatest(width, F.lit(0)))
    return (F.size(cells) < width) | F.exists(head, is_missing)


def first_missing(cells: Column) -> Column:
    """0-based index of the first missing cell, or the cell count if none.

    A record is incomplete for width ``w`` exactly when this is below ``w``.
    """
    hit = F.array_position(F.transform(cells, is_missing), F.lit(True))
    markers = F.array(*map(F.lit, ("", *NULL_MARKERS)))
    # Null when a cell is null, which is missing too.
    complete = ~F.arrays_overlap(cells, markers)
    return F.when(complete | (hit == 0), F.size(cells)).otherwise(hit - 1).cast("int")


def plain_number(text: Column, thousands: bool = False) -> Column:
    """The text as a double when it is a plain decimal number, else null.

    With ``thousands``, commas that set off groups of digits are read too:
    ``1,200`` and ``12,00,000`` are numbers, ``1,2`` is not.
    """
    if thousands:
        grouped = text.rlike(r"(?U)^\s*[+-]?\d{1,3}(?:,\d{2,3})*,\d{3}(?:\.\d*)?\s*$")
        text = F.when(grouped, F.replace(text, F.lit(","), F.lit(""))).otherwise(text)
    stripped = F.regexp_replace(text, r"(?U)^\s+|\s+$", "")
    # Bare digits and points need no pattern.
    bare = F.translate(text, "0123456789.", "") == ""
    return F.when(bare, text.try_cast("double")).when(text.rlike(PLAIN_NUMBER), stripped.try_cast("double"))


def cell(cells: Column, index: int) -> Column:
    """Cell ``index`` (0-based), null when the row is shorter."""
    return F.get(cells, index)


def csv_fields(line: Column) -> Column:
    """:func:`csv_cells` with null for a cell that is empty and not quoted."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CELL), 1)
    return F.transform(raw, lambda c: F.when(c != "", _unquote(c)))


def csv_text(value: Column) -> Column:
    """A value as the text of one CSV cell, quoted where it must be; null is
    an empty cell and the empty string ``""``."""
    text = value.cast("string")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when((text == "") | text.rlike('[",\r\n]'), quoted).otherwise(text), F.lit(""))
