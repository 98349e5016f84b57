"""Locating each fund's disclosure file and numbering its lines.

A landed file is ``(file_name, period, landed_at)``; only the latest copy of
each ``(file_name, period)`` is used and exact repeated lines count once.
Lines are numbered two ways: ``pos`` counts every line of the copy in
``line_no`` order, ``record_no`` counts only non-empty lines.

Lines are numbered without moving them.  A small table says, in bits, which
line numbers each copy has and which of them are records, so a line finds its
numbers by looking up its own place there.  Only lines that landed more than
once are shuffled, to keep one of each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlens.session import broadcast_if_small, materialize
from fundlens.sources.manifest import read_fund_manifest

# Line numbers that share one row of the line map, and one of its entries.
BLOCK_SIZE = 4096
BITS = 64

COPY_KEY = ["file_name", "period", "landed_at"]


def latest_copies(lines: DataFrame) -> DataFrame:
    """The latest ``landed_at`` of every ``(file_name, period)``."""
    return lines.groupBy("file_name", "period").agg(F.max("landed_at").alias("landed_at"))


def fund_copies(manifest: DataFrame, lines: DataFrame) -> DataFrame:
    """The copy used for each manifest fund and period.

    Returns ``period, fund_ord, fund_name, file_name, landed_at``.  Files of
    no manifest fund are dropped; the match on the file name is exact.
    """
    funds = read_fund_manifest(manifest)
    return latest_copies(lines).join(funds, "file_name").select(
        "period", "fund_ord", "fund_name", "file_name", "landed_at"
    )


def _place() -> Column:
    """A line's place in its block."""
    return F.pmod("line_no", F.lit(BLOCK_SIZE))


def _shifted(bits: int) -> Column:
    """``bits`` moved up to the line's place in its entry of the line map."""
    return F.call_function("shiftleft", F.lit(bits).cast("long"), (_place() % BITS).cast("int"))


def _block() -> Column:
    return F.floor(F.col("line_no") / BLOCK_SIZE)


def line_map(used: DataFrame) -> DataFrame:
    """Which lines each copy has: a row per copy and ``block`` of line numbers.

    ``entries`` holds, for every ``BITS`` line numbers, which of them are
    there (``lines``), not empty (``records``) and there more than once
    (``repeated``), and how many lines and records the block has before them.
    ``line_offset`` and ``record_offset`` count those of earlier blocks.
    """
    bit = _shifted(1)
    present = used.groupBy(*COPY_KEY, _block().alias("block"), F.floor(_place() / BITS).alias("entry")).agg(
        F.bit_or(bit).alias("lines"),
        F.bit_or(F.when(F.col("line") != "", bit).otherwise(F.lit(0))).alias("records"),
        F.bit_xor(bit).alias("odd"),
        F.count(F.lit(1)).alias("n"),
    )
    # Lines that are there twice cancel out.  If others are there still more
    # often, the count tells, and the whole entry is taken as repeated.
    twice = F.col("lines").bitwiseAND(F.bitwise_not("odd"))
    exact = F.col("n") == F.bit_count("odd") + 2 * F.bit_count(twice)
    in_block = Window.partitionBy(*COPY_KEY, "block").orderBy("entry").rowsBetween(
        Window.unboundedPreceding, -1)
    blocks = present.select(
        *COPY_KEY, "block", "entry", "lines", "records",
        F.when(exact, twice).otherwise(F.col("lines")).alias("repeated"),
        F.coalesce(F.sum(F.bit_count("lines")).over(in_block), F.lit(0)).alias("lines_before"),
        F.coalesce(F.sum(F.bit_count("records")).over(in_block), F.lit(0)).alias("records_before"),
    ).groupBy(*COPY_KEY, "block").agg(
        F.collect_list(F.struct(
            "entry", "lines", "records", "repeated", "lines_before", "records_before")).alias("found"),
        F.sum(F.bit_count("lines")).alias("n_lines"),
        F.sum(F.bit_count("records")).alias("n_records"),
    )
    before = Window.partitionBy(*COPY_KEY).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    return blocks.select(
        *COPY_KEY, "block",
        F.transform(
            F.sequence(F.lit(0), F.array_max("found.entry")),
            lambda k: F.get(F.filter("found", lambda e: e["entry"] == k), 0).dropFields("entry"),
        ).alias("entries"),
        F.coalesce(F.sum("n_lines").over(before), F.lit(0)).alias("line_offset"),
        F.coalesce(F.sum("n_records").over(before), F.lit(0)).alias("record_offset"),
    )


def scan_lines(manifest: DataFrame, lines: DataFrame,
               copies: DataFrame | None = None) -> DataFrame:
    """Numbered lines of every manifest fund's latest file copy.

    Columns: ``period, fund_ord, fund_name, file_name, landed_at, line_no,
    pos, record_no, line``.  ``copies`` may pass in :func:`fund_copies`, best
    as a written table, since it is read several times.
    """
    copies = fund_copies(manifest, lines) if copies is None else copies
    lines = lines.select(*COPY_KEY, "line_no", "line")
    used = lines.join(broadcast_if_small(copies.select(*COPY_KEY).distinct()), COPY_KEY)
    places = broadcast_if_small(materialize(line_map(used), "line-map"))
    entry = F.get("entries", F.floor(_place() / BITS).cast("int"))
    placed = lines.withColumn("block", _block()).join(places, [*COPY_KEY, "block"]).withColumn("entry", entry)

    def earlier(kind: str) -> Column:
        return F.bit_count(F.col(f"entry.{kind}").bitwiseAND(F.bitwise_not(_shifted(-1))))

    numbered = placed.select(
        *COPY_KEY, "line_no",
        (F.col("line_offset") + F.col("entry.lines_before") + earlier("lines")).alias("pos"),
        F.when(
            F.col("line") != "",
            F.col("record_offset") + F.col("entry.records_before") + earlier("records"),
        ).alias("record_no"),
        "line",
        (F.col("entry.repeated").bitwiseAND(_shifted(1)) != 0).alias("repeated"),
    )
    once = numbered.where(~F.col("repeated")).union(numbered.where("repeated").distinct())
    # Two funds may expect the same file, so a copy is numbered before its
    # funds are attached.
    return once.join(broadcast_if_small(copies), COPY_KEY).select(
        "period", "fund_ord", "fund_name", "file_name", "landed_at",
        "line_no", "pos", "record_no", "line",
    )


def scan_fund_files(manifest: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines of each manifest fund's file per period, numbered.

    Columns: ``period, fund_ord, fund_name, line_no, pos, record_no, line``.
    """
    return scan_lines(manifest, lines).select(
        "period", "fund_ord", "fund_name", "line_no", "pos", "record_no", "line"
    )


def funds_by_period(funds: DataFrame, periods: DataFrame) -> DataFrame:
    """Every fund paired with every landed period.

    Periods are calendar months, so their list is short and bounded by the
    time span; it travels as one broadcast row and is exploded per fund.
    """
    months = periods.agg(F.array_sort(F.collect_set("period")).alias("periods"))
    return funds.crossJoin(F.broadcast(months)).select(
        F.explode("periods").alias("period"), *funds.columns
    )


def missing_fund_files(manifest: DataFrame, lines: DataFrame) -> DataFrame:
    """Manifest funds with no file in a period that has landed files.

    ``near_file`` points to the smallest file name of that period equal to the
    expected one ignoring case, else null.
    """
    funds = read_fund_manifest(manifest)
    files = lines.select("period", "file_name").distinct()
    expected = funds_by_period(funds, files.select("period"))
    missing = expected.join(files, ["period", "file_name"], "left_anti")
    near = files.select(
        "period", F.lower("file_name").alias("lower_name"), F.col("file_name").alias("near")
    ).groupBy("period", "lower_name").agg(F.min("near").alias("near_file"))
    return (
        missing.withColumn("lower_name", F.lower("file_name"))
        .join(near, ["period", "lower_name"], "left")
        .select(
            "period", "fund_ord", "fund_name",
            F.col("file_name").alias("expected_file"), "near_file",
        )
    )
