"""Reading fund files: header detection, truncation and body rows.

Records are the non-empty lines of a file copy, split as CSV.  A file whose
record 4 carries the ``% of AUM`` marker has its body from record 4 (the
marker row itself is the first body row); otherwise the body starts at
record 3.  The first body record with a missing cell among the header's
width ends the body.

The numbered, split records are written once below the checkpoint folder;
per-file decisions are small aggregates over that table, joined back, so
no file is ever gathered into one task and no shuffle runs twice.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlens.functions.cells import cell, csv_cells, first_missing, is_missing, plain_number
from fundlens.session import broadcast_if_small, materialize
from fundlens.sources.disclosures import fund_copies, scan_lines

MARKER = "% of aum"
FILE_KEY = ["period", "fund_ord"]


def record_cells() -> Column:
    return F.when(F.col("record_no").isNotNull(), csv_cells(F.col("line")))


def _holding_numbers(thousands: bool = False) -> dict[str, Column]:
    return {name: plain_number(cell(F.col("cells"), at), thousands)
            for name, at in (("holding", 1), ("cur", 2), ("prev", 4))}


def split_records(scanned: DataFrame) -> DataFrame:
    """Numbered lines with ``cells``, ``n_cells``, ``miss`` (first missing
    cell), and cells 0, 1, 2 and 4 as raw_name, holding, cur and prev.  Empty
    lines have nulls there."""
    cells = F.col("cells")
    return scanned.withColumn("cells", record_cells()).withColumns({
        "n_cells": F.when(cells.isNotNull(), F.size(cells)), "miss": first_missing(cells),
        "raw_name": cell(cells, 0), **_holding_numbers()})


def header_layout(copies: DataFrame, recs: DataFrame) -> DataFrame:
    """Layout per file: ``layout, header_record, body_start, width``."""
    head = (
        recs.where(F.col("record_no").between(2, 4))
        .groupBy(*FILE_KEY)
        .agg(
            F.max(
                (F.col("record_no") == 4)
                & F.exists("cells", lambda c: F.lower(c).contains(MARKER))
            ).alias("marker"),
            F.max(F.when(F.col("record_no") == 2, F.size("cells"))).alias("w2"),
            F.max(F.when(F.col("record_no") == 3, F.size("cells"))).alias("w3"),
        )
    )
    marker = F.coalesce(F.col("marker"), F.lit(False))
    return copies.join(head, FILE_KEY, "left").select(
        *copies.columns,
        F.when(marker, "marker").otherwise("plain").alias("layout"),
        F.when(marker, 3).otherwise(2).alias("header_record"),
        F.when(marker, 4).otherwise(3).alias("body_start"),
        F.coalesce(F.when(marker, F.col("w3")).otherwise(F.col("w2")), F.lit(0))
        .cast("int")
        .alias("width"),
    )


def holding_columns(df: DataFrame, row_ord: str, thousands: bool = False,
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """The holding of each record; ``thousands`` reads numbers with thousands
    separators too."""
    if thousands:
        df = df.withColumns(_holding_numbers(thousands))
    return df.select(
        "period", "fund_ord", "fund_name",
        F.col(row_ord).alias("row_ord"),
        "raw_name", "holding", "cur", "prev",
        *keep,
    )


class FileRead:
    """All per-file results of one read of the disclosure lines.

    The numbered records are written once on construction, and so is the
    small per-file table of layout and stop record; the holdings, layout
    audit, truncation report and quarantine all read those two tables.
    """

    def __init__(self, manifest: DataFrame, lines: DataFrame):
        self.copies = materialize(fund_copies(manifest, lines), "copies")
        numbered = materialize(
            split_records(scan_lines(manifest, lines, self.copies)).drop("cells"), "records", "zstd"
        )
        # The cells of a holding are written, as every job reads them.  The
        # few jobs that need others split the line again.
        self.lines = numbered.withColumn("cells", record_cells())
        self.records = self.lines.where(F.col("record_no").isNotNull())

    @cached_property
    def files(self) -> DataFrame:
        """One row per file: copy, layout, ``width`` and ``stop_record``."""
        lay = broadcast_if_small(materialize(header_layout(self.copies, self.records), "layouts"))
        body = self.records.select(*FILE_KEY, "record_no", "miss").join(
            lay.select(*FILE_KEY, "body_start", "width"), FILE_KEY
        )
        stops = (
            body.where((F.col("record_no") >= F.col("body_start")) & (F.col("miss") < F.col("width")))
            .groupBy(*FILE_KEY)
            .agg(F.min("record_no").alias("stop_record"))
        )
        return broadcast_if_small(materialize(lay.join(stops, FILE_KEY, "left"), "files"))

    @property
    def layout(self) -> DataFrame:
        return self.files.drop("stop_record")

    def _body(self) -> DataFrame:
        """Body records with the file's width, and the file's stop record."""
        info = self.files.select(*FILE_KEY, "body_start", "width", "stop_record")
        return self.records.join(info, FILE_KEY).where(
            F.col("record_no") >= F.col("body_start")
        )

    @property
    def kept(self) -> DataFrame:
        b = self._body()
        return b.where(
            F.col("stop_record").isNull() | (F.col("record_no") < F.col("stop_record"))
        )

    def holdings(self, thousands: bool = False) -> DataFrame:
        """One validated row per kept body record; ``row_ord`` is the record."""
        return holding_columns(self.kept, "record_no", thousands)

    def holdings_of_two_months(self) -> DataFrame:
        """:meth:`holdings` with ``last_holding``, the position's percentage
        of assets in the month before."""
        last = self.kept.withColumn("last_holding", plain_number(cell(F.col("cells"), 3)))
        return holding_columns(last, "record_no", keep=("last_holding",))

    def cut_records(self) -> DataFrame:
        """Every body record that an incomplete one cut off, once per file."""
        first = F.col("record_no") == F.col("stop_record")
        blank = F.forall(F.slice("cells", 1, F.greatest("width", F.lit(0))), is_missing)
        reason = F.when(first & blank, "blank_row").when(first, "incomplete_row").otherwise("after_end")
        return self._body().where(F.col("record_no") >= F.col("stop_record")).select(
            "period", "file_name", "record_no", "landed_at", "line_no", "line", reason.alias("reason")
        ).dropDuplicates(["period", "file_name", "record_no"])

    def quarantine(self) -> DataFrame:
        """Records cut off by an incomplete row, with file and reason."""
        cut = self._body().where(F.col("record_no") >= F.col("stop_record"))
        reason = F.when(F.col("record_no") == F.col("stop_record"), "incomplete_row").otherwise(
            "after_incomplete_row"
        )
        return cut.select(
            "period", "fund_ord", "fund_name", "file_name", "landed_at",
            "line_no", "record_no", "line", reason.alias("reason"),
        )

    def truncation(self) -> DataFrame:
        """Per file: ``stop_record, kept_rows, dropped_rows, body_records``."""
        counts = self._body().groupBy(*FILE_KEY).agg(
            F.count_if(
                F.col("stop_record").isNull() | (F.col("record_no") < F.col("stop_record"))
            ).alias("kept_rows"),
            F.count_if(F.col("record_no") >= F.col("stop_record")).alias("dropped_rows"),
            F.max("stop_record").alias("stop_record"),
            F.count(F.lit(1)).alias("body_records"),
        )
        return self.files.select(*FILE_KEY).join(counts, FILE_KEY, "left").select(
            *FILE_KEY,
            "stop_record",
            F.coalesce("kept_rows", F.lit(0)).alias("kept_rows"),
            F.coalesce("dropped_rows", F.lit(0)).alias("dropped_rows"),
            F.coalesce("body_records", F.lit(0)).alias("body_records"),
        )

    def skip_preamble(self, skip: int = 4) -> DataFrame:
        """Headerless read that drops the first ``skip`` physical lines.

        The remaining non-empty lines are body rows; the first sets the
        width, and the first incomplete one ends the file.  ``row_ord`` is
        the physical position ``pos``.
        """
        recs = self.records.where(F.col("pos") >= skip)
        widths = recs.groupBy(*FILE_KEY).agg(
            F.min_by("n_cells", "pos").alias("width")
        )
        stops = (
            recs.select(*FILE_KEY, "pos", "miss").join(widths, FILE_KEY)
            .where(F.col("miss") < F.col("width"))
            .groupBy(*FILE_KEY)
            .agg(F.min("pos").alias("stop_pos"))
        )
        info = broadcast_if_small(materialize(widths.join(stops, FILE_KEY, "left"), "preamble-files"))
        kept = recs.join(info, FILE_KEY).where(
            F.col("stop_pos").isNull() | (F.col("pos") < F.col("stop_pos"))
        )
        return holding_columns(kept, "pos")


def disclosure_holdings(manifest: DataFrame, lines: DataFrame) -> DataFrame:
    """Validated holdings: ``period, fund_ord, fund_name, row_ord, raw_name,
    holding, cur, prev``; unparseable numbers are null."""
    return FileRead(manifest, lines).holdings()


def skip_preamble(manifest: DataFrame, lines: DataFrame, skip: int = 4) -> DataFrame:
    """Headerless read of every fund file; see :meth:`FileRead.skip_preamble`."""
    return FileRead(manifest, lines).skip_preamble(skip)
