"""Keeping month-partitioned outputs current as disclosure files land.

Landed lines are appended to a raw store partitioned by period and landing
batch.  After each landing, only the periods it touched are recomputed from
the store, and those period partitions of the output table are replaced,
also where nothing is left of them; other periods stay untouched.  Writing a
batch twice overwrites the same partitions, and outputs are recomputed
rather than incremented, so a restart after a stop never double counts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.session import materialize
from fundlens.sources.tables import SCHEMAS


def overwrite_periods(df: DataFrame, path: str, periods: list) -> None:
    """Replace the months ``periods`` of the table at ``path`` by ``df``.

    A month that ``df`` has no rows for is overwritten with an empty
    partition, so what an earlier landing put there doesn't stay.
    """
    rows = materialize(df, "months")
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("period")
        .parquet(path)
    )
    filled = {r["period"] for r in rows.select("period").distinct().collect()}
    for period in set(periods) - filled:
        rows.limit(0).drop("period").write.mode("overwrite").parquet(f"{path}/period={period}")


class PeriodStore:
    """Raw landed lines plus the month-partitioned tables derived from them.

    ``outputs`` takes the store's lines of the touched periods and returns,
    per output table path, that table's rows for those periods.
    """

    def __init__(self, spark: SparkSession, store_path: str,
                 outputs: Callable[[DataFrame], dict[str, DataFrame]]):
        self.spark = spark
        self.store_path = store_path
        self.outputs = outputs

    def lines(self, periods: list) -> DataFrame:
        stored = self.spark.read.schema(
            SCHEMAS["disclosure_lines"] + ", batch_id bigint"
        ).parquet(self.store_path)
        return stored.where(F.col("period").isin(periods)).drop("batch_id")

    def apply(self, batch: DataFrame, batch_id: int) -> list:
        """Store one landing and refresh the periods it touches."""
        rows = batch.select("file_name", "period", "landed_at", "line_no", "line")
        (
            rows.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("period", "batch_id")
            .parquet(self.store_path)
        )
        periods = [r["period"] for r in rows.select("period").distinct().collect()]
        if not periods:
            return periods
        for path, rows in self.outputs(self.lines(periods)).items():
            overwrite_periods(rows, path, periods)
        return periods


def consensus_outputs(manifest: DataFrame, listing: DataFrame, exclusions: DataFrame,
                      report_path: str, with_landed_through: bool = False):
    """Output map that keeps a consensus report table current."""
    from fundlens.plans.consensus import REPORT_COLUMNS, Consensus
    from fundlens.sources.disclosures import fund_copies

    def build(lines: DataFrame) -> dict[str, DataFrame]:
        report = Consensus(manifest, lines, listing, exclusions).report
        if with_landed_through:
            through = fund_copies(manifest, lines).groupBy("period").agg(
                F.max("landed_at").alias("landed_through")
            )
            report = report.join(through, "period", "left").select(
                *REPORT_COLUMNS, "landed_through"
            )
        return {report_path: report}

    return build


def holdings_outputs(manifest: DataFrame, holdings_path: str, quarantine_path: str):
    """Output map that keeps the validated holdings and quarantine current."""
    from fundlens.operators.layout import FileRead

    def build(lines: DataFrame) -> dict[str, DataFrame]:
        read = FileRead(manifest, lines)
        return {holdings_path: read.holdings(), quarantine_path: read.quarantine()}

    return build
