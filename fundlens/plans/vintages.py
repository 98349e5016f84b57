"""The consensus as it stood at each month start.

Files land late, and corrections replace earlier copies.  Each copy of a file
is read once and counts from the month start after it landed up to the last
one before the next copy's, so all past states come from one pass over the
lines, and no later landing can change an earlier state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlens.operators.prices import utc_date
from fundlens.operators.totals import normalise_holdings, security_totals
from fundlens.plans.consensus import REPORT_COLUMNS, Consensus


def month_after(landed: Column) -> Column:
    """The first month start (UTC) later than ``landed``."""
    return F.add_months(F.trunc(utc_date(landed), "month"), 1)


def copy_validity(copies: DataFrame, last: Column) -> DataFrame:
    """``copies`` with ``as_ofs``: the month starts up to ``last`` at which
    each copy is the latest of its fund and period to have landed."""
    following = F.lead("landed_at").over(
        Window.partitionBy("fund_ord", "period").orderBy("landed_at"))
    first, until = month_after(F.col("landed_at")), F.coalesce(F.trunc(utc_date(following), "month"), last)
    return copies.withColumn("first", first).withColumn("until", until).where("first <= until").withColumn(
        "as_ofs", F.sequence("first", "until", F.expr("interval 1 month"))).drop("first", "until")


def consensus_vintages(manifest: DataFrame, lines: DataFrame, listing: DataFrame,
                       exclusions: DataFrame) -> DataFrame:
    """``as_of`` and the report's columns, for every month start from the one
    after the first landing to the one after the last."""
    # With the landing time in its period, every copy is a file of its own.
    each_copy = lines.withColumn("period", F.struct("period", "landed_at"))
    c = Consensus(manifest, each_copy, listing, exclusions)
    last = lines.agg(month_after(F.max("landed_at"))).first()[0]
    copies = c.file_read.copies.select("fund_ord", "period.period", "landed_at")
    valid = copy_validity(copies, F.lit(last)).select(
        "fund_ord", F.struct("period", "landed_at").alias("period"), "as_ofs")
    states = c.positions.join(valid, ["fund_ord", "period"]).withColumn("as_of", F.explode("as_ofs"))
    totals = normalise_holdings(security_totals(
        states.drop("first_seen").withColumn("period", F.struct("as_of", "period.period"))))
    return totals.join(c.company_names, "symbol", "left").select(
        "period.as_of", "period.period", *REPORT_COLUMNS[1:])


def write_vintages(vintages: DataFrame, path: str) -> None:
    """Write the states as a table by ``as_of``, replacing those present."""
    vintages.repartition("as_of", "period").write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy("as_of").parquet(path)
