"""Funds whose new positions other funds take up a month later.

An entry follows all entries of other funds into the same security the month
before, and shares one credit among them.  Followers and leaders meet in that
security and month, never pair by pair, so a security that all funds enter
costs no more than its entries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.session import materialize

#: How much of a fund's score comes from those that follow it.
DAMPING = 0.85


def fund_lead_lag(positions: DataFrame, tolerance: float = 1e-12) -> DataFrame:
    """``fund_ord, fund_name, n_entries, n_following, credit, lead_score`` of
    every fund with an entry, a position of score 1.

    The score of a fund grows with the credit it gets and with the scores of
    those that give it.  It is found by repeated passing on, until no more
    than ``tolerance`` of all scores moves.
    """
    entries = materialize(positions.where("score = 1").select(
        "period", "symbol", "fund_ord", "fund_name"), "entries")
    places = entries.groupBy("symbol", "period").agg(F.count("*").alias("n_leaders"))
    before = entries.select("fund_ord", "symbol", F.add_months("period", -1).alias("period"))
    led = entries.select("fund_ord", "symbol", "period", F.lit(1).alias("own"))
    # ``part`` is what each leader gets of the entry's credit; a fund that
    # leads in the same place doesn't follow itself.
    follows = materialize(
        before.join(places, ["symbol", "period"]).join(led, ["fund_ord", "symbol", "period"], "left")
        .fillna(0, "own").withColumn("others", F.col("n_leaders") - F.col("own")).where("others > 0")
        .select("fund_ord", "symbol", "period", "own", (1 / F.col("others")).alias("part")), "follows")
    given = follows.groupBy("fund_ord").agg(
        F.count("*").alias("n_following"), F.sum(F.col("own") * F.col("part")).alias("to_itself"))
    funds = materialize(entries.groupBy("fund_ord").agg(
        F.max("fund_name").alias("fund_name"), F.count("*").alias("n_entries")).join(
        given, "fund_ord", "left").fillna(0, ["n_following", "to_itself"]), "entry-funds")

    def passed_on(weights: DataFrame) -> DataFrame:
        """``fund_ord, got``: what each fund gets if the entries of every one
        give its ``weight`` instead of 1."""
        at_place = follows.join(weights, "fund_ord").groupBy("symbol", "period").agg(
            F.sum(F.col("part") * F.col("weight")).alias("got"))
        return entries.join(at_place, ["symbol", "period"]).groupBy("fund_ord").agg(F.sum("got").alias("all")).join(
            weights, "fund_ord").select("fund_ord", (F.col("all") - F.col("to_itself") * F.col("weight")).alias("got"))

    columns = ["fund_ord", "n_following", "to_itself"]
    credit = passed_on(funds.select(*columns, F.lit(1.0).alias("weight"))).withColumnRenamed("got", "credit")
    count = funds.count()
    scores, moved = funds.select(*columns, F.lit(1 / max(count, 1)).alias("score")), float(count > 0)
    while moved > tolerance:
        idle = scores.where("n_following = 0").agg(F.sum("score")).first()[0] or 0.0
        weights = scores.withColumn("weight", F.when(
            F.col("n_following") > 0, F.col("score") / F.col("n_following")).otherwise(0.0))
        scores = materialize(scores.join(passed_on(weights), "fund_ord", "left").select(
            *columns, F.col("score").alias("last"),
            ((1 - DAMPING + DAMPING * idle) / count + DAMPING * F.coalesce("got", F.lit(0.0))).alias("score")), "scores")
        moved = scores.agg(F.sum(F.abs(F.col("score") - F.col("last")))).first()[0]
    return funds.join(credit, "fund_ord", "left").join(scores.select("fund_ord", "score"), "fund_ord").select(
        "fund_ord", "fund_name", "n_entries", "n_following", F.coalesce("credit", F.lit(0.0)).alias("credit"),
        F.col("score").alias("lead_score"))
