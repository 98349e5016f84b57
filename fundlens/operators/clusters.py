"""Connected components of linked rows, and clusters of name spellings.

Components are found by random contraction: in every round each node hooks
onto the neighbour of smallest random rank, and the edges are rewritten
between the hooked nodes.  Chains, stars and cliques all shrink by a
constant factor per round, so the rounds grow with the logarithm of the
number of nodes and the loop runs until no edge is left.  Every round is
written to the checkpoint folder, so the plan stays short and a lost
executor costs only the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.session import materialize


def component_labels(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of the edge list ``a, b``; the
    component id is the smallest node of the component.

    Repeated edges, loops and edges in either direction are all allowed; an
    edge with a null end is ignored.  An empty edge list gives no rows.
    """
    edges = edges.where(F.col("a").isNotNull() & F.col("b").isNotNull())
    labels = materialize(
        edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        .withColumn("root", F.col("node")), "cc-labels")
    live = materialize(edges.where("a <> b").select("a", "b").distinct(), "cc-edges")
    turn = 0
    while not live.isEmpty():
        turn += 1

        def rank(col: str):
            return F.struct(F.xxhash64(F.col(col), F.lit(turn)), F.col(col))

        both = live.select("a", "b").union(live.select("b", "a"))
        hooks = materialize(
            both.groupBy("a").agg(F.min(rank("b")).alias("best"))
            .select(F.col("a").alias("old"),
                    F.when(F.col("best") < rank("a"), F.col("best.b"))
                    .otherwise(F.col("a")).alias("new")),
            "cc-hooks")
        labels = materialize(
            labels.join(hooks, labels["root"] == hooks["old"], "left")
            .select("node", F.coalesce("new", "root").alias("root")), "cc-labels")
        live = materialize(
            live.join(hooks.select(F.col("old").alias("a"), F.col("new").alias("a2")), "a")
            .join(hooks.select(F.col("old").alias("b"), F.col("new").alias("b2")), "b")
            .where("a2 <> b2")
            .select(F.least("a2", "b2").alias("a"), F.greatest("a2", "b2").alias("b"))
            .distinct(), "cc-edges")
    smallest = labels.groupBy("root").agg(F.min("node").alias("component"))
    return labels.join(smallest, "root").select("node", "component")


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` over a ``node, key`` list: nodes that share a key
    are linked, through the key's smallest node, so a key shared by many
    nodes adds one edge per node, never one per pair."""
    firsts = links.groupBy("key").agg(F.min("node").alias("b"))
    return component_labels(
        links.join(firsts, "key").select(F.col("node").alias("a"), "b"))


def name_variant_clusters(raw: DataFrame) -> DataFrame:
    """Cluster raw names sharing a name key, a lower-cased cleaned name or a
    prefix symbol.  ``raw`` has ``raw_name, name_key, cleaned, symbol``."""
    def link(col: str, tag: str) -> DataFrame:
        value = F.col(col)
        return raw.where(value.isNotNull() & (value != "")).select(
            F.col("raw_name").alias("node"), F.concat(F.lit(tag), value).alias("key")
        )

    edges = (
        link("name_key", "k:")
        .unionByName(link("cleaned", "n:"))
        .unionByName(link("symbol", "s:"))
        .unionByName(raw.select(F.col("raw_name").alias("node"),
                                F.concat(F.lit("self:"), "raw_name").alias("key")))
    )
    comp = connected_components(edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("raw_name"), F.col("component").alias("cluster_id"), "cluster_size"
    )
