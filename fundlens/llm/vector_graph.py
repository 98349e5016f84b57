"""Near-duplicate vectors by search in a robust-pruned flat graph.

Vectors of one label are dealt to overlapping cluster shards.  Each shard
links every member to its nearest ones, pruned so that neighbours lie in
different directions, and a vector's lists from all its shards are united.
Every vector then queries the shards nearest to it: a greedy search walks
from the shard's medoids towards the query, and what it finds within range is
expanded until no neighbour of a hit is a hit.  All links are verified by
cosine in double precision.  Sampled vectors are compared with all others to
audit recall, each counting alike whether its group is large or small, and the
search widens until enough is found.

Equal vectors are searched as one, and each counts in the end.  Only counts
and component roots leave a search, never all pairs of a dense group.  A link
counts at both of its ends; and since links never leave a component, those of
up to ``RECOUNTED`` different vectors are counted anew by comparing all their
members.  Shard centres are at most ``MAX_CENTRES`` sampled vectors per label,
and a shard that holds more than ``SHARD`` vectors is cut into parts that
every query of the shard visits.

Vectors that are null, zero or hold null or non-finite components link with
nothing, and neither do those without a label.  Rows that repeat an id count
as one vector.  An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.operators.clusters import component_labels
from fundlens.session import materialize

SHARD = 800
MAX_CENTRES = 4096
HOMES = 2
DEGREE = 24
BACK = 3
#: How much nearer a kept neighbour must be than the vector itself before it
#: makes another neighbour superfluous.
DIVERSITY = 1.2
MEDOIDS = 8
AUDITED = 200
#: Vectors drawn at a time, and at most, to find so many with few links.
DRAWN = 2000
MOST_DRAWN = 20_000
FEW_LINKS = 5
#: Hits whose neighbours are looked at together.
EXPANDED = 8192
#: Different vectors of a component whose links are counted by comparing all.
RECOUNTED = 2000


def padded(lists: list[np.ndarray]) -> np.ndarray:
    """Neighbour lists as one array, filled up with -1."""
    table = np.full((len(lists), max(1, *map(len, lists), 0)), -1)
    for row, near in zip(table, lists, strict=True):
        row[:len(near)] = near
    return table


def with_ways_back(graph: np.ndarray) -> list[np.ndarray]:
    """Neighbour lists where the ``BACK`` nearest neighbours of each vector
    also lead to it, so that a search can reach every vector."""
    nodes = np.repeat(np.arange(len(graph)), graph.shape[1])
    back = np.repeat(np.arange(len(graph)), min(BACK, graph.shape[1]))
    links = np.concatenate([np.stack([nodes, graph.ravel()]), np.stack([graph[:, :BACK].ravel(), back])], axis=1)
    a, b = np.unique(links[:, links.min(0) >= 0], axis=1)
    return np.split(b, np.searchsorted(a, np.arange(1, len(graph))))


def pruned_graph(points: np.ndarray) -> np.ndarray:
    """Neighbours of every unit vector, nearest first, padded with -1."""
    near = points @ points.T
    np.fill_diagonal(near, -2)
    wide = min(len(points) - 1, 3 * DEGREE)
    graph = np.full((len(points), DEGREE), -1)
    if wide < 1:
        return graph
    order = np.argsort(-near, axis=1)[:, :wide]
    for node, candidates in enumerate(order):
        gaps = 1 - near[node, candidates]
        between = 1 - near[np.ix_(candidates, candidates)]
        alive, kept = np.ones(wide, bool), 0
        while kept < DEGREE and alive.any():
            best = int(alive.argmax())
            graph[node, kept] = candidates[best]
            kept += 1
            alive &= DIVERSITY * between[best] > gaps
            alive[best] = False
    return graph


def medoids(points: np.ndarray) -> np.ndarray:
    """The central vector, and then those farthest from all chosen before."""
    chosen = [int((points @ points.sum(0)).argmax())]
    nearest = points @ points[chosen[0]]
    while len(chosen) < min(MEDOIDS, len(points)):
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, points @ points[chosen[-1]])
    return np.array(chosen)


def range_search(points: np.ndarray, graph: np.ndarray, queries: np.ndarray,
                 least: float, width: int) -> np.ndarray:
    """For each query, which points the search found at ``least`` or nearer."""
    n, rows = len(points), np.arange(len(queries))
    starts = medoids(points)
    seen, hits = np.zeros((len(queries), n), bool), np.zeros((len(queries), n), bool)
    pool = np.full((len(queries), width + len(starts)), -1)
    score = np.full(pool.shape, -3.0)
    pool[:, :len(starts)] = starts
    score[:, :len(starts)] = queries @ points[starts].T
    seen[:, starts] = True
    hits[:, starts] = score[:, :len(starts)] >= least
    fresh = pool >= 0
    live = rows
    while len(live):
        best = np.where(fresh[live], score[live], -4).argmax(1)
        fresh[live, best] = False
        near = graph[pool[live, best]]
        new = (near >= 0) & ~seen[live[:, None], near]
        seen[live[:, None], np.where(new, near, pool[live, best][:, None])] = True
        found = np.where(new, np.einsum("qrd,qd->qr", points[near], queries[live]), -3.0)
        row, column = np.nonzero(found >= least)
        hits[live[row], near[row, column]] = True
        ids = np.concatenate([pool[live], np.where(new, near, -1)], axis=1)
        scores = np.concatenate([score[live], found], axis=1)
        todo = np.concatenate([fresh[live], new], axis=1)
        top = np.argpartition(-scores, width, axis=1)[:, :width]
        pool[live, :width] = np.take_along_axis(ids, top, 1)
        score[live, :width] = np.take_along_axis(scores, top, 1)
        fresh[live, :width] = np.take_along_axis(todo, top, 1)
        score[live, width:], fresh[live, width:] = -3.0, False
        live = live[fresh[live].any(1)]
    todo = [np.flatnonzero(hits)]
    while todo:  # expand the hits until they have no new neighbours in range
        cells = todo.pop()
        if len(cells) > EXPANDED:
            todo += np.array_split(cells, -(-len(cells) // EXPANDED))
            continue
        row, node = cells // n, cells % n
        near = graph[node]
        row = np.repeat(row, near.shape[1])
        new = near.ravel() >= 0
        cells = np.unique((row * n + near.ravel())[new])
        cells = cells[~seen.ravel()[cells]]
        row, node = cells // n, cells % n
        seen[row, node] = True
        inside = np.einsum("kd,kd->k", points[node], queries[row]) >= least
        hits[row[inside], node[inside]] = True
        if inside.any():
            todo.append(cells[inside])
    return hits


def usable_vectors(table: DataFrame, key: str, vector: str, label: str) -> DataFrame:
    """``id, label, unit`` of the vectors that can link, scaled to length 1."""
    values = F.col(vector).cast("array<double>")
    length = F.sqrt(F.aggregate("values", F.lit(0.0), lambda a, x: a + x * x))
    return table.select(F.col(key).cast("long").alias("id"), F.col(label).cast("string").alias("label"),
                        values.alias("values")).where(
        F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("values").isNotNull()
    ).withColumn("length", length).where(
        (F.col("length") > 0) & (F.col("length") < float("inf"))  # null and NaN fail too
    ).select("id", "label", F.transform("values", lambda x: x / F.col("length")).alias("unit")
             ).dropDuplicates(["id"])


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64)


def near_shards(vectors: DataFrame, centres: dict[str, np.ndarray], visits: int) -> DataFrame:
    """``label, shard, rank, id, copies, unit``: each vector's nearest shards."""
    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for label, rows in batch.groupby("label"):
                near = _matrix(rows["unit"]) @ centres[label].T
                shards = np.argsort(-near, axis=1, kind="stable")[:, :visits]
                wide = shards.shape[1]
                yield rows.loc[rows.index.repeat(wide)].assign(
                    shard=shards.ravel(), rank=np.tile(np.arange(wide), len(rows)))[
                    ["label", "shard", "rank", "id", "copies", "unit"]]

    return vectors.mapInPandas(placed, "label string, shard int, rank int, id long, copies long, unit array<double>")


def _build(group: pd.DataFrame) -> pd.DataFrame:
    lists, ids = with_ways_back(pruned_graph(_matrix(group["unit"]))), group["id"].to_numpy()
    return pd.DataFrame({"id": ids, "near": [ids[near] for near in lists]})


def link_counts(visited: DataFrame, graph: DataFrame, least: float, width: int) -> DataFrame:
    """``id, links, rows, root``: links found between the visitors of a shard
    and the vectors at home there, how many rows they lead to, and the smallest
    id that all links found there lead to.

    Of two linked vectors the one with the larger id looks for the other, and
    the link counts for both.
    """
    def searched(group: pd.DataFrame) -> pd.DataFrame:
        ids, number = np.unique(group["id"], return_inverse=True)
        member = group["member"].to_numpy(bool)
        own = number[member]
        copies = np.zeros(len(ids), np.int64)
        copies[number] = group["copies"]
        points, home = _matrix(group["unit"][member]), group["rank"].to_numpy()[member] == 0
        place = {i: k for k, i in enumerate(ids[own])}
        lists = [[place[i] for i in near if i in place] for near in group["near"][member]]
        if not len(points):
            return pd.DataFrame({"id": [], "links": [], "rows": [], "root": []})
        links = padded(lists)
        root = np.arange(len(ids))
        counts, rows = np.zeros((2, len(ids)), np.int64)
        pairs = []
        for start in range(0, len(group), 1000):
            part = slice(start, start + 1000)
            hits = range_search(points, links, _matrix(group["unit"].iloc[part]), least, width)
            hits &= number[part][:, None] != own
            counted = hits & home & (number[part][:, None] > own)
            counts[number[part]] += counted.sum(1)
            counts[own] += counted.sum(0)
            rows[number[part]] += counted @ copies[own]
            rows[own] += copies[number[part]] @ counted
            query, point = np.nonzero(hits)
            pairs.append(np.stack([number[part][query], own[point]]))
        a, b = np.concatenate(pairs, axis=1)
        while (root[a] != root[b]).any():
            lower = np.minimum(root[a], root[b])
            np.minimum.at(root, a, lower)
            np.minimum.at(root, b, lower)
            root = root[root]
        return pd.DataFrame({"id": ids, "links": counts, "rows": rows, "root": ids[root]})

    return visited.join(graph, "id", "left").groupBy("label", "shard", "part").applyInPandas(
        searched, "id long, links long, rows long, root long")


def component_links(members: DataFrame, least: float, groups: int) -> DataFrame:
    """``id, rows``: rows that each vector links to within its component, from
    ``component, id, copies, unit``."""
    def compared(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("component", kind="stable")
        units, copies = _matrix(group["unit"]), group["copies"].to_numpy()
        starts = np.unique(group["component"], return_index=True)[1]
        rows = np.zeros(len(group), np.int64)
        for start, end in zip(starts, [*starts[1:], len(group)], strict=True):
            near = units[start:end] @ units[start:end].T >= least
            np.fill_diagonal(near, False)
            rows[start:end] = near @ copies[start:end]
        return pd.DataFrame({"id": group["id"], "rows": rows})

    return members.withColumn("bucket", F.pmod(F.xxhash64("component"), F.lit(groups))).groupBy(
        "bucket").applyInPandas(compared, "id long, rows long")


def true_links(vectors: DataFrame, sample: pd.DataFrame, least: float) -> DataFrame:
    """``id, n_true``: links of the sampled vectors, by comparison with all."""
    units, labels, ids = _matrix(sample["unit"]), sample["label"].to_numpy(), sample["id"].to_numpy()

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        true = np.zeros(len(ids), np.int64)
        for batch in batches:
            others = _matrix(batch["unit"]).T
            for start in range(0, len(ids), 250):
                part = slice(start, start + 250)
                near = units[part] @ others >= least
                near &= labels[part, None] == batch["label"].to_numpy()
                near &= ids[part, None] != batch["id"].to_numpy()
                true[part] += near.sum(1)
        yield pd.DataFrame({"id": ids, "n_true": true})

    return vectors.mapInPandas(compared, "id long, n_true long").groupBy("id").agg(
        F.sum("n_true").alias("n_true"))


def audit(vectors: DataFrame, found: DataFrame, least: float) -> float:
    """Share of its links that the search counted for a vector, on average
    over sampled vectors that have any; the lower of the averages over all of
    them and over those with few links, which are harder to find.

    Vectors are drawn until ``AUDITED`` with few links are among them, or
    ``MOST_DRAWN`` in all.
    """
    drawn = vectors.withColumn("turn", F.xxhash64("id"))
    counted = found.groupBy("id").agg(F.sum("links").alias("links"))
    shares, few, n = [], [], 0
    while len(few) < AUDITED and n < MOST_DRAWN:
        sample = drawn.orderBy("turn", "id").limit(DRAWN).toPandas()
        if sample.empty:
            break
        n += len(sample)
        drawn = drawn.where(F.col("turn") > int(sample["turn"].max()))
        for row in true_links(vectors, sample, least).where("n_true > 0").join(counted, "id", "left").collect():
            shares.append(min(row["links"] or 0, row["n_true"]) / row["n_true"])
            if row["n_true"] <= FEW_LINKS:
                few.append(shares[-1])
    return float(min(np.mean(part) if part else 1.0 for part in (shares, few)))


def linked_vectors(table: DataFrame, least: float = 0.93, key: str = "vec_id", vector: str = "embedding",
                   label: str = "label", recall: float = 0.97) -> DataFrame:
    """Per id ``key, n_links, component_id, kept``: links at cosine ``least``
    or more, and the smallest id they lead to."""
    usable = materialize(usable_vectors(table, key, vector, label), "vector-rows")
    vectors = materialize(usable.groupBy("label", "unit").agg(
        F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")), "vectors")
    every = table.select(F.col(key).cast("long").alias("key")).distinct()
    centres, different = {}, 0
    for row in vectors.groupBy("label").count().collect():
        different += row["count"]
        wanted = min(MAX_CENTRES, -(-HOMES * row["count"] // SHARD))
        drawn = vectors.where(F.col("label") == row["label"]).orderBy(
            F.xxhash64("id", F.lit(1)), "id").limit(wanted).toPandas()
        centres[row["label"]] = _matrix(drawn["unit"])
    visits, width, got = 4, 24, 0.0
    if not centres:
        return every.select("key", F.lit(0).cast("long").alias("n_links"),
                            F.col("key").alias("component_id"), F.lit(True).alias("kept"))
    homes = materialize(near_shards(vectors, centres, HOMES), "vector-homes")
    parts = homes.groupBy("label", "shard").agg(F.ceil(F.count(F.lit(1)) / (2 * SHARD)).cast("int").alias("parts"))
    parts = materialize(parts, "vector-parts")
    own_part = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    graph = materialize(
        homes.join(F.broadcast(parts), ["label", "shard"]).withColumn("part", own_part)
        .groupBy("label", "shard", "part").applyInPandas(_build, "id long, near array<long>")
        .groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near")), "vector-graph")
    most = max(map(len, centres.values()))
    while True:
        visited = near_shards(vectors, centres, visits).join(F.broadcast(parts), ["label", "shard"]).withColumn(
            "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).withColumn(
            "member", (F.col("rank") < HOMES) & (F.col("part") == own_part)).drop("parts")
        found = materialize(link_counts(visited, graph, least, width), "vector-links")
        got = audit(vectors, found, least)
        if got >= recall or (visits >= most and width >= 2 * SHARD):
            break
        visits, width = 2 * visits, 2 * width
    labels = materialize(component_labels(
        found.where("id <> root").select(F.col("id").alias("a"), F.col("root").alias("b"))), "vector-components")
    small = labels.groupBy("component").count().where(F.col("count") <= RECOUNTED).select("component")
    exact = component_links(
        vectors.join(labels.join(small, "component").withColumnRenamed("node", "id"), "id"),
        least, 1 + different // (2 * RECOUNTED))
    counts = found.groupBy("id").agg(F.sum("rows").alias("found")).join(exact, "id", "left").join(
        labels.withColumnRenamed("node", "id"), "id", "left").join(vectors.select("id", "copies"), "id").select(
        F.col("id").alias("first"), (F.coalesce("rows", "found") + F.col("copies") - 1).alias("links"),
        F.coalesce("component", "id").alias("component"))
    repeated = vectors.where("copies > 1").select("label", "unit", F.col("id").alias("first"))
    later = usable.join(repeated, ["label", "unit"]).where("id <> first").select(F.col("id").alias("key"), "first")
    return every.join(later, "key", "left").withColumn("first", F.coalesce("first", "key")).join(
        counts, "first", "left").select(
        "key", F.coalesce("links", F.lit(0)).alias("n_links"),
        F.coalesce("component", "key").alias("component_id"),
    ).withColumn("kept", F.col("key").eqNullSafe(F.col("component_id")))
