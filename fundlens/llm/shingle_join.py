"""Near-duplicate documents by a grouped prefix join on word shingles.

Two documents are linked when the Jaccard similarity of their sets of 5-word
shingles is at least 80 percent.  Two such sets must share a shingle within
their prefixes: their rarest fifth in an order common to all documents.
Documents with equal prefixes and set sizes are collapsed into one group, the
groups are joined, and members are verified on their whole texts.

Large families of near copies would give pairs by the square of their size.
So groups are first compared with one leader per shared shingle, and what
passes is joined into components.  Only documents that share a shingle but
are not yet in one component are then compared with each other.  Any link
left out runs between documents of one component, so components are exact.

The order puts shingles that many documents share last.  Counts for it come
from all shingles of every document, less those that only one document of a
batch holds; only those above ``FREQUENT_SHARE`` of the total are sent to
tasks, at most one over that share.  The order decides speed alone, never which
links exist.

Null, empty and blank texts have no shingles and link with nothing, also where
other rows share their key.  Texts of one to four words are one shingle.  Rows that share a key are one document in
the result's components, and join whatever their texts link to.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from fundlens.operators.clusters import component_labels
from fundlens.session import materialize

WIDTH = 5
PERCENT = 80
FREQUENT_SHARE = 1e-6
_FACTORS = [np.uint64(f) for f in (
    0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD)]


class Shingler:
    """Sorted distinct shingle hashes of texts; remembers word hashes."""

    def __init__(self):
        self.known: dict[bytes, int] = {}

    def __call__(self, text: str | None) -> np.ndarray:
        words = (text or "").encode().lower().split()
        if not words:
            return np.empty(0, np.uint64)
        known = self.known
        if len(known) > 1_000_000:
            known.clear()
        for word in words:
            if word not in known:
                known[word] = xxh3_64_intdigest(word)
        codes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
        n = max(1, len(words) - WIDTH + 1)
        mixed = np.full(n, len(words) if len(words) < WIDTH else 0, np.uint64)
        for k, factor in enumerate(_FACTORS[:len(words)]):
            mixed = (mixed ^ (codes[k:k + n] * factor)) * _FACTORS[0]
            mixed ^= mixed >> np.uint64(32)
        return np.unique(mixed)


def frequent_shingles(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and counts of the shingles that many documents share."""
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingles = Shingler()
        for batch in batches:
            sets = [shingles(t) for t in batch["text"]]
            found, n = np.unique(np.concatenate(sets), return_counts=True)
            yield pd.DataFrame({"shingle": found[n > 1].view(np.int64), "n": n[n > 1], "all": 0})
            yield pd.DataFrame({"shingle": [None], "n": [0], "all": [sum(map(len, sets))]})

    counts = materialize(
        docs.select("text").mapInPandas(counted, "shingle long, n long, all long")
        .groupBy("shingle").agg(F.sum("n").alias("n"), F.sum("all").alias("all")), "shingle-counts")
    total = counts.where("shingle is null").agg(F.sum("all")).first()[0] or 0
    top = counts.where(F.col("shingle").isNotNull() & (F.col("n") >= FREQUENT_SHARE * total)).toPandas()
    hashes = top["shingle"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    return hashes[order], top["n"].to_numpy(np.int64)[order]


def prefix(shingles: np.ndarray, frequent: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The part of a set that any similar set must meet: shingles that few
    share first, then frequent ones by their count."""
    weight = np.zeros(len(shingles), np.int64)
    if len(frequent):
        place = np.minimum(np.searchsorted(frequent, shingles), len(frequent) - 1)
        weight = np.where(frequent[place] == shingles, counts[place], weight)
    size = len(shingles) - -(-PERCENT * len(shingles) // 100) + 1
    return shingles[np.lexsort((shingles, weight))[:size]]


def shingle_sets(docs: DataFrame) -> DataFrame:
    """Per document ``key, version, n`` (set size), ``set_id`` (equal for
    equal sets), ``group`` (equal for equal prefixes and sizes), ``prefix``."""
    frequent, counts = frequent_shingles(docs)

    @F.pandas_udf("n long, set_id long, group long, prefix array<long>")
    def described(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        shingles = Shingler()
        for texts in batches:
            rows = []
            for text in texts:
                found = shingles(text)
                if not len(found):
                    rows.append((0, None, None, []))
                    continue
                first = prefix(found, frequent, counts)
                rows.append((
                    len(found), xxh3_64_intdigest(found.tobytes()) >> 1,
                    xxh3_64_intdigest(first.tobytes(), seed=len(found)) >> 1, first.view(np.int64)))
            yield pd.DataFrame(rows, columns=["n", "set_id", "group", "prefix"], dtype=object).astype(
                {"n": "int64", "set_id": "Int64", "group": "Int64"})

    return docs.select("key", "version", described("text").alias("s")).select("key", "version", "s.*")


def _near_sizes() -> Column:
    """Whether sets of sizes ``n_a`` and ``n_b`` can be similar at all."""
    return F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * PERCENT


def _least_shared() -> Column:
    """How many shingles the prefixes of two similar sets share at least.

    Up to the end of the prefix that ends first in the common order, whatever
    the sets share lies in both prefixes; beyond it, that set has only the
    rest of its shingles.
    """
    needed = F.ceil(PERCENT * (F.col("n_a") + F.col("n_b")) / (100 + PERCENT) - 1e-9)
    rest = F.ceil(PERCENT * F.greatest("n_a", "n_b") / 100 - 1e-9) - 1
    return needed - rest


def verified(pairs: DataFrame, sets: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs ``a, b`` of set ids whose documents are similar."""
    pairs = materialize(
        pairs.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct(), "shingle-pairs")
    asked = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    places = sets.groupBy("set_id").agg(F.min(F.struct("key", "version")).alias("d")).join(
        asked, "set_id").select("set_id", F.col("d.key").alias("k"), F.col("d.version").alias("v"))
    texts = materialize(
        docs.join(places, docs["key"].eqNullSafe(F.col("k")) & (docs["version"] == F.col("v")))
        .select("set_id", "text").dropDuplicates(["set_id"]), "shingle-texts")

    def similar(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingles, recent = Shingler(), {}

        def known(set_id: int, text: str) -> np.ndarray:
            if set_id not in recent:
                if len(recent) > 256:
                    recent.clear()
                recent[set_id] = shingles(text)
            return recent[set_id]

        for batch in batches:
            keep = []
            for a, b, text, other in zip(*(batch[c] for c in ("a", "b", "text_a", "text_b")), strict=True):
                one, two = known(a, text), known(b, other)
                both = len(np.intersect1d(one, two, assume_unique=True))
                keep.append(both * (100 + PERCENT) >= PERCENT * (len(one) + len(two)))
            yield batch.loc[keep, ["a", "b"]]

    return materialize(
        pairs.join(texts.select(F.col("set_id").alias("a"), F.col("text").alias("text_a")), "a")
        .join(texts.select(F.col("set_id").alias("b"), F.col("text").alias("text_b")), "b")
        .mapInPandas(similar, "a long, b long"), "shingle-links")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``key, n_shingles, component_id`` (the
    smallest key that links lead to, its own included)."""
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).withColumn(
        "version", F.xxhash64(F.coalesce("text", F.lit(""))))
    sets = materialize(shingle_sets(docs), "shingle-sets")
    filled = sets.where("n > 0")
    groups = filled.groupBy("group").agg(
        F.first("n").alias("n"), F.min("set_id").alias("head"), F.first("prefix").alias("prefix"))
    members = materialize(filled.select("group", "set_id", "n").distinct(), "shingle-members")
    entries = groups.select("head", "group", "n", F.explode("prefix").alias("shingle"))
    spread = F.xxhash64("head", F.pmod("shingle", F.lit(4)))
    leaders = entries.groupBy("shingle").agg(
        F.count(F.lit(1)).alias("sharing"),
        F.min_by(F.struct("head", "n"), spread).alias("lead")).where("sharing > 1")
    shared = materialize(
        entries.join(leaders, "shingle").select(
            "shingle", "group", F.col("head").alias("a"), F.col("n").alias("n_a"),
            F.col("lead.head").alias("b"), F.col("lead.n").alias("n_b")),
        "shingle-shared")
    heads = members.groupBy("group").agg(F.min("set_id").alias("b"))
    # A group meets a leader in a quarter of their shared shingles or so.  What
    # is left out here is compared below.
    stars = shared.where(_near_sizes()).groupBy("a", "n_a", "b", "n_b").count().where(
        F.col("count") * 8 >= _least_shared()).select("a", "b").union(
        members.join(heads, "group").select(F.col("set_id").alias("a"), "b"))
    links = verified(stars, filled, docs)

    # What shares a shingle or a group but no component yet.
    labels = component_labels(links).select(F.col("node").alias("set_id"), "component")
    placed = materialize(
        members.join(labels, "set_id", "left").withColumn(
            "component", F.coalesce("component", "set_id")), "shingle-placed")
    seats = materialize(
        shared.select("shingle", "group", F.lit(False).alias("same"))
        .union(members.groupBy("group").agg(F.count(F.lit(1)).alias("m")).where("m > 1")
               .select("group", "group", F.lit(True)))
        .join(placed, "group"), "shingle-seats")
    main = seats.groupBy("shingle", "component").count().groupBy("shingle").agg(
        F.max_by("component", "count").alias("main"), F.count(F.lit(1)).alias("apart")
    ).where("apart > 1").select("shingle", "main")
    open_seats = materialize(seats.join(main, "shingle"), "shingle-open")

    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.select("shingle", F.col("set_id").alias(name), F.col("n").alias(f"n_{name}"), F.col("same").alias(f"same_{name}"),
                           F.col("component").alias(f"component_{name}"), F.col("main").alias(f"main_{name}"))

    # Each shared shingle counts once for a pair; members of a group share all.
    once = (F.col("component_b") == F.col("main_b")) | (F.col("a") < F.col("b"))
    across = side(open_seats.where("component <> main"), "a").join(side(open_seats, "b"), "shingle").where(
        (F.col("component_a") != F.col("component_b")) & once & _near_sizes()).groupBy(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(
        F.count("*").alias("shared"), F.max("same_a").alias("same"),
        F.min("n_a").alias("n_a"), F.max("n_b").alias("n_b"))
    links = links.union(verified(
        across.where(F.col("same") | (F.col("shared") >= _least_shared())).select("a", "b"), filled, docs))

    final = component_labels(links).select(F.col("node").alias("set_id"), "component")
    by_set = sets.select("key", "n", "set_id").join(final, "set_id", "left").withColumn(
        "component", F.coalesce("component", "set_id"))
    # A key of several rows joins the components of all its sets.
    joined = by_set.where(F.col("key").isNotNull()).groupBy("key").agg(
        F.min("component").alias("a"), F.collect_set("component").alias("b")).where(F.size("b") > 1)
    merged = component_labels(joined.select("a", F.explode("b").alias("b"))).select(
        F.col("node").alias("component"), F.col("component").alias("merged"))
    by_set = by_set.join(merged, "component", "left").withColumn(
        "component", F.coalesce("merged", "component")).drop("merged")
    first = by_set.where("component is not null").groupBy("component").agg(F.min("key").alias("smallest"))
    return by_set.join(first, "component", "left").select(
        "key", F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("smallest")).otherwise(F.col("key")).alias("component_id"))
