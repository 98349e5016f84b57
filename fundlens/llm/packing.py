"""Best-fit packing of documents into training sequences.

Documents longer than a sequence are cut into full pieces, and only their
first piece may be shorter.  Full pieces fill a sequence each; the rest are
packed by a grouping genetic algorithm.  Its solutions are sets of bins.  A
crossover takes whole well-filled bins from one parent, drops the bins of the
other that hold the same pieces, and puts the displaced ones back where they
fit best.

Pieces are dealt at random to islands of about ``ISLAND`` pieces, which
evolve apart, one task each.  Between epochs elites migrate: the length
patterns of the best-filled bins go to all islands, and pieces of bins that
are not full are dealt anew.  The patterns sent are at most ``ELITES``.

Empty documents still hold their end id.  Repeated rows are packed each.
"""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.llm.tokens import WordEncoder
from fundlens.session import materialize

ISLAND = 4096
ELITES = 256
EPOCHS = 3
PARENTS = 4
GENERATIONS = 24


def cut_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int,
               key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, piece, start, length, ids_crc32`` of every document's pieces."""
    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = WordEncoder(tokenizer)
        for batch in batches:
            for first in range(0, len(batch), 256):
                rows = batch.iloc[first:first + 256]
                ids, counts = encoder.encode(list(rows["text"]))
                ids = np.insert(ids, np.cumsum(counts), end_id).astype("<u4", copy=False)
                counts = counts + 1
                n = -(-counts // capacity)
                of = np.repeat(np.arange(len(rows)), n)
                piece = np.arange(len(of)) - np.repeat(np.cumsum(n) - n, n)
                end = (counts - capacity * (n - 1))[of] + piece * capacity
                start = np.maximum(end - capacity, 0)
                at = (np.cumsum(counts) - counts)[of]
                yield pd.DataFrame({
                    "key": rows["key"].to_numpy()[of], "piece": piece, "start": start,
                    "length": end - start,
                    "ids_crc32": [zlib.crc32(ids[a:b]) for a, b in zip(at + start, at + end, strict=True)],
                })

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInPandas(
        pieces, f"key {kind}, piece int, start long, length long, ids_crc32 long")


class Bins:
    """A packing under construction; ``bins`` are lists of piece numbers."""

    def __init__(self, lengths: list[int], capacity: int, bins: list[list[int]]):
        self.lengths, self.capacity, self.bins = lengths, capacity, bins
        self.free = [capacity - sum(lengths[i] for i in b) for b in bins]

    def best_fit(self, pieces: list[int]) -> None:
        """Add pieces, longest first, each to the fullest bin that takes it."""
        by_room: dict[int, list[int]] = defaultdict(list)
        rooms = 0  # bit r is set while a bin with room r exists
        for number, room in enumerate(self.free):
            by_room[room].append(number)
            rooms |= 1 << room
        for piece in sorted(pieces, key=self.lengths.__getitem__, reverse=True):
            length = self.lengths[piece]
            fitting = rooms >> length
            if fitting:
                room = length + (fitting & -fitting).bit_length() - 1
                number = by_room[room].pop()
                if not by_room[room]:
                    rooms ^= 1 << room
                self.bins[number].append(piece)
            else:
                room, number = self.capacity, len(self.bins)
                self.bins.append([piece])
                self.free.append(0)
            left = self.free[number] = room - length
            by_room[left].append(number)
            rooms |= 1 << left

    def fitness(self) -> float:
        """Fewer bins first, then the more unequal ones."""
        return sum((1 - f / self.capacity) ** 2 for f in self.free) / max(1, len(self.bins))


def crossover(one: Bins, other: Bins, draw: random.Random) -> Bins:
    full = [b for b, f in zip(other.bins, other.free, strict=True) if f * 50 <= other.capacity]
    injected = draw.sample(full, draw.randint(0, len(full)) // 2)
    taken = {i for b in injected for i in b}
    kept, displaced = [], []
    for b in one.bins:
        if taken.isdisjoint(b):
            kept.append(list(b))
        else:
            displaced += [i for i in b if i not in taken]
    # The emptiest bin is opened too, so that its pieces may fill others.
    if kept:
        displaced += kept.pop(min(range(len(kept)), key=lambda k: sum(one.lengths[i] for i in kept[k])))
    child = Bins(one.lengths, one.capacity, kept + [list(b) for b in injected])
    child.best_fit(displaced)
    return child


def evolve(lengths: list[int], capacity: int, elites: list[tuple[int, ...]], seed: int) -> list[int]:
    """The bin of each piece, in as few bins as evolution finds; stops early
    when no packing could have fewer."""
    draw, least = random.Random(seed), -(-sum(lengths) // capacity)
    everything = range(len(lengths))
    plain = Bins(lengths, capacity, [])
    plain.best_fit(list(everything))
    parents = [plain]
    if len(plain.bins) > least:
        by_length: dict[int, list[int]] = defaultdict(list)
        for i in everything:
            by_length[lengths[i]].append(i)
        adopted = []
        for pattern in elites:
            need = Counter(pattern)
            while all(len(by_length[n]) >= k for n, k in need.items()):
                adopted.append([by_length[n].pop() for n in pattern])
        migrant = Bins(lengths, capacity, adopted)
        migrant.best_fit([i for rest in by_length.values() for i in rest])
        parents.append(migrant)
        while len(parents) < PARENTS:
            early = draw.sample(everything, len(lengths) // 4)
            mixed = Bins(lengths, capacity, [])
            mixed.best_fit(early)
            mixed.best_fit(list(set(everything).difference(early)))
            parents.append(mixed)
    for _ in range(GENERATIONS):
        parents.sort(key=lambda p: (len(p.bins), -p.fitness()))
        if len(parents[0].bins) <= least:
            break
        parents[-1] = crossover(*draw.sample(parents[:-1], 2), draw)
    best = min(parents, key=lambda p: (len(p.bins), -p.fitness()))
    places = [0] * len(lengths)
    for number, b in enumerate(best.bins):
        for i in b:
            places[i] = number
    return places


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; each has a ``length``
    from 1 to ``capacity``."""
    whole = pieces.where(F.col("length") == capacity).select(
        "*", F.lit(-1).alias("epoch"), F.monotonically_increasing_id().alias("island"),
        F.lit(0).alias("bin"), F.lit(0).cast("long").alias("offset"))
    done, open_pieces, elites = [whole], pieces.where(F.col("length") < capacity), []
    fields = "island long, bin int, offset long, fill long"
    for epoch in range(EPOCHS):
        islands = max(1, round(open_pieces.count() / ISLAND))

        def settle(group: pd.DataFrame) -> pd.DataFrame:
            group = group.sort_values(["length", "key", "piece"], ascending=False, kind="stable")
            bins = evolve(group["length"].tolist(), capacity, elites, epoch)
            group = group.assign(bin=bins)
            of_bin = group.groupby("bin")["length"]
            return group.assign(offset=of_bin.cumsum() - group["length"], fill=of_bin.transform("sum"))

        schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
        packed = materialize(
            open_pieces.withColumn("island", F.pmod(
                F.xxhash64("key", "piece", "ids_crc32", F.lit(epoch)), F.lit(islands)))
            .groupBy("island").applyInPandas(settle, f"{schema}, {fields}"), "packed")
        last = epoch == EPOCHS - 1
        closed = F.lit(True) if last else F.col("fill") == capacity
        done.append(packed.where(closed).select(
            *pieces.columns, F.lit(epoch).alias("epoch"), "island", "bin", "offset"))
        if last:
            break
        patterns = packed.where(closed).groupBy("island", "bin").agg(
            F.sort_array(F.collect_list("length")).alias("pattern")).groupBy("pattern").count()
        best = patterns.orderBy(F.desc("count"), "pattern").limit(ELITES).collect()
        elites = [tuple(r["pattern"]) for r in best]
        open_pieces = packed.where(~closed).select(*pieces.columns)
    placed = done[0]
    for more in done[1:]:
        placed = placed.union(more)
    return placed.select(
        *pieces.columns, F.xxhash64("epoch", "island", "bin").alias("sequence_id"), "offset")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 0,
                   key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every piece of every document, and its place in a sequence."""
    # As text, since pandas would round large keys beside a null one.
    texts = docs.select(F.col(key).cast("string").alias("key"), F.col(text).alias("text"))
    pieces = materialize(cut_pieces(texts, tokenizer, capacity, end_id, "key", "text"), "pieces")
    return pack(pieces, capacity).withColumn("key", F.col("key").cast(docs.schema[key].dataType))
