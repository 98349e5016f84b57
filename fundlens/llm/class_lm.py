"""Perplexity under a class-based bigram model.

Words fall into classes, and a word's probability is that of its class after
the previous word's class, times that of the word within its class.  Classes
are found by exchange clustering: every word moves to the class under whose
neighbours its own neighbours are likeliest, until the likelihood of the
corpus stops rising.  Words that make up ``MIN_SHARE`` of all tokens or more
are exchanged in rounds; there are at most ``1 / MIN_SHARE`` of them, so their
classes fit into every task.  All rarer words seen ``MIN_COUNT`` times then
move once, by the same rule, and their classes stay in a table that grows with
the vocabulary.  Words seen less often or never form one class of their own.
Counts cover every training word.

Texts are read once, into chunks that hold each text as numbers of the
chunk's own distinct words.  Only those distinct words are exchanged to learn
their corpus counts, which then return to their chunk.

Tokens are lower-cased (A-Z) words, then one end token per document.  Null
and blank texts have just the end token.  Repeated rows count and score each.
Without training documents all words are unknown.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from fundlens.session import materialize, scratch_path, scratch_scope

MIN_SHARE = 1e-5
MIN_COUNT = 3
CLASSES = 64
#: Characters of text in a chunk, unless one text is longer.
CHUNK_LENGTH = 1 << 20
#: Words of the prior distribution added to each class's transitions.
PRIOR_TOKENS = 5.0
#: Neighbour counts that one task holds at a time while words move.
BLOCK_ROWS = 250_000
_END = 0


def _word_id(word: bytes) -> int:
    return (xxh3_64_intdigest(word) | 1) - (1 << 63)


def _codes(row) -> np.ndarray:
    """The word numbers of a chunk, in two bytes each if they fit."""
    return np.frombuffer(row.codes, f"<u{len(row.codes) // int(np.sum(row.lengths))}")


def chunk_texts(docs: DataFrame) -> DataFrame:
    """``key, train, text`` rows as chunks: ``words`` (ids of the distinct
    words), ``counts`` (their training tokens) and, text after text, the
    words' numbers."""
    kind = docs.schema["key"].dataType.simpleString()

    def chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            part = np.cumsum([len(t or "") for t in batch["text"]]) // CHUNK_LENGTH
            for _, rows in batch.groupby(part):
                split = [(t or "").encode().lower().split() for t in rows["text"]]
                flat = list(chain.from_iterable(split))
                distinct = list(set(flat))
                number = dict(zip(distinct, range(1, len(distinct) + 1), strict=True))
                codes = np.fromiter(map(number.__getitem__, flat), np.int32, len(flat))
                lengths = np.fromiter(map(len, split), np.int64, len(split))
                del split, flat, number
                codes = np.insert(codes, np.cumsum(lengths), _END).astype(np.int32)
                train = rows["train"].to_numpy(bool)
                counts = np.bincount(codes[np.repeat(train, lengths + 1)], minlength=len(distinct) + 1)
                words = np.array([_END, *map(_word_id, distinct)], np.int64)
                codes = codes.astype("<u2" if len(words) <= 1 << 16 else "<u4")
                yield pd.DataFrame({
                    "chunk": [xxh3_64_intdigest(codes.tobytes() + words.tobytes()) >> 1],
                    "words": [words.tobytes()], "counts": [counts.astype(np.int64).tobytes()],
                    "codes": [codes.tobytes()], "lengths": [lengths + 1], "train": [train],
                    "keys": [[None if pd.isna(k) else k for k in rows["key"]]],
                })

    return docs.mapInPandas(
        chunks, "chunk long, words binary, counts binary, codes binary, lengths array<long>,"
                f" train array<boolean>, keys array<{kind}>")


def chunk_words(chunks: DataFrame) -> DataFrame:
    """``word, n, chunk, number``: the distinct words of each chunk."""
    def words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ids = np.frombuffer(row.words, np.int64)
                yield pd.DataFrame({"word": ids, "n": np.frombuffer(row.counts, np.int64),
                                    "chunk": row.chunk, "number": np.arange(len(ids), dtype=np.int32)})

    return chunks.select("chunk", "words", "counts").mapInPandas(
        words, "word long, n long, chunk long, number int")


@dataclass
class Frequent:
    """Clustered words in order of id, with their counts and classes.  Node 0
    stands for all other words, and so does class 0."""

    ids: np.ndarray
    counts: np.ndarray
    classes: np.ndarray

    def nodes(self, words: np.ndarray) -> np.ndarray:
        if not len(self.ids):
            return np.zeros(len(words), np.int64)
        place = np.minimum(np.searchsorted(self.ids, words), len(self.ids) - 1)
        return np.where(self.ids[place] == words, place + 1, 0)


def count_pairs(chunks: DataFrame, frequent: Frequent) -> DataFrame:
    """``a, b, n``: how often node b follows node a in training texts; every
    text starts after an end token."""
    size = len(frequent.ids) + 1

    def pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                nodes = frequent.nodes(np.frombuffer(row.words, np.int64))
                now = nodes[_codes(row)]
                before = np.concatenate([nodes[:1], now[:-1]])
                used = np.repeat(np.asarray(row.train, bool), np.asarray(row.lengths))
                pair, n = np.unique((before * size + now)[used], return_counts=True)
                yield pd.DataFrame({"a": (pair // size).astype(np.int32),
                                    "b": (pair % size).astype(np.int32), "n": n})

    return chunks.select("words", "codes", "train", "lengths").mapInPandas(
        pairs, "a int, b int, n long").groupBy("a", "b").agg(F.sum("n").alias("n"))


def neighbour_blocks(pairs: DataFrame) -> DataFrame:
    """Rows of about ``BLOCK_ROWS`` neighbour counts, with all those of a node
    in one row: ``node``, ``other``, ``n`` and whether the other comes first
    (``back``).  Node 0 has none of its own."""
    def packed(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({name: [group[name].to_numpy().tobytes()] for name in ("node", "other", "n", "back")})

    blocks = 1 + 2 * pairs.count() // BLOCK_ROWS
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("other"), "n", F.lit(False).alias("back")).union(
        pairs.select("b", "a", "n", F.lit(True))).where("node > 0").groupBy(
        F.pmod(F.xxhash64("node"), F.lit(blocks)).alias("block")).applyInPandas(
        packed, "node binary, other binary, n binary, back binary")


def _unpacked(row) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    return (np.frombuffer(row.node, np.int32), np.frombuffer(row.other, np.int32),
            np.frombuffer(row.n, np.int64), np.frombuffer(row.back, bool))


def summed_cells(parts: DataFrame, size: int) -> np.ndarray:
    """The table of class transitions from its partial ``cell, n`` rows."""
    table = np.zeros(size * size)
    for row in parts.groupBy("cell").agg(F.sum("n").alias("n")).collect():
        table[row["cell"]] = row["n"]
    return table.reshape(size, size)


def _cells(total: np.ndarray) -> pd.DataFrame:
    cells = np.flatnonzero(total)
    return pd.DataFrame({"cell": cells, "n": total[cells]})


def class_transitions(blocks: DataFrame, classes: np.ndarray, size: int) -> np.ndarray:
    """How often each class follows each, but for pairs of two 0 nodes."""
    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(size * size)
        for batch in batches:
            for row in batch.itertuples():
                node, other, n, back = _unpacked(row)
                first, then = np.where(back, other, node), np.where(back, node, other)
                once = ~back | (other == 0)  # a pair of two nodes is with both
                cell = classes[first[once]].astype(np.int64) * size + classes[then[once]]
                total += np.bincount(cell, n[once], size * size)
        yield _cells(total)

    return summed_cells(blocks.mapInPandas(summed, "cell long, n double"), size)


def likelihood(table: np.ndarray) -> float:
    """Log likelihood of the class sequence beyond that of single classes."""
    expected = np.outer(table.sum(1), table.sum(0)) / max(table.sum(), 1)
    seen = table > 0
    return float((table[seen] * np.log(table[seen] / expected[seen])).sum())


def best_classes(after: np.ndarray, before: np.ndarray, own: np.ndarray,
                 table: np.ndarray) -> np.ndarray:
    """The likeliest class of each word, given how often each class follows
    (``after``) and precedes it; a word's own part leaves its class first."""
    def affinity(neighbours: np.ndarray, table: np.ndarray) -> np.ndarray:
        smooth = table + 0.1
        odds = np.log(smooth / smooth.sum(1, keepdims=True) / (smooth.sum(0) / smooth.sum()))
        scores = neighbours @ odds.T
        left = np.maximum(table[own] - neighbours, 0) + 0.1
        odds = np.log(left / left.sum(1, keepdims=True) / (smooth.sum(0) / smooth.sum()))
        scores[np.arange(len(own)), own] = (neighbours * odds).sum(1)
        return scores

    scores = affinity(after, table) + affinity(before, table.T)
    scores[:, 0] = -np.inf  # kept for rare words
    return scores.argmax(1)


def has_turn(ids: np.ndarray, turn: int) -> np.ndarray:
    """Which words may move: one half and then the other, so that neighbours
    don't swap."""
    return ((ids * 2654435761 >> 7) + turn) % 2 == 0


def exchange_classes(pairs: DataFrame, frequent: Frequent, classes: int) -> tuple[np.ndarray, np.ndarray]:
    """Class of every node, and the class transitions."""
    size = classes + 1
    rank = np.argsort(np.argsort(-frequent.counts, kind="stable"))
    current = np.concatenate([[0], 1 + rank % classes]).astype(np.int32)
    blocks = materialize(neighbour_blocks(pairs), "lm-neighbours")
    rare = pairs.where("a = 0 and b = 0").agg(F.sum("n")).first()[0] or 0

    def transitions(classes: np.ndarray) -> np.ndarray:
        table = class_transitions(blocks, classes, size)
        table[0, 0] += rare
        return table

    table = transitions(current)
    value, turn, idle = likelihood(table), 0, 0
    while idle < 2:
        def move(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for packed in batch.itertuples():
                    node, other, n, back = _unpacked(packed)
                    ids, row = np.unique(node, return_inverse=True)
                    cell = (back * len(ids) + row) * size + current[other]
                    near = np.bincount(cell, n, 2 * len(ids) * size).reshape(2, len(ids), size)
                    best = best_classes(near[0], near[1], current[ids], table)
                    moved = has_turn(ids.astype(np.int64), turn) & (best != current[ids])
                    yield pd.DataFrame({"node": ids[moved], "class": best[moved]})

        found = blocks.mapInPandas(move, "node int, class int").toPandas()
        proposed = current.copy()
        proposed[found["node"]] = found["class"]
        after = transitions(proposed)
        gain, turn = likelihood(after) - value, turn + 1
        # Both halves of the words had their turn when two rounds gained little.
        idle = idle + 1 if gain <= 0.002 * abs(value) else 0
        if gain > 0:
            current, table, value = proposed, after, value + gain
    return current, table


def rare_classes(chunks: DataFrame, frequent: Frequent, table: np.ndarray) -> DataFrame:
    """``word, class`` of the words that are not in ``frequent`` but were seen
    ``MIN_COUNT`` times in training: the likeliest one by their neighbours."""
    size = len(table)

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pandas().itertuples():
                words, codes = np.frombuffer(row.words, np.int64), _codes(row)
                nodes = frequent.nodes(words)
                kind = frequent.classes[nodes]
                now = kind[codes]
                used = np.repeat(np.asarray(row.train, bool), np.asarray(row.lengths)) & (nodes[codes] == 0)
                after, before = np.append(now[1:], 0)[used], np.append(kind[:1], now[:-1])[used]
                number = np.tile(codes[used], 2)
                order = np.argsort(number, kind="stable")
                found, starts = np.unique(number[order], return_index=True)
                cells = np.concatenate([after, size + before])[order].astype(np.int16)
                yield pa.RecordBatch.from_arrays([
                    pa.array(words[found]),
                    pa.ListArray.from_arrays(pa.array(np.append(starts, len(cells)).astype(np.int32)), pa.array(cells)),
                ], ["word", "cells"])

    def chosen(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            near = np.zeros((len(batch), 2 * size))
            row = np.repeat(np.arange(len(batch)), batch["cells"].map(len))
            near[row, np.concatenate([*batch["cells"], []]).astype(np.int64)] = np.concatenate([*batch["counts"], []])
            best = best_classes(near[:, :size], near[:, size:], np.zeros(len(batch), np.int64), table)
            yield pd.DataFrame({"word": batch["word"], "class": best})

    # Dealt by word, so that neither grouping shuffles again.
    return chunks.select("words", "codes", "train", "lengths").mapInArrow(
        neighbours, "word long, cells array<short>").repartition("word").select(
        "word", F.explode("cells").alias("cell")).groupBy("word", "cell").agg(
        F.count(F.lit(1)).alias("n")).groupBy("word").agg(
        F.collect_list("cell").alias("cells"), F.collect_list("n").alias("counts"),
        F.sum(F.when(F.col("cell") >= size, F.col("n"))).alias("total")).where(
        F.col("total") >= MIN_COUNT).select("word", "cells", "counts").mapInPandas(chosen, "word long, class int")


def class_texts(chunks: DataFrame, answers: DataFrame) -> DataFrame:
    """The chunks with the corpus count (``totals``) and the class (``kinds``)
    of their distinct words in place of the words."""
    def classed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                totals, kinds = np.zeros((2, int(_codes(row).max()) + 1), np.int64)
                if row.numbers is not None:
                    totals[np.asarray(row.numbers)] = np.asarray(row.found)
                    kinds[np.asarray(row.numbers)] = np.asarray(row.classes)
                yield pd.DataFrame({
                    "totals": [totals.tobytes()], "kinds": [kinds.astype(np.int16).tobytes()], "codes": [row.codes],
                    "lengths": [row.lengths], "train": [row.train], "keys": [row.keys]})

    return chunks.select("chunk", "codes", "lengths", "train", "keys").join(answers, "chunk", "left").mapInPandas(
        classed, "totals binary, kinds binary, codes binary, lengths array<long>, train array<boolean>,"
                 " keys array<string>")


def text_transitions(texts: DataFrame, size: int) -> np.ndarray:
    """How often each class follows each in training texts."""
    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(size * size)
        for batch in batches:
            for row in batch.itertuples():
                kinds = np.frombuffer(row.kinds, np.int16).astype(np.int64)
                now = kinds[_codes(row)]
                used = np.repeat(np.asarray(row.train, bool), np.asarray(row.lengths))
                total += np.bincount((np.append(kinds[:1], now[:-1]) * size + now)[used], minlength=size * size)
        yield _cells(total)

    return summed_cells(texts.select("kinds", "codes", "train", "lengths").mapInPandas(
        summed, "cell long, n double"), size)


def class_lift(table: np.ndarray, prior: np.ndarray) -> np.ndarray:
    """By how much each class is likelier after each than by its own share."""
    smooth = (table + PRIOR_TOKENS * prior) / (table.sum(1, keepdims=True) + PRIOR_TOKENS)
    return np.divide(smooth, prior, out=np.ones_like(smooth), where=prior > 0)


def score_texts(docs: DataFrame, train: Column, key: str = "doc_id", text: str = "text",
                classes: int = CLASSES) -> DataFrame:
    """Per document ``key, train, n_tokens, n_known, train_tokens``, its log10
    probability under single words (``base_score``) and under classes
    (``score``).  Rows where ``train`` holds teach the model."""
    spark = docs.sparkSession
    folder = scratch_path(spark, "lm-texts")
    with scratch_scope(spark):
        chunks = materialize(chunk_texts(docs.select(
            F.col(key).cast("string").alias("key"), F.coalesce(train, F.lit(False)).alias("train"),
            F.col(text).alias("text"))),
            "lm-chunks")
        spread = chunk_words(chunks)
        counts = materialize(spread.groupBy("word").agg(F.sum("n").alias("total")).where("total > 0"), "lm-counts")
        sums = counts.agg(F.sum("total").alias("tokens"), F.count(F.lit(1)).alias("words")).first()
        tokens, vocabulary = sums["tokens"] or 0, sums["words"]
        top = counts.where(F.col("total") >= MIN_SHARE * tokens).orderBy("word").toPandas()
        frequent = Frequent(top["word"].to_numpy(np.int64), top["total"].to_numpy(np.int64), np.empty(0))
        with scratch_scope(spark):
            frequent.classes, table = exchange_classes(
                materialize(count_pairs(chunks, frequent), "lm-pairs"), frequent, classes)
        known = spark.createDataFrame(
            pd.DataFrame({"word": frequent.ids, "class": frequent.classes[1:]}), "word long, class int")
        words = materialize(counts.join(known.union(rare_classes(chunks, frequent, table)), "word", "left").select(
            "word", "total", F.coalesce("class", F.lit(0)).cast("short").alias("class")), "lm-classes")
        whole = tokens + 0.5 * (vocabulary + 1)
        prior = np.zeros(classes + 1)
        for row in words.where("class > 0").groupBy("class").agg(F.sum(F.col("total") + 0.5).alias("n")).collect():
            prior[row["class"]] = row["n"] / whole
        prior[0] = max(1 - prior.sum(), 0.5 / whole)
        answers = spread.select("word", "chunk", "number").join(words, "word").groupBy("chunk").agg(
            F.collect_list("number").alias("numbers"), F.collect_list("total").alias("found"),
            F.collect_list("class").alias("classes"))
        class_texts(chunks, answers).write.parquet(folder)
    texts = spark.read.parquet(folder)
    lift = np.log10(class_lift(text_transitions(texts, classes + 1), prior))

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                total, kinds = np.frombuffer(row.totals, np.int64), np.frombuffer(row.kinds, np.int16)
                codes, lengths = _codes(row), np.asarray(row.lengths)
                starts = np.cumsum(lengths) - lengths
                now = kinds[codes]
                before = np.append(kinds[:1], now[:-1])
                base = np.log10((total + 0.5) / whole)[codes]
                yield pd.DataFrame({
                    "key": list(row.keys), "train": row.train, "n_tokens": lengths,
                    "n_known": np.add.reduceat((total > 0)[codes].astype(np.int64), starts),
                    "train_tokens": tokens, "base_score": np.add.reduceat(base, starts),
                    "score": np.add.reduceat(base + lift[before, now], starts)})

    kind = docs.schema[key].dataType.simpleString()
    return texts.mapInPandas(
        scored, "key string, train boolean, n_tokens long, n_known long, train_tokens long,"
                " base_score double, score double").withColumn("key", F.col("key").cast(kind))
