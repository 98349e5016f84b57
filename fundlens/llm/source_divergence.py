"""How the sources of each language differ in their choice of words.

A first pass counts exactly in how many documents of its language each term
occurs; terms of too few documents go.  The others get minimal perfect hashes,
built in shards.  A second pass over the texts looks every term up in them and
adds to one dense array of counts per language and source, so it neither keeps
nor sends any strange term.  Two sources, or a source and its whole language,
are then compared term by term.

Terms are runs of ASCII letters and of characters beyond ASCII; only A to Z
are lower-cased.  A null text, language or source counts as an empty string.
An empty table gives no rows.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.llm import perfect_hash
from fundlens.session import materialize

#: Terms in one shard of the hashes, about.
SHARD_TERMS = 8192
#: The hashes that travel to every task hold at most so many terms, each of at
#: most ``LONGEST`` bytes.  Rarer and longer terms are joined instead.
HASHED_TERMS = 1_000_000
LONGEST = 64
#: Counters that a task holds before it hands them on.
_HELD = 1 << 22
#: Counts that are compared at once.
_CELLS = 1 << 18

_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def terms_of(text: bytes) -> list[bytes]:
    """The terms of a text in UTF-8."""
    return text.translate(_LETTERS).split()


def source_divergence(docs: DataFrame, min_docs: int = 3, top_terms: int = 200,
                      hashed_terms: int = HASHED_TERMS) -> DataFrame:
    """Compare the sources of each language.

    ``docs`` has ``text``, ``lang`` and ``source``.  A term's share in a group
    is one billionth or more: ``1 + floor(10**9 * (count + 1) / (all + terms))``.
    Part ``pair`` has for each source and each other one of its language the
    sum of ``(p - q)**2 // q`` over all terms that at least ``min_docs``
    documents of the language hold; part ``term`` has the ``top_terms`` terms
    that the source uses more than its language as a whole, by the same
    measure.  Returns ``lang, source, part, item, value, rank``.
    """
    texts = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")),
                        F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    vocabulary = materialize(document_counts(texts).where(F.col("n_docs") >= min_docs), "terms")
    counts = materialize(_recount(texts, vocabulary, hashed_terms), "term-counts")
    parts = materialize(_compare(texts, vocabulary, counts, top_terms), "divergence")
    order = "row_number() over (partition by lang, source order by value desc, item)"
    pairs = parts.where("part = 'pair'").groupBy("lang", "source", "part", "item").agg(
        F.sum("value").alias("value"))
    best = parts.where("part = 'term'").withColumn("rank", F.expr(order))
    return pairs.withColumn("rank", F.expr(order)).union(best.where(F.col("rank") <= top_terms))


def document_counts(texts: DataFrame) -> DataFrame:
    """``lang, term, n_docs``: in how many documents each term occurs."""
    def seen(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = defaultdict(Counter)
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"], strict=True):
                found[lang].update(set(terms_of(text)))
            if sum(map(len, found.values())) > _HELD // 8:
                yield from _rows(found)
                found.clear()
        yield from _rows(found)

    def _rows(found: dict[str, Counter]) -> Iterator[pd.DataFrame]:
        for lang, counted in found.items():
            yield pd.DataFrame({"lang": lang, "term": list(counted), "n_docs": list(counted.values())})

    return texts.select("lang", "text").mapInPandas(seen, "lang string, term binary, n_docs long").groupBy(
        "lang", "term").agg(F.sum("n_docs").alias("n_docs"))


def _most_frequent(vocabulary: DataFrame, most: int) -> int:
    """The least power of two such that at most ``most`` terms occur in so
    many documents."""
    powers = vocabulary.groupBy((F.length(F.bin("n_docs")) - 1).alias("power")).count().orderBy(
        F.desc("power")).collect()
    least, held = 62, 0
    for power, count in powers:
        held += count
        if held > most:
            break
        least = power
    return 1 << least


def hash_vocabulary(vocabulary: DataFrame) -> dict[str, perfect_hash.TermIndex]:
    """The perfect hashes of each language's terms, built in shards by Spark
    and gathered here; the caller bounds their number."""
    # Written, so that Spark knows how small it is and deals terms by shard.
    shards = materialize(vocabulary.groupBy("lang").agg(
        F.ceil(F.count("*") / SHARD_TERMS).cast("long").alias("n_shards")), "hash-shards")

    def shard(rows: pd.DataFrame) -> pd.DataFrame:
        moves, places = perfect_hash.build(rows["hash"].to_numpy().view(np.uint64))
        by_place = np.empty(len(rows), object)
        by_place[places] = rows["term"].to_numpy()
        return pd.DataFrame({"lang": rows["lang"].iloc[:1], "n_shards": rows["n_shards"].iloc[:1],
                             "shard": rows["shard"].iloc[:1], "moves": [moves.tobytes()],
                             "terms": [list(by_place)]})

    # The remainder of the hash as an unsigned number.
    high, low = F.shiftrightunsigned("hash", 1), F.col("hash").bitwiseAND(1)
    unsigned = ((high % F.col("n_shards")) * 2 + low) % F.col("n_shards")
    built = vocabulary.join(shards, "lang").withColumn("hash", F.xxhash64("term")).withColumn(
        "shard", unsigned).groupBy("lang", "shard").applyInPandas(
        shard, "lang string, n_shards long, shard long, moves binary, terms array<binary>").collect()
    empty = np.empty(0, np.int32), []
    known = {row.lang: [empty] * row.n_shards for row in built}
    for row in built:
        known[row.lang][row.shard] = np.frombuffer(row.moves, np.int32), [bytes(t) for t in row.terms]
    return {lang: perfect_hash.TermIndex(held) for lang, held in known.items()}


def _recount(texts: DataFrame, vocabulary: DataFrame, most: int) -> DataFrame:
    """``lang, source, term, n``: how often each source uses each term."""
    short = vocabulary.where(F.octet_length("term") <= LONGEST)
    hashed = (F.col("n_docs") >= _most_frequent(short, most)) & (F.octet_length("term") <= LONGEST)
    rest = vocabulary.where(~hashed)
    has_rest = not rest.isEmpty()
    shared = texts.sparkSession.sparkContext.broadcast(hash_vocabulary(vocabulary.where(hashed)))

    def recount(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        indexes, slots = shared.value, {}
        for batch in batches:
            for (lang, source), held in batch.groupby(["lang", "source"])["text"]:
                counted = Counter(terms_of(b" ".join(held)))
                terms, times = list(counted), np.fromiter(counted.values(), np.int64, len(counted))
                index = indexes.get(lang)
                numbers = index.find(terms) if index else np.full(len(terms), -1)
                known = numbers >= 0
                if index:
                    if (lang, source) not in slots:
                        if sum(map(len, slots.values())) + len(index.terms) > _HELD:
                            yield from _rows(indexes, slots)
                            slots.clear()
                        slots[lang, source] = np.zeros(len(index.terms), np.int64)
                    slots[lang, source][numbers[known]] += times[known]
                if has_rest and not known.all():
                    strange = np.flatnonzero(~known)
                    yield pd.DataFrame({"lang": lang, "source": source, "term": [terms[i] for i in strange],
                                        "n": times[strange], "hashed": False})
        yield from _rows(indexes, slots)

    def _rows(indexes: dict, slots: dict) -> Iterator[pd.DataFrame]:
        for (lang, source), counts in slots.items():
            used = np.flatnonzero(counts)
            yield pd.DataFrame({"lang": lang, "source": source, "term": indexes[lang].terms[used],
                                "n": counts[used], "hashed": True})

    found = texts.mapInPandas(
        recount, "lang string, source string, term binary, n long, hashed boolean").groupBy(
        "lang", "source", "term", "hashed").agg(F.sum("n").alias("n"))
    if not has_rest:
        return found.drop("hashed")
    found = materialize(found, "term-counts-all")
    joined = found.where("not hashed").join(rest.select("lang", "term"), ["lang", "term"])
    columns = ["lang", "source", "term", "n"]
    return found.where("hashed").select(columns).union(joined.select(columns))


def share(count: np.ndarray, total: np.ndarray, terms: int) -> np.ndarray:
    """``1 + floor(10**9 * (count + 1) / (total + terms))`` by long division,
    three digits at a time, so that it stays exact within 64 bits."""
    left, found = count + 1, 0
    for _ in range(3):
        digits, left = np.divmod(left * 1000, total + terms)
        found = found * 1000 + digits
    return found + 1


def _compare(texts: DataFrame, vocabulary: DataFrame, counts: DataFrame, top_terms: int) -> DataFrame:
    """``lang, source, part, item, value``; pairs have one row per block of
    terms, and single terms those that lead in their block."""
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = materialize(
        texts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left")
        .fillna(0, "total"), "term-groups")
    terms = vocabulary.groupBy("lang").agg(F.count("*").alias("n_terms"))
    langs = materialize(
        groups.groupBy("lang").agg(F.count("*").alias("n_sources")).join(terms, "lang", "left")
        .fillna(0, "n_terms").withColumn(
            "blocks", F.greatest(F.lit(1), F.ceil(F.col("n_terms") * F.col("n_sources") / _CELLS))), "term-blocks")
    blocked = counts.join(langs, "lang").select(
        "lang", F.pmod(F.xxhash64("term"), "blocks").alias("block"), "source", "term", "n")
    every = groups.join(langs, "lang").select(
        "lang", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"),
        "source", "total", "n_terms")

    def compare(counted: pd.DataFrame, sources: pd.DataFrame) -> pd.DataFrame:
        names, n_terms = pd.Index(sources["source"]), int(sources["n_terms"].iloc[0])
        total = sources["total"].to_numpy()
        number, term = pd.factorize(counted["term"])
        table = np.zeros((len(names), len(term)), np.int64)
        table[names.get_indexer(counted["source"]), number] = counted["n"]
        shares = share(table, total[:, None], n_terms)
        whole = share(table.sum(0), total.sum(), n_terms)
        rows = []
        for i, name in enumerate(names):
            others = np.arange(len(names)) != i
            value = ((shares[i] - shares) ** 2 // shares).sum(1)
            rows.append(pd.DataFrame({"source": name, "part": "pair", "item": names[others],
                                      "value": value[others]}))
            ahead = np.flatnonzero((table[i] > 0) & (shares[i] > whole))
            value = (shares[i, ahead] - whole[ahead]) ** 2 // whole[ahead]
            if len(value) > top_terms:
                leads = value >= np.partition(value, -top_terms)[-top_terms]
                ahead, value = ahead[leads], value[leads]
            rows.append(pd.DataFrame({"source": name, "part": "term", "value": value,
                                      "item": [bytes(term[j]).decode() for j in ahead]}))
        found = pd.concat(rows, ignore_index=True)
        found["lang"] = sources["lang"].iloc[0]
        return found

    return blocked.groupBy("lang", "block").cogroup(every.groupBy("lang", "block")).applyInPandas(
        compare, "lang string, source string, part string, item string, value long")
