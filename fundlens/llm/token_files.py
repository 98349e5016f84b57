"""Corpora as files of coded token ids.

Documents are sorted by key, encoded with a tokenizer and stored in segments:
Parquet rows that hold whole documents, their keys and lengths, and their ids
as one run of range-coded blocks.  Spark writes and commits the files, so a
lost task leaves no half-written segment, and any store that Spark reaches
will do.  A segment closes once it holds ``SEGMENT`` ids; a longer document
has one to itself.

A null text is an empty document, which still has its end id.  A null key
sorts first; rows that repeat a key are separate documents.  An empty table
makes an empty dataset.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlens.llm import range_coder
from fundlens.llm.tokens import WordEncoder

#: Ids after which a segment closes.
SEGMENT = 1 << 20
_TEXTS = 256


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0,
                 key: str = "doc_id", text: str = "text") -> None:
    """Write all texts' ids, each followed by ``end_id``, in key order.  Keys
    pass through Python as text, since pandas would round large ones beside a
    null one."""
    def segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, number, part = WordEncoder(tokenizer), 0, 0
        keys, lengths, ids = [], [], []

        def segment() -> pd.DataFrame:
            coded = range_coder.encode(np.concatenate(ids))
            return pd.DataFrame({"part": [part], "number": [number], "keys": [keys],
                                 "lengths": [lengths], "n_ids": [sum(lengths)], "ids": [coded]})

        for batch in batches:
            for start in range(0, len(batch), _TEXTS):
                rows = batch.iloc[start:start + _TEXTS]
                part = int(rows["part"].iloc[0])
                found, counts = encoder.encode(list(rows["text"]))
                ids.append(np.insert(found, np.cumsum(counts), end_id))
                lengths += (counts + 1).tolist()
                keys += [None if pd.isna(k) else k for k in rows["key"]]
                if sum(map(len, ids)) >= SEGMENT:
                    yield segment()
                    keys, lengths, ids, number = [], [], [], number + 1
        if ids:
            yield segment()

    kind = docs.schema[key].dataType.simpleString()
    docs.select(F.col(key).alias("key"), F.col(text).alias("text")).repartitionByRange(
        "key").sortWithinPartitions("key", F.xxhash64("text")).withColumn(
        "part", F.spark_partition_id()).withColumn("key", F.col("key").cast("string")).mapInPandas(
        segments, "part int, number int, keys array<string>, lengths array<long>,"
                  " n_ids long, ids binary").withColumn(
        "keys", F.col("keys").cast(f"array<{kind}>")).write.parquet(folder)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the files: per document ``key``, ``start`` (ids of all documents
    before it), ``n_tokens`` and ``ids_crc32`` (of its ids as little-endian
    32-bit numbers)."""
    def decoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ids = range_coder.decode(row.ids).astype("<u4", copy=False)
                lengths = np.asarray(row.lengths, np.int64)
                ends = np.cumsum(lengths)
                yield pd.DataFrame({
                    "part": row.part, "number": row.number, "key": list(row.keys),
                    "inside": ends - lengths, "n_tokens": lengths,
                    "ids_crc32": [zlib.crc32(ids[b - n:b]) for b, n in zip(ends, lengths, strict=True)],
                })

    stored = spark.read.parquet(folder)
    kind = stored.schema["keys"].dataType.elementType.simpleString()
    # One small row per segment, of millions of ids each.
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stored.select(
        "part", "number", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("offset"))
    return stored.withColumn("keys", F.col("keys").cast("array<string>")).mapInPandas(
        decoded, "part int, number int, key string, inside long, n_tokens long, ids_crc32 long"
    ).withColumn("key", F.col("key").cast(kind)).join(offsets, ["part", "number"]).select(
        "key", (F.col("offset") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")
