"""Corpus jobs over a folder of tables.

Every function takes a session and the folder that holds the tables, applies
one operator to the whole table and returns its result, one row per document
or vector.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.session import scratch_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(key: str = "doc_id") -> Column:
    """A fixed fifth of the documents, by number."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 5


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality traits and the verdict of all rules."""
    from fundlens.llm.quality_rules import judge_quality

    judged = judge_quality(_table(spark, folder, "documents").select("doc_id", "text"))
    return judged.select("doc_id", *[f"quality.{c}" for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "posterior")])


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of good quality, from a classifier that
    learns from four fifths of the labelled documents."""
    from fundlens.llm.quality_classifier import fit, quality_score

    docs = _table(spark, folder, "documents").select("doc_id", "text")
    labels = _table(spark, folder, "labels").select("doc_id", "quality")
    model = fit(docs, labels.where(_fold() != 0))
    return docs.select(
        "doc_id", (_fold() == 0).alias("held_out"), quality_score(model).alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def even_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt into 24 shards of near equal bytes."""
    from fundlens.llm.sharding import assign_shards

    text = F.coalesce("text", F.lit(""))
    records = _table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    return assign_shards(records, "doc_id", "size", 24).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without lines that an earlier place holds."""
    from fundlens.llm.line_dedup import dedup_lines

    found = dedup_lines(_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", "text", "lines.n_lines",
                        F.size("lines.removed").alias("n_removed"), "lines.removed")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The documents sampled for a flatter mix of sources and languages."""
    found = balance(_table(spark, folder, "documents"))
    return found.select("doc_id", "source", "lang", "mix.*")


def balance(docs: DataFrame, into: str = "mix") -> DataFrame:
    """Sample ``docs`` so that large sources and languages weigh less, and
    notes, articles and long reads keep their shares."""
    from fundlens.llm.mixing import mix_sources, text_form, word_count

    tokens = word_count("text")
    return mix_sources(
        docs, {"source": F.col("source"), "lang": F.col("lang"), "topic": text_form(tokens)},
        {"source": 0.8, "lang": 0.9, "topic": 1.0}, tokens, into=into)


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def coded_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in files of coded token ids, as read back."""
    from fundlens.llm.token_files import read_documents, write_tokens

    files = scratch_path(spark, "tokens")
    write_tokens(_table(spark, folder, "documents"), files, tokenizer_path(), end_id=0)
    return read_documents(spark, files).withColumnRenamed("key", "doc_id")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces and their places in 1024-token sequences."""
    from fundlens.llm.packing import pack_documents

    docs = _table(spark, folder, "documents")
    return pack_documents(docs, tokenizer_path(), 1024, end_id=2).withColumnRenamed("key", "doc_id")


def class_perplexity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability under a class-based language model that
    learns from four fifths of the documents."""
    from fundlens.llm.class_lm import score_texts

    found = score_texts(_table(spark, folder, "documents"), _fold() != 1)
    return found.select(
        F.col("key").alias("doc_id"), (~F.col("train")).alias("held_out"), "n_tokens", "n_known",
        "train_tokens", "base_score", "score")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the smallest id among its near duplicates."""
    from fundlens.llm.shingle_join import near_duplicates

    return near_duplicates(_table(spark, folder, "documents")).withColumnRenamed("key", "doc_id")


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's number of near duplicates and their smallest id."""
    from fundlens.llm.vector_graph import linked_vectors

    return linked_vectors(_table(spark, folder, "embeddings")).withColumnRenamed("key", "vec_id")


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in their terms, and which
    terms set each source apart."""
    from fundlens.llm import source_divergence as audit

    return audit.source_divergence(_table(spark, folder, "documents"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's values on the 32 strongest components, scaled to
    variance 1, one row per vector and component."""
    from fundlens.llm.whitening import fit_whitening, whiten

    vectors = _table(spark, folder, "embeddings").select("vec_id", "embedding")
    found = whiten(vectors, fit_whitening(vectors))
    return found.select("vec_id", "white.n", F.col("white.deviation").cast("long").alias("deviation"),
                        F.explode("white.components").alias("c")).select(
        "vec_id", "c.component", "n", "deviation", "c.whitened", "c.explained", "c.identity_error")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's record in seekable WARC files, as read back."""
    from fundlens.llm.web_archive import read_archive, write_archive

    files, prefix = scratch_path(spark, "archive"), "urn:page:"
    write_archive(_table(spark, folder, "pages"), files, prefix=prefix)

    def page(name: str) -> Column:
        return F.expr(f"try_cast(substring({name}, {len(prefix) + 1}) as long)")

    return read_archive(spark, files).select(
        page("record").alias("page_id"), "payload_bytes", F.col("digest").alias("payload_digest"),
        F.col("type").alias("record_type"), page("repeats").alias("refers_to"))
