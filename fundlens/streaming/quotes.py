"""Streaming latest quote per page address.

Pages are parsed as they arrive (extraction is row-local), and a streaming
aggregation keeps, per url, only the parsed fields of the fetch with the
greatest ``(fetched_at, fetch_id)`` in the state store, never the page
markup; late fetches with an earlier time never win.  Each micro-batch
emits the urls it changed, which are upserted into a latest-quote table
partitioned by a hash bucket of the url, replacing only the touched
buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fundlens.functions.html import extract_quote
from fundlens.operators.quotes import QUOTE_COLUMNS
from fundlens.session import materialize
from fundlens.sources.tables import SCHEMAS

BUCKETS = 16
LATEST_COLUMNS = ["url", "fetch_id", "fetched_at", "status",
                  "current_price", "high_52w", "low_52w"]


def read_page_stream(spark: SparkSession, source_dir: str, glob: str = "*.parquet",
                     files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS["quote_pages"]).option("pathGlobFilter", glob)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source_dir)


def latest_by_url(stream: DataFrame) -> DataFrame:
    """Per url, the latest fetch's ``fetch_id, fetched_at, status`` and its
    three quote fields; the page markup never enters the state store."""
    parsable = (F.col("status").isNull() | (F.col("status") != 429)) & F.col("html").isNotNull()
    parsed = stream.select(
        "fetch_id", "url", "fetched_at", "status",
        F.when(parsable, extract_quote(F.col("html"))).alias("q"),
    )
    latest = F.max_by(
        F.struct("fetch_id", "fetched_at", "status",
                 *[F.col(f"q.{c}").alias(c) for c in QUOTE_COLUMNS]),
        F.struct("fetched_at", "fetch_id"),
    )
    return parsed.groupBy("url").agg(latest.alias("p")).select("url", "p.*")


def _upsert(table_path: str):
    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        changed = batch.select(*LATEST_COLUMNS).withColumn(
            "bucket", F.pmod(F.xxhash64("url"), F.lit(BUCKETS))
        )
        changed = materialize(changed, "quote-batch")
        buckets = [r["bucket"] for r in changed.select("bucket").distinct().collect()]
        if not buckets:
            return
        try:
            old = spark.read.parquet(table_path).where(F.col("bucket").isin(buckets))
            merged = old.join(changed.select("url"), "url", "left_anti").unionByName(changed)
        except Exception as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                raise
            merged = changed
        merged = materialize(merged, "quote-merge")
        (
            merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("bucket").parquet(table_path)
        )

    return apply


def start_latest_quotes(stream: DataFrame, table_path: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Upsert the latest extracted quote of every url into ``table_path``."""
    writer = (
        latest_by_url(stream).writeStream.outputMode("update")
        .foreachBatch(_upsert(table_path))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute"
    )
    return writer.start()


def read_latest_quotes(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.parquet(table_path).select(*LATEST_COLUMNS)
