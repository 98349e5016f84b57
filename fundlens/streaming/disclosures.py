"""Streaming ingest of disclosure lines into month-partitioned tables.

Each micro-batch is stored in the raw store and the periods it touches are
recomputed (see :mod:`fundlens.plans.history`), so the tables always equal
a batch run over everything landed so far, whatever the arrival order or
batching.  The stream's checkpoint records committed batches; a replayed
batch rewrites the same partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fundlens.plans.history import PeriodStore, consensus_outputs, holdings_outputs
from fundlens.sources.tables import SCHEMAS


def read_line_stream(spark: SparkSession, source_dir: str, glob: str = "*.parquet",
                     files_per_trigger: int | None = None) -> DataFrame:
    """Landed disclosure line files under ``source_dir`` as a stream."""
    reader = spark.readStream.schema(SCHEMAS["disclosure_lines"]).option("pathGlobFilter", glob)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source_dir)


def _start(stream: DataFrame, store: PeriodStore, checkpoint: str,
           available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(lambda df, bid: store.apply(df, bid)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute"
    )
    return writer.start()


def start_disclosure_ingest(spark: SparkSession, stream: DataFrame, manifest: DataFrame,
                            holdings_path: str, quarantine_path: str, store_path: str,
                            checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep validated holdings (and the quarantine) equal to a batch ingest
    of every line landed so far."""
    store = PeriodStore(spark, store_path, holdings_outputs(manifest, holdings_path, quarantine_path))
    return _start(stream, store, checkpoint, available_now)


def start_consensus_stream(spark: SparkSession, stream: DataFrame, manifest: DataFrame,
                           listing: DataFrame, exclusions: DataFrame, report_path: str,
                           store_path: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Keep the monthly consensus report current as lines stream in."""
    store = PeriodStore(spark, store_path, consensus_outputs(manifest, listing, exclusions, report_path))
    return _start(stream, store, checkpoint, available_now)
