"""Streaming ingest survives stops and out-of-order landings.

The sf0.001 disclosure lines are cut into landings that each hold whole
file copies, in an order unrelated to when the copies landed.  A stream
is started, runs until it has taken what is there, and stops; the next
landing arrives and the stream restarts from the same checkpoint.  The
final holdings must equal a batch ingest of the whole table.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from fundlens import catalog
from fundlens.sources.tables import Tables
from fundlens.streaming.disclosures import read_line_stream, start_disclosure_ingest

LANDINGS = 3


def test_restarts_and_late_copies_equal_batch_ingest(spark, small_dir):
    t = Tables(spark, small_dir)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    part = F.pmod(F.xxhash64("file_name", "period", "landed_at"), F.lit(LANDINGS))
    lines = t.disclosure_lines.withColumn("_landing", part)
    for k in range(LANDINGS):
        batch = lines.where(F.col("_landing") == k).drop("_landing")
        batch.coalesce(1).write.parquet(f"{root}/in/landing-{k}")
        stream = read_line_stream(spark, f"{root}/in/*", files_per_trigger=1)
        query = start_disclosure_ingest(
            spark, stream, t.fund_manifest, f"{root}/holdings", f"{root}/quarantine",
            f"{root}/store", f"{root}/checkpoint",
        )
        query.awaitTermination()
    got = spark.read.parquet(f"{root}/holdings")
    want = catalog.disclosure_ingest(spark, small_dir)
    cols = want.columns
    assert sorted((tuple(r[c] for c in cols) for r in got.collect()), key=repr) == sorted(
        (tuple(r) for r in want.collect()), key=repr
    )
