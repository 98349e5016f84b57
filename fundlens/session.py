"""Session helpers shared by jobs that need durable scratch space."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# One list of written folders per open ``scratch_scope``.
_open_scopes: list[list[str]] = []


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep streaming state write below this folder, so
    on a cluster it must be shared storage that survives executor loss.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "before running jobs that checkpoint"
            )
        # A single-machine session has no shared storage to name, so it
        # gets a fresh folder of its own.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="fundlens-checkpoint-"))
        configured = spark.sparkContext.getCheckpointDir()
    return configured.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new folder name below the checkpoint folder, for one job's own data.

    Whatever is written there goes when the enclosing :func:`scratch_scope`
    closes, or else when the session's JVM ends.
    """
    path = f"{checkpoint_dir(spark)}/fundlens-{label}-{uuid.uuid4().hex}"
    if _open_scopes:
        _open_scopes[-1].append(path)
    fs, hadoop_path = _hadoop(spark, path)
    fs.deleteOnExit(hadoop_path)
    return path


def materialize(df: DataFrame, label: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` as Parquet below the checkpoint folder and read it back.

    This cuts the lineage of an intermediate that several later steps
    reuse, so its upstream shuffles run once; on executor loss the written
    files remain and only the lost tasks of later stages rerun.  Large tables
    of text can name a stronger ``compression``.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.option("compression", compression).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete on leaving every intermediate that the enclosed code made.

    For jobs that write their own outputs: nothing lazy that reads the
    intermediates may leave the scope.
    """
    _open_scopes.append([])
    try:
        yield
    finally:
        for path in _open_scopes.pop():
            fs, hadoop_path = _hadoop(spark, path)
            fs.delete(hadoop_path, True)


def _hadoop(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path for it."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


# Largest row count of a per-file or per-name table that is broadcast to
# every task; a few million narrow rows stay well under executor memory.
BROADCAST_MAX_ROWS = 2_000_000


def broadcast_if_small(df, max_rows: int = BROADCAST_MAX_ROWS):
    """``df`` with a broadcast hint when it has at most ``max_rows`` rows."""
    from pyspark.sql import functions as F

    return F.broadcast(df) if df.count() <= max_rows else df
