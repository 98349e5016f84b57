"""Web pages in WARC files that can be read from any record on.

Records are grouped into Zstandard frames of about a megabyte, and each file
ends in a seek table.  An index beside the files, written by Spark, names the
file, frame and place within it of every record.  Of equal payloads only that
of the smallest key is stored; the records of the others say which one they
repeat.  Short payloads are always stored.

Tasks write under names of their own, and the index names only files of tasks
that ended well.  A task that is lost or run twice thus leaves at most a file
that no one reads.  The folder must be in a store that Arrow and Spark both
reach, such as a shared folder, HDFS or S3.

A null payload is an empty one.  Rows that repeat the smallest key of a
payload are all stored.  A row without a key gets a record as well, and
repeats another only if that one has a key.  An empty table gives an empty
archive.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterator

import pandas as pd
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.llm.seekable_zstd import FrameReader, FrameWriter

#: Payloads of fewer bytes are stored even if they repeat.
REPEAT_BYTES = 100
FRAME_BYTES, FILE_BYTES = 1 << 20, 1 << 28

_NO_KEY = "none"
_RECORD = "record string, type string, repeats string, url string, payload_bytes long, digest string"
_CONTROL = re.compile(r"[\x00-\x20\x7f]")


def write_archive(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url",
                  payload: str = "html", prefix: str = "urn:page:",
                  frame_bytes: int = FRAME_BYTES, file_bytes: int = FILE_BYTES) -> None:
    """Write one record per row below ``folder``; it is named ``prefix`` and
    the row's key."""
    body = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(key).alias("key"), F.col(url).cast("string").alias("url"), body.alias("payload"),
                        F.sha2(body, 256).alias("digest"))
    # Only payloads that occur again go into the join, one row each.
    firsts = rows.where(F.octet_length("payload") >= REPEAT_BYTES).groupBy("digest").agg(
        F.min("key").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    repeats = F.col("first").isNotNull() & ~F.col("key").eqNullSafe(F.col("first"))

    def name(column: str):
        return F.concat(F.lit(prefix), F.coalesce(F.col(column).cast("string"), F.lit(_NO_KEY)))

    records = rows.join(firsts, "digest", "left").select(
        name("key").alias("record"), F.when(repeats, name("first")).alias("repeats"), "url", "payload", "digest",
        F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = FileSystem.from_uri(f"{folder}/files")
        store.create_dir(root)
        writer, file, held, index = None, "", [], []

        def frame() -> pd.DataFrame:
            number = writer.add(b"".join(held))
            found = pd.DataFrame(index, columns=["record", "start", "length"])
            held.clear(), index.clear()
            return found.assign(file=file, frame=number)

        for batch in batches:
            for row in batch.itertuples():
                if writer is None:
                    file = f"{uuid.uuid4().hex}.warc.zst"
                    writer = FrameWriter(store.open_output_stream(f"{root}/{file}", compression=None))
                data, start = _record(row), sum(index[-1][1:]) if index else 0
                index.append((row.record, start, len(data)))
                held.append(data)
                if start + len(data) >= frame_bytes:
                    yield frame()
                    if writer.size >= file_bytes:
                        writer.close()
                        writer = None
        if writer is not None:
            if held:
                yield frame()
            writer.close()

    records.mapInPandas(write, "record string, start long, length long, file string, frame int").write.parquet(
        f"{folder}/index")


def _record(row) -> bytes:
    """One WARC record.  A repeated payload is left out, and its length noted
    in a field of our own."""
    head = [("WARC-Type", "revisit" if row.repeats else "response"), ("WARC-Record-ID", f"<{row.record}>"),
            ("WARC-Date", row.date),
            ("WARC-Target-URI", _CONTROL.sub(lambda c: f"%{ord(c[0]):02X}", row.url or "about:blank")),
            ("WARC-Payload-Digest", f"sha256:{row.digest}"), ("Payload-Length", len(row.payload)),
            ("Content-Type", "application/http;msgtype=response")]
    block = b"HTTP/1.1 200 OK\r\nContent-Length: %d\r\n\r\n" % len(row.payload)
    if row.repeats:
        head += [("WARC-Refers-To", f"<{row.repeats}>"),
                 ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    else:
        block += row.payload
    lines = "".join(f"{k}: {v}\r\n" for k, v in [*head, ("Content-Length", len(block))])
    return b"WARC/1.1\r\n%s\r\n%s\r\n\r\n" % (lines.encode(), block)


def parse_record(data: bytes, start: int = 0) -> tuple[dict[str, str], bytes, int]:
    """The fields and the payload of the record at ``start``, and its end."""
    body = data.index(b"\r\n\r\n", start) + 4
    version, *lines = data[start:body - 4].decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    end = body + int(fields["Content-Length"])
    if version != "WARC/1.1" or data[end:end + 4] != b"\r\n\r\n":
        raise ValueError("not a record")
    return fields, data[data.index(b"\r\n\r\n", body) + 4:end], end + 4


def _described(data: bytes, start: int) -> tuple[tuple, bytes, int]:
    fields, payload, end = parse_record(data, start)
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    size, repeats = int(fields["Payload-Length"]), fields.get("WARC-Refers-To")
    if not repeats and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} is damaged")
    return (fields["WARC-Record-ID"][1:-1], fields["WARC-Type"], repeats and repeats[1:-1],
            fields["WARC-Target-URI"], size, digest), payload, end


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """All records: ``record, type, repeats, url, payload_bytes, digest``.
    Stored payloads are checked against their digests."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = FileSystem.from_uri(f"{folder}/files")
        for batch in batches:
            for name in batch["file"]:
                with store.open_input_file(f"{root}/{name}") as file:
                    reader = FrameReader(file)
                    for frame in range(len(reader)):
                        data, at, rows = reader.read(frame), 0, []
                        while at < len(data):
                            row, _, at = _described(data, at)
                            rows.append(row)
                        yield pd.DataFrame(rows, columns=[c.split()[0] for c in _RECORD.split(", ")])

    files = spark.read.parquet(f"{folder}/index").select("file").distinct()
    return files.repartition(max(files.count(), 1)).mapInPandas(read, _RECORD)


def fetch_records(spark: SparkSession, folder: str, wanted: DataFrame) -> DataFrame:
    """The records named in ``wanted.record``, with their stored ``payload``;
    only the frames that hold them are read."""
    def fetch(rows: pd.DataFrame) -> pd.DataFrame:
        store, root = FileSystem.from_uri(f"{folder}/files")
        with store.open_input_file(f"{root}/{rows['file'].iloc[0]}") as file:
            data = FrameReader(file).read(int(rows["frame"].iloc[0]))
        found = []
        for start in rows["start"]:
            row, payload, _ = _described(data, start)
            found.append((*row, None if row[2] else payload))
        return pd.DataFrame(found, columns=[*(c.split()[0] for c in _RECORD.split(", ")), "payload"])

    index = spark.read.parquet(f"{folder}/index")
    return index.join(wanted.select("record").distinct(), "record").groupBy("file", "frame").applyInPandas(
        fetch, f"{_RECORD}, payload binary")
