"""Web archives read back; all pages are made up."""

from __future__ import annotations

import hashlib
import io

import pytest
import zstandard

from fundlens.llm.seekable_zstd import FrameReader, FrameWriter
from fundlens.llm.web_archive import fetch_records, read_archive, write_archive
from fundlens.session import scratch_path

PAGES = "page_id long, url string, html string, digest string"
LONG = "WARC/1.1\r\n\r\nü" * 40


@pytest.fixture(scope="module")
def pages():
    rows = [(2**60 + 1, "http://a.test/ x\r\ny", LONG), (2**60, None, LONG), (3, "u", "short"), (4, "u", "short"),
            (5, "u", None), (6, "u", ""), (None, "u", LONG), (7, "u", "x" * 99), (8, "u", "x" * 99), (9, "u", "x" * 100),
            (10, "u", "x" * 100), (10, "u", "x" * 100), (9, "u", "x" * 100), (None, "u", "y" * 200), (11, "u", "z" * 5000)]
    return [(*r, "other") for r in rows]


@pytest.mark.parametrize("frame, file", [(1 << 20, 1 << 28), (700, 200), (1, 1)])
def test_round_trip(spark, pages, frame, file):
    folder = scratch_path(spark, "archive")
    write_archive(spark.createDataFrame(pages, PAGES), folder, frame_bytes=frame, file_bytes=file)
    found = read_archive(spark, folder).collect()
    want = []
    for key, _, html, _ in pages:
        data = (html or "").encode()
        keys = [k for k, _, h, _ in pages if h == html and k is not None]
        first = min(keys) if len(data) >= 100 and keys and min(keys) != key else None
        want.append((f"urn:page:{'none' if key is None else key}", "revisit" if first else "response",
                     f"urn:page:{first}" if first else None, len(data), hashlib.sha256(data).hexdigest()))
    key = lambda r: tuple(map(str, r))
    assert sorted(((r.record, r.type, r.repeats, r.payload_bytes, r.digest) for r in found), key=key) == sorted(want, key=key)

    wanted = spark.createDataFrame([("urn:page:11",), (f"urn:page:{2**60 + 1}",), ("urn:page:0",)], "record string")
    payloads = {r.record: (r.payload, r.url) for r in fetch_records(spark, folder, wanted).collect()}
    assert payloads == {"urn:page:11": (b"z" * 5000, "u"), f"urn:page:{2**60 + 1}": (None, "http://a.test/%20x%0D%0Ay")}


def test_empty_table(spark):
    folder = scratch_path(spark, "archive")
    write_archive(spark.createDataFrame([], PAGES), folder)
    assert read_archive(spark, folder).collect() == []


def test_frames_are_plain_zstandard_and_checked():
    class Kept(io.BytesIO):
        def close(self):
            pass

    file, parts = Kept(), [b"a" * 1000, b"", b"bc"]
    writer = FrameWriter(file)
    assert [writer.add(p) for p in parts] == [0, 1, 2]
    writer.close()
    assert [FrameReader(file).read(i) for i in (2, 0, 1)] == [parts[2], parts[0], parts[1]]
    plain = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(file.getvalue()), read_across_frames=True)
    assert plain.read() == b"".join(parts)
    damaged = bytearray(file.getvalue())
    damaged[-len(damaged) + writer.size - 1] ^= 1
    with pytest.raises((ValueError, zstandard.ZstdError)):
        FrameReader(io.BytesIO(bytes(damaged))).read(2)
    with pytest.raises(ValueError):
        FrameReader(io.BytesIO(b"plain"))
