"""Zstandard files of independent frames with a seek table at their end.

The table is a frame that ordinary decoders skip.  It lists the compressed
and plain size of every frame and the low half of its XXH64 checksum, so that
any frame can be read, and checked, without those before it.
"""

from __future__ import annotations

import struct
from typing import BinaryIO

import xxhash
import zstandard

# Constants of the seekable format.
_SKIPPABLE, _SEEKABLE, _WITH_CHECKSUMS = 0x184D2A5E, 0x8F92EAB1, 0x80
_ENTRY, _HEAD, _FOOTER = "<III", "<II", "<IBI"
_ENTRY_SIZE, _FOOTER_SIZE = struct.calcsize(_ENTRY), struct.calcsize(_FOOTER)


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


class FrameWriter:
    """Appends frames to an open file; ``close`` adds the seek table."""

    def __init__(self, file: BinaryIO, level: int = 3):
        self.file, self.packer, self.entries, self.size = file, zstandard.ZstdCompressor(level), [], 0

    def add(self, data: bytes) -> int:
        """Write one frame and return its number."""
        packed = self.packer.compress(data)
        self.file.write(packed)
        self.entries.append((len(packed), len(data), _checksum(data)))
        self.size += len(packed)
        return len(self.entries) - 1

    def close(self) -> None:
        table = b"".join(struct.pack(_ENTRY, *e) for e in self.entries)
        self.file.write(struct.pack(_HEAD, _SKIPPABLE, len(table) + _FOOTER_SIZE) + table
                        + struct.pack(_FOOTER, len(self.entries), _WITH_CHECKSUMS, _SEEKABLE))
        self.file.close()


class FrameReader:
    """Reads single frames of a file that can seek."""

    def __init__(self, file: BinaryIO):
        self.file, self.unpacker = file, zstandard.ZstdDecompressor()
        end = file.seek(0, 2)
        file.seek(max(end - _FOOTER_SIZE, 0))
        footer = file.read(_FOOTER_SIZE)
        if len(footer) < _FOOTER_SIZE or struct.unpack(_FOOTER, footer)[1:] != (_WITH_CHECKSUMS, _SEEKABLE):
            raise ValueError("the file has no seek table with checksums")
        count = struct.unpack(_FOOTER, footer)[0]
        file.seek(end - _FOOTER_SIZE - count * _ENTRY_SIZE)
        self.entries = list(struct.iter_unpack(_ENTRY, file.read(count * _ENTRY_SIZE)))
        self.starts = [0]
        for packed, _, _ in self.entries:
            self.starts.append(self.starts[-1] + packed)

    def __len__(self) -> int:
        return len(self.entries)

    def read(self, frame: int) -> bytes:
        packed, size, checksum = self.entries[frame]
        self.file.seek(self.starts[frame])
        data = self.unpacker.decompress(self.file.read(packed), max_output_size=size)
        if len(data) != size or _checksum(data) != checksum:
            raise ValueError(f"frame {frame} is damaged")
        return data
