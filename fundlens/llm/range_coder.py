"""Adaptive context-mixing range coder for token ids.

Ids are coded in independent blocks.  Within a block three orders predict the
next id: what last followed the two ids before it (order 2), what last
followed the one id before it (order 1), and how often each id has occurred
so far (order 0).  The first two are point predictions; their chances follow
how often predictions of the same confidence came true in this block, and are
mixed into one distribution with the order-0 counts.  That distribution
drives an arithmetic coder with 64-bit range and 32-bit output.

Many blocks are coded side by side, one array element per block, so NumPy
does each step for all blocks at once.  Coder and decoder run the same model
and need nothing but the ids coded so far.  Every block starts afresh and has
a checksum of its ids, so damage to one block leaves the others readable.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

BLOCK = 4096
#: Ids between two updates of the order-0 counts.
REFRESH = 512
#: Contexts are hashed to this many slots.
SLOTS = 1 << 12
_HEAD = "<4sII"
_MAGIC = b"CMR1"
_BOTTOM = np.uint64(1 << 24)
_LOW = np.uint64(0xFFFFFFFF)
_32, _16 = np.uint64(32), np.uint64(16)
#: Weight of ids not seen yet in the block, which are coded as plain numbers.
_UNSEEN = 64


class _Model:
    """Predictions for the next id of every block.

    A context's slot holds four times the id that last followed it, plus the
    trust in that guess: how many times running it came true, up to 3.
    """

    def __init__(self, lanes: int):
        self.slots = np.arange(lanes) * SLOTS
        self.rates = np.arange(lanes) * 4
        self.next1 = np.zeros(lanes * SLOTS, np.int64)
        self.next2 = np.zeros(lanes * SLOTS, np.int64)
        # Of 4096: how often guesses of each trust come true.
        self.hits1 = np.tile(np.array([256, 1024, 2048, 3072]), lanes)
        self.hits2 = self.hits1.copy()
        self.slot1, self.slot2, self.before = self.slots, self.slots, np.zeros(lanes, np.int64)

    def predict(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Order-2 and order-1 guesses and their parts of 65536."""
        found2, found1 = self.next2.take(self.slot2), self.next1.take(self.slot1)
        self.trust2, self.trust1 = found2 & 3, found1 & 3
        self.guess2, self.guess1 = found2 >> 2, found1 >> 2
        self.rate2, self.rate1 = self.rates + self.trust2, self.rates + self.trust1
        self.chance2, self.chance1 = self.hits2.take(self.rate2), self.hits1.take(self.rate1)
        apart = self.guess1 != self.guess2
        # Guesses that agree share the mean of their chances.
        part2 = (self.chance2 + np.where(apart, self.chance2, self.chance1)) * 7 + 64
        part1 = apart * ((65536 - part2) * self.chance1 >> 13)
        return self.guess2, self.guess1, part2, part1

    def learn(self, ids: np.ndarray) -> None:
        self._update(ids, self.guess2, self.trust2, self.chance2, self.hits2, self.rate2,
                     self.next2, self.slot2)
        self._update(ids, self.guess1, self.trust1, self.chance1, self.hits1, self.rate1,
                     self.next1, self.slot1)
        mixed = ids * 2654435761 & 0xFFFFFFFF
        self.slot1 = self.slots + (mixed >> 20)
        self.slot2 = self.slots + ((mixed * 40503 + self.before >> 12) & (SLOTS - 1))
        self.before = mixed

    @staticmethod
    def _update(ids, guess, trust, chance, hits, rate, following, slot) -> None:
        right = guess == ids
        hits[rate] = chance + (right * 4064 + 16 - chance >> 4)
        following[slot] = (ids << 2) + right * np.minimum(trust + 1, 3)


class _Seen:
    """Order-0 counts of the ids before a refresh: the sorted ids, and where
    the run of each one's equals begins and ends."""

    def __init__(self, ids: np.ndarray):
        n = ids.shape[1]
        small = ids.astype(np.uint16) if n and ids.max() < 65536 else ids
        self.ids = np.sort(small, axis=1, kind="stable").astype(np.uint32)
        place = np.arange(n, dtype=np.int32)
        new = np.ones(self.ids.shape, bool)
        new[:, 1:] = self.ids[:, 1:] != self.ids[:, :-1]
        self.first = np.maximum.accumulate(np.where(new, place, 0), axis=1).astype(np.int64)
        last = np.ones(self.ids.shape, bool)
        last[:, :-1] = new[:, 1:]
        ends = np.where(last, place + 1, n)
        self.end = np.minimum.accumulate(ends[:, ::-1], axis=1)[:, ::-1].astype(np.int64)

    def find(self, ids: np.ndarray) -> np.ndarray:
        """Where each id's run begins in its row, or -1."""
        rows, n = self.ids.shape
        if not n:
            return np.full(ids.shape, -1)
        offset = np.arange(rows, dtype=np.uint64)[:, None] << _32
        place = np.searchsorted((self.ids + offset).ravel(), (ids + offset).ravel()).reshape(ids.shape)
        place = place - np.arange(rows)[:, None] * n
        inside = np.minimum(place, n - 1)
        return np.where((place < n) & (np.take_along_axis(self.ids, inside, 1) == ids), inside, -1)


def _settled(low: np.ndarray, span: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which blocks' upper 32 bits are final, and the ranges, cut short where
    they would otherwise become too narrow."""
    out = low ^ (low + span) <= _LOW
    narrow = span < _BOTTOM
    if narrow.any():
        narrow &= ~out
        span = np.where(narrow, (~low + np.uint64(1)) & (_BOTTOM - np.uint64(1)), span)
        out |= narrow
    return np.flatnonzero(out), span


class _Coder:
    """The range of every block.  ``at`` picks the blocks of one step; None
    stands for all of them."""

    def __init__(self, lanes: int):
        self.low = np.zeros(lanes, np.uint64)
        self.range = np.full(lanes, 0xFFFFFFFFFFFFFFFF, np.uint64)
        self.count = np.zeros(lanes, np.int64)

    def steps(self, at, whole: int) -> np.ndarray:
        span = self.range if at is None else self.range.take(at)
        return span >> _16 if whole == 65536 else span // np.uint64(whole)

    def narrow(self, at, step, start, part) -> None:
        low = self.low if at is None else self.low.take(at)
        low = low + start.view(np.uint64) * step
        out, span = _settled(low, step * part.view(np.uint64))
        if len(out):
            self.shift(out if at is None else at[out], low[out])
            low[out] <<= _32
            span[out] <<= _32
        if at is None:
            self.low, self.range = low, span
        else:
            self.low[at], self.range[at] = low, span


class _Writer(_Coder):
    def __init__(self, lanes: int, steps: int):
        super().__init__(lanes)
        # No id takes more than three words.
        self.words = np.zeros((lanes, 3 * steps + 2), np.uint32)

    def put(self, at, start, part, whole: int) -> None:
        """Narrow the range to ``part`` of ``whole``, from ``start`` on."""
        self.narrow(at, self.steps(at, whole), start, part)

    def shift(self, where, low) -> None:
        self.words[where, self.count[where]] = low >> _32
        self.count[where] += 1

    def finish(self) -> list[np.ndarray]:
        lane = np.arange(len(self.low))
        self.words[lane, self.count] = self.low >> _32
        self.words[lane, self.count + 1] = self.low & _LOW
        return [w[:n + 2] for w, n in zip(self.words, self.count, strict=True)]


class _Reader(_Coder):
    def __init__(self, streams: list[np.ndarray]):
        super().__init__(len(streams))
        self.words = np.zeros((len(streams), max(map(len, streams)) + 1), np.uint64)
        for row, words in zip(self.words, streams, strict=True):
            row[:len(words)] = words
        self.code = self.words[:, 0] << _32 | self.words[:, 1]
        self.count += 2

    def peek(self, at, whole: int) -> np.ndarray:
        """The place, below ``whole``, that the coded number points to."""
        self.step = self.steps(at, whole)
        gap = self.code - self.low if at is None else self.code.take(at) - self.low.take(at)
        return np.minimum(gap // self.step, np.uint64(whole - 1)).view(np.int64)

    def take(self, at, start, part) -> None:
        self.narrow(at, self.step, start, part)

    def shift(self, where, low) -> None:
        # A block that has ended reads on in zeros; its ids are complete.
        place = np.minimum(self.count[where], self.words.shape[1] - 1)
        self.code[where] = self.code[where] << _32 | self.words[where, place]
        self.count[where] += 1


def _parts(two, one, part2, part1) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of the chosen one of three parts of 65536."""
    both = part2 + part1
    return (np.where(two, 0, np.where(one, part2, both)),
            np.where(two, part2, np.where(one, part1, 65536 - both)))


def _encode_lanes(ids: np.ndarray) -> list[np.ndarray]:
    lanes, steps = ids.shape
    model, out = _Model(lanes), _Writer(lanes, steps)
    for start in range(0, steps, REFRESH):
        seen = _Seen(ids[:, :start])
        places = seen.find(ids[:, start:start + REFRESH])
        for k in range(places.shape[1]):
            now = ids[:, start + k].astype(np.int64)
            guess2, guess1, part2, part1 = model.predict()
            two, one = guess2 == now, guess1 == now
            out.put(None, *_parts(two, one, part2, part1), 65536)
            rest = np.flatnonzero(~(two | one))
            if start:
                place = places[rest, k]
                known = place >= 0
                run = seen.first[rest, place]
                part = np.where(known, seen.end[rest, place] - run, _UNSEEN)
                out.put(rest, np.where(known, run, start), part, start + _UNSEEN)
                rest = rest[~known]
            for shift in (16, 0):
                half = now[rest] >> shift & 0xFFFF
                out.put(rest, half, np.ones_like(half), 65536)
            model.learn(now)
    return out.finish()


def _decode_lanes(streams: list[np.ndarray], steps: int) -> np.ndarray:
    ids = np.zeros((len(streams), steps), np.uint32)
    model, data = _Model(len(streams)), _Reader(streams)
    for start in range(0, steps, REFRESH):
        seen = _Seen(ids[:, :start])
        for k in range(start, min(start + REFRESH, steps)):
            guess2, guess1, part2, part1 = model.predict()
            point = data.peek(None, 65536)
            two = point < part2
            one = ~two & (point < part2 + part1)
            data.take(None, *_parts(two, one, part2, part1))
            now = np.where(two, guess2, guess1)
            rest = np.flatnonzero(~(two | one))
            if start:
                point = data.peek(rest, start + _UNSEEN)
                known = point < start
                place = np.minimum(point, start - 1)
                run = seen.first[rest, place]
                data.take(rest, np.where(known, run, start),
                          np.where(known, seen.end[rest, place] - run, _UNSEEN))
                now[rest] = seen.ids[rest, place]
                rest = rest[~known]
            now[rest] = 0
            for shift in (16, 0):
                half = data.peek(rest, 65536)
                data.take(rest, half, np.ones_like(half))
                now[rest] |= half << shift
            model.learn(now)
            ids[:, k] = now
    return ids


def encode(ids: np.ndarray) -> bytes:
    """The ids (below 2 to the 32nd) as one run of coded blocks."""
    ids = np.ascontiguousarray(ids, np.uint32)
    blocks = -(-len(ids) // BLOCK)
    if not blocks:
        return struct.pack(_HEAD, _MAGIC, 0, 0)
    steps = min(BLOCK, len(ids))
    padded = np.zeros(blocks * steps, np.uint32)
    padded[:len(ids)] = ids
    lanes = padded.reshape(blocks, steps)
    streams = _encode_lanes(lanes)
    sums = np.array([zlib.crc32(row) for row in lanes], np.uint32)
    sizes = np.array([len(s) for s in streams], np.uint32)
    return b"".join([struct.pack(_HEAD, _MAGIC, len(ids), blocks), sums, sizes, *streams])


def decode(data: bytes) -> np.ndarray:
    """The ids behind ``encode``'s bytes; raises ``ValueError`` where a
    block's checksum doesn't match."""
    magic, count, blocks = struct.unpack_from(_HEAD, data)
    if magic != _MAGIC:
        raise ValueError("these are not coded token ids")
    if not blocks:
        return np.empty(0, np.uint32)
    words = np.frombuffer(data, np.uint32, offset=struct.calcsize(_HEAD))
    sums, sizes = words[:blocks], words[blocks:2 * blocks]
    streams = np.split(words[2 * blocks:], np.cumsum(sizes.astype(np.int64))[:-1])
    lanes = _decode_lanes(streams, min(BLOCK, count))
    for k, (row, want) in enumerate(zip(lanes, sums, strict=True)):
        if zlib.crc32(row) != want:
            raise ValueError(f"block {k} is damaged")
    return lanes.ravel()[:count]
