"""Minimal perfect hashes: n terms to the numbers 0 to n - 1, without gaps.

A shard deals its terms into as many buckets.  Going from full to small
buckets, each takes the first multiplier that puts all its terms on free
places; buckets of one term take what is left and note the place itself.  A
shard keeps its terms in order of place, so a lookup can tell a known term
from a strange one.
"""

from __future__ import annotations

import numpy as np
import xxhash


def hash_terms(terms: list[bytes]) -> np.ndarray:
    """64-bit hashes, the same that Spark's ``xxhash64`` gives for binary."""
    return np.fromiter((xxhash.xxh64_intdigest(t, 42) for t in terms), np.uint64, len(terms))


def _places(hashes: np.ndarray, moves: np.ndarray | int, size: np.ndarray | int) -> np.ndarray:
    mixed = hashes + np.uint64(0x9E3779B97F4A7C15) * np.asarray(moves).astype(np.uint64)
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return ((mixed ^ (mixed >> np.uint64(32))) % np.asarray(size).astype(np.uint64)).astype(np.int64)


def build(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The moves of all buckets and the place of each hash.  The hashes must
    differ; two terms of a shard share one with a chance below 1 in 10^11."""
    size = len(hashes)
    if len(np.unique(hashes)) < size:
        raise ValueError("two terms of a shard have the same 64-bit hash")
    buckets = _places(hashes, 0, size)
    order = np.argsort(buckets, kind="stable")
    members = np.bincount(buckets, minlength=size)
    starts = np.cumsum(members) - members
    moves, places, free = np.zeros(size, np.int32), np.zeros(size, np.int64), np.ones(size, bool)
    for count in range(members.max(initial=0), 1, -1):
        waiting, move = np.flatnonzero(members == count), 0
        while len(waiting):
            move += 1
            rows = order[starts[waiting][:, None] + np.arange(count)]
            tried = _places(hashes[rows], move, size)
            # Of the buckets that want one place, the last gets it.
            owner = np.full(size, -1)
            fits = np.flatnonzero(free[tried].all(1))
            owner[tried[fits]] = fits[:, None]
            apart = (np.diff(np.sort(tried, axis=1), axis=1) > 0).all(1)
            won = apart & free[tried].all(1) & (owner[tried] == np.arange(len(tried))[:, None]).all(1)
            places[rows[won]] = tried[won]
            free[tried[won]] = False
            moves[waiting[won]] = move
            waiting = waiting[~won]
    single = np.flatnonzero(members == 1)
    left = np.flatnonzero(free)
    places[order[starts[single]]] = left
    moves[single] = -1 - left
    return moves, places


class TermIndex:
    """All shards of one vocabulary; a term's number is its place in its
    shard after those of the shards before."""

    def __init__(self, shards: list[tuple[np.ndarray, list[bytes]]]):
        """``shards`` has each shard's moves and its terms by place.  Shard i
        of k holds the terms whose hash leaves i when divided by k."""
        self.sizes = np.array([len(terms) for _, terms in shards], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.moves = np.concatenate([m for m, _ in shards])
        self.terms = np.array([t for _, terms in shards for t in terms], object)

    def find(self, terms: list[bytes]) -> np.ndarray:
        """Each term's number, or -1 where it is not in the vocabulary."""
        hashes = hash_terms(terms)
        shards = (hashes % np.uint64(len(self.sizes))).astype(np.int64)
        found = np.full(len(terms), -1)
        known = np.flatnonzero(self.sizes[shards])
        hashes, sizes, starts = hashes[known], self.sizes[shards[known]], self.starts[shards[known]]
        moves = self.moves[starts + _places(hashes, 0, sizes)]
        numbers = starts + np.where(moves < 0, -1 - moves, _places(hashes, np.maximum(moves, 0), sizes))
        asked = np.array([*terms, None], object)[:-1][known]
        same = self.terms[numbers] == asked
        found[known[same]] = numbers[same]
        return found
