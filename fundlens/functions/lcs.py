"""Similar strings by longest common subsequence (LCS).

The similarity join in :mod:`fundlens.operators.matching` hands over two
blocks of strings.  The letters that two strings share bound their LCS from
above, and one matrix product counts them for all pairs; only pairs that can
still pass are scored.  Python integers serve as bit vectors of any width, so
one pass over the first string computes the length (Hyyro, 2004).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd

# Letters are folded into so many bins, which can only raise shared counts.
BINS = 64
# Occurrences of a letter that have a column of their own.
LEVELS = 4
# Strings of the first block in one matrix product.
SLICE = 128


def lcs_length(a: str, b: str) -> int:
    """Length of the longest common subsequence of ``a`` and ``b``."""
    if not a or not b:
        return 0
    masks: dict[str, int] = {}
    for j, ch in enumerate(b):
        masks[ch] = masks.get(ch, 0) | (1 << j)
    full = (1 << len(b)) - 1
    v = full
    for ch in a:
        u = v & masks.get(ch, 0)
        v = ((v + u) | (v - u)) & full
    return len(b) - v.bit_count()


def letter_counts(strings: list[str]) -> np.ndarray:
    """One row per string, so that the product of two rows is at least the
    number of letters shared, repeats counted.

    A bin has a 0/1 column for its first occurrence, its second, and so on.
    What goes beyond ``LEVELS`` is one number, as the product of two positive
    whole numbers is never below the smaller one.
    """
    codes = np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32).astype(np.int64)
    row = np.repeat(np.arange(len(strings)), [len(s) for s in strings])
    counts = np.bincount(row * BINS + codes % BINS, minlength=len(strings) * BINS).reshape(-1, BINS)
    levels = [counts > k for k in range(LEVELS)]
    return np.hstack([*levels, np.maximum(counts - LEVELS, 0)]).astype(np.float32)


def similar_strings(threshold: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """For rows of two string arrays ``a, b``: every pair with 200 * LCS at
    least ``threshold`` times the sum of lengths, as ``a, b, score``."""
    def sizes(strings: list[str]) -> np.ndarray:
        return np.fromiter(map(len, strings), np.float32, len(strings))[:, None]

    # Similar strings can't differ more in length.
    longest = (200 - threshold) / threshold + 1e-6

    def compare(a: list[str], b: list[str]) -> list[tuple[str, str, float | None]]:
        a, b = sorted(a, key=len), sorted(b, key=len)
        lengths = sizes(b)[:, 0]
        # The last two columns take the threshold's share of both lengths off.
        right = np.hstack([letter_counts(b), np.ones((len(b), 1)), sizes(b)]).astype(np.float32).T
        used = right.any(axis=1)
        right = right[used].copy()
        found = []
        for start in range(0, len(a), SLICE):
            part = a[start:start + SLICE]
            low = int(np.searchsorted(lengths, len(part[0]) / longest))
            high = int(np.searchsorted(lengths, len(part[-1]) * longest, "right"))
            left = np.hstack([200 * letter_counts(part), -threshold * sizes(part), np.full((len(part), 1), -threshold)])
            spare = left[:, used].astype(np.float32) @ right[:, low:high]
            for at in np.flatnonzero(spare > -1).tolist():
                x, y = part[at // (high - low)], b[low + at % (high - low)]
                lcs, size = lcs_length(x, y), len(x) + len(y)
                if 200 * lcs >= threshold * size:
                    found.append((x, y, 200.0 * lcs / size if size else None))
        return found

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for a, b in zip(batch["a"], batch["b"], strict=True):
                yield pd.DataFrame(compare(list(a), list(b)), columns=["a", "b", "score"])

    return run
