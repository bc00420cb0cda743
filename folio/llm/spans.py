"""Vectorised word, line and hash arithmetic over the UTF-8 bytes of one text."""

from __future__ import annotations

import numpy as np

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


class SpanHasher:
    """64-bit polynomial hashes of arbitrary spans of a sequence, from one running sum.

    With S[i] the sum of value·m^k over the first i places, a span's hash is
    (S[end] − S[start])·m^(−start) modulo 2^64: equal spans have equal hashes
    wherever they stand.  Powers are kept and grown as longer texts arrive.
    """

    def __init__(self) -> None:
        self._grow(1 << 16)

    def _grow(self, size: int) -> None:
        def powers(base: int) -> np.ndarray:
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            return np.cumprod(steps, dtype=np.uint64)

        self.power, self.inverse = powers(_MULTIPLIER), powers(_INVERSE)

    def __call__(self, values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        if len(values) >= len(self.power):
            self._grow(2 * len(values))
        sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum((values.astype(np.uint64) + np.uint64(1)) * self.power[: len(values)], out=sums[1:])
        return (sums[ends] - sums[starts]) * self.inverse[starts]


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the words, the maximal runs of bytes that aren't white space."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    np.logical_not(IS_SPACE[data], out=inside[1:-1])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def repeated(keys: np.ndarray) -> np.ndarray:
    """For each key, whether it occurs more than once."""
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    found = np.zeros(len(keys), dtype=bool)
    found[order[1:][same]] = True
    found[order[:-1][same]] = True
    return found
