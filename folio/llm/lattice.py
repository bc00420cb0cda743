"""Subword lattice: the total probability of a word over all its segmentations.

A segmentation has any number of inner pieces and one final piece, which the
vocabulary scores apart.  Pieces are byte strings of any length up to
LONGEST.  A 64-bit key holds a hash of a piece's bytes, its length and its
role.  The hash of a substring follows from that of the substring one byte
shorter, so all substrings of many words are looked up at once.  Words of equal
length are processed together as a matrix.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

#: Most bytes of a piece that a key can describe.
LONGEST = 255
_CELLS = 100_000

#: Key layout: 55 bits of hash, 1 bit for pieces that end a word, 8 bits of length.
_FINAL, _HASH = 1 << 8, (1 << 64) - (1 << 9)
_BASE, _SPREAD = 0x9E3779B97F4A7C15, 0xD1342543DE82EF95
#: The first bits of a key tell most absent pieces without a search.
_FIRST_BITS = 20


def piece_keys(pieces: Iterable[tuple[bytes, bool]]) -> np.ndarray:
    """Keys of pieces given as bytes and whether the piece ends a word."""
    keys = []
    for piece, final in pieces:
        if len(piece) > LONGEST:
            raise ValueError(f"a piece has {len(piece)} bytes, more than {LONGEST}")
        text = 0
        for byte in piece:
            text = (text * _BASE + byte + 1) % (1 << 64)
        keys.append(text * _SPREAD & _HASH | final * _FINAL | len(piece))
    return np.array(keys, np.uint64)


class Lattice:
    """Log-probabilities of the pieces, by sorted key."""

    def __init__(self, keys: np.ndarray, weights: np.ndarray) -> None:
        if (keys[1:] == keys[:-1]).any():
            raise ValueError("two pieces have the same key")
        self.keys = keys
        self.longest = int((keys & np.uint64(LONGEST)).max())
        self.likely = np.zeros(1 << _FIRST_BITS, bool)
        self.likely[keys >> np.uint64(64 - _FIRST_BITS)] = True
        self.scores = np.append(np.log(weights / weights.sum()), -np.inf)  # the last place means "no piece"

    @classmethod
    def from_parts(cls, parts: dict) -> Lattice:
        """The lattice with these ``vars``, which can be broadcast to workers without this package."""
        lattice = cls.__new__(cls)
        vars(lattice).update(parts)
        return lattice

    def _arcs(self, words: list[bytes], length: int) -> list[np.ndarray]:
        """Piece number of every substring, by substring length."""
        data = np.frombuffer(b"".join(words), np.uint8).reshape(len(words), length).astype(np.uint64)
        arcs, text = [], np.zeros_like(data)
        for size in range(1, min(self.longest, length) + 1):
            text = text[:, : length - size + 1] * np.uint64(_BASE) + data[:, size - 1 :] + np.uint64(1)
            wanted = text * np.uint64(_SPREAD) & np.uint64(_HASH) | np.uint64(size)
            wanted[:, -1] |= np.uint64(_FINAL)
            arc = np.full(wanted.shape, len(self.keys))
            likely = self.likely[wanted >> np.uint64(64 - _FIRST_BITS)]
            sought = wanted[likely]
            place = np.minimum(np.searchsorted(self.keys, sought), len(self.keys) - 1)
            arc[likely] = np.where(self.keys[place] == sought, place, len(self.keys))
            arcs.append(arc)
        return arcs

    def _forward(self, arcs: list[np.ndarray], words: int, length: int) -> np.ndarray:
        """Log-probability of reaching each place, summed over all ways to get there."""
        reach = np.full((words, length + 1), -np.inf)
        reach[:, 0] = 0
        used = [(arc < len(self.keys)).any(axis=0).tolist() for arc in arcs]
        for end in range(1, length + 1):
            sizes = [size for size in range(1, min(len(arcs), end) + 1) if size == 1 or used[size - 1][end - size]]
            ways = np.stack([reach[:, end - size] + self.scores[arcs[size - 1][:, end - size]] for size in sizes])
            best = ways.max(axis=0)
            reach[:, end] = best + np.log(np.exp(ways - best).sum(axis=0))
        return reach

    def _by_length(self, words: list[bytes]) -> Iterator[tuple[np.ndarray, list[bytes], int]]:
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        order = np.argsort(sizes, kind="stable")
        for length in np.unique(sizes).tolist():
            same = order[np.searchsorted(sizes[order], length) : np.searchsorted(sizes[order], length, "right")]
            step = max(1, _CELLS // length)
            for k in range(0, len(same), step):
                yield same[k : k + step], [words[i] for i in same[k : k + step]], length

    def score(self, words: list[bytes]) -> np.ndarray:
        """Natural log-probability of each word (none may be empty)."""
        found = np.zeros(len(words))
        for place, same, length in self._by_length(words):
            found[place] = self._forward(self._arcs(same, length), len(same), length)[:, -1]
        return found

    def expected_counts(self, words: list[bytes]) -> np.ndarray:
        """Expected uses of each piece over all segmentations of the words."""
        counts = np.zeros(len(self.keys) + 1)
        for _, same, length in self._by_length(words):
            arcs = self._arcs(same, length)
            reach = self._forward(arcs, len(same), length)
            mirrored = [arc[:, ::-1] for arc in arcs]
            rest = self._forward(mirrored, len(same), length)[:, ::-1]  # from each place to the end
            for size, arc in enumerate(arcs, 1):
                share = np.exp(reach[:, : length - size + 1] + self.scores[arc] + rest[:, size:] - reach[:, -1:])
                counts += np.bincount(arc.ravel(), share.ravel(), len(counts))
        return counts[:-1]
