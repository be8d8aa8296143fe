"""Vectorised words, lines and n-grams of Arrow text columns.

A word is a longest run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Words and lines are compared by 64-bit hashes. The hash of any
byte span comes from one prefix sum over the text (``sum(code[byte] * base**position)``
modulo 2**64), so a text is scanned once whatever is asked about it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_SPACES = [0x20, *range(0x09, 0x0E)]
IS_WORD = np.ones(256, bool)
IS_WORD[_SPACES] = False

_BASE = 0x9E3779B97F4A7C15 | 1
_CODES = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED = _CODES.copy()
_FOLDED[65:91] = _CODES[97:123]  # A-Z count as a-z

_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """``base**i`` and its inverse modulo 2**64 for i in [0, n]."""
    global _powers
    if len(_powers[0]) <= n:
        size = max(n + 1, SLICE_BYTES + 1)
        made = []
        for base in (_BASE, pow(_BASE, -1, 2**64)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            made.append(np.cumprod(steps, dtype=np.uint64))
        _powers = made[0], made[1]
    return _powers


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class Texts:
    """Some whole texts side by side: their bytes, and where each one's words lie."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, fold: bool):
        self.data, self.offsets, self.n = data, offsets, len(offsets) - 1
        word = IS_WORD[data]
        first, last = word.copy(), word.copy()
        first[1:] &= ~word[:-1]
        last[:-1] &= ~word[1:]
        edges = offsets[(offsets > 0) & (offsets < len(data))]
        first[edges] = word[edges]
        last[edges - 1] = word[edges - 1]
        self.is_word = word
        self.starts, self.ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        up, self._down = powers(len(data))
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((_FOLDED if fold else _CODES)[data] * up[: len(data)], out=self._sums[1:])
        self.words = self.spans(self.starts, self.ends)
        #: Words of text i are words[bounds[i]:bounds[i + 1]].
        self.bounds = np.searchsorted(self.starts, offsets)

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of byte spans; equal spans have equal hashes wherever they lie."""
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts])

    def totals(self, flags: np.ndarray) -> np.ndarray:
        """Per text, how many of its bytes have a flag."""
        sums = np.zeros(len(flags) + 1, np.int64)
        np.cumsum(flags, out=sums[1:])
        return sums[self.offsets[1:]] - sums[self.offsets[:-1]]

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``n`` words inside one text, and their bounds by text."""
        count = len(self.words) - n + 1
        starts = np.minimum(self.bounds, max(count, 0))
        if count <= 0:
            return np.zeros(0, np.uint64), np.zeros(self.n + 1, np.int64)
        grams = sequence_hash([self.words[i : i + count] for i in range(n)])
        inside = np.ones(count, bool)
        for i in range(1, n):  # runs that begin i words before a border cross it
            at = self.bounds[1:-1] - i
            inside[at[(at >= 0) & (at < count)]] = False
        kept = np.zeros(count + 1, np.int64)
        np.cumsum(inside, out=kept[1:])
        return grams[inside], kept[starts]


def sequence_hash(columns: list[np.ndarray]) -> np.ndarray:
    """Hash of each row of word hashes, order included."""
    h = np.full(len(columns[0]), len(columns), np.uint64)
    for c in columns:
        h = (h ^ c) * np.uint64(0xD6E8FEB86659FD93)
        h ^= h >> np.uint64(32)
    return mix(h)


def text_slices(column: pa.Array, fold: bool = False) -> Iterator[tuple[int, Texts]]:
    """``(index of the first text, Texts)`` over a string column, NULL as empty.

    Slices hold about a megabyte, or one text if it is longer.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, "right")) - 1)
        yield at, Texts(data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at], fold)
        at = to
