"""Words and word n-grams of whole texts as hash arrays, computed on Arrow buffers.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return, the same as ``[^\\x20\\x09-\\x0D]+``. Texts are handled in slices of a few megabytes
(``text_slices``), so memory does not depend on the batch or the corpus, only on the slice and
on the longest single text.

Hashes are polynomial sums modulo 2**64 over per-byte random values, mixed at the end. A prefix
sum gives every word's and every n-gram's hash at once, whatever its length.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64
SLICE_BYTES = 1 << 20

WORD_BASE = 0x9E3779B97F4A7C15
GRAM_BASE = 0xD6E8FEB86659FD93


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finalizer)."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def _byte_values(lower: bool, letters_only: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=U64) * U64(WORD_BASE))
    if lower:
        values[65:91] = values[97:123]
    if letters_only:  # bytes that add nothing to a hash: ASCII other than letters and digits
        dull = [b for b in range(128) if not chr(b).isalnum()]
        values[dull] = 0
    return values


BYTES = _byte_values(False, False)
LOWER_BYTES = _byte_values(True, False)
LETTER_BYTES = _byte_values(True, True)

IS_WORD = np.ones(256, dtype=bool)
IS_WORD[[32, 9, 10, 11, 12, 13]] = False

_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept for the next call."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, 1 << 16), base, dtype=U64)
        steps[0] = 1
        known = _powers[base] = np.cumprod(steps, dtype=U64)
    return known[:n]


def range_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray, base: int) -> np.ndarray:
    """Hash of values[start:end] for every pair, equal for equal contents at any place."""
    total = np.empty(len(values) + 1, dtype=U64)
    total[0] = 0
    np.cumsum(values * powers(base, len(values)), out=total[1:])
    back = powers(pow(base, -1, 1 << 64), len(values) + 1)
    return mix((total[end] - total[start]) * back[start])


@dataclass
class Words:
    """The words of some texts: byte ranges, the row each belongs to, and their hashes."""

    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    hashes: np.ndarray
    first: np.ndarray  # index of each row's first word, with the total at the end

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """(index of the first word, hash) of every run of ``n`` words inside one text."""
        if len(self.hashes) < n:
            return np.empty(0, np.int64), np.empty(0, U64)
        at = np.flatnonzero(self.row[: len(self.row) - n + 1] == self.row[n - 1:])
        return at, range_hashes(self.hashes, at, at + n, GRAM_BASE)

    def sequences(self) -> np.ndarray:
        """One hash per row over all its words."""
        return range_hashes(self.hashes, self.first[:-1], self.first[1:], GRAM_BASE)


def find_words(data: np.ndarray, offsets: np.ndarray, values: np.ndarray = BYTES) -> Words:
    """Words of the texts that lie in ``data`` between consecutive ``offsets``."""
    inside = IS_WORD[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    before = np.zeros(len(data) + 1, dtype=bool)
    before[1:] = inside
    before[edge] = False
    start = np.flatnonzero(inside & ~before[:-1])
    after = np.zeros(len(data) + 1, dtype=bool)
    after[:-1] = inside
    after[edge] = False
    end = np.flatnonzero(inside & ~after[1:]) + 1
    row = np.searchsorted(offsets, start, side="right") - 1
    first = np.searchsorted(start, offsets)
    return Words(start, end, row, range_hashes(values[data], start, end, WORD_BASE), first)


def text_slices(column: pa.Array, limit: int = SLICE_BYTES
                ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, UTF-8 bytes, offsets) of runs of rows of about ``limit`` bytes.

    A null text counts as empty. A text longer than the limit forms a slice of its own.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    n = len(column)
    if n == 0:
        return
    buffers = column.buffers()
    offsets = np.frombuffer(buffers[1], np.int64)[column.offset: column.offset + n + 1]
    data = np.frombuffer(buffers[2] or b"", np.uint8)
    low = 0
    while low < n:
        high = int(np.searchsorted(offsets, offsets[low] + limit, side="right")) - 1
        high = min(n, max(low + 1, high))
        yield low, high, data[offsets[low]: offsets[high]], offsets[low: high + 1] - offsets[low]
        low = high
