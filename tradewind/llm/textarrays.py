"""Vectorised hashing of Arrow text columns.

A column of an Arrow batch holds its texts back to back as UTF-8 bytes. These
helpers view that buffer as a numpy array and hash words, shingles and byte
windows for many texts at once, so Python touches each text a few times
instead of each character.

Substrings are hashed with prefix sums: ``H[i] = sum(code[b_j] * p^j)`` modulo
2^64, so the hash of bytes ``[i, j)`` is ``(H[j] - H[i]) * p^-i`` wherever the
bytes stand. A final mixing step spreads the result over all 64 bits.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
BLOCK_BYTES = 1 << 18  # keeps the arrays of a block in the processor's cache


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False
# ASCII letters and every byte of a longer character.
_IS_LETTER = np.array([chr(b).isalpha() if b < 128 else True for b in range(256)])
_IS_LETTER_OR_DIGIT = _IS_LETTER | np.array([chr(b).isdigit() if b < 128 else False for b in range(256)])


@functools.lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (_BASE, _BASE_INVERSE):
        p = np.full(size, base, dtype=np.uint64)
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    size = 1 << 19
    while size < n:
        size *= 2
    return _powers(size)


class Prefix:
    """Prefix sums of one byte array; hashes any of its substrings."""

    def __init__(self, data: np.ndarray, lower: bool = False):
        n = len(data)
        self._up, self._down = _power_tables(n + 1)
        codes = _BYTE_CODES[_LOWER] if lower else _BYTE_CODES
        self.sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(codes[data] * self._up[:n], out=self.sums[1:])

    def substrings(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of bytes ``[start, end)`` for each pair."""
        return mix((self.sums[end] - self.sums[start]) * self._down[start] + (end - start).astype(np.uint64))

    def windows(self, length: int, mixed: bool = True) -> np.ndarray:
        """Hash of the ``length`` bytes from every position that has so many; its high bits will do if not ``mixed``."""
        n = len(self.sums) - length
        if n <= 0:
            return np.zeros(0, dtype=np.uint64)
        hashes = (self.sums[length:] - self.sums[:n]) * self._down[:n]
        return mix(hashes) if mixed else hashes


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(offsets, bytes)`` of a text column; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    if offsets is None or len(column) == 0:
        return np.zeros(len(column) + 1, dtype=np.int64), np.zeros(0, dtype=np.uint8)
    off = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)
    off = off[column.offset : column.offset + len(column) + 1].astype(np.int64)
    return off, np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)


def blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about ``limit`` bytes: ``(first row, offsets from 0, bytes)``.

    A text longer than the limit forms a block of its own.
    """
    offsets, data = utf8(column)
    lo, rows = 0, len(offsets) - 1
    while lo < rows:
        hi = int(np.searchsorted(offsets, offsets[lo] + limit, side="right")) - 1
        hi = min(rows, max(hi, lo + 1))
        yield lo, offsets[lo : hi + 1] - offsets[lo], data[offsets[lo] : offsets[hi]]
        lo = hi


def small(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """The same rows in small batches, for steps that turn them into Python objects."""
    for batch in batches:
        for lo in range(0, len(batch), rows):
            yield batch.slice(lo, rows)


class Words:
    """Words of a block: maximal runs of bytes other than blanks, or of letters (and digits), within one text.

    ``start`` and ``end`` are byte positions, ``row`` the text's position in the
    block and ``first`` the index of each text's first word (one entry more
    than texts). ``hash`` ignores the case of A to Z.
    """

    def __init__(self, offsets: np.ndarray, data: np.ndarray, letters: bool = False, digits: bool = False):
        n = len(data)
        inside = np.zeros(n + 2, dtype=bool)
        inside[1:-1] = (_IS_LETTER_OR_DIGIT if digits else _IS_LETTER if letters else _IS_WORD)[data]
        cut = np.zeros(n + 1, dtype=bool)
        cut[offsets] = True
        self.start = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
        self.end = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
        self.first = np.searchsorted(self.start, offsets)
        self.row = np.repeat(np.arange(len(offsets) - 1), np.diff(self.first))
        self.prefix = Prefix(data, lower=True)
        self.hash = self.prefix.substrings(self.start, self.end)

    def shingles(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """``(hash, row)`` of every run of ``n`` words within a text."""
        count = len(self.hash) - n + 1
        if count <= 0:
            return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
        whole = self.row[:count] == self.row[n - 1 :]
        return combine([self.hash[i : i + count] for i in range(n)])[whole], self.row[:count][whole]


def combine(parts: list[np.ndarray]) -> np.ndarray:
    """Hash of a sequence of hashes; order matters."""
    h = np.full_like(parts[0], len(parts))
    for part in parts:
        h = (h + part) * np.uint64(_BASE)
        h ^= h >> np.uint64(29)
    return mix(h)


def signed(h: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's bigint."""
    return h.view(np.int64)
