"""Fast access to text columns inside Arrow tasks: raw bytes, word hashes and key-sorted groups."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

U64 = np.uint64
_SEED = np.random.default_rng(20240229)
#: A random odd number per byte value, and the odd base of the rolling hash.
BYTE_CODES = _SEED.integers(0, 2**63, 256, dtype=U64) * U64(2) + U64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
#: Texts are hashed in pieces of at most about this many bytes, which bounds memory for very long texts.
PIECE = 1 << 20


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, U64)
    steps[0] = 1
    return np.cumprod(steps, dtype=U64)


_tables: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if not _tables or len(_tables["up"]) < n:
        size = max(n, PIECE + 4096)
        _tables["up"], _tables["down"] = _powers(_BASE, size), _powers(_BASE_INVERSE, size)
    return _tables["up"], _tables["down"]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


class RollingHash:
    """Hashes of any substrings of one byte array, from sums over its prefixes."""

    def __init__(self, data: np.ndarray, codes: np.ndarray = BYTE_CODES):
        up, self._down = _power_tables(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, U64)
        np.cumsum(codes[data] * up[:len(data)], out=self._sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._down[start])

    def windows(self, width: int) -> np.ndarray:
        """Hash of every substring of ``width`` bytes."""
        raw = self._sums[width:] - self._sums[:-width]
        return mix(raw * self._down[:len(raw)])


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the row offsets into them; NULL is empty."""
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8), offsets


#: Words are runs of ASCII letters, digits and bytes beyond ASCII; A-Z count as a-z.
_WORD_BYTES = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_FOLDED_CODES = BYTE_CODES[[b + 32 if 65 <= b <= 90 else b for b in range(256)]]


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of a string column, and the row offsets into them."""
    data, offsets = utf8(column)
    begin, end = int(offsets[0]), int(offsets[-1])
    starts, hashes = [], []
    while begin < end:
        stop = min(begin + PIECE, end)
        while stop < end and _WORD_BYTES[data[stop - 1]] and _WORD_BYTES[data[stop]]:
            stop += 1  # a piece ends between words
        piece = data[begin:stop]
        inside = _WORD_BYTES[piece]
        rows = offsets[np.searchsorted(offsets, begin):np.searchsorted(offsets, stop)] - begin
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        first[rows] = inside[rows]  # rows follow each other without a gap
        last[rows[rows > 0] - 1] = inside[rows[rows > 0] - 1]
        a, b = np.flatnonzero(first), np.flatnonzero(last) + 1
        starts.append(a + begin)
        hashes.append(RollingHash(piece, _FOLDED_CODES).of(a, b))
        begin = stop
    if not starts:
        return np.zeros(0, U64), np.zeros(len(offsets), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, rows: int = 20_000) -> Iterator[pa.Table]:
    """Tables of about ``rows`` rows that never split a group, from batches sorted by ``key``."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        if sum(b.num_rows for b in held) < rows:
            continue
        table = pa.Table.from_batches(held)
        keys = table[key].to_numpy()
        if keys[0] == keys[-1]:
            continue
        cut = int(np.flatnonzero(keys != keys[-1])[-1]) + 1
        yield table.slice(0, cut)
        held = table.slice(cut).combine_chunks().to_batches()
    if held:
        yield pa.Table.from_batches(held)


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices of about ``size`` bytes of text, or one row where it is longer."""
    for batch in batches:
        ends = utf8(batch[column])[1]
        at = 0
        while at < batch.num_rows:
            stop = max(at + 1, int(np.searchsorted(ends, ends[at] + size, "right")) - 1)
            yield batch.slice(at, stop - at)
            at = stop
