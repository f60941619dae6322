"""Whole columns of text as byte arrays, for numpy code inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: White space between words: space, and tab to carriage return.
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

#: Everything in ASCII that is no letter or digit.
NO_WORD = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

#: A random 64-bit code per byte value; the seed only has to be the same everywhere.
BYTE_CODES = np.random.default_rng(20240621).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    if len(_powers.get(base, ())) < n:
        steps = np.full(max(n, 1 << 20), base % 2**64, dtype=np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def mix(codes: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit codes over all their bits."""
    codes = (codes ^ (codes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    codes = (codes ^ (codes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return codes ^ (codes >> np.uint64(32))


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and the len(column) + 1 offsets between them. NULL is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if isinstance(column, pa.ChunkedArray):  # no chunk, or too many bytes for one
        column = pa.concat_arrays([c.cast(pa.large_string()) for c in column.chunks] or [pa.array([], pa.large_string())])
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if len(column) == 0:
        return np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def row_chunks(data: np.ndarray, offsets: np.ndarray, limit: int = 1 << 20, most_rows: int = 60_000) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of runs of whole rows with about `limit` bytes, or one longer row."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1)
        last = min(last, first + most_rows, rows)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_codes(data: np.ndarray, offsets: np.ndarray, space: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """64-bit codes of all words (A-Z as a-z), and where each row's words begin and end among them."""
    if not len(data):
        return np.zeros(0, dtype=np.uint64), np.zeros(len(offsets), dtype=np.int64)
    inside = ~space[data]
    before, after = np.empty_like(inside), np.empty_like(inside)
    before[0], before[1:] = False, inside[:-1]
    after[-1], after[:-1] = False, inside[1:]
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    summed = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(BYTE_CODES[LOWER][data] * powers(_BASE, len(data)), out=summed[1:])
    codes = (summed[ends] - summed[starts]) * powers(pow(_BASE, -1, 2**64), len(data))[starts]
    return mix(codes), np.searchsorted(starts, offsets)


def shingle_codes(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """64-bit codes of each row's runs of `size` words, repeats included, and the row of each.

    A row with fewer words has its whole sequence as its only run, and a row without words has none.
    """
    if not len(words):
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    factors = powers(_BASE, size + 1)
    counts = np.diff(bounds)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    rows = np.repeat(np.arange(len(counts)), runs)
    at = np.arange(len(rows)) + np.repeat(bounds[:-1] - (np.cumsum(runs) - runs), runs)
    padded = np.concatenate([words, np.zeros(size, dtype=np.uint64)])
    codes = np.full(len(words), size, dtype=np.uint64)
    for k in range(size):
        codes += padded[k : k + len(words)] * factors[k + 1]
    for row in np.flatnonzero((counts > 0) & (counts < size)):
        own = words[bounds[row] : bounds[row + 1]]
        codes[bounds[row]] = np.uint64(len(own)) + (own * factors[1 : len(own) + 1]).sum(dtype=np.uint64)
    return mix(codes[at]), rows
