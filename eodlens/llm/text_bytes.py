"""Words, shingles and their 64-bit hashes, straight from Arrow's UTF-8 bytes.

Everything here works on whole columns with numpy, without making a Python
string per word. White space is the ASCII kind (0x20, 0x09-0x0D), so cutting
bytes and cutting characters give the same words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
IS_SIGN = IS_SPACE | np.isin(np.arange(256), [i for i in range(128) if not chr(i).isalnum()])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20

SLICE_BYTES = 2 << 20  # working arrays take about 25 bytes for each of these

_seeds = np.random.default_rng(20240229)
BYTE_CODE = _seeds.integers(1, 1 << 63, 256, dtype=np.uint64)
PLACE = (_seeds.integers(1, 1 << 63, 16, dtype=np.uint64) << np.uint64(1)) | np.uint64(1)
STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a fixed bijection)."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A string column's bytes and the offsets of its rows; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def slices(offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold at most ``limit`` bytes, or one longer row."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), n)
        yield first, last
        first = last


class Words:
    """Where the words of some rows stand and, on demand, their hashes.

    Words are cut at the bytes in ``separators``, by default white space.
    ``starts`` and ``ends`` are byte positions in ``raw``; the words of row i
    are those from ``bounds[i]`` to ``bounds[i + 1]``.
    """

    def __init__(self, raw: np.ndarray, offsets: np.ndarray, separators: np.ndarray = IS_SPACE):
        self.raw, self.offsets = raw, offsets
        inside = ~separators[raw]
        cuts = offsets[1:-1][offsets[1:-1] < len(raw)]
        opens, closes = inside.copy(), inside.copy()
        if len(raw):
            opens[1:] &= ~inside[:-1]
            opens[cuts] = inside[cuts]
            closes[:-1] &= ~inside[1:]
            closes[cuts[cuts > 0] - 1] = inside[cuts[cuts > 0] - 1]
        self.inside = inside
        self.starts, self.ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        self.bounds = np.searchsorted(self.starts, offsets)

    def hashes(self, lower: bool = False) -> np.ndarray:
        if not len(self.starts):
            return np.zeros(0, np.uint64)
        codes = self.raw[self.inside]
        sizes = self.ends - self.starts
        first = np.cumsum(sizes) - sizes
        power = np.ones(int(sizes.max()), np.uint64)
        power[1:] = STEP
        power = np.multiply.accumulate(power)
        place = np.arange(len(codes)) - np.repeat(first, sizes)
        values = BYTE_CODE[LOWER[codes] if lower else codes] * power[place]
        return mix(np.add.reduceat(values, first) + sizes.astype(np.uint64))


def shingles(hashes: np.ndarray, bounds: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``k`` words within a row, and each row's bounds.

    A row with fewer words gives its whole sequence as one shingle; a row
    without words gives none.
    """
    n = len(hashes)
    counts = np.diff(bounds)
    end = np.repeat(bounds[1:], counts)
    at = np.arange(n)
    total = np.zeros(n, np.uint64)
    for j in range(k):
        inside = at + j < end
        total[inside] += hashes[at[inside] + j] * PLACE[j]
    keep = (at + k <= end) | (at == np.repeat(bounds[:-1], counts))
    sizes = np.where(counts >= k, counts - k + 1, np.minimum(counts, 1))
    return mix(total[keep]), np.concatenate([[0], np.cumsum(sizes)])


def joined(words: Words, keep: np.ndarray) -> pa.Array:
    """Each row's words that ``keep`` marks, joined by single blanks."""
    if not len(words.raw):
        return pa.array([""] * (len(words.offsets) - 1), pa.large_string())
    kept = np.flatnonzero(keep)
    row = np.searchsorted(words.bounds, kept, "right")
    ends = words.ends[kept].copy()
    ends[:-1] += row[1:] == row[:-1]  # takes in the white space before the row's next word
    change = np.zeros(len(words.raw) + 1, np.int8)
    change[words.starts[kept]] += 1
    change[ends] -= 1
    chosen = np.cumsum(change[:-1], dtype=np.int8).view(bool)
    raw = np.where(words.inside, words.raw, np.uint8(0x20))[chosen]
    sizes = np.concatenate([[0], np.cumsum(ends - words.starts[kept])])
    offsets = sizes[np.searchsorted(kept, words.bounds)]
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(raw))
