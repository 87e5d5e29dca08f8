"""Words of Arrow text columns as flat numpy arrays.

A word is a run of bytes outside space and \\x09-\\x0D.  These are single
bytes in UTF-8, so texts are cut without decoding them.  Work goes through
slices of bounded text size, whatever the size of an Arrow batch; a single
text larger than the bound is a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SLICE_BYTES = 2 << 20

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[32, 9, 10, 11, 12, 13]] = True


@dataclass
class Words:
    """Words of a slice of texts: byte range and row of each, over the joined bytes."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    rows: int

    def row_bounds(self) -> np.ndarray:
        """Index of each row's first word, and the total at the end."""
        return np.searchsorted(self.row, np.arange(self.rows + 1))


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Joined bytes of a string column and the offset of each row; nulls are empty."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    joined = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data is not None else np.zeros(0, np.uint8)
    return joined, at - at[0]


def split_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Cut joined texts into words; no word crosses a text's end."""
    inside = ~_IS_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.zeros(len(data), bool)
    before[1:] = inside[:-1]
    start = np.flatnonzero(inside & (~before | edge[:-1]))
    after = np.zeros(len(data), bool)
    after[:-1] = inside[1:]
    end = np.flatnonzero(inside & (~after | edge[1:])) + 1
    row = np.searchsorted(offsets, start, side="right") - 1
    return Words(data, start, end, row, len(offsets) - 1)


def slices(batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each slice holds at most ``limit`` bytes of text, or one row."""
    for batch in batches:
        yield from cut_batch(batch, np.asarray(pc.binary_length(batch.column(column)).fill_null(0)), limit)


def cut_batch(batch: pa.RecordBatch, sizes: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch where the running total of its rows' sizes passes a multiple of the limit."""
    if len(sizes):
        sizes = sizes.astype(np.int64)
        part = (np.cumsum(sizes) - 1) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(sizes)]
        for low, high in zip(cuts, cuts[1:]):
            if high > low:
                yield batch.slice(low, high - low)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordHasher:
    """64-bit polynomial hashes of words, computed for all words of a slice at once."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.codes = rng.integers(1, 2**64 - 1, 256, np.uint64)
        self.base = int(rng.integers(2**61, 2**62)) * 8 + 3
        self.powers = self.inverses = np.zeros(0, np.uint64)

    def _grow(self, size: int) -> None:
        if len(self.powers) < size:
            size = max(size, 2 * len(self.powers), 1 << 16)
            inverse = pow(self.base % 2**64, -1, 2**64)
            self.powers = np.cumprod(np.full(size, self.base % 2**64, np.uint64))
            self.inverses = np.cumprod(np.full(size, inverse, np.uint64))

    def __call__(self, words: Words) -> np.ndarray:
        self._grow(len(words.data) + 1)
        sums = np.zeros(len(words.data) + 1, np.uint64)
        np.cumsum(self.codes[words.data] * self.powers[:len(words.data)], out=sums[1:])
        return mix((sums[words.end] - sums[words.start]) * self.inverses[words.start])


@cache
def hasher(seed: int) -> WordHasher:
    """One hasher per seed and process, so its tables are built once."""
    return WordHasher(seed)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Order-dependent hash of each run of ``size`` values; rows are not told apart."""
    count = max(0, len(hashes) - size + 1)
    total = np.zeros(count, np.uint64)
    factor = 1
    for k in range(size):
        factor = factor * 0x9E3779B97F4A7C15 % 2**64
        total += hashes[k:k + count] * np.uint64(factor)
    return mix(total)


def whole_windows(row: np.ndarray, size: int) -> np.ndarray:
    """Which runs of ``size`` words lie within one row."""
    count = max(0, len(row) - size + 1)
    return row[:count] == row[size - 1:size - 1 + count]


def ranges(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The joined index ranges start..start+length of every element."""
    total = int(length.sum())
    first = np.cumsum(length) - length
    return np.arange(total) + np.repeat(start - first, length)


def join_words(words: Words, kept: np.ndarray | None = None) -> tuple[bytes, np.ndarray, np.ndarray]:
    """The (kept) words, each followed by one space, and where each begins and ends."""
    first, last = (words.start, words.end) if kept is None else (words.start[kept], words.end[kept])
    stop = np.cumsum(last - first + 1)
    out = np.full(int(stop[-1]) if len(stop) else 0, 32, np.uint8)
    begin = stop - (last - first + 1)
    out[ranges(begin, last - first)] = words.data[ranges(first, last - first)]
    return out.tobytes(), begin, stop - 1


def press(values: np.ndarray, level: int = 3) -> bytes:
    """Compress whole numbers as differences, byte plane by byte plane."""
    planes = np.diff(values.astype(np.int64), prepend=0).view(np.uint8).reshape(-1, 8).T
    return zstandard.ZstdCompressor(level=level).compress(planes.tobytes())


def expand(raw: bytes) -> np.ndarray:
    """The numbers that ``press`` compressed."""
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(raw), np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.int64).ravel())
