"""Benchmark texts that documents repeat, also in pieces and in another order.

Documents and benchmark items are compared by greedy string tiling: the
longest stretch of words that both still have unmarked is marked first, then
the next, until none of the least length is left.  Rolling (Karp-Rabin)
hashes of that least length find where the two can match at all.  An item
counts as leaked if the tiles cover most of it.  Phrases that many items share
are no reason to compare: a document must also repeat a rarer part of the item.

The benchmark is a query set: it goes to all tasks in blocks of bounded size,
and documents pass through without a shuffle.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nightwatch.llm.words import Words, column_bytes, hasher, ranges, slices, split_words, whole_windows, window_hashes

TILE_WORDS = 5
MIN_COVERAGE = 0.5
BLOCK_BYTES = 32 << 20

# Letters keep their lower case; ASCII punctuation separates words.
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[65:91] += 32
_PLAIN[[c for c in range(33, 127) if not chr(c).isalnum()]] = 32

LEAKS = T.ArrayType(T.StructType([T.StructField("item_id", T.LongType()), T.StructField("coverage", T.DoubleType())]))


def _plain_words(texts: pa.Array) -> Words:
    data, offsets = column_bytes(texts)
    return split_words(_PLAIN[data], offsets)


class Benchmark:
    """Rolling hashes of a block of items, and the rarest of them to look items up by."""

    def __init__(self, item_ids: list[int], texts: pa.Array, size: int, least: float):
        words = _plain_words(texts)
        at = np.flatnonzero(whole_windows(words.row, size))
        self.ids, self.size, self.least = item_ids, size, least
        self.lengths = np.diff(words.row_bounds())
        self.keys, item = window_hashes(hasher(0)(words), size)[at], words.row[at]
        self.place = at - words.row_bounds()[item]
        self.first = np.searchsorted(item, np.arange(words.rows + 1))
        rare = np.flatnonzero(self._rare(item))
        rare = rare[np.argsort(self.keys[rare], kind="stable")]
        self.probes, self.probed = self.keys[rare], item[rare]
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.probes & np.uint64((1 << 20) - 1)] = True

    def _rare(self, item: np.ndarray) -> np.ndarray:
        """Windows of which a document must hold at least one to cover enough of their item.

        The most frequent windows are left out as long as all of them together
        cover too little of the item to make it a leak.
        """
        _, which, counts = np.unique(self.keys, return_inverse=True, return_counts=True)
        often, rare = counts[which], np.ones(len(item), bool)
        for level in 2 ** np.arange(int(often.max(initial=1)).bit_length()):
            common = np.flatnonzero(often > level)
            reach = np.full(len(common), self.size)
            same = np.flatnonzero(np.diff(item[common]) == 0)
            reach[same] = np.minimum(np.diff(self.place[common])[same], self.size)
            covered = np.bincount(item[common], reach, len(self.lengths))
            rare[common[(covered < self.least * self.lengths)[item[common]]]] = False
        return rare

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Positions in ``keys`` that are a rare window of some item."""
        at = np.flatnonzero(self.maybe[keys & np.uint64((1 << 20) - 1)])
        return at[np.searchsorted(self.probes, keys[at], side="right") > np.searchsorted(self.probes, keys[at])]

    def candidates(self, keys: np.ndarray) -> np.ndarray:
        """Items that have one of these rare windows."""
        low, high = np.searchsorted(self.probes, keys), np.searchsorted(self.probes, keys, side="right")
        return np.unique(self.probed[ranges(low, high - low)])


def tile(item: np.ndarray, doc: np.ndarray, length: int, size: int) -> int:
    """Words of an item that greedy tiles cover, given all pairs of equal windows of ``size`` words.

    ``item`` and ``doc`` hold the windows' positions; ``length`` is the item's
    number of words.  Of equally long matches the first in the item wins.
    """
    order = np.lexsort((item, doc - item))
    item, doc = item[order], doc[order]
    new = np.ones(len(item), bool)
    new[1:] = (np.diff(doc - item) != 0) | (np.diff(item) != 1)
    first = np.flatnonzero(new)
    run = np.diff(np.append(first, len(item))) + size - 1
    open_matches = [(-n, i, j) for n, i, j in zip(run.tolist(), item[first].tolist(), doc[first].tolist())]
    heapq.heapify(open_matches)
    in_item, in_doc = np.zeros(length, bool), np.zeros(int(doc.max()) + size, bool)
    base = int(doc.min())
    in_doc = in_doc[base:]
    while open_matches:
        n, i, j = heapq.heappop(open_matches)
        taken = in_item[i:i - n] | in_doc[j - base:j - base - n]
        if not taken.any():
            in_item[i:i - n] = True
            in_doc[j - base:j - base - n] = True
            continue
        edges = np.flatnonzero(np.diff(np.concatenate([[True], taken, [True]]))).reshape(-1, 2)
        for a, b in edges.tolist():
            if b - a >= size:
                heapq.heappush(open_matches, (a - b, i + a, j + a))
    return int(in_item.sum())


def _leaks(words: Words, bench: Benchmark) -> list[list[dict]]:
    """Items that each row repeats, with the share of their words covered."""
    out: list[list[dict]] = [[] for _ in range(words.rows)]
    keys, bounds = window_hashes(hasher(0)(words), bench.size), words.row_bounds()
    found = bench.find(keys)
    found = found[whole_windows(words.row, bench.size)[found]]
    heads = np.flatnonzero(np.diff(words.row[found], prepend=-1))
    for at in np.split(found, heads[1:]) if len(found) else []:
        row = words.row[at[0]]
        own = keys[bounds[row]:bounds[row + 1] - bench.size + 1]
        order = np.argsort(own, kind="stable")
        own = own[order]
        for k in bench.candidates(np.unique(keys[at])).tolist():
            windows, place = (x[bench.first[k]:bench.first[k + 1]] for x in (bench.keys, bench.place))
            low = np.searchsorted(own, windows)
            times = np.searchsorted(own, windows, side="right") - low
            # Tiles cannot cover more than the shared windows do.
            reach = bench.size + int(np.minimum(np.diff(place[times > 0]), bench.size).sum())
            length = int(bench.lengths[k])
            if reach >= bench.least * length:
                covered = tile(np.repeat(place, times), order[ranges(low, times)], length, bench.size)
                if covered >= bench.least * length:
                    out[row].append({"item_id": bench.ids[k], "coverage": covered / length})
    return out


def mark_leaks(docs: DataFrame, items: DataFrame, size: int = TILE_WORDS, least: float = MIN_COVERAGE) -> DataFrame:
    """The rows of ``docs`` as struct ``document``, each with its ``leaks``.

    ``docs`` needs ``text``; ``items`` needs ``item_id`` and ``text``.
    ``leaks`` lists the items of which tiles of at least ``size`` words cover
    the share ``least``.  Case and ASCII punctuation are ignored.  Null texts
    have no words; an item shorter than a tile is never found.
    """
    spark = docs.sparkSession
    items = items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")) \
        .where("text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + total // BLOCK_BYTES
    out = docs.select(F.struct("*").alias("document"), F.col("text").cast("string").alias("text"),
                      F.array().cast(LEAKS).alias("leaks"))
    schema = out.schema
    for k in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).orderBy("item_id", "text").collect()
        sent = spark.sparkContext.broadcast(Benchmark([r.item_id for r in rows], pa.array([r.text for r in rows], pa.string()), size, least))
        out = out.mapInArrow(_marker(sent), schema)
    return out.drop("text")


def _marker(sent):
    def mark(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = _leaks(_plain_words(batch.column("text")), sent.value)
            leaks = batch.column("leaks")
            if any(found):
                leaks = pa.array([a + b for a, b in zip(leaks.to_pylist(), found)], leaks.type)
            yield pa.RecordBatch.from_arrays([batch.column("document"), batch.column("text"), leaks], schema=batch.schema)
    return mark


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that repeat most of a benchmark item, with the share of it that they cover."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    marked = mark_leaks(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))
    return marked.select("document.doc_id", F.inline("leaks"))
