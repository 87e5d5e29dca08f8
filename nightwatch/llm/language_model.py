"""Scores of documents under an n-gram model of all other documents.

The model is stupid backoff: a word counts as often as it follows its context
elsewhere, divided by the context's own count; where that never happens, the
context is shortened at the price of a constant factor.  A document's own
n-grams are taken out of the counts, since it would otherwise predict itself.

Each slice of documents sends every distinct n-gram once, as a sorted list of
40-bit keys for each hash partition of the count table.  The partitions have
a fixed number of keys whatever the size of the corpus, so about one n-gram in
a million shares a key with another.  Each partition adds up its keys and
answers with the counts from all other slices; these are joined to the slice's
texts, where the scores are summed per document.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightwatch.llm.words import Words, column_bytes, hasher, slices, split_words, whole_windows, window_hashes
from nightwatch.session import store

ORDER = 3
BACKOFF = 0.4
SLICE_TEXT = 2 << 20
TEXT_PER_PARTITION = 6 << 20
KEY_BITS = 40

SLICES = "slice string, n_words long, docs array<long>, lengths binary, texts binary"


def _press(values: np.ndarray) -> bytes:
    """Compress whole numbers in the narrowest type, byte plane by byte plane."""
    kind = np.min_scalar_type(int(values.max()) if len(values) else 0)
    planes = values.astype(kind).view(np.uint8).reshape(-1, kind.itemsize).T
    return bytes([kind.itemsize]) + zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def _expand(raw: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(raw[1:]), np.uint8).reshape(raw[0], -1)
    return np.ascontiguousarray(planes.T).view(f"u{raw[0]}").ravel().astype(np.int64)


def _slice(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put documents into named slices of compressed text."""
    for batch in slices(batches, "text", SLICE_TEXT):
        data, offsets = column_bytes(batch.column("text"))
        words = split_words(data, offsets)
        row = [uuid.uuid4().hex, len(words.row), batch.column("row").to_pylist(), np.diff(offsets).tobytes(),
               zstandard.ZstdCompressor(level=3).compress(data.tobytes())]
        yield pa.RecordBatch.from_pylist([dict(zip(("slice", "n_words", "docs", "lengths", "texts"), row))],
                                         pa.schema([("slice", pa.string()), ("n_words", pa.int64()),
                                                    ("docs", pa.list_(pa.int64())), ("lengths", pa.binary()),
                                                    ("texts", pa.binary())]))


def _words(row: dict) -> Words:
    data = np.frombuffer(zstandard.ZstdDecompressor().decompress(row["texts"], max_output_size=1 << 31), np.uint8)
    return split_words(data, np.concatenate([[0], np.cumsum(np.frombuffer(row["lengths"], np.int64))]))


class _Grams:
    """Distinct n-grams of all orders in a slice, in the order of their partition and key."""

    def __init__(self, words: Words, order: int, partitions: int):
        hashes = hasher(0)(words)
        self.at = [np.flatnonzero(whole_windows(words.row, n)) for n in range(1, order + 1)]
        keys = np.concatenate([window_hashes(hashes, n)[at] for n, at in enumerate(self.at, 1)])
        part = keys % np.uint64(partitions)
        low = (keys // np.uint64(partitions)) & np.uint64((1 << KEY_BITS) - 1)
        full = (part << np.uint64(KEY_BITS)) | low
        self.full, self.which, self.count = np.unique(full, return_inverse=True, return_counts=True)
        self.part = (self.full >> np.uint64(KEY_BITS)).astype(np.int64)
        self.bounds = np.flatnonzero(np.diff(self.part, prepend=-1, append=-1))


def _send(batches: Iterable[pa.RecordBatch], order: int, partitions: int) -> Iterator[pa.RecordBatch]:
    """The keys and counts of each slice's n-grams for every partition of the count table."""
    for batch in batches:
        for row in batch.to_pylist():
            grams = _Grams(_words(row), order, partitions)
            low = (grams.full & np.uint64((1 << KEY_BITS) - 1)).astype(np.int64)
            cuts = list(zip(grams.bounds[:-1].tolist(), grams.bounds[1:].tolist()))
            yield pa.RecordBatch.from_arrays(
                [pa.array([int(grams.part[a]) for a, _ in cuts], pa.int64()), pa.array([row["slice"]] * len(cuts), pa.string()),
                 pa.array([_press(np.diff(low[a:b], prepend=0)) for a, b in cuts], pa.binary()),
                 pa.array([_press(grams.count[a:b]) for a, b in cuts], pa.binary())], ["part", "slice", "keys", "counts"])


def _answer(table: pa.Table) -> pa.Table:
    """How often each sent n-gram occurs in the other slices."""
    keys = [np.cumsum(_expand(k)) for k in table.column("keys").to_pylist()]
    counts = np.concatenate([_expand(c) for c in table.column("counts").to_pylist()])
    _, which = np.unique(np.concatenate(keys), return_inverse=True)
    others = np.bincount(which, counts).astype(np.int64)[which] - counts
    cuts = np.cumsum([len(k) for k in keys])[:-1]
    return pa.table({"slice": table.column("slice"), "part": table.column("part"),
                     "others": pa.array([_press(x) for x in np.split(others, cuts)], pa.binary())})


def _score(words: Words, grams: _Grams, others: np.ndarray, order: int, total: int) -> np.ndarray:
    """Sum of log scores of each row's words, by counts outside the row."""
    row = np.concatenate([words.row[at] for at in grams.at])
    _, own, repeats = np.unique(row * np.int64(len(grams.full)) + grams.which, return_inverse=True, return_counts=True)
    outside = (others + grams.count)[grams.which] - repeats[own]
    seen, first = [], 0
    for at in grams.at:
        counts = np.zeros(len(words.row), np.int64)
        counts[at] = outside[first:first + len(at)]
        seen.append(counts)
        first += len(at)
    rest = total - np.diff(words.row_bounds())[words.row]
    # A word seen nowhere else counts as seen once.
    score = np.log(np.maximum(seen[0], 1) / (rest + 1)) + (order - 1) * np.log(BACKOFF)
    for n in range(2, order + 1):
        ends = grams.at[n - 1] + n - 1
        together, context = seen[n - 1][grams.at[n - 1]], seen[n - 2][grams.at[n - 1]]
        known = together > 0
        score[ends[known]] = np.log(together[known] / context[known]) + (order - n) * np.log(BACKOFF)
    # At a text's start there is no longer context to give up.
    place = np.arange(len(words.row)) - words.row_bounds()[words.row]
    score -= np.maximum(order - 1 - place, 0) * np.log(BACKOFF)
    return np.bincount(words.row, score, words.rows)


def _finish(left: pa.Table, right: pa.Table, order: int, partitions: int, total: int) -> pa.Table:
    """Scores of a slice's documents from the answers of all partitions."""
    for row in left.to_pylist():
        words = _words(row)
        grams = _Grams(words, order, partitions)
        parts = np.asarray(right.column("part"))
        answers = right.column("others").to_pylist()
        others = np.concatenate([_expand(answers[k]) for k in np.argsort(parts)]) if answers else np.zeros(0, np.int64)
        return pa.table({"row": pa.array(row["docs"], pa.int64()), "n_words": np.diff(words.row_bounds()),
                         "log_score": _score(words, grams, others, order, total)})
    return pa.table({"row": pa.array([], pa.int64()), "n_words": pa.array([], pa.int64()), "log_score": pa.array([], pa.float64())})


def score_documents(docs: DataFrame, order: int = ORDER) -> DataFrame:
    """Log score of every document under the n-grams of all others.

    ``docs`` needs ``doc_id`` and ``text``.  Returns ``doc_id``, ``n_words``,
    ``log_score`` (natural logarithm, summed over the words) and
    ``mean_log_score``, which is null for texts without words.  Null texts
    have none.  Every row is a document of its own: copies predict each other, and
    rows without a ``doc_id`` are counted and scored like all others.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("row"), F.col("text").cast("string").alias("text"))
    cut = store(rows.mapInArrow(_slice, SLICES), "slices")
    size, total = cut.agg(F.sum(F.octet_length("texts")), F.sum("n_words")).first()
    partitions = 1 + 3 * (size or 0) // TEXT_PER_PARTITION
    total = total or 0
    sent = cut.mapInArrow(lambda b: _send(b, order, partitions), "part long, slice string, keys binary, counts binary")
    answers = sent.groupBy("part").applyInArrow(_answer, "slice string, part long, others binary")
    scored = cut.groupBy("slice").cogroup(answers.groupBy("slice")).applyInArrow(
        lambda left, right: _finish(left, right, order, partitions, total), "row long, n_words long, log_score double")
    return scored.select(F.col("row").alias("doc_id"), "n_words", "log_score",
                         F.when(F.col("n_words") > 0, F.col("log_score") / F.col("n_words")).alias("mean_log_score"))


def document_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language-model score of every document under trigrams of all the others."""
    return score_documents(spark.read.parquet(f"{source_dir}/documents.parquet"))
