"""Removal of passages that repeat an earlier document.

Every window of ``size`` consecutive words is compared with all windows of
the corpus.  Consecutive windows that share their minimiser (the smallest
hash among their short word runs) travel to that minimiser's bucket as one
packed string, so a word is sent about three times and not ``size`` times.
Equal windows have equal minimisers and meet in one bucket, where sorting
finds the smallest document of each.

Within a slice of documents only the smallest document of a window sends it;
the rest are settled on the spot.  A passage in a third of all documents thus
reaches its bucket once per slice.  Buckets are numbered by the measured
amount of text, so their size stays the same however large the corpus is.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightwatch.llm.words import (Words, column_bytes, expand, hasher, join_words, press, ranges, slices, split_words,
                                  whole_windows, window_hashes)

BUCKET_BYTES = 3 << 20
SHINGLE = 3
TEXT_LEVEL = 3


class _Collision(Exception):
    """Two different words or windows share a hash under the current seed."""


def _first_documents(words: Words, doc: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Whole windows, the smallest document holding each one's words, and the word hashes.

    Hashes only sort; equality is checked on the words' bytes, and a
    collision starts again with other hashes.
    """
    seed = 0
    while True:
        try:
            return _first_documents_seeded(words, doc, size, seed)
        except _Collision:
            seed += 1


def _first_documents_seeded(words, doc, size, seed):
    hashes = hasher(seed)(words)
    windows = np.flatnonzero(whole_windows(words.row, size))
    keys = window_hashes(hashes, size)[windows]
    owner = doc[words.row[windows]]
    order = np.lexsort((owner, keys))
    new = np.ones(len(order), bool)
    new[1:] = keys[order][1:] != keys[order][:-1]
    group = np.cumsum(new) - 1
    leader = np.empty(len(order), np.int64)
    leader[order] = order[np.flatnonzero(new)][group]
    repeat = np.flatnonzero(leader != np.arange(len(leader)))
    if len(repeat):
        _check_equal(words, hashes, windows[repeat], windows[leader[repeat]], size)
    return windows, owner[leader], hashes


def _check_equal(words: Words, hashes: np.ndarray, left: np.ndarray, right: np.ndarray, size: int) -> None:
    """Raise unless each left window has the same words as its right one."""
    touched = np.zeros(len(hashes), bool)
    for k in range(size):
        if (hashes[left + k] != hashes[right + k]).any():
            raise _Collision
        touched[left + k] = True
        touched[right + k] = True
    used = np.flatnonzero(touched)
    _, first, group = np.unique(hashes[used], return_index=True, return_inverse=True)
    twin = used[first][group]
    length = words.end[used] - words.start[used]
    if (length != words.end[twin] - words.start[twin]).any():
        raise _Collision
    if (words.data[ranges(words.start[used], length)] != words.data[ranges(words.start[twin], length)]).any():
        raise _Collision


def _sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """Smallest value of every run of ``size`` values."""
    span, low = 1, values
    while span * 2 <= size:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    return low if span == size else np.minimum(low[:len(low) - size + span], low[size - span:])


def _runs(breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last element of each run, given where a new run begins."""
    first = np.flatnonzero(breaks)
    return first, np.append(first[1:], len(breaks)) - 1


PACKED = "bucket long, texts binary, lengths binary, docs binary, places binary, settled binary"
SPANS = "doc_id long, first long, last long"


def _pack(batches: Iterable[pa.RecordBatch], size: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """Send each slice's distinct windows to their buckets as packed runs of words."""
    packer = zstandard.ZstdCompressor(level=TEXT_LEVEL)
    shingle = min(SHINGLE, size)
    for batch in slices(batches, "text"):
        doc = np.asarray(batch.column("doc_id")).astype(np.int64)
        words = split_words(*column_bytes(batch.column("text")))
        place = np.arange(len(words.row)) - words.row_bounds()[words.row]
        windows, smallest, _ = _first_documents(words, doc, size)
        if not len(windows):
            continue
        owner = doc[words.row[windows]]
        gone = windows[smallest < owner]
        settled = _spans(gone, words.row, doc, place, size)
        sent = windows[smallest == owner]
        # Buckets must agree between tasks, so the minimiser always uses the first hash.
        low = _sliding_min(window_hashes(hasher(0)(words), shingle), size - shingle + 1)[sent]
        breaks = np.ones(len(sent), bool)
        breaks[1:] = (low[1:] != low[:-1]) | (np.diff(sent) != 1) | (np.diff(words.row[sent]) != 0)
        first, last = _runs(breaks)
        bucket = (low[first] % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        begin, end = words.start[sent[first]][order], words.end[sent[last] + size - 1][order]
        who, where = doc[words.row[sent[first]]][order], place[sent[first]][order]
        raw = words.data.tobytes()
        head, tail = _runs(np.diff(bucket[order], prepend=-1) != 0)
        rows = []
        for a, b in zip(head.tolist(), (tail + 1).tolist()):
            texts = b"".join([raw[s:e] for s, e in zip(begin[a:b].tolist(), end[a:b].tolist())])
            rows.append((int(bucket[order[a]]), packer.compress(texts), press(end[a:b] - begin[a:b]), press(who[a:b]),
                         press(where[a:b]), b"" if rows else press(settled.ravel())))
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64(), *[pa.binary()] * 5])],
            ["bucket", "texts", "lengths", "docs", "places", "settled"])


def _spans(gone: np.ndarray, row: np.ndarray, doc: np.ndarray, place: np.ndarray, size: int) -> np.ndarray:
    """Word ranges covered by neighbouring repeated windows, as (document, first word, last word)."""
    if not len(gone):
        return np.zeros((0, 3), np.int64)
    breaks = np.ones(len(gone), bool)
    breaks[1:] = (np.diff(gone) > size) | (np.diff(row[gone]) != 0)
    first, last = _runs(breaks)
    return np.stack([doc[row[gone[first]]], place[gone[first]], place[gone[last]] + size - 1], axis=1)


def _judge(table: pa.Table, size: int) -> pa.Table:
    """Ranges of words in one bucket whose windows also start in a smaller document."""
    unpacker = zstandard.ZstdDecompressor()
    columns = {c: table.column(c).to_pylist() for c in table.column_names}
    doc, begin, lengths = (np.concatenate([expand(x) for x in columns[c]]) for c in ("docs", "places", "lengths"))
    data = np.frombuffer(b"".join([unpacker.decompress(x) for x in columns["texts"]]), np.uint8)
    spans = [expand(x).reshape(-1, 3) for x in columns["settled"] if x]
    words = split_words(data, np.concatenate([[0], np.cumsum(lengths)]))
    place = np.arange(len(words.row)) - words.row_bounds()[words.row] + begin[words.row]
    windows, smallest, _ = _first_documents(words, doc, size)
    gone = windows[smallest < doc[words.row[windows]]]
    spans.append(_spans(gone, words.row, doc, place, size))
    return pa.table(dict(zip(("doc_id", "first", "last"), np.concatenate(spans).T)))


def _strip(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the words outside the repeated ranges with single spaces."""
    for batch in slices(batches, "text"):
        words = split_words(*column_bytes(batch.column("text")))
        bounds = words.row_bounds()
        spans = batch.column("spans")
        filled = spans.fill_null([]) if spans.null_count else spans
        owner, flat = np.asarray(pc.list_parent_indices(filled)), filled.flatten()
        change = np.zeros(len(words.row) + 1, np.int64)
        limit = bounds[1:][owner]
        np.add.at(change, np.minimum(bounds[:-1][owner] + np.asarray(flat.field("first")), limit), 1)
        np.add.at(change, np.minimum(bounds[:-1][owner] + np.asarray(flat.field("last")) + 1, limit), -1)
        kept = np.cumsum(change[:-1]) == 0
        raw, begin, end = join_words(words, kept)
        cut = np.searchsorted(words.row[kept], np.arange(words.rows + 1))
        texts = [raw[begin[a]:end[b - 1]] if b > a else b"" for a, b in zip(cut[:-1].tolist(), cut[1:].tolist())]
        total = np.diff(bounds)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(total), pa.array(total - np.diff(cut)), pa.array(texts, pa.binary()).cast("string")],
            ["doc_id", "n_words", "n_removed", "kept_text"])


def remove_repeated_passages(docs: DataFrame, size: int = 13) -> DataFrame:
    """Remove each word covered by a window that also starts in a document with a smaller id.

    ``docs`` needs ``doc_id`` (whole number) and ``text``; other columns are
    ignored.  Returns one row per input row: ``doc_id``, ``n_words``,
    ``n_removed`` and ``kept_text`` (remaining words joined by one space).
    Windows are judged on the input, not on what is left.  A null text has no
    words.  A row with a null ``doc_id`` is kept whole and removes nothing.
    Rows that repeat a ``doc_id`` count as one document and must have one text.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + 3 * total // BUCKET_BYTES
    packed = texts.where("doc_id is not null and text is not null") \
        .mapInArrow(lambda batches: _pack(batches, size, buckets), PACKED)
    spans = packed.groupBy("bucket").applyInArrow(lambda table: _judge(table, size), SPANS)
    by_doc = spans.groupBy("doc_id").agg(F.collect_set(F.struct("first", "last")).alias("spans"))
    return texts.join(by_doc, "doc_id", "left") \
        .mapInArrow(_strip, "doc_id long, n_words long, n_removed long, kept_text string")


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Word counts and a digest of what remains of every document without repeated 13-word passages."""
    stripped = remove_repeated_passages(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return stripped.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
