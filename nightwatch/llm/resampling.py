"""Selection of documents that resemble a target by importance resampling.

Two generative models over hashed word n-grams, one of target texts and one
of all raw texts, give every document a log likelihood ratio.  Adding Gumbel
noise and keeping the largest values draws a sample without replacement in
proportion to the ratios.  The noise comes from a hash of the document id, so
a repeated run draws the same sample.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightwatch.llm.words import Words, column_bytes, hasher, slices, split_words, whole_windows, window_hashes
from nightwatch.session import store

FEATURES = 10_000
ORDERS = (1, 2)
# The target model is fitted on at most this many labelled documents.
MAX_TARGET_DOCUMENTS = 50_000
# A text's ratio counts in full up to this many n-grams; that of a longer text
# is scaled down to them, so that it is not drawn or dropped for its length.
COUNTED_GRAMS = 100
BINS = 4096


def _features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Row and hashed feature of every word n-gram."""
    hashes, rows, found = hasher(0)(words), [], []
    for n in ORDERS:
        at = np.flatnonzero(whole_windows(words.row, n))
        rows.append(words.row[at])
        found.append((window_hashes(hashes, n)[at] % np.uint64(FEATURES)).astype(np.int64))
    return np.concatenate(rows), np.concatenate(found)


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A task's feature counts in raw and in target texts."""
    raw, target = np.zeros(FEATURES, np.int64), np.zeros(FEATURES, np.int64)
    for batch in slices(batches, "text"):
        row, feature = _features(split_words(*column_bytes(batch.column("text"))))
        wanted = np.asarray(batch.column("target"))[row]
        raw += np.bincount(feature, minlength=FEATURES)
        target += np.bincount(feature[wanted], minlength=FEATURES)
    yield pa.RecordBatch.from_arrays([pa.array(x) for x in (np.arange(FEATURES), raw, target)], ["feature", "raw", "target"])


def _weigh(batches: Iterable[pa.RecordBatch], ratio: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Mean log ratio and number of every document's n-grams; the mean is null without words."""
    for batch in slices(batches, "text"):
        row, feature = _features(split_words(*column_bytes(batch.column("text"))))
        count = np.bincount(row, minlength=batch.num_rows)
        mean = np.bincount(row, ratio[feature], batch.num_rows) / np.maximum(count, 1)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(mean, mask=count == 0), pa.array(count)],
                                         ["doc_id", "log_ratio", "n_grams"])


def log_ratios(docs: DataFrame, targets: DataFrame) -> DataFrame:
    """``doc_id``, mean ``log_ratio`` of target to raw likelihood and ``n_grams`` for every row of ``docs``.

    Their product is the ratio of the whole text.

    ``targets`` lists the ``doc_id`` of known good documents, of which a
    bounded sample is used.  Every document counts in the raw model.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sample = targets.select(F.col("doc_id").cast("long").alias("doc_id")).distinct() \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_TARGET_DOCUMENTS).withColumn("target", F.lit(True))
    counts = texts.join(F.broadcast(sample), "doc_id", "left").select("text", F.coalesce("target", F.lit(False)).alias("target")) \
        .mapInArrow(_count, "feature long, raw long, target long") \
        .groupBy("feature").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).orderBy("feature").collect()
    raw, target = (np.array([r[c] for r in counts] or np.zeros(FEATURES), float) + 1 for c in ("raw", "target"))
    ratio = np.log(target / target.sum()) - np.log(raw / raw.sum())
    return texts.mapInArrow(lambda batches: _weigh(batches, ratio), "doc_id long, log_ratio double, n_grams long")


def largest(rows: DataFrame, column: str, count: int) -> DataFrame:
    """The ``count`` rows with the largest finite values, and any that tie with the last.

    The border is found by counting rows in ever narrower ranges of values,
    so the driver sees a fixed number of counts and no row is sorted.
    """
    low, high = rows.agg(F.min(column), F.max(column)).first()
    if low is None or count <= 0:
        return rows.limit(0)
    while low < high:
        width = (high - low) / BINS
        bins = F.least(F.floor((F.col(column) - low) / width), F.lit(BINS - 1))
        found = rows.where(F.col(column).between(low, high)).groupBy(bins.alias("bin")) \
            .agg(F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high")).collect()
        above = rows.where(F.col(column) > high).count()
        for b in sorted(found, key=lambda b: -b.bin):
            if above + b.n >= count or b.bin == min(f.bin for f in found):
                break
            above += b.n
        if (b.low, b.high) == (low, high):
            break
        low, high = b.low, b.high
        if above + b.n == count:
            break
    return rows.where(F.col(column) >= low)


def resample(docs: DataFrame, targets: DataFrame, share: float = 1.0, seed: int = 0) -> DataFrame:
    """Draw the given share of the documents that have words.

    Returns ``doc_id``, ``log_ratio``, ``n_grams`` and the ``draw`` it was selected by.
    Null texts and texts without words are never drawn; repeated rows are
    drawn together.
    """
    ratios = log_ratios(docs, targets).where("log_ratio is not null")
    uniform = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(2**52)) + 0.5) / float(2**52)
    drawn = store(ratios.withColumn("draw", F.col("log_ratio") * F.least("n_grams", F.lit(COUNTED_GRAMS)) - F.log(-F.log(uniform))), "draws")
    return largest(drawn, "draw", round(share * drawn.count()))


def training_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents drawn by their likeness to those labelled as good and harmless.

    As large a share is drawn as the labelled documents have good ones;
    without any label everything is.
    """
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    good = F.expr("quality = 1 and toxic = 0")
    share = labels.agg(F.avg(good.cast("double"))).first()[0]
    return resample(docs, labels.where(good), 1.0 if share is None else share)
