"""SimHash fingerprints of documents and exact search for those a few bits apart.

The search follows the general pigeonhole principle: if the 64 bits are cut
into m parts with error limits that add up to the distance minus m plus 1,
two fingerprints within the distance agree in some part up to its limit.
Bits that go together share a part, and the limits are those with the fewest
expected candidates and probes, estimated from statistics of all
fingerprints.  Every candidate is verified on all 64 bits.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightwatch.llm.words import column_bytes, join_words, slices, split_words
from nightwatch.operators.components import connected_components
from nightwatch.session import store

BITS = 64
SHINGLE_SEED = 42
HASHES_AT_ONCE = 1 << 18
# A part's value shared by more fingerprints than this is not paired up but
# searched through common neighbours, whose number is linear in the group.
CROWDED = 64

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _fingerprints(batches: Iterable[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    """Majority vote of the shingle hashes' bits for every text."""
    for batch in slices(batches, "text"):
        data, offsets = column_bytes(batch.column("text"))
        words = split_words(_LOWER[data], offsets)
        bounds = words.row_bounds()
        raw, start, end = join_words(words)
        total = np.diff(bounds)
        count = np.where(total > 0, np.maximum(total - shingle + 1, 1), 0)
        row = np.repeat(np.arange(words.rows), count)
        first = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count) + bounds[row]
        last = np.minimum(first + shingle, bounds[row + 1]) - 1
        votes = np.zeros((words.rows, BITS), np.int64)
        for k in range(0, len(row), HASHES_AT_ONCE):
            part = slice(k, k + HASHES_AT_ONCE)
            hashes = np.array([xxhash.xxh64_intdigest(raw[a:b], SHINGLE_SEED)
                               for a, b in zip(start[first[part]].tolist(), end[last[part]].tolist())], ">u8")
            bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, BITS)
            heads = np.flatnonzero(np.diff(row[part], prepend=-1))
            votes[row[part][heads]] += np.add.reduceat(bits, heads, axis=0, dtype=np.int32)
        marks = np.packbits(2 * votes > count[:, None], axis=1).view(">i8").astype(np.int64).ravel()
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(marks)], ["doc_id", "fingerprint"])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and 64-bit ``fingerprint`` of every row.

    ASCII letters are lower-cased; a text with fewer words than a shingle is
    one shingle, and a null text or one without words has fingerprint zero.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")) \
        .mapInArrow(lambda batches: _fingerprints(batches, shingle), "doc_id long, fingerprint long")


def _bit_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many of a task's fingerprints have each pair of bits set."""
    total = np.zeros((BITS, BITS), np.int64)
    for batch in batches:
        marks = np.asarray(batch.column("fingerprint")).astype(">i8")
        bits = np.unpackbits(marks.view(np.uint8)).reshape(-1, BITS)[:, ::-1].astype(np.float32)
        total += (bits.T @ bits).astype(np.int64)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(BITS * BITS)), pa.array(total.ravel())], ["pair", "n"])


def group_bits(both: np.ndarray, n: int, parts: int) -> list[list[int]]:
    """Cut the bits into parts of equal size, each grown from a free bit by the most correlated ones."""
    share = np.diag(both) / n
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    related = np.abs(both / n - np.outer(share, share)) / np.outer(spread, spread)
    free, out = set(range(BITS)), []
    for k in range(parts):
        group = [min(free)]
        free -= {group[0]}
        while len(group) < (BITS * (k + 1)) // parts - (BITS * k) // parts:
            group.append(max(sorted(free), key=lambda b: related[b, group].sum()))
            free -= {group[-1]}
        out.append(group)
    return out


def agreement(both: np.ndarray, n: int, group: list[int], most: int) -> list[float]:
    """Estimated share of fingerprint pairs that differ in at most 0, 1, .. ``most`` bits of a part.

    The mean and variance of the number of differing bits are those of all
    pairs; a beta-binomial distribution with the same two moments gives the tail.
    """
    x11 = both[np.ix_(group, group)] / n
    share = np.diag(x11)
    x10, x01 = share[:, None] - x11, share[None, :] - x11
    differ = 2 * (x11 * (1 - x11 - x10 - x01) + x10 * x01)
    mean, width = np.trace(differ), len(group)
    p = min(max(mean / width, 1e-9), 1 - 1e-9)
    variance = max(differ.sum() - mean**2, 0)
    rho = min(max((variance / (width * p * (1 - p)) - 1) / max(width - 1, 1), 1e-6), 1 - 1e-6)
    a, b = p * (1 / rho - 1), (1 - p) * (1 / rho - 1)
    beta = lambda x, y: math.lgamma(x) + math.lgamma(y) - math.lgamma(x + y)
    mass = [math.comb(width, k) * math.exp(beta(k + a, width - k + b) - beta(a, b)) for k in range(most + 1)]
    return np.cumsum(mass).tolist()


def allocate(both: np.ndarray, n: int, distance: int) -> list[tuple[list[int], int]]:
    """Parts of the bits and the error limit of each, cheapest over all numbers of parts.

    Dynamic programming over the parts: the cost of a limit is the expected
    number of candidates plus the number of probes; limit -1 leaves a part out.
    """
    best = (math.inf, [])
    for parts in range(1, distance + 3):
        groups = group_bits(both, n, parts)
        plans = {0: (0.0, [])}
        for group in groups:
            near = agreement(both, n, group, distance)
            costs = {-1: 0.0} | {t: n * n * near[t] / 2 + n * sum(math.comb(len(group), k) for k in range(t + 1))
                                 for t in range(distance + 1)}
            grown: dict[int, tuple[float, list]] = {}
            for spent, (cost, limits) in plans.items():
                for limit, extra in costs.items():
                    key = spent + limit
                    if key not in grown or cost + extra < grown[key][0]:
                        grown[key] = (cost + extra, [*limits, limit])
            plans = grown
        cost, limits = plans.get(distance - parts + 1, best)
        if cost < best[0]:
            best = (cost, [(g, t) for g, t in zip(groups, limits) if t >= 0])
    return best[1]


def _signed(bits: Iterable[int]) -> int:
    value = sum(1 << b for b in bits)
    return value - 2**64 if value >= 2**63 else value


def _flips(bits: list[int], most: int) -> list[int]:
    return [_signed(c) for k in range(most + 1) for c in combinations(bits, k)]


def near_pairs(marks: DataFrame, distance: int) -> DataFrame:
    """Pairs ``u``, ``v`` of ids whose distinct fingerprints are linked.

    ``marks`` has one row per distinct ``fingerprint`` with an ``id``.  The
    pairs connect exactly the fingerprints that chains of pairs within
    ``distance`` bits connect; inside crowded groups not every pair is listed.
    """
    stats = marks.select("fingerprint").mapInArrow(_bit_pairs, "pair long, n long") \
        .groupBy("pair").agg(F.sum("n").alias("n")).orderBy("pair").collect()
    both = np.array([r.n for r in stats], np.int64).reshape(BITS, BITS) if stats else np.zeros((BITS, BITS))
    plan = allocate(both, max(marks.count(), 1), distance)

    def keyed(limited: bool) -> DataFrame:
        """A row for each part and value: the own one, or all within the part's limit."""
        keys = [F.struct(F.lit(k).alias("part"), F.col("fingerprint").bitwiseAND(F.lit(_signed(bits)))
                         .bitwiseXOR(F.lit(flip)).alias("value"))
                for k, (bits, limit) in enumerate(plan) for flip in _flips(bits, limit if limited else 0)]
        return marks.select("id", "fingerprint", F.explode(F.array(*keys)).alias("k")) \
            .select("id", "fingerprint", "k.part", "k.value")

    own, probes = keyed(False), keyed(True)
    crowded = store(own.groupBy("part", "value").count().where(F.col("count") > CROWDED).drop("count"), "crowded")
    links = []
    if not crowded.isEmpty():
        packed = probes.join(crowded, ["part", "value"], "left_semi").select("id", "fingerprint").distinct()
        links.append(_common_neighbours(packed, distance))
        own = own.join(crowded, ["part", "value"], "left_anti")
    a, b = own.alias("a"), probes.alias("b")
    verified = F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))) <= distance
    links.append(a.join(b, (F.col("a.part") == F.col("b.part")) & (F.col("a.value") == F.col("b.value"))
                        & (F.col("a.id") > F.col("b.id")) & verified)
                 .select(F.col("a.id").alias("u"), F.col("b.id").alias("v")))
    return links[0] if len(links) == 1 else links[0].unionByName(links[1])


def _common_neighbours(marks: DataFrame, distance: int) -> DataFrame:
    """Links through a value that lies between two fingerprints.

    Two fingerprints are within the distance exactly if some value is at most
    half of it (rounded down) from one and the rest from the other.  The
    fingerprints around one value are few, so each links to the smallest
    near one, and the number of links stays linear in the group.
    """
    half = distance // 2
    near, rest = _flips(list(range(BITS)), half), _flips(list(range(BITS)), distance - half)
    flips = [F.struct(F.lit(f).alias("flip"), F.lit(k < len(near)).alias("near")) for k, f in enumerate(rest)]
    around = marks.select("id", F.col("fingerprint"), F.explode(F.array(*flips)).alias("f")) \
        .select("id", F.col("fingerprint").bitwiseXOR(F.col("f.flip")).alias("value"), "f.near")
    return around.groupBy("value").agg(F.min(F.when(F.col("near"), F.col("id"))).alias("v"),
                                       F.collect_list("id").alias("ids")) \
        .where("v is not null and size(ids) > 1").select(F.explode("ids").alias("u"), "v").where("u != v").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """Fingerprint and duplicate group of every document.

    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest ``doc_id`` that chains of fingerprints at
    most ``distance`` bits apart reach.  Equal fingerprints are handled once,
    however many documents share them.  Texts without words have fingerprint
    zero and are linked like any other.  A row with a null ``doc_id`` takes
    part in no group unless one with an id shares its fingerprint.
    """
    prints = store(fingerprints(docs, shingle), "fingerprints")
    marks = store(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id")).where("id is not null"), "marks")
    groups = connected_components(marks.select("id"), near_pairs(marks, distance), "id")
    named = store(marks.join(groups, "id").select("fingerprint", F.col("component").alias("component_id")), "groups")
    return prints.join(named, "fingerprint", "left") \
        .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def simhash_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return near_duplicates(spark.read.parquet(f"{source_dir}/documents.parquet"))
