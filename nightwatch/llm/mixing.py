"""Interleaving of document sources in target proportions.

Every source is a stream of equal blocks of documents.  As in Pfair
scheduling, block j of a source with weight w may not start before slot
j / w and has to be placed by slot (j + 1) / w.  Serving the earliest
deadline among the released blocks keeps every source less than one block
away from its target at any point of the mixture.

Weights are whole-numbered shares, so the schedule repeats exactly after as
many slots as they add up to, and no deviation builds up from one period to
the next.  The driver works out one period, whatever the number of documents;
all else is arithmetic on each document's rank within its source.
"""

from __future__ import annotations

import heapq
import math
from fractions import Fraction
from numbers import Real

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_DOCUMENTS = 16
# Weights are proportional to size to this power, which lifts small sources.
SIZE_POWER = 0.7
# Slots after which the schedule repeats at the latest.
MAX_PERIOD = 1 << 18
# Slots in which sources without given weights have their turns.
DEFAULT_PERIOD = 1 << 14
MAX_SOURCES = 100_000
ROWS_PER_GROUP = 4_000


def shares_of(weights: dict[str, Real]) -> dict[str, int]:
    """The smallest whole numbers in the same proportions as ``weights``.

    Weights count as written: 0.1 is a tenth.  An error tells if no whole
    numbers that add up to at most ``MAX_PERIOD`` have these proportions.
    """
    exact = {s: w if isinstance(w, Fraction) else Fraction(str(w)) for s, w in weights.items()}
    if any(w <= 0 for w in exact.values()):
        raise ValueError("weights must be positive")
    whole = math.lcm(*(w.denominator for w in exact.values()))
    shares = {s: int(w * whole) for s, w in exact.items()}
    common = math.gcd(*shares.values())
    if sum(shares.values()) > MAX_PERIOD * common:
        raise ValueError(f"weights need a schedule of more than {MAX_PERIOD} slots; give them with fewer digits")
    return {s: n // common for s, n in shares.items()}


def weights_by_size(sizes: dict[str, int]) -> dict[str, int]:
    """Whole-numbered weights in proportion to a power of the sources' sizes, at least one."""
    powers = {s: float(n) ** SIZE_POWER for s, n in sizes.items()}
    total = sum(powers.values())
    return {s: max(1, round(DEFAULT_PERIOD * p / total)) for s, p in powers.items()}


def one_period(shares: dict[str, int]) -> dict[str, list[int]]:
    """Slots of each source's blocks in one period, by earliest deadline among released blocks."""
    period = sum(shares.values())
    waiting = [(0, s, 0) for s in shares]
    heapq.heapify(waiting)
    ready: list[tuple[int, str, int]] = []
    slots: dict[str, list[int]] = {s: [] for s in shares}
    for slot in range(period):
        while waiting and waiting[0][0] <= slot:
            _, s, j = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(j + 1) * period // shares[s]), s, j))
        _, s, j = heapq.heappop(ready)
        slots[s].append(slot)
        if j + 1 < shares[s]:
            heapq.heappush(waiting, ((j + 1) * period // shares[s], s, j + 1))
    return slots


def _ranked(docs: DataFrame, seed: int, rows: int) -> DataFrame:
    """Add ``rank``: a shuffled running number within each source.

    Documents are numbered within hash groups of bounded size, and each group
    starts where the ones before it end; a large source is thus spread over
    many tasks.
    """
    docs = docs.withColumn("mix_key", F.xxhash64("document.doc_id", F.lit(seed))) \
        .withColumn("mix_group", F.pmod("mix_key", F.lit(1 + rows // ROWS_PER_GROUP)))
    before = Window.partitionBy("mix_source").orderBy("mix_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = docs.groupBy("mix_source", "mix_group").agg(F.count("*").alias("n")) \
        .select("mix_source", "mix_group", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("mix_source", "mix_group").orderBy("mix_key", "document.doc_id")
    return docs.withColumn("number", F.row_number().over(within) - 1).join(starts, ["mix_source", "mix_group"]) \
        .select("document", "mix_source", (F.col("start") + F.col("number")).alias("rank"))


def mix_sources(docs: DataFrame, weights: dict[str, Real] | None = None, block: int = BLOCK_DOCUMENTS,
                seed: int = 0) -> DataFrame:
    """Place every document of ``docs`` in a mixture of its sources.

    ``docs`` needs ``doc_id`` and ``source``.  Returns the input row as struct
    ``document``, the number of its ``pass`` through the source, the ``slot``
    of its block and its ``position`` in the mixture.  The mixture ends when
    every document has appeared; sources that run out sooner begin another
    pass.  ``weights`` must name every source (see ``shares_of``); by default
    they follow from the sizes.  Null and empty sources are one unnamed source.
    """
    spark = docs.sparkSession
    docs = docs.select(F.struct("*").alias("document")) \
        .withColumn("mix_source", F.coalesce(F.col("document.source").cast("string"), F.lit("")))
    sizes = {r.mix_source: r.n for r in docs.groupBy("mix_source").agg(F.count("*").alias("n"))
             .limit(MAX_SOURCES + 1).collect()}
    if len(sizes) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources; put small ones together first")
    weights = weights_by_size(sizes) if weights is None else {s: weights[s] for s in sizes}
    shares = shares_of(weights) if weights else {}
    slots, period = one_period(shares), sum(shares.values())
    blocks = {s: -(-n // block) for s, n in sizes.items()}
    # The mixture ends after the last block that has not appeared before.
    length = max([(b - 1) // shares[s] * period + slots[s][(b - 1) % shares[s]] + 1 for s, b in blocks.items()],
                 default=0)
    plans = [(s, blocks[s], shares[s], length // period * shares[s] + sum(x < length % period for x in slots[s]),
              slots[s]) for s in sizes]
    # At most MAX_SOURCES rows with MAX_PERIOD slots in all.
    plan = spark.createDataFrame(plans, "mix_source string, blocks long, share long, placed long, slots array<int>")
    turn = F.col("pass") * F.col("blocks") + F.col("block")
    return _ranked(docs, seed, sum(sizes.values())).join(F.broadcast(plan), "mix_source") \
        .withColumn("block", F.expr(f"rank div {block}")) \
        .withColumn("pass", F.explode(F.sequence(F.lit(0).cast("long"), F.expr("(placed - 1 - block) div blocks")))) \
        .withColumn("turn", turn) \
        .withColumn("slot", F.expr("turn div share") * period + F.get("slots", (F.col("turn") % F.col("share")).cast("int"))) \
        .select("document", "pass", "slot", (F.col("slot") * block + F.col("rank") % block).alias("position"))


def source_mixture(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order in which training reads the documents so that sources keep their target weights."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "source")
    return mix_sources(docs).select("document.doc_id", "document.source", "pass", "slot", "position")
