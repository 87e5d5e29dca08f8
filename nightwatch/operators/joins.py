"""Joins of the load: lookup flattening, existence flags and the link bound."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A side is broadcast if Spark estimates its plan at no more bytes than this.
BROADCAST_MAX_BYTES = 16 << 20
# Bytes of source files behind the rows that one task of a large shuffle holds in memory.
SHUFFLE_TASK_BYTES = 8 << 20


def estimated_bytes(df: DataFrame) -> int:
    """Spark's size estimate of a plan, from file sizes; no job runs."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def input_bytes(df: DataFrame) -> int:
    """Size of the files a plan reads, as Spark knows them; inputs of unknown size count as empty."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size())]
    return sum(s for s in sizes if s < 1 << 62)


def shuffle_tasks(df: DataFrame) -> int | None:
    """Tasks for a shuffle of ``df``, at least one per ``SHUFFLE_TASK_BYTES`` it reads, so that none grows with the input.

    ``None`` for inputs of at most that size per core, which Spark cuts into
    small tasks by itself.
    """
    spark = df.sparkSession
    needed = -(-input_bytes(df) // SHUFFLE_TASK_BYTES)
    if needed <= spark.sparkContext.defaultParallelism:
        return None
    return max(needed, int(spark.conf.get("spark.sql.shuffle.partitions")))


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast only if its estimated size is small.

    A larger side is returned unchanged, so the join falls back to a shuffle.
    """
    return F.broadcast(df) if estimated_bytes(df) <= max_bytes else df


def code_lookup(lookup: DataFrame, key: str, value: str, key_as: str, value_as: str) -> DataFrame:
    """A code table reduced to its key and one value, renamed for joining.

    Code tables are keyed by a unique smallint, so they hold at most 65,536
    rows and are always broadcast.
    """
    return F.broadcast(lookup.select(F.col(key).alias(key_as), F.col(value).alias(value_as)))


def left_lookup(df: DataFrame, lookup: DataFrame, left_key: str, lookup_key: str) -> DataFrame:
    """Left equi-join adding a lookup's columns; a miss gives NULL, NULL never matches."""
    joined = df.join(lookup, df[left_key] == lookup[lookup_key], "left")
    return joined.drop(lookup[lookup_key])


# Buckets a hot key is spread over when a join to a large per-key table must shuffle.
SALT_BUCKETS = 32


def left_join_per_key(facts: DataFrame, per_key: DataFrame, key: str,
                      max_broadcast_bytes: int = BROADCAST_MAX_BYTES, salt_buckets: int = SALT_BUCKETS) -> DataFrame:
    """Left join ``facts`` to ``per_key``, a table with at most one row per ``key``.

    For keys that may be hot, such as objects.  Facts are never dropped or
    multiplied.  A small ``per_key`` is broadcast.  A large one is joined on
    (key, salt): each fact row gets a salt from a hash of the whole row, and
    each ``per_key`` row is copied once per salt, so a key holding a large
    share of the facts is spread over ``salt_buckets`` tasks instead of one.
    """
    other = [c for c in per_key.columns if c != key]
    if estimated_bytes(per_key) <= max_broadcast_bytes:
        return facts.join(F.broadcast(per_key), key, "left").select(*facts.columns, *other)
    salted = facts.withColumn("__salt", F.pmod(F.xxhash64(*facts.columns), F.lit(salt_buckets)))
    copies = per_key.withColumn("__salt", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))))
    joined = salted.join(copies, [key, "__salt"], "left").drop("__salt")
    return joined.select(*facts.columns, *other)


def _hits(keys: DataFrame, key: str) -> DataFrame:
    return keys.select(F.col(key)).where(F.col(key).isNotNull()).distinct().withColumn("__hit", F.lit(True))


def flag_existing(facts: DataFrame, keys: DataFrame, key: str, out: str,
                  max_broadcast_bytes: int = BROADCAST_MAX_BYTES, salt_buckets: int = SALT_BUCKETS) -> DataFrame:
    """Add boolean ``out``: whether ``facts[key]``, a key that may be hot, occurs among ``keys[key]``.

    An existence join: the key set is made distinct first, so rows are never
    dropped or multiplied (see ``left_join_per_key``).
    """
    joined = left_join_per_key(facts, _hits(keys, key), key, max_broadcast_bytes, salt_buckets)
    return joined.withColumn(out, F.coalesce(F.col("__hit"), F.lit(False))).drop("__hit")


def flag_existing_id(facts: DataFrame, ids: DataFrame, key: str, out: str) -> DataFrame:
    """``flag_existing`` for ids, which few rows share: one plain join and no copies.

    Facts already shuffled by the id, as after de-duplication, are not shuffled again.
    """
    joined = facts.join(_hits(ids, key), key, "left").select(*facts.columns, "__hit")
    return joined.withColumn(out, F.coalesce(F.col("__hit"), F.lit(False))).drop("__hit")


def min_key(df: DataFrame, key: str) -> Column:
    """Smallest non-NULL value of ``key`` as a scalar subquery (NULL when empty)."""
    return df.agg(F.min(key)).scalar()


def bound_links(links: DataFrame, key: str, lower: Column) -> DataFrame:
    """Links whose ``key`` is at least ``lower``: a threshold, not a semi-join.

    Links to absent rows survive.  A NULL bound keeps nothing.
    """
    return links.where(F.col(key) >= lower)
