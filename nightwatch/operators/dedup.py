"""Deduplication: one row per id, or the newest copy of every key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightwatch.operators.joins import shuffle_tasks


def one_per_id(df: DataFrame, key: str) -> DataFrame:
    """One row per value of ``key``, an id that few rows share.

    Hardly any rows could be combined before the shuffle, and trying would
    keep all ids of a file split in memory.  Large inputs are therefore dealt
    by id first, over tasks of bounded size.
    """
    tasks = shuffle_tasks(df)
    return (df.repartition(tasks, key) if tasks else df).dropDuplicates([key])


def latest_by_key(df: DataFrame, keys: Sequence[str], version: str = "loaded_at") -> DataFrame:
    """One row per key: the one with the greatest ``version``.

    Ties on the version are broken on the remaining columns in order,
    largest first with NULLs last, so the result never depends on scan order.
    Written as a grouped max over a struct, the work is combined map-side
    before the shuffle, so keys with many copies cost no more than others.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys and c != version]
    best = df.groupBy(*keys).agg(F.max(F.struct(version, *others)).alias("__best"))
    return best.select(*[F.col(c) if c in keys else F.col(f"__best.{c}").alias(c) for c in df.columns])


def latest_by_key_in_month(df: DataFrame, keys: Sequence[str], month_col: str = "yyyymm",
                           version: str = "loaded_at") -> DataFrame:
    """The same, scoped to a month: a key whose month changed survives in both."""
    return latest_by_key(df, [month_col, *keys], version)
