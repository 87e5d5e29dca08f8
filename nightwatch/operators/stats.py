"""Exact and approximate order statistics and time differences."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightwatch.operators.joins import left_join_per_key
from nightwatch.session import store


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end`` (fractions dropped), NULL if either is NULL.

    Wall-clock times are subtracted as they stand, so a clock change in the
    session's time zone has no effect.
    """
    gap = end - start
    part = lambda unit: F.extract(F.lit(unit), gap)
    return (part("DAY").cast("bigint") * 86400 + part("HOUR") * 3600 + part("MINUTE") * 60
            + part("SECOND").cast("bigint")).cast("bigint")


def nearest_rank(df: DataFrame, group_cols: Sequence[str], value_col: str,
                 percents: dict[str, int]) -> DataFrame:
    """Exact nearest-rank percentiles per group, NULL values ignored.

    For percent p the result is the smallest value v with at least p% of the
    group's values at most v.  Values are first counted per (group, value)
    with map-side combining, so the ranking window only sees distinct values,
    never every row of a large group.  Returns ``group_cols`` plus one column
    per name in ``percents``; groups without values are absent.
    """
    group_cols = list(group_cols)
    counts = (df.where(F.col(value_col).isNotNull())
              .groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("__n")))
    w_run = Window.partitionBy(*group_cols).orderBy(value_col).rowsBetween(Window.unboundedPreceding, 0)
    w_all = Window.partitionBy(*group_cols)
    ranked = counts.select(*group_cols, value_col,
                           F.sum("__n").over(w_run).alias("__cum"),
                           F.sum("__n").over(w_all).alias("__total"))
    aggs = [F.min(F.when(F.col("__cum") * 100 >= F.col("__total") * p, F.col(value_col))).alias(name)
            for name, p in percents.items()]
    return ranked.groupBy(*group_cols).agg(*aggs)


def with_rank(df: DataFrame, value: str, out: str) -> DataFrame:
    """Add ``out``: 1 plus the number of rows with a higher ``value``; NULL for NULL.

    Rows are counted per value, and the values are ranked in blocks, range
    partitions of which each starts where the ones before it end, so no task
    sees all of them.  Block borders are sampled, so the blocks are stored.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("__n"))
    blocks = store(counts.repartitionByRange(F.desc(value)).withColumn("__block", F.spark_partition_id()), "ranks")
    earlier = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition.
    offsets = blocks.groupBy("__block").agg(F.sum("__n").alias("__rows")).select(
        "__block", F.sum("__rows").over(earlier(Window.orderBy("__block"))).alias("__before"))
    inside = F.sum("__n").over(earlier(Window.partitionBy("__block").orderBy(F.desc(value))))
    rank = F.coalesce("__before", F.lit(0)) + F.coalesce("__inside", F.lit(0)) + 1
    ranks = blocks.withColumn("__inside", inside).join(F.broadcast(offsets), "__block").select(value, rank.alias(out))
    return left_join_per_key(df, ranks, value)
