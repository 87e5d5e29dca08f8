"""Per-object timelines split into buckets, so a hot object never lands in one task.

Consecutive-event logic (gaps, bursts) needs each object's events in time
order.  Ordering an object's whole history in one window partition breaks
when one object holds a large share of all rows, so the timeline is cut into
buckets: ordering happens inside (object, bucket) partitions, and the few
values that cross a bucket border are carried over by border rows, taken from
the small per-bucket summary table.  By default buckets are range partitions of
(object, time), so their size is bounded even when one object floods a
single hour.  Range borders are sampled anew whenever a plan runs, so the
bucketed rows are stored once and every later step reads those files.  On
large inputs the number of buckets grows with the input and each has a task of
its own, so a task's memory stays the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from nightwatch.functions.conform import truncate
from nightwatch.operators.joins import shuffle_tasks
from nightwatch.session import store


DEFAULT_BUCKET = "range"


def with_bucket(events: DataFrame, key: str, time: str, bucket: str = DEFAULT_BUCKET,
                tasks: int | None = None) -> DataFrame:
    """Add ``__bucket``: consecutive stretches of each key's timeline.

    ``"range"`` range-partitions the rows by (key, time) and uses the
    partition index, so every bucket holds about the same number of rows
    however skewed the keys or times are, and bucket order follows time
    order within a key.  ``tasks`` sets the number of these partitions.  A
    calendar unit (``"minute"``, ``"hour"``, ``"day"``, ``"month"``) cuts each
    timeline at fixed time borders instead.
    """
    if bucket == "range":
        ranged = events.repartitionByRange(tasks, key, time) if tasks else events.repartitionByRange(key, time)
        return store(ranged.withColumn("__bucket", F.spark_partition_id()), "timeline")
    return events.withColumn("__bucket", truncate(F.col(time), bucket))


def gather_buckets(bucketed: DataFrame, tasks: int | None) -> DataFrame:
    """Give each of ``tasks`` range buckets a task of its own; without a number, Spark places them."""
    return bucketed.repartitionById(tasks, F.col("__bucket")) if tasks else bucketed


def _bucketed(events: DataFrame, key: str, time: str, bucket: str) -> tuple[DataFrame, int | None]:
    tasks = shuffle_tasks(events) if bucket == "range" else None
    return with_bucket(events, key, time, bucket, tasks), tasks


def _with_borders(ev: DataFrame, borders: DataFrame, tasks: int | None) -> DataFrame:
    """Add border rows, marked by ``__border``: each stands for all earlier buckets of a key."""
    rows = ev.withColumn("__border", F.lit(False)).unionByName(
        borders.withColumn("__border", F.lit(True)), allowMissingColumns=True)
    return gather_buckets(rows, tasks)


def _in_order(key: str, time: str) -> WindowSpec:
    """Window over a key's rows of one bucket in time order, its border row before events of the same time."""
    return Window.partitionBy(key, "__bucket").orderBy(F.col(time), F.col("__border").desc())


def _last_before(key: str, time: str) -> Column:
    """Over one row per (key, bucket): the latest time of the key's previous bucket."""
    return F.lag(time).over(Window.partitionBy(key).orderBy("__bucket"))


def _with_previous_time(ev: DataFrame, key: str, time: str, tasks: int | None) -> DataFrame:
    last = ev.groupBy(key, "__bucket").agg(F.max(time).alias(time))
    borders = last.select(key, "__bucket", _last_before(key, time).alias(time)).where(F.col(time).isNotNull())
    rows = _with_borders(ev, borders, tasks).withColumn("__prev", F.lag(time).over(_in_order(key, time)))
    return rows.where(~F.col("__border")).drop("__border")


def with_previous_time(events: DataFrame, key: str, time: str, bucket: str = DEFAULT_BUCKET) -> DataFrame:
    """Add ``__bucket`` and ``__prev``: the time of the key's previous event.

    ``__prev`` is NULL for the key's first event.  Rows with equal times are
    ordered arbitrarily among themselves, which leaves gaps of 0 between them.
    """
    ev, tasks = _bucketed(events, key, time, bucket)
    return _with_previous_time(ev, key, time, tasks)


def number_runs(events: DataFrame, key: str, time: str, max_gap_seconds: int,
                bucket: str = DEFAULT_BUCKET) -> DataFrame:
    """Add ``run_no``: runs of a key's events no more than ``max_gap_seconds`` apart.

    A run starts at the key's first event and wherever the gap to the previous
    event exceeds the limit.  Run numbers count starts in time order per key:
    starts are first counted per bucket, and each bucket's running count then
    begins with the starts of all earlier ones.
    """
    ev, tasks = _bucketed(events, key, time, bucket)
    # Compare in microseconds, so a gap just above the limit starts a run and
    # equal times (gap 0) never do.
    limit = F.expr(f"INTERVAL {int(max_gap_seconds)} SECONDS")
    start = (F.col("__prev").isNull() | (F.col(time) > F.col("__prev") + limit)).cast("long")
    per_bucket = _with_previous_time(ev, key, time, tasks).groupBy(key, "__bucket").agg(
        F.max(time).alias(time), F.sum(start).alias("__starts"))
    w_before = Window.partitionBy(key).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    borders = per_bucket.select(key, "__bucket", _last_before(key, time).alias(time),
                                F.sum("__starts").over(w_before).alias("__before")).where(F.col("__before").isNotNull())
    w_in = _in_order(key, time)
    rows = _with_borders(ev, borders, tasks).withColumn("__prev", F.lag(time).over(w_in))
    count = F.sum(F.coalesce("__before", start)).over(w_in.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (rows.withColumn("run_no", count).where(~F.col("__border"))
            .drop("__before", "__border", "__prev", "__bucket"))
