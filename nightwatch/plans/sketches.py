"""Approximate statistics and sampling for very large event and incident tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightwatch.operators.stats import seconds_between
from nightwatch.plans.archive import Archive


def distinct_objects_estimate(events: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Per month: exact event count and a HyperLogLog++ estimate of distinct objects.

    Each task builds a fixed-size sketch per month and only sketches are
    shuffled, so the cost does not grow with the number of objects.
    """
    return events.groupBy("yyyymm").agg(
        F.count(F.lit(1)).alias("events"),
        F.approx_count_distinct("object_id_anon", rsd=relative_error).cast("double").alias("objects_estimate"))


def approx_distinct_objects_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct reporting objects per month."""
    return distinct_objects_estimate(Archive(spark, source_dir).raw_events)


def closing_percentiles_estimate(alarms: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per month: approximate p50 and p90 of closing time in seconds (negatives excluded).

    Greenwald-Khanna summaries with rank error at most 1/``accuracy`` of the
    month's count are merged across tasks.
    """
    d = seconds_between(F.col("created"), F.col("closed_at"))
    al = alarms.select("yyyymm", d.alias("d")).where(F.col("d") >= 0)
    q = F.percentile_approx("d", [0.5, 0.9], accuracy)
    return (al.groupBy("yyyymm").agg(F.count(F.lit(1)).alias("values"), q.alias("__q"))
            .select("yyyymm", "values", F.col("__q")[0].cast("bigint").alias("p50_estimate"),
                    F.col("__q")[1].cast("bigint").alias("p90_estimate")))


def approx_closing_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate monthly median and 90th percentile of incident closing time."""
    return closing_percentiles_estimate(Archive(spark, source_dir).raw_alarms)


def heavy_hitters(events: DataFrame, key: str = "object_id_anon", min_share: float = 0.01) -> DataFrame:
    """Keys holding at least ``min_share`` of all rows, with their row counts.

    One pass over the events: per-key counts are combined map-side, so only
    one partial count per key and task is shuffled, and the total comes from
    the small per-key table.  The counts are exact, which is within any error
    bound a sketch would allow.
    """
    per = events.groupBy(key).agg(F.count(F.lit(1)).alias("events_estimate"))
    total = per.agg(F.sum("events_estimate")).scalar()
    return per.where(F.col("events_estimate") >= total * F.lit(min_share))


def approx_heavy_objects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Objects producing at least one percent of all loaded events."""
    return heavy_hitters(Archive(spark, source_dir).raw_events)


def bernoulli_sample(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Rows kept independently with probability ``fraction``, decided by a seeded hash of ``key``.

    The decision depends only on the key and the seed, never on partitioning
    or task order, so the same input and seed give the same rows on any
    cluster, and a retried task picks the same rows.
    """
    buckets = 1 << 30
    u = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(buckets))
    return df.where(u < F.lit(int(round(fraction * buckets))))


def sample_events(events: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    return bernoulli_sample(events, "event_id", fraction, seed).drop("loaded_at")


def stratified_event_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    """A reproducible one-percent sample of loaded events in every month."""
    return sample_events(Archive(spark, source_dir).raw_events)
