"""Object activity: last contact, longest silence, event storms and daily spikes.

Consecutive-event logic runs on timelines split into (object, hour) buckets
(see ``nightwatch.operators.buckets``), so the busiest object, which can hold
a large share of all events, is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightwatch.functions.keys import UNKNOWN_ID, is_marker
from nightwatch.operators.buckets import number_runs, with_previous_time
from nightwatch.operators.stats import seconds_between
from nightwatch.plans.archive import Archive
from nightwatch.plans.builds import with_tables
from nightwatch.plans.reports import with_event_types


def last_contact(objects: DataFrame, events: DataFrame, alarms: DataFrame) -> DataFrame:
    """Per known hashed key: event and incident counts with the latest time of each."""
    keys = objects.select("object_id_anon").distinct()
    ev = events.groupBy("object_id_anon").agg(F.count(F.lit(1)).alias("events"), F.max("dttm").alias("last_event"))
    al = alarms.groupBy("object_id_anon").agg(F.count(F.lit(1)).alias("incidents"),
                                               F.max("created").alias("last_incident"))
    out = keys.join(ev, "object_id_anon", "left").join(al, "object_id_anon", "left")
    return out.select("object_id_anon", F.coalesce(F.col("events"), F.lit(0)).cast("bigint").alias("events"),
                      "last_event", F.coalesce(F.col("incidents"), F.lit(0)).cast("bigint").alias("incidents"),
                      "last_incident")


def object_last_seen(spark: SparkSession, source_dir: str) -> DataFrame:
    """When every known object last reported an event and last raised an incident."""
    a = Archive(spark, source_dir)
    return last_contact(a.dim_objects, a.raw_events, a.raw_alarms)


OBJECT_LAST_SEEN_SQL = with_tables("object_keys", "raw_events", "raw_alarms") + """
SELECT k AS object_id_anon,
       (SELECT count(*) FROM raw_events e WHERE e.object_id_anon = k)::BIGINT AS events,
       (SELECT max(dttm) FROM raw_events e WHERE e.object_id_anon = k) AS last_event,
       (SELECT count(*) FROM raw_alarms a WHERE a.object_id_anon = k)::BIGINT AS incidents,
       (SELECT max(created) FROM raw_alarms a WHERE a.object_id_anon = k) AS last_incident
FROM object_keys"""

SILENT_OBJECTS_SQL = with_tables("raw_events") + """
, g AS (SELECT object_id_anon, lag(dttm) OVER (PARTITION BY object_id_anon ORDER BY dttm) AS s, dttm AS e,
               count(*) OVER (PARTITION BY object_id_anon) AS n
        FROM raw_events WHERE object_id_anon NOT IN ('system_id', 'unknown_id'))
SELECT object_id_anon, any_value(n)::BIGINT AS events, max(date_diff('second', s, e))::BIGINT AS max_gap_seconds,
       arg_min(s, (-date_diff('second', s, e), s)) AS gap_start, arg_min(e, (-date_diff('second', s, e), s)) AS gap_end
FROM g WHERE s IS NOT NULL GROUP BY object_id_anon"""

DAILY_EVENT_SPIKES_SQL = with_tables("raw_events") + """
, d AS (SELECT object_id_anon, CAST(dttm AS DATE) AS day, count(*) AS events FROM raw_events
        WHERE object_id_anon <> 'unknown_id' GROUP BY 1, 2),
s AS (SELECT object_id_anon, avg(events) AS m, stddev_pop(events) AS sd FROM d GROUP BY 1 HAVING count(*) >= 30)
SELECT object_id_anon, day, events::BIGINT AS events, m::DOUBLE AS mean_events, sd::DOUBLE AS std_events
FROM d JOIN s USING (object_id_anon) WHERE events > m + 4 * sd"""

EVENT_BURSTS_SQL = with_tables("raw_events", "dim_event_types") + """
, e AS (SELECT object_id_anon, dttm, coalesce(t.is_alarm, false) AS a,
               lag(dttm) OVER (PARTITION BY object_id_anon ORDER BY dttm) AS p
        FROM raw_events r LEFT JOIN dim_event_types t USING (mess_low) WHERE object_id_anon <> 'unknown_id'),
r AS (SELECT *, sum(CASE WHEN p IS NULL OR date_diff('second', p, dttm) > 300 THEN 1 ELSE 0 END)
                 OVER (PARTITION BY object_id_anon ORDER BY dttm ROWS UNBOUNDED PRECEDING) AS run FROM e)
SELECT object_id_anon, min(dttm) AS burst_start, max(dttm) AS burst_end, count(*)::BIGINT AS events,
       count_if(a)::BIGINT AS alarm_events
FROM r GROUP BY object_id_anon, run HAVING count(*) >= 10"""


def longest_silence(events: DataFrame) -> DataFrame:
    """Per object (markers excluded) with two or more events: its longest gap between events.

    Among equal largest gaps the earliest is reported.
    """
    ev = with_previous_time(events.where(~is_marker(F.col("object_id_anon"))).select("object_id_anon", "dttm"),
                            "object_id_anon", "dttm")
    gap = F.struct((-seconds_between(F.col("__prev"), F.col("dttm"))).alias("neg"),
                   F.col("__prev").alias("gap_start"), F.col("dttm").alias("gap_end"))
    best = ev.groupBy("object_id_anon").agg(F.min(F.when(F.col("__prev").isNotNull(), gap)).alias("__b"),
                                            F.count(F.lit(1)).alias("events"))
    return best.where(F.col("__b").isNotNull()).select(
        "object_id_anon", "events", (-F.col("__b.neg")).alias("max_gap_seconds"),
        F.col("__b.gap_start").alias("gap_start"), F.col("__b.gap_end").alias("gap_end"))


def silent_objects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each reporting object's longest silence between consecutive events."""
    return longest_silence(Archive(spark, source_dir).raw_events)


def bursts(events: DataFrame, event_types: DataFrame, max_gap_seconds: int = 300,
           min_events: int = 10) -> DataFrame:
    """Runs of an object's events at most ``max_gap_seconds`` apart, with ``min_events`` or more."""
    ev = with_event_types(events.where(F.col("object_id_anon") != UNKNOWN_ID), event_types)
    ev = ev.select("object_id_anon", "dttm", F.coalesce(F.col("is_alarm"), F.lit(False)).alias("is_alarm"))
    runs = number_runs(ev, "object_id_anon", "dttm", max_gap_seconds)
    return (runs.groupBy("object_id_anon", "run_no")
            .agg(F.min("dttm").alias("burst_start"), F.max("dttm").alias("burst_end"),
                 F.count(F.lit(1)).alias("events"), F.count_if("is_alarm").alias("alarm_events"))
            .where(F.col("events") >= min_events)
            .select("object_id_anon", "burst_start", "burst_end", "events", "alarm_events"))


def event_bursts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Event storms: runs of an object's events no more than five minutes apart."""
    a = Archive(spark, source_dir)
    return bursts(a.raw_events, a.event_types_by_key)


def spikes(events: DataFrame, min_days: int = 30, sigmas: float = 4.0) -> DataFrame:
    """Days on which an object's event count exceeds its mean plus ``sigmas`` standard deviations.

    Mean and population standard deviation run over the object's days with at
    least one event; objects with fewer than ``min_days`` such days are skipped.
    """
    daily = (events.where(F.col("object_id_anon") != UNKNOWN_ID)
             .groupBy("object_id_anon", F.to_date("dttm").alias("day")).agg(F.count(F.lit(1)).alias("events")))
    stats = (daily.groupBy("object_id_anon")
             .agg(F.count(F.lit(1)).alias("__days"), F.avg("events").alias("mean_events"),
                  F.stddev_pop("events").alias("std_events"))
             .where(F.col("__days") >= min_days))
    return (daily.join(stats, "object_id_anon")
            .where(F.col("events") > F.col("mean_events") + F.lit(sigmas) * F.col("std_events"))
            .select("object_id_anon", "day", "events", "mean_events", "std_events"))


def daily_event_spikes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days on which an object sent far more events than it usually does."""
    return spikes(Archive(spark, source_dir).raw_events)
