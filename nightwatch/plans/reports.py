"""Dashboard and operations reports over the warehouse tables.

Each report is a function of warehouse DataFrames, followed by a job of
``(spark, source_dir)`` that builds those tables from the source export.
Aggregations combine map-side before their shuffle; lookups keyed by a
smallint code are broadcast, and tables that grow with the data are
broadcast only after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nightwatch.functions.keys import SYSTEM_ID, UNKNOWN_ID, is_marker
from nightwatch.functions.text import is_residential
from nightwatch.operators.joins import flag_existing, flag_existing_id, left_join_per_key
from nightwatch.operators.stats import nearest_rank, seconds_between
from nightwatch.plans.archive import Archive
from nightwatch.plans.builds import with_tables


def _share(num: str, den: str) -> F.Column:
    return F.try_divide(F.col(num).cast("double"), F.col(den).cast("double"))


def with_event_types(events: DataFrame, event_types: DataFrame) -> DataFrame:
    """Events with ``alarm_mess``, ``category_name`` and ``is_alarm`` of their code.

    Event types are keyed by a unique smallint code: at most 65,536 rows, so
    always broadcast.
    """
    types = F.broadcast(event_types.select("mess_low", "alarm_mess", "category_name", "is_alarm"))
    return events.join(types, "mess_low", "left")


def loaded_links(links: DataFrame, alarms: DataFrame) -> DataFrame:
    """Links whose incident is in the incident table."""
    return links.join(alarms.select("alarm_id"), "alarm_id", "left_semi")


def flag_converted(events: DataFrame, links: DataFrame, alarms: DataFrame, out: str = "converted") -> DataFrame:
    """Flag events linked to at least one loaded incident; several links count once."""
    return flag_existing_id(events, loaded_links(links, alarms).select("event_id"), "event_id", out)


# ---------------------------------------------------------------- events

def orphans_by_month(events: DataFrame) -> DataFrame:
    """Per month: events, events with no known object, and their share."""
    return (events.groupBy("yyyymm")
            .agg(F.count(F.lit(1)).alias("events"), F.count_if(~F.col("has_object_ref")).alias("orphan_events"))
            .select("yyyymm", "events", "orphan_events", _share("orphan_events", "events").alias("orphan_share")))


def orphan_events_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly count and share of loaded events whose object is unknown."""
    return orphans_by_month(Archive(spark, source_dir).raw_events)


ORPHAN_EVENTS_BY_MONTH_SQL = with_tables("raw_events") + """
SELECT yyyymm, count(*)::BIGINT AS events, count_if(NOT has_object_ref)::BIGINT AS orphan_events,
       (count_if(NOT has_object_ref) / count(*))::DOUBLE AS orphan_share
FROM raw_events GROUP BY yyyymm"""


def enrich_events(events: DataFrame, objects: DataFrame, event_types: DataFrame,
                  drop_orphans: bool = False) -> DataFrame:
    """Events with their event type and object attributes; never multiplied.

    ``objects`` must hold one row per ``object_id_anon``.  Orphans are kept
    unless ``drop_orphans``.
    """
    ev = events.where(F.col("has_object_ref")) if drop_orphans else events
    ev = with_event_types(ev, event_types)
    objs = objects.select("object_id_anon", "object_name", "kateg_name", "status_name")
    ev = left_join_per_key(ev, objs, "object_id_anon")
    return ev.select("event_id", "dttm", "yyyymm", "object_id_anon", "has_object_ref", "mess_low",
                     "alarm_mess", "category_name", "is_alarm", "object_name", "kateg_name", "status_name")


def events_enriched(spark: SparkSession, source_dir: str, drop_orphans: bool = False) -> DataFrame:
    """Events joined to object and event type for dashboards."""
    a = Archive(spark, source_dir)
    return enrich_events(a.raw_events, a.objects_by_key, a.event_types_by_key, drop_orphans)


def enrich_alarms(alarms: DataFrame, objects: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Incidents with outcome description and object attributes; never multiplied."""
    outs = F.broadcast(outcomes.select("result_code", "result_description"))
    al = alarms.join(outs, "result_code", "left")
    al = left_join_per_key(al, objects.select("object_id_anon", "object_name", "kateg_name"), "object_id_anon")
    return al.select("alarm_id", "created", "closed_at", "dispatched_at", "arrived_at", "yyyymm",
                     "object_id_anon", "result_code", "result_description", "object_name", "kateg_name")


def alarms_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    """Incidents joined to object and outcome description."""
    a = Archive(spark, source_dir)
    return enrich_alarms(a.raw_alarms, a.objects_by_key, a.outcomes_by_key)


def conversion_by_month(events: DataFrame, links: DataFrame, alarms: DataFrame) -> DataFrame:
    """Per month: events, events linked to a loaded incident, and their share."""
    ev = flag_converted(events.select("event_id", "yyyymm"), links, alarms)
    return (ev.groupBy("yyyymm")
            .agg(F.count(F.lit(1)).alias("events"), F.count_if("converted").alias("converted"))
            .select("yyyymm", "events", "converted", _share("converted", "events").alias("conversion_rate")))


def event_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly share of events that became (part of) a loaded incident."""
    a = Archive(spark, source_dir)
    return conversion_by_month(a.raw_events, a.fact_alarm_events, a.raw_alarms)


EVENT_CONVERSION_SQL = with_tables("raw_events", "raw_alarms", "fact_alarm_events") + """
, conv AS (SELECT DISTINCT l.event_id FROM fact_alarm_events l JOIN raw_alarms a USING (alarm_id))
SELECT yyyymm, count(*)::BIGINT AS events, count(c.event_id)::BIGINT AS converted,
       (count(c.event_id) / count(*))::DOUBLE AS conversion_rate
FROM raw_events e LEFT JOIN conv c USING (event_id) GROUP BY yyyymm"""


def key_quality(events: DataFrame) -> DataFrame:
    """One row: events with no known object, with the system key and with no key."""
    counts = events.agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count_if(~F.col("has_object_ref")).alias("orphan_events"),
        F.count_if(F.col("object_id_anon") == SYSTEM_ID).alias("system_events"),
        F.count_if(F.col("object_id_anon") == UNKNOWN_ID).alias("unknown_events"))
    return counts.select("*", *[_share(c, "total_events").alias(c.replace("_events", "_share"))
                                for c in ("orphan_events", "system_events", "unknown_events")])


def key_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count and share of orphan, system-key and unknown-key events."""
    return key_quality(Archive(spark, source_dir).raw_events)


KEY_QUALITY_REPORT_SQL = with_tables("raw_events") + """
SELECT count(*)::BIGINT AS total_events, count_if(NOT has_object_ref)::BIGINT AS orphan_events,
       count_if(object_id_anon = 'system_id')::BIGINT AS system_events,
       count_if(object_id_anon = 'unknown_id')::BIGINT AS unknown_events,
       (count_if(NOT has_object_ref) / nullif(count(*), 0))::DOUBLE AS orphan_share,
       (count_if(object_id_anon = 'system_id') / nullif(count(*), 0))::DOUBLE AS system_share,
       (count_if(object_id_anon = 'unknown_id') / nullif(count(*), 0))::DOUBLE AS unknown_share
FROM raw_events"""


def unknown_codes(events: DataFrame, event_types: DataFrame) -> DataFrame:
    """Event codes in use that the event type lookup lacks."""
    missing = events.join(F.broadcast(event_types.select("mess_low")), "mess_low", "left_anti")
    return missing.groupBy("mess_low").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("object_id_anon").alias("objects"),
        F.min("dttm").alias("first_seen"), F.max("dttm").alias("last_seen"))


def unknown_event_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Event codes used by loaded events that no event type describes."""
    a = Archive(spark, source_dir)
    return unknown_codes(a.raw_events, a.dim_event_types)


UNKNOWN_EVENT_CODES_SQL = with_tables("raw_events", "dim_event_types") + """
SELECT mess_low, count(*)::BIGINT AS events, count(DISTINCT object_id_anon)::BIGINT AS objects,
       min(dttm) AS first_seen, max(dttm) AS last_seen
FROM raw_events WHERE mess_low NOT IN (SELECT mess_low FROM dim_event_types) GROUP BY mess_low"""


def events_by_category(events: DataFrame, event_types: DataFrame) -> DataFrame:
    """Per month and category: events, alarm events and distinct objects."""
    ev = with_event_types(events, event_types)
    return ev.groupBy("yyyymm", "category_name").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.coalesce(F.col("is_alarm"), F.lit(False))).alias("alarm_events"),
        F.count_distinct("object_id_anon").alias("objects"))


def monthly_events_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly event volume per category with alarm events and active objects."""
    a = Archive(spark, source_dir)
    return events_by_category(a.raw_events, a.event_types_by_key)


MONTHLY_EVENTS_BY_CATEGORY_SQL = with_tables("raw_events", "dim_event_types") + """
SELECT yyyymm, t.category_name, count(*)::BIGINT AS events, count_if(coalesce(t.is_alarm, false))::BIGINT AS alarm_events,
       count(DISTINCT object_id_anon)::BIGINT AS objects
FROM raw_events e LEFT JOIN dim_event_types t USING (mess_low) GROUP BY yyyymm, t.category_name"""


def category_mix(events: DataFrame, event_types: DataFrame) -> DataFrame:
    """Per object and category: events and share of the object's events."""
    per = (with_event_types(events, event_types)
           .groupBy("object_id_anon", "category_name").agg(F.count(F.lit(1)).alias("events")))
    totals = per.groupBy("object_id_anon").agg(F.sum("events").alias("__total"))
    return (per.join(totals, "object_id_anon")
            .select("object_id_anon", "category_name", "events", _share("events", "__total").alias("share")))


def object_event_type_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each object's events split across event categories."""
    a = Archive(spark, source_dir)
    return category_mix(a.raw_events, a.event_types_by_key)


OBJECT_EVENT_TYPE_MIX_SQL = with_tables("raw_events", "dim_event_types") + """
, per AS (SELECT object_id_anon, t.category_name, count(*) AS events
          FROM raw_events e LEFT JOIN dim_event_types t USING (mess_low) GROUP BY ALL)
SELECT object_id_anon, category_name, events::BIGINT AS events,
       (events / sum(events) OVER (PARTITION BY object_id_anon))::DOUBLE AS share FROM per"""


def daily_alarm_trend(events: DataFrame, event_types: DataFrame, days: int = 7) -> DataFrame:
    """Per day: events, alarm events and alarm events over a trailing window of days.

    The trailing sum spreads each day's count onto the following ``days - 1``
    days and adds them up, so no step orders the whole calendar in one task.
    """
    ev = with_event_types(events, event_types).withColumn("day", F.to_date("dttm"))
    daily = ev.groupBy("day").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.coalesce(F.col("is_alarm"), F.lit(False))).alias("alarm_events"))
    spread = daily.select(F.explode(F.sequence(F.col("day"), F.date_add(F.col("day"), days - 1))).alias("day"),
                          "alarm_events")
    trailing = spread.groupBy("day").agg(F.sum("alarm_events").alias("alarm_events_7d"))
    return daily.join(trailing, "day", "left").select(
        "day", "events", "alarm_events", F.col("alarm_events_7d").cast("bigint"))


def rolling_alarm_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily alarm events with a trailing seven-day total."""
    a = Archive(spark, source_dir)
    return daily_alarm_trend(a.raw_events, a.event_types_by_key)


ROLLING_ALARM_COUNTS_SQL = with_tables("raw_events", "dim_event_types") + """
, d AS (SELECT CAST(dttm AS DATE) AS day, count(*) AS events, count_if(coalesce(t.is_alarm, false)) AS alarm_events
        FROM raw_events e LEFT JOIN dim_event_types t USING (mess_low) GROUP BY 1)
SELECT a.day, a.events::BIGINT AS events, a.alarm_events::BIGINT AS alarm_events,
       (SELECT sum(b.alarm_events) FROM d b WHERE b.day BETWEEN a.day - 6 AND a.day)::BIGINT AS alarm_events_7d
FROM d a"""


def noisiest_objects(events: DataFrame, event_types: DataFrame, alarms: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` objects by events (markers excluded), with alarm events and incidents.

    The ranking is a top-k: each task keeps its best rows and only those meet
    in the final merge.
    """
    ev = with_event_types(events.where(~is_marker(F.col("object_id_anon"))), event_types)
    per = ev.groupBy("object_id_anon").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.coalesce(F.col("is_alarm"), F.lit(False))).alias("alarm_events"))
    best = per.orderBy(F.desc("events"), F.asc("object_id_anon")).limit(top)
    incidents = (alarms.join(F.broadcast(best.select("object_id_anon")), "object_id_anon", "left_semi")
                 .groupBy("object_id_anon").agg(F.count(F.lit(1)).alias("incidents")))
    ranked = best.join(incidents, "object_id_anon", "left")
    # The window sees only the ``top`` rows kept by the limit.
    rank = F.row_number().over(Window.orderBy(F.desc("events"), F.asc("object_id_anon")))
    return ranked.select(rank.cast("int").alias("rank"), "object_id_anon", "events", "alarm_events",
                         F.coalesce(F.col("incidents"), F.lit(0)).cast("bigint").alias("incidents"))


def top_noisy_objects(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 objects producing the most loaded events."""
    a = Archive(spark, source_dir)
    return noisiest_objects(a.raw_events, a.event_types_by_key, a.raw_alarms)


TOP_NOISY_OBJECTS_SQL = with_tables("raw_events", "dim_event_types", "raw_alarms") + """
, per AS (SELECT object_id_anon, count(*) AS events, count_if(coalesce(t.is_alarm, false)) AS alarm_events
          FROM raw_events e LEFT JOIN dim_event_types t USING (mess_low)
          WHERE object_id_anon NOT IN ('system_id', 'unknown_id') GROUP BY 1),
ranked AS (SELECT row_number() OVER (ORDER BY events DESC, object_id_anon ASC) AS rank, * FROM per)
SELECT rank::INTEGER AS rank, object_id_anon, events::BIGINT AS events, alarm_events::BIGINT AS alarm_events,
       (SELECT count(*) FROM raw_alarms a WHERE a.object_id_anon = ranked.object_id_anon)::BIGINT AS incidents
FROM ranked WHERE rank <= 20"""


def uncovered_alarm_events(events: DataFrame, event_types: DataFrame, links: DataFrame,
                           alarms: DataFrame) -> DataFrame:
    """Per month: alarm-type events and those no loaded incident covers."""
    alarm_types = F.broadcast(event_types.where(F.col("is_alarm")).select("mess_low"))
    ev = events.select("event_id", "yyyymm", "mess_low").join(alarm_types, "mess_low", "left_semi")
    ev = flag_converted(ev, links, alarms, "covered")
    return (ev.groupBy("yyyymm")
            .agg(F.count(F.lit(1)).alias("alarm_events"), F.count_if(~F.col("covered")).alias("uncovered"))
            .select("yyyymm", "alarm_events", "uncovered", _share("uncovered", "alarm_events").alias("uncovered_share")))


def alarm_events_without_incident(spark: SparkSession, source_dir: str) -> DataFrame:
    """Alarm-type events that no loaded incident covers, per month."""
    a = Archive(spark, source_dir)
    return uncovered_alarm_events(a.raw_events, a.event_types_by_key, a.fact_alarm_events, a.raw_alarms)


ALARM_EVENTS_WITHOUT_INCIDENT_SQL = with_tables("raw_events", "dim_event_types", "raw_alarms",
                                                "fact_alarm_events") + """
, conv AS (SELECT DISTINCT l.event_id FROM fact_alarm_events l JOIN raw_alarms a USING (alarm_id))
SELECT yyyymm, count(*)::BIGINT AS alarm_events, count_if(c.event_id IS NULL)::BIGINT AS uncovered,
       (count_if(c.event_id IS NULL) / count(*))::DOUBLE AS uncovered_share
FROM raw_events e JOIN dim_event_types t USING (mess_low) LEFT JOIN conv c USING (event_id)
WHERE t.is_alarm GROUP BY yyyymm"""


# ---------------------------------------------------------------- incidents

def dispatch_shares(alarms: DataFrame) -> DataFrame:
    """Per month: incidents with a crew sent, arrived, or neither, and their shares."""
    counts = alarms.groupBy("yyyymm").agg(
        F.count(F.lit(1)).alias("incidents"),
        F.count("dispatched_at").alias("dispatched"),
        F.count("arrived_at").alias("arrived"),
        F.count_if(F.col("dispatched_at").isNull() & F.col("arrived_at").isNull()).alias("no_dispatch"))
    return counts.select("yyyymm", "incidents", "dispatched", "arrived", "no_dispatch",
                         *[_share(c, "incidents").alias(f"{c}_share") for c in ("dispatched", "arrived", "no_dispatch")])


def dispatch_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly share of incidents with a crew sent, arrived, and neither."""
    return dispatch_shares(Archive(spark, source_dir).raw_alarms)


DISPATCH_REPORT_SQL = with_tables("raw_alarms") + """
SELECT yyyymm, count(*)::BIGINT AS incidents, count(dispatched_at)::BIGINT AS dispatched,
       count(arrived_at)::BIGINT AS arrived,
       count_if(dispatched_at IS NULL AND arrived_at IS NULL)::BIGINT AS no_dispatch,
       (count(dispatched_at) / count(*))::DOUBLE AS dispatched_share,
       (count(arrived_at) / count(*))::DOUBLE AS arrived_share,
       (count_if(dispatched_at IS NULL AND arrived_at IS NULL) / count(*))::DOUBLE AS no_dispatch_share
FROM raw_alarms GROUP BY yyyymm"""


def undescribed(alarms: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Non-NULL outcome codes in use that the outcome lookup lacks, with counts."""
    used = alarms.where(F.col("result_code").isNotNull())
    missing = used.join(F.broadcast(outcomes.select("result_code")), "result_code", "left_anti")
    return missing.groupBy("result_code").agg(F.count(F.lit(1)).alias("incidents"))


def undescribed_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Outcome codes of loaded incidents that no outcome describes."""
    a = Archive(spark, source_dir)
    return undescribed(a.raw_alarms, a.dim_outcomes)


UNDESCRIBED_CODES_SQL = with_tables("raw_alarms", "dim_outcomes") + """
SELECT result_code, count(*)::BIGINT AS incidents FROM raw_alarms
WHERE result_code IS NOT NULL AND result_code NOT IN (SELECT result_code FROM dim_outcomes)
GROUP BY result_code"""


def outcomes_by_month(alarms: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per month and outcome: description, incidents and how many had a crew sent."""
    counts = alarms.groupBy("yyyymm", "result_code").agg(
        F.count(F.lit(1)).alias("incidents"), F.count("dispatched_at").alias("dispatched"))
    outs = F.broadcast(outcomes.select("result_code", "result_description"))
    return counts.join(outs, "result_code", "left").select(
        "yyyymm", "result_code", "result_description", "incidents", "dispatched")


def incidents_by_month_outcome(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly incident counts per outcome with its description."""
    a = Archive(spark, source_dir)
    return outcomes_by_month(a.raw_alarms, a.outcomes_by_key)


INCIDENTS_BY_MONTH_OUTCOME_SQL = with_tables("raw_alarms", "dim_outcomes") + """
SELECT yyyymm, result_code, any_value(o.result_description) AS result_description,
       count(*)::BIGINT AS incidents, count(dispatched_at)::BIGINT AS dispatched
FROM raw_alarms a LEFT JOIN dim_outcomes o USING (result_code) GROUP BY yyyymm, result_code"""


def response_times(alarms: DataFrame) -> DataFrame:
    """Per month: exact nearest-rank percentiles of dispatch delay and crew travel time."""
    al = alarms.select("yyyymm", "dispatched_at", "arrived_at",
                       seconds_between(F.col("created"), F.col("dispatched_at")).alias("delay"),
                       seconds_between(F.col("dispatched_at"), F.col("arrived_at")).alias("travel"))
    counts = al.groupBy("yyyymm").agg(
        F.count("dispatched_at").alias("dispatched"), F.count("arrived_at").alias("arrived"),
        (F.count_if(F.col("delay") < 0) + F.count_if(F.col("travel") < 0)).alias("bad_intervals"))
    delay = nearest_rank(al.where(F.col("delay") >= 0), ["yyyymm"], "delay",
                         {"dispatch_p50": 50, "dispatch_p90": 90})
    travel = nearest_rank(al.where(F.col("travel") >= 0), ["yyyymm"], "travel",
                          {"travel_p50": 50, "travel_p90": 90})
    out = counts.join(delay, "yyyymm", "left").join(travel, "yyyymm", "left")
    return out.select("yyyymm", "dispatched", "arrived", "dispatch_p50", "dispatch_p90", "travel_p50",
                      "travel_p90", F.col("bad_intervals").cast("bigint"))


def crew_response_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly exact percentiles of time to dispatch and of crew travel time."""
    return response_times(Archive(spark, source_dir).raw_alarms)


CREW_RESPONSE_TIMES_SQL = with_tables("raw_alarms") + """
, d AS (SELECT yyyymm, dispatched_at, arrived_at, date_diff('second', created, dispatched_at) AS delay,
               date_diff('second', dispatched_at, arrived_at) AS travel FROM raw_alarms)
SELECT yyyymm, count(dispatched_at)::BIGINT AS dispatched, count(arrived_at)::BIGINT AS arrived,
       quantile_disc(delay, 0.5) FILTER (WHERE delay >= 0)::BIGINT AS dispatch_p50,
       quantile_disc(delay, 0.9) FILTER (WHERE delay >= 0)::BIGINT AS dispatch_p90,
       quantile_disc(travel, 0.5) FILTER (WHERE travel >= 0)::BIGINT AS travel_p50,
       quantile_disc(travel, 0.9) FILTER (WHERE travel >= 0)::BIGINT AS travel_p90,
       (count_if(coalesce(delay < 0, false)) + count_if(coalesce(travel < 0, false)))::BIGINT AS bad_intervals
FROM d GROUP BY yyyymm"""


def durations(alarms: DataFrame) -> DataFrame:
    """Per month: how long incidents stay open (mean, nearest-rank p50 and p95, max)."""
    al = alarms.select("yyyymm", seconds_between(F.col("created"), F.col("closed_at")).alias("d"))
    ok = F.when(F.col("d") >= 0, F.col("d"))
    stats = al.groupBy("yyyymm").agg(
        F.count(F.lit(1)).alias("incidents"), F.avg(ok).alias("mean_seconds"),
        F.max(ok).alias("max_seconds"), F.count_if(F.col("d") < 0).alias("negative_durations"))
    ranks = nearest_rank(al.where(F.col("d") >= 0), ["yyyymm"], "d", {"p50_seconds": 50, "p95_seconds": 95})
    return stats.join(ranks, "yyyymm", "left").select(
        "yyyymm", "incidents", "mean_seconds", "p50_seconds", "p95_seconds", "max_seconds", "negative_durations")


def incident_duration_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly statistics of incident duration from creation to closing."""
    return durations(Archive(spark, source_dir).raw_alarms)


INCIDENT_DURATION_STATS_SQL = with_tables("raw_alarms") + """
, d AS (SELECT yyyymm, date_diff('second', created, closed_at) AS d FROM raw_alarms)
SELECT yyyymm, count(*)::BIGINT AS incidents, avg(d) FILTER (WHERE d >= 0)::DOUBLE AS mean_seconds,
       quantile_disc(d, 0.5) FILTER (WHERE d >= 0)::BIGINT AS p50_seconds,
       quantile_disc(d, 0.95) FILTER (WHERE d >= 0)::BIGINT AS p95_seconds,
       max(d) FILTER (WHERE d >= 0)::BIGINT AS max_seconds, count_if(d < 0)::BIGINT AS negative_durations
FROM d GROUP BY yyyymm"""


def weekday_hour_matrix(alarms: DataFrame) -> DataFrame:
    """Incidents by weekday (1 Monday to 7 Sunday) and hour of creation, with dispatch share."""
    al = alarms.select(((F.dayofweek("created") + 5) % 7 + 1).alias("weekday"),
                       F.hour("created").alias("hour"), "dispatched_at")
    return (al.groupBy("weekday", "hour")
            .agg(F.count(F.lit(1)).alias("incidents"), F.count("dispatched_at").alias("dispatched"))
            .select(F.col("weekday").cast("int"), F.col("hour").cast("int"), "incidents", "dispatched",
                    _share("dispatched", "incidents").alias("dispatched_share")))


def alarm_hour_weekday_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Incidents by weekday and hour of creation, for a heat map."""
    return weekday_hour_matrix(Archive(spark, source_dir).raw_alarms)


ALARM_HOUR_WEEKDAY_MATRIX_SQL = with_tables("raw_alarms") + """
SELECT isodow(created)::INTEGER AS weekday, hour(created)::INTEGER AS hour, count(*)::BIGINT AS incidents,
       count(dispatched_at)::BIGINT AS dispatched, (count(dispatched_at) / count(*))::DOUBLE AS dispatched_share
FROM raw_alarms GROUP BY 1, 2"""


def same_day_repeats(alarms: DataFrame, min_incidents: int = 3) -> DataFrame:
    """Objects (markers excluded) with at least ``min_incidents`` incidents on one day."""
    al = alarms.where(~is_marker(F.col("object_id_anon"))).withColumn("day", F.to_date("created"))
    return (al.groupBy("object_id_anon", "day")
            .agg(F.count(F.lit(1)).alias("incidents"), F.count("dispatched_at").alias("dispatched"),
                 F.min("created").alias("first_created"), F.max("created").alias("last_created"))
            .where(F.col("incidents") >= min_incidents))


def repeat_incidents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Objects that raised three or more incidents on the same day."""
    return same_day_repeats(Archive(spark, source_dir).raw_alarms)


REPEAT_INCIDENTS_SQL = with_tables("raw_alarms") + """
SELECT object_id_anon, CAST(created AS DATE) AS day, count(*)::BIGINT AS incidents,
       count(dispatched_at)::BIGINT AS dispatched, min(created) AS first_created, max(created) AS last_created
FROM raw_alarms WHERE object_id_anon NOT IN ('system_id', 'unknown_id')
GROUP BY 1, 2 HAVING count(*) >= 3"""


def orphan_alarms_by_month(alarms: DataFrame, objects: DataFrame) -> DataFrame:
    """Per month: incidents, those whose key matches no object, and those with no key."""
    al = flag_existing(alarms.select("yyyymm", "object_id_anon"), objects.select("object_id_anon"),
                       "object_id_anon", "__known")
    return al.groupBy("yyyymm").agg(
        F.count(F.lit(1)).alias("incidents"), F.count_if(~F.col("__known")).alias("orphan_incidents"),
        F.count_if(F.col("object_id_anon") == UNKNOWN_ID).alias("unknown_key_incidents"))


def orphan_incidents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly loaded incidents whose object key matches no known object."""
    a = Archive(spark, source_dir)
    return orphan_alarms_by_month(a.raw_alarms, a.dim_objects)


ORPHAN_INCIDENTS_SQL = with_tables("raw_alarms", "object_keys") + """
SELECT yyyymm, count(*)::BIGINT AS incidents,
       count_if(object_id_anon NOT IN (SELECT k FROM object_keys))::BIGINT AS orphan_incidents,
       count_if(object_id_anon = 'unknown_id')::BIGINT AS unknown_key_incidents
FROM raw_alarms GROUP BY yyyymm"""


def anomaly_counts(alarms: DataFrame) -> DataFrame:
    """One row per kind of contradictory lifecycle times, with how many incidents show it."""
    c, cl, d, ar = (F.col(x) for x in ("created", "closed_at", "dispatched_at", "arrived_at"))
    rules = {
        "closed_before_created": cl < c,
        "dispatched_before_created": d < c,
        "arrived_without_dispatch": ar.isNotNull() & d.isNull(),
        "arrived_before_dispatch": ar < d,
        "closed_before_arrival": ar > cl,
    }
    counts = alarms.agg(*[F.count_if(cond).alias(name) for name, cond in rules.items()])
    stack = ", ".join(f"'{name}', {name}" for name in rules)
    return counts.selectExpr(f"stack({len(rules)}, {stack}) AS (anomaly, incidents)")


def incident_time_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts of loaded incidents whose lifecycle times contradict each other."""
    return anomaly_counts(Archive(spark, source_dir).raw_alarms)


INCIDENT_TIME_ANOMALIES_SQL = with_tables("raw_alarms") + """
SELECT 'closed_before_created' AS anomaly, count_if(coalesce(closed_at < created, false))::BIGINT AS incidents FROM raw_alarms
UNION ALL SELECT 'dispatched_before_created', count_if(coalesce(dispatched_at < created, false))::BIGINT FROM raw_alarms
UNION ALL SELECT 'arrived_without_dispatch', count_if(arrived_at IS NOT NULL AND dispatched_at IS NULL)::BIGINT FROM raw_alarms
UNION ALL SELECT 'arrived_before_dispatch', count_if(coalesce(arrived_at < dispatched_at, false))::BIGINT FROM raw_alarms
UNION ALL SELECT 'closed_before_arrival', count_if(coalesce(arrived_at > closed_at, false))::BIGINT FROM raw_alarms"""


# ---------------------------------------------------------------- links

def linked_event_distribution(alarms: DataFrame, links: DataFrame) -> DataFrame:
    """How many incidents have each number of linked events, 0 included."""
    per = links.groupBy("alarm_id").agg(F.count_distinct("event_id").alias("__n"))
    al = alarms.select("alarm_id").join(per, "alarm_id", "left")
    return (al.groupBy(F.coalesce(F.col("__n"), F.lit(0)).cast("bigint").alias("linked_events"))
            .agg(F.count(F.lit(1)).alias("incidents")))


def events_per_incident(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distribution of the number of linked events per loaded incident."""
    a = Archive(spark, source_dir)
    return linked_event_distribution(a.raw_alarms, a.fact_alarm_events)


EVENTS_PER_INCIDENT_SQL = with_tables("raw_alarms", "fact_alarm_events") + """
, per AS (SELECT a.alarm_id, count(DISTINCT l.event_id) AS n FROM raw_alarms a
          LEFT JOIN fact_alarm_events l USING (alarm_id) GROUP BY a.alarm_id)
SELECT n::BIGINT AS linked_events, count(*)::BIGINT AS incidents FROM per GROUP BY n"""


def event_span(alarms: DataFrame, links: DataFrame, events: DataFrame) -> DataFrame:
    """Per incident: linked stored events, their time span and the lead to creation."""
    linked = links.select("alarm_id", "event_id").join(events.select("event_id", "dttm"), "event_id")
    per = linked.groupBy("alarm_id").agg(F.count_distinct("event_id").alias("linked_events"),
                                         F.min("dttm").alias("first_event"), F.max("dttm").alias("last_event"))
    out = alarms.select("alarm_id", "created").join(per, "alarm_id", "left")
    return out.select("alarm_id", F.coalesce(F.col("linked_events"), F.lit(0)).cast("bigint").alias("linked_events"),
                      "first_event", "last_event",
                      seconds_between(F.col("first_event"), F.col("created")).alias("lead_seconds"))


def incident_event_span(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every incident, its linked stored events and their time span."""
    a = Archive(spark, source_dir)
    return event_span(a.raw_alarms, a.fact_alarm_events, a.raw_events)


INCIDENT_EVENT_SPAN_SQL = with_tables("raw_alarms", "fact_alarm_events", "raw_events") + """
, per AS (SELECT l.alarm_id, count(DISTINCT l.event_id) AS n, min(e.dttm) AS f, max(e.dttm) AS l
          FROM fact_alarm_events l JOIN raw_events e USING (event_id) GROUP BY l.alarm_id)
SELECT a.alarm_id, coalesce(n, 0)::BIGINT AS linked_events, f AS first_event, l AS last_event,
       date_diff('second', f, a.created)::BIGINT AS lead_seconds
FROM raw_alarms a LEFT JOIN per USING (alarm_id)"""


def unlinked_incidents(alarms: DataFrame, links: DataFrame) -> DataFrame:
    """Incidents that no link ties to any event."""
    return (alarms.join(links.select("alarm_id"), "alarm_id", "left_anti")
            .select("alarm_id", "created", "object_id_anon", "result_code"))


def incidents_without_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loaded incidents that no link ties to any event."""
    a = Archive(spark, source_dir)
    return unlinked_incidents(a.raw_alarms, a.fact_alarm_events)


INCIDENTS_WITHOUT_LINKS_SQL = with_tables("raw_alarms", "fact_alarm_events") + """
SELECT alarm_id, created, object_id_anon, result_code FROM raw_alarms
WHERE alarm_id NOT IN (SELECT alarm_id FROM fact_alarm_events)"""


def dangling(links: DataFrame, events: DataFrame, alarms: DataFrame) -> DataFrame:
    """Stored links whose event, incident or both are not stored."""
    ln = flag_existing_id(links.select("alarm_id", "event_id"), events.select("event_id"), "event_id", "__ev")
    ln = flag_existing_id(ln, alarms.select("alarm_id"), "alarm_id", "__al")
    missing = (F.when(~F.col("__ev") & ~F.col("__al"), "both")
               .when(~F.col("__ev"), "event").when(~F.col("__al"), "incident"))
    return ln.select("alarm_id", "event_id", missing.alias("missing")).where(F.col("missing").isNotNull())


def dangling_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored links whose event or incident is not in the warehouse."""
    a = Archive(spark, source_dir)
    return dangling(a.fact_alarm_events, a.raw_events, a.raw_alarms)


DANGLING_LINKS_SQL = with_tables("fact_alarm_events", "raw_events", "raw_alarms") + """
, f AS (SELECT alarm_id, event_id, event_id IN (SELECT event_id FROM raw_events) AS ev,
               alarm_id IN (SELECT alarm_id FROM raw_alarms) AS al FROM fact_alarm_events)
SELECT alarm_id, event_id, CASE WHEN NOT ev AND NOT al THEN 'both' WHEN NOT ev THEN 'event' ELSE 'incident' END AS missing
FROM f WHERE NOT ev OR NOT al"""


# ---------------------------------------------------------------- objects and whole warehouse

def category_status_counts(objects: DataFrame) -> DataFrame:
    """Object counts per (category, status), per category and in total."""
    rolled = objects.rollup("kateg_name", "status_name").agg(
        F.grouping_id().alias("__g"), F.count(F.lit(1)).alias("objects"),
        F.count_if(is_residential(F.col("kateg_name"))).alias("residential"))
    level = F.when(F.col("__g") == 0, "pair").when(F.col("__g") == 1, "category").otherwise("total")
    return rolled.select(level.alias("level"), "kateg_name", "status_name", "objects", "residential")


def category_status_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Object counts by category and guard status with subtotals and a total."""
    return category_status_counts(Archive(spark, source_dir).dim_objects)


# Objects with their category and status names, as the object dimension joins them.
_OBJECT_LOOKUPS_SQL = """objs AS (SELECT o.*, p.PROPERTY AS kateg_name, s.STATUS AS status_name,
                 lower(trim(p.PROPERTY)) IN ('квартира', 'мхиг') AS residential
          FROM defobj o LEFT JOIN obj_property p ON p.KOD = o.KATEG LEFT JOIN sp_status s ON s.KOD = o.GUARD)"""

CATEGORY_STATUS_ROLLUP_SQL = "WITH " + _OBJECT_LOOKUPS_SQL + """
SELECT CASE grouping(kateg_name, status_name) WHEN 0 THEN 'pair' WHEN 1 THEN 'category' ELSE 'total' END AS level,
       kateg_name, status_name, count(*)::BIGINT AS objects, count_if(coalesce(residential, false))::BIGINT AS residential
FROM objs GROUP BY ROLLUP (kateg_name, status_name)"""


def inventory_by_card_year(objects: DataFrame) -> DataFrame:
    """Objects by year of card creation: guarded, contracted, residential, without hardware."""
    return objects.groupBy(F.year("created_date").alias("year")).agg(
        F.count(F.lit(1)).alias("objects"),
        F.count_if(F.col("guard_code") == 1).alias("guarded"),
        F.count("contract_date").alias("with_contract"),
        F.count_if(F.col("contract_date") < F.to_date("created_date")).alias("contract_before_card"),
        F.count_if(is_residential(F.col("kateg_name"))).alias("residential"),
        F.count_if(F.col("hardware_code").isNull()).alias("no_hardware_code"))


def object_inventory_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Objects by year their card was created, with guard, contract and hardware counts."""
    return inventory_by_card_year(Archive(spark, source_dir).dim_objects)


OBJECT_INVENTORY_SUMMARY_SQL = "WITH " + _OBJECT_LOOKUPS_SQL + r"""
, hw AS (SELECT *, CASE WHEN regexp_matches(trim(BLKHARDWARE), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
                        THEN TRY_CAST(trim(BLKHARDWARE) AS DOUBLE) END AS n FROM objs)
SELECT year(CREATED)::INTEGER AS year, count(*)::BIGINT AS objects, count_if(coalesce(GUARD = 1, false))::BIGINT AS guarded,
       count(DATAZAKL)::BIGINT AS with_contract, count_if(coalesce(DATAZAKL < CREATED, false))::BIGINT AS contract_before_card,
       count_if(coalesce(residential, false))::BIGINT AS residential,
       count_if(n IS NULL OR n <> floor(n) OR n < 0 OR n > 255)::BIGINT AS no_hardware_code
FROM hw GROUP BY 1"""


def table_volumes(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count and covered period of each warehouse table (one aggregate each)."""
    periods = {"raw_events": "dttm", "raw_alarms": "created"}
    parts = []
    for name, df in tables.items():
        col = periods.get(name)
        lo = F.min(col) if col else F.lit(None).cast("timestamp_ntz")
        hi = F.max(col) if col else F.lit(None).cast("timestamp_ntz")
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count"), lo.alias("period_start"),
                            hi.alias("period_end")).select(F.lit(name).alias("table_name"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def volume_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count and covered period of each warehouse table."""
    a = Archive(spark, source_dir)
    return table_volumes({"dim_objects": a.objects_by_key, "dim_event_types": a.event_types_by_key,
                          "dim_outcomes": a.outcomes_by_key, "raw_events": a.raw_events,
                          "raw_alarms": a.raw_alarms, "fact_alarm_events": a.fact_alarm_events})


VOLUME_REPORT_SQL = with_tables("object_keys", "dim_event_types", "dim_outcomes", "raw_events", "raw_alarms",
                                "fact_alarm_events") + """
SELECT 'dim_objects' AS table_name, count(*)::BIGINT AS row_count, NULL::TIMESTAMP AS period_start,
       NULL::TIMESTAMP AS period_end FROM object_keys
UNION ALL SELECT 'dim_event_types', count(DISTINCT mess_low), NULL, NULL FROM dim_event_types
UNION ALL SELECT 'dim_outcomes', count(DISTINCT result_code), NULL, NULL FROM dim_outcomes
UNION ALL SELECT 'raw_events', count(*), min(dttm), max(dttm) FROM raw_events
UNION ALL SELECT 'raw_alarms', count(*), min(created), max(created) FROM raw_alarms
UNION ALL SELECT 'fact_alarm_events', count(*), NULL, NULL FROM fact_alarm_events"""


def kpi_by_month(events: DataFrame, alarms: DataFrame, links: DataFrame) -> DataFrame:
    """One row per month of events or incidents with the headline figures."""
    ev = flag_converted(events.select("event_id", "yyyymm", "has_object_ref"), links, alarms)
    ev_m = ev.groupBy("yyyymm").agg(
        F.count(F.lit(1)).alias("events"), F.count_if(~F.col("has_object_ref")).alias("__orph"),
        F.count_if("converted").alias("__conv"))
    al = alarms.select("yyyymm", "dispatched_at", seconds_between(F.col("created"), F.col("closed_at")).alias("d"))
    al_m = al.groupBy("yyyymm").agg(F.count(F.lit(1)).alias("incidents"),
                                     F.count("dispatched_at").alias("__disp"))
    p50 = nearest_rank(al.where(F.col("d") >= 0), ["yyyymm"], "d", {"close_p50_seconds": 50})
    out = ev_m.join(al_m, "yyyymm", "full").join(p50, "yyyymm", "left")
    return out.select(
        "yyyymm", F.coalesce(F.col("events"), F.lit(0)).cast("bigint").alias("events"),
        _share("__orph", "events").alias("orphan_share"),
        F.coalesce(F.col("incidents"), F.lit(0)).cast("bigint").alias("incidents"),
        _share("__conv", "events").alias("conversion_rate"),
        _share("__disp", "incidents").alias("dispatched_share"), "close_p50_seconds")


def monthly_kpi_dashboard(spark: SparkSession, source_dir: str) -> DataFrame:
    """One monthly row of headline figures for the main dashboard."""
    a = Archive(spark, source_dir)
    return kpi_by_month(a.raw_events, a.raw_alarms, a.fact_alarm_events)


# ---------------------------------------------------------------- code traffic and object segments

def code_traffic(events: DataFrame, event_types: DataFrame) -> DataFrame:
    """Per event code: its description, category and alarm flag, events, distinct objects and orphans."""
    per = events.groupBy("mess_low").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("object_id_anon").alias("objects"),
        F.count_if(~F.col("has_object_ref")).alias("orphan_events"))
    types = F.broadcast(event_types.select("mess_low", "alarm_mess", "category_name", "is_alarm"))
    return per.join(types, "mess_low", "left").select(
        "mess_low", "alarm_mess", "category_name", "is_alarm", "events", "objects", "orphan_events")


def events_by_code(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which event codes carry the traffic, with their descriptions and orphan counts."""
    a = Archive(spark, source_dir)
    return code_traffic(a.raw_events, a.event_types_by_key)


EVENTS_BY_CODE_SQL = with_tables("raw_events", "dim_event_types") + """
SELECT e.mess_low, any_value(t.alarm_mess) AS alarm_mess, any_value(t.category_name) AS category_name,
       any_value(t.is_alarm) AS is_alarm, count(*)::BIGINT AS events,
       count(DISTINCT object_id_anon)::BIGINT AS objects, count_if(NOT has_object_ref)::BIGINT AS orphan_events
FROM raw_events e LEFT JOIN dim_event_types t USING (mess_low) GROUP BY e.mess_low"""


def incidents_by_segment(alarms: DataFrame, objects: DataFrame) -> DataFrame:
    """Incidents per object category and guard status (NULL when the object is unknown), with dispatch share."""
    al = left_join_per_key(alarms.select("object_id_anon", "dispatched_at", "arrived_at"),
                           objects.select("object_id_anon", "kateg_name", "status_name"), "object_id_anon")
    return (al.groupBy("kateg_name", "status_name")
            .agg(F.count(F.lit(1)).alias("incidents"), F.count_distinct("object_id_anon").alias("objects"),
                 F.count("dispatched_at").alias("dispatched"), F.count("arrived_at").alias("arrived"))
            .select("kateg_name", "status_name", "incidents", "objects", "dispatched", "arrived",
                    _share("dispatched", "incidents").alias("dispatched_share")))


def incidents_by_object_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Incidents by object category and guard status, for dispatch planning per segment."""
    a = Archive(spark, source_dir)
    return incidents_by_segment(a.raw_alarms, a.objects_by_key)
