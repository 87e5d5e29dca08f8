"""Data-quality jobs over the raw source extracts.

They show what the load will keep, reject or repair, so bad extracts are
found before a run fails: fill rates, repeated rows, late and out-of-range
times, hardware codes, lookup misses and the load's own validation rules.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nightwatch.functions.conform import (DEFAULT_CUTOFF, month_key, parse_number, since, ts_literal,
                                          whole_in_range)
from nightwatch.operators.buckets import gather_buckets, with_bucket
from nightwatch.operators.dedup import one_per_id
from nightwatch.operators.joins import broadcast_if_small, shuffle_tasks
from nightwatch.operators.stats import seconds_between
from nightwatch.operators.validate import count_violations
from nightwatch.plans import builds
from nightwatch.plans.archive import Archive
from nightwatch.schemas import SOURCE_TABLES


def fill_rates(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: rows, non-NULL values and their share (one aggregate per table)."""
    parts = []
    for name, df in tables.items():
        cols = df.columns
        counts = df.agg(F.count(F.lit(1)).alias("__total"), *[F.count(c).alias(f"__c{i}") for i, c in enumerate(cols)])
        stack = ", ".join(f"'{c}', __c{i}" for i, c in enumerate(cols))
        parts.append(counts.selectExpr(f"'{name}' AS table_name", f"stack({len(cols)}, {stack}) AS (column_name, filled)",
                                       "__total AS total_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "column_name", "total_rows", "filled",
                      F.try_divide(F.col("filled").cast("double"), F.col("total_rows").cast("double")).alias("fill_rate"))


def fill_rate_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of non-NULL values in every column of every source table."""
    a = Archive(spark, source_dir)
    return fill_rates({name: a.source(name) for name in SOURCE_TABLES})


def repeated_rows(event_data: DataFrame, alarm_event: DataFrame) -> DataFrame:
    """Event ids and links that the extracts repeat, and whether all copies agree.

    Copies agree when the smallest and largest whole row of an id are equal
    (NULL equal to NULL): one grouped aggregate, combined map-side, instead of
    a distinct count that would shuffle twice.
    """
    row = F.struct(*event_data.columns)
    ev = (event_data.groupBy("EVENTID")
          .agg(F.count(F.lit(1)).alias("copies"), F.min(row).alias("__lo"), F.max(row).alias("__hi"))
          .where(F.col("copies") > 1)
          .select(F.lit("event_data").alias("table_name"), F.col("EVENTID").alias("event_id"),
                  F.lit(None).cast("bigint").alias("alarm_id"), "copies",
                  F.col("__lo").eqNullSafe(F.col("__hi")).alias("identical")))
    ln = (alarm_event.groupBy("EVENTID", "ALARMID").agg(F.count(F.lit(1)).alias("copies"))
          .where(F.col("copies") > 1)
          .select(F.lit("alarm_event").alias("table_name"), F.col("EVENTID").alias("event_id"),
                  F.col("ALARMID").alias("alarm_id"), "copies", F.lit(True).alias("identical")))
    return ev.unionByName(ln)


def duplicate_export_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ids and links repeated in the raw extracts, and whether the copies agree."""
    a = Archive(spark, source_dir)
    return repeated_rows(a.event_data, a.alarm_event)


DUPLICATE_EXPORT_ROWS_SQL = """
SELECT 'event_data' AS table_name, EVENTID::BIGINT AS event_id, NULL::BIGINT AS alarm_id, count(*)::BIGINT AS copies,
       count(DISTINCT (EVENTID, DTTM, GRP, MDM, MESSLOW)) = 1 AS identical
FROM event_data GROUP BY EVENTID HAVING count(*) > 1
UNION ALL
SELECT 'alarm_event', EVENTID, ALARMID, count(*), true FROM alarm_event GROUP BY EVENTID, ALARMID HAVING count(*) > 1"""


def late_arrivals(event_data: DataFrame, start: str = "2016-01-01 00:00:00", end: str = "2021-01-01 00:00:00",
                  min_lateness_seconds: int = 3600, rows_per_block: int | None = None) -> DataFrame:
    """Events whose time lies well behind the latest time of events that arrived before them.

    The high-water mark is a running maximum in id order, computed in two
    levels so that no task sees the whole table: rows are stored in range
    partitions of the id, each takes a running max inside itself, and the
    maxima of all earlier ones come from a window over one row per partition.
    Their number follows the size of the input, or ``rows_per_block`` if given.
    """
    ev = (event_data.where((F.col("DTTM") >= ts_literal(start)) & (F.col("DTTM") < ts_literal(end)))
          .select("EVENTID", "DTTM"))
    ev = one_per_id(ev, "EVENTID")
    tasks = max(1, -(-ev.count() // rows_per_block)) if rows_per_block else shuffle_tasks(ev)
    ev = with_bucket(ev, "EVENTID", "DTTM", tasks=tasks)
    per_bucket = ev.groupBy("__bucket").agg(F.max("DTTM").alias("__last"))
    w_before = Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select("__bucket", F.max("__last").over(w_before).alias("__before"))
    w_in = Window.partitionBy("__bucket").orderBy("EVENTID").rowsBetween(Window.unboundedPreceding, -1)
    ev = gather_buckets(ev.join(F.broadcast(carried), "__bucket"), tasks).withColumn("high_water", F.greatest(F.max("DTTM").over(w_in), "__before"))
    limit = F.expr(f"INTERVAL {int(min_lateness_seconds)} SECONDS")
    return (ev.select(F.col("EVENTID").alias("event_id"), F.col("DTTM").alias("dttm"), "high_water")
            .where(F.col("high_water") > F.col("dttm") + limit)
            .withColumn("lateness_seconds", seconds_between(F.col("dttm"), F.col("high_water"))))


def late_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events arriving more than an hour behind the high-water mark of earlier ids."""
    return late_arrivals(Archive(spark, source_dir).event_data)


LATE_EVENTS_SQL = """
WITH e AS (SELECT DISTINCT EVENTID, DTTM FROM event_data
           WHERE DTTM >= TIMESTAMP '2016-01-01' AND DTTM < TIMESTAMP '2021-01-01'),
h AS (SELECT EVENTID, DTTM, max(DTTM) OVER (ORDER BY EVENTID ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS hw FROM e)
SELECT EVENTID::BIGINT AS event_id, DTTM AS dttm, hw AS high_water,
       (epoch_us(hw) - epoch_us(DTTM)) // 1000000 AS lateness_seconds
FROM h WHERE hw > DTTM + INTERVAL 3600 SECOND"""


TIME_COLUMNS = {"event_data": ("DTTM",), "alarm": ("CREATED", "PROCESSED", "SENT", "ARRIVED"),
                "defobj": ("CREATED", "DATAZAKL")}


def year_histogram(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per (table, time column, calendar year), NULL years included; one scan per table."""
    parts = []
    for name, df in tables.items():
        cols = TIME_COLUMNS[name]
        pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.year(c).alias("year"))
                                    for c in cols])).alias("__p")
        parts.append(df.select(pairs).select(F.lit(name).alias("table_name"), "__p.column_name", "__p.year"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("table_name", "column_name", "year").agg(F.count(F.lit(1)).alias("rows"))


def out_of_range_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Year histogram of every source time column."""
    a = Archive(spark, source_dir)
    return year_histogram({"event_data": a.event_data, "alarm": a.alarm, "defobj": a.defobj})


OUT_OF_RANGE_TIMES_SQL = """
SELECT table_name, column_name, y::INTEGER AS year, count(*)::BIGINT AS rows FROM (
  SELECT 'event_data' AS table_name, 'DTTM' AS column_name, year(DTTM) AS y FROM event_data
  UNION ALL SELECT 'alarm', 'CREATED', year(CREATED) FROM alarm
  UNION ALL SELECT 'alarm', 'PROCESSED', year(PROCESSED) FROM alarm
  UNION ALL SELECT 'alarm', 'SENT', year(SENT) FROM alarm
  UNION ALL SELECT 'alarm', 'ARRIVED', year(ARRIVED) FROM alarm
  UNION ALL SELECT 'defobj', 'CREATED', year(CREATED) FROM defobj
  UNION ALL SELECT 'defobj', 'DATAZAKL', year(DATAZAKL) FROM defobj) u
GROUP BY 1, 2, 3"""


def system_key_codes(event_data: DataFrame, cutoff: str | dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Events of the system group 0 by cell and code, with first and last time."""
    ev = (event_data.where((F.col("GRP") == 0) & since(F.col("DTTM"), cutoff))
          .select("EVENTID", "MDM", "MESSLOW", "DTTM").dropDuplicates(["EVENTID"]))
    return (ev.groupBy(F.col("MDM").alias("mdm"), F.col("MESSLOW").alias("mess_low"))
            .agg(F.count(F.lit(1)).alias("events"), F.min("DTTM").alias("first_seen"),
                 F.max("DTTM").alias("last_seen")))


def system_key_events_by_code(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events with the monitoring centre's system keys, by cell and event code."""
    return system_key_codes(Archive(spark, source_dir).event_data)


SYSTEM_KEY_EVENTS_BY_CODE_SQL = """
SELECT MDM AS mdm, MESSLOW AS mess_low, count(*)::BIGINT AS events, min(DTTM) AS first_seen, max(DTTM) AS last_seen
FROM (SELECT DISTINCT EVENTID, DTTM, GRP, MDM, MESSLOW FROM event_data
      WHERE GRP = 0 AND DTTM >= TIMESTAMP '2017-01-01 00:00:00') e
GROUP BY MDM, MESSLOW"""


def hardware_audit(defobj: DataFrame, sp_blkhard: DataFrame) -> DataFrame:
    """Each distinct raw hardware code text, classified by whether it parses and has a model."""
    per = defobj.groupBy(F.col("BLKHARDWARE").alias("blkhardware")).agg(F.count(F.lit(1)).alias("objects"))
    models = sp_blkhard.select(F.col("BLKHARDWARE").alias("blkhardware"), F.lit(True).alias("__model"))
    per = per.join(broadcast_if_small(models), "blkhardware", "left")
    n = parse_number(F.col("blkhardware"))
    code = F.when(whole_in_range(n, 0, 255), n.cast("smallint"))
    issue = (F.when(F.col("blkhardware").isNull(), "null")
             .when(n.isNotNull() & ~whole_in_range(n, 0, 255), "out_of_range")
             .when(n.isNull(), "unparsable")
             .when(F.col("blkhardware") != code.cast("string"), "not_canonical")
             .when(F.col("__model").isNull(), "no_model")
             .otherwise("ok"))
    return per.select("blkhardware", "objects", code.alias("hardware_code"), issue.alias("issue"))


def hardware_code_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw hardware code texts classified by parse result and model lookup."""
    a = Archive(spark, source_dir)
    return hardware_audit(a.defobj, a.source("sp_blkhard"))


def lookup_misses(defobj: DataFrame, obj_property: DataFrame, sp_status: DataFrame,
                  mess: DataFrame, mess_cat: DataFrame) -> DataFrame:
    """Non-NULL codes that their lookup table lacks, with how many rows use them."""
    def miss(df: DataFrame, col: str, lookup: DataFrame, key: str, label: str) -> DataFrame:
        keys = F.broadcast(lookup.select(F.col(key).alias(col)))
        return (df.where(F.col(col).isNotNull()).join(keys, col, "left_anti")
                .groupBy(F.col(col).cast("smallint").alias("code")).agg(F.count(F.lit(1)).alias("rows"))
                .select(F.lit(label).alias("lookup"), "code", "rows"))
    return (miss(defobj, "KATEG", obj_property, "KOD", "obj_property")
            .unionByName(miss(defobj, "GUARD", sp_status, "KOD", "sp_status"))
            .unionByName(miss(mess, "CATEGORY", mess_cat, "ID", "mess_cat")))


def lookup_miss_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Codes in objects and event types that their lookups lack."""
    a = Archive(spark, source_dir)
    return lookup_misses(a.defobj, a.source("obj_property"), a.source("sp_status"), a.source("mess"),
                         a.source("mess_cat"))


LOOKUP_MISS_REPORT_SQL = """
SELECT 'obj_property' AS lookup, KATEG::SMALLINT AS code, count(*)::BIGINT AS rows FROM defobj
WHERE KATEG IS NOT NULL AND KATEG NOT IN (SELECT KOD FROM obj_property) GROUP BY KATEG
UNION ALL SELECT 'sp_status', GUARD, count(*) FROM defobj
WHERE GUARD IS NOT NULL AND GUARD NOT IN (SELECT KOD FROM sp_status) GROUP BY GUARD
UNION ALL SELECT 'mess_cat', CATEGORY, count(*) FROM mess
WHERE CATEGORY IS NOT NULL AND CATEGORY NOT IN (SELECT ID FROM mess_cat) GROUP BY CATEGORY"""


def rejected_rows(a: Archive) -> DataFrame:
    """Per source table, column and rule: rows among those the load keeps that fail it."""
    cutoff = a.cutoff
    parts = [
        count_violations(a.defobj, builds.object_checks()),
        count_violations(a.source("mess"), builds.event_type_checks()),
        count_violations(a.source("otvet"), builds.outcome_checks()),
        count_violations(a.event_data.where(since(F.col("DTTM"), cutoff)), builds.event_checks()),
        count_violations(a.alarm.where(since(F.col("CREATED"), cutoff)), builds.alarm_checks()),
        count_violations(a.alarm_event.where(F.col("ALARMID") >= builds.first_loaded_alarm(a.alarm, cutoff)),
                         builds.link_checks()),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def validate_source_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many kept source rows each validation rule of the load would reject."""
    return rejected_rows(Archive(spark, source_dir))


def reconcile_months(event_data: DataFrame, stored_events: DataFrame,
                     cutoff: str | dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Per month: source events, stored events, and ids missing or extra in the store.

    A full outer join of distinct (month, id) pairs from both sides, both
    shuffled on the same keys, then one aggregate per month.
    """
    src = (event_data.where(since(F.col("DTTM"), cutoff))
           .select(F.col("EVENTID").alias("event_id"), month_key(F.col("DTTM")).alias("yyyymm"))
           .distinct().withColumn("__src", F.lit(True)))
    st = stored_events.select("event_id", "yyyymm").withColumn("__st", F.lit(True))
    st_ids = st.select("yyyymm", "event_id").distinct().withColumn("__st_any", F.lit(True))
    rows = st.groupBy("yyyymm").agg(F.count(F.lit(1)).alias("stored_events"))
    both = src.join(st_ids, ["yyyymm", "event_id"], "full")
    per = both.groupBy("yyyymm").agg(
        F.count_if(F.col("__src").isNotNull()).alias("source_events"),
        F.count_if(F.col("__src").isNotNull() & F.col("__st_any").isNull()).alias("missing"),
        F.count_if(F.col("__src").isNull()).alias("extra"))
    return per.join(rows, "yyyymm", "left").select(
        "yyyymm", "source_events", F.coalesce(F.col("stored_events"), F.lit(0)).cast("bigint").alias("stored_events"),
        "missing", "extra")
