"""Loading the stored warehouse: full and incremental loads, expiry, lookups, corrections and erasure.

Tables are stored in parts (see ``nightwatch.plans.parts``): the two facts by
month, the links by ranges of incident ids.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nightwatch.functions.conform import DEFAULT_CUTOFF, ts_literal
from nightwatch.operators.dedup import latest_by_key
from nightwatch.operators.joins import broadcast_if_small, flag_existing, flag_existing_id
from nightwatch.operators.validate import guard
from nightwatch.plans import builds
from nightwatch.plans.archive import Archive
from nightwatch.plans.parts import (append, create_warehouse, current_parts, drop_slices, keys_hash, parts_with_ids,
                                    remove_replaced, rewrite, rows_of_parts, slice_of, upsert, writer_lock)
from nightwatch.plans.quality import rejected_rows
from nightwatch.schemas import WAREHOUSE
from nightwatch.session import fresh_dir, store


def validation_report(a: Archive) -> DataFrame:
    """Violations of every build's checks over the rows the load keeps."""
    return rejected_rows(a)


def stored_summary(spark: SparkSession, database: str) -> DataFrame:
    """Per stored table: rows and smallest and largest id (NULL for objects)."""
    parts = []
    for spec in WAREHOUSE.values():
        df = spark.table(f"{database}.{spec.name}")
        lo = F.min(spec.id_col).cast("bigint") if spec.id_col else F.lit(None).cast("bigint")
        hi = F.max(spec.id_col).cast("bigint") if spec.id_col else F.lit(None).cast("bigint")
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count"), lo.alias("min_key"), hi.alias("max_key"))
                     .select(F.lit(spec.name).alias("table_name"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_all(spark: SparkSession, source: str | Mapping[str, DataFrame], database: str, *, location: str | None = None,
             loaded_at: str | dt.datetime | None = None,
             cutoff: str | dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Full load: validate all six builds, then upsert each into the warehouse.

    ``source`` is a folder of Parquet tables or a mapping from table name to
    DataFrame, such as tables read from a database.  Nothing is written unless
    every check passes.  ``loaded_at`` defaults to
    the current wall-clock time, one value for the whole run.  Returns the
    stored tables' summary.
    """
    stamp = loaded_at or dt.datetime.now().isoformat(sep=" ")
    a = Archive(spark, source, loaded_at=stamp, cutoff=cutoff)
    bad = [r for r in validation_report(a).collect() if r.violations]
    if bad:
        detail = "; ".join(f"{r.table_name}.{r.column_name} {r.rule}: {r.violations}" for r in bad)
        raise ValueError(f"source rows fail validation, nothing written: {detail}")
    create_warehouse(spark, database, location)
    for name, df in a.tables().items():
        upsert(spark, df, database, name)
    return stored_summary(spark, database)


def load_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full load into a new database under the shared folder; returns the stored summary."""
    root = fresh_dir(spark, "warehouse")
    database = f"nightwatch_{uuid.uuid4().hex[:12]}"
    return load_all(spark, source_dir, database, location=f"{root}/db", loaded_at=builds.DEFAULT_LOADED_AT)


def _largest_id(spark: SparkSession, database: str, table: str) -> int | None:
    """Largest stored id; only the part that holds it is read."""
    parts = current_parts(spark, database, table)
    last = [max(parts, key=lambda p: p.high)] if parts else []
    return rows_of_parts(spark, database, table, last).agg(F.max(WAREHOUSE[table].id_col)).first()[0]


def load_events_increment(spark: SparkSession, event_data: DataFrame, defobj: DataFrame, database: str, *,
                          loaded_at: str | dt.datetime | None = None,
                          cutoff: str | dt.datetime = DEFAULT_CUTOFF) -> int | None:
    """Append events with an id above the largest stored one; returns the new largest id.

    A run adds all its events at once or none, so one that was stopped is
    simply repeated.  With an empty table everything is loaded.  The id filter
    is a literal, so it reaches the Parquet scan of the source.  Corrections
    to already stored ids are not picked up (see ``repair``).
    """
    stamp = loaded_at or dt.datetime.now().isoformat(sep=" ")
    with writer_lock(spark, database, "raw_events"):
        mark = _largest_id(spark, database, "raw_events")
        source = event_data if mark is None else event_data.where(F.col("EVENTID") > F.lit(mark))
        append(builds.build_raw_events(source, defobj, stamp, cutoff), database, "raw_events")
        return _largest_id(spark, database, "raw_events")


def _missing_links(spark: SparkSession, alarm_event: DataFrame, database: str, first: int) -> DataFrame:
    """Source links from incident ``first`` on that are not stored.

    Source and stored links are compared by number and combined hash per
    range of incident ids; stored links are read only where these differ.
    """
    spec = WAREHOUSE["fact_alarm_events"]
    links = guard(alarm_event.where(F.col("ALARMID") >= F.lit(first)), builds.link_checks()) \
        .select(F.col("ALARMID").alias("alarm_id"), F.col("EVENTID").alias("event_id")).distinct()
    stored: dict[int, tuple[int, int]] = {}
    parts = current_parts(spark, database, spec.name)
    for p in parts:
        rows, combined = stored.get(p.slice, (0, 0))
        stored[p.slice] = rows + p.rows, combined ^ p.keys_hash
    # One row per range of ids.
    ranges = links.groupBy(slice_of(spec)).agg(F.count("*"), keys_hash(spec)).collect()
    changed = [s for s, *found in ranges if stored.get(s) != tuple(found)]
    if not changed:
        return links.limit(0)
    links = links.where((F.col("alarm_id") >= min(changed) * spec.id_range) & slice_of(spec).isin(changed))
    known = rows_of_parts(spark, database, spec.name, [p for p in parts if p.slice in changed])
    return links.join(known.select("alarm_id", "event_id"), ["alarm_id", "event_id"], "left_anti")


def load_incidents_increment(spark: SparkSession, alarm: DataFrame, alarm_event: DataFrame, database: str, *,
                             loaded_at: str | dt.datetime | None = None,
                             cutoff: str | dt.datetime = DEFAULT_CUTOFF) -> int | None:
    """Append incidents above the largest stored id, and links not stored yet.

    Links count from the smallest stored incident on, as in a full load, and
    may name events or incidents that are absent; a link without an event id
    fails the run.  A stopped run is simply repeated.  Returns the largest
    stored incident id.
    """
    stamp = loaded_at or dt.datetime.now().isoformat(sep=" ")
    with writer_lock(spark, database, "raw_alarms"), writer_lock(spark, database, "fact_alarm_events"):
        mark = _largest_id(spark, database, "raw_alarms")
        source = alarm if mark is None else alarm.where(F.col("ALARMID") > F.lit(mark))
        append(builds.build_raw_alarms(source, stamp, cutoff), database, "raw_alarms")
        first = min((p.low for p in current_parts(spark, database, "raw_alarms")), default=None)
        if first is not None:
            links = _missing_links(spark, alarm_event, database, first)
            append(links.withColumn("loaded_at", ts_literal(stamp)), database, "fact_alarm_events")
        return _largest_id(spark, database, "raw_alarms")


def expire(spark: SparkSession, database: str, before_yyyymm: int,
           tables: Iterable[str] = ("raw_events", "raw_alarms")) -> None:
    """Remove whole months older than ``before_yyyymm``, with all files that earlier writes of them left.

    The remaining months and tables without months are not touched.
    """
    for table in tables:
        if not WAREHOUSE[table].month_col:
            raise ValueError(f"{table} is not partitioned by month")
        drop_slices(spark, database, table, lambda month: month < before_yyyymm)


def month_counts(spark: SparkSession, database: str, tables: Iterable[str] = ("raw_events", "raw_alarms")) -> DataFrame:
    """Rows per stored month of each month-partitioned table."""
    parts = [spark.table(f"{database}.{t}").groupBy("yyyymm").agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(t).alias("table_name"), "yyyymm", "row_count") for t in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def months_between(start: str | dt.datetime, end: str | dt.datetime) -> list[int]:
    """``yyyymm`` of every month that the period [start, end) touches."""
    s = start if isinstance(start, dt.datetime) else dt.datetime.fromisoformat(str(start))
    e = end if isinstance(end, dt.datetime) else dt.datetime.fromisoformat(str(end))
    if e <= s:
        return []
    last = e - dt.timedelta(microseconds=1)
    months, y, m = [], s.year, s.month
    while (y, m) <= (last.year, last.month):
        months.append(y * 100 + m)
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return months


def _lookup(spark: SparkSession, database: str, table: str, ids: Iterable[int] | DataFrame,
            start: str | dt.datetime | None, end: str | dt.datetime | None) -> DataFrame:
    """Stored rows of a monthly table with an id in ``ids`` or a time in [start, end), each once.

    Both kinds of search read only parts that can hold their rows.  A list of ids
    becomes a filter of the Parquet scan, which skips files and row groups by
    their statistics; a DataFrame of ids, however large, is joined.
    """
    spec = WAREHOUSE[table]
    month, key, time_col = F.col(spec.month_col), F.col(spec.id_col), F.col(spec.time_col)
    if not isinstance(ids, DataFrame):
        ids = sorted({int(i) for i in ids})
    by_id = rows_of_parts(spark, database, table, parts_with_ids(spark, database, table, ids))
    by_id = by_id.join(ids.toDF(spec.id_col), spec.id_col, "left_semi") if isinstance(ids, DataFrame) else by_id.where(key.isin(ids))
    if start is None or end is None:
        return by_id
    in_period = (time_col >= ts_literal(start)) & (time_col < ts_literal(end))
    stored = spark.table(f"{database}.{table}")
    return stored.where(month.isin(months_between(start, end)) & in_period).unionByName(by_id.where(~in_period))


def lookup_events(spark: SparkSession, database: str, ids: Iterable[int] | DataFrame = (),
                  start: str | dt.datetime | None = None, end: str | dt.datetime | None = None) -> DataFrame:
    """Stored events with an id in ``ids`` or a time in [start, end), each once (see ``_lookup``)."""
    return _lookup(spark, database, "raw_events", ids, start, end)


def lookup_incidents(spark: SparkSession, database: str, event_types: DataFrame, ids: Iterable[int] | DataFrame = (),
                     start: str | dt.datetime | None = None, end: str | dt.datetime | None = None) -> DataFrame:
    """Stored incidents with an id in ``ids`` or created in [start, end), with their events in time order.

    One row per incident and stored event, numbered by time and then id; an
    incident without stored events has one row with NULL event columns.
    ``event_types`` gives the text (``alarm_mess``) of each code (``mess_low``).
    """
    incidents = _lookup(spark, database, "raw_alarms", ids, start, end).drop("yyyymm", "loaded_at")
    wanted = incidents.select("alarm_id")
    links = rows_of_parts(spark, database, "fact_alarm_events", parts_with_ids(spark, database, "fact_alarm_events", wanted))
    # Stored, since the linked events decide which parts of the events are opened.
    links = store(links.select("alarm_id", "event_id").join(wanted, "alarm_id", "left_semi"), "links")
    events = lookup_events(spark, database, links.select("event_id").distinct()).select("event_id", "dttm", "mess_low")
    # Event types are keyed by a smallint code.
    texts = F.broadcast(event_types.select("mess_low", "alarm_mess"))
    order = Window.partitionBy("alarm_id").orderBy("dttm", "event_id")
    linked = links.join(events, "event_id").join(texts, "mess_low", "left").withColumn("event_no", F.row_number().over(order))
    return incidents.join(linked, "alarm_id", "left").select(
        *incidents.columns, "event_no", "event_id", "dttm", "mess_low", "alarm_mess")


def refresh_object_flags(spark: SparkSession, database: str, defobj: DataFrame, *,
                         loaded_at: str | dt.datetime | None = None) -> list[int]:
    """Correct ``has_object_ref`` of stored events after object cards came or went.

    Only months in which a flag changes are rewritten; only changed rows get
    the new ``loaded_at``.  Returns those months.
    """
    stamp = loaded_at or dt.datetime.now().isoformat(sep=" ")
    current = lambda rows: flag_existing(rows, builds.object_keys(defobj), "object_id_anon", "known")
    stale = F.col("known") != F.col("has_object_ref")
    with writer_lock(spark, database, "raw_events"):
        stored = spark.table(f"{database}.raw_events")
        kinds = stored.select("object_id_anon", "has_object_ref", "yyyymm").distinct()
        # Bounded by the calendar.
        months = sorted(r[0] for r in current(kinds).where(stale).select("yyyymm").distinct().collect())
        if months:
            rows = current(stored.where(F.col("yyyymm").isin(months)))
            rows = rows.withColumn("loaded_at", F.when(stale, ts_literal(stamp)).otherwise(F.col("loaded_at"))) \
                .withColumn("has_object_ref", F.col("known"))
            rewrite(rows, database, "raw_events", dict.fromkeys(months, 0))
    return months


# Columns that a reload may change although the source row is the same.
LOAD_COLUMNS = ("loaded_at", "has_object_ref")


def repair(spark: SparkSession, database: str, table: str, expected: DataFrame) -> DataFrame:
    """Make a stored monthly fact match ``expected``, the rows that its source gives now.

    Lost rows are added and differing ones replaced, also across months; rows
    whose source row is gone stay.  Only months with such rows are rewritten,
    and all of them change at once.  Returns ``table_name``, ``row_id``,
    ``finding`` (``lost``, ``differs`` or ``source_gone``) and the row's
    month after the repair.
    """
    spec = WAREHOUSE[table]
    compared = [c for c in spec.columns if c not in LOAD_COLUMNS]
    with writer_lock(spark, database, table):
        stored = spark.table(f"{database}.{table}")
        now = expected.select(F.col(spec.id_col).alias("row_id"), F.struct(compared).alias("now"))
        then = stored.select(F.col(spec.id_col).alias("row_id"), F.struct(compared).alias("then"))
        finding = F.when(F.col("then").isNull(), "lost").when(F.col("now").isNull(), "source_gone") \
            .when(F.col("now") != F.col("then"), "differs")
        found = now.join(then, "row_id", "full").withColumn("finding", finding).where("finding is not null").select(
            F.lit(table).alias("table_name"), "row_id", "finding", F.coalesce("now.yyyymm", "then.yyyymm").alias("yyyymm"),
            F.col("then.yyyymm").alias("stored_in"))
        found = store(found, "findings")
        wrong = found.where("finding != 'source_gone'")
        ids = wrong.select(F.col("row_id").alias(spec.id_col)).distinct()
        # Rows that each month gains; bounded by the calendar.
        months = {r.yyyymm: r.n for r in wrong.groupBy("yyyymm").agg(F.count("*").alias("n")).collect()}
        months = dict.fromkeys((r[0] for r in wrong.where("stored_in is not null").select("stored_in").distinct().collect()), 0) | months
        if months:
            kept = stored.where(F.col("yyyymm").isin(list(months))).join(ids, spec.id_col, "left_anti")
            right = expected.select(spec.columns).join(ids, spec.id_col, "left_semi")
            rewrite(kept.unionByName(right), database, table, months)
    return found.drop("stored_in").distinct()


def _erase(rows: DataFrame, database: str, table: str) -> None:
    """Rewrite the slices of a table without the rows marked ``erased``; ``rows`` are all its rows."""
    spark, spec = rows.sparkSession, WAREHOUSE[table]
    with writer_lock(spark, database, table):
        slices = [r[0] for r in rows.where("erased").select(slice_of(spec)).distinct().collect()]
        if slices:
            rewrite(rows.where(~F.col("erased") & slice_of(spec).isin(slices)), database, table, dict.fromkeys(slices, 0))
    remove_replaced(spark, database, table, grace_seconds=0)


def erase_objects(spark: SparkSession, database: str, ids: DataFrame) -> None:
    """Remove objects with all their events and incidents, and the links to those, from the stored tables.

    ``ids`` has one column, ``object_id_anon``.  Earlier versions of the rows
    are removed from disk at once, so no query should still read the tables.
    Links go first, since only events and incidents tell which they are: a
    run that was stopped is completed by the next one.
    """
    ids = store(ids.distinct(), "erased")
    rows = {t: spark.table(f"{database}.{t}") for t in ("dim_objects", "raw_events", "raw_alarms", "fact_alarm_events")}
    marked = {t: flag_existing(rows[t], ids, "object_id_anon", "erased") for t in ("raw_events", "raw_alarms", "dim_objects")}
    links = rows["fact_alarm_events"]
    for table, key in (("raw_events", "event_id"), ("raw_alarms", "alarm_id")):
        links = flag_existing_id(links, marked[table].where("erased"), key, f"erased_{key}")
    _erase(links.withColumn("erased", F.col("erased_event_id") | F.col("erased_alarm_id")), database, "fact_alarm_events")
    for table, flagged in marked.items():
        _erase(flagged, database, table)


def client_objects(defobj: DataFrame, clients: DataFrame) -> DataFrame:
    """Hashed ids of all objects of some clients; ``clients`` has one column, their numbers."""
    own = defobj.where("GRP != 0").join(broadcast_if_small(clients.toDF("KODORG").distinct()), "KODORG", "left_semi")
    return builds.object_keys(own).distinct()


class StoredWarehouse:
    """The stored warehouse tables, with the same attributes as ``Archive``.

    Reports are functions of these tables, so they run unchanged over a
    loaded warehouse: ``reports.dispatch_shares(StoredWarehouse(spark, db).raw_alarms)``.
    Month filters on the facts prune partitions.  The dimension views keep
    the current version of each key.
    """

    def __init__(self, spark: SparkSession, database: str):
        self.spark = spark
        self.database = database

    def table(self, name: str) -> DataFrame:
        return self.spark.table(f"{self.database}.{name}").select(*WAREHOUSE[name].columns)

    @property
    def dim_objects(self) -> DataFrame:
        return self.table("dim_objects")

    @property
    def dim_event_types(self) -> DataFrame:
        return self.table("dim_event_types")

    @property
    def dim_outcomes(self) -> DataFrame:
        return self.table("dim_outcomes")

    @property
    def raw_events(self) -> DataFrame:
        return self.table("raw_events")

    @property
    def raw_alarms(self) -> DataFrame:
        return self.table("raw_alarms")

    @property
    def fact_alarm_events(self) -> DataFrame:
        return self.table("fact_alarm_events")

    @property
    def objects_by_key(self) -> DataFrame:
        return latest_by_key(self.dim_objects, ["object_id_anon"])

    @property
    def event_types_by_key(self) -> DataFrame:
        return latest_by_key(self.dim_event_types, ["mess_low"])

    @property
    def outcomes_by_key(self) -> DataFrame:
        return latest_by_key(self.dim_outcomes, ["result_code"])

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in WAREHOUSE}


# The summary a full load returns, stated in DuckDB SQL over the source tables.
LOAD_WAREHOUSE_SQL = builds.with_tables("object_keys", "dim_event_types", "dim_outcomes", "raw_events",
                                        "raw_alarms", "fact_alarm_events") + """
SELECT 'dim_objects' AS table_name, count(*)::BIGINT AS row_count, NULL::BIGINT AS min_key, NULL::BIGINT AS max_key
FROM object_keys
UNION ALL SELECT 'dim_event_types', count(DISTINCT mess_low), min(mess_low), max(mess_low) FROM dim_event_types
UNION ALL SELECT 'dim_outcomes', count(DISTINCT result_code), min(result_code), max(result_code) FROM dim_outcomes
UNION ALL SELECT 'raw_events', count(*), min(event_id), max(event_id) FROM raw_events
UNION ALL SELECT 'raw_alarms', count(*), min(alarm_id), max(alarm_id) FROM raw_alarms
UNION ALL SELECT 'fact_alarm_events', count(*), min(alarm_id), max(alarm_id) FROM fact_alarm_events"""
