"""Stored warehouse: loads, upserts, expiry, lookups, compaction, repair, erasure, locking."""

import dataclasses
import datetime as dt
import os
import tempfile
import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from nightwatch.operators.joins import input_bytes
from nightwatch.plans import builds, parts, warehouse
from nightwatch.plans.archive import Archive
from nightwatch.schemas import WAREHOUSE, source_schema
from tests.conftest import data_dir, rows_of, ts

T1, T2 = "2020-01-01 00:00:00", "2020-02-01 00:00:00"


@pytest.fixture()
def wh(spark):
    location = tempfile.mkdtemp(prefix="nightwatch-wh-")
    database = f"t_{uuid.uuid4().hex[:10]}"
    parts.create_warehouse(spark, database, location)
    return database, location


def stored(spark, database, table):
    return spark.table(f"{database}.{table}").select(*WAREHOUSE[table].columns)


def data_files(location, table):
    """Data files of a table on disk, whether readers still see them or not."""
    return [os.path.join(d, f) for d, _, files in os.walk(location) for f in files
            if f.endswith(".parquet") and f"/{table}" in d]


def without_stamp(df):
    return rows_of(df.drop("loaded_at"))


def test_full_load_twice_changes_only_loaded_at(spark, wh):
    database, location = wh
    folder = data_dir("sf0.001")
    first = rows_of(warehouse.load_all(spark, folder, database, location=location, loaded_at=T1))
    snap = {t: without_stamp(stored(spark, database, t)) for t in WAREHOUSE}
    second = rows_of(warehouse.load_all(spark, folder, database, location=location, loaded_at=T2))
    assert first == second
    for t in WAREHOUSE:
        assert without_stamp(stored(spark, database, t)) == snap[t]
        stamps = {r[0] for r in stored(spark, database, t).select("loaded_at").distinct().collect()}
        assert stamps == {dt.datetime(2020, 2, 1)}
    a = Archive(spark, folder)
    counts = {r.table_name: r.row_count for r in warehouse.stored_summary(spark, database).collect()}
    assert counts["raw_events"] == a.raw_events.count()
    assert counts["dim_objects"] == a.dim_objects.select("object_id_anon").distinct().count()


def test_failed_validation_writes_nothing(spark, wh):
    database, location = wh
    with pytest.raises(ValueError, match="nothing written"):
        warehouse.load_all(spark, data_dir("odd"), database, location=location, loaded_at=T1)
    for t in WAREHOUSE:
        assert spark.table(f"{database}.{t}").count() == 0


def test_upsert_replaces_adds_and_keeps(spark, wh):
    database, _ = wh
    a = Archive(spark, data_dir("sf0.01"))
    load_a = builds.build_raw_events(a.event_data.where(F.col("EVENTID") % 3 != 0), a.defobj, T1)
    batch_b = builds.build_raw_events(a.event_data.where(F.col("EVENTID") % 2 == 0), a.defobj, T2)
    parts.upsert(spark, load_a, database, "raw_events")
    b_months = {r[0] for r in batch_b.select("yyyymm").distinct().collect()}
    untouched = without_stamp(stored(spark, database, "raw_events").where(~F.col("yyyymm").isin(b_months)))
    parts.upsert(spark, batch_b, database, "raw_events")
    once = rows_of(stored(spark, database, "raw_events"))
    parts.upsert(spark, batch_b, database, "raw_events")
    assert rows_of(stored(spark, database, "raw_events")) == once
    got = {r.event_id: r.loaded_at.month for r in stored(spark, database, "raw_events").collect()}
    ids_b = {r.event_id for r in batch_b.collect()}
    ids_a = {r.event_id for r in load_a.collect()}
    assert set(got) == ids_a | ids_b
    assert all(got[i] == 2 for i in ids_b) and all(got[i] == 1 for i in ids_a - ids_b)
    assert without_stamp(stored(spark, database, "raw_events").where(~F.col("yyyymm").isin(b_months))) == untouched


def test_incremental_equals_full_load(spark, wh):
    database, _ = wh
    a = Archive(spark, data_dir("sf0.01"))
    median = a.event_data.agg(F.percentile_approx("EVENTID", 0.5)).first()[0]
    marks = [warehouse.load_events_increment(spark, e, a.defobj, database, loaded_at=T1)
             for e in (a.event_data.where(F.col("EVENTID") <= median), a.event_data, a.event_data)]
    assert marks[1] == marks[2]
    assert without_stamp(stored(spark, database, "raw_events")) == without_stamp(a.raw_events)


@pytest.mark.parametrize("loaded_before", [False, True])
def test_incremental_resumes_after_partial_write(spark, wh, monkeypatch, loaded_before):
    """A run that stops after writing files shows none of its rows; the next one loses and doubles nothing."""
    database, _ = wh
    a = Archive(spark, data_dir("sf0.001"))
    if loaded_before:
        warehouse.load_events_increment(spark, a.event_data.where("EVENTID <= 1500"), a.defobj, database, loaded_at=T1)
    before = rows_of(stored(spark, database, "raw_events"))

    def stop(*rest, **named):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(parts, "publish", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            warehouse.load_events_increment(spark, a.event_data, a.defobj, database, loaded_at=T1)
    assert rows_of(stored(spark, database, "raw_events")) == before
    warehouse.load_events_increment(spark, a.event_data, a.defobj, database, loaded_at=T1)
    assert without_stamp(stored(spark, database, "raw_events")) == without_stamp(a.raw_events)


def test_dead_writers_lock_expires(spark, wh):
    database, location = wh
    os.makedirs(f"{location}/_locks")
    with open(f"{location}/_locks/raw_events.lock", "w") as lock:
        lock.write("a job that died")
    with pytest.raises(RuntimeError, match="another job"), parts.writer_lock(spark, database, "raw_events"):
        pass
    with parts.writer_lock(spark, database, "raw_events", expiry_seconds=0):
        pass
    with parts.writer_lock(spark, database, "raw_events"):
        pass


@pytest.mark.parametrize("table", ["raw_alarms", "dim_outcomes"])
def test_failed_rewrite_leaves_the_old_rows(spark, wh, table):
    database, _ = wh
    a = Archive(spark, data_dir("sf0.001"), loaded_at=T1)
    parts.upsert(spark, a.tables()[table], database, table)
    before = rows_of(stored(spark, database, table))
    broken = Archive(spark, data_dir("sf0.001"), loaded_at=T2).tables()[table] \
        .withColumn("loaded_at", F.raise_error(F.lit("disk full")).cast("timestamp_ntz"))
    with pytest.raises(Exception, match="disk full"):
        parts.upsert(spark, broken, database, table)
    assert before and rows_of(stored(spark, database, table)) == before


def test_load_from_dataframes_equals_load_from_folder(spark, wh):
    database, location = wh
    a = Archive(spark, data_dir("sf0.001"))
    tables = {name: a.source(name) for name in ("obj_property", "sp_status", "sp_blkhard", "mess", "mess_cat", "otvet",
                                                "defobj", "event_data", "alarm", "alarm_event")}
    warehouse.load_all(spark, tables, database, location=location, loaded_at=T1)
    assert stored(spark, database, "dim_objects").count() == a.objects_by_key.count() > 0
    for name in ("dim_event_types", "dim_outcomes", "raw_events", "raw_alarms", "fact_alarm_events"):
        assert without_stamp(stored(spark, database, name)) == without_stamp(a.tables()[name])


def test_expiry_leaves_no_file_of_any_version(spark, wh):
    database, location = wh
    a = Archive(spark, data_dir("sf0.01"))
    for table, rows in (("raw_events", a.raw_events), ("raw_alarms", a.raw_alarms), ("raw_events", a.raw_events)):
        parts.upsert(spark, rows, database, table)
    assert any("yyyymm=2017" in f for f in data_files(location, "raw_events"))
    before = {(r.table_name, r.yyyymm): r.row_count for r in warehouse.month_counts(spark, database).collect()}
    warehouse.expire(spark, database, 201801)
    after = {(r.table_name, r.yyyymm): r.row_count for r in warehouse.month_counts(spark, database).collect()}
    assert after == {k: v for k, v in before.items() if k[1] >= 201801}
    assert not [f for f in data_files(location, "raw_") if "yyyymm=2017" in f]
    assert {f.split("yyyymm=")[1][:6] for f in data_files(location, "raw_events_parts")} >= {"201801", "201912"}


def test_replaced_files_stay_for_the_grace_period(spark, wh):
    database, location = wh
    rows = Archive(spark, data_dir("sf0.001"), loaded_at=T1).raw_alarms
    parts.upsert(spark, rows, database, "raw_alarms")
    reader, first = stored(spark, database, "raw_alarms"), set(data_files(location, "raw_alarms_parts"))
    parts.upsert(spark, rows, database, "raw_alarms")
    assert first < set(data_files(location, "raw_alarms_parts")) and rows_of(reader) == rows_of(rows)
    parts.remove_replaced(spark, database, "raw_alarms", grace_seconds=0)
    assert not first & set(data_files(location, "raw_alarms_parts"))
    assert rows_of(stored(spark, database, "raw_alarms")) == rows_of(rows)


def test_links_rewrite_only_touched_ranges_of_ids(spark, wh, monkeypatch):
    monkeypatch.setitem(WAREHOUSE, "fact_alarm_events", dataclasses.replace(WAREHOUSE["fact_alarm_events"], id_range=100))
    database, _ = wh
    links = lambda pairs, at: spark.createDataFrame([(*p, ts(at)) for p in pairs], WAREHOUSE["fact_alarm_events"].schema)
    parts.upsert(spark, links([(5, 1), (105, 2), (205, 3)], T1), database, "fact_alarm_events")
    before = {p.slice: p for p in parts.current_parts(spark, database, "fact_alarm_events")}
    parts.upsert(spark, links([(106, 4), (105, 2)], T2), database, "fact_alarm_events")
    after = {p.slice: p for p in parts.current_parts(spark, database, "fact_alarm_events")}
    assert {s for s in after if after[s] != before[s]} == {1}
    assert rows_of(stored(spark, database, "fact_alarm_events")) == [
        (5, 1, ts(T1)), (105, 2, ts(T2)), (106, 4, ts(T2)), (205, 3, ts(T1))]


def incident(i, at="2018-01-05"):
    # made-up incident
    return (i, 1, 1, ts(at), ts(at), None, None, 1)


def test_incremental_links_read_changed_ranges_and_reject_bad_rows(spark, wh, monkeypatch):
    monkeypatch.setitem(WAREHOUSE, "fact_alarm_events", dataclasses.replace(WAREHOUSE["fact_alarm_events"], id_range=100))
    database, _ = wh
    schema = source_schema("alarm")
    alarms = spark.createDataFrame([dict(zip(("ALARMID", "GRP", "MDM", "CREATED", "PROCESSED", "SENT", "ARRIVED", "RESULT"), incident(i)))
                                    for i in (5, 105, 205)], schema)
    links = lambda pairs: spark.createDataFrame([dict(ALARMID=a, EVENTID=e) for a, e in pairs], source_schema("alarm_event"))
    load = lambda pairs: warehouse.load_incidents_increment(spark, alarms, links(pairs), database, loaded_at=T1)
    pairs = [(5, 1), (5, 1), (105, 2), (105, 3), (4, 9), (205, 2)]
    load(pairs)
    read = []
    rows_of_parts = warehouse.rows_of_parts
    monkeypatch.setattr(warehouse, "rows_of_parts", lambda s, d, table, chosen: (
        read.extend(p.slice for p in chosen if table == "fact_alarm_events"), rows_of_parts(s, d, table, chosen))[1])
    load(pairs)
    assert read == []
    load([*pairs, (105, 7)])
    assert read == [1]
    with pytest.raises(Exception, match="EVENTID"):
        load([*pairs, (205, None)])
    assert [r[:2] for r in rows_of(stored(spark, database, "fact_alarm_events"))] == [(5, 1), (105, 2), (105, 3), (105, 7), (205, 2)]


def test_catalog_statements_do_not_grow_with_months(spark, wh, monkeypatch):
    database, _ = wh
    rows = Archive(spark, data_dir("sf0.001"), loaded_at=T1).raw_events
    sent, sql = [], type(spark).sql
    monkeypatch.setattr(type(spark), "sql", lambda self, query, *rest, **named: (sent.append(query), sql(self, query, *rest, **named))[1])
    counts = []
    for months in ("yyyymm = 201801", "true"):
        for _ in range(2):
            sent.clear()
            parts.upsert(spark, rows.where(months), database, "raw_events")
        counts.append(len(sent))
    assert counts[0] == counts[1]


def test_compaction_leaves_one_sorted_file_per_month(spark, wh):
    database, location = wh
    a = Archive(spark, data_dir("sf0.001"), loaded_at=T1)
    for k in range(4):
        parts.append(a.raw_events.where(F.col("event_id") % 4 == k), database, "raw_events")
    again = a.raw_events.where("event_id % 10 = 0").withColumn("loaded_at", F.lit(T2).cast("timestamp_ntz"))
    parts.append(again, database, "raw_events")
    months = a.raw_events.select("yyyymm").distinct().count()
    assert len(data_files(location, "raw_events_parts")) > 3 * months
    assert len(parts.compact(spark, database, "raw_events", grace_seconds=0)) > months / 2
    files = data_files(location, "raw_events_parts")
    assert len(files) == months
    for f in files:
        ids = pq.read_table(f, columns=["event_id"])["event_id"].to_pylist()
        assert ids == sorted(set(ids))
    assert rows_of(stored(spark, database, "raw_events")) == rows_of(a.raw_events.where("event_id % 10 != 0").unionByName(again))
    assert parts.compact(spark, database, "raw_events", grace_seconds=0) == []
    assert sorted(data_files(location, "raw_events_parts")) == sorted(files)


def test_repair_adds_lost_and_replaces_differing_rows(spark, wh):
    database, _ = wh
    right = Archive(spark, data_dir("sf0.001"), loaded_at=T1).raw_alarms
    case = F.col("alarm_id") % 11
    moved = F.col("created") + F.expr("INTERVAL 40 DAYS")
    wrong = right.where(case != 1).withColumn("created", F.when(case == 2, moved).otherwise(F.col("created"))) \
        .withColumn("yyyymm", F.when(case == 2, F.year("created") * 100 + F.month("created")).otherwise(F.col("yyyymm"))) \
        .withColumn("result_code", F.when(case == 3, None).otherwise(F.col("result_code")))
    parts.upsert(spark, wrong, database, "raw_alarms")
    source = right.where(case != 4)
    found = warehouse.repair(spark, database, "raw_alarms", source).collect()
    kinds = {r.row_id: r.finding for r in found}
    expected = {r.alarm_id: {1: "lost", 2: "differs", 3: "differs", 4: "source_gone"}[r.alarm_id % 11]
                for r in right.where(case.isin(1, 2, 4) | ((case == 3) & F.col("result_code").isNotNull())).collect()}
    assert kinds == expected and len(found) == len(kinds)
    assert rows_of(stored(spark, database, "raw_alarms")) == rows_of(right)
    assert {r.finding for r in warehouse.repair(spark, database, "raw_alarms", source).collect()} == {"source_gone"}


def test_erasure_leaves_no_row_of_the_objects_on_disk(spark, wh, monkeypatch):
    database, location = wh
    a = Archive(spark, data_dir("sf0.001"), loaded_at=T1)
    names = ("dim_objects", "raw_events", "raw_alarms", "fact_alarm_events")
    for _ in range(2):
        for name in names:
            parts.upsert(spark, a.tables()[name], database, name)
    ids = warehouse.client_objects(a.defobj, a.defobj.select("KODORG").where("KODORG % 3 = 0"))
    gone = {r[0] for r in ids.collect()}
    left = {n: {r for r in map(tuple, a.tables()[n].select("object_id_anon", k).collect()) if r[0] not in gone}
            for n, k in (("raw_events", "event_id"), ("raw_alarms", "alarm_id"))}
    lost = {n: {r[0] for r in a.tables()[n].where(F.col("object_id_anon").isin(list(gone))).select(k).collect()}
            for n, k in (("raw_events", "event_id"), ("raw_alarms", "alarm_id"))}
    rewrite, done = warehouse.rewrite, []

    def stop_at_second(rows, database, table, *rest):
        if done:
            raise RuntimeError("stopped")
        done.append(table)
        return rewrite(rows, database, table, *rest)

    with monkeypatch.context() as m:
        m.setattr(warehouse, "rewrite", stop_at_second)
        with pytest.raises(RuntimeError, match="stopped"):
            warehouse.erase_objects(spark, database, ids)
    warehouse.erase_objects(spark, database, ids)
    for n, k in (("raw_events", "event_id"), ("raw_alarms", "alarm_id")):
        assert set(map(tuple, stored(spark, database, n).select("object_id_anon", k).collect())) == left[n]
    links = {(r.alarm_id, r.event_id) for r in a.fact_alarm_events.collect()}
    assert {(r.alarm_id, r.event_id) for r in stored(spark, database, "fact_alarm_events").collect()} == {
        p for p in links if p[0] not in lost["raw_alarms"] and p[1] not in lost["raw_events"]}
    on_disk = [i for n in names[:3] for f in data_files(location, n) for i in pq.read_table(f)["object_id_anon"].to_pylist()]
    assert gone and on_disk and not gone & set(on_disk)


def test_lookup_reads_only_touched_months(spark, wh):
    database, _ = wh
    a = Archive(spark, data_dir("sf0.01"))
    parts.upsert(spark, a.raw_events, database, "raw_events")
    ids = [r[0] for r in a.raw_events.select("event_id").limit(7).collect()]
    out = warehouse.lookup_events(spark, database, ids, "2018-03-01 00:00:00", "2018-04-01 00:00:00")
    rows = out.collect()
    assert len(rows) == len({r.event_id for r in rows})
    exp = a.raw_events.where(F.col("event_id").isin(ids) | ((F.col("dttm") >= "2018-03-01") & (F.col("dttm") < "2018-04-01")))
    assert sorted(r.event_id for r in rows) == sorted(r.event_id for r in exp.collect())
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(yyyymm" in plan and "201803" in plan
    assert "PushedFilters: [In(event_id" in plan
    assert warehouse.months_between("2018-12-15 00:00:00", "2019-02-01 00:00:00") == [201812, 201901]


def test_one_writer_at_a_time(spark, wh):
    database, _ = wh
    a = Archive(spark, data_dir("sf0.001"))
    with parts.writer_lock(spark, database, "raw_events"):
        with pytest.raises(RuntimeError, match="another job"):
            parts.upsert(spark, a.raw_events, database, "raw_events")
    parts.upsert(spark, a.raw_events, database, "raw_events")
    assert spark.table(f"{database}.raw_events").count() == a.raw_events.count()


def test_reports_run_over_the_stored_warehouse(spark, wh):
    from nightwatch.plans import reports
    database, location = wh
    folder = data_dir("sf0.01")
    warehouse.load_all(spark, folder, database, location=location, loaded_at=T1)
    w = warehouse.StoredWarehouse(spark, database)
    a = Archive(spark, folder)
    assert rows_of(reports.conversion_by_month(w.raw_events, w.fact_alarm_events, w.raw_alarms)) == rows_of(
        reports.conversion_by_month(a.raw_events, a.fact_alarm_events, a.raw_alarms))
    assert rows_of(reports.outcomes_by_month(w.raw_alarms, w.outcomes_by_key)) == rows_of(
        reports.outcomes_by_month(a.raw_alarms, a.outcomes_by_key))


def test_write_tasks_follow_bytes(spark):
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    target = parts.TASK_BYTES
    assert parts.partitions_for(spark, 10) is None
    assert parts.partitions_for(spark, target * configured) is None
    assert parts.partitions_for(spark, target * configured + 1) == configured + 1
    assert parts.partitions_for(spark, target * 1000) == 1000
    events = Archive(spark, data_dir("sf0.01")).event_data
    size = os.path.getsize(f"{data_dir('sf0.01')}/event_data.parquet")
    assert input_bytes(events.join(events.withColumnRenamed("GRP", "other"), "EVENTID")) == 2 * size
    assert input_bytes(spark.createDataFrame([(1,)], "a int")) < 1 << 20


def test_lookup_by_id_opens_only_months_that_can_hold_it(spark, wh):
    database, _ = wh
    a = Archive(spark, data_dir("sf0.01"))
    parts.upsert(spark, a.raw_events, database, "raw_events")
    spans = a.raw_events.groupBy("yyyymm").agg(F.min("event_id"), F.max("event_id")).collect()
    wanted = a.raw_events.orderBy("event_id").first().event_id
    months = [p.slice for p in parts.parts_with_ids(spark, database, "raw_events", spark.createDataFrame([(wanted,)], "id bigint"))]
    assert sorted(months) == sorted(p.slice for p in parts.parts_with_ids(spark, database, "raw_events", [wanted])) == sorted(m for m, low, high in spans if low <= wanted <= high) and len(months) < len(spans)
    as_rows = spark.createDataFrame([(wanted,), (-5,)], "id bigint")
    for ids in ([wanted, -5], as_rows):
        assert [r.event_id for r in warehouse.lookup_events(spark, database, ids).collect()] == [wanted]
    assert warehouse.lookup_events(spark, database).count() == 0


def test_refresh_rewrites_only_months_with_changed_flags(spark, wh):
    database, _ = wh
    # made-up events of two objects in two months; the card of (2, 2) is new
    rows = [(1, ts("2018-01-05"), 1, 1, 5), (2, ts("2018-02-05"), 1, 1, 5), (3, ts("2018-02-06"), 2, 2, 5)]
    events = spark.createDataFrame(rows, source_schema("event_data"))
    cards = spark.createDataFrame([(1, 1) + (None,) * 10, (2, 2) + (None,) * 10], source_schema("defobj"))
    parts.upsert(spark, builds.build_raw_events(events, cards.where("GRP = 1"), T1), database, "raw_events")
    assert warehouse.refresh_object_flags(spark, database, cards, loaded_at=T2) == [201802]
    assert warehouse.refresh_object_flags(spark, database, cards, loaded_at=T2) == []
    got = {r.event_id: (r.has_object_ref, r.loaded_at) for r in stored(spark, database, "raw_events").collect()}
    assert got == {1: (True, ts(T1)), 2: (True, ts(T1)), 3: (True, ts(T2))}
