"""Streaming loads survive stops and restarts and equal the batch builds."""

import os
import tempfile
import uuid

from pyspark.sql import functions as F

from nightwatch.plans import parts
from nightwatch.plans.archive import Archive
from nightwatch.streaming import events as streams
from tests.conftest import data_dir, rows_of


def deliver(event_data, landing, start, files=4):
    """Write extract files in two rounds (copies of an id may land apart), running the stream after each."""
    rows = event_data.withColumn("__n", F.monotonically_increasing_id())
    for chunk in (range(0, files // 2), range(files // 2, files)):
        for i in chunk:
            rows.where(F.pmod("__n", files) == i).drop("__n").coalesce(1).write.mode("append").parquet(landing)
        start().awaitTermination()


def test_raw_events_stream_equals_build(spark):
    root = tempfile.mkdtemp(prefix="nightwatch-stream-")
    database = f"s_{uuid.uuid4().hex[:10]}"
    parts.create_warehouse(spark, database, f"{root}/db")
    a = Archive(spark, data_dir("sf0.001"))
    deliver(a.event_data, f"{root}/in", lambda: streams.start_raw_events_load(
        spark, f"{root}/in", a.defobj, database, f"{root}/cp", available_now=True, max_files_per_trigger=1))
    got = streams.read_stored_events(spark, database)
    assert rows_of(got.drop("loaded_at")) == rows_of(a.raw_events.drop("loaded_at"))


def test_replayed_batch_adds_nothing(spark):
    """Running a new stream (fresh checkpoint) over the same files again finds every row stored."""
    root = tempfile.mkdtemp(prefix="nightwatch-stream-")
    database = f"s_{uuid.uuid4().hex[:10]}"
    parts.create_warehouse(spark, database, f"{root}/db")
    a = Archive(spark, data_dir("sf0.001"))
    a.event_data.write.parquet(f"{root}/in")
    for cp in ("cp1", "cp2"):
        streams.start_raw_events_load(spark, f"{root}/in", a.defobj, database, f"{root}/{cp}",
                                      available_now=True).awaitTermination()
    assert streams.read_stored_events(spark, database).count() == a.raw_events.count()


def test_orphan_alerts_once_each(spark):
    root = tempfile.mkdtemp(prefix="nightwatch-stream-")
    a = Archive(spark, data_dir("sf0.001"))
    deliver(a.event_data, f"{root}/in", lambda: streams.start_orphan_alerts(
        spark, f"{root}/in", a.defobj, f"{root}/alerts", f"{root}/cp", available_now=True, max_files_per_trigger=1))
    got = streams.read_alerts(spark, f"{root}/alerts")
    exp = a.raw_events.where(~F.col("has_object_ref")).select(*streams.ALERT_COLUMNS)
    assert rows_of(got) == rows_of(exp)


def test_hourly_counts_stream(spark):
    root = tempfile.mkdtemp(prefix="nightwatch-stream-")
    a = Archive(spark, data_dir("sf0.001"))
    deliver(a.event_data, f"{root}/in", lambda: streams.start_hourly_counts(
        spark, f"{root}/in", a.dim_event_types, f"{root}/state", f"{root}/cp", available_now=True,
        max_files_per_trigger=1))
    got = streams.hourly_counts(spark, f"{root}/state")
    ev = a.raw_events.join(a.dim_event_types.select("mess_low", "is_alarm"), "mess_low", "left")
    exp = ev.groupBy(F.date_trunc("hour", "dttm").cast("timestamp_ntz").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("events"), F.count_if(F.coalesce("is_alarm", F.lit(False))).alias("alarm_events"))
    assert rows_of(got) == rows_of(exp)


def test_streams_start_after_an_interrupted_first_write(spark):
    """The sinks hold only the temporary folder that a stopped write leaves behind."""
    root = tempfile.mkdtemp(prefix="nightwatch-stream-")
    a = Archive(spark, data_dir("sf0.001"))
    a.event_data.write.parquet(f"{root}/in")
    for sink in ("alerts", "state/counted", "state/counts"):
        os.makedirs(f"{root}/{sink}/_temporary/0")
    assert streams.read_alerts(spark, f"{root}/alerts").collect() == []
    assert streams.hourly_counts(spark, f"{root}/state").collect() == []
    streams.start_orphan_alerts(spark, f"{root}/in", a.defobj, f"{root}/alerts", f"{root}/cp1", available_now=True).awaitTermination()
    streams.start_hourly_counts(spark, f"{root}/in", a.dim_event_types, f"{root}/state", f"{root}/cp2",
                                available_now=True).awaitTermination()
    assert streams.read_alerts(spark, f"{root}/alerts").count() == a.raw_events.where("not has_object_ref").count()
    assert streams.hourly_counts(spark, f"{root}/state").agg(F.sum("events")).first()[0] == a.raw_events.count()
