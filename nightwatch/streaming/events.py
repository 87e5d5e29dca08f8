"""Streaming event loads: extract files in, warehouse rows, alerts and hourly counts out.

Each stream reads event extract files with the declared source schema and
handles every micro-batch with ``foreachBatch``.  Progress lives in the
stream's checkpoint; the sinks are written so that replaying a batch after a
stop gives the same result as running it once:

* appends anti-join the batch with what the sink already holds in the
  batch's months, so rows written by an interrupted attempt are not written
  again, and repeated rows arriving in later batches are skipped;
* the hourly counts keep, per batch, the events counted and the counts they
  gave, and a replayed batch overwrites exactly its own partitions.

No watermark drops late rows: de-duplication state is the stored data
itself, partitioned by month, so it is never held in executor memory.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from nightwatch.functions.conform import DEFAULT_CUTOFF, truncate
from nightwatch.operators.joins import flag_existing
from nightwatch.plans.builds import object_keys, prepare_events
from nightwatch.plans.parts import append, writer_lock
from nightwatch.schemas import WAREHOUSE, source_schema
from nightwatch.session import path_exists


def read_event_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Event extract files (Parquet) under ``path`` as a stream, with the declared schema."""
    reader = spark.readStream.schema(source_schema("event_data"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def _batch_months(df: DataFrame) -> list[int]:
    # Calendar months present in one micro-batch: bounded by the calendar.
    return [r[0] for r in df.select("yyyymm").distinct().collect()]


def _read_sink(session: SparkSession, path: str, ddl: str) -> DataFrame:
    """Rows a stream has written so far; none if its first write never finished."""
    if not path_exists(session, path):
        return session.createDataFrame([], ddl)
    session.catalog.refreshByPath(path)
    return session.read.schema(ddl).parquet(path)


def _not_among(batch: DataFrame, earlier: DataFrame, months: list[int]) -> DataFrame:
    """Rows of a batch whose id is not stored; only the batch's months and id range are read."""
    low, high = batch.agg(F.min("event_id"), F.max("event_id")).first()
    known = earlier.where(F.col("yyyymm").isin(months) & F.col("event_id").between(low, high))
    return batch.join(known.select("yyyymm", "event_id"), ["yyyymm", "event_id"], "left_anti")


def _start(stream: DataFrame, process, checkpoint: str, available_now: bool,
           processing_time: str | None) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def _static_keys(defobj: DataFrame) -> DataFrame:
    """Hashed object keys, read once when the stream starts (reliable checkpoint)."""
    return object_keys(defobj).distinct().checkpoint()


def start_raw_events_load(spark: SparkSession, source_path: str, defobj: DataFrame, database: str,
                          checkpoint: str, *, cutoff: str | dt.datetime = DEFAULT_CUTOFF,
                          max_files_per_trigger: int | None = None, available_now: bool = False,
                          processing_time: str | None = None) -> StreamingQuery:
    """Append streamed events to ``<database>.raw_events`` as build_raw_events builds them.

    Each micro-batch stamps its own ``loaded_at``.
    """
    spec = WAREHOUSE["raw_events"]
    full = f"{database}.raw_events"
    keys = _static_keys(defobj)

    def process(batch: DataFrame, batch_id: int) -> None:
        stamp = dt.datetime.now().isoformat(sep=" ")
        ev = flag_existing(prepare_events(batch, cutoff), keys, "object_id_anon", "has_object_ref")
        ev = ev.withColumn("loaded_at", F.lit(stamp).cast("timestamp_ntz")).select(*spec.columns).persist()
        try:
            months = _batch_months(ev)
            if not months:
                return
            session = batch.sparkSession
            with writer_lock(session, database, "raw_events"):
                append(_not_among(ev, session.table(full), months), database, "raw_events")
        finally:
            ev.unpersist()

    return _start(read_event_stream(spark, source_path, max_files_per_trigger), process, checkpoint,
                  available_now, processing_time)


ALERT_COLUMNS = ("event_id", "object_id_anon", "dttm", "mess_low")
ALERTS = "event_id bigint, object_id_anon string, dttm timestamp_ntz, mess_low smallint, yyyymm int"
COUNTED = "event_id bigint, hour_start timestamp_ntz, is_alarm boolean, yyyymm int, batch_id bigint"
COUNTS = "hour_start timestamp_ntz, events bigint, alarm_events bigint, batch_id bigint"


def start_orphan_alerts(spark: SparkSession, source_path: str, defobj: DataFrame, alerts_path: str,
                        checkpoint: str, *, cutoff: str | dt.datetime = DEFAULT_CUTOFF,
                        max_files_per_trigger: int | None = None, available_now: bool = False,
                        processing_time: str | None = None) -> StreamingQuery:
    """Append every streamed event with no known object to the folder ``alerts_path``.

    Alerts are stored by month; each event id is emitted once however often
    its row arrives.
    """
    keys = _static_keys(defobj)

    def process(batch: DataFrame, batch_id: int) -> None:
        ev = flag_existing(prepare_events(batch, cutoff), keys, "object_id_anon", "has_object_ref")
        ev = ev.where(~F.col("has_object_ref")).select(*ALERT_COLUMNS, "yyyymm").persist()
        try:
            months = _batch_months(ev)
            if not months:
                return
            new = _not_among(ev, _read_sink(batch.sparkSession, alerts_path, ALERTS), months)
            new.write.mode("append").partitionBy("yyyymm").parquet(alerts_path)
        finally:
            ev.unpersist()

    return _start(read_event_stream(spark, source_path, max_files_per_trigger), process, checkpoint,
                  available_now, processing_time)


def read_stored_events(spark: SparkSession, database: str) -> DataFrame:
    """The stored raw_events table as the stream has written it so far."""
    return spark.table(f"{database}.raw_events").select(*WAREHOUSE["raw_events"].columns)


def read_alerts(spark: SparkSession, alerts_path: str) -> DataFrame:
    """All alerts emitted so far."""
    return _read_sink(spark, alerts_path, ALERTS).select(*ALERT_COLUMNS)


def start_hourly_counts(spark: SparkSession, source_path: str, event_types: DataFrame, state_path: str,
                        checkpoint: str, *, cutoff: str | dt.datetime = DEFAULT_CUTOFF,
                        max_files_per_trigger: int | None = None, available_now: bool = False,
                        processing_time: str | None = None) -> StreamingQuery:
    """Maintain hourly event and alarm-event counts under ``state_path``.

    ``counted`` holds every event counted, by month and batch; ``counts``
    holds each batch's contribution per hour.  A batch counts only events
    that no earlier batch counted, and both its outputs overwrite its own
    partitions, so a replay after a stop changes nothing.
    """
    counted_path = f"{state_path.rstrip('/')}/counted"
    counts_path = f"{state_path.rstrip('/')}/counts"
    types = event_types.select("mess_low", F.coalesce(F.col("is_alarm"), F.lit(False)).alias("is_alarm")) \
        .distinct().checkpoint()

    def process(batch: DataFrame, batch_id: int) -> None:
        ev = prepare_events(batch, cutoff).join(F.broadcast(types), "mess_low", "left")
        ev = ev.select("yyyymm", "event_id", truncate(F.col("dttm"), "hour").alias("hour_start"),
                       F.coalesce(F.col("is_alarm"), F.lit(False)).alias("is_alarm")).persist()
        try:
            months = _batch_months(ev)
            if not months:
                return
            session = batch.sparkSession
            prior = _read_sink(session, counted_path, COUNTED).where(F.col("batch_id") < batch_id)
            new = _not_among(ev, prior, months)
            (new.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("yyyymm", "batch_id").parquet(counted_path))
            mine = _read_sink(session, counted_path, COUNTED).where(F.col("batch_id") == batch_id)
            counts = mine.groupBy("hour_start").agg(F.count(F.lit(1)).alias("events"),
                                                    F.count_if("is_alarm").alias("alarm_events"))
            (counts.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(counts_path))
        finally:
            ev.unpersist()

    return _start(read_event_stream(spark, source_path, max_files_per_trigger), process, checkpoint,
                  available_now, processing_time)


def hourly_counts(spark: SparkSession, state_path: str) -> DataFrame:
    """Current hourly counts: the sum of every batch's contribution."""
    counts = _read_sink(spark, f"{state_path.rstrip('/')}/counts", COUNTS)
    return counts.groupBy("hour_start").agg(F.sum("events").cast("bigint").alias("events"),
                                            F.sum("alarm_events").cast("bigint").alias("alarm_events"))
