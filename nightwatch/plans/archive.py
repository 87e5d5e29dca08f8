"""Lazy access to the source tables and the six warehouse tables built from them."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from nightwatch.functions.conform import DEFAULT_CUTOFF
from nightwatch.operators.dedup import latest_by_key
from nightwatch.plans import builds
from nightwatch.sources.tables import read_source


class Archive:
    """Source tables of one archive export and the warehouse tables they give.

    The source is a folder of Parquet tables or a mapping from table name to
    DataFrame, for instance tables read from a database with ``read_jdbc``.

    Every attribute is a lazy DataFrame; nothing runs until an action.  The
    same attribute returns the same plan, so Spark can reuse its exchanges
    when a job reads it twice.
    """

    def __init__(self, spark: SparkSession, source: str | Mapping[str, DataFrame], *,
                 loaded_at: str | dt.datetime = builds.DEFAULT_LOADED_AT,
                 cutoff: str | dt.datetime = DEFAULT_CUTOFF):
        self.spark = spark
        self.origin = source
        self.loaded_at = loaded_at
        self.cutoff = cutoff

    def source(self, name: str) -> DataFrame:
        if isinstance(self.origin, str):
            return read_source(self.spark, self.origin, name)
        return self.origin[name]

    @cached_property
    def defobj(self) -> DataFrame:
        return self.source("defobj")

    @cached_property
    def event_data(self) -> DataFrame:
        return self.source("event_data")

    @cached_property
    def alarm(self) -> DataFrame:
        return self.source("alarm")

    @cached_property
    def alarm_event(self) -> DataFrame:
        return self.source("alarm_event")

    @cached_property
    def dim_objects(self) -> DataFrame:
        return builds.build_dim_objects(self.defobj, self.source("obj_property"), self.source("sp_status"),
                                        self.source("sp_blkhard"), self.loaded_at)

    @cached_property
    def dim_event_types(self) -> DataFrame:
        return builds.build_dim_event_types(self.source("mess"), self.source("mess_cat"), self.loaded_at)

    @cached_property
    def dim_outcomes(self) -> DataFrame:
        return builds.build_dim_outcomes(self.source("otvet"), self.loaded_at)

    @cached_property
    def raw_events(self) -> DataFrame:
        return builds.build_raw_events(self.event_data, self.defobj, self.loaded_at, self.cutoff)

    @cached_property
    def raw_alarms(self) -> DataFrame:
        return builds.build_raw_alarms(self.alarm, self.loaded_at, self.cutoff)

    @cached_property
    def fact_alarm_events(self) -> DataFrame:
        return builds.build_fact_alarm_events(self.alarm_event, self.alarm, self.loaded_at, self.cutoff)

    @cached_property
    def objects_by_key(self) -> DataFrame:
        """dim_objects with one row per hashed key (the current version)."""
        return latest_by_key(self.dim_objects, ["object_id_anon"])

    @cached_property
    def event_types_by_key(self) -> DataFrame:
        return latest_by_key(self.dim_event_types, ["mess_low"])

    @cached_property
    def outcomes_by_key(self) -> DataFrame:
        return latest_by_key(self.dim_outcomes, ["result_code"])

    def tables(self) -> dict[str, DataFrame]:
        """The six warehouse tables by name."""
        return {"dim_objects": self.dim_objects, "dim_event_types": self.dim_event_types,
                "dim_outcomes": self.dim_outcomes, "raw_events": self.raw_events,
                "raw_alarms": self.raw_alarms, "fact_alarm_events": self.fact_alarm_events}


def build_dim_objects_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """dim_objects built from the source tables in ``source_dir``."""
    return Archive(spark, source_dir).dim_objects


def build_dim_event_types_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """dim_event_types built from the source tables in ``source_dir``."""
    return Archive(spark, source_dir).dim_event_types


def build_dim_outcomes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """dim_outcomes built from the source tables in ``source_dir``."""
    return Archive(spark, source_dir).dim_outcomes


def build_raw_events_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """raw_events built from the source tables in ``source_dir``."""
    return Archive(spark, source_dir).raw_events


def build_raw_alarms_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """raw_alarms built from the source tables in ``source_dir``."""
    return Archive(spark, source_dir).raw_alarms


def build_fact_alarm_events_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """fact_alarm_events built from the source tables in ``source_dir``."""
    return Archive(spark, source_dir).fact_alarm_events
