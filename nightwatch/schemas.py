"""Declared schemas of the ten source tables and specs of the six warehouse tables.

Sources are read with these schemas, so nothing is inferred from the data.
Warehouse specs are plain data: column DDL, the version key that decides which
copy of a row is current, and the month column of the partitioned facts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

SOURCE_DDL = {
    "defobj": "GRP smallint, MDM smallint, NAIMOBJ string, ADROBJ string, KODORG int, "
              "KATEG smallint, TIPOBJ string, GUARD smallint, BLKHARDWARE string, "
              "CREATED date, DATAZAKL date, NDOG string",
    "obj_property": "KOD smallint, PROPERTY string",
    "sp_status": "KOD smallint, STATUS string",
    "sp_blkhard": "BLKHARDWARE string, DESCR string",
    "mess": "MESSLOW smallint, ALARMMESS string, CATEGORY smallint, ISALARM string",
    "mess_cat": "ID smallint, NAME string",
    "otvet": "KOD smallint, OTVET string",
    "event_data": "EVENTID bigint, DTTM timestamp_ntz, GRP smallint, MDM smallint, MESSLOW smallint",
    "alarm": "ALARMID bigint, GRP smallint, MDM smallint, CREATED timestamp_ntz, "
             "PROCESSED timestamp_ntz, SENT timestamp_ntz, ARRIVED timestamp_ntz, RESULT smallint",
    "alarm_event": "EVENTID bigint, ALARMID bigint",
}

SOURCE_TABLES = tuple(SOURCE_DDL)

# Tables that only reports read; the load does not need them.
REPORT_DDL = {"otvet_class": "KOD bigint, CLASS string"}


def source_schema(name: str) -> T.StructType:
    """StructType of a source table; every column nullable."""
    return T.StructType.fromDDL((SOURCE_DDL | REPORT_DDL)[name])


@dataclass(frozen=True)
class TableSpec:
    """A warehouse table: columns, version key and optional month column."""

    name: str
    ddl: str
    keys: tuple[str, ...]
    month_col: str | None = None
    id_col: str | None = None
    time_col: str | None = None
    # Width of the id ranges that a table without months is stored in.
    id_range: int | None = None

    @property
    def schema(self) -> T.StructType:
        return T.StructType.fromDDL(self.ddl)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


WAREHOUSE = {
    "dim_objects": TableSpec(
        "dim_objects",
        "object_id_anon string not null, object_name string, address string, client_id int not null, "
        "kateg_code smallint not null, kateg_name string, tipoobj string, guard_code smallint not null, "
        "status_name string, hardware_code smallint, hardware_name string, "
        "created_date timestamp_ntz not null, contract_date date, contract_number string, "
        "loaded_at timestamp_ntz not null",
        keys=("object_id_anon",)),
    "dim_event_types": TableSpec(
        "dim_event_types",
        "mess_low smallint not null, alarm_mess string, category_id smallint not null, "
        "category_name string, is_alarm boolean, loaded_at timestamp_ntz not null",
        keys=("mess_low",), id_col="mess_low"),
    "dim_outcomes": TableSpec(
        "dim_outcomes",
        "result_code smallint not null, result_description string, loaded_at timestamp_ntz not null",
        keys=("result_code",), id_col="result_code"),
    "raw_events": TableSpec(
        "raw_events",
        "event_id bigint not null, object_id_anon string not null, dttm timestamp_ntz not null, "
        "mess_low smallint not null, has_object_ref boolean not null, yyyymm int not null, "
        "loaded_at timestamp_ntz not null",
        keys=("event_id",), month_col="yyyymm", id_col="event_id", time_col="dttm"),
    "raw_alarms": TableSpec(
        "raw_alarms",
        "alarm_id bigint not null, object_id_anon string not null, created timestamp_ntz not null, "
        "closed_at timestamp_ntz not null, dispatched_at timestamp_ntz, arrived_at timestamp_ntz, "
        "result_code smallint, yyyymm int not null, loaded_at timestamp_ntz not null",
        keys=("alarm_id",), month_col="yyyymm", id_col="alarm_id", time_col="created"),
    "fact_alarm_events": TableSpec(
        "fact_alarm_events",
        "alarm_id bigint not null, event_id bigint not null, loaded_at timestamp_ntz not null",
        keys=("alarm_id", "event_id"), id_col="alarm_id", id_range=1_000_000),
}

WAREHOUSE_TABLES = tuple(WAREHOUSE)

# Largest value of the warehouse's unsigned 32-bit id columns.
UINT32_MAX = 4294967295
