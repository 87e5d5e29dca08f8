"""The six warehouse builds, each a lazy DataFrame plan over source frames.

Every build selects only the columns it needs, filters at the scan, masks and
hashes with native expressions, and carries its validation as a guard that
fails the job on the first bad row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightwatch.functions.addresses import with_masked_address
from nightwatch.functions.conform import (DEFAULT_CUTOFF, decode_flag, load_time, month_key,
                                          parse_number, since, whole_in_range, whole_second)
from nightwatch.functions.keys import pseudonymize
from nightwatch.functions.names import with_masked_name
from nightwatch.operators.dedup import one_per_id
from nightwatch.operators.joins import (bound_links, broadcast_if_small, code_lookup, flag_existing,
                                        left_lookup, min_key)
from nightwatch.operators.validate import Check, guard, is_null, out_of_range
from nightwatch.schemas import UINT32_MAX, WAREHOUSE

# Load stamp used when a caller gives none, so that repeated builds are identical.
DEFAULT_LOADED_AT = "2020-01-01 00:00:00"


def _ordered(df: DataFrame, table: str) -> DataFrame:
    """Columns of a warehouse table in declared order, cast to declared types."""
    spec = WAREHOUSE[table]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema.fields])


def hardware_number(col: str = "BLKHARDWARE"):
    return parse_number(F.col(col))


def object_checks() -> list[Check]:
    n = hardware_number()
    return [
        Check("defobj", "KODORG", "null", is_null("KODORG")),
        Check("defobj", "KATEG", "null", is_null("KATEG")),
        Check("defobj", "GUARD", "null", is_null("GUARD")),
        Check("defobj", "CREATED", "null", is_null("CREATED")),
        Check("defobj", "KODORG", "range", F.col("KODORG") < 0),
        Check("defobj", "BLKHARDWARE", "number", n.isNotNull() & ~whole_in_range(n, 0, 255)),
    ]


def event_type_checks() -> list[Check]:
    return [
        Check("mess", "MESSLOW", "null", is_null("MESSLOW")),
        Check("mess", "CATEGORY", "null", is_null("CATEGORY")),
        Check("mess", "MESSLOW", "range", out_of_range("MESSLOW", 0, 255)),
        Check("mess", "CATEGORY", "range", out_of_range("CATEGORY", 0, 255)),
    ]


def outcome_checks() -> list[Check]:
    return [Check("otvet", "KOD", "null", is_null("KOD"))]


def event_checks() -> list[Check]:
    return [
        Check("event_data", "MESSLOW", "null", is_null("MESSLOW")),
        Check("event_data", "MESSLOW", "range", out_of_range("MESSLOW", 0, 255)),
        Check("event_data", "EVENTID", "range", out_of_range("EVENTID", 0, UINT32_MAX)),
    ]


def alarm_checks() -> list[Check]:
    return [
        Check("alarm", "PROCESSED", "null", is_null("PROCESSED")),
        Check("alarm", "ALARMID", "range", out_of_range("ALARMID", 0, UINT32_MAX)),
    ]


def link_checks() -> list[Check]:
    return [
        Check("alarm_event", "EVENTID", "null", is_null("EVENTID")),
        Check("alarm_event", "ALARMID", "null", is_null("ALARMID")),
    ]


def build_dim_objects(defobj: DataFrame, obj_property: DataFrame, sp_status: DataFrame,
                      sp_blkhard: DataFrame, loaded_at: str | dt.datetime = DEFAULT_LOADED_AT) -> DataFrame:
    """Object dimension: lookups flattened, key hashed, name and address masked.

    The joins come first because masking reads the category name, and the
    hardware model joins on the raw code text.
    """
    objs = guard(defobj, object_checks())
    objs = left_lookup(objs, code_lookup(obj_property, "KOD", "PROPERTY", "__kateg", "kateg_name"),
                       "KATEG", "__kateg")
    objs = left_lookup(objs, code_lookup(sp_status, "KOD", "STATUS", "__guard", "status_name"),
                       "GUARD", "__guard")
    hardware = broadcast_if_small(sp_blkhard.select(F.col("BLKHARDWARE").alias("__hw"),
                                                    F.col("DESCR").alias("hardware_name")))
    objs = left_lookup(objs, hardware, "BLKHARDWARE", "__hw")
    objs = with_masked_name(objs, "NAIMOBJ", "kateg_name", "object_name")
    objs = with_masked_address(objs, "ADROBJ", "kateg_name", "address")
    n = hardware_number()
    out = objs.select(
        pseudonymize("GRP", "MDM").alias("object_id_anon"),
        "object_name",
        "address",
        F.col("KODORG").alias("client_id"),
        F.col("KATEG").alias("kateg_code"),
        "kateg_name",
        F.col("TIPOBJ").alias("tipoobj"),
        F.col("GUARD").alias("guard_code"),
        "status_name",
        F.when(whole_in_range(n, 0, 255), n.cast("smallint")).alias("hardware_code"),
        "hardware_name",
        F.col("CREATED").cast("timestamp_ntz").alias("created_date"),
        F.col("DATAZAKL").alias("contract_date"),
        F.col("NDOG").alias("contract_number"),
        load_time(loaded_at).alias("loaded_at"),
    )
    return _ordered(out, "dim_objects")


def build_dim_event_types(mess: DataFrame, mess_cat: DataFrame,
                          loaded_at: str | dt.datetime = DEFAULT_LOADED_AT) -> DataFrame:
    """Event type dimension with category name and a boolean alarm flag."""
    types = guard(mess, event_type_checks())
    types = left_lookup(types, code_lookup(mess_cat, "ID", "NAME", "__cat", "category_name"),
                        "CATEGORY", "__cat")
    out = types.select(
        F.col("MESSLOW").alias("mess_low"),
        F.col("ALARMMESS").alias("alarm_mess"),
        F.col("CATEGORY").alias("category_id"),
        "category_name",
        decode_flag(F.col("ISALARM")).alias("is_alarm"),
        load_time(loaded_at).alias("loaded_at"),
    )
    return _ordered(out, "dim_event_types")


def build_dim_outcomes(otvet: DataFrame, loaded_at: str | dt.datetime = DEFAULT_LOADED_AT) -> DataFrame:
    """Outcome dimension; negative codes and NULL descriptions are kept."""
    out = guard(otvet, outcome_checks()).select(
        F.col("KOD").alias("result_code"),
        F.col("OTVET").alias("result_description"),
        load_time(loaded_at).alias("loaded_at"),
    )
    return _ordered(out, "dim_outcomes")


def object_keys(defobj: DataFrame) -> DataFrame:
    """Hashed keys of all source objects (markers included), for the orphan flag."""
    return defobj.select(pseudonymize("GRP", "MDM").alias("object_id_anon"))


def prepare_events(event_data: DataFrame, cutoff: str | dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Kept events, one row per id, before the orphan flag: cutoff, hash, whole seconds.

    The cutoff is a plain comparison, so it reaches the Parquet scan.  Copies
    of an id are identical, so keeping any one of them is exact.
    """
    ev = guard(event_data.where(since(F.col("DTTM"), cutoff)), event_checks())
    ev = one_per_id(ev, "EVENTID")
    dttm = whole_second(F.col("DTTM"))
    return ev.select(
        F.col("EVENTID").alias("event_id"),
        pseudonymize("GRP", "MDM").alias("object_id_anon"),
        dttm.alias("dttm"),
        F.col("MESSLOW").alias("mess_low"),
        month_key(dttm).alias("yyyymm"),
    )


def build_raw_events(event_data: DataFrame, defobj: DataFrame,
                     loaded_at: str | dt.datetime = DEFAULT_LOADED_AT,
                     cutoff: str | dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Event fact: kept events with hashed key, month and the known-object flag.

    The flag is an existence join against the hashed keys of every object, so
    the row count never depends on the object table.
    """
    ev = flag_existing(prepare_events(event_data, cutoff), object_keys(defobj),
                       "object_id_anon", "has_object_ref")
    return _ordered(ev.withColumn("loaded_at", load_time(loaded_at)), "raw_events")


def build_raw_alarms(alarm: DataFrame, loaded_at: str | dt.datetime = DEFAULT_LOADED_AT,
                     cutoff: str | dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Incident fact: kept incidents with hashed key and whole-second lifecycle times.

    Contradictory times are kept as they are; incidents get no orphan flag.
    """
    al = guard(alarm.where(since(F.col("CREATED"), cutoff)), alarm_checks())
    created = whole_second(F.col("CREATED"))
    out = al.select(
        F.col("ALARMID").alias("alarm_id"),
        pseudonymize("GRP", "MDM").alias("object_id_anon"),
        created.alias("created"),
        whole_second(F.col("PROCESSED")).alias("closed_at"),
        whole_second(F.col("SENT")).alias("dispatched_at"),
        whole_second(F.col("ARRIVED")).alias("arrived_at"),
        F.col("RESULT").alias("result_code"),
        month_key(created).alias("yyyymm"),
        load_time(loaded_at).alias("loaded_at"),
    )
    return _ordered(out, "raw_alarms")


def first_loaded_alarm(alarm: DataFrame, cutoff: str | dt.datetime = DEFAULT_CUTOFF):
    """Smallest incident id at or after the cutoff, as a scalar subquery."""
    return min_key(alarm.where(since(F.col("CREATED"), cutoff)), "ALARMID")


def build_fact_alarm_events(alarm_event: DataFrame, alarm: DataFrame,
                            loaded_at: str | dt.datetime = DEFAULT_LOADED_AT,
                            cutoff: str | dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Link fact: distinct (event, incident) pairs from the first loaded incident on.

    A threshold on the incident id, not a match, so dangling links are kept;
    with no loaded incident the bound is NULL and the table is empty.
    """
    links = bound_links(alarm_event, "ALARMID", first_loaded_alarm(alarm, cutoff))
    links = guard(links, link_checks()).select("EVENTID", "ALARMID").distinct()
    out = links.select(F.col("ALARMID").alias("alarm_id"), F.col("EVENTID").alias("event_id"),
                       load_time(loaded_at).alias("loaded_at"))
    return _ordered(out, "fact_alarm_events")


# The six warehouse tables stated in DuckDB SQL over the source tables, as a
# reference for the Spark builds and the reports over them.
_KEY_SQL = ("CASE WHEN {g} IS NULL OR {m} IS NULL THEN 'unknown_id' WHEN {g} = 0 THEN 'system_id' "
            "ELSE substr(sha256(CAST({g} AS VARCHAR) || '-' || CAST({m} AS VARCHAR)), 1, 8) END")
_CUTOFF_SQL = "TIMESTAMP '2017-01-01 00:00:00'"
_LOADED_AT_SQL = "TIMESTAMP '2020-01-01 00:00:00'"

WAREHOUSE_TABLES_SQL = {
    "object_keys": f"SELECT DISTINCT {_KEY_SQL.format(g='GRP', m='MDM')} AS k FROM defobj",
    "raw_events": f"""
        SELECT CAST(EVENTID AS BIGINT) AS event_id, {_KEY_SQL.format(g='GRP', m='MDM')} AS object_id_anon,
               date_trunc('second', DTTM) AS dttm, CAST(MESSLOW AS SMALLINT) AS mess_low,
               {_KEY_SQL.format(g='GRP', m='MDM')} IN (SELECT k FROM object_keys) AS has_object_ref,
               CAST(year(DTTM) * 100 + month(DTTM) AS INTEGER) AS yyyymm,
               {_LOADED_AT_SQL} AS loaded_at
        FROM (SELECT DISTINCT EVENTID, DTTM, GRP, MDM, MESSLOW FROM event_data
              WHERE DTTM >= {_CUTOFF_SQL}) e""",
    "raw_alarms": f"""
        SELECT CAST(ALARMID AS BIGINT) AS alarm_id, {_KEY_SQL.format(g='GRP', m='MDM')} AS object_id_anon,
               date_trunc('second', CREATED) AS created, date_trunc('second', PROCESSED) AS closed_at,
               date_trunc('second', SENT) AS dispatched_at, date_trunc('second', ARRIVED) AS arrived_at,
               CAST(RESULT AS SMALLINT) AS result_code,
               CAST(year(CREATED) * 100 + month(CREATED) AS INTEGER) AS yyyymm,
               {_LOADED_AT_SQL} AS loaded_at
        FROM alarm WHERE CREATED >= {_CUTOFF_SQL}""",
    "fact_alarm_events": f"""
        SELECT DISTINCT CAST(ALARMID AS BIGINT) AS alarm_id, CAST(EVENTID AS BIGINT) AS event_id,
               {_LOADED_AT_SQL} AS loaded_at
        FROM alarm_event
        WHERE ALARMID >= (SELECT min(ALARMID) FROM alarm WHERE CREATED >= {_CUTOFF_SQL})""",
    "dim_event_types": f"""
        SELECT CAST(m.MESSLOW AS SMALLINT) AS mess_low, m.ALARMMESS AS alarm_mess,
               CAST(m.CATEGORY AS SMALLINT) AS category_id, c.NAME AS category_name,
               coalesce(m.ISALARM = '*', false) AS is_alarm, {_LOADED_AT_SQL} AS loaded_at
        FROM mess m LEFT JOIN mess_cat c ON c.ID = m.CATEGORY""",
    "dim_outcomes": f"""
        SELECT CAST(KOD AS SMALLINT) AS result_code, OTVET AS result_description,
               {_LOADED_AT_SQL} AS loaded_at
        FROM otvet""",
}

_SQL_NEEDS = {"raw_events": ["object_keys"]}


def with_tables(*names: str) -> str:
    """A ``WITH`` clause defining the named warehouse tables (and what they need)."""
    ordered: list[str] = []
    for name in names:
        for dep in _SQL_NEEDS.get(name, []) + [name]:
            if dep not in ordered:
                ordered.append(dep)
    return "WITH " + ",\n".join(f"{n} AS ({WAREHOUSE_TABLES_SQL[n]})" for n in ordered) + "\n"


BUILD_DIM_EVENT_TYPES_SQL = with_tables("dim_event_types") + "SELECT * FROM dim_event_types"
BUILD_DIM_OUTCOMES_SQL = with_tables("dim_outcomes") + "SELECT * FROM dim_outcomes"
BUILD_RAW_EVENTS_SQL = with_tables("raw_events") + "SELECT * FROM raw_events"
BUILD_RAW_ALARMS_SQL = with_tables("raw_alarms") + "SELECT * FROM raw_alarms"
BUILD_FACT_ALARM_EVENTS_SQL = with_tables("fact_alarm_events") + "SELECT * FROM fact_alarm_events"

