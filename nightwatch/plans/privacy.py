"""Privacy jobs: key pseudonymisation, name and address masking, and their audits.

All masking is native string and regex expressions over whole columns, so it
runs inside Spark's generated code with no Python per row.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightwatch.functions.addresses import normalize_address, with_masked_address
from nightwatch.functions.keys import pseudonymize
from nightwatch.functions.names import MASK_LABELS, with_masked_name
from nightwatch.functions.text import WS, strip
from nightwatch.operators.joins import code_lookup, left_lookup
from nightwatch.plans.archive import Archive


def hashed_keys(defobj: DataFrame, event_data: DataFrame, alarm: DataFrame) -> DataFrame:
    """Every row of objects, events and incidents with its hashed key, repeats kept."""
    def part(df: DataFrame, source: str, row_id) -> DataFrame:
        return df.select(F.lit(source).alias("source"), row_id.cast("bigint").alias("row_id"),
                         F.col("GRP").alias("grp"), F.col("MDM").alias("mdm"),
                         pseudonymize("GRP", "MDM").alias("object_id_anon"))
    return (part(defobj, "defobj", F.lit(None)).unionByName(part(event_data, "event_data", F.col("EVENTID")))
            .unionByName(part(alarm, "alarm", F.col("ALARMID"))))


def pseudonymize_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """The hashed key of every object, event and incident row."""
    a = Archive(spark, source_dir)
    return hashed_keys(a.defobj, a.event_data, a.alarm)


KEY_SQL = ("CASE WHEN GRP IS NULL OR MDM IS NULL THEN 'unknown_id' WHEN GRP = 0 THEN 'system_id' "
        "ELSE substr(sha256(CAST(GRP AS VARCHAR) || '-' || CAST(MDM AS VARCHAR)), 1, 8) END")
PSEUDONYMIZE_KEYS_SQL = f"""
SELECT 'defobj' AS source, NULL::BIGINT AS row_id, GRP AS grp, MDM AS mdm, {KEY_SQL} AS object_id_anon FROM defobj
UNION ALL SELECT 'event_data', EVENTID, GRP, MDM, {KEY_SQL} FROM event_data
UNION ALL SELECT 'alarm', ALARMID, GRP, MDM, {KEY_SQL} FROM alarm"""


def with_category(defobj: DataFrame, obj_property: DataFrame) -> DataFrame:
    """Objects with the name of their category (``kateg_name``), NULL when absent."""
    return left_lookup(defobj, code_lookup(obj_property, "KOD", "PROPERTY", "__kateg", "kateg_name"),
                       "KATEG", "__kateg")


def masked_names(defobj: DataFrame, obj_property: DataFrame) -> DataFrame:
    objs = with_masked_name(with_category(defobj, obj_property), "NAIMOBJ", "kateg_name", "object_name")
    return objs.select(F.col("GRP").alias("grp"), F.col("MDM").alias("mdm"), "object_name")


def mask_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Object names with residents, sole traders and individuals masked."""
    a = Archive(spark, source_dir)
    return masked_names(a.defobj, a.source("obj_property"))


def normalized_addresses(defobj: DataFrame) -> DataFrame:
    return defobj.select(F.col("GRP").alias("grp"), F.col("MDM").alias("mdm"),
                         normalize_address(F.col("ADROBJ")).alias("address"))


def normalize_addresses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Object addresses with look-alike letters, spacing and prefixes tidied."""
    return normalized_addresses(Archive(spark, source_dir).defobj)


def masked_addresses(defobj: DataFrame, obj_property: DataFrame) -> DataFrame:
    objs = with_masked_address(with_category(defobj, obj_property), "ADROBJ", "kateg_name", "address")
    return objs.select(F.col("GRP").alias("grp"), F.col("MDM").alias("mdm"), "address")


def mask_addresses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Object addresses cut to settlement and street, or settlement for homes."""
    a = Archive(spark, source_dir)
    return masked_addresses(a.defobj, a.source("obj_property"))


def collisions(defobj: DataFrame, event_data: DataFrame, alarm: DataFrame) -> DataFrame:
    """Hashed keys reached by two or more distinct (group, cell) pairs; markers excluded.

    Pairs are de-duplicated per source before the union, and event rows are
    counted per pair with map-side combining, so no step holds raw events.
    """
    def pairs(df: DataFrame, in_def: int) -> DataFrame:
        return (df.where(F.col("GRP").isNotNull() & F.col("MDM").isNotNull() & (F.col("GRP") != 0))
                .select("GRP", "MDM").distinct().withColumn("__def", F.lit(in_def)))
    keys = (pairs(defobj, 1).unionByName(pairs(event_data, 0)).unionByName(pairs(alarm, 0))
            .groupBy("GRP", "MDM").agg(F.max("__def").alias("__def"))
            .withColumn("object_id_anon", pseudonymize("GRP", "MDM")))
    hit = (keys.groupBy("object_id_anon")
           .agg(F.count(F.lit(1)).alias("key_count"), F.sum("__def").cast("bigint").alias("in_defobj"))
           .where(F.col("key_count") >= 2))
    rows = (event_data.where(F.col("GRP").isNotNull() & F.col("MDM").isNotNull() & (F.col("GRP") != 0))
            .groupBy("GRP", "MDM").agg(F.count(F.lit(1)).alias("__rows"))
            .withColumn("object_id_anon", pseudonymize("GRP", "MDM"))
            .join(hit.select("object_id_anon"), "object_id_anon", "left_semi")
            .groupBy("object_id_anon").agg(F.sum("__rows").alias("event_rows")))
    return hit.join(rows, "object_id_anon", "left").select(
        "object_id_anon", "key_count", "in_defobj",
        F.coalesce(F.col("event_rows"), F.lit(0)).cast("bigint").alias("event_rows"))


def hash_collision_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hashed object ids shared by more than one distinct object key."""
    a = Archive(spark, source_dir)
    return collisions(a.defobj, a.event_data, a.alarm)


HASH_COLLISION_REPORT_SQL = f"""
WITH p AS (SELECT GRP, MDM, max(d) AS d FROM (
    SELECT DISTINCT GRP, MDM, 1 AS d FROM defobj UNION ALL SELECT DISTINCT GRP, MDM, 0 FROM event_data
    UNION ALL SELECT DISTINCT GRP, MDM, 0 FROM alarm) u
  WHERE GRP IS NOT NULL AND MDM IS NOT NULL AND GRP <> 0 GROUP BY GRP, MDM),
h AS (SELECT {KEY_SQL} AS object_id_anon, count(*) AS key_count, sum(d) AS in_defobj FROM p GROUP BY 1 HAVING count(*) >= 2)
SELECT object_id_anon, key_count::BIGINT AS key_count, in_defobj::BIGINT AS in_defobj,
       (SELECT count(*) FROM event_data e WHERE e.GRP IS NOT NULL AND e.MDM IS NOT NULL AND e.GRP <> 0
          AND substr(sha256(CAST(e.GRP AS VARCHAR) || '-' || CAST(e.MDM AS VARCHAR)), 1, 8) = h.object_id_anon
       )::BIGINT AS event_rows
FROM h"""


def address_audit(defobj: DataFrame, obj_property: DataFrame) -> DataFrame:
    """Per category code: masked addresses that still show a digit or a flat number."""
    objs = with_masked_address(with_category(defobj, obj_property), "ADROBJ", "kateg_name", "m")
    out = objs.select(F.col("KATEG").alias("kateg_code"), "m").groupBy("kateg_code").agg(
        F.count(F.lit(1)).alias("objects"), F.count("m").alias("masked"),
        F.count_if(F.col("m").rlike("[0-9]")).alias("with_digit"),
        F.count_if(F.lower(F.col("m")).contains("кв.")).alias("with_flat"))
    return out.select("*", F.try_divide(F.col("with_digit").cast("double"),
                                        F.col("masked").cast("double")).alias("share_with_digit"))


def address_mask_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Masked addresses that still show house or flat numbers, by category."""
    a = Archive(spark, source_dir)
    return address_audit(a.defobj, a.source("obj_property"))


# Name shapes that the masking rule lets through although they name a person.
UPPER_CASE_SURNAME = rf"(?U)(?<![А-Яа-яЁё])[А-ЯЁ]{{3,}}{WS}+[А-ЯЁ]\.{WS}*[А-ЯЁ]\."
INITIALS_FIRST = rf"(?U)[А-ЯЁ]\.{WS}*[А-ЯЁ]\.{WS}+[А-ЯЁ][а-яё]+"
FULL_NAME = rf"(?U)^[А-ЯЁ][а-яё]+{WS}+[А-ЯЁ][а-яё]+{WS}+[А-ЯЁ][а-яё]+$"


def name_audit(defobj: DataFrame, obj_property: DataFrame) -> DataFrame:
    """Unmasked names that still look like personal names, with the reason."""
    names = masked_names(defobj, obj_property).where(
        F.col("object_name").isNotNull() & ~F.col("object_name").isin(*MASK_LABELS))
    n = strip(F.col("object_name"))
    reason = (F.when(n.rlike(UPPER_CASE_SURNAME), "upper_case_surname")
              .when(n.rlike(INITIALS_FIRST), "initials_first")
              .when(n.rlike(FULL_NAME), "full_name"))
    return names.select("grp", "mdm", "object_name", reason.alias("reason")).where(F.col("reason").isNotNull())


def name_mask_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Object names left unmasked that still look like personal names."""
    a = Archive(spark, source_dir)
    return name_audit(a.defobj, a.source("obj_property"))


# Published object columns that someone may know of an object, with the source column of each.
PUBLISHED = {"address": "address", "client_id": "KODORG", "tipoobj": "TIPOBJ", "created_date": "CREATED", "contract_number": "NDOG"}


def identifying_columns(defobj: DataFrame, obj_property: DataFrame) -> DataFrame:
    """For every set of published columns: its distinct combinations and the objects that one singles out.

    Equal objects are counted as one row first; one pass then groups them by
    all sets of columns.  NULL is a value like any other.
    """
    objects = with_masked_address(with_category(defobj, obj_property), "ADROBJ", "kateg_name", "address")
    alike = objects.groupBy(*[F.col(c).alias(name) for name, c in PUBLISHED.items()]).agg(F.count(F.lit(1)).alias("__n"))
    groups = alike.cube(*PUBLISHED).agg(F.sum("__n").alias("__n"), F.grouping_id().alias("left_out"))
    stats = groups.groupBy("left_out").agg(F.sum("__n").alias("objects"), F.count(F.lit(1)).alias("combinations"),
                                           F.count_if(F.col("__n") == 1).alias("unique_objects"))
    names = list(PUBLISHED)
    # The first column has the highest bit, which is set where the column is left out.
    sets = [(sum(1 << (len(names) - 1 - k) for k, name in enumerate(names) if name not in chosen), "+".join(chosen))
            for size in range(1, len(names) + 1) for chosen in combinations(names, size)]
    every = defobj.sparkSession.createDataFrame(sets, "left_out bigint, attributes string")
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("objects", "combinations", "unique_objects")]
    return every.join(stats, "left_out", "left").select(
        "attributes", *counts, F.try_divide(F.col("unique_objects").cast("double"), F.col("objects").cast("double")).alias("unique_share"))


def reidentification_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which published object columns single out individual objects."""
    a = Archive(spark, source_dir)
    return identifying_columns(a.defobj, a.source("obj_property"))
