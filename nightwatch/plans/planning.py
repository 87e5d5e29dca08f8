"""Reports for contract reviews and for planning operators, guards and crews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nightwatch.functions.addresses import with_masked_address
from nightwatch.functions.conform import DEFAULT_CUTOFF, since, whole_second
from nightwatch.functions.keys import SYSTEM_ID, pseudonymize
from nightwatch.operators.stats import nearest_rank, seconds_between, with_rank
from nightwatch.plans.archive import Archive
from nightwatch.plans.builds import with_tables
from nightwatch.plans.privacy import KEY_SQL, with_category
from nightwatch.sources.tables import read_source
from nightwatch.session import store

OBJECT = ["GRP", "MDM"]


def _or_zero(name: str) -> F.Column:
    return F.coalesce(F.col(name), F.lit(0)).cast("bigint")


def _share(num: F.Column, den: F.Column) -> F.Column:
    return F.try_divide(num.cast("double"), den.cast("double"))


def incidents_per_object(alarm: DataFrame) -> DataFrame:
    """Loaded incidents per object key and how many had a crew sent, combined before the shuffle."""
    return alarm.where(since(F.col("CREATED"))).groupBy(*OBJECT).agg(
        F.count(F.lit(1)).alias("incidents"), F.count("SENT").alias("dispatched"))


def service_per_client(defobj: DataFrame, event_data: DataFrame, alarm: DataFrame) -> DataFrame:
    """Per client organisation: objects, contracts, events, incidents and dispatches.

    Events and incidents are counted per object before they meet the objects,
    so a hot object is one row in the joins.  Objects without a client form a
    group of their own; events and incidents without an object are left out.
    """
    events = (event_data.where(since(F.col("DTTM"))).select("EVENTID", *OBJECT).distinct()
              .groupBy(*OBJECT).agg(F.count(F.lit(1)).alias("events")))
    objects = defobj.where(F.col("GRP") != 0).select(*OBJECT, "KODORG", "GUARD", "DATAZAKL")
    per_object = objects.join(events, OBJECT, "left").join(incidents_per_object(alarm), OBJECT, "left")
    clients = per_object.groupBy(F.col("KODORG").alias("client_id")).agg(
        F.count(F.lit(1)).alias("objects"), F.count_if(F.col("GUARD") == 1).alias("guarded"),
        F.min("DATAZAKL").alias("first_contract"),
        *[F.sum(_or_zero(c)).alias(c) for c in ("events", "incidents", "dispatched")])
    return clients.withColumn("dispatched_share", _share(F.col("dispatched"), F.col("incidents")))


def client_service_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Objects, contracts, events, incidents and dispatches of each client."""
    a = Archive(spark, source_dir)
    return service_per_client(a.defobj, a.event_data, a.alarm)


CLIENT_SERVICE_REPORT_SQL = """
WITH e AS (SELECT GRP, MDM, count(DISTINCT EVENTID) AS n FROM event_data
           WHERE DTTM >= TIMESTAMP '2017-01-01 00:00:00' GROUP BY ALL),
i AS (SELECT GRP, MDM, count(*) AS n, count(SENT) AS sent FROM alarm
      WHERE CREATED >= TIMESTAMP '2017-01-01 00:00:00' GROUP BY ALL)
SELECT KODORG AS client_id, count(*)::BIGINT AS objects, count_if(coalesce(GUARD = 1, false))::BIGINT AS guarded,
       min(DATAZAKL) AS first_contract, coalesce(sum(e.n), 0)::BIGINT AS events, coalesce(sum(i.n), 0)::BIGINT AS incidents,
       coalesce(sum(i.sent), 0)::BIGINT AS dispatched, (sum(i.sent) / nullif(sum(i.n), 0))::DOUBLE AS dispatched_share
FROM defobj o LEFT JOIN e USING (GRP, MDM) LEFT JOIN i USING (GRP, MDM) WHERE GRP <> 0 GROUP BY KODORG"""


def daily_peaks(alarms: DataFrame) -> DataFrame:
    """Per day: most incidents open at once, the first second of that, and most crews out at once.

    An incident is open from its creation until the second before it closes,
    its crew out from dispatch until then.  Spans are cut at midnight, so each
    day is counted on its own, from at most one row for each of its seconds.
    """
    def spans(start: str, opened: int, crews: int) -> DataFrame:
        return alarms.where(F.col(start) < F.col("closed_at")).select(
            F.col(start).alias("start"), F.col("closed_at").alias("end"), F.lit(opened).alias("opened"), F.lit(crews).alias("crews"))

    last_second = F.col("end") - F.expr("INTERVAL 1 SECOND")
    daily = spans("created", 1, 0).unionByName(spans("dispatched_at", 0, 1)).withColumn(
        "day", F.explode(F.sequence(F.col("start").cast("date"), last_second.cast("date"))))
    midnight = F.col("day").cast("timestamp_ntz")
    changes = daily.select("day", F.explode(F.array(
        F.struct(F.greatest("start", midnight).alias("at"), F.col("opened"), F.col("crews")),
        F.struct(F.col("end").alias("at"), (-F.col("opened")).alias("opened"), (-F.col("crews")).alias("crews")))).alias("c"))
    per_second = (changes.where(F.col("c.at").cast("date") == F.col("day")).groupBy("day", "c.at")
                  .agg(F.sum("c.opened").alias("opened"), F.sum("c.crews").alias("crews")))
    so_far = Window.partitionBy("day").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    levels = per_second.select("day", "at", F.sum("opened").over(so_far).alias("opened"), F.sum("crews").over(so_far).alias("crews"))
    peaks = levels.groupBy("day").agg(F.max("opened").alias("peak_open"), F.max("crews").alias("peak_crews"),
                                      F.min_by("at", F.struct(-F.col("opened"), F.col("at"))).alias("at"))
    return peaks.select("day", "peak_open", F.when(F.col("peak_open") > 0, F.col("at")).otherwise(midnight).alias("peak_open_at"),
                        "peak_crews")


def concurrent_incident_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily peaks of open incidents and of crews that are out."""
    return daily_peaks(Archive(spark, source_dir).raw_alarms)


# Levels can only peak where a span starts or a day begins, so they are counted there.
CONCURRENT_INCIDENT_LOAD_SQL = with_tables("raw_alarms") + """
, points AS (SELECT created AS t FROM raw_alarms UNION SELECT dispatched_at FROM raw_alarms WHERE dispatched_at IS NOT NULL
    UNION SELECT unnest(generate_series(date_trunc('day', least(created, dispatched_at)), closed_at, INTERVAL 1 DAY))
    FROM raw_alarms),
opened AS (SELECT t, count(*) AS n FROM points JOIN raw_alarms ON created <= t AND t < closed_at GROUP BY t),
crews AS (SELECT t, count(*) AS n FROM points JOIN raw_alarms ON dispatched_at <= t AND t < closed_at GROUP BY t),
levels AS (SELECT t, coalesce(opened.n, 0) AS o, coalesce(crews.n, 0) AS c
           FROM points LEFT JOIN opened USING (t) LEFT JOIN crews USING (t))
SELECT CAST(t AS DATE) AS day, max(o)::BIGINT AS peak_open, arg_min(t, (-o, t)) AS peak_open_at, max(c)::BIGINT AS peak_crews
FROM levels GROUP BY 1 HAVING max(o) + max(c) > 0"""


def code_pairs(alarm: DataFrame, alarm_event: DataFrame, event_data: DataFrame) -> DataFrame:
    """Pairs of event codes that incidents have together, with their lift over chance.

    Incidents with the same set of codes are counted as one row before pairs
    are formed, so the pairs grow with the code table and not with the incidents.
    """
    incidents = alarm.where(since(F.col("CREATED"))).select("ALARMID")
    events = event_data.where(since(F.col("DTTM")) & F.col("MESSLOW").isNotNull()).select("EVENTID", "MESSLOW")
    codes = (alarm_event.join(incidents, "ALARMID", "left_semi").join(events, "EVENTID")
             .groupBy("ALARMID").agg(F.sort_array(F.collect_set("MESSLOW")).alias("codes")))
    sets = store(codes.groupBy("codes").agg(F.count(F.lit(1)).alias("n")), "code-sets")
    # Codes are smallints, so a table with a row for each of them is small.
    single = sets.select(F.explode("codes").alias("code"), "n").groupBy("code").agg(F.sum("n").alias("n"))
    of = lambda side: F.broadcast(single.select(F.col("code").alias(f"code_{side}"), F.col("n").alias(f"incidents_{side}")))
    pairs = (sets.select("codes", "n", F.posexplode("codes").alias("at", "code_a"))
             .select("code_a", F.explode(F.expr("slice(codes, at + 2, size(codes))")).alias("code_b"), "n")
             .groupBy("code_a", "code_b").agg(F.sum("n").alias("incidents_together")))
    total = sets.agg(F.sum("n")).scalar()
    lift = F.col("incidents_together") * total.cast("double") / (F.col("incidents_a").cast("double") * F.col("incidents_b"))
    return pairs.join(of("a"), "code_a").join(of("b"), "code_b").select(
        "code_a", "code_b", "incidents_together", "incidents_a", "incidents_b", lift.alias("lift"))


def incident_code_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Event codes that occur together within incidents."""
    a = Archive(spark, source_dir)
    return code_pairs(a.alarm, a.alarm_event, a.event_data)


INCIDENT_CODE_PAIRS_SQL = """
WITH c AS (SELECT DISTINCT ALARMID, MESSLOW AS code FROM alarm JOIN alarm_event USING (ALARMID) JOIN event_data e USING (EVENTID)
           WHERE alarm.CREATED >= TIMESTAMP '2017-01-01' AND e.DTTM >= TIMESTAMP '2017-01-01' AND MESSLOW IS NOT NULL),
n AS (SELECT code, count(*) AS n FROM c GROUP BY code),
p AS (SELECT a.code AS code_a, b.code AS code_b, count(*) AS t FROM c a JOIN c b ON a.ALARMID = b.ALARMID AND a.code < b.code
      GROUP BY ALL)
SELECT code_a, code_b, t::BIGINT AS incidents_together, a.n::BIGINT AS incidents_a, b.n::BIGINT AS incidents_b,
       t * (SELECT count(DISTINCT ALARMID) FROM c)::DOUBLE / (a.n::DOUBLE * b.n) AS lift
FROM p JOIN n a ON a.code = code_a JOIN n b ON b.code = code_b"""


def rank_by_risk(defobj: DataFrame, alarm: DataFrame, until: str = "2019-12-31") -> DataFrame:
    """Guarded objects ranked by incidents per guarded day and by the share that needed a crew.

    An object counts as guarded from its first card, but not before the
    archive's first day, until ``until``.  Objects without such a day, and
    the centre's own group, are left out.  Equal values share a rank.
    """
    last = F.lit(until).cast("date")
    first = F.greatest(F.min("CREATED"), F.lit(DEFAULT_CUTOFF[:10]).cast("date"))
    guarded = (defobj.where(F.col("GUARD") == 1).select(pseudonymize("GRP", "MDM").alias("object_id_anon"), "CREATED")
               .where(F.col("object_id_anon") != SYSTEM_ID)
               .groupBy("object_id_anon").agg(F.when(F.count("CREATED") > 0, first).alias("first_day"))
               .where(F.col("first_day") <= last))
    # Incidents are counted per object and day first, so a hot object has a row a day at most.
    daily = (alarm.where(since(F.col("CREATED")))
             .groupBy(pseudonymize("GRP", "MDM").alias("object_id_anon"), F.col("CREATED").cast("date").alias("day"))
             .agg(F.count(F.lit(1)).alias("n"), F.count("SENT").alias("sent")))
    counted = (daily.where(F.col("day") <= last).join(guarded, "object_id_anon").where(F.col("day") >= F.col("first_day"))
               .groupBy("object_id_anon").agg(F.sum("n").alias("incidents"), F.sum("sent").alias("dispatched")))
    rates = guarded.join(counted, "object_id_anon", "left").select(
        "object_id_anon", (F.datediff(last, "first_day") + 1).cast("bigint").alias("guarded_days"),
        _or_zero("incidents").alias("incidents"), _or_zero("dispatched").alias("dispatched"))
    rates = store(rates.select("*", _share(F.col("incidents"), F.col("guarded_days")).alias("incidents_per_day"),
                               _share(F.col("dispatched"), F.col("incidents")).alias("crew_share")), "object-rates")
    return with_rank(with_rank(rates, "incidents_per_day", "rate_rank"), "crew_share", "crew_rank")


def object_risk_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Guarded objects ranked by incident rate and by crew share."""
    a = Archive(spark, source_dir)
    return rank_by_risk(a.defobj, a.alarm)


OBJECT_RISK_RANKING_SQL = f"""
WITH g AS (SELECT {KEY_SQL} AS k, greatest(min(CREATED), DATE '2017-01-01') AS d FROM defobj WHERE GUARD = 1 AND GRP <> 0
           GROUP BY 1 HAVING min(CREATED) <= DATE '2019-12-31'),
i AS (SELECT {KEY_SQL} AS k, CAST(CREATED AS DATE) AS day, SENT FROM alarm),
r AS (SELECT g.k, (DATE '2019-12-31' - g.d + 1)::BIGINT AS guarded_days, count(day)::BIGINT AS n, count(SENT)::BIGINT AS s
      FROM g LEFT JOIN i ON g.k = i.k AND day BETWEEN g.d AND DATE '2019-12-31' GROUP BY g.k, g.d),
q AS (SELECT *, n / guarded_days AS rate, s / nullif(n, 0) AS share FROM r)
SELECT k AS object_id_anon, guarded_days, n AS incidents, s AS dispatched, rate AS incidents_per_day, share AS crew_share,
       rank() OVER (ORDER BY rate DESC)::BIGINT AS rate_rank,
       CASE WHEN share IS NOT NULL THEN rank() OVER (ORDER BY share DESC NULLS LAST) END::BIGINT AS crew_rank
FROM q"""


# Outcome classes as the class table spells them: false alarm, crew's outcome, technical fault.
OUTCOME_CLASSES = {"false_alarms": "ложная тревога", "crew_outcomes": "выезд", "faults": "неисправность"}


def outcome_classes_by_month(alarms: DataFrame, otvet_class: DataFrame) -> DataFrame:
    """Monthly incidents by the class of their outcome code; any other class counts as unclassified."""
    # The class table has one row for each outcome code, a smallint.
    classes = F.broadcast(otvet_class.select(F.col("KOD").alias("result_code"), F.col("CLASS").alias("class")))
    counts = alarms.groupBy("yyyymm", F.col("result_code").cast("bigint").alias("result_code")).agg(F.count(F.lit(1)).alias("n"))
    known = F.coalesce(F.col("class").isin(*OUTCOME_CLASSES.values()), F.lit(False))
    total = lambda cond: F.sum(F.when(cond, F.col("n")).otherwise(0))
    months = counts.join(classes, "result_code", "left").groupBy("yyyymm").agg(
        F.sum("n").alias("incidents"), *[total(F.col("class") == text).alias(name) for name, text in OUTCOME_CLASSES.items()],
        total(~known).alias("unclassified"))
    return months.withColumn("false_alarm_share", _share(F.col("false_alarms"), F.col("incidents")))


def outcome_class_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly false alarms, crew outcomes and technical faults."""
    return outcome_classes_by_month(Archive(spark, source_dir).raw_alarms, read_source(spark, source_dir, "otvet_class"))


OUTCOME_CLASS_REPORT_SQL = with_tables("raw_alarms") + """
, c AS (SELECT yyyymm, coalesce(CLASS, '') AS class FROM raw_alarms LEFT JOIN otvet_class ON KOD = result_code)
SELECT yyyymm, count(*)::BIGINT AS incidents, count_if(class = 'ложная тревога')::BIGINT AS false_alarms,
       count_if(class = 'выезд')::BIGINT AS crew_outcomes, count_if(class = 'неисправность')::BIGINT AS faults,
       count_if(class NOT IN ('ложная тревога', 'выезд', 'неисправность'))::BIGINT AS unclassified,
       (count_if(class = 'ложная тревога') / count(*))::DOUBLE AS false_alarm_share
FROM c GROUP BY yyyymm"""


def incidents_by_settlement(defobj: DataFrame, obj_property: DataFrame, alarm: DataFrame) -> DataFrame:
    """Per settlement: objects, incidents, dispatches and the median travel time of crews.

    The settlement is the masked address up to its first comma; objects
    without an address form a group of their own.
    """
    masked = with_masked_address(with_category(defobj.where(F.col("GRP") != 0), obj_property), "ADROBJ", "kateg_name", "address")
    objects = masked.select(*OBJECT, F.substring_index("address", ",", 1).alias("settlement"))
    out = objects.join(incidents_per_object(alarm), OBJECT, "left").groupBy("settlement").agg(
        F.count(F.lit(1)).alias("objects"), F.sum(_or_zero("incidents")).alias("incidents"),
        F.sum(_or_zero("dispatched")).alias("dispatched"))
    travel = seconds_between(whole_second(F.col("SENT")), whole_second(F.col("ARRIVED")))
    trips = alarm.where(since(F.col("CREATED"))).select(*OBJECT, travel.alias("travel")).where("travel >= 0")
    # The missing settlement is a group too, and an ordinary join would lose it.
    median = nearest_rank(trips.join(objects, OBJECT), ["settlement"], "travel", {"travel_p50": 50}) \
        .withColumnRenamed("settlement", "__settlement")
    return out.join(median, F.col("settlement").eqNullSafe(F.col("__settlement")), "left").select(
        "settlement", "objects", "incidents", "dispatched",
        _share(F.col("incidents"), F.col("objects")).alias("incidents_per_object"), "travel_p50")


def settlement_incident_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Incidents, dispatches and crew travel time of each settlement."""
    a = Archive(spark, source_dir)
    return incidents_by_settlement(a.defobj, a.source("obj_property"), a.alarm)
