"""Reports compared with reference SQL, brute force over collected rows, and each other."""

import collections
import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from nightwatch.plans import activity, privacy, quality, reports, sketches
from nightwatch.plans.archive import Archive
from nightwatch.schemas import source_schema
from tests.conftest import assert_matches_sql, data_dir

SQL_REPORTS = {
    "orphan_events_by_month": (reports.orphan_events_by_month, reports.ORPHAN_EVENTS_BY_MONTH_SQL),
    "event_conversion": (reports.event_conversion, reports.EVENT_CONVERSION_SQL),
    "key_quality_report": (reports.key_quality_report, reports.KEY_QUALITY_REPORT_SQL),
    "unknown_event_codes": (reports.unknown_event_codes, reports.UNKNOWN_EVENT_CODES_SQL),
    "monthly_events_by_category": (reports.monthly_events_by_category, reports.MONTHLY_EVENTS_BY_CATEGORY_SQL),
    "object_event_type_mix": (reports.object_event_type_mix, reports.OBJECT_EVENT_TYPE_MIX_SQL),
    "rolling_alarm_counts": (reports.rolling_alarm_counts, reports.ROLLING_ALARM_COUNTS_SQL),
    "top_noisy_objects": (reports.top_noisy_objects, reports.TOP_NOISY_OBJECTS_SQL),
    "alarm_events_without_incident": (reports.alarm_events_without_incident,
                                      reports.ALARM_EVENTS_WITHOUT_INCIDENT_SQL),
    "dispatch_report": (reports.dispatch_report, reports.DISPATCH_REPORT_SQL),
    "undescribed_codes": (reports.undescribed_codes, reports.UNDESCRIBED_CODES_SQL),
    "incidents_by_month_outcome": (reports.incidents_by_month_outcome, reports.INCIDENTS_BY_MONTH_OUTCOME_SQL),
    "incident_duration_stats": (reports.incident_duration_stats, reports.INCIDENT_DURATION_STATS_SQL),
    "alarm_hour_weekday_matrix": (reports.alarm_hour_weekday_matrix, reports.ALARM_HOUR_WEEKDAY_MATRIX_SQL),
    "repeat_incidents": (reports.repeat_incidents, reports.REPEAT_INCIDENTS_SQL),
    "orphan_incidents": (reports.orphan_incidents, reports.ORPHAN_INCIDENTS_SQL),
    "incident_time_anomalies": (reports.incident_time_anomalies, reports.INCIDENT_TIME_ANOMALIES_SQL),
    "events_per_incident": (reports.events_per_incident, reports.EVENTS_PER_INCIDENT_SQL),
    "incident_event_span": (reports.incident_event_span, reports.INCIDENT_EVENT_SPAN_SQL),
    "incidents_without_links": (reports.incidents_without_links, reports.INCIDENTS_WITHOUT_LINKS_SQL),
    "dangling_links": (reports.dangling_links, reports.DANGLING_LINKS_SQL),
    "volume_report": (reports.volume_report, reports.VOLUME_REPORT_SQL),
    "events_by_code": (reports.events_by_code, reports.EVENTS_BY_CODE_SQL),
    "pseudonymize_keys": (privacy.pseudonymize_keys, privacy.PSEUDONYMIZE_KEYS_SQL),
    "hash_collision_report": (privacy.hash_collision_report, privacy.HASH_COLLISION_REPORT_SQL),
    "duplicate_export_rows": (quality.duplicate_export_rows, quality.DUPLICATE_EXPORT_ROWS_SQL),
    "late_events": (quality.late_events, quality.LATE_EVENTS_SQL),
    "out_of_range_times": (quality.out_of_range_times, quality.OUT_OF_RANGE_TIMES_SQL),
    "system_key_events_by_code": (quality.system_key_events_by_code, quality.SYSTEM_KEY_EVENTS_BY_CODE_SQL),
    "lookup_miss_report": (quality.lookup_miss_report, quality.LOOKUP_MISS_REPORT_SQL),
    "object_last_seen": (activity.object_last_seen, activity.OBJECT_LAST_SEEN_SQL),
    "silent_objects": (activity.silent_objects, activity.SILENT_OBJECTS_SQL),
    "daily_event_spikes": (activity.daily_event_spikes, activity.DAILY_EVENT_SPIKES_SQL),
    "event_bursts": (activity.event_bursts, activity.EVENT_BURSTS_SQL),
}

# Source-only reports also run on the odd extracts, whose bad rows would fail a load.
SOURCE_ONLY = ["pseudonymize_keys", "hash_collision_report", "duplicate_export_rows", "late_events",
               "out_of_range_times", "system_key_events_by_code", "lookup_miss_report"]


@pytest.mark.parametrize("name", sorted(SQL_REPORTS))
def test_report_matches_reference_sql(spark, name):
    job, sql = SQL_REPORTS[name]
    assert_matches_sql(job(spark, data_dir("sf0.01")), sql, data_dir("sf0.01"))


@pytest.mark.parametrize("name", SOURCE_ONLY)
def test_source_report_on_odd_extracts(spark, name):
    job, sql = SQL_REPORTS[name]
    assert_matches_sql(job(spark, data_dir("odd")), sql, data_dir("odd"))


def test_events_enriched_keeps_every_event(spark):
    a = Archive(spark, data_dir("sf0.01"))
    enriched = reports.events_enriched(spark, data_dir("sf0.01"))
    assert enriched.count() == a.raw_events.count() == enriched.select("event_id").distinct().count()
    dropped = reports.events_enriched(spark, data_dir("sf0.01"), drop_orphans=True)
    assert dropped.count() == a.raw_events.where("has_object_ref").count()
    types = {r.mess_low: r.category_name for r in a.dim_event_types.collect()}
    for r in enriched.limit(500).collect():
        assert r.category_name == types.get(r.mess_low)


def test_alarms_enriched_keeps_every_incident(spark):
    a = Archive(spark, data_dir("sf0.01"))
    out = reports.alarms_enriched(spark, data_dir("sf0.01"))
    assert out.count() == a.raw_alarms.count() == out.select("alarm_id").distinct().count()
    outcomes = {r.result_code: r.result_description for r in a.dim_outcomes.collect()}
    for r in out.collect():
        assert r.result_description == outcomes.get(r.result_code)


# Names and addresses below are made up for the tests.
UNMASKED = [
    ("ПЕТРОВ П.П.", "upper_case_surname"), ("ПЕТРОВА  П. П. и дети", "upper_case_surname"), ("П.П. Петров", "initials_first"),
    ("Петров Пётр Петрович", "full_name"), ("Петров Пётр", None), ("ООО Ромашка", None), ("Петров П.П.", None),
    (None, None), ("  ", None), ("ИП Сидоров Сидор Сидорович", None),
]


def objects_with(spark, column, values, category=0):
    """Object cards that differ in one column only."""
    schema = source_schema("defobj")
    base = {"GRP": 1, "KODORG": 1, "KATEG": category, "GUARD": 1}
    rows = [tuple((base | {"MDM": k, column: v}).get(f.name) for f in schema.fields) for k, v in enumerate(values)]
    return spark.createDataFrame(rows, schema), spark.createDataFrame([(0, "Объект"), (1, "Квартира")], source_schema("obj_property"))


def test_name_audit_lists_exactly_the_personal_names(spark):
    got = privacy.name_audit(*objects_with(spark, "NAIMOBJ", [n for n, _ in UNMASKED])).collect()
    assert sorted((r.mdm, r.object_name, r.reason) for r in got) \
        == [(k, name, reason) for k, (name, reason) in enumerate(UNMASKED) if reason]


def test_address_audit_counts_what_still_shows(spark):
    shown = ["г.Тверь,ул.Ленина,12", "г. Тверь, ул. Мира д.5", "г. Тверь кв.7", None, " "]
    got = privacy.address_audit(*objects_with(spark, "ADROBJ", shown)).first()
    assert tuple(got)[:5] == (0, 5, 3, 2, 1)
    hidden = privacy.address_audit(*objects_with(spark, "ADROBJ", shown, category=1)).first()
    assert tuple(hidden)[:5] == (1, 5, 3, 0, 0)


def test_fill_rates_against_direct_counts(spark):
    folder = data_dir("odd")
    a = Archive(spark, folder)
    got = {(r.table_name, r.column_name): (r.total_rows, r.filled) for r in quality.fill_rate_profile(spark, folder).collect()}
    for table in ("defobj", "event_data", "mess"):
        rows = a.source(table).collect()
        for c in a.source(table).columns:
            assert got[(table, c)] == (len(rows), sum(getattr(r, c) is not None for r in rows))


HARDWARE = {None: (None, "null"), "7": (7, "ok"), "07": (7, "not_canonical"), " 7": (7, "not_canonical"),
            "12.0": (12, "not_canonical"), "41": (41, "no_model"), "300": (None, "out_of_range"), "пульт": (None, "unparsable")}


def test_hardware_audit_classes(spark):
    defobj, _ = objects_with(spark, "BLKHARDWARE", [*HARDWARE, "7"])
    models = spark.createDataFrame([("7", "Передатчик 7"), ("07", None)], source_schema("sp_blkhard"))
    got = {r.blkhardware: (r.hardware_code, r.issue, r.objects) for r in quality.hardware_audit(defobj, models).collect()}
    assert got == {text: (*want, 2 if text == "7" else 1) for text, want in HARDWARE.items()}


def test_validation_report_counts_odd_rows(spark):
    folder = data_dir("odd")
    got = {(r.table_name, r.column_name, r.rule): r.violations
           for r in quality.validate_source_rows(spark, folder).collect()}
    a = Archive(spark, folder)
    objs = a.defobj.collect()
    assert got[("defobj", "KODORG", "null")] == sum(o.KODORG is None for o in objs)
    assert got[("defobj", "KATEG", "null")] == sum(o.KATEG is None for o in objs)
    mess = a.source("mess").collect()
    assert got[("mess", "CATEGORY", "null")] == sum(m.CATEGORY is None for m in mess)
    kept = a.event_data.where("DTTM >= TIMESTAMP_NTZ'2017-01-01 00:00:00'").collect()
    assert got[("event_data", "MESSLOW", "null")] == sum(e.MESSLOW is None for e in kept)
    assert len(got) == 18


def nearest_rank_py(values, p):
    values = sorted(values)
    if not values:
        return None
    return values[math.ceil(p / 100 * len(values)) - 1]


def test_crew_response_times_brute_force(spark):
    folder = data_dir("sf0.1")
    rows = Archive(spark, folder).raw_alarms.collect()
    by = collections.defaultdict(list)
    for r in rows:
        by[r.yyyymm].append(r)
    got = {r.yyyymm: r for r in reports.crew_response_times(spark, folder).collect()}
    assert set(got) == set(by)
    for m, rs in by.items():
        delays = [int((r.dispatched_at - r.created).total_seconds()) for r in rs if r.dispatched_at]
        travel = [int((r.arrived_at - r.dispatched_at).total_seconds()) for r in rs if r.arrived_at and r.dispatched_at]
        g = got[m]
        assert g.dispatched == sum(r.dispatched_at is not None for r in rs)
        assert g.arrived == sum(r.arrived_at is not None for r in rs)
        assert g.bad_intervals == sum(d < 0 for d in delays) + sum(t < 0 for t in travel)
        assert g.dispatch_p50 == nearest_rank_py([d for d in delays if d >= 0], 50)
        assert g.dispatch_p90 == nearest_rank_py([d for d in delays if d >= 0], 90)
        assert g.travel_p50 == nearest_rank_py([t for t in travel if t >= 0], 50)
        assert g.travel_p90 == nearest_rank_py([t for t in travel if t >= 0], 90)


def test_object_rollups_brute_force(spark):
    folder = data_dir("sf0.1")
    objs = Archive(spark, folder).dim_objects.collect()
    roll = {(r.level, r.kateg_name, r.status_name): (r.objects, r.residential)
            for r in reports.category_status_rollup(spark, folder).collect()}
    exp = collections.Counter()
    res = collections.Counter()
    for o in objs:
        for key in (("pair", o.kateg_name, o.status_name), ("category", o.kateg_name, None), ("total", None, None)):
            exp[key] += 1
            res[key] += (o.kateg_name or "").strip() in ("Квартира", "МХИГ")
    assert roll == {k: (v, res[k]) for k, v in exp.items()}
    inv = {r.year: r for r in reports.object_inventory_summary(spark, folder).collect()}
    years = collections.Counter(o.created_date.year for o in objs)
    assert {y: r.objects for y, r in inv.items()} == dict(years)
    assert sum(r.guarded for r in inv.values()) == sum(o.guard_code == 1 for o in objs)
    assert sum(r.contract_before_card for r in inv.values()) == sum(
        o.contract_date is not None and o.contract_date < o.created_date.date() for o in objs)


def test_kpi_dashboard_agrees_with_component_reports(spark):
    folder = data_dir("sf0.01")
    kpi = {r.yyyymm: r for r in reports.monthly_kpi_dashboard(spark, folder).collect()}
    conv = {r.yyyymm: r.conversion_rate for r in reports.event_conversion(spark, folder).collect()}
    disp = {r.yyyymm: r for r in reports.dispatch_report(spark, folder).collect()}
    dur = {r.yyyymm: r.p50_seconds for r in reports.incident_duration_stats(spark, folder).collect()}
    orph = {r.yyyymm: r for r in reports.orphan_events_by_month(spark, folder).collect()}
    assert set(kpi) == set(conv) | set(disp)
    for m, r in kpi.items():
        assert r.conversion_rate == conv.get(m)
        assert r.events == (orph[m].events if m in orph else 0)
        assert r.orphan_share == (orph[m].orphan_share if m in orph else None)
        assert r.incidents == (disp[m].incidents if m in disp else 0)
        assert r.dispatched_share == (disp[m].dispatched_share if m in disp else None)
        assert r.close_p50_seconds == dur.get(m)


def test_approximate_reports_within_bounds(spark):
    folder = data_dir("sf0.1")
    a = Archive(spark, folder)
    exact = {r.yyyymm: r.n for r in a.raw_events.groupBy("yyyymm").agg(F.count_distinct("object_id_anon").alias("n")).collect()}
    for r in sketches.approx_distinct_objects_by_month(spark, folder).collect():
        assert abs(r.objects_estimate - exact[r.yyyymm]) <= 0.05 * exact[r.yyyymm]
    rows = a.raw_alarms.collect()
    by = collections.defaultdict(list)
    for r in rows:
        d = int((r.closed_at - r.created).total_seconds())
        if d >= 0:
            by[r.yyyymm].append(d)
    for r in sketches.approx_closing_percentiles(spark, folder).collect():
        vals = sorted(by[r.yyyymm])
        assert r.values == len(vals)
        for est, p in ((r.p50_estimate, 0.5), (r.p90_estimate, 0.9)):
            lo = sum(v < est for v in vals)
            hi = sum(v <= est for v in vals)
            target = p * len(vals)
            assert lo - 0.01 * len(vals) <= target <= hi + 0.01 * len(vals)
    counts = {r.object_id_anon: r.n for r in a.raw_events.groupBy("object_id_anon").agg(F.count(F.lit(1)).alias("n")).collect()}
    n = sum(counts.values())
    heavy = {r.object_id_anon: r.events_estimate for r in sketches.approx_heavy_objects(spark, folder).collect()}
    assert {k for k, v in counts.items() if v >= 0.01 * n} <= set(heavy)
    assert all(counts[k] >= 0.005 * n and abs(v - counts[k]) <= 0.001 * n for k, v in heavy.items())


def test_stratified_sample_is_reproducible_and_sized(spark):
    folder = data_dir("sf0.1")
    s1 = sketches.stratified_event_sample(spark, folder)
    ids1 = sorted(r.event_id for r in s1.select("event_id").collect())
    ids2 = sorted(r.event_id for r in sketches.stratified_event_sample(spark, folder).select("event_id").collect())
    assert ids1 == ids2 and len(ids1) == len(set(ids1))
    sizes = {r.yyyymm: r.n for r in Archive(spark, folder).raw_events.groupBy("yyyymm").agg(F.count(F.lit(1)).alias("n")).collect()}
    got = collections.Counter(r.yyyymm for r in s1.select("yyyymm").collect())
    for m, n in sizes.items():
        assert abs(got.get(m, 0) - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1


def test_incidents_by_object_category(spark):
    folder = data_dir("sf0.1")
    a = Archive(spark, folder)
    objs = {r.object_id_anon: r for r in a.objects_by_key.collect()}
    exp = collections.Counter()
    disp = collections.Counter()
    for r in a.raw_alarms.collect():
        o = objs.get(r.object_id_anon)
        key = (o.kateg_name, o.status_name) if o else (None, None)
        exp[key] += 1
        disp[key] += r.dispatched_at is not None
    got = {(r.kateg_name, r.status_name): (r.incidents, r.dispatched)
           for r in reports.incidents_by_object_category(spark, folder).collect()}
    assert got == {k: (v, disp[k]) for k, v in exp.items()}


def test_repeated_rows_tell_agreeing_from_differing_copies(spark):
    from nightwatch.schemas import source_schema
    from tests.conftest import ts
    ev = spark.createDataFrame([(1, ts("2018-01-01"), 1, None, 5), (1, ts("2018-01-01"), 1, None, 5),
                                (2, ts("2018-01-01"), 1, 1, 5), (2, ts("2018-01-01"), 1, 1, 6),
                                (3, None, 1, 1, 5)], source_schema("event_data"))
    links = spark.createDataFrame([(1, 10), (1, 10), (1, 11)], source_schema("alarm_event"))
    got = {(r.table_name, r.event_id, r.alarm_id): (r.copies, r.identical)
           for r in quality.repeated_rows(ev, links).collect()}
    assert got == {("event_data", 1, None): (2, True), ("event_data", 2, None): (2, False),
                   ("alarm_event", 1, 10): (2, True)}


def test_incident_clusters_match_union_find(spark):
    from nightwatch.plans import clusters
    from tests.test_operators import union_find
    folder = data_dir("sf0.01")
    a = Archive(spark, folder)
    alarms = [r.alarm_id for r in a.raw_alarms.select("alarm_id").collect()]
    loaded = set(alarms)
    by_event = collections.defaultdict(list)
    for r in a.fact_alarm_events.collect():
        if r.alarm_id in loaded:
            by_event[r.event_id].append(r.alarm_id)
    edges = [(ids[0], x) for ids in by_event.values() for x in ids[1:]]
    roots = union_find(alarms, edges)
    sizes = collections.Counter(roots.values())
    got = {r.alarm_id: (r.cluster_id, r.cluster_size) for r in clusters.incident_clusters(spark, folder).collect()}
    assert got == {x: (roots[x], sizes[roots[x]]) for x in alarms}
    assert max(sizes.values()) > 1


def test_links_of_an_event_that_most_incidents_share_are_spread(spark):
    from nightwatch.plans import clusters
    links = spark.range(400_000).selectExpr("id AS alarm_id", "IF(id % 10 < 9, 0, id) AS event_id")
    sizes = {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64KB",
             "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64KB",
             "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in sizes}
    try:
        for name, value in sizes.items():
            spark.conf.set(name, value)
        edges = clusters.shared_event_edges(links)
        tasks = edges.where("v = 0").groupBy(F.spark_partition_id().alias("task")).count().collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sum(t["count"] for t in tasks) == 359_999
    assert len(tasks) > 3 and max(t["count"] for t in tasks) < 180_000


def test_late_events_over_many_partitions_equal_a_running_maximum(spark):
    rng = random.Random(5)
    start = dt.datetime(2018, 1, 1)
    rows = [(i * i, start + dt.timedelta(minutes=i + rng.choice([0, 0, 0, -300, 200]))) for i in range(3000)]
    high, want = start, {}
    for i, time in rows:
        if high - time > dt.timedelta(hours=1):
            want[i] = high
        high = max(high, time)
    df = spark.createDataFrame(rows + rows[:50], "EVENTID long, DTTM timestamp_ntz").repartition(5)
    got = {r.event_id: r.high_water for r in quality.late_arrivals(df).collect()}
    assert want and got == want


def test_collision_report_finds_colliding_keys(spark):
    from nightwatch.schemas import source_schema
    from tests.conftest import ts
    # made-up keys: (196, 42) and (226, 453) share the 8-digit hash 19ba0b73
    objs = spark.createDataFrame([(196, 42) + (None,) * 10, (1, 1) + (None,) * 10], source_schema("defobj"))
    ev = spark.createDataFrame([(1, ts("2018-01-01"), 226, 453, 5), (2, ts("2018-01-01"), 226, 453, 5),
                                (3, ts("2018-01-01"), 196, 42, 5), (4, ts("2018-01-01"), 0, 1, 5)],
                               source_schema("event_data"))
    al = spark.createDataFrame([], source_schema("alarm"))
    got = [tuple(r) for r in privacy.collisions(objs, ev, al).collect()]
    assert got == [("19ba0b73", 2, 1, 3)]
