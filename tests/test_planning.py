"""Planning reports against reference SQL, brute force and small made-up rows."""

import collections
import itertools

import pytest
from pyspark.sql import functions as F

from nightwatch.operators.stats import with_rank
from nightwatch.plans import forecast, planning, privacy
from nightwatch.plans.archive import Archive
from nightwatch.schemas import WAREHOUSE, source_schema
from tests.conftest import assert_matches_sql, data_dir, ts

REPORTS = {
    planning.client_service_report: planning.CLIENT_SERVICE_REPORT_SQL,
    planning.concurrent_incident_load: planning.CONCURRENT_INCIDENT_LOAD_SQL,
    planning.incident_code_pairs: planning.INCIDENT_CODE_PAIRS_SQL,
    planning.object_risk_ranking: planning.OBJECT_RISK_RANKING_SQL,
    planning.outcome_class_report: planning.OUTCOME_CLASS_REPORT_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("report", REPORTS, ids=lambda f: f.__name__)
def test_report_matches_reference_sql(spark, report, folder):
    assert_matches_sql(report(spark, data_dir(folder)), REPORTS[report], data_dir(folder))


def test_peaks_at_midnight_and_at_equal_seconds(spark):
    made_up = [("2018-01-01 23:00:00", "2018-01-02 01:00:00", None),                   # open past midnight
               ("2018-01-02 01:00:00", "2018-01-02 02:00:00", "2018-01-02 01:30:00"),  # opens as the first closes
               ("2018-01-03 05:00:00", "2018-01-03 04:00:00", "2018-01-03 03:00:00"),  # closed before it opened
               ("2018-01-04 05:00:00", "2018-01-04 05:00:00", None)]                   # never open
    rows = [(k, "a", ts(c), ts(e), d and ts(d), None, None, 201801, ts(c)) for k, (c, e, d) in enumerate(made_up)]
    got = {r.day.day: (r.peak_open, r.peak_open_at, r.peak_crews)
           for r in planning.daily_peaks(spark.createDataFrame(rows, WAREHOUSE["raw_alarms"].schema)).collect()}
    assert got == {1: (1, ts("2018-01-01 23:00:00"), 0), 2: (1, ts("2018-01-02"), 1), 3: (0, ts("2018-01-03"), 1)}


def test_ranks_share_ties_and_skip_nulls(spark):
    values = [k % 7 / 2 for k in range(500)] + [None, None]
    got = with_rank(spark.createDataFrame([(v,) for v in values], "v double"), "v", "place").collect()
    assert len(got) == len(values)
    assert all(r.place == (None if r.v is None else 1 + sum(x is not None and x > r.v for x in values)) for r in got)


def test_settlements_against_brute_force(spark):
    a = Archive(spark, data_dir("sf0.1"))
    place = {(r.grp, r.mdm): r.address and r.address.split(",")[0]
             for r in privacy.masked_addresses(a.defobj, a.source("obj_property")).collect() if r.grp != 0}
    objects, incidents, sent, travel = collections.Counter(place.values()), collections.Counter(), collections.Counter(), collections.defaultdict(list)
    for r in a.alarm.where("CREATED >= TIMESTAMP_NTZ'2017-01-01 00:00:00'").collect():
        if (r.GRP, r.MDM) in place:
            where = place[r.GRP, r.MDM]
            incidents[where] += 1
            sent[where] += r.SENT is not None
            if r.SENT and r.ARRIVED and r.ARRIVED.replace(microsecond=0) >= r.SENT.replace(microsecond=0):
                travel[where].append((r.ARRIVED.replace(microsecond=0) - r.SENT.replace(microsecond=0)).total_seconds())
    want = {p: (n, incidents[p], sent[p], incidents[p] / n, sorted(travel[p])[(len(travel[p]) - 1) // 2] if travel[p] else None)
            for p, n in objects.items()}
    assert None in want
    assert {r[0]: tuple(r[1:]) for r in planning.settlement_incident_report(spark, data_dir("sf0.1")).collect()} == want


def test_identifying_columns_against_brute_force(spark):
    folder = data_dir("sf0.1")
    a = Archive(spark, folder)
    address = {(r.grp, r.mdm): r.address for r in privacy.masked_addresses(a.defobj, a.source("obj_property")).collect()}
    objects = [(address[r.GRP, r.MDM], r.KODORG, r.TIPOBJ, r.CREATED, r.NDOG) for r in a.defobj.collect()]
    names, want = list(privacy.PUBLISHED), {}
    for size in range(1, 6):
        for chosen in itertools.combinations(range(5), size):
            seen = collections.Counter(tuple(o[k] for k in chosen) for o in objects)
            alone = sum(n == 1 for n in seen.values())
            want["+".join(names[k] for k in chosen)] = (len(objects), len(seen), alone, alone / len(objects))
    assert {r[0]: tuple(r[1:]) for r in privacy.reidentification_risk(spark, folder).collect()} == want
    none = privacy.identifying_columns(a.defobj.limit(0), a.source("obj_property")).collect()
    assert len(none) == 31 and {tuple(r[1:]) for r in none} == {(0, 0, 0, None)}


def test_forecast_beats_the_mean_and_ignores_the_future(spark):
    alarm = Archive(spark, data_dir("sf0.1")).alarm
    period = ("2017-01-01 00:00:00", "2019-12-04 00:00:00", "2020-01-01 00:00:00")
    rows = forecast.forecast_hours(alarm, *period).collect()
    learned = alarm.where(F.col("CREATED").between("2017-01-01", "2019-12-03 23:59:59.999999")).count()
    mean = learned / (1067 * 24)
    assert len(rows) == 672
    assert sum((r.expected - r.incidents) ** 2 for r in rows) < 0.8 * sum((mean - r.incidents) ** 2 for r in rows)
    blind = forecast.forecast_hours(alarm.where("CREATED < TIMESTAMP_NTZ'2019-12-04 00:00:00'"), *period).collect()
    assert {r.hour_start: r.expected for r in blind} == {r.hour_start: r.expected for r in rows}
    assert {r.incidents for r in blind} == {0}
    nothing = forecast.forecast_hours(spark.createDataFrame([], source_schema("alarm")), *period).collect()
    assert len(nothing) == 672 and {(r.incidents, r.expected) for r in nothing} == {(0, 0.0)}
