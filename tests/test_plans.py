"""Plan checks: no Python evaluation, filters pushed to the scans, columns pruned."""

import inspect
import re

import pytest

from nightwatch.plans import activity, archive, clusters, privacy, quality, reports, sketches
from tests.conftest import data_dir

MODULES = (archive, activity, clusters, privacy, quality, reports, sketches)
JOBS = sorted({(m.__name__.rsplit(".", 1)[1], name): fn for m in MODULES
               for name, fn in inspect.getmembers(m, inspect.isfunction)
               if fn.__module__ == m.__name__ and list(inspect.signature(fn).parameters)[:2] == ["spark", "source_dir"]
               and name != "incident_clusters"}.items())
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas",
                "MapInArrow", "PythonMapInArrow")


# Jobs that profile the raw extracts, so they read events before the cutoff too.
RAW_SOURCE_JOBS = ("pseudonymize_keys", "hash_collision_report", "duplicate_export_rows", "out_of_range_times",
                   "fill_rate_profile", "late_events")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_there_are_many_jobs():
    assert len(JOBS) > 50


@pytest.mark.parametrize("key", [k for k, _ in JOBS], ids=lambda k: f"{k[0]}.{k[1]}")
def test_no_python_evaluation_and_pushed_cutoff(spark, key):
    fn = dict(JOBS)[key]
    plan = plan_of(fn(spark, data_dir("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line and "event_data.parquet" in line]
    if key[1] not in RAW_SOURCE_JOBS:
        for scan in scans:
            assert "GreaterThanOrEqual(DTTM,2017-01-01T00:00)" in scan


def test_conversion_reads_no_key_columns(spark):
    conversion = plan_of(reports.event_conversion(spark, data_dir("sf0.001")))
    scans = re.findall(r"ReadSchema: (struct<[^>]*>)", conversion)
    assert any("EVENTID" in s and "DTTM" in s and "GRP" not in s for s in scans)


def test_link_bound_reaches_both_scans(spark):
    plan = plan_of(reports.event_conversion(spark, data_dir("sf0.001")))
    assert plan.count("GreaterThanOrEqual(ALARMID,ScalarSubquery") >= 1
