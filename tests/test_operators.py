"""Operators checked against brute force on small rows built here, including a hot key."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from nightwatch.operators import joins
from nightwatch.operators.buckets import number_runs, with_previous_time
from nightwatch.operators.components import connected_components
from nightwatch.operators.stats import nearest_rank
from nightwatch.operators.validate import Check, count_violations, guard
from nightwatch.plans.activity import longest_silence
from nightwatch.plans.builds import prepare_events
from nightwatch.plans.quality import late_arrivals
from nightwatch.schemas import source_schema


def timeline(seed=7, n=3000):
    """Events of a hot key (most rows) and a few others, with equal times and long gaps."""
    rnd = random.Random(seed)
    base = dt.datetime(2018, 1, 1)
    rows = []
    for i in range(n):
        key = "hot" if rnd.random() < 0.7 else rnd.choice(["a", "b", "c"])
        step = rnd.choice([0, 10, 60, 299, 300, 301, 3600, 86400 * 2])
        rows.append((key, base + dt.timedelta(seconds=i * 97 % 500000 + step)))
    rows.append(("a", rows[0][1]))  # a repeated time
    return rows


def brute_runs(rows, gap):
    out = {}
    for key in {k for k, _ in rows}:
        times = sorted(t for k, t in rows if k == key)
        runs, prev, cur = [], None, []
        for t in times:
            if prev is not None and (t - prev).total_seconds() > gap:
                runs.append(cur)
                cur = []
            cur.append(t)
            prev = t
        runs.append(cur)
        out[key] = sorted((r[0], r[-1], len(r)) for r in runs)
    return out


def test_runs_cross_bucket_borders(spark):
    rows = timeline()
    df = spark.createDataFrame(rows, "k string, t timestamp_ntz")
    for bucket in ("range", "hour", "day", "month"):
        runs = number_runs(df, "k", "t", 300, bucket=bucket)
        got = {}
        for r in runs.groupBy("k", "run_no").agg(F.min("t").alias("s"), F.max("t").alias("e"),
                                                  F.count(F.lit(1)).alias("n")).collect():
            got.setdefault(r.k, []).append((r.s, r.e, r.n))
        assert {k: sorted(v) for k, v in got.items()} == brute_runs(rows, 300)


def test_previous_time_and_longest_silence(spark):
    rows = timeline(seed=3)
    df = spark.createDataFrame(rows, "object_id_anon string, dttm timestamp_ntz")
    for bucket in ("range", "hour"):
        prev = with_previous_time(df, "object_id_anon", "dttm", bucket=bucket)
        assert prev.where(F.col("__prev").isNull()).count() == 4
    got = {r.object_id_anon: (r.events, r.max_gap_seconds, r.gap_start) for r in longest_silence(df).collect()}
    for key in {k for k, _ in rows}:
        times = sorted(t for k, t in rows if k == key)
        gaps = [((b - a).total_seconds(), a) for a, b in zip(times, times[1:])]
        best = max(g for g, _ in gaps)
        start = min(a for g, a in gaps if g == best)
        assert got[key] == (len(times), int(best), start)


def most_rows_in_a_task(df):
    return df.groupBy(F.spark_partition_id().alias("task")).count().agg(F.max("count")).first()[0]


@pytest.fixture
def large_events(spark, tmp_path, monkeypatch):
    """Stored events of a few objects, treated as an input of 40 tasks."""
    rows = [(i, t, 1 if key == "hot" else ord(key), 1, 5) for i, (key, t) in enumerate(timeline(seed=5, n=6000))]
    spark.createDataFrame(rows, source_schema("event_data")).coalesce(1).write.parquet(f"{tmp_path}/events")
    events = spark.read.parquet(f"{tmp_path}/events")
    monkeypatch.setattr(joins, "SHUFFLE_TASK_BYTES", joins.input_bytes(events) // 40)
    return events, rows


def test_large_inputs_are_dealt_by_id_over_more_tasks(large_events):
    assert most_rows_in_a_task(prepare_events(large_events[0])) < 300


def test_large_timelines_have_more_tasks(large_events):
    events, rows = large_events
    assert most_rows_in_a_task(with_previous_time(events, "GRP", "DTTM")) < 600
    runs = number_runs(events, "GRP", "DTTM", 300)
    assert most_rows_in_a_task(runs) < 600
    got = {}
    for r in runs.groupBy("GRP", "run_no").agg(F.min("DTTM"), F.max("DTTM"), F.count(F.lit(1))).collect():
        got.setdefault(r.GRP, []).append(tuple(r)[2:])
    assert {k: sorted(v) for k, v in got.items()} == brute_runs([(r[2], r[1]) for r in rows], 300)


def test_longest_silence_reads_its_events_once(large_events):
    events = large_events[0].withColumn("object_id_anon", F.col("GRP").cast("string")).withColumnRenamed("DTTM", "dttm")
    assert not set(longest_silence(events).inputFiles()) & set(events.inputFiles())


def test_late_arrivals_with_many_blocks(spark):
    rnd = random.Random(11)
    base = dt.datetime(2018, 6, 1)
    rows, t = [], base
    for i in range(1, 4001):
        t = t + dt.timedelta(seconds=rnd.randint(1, 900))
        dttm = t - dt.timedelta(hours=rnd.choice([0, 0, 0, 2, 30])) if rnd.random() < 0.05 else t
        rows.append((i * 3, dttm, 1, 1, 5))
    rows.append((6, base.replace(year=2000), 1, 1, 5))   # clock reset, ignored
    rows.append((9, None, 1, 1, 5))                      # missing time, ignored
    rows.append((30, rows[9][1], 1, 1, 5))               # a repeated row
    df = spark.createDataFrame(rows, source_schema("event_data"))
    got = {r.event_id: (r.high_water, r.lateness_seconds) for r in late_arrivals(df, rows_per_block=97).collect()}
    considered = {}
    for i, d, *_ in rows:
        if d is not None and dt.datetime(2016, 1, 1) <= d < dt.datetime(2021, 1, 1):
            considered[i] = d
    expected, hw = {}, None
    for i in sorted(considered):
        d = considered[i]
        if hw is not None and (hw - d).total_seconds() > 3600:
            expected[i] = (hw, int((hw - d).total_seconds()))
        hw = d if hw is None else max(hw, d)
    assert got == expected and expected


def test_nearest_rank_brute_force(spark):
    rnd = random.Random(5)
    rows = [(rnd.choice("xyz"), rnd.randint(-5, 50)) for _ in range(999)] + [("x", None)]
    df = spark.createDataFrame(rows, "g string, v int")
    got = {r.g: (r.p50, r.p90, r.p100) for r in nearest_rank(df, ["g"], "v", {"p50": 50, "p90": 90, "p100": 100}).collect()}
    for g in "xyz":
        vals = sorted(v for k, v in rows if k == g and v is not None)
        assert got[g] == tuple(vals[-(-p * len(vals) // 100) - 1] for p in (50, 90, 100))


def union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for u, v in edges:
        a, b = find(u), find(v)
        if a != b:
            parent[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_connected_components_brute_force(spark):
    rnd = random.Random(2)
    nodes = list(range(1, 400))
    edges = [(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(250)]
    edges += [(i, i + 1) for i in range(100, 160)]          # a long chain
    edges += [(300, j) for j in range(301, 340)]            # a hub
    got = connected_components(spark.createDataFrame([(n,) for n in nodes], "node long"),
                               spark.createDataFrame(edges, "u long, v long"))
    assert {r.node: r.component for r in got.collect()} == union_find(nodes, edges)


def test_guard_and_violation_counts(spark):
    df = spark.createDataFrame([(1,), (None,), (300,)], "x int")
    checks = [Check("t", "x", "null", F.col("x").isNull()), Check("t", "x", "range", F.col("x") > 255)]
    counts = {r.rule: r.violations for r in count_violations(df, checks).collect()}
    assert counts == {"null": 1, "range": 1}
    assert guard(df.where("x = 1"), checks).count() == 1
    try:
        guard(df, checks).collect()
        raise AssertionError("expected a failure")
    except Exception as e:  # the job fails with the first rule's message
        assert "validation failed" in str(e)


def test_salted_join_equals_broadcast_join(spark):
    from nightwatch.operators.joins import flag_existing, left_join_per_key
    rnd = random.Random(9)
    facts = spark.createDataFrame([(i, "hot" if rnd.random() < 0.4 else f"k{rnd.randrange(50)}") for i in range(5000)]
                                  + [(5000, None)], "id long, key string")
    per_key = spark.createDataFrame([(f"k{i}", i) for i in range(0, 50, 2)] + [("hot", -1)], "key string, v int")
    small = left_join_per_key(facts, per_key, "key")
    salted = left_join_per_key(facts, per_key, "key", max_broadcast_bytes=0, salt_buckets=7)
    assert salted.columns == small.columns == ["id", "key", "v"]
    assert sorted(salted.collect()) == sorted(small.collect()) and salted.count() == facts.count()
    flagged = flag_existing(facts, per_key, "key", "known", max_broadcast_bytes=0, salt_buckets=5)
    got = {r.id: r.known for r in flagged.collect()}
    keys = {r.key for r in per_key.collect()}
    assert got == {r.id: r.key in keys for r in facts.collect()}


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_runs_of_a_hot_key_with_extra_columns_equal_a_plain_window(spark, adaptive):
    """Made-up events: one key holds half of all rows, and a column rides along."""
    from pyspark.sql import Window
    from nightwatch.plans.activity import bursts
    gap = F.when(F.pmod(F.xxhash64("id"), F.lit(8)) == 0, 900).otherwise(F.pmod(F.xxhash64("id"), F.lit(60)))
    rows = spark.range(300_000).select(
        F.when(F.col("id") % 2 == 0, "hot").otherwise(F.concat(F.lit("k"), (F.col("id") % 97).cast("string"))).alias("object_id_anon"),
        (F.lit("2018-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=F.col("id") * 160 + gap)).alias("dttm"),
        (F.col("id") % 3).cast("smallint").alias("mess_low"))
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    try:
        types = spark.createDataFrame([(0, "a", "b", True), (1, "a", "b", False)],
                                      "mess_low smallint, alarm_mess string, category_name string, is_alarm boolean")
        got = sorted(map(tuple, bursts(rows, types, max_gap_seconds=340, min_events=10).collect()))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    line = Window.partitionBy("object_id_anon").orderBy("dttm")
    start = F.coalesce(F.col("dttm") > F.lag("dttm").over(line) + F.expr("INTERVAL 340 SECONDS"), F.lit(True))
    runs = rows.withColumn("new", start.cast("int")).withColumn("run", F.sum("new").over(line.rowsBetween(Window.unboundedPreceding, 0)))
    want = runs.groupBy("object_id_anon", "run").agg(F.min("dttm"), F.max("dttm"), F.count("*").alias("n"),
                                                     F.count_if(F.col("mess_low") == 0)).where("n >= 10").drop("run")
    assert got and got == sorted(map(tuple, want.collect()))


def test_seconds_between_ignores_the_session_zone(spark):
    from nightwatch.operators.stats import seconds_between
    times = [("2018-03-11 01:30:00", "2018-03-11 02:30:00", 3600), ("2018-03-11 02:30:00", "2018-03-11 03:10:00", 2400),
             ("2018-03-12 00:00:00.5", "2018-03-10 00:00:00", -172800), ("2018-01-01 00:00:00", None, None)]
    df = spark.createDataFrame(times, "a string, b string, s long")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        gap = seconds_between(F.col("a").cast("timestamp_ntz"), F.col("b").cast("timestamp_ntz"))
        assert [(r.s, r.gap) for r in df.select("s", gap.alias("gap")).collect()] == [(t[2], t[2]) for t in times]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_id_joins_copy_no_rows(spark, tmp_path):
    from nightwatch.operators.joins import flag_existing_id
    facts = spark.createDataFrame([(1, 5), (1, 6), (None, 7), (3, 8)], "event_id long, n int")
    ids = spark.createDataFrame([(1,), (1,), (None,)], "event_id long")
    flagged = flag_existing_id(facts, ids, "event_id", "known")
    assert sorted((r.n, r.known) for r in flagged.collect()) == [(5, True), (6, True), (7, False), (8, False)]
    assert "Generate" not in flagged._jdf.queryExecution().executedPlan().toString()
