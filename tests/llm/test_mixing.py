from collections import Counter
from fractions import Fraction

import pytest

from nightwatch.llm.mixing import mix_sources, one_period, shares_of, weights_by_size


def test_every_source_stays_within_one_block_of_its_target_for_100_periods():
    cases = [{"a": 1.0}, {"a": 5, "b": 3, "c": 1.5, "d": 0.1}, {"a": 0.7, "b": 0.2, "c": 0.1}, {"a": Fraction(1, 3), "b": Fraction(2, 3)},
             {str(i): 1 + i % 7 for i in range(60)}]
    for weights in cases:
        total, period = sum(weights.values()), sum(shares_of(weights).values())
        owner = {x: s for s, xs in one_period(shares_of(weights)).items() for x in xs}
        assert sorted(owner) == list(range(period))
        done = Counter()
        for t in range(100 * period):
            done[owner[t % period]] += 1
            assert abs(done[owner[t % period]] - weights[owner[t % period]] / total * (t + 1)) < 1
            if t % 97 == 0 or t == 100 * period - 1:
                assert all(abs(done[s] - weights[s] / total * (t + 1)) < 1 for s in weights)


def test_default_weights_lift_small_sources():
    weights = weights_by_size({"big": 10**9, "small": 10**6, "tiny": 1})
    assert weights["tiny"] == 1 and weights["big"] > weights["small"] > weights["big"] / 1000
    assert len(weights_by_size({str(i): 5 for i in range(50_000)})) == 50_000 == sum(shares_of(dict.fromkeys(map(str, range(50_000)), 5)).values())


def test_the_mixture_follows_given_weights(spark):
    df = spark.range(6000).selectExpr("id AS doc_id", "IF(id % 4 = 0, 'a', 'b') AS source")
    got = mix_sources(df, {"a": 0.3, "b": 0.7}, block=4).select("document.source", "slot").distinct().orderBy("slot").collect()
    done = Counter()
    for t, r in enumerate(got, 1):
        done[r.source] += 1
        assert abs(done["a"] - 0.3 * t) < 1
    assert len(got) > 1000


def test_mixture_holds_every_document_and_has_no_gap(spark):
    rows = [(i, "big" if i % 3 else None if i % 2 else f"s{i % 5}", i) for i in range(3000)] + [(7, "big", 7)] * 2
    df = spark.createDataFrame(rows, "doc_id long, source string, slot long").repartition(5)
    got = mix_sources(df, block=8).collect()
    assert {r.document.doc_id for r in got} == set(range(3000))
    assert len({r.position for r in got}) == len(got)
    blocks = {r.slot for r in got}
    assert blocks == set(range(max(blocks) + 1))
    first = Counter(r.document.doc_id for r in got if r["pass"] == 0)
    assert first == Counter(r[0] for r in rows)
    assert all(len({r.document.source or "" for r in got if r.slot == b}) == 1 for b in list(blocks)[:40])


def test_weights_are_checked_and_empty_tables_pass(spark):
    assert mix_sources(spark.createDataFrame([], "doc_id long, source string")).collect() == []
    with pytest.raises(ValueError):
        mix_sources(spark.createDataFrame([(1, "a")], "doc_id long, source string"), {"a": 0})
    with pytest.raises(ValueError, match="fewer digits"):
        shares_of({"a": 0.123456789, "b": 1})
