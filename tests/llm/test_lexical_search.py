import math
import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from nightwatch.llm import lexical_search
from tests.conftest import assert_matches_sql, data_dir

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def terms_of(text):
    return re.findall(TERM, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, top):
    held = [(i, Counter(terms_of(t))) for i, t in docs]
    count, total = sum(1 for _, c in held if c), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item, text in set(items):
        scored = []
        for i, c in held:
            size = 75 + 25 * sum(c.values()) * count // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * count + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * size))
                        for t in terms_of(text))
            if score > 0:
                scored.append((-score, i is None, i))
        for rank, (score, _, i) in enumerate(sorted(scored)[:top], 1):
            out.append((item, rank, i, -score))
    return sorted(out, key=str)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_benchmark_matches_sql(spark, folder):
    assert_matches_sql(lexical_search.benchmark_search(spark, data_dir(folder)), lexical_search.BENCHMARK_SEARCH_SQL,
                       data_dir(folder))


@pytest.mark.parametrize("block", [lexical_search.BLOCK_BYTES, 300])
def test_odd_rows_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", block)
    monkeypatch.setattr(lexical_search, "MAX_CELLS", 500)
    rng = random.Random(2)
    words = ["Red", "red", "fox", "x1", "12", "É", "слово", "the", "of", "night", "watch", "zebra"]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    docs = [(i, prose(rng.randint(0, 30))) for i in range(150)] + [(200 + i, "red fox x1") for i in range(40)]
    docs += [(None, "red fox x1"), (300, None), (301, "zebra " * 500_000), (301, "zebra")]
    items = [(i, prose(8)) for i in range(12)] + [(50, "the the of red fox night watch"), (51, "the of red fox night watch watch"),
                                                  (52, None), (53, "--"), (54, "unseen"), (50, "the zebra"), (55, "zebra"), (55, "zebra")]
    got = lexical_search.search(spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, length int").repartition(5),
                                spark.createDataFrame(items, "item_id int, text string"), top=7)
    assert sorted(map(tuple, got.collect()), key=str) == brute_force(docs, items, 7)


def test_shared_terms_are_scored_once():
    queries = lexical_search.SharedQueries(pa.array([f"a common set of words {k}" for k in range(50)]))
    # the shared set is one node, to which each query adds its own number
    assert len(queries.parts) == 100 and len(set(queries.parts.tolist())) == 51


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical_search.search(docs, items).collect() == []
    assert lexical_search.search(items.toDF("doc_id", "text"), docs.toDF("item_id", "text")).collect() == []
