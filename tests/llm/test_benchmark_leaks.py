import random

import numpy as np
import pyarrow as pa

from nightwatch.llm.benchmark_leaks import Benchmark, mark_leaks, tile


def plain_tiling(item, doc, size):
    """Greedy string tiling by comparing all pairs of positions."""
    a, b, covered = [True] * len(item), [True] * len(doc), 0
    while True:
        best = (0, 0, 0)
        for i in range(len(item)):
            for j in range(len(doc)):
                n = 0
                while i + n < len(item) and j + n < len(doc) and item[i + n] == doc[j + n] and a[i + n] and b[j + n]:
                    n += 1
                best = max(best, (n, -i, -j))
        n, i, j = best
        if n < size:
            return covered
        for k in range(n):
            a[k - i] = b[k - j] = False
        covered += n


def test_tiles_equal_those_of_all_pairs():
    rng = random.Random(1)
    for _ in range(300):
        item, doc = ([rng.randrange(3) for _ in range(rng.randint(4, 25))] for _ in range(2))
        pairs = [(i, j) for i in range(len(item) - 2) for j in range(len(doc) - 2) if item[i:i + 3] == doc[j:j + 3]]
        if pairs:
            got = tile(*np.array(pairs).T, len(item), 3)
            assert got == plain_tiling(item, doc, 3)


def test_whole_and_reordered_items_are_found(spark):
    words = [f"term{i}" for i in range(40)]
    item = " ".join(words)
    docs = [(1, "intro " + item.upper() + "!"), (2, " ".join([*words[20:], "between", *words[:20]])),
            (3, " ".join(words[:15])), (4, None), (5, ""), (6, " ".join(words[i] for i in range(0, 40, 2))), (None, item)]
    df = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, leaks int")
    items = spark.createDataFrame([(10, item), (11, None), (12, "too short"), (13, item)], "item_id long, text string")
    got = {r.document.doc_id: [(x.item_id, x.coverage) for x in r.leaks] for r in mark_leaks(df, items).collect()}
    both = [(10, 1.0), (13, 1.0)]
    assert got == {1: both, 2: both, 3: [], 4: [], 5: [], 6: [], None: both}
    assert mark_leaks(df.limit(0), items).collect() == []
    assert all(r.leaks == [] for r in mark_leaks(df, items.limit(0)).collect())


def test_items_with_shared_phrases_equal_a_comparison_of_all_pairs(spark):
    """Made-up items start with one of two stock phrases; documents repeat pieces of them."""
    rng = random.Random(4)
    stock = [[f"s{i}" for i in range(a, a + 8)] for a in (0, 5)]
    items = [rng.choice(stock) + [f"w{rng.randrange(300)}" for _ in range(rng.choice([0, 3, 7, 9, 20]))] for _ in range(60)]
    docs = [rng.choice(stock) + ["x"] for _ in range(10)]
    for _ in range(60):
        item = rng.choice(items)
        cut, start = rng.randrange(len(item)), rng.randrange(len(item))
        docs.append(["y"] * rng.randrange(3) + item[cut:] + ["z"] + item[:cut] + ["z"] + rng.choice(items)[start:])
    df = spark.createDataFrame([(i, " ".join(d)) for i, d in enumerate(docs)], "doc_id long, text string")
    rows = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id long, text string")
    got = {r.document.doc_id: {x.item_id: x.coverage for x in r.leaks} for r in mark_leaks(df, rows).collect()}
    want = {}
    for i, doc in enumerate(docs):
        shares = {k: plain_tiling(item, doc, 5) / len(item) for k, item in enumerate(items)}
        want[i] = {k: share for k, share in shares.items() if share >= 0.5}
    assert got == want and any(want.values())


def test_phrase_shared_by_all_items_is_not_looked_up():
    texts = [" ".join(["answer the following question with one word", *(f"w{i}x{k}" for k in range(20))]) for i in range(500)]
    bench = Benchmark(list(range(500)), pa.array(texts), 5, 0.5)
    assert np.bincount(bench.probed).tolist() == [20] * 500
    assert len(np.unique(bench.probes)) == len(bench.probes)
