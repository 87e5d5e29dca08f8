import math
import random
import re
from collections import Counter

import pytest

from nightwatch.llm import resampling
from nightwatch.llm.words import WORD_PATTERN


def labelled_texts(count=600):
    """Made-up prose from one vocabulary and junk from another, with shared words."""
    rng = random.Random(2)
    good, bad = [f"g{i}" for i in range(200)], [f"b{i}" for i in range(200)]
    return [(i, " ".join(rng.choice(good if i % 4 else bad) if rng.random() < 0.3 else f"w{rng.randrange(50)}"
                         for _ in range(rng.randint(20, 200)))) for i in range(count)]


def test_held_out_documents_are_told_apart(spark):
    rows = labelled_texts() + [(9000, None), (9001, ""), (9002, " \n")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, target int").repartition(4)
    targets = docs.where("doc_id % 4 > 0 and doc_id % 2 = 0 and doc_id < 600")
    got = {r.doc_id: r.log_ratio for r in resampling.log_ratios(docs, targets).collect()}
    held_out = [i for i in got if i % 2 and i < 600]
    good, bad = ([got[i] for i in got if i < 600 and bool(i % 4) == kind] for kind in (True, False))
    assert held_out and sum(a > b for a in good for b in bad) > 0.99 * len(good) * len(bad)
    assert got[9000] is got[9001] is got[9002] is None
    sample = {r.doc_id for r in resampling.resample(docs, targets, share=0.75).collect()}
    assert len(sample) == 450 and sum(i % 4 > 0 for i in sample) > 0.98 * 450
    assert resampling.resample(docs.limit(0), targets).collect() == []
    assert resampling.resample(docs, targets.limit(0), share=1).count() == 600


def test_ratios_equal_two_models_counted_by_hand(spark):
    """Few enough distinct n-grams that none share a feature."""
    rng = random.Random(6)
    texts = [(i, " ".join(rng.choice("abcde") for _ in range(rng.choice([1, 2, 30, 400])))) for i in range(60)]
    rows = texts + texts[:5] + [(None, "a b c"), (70, None), (71, "\n")]
    grams = []
    for _, text in rows:
        words = re.findall(WORD_PATTERN, text or "")
        grams.append(Counter([(w,) for w in words] + list(zip(words, words[1:]))))
    raw = sum(grams, Counter())
    target = sum((g for (i, _), g in zip(rows, grams) if i is not None and i < 20), Counter())
    chance = lambda model, gram: (model[gram] + 1) / (sum(model.values()) + resampling.FEATURES)
    want = [(i, sum(n * math.log(chance(target, x) / chance(raw, x)) for x, n in g.items()) if g else None)
            for (i, _), g in zip(rows, grams)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = resampling.log_ratios(docs, docs.where("doc_id < 20")).selectExpr("doc_id", "log_ratio * n_grams").collect()
    place = lambda r: (r[0] is None, r[0] or 0, r[1] or 0)
    got, want = sorted(map(tuple, got), key=place), sorted(want, key=place)
    assert [r[0] for r in got] == [r[0] for r in want]
    assert all(g == w if w is None else math.isclose(g, w, rel_tol=1e-9, abs_tol=1e-9) for (_, g), (_, w) in zip(got, want))


def test_short_texts_count_for_no_more_than_their_own_words(spark):
    docs = spark.createDataFrame(labelled_texts(200) + [(900, "b1"), (901, "b1 b2")], "doc_id long, text string")
    rows = resampling.resample(docs, docs.where("doc_id % 4 > 0 and doc_id < 200"), share=1).collect()
    again = {r.doc_id: r for r in rows}
    noise = {i: r.draw - r.log_ratio * min(r.n_grams, 100) for i, r in again.items()}
    assert again[900].n_grams == 1 and again[901].n_grams == 3 and len(rows) == 202
    assert again[900].log_ratio < 0 and all(-3 < x < 15 for x in noise.values())


@pytest.mark.parametrize("junk", [0, 2, 5])
def test_sample_is_as_large_as_the_labelled_share_of_good_documents(spark, tmp_path, junk):
    """Of ten documents so many are junk; half of all are labelled."""
    rng = random.Random(3)
    rows = [(i, " ".join(f"{'b' if i % 10 < junk else 'g'}{rng.randrange(50)}" for _ in range(60))) for i in range(600)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 10 >= junk), 0) for i in range(300)], "doc_id long, quality int, toxic int") \
        .write.parquet(f"{tmp_path}/labels.parquet")
    got = {r.doc_id for r in resampling.training_sample(spark, str(tmp_path)).collect()}
    assert got == {i for i in range(600) if i % 10 >= junk}


@pytest.mark.parametrize("values", [[1.0] * 50, [float(i % 7) for i in range(500)], [math.exp(i / 9) for i in range(700)], []])
def test_largest_rows_equal_those_of_a_sort(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for count in (0, 1, 33, len(values)):
        border = sorted(values, reverse=True)[count - 1] if count and values else math.inf
        assert sorted(r.x for r in resampling.largest(df, "x", count).collect()) == sorted(v for v in values if v >= border)
