import hashlib
import re

from nightwatch.llm.passages import remove_repeated_passages
from nightwatch.llm.words import WORD_PATTERN
from tests.llm.corpora import made_up_texts


def expected(rows, size):
    words = [(i, re.findall(WORD_PATTERN, text or "")) for i, text in rows]
    first = {}
    for i, w in words:
        for k in range(len(w) - size + 1) if i is not None else ():
            key = tuple(w[k:k + size])
            first[key] = min(i, first.get(key, i))
    out = []
    for i, w in words:
        gone = set()
        for k in range(len(w) - size + 1) if i is not None else ():
            if first[tuple(w[k:k + size])] < i:
                gone.update(range(k, k + size))
        out.append((i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    return sorted(out, key=str)


def test_removal_equals_brute_force_on_odd_rows(spark):
    rows = made_up_texts(300)
    for size in (1, 2, 5, 13):
        df = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, bucket string").repartition(7)
        got = sorted(map(tuple, remove_repeated_passages(df, size).collect()), key=str)
        assert got == expected(rows, size)


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).collect() == []
