import math
import re
from collections import Counter

import pytest

from nightwatch.llm import language_model
from nightwatch.llm.words import WORD_PATTERN
from tests.llm.corpora import made_up_texts


def brute_force(texts, order):
    """Words and score of each text, in order."""
    texts = {i: re.findall(WORD_PATTERN, t or "") for i, t in enumerate(texts)}
    grams = {i: Counter(tuple(w[k:k + n]) for n in range(1, order + 1) for k in range(len(w) - n + 1)) for i, w in texts.items()}
    everything = sum(grams.values(), Counter())
    total = sum(map(len, texts.values()))
    out = {}
    for i, words in texts.items():
        seen, score = lambda g: everything[g] - grams[i][g], 0.0
        for k, word in enumerate(words):
            for n in range(min(order, k + 1), 0, -1):
                gram = tuple(words[k - n + 1:k + 1])
                if n == 1:
                    score += math.log(max(seen(gram), 1) / (total - len(words) + 1))
                elif seen(gram):
                    score += math.log(seen(gram) / seen(gram[:-1]))
                    break
                else:
                    score += math.log(0.4)
        out[i] = (len(words), score)
    return list(out.values())


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_equal_brute_force(spark, monkeypatch, order):
    monkeypatch.setattr(language_model, "SLICE_TEXT", 4000)
    rows = made_up_texts(200)
    rows += [*rows[:20], (None, None), (None, "one two three"), (None, rows[30][1])]
    df = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, slice int").repartition(4)
    by_id = lambda r: (r[0] is None, r[0] or 0, r[1], r[2])
    got = sorted(((r.doc_id, r.n_words, r.log_score) for r in language_model.score_documents(df, order).collect()), key=by_id)
    want = sorted(((i, *x) for (i, _), x in zip(rows, brute_force([t for _, t in rows], order))), key=by_id)
    assert [r[:2] for r in got] == [r[:2] for r in want]
    assert all(math.isclose(g[2], w[2], rel_tol=1e-9, abs_tol=1e-9) for g, w in zip(got, want))


def test_empty_table(spark):
    assert language_model.score_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []
