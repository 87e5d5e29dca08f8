import random
import re
from collections import Counter

from nightwatch.llm.quality_rules import COMMON_WORDS, judge_quality
from nightwatch.llm.words import WORD_PATTERN
from tests.llm.corpora import made_up_texts


def counts(text):
    text = text or ""
    words = re.findall(WORD_PATTERN, text)
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {k + j for k, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for j in range(3)}
    lines = [x for x in text.split("\n") if re.search(WORD_PATTERN, x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated), len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_counts_equal_brute_force(spark):
    rows = made_up_texts(200) + [(5000, "a b"), (5001, "a a a a\na a a a\n\n \na a a a"), (5002, "#|x\x0by\x0c<>" * 40)]
    df = spark.createDataFrame([(i, t, "en", 7) for i, t in rows], "doc_id long, text string, lang string, n_words int")
    got = judge_quality(df.repartition(3)).select("document.doc_id", "document.text", "n_words", "word_chars", "n_symbols",
                                                  "n_dup_lines", "n_repeat_words", "base_failed").collect()
    assert len(got) == len(rows)
    for r in got:
        assert tuple(r)[2:] == counts(r.text)


def test_symbols_and_word_lists_are_told_from_prose(spark):
    """Prose mixes listed common words with made-up ones."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(rng.randint(3, 9)))
    prose = lambda n: " ".join(rng.choice(COMMON_WORDS["en"]) if rng.random() < 0.4 else word() for _ in range(n))
    rows = [(i, prose(200), "en") for i in range(200)]
    junk = [(1000, prose(200).upper(), "en"), (1001, " ".join(word() for _ in range(200)), "en"),
            (1002, prose(200).replace(" ", "&&& "), "en")]
    odd = [(2000, prose(200), None), (2001, prose(200), "xx"), (2002, None, "en"), (2003, "", None)]
    got = {r.document.doc_id: r.kept for r in judge_quality(
        spark.createDataFrame(rows + junk + odd, "doc_id long, text string, lang string")).collect()}
    assert all(got[i] for i, _, _ in rows) and not any(got[i] for i, _, _ in junk)
    assert (got[2000], got[2001], got[2002], got[2003]) == (True, True, False, False)
    assert judge_quality(spark.createDataFrame([], "doc_id long, text string, lang string")).collect() == []


def test_short_prose_is_kept_and_short_word_lists_are_not(spark):
    """Every text is drawn from the same shares, so only chance sets the short ones apart."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(rng.randint(3, 9)))
    prose = lambda n: " ".join(rng.choice(COMMON_WORDS["en"]) if rng.random() < 0.4 else word() for _ in range(n))
    rows = [(i, prose(50 + i % 50)) for i in range(1000)] + [(i, prose(400)) for i in range(1000, 1200)]
    lists = [(i, " ".join(word() for _ in range(50 + i % 50))) for i in range(2000, 2050)]
    df = spark.createDataFrame([(*r, "en") for r in rows + lists], "doc_id long, text string, lang string")
    kept = {r.document.doc_id for r in judge_quality(df).where("kept").collect()}
    assert sum(i < 1000 for i in kept) >= 995 and not any(i >= 2000 for i in kept)
