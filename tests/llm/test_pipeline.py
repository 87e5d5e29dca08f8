import random

import corpus_pipeline
from nightwatch.llm.quality_rules import COMMON_WORDS


def test_stages_remove_what_they_should_and_keep_the_rest(spark, tmp_path):
    """Made-up documents: clean ones, a near copy, a benchmark copy, junk and a mail address."""
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(rng.randint(3, 9)))
    prose = lambda n=150: " ".join(rng.choice(COMMON_WORDS["en"]) if rng.random() < 0.4 else word() for _ in range(n))
    item = prose(30)
    rows = [(i, prose(), "en", f"s{i % 3}", 0) for i in range(40)]
    rows += [(100, rows[3][1], "en", "s0", 0), (101, f"{prose()} {item}", "en", "s1", 0), (102, None, None, None, None),
             (103, prose() + " eve.moss@mail.example.org", "en", None, 0), (104, prose().upper(), "en", "s1", 0), rows[5]]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long") \
        .write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = corpus_pipeline.run(spark, str(tmp_path)).where("pass = 0").collect()
    assert sorted(r.doc_id for r in got) == [*range(40), 103]
    text = next(r for r in got if r.doc_id == 103)
    assert "@" in text.text and "eve.moss" not in text.text and text.n_chars == len(text.text)


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long") \
        .write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
