import random

import pytest
from pyspark.sql import functions as F

from nightwatch.llm import source_audit
from tests.conftest import assert_matches_sql, data_dir, duck_for, rows_of

SCHEMA = "doc_id long, lang string, source string, text string"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_documents_match_sql(spark, folder):
    assert_matches_sql(source_audit.source_divergence(spark, data_dir(folder)), source_audit.SOURCE_DIVERGENCE_SQL,
                       data_dir(folder))


def odd_corpus():
    """Made-up documents of small groups, some of them without any frequent term."""
    rng = random.Random(5)
    words = [f"w{chr(97 + i)}" for i in range(20)] + ["É", "éa", "слово", "Ab", "aB", "x1y"]
    rows = [(lang, source, " ".join(rng.choice(words[k % 5:]) for _ in range(rng.randint(0, 60))))
            for k, source in enumerate(["a", "b", "b b", None]) for lang in ("en", None) for _ in range(40)]
    rows += [("en", "silent", None), ("en", "silent", "--"), ("xx", "one", "rare words"), ("xx", "two", None),
             ("yy", "alone", "a"), ("en", "long", "wa wb " * 400_000)]
    return [(i, *row) for i, row in enumerate(rows)]


# made-up digests, so weak that different terms share them
@pytest.mark.parametrize("digest", [F.xxhash64, lambda t: F.length(t).cast("long"), lambda t: F.lit(1).cast("long")])
def test_odd_rows_and_clashing_digests(spark, tmp_path, monkeypatch, digest):
    monkeypatch.setattr(source_audit, "BLOCK_CELLS", 20)
    df = spark.createDataFrame(odd_corpus(), SCHEMA)
    df.write.parquet(str(tmp_path / "rows"))
    con = duck_for(str(tmp_path))
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{tmp_path}/rows/*.parquet')")
    expected = sorted(con.execute(source_audit.SOURCE_DIVERGENCE_SQL).fetchall())
    got = source_audit.audit_sources(df.withColumn("term", F.lit(0)), digest=digest)
    assert sorted(rows_of(got)) == expected and expected


def test_shares_are_exact_beyond_64_bits(spark):
    count, total, terms = 3 * 10**13 + 1, 7 * 10**15 + 3, 10**9
    share = spark.range(1).select(source_audit._share(*[F.lit(x).cast("long") for x in (count, total, terms)])).first()[0]
    assert share == 1 + 10**9 * (count + 5) // (total + 5 * terms)


def test_empty_table(spark):
    assert source_audit.audit_sources(spark.createDataFrame([], SCHEMA)).collect() == []
