from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from nightwatch.llm import exact_copies
from tests.conftest import assert_matches_sql, data_dir
from tests.llm.corpora import made_up_texts


def brute_force(rows, normalise=lambda t: t):
    groups = defaultdict(list)
    for i, text in rows:
        groups[normalise(text or "")].append(i)
    out = []
    for i, text in rows:
        ids = groups[normalise(text or "")]
        keep = max((j for j in ids if j is not None), default=None)
        out.append((i, keep, len(ids), i == keep))
    return sorted(out, key=str)


def marked(df, **options):
    columns = exact_copies.mark_copies(df, **options).select("doc_id", "keep_id", "group_size", "kept")
    return sorted(map(tuple, columns.collect()), key=str)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_documents_match_sql(spark, folder):
    assert_matches_sql(exact_copies.exact_copies(spark, data_dir(folder)), exact_copies.EXACT_COPIES_SQL, data_dir(folder))


# made-up digests, so weak that different texts share them
@pytest.mark.parametrize("digest", [exact_copies.sha256, lambda t: F.encode(F.substring(t, 1, 1), "UTF-8"),
                                    lambda t: F.encode(F.lit("same"), "UTF-8")])
def test_odd_rows_and_clashing_digests(spark, digest):
    rows = made_up_texts(300) + [(5000 + i, "hot") for i in range(200)] + [(None, "no id"), (None, "no id"), (7000, "x" * 3_000_000),
                                                                           (7001, "x" * 3_000_000), (5199, "hot")]
    df = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, digest int").repartition(7)
    assert marked(df, digest=digest) == brute_force(rows)


def test_normalised_texts(spark):
    rows = [(1, "A b"), (2, "a B"), (3, None), (4, "")]
    assert marked(spark.createDataFrame(rows, "doc_id int, text string"), normalise=F.lower) == brute_force(rows, str.lower)


def test_empty_table(spark):
    assert marked(spark.createDataFrame([], "doc_id long, text string")) == []
