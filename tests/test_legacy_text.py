"""Windows-1251 text ingest: an exact round trip, and UTF-8 reading is wrong."""

import tempfile

from pyspark.sql import functions as F

from nightwatch.sources.legacy_text import NULL_MARKER, ingest_legacy_text

ROWS = [
    # made-up object cards with the hard cases: Ё, «», №, no-break and outer spaces, tabs, quotes, separators
    (1, "Ёлкина Ё.Ё. «Дом» №5", " г. Тверь;\tул. \"Мира\" ", ""),
    (2, None, "", "   "),
    (3, "ООО \"Ромашка\"; филиал", None, "Д-17\t"),
]
SCHEMA = "id int, name string, address string, note string"


def write_1251(spark, path):
    df = spark.createDataFrame(ROWS, SCHEMA)
    (df.write.option("header", "true").option("encoding", "windows-1251").option("sep", ";").option("quote", '"')
     .option("escape", '"').option("quoteAll", "true").option("nullValue", NULL_MARKER).option("emptyValue", '""')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path))


def test_round_trip_is_exact(spark):
    path = tempfile.mkdtemp(prefix="nightwatch-1251-") + "/out"
    write_1251(spark, path)
    got = sorted(tuple(r) for r in ingest_legacy_text(spark, path, SCHEMA).collect())
    assert got == sorted(ROWS)


def test_reading_as_utf8_is_wrong(spark):
    path = tempfile.mkdtemp(prefix="nightwatch-1251-") + "/out"
    write_1251(spark, path)
    got = sorted(tuple(r) for r in ingest_legacy_text(spark, path, SCHEMA, charset="UTF-8").collect())
    assert got != sorted(ROWS)
    assert ingest_legacy_text(spark, path, SCHEMA).where(F.col("name").contains("Ёлкина")).count() == 1
