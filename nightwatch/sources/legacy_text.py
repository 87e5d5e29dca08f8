"""Bulk ingest of text exported in a legacy single-byte encoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Marker the legacy exports use for NULL, distinct from the empty string.
NULL_MARKER = "\\N"


def ingest_legacy_text(spark: SparkSession, path: str, schema: T.StructType | str,
                       charset: str = "windows-1251", *, delimiter: str = ";",
                       null_marker: str = NULL_MARKER, header: bool = True) -> DataFrame:
    """Read delimited text in ``charset`` with a declared schema as Unicode.

    Values are expected quoted (with doubled quotes inside), so delimiters,
    tabs, outer spaces and quotes survive; the unquoted ``null_marker`` is NULL
    and a quoted empty value stays the empty string.  Files are split across
    tasks by line, which is safe for single-byte encodings.
    """
    spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    return (spark.read.schema(schema)
            .option("header", str(header).lower())
            .option("encoding", charset)
            .option("sep", delimiter)
            .option("quote", '"')
            .option("escape", '"')
            .option("nullValue", null_marker)
            .option("emptyValue", "")
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .option("multiLine", "false")
            .option("mode", "FAILFAST")
            .csv(path))
