"""Scans of the source tables with declared schemas (nothing inferred)."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from nightwatch.schemas import SOURCE_TABLES, source_schema


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one exported source table ``<source_dir>/<name>.parquet``.

    The declared schema is applied at the scan, so column pruning and
    predicate pushdown reach the Parquet reader.
    """
    path = f"{source_dir.rstrip('/')}/{name}.parquet"
    return spark.read.schema(source_schema(name)).parquet(path)


def read_sources(spark: SparkSession, source_dir: str,
                 names: Iterable[str] = SOURCE_TABLES) -> dict[str, DataFrame]:
    """Read several source tables into a name -> DataFrame mapping."""
    return {name: read_source(spark, source_dir, name) for name in names}


def read_jdbc(spark: SparkSession, url: str, table: str, *, partition_column: str | None = None,
              lower_bound: int | None = None, upper_bound: int | None = None,
              num_partitions: int | None = None, properties: dict[str, str] | None = None) -> DataFrame:
    """Read a source table over JDBC, optionally split into id ranges.

    With ``partition_column`` and bounds, Spark issues ``num_partitions``
    range queries in parallel instead of one cursor over the whole table.
    Timestamps are read without a zone, as the archive stores wall-clock times.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    reader = reader.option("preferTimestampNTZ", "true")
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound))
                  .option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions or 8)))
    return reader.load()


def append_jdbc(df: DataFrame, url: str, table: str, *, properties: dict[str, str] | None = None,
                num_partitions: int | None = None, batch_size: int = 10_000) -> None:
    """Append a table to a database over JDBC, by column name, in parallel batches.

    Each Spark partition opens its own connection and inserts in batches of
    ``batch_size`` rows; ``num_partitions`` caps the number of concurrent
    connections the database sees.
    """
    out = df.coalesce(num_partitions) if num_partitions else df
    writer = out.write.mode("append").option("batchsize", str(batch_size))
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.jdbc(url, table)
