"""Exact copies of documents, grouped however often a text occurs.

Equal texts are combined in three steps, each of which compares whole texts:
within a task, within each of a fixed number of salts, and over the salts.  A
text that a third of all documents share thus reaches the last step as one row
per salt.  Documents then look their group up by digest alone; only for
digests that different texts share are the texts compared once more.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightwatch.operators.joins import broadcast_if_small
from nightwatch.session import store

SALTS = 32
# Groups with more than this share of all rows are looked up by broadcast: there are fewer than 1,000.
HOT_SHARE = 0.001


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _grouped(rows: DataFrame) -> DataFrame:
    """One row per text, with its digest, largest id and number of rows."""
    salted = rows.withColumn("salt", F.spark_partition_id() % SALTS).groupBy("digest", "text", "salt") \
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return salted.groupBy("digest", "text").agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))


def _with_group(rows: DataFrame, groups: DataFrame, keys: list[str], total: int) -> DataFrame:
    """Add ``keep_id`` and ``group_size`` to rows; those without a group stand alone."""
    hot = F.col("group_size") > HOT_SHARE * total
    found = F.broadcast(groups.where(hot).withColumnsRenamed({"keep_id": "hot_id", "group_size": "hot_size"}))
    rows = rows.join(found, keys, "left").withColumn("sought", F.when(F.col("hot_size").isNull(), F.col("digest"))
                                                     .otherwise(F.encode(F.monotonically_increasing_id().cast("string"), "UTF-8")))
    others = groups.where(~hot).withColumnRenamed("digest", "sought")
    return rows.join(others, ["sought", *keys[1:]], "left").select(
        "doc_id", F.coalesce("hot_id", "keep_id", "doc_id").alias("keep_id"),
        F.coalesce("hot_size", "group_size", F.lit(1)).alias("group_size"), "digest")


def mark_copies(docs: DataFrame, normalise: Callable[[Column], Column] = lambda text: text,
                digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Every document with the copy of its text that stays.

    ``docs`` needs ``doc_id`` and ``text``.  Texts are equal if ``normalise``
    makes them the same; null counts as empty.  Returns per row ``doc_id``,
    ``keep_id`` (the largest id among equal texts), ``group_size``, ``kept``
    and ``digest``.  Rows that repeat the largest id are all marked as kept.
    So are rows without an id if no copy has one.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce(normalise(F.col("text").cast("string")), F.lit("")).alias("text")) \
        .withColumn("digest", digest(F.col("text")))
    groups = store(_grouped(rows).groupBy("digest").agg(
        F.count("*").alias("texts"), F.max("keep_id").alias("keep_id"), F.max("group_size").alias("group_size"))
        .where("group_size > 1 or texts > 1"), "copies")
    shared = groups.where("texts > 1").select("digest")
    groups, total = groups.where("texts = 1").drop("texts"), docs.count()
    if shared.isEmpty():
        out = _with_group(rows.drop("text"), groups, ["digest"], total)
    else:
        shared = broadcast_if_small(shared)
        alike = rows.join(shared, "digest", "left_semi")
        out = _with_group(rows.join(shared, "digest", "left_anti").drop("text"), groups, ["digest"], total) \
            .unionByName(_with_group(alike, store(_grouped(alike), "copies"), ["digest", "text"], total))
    return out.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))


def exact_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents are exact copies, and which of each group stays."""
    marked = mark_copies(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return marked.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


EXACT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size, doc_id = max(doc_id) OVER same AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))"""
