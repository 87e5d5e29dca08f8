"""Preparation of a training corpus from raw documents, in five stages.

Each stage is a function of the session, the documents its predecessor kept
and the folder of the source tables.  All but the last return documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightwatch.llm.benchmark_leaks import mark_leaks
from nightwatch.llm.mixing import mix_sources
from nightwatch.llm.quality_rules import judge_quality
from nightwatch.llm.simhash import near_duplicates
from nightwatch.llm.surrogates import replace_personal_data
from nightwatch.session import store

SURROGATE_KEY_SETTING = "spark.nightwatch.surrogateKey"


def keep_good_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return judge_quality(docs).where("kept").select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group.

    Repeated rows of a document become one; rows without an id belong to no group.
    """
    kept = near_duplicates(docs, shingle=3, distance=2).where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).unionByName(docs.where("doc_id is null")) \
        .select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that repeat most of a benchmark item."""
    marked = mark_leaks(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))
    return marked.where(F.size("leaks") == 0).select("document.*")


def hide_personal_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace personal data in the texts and correct their lengths.

    Without a key in the session's settings, each run draws its own.
    """
    key = spark.conf.get(SURROGATE_KEY_SETTING, None)
    replaced = replace_personal_data(docs, key)
    new = {"text": F.col("text"), "n_chars": F.length("text").cast(docs.schema["n_chars"].dataType)}
    return replaced.select(*[new.get(c, F.col("document")[c]).alias(c) for c in docs.columns])


def mix(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents in the order of training, each with its place in the mixture of sources."""
    return mix_sources(docs).select("position", "slot", "pass", "document.*")


STAGES = [
    ("quality rules", keep_good_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", hide_personal_data),
    ("mixture", mix),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is stored before the next stage reads it."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
