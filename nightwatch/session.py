"""Session helpers: a configured SparkSession and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for.  AQE re-plans joins and splits skewed
# partitions at runtime.  Broadcasts chosen from static size estimates are
# off: a side is broadcast only when the code checked its size (or its key
# type bounds it), or when AQE has measured its shuffled size at runtime.
# Java charsets such as windows-1251 are accepted by the text readers.
DEFAULT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.legacy.javaCharsets": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "nightwatch",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession with the library's settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_conf(spark)
    return spark


def apply_conf(spark: SparkSession) -> None:
    """Apply the runtime settings the jobs need to an existing session."""
    for key, value in DEFAULT_CONF.items():
        spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by all executors, as named by ``spark.checkpoint.dir``.

    Reliable checkpoints and the tables written by multi-step jobs go there.
    When the setting is unset and Spark runs in local mode, a fresh folder is
    created and registered; on a cluster an unset setting is an error, since a
    machine-local folder would not be visible to the executors.
    """
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        try:
            folder = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            folder = None
        if not folder:
            if not spark.sparkContext.master.startswith("local"):
                raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
            folder = tempfile.mkdtemp(prefix="nightwatch-")
        spark.sparkContext.setCheckpointDir(folder)
        folder = spark.sparkContext.getCheckpointDir()
    return folder


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the shared folder (not yet created)."""
    root = shared_dir(spark).rstrip("/")
    return f"{root}/{label}-{uuid.uuid4().hex[:12]}"


def hadoop_path(spark: SparkSession, path: str):
    """A Hadoop ``Path`` and its ``FileSystem``, for lock files and existence checks."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def store(df: DataFrame, label: str) -> DataFrame:
    """Write a result to the shared folder as Parquet and read it back.

    Later steps then start from files that survive a lost executor, and each
    of them shuffles the rows afresh, which lets Spark split a hot join key.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
