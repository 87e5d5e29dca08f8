"""Stored tables whose every change becomes visible at once.

A stored table is a view of the current parts of a managed Parquet table,
``<name>_parts``.  A part holds the rows that one write gave one slice: a
month of the monthly facts, a range of incident ids of the links, or the whole
of a dimension.  Writers add parts and then replace the view, a single change
in the catalog however many slices it covers, so readers see all of a write or
nothing, and a write that failed leaves no trace in the table.

The view's properties list its parts with their smallest and largest id, their
rows and a hash of their keys.  Lookups by id open only parts that can hold
the ids, and loads skip slices that have not changed.

Replaced parts stay for a grace period, for readers that still use them.  They
are removed as partitions of the managed table, by the catalog.
"""

from __future__ import annotations

import contextlib
import json
import time
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightwatch.operators.dedup import latest_by_key
from nightwatch.operators.joins import input_bytes
from nightwatch.schemas import WAREHOUSE, TableSpec
from nightwatch.session import hadoop_path

# A part's number is the time of its write in milliseconds, followed by six digits for its slice.
SLICE_DIGITS = 1_000_000
# Files hold at most this many rows of a slice, from neighbouring ids.
FILE_ROWS = 1_000_000
GRACE_SECONDS = 24 * 3600
# A lock older than this was left by a job that died.
LOCK_EXPIRY_SECONDS = 6 * 3600
# Bytes of source data each write task aims for.
TASK_BYTES = 32 << 20


class Part(NamedTuple):
    """A stored part: its number, smallest and largest id, rows, and the combined hash of their keys."""

    number: int
    low: int | None
    high: int | None
    rows: int
    keys_hash: int

    @property
    def slice(self) -> int:
        return self.number % SLICE_DIGITS


def slice_of(spec: TableSpec) -> Column:
    """The slice a row belongs to."""
    if spec.month_col:
        return F.col(spec.month_col)
    return F.expr(f"{spec.id_col} div {spec.id_range}") if spec.id_range else F.lit(0).cast("long")


def keys_hash(spec: TableSpec) -> Column:
    """Combined hash of the keys of distinct rows; the order does not matter."""
    return F.bit_xor(F.xxhash64(*spec.keys))


def create_warehouse(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create the database and its tables, without rows, if they do not exist yet."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}{where}")
    for spec in WAREHOUSE.values():
        if not spark.catalog.tableExists(f"{database}.{spec.name}"):
            # File-based tables do not enforce NOT NULL; the builds' checks do.
            ddl = spec.ddl.replace(" not null", "")
            by = f"{spec.month_col}, part" if spec.month_col else "part"
            spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{spec.name}_parts ({ddl}, part bigint) USING parquet PARTITIONED BY ({by})")
            spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{spec.name}_incoming ({ddl}) USING parquet")
            _show(spark, database, spec, [], {})


def database_location(spark: SparkSession, database: str) -> str:
    return spark.catalog.getDatabase(database).locationUri


@contextlib.contextmanager
def writer_lock(spark: SparkSession, database: str, table: str,
                expiry_seconds: int = LOCK_EXPIRY_SECONDS) -> Iterator[None]:
    """Allow one writer per table: a lock file that names its owner, removed on exit.

    A lock older than ``expiry_seconds`` is taken over, so a job that died
    does not block later ones.
    """
    hpath, fs = hadoop_path(spark, f"{database_location(spark, database).rstrip('/')}/_locks/{table}.lock")
    owner = uuid.uuid4().hex

    def claim(overwrite: bool) -> None:
        out = fs.create(hpath, overwrite)
        out.write(bytearray(owner.encode()))
        out.close()

    def holder() -> str:
        source = fs.open(hpath)
        try:
            return bytes(source.readAllBytes()).decode()
        finally:
            source.close()

    try:
        claim(False)
    except Exception:
        if not fs.exists(hpath) or time.time() - fs.getFileStatus(hpath).getModificationTime() / 1000 < expiry_seconds:
            raise RuntimeError(f"{database}.{table} is being written by another job") from None
        claim(True)
    if holder() != owner:
        raise RuntimeError(f"{database}.{table} is being written by another job")
    try:
        yield
    finally:
        if fs.exists(hpath) and holder() == owner:
            fs.delete(hpath, False)


def _show(spark: SparkSession, database: str, spec: TableSpec, parts: Sequence[Part], replaced: dict[int, int]) -> None:
    """Make ``parts`` the table's rows; ``replaced`` gives the second at which each earlier part was replaced."""
    shown = f"part IN ({', '.join(str(p.number) for p in parts)})" if parts else "false"
    about = json.dumps({"parts": parts, "replaced": sorted(replaced.items())}, separators=(",", ":"))
    spark.sql(f"CREATE OR REPLACE VIEW {database}.{spec.name} TBLPROPERTIES ('nightwatch.parts' = '{about}') AS "
              f"SELECT {', '.join(spec.columns)} FROM {database}.{spec.name}_parts WHERE {shown}")


def _about(spark: SparkSession, database: str, table: str) -> dict:
    return json.loads(spark.sql(f"SHOW TBLPROPERTIES {database}.{table} ('nightwatch.parts')").first().value)


def current_parts(spark: SparkSession, database: str, table: str) -> list[Part]:
    """Parts that make up the stored table; no job runs."""
    return [Part(*p) for p in _about(spark, database, table)["parts"]]


def rows_of_parts(spark: SparkSession, database: str, table: str, parts: Iterable[Part]) -> DataFrame:
    """The rows of some parts; only their files are opened."""
    return spark.table(f"{database}.{table}_parts").where(F.col("part").isin([p.number for p in parts])) \
        .select(*WAREHOUSE[table].columns)


def partitions_for(spark: SparkSession, byte_count: int, target: int = TASK_BYTES) -> int | None:
    """Tasks for ``byte_count`` bytes, one per ``target`` bytes.

    ``None`` when the session's shuffle partitions already give tasks of at
    most ``target`` bytes: then AQE is left free to coalesce small tasks.
    """
    needed = -(-byte_count // target)
    return needed if needed > int(spark.conf.get("spark.sql.shuffle.partitions")) else None


def write_parts(rows: DataFrame, database: str, table: str, small: Iterable[int] = ()) -> list[Part]:
    """Write rows as new parts that no reader sees yet; returns them.

    Each file holds a narrow range of ids in order.  Slices in ``small`` have
    one file each.
    """
    spark, spec = rows.sparkSession, WAREHOUSE[table]
    stamp = max([int(time.time() * 1000), *(p.number // SLICE_DIGITS + 1 for p in current_parts(spark, database, table))])
    rows = rows.select(*spec.columns).withColumn("part", F.lit(stamp * SLICE_DIGITS) + slice_of(spec))
    if spec.id_col:
        whole = (F.col("part") % SLICE_DIGITS).isin(list(small))
        together = ["part", F.when(~whole, F.expr(f"{spec.id_col} div {FILE_ROWS}"))]
    else:
        together = list(spec.keys)
    tasks = partitions_for(spark, input_bytes(rows))
    placed = rows.repartition(tasks, *together) if tasks else rows.repartition(*together)
    order = [*([spec.month_col] if spec.month_col else []), "part", *spec.keys]
    stored = f"{database}.{table}_parts"
    placed.sortWithinPartitions(*order).select(*spark.table(stored).columns).write.insertInto(stored)
    return summarize(spark.table(stored).where(F.col("part").between(stamp * SLICE_DIGITS, (stamp + 1) * SLICE_DIGITS - 1)), spec)


def summarize(rows: DataFrame, spec: TableSpec) -> list[Part]:
    """One ``Part`` per value of ``part``: a list bounded by the number of slices."""
    ends = [f(spec.id_col).cast("long") if spec.id_col else F.lit(None) for f in (F.min, F.max)]
    found = rows.groupBy("part").agg(*ends, F.count("*"), keys_hash(spec)).collect()
    return sorted(Part(*r) for r in found)


def publish(spark: SparkSession, database: str, table: str, new: Sequence[Part], slices: Iterable[int] = (),
            grace_seconds: float = GRACE_SECONDS) -> None:
    """Show ``new`` parts, in place of all current ones of ``slices``; one change in the catalog.

    Parts replaced longer than the grace period ago are removed afterwards.
    """
    spec, about, slices = WAREHOUSE[table], _about(spark, database, table), set(slices)
    parts = [Part(*p) for p in about["parts"]]
    gone = {p.number: int(time.time()) for p in parts if p.slice in slices}
    _show(spark, database, spec, [p for p in parts if p.number not in gone] + list(new), dict(about["replaced"]) | gone)
    if gone or about["replaced"]:
        _sweep(spark, database, table, grace_seconds)


def remove_replaced(spark: SparkSession, database: str, table: str, grace_seconds: float = GRACE_SECONDS) -> None:
    """Remove parts replaced longer than the grace period ago, and rows that a failed write left behind."""
    with writer_lock(spark, database, table):
        _sweep(spark, database, table, grace_seconds)
        spark.sql(f"TRUNCATE TABLE {database}.{table}_incoming")


def _stored_numbers(spark: SparkSession, database: str, table: str) -> set[int]:
    """Numbers of all parts on disk, current or not."""
    return {int(r[0].rsplit("=", 1)[1]) for r in spark.sql(f"SHOW PARTITIONS {database}.{table}_parts").collect()}


def _sweep(spark: SparkSession, database: str, table: str, grace_seconds: float) -> None:
    # The caller holds the lock, so parts that are neither current nor replaced belong to no write in progress.
    spec, about = WAREHOUSE[table], _about(spark, database, table)
    now, replaced = time.time(), dict(about["replaced"])
    parts = [Part(*p) for p in about["parts"]]
    kept = {p.number for p in parts} | {n for n, second in replaced.items() if now - second < grace_seconds}
    _drop(spark, database, spec, _stored_numbers(spark, database, table) - kept)
    if replaced.keys() - kept:
        _show(spark, database, spec, parts, {n: s for n, s in replaced.items() if n in kept})


def _drop(spark: SparkSession, database: str, spec: TableSpec, numbers: Iterable[int]) -> None:
    month = f"{spec.month_col} = {{}}, " if spec.month_col else ""
    named = ", ".join(f"PARTITION ({month.format(n % SLICE_DIGITS)}part = {n})" for n in sorted(numbers))
    if named:
        spark.sql(f"ALTER TABLE {database}.{spec.name}_parts DROP IF EXISTS {named}")


def drop_slices(spark: SparkSession, database: str, table: str, chosen: Callable[[int], bool]) -> None:
    """Remove the slices that ``chosen`` accepts, with all their parts, replaced ones included."""
    spec = WAREHOUSE[table]
    with writer_lock(spark, database, table):
        gone = {n for n in _stored_numbers(spark, database, table) if chosen(n % SLICE_DIGITS)}
        if gone:
            about = _about(spark, database, table)
            _show(spark, database, spec, [p for p in current_parts(spark, database, table) if p.number not in gone],
                  {n: second for n, second in about["replaced"] if n not in gone})
            _drop(spark, database, spec, gone)


def rewrite(rows: DataFrame, database: str, table: str, slices: Mapping[int, int],
            grace_seconds: float = GRACE_SECONDS) -> list[Part]:
    """Replace all rows of ``slices`` by ``rows``, which lie in these slices.

    ``slices`` gives the number of rows that each can gain.
    """
    spark, most = rows.sparkSession, dict(slices)
    for p in current_parts(spark, database, table):
        if p.slice in most:
            most[p.slice] += p.rows
    new = write_parts(rows, database, table, [s for s, n in most.items() if n <= FILE_ROWS])
    publish(spark, database, table, new, slices, grace_seconds)
    return new


def append(rows: DataFrame, database: str, table: str) -> list[Part]:
    """Add rows whose keys the table does not hold yet; stopped at any point, it adds all of them or none."""
    new = write_parts(rows, database, table)
    if new:
        publish(rows.sparkSession, database, table, new)
    return new


def upsert(spark: SparkSession, batch: DataFrame, database: str, table: str) -> None:
    """Merge ``batch`` into a stored table by its version key.

    New keys are added, stored keys are replaced by their batch row when the
    batch's ``loaded_at`` is newer, and stored keys missing from the batch
    stay.  In the monthly facts a key counts per month.  The batch is computed
    once, and its validation guards run before the table is touched.  Only
    slices found in the batch are read and rewritten.  One writer may hold a
    table at a time.
    """
    spec, incoming = WAREHOUSE[table], f"{database}.{table}_incoming"
    keys = [*([spec.month_col] if spec.month_col else []), *spec.keys]
    with writer_lock(spark, database, table):
        held = current_parts(spark, database, table)
        if not held:
            append(latest_by_key(batch.select(*spec.columns), keys), database, table)
            return
        try:
            batch.select(*spec.columns).write.insertInto(incoming, overwrite=True)
            staged = spark.table(incoming)
            # Bounded by the number of slices.
            slices = dict(map(tuple, staged.groupBy(slice_of(spec)).count().collect()))
            stored = rows_of_parts(spark, database, table, [p for p in held if p.slice in slices])
            if slices:
                rewrite(latest_by_key(stored.unionByName(staged), keys), database, table, slices)
        finally:
            spark.sql(f"TRUNCATE TABLE {incoming}")


def parts_with_ids(spark: SparkSession, database: str, table: str, ids: Iterable[int] | DataFrame) -> list[Part]:
    """Current parts that can hold any of ``ids``: a list, or a DataFrame with one column."""
    parts = current_parts(spark, database, table)
    if not isinstance(ids, DataFrame):
        ids = sorted(ids)
        return [p for p in parts if bisect_left(ids, p.low) < bisect_right(ids, p.high)]
    if not parts:
        return []
    # One row per part.
    spans = F.broadcast(spark.createDataFrame([p[:3] for p in parts], "number long, low long, high long"))
    hits = ids.toDF("id").join(spans, F.col("id").between(F.col("low"), F.col("high"))).select("number").distinct().collect()
    return [p for p in parts if p.number in {r.number for r in hits}]


def compact(spark: SparkSession, database: str, table: str, grace_seconds: float = GRACE_SECONDS) -> list[int]:
    """Merge the parts of each slice into one and drop older versions of its rows; returns the slices changed.

    Rows keep their values.  A slice of up to ``FILE_ROWS`` rows ends up in
    one file, sorted by id.  Slices that one write stored are left alone.
    """
    spec = WAREHOUSE[table]
    keys = [*([spec.month_col] if spec.month_col else []), *spec.keys]
    with writer_lock(spark, database, table):
        parts = current_parts(spark, database, table)
        slices = [p.slice for p in parts]
        many = sorted({s for s in slices if slices.count(s) > 1})
        if many:
            rows = rows_of_parts(spark, database, table, [p for p in parts if p.slice in many])
            rewrite(latest_by_key(rows, keys), database, table, dict.fromkeys(many, 0), grace_seconds)
        else:
            _sweep(spark, database, table, grace_seconds)
    return many
