"""Stored tables that are replaced or updated in place.

A table is a folder of Parquet files that Spark reads as it stands: each row is
there once. New data is written beside the table and moved into it once it is
complete; what it replaces is moved to ``_earlier`` and kept. Nothing is
deleted but what the same call wrote for itself, so clear ``_earlier`` when old
data is no longer wanted. A write that was stopped between its moves is brought
to its end by the next read or write here. One writer at a time.

Tables that take updates by key are partitioned by a hash of the key. An update
reads only the buckets it may change, and replaces only those whose rows came
out different.
"""

from __future__ import annotations

import datetime as dt
import math
import posixpath
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from premises.operators.relational import update_where
from premises.sources.files import file_system, is_complete, list_dirs, run_date_text

NEW, EARLIER = "_new", "_earlier"
BUCKET = "bucket_of_"
LEAST_BUCKETS = 16
BUCKET_ROWS = 1_000_000


def _beside(table: str, folder: str) -> str:
    return f"{posixpath.dirname(table)}/{folder}/{posixpath.basename(table)}"


def _stamp() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")


def _put(spark: SparkSession, new: str, place: str, earlier: str) -> None:
    """Move a folder to its place; what stands there goes to ``earlier``."""
    fs, path = file_system(spark, place)
    target = path(place)
    for source, to in ((target, path(earlier)), (path(new), target)):
        if fs.exists(source):
            fs.mkdirs(to.getParent())
            if not fs.rename(source, to):
                raise OSError(f"could not move {source} to {to}")


def finish(spark: SparkSession, table: str) -> None:
    """Bring writes that were stopped between their moves to their end."""
    waiting = _beside(table, NEW)
    for stamp in list_dirs(spark, waiting):
        if is_complete(spark, f"{waiting}/{stamp}"):
            _put(spark, f"{waiting}/{stamp}", table, f"{_beside(table, EARLIER)}/{stamp}")
    for stamp in list_dirs(spark, f"{table}/{NEW}"):
        folder = f"{table}/{NEW}/{stamp}"
        for part in list_dirs(spark, folder):
            if is_complete(spark, folder) or is_complete(spark, f"{folder}/{part}"):
                _put(spark, f"{folder}/{part}", f"{table}/{part}", f"{table}/{EARLIER}/{stamp}/{part}")


def replace_table(df: DataFrame, table: str, csv: bool = False, by: str | None = None) -> None:
    """Store ``df`` as the whole table: as Parquet, partitioned ``by`` a column if given, or as CSV with a header."""
    finish(df.sparkSession, table)
    new = f"{_beside(table, NEW)}/{_stamp()}"
    writer = df.write.partitionBy(by) if by else df.write
    if csv:
        writer.option("header", True).option("nullValue", "").option("emptyValue", "").csv(new)
    else:
        writer.parquet(new)
    finish(df.sparkSession, table)


def replace_partition(df: DataFrame, table: str, partition: str) -> None:
    """Store ``df`` as one partition, such as ``run_date=20260131``; the others keep their files."""
    finish(df.sparkSession, table)
    df.write.parquet(f"{table}/{NEW}/{_stamp()}/{partition}")
    finish(df.sparkSession, table)


def read_table(spark: SparkSession, table: str) -> DataFrame | None:
    """The table, or None if it was never written or holds no rows yet. Read it again after a write."""
    finish(spark, table)
    held = is_complete(spark, table) or any("=" in d for d in list_dirs(spark, table))
    return spark.read.parquet(table) if held else None


def publish_snapshot(layers: dict[str, DataFrame], root: str, run_date: dt.date) -> dict[str, str]:
    """Store each layer under its run date, then refresh its latest copy.

    ``<root>/<layer>`` is partitioned by ``run_date``, of which only this one is
    replaced. ``<root>/latest/<layer>`` is written from the newest date, which
    an earlier date's run leaves as it is. Returns this date's folder per layer.
    """
    stored = {}
    for name, df in layers.items():
        spark, table = df.sparkSession, f"{root.rstrip('/')}/{name}"
        day = f"run_date={run_date_text(run_date)}"
        replace_partition(df, table, day)
        newest = max(d for d in list_dirs(spark, table) if d.startswith("run_date="))
        replace_table(spark.read.parquet(f"{table}/{newest}"), f"{root.rstrip('/')}/latest/{name}")
        stored[name] = f"{table}/{day}"
    return stored


# Tables updated by key -------------------------------------------------------

def _bucket_column(spark: SparkSession, table: str) -> str | None:
    """The partition column of a table updated by key; its name tells the number of buckets."""
    return next((d.split("=")[0] for d in list_dirs(spark, table) if d.startswith(BUCKET)), None)


def _in_buckets(df: DataFrame, key: str, column: str) -> DataFrame:
    return df.withColumn(column, F.pmod(F.xxhash64(key), F.lit(int(column.removeprefix(BUCKET)))).cast("int"))


def rows_by_key(spark: SparkSession, table: str) -> DataFrame | None:
    """The rows of a table updated by key, without its partition column."""
    found = read_table(spark, table)
    return None if found is None else found.drop(*[c for c in found.columns if c.startswith(BUCKET)])


def _digests(df: DataFrame, column: str) -> DataFrame:
    """Every bucket's number of rows and sum of their hashes, whatever their order."""
    values = sorted(c for c in df.columns if c != column)
    return df.groupBy(column).agg(F.count("*").alias("rows"), F.sum(F.xxhash64(*values).cast("decimal(38,0)")).alias("hashes"))


def _replace_buckets(fresh: DataFrame, held: DataFrame | None, table: str, column: str) -> int:
    """Replace the buckets whose rows differ from those held; returns how many."""
    spark = fresh.sparkSession
    digests = _digests(fresh, column)
    if held is not None:
        same = F.col("new.rows").eqNullSafe(F.col("old.rows")) & F.col("new.hashes").eqNullSafe(F.col("old.hashes"))
        old = _digests(held.select(*fresh.columns), column)
        digests = digests.alias("new").join(old.alias("old"), column, "full").where(~same)
    changed = [r[0] for r in digests.select(column).collect()]  # no more than there are buckets
    if changed:
        new = f"{table}/{NEW}/{_stamp()}"
        fresh.where(F.col(column).isin(changed)).repartition(column).write.partitionBy(column).parquet(new)
        fs, path = file_system(spark, new)
        for bucket in changed:  # one without rows left is replaced by an empty folder
            fs.mkdirs(path(f"{new}/{column}={bucket}"))
        finish(spark, table)
    return len(changed)


def match_by_key(df: DataFrame, table: str, key: str) -> int:
    """Make a table hold the rows of ``df``; buckets that hold them already keep their files.

    Keys may repeat or be NULL. A new table gets buckets of about a million
    rows. Returns the number of buckets replaced.
    """
    spark = df.sparkSession
    finish(spark, table)
    column = _bucket_column(spark, table)
    if column is None:
        column = f"{BUCKET}{max(LEAST_BUCKETS, 1 << math.ceil(math.log2(max(df.count() / BUCKET_ROWS, 1))))}"
        return _replace_buckets(_in_buckets(df, key, column), None, table, column)
    return _replace_buckets(_in_buckets(df, key, column), spark.read.parquet(table), table, column)


def upsert(changes: DataFrame, table: str, key: str, order: list[str]) -> int:
    """Merge rows into a table by key; of rows with one key the greatest by ``order`` stays.

    Rows may come late, repeat or be merged again: the table comes out the
    same. Rows without a key are left out. Returns the number of buckets
    replaced.
    """
    spark = changes.sparkSession
    finish(spark, table)
    latest = greatest_per_key(changes, key, order)
    column = _bucket_column(spark, table)
    if column is None:
        return match_by_key(latest, table, key)
    latest = _in_buckets(latest, key, column)
    touched = [r[0] for r in latest.select(column).distinct().collect()]  # no more than there are buckets
    held = spark.read.parquet(table).where(F.col(column).isin(touched))
    merged = greatest_per_key(held.unionByName(latest), key, order)
    return _replace_buckets(merged, held, table, column)


def update_rows(spark: SparkSession, table: str, predicate: Column, transform: Callable[[DataFrame], DataFrame]) -> int:
    """Rewrite the rows of a table that match ``predicate`` and leave the others as they are.

    ``transform`` gets and returns all columns of the table; it must not change
    the key. Keys may repeat or be NULL. Returns the number of buckets replaced.
    """

    def changed(matching: DataFrame) -> DataFrame:
        new = transform(matching)
        if lost := set(matching.columns) - set(new.columns):
            raise ValueError(f"the new rows lack {sorted(lost)}")
        return new

    finish(spark, table)
    column = _bucket_column(spark, table)
    rows = spark.read.parquet(table)
    touched = [r[0] for r in rows.where(predicate).select(column).distinct().collect()]
    held = rows.where(F.col(column).isin(touched))
    return _replace_buckets(update_where(held, predicate, changed).select(*held.columns), held, table, column)


def greatest_per_key(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """One row per non-NULL key: the greatest by ``order``, compared in turn.

    ``max`` over a struct combines before the shuffle, so a key with many rows
    is reduced within each task.
    """
    others = [c for c in df.columns if c != key and c not in order]
    best = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.max(F.struct(*order, *others)).alias("best"))
    return best.select(*[F.col(key) if c == key else F.col(f"best.{c}").alias(c) for c in df.columns])
