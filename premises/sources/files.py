"""Dated CSV exports, and sources beyond the Parquet layers.

Every export goes to a fresh ``attempt=<time>_<uuid>`` folder marked complete
by Spark's ``_SUCCESS`` file, and readers take the newest complete attempt.
Earlier exports stay for comparison. Tables that are replaced or updated in
place are in :mod:`premises.sources.tables`.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def file_system(spark: SparkSession, path: str):
    """The file system that holds a path, and the class of its paths."""
    make = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return make(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), make


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty if it does not exist)."""
    fs, make = file_system(spark, path)
    if not fs.exists(make(path)):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(make(path)) if s.isDirectory())


def is_complete(spark: SparkSession, path: str) -> bool:
    fs, make = file_system(spark, path)
    return fs.exists(make(f"{path}/_SUCCESS"))


def new_attempt_name() -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"attempt={stamp}_{uuid.uuid4().hex[:8]}"


def newest_attempt(spark: SparkSession, folder: str) -> str | None:
    """The newest complete attempt folder under ``folder``, or None."""
    for name in reversed(list_dirs(spark, folder)):
        if name.startswith("attempt=") and is_complete(spark, f"{folder}/{name}"):
            return f"{folder}/{name}"
    return None


def newest_dated_attempt(spark: SparkSession, folder: str) -> str | None:
    """The newest complete attempt of any ``run_date=...`` below ``folder``, or None."""
    attempts = [newest_attempt(spark, f"{folder}/{d}") for d in list_dirs(spark, folder) if d.startswith("run_date=")]
    return max((a for a in attempts if a), key=lambda a: a.rsplit("/", 1)[-1], default=None)


def write_csv(df: DataFrame, folder: str) -> str:
    """Write ``df`` as CSV with a header and no row index into a new attempt
    under ``folder``; returns the attempt path."""
    path = f"{folder.rstrip('/')}/{new_attempt_name()}"
    df.write.option("header", True).option("nullValue", "").option("emptyValue", "").csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None, columns: list[str] | None = None) -> DataFrame:
    """Read a CSV with a header. Without a schema every column is text; a
    leading unnamed index column (from other tools) is dropped."""
    reader = spark.read.option("header", True)
    df = reader.schema(schema).csv(path) if schema is not None else reader.option("inferSchema", False).csv(path)
    if df.columns and df.columns[0] in ("", "_c0"):
        df = df.drop(df.columns[0])
    return df.select(*columns) if columns else df


def run_date_text(run_date: dt.date) -> str:
    return run_date.strftime("%Y%m%d")


# Schema of one element of a saved map-service response.
OSM_ELEMENT = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("center", T.StructType([T.StructField("lat", T.DoubleType()), T.StructField("lon", T.DoubleType())])),
        T.StructField("tags", T.MapType(T.StringType(), T.StringType())),
    ]
)


def read_osm_elements(spark: SparkSession, path: str) -> DataFrame:
    """Rows of saved map-service JSON responses (``{"elements": [...]}``),
    one row per element in the layout of the ``osm_elements`` layer."""
    schema = T.StructType([T.StructField("elements", T.ArrayType(OSM_ELEMENT))])
    raw = spark.read.schema(schema).option("multiLine", True).json(path)
    return raw.select(F.explode("elements").alias("e")).select(
        F.col("e.id").alias("element_id"),
        F.col("e.type").alias("element_type"),
        F.col("e.lat").alias("lat"),
        F.col("e.lon").alias("lon"),
        F.col("e.center").alias("center"),
        F.col("e.tags").alias("tags"),
    )


def read_roster_csv(spark: SparkSession, folder: str, period: str | None = None) -> DataFrame:
    """Roster sheets exported as CSV, one sub-folder per period
    (``period=YYYY-MM``); the period filter prunes folders."""
    df = spark.read.option("header", True).csv(folder)
    return df.where(F.col("period") == period) if period is not None else df
