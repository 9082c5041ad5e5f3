"""Small helpers of the corpus operators."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from premises.session import work_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a frame to the cluster's shared folder and read it back.

    Cuts the lineage, so that a lost executor costs a read and not a
    recomputation, and gives the planner the table's true size.
    """
    spark = df.sparkSession
    path = work_dir(spark, "corpus", f"{label}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def learning_rows(id_col: Column, folds: int, held_out: int) -> Column:
    """True for rows a model may learn from: all folds but the held-out one."""
    return F.crc32(id_col.cast("string").cast("binary")) % folds != held_out


def thinned(df: DataFrame, key: Column, at_most: int) -> DataFrame:
    """About ``at_most`` rows chosen by a hash of their key, or all if there are fewer.

    The choice depends on the keys alone, so reruns agree.
    """
    rows = df.count()
    if rows <= at_most:
        return df
    buckets = 1 << 30
    return df.where(F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(buckets)) < int(buckets * at_most / rows))
