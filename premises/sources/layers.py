"""Reading layers and tables.

A dataset root holds one Parquet table per layer, ``<root>/<name>.parquet``
(a file or a folder of files). Reads are declared lazily with the columns
and filter a job needs, so Spark prunes columns and pushes the filter into
the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession

LAYERS = (
    "address_points",
    "parcels",
    "licenses",
    "roster",
    "proposed_addresses",
    "parks",
    "places",
    "civic_sites",
    "osm_elements",
    "boundaries",
    "license_types",
)


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_layer(
    spark: SparkSession,
    root: str,
    name: str,
    columns: list[str] | None = None,
    where: Column | str | None = None,
) -> DataFrame:
    """Scan one layer with an optional filter and column list."""
    df = spark.read.parquet(table_path(root, name))
    if where is not None:
        df = df.where(where)
    if columns is not None:
        df = df.select(*columns)
    return df
