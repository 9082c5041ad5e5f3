"""Streaming jobs over the address, license and proposal layers."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from premises.functions import text
from premises.functions.geometry_sql import strip_sql
from premises.plans.audits import clean_proposals
from premises.sources import tables
from premises.streaming.latest import run_batches, run_lasting, source_schema


def _current(
    spark: SparkSession, source_path: str, state: str, rows: Callable[[DataFrame], DataFrame], key: str, order: list[str]
) -> DataFrame:
    """The current table of a stream: per key the greatest row by ``order``, whenever it came."""
    schema = source_schema(spark, source_path)

    def stream(folder: str) -> None:
        table = os.path.join(folder, "table")
        run_batches(spark, source_path, schema, lambda batch, _: tables.upsert(rows(batch), table, key, order), os.path.join(folder, "checkpoint"))

    folder = run_lasting(spark, state, source_path, stream)
    held = tables.rows_by_key(spark, os.path.join(folder, "table"))
    return held if held is not None else rows(spark.createDataFrame([], schema))


def current_addresses(spark: SparkSession, source_path: str, state_root: str) -> DataFrame:
    """Latest version of each source address from the address-point stream.

    For each non-NULL source_uid the row with the greatest edited_at wins,
    then the greatest loaded_at, then the greatest addr_id.
    """
    latest = _current(
        spark,
        source_path,
        os.path.join(state_root, "address_table"),
        lambda batch: batch.select("source_uid", "addr_id", "edited_at", "loaded_at", "full_add"),
        "source_uid",
        ["edited_at", "loaded_at", "addr_id"],
    )
    return latest.select("source_uid", "addr_id", "edited_at", "full_add")


def current_licenses(spark: SparkSession, source_path: str, state_root: str) -> DataFrame:
    """Latest row per license number from the license-edit stream.

    The key is the stripped, upper-cased number; NULL numbers are dropped.
    The greatest edited_at wins, then the greatest lic_id.
    """
    return _current(
        spark,
        source_path,
        os.path.join(state_root, "license_table"),
        lambda batch: batch.select(text.upper_strip(F.col("lic_number")).alias("lic_key"), "lic_id", "edited_at", "county"),
        "lic_key",
        ["edited_at", "lic_id"],
    )


def proposal_review(spark: SparkSession, source_path: str, address_path: str, state_root: str) -> DataFrame:
    """Validate proposals as they arrive; count submissions and unmatched per period.

    Each non-blank proposal is matched against the address list by its cleaned
    full address. A batch adds its submissions to one table and those that match
    nothing to a review table, each as a partition of its own, so a batch that
    is repeated after a stop adds nothing twice. When the address list changes,
    all proposals are validated anew.
    """
    schema = source_schema(spark, source_path)
    keys = (
        spark.read.parquet(address_path)
        .select(text.strip(text.remove_apostrophes(F.col("full_add"))).alias("address"))
        .where(F.col("address").isNotNull())
        .distinct()
        .withColumn("_matched", F.lit(True))
    )

    def validated(proposals: DataFrame) -> DataFrame:
        joined = clean_proposals(proposals).join(keys, "address", "left")
        return joined.withColumn("matched", F.coalesce(F.col("_matched"), F.lit(False))).drop("_matched")

    def stream(folder: str) -> None:
        submissions, review = os.path.join(folder, "submissions"), os.path.join(folder, "review")

        def add(batch: DataFrame, number: int) -> None:
            part = f"batch={number}"
            tables.replace_partition(validated(batch), submissions, part)
            tables.replace_partition(spark.read.parquet(f"{submissions}/{part}").where(~F.col("matched")), review, part)

        run_batches(spark, source_path, schema, add, os.path.join(folder, "checkpoint"))

    folder = run_lasting(spark, os.path.join(state_root, "proposal_tables"), source_path, stream, address_path)
    held = tables.read_table(spark, os.path.join(folder, "submissions"))
    if held is None:
        held = validated(spark.createDataFrame([], schema))
    return held.groupBy("period").agg(F.count("*").alias("submissions"), F.count_if(~F.col("matched")).alias("unmatched"))


# Check SQL (DuckDB) ----------------------------------------------------------

CURRENT_ADDRESSES_SQL = """
SELECT source_uid, addr_id, edited_at, full_add FROM (
  SELECT *, row_number() OVER (PARTITION BY source_uid ORDER BY edited_at DESC, loaded_at DESC, addr_id DESC) AS rn
  FROM address_points WHERE source_uid IS NOT NULL
) WHERE rn = 1
"""

CURRENT_LICENSES_SQL = f"""
SELECT lic_key, lic_id, edited_at, county FROM (
  SELECT *, upper({strip_sql('lic_number')}) AS lic_key,
    row_number() OVER (PARTITION BY upper({strip_sql('lic_number')}) ORDER BY edited_at DESC, lic_id DESC) AS rn
  FROM licenses WHERE lic_number IS NOT NULL
) WHERE rn = 1
"""

PROPOSAL_REVIEW_SQL = f"""
WITH prop AS (
  SELECT period, upper({strip_sql('address')}) AS address FROM proposed_addresses
  WHERE NOT (address IS NULL OR address IN ('', ' ', 'None'))
),
keys AS (SELECT DISTINCT {strip_sql("replace(full_add, '''', '')")} AS k FROM address_points)
SELECT period, count(*) AS submissions,
  count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM keys WHERE keys.k = prop.address)) AS unmatched
FROM prop GROUP BY period
"""
