"""What changed between stored copies of a table.

Copies and exports stand in one table, told apart by a date or time column.
Each is compared with the next earlier one through one aggregate over row (or
id) and copy, so no copy is read twice and no pair of copies is joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from premises.functions import text


def _following(df: DataFrame, at: str) -> DataFrame:
    """Every copy's time with the ones before and after it (``previous``, ``next``)."""
    times = df.where(F.col(at).isNotNull()).select(at).distinct()
    # One row per copy, however large the copies are.
    order = Window.orderBy(at)
    return times.withColumn("previous", F.lag(at).over(order)).withColumn("next", F.lead(at).over(order))


def license_table_history(copies: DataFrame) -> DataFrame:
    """Rows each stored copy wrote or lost against the copy before it.

    Rows are compared over all columns but the copy's own, NULLs as equal, and
    repeats within a copy count once. The first copy wrote all its rows. A copy
    equal to the one before gives one row with change ``none``.
    """
    values = [c for c in ("lic_id", "lic_number", "address", "county", "comp_zone", "flag") if c in copies.columns]
    times = _following(copies, "run_at")
    held = copies.select("run_at", *values).distinct().join(F.broadcast(times), "run_at")
    # A row is new if its own previous appearance is not the previous copy.
    own = Window.partitionBy(*values).orderBy("run_at")
    seen = held.withColumn("_before", F.lag("run_at").over(own)).withColumn("_after", F.lead("run_at").over(own))
    written = seen.where(~F.col("_before").eqNullSafe(F.col("previous")) | F.col("previous").isNull()).select("run_at", F.lit("written").alias("change"), *values)
    gone = seen.where(F.col("next").isNotNull() & ~F.col("_after").eqNullSafe(F.col("next"))).select(
        F.col("next").alias("run_at"), F.lit("gone").alias("change"), *values
    )
    changed = written.unionByName(gone)
    quiet = times.select("run_at").join(changed.select("run_at").distinct(), "run_at", "left_anti").withColumn("change", F.lit("none"))
    return changed.unionByName(quiet, allowMissingColumns=True).select("run_at", "change", *values)


def address_table_diff(exports: DataFrame) -> DataFrame:
    """Ids each export added and removed against the one before, with their address system.

    An id in both exports gives no row, whatever else about it changed. The
    first export has nothing to compare with.
    """
    times = _following(exports, "exported_on")
    held = exports.where(F.col("mat_id").isNotNull()).select("exported_on", "mat_id", F.col("city").alias("add_system")).distinct()
    ids = held.select("exported_on", "mat_id").distinct().join(F.broadcast(times), "exported_on")
    own = Window.partitionBy("mat_id").orderBy("exported_on")
    seen = ids.withColumn("_before", F.lag("exported_on").over(own)).withColumn("_after", F.lead("exported_on").over(own))
    added = seen.where(F.col("previous").isNotNull() & ~F.col("_before").eqNullSafe(F.col("previous")))
    removed = seen.where(F.col("next").isNotNull() & ~F.col("_after").eqNullSafe(F.col("next")))
    changes = added.select("exported_on", "mat_id", F.col("exported_on").alias("day"), F.lit("added").alias("change")).unionByName(
        removed.select("exported_on", "mat_id", F.col("next").alias("day"), F.lit("removed").alias("change"))
    )
    return changes.join(held, ["exported_on", "mat_id"]).select(F.col("day").alias("exported_on"), "add_system", "mat_id", "change")


def address_diff_counts(diff: DataFrame) -> DataFrame:
    """Added and removed ids per export and address system."""
    return diff.groupBy("exported_on", "add_system").agg(
        F.count_if(F.col("change") == "added").alias("added"), F.count_if(F.col("change") == "removed").alias("removed")
    )


def address_id_crosswalk(exports: DataFrame) -> DataFrame:
    """The id that the address of each removed id carries in the newer export.

    ``new_mat_id`` is given only if exactly one id of the newer export stands
    at any of the old id's addresses; ``candidates`` counts them.
    """
    address = [text.upper_strip(F.col("full_add")).alias("_address"), text.upper_strip(F.col("city")).alias("_city")]
    places = exports.where("mat_id IS NOT NULL").select("exported_on", "mat_id", *address).distinct()
    times = _following(exports, "exported_on").where("previous IS NOT NULL").select(F.col("exported_on").alias("day"), "previous")
    removed = address_table_diff(exports).where(F.col("change") == "removed").select(F.col("exported_on").alias("day"), F.col("mat_id").alias("old_mat_id")).distinct()
    old = removed.join(F.broadcast(times), "day").join(
        places.select(F.col("exported_on").alias("previous"), F.col("mat_id").alias("old_mat_id"), "_address", "_city"), ["previous", "old_mat_id"]
    )
    new = places.select(F.col("exported_on").alias("_day"), F.col("mat_id").alias("_new"), F.col("_address").alias("_at"), F.col("_city").alias("_in"))
    found = old.join(new, (F.col("day") == F.col("_day")) & (F.col("_address") == F.col("_at")) & F.col("_city").eqNullSafe(F.col("_in")), "left")
    counted = found.groupBy("day", "old_mat_id").agg(F.count_distinct("_new").alias("candidates"), F.min("_new").alias("_new"))
    return counted.select(F.col("day").alias("exported_on"), "old_mat_id", F.when(F.col("candidates") == 1, F.col("_new")).alias("new_mat_id"), "candidates")


# Check SQL (DuckDB) ----------------------------------------------------------

LICENSE_TABLE_HISTORY_SQL = """
WITH runs AS (SELECT run_at, lag(run_at) OVER (ORDER BY run_at) AS prev FROM (SELECT DISTINCT run_at FROM license_copies)),
rows AS (SELECT DISTINCT run_at, lic_id, lic_number, address, county, comp_zone, flag FROM license_copies),
earlier AS (SELECT r.run_at, o.* EXCLUDE (run_at) FROM runs r JOIN rows o ON o.run_at = r.prev),
changed AS (
  SELECT run_at, 'written' AS change, * EXCLUDE (run_at) FROM (SELECT * FROM rows EXCEPT SELECT * FROM earlier)
  UNION ALL
  SELECT run_at, 'gone' AS change, * EXCLUDE (run_at) FROM (SELECT * FROM earlier EXCEPT SELECT * FROM rows)
)
SELECT * FROM changed
UNION ALL
SELECT run_at, 'none', NULL, NULL, NULL, NULL, NULL, NULL FROM runs WHERE run_at NOT IN (SELECT run_at FROM changed)
"""

ADDRESS_TABLE_DIFF_SQL = """
WITH days AS (SELECT exported_on, lag(exported_on) OVER (ORDER BY exported_on) AS prev FROM (SELECT DISTINCT exported_on FROM address_exports)),
held AS (SELECT DISTINCT exported_on, city AS add_system, mat_id FROM address_exports)
SELECT h.exported_on, h.add_system, h.mat_id, 'added' AS change FROM held h JOIN days d USING (exported_on)
WHERE d.prev IS NOT NULL AND NOT EXISTS (SELECT 1 FROM held o WHERE o.exported_on = d.prev AND o.mat_id = h.mat_id)
UNION ALL
SELECT d.exported_on, h.add_system, h.mat_id, 'removed' FROM days d JOIN held h ON h.exported_on = d.prev
WHERE NOT EXISTS (SELECT 1 FROM held o WHERE o.exported_on = d.exported_on AND o.mat_id = h.mat_id)
"""
