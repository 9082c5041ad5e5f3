"""The master address table and the address-point reports.

The master table turns raw address points into a clean list with one row
per address id: derived unit and street labels, the city from the address
system, WGS84 coordinates, a cell-based textual id, the compliance group and
whether the address lies near a protected site. Rows are de-duplicated twice,
first per source id and then per address id, preferring licensed addresses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from premises.functions import text
from premises.functions.geometry_sql import strip_sql, utm_inverse_sql
from premises.functions.hexcell import hex_cell
from premises.functions.projection import to_lon_lat
from premises.operators.relational import BROADCAST_MAX_KEYS, keep_preferred
from premises.sources import tables
from premises.operators.spatial_join import NearestSpec, nearest_by_layer, sized_broadcast
from premises.plans import flags
from premises.plans.layers import (
    BOUNDARY_CELL_M,
    POINT_TOLERANCE_M,
    SITE_CELL_M,
    boundary_layer,
    nearest_boundary_sql,
    points_sql,
)
from premises.plans.licensing import flag_polygons

MAT_COLUMNS = (
    "addr_id", "full_add", "add_num", "prefix_dir", "street_name", "suffix_dir", "street_type",
    "unit", "street", "city", "zip_code", "state", "parcel_number",
    "longitude", "latitude", "mat_id", "comp_group", "flag",
)


def system_city(add_system, fallback) -> F.Column:
    """City from the address system without its trailing parenthetical; the
    fallback column when that is NULL or empty."""
    c = text.strip_parenthetical(add_system)
    return F.when(F.length(c) > 0, c).otherwise(fallback)


def with_labels(ap: DataFrame) -> DataFrame:
    return ap.withColumn("unit", text.unit_label("unit_type", "unit_id")).withColumn(
        "street", text.street_label("full_add", "unit_type")
    )


def license_address_keys(licenses: DataFrame) -> DataFrame:
    """Distinct license address keys (column ``key``), NULLs dropped."""
    return (
        licenses.select(text.license_address_key(F.col("address")).alias("key"))
        .where(F.col("key").isNotNull())
        .distinct()
    )


def with_license_membership(ap: DataFrame, licenses: DataFrame) -> DataFrame:
    """``licensed`` = 'yes' when the full address without apostrophes equals
    a license address key exactly (case-sensitive, city ignored)."""
    keys = sized_broadcast(license_address_keys(licenses), BROADCAST_MAX_KEYS).withColumn("_hit", F.lit(True))
    keyed = ap.withColumn("_k", text.remove_apostrophes(F.col("full_add")))
    joined = keyed.join(keys, keyed["_k"] == keys["key"], "left")
    return joined.withColumn("licensed", F.when(F.col("_hit"), F.lit("yes")).otherwise(F.lit("no"))).drop(
        "_k", "key", "_hit"
    )


def with_cells(ap: DataFrame) -> DataFrame:
    """``cell`` of each address point. A layer that already carries a
    ``cell`` column (cells of a hierarchical hexagonal index computed
    upstream) keeps it; otherwise the planar hexagon grid assigns one."""
    if "cell" in ap.columns:
        return ap
    return ap.withColumn("cell", hex_cell(F.col("point.x"), F.col("point.y")))


def with_address_ids(ap: DataFrame) -> DataFrame:
    """``mat_id`` from the cell, house number and unit label."""
    out = ap if "unit" in ap.columns else ap.withColumn("unit", text.unit_label("unit_type", "unit_id"))
    out = out if "cell" in out.columns else with_cells(out)
    return out.withColumn("mat_id", text.address_id(F.col("cell"), F.col("add_num"), F.col("unit")))


def with_lon_lat(ap: DataFrame) -> DataFrame:
    ll = to_lon_lat(F.col("point.x"), F.col("point.y"))
    return ap.withColumn("longitude", ll["lon"]).withColumn("latitude", ll["lat"])


def preference_order() -> list[F.Column]:
    """Licensed rows first, then the lowest address id text, then addr_id."""
    return [F.when(F.col("licensed") == "yes", 0).otherwise(1), F.col("mat_id"), F.col("addr_id")]


def dedup_address_sources(ap: DataFrame, licenses: DataFrame) -> DataFrame:
    """One address point per source id (NULL ids form one group)."""
    ranked = with_address_ids(with_license_membership(ap, licenses))
    return keep_preferred(ranked, "source_uid", preference_order())


def with_group_and_flag(ap: DataFrame, boundaries: DataFrame, areas: DataFrame, key: str = "addr_id") -> DataFrame:
    """``comp_group`` of the zone within 1 m ('' if none) and ``flag``
    'yes'/'no' for a flag area within reach, in one shuffle."""
    specs = [
        NearestSpec("_zone", boundary_layer(boundaries, "zone"), POINT_TOLERANCE_M, BOUNDARY_CELL_M,
                    ["boundary_id"], ["group_name"]),
        NearestSpec("_flag", flag_polygons(areas), flags.POINT_FLAG_REACH_M, SITE_CELL_M, ["category"],
                    broadcast_polygons=False),
    ]
    near = nearest_by_layer(ap, key, specs)
    return (
        near.withColumn("comp_group", F.when(F.col("_zone").isNotNull(), F.col("_zone.group_name")).otherwise(F.lit("")))
        .withColumn("flag", text.to_yes_no(F.col("_flag.category")))
        .drop("_zone", "_flag")
    )


def with_flag(ap: DataFrame, areas: DataFrame) -> DataFrame:
    """``flag`` 'yes'/'no': a flag area lies within reach of the point."""
    spec = NearestSpec("_flag", flag_polygons(areas), flags.POINT_FLAG_REACH_M, SITE_CELL_M, ["category"],
                       broadcast_polygons=False)
    near = nearest_by_layer(ap, "addr_id", [spec])
    return near.withColumn("flag", text.to_yes_no(F.col("_flag.category"))).drop("_flag")


def build_address_table(ap: DataFrame, boundaries: DataFrame, areas: DataFrame, licenses: DataFrame) -> DataFrame:
    """The de-duplicated master address table, one row per ``mat_id``.

    Rows without a point, street or source id can't be told from unrelated
    ones and are left out; :func:`split_quarantine` gives them with a reason.

    Whole rows are shuffled once, by source id. The later choices and searches
    work on a few columns and find their rows by that id.
    """
    usable, _ = split_quarantine(ap)
    # Said again, as otherwise Spark adds it for the join alone and shuffles the rows for both uses.
    usable = usable.where(F.col("source_uid").isNotNull())
    raw = [c for c in (*MAT_COLUMNS, "source_uid", "unit_type", "unit_id", "add_system", "point", "cell") if c in ap.columns]
    base = with_address_ids(with_license_membership(usable.select(*raw), licenses)).drop("unit", "cell")
    per_source = keep_preferred(base, "source_uid", preference_order())
    per_id = keep_preferred(per_source.select("source_uid", "licensed", "mat_id", "addr_id", "point"), "mat_id", preference_order())
    near = with_group_and_flag(per_id.select("source_uid", "point"), boundaries, areas, "source_uid")
    rows = with_lon_lat(with_labels(per_source.join(near.drop("point"), "source_uid")))
    rows = rows.withColumn("city", system_city(F.col("add_system"), F.col("city")))
    rows = rows.withColumn("full_add", text.remove_apostrophes(F.col("full_add")))
    return text.normalize_strings(rows.select(*MAT_COLUMNS))


def address_dedup_report(ap: DataFrame) -> DataFrame:
    """Rows before and after keeping one row per source id (NULLs as one)."""
    return ap.agg(
        F.count("*").alias("rows_before"),
        (F.count_distinct("source_uid") + F.max(F.when(F.col("source_uid").isNull(), 1).otherwise(0))).alias("rows_after"),
    ).select(
        "rows_before",
        F.col("rows_after").cast("long").alias("rows_after"),
        (F.col("rows_before") - F.col("rows_after")).cast("long").alias("removed"),
    )


def address_column_profile(ap: DataFrame) -> DataFrame:
    """Exact distinct non-NULL values and NULLs per column (``point`` excluded).

    Columns are unpivoted to (column_name, value text) so one shuffle of
    distinct pairs serves every column. Times are compared as instants: their
    local text can repeat when clocks are set back.
    """
    kinds = {c: kind for c, kind in ap.dtypes if c != "point"}
    texts = {c: (F.unix_micros(c) if kind == "timestamp" else F.col(c)).cast("string") for c, kind in kinds.items()}
    long = ap.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), v.alias("value")) for c, v in texts.items()])).alias("_kv")
    ).select("_kv.column_name", "_kv.value")
    per_value = long.groupBy("column_name", "value").agg(F.count("*").alias("_n"))
    return per_value.groupBy("column_name").agg(
        F.count("value").alias("distinct_values"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("nulls"),
    )


def addresses_per_parcel(ap: DataFrame) -> DataFrame:
    """Points, units and distinct full addresses per parcel number."""
    has_unit = ~text.is_blank(F.col("unit_id"), text.BLANK_WITH_NONE)
    return (
        ap.where(F.col("parcel_number").isNotNull())
        .groupBy("parcel_number")
        .agg(
            F.count("*").alias("points"),
            F.count_if(has_unit).alias("units"),
            F.count_distinct("full_add").alias("distinct_full_add"),
        )
    )


LATE_AFTER_SECONDS = 30 * 24 * 3600


def late_address_rows(ap: DataFrame, after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Points loaded more than ``after_seconds`` after their last edit."""
    lag_us = F.timestamp_diff("MICROSECOND", F.col("edited_at"), F.col("loaded_at"))
    return ap.where(lag_us > F.lit(after_seconds * 1_000_000)).select(
        "addr_id", "edited_at", "loaded_at", F.floor(lag_us / F.lit(86_400 * 1_000_000)).cast("long").alias("lag_days")
    )


QUARANTINE_REASONS = ("no_point", "no_street", "no_source_id")


def quarantine_reason() -> F.Column:
    """The first rule an address point fails, or NULL for a usable row."""
    no_street = F.coalesce(F.instr(text.strip(F.col("full_add")), " ") == 0, F.lit(True))
    return (
        F.when(F.col("point").isNull(), F.lit("no_point"))
        .when(no_street, F.lit("no_street"))
        .when(F.col("source_uid").isNull(), F.lit("no_source_id"))
    )


def split_quarantine(ap: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(usable rows, quarantined rows with ``reason``)."""
    tagged = ap.withColumn("reason", quarantine_reason())
    return tagged.where(F.col("reason").isNull()).drop("reason"), tagged.where(F.col("reason").isNotNull())


def write_quarantine(ap: DataFrame, folder: str) -> dict[str, str]:
    """Write usable address points and quarantined ones (with ``reason``)
    apart, from one pass over the input; returns both paths."""
    tagged = ap.withColumn("reason", quarantine_reason())
    tables.replace_table(tagged.withColumn("usable", F.col("reason").isNull()), folder, by="usable")
    return {"valid": f"{folder}/usable=true", "quarantine": f"{folder}/usable=false"}


def address_points_as_of(ap: DataFrame, loaded_before) -> DataFrame:
    """The address layer as it stood before a load time."""
    return ap.where(F.col("loaded_at") < loaded_before)


def address_match_rate(current: DataFrame, previous: DataFrame) -> DataFrame:
    """How many of this run's address ids existed in the previous run.

    Counts by value, always reporting both figures; ids that vanished since
    the previous run are not counted.
    """
    prev = previous.select("mat_id").where(F.col("mat_id").isNotNull()).distinct().withColumn("_old", F.lit(True))
    joined = current.select("mat_id").join(prev, "mat_id", "left")
    agg = joined.agg(
        F.count("*").alias("ids"),
        F.count_if(F.col("_old").isNotNull()).alias("matched"),
        F.count_if(F.col("_old").isNull()).alias("new_ids"),
    )
    return agg.select(
        "ids", "matched", "new_ids",
        F.round(F.try_divide(F.col("matched") * 100.0, F.col("ids")), 2).alias("matched_pct"),
        F.round(F.try_divide(F.col("new_ids") * 100.0, F.col("ids")), 2).alias("new_pct"),
    )


# Check SQL (DuckDB) ----------------------------------------------------------

def _blank_to_empty_sql(col: str) -> str:
    return f"(CASE WHEN {col} IS NULL OR {col} IN ('', ' ', 'None') THEN '' ELSE {col} END)"


def _halve_sql(expr: str) -> str:
    return f"replace(replace({expr}, '  ', ' '), '  ', ' ')"


_STREET_AFTER = strip_sql("CASE WHEN instr(full_add, ' ') > 0 THEN substr(full_add, instr(full_add, ' ') + 1) END")
_STREET_CUT = (
    f"CASE WHEN unit_type IS NULL OR unit_type IN ('', ' ', 'None') THEN {_STREET_AFTER} "
    f"ELSE {strip_sql(f'split_part({_STREET_AFTER}, unit_type, 1)')} END"
)
_SYSTEM_CITY = strip_sql(r"regexp_replace(add_system, '\([^(]*$', '')")
_AP_LON, _AP_LAT = utm_inverse_sql("point.x", "point.y")
_AP_POINTS = points_sql("address_points", "addr_id")

ADDRESS_UNIT_STREET_LABELS_SQL = f"""
SELECT addr_id,
  {_halve_sql(strip_sql(f"{_blank_to_empty_sql('unit_type')} || ' ' || {_blank_to_empty_sql('unit_id')}"))} AS unit,
  replace({strip_sql(f"split_part({_STREET_CUT}, '#', 1)")}, '''', '') AS street
FROM address_points
"""

ADDRESS_SYSTEM_CITY_SQL = f"""
SELECT addr_id, CASE WHEN length({_SYSTEM_CITY}) > 0 THEN {_SYSTEM_CITY} ELSE city END AS city FROM address_points
"""

ADDRESS_LICENSE_MEMBERSHIP_SQL = """
WITH keys AS (
  SELECT DISTINCT replace(trim(address, '(''\\,)"'), '''', '') AS k FROM licenses WHERE address IS NOT NULL
)
SELECT addr_id, CASE WHEN EXISTS (SELECT 1 FROM keys WHERE keys.k = replace(a.full_add, '''', '')) THEN 'yes' ELSE 'no' END
  AS licensed
FROM address_points a
"""

ADDRESS_LON_LAT_SQL = f"""
SELECT addr_id, {_AP_LON} AS longitude, {_AP_LAT} AS latitude FROM address_points
"""

ADDRESS_DEDUP_REPORT_SQL = """
SELECT count(*) AS rows_before,
  count(DISTINCT source_uid) + max(CASE WHEN source_uid IS NULL THEN 1 ELSE 0 END) AS rows_after,
  count(*) - count(DISTINCT source_uid) - max(CASE WHEN source_uid IS NULL THEN 1 ELSE 0 END) AS removed
FROM address_points
"""

# Columns of the address point layer, ``point`` excluded.
PROFILED_COLUMNS = (
    "addr_id", "source_uid", "full_add", "add_num", "prefix_dir", "street_name", "suffix_dir", "street_type",
    "unit_type", "unit_id", "add_system", "city", "zip_code", "state", "parcel_number", "edited_at", "loaded_at",
)

ADDRESS_COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT {c}) AS distinct_values, count(*) - count({c}) AS nulls "
    "FROM address_points"
    for c in PROFILED_COLUMNS
)

ADDRESSES_PER_PARCEL_SQL = """
SELECT parcel_number, count(*) AS points,
  count(*) FILTER (WHERE NOT (unit_id IS NULL OR unit_id IN ('', ' ', 'None'))) AS units,
  count(DISTINCT full_add) AS distinct_full_add
FROM address_points WHERE parcel_number IS NOT NULL GROUP BY parcel_number
"""

LATE_ADDRESS_ROWS_SQL = """
SELECT addr_id, edited_at, loaded_at, (epoch_us(loaded_at) - epoch_us(edited_at)) // 86400000000 AS lag_days
FROM address_points WHERE epoch_us(loaded_at) - epoch_us(edited_at) > 2592000000000
"""

PREVIEW_ADDRESSES_SQL = """
SELECT addr_id, full_add, add_system FROM address_points ORDER BY addr_id LIMIT 5
"""

ADDRESS_POINT_QUARANTINE_SQL = f"""
SELECT addr_id, reason FROM (
  SELECT addr_id, CASE
    WHEN point IS NULL THEN 'no_point'
    WHEN coalesce(instr({strip_sql('full_add')}, ' ') = 0, true) THEN 'no_street'
    WHEN source_uid IS NULL THEN 'no_source_id' END AS reason
  FROM address_points
) WHERE reason IS NOT NULL
"""

_GROUP_FLAG_CTES = f"""{flags.FLAG_AREAS_SQL_CTES},
pts AS ({_AP_POINTS}),
{nearest_boundary_sql('zone', 'pts', 'addr_id', 'zone')},
{flags.area_distances_sql('near_areas', 'pts', 'addr_id')},
group_flag AS (
  SELECT a.addr_id, a.add_system,
    CASE WHEN z.boundary_id IS NULL THEN '' ELSE z.b_group END AS comp_group,
    CASE WHEN EXISTS (SELECT 1 FROM near_areas n WHERE n.addr_id = a.addr_id) THEN 'yes' ELSE 'no' END AS flag
  FROM address_points a LEFT JOIN zone z ON z.addr_id = a.addr_id
)"""

ADDRESS_GROUP_AND_FLAG_SQL = f"""
WITH {_GROUP_FLAG_CTES}
SELECT addr_id, comp_group, flag FROM group_flag
"""

FLAGGED_ADDRESSES_BY_SYSTEM_SQL = f"""
WITH {_GROUP_FLAG_CTES}
SELECT add_system, count(*) AS points, count(*) FILTER (WHERE flag = 'yes') AS flagged FROM group_flag GROUP BY add_system
"""
