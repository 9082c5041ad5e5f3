"""Reconciliation of the roster, the published license layer and the address list.

Each side keeps its own cleanup rules: the roster is stripped and
upper-cased, published license numbers only lose edge punctuation and
apostrophes, and address-list keys are built from the full address and the
address system. All differences are distinct-key anti joins, so each side
is shuffled once on its key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from premises.functions import text
from premises.functions.geometry_sql import strip_sql
from premises.operators.relational import missing_keys
from premises.plans import flags
from premises.plans.addresses import with_flag
from premises.plans.layers import points_sql
from premises.sources import tables

ROSTER_COLUMNS = ("license_no", "dba_name", "holder_name", "premise_address", "license_status", "period", "issued_on")


def ingest_roster(roster: DataFrame) -> DataFrame:
    """Every roster row, every string stripped of edge white space and upper-cased."""
    return text.normalize_strings(roster, upper=True)


def reconcile_roster(roster: DataFrame, licenses: DataFrame) -> DataFrame:
    """Keys to remove from the layer and whole roster rows to add to it.

    ``action`` is 'remove' (one row per distinct layer key missing from the
    roster, other columns NULL) or 'add' (each roster row whose key is
    missing from the layer; repeated rows are all kept).
    """
    clean = ingest_roster(roster).select(*ROSTER_COLUMNS)
    layer_keys = (
        licenses.select(text.license_number_key(F.col("lic_number")).alias("license_no"))
        .where(F.col("license_no").isNotNull())
        .distinct()
    )
    roster_keys = clean.select("license_no").distinct()
    remove = layer_keys.join(roster_keys, "license_no", "left_anti").select(
        F.lit("remove").alias("action"),
        "license_no",
        *[F.lit(None).cast(clean.schema[c].dataType).alias(c) for c in ROSTER_COLUMNS[1:]],
    )
    add = clean.join(layer_keys, "license_no", "left_anti").select(F.lit("add").alias("action"), *ROSTER_COLUMNS)
    return remove.unionByName(add)


def write_reconciliation(reconciled: DataFrame, folder: str) -> dict[str, str]:
    """Write the two reconciliation files: ``licenses_to_remove`` (the keys,
    sorted) and ``licenses_to_add`` (whole roster rows). Returns their paths.

    The sort is a range-partitioned global sort, so the part files read in
    name order give the keys in order without funnelling them through one task.
    """
    remove = reconciled.where(F.col("action") == "remove").select("license_no").orderBy("license_no")
    add = reconciled.where(F.col("action") == "add").select(*ROSTER_COLUMNS)
    paths = {name: f"{folder.rstrip('/')}/{name}" for name in ("licenses_to_remove", "licenses_to_add")}
    tables.replace_table(remove, paths["licenses_to_remove"], csv=True)
    tables.replace_table(add, paths["licenses_to_add"], csv=True)
    return paths


def roster_duplicate_lines(roster: DataFrame) -> DataFrame:
    """License numbers listed more than once, with how many distinct lines."""
    clean = ingest_roster(roster)
    return (
        clean.groupBy("license_no")
        .agg(F.count("*").alias("lines"), F.count_distinct(F.struct(*clean.columns)).alias("distinct_rows"))
        .where(F.col("lines") >= 2)
    )


def roster_status_counts(roster: DataFrame) -> DataFrame:
    clean = roster.select(
        text.upper_strip(F.col("license_status")).alias("license_status"),
        text.upper_strip(F.col("license_no")).alias("license_no"),
    )
    return clean.groupBy("license_status").agg(
        F.count("*").alias("lines"), F.count_distinct("license_no").alias("licenses")
    )


def inactive_published_licenses(licenses: DataFrame, roster: DataFrame, active: str = "ACTIVE") -> DataFrame:
    """Published licenses whose roster lines carry a status other than active."""
    lic = licenses.select(
        "lic_id", text.upper_strip(text.license_number_key(F.col("lic_number"))).alias("key")
    ).where(F.col("key").isNotNull())
    statuses = (
        roster.select(
            text.upper_strip(F.col("license_no")).alias("key"),
            text.upper_strip(F.col("license_status")).alias("license_status"),
        )
        .where(F.col("license_status") != active)
        .distinct()
    )
    return lic.join(statuses, "key").select("lic_id", "license_status").distinct()


def address_list_keys(address_points: DataFrame, *keep: str) -> DataFrame:
    """Address-list keys: ``key`` (full address, apostrophes removed, stripped)
    and ``pair_key`` (with the address-system city), after the columns in ``keep``."""
    key = text.strip(text.remove_apostrophes(F.col("full_add")))
    city = text.strip_parenthetical(F.col("add_system"))
    return address_points.select(*keep, key.alias("key"), text.address_city_key(key, city).alias("pair_key"))


def audit_license_addresses(licenses: DataFrame, address_points: DataFrame) -> DataFrame:
    """Counts of distinct license address keys missing from the address list,
    by address alone and by address with city."""
    addr = text.license_address_key(F.col("address"))
    city = text.license_city_key(F.col("city"))
    lic = licenses.select(addr.alias("key"), text.join_key(addr, city).alias("pair_key"))
    mat = address_list_keys(address_points)
    by_addr = missing_keys(lic, mat, "key").agg(F.count("*").alias("unmatched")).select(
        F.lit("address").alias("check"), "unmatched"
    )
    by_pair = missing_keys(lic, mat, "pair_key").agg(F.count("*").alias("unmatched")).select(
        F.lit("address_city").alias("check"), "unmatched"
    )
    return by_addr.unionByName(by_pair)


def clean_proposals(proposed: DataFrame) -> DataFrame:
    """Non-blank proposals with address and city stripped and upper-cased."""
    kept = proposed.where(~text.is_blank(F.col("address"), text.BLANK_WITH_NONE))
    return kept.withColumn("address", text.upper_strip(F.col("address"))).withColumn(
        "city", text.upper_strip(F.col("city"))
    )


def validate_proposed_addresses(proposed: DataFrame, address_points: DataFrame) -> DataFrame:
    """Distinct proposed values that match nothing in the address list:
    check 'address' (address alone) and 'address_city' (address with city)."""
    clean = clean_proposals(proposed)
    prop = clean.select(
        F.col("address").alias("key"), text.address_city_key(F.col("address"), F.col("city")).alias("pair_key")
    )
    mat = address_list_keys(address_points)
    by_addr = missing_keys(prop, mat, "key").select(F.lit("address").alias("check"), F.col("key").alias("value"))
    by_pair = missing_keys(prop, mat, "pair_key").select(
        F.lit("address_city").alias("check"), F.col("pair_key").alias("value")
    )
    return by_addr.unionByName(by_pair)


def unmatched_counts(unmatched: DataFrame) -> DataFrame:
    """Per check, the number of unmatched values."""
    return unmatched.groupBy("check").agg(F.count("*").alias("unmatched"))


def duplicate_proposals(proposed: DataFrame) -> DataFrame:
    """Proposed (address, city) keys submitted by two or more requests."""
    clean = clean_proposals(proposed)
    return (
        clean.groupBy("address", "city")
        .agg(F.count("*").alias("requests"), F.min("request_id").alias("first_request_id"))
        .where(F.col("requests") >= 2)
    )


# Check SQL (DuckDB) ----------------------------------------------------------

def _upper_strip_sql(col: str) -> str:
    return f"upper({strip_sql(col)})"


def _halve_sql(expr: str) -> str:
    return f"replace(replace({expr}, '  ', ' '), '  ', ' ')"


_ROSTER_CLEAN = ", ".join(
    [f"{_upper_strip_sql(c)} AS {c}" for c in ROSTER_COLUMNS if c != "issued_on"] + ["issued_on"]
)
_LIC_KEY = "replace(trim(lic_number, '(''\\,)\"'), '''', '')"
_LIC_ADDRESS = "replace(trim(address, '(''\\,)\"'), '''', '')"
_LIC_CITY = "trim(city, '(\\,)')"
_AP_KEY = strip_sql("replace(full_add, '''', '')")
_AP_CITY = strip_sql(r"regexp_replace(add_system, '\([^(]*$', '')")
ADDRESS_PAIR_KEY_SQL = _halve_sql(f"trim(concat_ws(' ', {_AP_KEY}, {_AP_CITY}), '(\\,)\"')")


def _pair_sql(a: str, b: str) -> str:
    return f"(CASE WHEN {a} IS NULL AND {b} IS NULL THEN NULL ELSE concat_ws(' ', {a}, {b}) END)"


INGEST_ROSTER_SQL = f"SELECT {_ROSTER_CLEAN} FROM roster"

RECONCILE_ROSTER_SQL = f"""
WITH r AS (SELECT {_ROSTER_CLEAN} FROM roster),
lk AS (SELECT DISTINCT {_LIC_KEY} AS k FROM licenses WHERE lic_number IS NOT NULL)
SELECT 'remove' AS action, k AS license_no, NULL AS dba_name, NULL AS holder_name, NULL AS premise_address,
  NULL AS license_status, NULL AS period, CAST(NULL AS DATE) AS issued_on
FROM lk WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.license_no = lk.k)
UNION ALL
SELECT 'add', * FROM r WHERE NOT EXISTS (SELECT 1 FROM lk WHERE lk.k = r.license_no)
"""

ROSTER_DUPLICATE_LINES_SQL = f"""
WITH r AS (SELECT {_ROSTER_CLEAN} FROM roster)
SELECT license_no, count(*) AS lines,
  count(DISTINCT struct_pack(license_no, dba_name, holder_name, premise_address, license_status, period, issued_on))
    AS distinct_rows
FROM r GROUP BY license_no HAVING count(*) >= 2
"""

ROSTER_STATUS_COUNTS_SQL = f"""
SELECT {_upper_strip_sql('license_status')} AS license_status, count(*) AS lines,
  count(DISTINCT {_upper_strip_sql('license_no')}) AS licenses
FROM roster GROUP BY 1
"""

INACTIVE_PUBLISHED_LICENSES_SQL = f"""
WITH lic AS (SELECT lic_id, {_upper_strip_sql(_LIC_KEY)} AS k FROM licenses WHERE lic_number IS NOT NULL),
st AS (
  SELECT DISTINCT {_upper_strip_sql('license_no')} AS k, {_upper_strip_sql('license_status')} AS license_status FROM roster
)
SELECT DISTINCT lic.lic_id, st.license_status FROM lic JOIN st USING (k) WHERE st.license_status <> 'ACTIVE'
"""

AUDIT_LICENSE_ADDRESSES_SQL = f"""
WITH lic AS (SELECT {_LIC_ADDRESS} AS k, {_pair_sql(_LIC_ADDRESS, _LIC_CITY)} AS pk FROM licenses),
mat AS (SELECT {_AP_KEY} AS k, {ADDRESS_PAIR_KEY_SQL} AS pk FROM address_points)
SELECT 'address' AS "check", count(*) AS unmatched FROM (SELECT DISTINCT k FROM lic WHERE k IS NOT NULL) l
  WHERE NOT EXISTS (SELECT 1 FROM mat WHERE mat.k = l.k)
UNION ALL
SELECT 'address_city', count(*) FROM (SELECT DISTINCT pk FROM lic WHERE pk IS NOT NULL) l
  WHERE NOT EXISTS (SELECT 1 FROM mat WHERE mat.pk = l.pk)
"""

_PROPOSALS_CTE = f"""prop AS (
  SELECT request_id, period, {_upper_strip_sql('address')} AS address, {_upper_strip_sql('city')} AS city
  FROM proposed_addresses WHERE NOT (address IS NULL OR address IN ('', ' ', 'None'))
)"""

VALIDATE_PROPOSED_ADDRESSES_SQL = f"""
WITH {_PROPOSALS_CTE},
keys AS (SELECT address AS k, {_halve_sql(f"trim({_pair_sql('address', 'city')}, '(\\,)\"')")} AS pk FROM prop),
mat AS (SELECT {_AP_KEY} AS k, {ADDRESS_PAIR_KEY_SQL} AS pk FROM address_points)
SELECT DISTINCT 'address' AS "check", k AS value FROM keys WHERE k IS NOT NULL AND NOT EXISTS (SELECT 1 FROM mat WHERE mat.k = keys.k)
UNION ALL
SELECT DISTINCT 'address_city', pk FROM keys WHERE pk IS NOT NULL AND NOT EXISTS (SELECT 1 FROM mat WHERE mat.pk = keys.pk)
"""

DUPLICATE_PROPOSALS_SQL = f"""
WITH {_PROPOSALS_CTE}
SELECT address, city, count(*) AS requests, min(request_id) AS first_request_id FROM prop
GROUP BY address, city HAVING count(*) >= 2
"""


def proposal_site_check(proposed: DataFrame, address_points: DataFrame, areas: DataFrame) -> DataFrame:
    """Protected-site check of each proposed license address.

    Proposals are cleaned as in :func:`validate_proposed_addresses` and
    matched to address points by the cleaned full address. For each
    non-blank proposal: ``matched_points``, the address points carrying its
    address, and ``flagged_points``, those of them within the 200 ft reach
    (plus the 1 m tolerance) of a flag area. A proposal with flagged points
    sits on restricted ground.
    """
    clean = clean_proposals(proposed).select("request_id", "address")
    points = address_points.select(
        "addr_id", text.strip(text.remove_apostrophes(F.col("full_add"))).alias("address"), "point"
    )
    matched = points.join(clean.select("address").distinct(), "address", "left_semi")
    flagged = with_flag(matched, areas).select("address", "addr_id", "flag")
    per_address = flagged.groupBy("address").agg(
        F.count("*").alias("matched_points"), F.count_if(F.col("flag") == "yes").alias("flagged_points")
    )
    out = clean.join(per_address, "address", "left")
    return out.select(
        "request_id",
        "address",
        F.coalesce(F.col("matched_points"), F.lit(0)).cast("long").alias("matched_points"),
        F.coalesce(F.col("flagged_points"), F.lit(0)).cast("long").alias("flagged_points"),
    )


PROPOSAL_SITE_CHECK_SQL = f"""
WITH {flags.FLAG_AREAS_SQL_CTES},
{_PROPOSALS_CTE},
pts AS ({points_sql('address_points', 'addr_id')}),
{flags.area_distances_sql('near_areas', 'pts', 'addr_id')},
ap AS (SELECT addr_id, {_AP_KEY} AS address FROM address_points),
per_address AS (
  SELECT address, count(*) AS matched_points,
    count(*) FILTER (WHERE EXISTS (SELECT 1 FROM near_areas n WHERE n.addr_id = ap.addr_id)) AS flagged_points
  FROM ap WHERE address IN (SELECT address FROM prop) GROUP BY address
)
SELECT p.request_id, p.address, coalesce(a.matched_points, 0) AS matched_points,
  coalesce(a.flagged_points, 0) AS flagged_points
FROM prop p LEFT JOIN per_address a ON a.address = p.address
"""
