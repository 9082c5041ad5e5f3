"""Find the address on file that a written address most likely means.

Licenses are linked to the address points around them, proposed addresses to
the nearest text on file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from premises.functions import text
from premises.functions.geometry_sql import strip_sql
from premises.operators.similar_text import nearest_text
from premises.plans import audits

# Address points farther from a license than this are no candidates.
LINK_REACH_M = 50.0


def link_licenses_to_addresses(licenses: DataFrame, address_points: DataFrame, reach: float = LINK_REACH_M) -> DataFrame:
    """One row per license: ``lic_id, addr_id, full_add, edits, distance_m``.

    Of the address points within ``reach``, the one whose text needs the fewest
    edits wins, then the nearest, then the lowest ``addr_id``. Missing text
    counts as empty. Licenses without a point or a candidate get NULLs.

    Points meet licenses on grid cells. Rows with equal text at an equal place
    are searched once, so a crowded building costs its distinct texts, not all
    pairs of its rows.
    """
    license_text = text.upper_strip(text.license_address_key(F.col("address")))
    asked = licenses.select(
        "lic_id", F.coalesce(license_text, F.lit("")).alias("sought"), F.col("point.x").alias("lx"), F.col("point.y").alias("ly")
    )
    point_text = text.upper_strip(text.remove_apostrophes(F.col("full_add")))
    listed = (
        address_points.where(F.col("point.x").isNotNull() & F.col("point.y").isNotNull())
        .groupBy(F.coalesce(point_text, F.lit("")).alias("listed"), F.col("point.x").alias("ax"), F.col("point.y").alias("ay"))
        .agg(F.min(F.struct("addr_id", "full_add")).alias("first"))
    )

    # Cells are a little wider than the reach, so candidates lie in the cell or beside it.
    def cell(v: str) -> F.Column:
        return F.floor(F.col(v) / F.lit(reach + 1)).cast("long")

    around = F.array(*[F.struct((cell("lx") + i).alias("gx"), (cell("ly") + j).alias("gy")) for i in (-1, 0, 1) for j in (-1, 0, 1)])
    places = asked.where(F.col("lx").isNotNull() & F.col("ly").isNotNull()).select("sought", "lx", "ly").distinct()
    places = places.withColumn("cell", F.explode(around)).select("sought", "lx", "ly", "cell.gx", "cell.gy")
    cells = listed.groupBy(cell("ax").alias("gx"), cell("ay").alias("gy")).agg(
        F.collect_list(F.struct("listed", "ax", "ay", "first.addr_id", "first.full_add")).alias("there")
    )

    def distance(p: F.Column) -> F.Column:
        return F.sqrt((F.col("lx") - p["ax"]) ** 2 + (F.col("ly") - p["ay"]) ** 2)

    def scored(p: F.Column) -> F.Column:
        edits = F.levenshtein("sought", p["listed"]).cast("long")
        return F.struct(edits.alias("edits"), distance(p).alias("distance_m"), p["addr_id"].alias("addr_id"), p["full_add"].alias("full_add"))

    # The best of a cell is picked within one row, so the pairs of a crowded area are never sorted or held.
    best_there = F.array_min(F.transform(F.filter("there", lambda p: distance(p) <= reach), scored))
    best = places.join(cells, ["gx", "gy"]).groupBy("sought", "lx", "ly").agg(F.min(best_there).alias("best"))
    return asked.join(best, ["sought", "lx", "ly"], "left").select(
        "lic_id", "best.addr_id", "best.full_add", "best.edits", "best.distance_m"
    )


def suggest_proposed_addresses(unmatched: DataFrame, address_points: DataFrame) -> DataFrame:
    """For every proposed address with city that is not on file, the nearest one that is.

    ``unmatched`` comes from :func:`premises.plans.audits.validate_proposed_addresses`.
    Returns ``value, suggestion, edits, addr_id``. Among equally near addresses
    one with the same house number wins. Nothing on file gives NULLs.
    """
    keys = audits.address_list_keys(address_points, "addr_id")
    listed = keys.where(F.col("pair_key").isNotNull()).groupBy(F.col("pair_key").alias("suggestion")).agg(F.min("addr_id").alias("addr_id"))
    asked = unmatched.where(F.col("check") == "address_city").select(F.col("value").alias("asked"))
    same_house = F.substring_index("asked", " ", 1) == F.substring_index("suggestion", " ", 1)
    near = nearest_text(asked, listed, "suggestion", same_house)
    return near.select(F.col("asked").alias("value"), "suggestion", "edits", "addr_id")


# Check SQL (DuckDB) ----------------------------------------------------------

_SOUGHT = strip_sql("replace(trim(address, '(''\\,)\"'), '''', '')")
_LISTED = strip_sql("replace(full_add, '''', '')")

LINK_LICENSES_TO_ADDRESSES_SQL = f"""
WITH lic AS (
  SELECT row_number() OVER () AS n, lic_id, coalesce(upper({_SOUGHT}), '') AS k, point.x AS x, point.y AS y FROM licenses
),
ap AS (SELECT addr_id, full_add, coalesce(upper({_LISTED}), '') AS k, point.x AS x, point.y AS y FROM address_points),
near AS (
  SELECT lic.n, ap.addr_id, ap.full_add, levenshtein(lic.k, ap.k) AS edits,
    sqrt((lic.x - ap.x) * (lic.x - ap.x) + (lic.y - ap.y) * (lic.y - ap.y)) AS distance_m
  FROM lic JOIN ap ON ap.x BETWEEN lic.x - 51 AND lic.x + 51 AND ap.y BETWEEN lic.y - 51 AND lic.y + 51
),
best AS (
  SELECT *, row_number() OVER (PARTITION BY n ORDER BY edits, distance_m, addr_id, full_add) AS place
  FROM near WHERE distance_m <= {LINK_REACH_M}
)
SELECT lic_id, addr_id, full_add, edits, distance_m FROM lic LEFT JOIN (SELECT * FROM best WHERE place = 1) USING (n)
"""

# Every address not on file against every address on file.
SUGGEST_PROPOSED_ADDRESSES_SQL = f"""
WITH missing AS (SELECT value FROM ({audits.VALIDATE_PROPOSED_ADDRESSES_SQL}) WHERE "check" = 'address_city'),
listed AS (
  SELECT pk, min(addr_id) AS addr_id FROM (SELECT {audits.ADDRESS_PAIR_KEY_SQL} AS pk, addr_id FROM address_points)
  WHERE pk IS NOT NULL GROUP BY pk
),
ranked AS (
  SELECT value, pk, addr_id, levenshtein(upper(value), upper(pk)) AS edits,
    row_number() OVER (
      PARTITION BY value
      ORDER BY levenshtein(upper(value), upper(pk)), split_part(value, ' ', 1) != split_part(pk, ' ', 1), pk
    ) AS place
  FROM missing, listed
)
SELECT value, pk, edits, addr_id FROM missing LEFT JOIN (SELECT * FROM ranked WHERE place = 1) USING (value)
"""
