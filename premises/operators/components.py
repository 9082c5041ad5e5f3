"""Connected components of an edge list, as iterated DataFrame joins.

Implements the alternating large-star / small-star algorithm of Kiveris,
Lattanzi, Mirrokni, Rastogi and Vassilvitskii ("Connected Components in
MapReduce and Beyond", SoCC 2014). Each step is one map-side-combined
``min`` aggregate and one join, so no node's neighbourhood is ever collected
into one row, and a hub with a huge degree is reduced inside each task. The
edge set shrinks to stars around each component's least node in
O(log² n) rounds.

Node ids may be any orderable, non-NULL column type (numbers, strings or
structs of them). Each round cuts lineage with a reliable checkpoint in the
cluster's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from premises.session import shared_dir


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of u to the least node of u's neighbourhood."""
    d = _both_ways(edges)
    m = d.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("m", "u"))
    out = d.where(F.col("v") > F.col("u")).join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return out.distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link u and its smaller neighbours to the least of them."""
    d = _both_ways(edges).where(F.col("v") < F.col("u"))
    m = d.groupBy("u").agg(F.min("v").alias("m"))
    linked = d.join(m, "u")
    others = linked.where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    own = m.select("u", F.col("m").alias("v"))
    return others.unionByName(own).distinct()


def _differs(old: DataFrame, new: DataFrame) -> bool:
    """Whether two distinct edge sets differ, in one job: a full outer join
    on the edge finds any edge present on one side only."""
    a = old.select("u", "v", F.lit(True).alias("_a"))
    b = new.select("u", "v", F.lit(True).alias("_b"))
    one_sided = a.join(b, ["u", "v"], "full_outer").where(F.col("_a").isNull() | F.col("_b").isNull())
    return bool(one_sided.limit(1).count())


def connected_components(vertices: DataFrame, edges: DataFrame, node: str = "node") -> DataFrame:
    """Label each vertex with the least vertex of its component.

    ``vertices`` has column ``node``; ``edges`` has ``src`` and ``dst`` of the
    same type (either direction; self loops and repeats are fine). Returns
    ``node`` and ``component``.
    """
    shared_dir(vertices.sparkSession)
    e = (
        edges.select(F.col("src").alias("u"), F.col("dst").alias("v"))
        .where(F.col("u").isNotNull() & F.col("v").isNotNull() & (F.col("u") != F.col("v")))
        .select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v"))
        .distinct()
        .checkpoint(eager=True)
    )
    while True:
        nxt = _small_star(_large_star(e)).checkpoint(eager=True)
        changed = _differs(e, nxt)
        e = nxt
        if not changed:
            break
    # At convergence every edge links a node to its component's least node.
    labels = e.groupBy("u").agg(F.min("v").alias("component")).withColumnRenamed("u", node)
    out = vertices.select(node).distinct().join(labels, node, "left")
    return out.withColumn("component", F.coalesce(F.col("component"), F.col(node)))
