"""Relational building blocks: preferred-row selection, key differences,
schema-aligned unions and masked updates.

Selection of one row per key uses ``min`` over a struct instead of a window:
the aggregate combines map-side, so a key holding a large share of the rows
(or the single group of NULL keys) is reduced inside each task before the
shuffle rather than sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Up to so many distinct text keys are sent to every task, about 100 bytes each.
BROADCAST_MAX_KEYS = 2_000_000


def keep_preferred(df: DataFrame, key: str | list[str], order_by: list[Column]) -> DataFrame:
    """Keep one row per key: the least by ``order_by`` (ascending; build
    descending terms with negation or ranks). NULL keys form one group.

    ``order_by`` must end with a unique column so the pick is deterministic.
    """
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in df.columns if c not in keys]
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order_by)], F.struct(*others).alias("_row"))
    best = df.groupBy(*keys).agg(F.min(packed).alias("_best"))
    # Keys come from the grouping, so that a join on them needs no further shuffle.
    return best.select(*[F.col(c) if c in keys else F.col(f"_best._row.{c}").alias(c) for c in df.columns])


def missing_keys(left: DataFrame, right: DataFrame, on: str) -> DataFrame:
    """Distinct non-NULL ``on`` values of ``left`` that ``right`` lacks.

    If a count shows those of ``left`` to be few, ``right`` is searched for them
    where it is read, and only the values found are shuffled.
    """
    # Worked out once, inside the generator; a filter on the value itself would do so again.
    right = right.select(F.explode(F.array(on)).alias(on))
    lk = left.select(on).where(F.col(on).isNotNull()).distinct()
    rk = right.select(on).where(F.col(on).isNotNull())
    if lk.count() <= BROADCAST_MAX_KEYS:
        rk = rk.join(F.broadcast(lk), on, "left_semi")
    return lk.join(rk.distinct(), on, "left_anti")


def diff_keys(wanted: DataFrame, actual: DataFrame, on: str) -> DataFrame:
    """Two-way difference of distinct keys: ``action`` 'add' for keys only in
    ``wanted``, 'remove' for keys only in ``actual``. A full outer join of the
    distinct keys, so each side is shuffled once."""
    w = wanted.select(on).distinct().withColumn("_w", F.lit(True))
    a = actual.select(on).distinct().withColumn("_a", F.lit(True))
    both = w.join(a, w[on].eqNullSafe(a[on]), "full_outer").select(
        F.coalesce(w[on], a[on]).alias(on), "_w", "_a"
    )
    return both.where(F.col("_w").isNull() | F.col("_a").isNull()).select(
        on, F.when(F.col("_a").isNull(), F.lit("add")).otherwise(F.lit("remove")).alias("action")
    )


def append_to_schema(target: DataFrame, *sources: DataFrame) -> DataFrame:
    """Append rows to a target's schema: extra source fields are dropped and
    missing ones are NULL; values are cast to the target's types."""
    out = target
    for src in sources:
        cols = []
        for f in target.schema.fields:
            if f.name in src.columns:
                cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
            else:
                cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        out = out.unionByName(src.select(*cols))
    return out


def union_layers(*dfs: DataFrame) -> DataFrame:
    """Stack frames, keeping every column of each (missing ones NULL)."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out


def update_where(df: DataFrame, predicate: Column, transform) -> DataFrame:
    """Rewrite the rows matching ``predicate`` with ``transform`` and leave
    the rest untouched; a NULL predicate counts as false."""
    p = F.coalesce(predicate, F.lit(False))
    changed = transform(df.where(p))
    return df.where(~p).unionByName(changed, allowMissingColumns=True)


def flag_membership(df: DataFrame, key: Column, keys: DataFrame, key_col: str, out: str) -> DataFrame:
    """Add ``out`` = 'yes' when ``key`` is among the distinct ``keys``, else 'no'."""
    distinct = keys.select(F.col(key_col).alias("_k")).where(F.col("_k").isNotNull()).distinct().withColumn("_hit", F.lit(True))
    joined = df.withColumn("_k", key).join(distinct, "_k", "left")
    return joined.withColumn(out, F.when(F.col("_hit"), F.lit("yes")).otherwise(F.lit("no"))).drop("_k", "_hit")


def preview_rows(df: DataFrame, order_by: list[Column | str], n: int = 5, offset: int = 0) -> DataFrame:
    """The first ``n`` rows after ``offset`` in an explicit order."""
    return df.orderBy(*order_by).offset(offset).limit(n) if offset else df.orderBy(*order_by).limit(n)
