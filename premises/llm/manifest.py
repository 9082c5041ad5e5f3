"""A hash tree over a dataset that proves what every document held.

A document's leaf is the digest of its columns. Leaves of one source form a
tree of threes, and the sources' roots form another tree, whose root stands for
the whole dataset. A copy of a document is checked against that root alone: its
leaf is put in the place of the original, which makes a new version of the
tree, and the version's root must be the published one.

Trees are persistent: a version copies the ancestors of its leaf and shares all
other nodes. No task holds a whole tree. Nodes are folded in aligned blocks of
``3 ** LEVELS``; the blocks' roots are the next tier's nodes. A version made in
a block goes on through the tiers above by the siblings on its block's path,
which are the untouched nodes it shares there.
"""

from __future__ import annotations

from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from premises.llm.common import stored

ARITY = 3
LEVELS = 7
BLOCK = ARITY**LEVELS
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
PATH = "before array<string>, after array<string>"
NODE = "tree string, index long, size long, digest string"
STRINGS = pa.list_(pa.string())


class Node(NamedTuple):
    digest: str
    children: tuple[Node, ...] = ()


def parent(children: tuple[Node, ...]) -> Node:
    return Node(sha256("".join(c.digest for c in children).encode()).hexdigest(), children)


def levels_over(size: int, most: int | None = None) -> int:
    """Levels from ``size`` nodes up to one, or ``most`` if there are more."""
    levels = 0
    while size > 1 and levels != most:
        size, levels = -(-size // ARITY), levels + 1
    return levels


def block_root(digests: list[str], levels: int) -> Node:
    nodes = [Node(d) for d in digests]
    for _ in range(levels):
        nodes = [parent(tuple(nodes[i : i + ARITY])) for i in range(0, len(nodes), ARITY)]
    return nodes[0]


def with_leaf(node: Node, place: int, levels: int, digest: str) -> Node:
    """A version with another leaf at a place; all nodes but the leaf's ancestors are shared."""
    if not levels:
        return Node(digest)
    at, place = divmod(place, ARITY ** (levels - 1))
    kept = node.children
    return parent((*kept[:at], with_leaf(kept[at], place, levels - 1, digest), *kept[at + 1 :]))


def siblings(node: Node, place: int, levels: int) -> tuple[list[str], list[str]]:
    """The digests left and right of a leaf's path, joined by level from the leaf up."""
    before, after = [], []
    for level in reversed(range(levels)):
        at, place = divmod(place, ARITY**level)
        before.append("".join(c.digest for c in node.children[:at]))
        after.append("".join(c.digest for c in node.children[at + 1 :]))
        node = node.children[at]
    return before[::-1], after[::-1]


def climb(digest: str, before: list[str], after: list[str]) -> str:
    """The root over a node, given what stands beside its path."""
    for left, right in zip(before, after):
        digest = sha256(f"{left}{digest}{right}".encode()).hexdigest()
    return digest


def leaf_digest(values: list[Column]) -> Column:
    """SHA-256 of the values, each with its length in bytes, NULL as ``-``."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts)), 256)


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Each row's ``index`` in its ``tree`` by ``order``, and the tree's ``size``.

    Rows are sorted over all tasks and counted per task, so a tree may hold any
    share of the rows.
    """
    spread = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    placed = stored(spread.select("*", F.spark_partition_id().alias("task"), F.monotonically_increasing_id().alias("place")), "placed")
    tree = Window.partitionBy("tree")
    runs = placed.groupBy("tree", "task").agg(F.min("place").alias("first"), F.count("*").alias("rows"))
    shifts = runs.select(
        "tree", "task", (F.sum("rows").over(tree.orderBy("task")) - F.col("rows") - F.col("first")).alias("shift"), F.sum("rows").over(tree).alias("size")
    )
    return placed.join(shifts, ["tree", "task"]).select(*rows.columns, (F.col("place") + F.col("shift")).alias("index"), "size")


def _blocks(tier: DataFrame) -> DataFrame:
    return tier.withColumn("block", F.floor(F.col("index") / BLOCK))


def _fold(tier: DataFrame) -> DataFrame:
    """The next tier: the root of every block."""

    def fold(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("index")
        size = rows["size"][0].as_py()
        root = block_root(rows["digest"].to_pylist(), levels_over(size, LEVELS))
        return pa.table({"tree": [key[0].as_py()], "index": [key[1].as_py()], "size": [-(-size // BLOCK)], "digest": [root.digest]})

    return _blocks(tier.select("tree", "index", "size", "digest")).groupBy("tree", "block").applyInArrow(fold, NODE)


def tiers_over(nodes: DataFrame) -> list[DataFrame]:
    """All tiers from the leaves to the roots, one node of ``index`` 0 per tree."""
    tiers = [nodes]
    while (tiers[-1].agg(F.max("size")).first()[0] or 0) > 1:
        tiers.append(stored(_fold(tiers[-1]), "tier"))
    return tiers


def _beside(tier: DataFrame, above: DataFrame) -> DataFrame:
    """What stands beside the path of every node of a tier, given that of every block."""

    def descend(_: tuple[pa.Scalar, ...], rows: pa.Table, path: pa.Table) -> pa.Table:
        rows = rows.sort_by("index")
        levels = levels_over(rows["size"][0].as_py(), LEVELS)
        root = block_root(rows["digest"].to_pylist(), levels)
        upper = path["before"][0].as_py(), path["after"][0].as_py()
        own = [siblings(root, place, levels) for place in range(len(rows))]
        sides = {side: pa.array([o[i] + upper[i] for o in own], STRINGS) for i, side in enumerate(("before", "after"))}
        return pa.table({"tree": rows["tree"], "index": rows["index"], **sides})

    blocks = _blocks(tier.select("tree", "index", "size", "digest")).groupBy("tree", "block")
    return stored(blocks.cogroup(above.groupBy("tree", "index")).applyInArrow(descend, f"tree string, index long, {PATH}"), "beside")


def _beside_blocks(tiers: list[DataFrame], roots: DataFrame) -> DataFrame:
    """What stands beside the path of every block of leaves, given that of every root."""
    for tier in reversed(tiers[1:-1]):
        roots = _beside(tier, roots)
    return roots


def _versions(leaves: DataFrame, above: DataFrame) -> DataFrame:
    """Every leaf with its path, and the root of the version that its changed digest makes."""
    schema = f"doc_id long, leaf string, subroot string, root string, {PATH}, folded_root string"

    def run(_: tuple[pa.Scalar, ...], rows: pa.Table, path: pa.Table) -> pa.Table:
        rows = rows.sort_by("index")
        size = rows["size"][0].as_py()
        levels = levels_over(size, LEVELS)
        base = block_root(rows["digest"].to_pylist(), levels)
        before, after = path["before"][0].as_py(), path["after"][0].as_py()
        rest = levels_over(size) - levels  # the path's part within this tree
        left, right, folded = [], [], []
        for place, (leaf, changed) in enumerate(zip(rows["digest"].to_pylist(), rows["changed"].to_pylist())):
            own = siblings(base, place, levels)
            left.append(own[0] + before)
            right.append(own[1] + after)
            version = with_leaf(base, place, levels, changed or leaf)
            folded.append(climb(version.digest, before, after))
        return pa.table(
            {
                "doc_id": rows["doc_id"],
                "leaf": rows["digest"],
                "subroot": pa.repeat(climb(base.digest, before[:rest], after[:rest]), len(rows)),
                "root": pa.repeat(climb(base.digest, before, after), len(rows)),
                "before": pa.array(left, STRINGS),
                "after": pa.array(right, STRINGS),
                "folded_root": pa.array(folded, pa.string()),
            }
        )

    return _blocks(leaves).groupBy("tree", "block").cogroup(above.groupBy("tree", "index")).applyInArrow(run, schema)


def verified_copy(docs: DataFrame, received: str = "received_text") -> DataFrame:
    """Every document's place in the dataset's hash tree, and whether its received text still belongs there.

    ``docs`` has the columns of ``COLUMNS`` and the text that was received.
    Returns ``doc_id, leaf, subroot, root, before, after, folded_root,
    verified``: ``subroot`` is the root of the document's source, ``before`` and
    ``after`` hold the digests beside the document's path from the leaf up, and
    ``folded_root`` is the root over the received document.

    A NULL source is a source of its own, before all others. Rows that repeat
    an id stand side by side, by their digests; a NULL id comes first. A text
    received as NULL differs from an empty one. An empty table gives no rows.
    """
    own = [F.col(c) for c in COLUMNS]
    changed = F.when(~F.col(received).eqNullSafe(F.col("text")), leaf_digest([*own[:-1], F.col(received)]))
    # A mark before the name keeps NULL apart from '' and first.
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    columns = F.col("doc_id").cast("long").alias("doc_id"), tree.alias("tree"), leaf_digest(own).alias("digest"), changed.alias("changed")
    leaves = stored(numbered(stored(docs.select(*columns), "leaves"), ["doc_id", "digest", "changed"]), "numbered")
    tiers = tiers_over(leaves)

    roots = tiers[-1].select(F.lit("").alias("tree"), F.col("tree").alias("source"), "digest")
    sources = stored(numbered(roots, ["source"]), "sources")
    upper = tiers_over(sources)
    nothing = F.array().cast("array<string>")
    top = upper[-1].select("tree", "index", nothing.alias("before"), nothing.alias("after"))
    beside = _beside(sources, _beside_blocks(upper, top))
    above = sources.join(beside, ["tree", "index"]).select(F.col("source").alias("tree"), F.lit(0).cast("long").alias("index"), "before", "after")
    return _versions(leaves, _beside_blocks(tiers, stored(above, "above"))).withColumn("verified", F.col("folded_root") == F.col("root"))
