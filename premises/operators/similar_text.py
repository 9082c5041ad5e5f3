"""Nearest text by edit distance, as a search of listed texts that share endings.

Listed texts are sorted from their last character and dealt into groups, so
that the houses of one street stand together. A search for texts within some
edits walks a group's texts from the end, character by character, for many
asked texts at once. What texts have in common is compared once, and an ending
that already needs too many edits is left with all texts that carry it. Texts
that have nothing near are searched again, with more edits allowed.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from premises.operators.spatial_join import sized_broadcast
from premises.session import shared_dir

# Edits allowed in the first search; every later one allows half as many again and one more.
FIRST_EDITS = 2
# Listed texts in a group, as a power of two, and asked texts searched for together.
GROUP_BITS = 13
BLOCK = 5_000
# Table cells that a search works on at a time.
CELLS = 4_000_000


def _levels(texts: list[str]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """The tree of common beginnings of sorted texts, by depth.

    A depth has its nodes' last characters, where each node's texts that end
    there start in the list of all that do, that list, and where each node's
    children start in the next depth.
    """
    sizes = np.array([len(t) for t in texts])
    at = np.cumsum(sizes) - sizes
    codes = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    rows, starts, chars = np.arange(len(texts)), np.zeros(1, int), np.zeros(1, np.uint32)
    joined = np.arange(len(texts)) > 0  # begins like the text before
    levels = []
    for depth in range(sizes.max() + 1):
        ends = rows[sizes[rows] == depth]
        rows = rows[sizes[rows] > depth]
        here = codes[at[rows] + depth]
        same = np.zeros(len(rows), bool)
        same[1:] = joined[rows[1:]] & (rows[1:] == rows[:-1] + 1) & (here[1:] == here[:-1])
        joined[rows] = same
        bounds = np.append(starts, len(texts))
        below = rows[~same]
        levels.append((chars, np.searchsorted(ends, bounds), ends, np.searchsorted(below, bounds)))
        starts, chars = below, here[~same]
    return levels


def _spread(first: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every item of the nodes: the place of its node in ``nodes``, and the item."""
    counts = first[nodes + 1] - first[nodes]
    place = np.repeat(np.arange(len(nodes)), counts)
    return place, np.arange(len(place)) + np.repeat(first[nodes] - np.cumsum(counts) + counts, counts)


def closest(asked: list[str], listed: list[str], most: int) -> list[tuple[int, int, int]]:
    """``(place in asked, place in listed, edits)`` of the listed texts nearest to each asked one, if within ``most`` edits.

    Any order of ``listed`` will do; sorted texts are searched fastest.
    """
    levels = _levels(listed)
    sizes, wide = np.array([len(t) for t in asked]), 2 * most + 1
    # Row i + most holds character i of every asked text; no listed character equals the filling.
    letters = np.full((sizes.max() + 3 * most + 2, len(asked)), 0xFFFFFFFF, np.uint32)
    for i, t in enumerate(asked):
        letters[most : most + len(t), i] = np.frombuffer(t.encode("utf-32-le"), np.uint32)
    best, found = np.full(len(asked), most), []
    # Row b of the edits is for the first depth + b - most characters of the asked text.
    edits = np.repeat(np.maximum(np.arange(-most, most + 1), 0)[:, None], len(asked), 1).astype(np.int16)
    edits[:most] = most + 1
    waiting = [(0, np.zeros(len(asked), int), np.arange(len(asked)), edits)]
    while waiting:
        depth, nodes, who, edits = waiting.pop()
        _, first_end, ends, first_child = levels[depth]
        place, item = _spread(first_end, nodes)
        row = sizes[who[place]] - depth + most
        fits = (row >= 0) & (row < wide)
        place, item, row = place[fits], item[fits], row[fits]
        needed = edits[row, place]
        near = needed <= best[who[place]]
        np.minimum.at(best, who[place[near]], needed[near])
        found.append(np.stack([who[place[near]], ends[item[near]], needed[near]]))

        if (first_child[nodes + 1] - first_child[nodes]).sum() * wide > CELLS and len(nodes) > 1:
            half = len(nodes) // 2
            waiting += [(depth, nodes[s], who[s], edits[:, s]) for s in (slice(half), slice(half, None))]
            found.pop()  # each half finds its own again
            continue
        place, nodes = _spread(first_child, nodes)
        if not len(nodes):
            continue
        who, before = who[place], edits.take(place, 1)
        edits = before + (letters[depth : depth + wide].take(who, 1) != levels[depth + 1][0][nodes])
        np.minimum(edits[:-1], before[1:] + 1, out=edits[:-1])
        for b in range(1, wide):
            np.minimum(edits[b], edits[b - 1] + 1, out=edits[b])
        open_ = np.flatnonzero((edits.min(0) <= best[who]) & (depth + 1 - sizes[who] <= best[who]))
        if len(open_):
            waiting.append((depth + 1, nodes[open_], who[open_], edits.take(open_, 1)))
    who, row, needed = np.concatenate(found, 1)
    return [tuple(p) for p in np.stack([who, row, needed], 1)[needed == best[who]].tolist()]


def _grouped(listed: DataFrame, columns: list[str]) -> DataFrame:
    """``texts, rows``: the listed texts from their ends and their columns, neighbours together."""
    # A number of its own keeps small groups from being put into one task: searching them takes long.
    groups = max(1, listed.count() >> GROUP_BITS)
    ordered = listed.withColumn("ending", F.reverse("listed_text")).repartitionByRange(min(groups, 2000), "ending").sortWithinPartitions("ending")
    dealt = ordered.withColumn("group", F.shiftright(F.monotonically_increasing_id(), GROUP_BITS))
    rows = F.sort_array(F.collect_list(F.struct("ending", *columns))).alias("rows")
    return dealt.repartition(min(groups, 2000), "group").groupBy("group").agg(rows).select("rows.ending", "rows")


def nearest_text(asked: DataFrame, listed: DataFrame, text: str, prefer: Column) -> DataFrame:
    """The listed row whose text needs the fewest edits, for every text in ``asked.asked``.

    Letter case does not count. Ties go to rows for which ``prefer`` (over the
    columns ``asked`` and those of ``listed``) is true, then to the first text in
    code-point order. ``asked`` must hold distinct texts; NULL ones on either
    side take no part. Returns ``asked, edits`` and the columns of ``listed``,
    which are NULL if nothing is listed.
    """
    shared_dir(asked.sparkSession)
    columns = [text, *(c for c in listed.columns if c != text)]
    asked = asked.checkpoint()
    waiting = asked.where("asked is not null").select("asked", F.reverse(F.upper("asked")).alias("sought"))
    listed = listed.where(F.col(text).isNotNull()).withColumn("listed_text", F.upper(text)).checkpoint()
    groups = _grouped(listed, columns).checkpoint()
    search = F.udf(lambda *texts_and_most: closest(*texts_and_most), "array<struct<a: int, l: int, edits: long>>")
    best = F.min(F.struct("edits", F.when(prefer, 0).otherwise(1).alias("other"), *columns)).alias("best")
    near = None
    most, left = FIRST_EDITS, 0 if groups.isEmpty() else waiting.count()
    while left:
        block = F.pmod(F.xxhash64("asked"), F.lit(-(-left // BLOCK)))
        blocks = waiting.groupBy(block.alias("block")).agg(F.collect_list(F.struct("asked", "sought")).alias("wanted"))
        pairs = groups.crossJoin(sized_broadcast(blocks.checkpoint(), 200)).withColumn("hits", search("wanted.sought", "ending", F.lit(most)))
        hit = F.transform("hits", lambda h: F.struct(F.col("wanted")[h["a"]]["asked"].alias("asked"), h["edits"].alias("edits"), F.col("rows")[h["l"]].alias("row")))
        found = pairs.select(F.explode(hit).alias("hit")).select("hit.asked", "hit.edits", *[f"hit.row.{c}" for c in columns])
        found = found.groupBy("asked").agg(best).checkpoint()
        near = found if near is None else near.unionByName(found)
        waiting = waiting.join(found, "asked", "left_anti").checkpoint()
        most, left = most * 3 // 2 + 1, waiting.count()
    if near is None:
        return asked.select("asked", F.lit(None).cast("long").alias("edits"), *[F.lit(None).cast(listed.schema[c].dataType).alias(c) for c in columns])
    return asked.join(near, "asked", "left").select("asked", "best.edits", *[f"best.{c}" for c in columns])
