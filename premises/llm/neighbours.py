"""Approximate nearest neighbours by inner product, with a hierarchical k-means tree.

The tree is fitted to a bounded sample, and every vector is filed in a leaf.
A query walks the tree best bin first: a priority queue holds the branches
seen so far, and the one whose centre has the largest inner product with the
query opens next. How many leaves a query visits is calibrated: visits widen
until the leaves seen hold the wanted share of the true neighbours of test
queries, which are searched by brute force over all vectors.

Equal vectors are searched once. Neighbouring leaves stand on one shelf of
bounded size, and a query takes only its best rows from each shelf, however
many leaves it visits there. A leaf too large for a shelf is cut into chunks.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from premises.llm.common import stored, thinned

FITTED_VECTORS = 50_000
TEST_QUERIES = 200
RECALL = 0.97
BRANCHES = 8
LEAF_ROWS = 200
SHELF_ROWS = 8192
VISITS_AT_ONCE = 8192


def _centres(points: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 12) -> np.ndarray:
    """Plain k-means."""
    centres = points[rng.choice(len(points), k, replace=False)]
    for _ in range(rounds):
        nearest = np.argmin((centres**2).sum(1) - 2 * points @ centres.T, axis=1)
        centres = np.array([points[nearest == i].mean(0) if (nearest == i).any() else c for i, c in enumerate(centres)])
    return centres


class Tree:
    """Nested k-means: each inner node splits its points among up to BRANCHES children."""

    def __init__(self, points: np.ndarray, leaf_points: int, seed: int = 1):
        self.centres: list[np.ndarray | None] = []
        self.children: list[list[int]] = []
        self.leaf_points, self.rng = max(1, leaf_points), np.random.default_rng(seed)
        self._grow(points.astype(np.float64))

    def _grow(self, points: np.ndarray) -> int:
        node = len(self.children)
        self.children.append([])
        self.centres.append(None)
        if len(points) > self.leaf_points:
            centres = _centres(points, min(BRANCHES, len(points)), self.rng)
            nearest = np.argmin((centres**2).sum(1) - 2 * points @ centres.T, axis=1)
            used = np.unique(nearest)
            if len(used) > 1:
                self.centres[node] = centres[used]
                self.children[node] = [self._grow(points[nearest == i]) for i in used]
        return node

    @property
    def leaves(self) -> int:
        return sum(not c for c in self.children)

    def file(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf each vector belongs to: the nearest centre at every level."""
        result = np.zeros(len(vectors), np.int64)
        waiting = [(0, np.arange(len(vectors)))]
        while waiting:
            node, rows = waiting.pop()
            if not self.children[node] or not len(rows):
                result[rows] = node
                continue
            centres = self.centres[node]
            nearest = np.argmin((centres**2).sum(1) - 2 * vectors[rows] @ centres.T, axis=1)
            waiting += [(child, rows[nearest == i]) for i, child in enumerate(self.children[node])]
        return result

    def walk(self, query: np.ndarray) -> Iterator[int]:
        """Leaves, best bin first."""
        queue = [(-math.inf, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if not self.children[node]:
                yield node
                continue
            for score, child in zip(self.centres[node] @ query, self.children[node]):
                heapq.heappush(queue, (-float(score), child))


def shelves(sizes: dict[int, int], nodes: int) -> np.ndarray:
    """Shelf and number of chunks of every tree node; 0 chunks for those that hold no vector.

    Leaves are numbered in tree order, so neighbours share a shelf of up to
    SHELF_ROWS vectors. A larger leaf has one for itself, in chunks.
    """
    places = np.zeros((nodes, 2), np.int64)
    shelf = held = 0
    for leaf in sorted(sizes):
        if held and held + sizes[leaf] > SHELF_ROWS:
            shelf, held = shelf + 1, 0
        places[leaf] = shelf, math.ceil(sizes[leaf] / SHELF_ROWS)
        held += sizes[leaf]
    return places


def best_rows(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k largest scores, ties to the smaller id, largest first."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        places = np.nonzero(scores >= least)[0]
    else:
        places = np.arange(len(scores))
    return places[np.lexsort((ids[places], -scores[places]))][:k]


def _matrix(column: pa.Array | pd.Series) -> np.ndarray:
    values = column.to_numpy(zero_copy_only=False) if isinstance(column, pa.Array) else column.to_numpy()
    return np.stack(values).astype(np.float64)


def usable(embedding: Column) -> Column:
    """Whether a vector can be searched: no NULL or non-finite component, not zero."""
    return F.coalesce(
        F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(embedding, lambda x: x != 0), F.lit(False)
    )


def _brute_force(points: DataFrame, queries: np.ndarray, k: int) -> list:
    """The true k nearest of a bounded set of queries, searched over all points in blocks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            scores, ids = queries @ _matrix(batch.column(1)).T, batch.column(0).to_numpy()
            found = [(q, int(ids[i]), float(row[i])) for q, row in enumerate(scores) for i in best_rows(row, ids, k)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], ["q", "key", "score"])

    near = points.select("key", "embedding").mapInArrow(run, "q long, key long, score double")
    order = Window.partitionBy("q").orderBy(F.desc("score"), "key")
    best = near.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)
    return best.join(points, "key").select("q", "embedding").collect()


def leaves_to_visit(tree: Tree, points: DataFrame, queries: np.ndarray, k: int, recall: float) -> int:
    """The fewest leaves that hold the wanted share of the test queries' true neighbours."""
    order = [{leaf: place for place, leaf in enumerate(tree.walk(q), 1)} for q in queries]
    near = _brute_force(points, queries, k)
    if not near:
        return tree.leaves
    filed = tree.file(np.array([r["embedding"] for r in near], np.float64))
    needed = sorted(order[r["q"]][leaf] for r, leaf in zip(near, filed))
    return needed[min(len(needed) - 1, math.ceil(recall * len(needed)) - 1)]


def nearest(
    vectors: DataFrame, is_query: Column, k: int = 20, recall: float = RECALL, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """For every query row, its ``k`` nearest other rows: ``query_id, rank, vec_id, score``.

    The score is the inner product in double precision, ties go to the smaller
    id. Unusable vectors, and those of another length than most, take no part.
    A row never finds its own id. Fewer rows than ``k`` give all of them; an
    empty table gives an empty result.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("embedding"), is_query.alias("asks"))
    rows = rows.where(F.col("id").isNotNull() & usable(F.col("embedding")))
    common = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if common is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("embedding") == common["n"])

    # Of equal vectors only the k+1 smallest ids can be among anyone's k nearest.
    alike = Window.partitionBy("embedding").orderBy("id")
    firsts = rows.select("id", "embedding").withColumn("place", F.row_number().over(alike)).where(F.col("place") <= k + 1)
    points = firsts.groupBy("embedding").agg(F.min("id").alias("key"), F.sort_array(F.collect_list("id")).alias("ids"))
    points = stored(points.select("key", "ids", "embedding"), "vectors")
    askers = stored(rows.where("asks").select("id", "embedding").join(points.select("key", "embedding"), "embedding").select("id", "key"), "askers")
    asked = points.join(askers.select("key").distinct(), "key", "left_semi").select("key", "embedding")

    total = points.count()
    sample = np.array([r[0] for r in thinned(points, F.col("key"), FITTED_VECTORS).select("embedding").collect()], np.float64)
    tree = Tree(sample, math.ceil(LEAF_ROWS * len(sample) / total))
    tests = np.array([r[0] for r in thinned(asked, F.col("key"), TEST_QUERIES).select("embedding").collect()], np.float64)
    visits = leaves_to_visit(tree, points, tests, k, recall) if len(tests) else 1
    shared = spark.sparkContext.broadcast(tree)

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(shared.value.file(_matrix(batch.column(1)))), batch.column(1)], ["key", "leaf", "embedding"])

    filed = stored(points.select("key", "embedding").mapInArrow(file, "key long, leaf long, embedding array<double>"), "leaves")
    places = shelves({r["leaf"]: r["count"] for r in filed.groupBy("leaf").count().collect()}, len(tree.children))

    def shelve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, (shelf, chunks) = batch.column(0).to_numpy().astype(np.uint64), places[batch.column(1).to_numpy()].T
            chunk = (keys * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)).astype(np.int64) % np.maximum(chunks, 1)
            yield pa.RecordBatch.from_arrays([pa.array(shelf), pa.array(chunk), *batch.columns], ["shelf", "chunk", "key", "leaf", "embedding"])

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, at = [], []
            for row, (key, query) in enumerate(zip(batch.column(0).to_pylist(), _matrix(batch.column(1)) if batch.num_rows else ())):
                near: dict[tuple[int, int], list[int]] = {}
                for _, leaf in zip(range(visits), shared.value.walk(query)):
                    near.setdefault(tuple(places[leaf].tolist()), []).append(leaf)
                found = [(key, shelf, chunk, leaves) for (shelf, chunks), leaves in near.items() for chunk in range(chunks)]
                rows += found
                at += [row] * len(found)
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64())]
            columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([*columns, batch.column(1).take(pa.array(at, pa.int64()))], ["query", "shelf", "chunk", "leaves", "embedding"])

    used = int(places[:, 0].max()) + 1
    splits = max(1, math.ceil(asked.count() * min(visits, used) / used / VISITS_AT_ONCE))
    parts = filed.mapInArrow(shelve, "shelf long, chunk long, key long, leaf long, embedding array<double>")
    parts = parts.withColumn("split", F.explode(F.sequence(F.lit(0), F.lit(splits - 1))))
    visitors = asked.mapInArrow(visit, "query long, shelf long, chunk long, leaves array<long>, embedding array<double>").withColumn(
        "split", F.pmod(F.xxhash64("query"), F.lit(splits)).cast("int")
    )

    def search(part: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if not len(part) or not len(queries):
            return pd.DataFrame({"query": np.array([], np.int64), "key": np.array([], np.int64), "score": np.array([], float)})
        part = part.sort_values("leaf")
        ids, points = part["key"].to_numpy(), _matrix(part["embedding"])
        leaves, starts = np.unique(part["leaf"].to_numpy(), return_index=True)
        ends = np.append(starts[1:], len(ids))
        keys, near, best_scores = [], [], []
        for low in range(0, len(queries), 256):
            block = queries.iloc[low : low + 256]
            vectors = _matrix(block["embedding"])
            visited = np.array([np.isin(leaves, own) for own in block["leaves"]])
            scores = np.full((len(block), len(ids)), -np.inf)
            for leaf, (start, end) in enumerate(zip(starts, ends)):
                who = np.nonzero(visited[:, leaf])[0]
                scores[who, start:end] = vectors[who] @ points[start:end].T
            for query, row in zip(block["query"], scores):
                best = best_rows(row, ids, k + 1)
                best = best[row[best] > -np.inf]  # the rest lie in leaves the query does not visit
                keys.append(np.full(len(best), query)), near.append(ids[best]), best_scores.append(row[best])
        return pd.DataFrame({"query": np.concatenate(keys), "key": np.concatenate(near), "score": np.concatenate(best_scores)})

    by = ["shelf", "chunk", "split"]
    found = parts.groupBy(*by).cogroup(visitors.groupBy(*by)).applyInPandas(search, "query long, key long, score double")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "key")
    best = found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1)
    each = best.join(points.select("key", "ids"), "key").select("query", "score", F.explode("ids").alias("vec_id"))
    ranked = each.withColumn("place", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))).where(F.col("place") <= k + 1)
    lists = ranked.groupBy("query").agg(F.sort_array(F.collect_list(F.struct("place", "vec_id", "score"))).alias("near"))
    answers = askers.join(lists, askers["key"] == lists["query"]).select("id", "near")
    others = answers.select(F.col("id").alias("query_id"), F.posexplode(F.slice(F.filter("near", lambda n: n["vec_id"] != F.col("id")), 1, k)).alias("rank", "near"))
    return others.select("query_id", (F.col("rank") + 1).alias("rank"), "near.vec_id", "near.score")
