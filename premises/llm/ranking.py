"""Ranked lexical search: the best documents for every query text.

Documents are scored by integer BM25 impacts. They are searched in shards that
fit into memory. A shard keeps an impact list per term, best first, and the
Best Position Algorithm reads the lists of a query's terms in parallel. Every
document met is scored at once by direct access to its other terms, which also
tells its positions in their lists. A list's best position is the end of the
unbroken run of positions seen so far, by either way of access. The impacts
just past the best positions bound the score of every document not seen, a
tighter bound than the last positions read give. Reading stops once the bound
is strictly below the k-th best score, so that ties are settled by id.

Only terms of the queries are indexed. A pass over the corpus serves queries of
about ``PASS_TERMS`` terms; more queries take further passes.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from premises.llm.common import stored

TOP = 10
PASS_TERMS = 1_000_000
SHARD_POSTINGS = 2_000_000
FIRST_READ = 16
# Lower-cases A-Z and turns ASCII characters other than letters and digits into spaces.
TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
FOUND = "item_id long, query int, doc_id long, score long"


def terms_of(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text: runs of ASCII letters, digits and all non-ASCII characters."""
    return text.translate(TERM_BYTES).split()


@dataclass
class Query:
    """A query text: its number, the id of its item, and its terms with their repeats."""

    number: int
    item_id: int | None
    terms: np.ndarray
    repeats: np.ndarray


class Shard:
    """Impact lists of some documents, and where each document stands in them."""

    def __init__(self, ids: np.ndarray, sizes: np.ndarray, terms: np.ndarray, impacts: np.ndarray):
        """``terms`` and ``impacts`` hold the documents' postings one after the other, ``sizes`` of each."""
        self.ids, self.terms, self.impacts = ids, terms, impacts
        self.starts = np.concatenate(([0], np.cumsum(sizes)))
        self.docs = np.repeat(np.arange(len(ids)), sizes)
        self.lists = np.lexsort((-impacts, terms))
        self.places = np.empty(len(terms), np.int64)
        self.places[self.lists] = np.arange(len(terms))
        self.ordered = impacts[self.lists]
        self.list_terms, firsts = np.unique(terms[self.lists], return_index=True)
        self.bounds = np.append(firsts, len(terms))
        # Scratch space of a search: positions and documents seen, and the repeats of the query's terms.
        self.met = np.zeros(len(terms) + 1, bool)
        self.seen = np.zeros(len(ids), bool)

    def _postings(self, docs: np.ndarray) -> np.ndarray:
        """All postings of some documents."""
        sizes = self.starts[docs + 1] - self.starts[docs]
        skipped = np.repeat(self.starts[docs] - np.concatenate(([0], np.cumsum(sizes)[:-1])), sizes)
        return skipped + np.arange(len(skipped))

    def search(self, query: Query, repeats: np.ndarray, best: tuple[np.ndarray, np.ndarray], top: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of the best documents, those of ``best`` included.

        ``repeats`` has a place for every term and is 0 but for the query's.
        """
        at = np.searchsorted(self.list_terms, query.terms)
        held = (at < len(self.list_terms)) & (self.list_terms[np.minimum(at, len(self.list_terms) - 1)] == query.terms)
        position, end, weight = self.bounds[at[held]].copy(), self.bounds[at[held] + 1], query.repeats[held]
        begin, length = position.copy(), FIRST_READ
        while True:
            open_lists = position < end
            bound = int((self.ordered[position[open_lists]] * weight[open_lists]).sum())
            if not open_lists.any() or (len(best[0]) == top and bound < best[0][-1]):
                break
            # Read on in every list from its best position.
            read = np.concatenate([self.lists[p : min(p + length, e)] for p, e in zip(position, end)])
            docs = np.unique(self.docs[read])
            docs = docs[~self.seen[docs]]
            if len(docs):
                self.seen[docs] = True
                postings = self._postings(docs)
                postings = postings[repeats[self.terms[postings]] > 0]
                self.met[self.places[postings]] = True
                of = self.docs[postings]
                firsts = np.flatnonzero(np.diff(of, prepend=-1))
                scores = np.add.reduceat(self.impacts[postings] * repeats[self.terms[postings]], firsts)
                best = better(best, (scores, self.ids[of[firsts]]), top)
            for n, (p, e) in enumerate(zip(position, end)):
                gap = np.flatnonzero(~self.met[p:e][: 2 * length])
                while not len(gap) and p < e:  # the run goes on past what was looked at
                    p = min(p + 2 * length, e)
                    gap = np.flatnonzero(~self.met[p:e][: 2 * length])
                position[n] = p + gap[0] if len(gap) else e
            length *= 2
        self.seen[:] = False
        for b, e in zip(begin, end):
            self.met[b:e] = False
        return best


def better(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], top: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``top`` best of two lists of scores above 0 and ids; ties go to the smaller id."""
    scores, ids = np.concatenate((a[0], b[0])), np.concatenate((a[1], b[1]))
    if len(scores) > 4 * top:  # ids matter only at the top
        keep = scores >= np.partition(scores, -top)[-top]
        scores, ids = scores[keep], ids[keep]
    order = np.lexsort((ids, -scores))[:top]
    order = order[scores[order] > 0]
    return scores[order], ids[order]


def _counted(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Every document with a term: its number of terms, and how often it holds each term of the vocabulary."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number_of = shared.value.get
        for batch in batches:
            ids, sizes, terms, counts = [], [], [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = terms_of(text.as_py() or b"")
                if words:
                    tally = Counter(map(number_of, words))
                    tally.pop(None, None)
                    ids.append(doc_id)
                    sizes.append(len(words))
                    terms.append(list(tally.keys()))
                    counts.append(list(tally.values()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64()))],
                ["doc_id", "n", "terms", "counts"],
            )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(run, "doc_id long, n long, terms array<int>, counts array<long>")


def _search(docs: DataFrame, items: list[tuple[int | None, list[bytes]]], top: int) -> DataFrame:
    """The best documents of each task for every query, in one pass over the corpus."""
    spark = docs.sparkSession
    vocabulary = {term: n for n, term in enumerate(sorted({t for _, words in items for t in words}))}
    counted = stored(_counted(docs, vocabulary), "counted")
    total, words = counted.agg(F.count("*"), F.sum("n")).first()
    weights = np.zeros(len(vocabulary), np.int64)
    for term, df in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * total + 2) / (2 * df + 1)))
    queries = []
    for number, (item_id, text) in enumerate(items):
        tally = Counter(vocabulary[w] for w in text)
        queries.append(Query(number, item_id, np.array(sorted(tally)), np.array([tally[t] for t in sorted(tally)])))
    shared = spark.sparkContext.broadcast((queries, weights))

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Shard]:
        weights, held, size = shared.value[1], [], 0
        for batch in batches:
            lengths = np.array([25 + 75 * n * total // words for n in batch.column(1).to_pylist()], np.int64)
            sizes = batch.column(2).value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
            terms, counts = (batch.column(i).flatten().to_numpy() for i in (2, 3))
            impacts = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * np.repeat(lengths, sizes)))
            held.append((batch.column(0).to_numpy(), sizes, terms, impacts))
            size += len(terms)
            if size >= SHARD_POSTINGS:
                yield Shard(*map(np.concatenate, zip(*held)))
                held, size = [], 0
        if size:
            yield Shard(*map(np.concatenate, zip(*held)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights = shared.value
        none = np.empty(0, np.int64)
        best = [(none, none)] * len(queries)
        repeats = np.zeros(len(weights), np.int64)
        for shard in shards(batches):
            for n, query in enumerate(queries):
                repeats[query.terms] = query.repeats
                best[n] = shard.search(query, repeats, best[n], top)
                repeats[query.terms] = 0
        for query, (scores, ids) in zip(queries, best):
            if len(ids):
                columns = [pa.array([query.item_id] * len(ids), pa.int64()), pa.array([query.number] * len(ids), pa.int32()), pa.array(ids), pa.array(scores)]
                yield pa.RecordBatch.from_arrays(columns, ["item_id", "query", "doc_id", "score"])

    found = counted.where("doc_id IS NOT NULL").mapInArrow(run, FOUND)
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")


def ranked_documents(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` best documents of every item: ``item_id, rank, doc_id, score``.

    ``rank`` counts from 1, equal scores by ascending id; documents without a
    term of the item are never returned. A NULL text has no terms. Documents
    without an id count in the statistics but cannot be returned; one whose
    row repeats is returned for each row. Items with equal id and text are
    answered once, equal ids with different texts each on their own. Without
    documents or items the result is empty.
    """
    spark = docs.sparkSession
    texts = items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).where("text IS NOT NULL").distinct()
    # A term has at least one byte and is followed by another.
    terms = texts.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    passes = math.ceil(terms / 2 / PASS_TERMS)
    results = [spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")]
    for n in range(passes):
        rows = texts.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == n).collect()
        queries = [(item_id, words) for item_id, text in sorted(rows, key=str) if (words := terms_of(text.encode()))]
        if queries:
            results.append(_search(docs, queries, top))
    return reduce(DataFrame.unionByName, results)
