"""Find test items that leaked into training documents.

The test items, not the corpus, are indexed: a BM25 inverted index with block
maxima. Every passage of every document is a query, and block-max WAND
retrieves all items that score above a threshold, skipping those whose bounds
rule them out. A hit counts only if the passage holds both the item's question
and its answer.

An item's score is the share of its own BM25 weight that the passage covers,
so one threshold fits short and long items. Passages are two chunks long and
advance by one chunk, and a chunk is as long as the longest item: some passage
holds any leaked item whole.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"\w+")
K1, B = 1.2, 0.75
THRESHOLD = 0.6
BLOCK_ITEMS = 4
# More than the rounding error of the bounds.
SLACK = 1e-4
# Items in one broadcast index; more are searched index by index.
INDEX_ITEMS = 4000
GRAM = 3
# With fewer words one change can take more than half of a part's word triples.
# Four words from beside it make up for that, and yet are no match on their own
# for an answer of three words or more.
SHORT_PART, BESIDE = 8, 4
LEAST_OVERLAP = 0.5
FOUND = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double, first_word long"


def words_of(text: str) -> list[str]:
    return WORD.findall(text.lower())


def question_and_answer(text: str) -> tuple[list[str], list[str]]:
    """The words up to the last question mark, then the rest.

    If either has no words, the text is cut in the middle. One changed word may
    leave nothing of a short part, so that is judged together with the words of
    the other part beside it.
    """
    head, _, tail = text.rpartition("?")
    question, answer = words_of(head), words_of(tail)
    if not question or not answer:
        every = question + answer
        question, answer = every[: (len(every) + 1) // 2], every[(len(every) + 1) // 2 :]
    beside = answer[:BESIDE] if len(question) < SHORT_PART else [], question[-BESIDE:] if len(answer) < SHORT_PART else []
    return question + beside[0], beside[1] + answer


def overlap(part: list[str], passage: set[tuple[str, ...]], words: set[str]) -> float:
    """Share of a part's word triples, or words if it has fewer than three, found in a passage."""
    grams = set(zip(*(part[i:] for i in range(GRAM))))
    if not grams:
        return len(words.intersection(part)) / len(set(part)) if part else 1.0
    return len(grams & passage) / len(grams)


class ItemIndex:
    """BM25 postings of the items with an upper bound per term and block of items."""

    def __init__(self, items: list[tuple[int, str]], frequencies: dict[str, int], total: int, mean_words: float):
        texts = sorted(((i, t, words_of(t)) for i, t in items), key=lambda x: (len(x[2]), x[0]))
        self.ids = [i for i, _, _ in texts]
        self.parts = [question_and_answer(t) for _, t, _ in texts]
        self.chunk = max(len(w) for _, _, w in texts)
        self.terms: dict[str, int] = {}
        self.postings: list[tuple[list[int], list[float]]] = []
        for place, (_, _, words) in enumerate(texts):
            scale = K1 * (1 - B + B * len(words) / mean_words)
            weights = {
                w: math.log(1 + (total - frequencies[w] + 0.5) / (frequencies[w] + 0.5)) * n * (K1 + 1) / (n + scale) for w, n in Counter(words).items()
            }
            whole = sum(weights.values())
            for word, weight in weights.items():
                if word not in self.terms:
                    self.terms[word] = len(self.postings)
                    self.postings.append(([], []))
                places, shares = self.postings[self.terms[word]]
                places.append(place)
                shares.append(weight / whole)
        self.bounds = np.zeros((len(self.postings), math.ceil(len(texts) / BLOCK_ITEMS)), np.float32)
        for term, (places, shares) in enumerate(self.postings):
            np.maximum.at(self.bounds[term], np.array(places) // BLOCK_ITEMS, np.array(shares, np.float32))

    def retrieve(self, terms: list[int], threshold: float) -> list[tuple[int, float]]:
        """Every item at or above the threshold, by block-max WAND over the terms' postings."""
        found, end = [], len(self.ids)
        most = {t: float(self.bounds[t].max()) for t in terms}
        cursors = [[self.postings[t][0][0], 0, t] for t in terms]  # item, place in the postings, term

        def advance(cursor: list, item: int) -> None:
            places = self.postings[cursor[2]][0]
            cursor[1] = bisect_left(places, item, cursor[1])
            cursor[0] = places[cursor[1]] if cursor[1] < len(places) else end

        while True:
            cursors.sort()
            reach, pivot = 0.0, None
            for n, (item, _, term) in enumerate(cursors):
                if item == end:
                    break
                reach += most[term]
                if reach >= threshold - SLACK:
                    pivot = item
                    break
            if pivot is None:
                return found
            while n + 1 < len(cursors) and cursors[n + 1][0] == pivot:
                n += 1
            block = pivot // BLOCK_ITEMS
            if sum(self.bounds[c[2], block] for c in cursors[: n + 1]) < threshold - SLACK:
                # Nothing in this block before the next cursor can reach it.
                following = cursors[n + 1][0] if n + 1 < len(cursors) else end
                target = max(pivot + 1, min((block + 1) * BLOCK_ITEMS, following))
            else:
                if cursors[0][0] == pivot:
                    score = sum(self.postings[t][1][at] for _, at, t in cursors[: n + 1])
                    if score >= threshold:
                        found.append((pivot, score))
                    target = pivot + 1
                else:
                    target = pivot
            for cursor in cursors[: n + 1]:
                if cursor[0] < target:
                    advance(cursor, target)

    def search(self, text: str, threshold: float = THRESHOLD) -> list[tuple[int, float, float, float, int]]:
        """Leaked items of a document: id, score, question and answer overlap, first word of the passage."""
        words = words_of(text)
        numbers = np.fromiter(map(self.terms.get, words, repeat(-1)), np.int64, len(words))
        known = np.nonzero(numbers >= 0)[0]
        if not len(known):
            return []
        # Upper bounds of all passages at once: most need no cursor at all. A word
        # in both of a passage's chunks counts twice here, and once further down.
        width = len(self.postings)
        pairs = np.unique(known // self.chunk * width + numbers[known])
        chunks, starts = np.unique(pairs // width, return_index=True)
        reach = np.zeros((len(words) // self.chunk + 2, self.bounds.shape[1]), np.float32)
        reach[chunks] = np.add.reduceat(self.bounds[pairs % width], starts, axis=0)
        best: dict[int, tuple] = {}
        for chunk in np.nonzero((reach[:-1] + reach[1:]).max(axis=1) >= threshold - SLACK)[0]:
            first = int(chunk) * self.chunk
            passage = words[first : first + 2 * self.chunk]
            terms = np.unique(numbers[first : first + 2 * self.chunk])
            terms = terms[terms >= 0]
            if self.bounds[terms].sum(axis=0).max() < threshold - SLACK:
                continue
            hits = self.retrieve(terms.tolist(), threshold)
            if not hits:
                continue
            grams, single = set(zip(*(passage[i:] for i in range(GRAM)))), set(passage)
            for item, score in hits:
                asked, answered = (overlap(part, grams, single) for part in self.parts[item])
                if min(asked, answered) >= LEAST_OVERLAP and (item not in best or score > best[item][1]):
                    best[item] = (self.ids[item], score, asked, answered, first)
        return [best[i] for i in sorted(best)]


def _indexes(items: DataFrame) -> Iterator[ItemIndex]:
    """The items' indexes, one after the other, with word statistics of all items."""

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [words_of(t.as_py()) for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array([sorted(set(w)) for w in words], pa.list_(pa.string())), pa.array([len(w) for w in words], pa.int64())], ["words", "n"])

    usable = items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).where("item_id IS NOT NULL AND text IS NOT NULL").distinct()
    counted = usable.select("text").mapInArrow(tokens, "words array<string>, n long").where("n > 0")
    total, mean = counted.agg(F.count("*"), F.avg("n")).first()
    if not total:
        return
    shards = math.ceil(total / INDEX_ITEMS)
    frequencies = counted.select(F.explode("words").alias("word")).groupBy("word").count()
    for shard in range(shards):
        part = usable.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(shards)) == shard)
        rows = [(r["item_id"], r["text"]) for r in part.collect() if WORD.search(r["text"])]
        if rows:
            own = part.select("text").mapInArrow(tokens, "words array<string>, n long").select(F.explode("words").alias("word")).distinct()
            yield ItemIndex(rows, {r["word"]: r["count"] for r in frequencies.join(own, "word").collect()}, total, mean)


def leaked_items(docs: DataFrame, items: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row per document and leaked item, with the best passage's figures.

    Every word of every document is searched. Documents and items with a NULL
    or wordless text match nothing; rows that repeat an id are searched each.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where("text IS NOT NULL")
    result = spark.createDataFrame([], FOUND)
    for index in _indexes(items):
        shared = spark.sparkContext.broadcast(index)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            names = [f.split()[0] for f in FOUND.split(", ")]
            kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64(), pa.int64()]
            for batch in batches:
                rows = [(d.as_py(), *hit) for d, t in zip(*batch.columns) for hit in shared.value.search(t.as_py(), threshold)]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

        result = result.unionByName(texts.mapInArrow(run, FOUND))
    return result


def without_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no test item, each row judged by its own text."""

    def holds_none(shared: Broadcast[ItemIndex]) -> Column:
        @F.pandas_udf("boolean")
        def clean(texts: pd.Series) -> pd.Series:
            return pd.Series([not shared.value.search(t or "") for t in texts], dtype=bool)

        return clean(F.col("text").cast("string"))

    for index in _indexes(items):
        docs = docs.where(holds_none(docs.sparkSession.sparkContext.broadcast(index)))
    return docs
