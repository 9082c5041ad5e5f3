"""Pack tokenized documents into training sequences of fixed length with little padding.

A document is cut into full sequences and one shorter piece. How the shorter
pieces share sequences is a cutting-stock problem. It is solved on their length
histogram, which has fewer entries than a sequence has tokens however many
documents there are: a linear program chooses how often each pattern of lengths
is used, and a knapsack over the program's prices finds patterns that improve
it (column generation). Patterns are used a whole number of times; what is left
over is packed longest first. Documents are ranked within each length, and a
document's rank gives its sequence and its place there.

Sequences that would still hold much padding are filled by cutting their pieces
once more, and the last tokens go to sequences of a power of two each.
"""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from premises.llm.common import stored

LENGTH = 2048
END_ID = 1
# The program is solved to within one sequence and this share of the fewest possible.
GAP = 1e-4
MOST_PATTERNS_TRIED = 2000
# Tokens of padding from which on a sequence is filled by cutting pieces.
CUT_FROM = 16
# Words whose ids a task keeps at hand.
WORDS_KEPT = 500_000
PIECES = "doc_id long, start long, length int, ids array<int>, ids_crc32 long, doc_tokens long, task int, place long"
PLACES = "length int, first_rank long, last_rank long, skip int, take int, sequence long, per_sequence int, offset int"


class Words(dict):
    """The token ids of words, each with the space before it, as bytes.

    Byte-level BPE never joins what stands before a single space with what
    follows, nor a letter with ASCII punctuation, so words are encoded apart.
    """

    cuts = re.compile(r"(?<=[A-Za-zÀ-ÖØ-öø-ÿ])(?=[!-/:-@\[-`{-~])")
    letters = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")

    def __init__(self, tokenizer: str):
        spec = json.loads(tokenizer)
        split = spec["pre_tokenizer"] or {}
        if spec["normalizer"] or split.get("type") != "ByteLevel" or split["add_prefix_space"] or spec["model"]["type"] != "BPE":
            raise ValueError("the tokenizer must be a byte-level BPE without a normalizer")
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.special = [t["content"] for t in spec["added_tokens"]]
        # How this kind of tokenizer writes bytes: printable ones as themselves, the others from 256 on.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        self.written = dict(zip([*shown, *(b for b in range(256) if b not in shown)], [*shown, *range(256, 512)]))

    def __missing__(self, word: str) -> bytes:
        parts = self.cuts.split(word)
        if len(parts) > 1:
            ids = b"".join([self[p] for p in parts])
        elif self.letters.fullmatch(word):
            tokens = self.tokenizer.model.tokenize(word.encode().decode("latin-1").translate(self.written))
            ids = np.array([t.id for t in tokens], "<u4").tobytes()
        else:
            ids = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        if len(self) < WORDS_KEPT:
            self[word] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        """The ids of a whole text."""
        if any(t in text for t in self.special):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")
        first, *others = re.split(r" (?=\S)", text)
        return np.frombuffer(b"".join([self[first], *map(self.__getitem__, [" " + w for w in others])]), "<u4")


@lru_cache(maxsize=1)
def words_of(tokenizer: str) -> Words:
    return Words(tokenizer)


class Place(NamedTuple):
    """Where the pieces of one length with ranks in a range go.

    ``per_sequence`` of them stand side by side from ``offset`` on. ``skip``
    and ``take`` choose the part of a piece that is cut.
    """

    length: int
    first_rank: int
    last_rank: int
    skip: int
    take: int
    sequence: int
    per_sequence: int
    offset: int


def fullest(counts: np.ndarray, space: int) -> Counter:
    """A pattern of the longest pieces that still fit, from those counted."""
    pattern, left = Counter(), counts[: space + 1].copy()
    while len(fits := np.flatnonzero(left[: space + 1])):
        longest = int(fits[-1])
        times = int(min(left[longest], space // longest))
        pattern[longest] += times
        left[longest] -= times
        space -= times * longest
    return pattern


def best_pattern(prices: np.ndarray, space: int) -> tuple[float, Counter]:
    """The pattern of greatest price (an unbounded knapsack); ``prices[length]`` is 0 where a length is missing."""
    value, last = np.zeros(space + 1), np.zeros(space + 1, int)
    for room in range(1, space + 1):
        values = prices[1 : room + 1] + value[room - 1 :: -1]
        last[room] = best = int(values.argmax()) + 1
        value[room] = values[best - 1]
    pattern, room = Counter(), space
    while room and value[room] > 0:
        if prices[last[room]] > 0:
            pattern[int(last[room])] += 1
        room -= last[room]
    return float(value[space]), pattern


def solve(counts: np.ndarray, space: int) -> list[tuple[Counter, float]]:
    """How often to use which pattern so that every piece is packed, in fractions.

    ``counts[length]`` pieces have each length. The first basis uses up one
    length after the other; each step then brings in the pattern that the
    current prices value most.
    """
    lengths = np.flatnonzero(counts)
    if not len(lengths):
        return []
    row = {int(length): n for n, length in enumerate(lengths)}
    left, patterns, used = counts.astype(float), [], []
    while (left > 0).any():
        pattern = fullest(np.where(left > 0, space, 0), space)
        times = min(left[i] / n for i, n in pattern.items())
        spent = [i for i, n in pattern.items() if left[i] - n * times <= 1e-9 * counts[i]]
        for i, n in pattern.items():
            left[i] = 0 if i in spent else left[i] - n * times
        # Lengths used up together need patterns of their own, used no times so far.
        patterns += [pattern, *(Counter({i: 1}) for i in spent[1:])]
        used += [times, *([0.0] * (len(spent) - 1))]
    basis = np.zeros((len(lengths), len(patterns)))
    for column, pattern in enumerate(patterns):
        for i, n in pattern.items():
            basis[row[i], column] = n
    inverse, used = np.linalg.inv(basis), np.array(used)
    fewest = float((counts * np.arange(len(counts))).sum() / space)
    for _ in range(MOST_PATTERNS_TRIED):
        if used.sum() <= fewest * (1 + GAP) + 1:
            break
        prices = np.zeros(space + 1)
        prices[lengths] = inverse.sum(axis=0)
        value, pattern = best_pattern(np.maximum(prices, 0), space)
        fewest = max(fewest, used.sum() / max(value, 1.0))
        if value <= 1 + 1e-9:
            break
        change = inverse @ np.array([pattern.get(int(i), 0) for i in lengths], float)
        steps = np.divide(used, change, out=np.full(len(used), np.inf), where=change > 1e-9)
        out = int(steps.argmin())
        used = np.maximum(used - steps[out] * change, 0)
        used[out] = steps[out]
        pivot = inverse[out] / change[out]
        inverse -= np.outer(change, pivot)
        inverse[out] = pivot
        patterns[out] = pattern
    return list(zip(patterns, used.tolist()))


def layout(counts: dict[int, int], space: int = LENGTH) -> list[Place]:
    """Places for ``counts[length]`` pieces of every length up to ``space``."""
    left = np.zeros(space + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    shorter = left.copy()
    shorter[space] = 0
    chosen = [(Counter({space: 1}), int(left[space]))]
    for pattern, times in solve(shorter, space):
        # A fraction just short of a whole number is one.
        times = min(int(times + 1e-6), *(int(shorter[i]) // n for i, n in pattern.items()))
        chosen.append((pattern, times))
        for i, n in pattern.items():
            shorter[i] -= n * times
    loose = Counter()
    while shorter.any():
        pattern = fullest(shorter, space)
        for i, n in pattern.items():
            shorter[i] -= n
        if space - sum(i * n for i, n in pattern.items()) < CUT_FROM:
            chosen.append((pattern, 1))
        else:
            loose += pattern

    places, ranks, sequence = [], defaultdict(int), 0
    for pattern, times in chosen:
        offset = 0
        for length, n in pattern.items():
            if times:
                places.append(Place(length, ranks[length], ranks[length] + n * times - 1, 0, length, sequence, n, offset))
            ranks[length] += n * times
            offset += n * length
        sequence += times
    return places + _cut(loose, ranks, sequence, space)


def _cut(loose: Counter, ranks: dict[int, int], sequence: int, space: int) -> list[Place]:
    """Places for pieces laid end to end and cut where a sequence ends."""
    total, places = sum(i * n for i, n in loose.items()), []
    rest = total % space
    sizes = iter([space] * (total // space) + [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1])
    size, offset = next(sizes, 0), 0
    for length in sorted(loose.elements(), reverse=True):
        rank, skip = ranks[length], 0
        ranks[length] += 1
        while skip < length:
            take = min(length - skip, size - offset)
            places.append(Place(length, rank, rank, skip, take, sequence, 1, offset))
            skip, offset = skip + take, offset + take
            if offset == size:
                size, offset, sequence = next(sizes, 0), 0, sequence + 1
    return places


def tokenized(docs: DataFrame, tokenizer_file: str, length: int = LENGTH, end_id: int = END_ID) -> DataFrame:
    """Every document's token ids with ``end_id`` after them, in pieces of at most ``length``.

    ``place`` numbers the pieces of one length in a ``task``.
    """
    tokenizer = Path(tokenizer_file).read_text(encoding="utf-8")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, task, placed = words_of(tokenizer), TaskContext.get().partitionId(), Counter()
        for batch in batches:
            rows, pieces = [], []
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                ids = np.append(words.encode(text or ""), np.uint32(end_id)).astype("<u4")
                for start in range(0, len(ids), length):
                    piece = ids[start : start + length]
                    rows.append((doc_id, start, len(piece), crc32(piece.tobytes()), len(ids), task, placed[len(piece)]))
                    placed[len(piece)] += 1
                    pieces.append(piece)
            if rows:
                ends = np.concatenate(([0], np.cumsum([len(p) for p in pieces])))
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(pieces).astype(np.int32)))
                kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
                columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)]
                yield pa.RecordBatch.from_arrays([*columns[:3], lists, *columns[3:]], [f.split()[0] for f in PIECES.split(", ")])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, PIECES)


def _cut_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces of which a part is taken: its ids and checksum."""
    for batch in batches:
        rows = batch.to_pylist()
        for row in rows:
            row["ids"] = row["ids"][row["skip"] : row["skip"] + row["take"]]
            row["ids_crc32"] = crc32(np.array(row["ids"], "<u4").tobytes())
        yield pa.RecordBatch.from_pylist(rows, schema=batch.schema)


def packed(docs: DataFrame, tokenizer_file: str, length: int = LENGTH, end_id: int = END_ID) -> DataFrame:
    """All documents as pieces of sequences of at most ``length`` tokens.

    One row per piece: ``doc_id, start`` (the document's tokens before it),
    ``length, ids, ids_crc32, doc_tokens, sequence_id, offset`` (its place in
    the sequence). Pieces of a sequence follow each other from offset 0 on.
    Sequences shorter than ``length`` are to be padded, except those of a power
    of two. ``tokenizer_file`` holds a byte-level BPE of the tokenizers library.

    A NULL text counts as empty: its only token is ``end_id``. Rows that repeat
    an id, or have none, are packed each. An empty table gives no rows.
    """
    spark = docs.sparkSession
    pieces = stored(tokenized(docs, tokenizer_file, length, end_id), "pieces")
    tasks = pieces.groupBy("length", "task").count()
    before = F.sum("count").over(Window.partitionBy("length").orderBy("task")) - F.col("count")
    tasks = stored(tasks.select("*", before.alias("before")), "tasks")
    counts = {r["length"]: r["n"] for r in tasks.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    # A few thousand places at most: there are no more patterns than lengths, and few cuts.
    places = spark.createDataFrame(layout(counts, length), PLACES)

    ranked = pieces.join(tasks, ["length", "task"]).withColumn("rank", F.col("before") + F.col("place"))
    put = ranked.join(F.broadcast(places.where("take = length")), "length").where("rank BETWEEN first_rank AND last_rank")
    nth = F.col("rank") - F.col("first_rank")
    whole = put.withColumn("sequence", F.col("sequence") + F.floor(nth / F.col("per_sequence")))
    whole = whole.withColumn("offset", F.col("offset") + nth % F.col("per_sequence") * F.col("length"))
    # Pieces to cut are looked up by task and place, so that no others need to be moved with their ids.
    cuts = places.where("take < length").join(tasks, "length").where("first_rank >= before AND first_rank < before + count")
    cuts = cuts.select("length", "task", (F.col("first_rank") - F.col("before")).alias("place"), "skip", "take", "sequence", "offset")
    cut = pieces.join(F.broadcast(cuts), ["length", "task", "place"])
    columns = [
        "doc_id",
        (F.col("start") + F.col("skip")).alias("start"),
        F.col("take").cast("long").alias("length"),
        "ids",
        "ids_crc32",
        "doc_tokens",
        F.col("sequence").alias("sequence_id"),
        F.col("offset").cast("long").alias("offset"),
    ]
    return whole.select(*columns).unionByName(cut.mapInArrow(_cut_pieces, cut.schema).select(*columns))
