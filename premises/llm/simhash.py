"""Near-duplicate documents by 64-bit similarity fingerprints.

A document's fingerprint is Charikar's SimHash of its word shingles; two
documents are linked when few fingerprint bits differ. Links are found with
an inverted index over the eight fingerprint bytes and count filtering: if at
most two bits differ, at most two bytes do, so a linked pair shares at least
six positional bytes. A list per single byte value would hold 1/256 of the
corpus, so a posting joins four positions. The six ways to choose two of the
four byte pairs hit every choice of six matching positions, so no pair
escapes. Each pair met in a posting has its shared positional bytes tallied,
is kept from six on, and is then verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, count, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from premises.llm.common import stored
from premises.operators.components import connected_components

SEED = 42
MAX_BITS = 2
# Byte pairs of the fingerprint joined into one posting key.
KEY_PARTS = tuple(combinations(range(4), 2))
# From this many fingerprints on, a posting links through midpoints, which
# cost 33 rows a fingerprint, instead of through pairs.
CROWDED = 64
CHUNK = 1 << 16


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """SimHash of the text's word shingles, repeats counted; 0 without words.

    A-Z is lower-cased, words are runs of anything but ASCII white space. A
    text of fewer words than a shingle counts as one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    grams = map(b" ".join, zip(*(islice(words, i, None) for i in range(shingle)))) if len(words) >= shingle else iter([b" ".join(words)])
    hashes = map(partial(xxhash.xxh64_intdigest, seed=SEED), grams)
    ones = np.zeros(64, np.int64)
    for start in range(0, n, CHUNK):
        part = np.fromiter(islice(hashes, CHUNK), np.uint64, min(CHUNK, n - start))
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n, bitorder="little").tobytes(), "little", signed=True)


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``print`` (a signed 64-bit fingerprint) of every row; a NULL text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py() or b"", shingle) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], ["doc_id", "print"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(run, "doc_id long, print long")


def _part(value: Column, i: int) -> Column:
    """The i-th pair of bytes as a number."""
    return F.shiftrightunsigned(value, 16 * i).bitwiseAND(0xFFFF)


def _postings(prints: DataFrame) -> DataFrame:
    """One row per fingerprint and index key."""
    keys = [
        F.struct(F.lit(k).alias("part"), (F.shiftleft(_part(F.col("print"), i), 16) + _part(F.col("print"), j)).alias("bytes"))
        for k, (i, j) in enumerate(KEY_PARTS)
    ]
    return prints.select("print", F.explode(F.array(*keys)).alias("key")).select("print", "key.part", "key.bytes")


def shared_bytes(a: Column, b: Column) -> Column:
    """In how many of the eight positions two fingerprints hold the same byte."""
    return sum(
        F.when(F.shiftrightunsigned(a.bitwiseXOR(b), 8 * i).bitwiseAND(0xFF) == 0, 1).otherwise(0) for i in range(8)
    )


def _pair_links(postings: DataFrame, max_bits: int) -> DataFrame:
    """Links of uncrowded postings: tally the shared bytes of each pair, filter, verify."""
    other = postings.withColumnRenamed("print", "other")
    pairs = postings.join(other, ["part", "bytes"]).where(F.col("print") < F.col("other"))
    tally = shared_bytes(F.col("print"), F.col("other"))
    differing = F.bit_count(F.col("print").bitwiseXOR(F.col("other")))
    return pairs.where(tally >= 8 - max_bits).where(differing <= max_bits).select(F.col("print").alias("src"), F.col("other").alias("dst"))


def _midpoint_links(postings: DataFrame) -> DataFrame:
    """Links of crowded postings, exact and linear in their length.

    Two fingerprints at most two bits apart have a common midpoint: a value at
    most one bit from either. Each fingerprint names itself and its one-bit
    neighbours outside the shared bytes; all that name one value are at most
    two bits apart, and they are at most 33, so a group is linked as a star.
    """
    free = {k: [16 * p + b for p in range(4) if p not in parts for b in range(16)] for k, parts in enumerate(KEY_PARTS)}
    masks = F.array(*(F.array(F.lit(0).cast("long"), *(F.lit((1 << b) - (1 << 64 if b == 63 else 0)).cast("long") for b in bits)) for bits in free.values()))
    named = postings.select("part", "print", F.explode(masks[F.col("part")]).alias("mask"))
    groups = named.groupBy("part", F.col("print").bitwiseXOR(F.col("mask")).alias("mid")).agg(F.collect_set("print").alias("near")).where(F.size("near") > 1)
    return groups.select(F.array_min("near").alias("src"), F.explode("near").alias("dst")).where("src < dst")


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, max_bits: int = MAX_BITS
) -> DataFrame:
    """Every row's fingerprint and group: ``doc_id, print, component_id``.

    Groups are connected components of the links; ``component_id`` is the
    smallest id reachable. Equal fingerprints are linked first, so only
    distinct ones enter the index. Rows without words share fingerprint 0.
    A row without an id joins its group but never names it. An empty table
    gives an empty result. ``max_bits`` may be 0 to 2.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError("max_bits must be 0, 1 or 2")
    prints = stored(fingerprints(docs, id_col, text_col, shingle), "prints")
    firsts = prints.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    postings = _postings(firsts)
    lengths = postings.groupBy("part", "bytes").count().where("count > 1")
    met = stored(postings.join(lengths, ["part", "bytes"]), "postings")
    links = _pair_links(met.where(F.col("count") < CROWDED).drop("count"), max_bits)
    crowded = _midpoint_links(met.where(F.col("count") >= CROWDED).drop("count"))
    if max_bits < MAX_BITS:  # a star may link by two bits: with fewer, check the pairs themselves
        crowded = _pair_links(met.where(F.col("count") >= CROWDED).drop("count"), max_bits)
    groups = connected_components(met.select(F.col("print").alias("node")), links.unionByName(crowded))
    labelled = firsts.join(groups.withColumnRenamed("node", "print"), "print")
    ids = labelled.groupBy("component").agg(F.min("first_id").alias("least"))
    linked = labelled.join(ids, "component").select("print", "least")
    named = firsts.join(linked, "print", "left").select("print", F.coalesce("least", "first_id").alias("component_id"))
    return prints.join(named, "print").select("doc_id", "print", "component_id")


def fingerprint_hex(value: Column) -> Column:
    """16 lower-case hex digits."""
    return F.lower(F.lpad(F.hex(value), 16, "0"))


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """The first stored row of each near-duplicate group, whatever the ids.

    Rows are stored once more with numbers of their own, since ids may repeat
    or be NULL.
    """
    number = next(name for name in map("row{}".format, count()) if name not in docs.columns)
    rows = stored(docs.withColumn(number, F.monotonically_increasing_id()), "rows")
    groups = near_duplicate_groups(rows, number)
    extra = groups.where(F.col("doc_id") != F.col("component_id")).select(F.col("doc_id").alias(number))
    return rows.join(extra, number, "left_anti").drop(number)
