"""Remove text that an earlier document already holds, byte for byte.

A byte goes if some string of ``LENGTH`` bytes that covers it also starts in a
document with a smaller id. Sorting every suffix of a corpus is out of reach,
so only suffixes near anchors are sorted:

1. Every string of LENGTH bytes holds an anchor, its 24-byte piece with the
   least hash, so equal strings hold equal anchors at equal places. About one
   position in fourteen is one.
2. A bitmap of fixed size marks anchors seen in two documents or more. It may
   mark others too; that costs work, never a result.
3. If a task meets an anchor with the same bytes around it in two documents, it
   settles the later one at once, so text that many documents share hardly
   travels.
4. Other marked anchors travel, with the bytes around them, to the task that
   owns the anchor. There the strings over an anchor are put in suffix order: by a
   few leading bytes first, and then, only among strings still tied, by the
   rest. Neighbours equal over LENGTH bytes are repeats; the smallest id keeps
   its copy.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LENGTH = 50
GRAM = 24
REACH = LENGTH - GRAM
WIDTH = REACH + LENGTH
# Bytes looked at together, with a margin on both sides.
PIECE = 1 << 20
# The bitmap has 2**BITMAP_BITS bits, dealt to 2**OWNER_BITS tasks.
BITMAP_BITS = 28
OWNER_BITS = 7
# An anchor lies in rows as its own bytes, those before it and those after it.
STEPS = np.r_[0:GRAM, -REACH:0, GRAM:LENGTH]
# Spans are one number: start * SPAN + end.
SPAN = 1 << 31
# Surroundings a task remembers between batches; it sends again what it forgot.
RECALLED = 1 << 20
SHALLOW_WORDS = 2


def _running(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """pick over every ``width`` neighbours, by doubling."""
    reach = 1
    while 2 * reach <= width:
        values = pick(values[:-reach], values[reach:])
        reach *= 2
    return pick(values[: len(values) - (width - reach)], values[width - reach :]) if reach < width else values


def anchors(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes and places of the anchors of texts laid end to end; ``offsets`` are their bounds."""
    for low in range(0, len(data), PIECE):
        begin, stop = max(0, low - REACH), min(len(data), low + PIECE + LENGTH)
        if stop - begin < LENGTH:
            continue
        text = np.concatenate([data[begin:stop], np.zeros(8, np.uint8)])
        words = np.ndarray((stop - begin - 7,), "<u8", text, strides=(1,))
        count = stop - begin - GRAM + 1
        hashes = np.zeros(count, np.uint64)
        for at in range(0, GRAM, 8):
            hashes ^= words[at : at + count]
            hashes *= np.uint64(0x9E3779B97F4A7C15)
            hashes ^= hashes >> np.uint64(32)
        hashes |= np.uint64(1)
        least = _running(hashes, REACH + 1, np.minimum)
        # A string that would run over its document's end has no anchor.
        ends = offsets[np.searchsorted(offsets, begin, "right") : np.searchsorted(offsets, stop + LENGTH, "left")]
        for end in ends - begin:
            least[max(0, end - LENGTH + 1) : max(0, end)] = 0
        padded = np.concatenate([np.zeros(REACH, np.uint64), least, np.zeros(REACH, np.uint64)])
        places = np.nonzero(_running(padded, REACH + 1, np.maximum)[:count] == hashes)[0]
        places = places[(places + begin >= low) & (places + begin < low + PIECE)]
        # Anchors have small hashes; the product spreads them over all values.
        yield hashes[places] * np.uint64(0xD6E8FEB86659FD93), places + begin


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """An Arrow column's bytes end to end, and the bounds of its values."""
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] : offsets[-1]] if column.buffers()[2] else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def _seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Anchor hashes by owner, each once, or twice if two documents here hold it."""
    for batch in batches:
        data, offsets = _flat(batch.column(1))
        ids = batch.column(0).to_numpy()
        for hashes, places in anchors(data, offsets):
            docs = ids[np.searchsorted(offsets, places, "right") - 1]
            order = np.lexsort((docs, hashes))
            hashes, docs = hashes[order], docs[order]
            fresh = np.append(True, hashes[1:] != hashes[:-1])[: len(hashes)]
            other = np.append(False, ~fresh[1:] & (docs[1:] != docs[:-1]))[: len(hashes)]
            sent = np.sort(np.concatenate([hashes[fresh], np.unique(hashes[other])]))
            owners = (sent >> np.uint64(64 - OWNER_BITS)).astype(np.int64)
            bounds = np.searchsorted(owners, np.arange((1 << OWNER_BITS) + 1))
            kept = (sent >> np.uint64(32 - OWNER_BITS)).astype(np.uint32)  # the bits below the owner's
            used = [o for o in range(1 << OWNER_BITS) if bounds[o] < bounds[o + 1]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(used, pa.int32()), pa.array([kept[bounds[o] : bounds[o + 1]].tobytes() for o in used], pa.binary())], ["owner", "hashes"]
            )


def _marked(part: pd.DataFrame) -> pd.DataFrame:
    """An owner's stretch of the bitmap: hashes that came more than once."""
    hashes = np.sort(np.frombuffer(b"".join(part["hashes"]), np.uint32))
    shared = hashes[1:][hashes[1:] == hashes[:-1]]
    size = 1 << (BITMAP_BITS - OWNER_BITS)
    bits = np.zeros(size, bool)
    bits[shared >> np.uint32(32 - BITMAP_BITS + OWNER_BITS)] = True
    return pd.DataFrame({"owner": [part["owner"].iloc[0]], "bits": [np.packbits(bits).tobytes()]})


def shared_anchor_bitmap(texts: DataFrame) -> np.ndarray:
    """2**BITMAP_BITS bits, packed: which anchors more than one document holds."""
    rows = texts.select("doc_id", "text").mapInArrow(_seen, "owner int, hashes binary")
    size = 1 << (BITMAP_BITS - OWNER_BITS - 3)
    bitmap = np.zeros(size << OWNER_BITS, np.uint8)
    for row in rows.groupBy("owner").applyInPandas(_marked, "owner int, bits binary").collect():
        bitmap[row["owner"] * size : (row["owner"] + 1) * size] = np.frombuffer(row["bits"], np.uint8)
    return bitmap


def _strings(around: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All strings of LENGTH bytes over each anchor: owner, bytes before the anchor, and eight-byte words."""
    left, right = around[:, WIDTH].astype(int), around[:, WIDTH + 1].astype(int)
    before = np.arange(REACH + 1)
    owner, back = np.nonzero((before <= left[:, None]) & (LENGTH - before <= right[:, None]))
    windows = np.lib.stride_tricks.sliding_window_view(around[:, :WIDTH], LENGTH, axis=1)
    padded = np.zeros((len(owner), 56), np.uint8)  # whole words
    padded[:, :LENGTH] = windows[owner, REACH - back]
    return owner, back, padded.view(">u8").astype(np.uint64)


def _suffix_order(groups: np.ndarray, words: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Order by group, string and document: a shallow sort, then a deep one among ties."""
    order = np.lexsort((*(words[:, i] for i in reversed(range(SHALLOW_WORDS))), groups))
    same = (groups[order][1:] == groups[order][:-1]) & (words[order[1:], :SHALLOW_WORDS] == words[order[:-1], :SHALLOW_WORDS]).all(axis=1)
    tied = np.append(same, False) | np.append(False, same)
    run = np.cumsum(np.append(True, ~same))[tied]
    rows = order[tied]
    order[tied] = rows[np.lexsort((docs[rows], *(words[rows, i] for i in reversed(range(SHALLOW_WORDS, words.shape[1]))), run))]
    return order


def repeated_spans(anchor: np.ndarray, around: np.ndarray, docs: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows, starts and ends of repeats among whole groups of equal anchors, sorted by anchor, surroundings and document."""
    count = len(anchor)
    if not count:
        return (np.zeros(0, np.int64),) * 3
    new_anchor = np.append(True, anchor[1:] != anchor[:-1])
    fresh = new_anchor | np.append(True, (around[1:] != around[:-1]).any(axis=1))
    kind = np.cumsum(fresh) - 1
    firsts = np.nonzero(fresh)[0]
    later = docs > docs[firsts][kind]
    # Equal surroundings in a smaller document: every string over the anchor repeats.
    left, right = around[:, WIDTH].astype(np.int64), around[:, WIDTH + 1].astype(np.int64)
    rows = [np.nonzero(later)[0]]
    starts = [places[later] - left[later]]
    ends = [places[later] + right[later]]
    # Elsewhere, compare the strings of the different surroundings of one anchor.
    group = np.cumsum(new_anchor)[firsts]
    mixed = firsts[np.bincount(group)[group] > 1]
    if len(mixed):
        owner, back, words = _strings(around[mixed])
        groups, ids = np.cumsum(new_anchor)[mixed][owner], docs[mixed][owner]
        order = _suffix_order(groups, words, ids)
        equal = (groups[order][1:] == groups[order][:-1]) & (words[order[1:]] == words[order[:-1]]).all(axis=1)
        run = np.cumsum(np.append(True, ~equal)) - 1
        least = ids[order][np.nonzero(np.append(True, ~equal))[0]][run]
        repeats = order[ids[order] > least]
        # The smallest document may hold the same surroundings more than once.
        held = np.nonzero(~later)[0]
        by_kind = np.searchsorted(kind[held], kind[mixed][owner[repeats]], "left")
        copies = np.searchsorted(kind[held], kind[mixed][owner[repeats]], "right") - by_kind
        which = np.repeat(np.arange(len(repeats)), copies)
        at = held[by_kind[which] + np.arange(len(which)) - np.repeat(np.cumsum(copies) - copies, copies)]
        begin = places[at] - back[repeats][which]
        rows.append(at), starts.append(begin), ends.append(begin + LENGTH)
    return np.concatenate(rows), np.concatenate(starts), np.concatenate(ends)


def _joined_spans(docs: np.ndarray, keys: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Touching spans of one document made one."""
    order = np.lexsort((starts, keys, docs))
    docs, keys, starts, ends = docs[order], keys[order], starts[order], ends[order]
    # Spans hold LENGTH to WIDTH bytes; only neighbours are joined here, the rest with the document.
    new = np.append(True, (docs[1:] != docs[:-1]) | (keys[1:] != keys[:-1]) | (starts[1:] > ends[:-1]))[: len(docs)]
    first = np.nonzero(new)[0]
    return docs[first], keys[first], starts[first], np.maximum.reduceat(ends, first) if len(first) else ends


def _digests(around: np.ndarray) -> np.ndarray:
    """64-bit digests of the rows of a byte table."""
    padded = np.zeros((len(around), -(-around.shape[1] // 8) * 8), np.uint8)
    padded[:, : around.shape[1]] = around
    digests = np.zeros(len(around), np.uint64)
    for word in padded.view(np.uint64).T:
        digests ^= word
        digests *= np.uint64(0x9E3779B97F4A7C15)
        digests ^= digests >> np.uint64(32)
    return digests


class Recall:
    """The smallest document seen with an anchor and its surroundings, in a table of fixed size."""

    def __init__(self, slots: int = RECALLED) -> None:
        self.keys = np.zeros((slots, 2), np.uint64)
        self.docs = np.zeros(slots, np.int64)

    def settled(self, hashes: np.ndarray, digests: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """True where a smaller document is known to hold the same anchor and surroundings."""
        order = np.lexsort((docs, digests, hashes))
        keys, ids = np.stack([hashes[order], digests[order]], axis=1), docs[order]
        new = np.append(True, (keys[1:] != keys[:-1]).any(axis=1))[: len(keys)]
        keys, least = keys[new], ids[new]
        slots = ((keys[:, 0] ^ keys[:, 1]) % np.uint64(len(self.docs))).astype(np.int64)
        known = (self.keys[slots] == keys).all(axis=1)
        least = np.where(known, np.minimum(least, self.docs[slots]), least)
        slots, kept = np.unique(slots, return_index=True)
        self.keys[slots], self.docs[slots] = keys[kept], least[kept]
        result = np.zeros(len(docs), bool)
        result[order] = ids > least[np.cumsum(new) - 1]
        return result


def removed_spans(texts: DataFrame) -> DataFrame:
    """``doc_id, key, span`` of repeated stretches; stretches of a document may touch or overlap."""
    bitmap = texts.sparkSession.sparkContext.broadcast(shared_anchor_bitmap(texts))

    names = ["around", "doc_id", "at"]

    def placed(places: np.ndarray, keys: np.ndarray) -> pa.Array:
        """A place and a row's key as one number: narrow rows make a smaller shuffle."""
        return pa.array(places << 32 | keys.astype(np.int64) & 0xFFFFFFFF)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        recall = Recall()
        for batch in batches:
            data, offsets = _flat(batch.column(1))
            ids, keys = batch.column(0).to_numpy(), batch.column(2).to_numpy()
            for hashes, places in anchors(data, offsets):
                bit = (hashes >> np.uint64(64 - BITMAP_BITS)).astype(np.int64)
                marked = (bitmap.value[bit >> 3] >> (7 - (bit & 7)).astype(np.uint8)) & 1 == 1
                hashes, places = hashes[marked], places[marked]
                if not len(hashes):
                    continue
                doc = np.searchsorted(offsets, places, "right") - 1
                left = np.minimum(REACH, places - offsets[doc])
                right = np.minimum(LENGTH, offsets[doc + 1] - places)
                around = data[np.clip(places[:, None] + STEPS, 0, len(data) - 1)]
                around = np.where((STEPS >= -left[:, None]) & (STEPS < right[:, None]), around, 0).astype(np.uint8)
                around = np.concatenate([around, left[:, None].astype(np.uint8), right[:, None].astype(np.uint8)], axis=1)
                places = places - offsets[doc]
                done = recall.settled(hashes, _digests(around), ids[doc])
                docs, own, starts, ends = _joined_spans(ids[doc[done]], keys[doc[done]], (places - left)[done], (places + right)[done])
                # Settled spans need no anchor: they pass through any task, told apart by their short first column.
                short = pa.array([pair.tobytes() for pair in np.stack([docs, ends], axis=1)], pa.binary())
                yield pa.RecordBatch.from_arrays([short, pa.array(docs), placed(starts, own)], names)
                around, doc, places = around[~done], doc[~done], places[~done]
                packed = pa.FixedSizeBinaryArray.from_buffers(pa.binary(WIDTH + 2), len(around), [None, pa.py_buffer(around.tobytes())]).cast(pa.binary())
                yield pa.RecordBatch.from_arrays([packed, pa.array(ids[doc]), placed(places, keys[doc])], names)

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def spans(table: pa.Table) -> pa.RecordBatch:
            data, bounds = _flat(table["around"].combine_chunks())
            ids, at = table["doc_id"].to_numpy(), table["at"].to_numpy()
            columns = [ids, at.astype(np.int32), at >> 32]  # the key is the lower half
            done = np.diff(bounds) < WIDTH + 2
            ends_done = data[np.repeat(done, np.diff(bounds))].view(np.int64)[1::2]
            settled = [*(c[done] for c in columns), ends_done]
            docs, keys, places = (c[~done] for c in columns)
            around = data[np.repeat(~done, np.diff(bounds))].reshape(-1, WIDTH + 2)
            anchor = np.cumsum(np.append(True, (around[1:, :GRAM] != around[:-1, :GRAM]).any(axis=1)))[: len(around)]
            in_place = np.concatenate([np.argsort(STEPS), [WIDTH, WIDTH + 1]])
            rows, starts, ends = repeated_spans(anchor, around[:, in_place], docs, places)
            found = (docs[rows], keys[rows], starts, ends)
            docs, keys, starts, ends = _joined_spans(*(np.concatenate(pair) for pair in zip(settled, found)))
            return pa.RecordBatch.from_arrays([pa.array(c) for c in (docs, keys, starts * SPAN + ends)], ["doc_id", "key", "span"])

        def anchor_at(column: pa.Array, row: int) -> bytes:
            return column[row].as_py()[:GRAM]

        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            around = batch.column(0)
            last = anchor_at(around, -1)  # its group may go on
            cut = bisect_left(range(len(around)), last, key=lambda row: anchor_at(around, row))
            if cut or (waiting and anchor_at(waiting[-1].column(0), -1) != last):
                yield spans(pa.Table.from_batches([*waiting, batch.slice(0, cut)]))
                waiting = []
            waiting.append(batch.slice(cut))
        if waiting:
            yield spans(pa.Table.from_batches(waiting))

    found = texts.select("doc_id", "text", "key").mapInArrow(emit, "around binary, doc_id long, at long")
    owned = found.repartition(F.substring("around", 1, GRAM)).sortWithinPartitions("around", "doc_id")
    return owned.mapInArrow(settle, "doc_id long, key int, span long")


def without_repeats(text: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, int]:
    """The text without its spans, and the number of maximal removed runs."""
    kept, at, runs = [], 0, 0
    last = -1
    for start, end in sorted(spans):
        if start > last:
            runs += 1
            kept.append(text[at:start])
        last = max(last, end)
        at = last
    return b"".join([*kept, text[at:]]), runs


def remove_repeated_text(docs: DataFrame) -> DataFrame:
    """Every row's remaining text: ``doc_id, n_bytes, n_removed, n_spans, kept``.

    ``kept`` is binary, since a cut may fall within a character. A NULL text
    counts as empty. Rows with equal ids never remove each other's text; a row
    without an id keeps all of its own and removes nothing elsewhere.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text"))
    texts = texts.withColumn("key", F.hash("text"))  # tells rows with equal ids apart
    spans = removed_spans(texts.where(F.col("doc_id").isNotNull() & (F.octet_length("text") >= LENGTH)))
    # A document's spans are at most as many as its anchors.
    lists = spans.groupBy("doc_id", "key").agg(F.collect_list("span").alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, spans = batch.columns
            for low in range(0, len(ids), 500):
                sizes, results = [], []
                for text, found in zip(texts.slice(low, 500), spans.slice(low, 500)):
                    text = text.as_py()
                    sizes.append(len(text))
                    results.append(without_repeats(text, [divmod(span, SPAN) for span in found.as_py() or ()]))
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.slice(low, 500),
                        pa.array(sizes, pa.int64()),
                        pa.array([n - len(k) for n, (k, _) in zip(sizes, results)], pa.int64()),
                        pa.array([r for _, r in results], pa.int64()),
                        pa.array([k for k, _ in results], pa.binary()),
                    ],
                    ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
                )

    return (
        texts.join(lists, ["doc_id", "key"], "left")
        .select("doc_id", "text", "spans")
        .mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    )
