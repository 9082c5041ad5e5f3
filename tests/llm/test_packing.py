"""Packing against the tokenizer itself and an exact round trip. All texts are made up for the tests."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from premises.llm import packing

TEXTS = [
    "", " ", "  ", "a", "It's the cat's, they'll say: 'no'...", "tabs\tand\nlines\r\n  indented\n\n\nend ", "  two  spaces   three    ",
    "naïve café… “quoted” — dash…, 12,345.67 x1y2", "日本語のテキスト と space", "emoji 👩‍👩‍👧 ​ zero width \x1c\x1d \x85next", "a <|endoftext|> b<|endoftext|>,",
    "word," * 50, "x" * 3000, "Ünï-cödé's l'été   　 wide", "a b\x00c \x1f d", "!!! ??? 's 've 'S", "é, é. à! ß; æ'ø ÿ×÷",
]


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_words_encode_as_the_whole_text(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    words = packing.Words(open(tokenizer_file, encoding="utf-8").read())
    for text in [*TEXTS, " ".join(TEXTS), "\n".join(TEXTS)]:
        assert words.encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_every_token_lies_in_one_piece(spark, tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    docs = [(i, t) for i, t in enumerate(TEXTS)] + [(100 + i, f"w{i} " * (i * 7 % 90)) for i in range(40)] + [(5, TEXTS[5]), (None, "no id"), (999, None)]
    rows = spark.createDataFrame(docs, "doc_id long, text string").repartition(3).withColumn("length", F.lit("clash"))
    found = packing.packed(rows, tokenizer_file, length=64).collect()

    held, sequences = defaultdict(Counter), defaultdict(list)
    for r in found:
        assert 0 < r["length"] == len(r["ids"]) and r["ids_crc32"] == crc32(np.array(r["ids"], "<u4").tobytes())
        held[r["doc_id"]][r["start"], tuple(r["ids"]), r["doc_tokens"]] += 1
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for doc_id, texts in {d: [t for i, t in docs if i == d] for d, _ in docs}.items():
        ids = [*tokenizer.encode(texts[0] or "", add_special_tokens=False).ids, 1]
        covered = Counter()
        for (start, piece, size), times in held[doc_id].items():
            assert size == len(ids) and list(piece) == ids[start : start + len(piece)]
            covered.update({p: times for p in range(start, start + len(piece))})
        assert covered == Counter({p: len(texts) for p in range(len(ids))})
    padding = 0
    for pieces in sequences.values():
        end = 0
        for offset, size in sorted(pieces):
            assert offset == end
            end += size
        assert end <= 64
        padding += 0 if end & (end - 1) == 0 else 64 - end
    assert padding <= 0.05 * sum(r["length"] for r in found)


def test_no_documents(spark, tokenizer_file):
    assert packing.packed(spark.createDataFrame([], "doc_id long, text string"), tokenizer_file).collect() == []


def test_knapsack_finds_the_most_valuable_pattern():
    prices = np.zeros(11)
    prices[[3, 4, 7]] = 0.3, 0.45, 0.8
    value, pattern = packing.best_pattern(prices, 10)
    assert value == pytest.approx(1.1) and pattern == {3: 1, 7: 1}


def test_program_reaches_the_fewest_sequences():
    # 51 + 26 + 23 and 27 + 27 + 23 + 23 fill every sequence; longest first puts 51 + 27 together and wastes the rest.
    counts = np.zeros(101, np.int64)
    counts[[51, 27, 26, 23]] = 600, 600, 600, 1200
    used = packing.solve(counts, 100)
    pieces = sum((Counter({i: n * t for i, n in p.items()}) for p, t in used), Counter())
    assert dict(pieces) == pytest.approx({51: 600, 27: 600, 26: 600, 23: 1200})
    assert sum(t for _, t in used) <= 901.1
