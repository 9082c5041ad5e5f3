"""Repeated text against a brute-force search of every string."""

from __future__ import annotations

import random

import pytest

from premises.llm import repeated_text
from premises.llm.repeated_text import LENGTH, remove_repeated_text


def expected(rows):
    first = {}
    texts = [(i, (t or "").encode()) for i, t in rows]
    for i, t in texts:
        for s in range(len(t) - LENGTH + 1):
            w = t[s : s + LENGTH]
            first[w] = min(first.get(w, i), i)
    result = []
    for i, t in texts:
        gone = bytearray(len(t))
        for s in range(len(t) - LENGTH + 1):
            if first[t[s : s + LENGTH]] < i:
                gone[s : s + LENGTH] = b"\1" * LENGTH
        runs = sum(g and not (at and gone[at - 1]) for at, g in enumerate(gone))
        result.append((i, len(t), sum(gone), runs, bytes(b for b, g in zip(t, gone) if not g)))
    return sorted(result)


def found(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    return sorted((r[0], r[1], r[2], r[3], bytes(r[4])) for r in remove_repeated_text(docs.repartition(3)).collect())


@pytest.mark.parametrize("piece", [1 << 20, 300])
def test_matches_brute_force(spark, monkeypatch, piece):
    monkeypatch.setattr(repeated_text, "PIECE", piece)
    rng = random.Random(7)
    words = ["the", "of", "naïve", "store", "a", "river", "\n", "über", "license", "12"]
    lines = [" ".join(rng.choices(words, k=rng.randint(5, 40))) for _ in range(12)]
    rows = [(i, " ".join(rng.choices(lines, k=3) + rng.choices(words, k=9))) for i in range(60)]
    edited = list(lines[0] + lines[1])
    for i in range(60, 90):  # near copies, each with one more letter changed
        edited[rng.randrange(len(edited))] = "x"
        rows.append((i, "".join(edited)))
    rows += [(90, "ab" * 200), (91, "ab" * 150), (92, ""), (93, None), (94, "x" * 49), (95, "x" * 50), (96, "x" * 60), (97, "\0" * 70), (98, "\0" * 55)]
    rows += [(i, lines[2]) for i in range(100, 130)]
    assert found(spark, rows) == expected(rows)


def test_small_batches_agree(spark):
    """What a task remembers from one batch to the next changes no result."""
    rng = random.Random(11)
    lines = ["".join(rng.choices("abcdefgh ", k=rng.randint(40, 160))) for _ in range(8)]
    rows = [(i, "\n".join(rng.choices(lines, k=3)) + str(rng.random())) for i in range(120)]
    rng.shuffle(rows)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        assert found(spark, rows) == expected(rows)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_equal_ids_and_no_rows(spark):
    text = "the same words again and again, in a line that is long enough"
    assert [r[2] for r in found(spark, [(1, text), (1, text), (2, text)])] == [0, 0, len(text)]
    assert found(spark, []) == []
