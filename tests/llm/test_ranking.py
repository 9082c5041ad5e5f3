"""Ranked search against scoring every document. All texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re

import pytest
from pyspark.sql import functions as F

from premises.llm import ranking

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def scored(docs: list[tuple], items: list[tuple], top: int) -> list[tuple]:
    """Every document scored for every item in plain integers."""
    held = [(i, terms(t)) for i, t in docs]
    held = [(i, t) for i, t in held if t]
    count, words = len(held), sum(len(t) for _, t in held)
    found = []
    for item_id, text in items:
        rows = []
        for doc_id, own in held:
            m, score = 25 + 75 * len(own) * count // words, 0
            for term in terms(text):
                df, tf = sum(term in t for _, t in held), own.count(term)
                if tf:
                    score += math.floor(1000 * math.log((2 * count + 2) / (2 * df + 1))) * (10**9 * tf // (1000 * tf + 8 * m))
            if score > 0 and doc_id is not None:
                rows.append((-score, doc_id))
        found += [(item_id, rank, d, -s) for rank, (s, d) in enumerate(sorted(rows)[:top], 1)]
    return found


@pytest.mark.parametrize("shard, first_read, pass_terms", [(40, 1, 1_000_000), (2_000_000, 16, 60)])
def test_search_equals_scoring_every_document(spark, monkeypatch, shard, first_read, pass_terms):
    monkeypatch.setattr(ranking, "SHARD_POSTINGS", shard)
    monkeypatch.setattr(ranking, "FIRST_READ", first_read)
    monkeypatch.setattr(ranking, "PASS_TERMS", pass_terms)
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(40)] + ["É", "é", "ß", "𝄞x", "The", "the", "x1"]
    words = lambda n: " ".join(min(rng.choices(vocabulary, k=2)) for _ in range(n))
    docs = [(i, words(rng.choice((1, 3, 20, 90)))) for i in range(150)]
    docs += [(500 + i, docs[3][1]) for i in range(15)] + [(900, None), (901, ""), (902, " ,;"), (None, "w1 w2 w3"), (3, docs[3][1]), (903, "w5 " * 5000)]
    items = [(i, words(n)) for i, n in enumerate((1, 2, 5, 12, 30, 30))] + [(50, docs[3][1]), (51, "nowhere"), (52, ""), (53, None), (54, "the,THE the-w7")]
    corpus = spark.createDataFrame(docs, "doc_id long, text string").repartition(3).withColumn("score", F.lit("clash"))
    tests = spark.createDataFrame(items + items[:2], "item_id long, text string")
    found = sorted(map(tuple, ranking.ranked_documents(corpus, tests).collect()))
    assert found == sorted(scored(docs, items, 10))


def test_empty_tables(spark):
    docs, none = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([], "item_id long, doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranking.ranked_documents(none, items).collect() == []
    assert ranking.ranked_documents(docs, none).collect() == []
