"""What each corpus stage keeps. All documents, items and tokens are made up for the tests."""

from __future__ import annotations

import random
import string

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from premises.llm import decontamination, language, secrets

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score string"
STORY = "the quiet river ran past the old mill where nobody had worked since the flood took the wheel away"


@pytest.fixture
def root(spark, scratch):
    items = [(1, "Which four rivers meet below the old stone bridge near Harwick town? Four large rivers.")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    labels = [(i, i % 2) for i in range(200)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    return scratch


def rows(spark, *texts):
    """Rows of repeated and missing ids, with a column that clashes with names the stages use."""
    return spark.createDataFrame([(i, t, "en", "s", len(t or ""), "own") for i, t in texts], DOCS)


def kept(df):
    return sorted(((r["doc_id"], r["text"]) for r in df.collect()), key=str)


def test_near_duplicates_are_told_apart_by_row(spark, root):
    docs = rows(spark, (1, STORY), (1, STORY), (2, STORY), (None, STORY), (2, "something else entirely is written here today"), (None, None))
    found = corpus_pipeline.drop_near_duplicates(spark, docs, root)
    assert found.columns == docs.columns
    texts = [t for _, t in kept(found)]
    assert sorted(texts, key=str) == sorted([STORY, "something else entirely is written here today", None], key=str)


def test_leaks_are_told_apart_by_row_and_survive_an_edit(spark, root):
    question = "Which four rivers meet below the old stone bridge near Harwick town?"
    leaks = [(None, f"intro {question} Four large rivers. outro"), (7, f"{question} Four big rivers.")]
    clean = [(7, STORY), (8, f"{question} Nobody here knows."), (None, None)]
    assert kept(corpus_pipeline.drop_leaks(spark, rows(spark, *leaks, *clean), root)) == sorted(clean, key=str)


def test_toxic_rows_go_by_their_own_text(spark, root):
    toxic, plain = "You are a worthless stupid fool.", "The garden opens at nine."
    learned = [(i, f"{plain} Number {i}. " + (toxic if i % 2 else "Bring a coat.")) for i in range(200)]
    odd = [(None, toxic), (2, toxic), (2, plain), (None, None)]
    found = kept(corpus_pipeline.drop_toxic(spark, rows(spark, *learned, *odd), root))
    assert found == sorted([r for r in learned if not r[0] % 2] + [(2, plain), (None, None)], key=str)


def test_a_secret_without_a_digit_is_found(spark):
    rng = random.Random(3)
    token = lambda letters: "".join(rng.choices(letters, k=20))
    texts = [(i, f"{STORY} token={token(string.ascii_letters + string.digits)} {STORY}") for i in range(300)]
    scanner = secrets.fit_scanner(spark.createDataFrame(texts, "doc_id long, text string"))
    hidden = [token(string.ascii_letters) for _ in range(20)]
    assert sum(bool(scanner.scan(f"see {t} there")[1]) for t in hidden) >= 19
    assert not scanner.scan("call 4699858775519183 now")[1]


def test_language_is_learned_from_all_over_a_text(spark):
    notice, body = "this notice stands at the top of every page " * 60, "der fluss floss an der alten muehle vorbei " * 300
    docs = spark.createDataFrame([(i, notice + body, "de") for i in range(5)], "doc_id long, text string, lang string")
    assert language.dictionaries(docs)["de"].count(b"muehle") > 5 * 8 * 2


def test_characters_that_are_no_letters():
    classifier = language.CompressionClassifier({"en": b"the quiet river ran past", "de": b"der stille fluss floss"})
    assert [classifier.predict(t)[0] for t in ("12 ½ ² Ⅷ", "", None)] == [language.UNKNOWN] * 3


def test_short_parts_are_judged_with_the_words_beside_them():
    question, answer = decontamination.question_and_answer("one two three four five six seven eight nine? ten")
    assert len(question) == 9 and answer == ["six", "seven", "eight", "nine", "ten"]
