"""One function per corpus operator, applied to the whole table of a dataset folder."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from premises.llm import (
    decontamination,
    language,
    mixing,
    neighbours,
    packing,
    personal_data,
    ranking,
    repeated_text,
    secrets,
    simhash,
    toxicity,
    warc,
)
from premises.llm.common import learning_rows


def _read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{table}.parquet")


def _held_out(folds: int, fold: int) -> Column:
    return ~learning_rows(F.col("doc_id"), folds, fold)


def _of_kind(kind: str) -> Callable[[Column], Column]:
    return lambda span: span["kind"] == kind


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(_read(spark, root, "documents"))
    return groups.select("doc_id", simhash.fingerprint_hex(F.col("print")).alias("fingerprint"), "component_id")


def leaked_test_items(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in documents."""
    return decontamination.leaked_items(_read(spark, root, "documents"), _read(spark, root, "benchmark"))


def text_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document once text held by an earlier one is gone: sizes and a digest."""
    left = repeated_text.remove_repeated_text(_read(spark, root, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every document: counts by kind, a digest of the basic spans, and all spans."""
    found = personal_data.personal_data(_read(spark, root, "documents"))
    base = F.filter("found", lambda s: s["kind"].isin(*personal_data.BASE))
    counts = [F.size(F.filter("found", _of_kind(k))).cast("long").alias(f"n_{k}") for k in personal_data.BASE]
    return found.select(
        "doc_id", *counts, F.sha2(personal_data.joined(base), 256).alias("base_sha256"), personal_data.joined(F.col("found")).alias("spans")
    )


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    return mixing.words_taken(_read(spark, root, "documents")).select("doc_id", "size", "source_size", "target", "taken", "source")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest others of every twentieth vector."""
    return neighbours.nearest(_read(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every web page's record, as read back from the archives it was written to."""
    return warc.archive_round_trip(_read(spark, root, "pages"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = _read(spark, root, "documents")
    samples = language.dictionaries(docs, ~_held_out(3, 1))
    return language.predict_language(docs, samples).select("doc_id", _held_out(3, 1).alias("held_out"), "lang_pred", "score", "confident")


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Credentials of every document: counts by pattern, a digest of the pattern spans, and all spans."""
    docs = _read(spark, root, "documents")
    found = secrets.scan_documents(docs, secrets.fit_scanner(docs))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("base_spans", 256).alias("base_sha256"), "spans")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labelled ones."""
    docs, labels = _read(spark, root, "documents"), _read(spark, root, "labels")
    scored = toxicity.score_documents(docs, toxicity.fit_on(docs, labels, ~_held_out(4, 2)))
    return scored.select("doc_id", _held_out(4, 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "sentences")


def ranked_search(spark: SparkSession, root: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return ranking.ranked_documents(_read(spark, root, "documents"), _read(spark, root, "benchmark"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """The place of every document's tokens in training sequences; TOKENIZER_DIR names the tokenizers' folder."""
    pieces = packing.packed(_read(spark, root, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return pieces.drop("ids")
