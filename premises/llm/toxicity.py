"""Toxic documents and the sentences that make them so, by multiple-instance learning.

Only documents are labelled, but what offends is a sentence. Each sentence
gets a probability from a logistic model of its words and word beginnings, and
a document's probability is their noisy-or: it is toxic unless every sentence
is harmless. Training follows the document labels through that formula, so the
sentence model is learned without sentence labels, and locates the offending
ones. A sentence without any telling word is harmless.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from premises.llm.common import thinned

SENTENCE = re.compile(r"[^.!?\n]+")
WORD = re.compile(r"\w+")
# Labelled documents the model is fitted on, at most about so many.
FITTED_DOCUMENTS = 4000
# A word or word beginning tells something if it is in this many documents and
# its share of toxic ones is so many standard errors above its share of others.
MIN_DOCUMENTS = 5
MIN_Z = 4.0
STEMS = (3, 4, 5)
SPAN_TYPE = "array<struct<start:int,end:int,score:double>>"


def features(word: str) -> set[str]:
    """The word itself and its beginnings, which catch inflected forms."""
    return {word, *(f"{word[:n]}*" for n in STEMS if len(word) >= n)}


def sentences(text: str) -> Iterator[tuple[int, int, list[str]]]:
    """Start, end and lower-cased words of each sentence."""
    for m in SENTENCE.finditer(text):
        yield m.start(), m.end(), WORD.findall(m[0].lower())


@dataclass
class SentenceModel:
    """Weights of telling words and beginnings, and the bias of the sentence probability."""

    bias: float = -8.0
    weights: dict[str, float] = field(default_factory=dict)
    heads: set[str] = field(init=False)

    def __post_init__(self):
        # Most words share no first letters with a telling one and need no closer look.
        self.heads = {w[: STEMS[0]].rstrip("*") for w in self.weights}

    def score(self, text: str) -> tuple[float, list[tuple[int, int, float]]]:
        """The document's probability, and its sentences of at least one half."""
        harmless, found, heads = 0.0, [], self.heads
        for start, end, words in sentences(text):
            near = [w for w in words if w[:3] in heads]
            known = self.weights.keys() & set().union(*map(features, near)) if near else ()
            if known:
                z = self.bias + sum(self.weights[w] for w in sorted(known))
                harmless -= float(np.logaddexp(0.0, z))
                if z >= 0:
                    found.append((start, end, float(1 / (1 + np.exp(-z)))))
        return float(-np.expm1(harmless)), found


def telling_features(bags: list[tuple[str, int]]) -> list[str]:
    """Features clearly more frequent in documents labelled 1."""
    seen = {0: Counter(), 1: Counter()}
    totals = Counter(label for _, label in bags)
    for text, label in bags:
        seen[label].update(set().union(*map(features, set(WORD.findall(text.lower())))))
    chosen = []
    for feature, hits in seen[1].items():
        both = hits + seen[0][feature]
        share = both / len(bags)
        error = np.sqrt(share * (1 - share) * (1 / max(1, totals[0]) + 1 / totals[1]))
        if both >= MIN_DOCUMENTS and hits / totals[1] - seen[0][feature] / max(1, totals[0]) > MIN_Z * error:
            chosen.append(feature)
    return sorted(chosen)


def fit(bags: list[tuple[str, int]], steps: int = 300, rate: float = 0.1, decay: float = 1e-4) -> SentenceModel:
    """Fit the sentence model to labelled texts by gradient descent on the noisy-or's log loss.

    With one label only, or no telling feature, the model knows no word and
    every text scores 0.
    """
    vocabulary = {w: i for i, w in enumerate(telling_features(bags))}
    if not vocabulary or len({label for _, label in bags}) < 2:
        return SentenceModel()
    columns, sentence_starts, document_starts, labels = [], [], [], []
    columns_of: dict[str, list[int]] = {}
    for text, label in bags:
        first = len(sentence_starts)
        for _, _, words in sentences(text):
            for w in words:
                if w not in columns_of:
                    columns_of[w] = [vocabulary[f] for f in features(w) if f in vocabulary]
            known = sorted({c for w in words for c in columns_of[w]})
            if known:
                sentence_starts.append(len(columns))
                columns.extend(known)
        if len(sentence_starts) > first:  # the others score 0 whatever the weights
            document_starts.append(first)
            labels.append(label)
    columns, sentence_starts, labels = np.array(columns), np.array(sentence_starts), np.array(labels)
    sizes = np.diff(np.append(sentence_starts, len(columns)))
    owner = np.repeat(np.arange(len(labels)), np.diff(np.append(document_starts, len(sentence_starts))))
    theta = np.append(np.zeros(len(vocabulary)), -4.0)
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        z = theta[-1] + np.add.reduceat(theta[columns], sentence_starts)
        toxic = np.clip(-np.expm1(-np.add.reduceat(np.logaddexp(0, z), document_starts)), 1e-9, 1)
        pull = np.where(labels == 1, -(1 - toxic) / toxic, 1.0) / len(labels)
        by_sentence = pull[owner] / (1 + np.exp(-z))
        gradient = decay * theta
        gradient[:-1] += np.bincount(columns, np.repeat(by_sentence, sizes), len(vocabulary))
        gradient[-1] = by_sentence.sum()
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient**2
        theta -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-9)
    return SentenceModel(float(theta[-1]), {w: float(theta[i]) for w, i in vocabulary.items()})


def fit_on(
    docs: DataFrame, labels: DataFrame, learn: Column | None = None, label_col: str = "toxic", at_most: int = FITTED_DOCUMENTS
) -> SentenceModel:
    """Fit on about ``at_most`` labelled documents, chosen by a hash of their id.

    Rows with a NULL id or label, or a label other than 0 and 1, teach nothing.
    """
    known = labels.where(F.col(label_col).isin(0, 1)).select("doc_id", F.col(label_col).cast("int").alias("label"))
    if learn is not None:
        known = known.where(learn)
    # An id with several labels counts as the greatest.
    known = known.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("label").alias("label"))
    known = thinned(known, F.col("doc_id"), at_most)
    rows = docs.select("doc_id", "text").join(known, "doc_id").select("text", "label").collect()
    return fit([(r["text"] or "", r["label"]) for r in rows])


def score_documents(docs: DataFrame, model: SentenceModel) -> DataFrame:
    """``doc_id``, ``score`` and the offending ``sentences`` of every row; a NULL text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
        for batch in batches:
            scored = [shared.value.score(t.as_py() or "") for t in batch.column(1)]
            spans = [[{"start": a, "end": b, "score": p} for a, b, p in found] for _, found in scored]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([s for s, _ in scored], pa.float64()), pa.array(spans, kind)],
                ["doc_id", "score", "sentences"],
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        run, f"doc_id long, score double, sentences {SPAN_TYPE}"
    )


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The documents whose toxicity stays below the threshold, each row judged by its own text."""
    shared = docs.sparkSession.sparkContext.broadcast(fit_on(docs, labels))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(t or "")[0] for t in texts], dtype="float64")

    return docs.where(score(F.col("text").cast("string")) < threshold)
