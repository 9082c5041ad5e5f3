"""Language of a text by compression.

A text is compressed once with each language's dictionary, a stretch of plain
text in that language. The dictionary that leaves the fewest bytes names the
language (Benedetto, Caglioti and Loreto, "Language Trees and Zipping"). A
narrow win is marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
# Texts per language in a dictionary, and how many stretches of how many
# characters each one gives at most, from all over it.
DICTIONARY_TEXTS = 150
STRETCHES, STRETCH_CHARS = 8, 250
# Long texts are compressed in pieces, so that a piece leans on the dictionary
# and not on the text before it.
PIECE_BYTES = 512
LEVEL = 3
MIN_MARGIN = 0.01
# Digits, signs and kinds of white space say nothing about a language.
SPACES = bytes.maketrans(b"\t\n\r", b"   ")
NO_LETTERS = bytes(b for b in range(33, 128) if not chr(b).isalpha())


def plain(text: str) -> bytes:
    return text.lower().encode().translate(SPACES, NO_LETTERS)


class CompressionClassifier:
    """One zstandard raw-content dictionary per language."""

    def __init__(self, samples: dict[str, bytes]):
        self.languages = sorted(samples)
        self.compressors = []
        for language in self.languages:
            content = zstandard.ZstdCompressionDict(samples[language], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(level=LEVEL)
            self.compressors.append(
                zstandard.ZstdCompressor(level=LEVEL, dict_data=content, write_checksum=False, write_content_size=False, write_dict_id=False)
            )

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, score and whether the margin was wide enough.

        The score is 0.5 for a tie of the best two and rises with the share of
        bytes the best one saves over the second. Ties go to the first
        language in code point order. Without a letter: ``und``, 0, False.
        """
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, False
        data = plain(text)
        pieces = [data[i : i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]
        sizes = [sum(len(c.compress(p)) for p in pieces) for c in self.compressors]
        best = min(range(len(sizes)), key=sizes.__getitem__)
        second = min((s for i, s in enumerate(sizes) if i != best), default=2 * sizes[best])
        margin = 1 - sizes[best] / second
        return self.languages[best], min(1.0, 0.5 + 2 * margin), margin >= MIN_MARGIN


def dictionaries(docs: DataFrame, learn: Column | None = None) -> dict[str, bytes]:
    """Dictionary content per value of ``lang``, from a bounded sample of labelled rows.

    Each language gives DICTIONARY_TEXTS texts, those with the least hash of
    their id. A text may open or end in another language, so a long one gives
    stretches spread evenly over it. Rows without a language or a text teach
    nothing.
    """
    spare = F.length("text") - STRETCH_CHARS
    stretches = [F.substring(F.col("text"), (1 + F.floor(spare * i / (STRETCHES - 1))).cast("int"), F.lit(STRETCH_CHARS)) for i in range(STRETCHES)]
    sample = F.when(F.length("text") <= STRETCHES * STRETCH_CHARS, F.col("text")).otherwise(F.concat_ws(" ", *stretches))
    known = docs.where("lang IS NOT NULL AND text IS NOT NULL")
    if learn is not None:
        known = known.where(learn)
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id", "sample")
    chosen = (
        known.select("lang", "doc_id", sample.alias("sample"))
        .withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= DICTIONARY_TEXTS)
    )
    parts: dict[str, list[bytes]] = {}
    for row in chosen.orderBy("lang", "place").collect():
        parts.setdefault(row["lang"], []).append(plain(row["sample"]))
    return {lang: content for lang, texts in parts.items() if len(content := b" ".join(texts)) >= 8}


def predict_language(docs: DataFrame, samples: dict[str, bytes]) -> DataFrame:
    """``doc_id, lang_pred, score, confident`` of every row, from its text alone."""
    shared = docs.sparkSession.sparkContext.broadcast(samples)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classifier = CompressionClassifier(shared.value)
        for batch in batches:
            found = [classifier.predict(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([f[0] for f in found], pa.string()),
                    pa.array([f[1] for f in found], pa.float64()),
                    pa.array([f[2] for f in found], pa.bool_()),
                ],
                ["doc_id", "lang_pred", "score", "confident"],
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        run, "doc_id long, lang_pred string, score double, confident boolean"
    )
