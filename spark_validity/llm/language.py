"""Language identification with a string kernel.

The kernel of two texts compares which character n-grams occur in both, for all
lengths up to ``LONGEST`` together (a blended spectrum, presence only):

    k(x, y) = |G(x) & G(y)| / sqrt(|G(x)| * |G(y)|)

n-grams are taken over the UTF-8 bytes of the lower-cased text, in which runs of
anything but letters count as one space, and are hashed to ``SLOTS`` values.
Kernel ridge regression, one language against the rest, is solved on Nystroem
features, that is on the kernel values with a few landmark texts.  Scoring
multiplies the presence rows of many texts with those of all landmarks at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spark_validity.llm.text_hashes import text_blocks

LONGEST = 4
SLOTS = 1 << 13
UNKNOWN = "und"
#: Texts whose presence rows are held at a time.
ROWS_AT_ONCE = 512


@dataclass(frozen=True)
class LanguageModel:
    """Landmark presence rows scaled to length one, and the weight of each landmark for each language."""

    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray


def _letters_only(texts: pa.Array) -> pa.Array:
    lowered = pc.utf8_lower(texts.cast(pa.large_string()).fill_null(""))
    return pc.replace_substring_regex(lowered, r"[^\p{L}]+", " ")


def presence(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rows of the table with, per text, which n-gram slots occur (float32, 0 or 1); texts without letters have none."""
    for batch in batches:
        at = batch.schema.get_field_index(text)
        cleaned = batch.set_column(at, pa.field(text, pa.large_string()), _letters_only(batch.column(at)))
        for first in range(0, cleaned.num_rows, ROWS_AT_ONCE):
            for rows, data, offsets in text_blocks([cleaned.slice(first, ROWS_AT_ONCE)], text):
                found = np.zeros((rows.num_rows, SLOTS), dtype=np.float32)
                sizes = np.diff(offsets)
                base = np.repeat(np.arange(rows.num_rows, dtype=np.int64) * SLOTS, sizes)
                left = np.repeat(offsets[1:], sizes) - np.arange(len(data))
                gram = np.zeros(len(data), dtype=np.uint32)
                for n in range(LONGEST):
                    byte = np.concatenate((data[n:], np.zeros(min(n, len(data)), np.uint8))).astype(np.uint32)
                    gram = (gram + byte + np.uint32(n + 1)) * np.uint32(0x9E3779B1)
                    whole = left > n
                    slot = (gram ^ (gram >> np.uint32(15))) * np.uint32(0x85EBCA77) >> np.uint32(19)
                    found.reshape(-1)[(base + slot)[whole]] = 1
                found[np.flatnonzero(~_has_letter(rows.column(at)))] = 0
                yield rows, found


def _has_letter(texts: pa.Array) -> np.ndarray:
    return pc.not_equal(pc.utf8_trim_whitespace(texts), "").to_numpy(zero_copy_only=False)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1))


def labelled_sample(docs: DataFrame, text: str, language: str, key: str, per_language: int) -> DataFrame:
    """At most ``per_language`` texts of each language, picked by a hash of the key."""
    # first within parts of a language, so that the last step meets a bounded number of rows
    part = F.pmod(F.hash("key"), F.lit(32))
    order = F.xxhash64("key"), F.col("key")
    in_part, pick = Window.partitionBy("language", part).orderBy(*order), Window.partitionBy("language").orderBy(*order)
    known = docs.select(F.col(key).alias("key"), F.col(language).alias("language"), F.col(text).alias("text"))
    known = known.filter(F.col("language").isNotNull() & F.col("text").rlike(r"\p{L}"))
    chosen = known.select("key", "language")
    for window in (in_part, pick):
        chosen = chosen.withColumn("_n", F.row_number().over(window)).filter(F.col("_n") <= per_language)
    # the keys are few, at most ``per_language`` for each language, so the texts need no shuffle
    return known.join(F.broadcast(chosen.select("key")), "key", "left_semi")


def train_language_model(
    docs: DataFrame,
    text: str = "text",
    language: str = "lang",
    key: str = "doc_id",
    per_language: int = 500,
    landmarks_per_language: int = 16,
    ridge: float = 1e-2,
) -> LanguageModel:
    """Fits on a sample of at most ``per_language`` whole labelled texts of each language.

    The presence rows of the sample come to the driver as bits, SLOTS / 8 bytes
    a text.  Without labelled texts the model knows no language.
    """

    def packed(batches):
        for rows, found in presence(batches, "text"):
            bits = [np.packbits(row.astype(bool)).tobytes() for row in found]
            yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), pa.array(bits, pa.binary())], ["key", "language", "bits"])

    sample = labelled_sample(docs, text, language, key, per_language).select(F.col("key").cast("string").alias("key"), "language", "text")
    found = sorted(sample.mapInArrow(packed, "key string, language string, bits binary").collect())
    if not found:
        return LanguageModel([], np.zeros((0, SLOTS), np.float32), np.zeros((0, 0), np.float32))
    labels = np.array([r["language"] for r in found])
    rows = _unit(np.array([np.unpackbits(np.frombuffer(r["bits"], np.uint8)) for r in found], dtype=np.float32))
    languages = sorted(set(labels))
    chosen = np.concatenate([np.flatnonzero(labels == name)[:landmarks_per_language] for name in languages])
    landmarks = rows[chosen]
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(np.float64))
    root = vectors / np.sqrt(np.maximum(values, 1e-6))
    features = np.column_stack((rows @ landmarks.T @ root, np.ones(len(rows))))
    target = np.where(labels[:, None] == np.array(languages)[None, :], 1.0, -1.0)
    # every language weighs the same, however many texts it has
    weight = np.array([1 / (labels == name).sum() for name in labels]) * len(labels) / len(languages)
    normal = features.T @ (features * weight[:, None]) + ridge * len(rows) / len(landmarks) * np.diag([1.0] * len(landmarks) + [1e-9])
    solved = np.linalg.solve(normal, features.T @ (target * weight[:, None]))
    return LanguageModel(languages, landmarks, np.vstack((root @ solved[:-1], solved[-1:])).astype(np.float32))


def identify_language(docs: DataFrame, model: LanguageModel, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per document: key, language, score between 0 and 1.

    ``language`` is ``und`` with score 0 for null texts, for texts without a
    letter, and if the model knows no language.  Equal scores go to the language
    that sorts first.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches):
        known = shared.value
        names = np.array([*known.languages, UNKNOWN], dtype=object)
        for rows, found in presence(batches, "text"):
            kernel = _unit(found) @ known.landmarks.T
            values = kernel @ known.weights[:-1] + known.weights[-1:] if known.languages else np.zeros((len(found), 0))
            readable = found.any(axis=1) & bool(known.languages)
            best = np.where(readable, values.argmax(axis=1) if known.languages else 0, len(known.languages))
            score = np.clip((values.max(axis=1, initial=-1.0) + 1) / 2, 0, 1) * readable
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array(names[best], pa.string()), pa.array(score.astype(np.float64))], ["key", "language", "score"]
            )

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(scored, f"key {kind}, language string, score double")
