"""Quality rules for texts: repetition, and the perplexity of an n-gram model of their language.

The model is modified Kneser-Ney over sequences of four characters.  Characters
fall into 64 classes, so a language has at most 64**4 sequences however large
the corpus is; Spark counts them over all texts.  What a language's texts look
like, and how surprising they usually are, then gives its band: texts far below
it repeat themselves, texts far above it are noise or another language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spark_validity.llm.staging import stored
from spark_validity.llm.text_hashes import BYTE_FACTOR, WORD_FACTOR, RollingSums, mix, text_blocks, word_places

ORDER = 4
BITS = 6
CLASSES = 1 << BITS
#: Sequences gathered before equal ones are put together.
HELD = 4_000_000
WINDOW = 5
SYMBOLS = b"#*$%&|<>"

#: Class of a character by its last UTF-8 byte: white space, 26 letters in either case, digits, and 36 for all others.
_CLASS = np.zeros(256, dtype=np.int32)
for _byte in range(256):
    _char = chr(_byte).lower()
    if "a" <= _char <= "z":
        _CLASS[_byte] = ord(_char) - ord("a") + 1
    elif "0" <= _char <= "9":
        _CLASS[_byte] = 27
    elif not (_byte == 0x20 or 0x09 <= _byte <= 0x0D):
        _CLASS[_byte] = 28 + _byte % 64 % 36


def sequences(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all character sequences of a block of texts, and where each text's begin (with the total last).

    A run of white space counts once.  Every text is preceded by white space
    and ends in it, so each character has a full sequence before it.
    """
    following = np.append(data[1:], np.uint8(0))
    following[offsets[1:-1][(offsets[1:-1] > 0)] - 1] = 0
    inside = (following & 0xC0) == 0x80
    classes = _CLASS[data]
    blank = classes == 0
    again = np.append(False, blank[:-1]) & blank if len(blank) else blank
    again[offsets[:-1][offsets[:-1] < len(data)]] = False
    kept = ~inside & ~again
    before = np.append(0, np.cumsum(kept))[offsets]
    texts = len(offsets) - 1
    line = np.zeros(before[-1] + texts * ORDER, dtype=np.int32)
    text_of = np.repeat(np.arange(texts), np.diff(before))
    line[np.arange(before[-1]) + (text_of + 1) * (ORDER - 1) + text_of] = classes[kept]
    codes = line.copy()
    for back in range(1, ORDER):
        codes[back:] |= line[:-back] << (BITS * back)
    padding = np.arange(len(line)) - np.repeat(before[:-1] + np.arange(texts) * ORDER, np.diff(before) + ORDER) < ORDER - 1
    return codes[~padding], before + np.arange(texts + 1)


def count_sequences(docs: DataFrame) -> DataFrame:
    """Rows (language, code, n) over all texts of docs (language, text)."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list] = {}
        sizes: dict[str, int] = {}

        def together(language: str) -> None:
            codes, numbers = (np.concatenate(c) for c in zip(*held[language], strict=True))
            order = codes.argsort()
            codes, numbers = codes[order], numbers[order]
            first = np.flatnonzero(np.append(True, codes[1:] != codes[:-1]))
            held[language] = [(codes[first], np.add.reduceat(numbers, first))]
            sizes[language] = 0

        for batch, data, offsets in text_blocks(batches, "text"):
            codes, starts = sequences(data, offsets)
            names = batch.column(0).to_numpy(zero_copy_only=False)
            for language in set(names):
                mine = codes[np.repeat(names == language, np.diff(starts))]
                found, numbers = np.unique(mine, return_counts=True)
                held.setdefault(language, []).append((found, numbers))
                sizes[language] = sizes.get(language, 0) + len(found)
                if sizes[language] > HELD:
                    together(language)
        for language in held:
            together(language)
            codes, numbers = held[language][0]
            yield pa.RecordBatch.from_arrays(
                [pa.array([language] * len(codes), pa.string()), pa.array(codes), pa.array(numbers)], ["language", "code", "n"]
            )

    parts = docs.select("language", "text").mapInArrow(counted, "language string, code int, n long")
    return parts.groupBy("language", "code").agg(F.sum("n").alias("n"))


@dataclass(frozen=True)
class NgramModel:
    """Log2 probabilities: of seen sequences by sorted code; of shorter ones and of backing off, by code."""

    codes: np.ndarray
    seen: np.ndarray
    shorter: np.ndarray
    back_off: np.ndarray

    def log_probabilities(self, codes: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        rest = self.back_off[codes >> BITS] + self.shorter[codes & (len(self.shorter) - 1)]
        return np.where(self.codes[at] == codes, self.seen[at], rest)


def _discounts(counts: np.ndarray) -> np.ndarray:
    """What to take off counts of 0, 1, 2 and more, from how many sequences were seen once to four times."""
    once, twice, thrice, four = np.bincount(np.minimum(counts, 5), minlength=6)[1:5]
    y = once / max(once + 2 * twice, 1)
    found = [0.0] + [k - (k + 1) * y * more / max(these, 1) for k, these, more in ((1, once, twice), (2, twice, thrice), (3, thrice, four))]
    return np.clip(found, [0, 0.05, 0.05, 0.05], [0, 1, 2, 3])


def _smoothed(codes: np.ndarray, counts: np.ndarray, shorter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities of the seen sequences, and the weight of the shorter model after each context."""
    off = _discounts(counts)[np.minimum(counts, 3)]
    context = codes >> BITS
    total = np.bincount(context, counts, minlength=len(shorter))
    weight = np.bincount(context, off, minlength=len(shorter)) / np.maximum(total, 1)
    weight[total == 0] = 1.0
    return (counts - off) / total[context] + weight[context] * shorter[codes & (len(shorter) - 1)], weight


def kneser_ney(codes: np.ndarray, counts: np.ndarray) -> NgramModel:
    """Modified Kneser-Ney from counts of full sequences; shorter ones count by how many sequences they end."""
    order = codes.argsort()
    codes, counts = codes[order], counts[order]
    levels = [(codes, counts)]
    for length in range(ORDER - 1, 0, -1):
        levels.append(np.unique(levels[-1][0] & ((1 << (BITS * length)) - 1), return_counts=True))
    shorter = np.full(1, 1 / CLASSES)
    for found, numbers in levels[:0:-1]:
        seen, weight = _smoothed(found, numbers, shorter)
        longer = np.repeat(weight, CLASSES) * np.tile(shorter, CLASSES)
        longer[found] = seen
        shorter = longer
    seen, weight = _smoothed(codes, counts, shorter)
    return NgramModel(codes, np.log2(seen), np.log2(shorter), np.log2(weight))


PARTS = ("codes", "seen", "shorter", "back_off")


def train_models(docs: DataFrame) -> dict[str, NgramModel]:
    """A model per language of docs (language, text)."""

    def fitted(counts: pd.DataFrame) -> pd.DataFrame:
        model = kneser_ney(counts["code"].to_numpy(), counts["n"].to_numpy())
        parts = [getattr(model, name).tobytes() for name in PARTS]
        return pd.DataFrame([[counts["language"].iloc[0], *parts]], columns=["language", *PARTS])

    rows = count_sequences(docs).groupBy("language").applyInPandas(fitted, "language string, " + ", ".join(f"{p} binary" for p in PARTS))
    kinds = (np.int32, np.float64, np.float64, np.float64)
    return {r["language"]: NgramModel(*[np.frombuffer(r[p], k) for p, k in zip(PARTS, kinds, strict=True)]) for r in rows.toLocalIterator()}


def _per_text(marks: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sums of ``marks`` between consecutive ends."""
    return np.diff(np.append(0, np.cumsum(marks, dtype=np.int64))[ends])


def repetition(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Per text of a block: words, characters in words, symbols, repeated lines, and words in repeated windows."""
    texts = np.arange(len(offsets) - 1)
    starts, ends, first = word_places(data, offsets)
    bytes_ = RollingSums(data.astype(np.uint64) + np.uint64(1), BYTE_FACTOR)

    sums = RollingSums(bytes_.of(starts, ends), WORD_FACTOR)
    owner = np.repeat(texts, np.diff(first))
    at = np.arange(len(starts))
    at = at[at + WINDOW <= first[1:][owner]] if len(at) else at
    apart = mix(texts.astype(np.uint64) + np.uint64(1))
    _, which, times = np.unique(sums.of(at, at + WINDOW) ^ apart[owner[at]], return_inverse=True, return_counts=True)
    at = at[times[which] > 1]
    cover = np.zeros(len(starts) + 1, dtype=np.int64)
    cover[at] += 1
    cover[at + WINDOW] -= 1

    breaks = np.flatnonzero(data == 0x0A)
    line_starts = np.sort(np.concatenate((offsets[:-1], breaks + 1)))
    line_ends = np.sort(np.concatenate((offsets[1:], breaks)))
    in_text = np.repeat(texts, _per_text(data == 0x0A, offsets) + 1)
    with_word = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    lines = bytes_.of(line_starts, line_ends)[with_word] ^ apart[in_text[with_word]]
    _, kept = np.unique(lines, return_index=True)
    again = np.ones(len(lines), dtype=bool)
    again[kept] = False

    begins = (data & 0xC0) != 0x80
    blank = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    return {
        "n_words": np.diff(first),
        "word_chars": _per_text(begins & ~blank, offsets),
        "n_symbols": _per_text(np.isin(data, np.frombuffer(SYMBOLS, np.uint8)), offsets),
        "n_dup_lines": np.bincount(in_text[with_word][again], minlength=len(texts)),
        "n_repeat_words": _per_text(np.cumsum(cover[:-1]) > 0, first),
    }


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def measure_texts(docs: DataFrame, models: dict[str, NgramModel]) -> DataFrame:
    """Rows (key, language, the repetition counts, bits): bits per character under the model of the text's language."""
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_blocks(batches, "text"):
            codes, starts = sequences(data, offsets)
            names = batch.column(1).to_numpy(zero_copy_only=False)
            bits = np.zeros(len(names))
            for language in set(names):
                mine = names == language
                found = shared.value[language].log_probabilities(codes[np.repeat(mine, np.diff(starts))])
                lengths = np.diff(starts)[mine]
                bits[mine] = -np.add.reduceat(found, np.append(0, np.cumsum(lengths)[:-1])) / lengths
            counts = repetition(data, offsets)
            columns = [*batch.columns[:2], *[pa.array(counts[c], pa.int64()) for c in COUNTS], pa.array(bits)]
            yield pa.RecordBatch.from_arrays(columns, ["key", "language", *COUNTS, "bits"])

    kind = docs.schema["key"].dataType.simpleString()
    schema = f"key {kind}, language string, " + "".join(f"{c} long, " for c in COUNTS) + "bits double"
    return docs.select("key", "language", "text").mapInArrow(measured, schema)


def fails_basics(least_words: int = 10, most_repeated: int = 20) -> Column:
    """Whether a text is too short, or more than ``most_repeated`` percent of its words are in repeated windows."""
    return (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))


def judge_quality(
    docs: DataFrame,
    text: str = "text",
    key: str = "doc_id",
    language: str = "lang",
    reach: float = 3.0,
    noise: float = 4.0,
    languages: int = 100,
) -> DataFrame:
    """One row per document: key, language, repetition counts, base_failed, perplexity, lowest, highest, kept.

    A document is kept if it passes the basic rules and its perplexity per
    character lies in its language's band: the middle half of the language's
    documents that pass, widened on both sides by ``reach`` times its own width
    (on a log scale) and, since short texts vary more, by ``noise`` bits over the
    square root of the text's characters.  The ``languages`` most common ones have a model each; all
    other documents, those without a language too, share one.  Null and empty
    texts have no words and fail.
    """
    named = F.coalesce(F.col(language).cast("string"), F.lit(""))
    common = docs.groupBy(named.alias("language")).count().filter("language <> ''").orderBy(F.desc("count"), "language").limit(languages)
    own = [r["language"] for r in common.collect()]
    texts = docs.select(F.col(key).alias("key"), F.when(named.isin(own), named).otherwise("").alias("language"), F.col(text).alias("text"))
    measured = stored(measure_texts(texts, train_models(texts)).withColumn("base_failed", fails_basics()), "perplexities")
    quarters = F.percentile_approx("bits", [0.25, 0.75], 10_000)
    bands = measured.filter("not base_failed").groupBy("language").agg(quarters.alias("q"))
    margin = reach * (F.col("q")[1] - F.col("q")[0])
    bands = bands.select(F.col("language").alias("_language"), (F.col("q")[0] - margin).alias("low"), (F.col("q")[1] + margin).alias("high"))
    inside = ~F.col("base_failed") & F.col("bits").between(F.col("low"), F.col("high"))
    slack = F.lit(noise) / F.sqrt(F.greatest("word_chars", F.lit(1)))
    placed = measured.join(F.broadcast(bands), F.col("language") == F.col("_language"), "left")
    return placed.withColumns({"low": F.col("low") - slack, "high": F.col("high") + slack}).select(
        "key",
        "language",
        *COUNTS,
        "base_failed",
        F.pow(F.lit(2.0), "bits").alias("perplexity"),
        F.pow(F.lit(2.0), "low").alias("lowest"),
        F.pow(F.lit(2.0), "high").alias("highest"),
        F.coalesce(inside, F.lit(False)).alias("kept"),
    )
