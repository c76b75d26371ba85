"""Removing passages that already stand in an earlier document.

A window is ``WINDOW`` consecutive words.  Its repeats are found by anchors:
shorter runs of words that are hashed only at places whose number modulo
``PERIOD`` lies in a difference cover.  Any two places differ by a difference of
two members of the cover, so two equal windows always have an equal anchor at
the same distance from their starts, wherever they stand in their texts.
Anchors that occur in two documents lead to the windows around them, and only
those windows are hashed as a whole and compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spark_validity.llm.staging import stored
from spark_validity.llm.text_hashes import WORD_FACTOR, RollingSums, text_blocks, word_hashes

WINDOW = 50
PERIOD = 31
#: Every number below PERIOD is a difference of two of these, modulo PERIOD.
COVER = (0, 1, 3, 8, 12, 18)
ANCHOR = WINDOW - PERIOD + 1


def _places(first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every word: its text, its place in the text, and how many words the text has from there on."""
    sizes = np.diff(first)
    row = np.repeat(np.arange(len(sizes)), sizes)
    at = np.arange(first[-1])
    return row, at - first[row], first[row + 1] - at


def anchors(docs: DataFrame) -> DataFrame:
    """Rows (anchor, key, place) of ``docs`` (key, text), for texts that have a whole window."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        covered = np.isin(np.arange(PERIOD), COVER)
        for rows, data, offsets in text_blocks(batches, "text"):
            hashes, first = word_hashes(data, offsets, lower=False)
            row, place, left = _places(first)
            at = np.flatnonzero(covered[place % PERIOD] & (left >= ANCHOR) & (place + left >= WINDOW))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(RollingSums(hashes, WORD_FACTOR).of(at, at + ANCHOR).view(np.int64)),
                    rows.column(0).take(pa.array(row[at])),
                    pa.array(place[at].astype(np.int32)),
                ],
                ["anchor", "key", "place"],
            )

    return docs.mapInArrow(found, "anchor long, key long, place int")


def _windows_around(texts: DataFrame) -> DataFrame:
    """Rows (window, key, place, later) for all windows around the ``places`` of shared anchors.

    ``later`` says that an anchor in the window also occurs in a document with a smaller key.
    A window that a document holds several times gives one row, with its first place.
    """

    def found(batches):
        for rows, data, offsets in text_blocks(batches, "text"):
            hashes, first = word_hashes(data, offsets, lower=False)
            row, place, left = _places(first)
            shared = rows.column(2)
            begin = first[:-1].repeat(np.diff(shared.offsets.to_numpy()))
            places = shared.flatten()
            at = begin + places.field(0).to_numpy()
            marks = []
            for chosen in (at, at[places.field(1).to_numpy(zero_copy_only=False)]):
                # a window that starts up to PERIOD - 1 words before the anchor contains it
                change = np.zeros(len(hashes) + 1, dtype=np.int64)
                np.add.at(change, chosen - np.minimum(place[chosen], PERIOD - 1), 1)
                np.add.at(change, chosen + 1, -1)
                marks.append(np.cumsum(change[:-1]) > 0)
            start = np.flatnonzero(marks[0] & (left >= WINDOW))
            window = RollingSums(hashes, WORD_FACTOR).of(start, start + WINDOW).view(np.int64)
            order = np.lexsort((start, window, row[start]))
            start, window = start[order], window[order]
            new = np.ones(len(start), dtype=bool)
            new[1:] = (window[1:] != window[:-1]) | (row[start[1:]] != row[start[:-1]])
            at = np.flatnonzero(new)
            later = np.logical_or.reduceat(marks[1][start], at) if len(at) else new
            start = start[at]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(window[at]),
                    rows.column(0).take(pa.array(row[start])),
                    pa.array(place[start].astype(np.int32)),
                    pa.array(later),
                ],
                ["window", "key", "place", "later"],
            )

    return texts.mapInArrow(found, "window long, key long, place int, later boolean")


def _equal_windows(text: bytes, starts: np.ndarray) -> np.ndarray:
    """The starts of all windows of a text that equal one at ``starts``."""
    hashes, _ = word_hashes(np.frombuffer(text, np.uint8), np.array([0, len(text)]), lower=False)
    at = np.arange(len(hashes) - WINDOW + 1)
    windows = RollingSums(hashes, WORD_FACTOR).of(at, at + WINDOW)
    return np.flatnonzero(np.isin(windows, windows[starts]))


def _without(texts: DataFrame) -> DataFrame:
    """Rows (key, n_words, n_removed, kept) of rows (key, text, starts).

    ``kept`` are the words outside the windows at ``starts`` and outside equal windows of the same text.
    """

    def cut(batches):
        for batch in batches:
            for first in range(0, batch.num_rows, 200):
                part = batch.slice(first, 200)
                out = []
                for text, starts in zip(part.column(1), part.column(2), strict=True):
                    words = (text.as_py() or "").encode().split()
                    size = len(words)
                    if starts.is_valid:
                        change = np.zeros(size + 1, dtype=np.int64)
                        at = _equal_windows(text.as_py().encode(), starts.values.to_numpy())
                        change[at] += 1
                        change[at + WINDOW] -= 1
                        words = list(compress(words, np.cumsum(change[:-1]) == 0))
                    out.append((size, size - len(words), b" ".join(words).decode()))
                sizes, removed, kept = zip(*out, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                    ["key", "n_words", "n_removed", "kept"],
                )

    return texts.mapInArrow(cut, "key long, n_words long, n_removed long, kept string")


def remove_repeated_passages(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per document: key, n_words, n_removed, kept (the remaining words, joined by one space).

    A word goes if a window that covers it also starts in a document with a
    smaller key.  Windows are judged on the texts as they came, so the first
    document with a passage keeps it, and repeats inside one document stay.
    Null texts have no words; texts shorter than a window lose nothing.  Keys
    must be whole numbers and unique.
    """
    texts = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    shared = (
        anchors(texts)
        .groupBy("anchor")
        .agg(F.min("key").alias("first_key"), F.max("key").alias("last_key"))
        .filter("first_key < last_key")
        .select("anchor", "first_key")
    )
    places = stored(
        anchors(texts)
        .join(shared, "anchor")
        .groupBy("key")
        .agg(F.collect_list(F.struct("place", (F.col("key") > F.col("first_key")).alias("later"))).alias("places")),
        "shared-anchors",
    )
    windows = stored(_windows_around(texts.join(places, "key").select("key", "text", "places")), "windows")
    earliest = windows.groupBy("window").agg(F.min("key").alias("first_key"), F.max("key").alias("last_key"))
    repeated = stored(
        windows.filter("later")
        .join(earliest.filter("first_key < last_key"), "window")
        .filter("first_key < key")
        .groupBy("key")
        .agg(F.collect_list("place").alias("starts")),
        "repeated-windows",
    )
    return _without(texts.join(repeated, "key", "left").select("key", "text", "starts"))
