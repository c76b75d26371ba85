"""Scoring texts with a hidden Markov language model.

A text is its words, with A-Z in lower case, and one end.  Hidden states emit
word classes: each of the ``FREQUENT`` most frequent words is a class of its
own, and all other words fall into classes by their last two bytes.  Within a
class a word is drawn by its count in the training texts:

    P(text) = P(classes | states summed out) * product of P(word | class)

The first factor comes from the scaled forward recursion over the whole text.
The counts behind the second are those of the whole training corpus; words too
rare for the broadcast table meet their counts in a join.  Every class keeps half
a count for a word never seen, so all texts have a probability.

Training starts on a bounded sample of pieces from all over the texts, and goes on
with Baum-Welch iterations over all training texts, whose expected counts are summed
across partitions, until their likelihood settles.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spark_validity.llm.staging import stored
from spark_validity.llm.text_hashes import text_blocks, word_hashes, word_places

STATES = 8
FREQUENT = 4_000
#: Every task holds the counts of words that make up at least this share of all words, so at most a
#: million of them; all others are joined.
HEAD_SHARE = 1e-6
TAILS = 256
END = FREQUENT + TAILS
CLASSES = END + 1
#: Words of the sample on which the first iterations run.
SAMPLE_WORDS = 400_000
#: Iterations end when one adds less than this to the log likelihood of a word, on the sample and on all texts.
SETTLED = 0.002
#: Length of the pieces into which texts are cut for training, and words handled at a time.
PIECE, AT_ONCE = 256, 3_000_000
#: Words trained on at a time; each takes some 150 bytes.
TRAINED_AT_ONCE = 500_000
#: Weight of the overall class frequencies in each state's emissions, in words.
PRIOR = 20.0


@dataclass(frozen=True)
class Counts:
    """Counts of the most frequent words, sorted by hash, and totals of the training texts."""

    words: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    tail_norm: np.ndarray
    tokens: int
    distinct: int
    texts: int


@dataclass(frozen=True)
class HiddenMarkov:
    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray


def _words_and_tails(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every word, its class if it is not frequent, and the first word of each text."""
    hashes, first = word_hashes(data, offsets, lower=True)
    starts, ends, _ = word_places(data, offsets)
    last = data[ends - 1].astype(np.int64) if len(ends) else np.zeros(0, np.int64)
    before = np.where(ends - starts > 1, data[np.maximum(ends - 2, 0)], 0) if len(ends) else last
    return hashes.view(np.int64), FREQUENT + (last * 31 + before * 7) % TAILS, first


def _summed(words: list, tails: list, counts: list) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    found, first, at = np.unique(np.concatenate(words), return_index=True, return_inverse=True)
    return found, np.concatenate(tails)[first], np.bincount(at, np.concatenate(counts), len(found)).astype(np.int64)


def count_words(texts: DataFrame) -> DataFrame:
    """Rows (word, tail, n) for the distinct words of ``texts`` (text); equal words are added up before the shuffle."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []

        def flushed(rows):
            return pa.RecordBatch.from_arrays([pa.array(x) for x in rows], ["word", "tail", "n"])

        for _, data, offsets in text_blocks(batches, "text"):
            words, tails, _ = _words_and_tails(data, offsets)
            held.append(_summed([words], [tails], [np.ones(len(words))]))
            if sum(len(x[0]) for x in held) > 1_000_000:
                held = [_summed(*zip(*held, strict=True))]
                if len(held[0][0]) > 700_000:
                    yield flushed(held.pop())
        if held:
            yield flushed(_summed(*zip(*held, strict=True)))

    found = texts.mapInArrow(counted, "word long, tail long, n long")
    return found.groupBy("word").agg(F.first("tail").alias("tail"), F.sum("n").alias("n"))


def _head(words: DataFrame, texts: int) -> Counts:
    total = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    top = words.filter(F.col("n") >= HEAD_SHARE * total["n"]).toPandas().sort_values(["n", "word"], ascending=[False, True])
    classes = np.where(np.arange(len(top)) < FREQUENT, np.arange(len(top)), top["tail"]).astype(np.int16)
    sums = {r["tail"]: (r["n"], r["v"]) for r in words.groupBy("tail").agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect()}
    size = np.array([sums.get(FREQUENT + i, (0, 0)) for i in range(TAILS)], dtype=np.float64)
    for tail, n in zip(top["tail"][:FREQUENT], top["n"][:FREQUENT], strict=True):
        size[tail - FREQUENT] -= (n, 1)
    order = np.argsort(top["word"].to_numpy())
    return Counts(
        top["word"].to_numpy()[order],
        top["n"].to_numpy()[order],
        classes[order],
        np.log10(size[:, 0] + 0.5 * (size[:, 1] + 1)),
        int(total["n"]) + texts,
        int(total["v"]) + (texts > 0),
        texts,
    )


def _per_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate(([0], np.cumsum(values)))[first])


def encode(docs: DataFrame, shared) -> DataFrame:
    """Rows (key, train, classes, rare, known, head_log, tail_log) of ``docs`` (key, train, text).

    ``classes`` holds two bytes a token, ``rare`` the words outside the broadcast
    table.  The logs are the parts of both scores that the table gives.
    """

    def encoded(batches):
        head: Counts = shared.value
        logs = np.log10(head.counts + 0.5)
        end_log = np.log10(head.texts + 0.5)
        for rows, data, offsets in text_blocks(batches, "text"):
            words, classes, first = _words_and_tails(data, offsets)
            at = np.minimum(np.searchsorted(head.words, words), max(len(head.words) - 1, 0))
            inside = head.words[at] == words if len(head.words) else np.zeros(len(words), bool)
            classes[inside] = head.classes[at[inside]]
            log = np.zeros(len(words))
            log[inside] = logs[at[inside]]
            tail = classes >= FREQUENT
            tail_log = np.where(tail, log - head.tail_norm[np.where(tail, classes - FREQUENT, 0)], 0.0)
            with_end = np.insert(classes, first[1:], END).astype("<i2")
            ends = first + np.arange(len(first))
            rare = np.flatnonzero(~inside)
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column(0),
                    rows.column(1),
                    pa.array([with_end[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.binary()),
                    pa.ListArray.from_arrays(pa.array(np.searchsorted(rare, first).astype(np.int32)), pa.array(words[rare])),
                    pa.array(_per_text(inside, first).astype(np.int64) + (head.texts > 0)),
                    pa.array(_per_text(log, first) + end_log),
                    pa.array(_per_text(tail_log, first)),
                ],
                ["key", "train", "classes", "rare", "known", "head_log", "tail_log"],
            )

    kind = docs.schema["key"].dataType.simpleString()
    return docs.select("key", "train", "text").mapInArrow(
        encoded, f"key {kind}, train boolean, classes binary, rare array<bigint>, known long, head_log double, tail_log double"
    )


def _pieces(texts: list[bytes], longest: int | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All classes in a row, with the start and length of each text or piece, longest first."""
    sizes = np.array([len(t) // 2 for t in texts])
    starts = np.cumsum(sizes) - sizes
    if longest:
        parts = -(-sizes // longest)
        number = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        starts, sizes = np.repeat(starts, parts) + number * longest, np.minimum(np.repeat(sizes, parts) - number * longest, longest)
    order = np.argsort(-sizes, kind="stable")
    return np.frombuffer(b"".join(texts), "<i2"), starts[order], sizes[order]


def log_likelihoods(texts: list[bytes], model: HiddenMarkov) -> np.ndarray:
    """log10 probability of each class sequence by the scaled forward recursion, all texts in step."""
    classes, starts, sizes = _pieces(texts, None)
    total = np.zeros(len(texts))
    emit = np.ascontiguousarray(model.emit.T)
    active = np.searchsorted(-sizes, -np.arange(sizes[0] if len(sizes) else 0), "left")
    state = np.tile(model.start, (len(texts), 1))
    for t, n in enumerate(active):
        state = (state[:n] @ model.move if t else state[:n]) * emit[classes[starts[:n] + t]]
        scale = state.sum(axis=1)
        total[:n] += np.log10(scale)
        state /= scale[:, None]
    out = np.empty(len(texts))
    out[np.argsort(-np.array([len(t) // 2 for t in texts]), kind="stable")] = total
    return out


def expected_counts(texts: list[bytes], model: HiddenMarkov) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Baum-Welch counts of starts, moves and emissions for texts cut into pieces, and their log likelihood (one value)."""
    classes, starts, sizes = _pieces(texts, PIECE)
    emit = np.ascontiguousarray(model.emit.T)
    active = np.searchsorted(-sizes, -np.arange(sizes[0]), "left")
    forward, seen = [], []
    likelihood = np.zeros(1)
    state = np.tile(model.start, (len(sizes), 1))
    for t, n in enumerate(active):
        seen.append(classes[starts[:n] + t])
        state = (state[:n] @ model.move if t else state[:n]) * emit[seen[-1]]
        scale = state.sum(axis=1, keepdims=True)
        likelihood += np.log(scale).sum()
        state = state / scale
        forward.append(state)
    moves = np.zeros_like(model.move)
    later = np.ones((0, len(model.start)))
    for t in range(len(active) - 1, -1, -1):
        n, m = active[t], len(later)
        back = np.ones((n, len(model.start)))
        if m:
            ahead = emit[seen[t + 1]] * later
            joint = ahead @ model.move.T
            norm = (forward[t][:m] * joint).sum(axis=1, keepdims=True)
            moves += forward[t][:m].T @ (ahead / norm)
            back[:m] = joint / norm
        later = back
        forward[t] = forward[t] * back
    all_seen, all_states = np.concatenate(seen), np.concatenate(forward)
    emissions = np.array([np.bincount(all_seen, all_states[:, s], CLASSES) for s in range(len(model.start))])
    return forward[0].sum(axis=0), moves * model.move, emissions, likelihood


def _updated(counts: tuple[np.ndarray, ...]) -> HiddenMarkov:
    start, move, emissions = counts[:3]
    overall = emissions.sum(axis=0) + 0.01
    emit = emissions + PRIOR * overall / overall.sum()
    move = move + 0.1
    return HiddenMarkov((start + 0.1) / (start + 0.1).sum(), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=1, keepdims=True))


def _grouped(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[tuple[list[pa.RecordBatch], list[bytes]]]:
    """Batches gathered until their texts have AT_ONCE tokens."""
    held, texts, size = [], [], 0
    for batch in batches:
        held.append(batch)
        found = batch.column(column).to_pylist()
        texts += found
        size += sum(map(len, found))
        if size > 2 * AT_ONCE:
            yield held, texts
            held, texts, size = [], [], 0
    if texts:
        yield held, texts


def _until_settled(model: HiddenMarkov, counts) -> HiddenMarkov:
    """Baum-Welch iterations with the counts that ``counts`` finds for a model, until they add little."""
    before = -np.inf
    while True:
        found = counts(model)
        each = float(found[3][0]) / max(found[2].sum(), 1.0)
        model = _updated(found)
        if each - before < SETTLED:
            return model
        before = each


def train_states(encoded: DataFrame) -> HiddenMarkov:
    """Fits the hidden states: first on a sample, then on all training texts."""
    spark = encoded.sparkSession
    train = encoded.filter("train").select("key", "classes")
    last = F.floor((F.length("classes") - 1) / F.lit(2 * PIECE))
    pieces = train.select("key", "classes", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("piece"))
    cut = pieces.select(
        F.xxhash64("key", "piece").alias("order"), F.expr(f"substring(classes, cast(piece * {2 * PIECE} as int) + 1, {2 * PIECE})").alias("c")
    )
    sample = [bytes(r["c"]) for r in cut.orderBy("order", "c").limit(SAMPLE_WORDS // PIECE).collect()]
    random = np.random.default_rng(11)
    near = np.full((STATES, STATES), 0.1 / STATES) + np.eye(STATES) * 0.9
    seen = np.bincount(np.frombuffer(b"".join(sample), "<i2"), minlength=CLASSES) + 0.01
    first = seen * random.gamma(2.0, size=(STATES, CLASSES))
    model = HiddenMarkov(np.full(STATES, 1 / STATES), near, first / first.sum(axis=1, keepdims=True))
    if not sample:
        return model
    sizes = (STATES, STATES * STATES, STATES * CLASSES, 1)

    def over_all(current: HiddenMarkov) -> list[np.ndarray]:
        shared = spark.sparkContext.broadcast(current)

        def counted(batches):
            total = np.zeros(sum(sizes))
            for texts in _together(batches):
                total += np.concatenate([x.ravel() for x in expected_counts(texts, shared.value)])
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["at", "n"])

        sums = np.zeros(sum(sizes))
        for r in train.select("classes").mapInArrow(counted, "at long, n double").groupBy("at").agg(F.sum("n").alias("n")).toPandas().itertuples():
            sums[r.at] = r.n
        start, move, emissions, likelihood = np.split(sums, np.cumsum(sizes)[:-1])
        return [start, move.reshape(STATES, STATES), emissions.reshape(STATES, CLASSES), likelihood]

    return _until_settled(_until_settled(model, lambda m: expected_counts(sample, m)), over_all)


def _together(batches: Iterator[pa.RecordBatch]) -> Iterator[list[bytes]]:
    """Texts and parts of long ones, so many at a time that they have about TRAINED_AT_ONCE words."""
    held, size = [], 0
    longest = 2 * PIECE * (TRAINED_AT_ONCE // PIECE)
    for batch in batches:
        for text in batch.column(0).to_pylist():
            for at in range(0, len(text), longest):
                held.append(text[at : at + longest])
                size += len(held[-1])
                if size >= longest:
                    yield held
                    held, size = [], 0
    if held:
        yield held


def score_texts(docs: DataFrame, train: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per document: key, train, n_tokens, n_known, train_tokens, base_score, score.

    ``train`` names the boolean column that says which texts to learn from.
    ``base_score`` is the log10 probability by smoothed word counts alone,
    ``score`` that of the hidden Markov model.  A null or empty text is just an
    end.  Without training texts every word is unknown.
    """
    spark = docs.sparkSession
    named = docs.select(F.col(key).alias("key"), F.coalesce(F.col(train), F.lit(False)).alias("train"), F.col(text).alias("text"))
    learned = named.filter("train")
    words = stored(count_words(learned.select("text")), "word-counts")
    head = _head(words, learned.count())
    encoded = stored(encode(named, spark.sparkContext.broadcast(head)), "word-classes")
    model = spark.sparkContext.broadcast(train_states(encoded))

    rare = encoded.select("key", F.explode("rare").alias("word"))
    counted = rare.join(words.select("word", "n"), "word", "left").groupBy("key").agg(
        F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_log"), F.count("n").alias("rare_known")
    )

    def scored(batches):
        for held, texts in _grouped(batches, 1):
            found = log_likelihoods(texts, model.value)
            table = pa.Table.from_batches(held).combine_chunks()
            sizes = pa.array([len(t) // 2 for t in texts], pa.int64())
            yield from table.drop(["classes"]).append_column("n_tokens", sizes).append_column("forward", pa.array(found)).to_batches()

    kind = named.schema["key"].dataType.simpleString()
    forward = encoded.select("key", "classes", "train", "known", "head_log", "tail_log").mapInArrow(
        scored, f"key {kind}, train boolean, known long, head_log double, tail_log double, n_tokens long, forward double"
    )
    rare_log = F.coalesce("rare_log", F.lit(0.0))
    norm = float(np.log10(head.tokens + 0.5 * (head.distinct + 1)))
    return forward.join(counted, "key", "left").select(
        "key",
        "train",
        "n_tokens",
        (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(head.tokens).cast("long").alias("train_tokens"),
        (F.col("head_log") + rare_log - F.col("n_tokens") * norm).alias("base_score"),
        (F.col("forward") + F.col("tail_log") + rare_log).alias("score"),
    )
