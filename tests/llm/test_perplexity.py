"""Quality rules against plain Python, and the n-gram model against its definition.  All texts are made up."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from spark_validity.llm import perplexity

SPACE = "\x20\x09\x0a\x0b\x0c\x0d"


def plain_counts(text):
    words = re.findall(f"[^{SPACE}]+", text or "")
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    times = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(5)}
    lines = [line for line in (text or "").split("\n") if line.strip(SPACE)]
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def made_texts():
    rand = random.Random(4)
    words = ["ab", "é€", "#x", "<a>", " y", "|"]
    texts = ["".join(rand.choice(words) + rand.choice(" \n\t") for _ in range(rand.randrange(90))) for _ in range(60)]
    texts += ["".join(rand.choice(words[:2]) + rand.choice(" \n") for _ in range(300)), "a b c d e\n" * 4, "\n\nx\n x\nx", "no end", " lead"]
    return [*texts, None, "", " \n ", "x", "é"]


def test_counts_equal_plain_python(spark):
    texts = made_texts()
    rows = [(i, t, None if i % 7 == 0 else "xx", i, "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, key long, bits string").repartition(2)
    found = {r["key"]: r for r in perplexity.judge_quality(docs).collect()}
    assert {k: tuple(r[c] for c in perplexity.COUNTS) for k, r in found.items()} == {i: plain_counts(t) for i, t in enumerate(texts)}
    for r in found.values():
        assert r["base_failed"] == (r["n_words"] < 10 or 100 * r["n_repeat_words"] > 20 * r["n_words"])
        assert not (r["kept"] and r["base_failed"])


def plain_sequences(text):
    classes = []
    for c in text:
        blank, known = c in SPACE, {c.lower(): ord(c.lower()) - 96} if c.isascii() and c.isalpha() else {}
        k = 0 if blank else known.get(c.lower(), 27 if c in "0123456789" else 28 + c.encode()[-1] % 64 % 36)
        if not (blank and classes and classes[-1] == 0):
            classes.append(k)
    line = [0, 0, 0, *classes, 0]
    return [sum(k << 6 * (3 - j) for j, k in enumerate(line[i : i + 4])) for i in range(len(line) - 3)]


def test_sequences_equal_a_walk_over_characters():
    texts = [t or "" for t in made_texts()]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    offsets = np.cumsum([0, *[len(t.encode()) for t in texts]])
    codes, starts = perplexity.sequences(data, offsets)
    assert [list(codes[a:b]) for a, b in zip(starts, starts[1:])] == [plain_sequences(t) for t in texts]


def test_probabilities_add_up_after_every_context():
    rand = np.random.default_rng(3)
    codes, counts = np.unique(rand.zipf(1.3, 4000) % 5000 * 977 % 2**24, return_counts=True)
    model = perplexity.kneser_ney(codes.astype(np.int32), counts)
    for context in [*(codes[:20] >> 6), 0, 2**18 - 1]:
        after = (int(context) << 6) + np.arange(64)
        assert np.exp2(model.log_probabilities(after)).sum() == pytest.approx(1)


def test_noise_is_rejected_and_plain_texts_stay(spark):
    rand = random.Random(8)
    words = ["the", "river", "was", "calm", "and", "boats", "went", "by", "in", "rain", "while", "people", "sang", "old", "songs"]
    plain = [" ".join(rand.choices(words, k=rand.randrange(30, 200))) for _ in range(200)]
    noise = ["".join(chr(rand.randrange(33, 126)) + " " * (i % 6 == 5) for i in range(600)) for _ in range(4)]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(plain + noise)], "doc_id long, text string, lang string")
    kept = {r["key"] for r in perplexity.judge_quality(docs).filter("kept").collect()}
    assert kept == set(range(200))


def test_no_documents(spark):
    assert perplexity.judge_quality(spark.createDataFrame([], "doc_id long, text string, lang string")).count() == 0
