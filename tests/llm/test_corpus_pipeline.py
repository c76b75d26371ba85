"""The stages of the corpus pipeline on odd rows. All texts, secrets and ids here are made up for the tests."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

CLASHES = ("_key", "_row", "_copy", "_times", "_copies", "_others", "row", "spans")
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, language string, copies long, copy long, key string, "
COLUMNS += ", ".join(f"{c} string" for c in CLASHES)
SECRET = "password = Zq81mmPw02Lk99"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    rand = random.Random(4)
    words = ["".join(rand.choices("abcdefghij", k=5)) for _ in range(400)]

    def text():
        return " ".join(rand.choices(words, k=60))

    texts = {i: text() for i in range(1, 13)}
    leak = text()
    rows = [*texts.items(), (5, texts[5]), (6, text()), (20, texts[1]), (21, f"{texts[2]} more"), (22, leak), (None, text())]
    rows += [(None, f"{text()} {SECRET}"), (23, None), (24, ""), (25, "12 !?")]
    docs = [(i, t, None if i == 3 else "xx", None if i == 4 else f"s{n % 2}", len(t or ""), "clash", -1, -1, "clash", *CLASHES) for n, (i, t) in enumerate(rows)]
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(docs, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, leak), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, dict(enumerate(rows))


def test_stages_keep_clean_rows_once(spark, tables):
    folder, rows = tables
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    given = Counter(rows.values())
    expected = [
        Counter({r: n for r, n in given.items() if r[0] not in (23, 24, 25)}),
        Counter({r: 1 for r in given if r[0] not in (20, 21, 23, 24, 25)}),
        Counter({r: 1 for r in given if r[0] not in (20, 21, 22, 23, 24, 25)}),
        Counter({(i, t.replace(SECRET, "[secret]")): 1 for i, t in given if i not in (20, 21, 22, 23, 24, 25)}),
    ]
    for (_, stage), wanted in zip(corpus_pipeline.STAGES, expected, strict=False):
        docs = corpus_pipeline.stored(stage(spark, docs, folder), "stage")
        assert docs.columns == [c.split()[0] for c in COLUMNS.split(", ")]
        assert Counter((r["doc_id"], r["text"]) for r in docs.collect()) == wanted
    mixed = corpus_pipeline.mixed_sources(spark, docs, folder)
    found = Counter((r["doc_id"], r["text"]) for r in mixed.collect())
    assert set(found) <= set(expected[-1]) and max(found.values()) <= 3


def test_single_stages_do_not_multiply_repeated_rows(spark, tables):
    folder, rows = tables
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    secret_free = corpus_pipeline.without_live_secrets(spark, docs, folder)
    assert secret_free.count() == len(rows)
    mixed = corpus_pipeline.mixed_sources(spark, docs, folder)
    assert mixed.groupBy("doc_id", "text", "copy").count().agg({"count": "max"}).first()[0] <= 2


def test_documents_without_any_language_label_stay(spark, tables):
    folder, rows = tables
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumn("lang", F.lit(None).cast("string"))
    found = corpus_pipeline.known_language(spark, docs, folder)
    assert found.columns == docs.columns
    assert Counter((r["doc_id"], r["text"]) for r in found.collect()) == Counter(r for r in rows.values() if r[0] not in (23, 24, 25))


def test_empty_table(spark, tables):
    folder, _ = tables
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0
