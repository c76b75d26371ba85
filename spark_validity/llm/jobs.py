"""Whole-table jobs of these operators; each takes (spark, folder of Parquet tables)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_validity.llm import (
    decontamination,
    language,
    language_model,
    main_text,
    mixing,
    near_duplicates,
    nearest_vectors,
    perplexity,
    repeated_passages,
    secrets,
    web_archive,
    whitening,
)
from spark_validity.llm.staging import held_out, stored
from spark_validity.sources.workspace import scratch_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many secrets of each kind, digests of their places, and how many are live."""
    docs = _table(spark, folder, "documents")
    spans = secrets.scan_secrets(docs)
    order = {k.name: i for i, k in enumerate(secrets.KINDS)}
    number = F.create_map(*[F.lit(x) for pair in order.items() for x in pair])[F.col("kind")]
    place = F.struct("start", number.alias("no"), F.concat_ws(":", "kind", "start", "end").alias("span"))
    base = F.col("kind") != "opaque"

    def listed(places: Column) -> Column:
        return F.array_join(F.transform(F.array_sort(places), lambda x: x["span"]), ",")

    per_doc = spans.groupBy(F.col("repository").alias("_doc")).agg(
        *[F.count_if(F.col("kind") == k).alias(f"n_{k}") for k in ("assign", "access", "hex")],
        listed(F.collect_list(F.when(base, place))).alias("_base"),
        listed(F.collect_list(place)).alias("spans"),
        F.count_if("live").alias("n_live"),
    )
    joined = docs.select("doc_id").join(per_doc, docs["doc_id"] == F.col("_doc"), "left")
    counts = {c: F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ("n_assign", "n_access", "n_hex", "n_live")}
    return joined.select(
        "doc_id",
        counts["n_assign"],
        counts["n_access"],
        counts["n_hex"],
        F.sha2(F.coalesce("_base", F.lit("")), 256).alias("base_sha256"),
        F.coalesce("spans", F.lit("")).alias("spans"),
        counts["n_live"],
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, its source's words and target, and the words that the mix takes."""
    mixed = mixing.mix_copies(_table(spark, folder, "documents"))
    return mixed.select(
        F.col("key").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies"
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and how much of it."""
    return decontamination.contaminated(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def near_duplicates_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the size of its shingle set, its group of near-duplicates, and whether it stays."""
    groups = near_duplicates.near_duplicate_groups(_table(spark, folder, "documents"))
    return groups.select(
        F.col("key").alias("doc_id"),
        "n_shingles",
        F.col("component").alias("component_id"),
        (F.col("key") == F.col("component")).alias("kept"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its language as predicted from the text, by a model trained on three quarters of them."""
    docs = _table(spark, folder, "documents")
    kept_out = held_out(F.col("doc_id"), 4, 2)
    model = language.train_language_model(docs.filter(~kept_out))
    return language.identify_language(docs, model).select(
        F.col("key").alias("doc_id"),
        F.coalesce(held_out(F.col("key"), 4, 2), F.lit(False)).alias("held_out"),
        F.col("language").alias("lang_pred"),
        "score",
    )


def passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, how many of them repeat an earlier document, and a digest of the rest."""
    cut = repeated_passages.remove_repeated_passages(_table(spark, folder, "documents"))
    return cut.select(F.col("key").alias("doc_id"), "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other rows, by cosine, of every fiftieth row of ``embeddings``."""
    found = nearest_vectors.nearest_vectors(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
    return found.select(F.col("query").alias("query_id"), "rank", F.col("key").alias("vec_id"), "score")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes ``pages`` as web archives, reads them back, and reports every page's payload as found there."""
    archive = scratch_path(spark, "warc")
    web_archive.write_archive(_table(spark, folder, "pages"), archive)
    found = stored(
        web_archive.read_archive(spark, archive).select(
            "page_id", F.length("payload").cast("long").alias("payload_bytes"), "payload_digest", "record_type", "refers_to"
        ),
        "archived",
    )
    sizes = found.filter("record_type = 'response'").select(F.col("page_id").alias("_page"), F.col("payload_bytes").alias("_bytes"))
    return found.join(sizes, found["refers_to"] == F.col("_page"), "left").select(
        "page_id", F.coalesce("payload_bytes", "_bytes").alias("payload_bytes"), "payload_digest", "record_type", "refers_to"
    )


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Per page: its address and the text of its article."""
    pages = _table(spark, folder, "pages")
    texts = main_text.extract_main_text(
        pages.withColumn("page", F.struct("page_id", "url")), main_text.train_content_model(pages), key="page"
    )
    return texts.select("key.page_id", "key.url", "text", F.length("text").cast("long").alias("n_chars"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its log10 probability under word counts alone and under the hidden Markov model.

    Both learn from four fifths of the documents and score all of them.
    """
    docs = _table(spark, folder, "documents").withColumn("train", ~held_out(F.col("doc_id"), 5, 1))
    scored = language_model.score_texts(docs, "train")
    return scored.select(
        F.col("key").alias("doc_id"), (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable row of ``embeddings`` along the 32 leading components of all of them, with unit variance."""
    rows = whitening.whole_numbers(_table(spark, folder, "embeddings"))
    return whitening.whiten(rows, whitening.fit_whitening(rows)).withColumnRenamed("key", "vec_id")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how much it repeats itself, its perplexity, and whether it stays."""
    judged = perplexity.judge_quality(_table(spark, folder, "documents"))
    return judged.select(
        F.col("key").alias("doc_id"),
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "language",
        "perplexity",
        "lowest",
        "highest",
    )
