"""From raw documents to a training mix, in five stages.

Each stage takes (spark, docs, folder of tables) and returns the documents that
go on; all but the last return the columns of ``documents``.  ``run`` writes the
result of every stage as Parquet and hands the written table to the next one, so
a lost executor costs at most the stage at hand.

Ids may be null or repeat: a row is known by its id and its text, so no stage
mixes up rows that share an id or multiplies them.  Further columns of any name
but ``copy`` pass through, and empty tables stay empty.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_validity.llm import decontamination, language, mixing, near_duplicates, secrets
from spark_validity.llm.staging import stored

#: Columns of ``documents``; the others stay out of the way.
COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
#: Column that tells rows apart within a stage.
ROW = "_row"

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _others_aside(stage: Stage) -> Stage:
    """Packs all further columns into one while ``stage`` works, so that their names cannot clash with its own."""

    @wraps(stage)
    def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        others = [c for c in docs.columns if c not in COLUMNS]
        if not others:
            return stage(spark, docs, folder)
        result = stage(spark, docs.select(*COLUMNS, F.struct(*[docs[c] for c in others]).alias("_others")), folder)
        added = [c for c in result.columns if c not in (*COLUMNS, "_others")]
        kept = [c for c in docs.columns if c not in added]
        return result.select(*[F.col(c) if c in COLUMNS else F.col("_others").getField(c).alias(c) for c in kept], *added)

    return packed


def _with_rows(docs: DataFrame) -> DataFrame:
    """``docs`` with a name for each row; null fields of such names count as equal in joins."""
    return docs.withColumn(ROW, F.struct(F.col("doc_id").alias("id"), F.xxhash64("text").alias("text")))


@_others_aside
def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents without a recognisable language and fills in ``lang`` where it is missing.

    If no document has a ``lang`` to learn from, all texts with a letter stay, without one.
    """
    model = language.train_language_model(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    rows = _with_rows(docs)
    found = language.identify_language(rows, model, key=ROW)
    found = found.filter(F.col("language") != language.UNKNOWN).select(F.col("key").alias("_key"), F.col("language").alias("_language"))
    return rows.join(found.dropDuplicates(["_key"]), F.col(ROW) == F.col("_key")).select(
        *[F.coalesce("lang", "_language").alias(c) if c == "lang" else rows[c] for c in docs.columns]
    )


@_others_aside
def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near-duplicates.

    An id goes if all its rows are copies of smaller ids; of rows with the same
    id and text one stays.  Rows without an id are not taken for copies.
    """
    groups = near_duplicates.near_duplicate_groups(docs).filter("key is not null")
    judged = stored(
        groups.groupBy(F.col("key").alias("_key"))
        .agg(F.bool_and(F.col("key") != F.col("component")).alias("_copy"), F.count("*").alias("_times"))
        .filter("_copy or _times > 1"),
        "copies",
    )
    kept = docs.join(judged.filter("_copy").select("_key"), docs["doc_id"] == F.col("_key"), "left_anti")
    repeated = judged.filter("not _copy").select("_key")
    if repeated.isEmpty():
        return kept
    again = kept.join(repeated, kept["doc_id"] == F.col("_key"), "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, kept["doc_id"] == F.col("_key"), "left_anti").union(again)


@_others_aside
def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold an item of the ``benchmark`` table."""
    rows = _with_rows(docs)
    found = decontamination.contaminated(rows, spark.read.parquet(f"{folder}/benchmark.parquet"), key=ROW)
    return rows.join(found.select(F.col(ROW).alias("_key")).distinct(), F.col(ROW) == F.col("_key"), "left_anti").select(docs.columns)


@_others_aside
def without_live_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces live secrets in the texts; values that many sources print as an example stay."""
    rows = _with_rows(docs)
    clean = secrets.redact(rows, secrets.scan_secrets(rows, repository=ROW).filter("live"), key=ROW)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


@_others_aside
def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats or leaves out documents so that the sources reach their target sizes.

    ``copy`` counts from 1 and replaces a column of that name.  Rows equal in id
    and text are taken equally often.
    """
    rows = _with_rows(docs)
    taken = mixing.mix_copies(rows, key=ROW).groupBy(F.col("key").alias("_key")).agg(F.max("copies").cast("int").alias("_copies"))
    return rows.join(taken.filter("_copies > 0"), F.col(ROW) == F.col("_key")).select(
        *docs.columns, F.explode(F.sequence(F.lit(1), "_copies")).alias("copy")
    )


STAGES = [
    ("language identification", known_language),
    ("near-duplicate removal", one_of_each_group),
    ("benchmark decontamination", without_benchmarks),
    ("secret removal", without_live_secrets),
    ("source mixing", mixed_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The training mix of the ``documents`` table below ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
