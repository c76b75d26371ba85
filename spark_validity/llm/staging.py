"""Intermediate tables of these operators, and Spark expressions for words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spark_validity.sources.workspace import scratch_path

#: A word is a longest run of characters other than ASCII white space.
WHITE_SPACE = r"[\x20\x09-\x0D]+"

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` as Parquet below the checkpoint folder and reads it back.

    The copy is compressed, can be scanned by column, and lets later steps
    survive the loss of an executor without repeating what made it.  Once it is
    written, the shuffle files behind it serve no more, so Spark may delete them.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def words(text: Column) -> Column:
    """The words of a text in order; an empty array for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), "")


def held_out(key: Column, parts: int, part: int) -> Column:
    """Whether a document belongs to the part that is kept out of training."""
    return F.crc32(key.cast("string")) % parts == part
