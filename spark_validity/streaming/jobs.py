"""Streaming jobs on the project's histories, built on :mod:`.keyed`.

Each job reads Parquet files as they arrive in a folder, keeps its result
table current under ``store`` and returns the current result once the stream
has processed everything that has arrived, ``files_per_batch`` files at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import coalesce as co
from ..operators import snapshots as sn
from ..plans import accounts, meters, tariff
from .keyed import current_result, file_stream, keyed_revisions


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_snapshot_history(spark: SparkSession, source: str, store: str, checkpoint: str, files_per_batch: int = 1) -> DataFrame:
    """Account state history kept current as snapshot rows arrive, late ones included."""
    schema = spark.read.parquet(source).schema

    def compute(rows: DataFrame) -> DataFrame:
        return sn.snapshot_history(rows, accounts.KEYS, accounts.DATE, accounts.PAYLOAD).select(*accounts.COLUMNS)

    _run(keyed_revisions(file_stream(spark, source, schema, files_per_batch), accounts.KEYS, compute, store, checkpoint))
    return current_result(spark, store, accounts.KEYS).select(*accounts.COLUMNS)


def stream_resolve_conflicts(spark: SparkSession, source: str, store: str, checkpoint: str, rejects: str, files_per_batch: int = 1) -> DataFrame:
    """Repaired tariff export kept current as lines arrive; refused lines stream to ``rejects``."""
    schema = spark.read.parquet(source).schema

    def compute(rows: DataFrame) -> DataFrame:
        return tariff.render(tariff.repaired(rows)).select(*tariff.COLUMNS)

    def refused(batch: DataFrame) -> DataFrame:
        c = tariff.checked(batch).where(F.col("reason").isNotNull())
        return c.select("line_no", "tariff_code", "valid_from", "valid_to", "reason")

    q = keyed_revisions(file_stream(spark, source, schema, files_per_batch), ["tariff_code"], compute, store, checkpoint, refused, rejects)
    _run(q)
    return current_result(spark, store, ["tariff_code"]).select(*tariff.COLUMNS)


def stream_coalesce_meters(spark: SparkSession, source: str, store: str, checkpoint: str, files_per_batch: int = 1) -> DataFrame:
    """Null-safe coalesced meter history kept current as fragments arrive in any order."""
    schema = spark.read.parquet(source).schema

    def compute(rows: DataFrame) -> DataFrame:
        return co.coalesce_intervals(meters.nullable_rows(rows), meters.SPEC).select(*meters.COLUMNS)

    source_rows = file_stream(spark, source, schema, files_per_batch).where(F.col("meter_id").isNotNull())
    _run(keyed_revisions(source_rows, ["meter_id"], compute, store, checkpoint))
    return current_result(spark, store, ["meter_id"]).select(*meters.COLUMNS)
