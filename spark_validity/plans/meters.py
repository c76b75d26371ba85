"""Jobs on a meter assignment history: typed half-open date periods.

``meter_periods`` holds ``[valid_from, valid_to)`` periods per meter with the
payload ``site_id, tariff_code, seal_date``.  Coalescing merges fragments of
equal payload that follow each other exactly; repair removes from each row the
periods of the rows it contains.

Two validity rules exist, one per coalescing formulation: the window-function
steps work on a table that forbids nulls (a row with any null is invalid), the
null-safe steps allow null payloads and treat two nulls as equal.  Both drop rows with ``valid_from > valid_to``.

Each public function takes the Spark session and the folder holding
``meter_periods.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from ..operators import coalesce as co
from ..operators import repair as rp
from ..operators.ordering import with_row_position
from ..spec import HistorySpec
from .tables import read_table

TABLE = "meter_periods"
PAYLOAD = ["site_id", "tariff_code", "seal_date"]
COLUMNS = ["meter_id", *PAYLOAD, "valid_from", "valid_to"]
REQUIRED = ["meter_id", "valid_from", "valid_to"]
SCHEMA = StructType(
    [
        StructField("meter_id", LongType(), False),
        StructField("site_id", LongType()),
        StructField("tariff_code", StringType()),
        StructField("seal_date", DateType()),
        StructField("valid_from", DateType(), False),
        StructField("valid_to", DateType(), False),
    ]
)
SPEC = HistorySpec(keys=("meter_id",), valid_from="valid_from", valid_to="valid_to", payload=tuple(PAYLOAD))


def meters(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, TABLE)


def strict_rows(df: DataFrame) -> DataFrame:
    """Rows valid for the null-free table: no null anywhere and ``from <= to``."""
    return co.valid_periods(df.select(*COLUMNS), SPEC, all_columns_required=True)


def nullable_rows(df: DataFrame) -> DataFrame:
    """Rows valid for the null-safe jobs: key and bounds present and ``from <= to``."""
    return co.valid_periods(df.select(*COLUMNS), SPEC)


def repaired(df: DataFrame) -> DataFrame:
    """Each row minus the periods of the rows it contains (ties: payload order, nulls first)."""
    return rp.resolve_conflicts(df.select(*COLUMNS), SPEC)


def typed_meter_history(spark: SparkSession, table_dir: str, rejects: str | None = None) -> DataFrame:
    """The history under its typed schema; rows with a null key or bound go to ``rejects``.

    The rejects (with the name of the first null required column) are written
    to ``rejects``, by default a new folder under the session's checkpoint folder.
    """
    from ..sources.workspace import scratch_path
    from .jobs import load_typed_history

    target = rejects or scratch_path(spark, "meter-rejects")
    return load_typed_history(meters(spark, table_dir), SCHEMA, REQUIRED, target)


def coalesce_intervals(spark: SparkSession, table_dir: str) -> DataFrame:
    """Back-to-back rows of equal (non-null) payload merged, never bridging gaps."""
    return co.coalesce_intervals(strict_rows(meters(spark, table_dir)), SPEC).select(*COLUMNS)


def coalesce_null_safe(spark: SparkSession, table_dir: str) -> DataFrame:
    """Back-to-back rows of equal payload merged, null equal to null."""
    return co.coalesce_intervals(nullable_rows(meters(spark, table_dir)), SPEC).select(*COLUMNS)


def resolve_conflicts_meters(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each meter row loses the periods of the rows it contains."""
    return repaired(meters(spark, table_dir)).select(*COLUMNS)


def meter_history_cleanup(spark: SparkSession, table_dir: str) -> DataFrame:
    """Repair, then coalesce the pieces (null-safe)."""
    return co.coalesce_intervals(repaired(meters(spark, table_dir)), SPEC, checkpoint_input=True).select(*COLUMNS)


def history_gaps(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per meter, the periods between its first and last covered day that no row covers."""
    covering = nullable_rows(meters(spark, table_dir)).where("valid_from < valid_to").select("meter_id", "valid_from", "valid_to")
    gaps = rp.coverage_gaps(covering, HistorySpec(keys=("meter_id",), valid_from="valid_from", valid_to="valid_to"))
    days = F.date_diff("valid_to", "valid_from").cast("long")
    return gaps.select("meter_id", F.col("valid_from").alias("gap_from"), F.col("valid_to").alias("gap_to"), days.alias("days"))


def order_history(spark: SparkSession, table_dir: str) -> DataFrame:
    """All rows sorted by meter, bounds and payload (nulls first) with their position."""
    order = ["meter_id", "valid_from", "valid_to", *PAYLOAD]
    return with_row_position(meters(spark, table_dir).select(*COLUMNS), order, "row_pos")


# -- steps of the window-function formulation (null-free rows) ----------------


def neighbor_bounds(spark: SparkSession, table_dir: str) -> DataFrame:
    return co.neighbor_bounds(strict_rows(meters(spark, table_dir)), SPEC)


def run_edges(spark: SparkSession, table_dir: str) -> DataFrame:
    return co.run_edges(neighbor_bounds(spark, table_dir), SPEC)


def extend_to_successor(spark: SparkSession, table_dir: str) -> DataFrame:
    return co.extend_to_successor(run_edges(spark, table_dir), SPEC)


def drop_subsumed(spark: SparkSession, table_dir: str) -> DataFrame:
    return co.drop_subsumed(neighbor_bounds(spark, table_dir), SPEC)


def inherit_start(spark: SparkSession, table_dir: str) -> DataFrame:
    return co.inherit_start(neighbor_bounds(spark, table_dir), SPEC)


def collapse_same_start(spark: SparkSession, table_dir: str) -> DataFrame:
    return co.collapse_same_start(neighbor_bounds(spark, table_dir), SPEC).select(*COLUMNS)


def window_script(spark: SparkSession, table_dir: str) -> DataFrame:
    """The window-function formulation end to end (one hop, may bridge gaps)."""
    return co.window_script(strict_rows(meters(spark, table_dir)), SPEC).select(*COLUMNS)


# -- steps of the null-safe formulation ---------------------------------------


def singleton_versions(spark: SparkSession, table_dir: str) -> DataFrame:
    return co.singleton_versions(nullable_rows(meters(spark, table_dir)), SPEC)


def repeated_versions(spark: SparkSession, table_dir: str) -> DataFrame:
    return co.repeated_versions(nullable_rows(meters(spark, table_dir)), SPEC)


def link_predecessor(spark: SparkSession, table_dir: str) -> DataFrame:
    return co.link_predecessor(repeated_versions(spark, table_dir), SPEC)


def link_successor(spark: SparkSession, table_dir: str) -> DataFrame:
    return co.link_successor(repeated_versions(spark, table_dir), SPEC)


def _linked(spark: SparkSession, table_dir: str) -> DataFrame:
    return co.linked_versions(repeated_versions(spark, table_dir), SPEC)


def drop_interior(spark: SparkSession, table_dir: str) -> DataFrame:
    return co.drop_interior(_linked(spark, table_dir))


def extract_isolated(spark: SparkSession, table_dir: str) -> DataFrame:
    return co.extract_isolated(co.drop_interior(_linked(spark, table_dir)))


def pair_run_ends(spark: SparkSession, table_dir: str) -> DataFrame:
    ends = extract_isolated(spark, table_dir).where(~F.col("isolated"))
    return co.pair_run_ends(ends, SPEC).select(*COLUMNS)


def union_versions(spark: SparkSession, table_dir: str) -> DataFrame:
    return co.null_safe_script(nullable_rows(meters(spark, table_dir)), SPEC).select(*COLUMNS)
