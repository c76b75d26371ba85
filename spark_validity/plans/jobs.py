"""Whole jobs from input to stored output: repair a CSV file, rewrite a table.

These take locations as arguments and write their outputs; each returns the
stored result read back.  Every write either replaces a folder through Spark's
output committer (a rerun after a stop replaces it whole) or switches a table
to a freshly staged folder (see :mod:`..sources.tables`).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from ..functions.periods import render_bound
from ..operators import coalesce as co
from ..operators import repair as rp
from ..operators.snapshots import advance_runs, latest_runs
from ..operators.validation import bound_reasons, format_validity, typed_history
from ..sources.csv import csv_scan, csv_sink
from ..sources.tables import create_table, replace_table, table_location
from ..sources.workspace import materialize
from ..spec import HistorySpec
from .metrics import one_row

#: Names the folders of a snapshot store by the last date applied.
APPLIED = "applied"


def repair_history_file(
    spark: SparkSession,
    source: str,
    output: str,
    rejects: str,
    log: str,
    key: str,
    valid_from: str,
    valid_to: str,
    fmt: str = "%Y-%m-%d",
    offset: timedelta = timedelta(days=1),
    line_column: str | None = None,
    line_breaks: bool = True,
) -> DataFrame:
    """Repairs a CSV history file and returns the repaired file read back.

    * rows with a null or unparseable bound go to ``rejects`` (CSV, original
      cells plus ``reason``); rows whose start lies after their end are dropped;
    * the repaired rows go to ``output`` (CSV with the input's header and
      column order; bounds rewritten in ``fmt`` with zero-padded fields, other
      cells byte for byte);
    * ``log/fixes_per_key`` holds the fix count of every key with fixes and
      ``log/totals`` the total fixes and input records.

    ``line_column`` names a numeric column that breaks ties between versions
    with identical periods (the later line wins); without it the other cells
    do.  ``line_breaks=False`` lets a large file without quoted line breaks be read
    by many tasks.  The input is parsed once and checkpointed, so the outputs do
    not read the file again.
    """
    raw = csv_scan(spark, source, line_breaks)
    columns = raw.columns
    unreadable = F.col("reason").isin("missing_bound", "bad_format")
    checked = bound_reasons(raw, valid_from, valid_to, fmt)
    # parsed bounds are written anew, so only rejected rows need theirs as text
    checked = materialize(checked.withColumns({c: F.when(unreadable, F.col(c)) for c in (valid_from, valid_to)}))
    bad = checked.where(unreadable).select(*columns, "reason")
    csv_sink(bad, rejects)

    usable = checked.where(F.col("reason").isNull())
    usable = usable.select(
        *[F.col("_pf").alias(c) if c == valid_from else F.col("_pt").alias(c) if c == valid_to else F.col(c) for c in columns],
        *([F.col(line_column).cast("decimal(38,0)").alias("_line")] if line_column else []),
    )
    spec = HistorySpec(
        keys=(key,),
        valid_from=valid_from,
        valid_to=valid_to,
        offset=offset,
        payload=tuple(c for c in columns if c not in (key, valid_from, valid_to)),
        order_by=("_line",) if line_column else None,
    )
    # without a line column exact copies are dropped, which is not worth doing for every read
    fixed = rp.resolve_conflicts(usable, spec, stored=line_column is not None)
    # both logs need the fixes
    fixes = materialize(rp.fixes_per_key(usable, spec))
    csv_sink(format_validity(fixed.select(*columns), [valid_from, valid_to], fmt), output)

    csv_sink(fixes, f"{log.rstrip('/')}/fixes_per_key")
    totals = one_row(
        [fixes.agg(F.sum("fixes").alias("total_fixes")), checked.agg(F.count(F.lit(1)).alias("total_records"))],
        ["total_fixes", "total_records"],
    )
    csv_sink(totals, f"{log.rstrip('/')}/totals")
    return csv_scan(spark, output)


def load_history_feeds(
    spark: SparkSession,
    feeds: Mapping[str, str],
    rejects: str,
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
    line_breaks: bool = True,
) -> DataFrame:
    """Loads CSV histories of several systems, each with its own date format, into one typed history.

    ``feeds`` maps each file or folder to the format of its bounds.  Rows with an
    unreadable bound go to ``rejects`` (CSV: the original cells, ``feed`` and
    ``reason``); all others are returned, inverted periods too.  Bounds become
    timestamps without a time zone; ``from_text`` and ``to_text`` are these
    timestamps in the feed's format again, so the history can be sent back.
    Feeds are matched by column name and may order their columns differently.
    """
    good, bad = [], []
    for source, fmt in feeds.items():
        cells = csv_scan(spark, source, line_breaks)
        checked = bound_reasons(cells, valid_from, valid_to, fmt)
        unreadable = F.col("reason").isin("missing_bound", "bad_format")
        bad.append(checked.where(unreadable).select(*cells.columns, F.lit(source).alias("feed"), "reason"))
        typed = {valid_from: F.col("_pf").cast("timestamp_ntz"), valid_to: F.col("_pt").cast("timestamp_ntz")}
        good.append(
            checked.where(F.col("reason").isNull() | ~unreadable).select(
                *[typed.get(c, F.col(c)).alias(c) for c in cells.columns],
                render_bound("_pf", fmt).alias("from_text"),
                render_bound("_pt", fmt).alias("to_text"),
            )
        )
    csv_sink(co.union_versions(*bad), rejects)
    return co.union_versions(*good)


def load_typed_history(df: DataFrame, schema: StructType, required: Sequence[str], rejects: str) -> DataFrame:
    """Typed rows of ``df``; rows with a null required column are written to ``rejects``."""
    rows, bad = typed_history(df, schema, required)
    bad.write.mode("overwrite").parquet(rejects)
    return rows


def coalesce_table_replace(
    spark: SparkSession, table: str, spec: HistorySpec, quarantine: str, null_safe: bool = True
) -> DataFrame:
    """Validates a stored history, coalesces it and replaces the table's contents.

    Rows with a null key or bound (or, with ``null_safe=False``, a null in any
    column) or with ``from > to`` are written to ``quarantine``, in a folder named
    after the contents they were found in: a rerun after a stop replaces it, and
    later runs leave it.  The rest is coalesced and staged, and the table is
    switched to the result.  Running the job on its own output changes nothing.
    """
    current = spark.table(table)
    cols = current.columns
    valid = co.valid_periods(current, spec, all_columns_required=not null_safe)
    bad = _invalid(current, spec, not null_safe)
    contents = table_location(spark, table).rstrip("/").rpartition("/")[2]
    bad.write.mode("overwrite").parquet(f"{quarantine.rstrip('/')}/contents={contents}")
    merged = co.coalesce_intervals(valid, spec).select(*cols)
    replace_table(spark, table, merged)
    return spark.table(table)


def _invalid(df: DataFrame, spec: HistorySpec, all_columns_required: bool) -> DataFrame:
    ok = F.col(spec.valid_from).isNotNull() & F.col(spec.valid_to).isNotNull()
    for c in df.columns if all_columns_required else spec.keys:
        ok = ok & F.col(c).isNotNull()
    ok = ok & (F.col(spec.valid_from) <= F.col(spec.valid_to))
    return df.where(~F.coalesce(ok, F.lit(False)))


def replace_with_coalesced(spark: SparkSession, table: str, spec: HistorySpec) -> DataFrame:
    """Replaces a stored history with its null-safe coalesced form (valid rows only)."""
    current = spark.table(table)
    merged = co.coalesce_intervals(co.valid_periods(current, spec), spec).select(*current.columns)
    replace_table(spark, table, merged)
    return spark.table(table)


def start_snapshot_store(spark: SparkSession, table: str, folder: str, history: DataFrame, keys: Sequence[str], day: dt.date) -> None:
    """Stores a history that has all snapshots up to ``day`` for :func:`apply_snapshot_batches`.

    ``table`` gets each key's latest run; the closed runs go to files below ``folder``.
    """
    latest, closed = latest_runs(history, keys)
    closed.write.mode("overwrite").parquet(f"{folder}/closed/{APPLIED}={day}")
    create_table(spark, table, latest, f"{folder}/latest/{APPLIED}={day}/start")


def _applied_through(spark: SparkSession, table: str) -> str:
    """The last date whose snapshot is in ``table``, as its folder's name tells."""
    return table_location(spark, table).rpartition(f"{APPLIED}=")[2][:10]


def read_snapshot_store(spark: SparkSession, table: str, folder: str) -> DataFrame:
    """The whole history: latest runs, and the runs that were closed up to the same date."""
    latest = spark.table(table)
    closed = spark.read.schema(StructType([*latest.schema.fields, StructField(APPLIED, DateType())])).parquet(f"{folder}/closed")
    return latest.unionByName(closed.where(F.col(APPLIED) <= F.lit(_applied_through(spark, table)).cast("date")).drop(APPLIED))


def apply_snapshot_batches(
    spark: SparkSession,
    table: str,
    folder: str,
    batches: Iterable[tuple[dt.date, DataFrame]],
    keys: Sequence[str],
    payload: Sequence[str],
    date_col: str = "snapshot_date",
) -> DataFrame:
    """Brings a stored history up to date with one snapshot per date, in date order.

    Only the latest runs are written anew, one row per key; runs that end are
    added as a new folder of files and never touched again.  So a batch costs what
    the keys cost, however long the history is.  The switch to the new latest
    runs also records the date: a job that stopped goes on with the first batch
    not yet applied, and writes that date's closed runs again.
    """
    for day, rows in sorted(batches, key=lambda item: item[0]):
        if day.isoformat() <= _applied_through(spark, table):
            continue
        latest, closed = advance_runs(spark.table(table), rows, keys, payload, date_col)
        closed.write.mode("overwrite").parquet(f"{folder}/closed/{APPLIED}={day}")
        replace_table(spark, table, latest, f"{folder}/latest/{APPLIED}={day}")
    return read_snapshot_store(spark, table, folder)
