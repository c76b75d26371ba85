"""Snapshot compression: from daily full copies of a table to validity periods.

A snapshot table holds one full copy of a source table per snapshot date.
Compression keeps one row per period in which an entity's payload stayed the
same.  Two forms are offered:

* :func:`snapshot_envelope` takes each key and distinct payload's first and
  last snapshot date, as a join of first and last samples does.  A state that
  returns after other states yields one row spanning them: the conflict that
  :mod:`.repair` resolves.
* :func:`snapshot_history` keeps one row per unbroken run of a state, so
  returning states stay separate periods.  A date on which the key has no row
  neither ends nor starts a run.

Payloads compare exactly and null-safe; repeated rows count once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.workspace import materialize
from .sequence import G, ROWS_PER_BUCKET, with_buckets, with_neighbors, with_running_max

DATE_IN_PATH = r"([0-9]{4}-[0-9]{2}-[0-9]{2})"


def append_snapshots(copies: Mapping[dt.date, DataFrame], date_col: str = "snapshot_date") -> DataFrame:
    """Stamps each copy with its snapshot date and stacks them (duplicates kept).

    ``date_col`` comes first, then the copies' columns, matched by name.
    """
    if not copies:
        raise ValueError("no snapshot copies given")
    parts = [df.select(F.lit(d).cast("date").alias(date_col), *df.columns) for d, df in sorted(copies.items())]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_snapshot_copies(spark: SparkSession, folder: str, date_col: str = "snapshot_date", pattern: str = DATE_IN_PATH) -> DataFrame:
    """All copies stored below ``folder``, each row stamped with the date in its file's path, in one scan.

    ``pattern`` finds the date (``yyyy-MM-dd``, its first group) in the path below
    ``folder``; a file without one fails the read.  ``date_col`` comes first;
    filters on it are applied to rows, not to files.
    """
    rows = spark.read.option("recursiveFileLookup", True).parquet(folder)
    inside = F.substring_index(F.col("_metadata.file_path"), folder.rstrip("/").rpartition("/")[2] + "/", -1)
    day = F.to_date(F.regexp_extract(inside, pattern, 1))
    return rows.select(day.alias(date_col), *rows.columns)


def _payload(snaps: DataFrame, keys: Sequence[str], date_col: str, payload: Sequence[str] | None, ignore: Sequence[str]) -> list[str]:
    if payload is not None:
        return list(payload)
    skip = {*keys, date_col, *ignore}
    return [c for c in snaps.columns if c not in skip]


def snapshot_endpoints(
    snaps: DataFrame,
    keys: Sequence[str],
    date_col: str = "snapshot_date",
    payload: Sequence[str] | None = None,
    ignore: Sequence[str] = (),
) -> DataFrame:
    """The first and the last snapshot row of each key and distinct payload.

    All columns are returned unchanged; a group seen on one date gives one
    row.  A per-group aggregate, so map-side combining keeps it cheap whatever
    a group's size.
    """
    p = _payload(snaps, keys, date_col, payload, ignore)
    whole = F.struct(*[F.col(c) for c in snaps.columns])
    ends = snaps.groupBy(*keys, *p).agg(
        F.min_by(whole, F.col(date_col)).alias("_first"), F.max_by(whole, F.col(date_col)).alias("_last")
    )
    both = ends.select(
        F.explode(
            F.when(F.col(f"_first.{date_col}") == F.col(f"_last.{date_col}"), F.array("_first")).otherwise(
                F.array("_first", "_last")
            )
        ).alias("_row")
    )
    return both.select("_row.*")


def snapshot_envelope(
    snaps: DataFrame,
    keys: Sequence[str],
    date_col: str = "snapshot_date",
    payload: Sequence[str] | None = None,
    ignore: Sequence[str] = (),
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
) -> DataFrame:
    """One row per key and distinct payload: its earliest and latest snapshot date."""
    p = _payload(snaps, keys, date_col, payload, ignore)
    return snaps.groupBy(*keys, *p).agg(F.min(date_col).alias(valid_from), F.max(date_col).alias(valid_to))


def snapshot_history(
    snaps: DataFrame,
    keys: Sequence[str],
    date_col: str = "snapshot_date",
    payload: Sequence[str] | None = None,
    ignore: Sequence[str] = (),
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """One row per unbroken run of a state per key (closed date periods).

    Each key's rows are ordered by snapshot date; a run is a maximal sequence
    of consecutive rows with equal payload.  A key must have one payload per
    date (copies of a row are fine).
    """
    p = _payload(snaps, keys, date_col, payload, ignore)
    rows = snaps.select(*keys, date_col, *p).dropDuplicates()
    rows = rows.select(
        F.struct(*[F.col(k) for k in keys]).alias(G),
        F.unix_date(date_col).cast("long").alias("_d"),
        F.struct(*[F.col(c) for c in p]).alias("_p"),
    )
    rows = with_buckets(rows, ["_d"], rows_per_bucket)
    rows = with_neighbors(rows, ["_d"], prev=["_p"], position="_pos")
    starts = ~F.col("_has_prev") | ~F.col("prev__p").eqNullSafe(F.col("_p"))
    rows = with_running_max(rows, ["_d"], F.when(starts, F.col("_pos")), "_run")
    runs = rows.groupBy(G, "_run", "_p").agg(F.min("_d").alias("_lo_d"), F.max("_d").alias("_hi_d"))
    return runs.select(
        *[F.col(f"{G}.{k}").alias(k) for k in keys],
        *[F.col(f"_p.{c}").alias(c) for c in p],
        F.date_from_unix_date(F.col("_lo_d").cast("int")).alias(valid_from),
        F.date_from_unix_date(F.col("_hi_d").cast("int")).alias(valid_to),
    )


def snapshot_segments(
    snaps: DataFrame,
    keys: Sequence[str],
    date_col: str = "snapshot_date",
    payload: Sequence[str] | None = None,
    ignore: Sequence[str] = (),
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Each snapshot row as the half-open segment up to the key's next snapshot date.

    The key's last row has no successor and is dropped.
    """
    p = _payload(snaps, keys, date_col, payload, ignore)
    rows = snaps.select(*keys, date_col, *p).dropDuplicates()
    rows = rows.withColumn(G, F.struct(*[F.col(k) for k in keys])).withColumn("_d", F.unix_date(date_col).cast("long"))
    rows = with_buckets(rows, ["_d"], rows_per_bucket)
    rows = with_neighbors(rows, ["_d"], nxt=[date_col])
    rows = rows.where(F.col("_has_next"))
    return rows.select(*keys, *p, F.col(date_col).alias(valid_from), F.col(f"next_{date_col}").alias(valid_to))


def snapshot_date_audit(snaps: DataFrame, date_col: str = "snapshot_date", key: str = "account_id") -> DataFrame:
    """Per calendar date between the first and last snapshot: rows, keys, repeats, presence.

    ``repeated_rows`` is the row count minus the distinct row count; dates
    with no snapshot appear with zeros and ``present`` false.
    """
    per_row = snaps.groupBy(*snaps.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_date = per_row.groupBy(date_col).agg(
        F.sum("_copies").alias("n_rows"),
        F.count_distinct(key).alias("n_accounts"),
        (F.sum("_copies") - F.count(F.lit(1))).alias("repeated_rows"),
    )
    span = snaps.agg(F.min(date_col).alias("_lo"), F.max(date_col).alias("_hi"))
    days = span.select(F.explode(F.sequence("_lo", "_hi")).alias(date_col))
    out = days.join(per_date, date_col, "left")
    return out.select(
        date_col,
        F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce("n_accounts", F.lit(0)).cast("long").alias("n_accounts"),
        F.coalesce("repeated_rows", F.lit(0)).cast("long").alias("repeated_rows"),
        (F.coalesce("n_rows", F.lit(0)) > 0).alias("present"),
    )


def delivery_changes(
    snaps: DataFrame, keys: Sequence[str], date_col: str = "snapshot_date", payload: Sequence[str] | None = None, rows_per_bucket: int = ROWS_PER_BUCKET
) -> DataFrame:
    """Per snapshot date: how the copy differs from what was delivered before.

    ``accounts`` in the copy; ``new_accounts`` never seen before; ``changed``
    against their latest earlier row; ``reverted``, those of them back in a state
    they had before; ``missing`` from this copy but in the previous one.
    Payloads compare exactly and null-safe; repeated rows count once.
    """
    p = _payload(snaps, keys, date_col, payload, ())
    rows = snaps.select(F.struct(*keys).alias(G), F.unix_date(date_col).cast("long").alias("_d"), F.struct(*p).alias("_p")).dropDuplicates()
    # each state's first day; a change to a state that is not new is a return to it
    first = rows.groupBy(G, "_p").agg(F.min("_d").alias("_d")).groupBy("_d").agg(F.count("*").alias("_states"))
    rows = with_neighbors(with_buckets(rows, ["_d"], rows_per_bucket), ["_d"], prev=["_d", "_p"])
    changed = F.col("_has_prev") & ~F.col("prev__p").eqNullSafe(F.col("_p"))
    since = rows.groupBy("_d", "prev__d").agg(F.count("*").alias("_n"), F.count_if(changed).alias("_changed"))
    days = since.groupBy("_d").agg(
        F.sum("_n").alias("accounts"),
        F.coalesce(F.sum(F.when(F.col("prev__d").isNull(), F.col("_n"))), F.lit(0)).alias("new_accounts"),
        F.sum("_changed").alias("changed"),
        F.max(F.when(F.col("prev__d").isNotNull(), F.struct("prev__d", "_n"))).alias("_stayed"),
    )
    # one row per date is left, so a single task can look at the date before
    by_day = Window.orderBy("_d")
    stayed = F.when(F.col("_stayed.prev__d") == F.lag("_d").over(by_day), F.col("_stayed._n")).otherwise(0)
    days = days.withColumn("missing", F.coalesce(F.lag("accounts").over(by_day) - stayed, F.lit(0)))
    known = F.coalesce("_states", F.lit(0))
    return days.join(first, "_d", "left").select(
        F.date_from_unix_date(F.col("_d").cast("int")).alias(date_col),
        "accounts",
        "new_accounts",
        "changed",
        (F.col("new_accounts") + F.col("changed") - known).alias("reverted"),
        "missing",
    )


def latest_runs(history: DataFrame, keys: Sequence[str], valid_from: str = "valid_from") -> tuple[DataFrame, DataFrame]:
    """Splits a history into each key's latest run and all earlier ones, which later snapshots cannot change."""
    newest = history.groupBy(*keys).agg(F.max(valid_from).alias("_newest"))
    marked = history.join(newest, list(keys)).select(*history.columns, (F.col(valid_from) == F.col("_newest")).alias("_latest"))
    return marked.where("_latest").drop("_latest"), marked.where("not _latest").drop("_latest")


def advance_runs(
    latest: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    payload: Sequence[str],
    date_col: str = "snapshot_date",
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
) -> tuple[DataFrame, DataFrame]:
    """Applies one snapshot date's rows to the latest run of each key; returns the new latest runs and those now closed.

    A key whose payload equals that of its latest run (null-safe) extends the
    run to the batch date; a changed or new key opens a run ``[date, date]``, and
    a run that is followed by another is closed.  Keys absent from the batch stay
    as they are, and so do keys whose latest run already reaches the batch date,
    so applying a batch twice changes nothing.  Both results come from one join,
    which is stored.
    """
    cols = latest.columns
    old = latest.select(F.struct(*keys).alias("_k"), F.struct(*cols).alias("_old"))
    new = batch.select(*keys, date_col, *payload).dropDuplicates()
    opened = F.struct(*[F.col(date_col).alias(c) if c in (valid_from, valid_to) else F.col(c) for c in cols])
    new = new.select(F.struct(*keys).alias("_k"), F.col(date_col).alias("_day"), opened.alias("_new"))
    both = old.join(new, "_k", "full_outer")
    was, now = F.struct(*[F.col(f"_old.{c}") for c in payload]), F.struct(*[F.col(f"_new.{c}") for c in payload])
    known = F.col("_old").isNotNull()
    later = F.col("_day").isNotNull() & (~known | (F.col("_day") > F.col(f"_old.{valid_to}")))
    changed = later & known & ~was.eqNullSafe(now)
    longer = F.col("_old").withField(valid_to, F.col("_day"))
    run = F.when(~later, F.col("_old")).when(known & ~changed, longer).otherwise(F.col("_new"))
    both = materialize(both.select(run.alias("_run"), F.when(changed, F.col("_old")).alias("_closed")))
    return both.select("_run.*"), both.where(F.col("_closed").isNotNull()).select("_closed.*")
