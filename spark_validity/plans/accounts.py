"""Jobs on daily account snapshots: compression, repair and delivery checks.

``account_snapshots`` holds one full copy of the account table per snapshot
date.  The key is ``account_id``; the payload is every column except the
snapshot date and the load time.  Compressed periods are closed date ranges
(the next version starts one day after the previous one ends).

Each public function takes the Spark session and the folder holding
``account_snapshots.parquet``.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import lookups
from ..operators import repair as rp
from ..operators import snapshots as sn
from ..operators.coalesce import coalesce_intervals
from ..operators.lookups import as_of, per_day
from ..operators.sequence import G, with_buckets, with_running_max
from ..sources.workspace import materialize
from ..spec import HistorySpec
from .metrics import one_row
from .tables import read_table

TABLE = "account_snapshots"
KEYS = ["account_id"]
PAYLOAD = ["status", "tariff_code", "branch_code", "credit_limit", "contact_email"]
DATE = "snapshot_date"
COLUMNS = [*KEYS, *PAYLOAD, "valid_from", "valid_to"]
REPAIR_SPEC = HistorySpec(keys=tuple(KEYS), valid_from="valid_from", valid_to="valid_to", offset=timedelta(days=1), payload=tuple(PAYLOAD))


def snapshots(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, TABLE)


def envelope(snaps: DataFrame) -> DataFrame:
    return sn.snapshot_envelope(snaps, KEYS, DATE, PAYLOAD)


def envelope_repaired(snaps: DataFrame) -> DataFrame:
    return rp.resolve_conflicts(envelope(snaps), REPAIR_SPEC).select(*COLUMNS)


def snapshot_envelope(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each account's distinct states with their first and last snapshot date."""
    return envelope(snapshots(spark, table_dir)).select(*COLUMNS)


def snapshot_envelope_repaired(spark: SparkSession, table_dir: str) -> DataFrame:
    """Compress by first and last date, then split rows that span returning states."""
    return envelope_repaired(snapshots(spark, table_dir))


def snapshot_history(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per unbroken run of an account's state."""
    return sn.snapshot_history(snapshots(spark, table_dir), KEYS, DATE, PAYLOAD).select(*COLUMNS)


def snapshot_history_branch(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per unbroken run of an account's servicing branch."""
    return sn.snapshot_history(snapshots(spark, table_dir), KEYS, DATE, ["branch_code"])


def snapshot_endpoints(spark: SparkSession, table_dir: str) -> DataFrame:
    """The first and last snapshot row of each account and distinct state."""
    return sn.snapshot_endpoints(snapshots(spark, table_dir), KEYS, DATE, PAYLOAD)


def snapshot_segments_coalesced(spark: SparkSession, table_dir: str) -> DataFrame:
    """Snapshots as half-open segments to the next snapshot, back-to-back equal ones merged."""
    seg = sn.snapshot_segments(snapshots(spark, table_dir), KEYS, DATE, PAYLOAD)
    spec = HistorySpec(keys=tuple(KEYS), valid_from="valid_from", valid_to="valid_to", payload=tuple(PAYLOAD))
    return coalesce_intervals(seg, spec, checkpoint_input=True).select(*COLUMNS)


def snapshot_date_audit(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rows, accounts and repeated rows per calendar date; dates with no snapshot."""
    return sn.snapshot_date_audit(snapshots(spark, table_dir), DATE, "account_id")


def delivery_changes(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per delivery: accounts that are new, changed, back in an earlier state, or missing."""
    return sn.delivery_changes(snapshots(spark, table_dir), KEYS, DATE, PAYLOAD)


def envelope_conflict_pairs(spark: SparkSession, table_dir: str) -> DataFrame:
    """How many conflicts first-and-last compression creates, and what repair makes of them."""
    env = materialize(envelope(snapshots(spark, table_dir)))
    inside = F.col("c_e") <= F.col("_e")
    pairs = rp.overlapping_pairs(rp.ordinal_rows(env, REPAIR_SPEC))
    stats = pairs.agg(F.count_if(inside).alias("contained_pairs"), F.count_if(~inside).alias("partial_pairs"))
    fixes = rp.fixes_per_key(env, REPAIR_SPEC).agg(F.coalesce(F.sum("fixes"), F.lit(0)).alias("fixes"))
    n_env = env.agg(F.count(F.lit(1)).alias("envelope_rows"))
    n_rep = rp.resolve_conflicts(env, REPAIR_SPEC).agg(F.count(F.lit(1)).alias("repaired_rows"))
    return one_row(
        [n_env, stats, fixes, n_rep], ["envelope_rows", "contained_pairs", "partial_pairs", "fixes", "repaired_rows"]
    )


def envelope_repair_day_loss(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per account: snapshot dates whose state the compress-then-repair result misreports.

    A snapshot row is lost when no repaired row of its account and payload
    covers its date.  Repaired rows of one account and payload never overlap,
    so the check is an as-of lookup: stack snapshot dates and repaired
    periods per (account, payload), carry the latest period end forward in
    date order, and compare.
    """
    snaps = snapshots(spark, table_dir)
    fixed = envelope_repaired(snaps)
    group = F.struct(*[F.col(c) for c in (*KEYS, *PAYLOAD)]).alias(G)
    days = snaps.select(group, F.unix_date(DATE).cast("long").alias("_d")).dropDuplicates()
    days = days.select(G, "_d", F.lit(1).alias("_kind"), F.lit(None).cast("long").alias("_end"))
    periods = fixed.select(
        group,
        F.unix_date("valid_from").cast("long").alias("_d"),
        F.lit(0).alias("_kind"),
        F.unix_date("valid_to").cast("long").alias("_end"),
    )
    both = with_buckets(days.unionByName(periods), ["_d"])
    both = with_running_max(both, ["_d", "_kind", "_end"], F.col("_end"), "_covered_to")
    lost = both.where((F.col("_kind") == 1) & (F.col("_covered_to").isNull() | (F.col("_covered_to") < F.col("_d"))))
    return lost.groupBy(F.col(f"{G}.account_id").alias("account_id")).agg(F.count(F.lit(1)).alias("lost_dates"))


def history_as_of(spark: SparkSession, table_dir: str, day: str = "2024-03-31") -> DataFrame:
    """The state of every account on ``day``; where repaired versions overlap, all of them."""
    return as_of(snapshot_envelope_repaired(spark, table_dir), F.lit(day).cast("date"))


def version_changes(spark: SparkSession, table_dir: str) -> DataFrame:
    """For each new version of an account, the columns that changed from the one before."""
    return lookups.version_changes(snapshot_history(spark, table_dir), KEYS, PAYLOAD)


def restore_snapshots(spark: SparkSession, table_dir: str) -> DataFrame:
    """The daily copies, rebuilt from the history for every date that had a delivery."""
    delivered = snapshots(spark, table_dir).select(DATE).distinct()
    days = per_day(snapshot_history(spark, table_dir), DATE)
    return days.join(delivered, DATE, "left_semi").select(DATE, *KEYS, *PAYLOAD)


def state_days_by_month(spark: SparkSession, table_dir: str) -> DataFrame:
    """Accounts and account days per month, branch and status."""
    first, last = F.trunc("valid_from", "month"), F.trunc("valid_to", "month")
    months = F.explode(F.sequence(first, last, F.expr("interval 1 month"))).alias("month")
    runs = snapshot_history(spark, table_dir).select("account_id", "branch_code", "status", "valid_from", "valid_to", months)
    days = F.date_diff(F.least("valid_to", F.last_day("month")), F.greatest("valid_from", "month")) + 1
    per_account = runs.groupBy("month", "branch_code", "status", "account_id").agg(F.sum(days).alias("days"))
    return per_account.groupBy("month", "branch_code", "status").agg(
        F.count("*").alias("accounts"), F.sum("days").alias("account_days")
    )
