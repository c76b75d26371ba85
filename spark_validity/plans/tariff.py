"""Jobs on a tariff export: a text history of tariff versions with closed periods.

Every cell of the export is text.  Bounds are ``yyyy-MM-dd HH:mm:ss`` with one-
or two-digit fields, the next version starts one second after the previous
one ends, the key is ``tariff_code`` compared as exact text, and ``line_no``
(the line in the export) breaks ties: of versions with identical periods the
later line wins.  Rows with a null or unparseable bound, or that end before
they start, are set aside rather than repaired.

Each public function takes the Spark session and the folder holding
``tariff_export.parquet`` and returns a DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from ..functions.periods import from_ordinal, render_bound
from ..operators import repair as rp
from ..operators.coalesce import coalesce_runs
from ..operators.sequence import G, with_buckets, with_neighbors
from ..operators.validation import bind_columns, bound_reasons, format_validity, parse_validity, shift_boundary
from ..spec import HistorySpec
from .metrics import one_row
from .tables import read_table

TABLE = "tariff_export"
# Bound format of the export (strptime notation; fields may have one or two digits).
TARIFF_FORMAT = "%Y-%m-%d %H:%M:%S"
COLUMNS = ["line_no", "tariff_code", "rate", "currency", "unit", "label", "valid_from", "valid_to"]
PAYLOAD = ["rate", "currency", "unit", "label"]
SPEC = HistorySpec(
    keys=("tariff_code",),
    valid_from="valid_from",
    valid_to="valid_to",
    offset=timedelta(seconds=1),
    order_by=("line_no",),
)
NTZ = TimestampNTZType()


def export(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, TABLE)


def checked(df: DataFrame) -> DataFrame:
    """Export rows with parsed bounds ``_pf``/``_pt`` and a reject ``reason`` (null if usable)."""
    return bound_reasons(df, "valid_from", "valid_to", TARIFF_FORMAT)


def usable(df: DataFrame, keep_inverted: bool = False) -> DataFrame:
    """Rows with both bounds valid, bounds as ``timestamp_ntz``; inverted rows optional."""
    c = checked(df)
    ok = F.col("reason").isNull()
    if keep_inverted:
        ok = ok | (F.col("reason") == "inverted")
    return c.where(ok).select(
        *[F.col("_pf").alias(x) if x == "valid_from" else F.col("_pt").alias(x) if x == "valid_to" else F.col(x) for x in df.columns]
    )


def render(df: DataFrame) -> DataFrame:
    return format_validity(df, ["valid_from", "valid_to"], TARIFF_FORMAT)


def repaired(df: DataFrame, payload: Sequence[str] = PAYLOAD) -> DataFrame:
    """The repaired export with typed bounds (see :func:`resolve_conflicts`).

    Lines are told apart by ``line_no`` alone, so leaving out payload columns that
    are not needed gives the same periods.
    """
    return rp.resolve_conflicts(usable(df.select([c for c in df.columns if c in payload or c not in PAYLOAD])), SPEC)


# -- queries -----------------------------------------------------------------


def parse_validity_query(spark: SparkSession, table_dir: str) -> DataFrame:
    """Both bounds parsed to ``timestamp_ntz`` (null when invalid) and ``ok``."""
    e = export(spark, table_dir).select("line_no", "valid_from", "valid_to")
    return parse_validity(e, ["valid_from", "valid_to"], TARIFF_FORMAT)


def format_validity_query(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each bound in its one canonical spelling (four-digit year, two-digit fields)."""
    e = parse_validity(export(spark, table_dir).select("line_no", "valid_from", "valid_to"), ["valid_from", "valid_to"], TARIFF_FORMAT, None)
    return render(e)


def shift_boundary_query(spark: SparkSession, table_dir: str) -> DataFrame:
    """Valid rows as half-open periods ``[valid_from, valid_end)``."""
    e = parse_validity(export(spark, table_dir).select("line_no", "valid_from", "valid_to"), ["valid_from", "valid_to"], TARIFF_FORMAT)
    e = shift_boundary(e.where("ok"), "valid_to", SPEC.offset, "valid_end")
    return e.select("line_no", "valid_from", "valid_end")


def bind_columns_query(spark: SparkSession, table_dir: str) -> DataFrame:
    """Key and bounds picked by name, payload riding along."""
    return bind_columns(export(spark, table_dir), "tariff_code", "valid_from", "valid_to")


def repair_rejects(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rows the repair cannot use, with ``missing_bound``, ``bad_format`` or ``inverted``."""
    c = checked(export(spark, table_dir)).where(F.col("reason").isNotNull())
    return c.select("line_no", "tariff_code", "valid_from", "valid_to", "reason")


def key_batches_query(spark: SparkSession, table_dir: str) -> DataFrame:
    """Position of each valid version within its tariff and the tariff's version count."""
    kb = rp.key_batches(usable(export(spark, table_dir), keep_inverted=True), SPEC)
    return kb.select("line_no", "tariff_code", "position", "n_versions", "single")


def detect_conflicts_query(spark: SparkSession, table_dir: str) -> DataFrame:
    """How each valid version relates to the next one of its tariff."""
    dc = rp.detect_conflicts(usable(export(spark, table_dir), keep_inverted=True), SPEC)
    return dc.select("line_no", "tariff_code", "conflict")


def drop_inverted_query(spark: SparkSession, table_dir: str) -> DataFrame:
    """Valid, non-inverted rows with their original text."""
    return checked(export(spark, table_dir)).where(F.col("reason").isNull()).select(*COLUMNS)


def defer_same_start_query(spark: SparkSession, table_dir: str) -> DataFrame:
    """One pass of the same-start rule."""
    out = render(rp.defer_same_start(usable(export(spark, table_dir)), SPEC))
    return out.select("line_no", "tariff_code", "valid_from", "valid_to")


def split_sandwich_query(spark: SparkSession, table_dir: str) -> DataFrame:
    """One pass of the split rule, with the ``piece`` each output row is."""
    out = render(rp.split_sandwich(usable(export(spark, table_dir)), SPEC))
    return out.select("line_no", "tariff_code", "piece", "valid_from", "valid_to")


def resolve_conflicts(spark: SparkSession, table_dir: str) -> DataFrame:
    """The repaired export, bounds rendered as text."""
    return render(repaired(export(spark, table_dir))).select(*COLUMNS)


def fixes_per_key(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per tariff with any: how many of its versions lay inside another version."""
    return rp.fixes_per_key(usable(export(spark, table_dir)), SPEC)


def repair_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    """Run totals: fixes, records read, records written, rejected and inverted."""
    e = export(spark, table_dir)
    c = checked(e)
    reasons = c.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_if(F.col("reason").isin("missing_bound", "bad_format")).alias("rejected_records"),
        F.count_if(F.col("reason") == "inverted").alias("inverted_records"),
    )
    fixes = rp.fixes_per_key(usable(e), SPEC).agg(F.sum("fixes").alias("total_fixes"))
    written = repaired(e, []).agg(F.count(F.lit(1)).alias("output_records"))
    return one_row(
        [fixes, reasons, written],
        ["total_fixes", "total_records", "output_records", "rejected_records", "inverted_records"],
    )


def conflict_profile_by_key(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per tariff: rows, rejected, inverted, contained and partially overlapping versions."""
    e = export(spark, table_dir)
    c = checked(e)
    counts = c.groupBy("tariff_code").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("reason").isin("missing_bound", "bad_format")).alias("n_rejected"),
        F.count_if(F.col("reason") == "inverted").alias("n_inverted"),
    )
    good = usable(e)
    contained = rp.fixes_per_key(good, SPEC).withColumnRenamed("fixes", "n_contained")
    rows = rp.ordinal_rows(good, SPEC)
    rows = with_buckets(rows, ["_f", "line_no"])
    rows = with_neighbors(rows, ["_f", "line_no"], nxt=["_f", "_e"])
    partial = rows.where(
        F.col("_has_next") & (F.col("next__f") > F.col("_f")) & (F.col("next__f") < F.col("_e")) & (F.col("next__e") > F.col("_e"))
    )
    partial = partial.groupBy("tariff_code").agg(F.count(F.lit(1)).alias("n_partial"))
    out = counts.join(contained, "tariff_code", "left").join(partial, "tariff_code", "left")
    return out.select(
        "tariff_code",
        "n_rows",
        "n_rejected",
        "n_inverted",
        F.coalesce("n_contained", F.lit(0)).alias("n_contained"),
        F.coalesce("n_partial", F.lit(0)).alias("n_partial"),
    )


def history_overlap_audit(spark: SparkSession, table_dir: str) -> DataFrame:
    """Pairs of repaired versions of one tariff that still share at least one second."""
    pairs = rp.overlapping_pairs(rp.ordinal_rows(repaired(export(spark, table_dir), []), SPEC))
    # of versions that start together the one with the smaller line comes first
    earlier = (F.col("_f") < F.col("c_f")) | (F.col("_t") < F.col("c_t"))
    row, other = F.struct("_f", "_t"), F.struct(F.col("c_f").alias("_f"), F.col("c_t").alias("_t"))
    pairs = pairs.select(F.col(f"{G}.tariff_code").alias("tariff_code"), F.when(earlier, row).otherwise(other).alias("a"), F.when(earlier, other).otherwise(row).alias("b"))
    return pairs.select(
        "tariff_code",
        F.col("a._t.line_no").alias("line_no_a"),
        render_bound(from_ordinal("a._f", NTZ), TARIFF_FORMAT).alias("valid_from_a"),
        F.col("b._t.line_no").alias("line_no_b"),
        render_bound(from_ordinal("b._f", NTZ), TARIFF_FORMAT).alias("valid_from_b"),
    )


def version_count_quantiles(spark: SparkSession, table_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Skew of the export: exact key count and maximum, approximate percentiles of versions per key."""
    per_key = export(spark, table_dir).groupBy("tariff_code").agg(F.count(F.lit(1)).alias("n"))
    q = per_key.agg(
        F.count(F.lit(1)).alias("keys"),
        F.max("n").alias("max_versions"),
        F.percentile_approx("n", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return q.select(
        F.col("keys").cast("long"),
        F.col("max_versions").cast("long"),
        F.col("_q")[0].cast("long").alias("p50"),
        F.col("_q")[1].cast("long").alias("p90"),
        F.col("_q")[2].cast("long").alias("p99"),
    )


def repair_then_coalesce_export(spark: SparkSession, table_dir: str) -> DataFrame:
    """Repair, then merge repaired pieces of equal payload that follow each other directly."""
    fixed = repaired(export(spark, table_dir))
    spec = HistorySpec(
        keys=SPEC.keys, valid_from="valid_from", valid_to="valid_to", offset=SPEC.offset, payload=PAYLOAD, order_by=("line_no",)
    )
    merged = coalesce_runs(fixed, spec, first_of=["line_no"], checkpoint_input=True)
    return render(merged).select(*COLUMNS)


def csv_round_trip(spark: SparkSession, table_dir: str) -> DataFrame:
    """The export written as CSV in its column order and read back, all cells as text."""
    from ..sources.csv import csv_scan, csv_sink
    from ..sources.workspace import scratch_path

    path = scratch_path(spark, "tariff-csv")
    csv_sink(export(spark, table_dir), path)
    return csv_scan(spark, path)


def coverage_gaps(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per tariff, the seconds between its first and last repaired version that no version prices.

    Gaps are closed periods rendered like the export; a tariff whose versions
    follow each other without a break has none.
    """
    gaps = rp.coverage_gaps(repaired(export(spark, table_dir), []), SPEC)
    return render(gaps).select("tariff_code", F.col("valid_from").alias("gap_from"), F.col("valid_to").alias("gap_to"))
