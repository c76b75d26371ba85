"""Coalescing: merge back-to-back rows of one key and payload.

The whole job (:func:`coalesce_intervals`) is gaps and islands: within a key
and payload, ordered by ``(from, to)``, a row continues the current run when it
starts exactly where the previous row ends (``prev.to + offset``); otherwise it
starts a new run.  One row per run keeps the first start and the last end.
Real gaps and overlaps never merge; a zero-length row ``[d, d)`` joins a run
that ends or starts at ``d``; identical rows stay separate runs unless
adjacency joins them.  Payloads compare null-safe (null equals null).

The step operators below follow the two multi-statement SQL scripts that this
job grew out of, one DataFrame transformation per statement, so each
intermediate table can be inspected and compared: a window-function
formulation (neighbours, run edges, one-hop extension, inherited starts) and a
null-safe self-join formulation (singles, links to predecessor and successor,
paired run ends).  They keep those formulations' semantics, including fan-out
on duplicates and, for the first, bridging of gaps; use
:func:`coalesce_intervals` for results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.periods import from_ordinal, offset_units, to_ordinal
from ..sources.workspace import materialize
from ..spec import HistorySpec
from .sequence import G, ROWS_PER_BUCKET, by_group_size, drop_sequence_columns, with_buckets, with_neighbors, with_running_max


def valid_periods(h: DataFrame, spec: HistorySpec, all_columns_required: bool = False) -> DataFrame:
    """Rows with non-null key and bounds and ``from <= to``.

    With ``all_columns_required`` a null in any column also disqualifies the
    row (the null-free table of the window formulation).
    """
    cond = F.col(spec.valid_from).isNotNull() & F.col(spec.valid_to).isNotNull()
    cols = h.columns if all_columns_required else list(spec.keys)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return h.where(cond & (F.col(spec.valid_from) <= F.col(spec.valid_to)))


def coalesce_runs(
    h: DataFrame,
    spec: HistorySpec,
    first_of: Sequence[str] = (),
    rows_per_bucket: int = ROWS_PER_BUCKET,
    checkpoint_input: bool = False,
) -> DataFrame:
    """One row per contiguous run of equal key and payload (see module docstring).

    Returns the key, payload and bound columns, plus ``first_of`` columns taken
    from each run's first row.  Rows are ordered by ``(from, to, *order_by)``.
    Rows with a null key or bound or ``from > to`` are left out.  The input is
    read by several branches of the plan; with ``checkpoint_input`` it is
    computed once and checkpointed, which pays when it is itself the result of
    a costly plan (a repair, say) rather than a table scan.
    """
    dtype = h.schema[spec.valid_from].dataType
    off = offset_units(spec.offset, dtype)
    payload = [c for c in spec.payload_of(h) if c not in first_of]
    h = valid_periods(h, spec)
    ties = list(spec.order_by or ())
    rows = h.select(
        F.struct(*[F.col(c) for c in (*spec.keys, *payload)]).alias(G),
        to_ordinal(spec.valid_from, dtype).alias("_f"),
        (to_ordinal(spec.valid_to, dtype) + F.lit(off)).alias("_e"),
        *[F.col(c) for c in dict.fromkeys([*ties, *first_of])],
    )
    if checkpoint_input:
        rows = materialize(rows)
    order = ["_f", "_e", *ties]
    aggs = [F.min("_f").alias("_f"), F.max("_e").alias("_e")]
    if first_of:
        aggs.append(F.min_by(F.struct(*[F.col(c) for c in first_of]), F.struct(*[F.col(c) for c in order])).alias("_first"))

    def merged(some: DataFrame, most: int | None) -> DataFrame:
        some = with_neighbors(with_buckets(some, order, most), order, prev=["_e"], position="_pos")
        starts = ~F.col("_has_prev") | (F.col("_f") != F.col("prev__e"))
        # the position also orders rows that are equal in all else, as in the first window
        some = with_running_max(some, [*order, "_pos"], F.when(starts, F.col("_pos")), "_run")
        return some.groupBy(G, "_run").agg(*aggs)

    runs = by_group_size(rows, merged, rows_per_bucket)
    return runs.select(
        *[F.col(f"_first.{c}").alias(c) for c in first_of],
        *[F.col(f"{G}.{c}").alias(c) for c in (*spec.keys, *payload)],
        from_ordinal("_f", dtype).alias(spec.valid_from),
        from_ordinal(F.col("_e") - F.lit(off), dtype).alias(spec.valid_to),
    )


def coalesce_intervals(
    h: DataFrame, spec: HistorySpec, rows_per_bucket: int = ROWS_PER_BUCKET, checkpoint_input: bool = False
) -> DataFrame:
    """One row per contiguous run of equal key and payload (see module docstring).

    Only the key, payload and bound columns are returned, in that order.
    """
    return coalesce_runs(h, spec, rows_per_bucket=rows_per_bucket, checkpoint_input=checkpoint_input)


# ---------------------------------------------------------------------------
# Steps of the window-function formulation
# ---------------------------------------------------------------------------


def neighbor_bounds(h: DataFrame, spec: HistorySpec) -> DataFrame:
    """Adds ``last`` (previous ``to``) and ``next`` (next ``from``) within key and payload."""
    payload = spec.payload_of(h)
    rows = h.withColumn(G, F.struct(*[F.col(c) for c in (*spec.keys, *payload)]))
    rows = rows.withColumn("_f", to_ordinal(spec.valid_from, h.schema[spec.valid_from].dataType))
    order = ["_f", spec.valid_to]
    rows = with_neighbors(
        with_buckets(rows, order), order, prev=[spec.valid_to], nxt=[spec.valid_from], prefix_prev="_last_", prefix_next="_next_"
    )
    rows = rows.withColumnsRenamed({f"_last_{spec.valid_to}": "last", f"_next_{spec.valid_from}": "next"})
    return drop_sequence_columns(rows).drop(G, "_f")


def run_edges(n: DataFrame, spec: HistorySpec) -> DataFrame:
    """Keeps the first and last row of each back-to-back run (rows with neighbours)."""
    vf, vt = F.col(spec.valid_from), F.col(spec.valid_to)
    keep = F.col("last").isNull() | F.col("next").isNull() | (F.col("last") != vf) | (F.col("next") != vt)
    return n.where(keep)


def extend_to_successor(edges: DataFrame, spec: HistorySpec) -> DataFrame:
    """Extends an edge row's ``to`` by one hop to an equal edge row that starts there.

    Every matching row gives one output row; a zero-length row may match
    itself; unmatched rows are returned unchanged.
    """
    payload = [c for c in spec.payload_of(edges) if c not in ("last", "next")]
    grp = [*spec.keys, *payload]
    b = edges.select(*[F.col(c).alias(f"_b_{c}") for c in grp], F.col(spec.valid_from).alias("_b_from"), F.col(spec.valid_to).alias("_b_to"))
    cond = [F.col(c).eqNullSafe(F.col(f"_b_{c}")) for c in grp] + [F.col(spec.valid_to) == F.col("_b_from")]
    out = edges.join(b, cond, "left").withColumn(spec.valid_to, F.coalesce("_b_to", spec.valid_to))
    return out.select(*edges.columns)


def drop_subsumed(n: DataFrame, spec: HistorySpec) -> DataFrame:
    """Deletes rows that start before the previous equal row ends; a null ``last`` stays."""
    return n.where(F.col("last").isNull() | (F.col(spec.valid_from) >= F.col("last")))


def inherit_start(n: DataFrame, spec: HistorySpec) -> DataFrame:
    """Takes the ``from`` of each equal row whose ``next`` is this row's ``from``.

    ``last`` becomes null when that row had a null ``last`` or ``next`` (it was
    a run edge).  Unmatched rows are returned unchanged.
    """
    payload = [c for c in spec.payload_of(n) if c not in ("last", "next")]
    grp = [*spec.keys, *payload]
    b = n.select(
        *[F.col(c).alias(f"_b_{c}") for c in grp],
        F.col(spec.valid_from).alias("_b_from"),
        F.col("last").alias("_b_last"),
        F.col("next").alias("_b_next"),
    )
    cond = [F.col(c).eqNullSafe(F.col(f"_b_{c}")) for c in grp] + [F.col("_b_next") == F.col(spec.valid_from)]
    out = n.join(b, cond, "left")
    matched = F.col("_b_from").isNotNull()
    out = out.withColumn(
        "last", F.when(matched & (F.col("_b_last").isNull() | F.col("_b_next").isNull()), F.lit(None)).otherwise(F.col("last"))
    )
    out = out.withColumn(spec.valid_from, F.coalesce("_b_from", spec.valid_from))
    return out.select(*n.columns)


def collapse_same_start(n: DataFrame, spec: HistorySpec) -> DataFrame:
    """Among rows with a null ``last`` or ``next``, the largest ``to`` per key, payload and start."""
    payload = [c for c in spec.payload_of(n) if c not in ("last", "next")]
    edges = n.where(F.col("last").isNull() | F.col("next").isNull())
    return edges.groupBy(*spec.keys, *payload, spec.valid_from).agg(F.max(spec.valid_to).alias(spec.valid_to))


def window_script(h: DataFrame, spec: HistorySpec) -> DataFrame:
    """The window-function formulation, step by step.

    Unlike :func:`coalesce_intervals` it takes a single extension hop and
    inherits starts across real gaps, so equal rows separated by a gap can be
    merged into one row that bridges it.
    """
    payload = spec.payload_of(h)
    base = [*spec.keys, *payload, spec.valid_from, spec.valid_to]
    first = run_edges(neighbor_bounds(h.select(*base), spec), spec)
    extended = extend_to_successor(first, spec).select(*base)
    second = run_edges(neighbor_bounds(extended, spec), spec)
    kept = drop_subsumed(second, spec)
    return collapse_same_start(inherit_start(kept, spec), spec)


# ---------------------------------------------------------------------------
# Steps of the null-safe formulation
# ---------------------------------------------------------------------------


def _ns_group(spec: HistorySpec, df: DataFrame) -> list[str]:
    extra = {"prevfrom", "nextto", "isolated"}
    return [*spec.keys, *[c for c in spec.payload_of(df) if c not in extra]]


def singleton_versions(h: DataFrame, spec: HistorySpec) -> DataFrame:
    """Rows of key-and-payload groups (null-safe) that hold exactly one row."""
    grp = _ns_group(spec, h)
    sizes = h.groupBy(*grp).agg(
        F.count(F.lit(1)).alias("_n"), F.min(spec.valid_from).alias(spec.valid_from), F.min(spec.valid_to).alias(spec.valid_to)
    )
    return sizes.where(F.col("_n") == 1).select(*h.columns)


def repeated_versions(h: DataFrame, spec: HistorySpec) -> DataFrame:
    """All rows of key-and-payload groups (null-safe) that hold two or more rows."""
    rows = _grouped(h, spec)
    sizes = rows.groupBy("_gk").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2).select("_gk")
    return _ungrouped(rows.join(sizes, "_gk", "left_semi"), h.columns)


def _grouped(h: DataFrame, spec: HistorySpec) -> DataFrame:
    """Key and payload as one struct ``_gk``, which takes their place, and the other columns."""
    grp = _ns_group(spec, h)
    return h.select(F.struct(*[F.col(c) for c in grp]).alias("_gk"), *[F.col(c) for c in h.columns if c not in grp])


def _ungrouped(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    return rows.select(*[F.col(c) if c in rows.columns else F.col("_gk").getField(c).alias(c) for c in columns])


def _link(rows: DataFrame, mine: str, theirs: str, take: str, name: str) -> DataFrame:
    b = rows.select(F.col("_gk").alias("_gk2"), F.col(theirs).alias("_at"), F.col(take).alias(name))
    return rows.join(b, (F.col("_gk") == F.col("_gk2")) & (F.col(mine) == F.col("_at")), "left").drop("_gk2", "_at")


def link_predecessor(h: DataFrame, spec: HistorySpec) -> DataFrame:
    """Adds ``prevfrom``: the ``from`` of each equal row ending where this one starts."""
    return _ungrouped(_link(_grouped(h, spec), spec.valid_from, spec.valid_to, spec.valid_from, "prevfrom"), [*h.columns, "prevfrom"])


def link_successor(h: DataFrame, spec: HistorySpec) -> DataFrame:
    """Adds ``nextto``: the ``to`` of each equal row starting where this one ends."""
    return _ungrouped(_link(_grouped(h, spec), spec.valid_to, spec.valid_from, spec.valid_to, "nextto"), [*h.columns, "nextto"])


def linked_versions(h: DataFrame, spec: HistorySpec) -> DataFrame:
    """Each row joined to its predecessors and successors (one row per combination).

    The rows take part three times, so they are stored first.
    """
    rows = materialize(_grouped(h, spec))
    before = _link(rows, spec.valid_from, spec.valid_to, spec.valid_from, "prevfrom")
    b = rows.select(F.col("_gk").alias("_gk2"), F.col(spec.valid_from).alias("_at"), F.col(spec.valid_to).alias("nextto"))
    both = before.join(b, (F.col("_gk") == F.col("_gk2")) & (F.col(spec.valid_to) == F.col("_at")), "left")
    return _ungrouped(both, [*h.columns, "prevfrom", "nextto"])


def drop_interior(linked: DataFrame) -> DataFrame:
    """Deletes rows linked on both sides."""
    return linked.where(F.col("prevfrom").isNull() | F.col("nextto").isNull())


def extract_isolated(linked: DataFrame) -> DataFrame:
    """Flags rows linked on neither side (``isolated``); the others are run ends."""
    return linked.withColumn("isolated", F.col("prevfrom").isNull() & F.col("nextto").isNull())


def pair_run_ends(ends: DataFrame, spec: HistorySpec, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Pairs the n-th run start with the n-th run end within each key and payload.

    Starts have a null ``prevfrom``, ends a null ``nextto``; both are ranked by
    ``(from, to)`` within their group.  Unpaired starts or ends give nothing.
    """
    grp = _ns_group(spec, ends)
    dtype = ends.schema[spec.valid_from].dataType

    # stored, since both sides are counted and then ranked
    ends = materialize(
        ends.where(F.col("prevfrom").isNull() | F.col("nextto").isNull()).select(
            F.struct(*[F.col(c) for c in grp]).alias(G),
            to_ordinal(spec.valid_from, dtype).alias("_f"),
            F.col(spec.valid_from).alias("_vf"),
            F.col(spec.valid_to).alias("_vt"),
            F.col("prevfrom").isNull().alias("_starts"),
            F.col("nextto").isNull().alias("_ends"),
        )
    )

    def ranked(side: str) -> DataFrame:
        r = ends.where(side).select(G, "_f", "_vf", "_vt")
        return with_neighbors(with_buckets(r, ["_f", "_vt"], rows_per_bucket), ["_f", "_vt"], position="_n_th")

    starts = ranked("_starts").select(G, "_n_th", F.col("_vf").alias(spec.valid_from))
    finals = ranked("_ends").select(G, "_n_th", F.col("_vt").alias(spec.valid_to))
    out = starts.join(finals, [G, "_n_th"])
    return out.select(*[F.col(f"{G}.{c}").alias(c) for c in grp], spec.valid_from, spec.valid_to)


def union_versions(*parts: DataFrame) -> DataFrame:
    """Stacks histories by column name, keeping duplicates."""
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def null_safe_script(h: DataFrame, spec: HistorySpec) -> DataFrame:
    """The null-safe formulation: singles, isolated rows and paired run ends."""
    base = [*spec.keys, *spec.payload_of(h), spec.valid_from, spec.valid_to]
    h = h.select(*base)
    linked = materialize(extract_isolated(drop_interior(linked_versions(repeated_versions(h, spec), spec))))
    isolated = linked.where(F.col("isolated")).select(*base)
    pairs = pair_run_ends(linked.where(~F.col("isolated")), spec).select(*base)
    return union_versions(singleton_versions(h, spec), isolated, pairs)
