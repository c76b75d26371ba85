"""Conflict repair: split rows that span the versions they contain.

Compressing snapshots by the first and last date of each state turns a state
that returns (a, b, a) into one ``a`` row spanning ``b``.  Repair gives every
row its period minus the periods of the same-key rows it contains:

* row P *contains* row C when ``P.from <= C.from`` and ``C.to <= P.to`` and the
  periods differ or P comes first in the tie-break order (so of identical
  periods only the last survives);
* each row yields the maximal runs of its period not covered by rows it
  contains; payloads are never compared and partial overlaps stay.

A row is paired only with few others, however deep rows are nested.  Numbered by
start (longest first), the rows inside P come after P; and sorted by end, they
come before it.  So two windows tell every row how far to look:

* nothing inside: the row stays as it is;
* only its next row counts, because all else inside P lies inside that one too
  (open-ended versions, nested pairs): the two pieces around it remain;
* otherwise the rows between are looked up by their numbers, and a running
  maximum of their ends finds the gaps.  Where there are thousands of them, most
  are looked up as runs without a gap, and those inside another long row are left
  to it, so many long rows over the same short ones do not multiply.

The plan has no iteration and no Python, and a key with millions of versions is
spread over many tasks (see :mod:`.sequence`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.periods import from_ordinal, offset_units, to_ordinal
from ..sources.workspace import materialize
from ..spec import HistorySpec
from .sequence import B, G, ROWS_PER_BUCKET, by_group_size, drop_sequence_columns, with_buckets, with_neighbors, with_running_max

#: Consecutive rows of a key that are looked up together.
ROWS_PER_STRETCH = 64
#: Consecutive rows of a key that are merged for rows that span all of them.
ROWS_PER_BLOCK = 1024
INTERNAL = ["_g", "_f", "_e", "_t", "_b"]


def ordinal_rows(h: DataFrame, spec: HistorySpec, keep_inverted: bool = False) -> DataFrame:
    """Adds the ordinal period ``[_f, _e)``, the key struct ``_g`` and the tie ``_t``.

    Rows with a null bound are dropped, and so are inverted rows
    (``from > to``) unless ``keep_inverted``.  Without ``order_by`` exact copies
    are dropped and the payload breaks ties.
    """
    spec.check(h)
    dtype = h.schema[spec.valid_from].dataType
    off = offset_units(spec.offset, dtype)
    if spec.order_by is None:
        h = h.dropDuplicates()
    tie = spec.tie_of(h)
    rows = h.select(
        "*",
        F.struct(*[F.col(k) for k in spec.keys]).alias(G),
        to_ordinal(spec.valid_from, dtype).alias("_f"),
        (to_ordinal(spec.valid_to, dtype) + F.lit(off)).alias("_e"),
        F.struct(*[F.col(c) for c in tie]).alias("_t"),
    )
    rows = rows.where(F.col("_f").isNotNull() & F.col("_e").isNotNull())
    if not keep_inverted:
        rows = rows.where(F.col(spec.valid_from) <= F.col(spec.valid_to))
    return rows


def _compact(rows: DataFrame, spec: HistorySpec, columns: list[str]) -> DataFrame:
    """Ordinal rows without the columns that ``_g``, ``_f``, ``_e`` and ``_t`` already hold, so that each value is moved once."""
    held = {*spec.keys, spec.valid_from, spec.valid_to, *rows.schema["_t"].dataType.names}
    return rows.select(G, "_f", "_e", "_t", *[F.col(c) for c in columns if c not in held])


def _numbered(rows: DataFrame, rows_per_bucket: int | None) -> DataFrame:
    """Adds the row's number ``_at`` within its key, by start, longest first; of equal periods the last one wins."""
    order = ["_f", -F.col("_e"), "_t"]
    return with_neighbors(with_buckets(rows, order, rows_per_bucket), order, nxt=["_f", "_e"], position="_at").drop("_has_prev", "_has_next")


def _paired(parents: DataFrame, children: DataFrame) -> DataFrame:
    """Each parent with the rows of its key numbered ``_at + 1`` to ``_until``, which come as ``c_*``.

    Rows meet in stretches of numbers, so no task gets a whole key.
    """
    stretch = F.lit(ROWS_PER_STRETCH)
    wide = parents.where(F.col("_until") > F.col("_at")).withColumn(
        "_stretch", F.explode(F.sequence(F.floor((F.col("_at") + 1) / stretch), F.floor(F.col("_until") / stretch)))
    )
    named = children.select(G, F.floor(F.col("_at") / stretch).alias("_stretch"), *[F.col(c).alias(f"c{c}") for c in ("_at", "_f", "_e", "_t")])
    return wide.join(named, [G, "_stretch"]).where((F.col("c_at") > F.col("_at")) & (F.col("c_at") <= F.col("_until"))).drop("_stretch")


def overlapping_pairs(rows: DataFrame, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Pairs of rows of one key whose periods share time: ``_f, _e, _t`` starts first (or is longer), then ``c_f, c_e, c_t``.

    A row's partners are numbered from itself to the last start before its end,
    which a running maximum over starts and ends finds.  Rows that share no time
    with any other are left out of that search.
    """
    def step(some: DataFrame, most: int | None) -> DataFrame:
        order = ["_f", -F.col("_e"), "_t"]
        found = with_running_max(_numbered(some, most), order, "_e", "_before", inclusive=False)
        looks, met = F.col("next__f") < F.col("_e"), F.col("_before") > F.col("_f")
        flags = [F.coalesce(c, F.lit(False)).alias(name) for name, c in (("_looks", looks), ("_met", met))]
        return found.select(G, "_f", "_e", "_t", "_at", *flags).where("_looks or _met")

    rows = materialize(rows.select(G, "_f", "_e", "_t").where(F.col("_f") < F.col("_e")))
    ranked = materialize(by_group_size(rows, step, rows_per_bucket))
    return _paired(_until_last_start(ranked, rows_per_bucket).select(G, "_f", "_e", "_t", "_at", "_until"), ranked.where("_met"))


def _until_last_start(ranked: DataFrame, rows_per_bucket: int) -> DataFrame:
    """The rows that look for others (``_looks``) with ``_until``: the number of the last row to be met (``_met``) that starts before they end."""
    starts = ranked.where("_met").select("*", F.col("_f").alias("_time"), F.lit(1).alias("_kind"))
    ends = ranked.where("_looks").select("*", F.col("_e").alias("_time"), F.lit(0).alias("_kind"))
    order = ["_time", "_kind", "_at"]
    both = with_buckets(starts.unionByName(ends), order, rows_per_bucket)
    both = with_running_max(both, order, F.when(F.col("_kind") == 1, F.col("_at")), "_until")
    return both.where(F.col("_kind") == 0).select(*ranked.columns, "_until")


def _blocks_of(wide: DataFrame, tops: DataFrame, rows_per_bucket: int) -> DataFrame:
    """The whole blocks (``_block``) of rows that each parent spans, without those that a long row inside it covers anyway.

    Such a row is looked for next to the parent, by start and by end, among the
    parents that span whole blocks.  ``tops`` has the last end (``_top``) in each block.
    """
    def nearest(some: DataFrame, most: int | None) -> DataFrame:
        by_end = ["_e", -F.col("_at")]
        some = drop_sequence_columns(with_neighbors(with_buckets(some, ["_at"], most), ["_at"], nxt=["_at", "_e"]))
        return drop_sequence_columns(with_neighbors(with_buckets(some, by_end, most), by_end, prev=["_at", "_e"]))

    def covers(at: str, end: str) -> Column:
        inside = (F.col(at) > F.col("_at")) & (F.col(end) <= F.col("_e"))
        return F.coalesce(inside & (F.col("_block") * F.lit(ROWS_PER_BLOCK) > F.col(at)) & (F.col("_top") <= F.col(end)), F.lit(False))

    near = by_group_size(wide, nearest, rows_per_bucket)
    blocks = near.withColumn("_block", F.explode(F.sequence(F.col("_first"), F.col("_after") - 1))).join(F.broadcast(tops), [G, "_block"])
    return blocks.where(~covers("next__at", "next__e") & ~covers("prev__at", "prev__e")).select(G, "_row", "_f", "_e", "_block")


def _inside(parents: DataFrame, children: DataFrame, rows_per_bucket: int) -> DataFrame:
    """What lies inside each parent among the rows numbered ``_at + 1`` to ``_until``, as ``c_at``, ``c_f`` and ``c_e``.

    A parent that spans whole blocks of rows gets each run of them that leaves no
    gap as one entry.  Only runs that reach beyond the parent's end are looked up
    row by row, like the rows before the first and after the last whole block.
    """
    size = F.lit(ROWS_PER_BLOCK)
    first, after = F.ceil((F.col("_at") + 1) / size), F.floor((F.col("_until") + 1) / size)
    parents = parents.select(G, F.col("_at").alias("_row"), "_f", "_e", "_at", "_until", first.alias("_first"), after.alias("_after"))
    spans = F.col("_first") < F.col("_after")
    wide = parents.where(spans)
    # a key with such a parent has more rows than a block, so these keys are few
    keys = F.broadcast(wide.select(G).distinct())
    rows = children.join(keys, G, "left_semi").select(G, "_at", "_f", "_e", F.floor(F.col("_at") / size).alias("_block"))
    tops = rows.groupBy(G, "_block").agg(F.max("_e").alias("_top"))
    w = Window.partitionBy(G, "_block").orderBy("_at")
    rows = rows.withColumn("_covered", F.max("_e").over(w.rowsBetween(Window.unboundedPreceding, -1)))
    opens = F.when(F.col("_covered").isNull() | (F.col("_f") > F.col("_covered")), F.col("_at"))
    rows = rows.withColumn("c_at", F.max(opens).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    runs = rows.groupBy(G, "_block", "c_at").agg(F.min("_f").alias("c_f"), F.max("_e").alias("c_e"), F.max("_at").alias("_last"))
    met = materialize(_blocks_of(wide, tops, rows_per_bucket).join(runs, [G, "_block"]).select(G, "_row", "_f", "_e", "c_at", "c_f", "c_e", "_last"))
    whole = F.col("c_e") <= F.col("_e")

    def part(some: DataFrame, start: Column, end: Column) -> DataFrame:
        return some.select(G, "_row", "_f", "_e", start.alias("_at"), end.alias("_until"))

    singly = part(parents, F.col("_at"), F.when(spans, F.col("_first") * size - 1).otherwise(F.col("_until")))
    singly = singly.unionByName(part(wide, F.col("_after") * size - 1, F.col("_until")))
    singly = singly.unionByName(part(met.where(~whole), F.col("c_at") - 1, F.col("_last")))
    entries = [G, F.col("_row").alias("_at"), "_f", "c_at", "c_f", "c_e"]
    return _paired(singly, children).where(F.col("c_e") <= F.col("_e")).select(*entries).unionByName(met.where(whole).select(*entries))


def _pieces_between(parents: DataFrame, inside: DataFrame, rows_per_bucket: int) -> DataFrame:
    """The runs of each parent's period (``_from``, ``_end``) that the rows paired with it in ``inside`` leave free."""
    inside = inside.select(G, "_at", "_f", "c_at", "c_f", "c_e")
    # one more entry at the parent's end, so that the time after the last row inside is a gap like the others
    last = parents.select(G, "_at", "_f", (F.col("_until") + 1).alias("c_at"), F.col("_e").alias("c_f"), F.col("_e").alias("c_e"))
    entries = materialize(inside.unionByName(last).withColumn("_p", F.struct(G, "_at")))
    entries = with_buckets(entries, ["c_at"], rows_per_bucket, group="_p", bucket="_pb")
    entries = with_running_max(entries, ["c_at"], "c_e", "_covered", inclusive=False, group="_p", bucket="_pb")
    free = entries.select(G, "_at", F.coalesce("_covered", "_f").alias("_from"), F.col("c_f").alias("_end"))
    return free.where(F.col("_from") < F.col("_end"))


def resolve_ordinal(rows: DataFrame, min_length: int = 1, rows_per_bucket: int = ROWS_PER_BUCKET, stored: bool = False) -> DataFrame:
    """Repair on ordinal rows: returns the rows with ``_f, _e`` replaced by each piece.

    A piece is kept when it spans at least ``min_length`` units: one offset for
    closed periods (so that ``from <= to`` once the offset is taken off), one
    unit for half-open ones.  An empty period covers nothing and leaves no piece.
    """
    columns = rows.columns
    several = F.col("_until") > F.col("_at") + 1

    def search(some: DataFrame, most: int | None) -> DataFrame:
        by_end = ["_e", -F.col("_at")]
        ended = with_neighbors(with_buckets(_numbered(some, most).drop(B), by_end, most), by_end, prev=["_at"])
        ended = with_running_max(ended, by_end, "_at", "_latest", inclusive=False).drop(B)
        # the row that ends last inside covers all that start after it
        until = F.when(F.col("prev__at") > F.col("_at"), F.col("prev__at")).otherwise(F.coalesce("_latest", F.lit(0)))
        ended = ended.withColumn("_until", until)
        # whether an earlier row has to look this one up; not worth another order where keys are cut
        met = F.lit(True)
        if most is None:
            ended = with_running_max(ended, ["_at"], F.when(several, F.col("_until")), "_looked", inclusive=False)
            met = F.coalesce(F.col("_looked") >= F.col("_at"), F.lit(False))
        alone = F.col("_until") <= F.col("_at")
        beside = [F.when(~alone, F.col(c)).alias(c) for c in ("next__f", "next__e")]
        return ended.select(*columns, "_at", F.when(alone, F.col("_at")).otherwise(F.col("_until")).alias("_until"), *beside, met.alias("_met"))

    rows = rows.where(F.col("_f") < F.col("_e"))
    # counting each key's rows and sorting them would parse the input anew
    ranked = materialize(by_group_size(rows if stored else materialize(rows), search, rows_per_bucket))

    def piece(start: str, end: str) -> Column:
        return F.struct(F.col(start).alias("_from"), F.col(end).alias("_end"))

    alone = F.when(F.col("_until") <= F.col("_at"), F.array(piece("_f", "_e"))).otherwise(F.array(piece("_f", "next__f"), piece("next__e", "_e")))
    simple = ranked.where(~several).select("*", F.inline(alone))
    nested = ranked.where(several)
    parents = nested.select(G, "_at", "_f", "_e", "_until")
    free = nested.join(_pieces_between(parents, _inside(parents, ranked.where("_met"), rows_per_bucket), rows_per_bucket), [G, "_at"])
    both = simple.select(*columns, "_from", "_end").unionByName(free.select(*columns, "_from", "_end"))
    both = both.where(F.col("_end") - F.col("_from") >= F.lit(min_length))
    return both.withColumns({"_f": F.col("_from"), "_e": F.col("_end")}).select(*columns)


def back_to_bounds(rows: DataFrame, spec: HistorySpec, columns: list[str], dtype) -> DataFrame:
    """Compact ordinal rows as a history again: bounds from ``[_f, _e)``, keys and ties from their structs, ``columns`` in order."""
    off = offset_units(spec.offset, dtype)
    ties = rows.schema["_t"].dataType.names
    return rows.select(
        *[
            from_ordinal("_f", dtype).alias(c)
            if c == spec.valid_from
            else from_ordinal(F.col("_e") - F.lit(off), dtype).alias(c)
            if c == spec.valid_to
            else F.col(G).getField(c).alias(c)
            if c in spec.keys
            else F.col("_t").getField(c).alias(c)
            if c in ties
            else F.col(c)
            for c in columns
        ]
    )


def resolve_conflicts(h: DataFrame, spec: HistorySpec, rows_per_bucket: int = ROWS_PER_BUCKET, stored: bool = False) -> DataFrame:
    """Full repair at any nesting depth (see module docstring).

    Rows with a null bound or ``from > to`` are dropped; set them aside first
    with the rejects operators if they must be reported.  ``spec.order_by``
    must make rows unique within a key and period; without it exact copies are
    dropped and the payload breaks ties.  Input order does not matter.

    Runs jobs and stores intermediate rows, so choose the keys wanted before the
    repair, not after it.  ``stored`` says that ``h`` comes from files with typed
    bounds, which are then read again instead of being stored once more.
    """
    dtype = h.schema[spec.valid_from].dataType
    min_length = max(offset_units(spec.offset, dtype), 1)
    rows = _compact(ordinal_rows(h, spec), spec, h.columns)
    return back_to_bounds(resolve_ordinal(rows, min_length, rows_per_bucket, stored), spec, h.columns, dtype)


def latest_start_wins(h: DataFrame, spec: HistorySpec, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """A history with one row per key at every covered moment: the one that started last, then the last by ``order_by``.

    Each row keeps the runs of its period in which no later one is in force; a
    row that never counts is dropped, payloads are not compared.  Rows with a null
    bound or ``from > to`` are dropped.  ``spec.order_by`` must tell rows of one key
    and start apart; without it exact copies are dropped and the payload decides.

    Most rows end for good when the next one starts, since that one lasts longer.
    Only a row whose next row ends sooner has to look up what comes after that.
    """
    dtype = h.schema[spec.valid_from].dataType
    rows = materialize(_compact(ordinal_rows(h, spec), spec, h.columns).where(F.col("_f") < F.col("_e")))

    def step(some: DataFrame, most: int | None) -> DataFrame:
        order = ["_f", "_t"]
        found = with_neighbors(with_buckets(some, order, most), order, nxt=["_f", "_e"], position="_at")
        replaced = F.col("_has_next") & (F.col("next__e") >= F.col("_e"))
        never = replaced & (F.col("next__f") == F.col("_f"))
        found = found.withColumns({"_never": never, "_looks": F.col("_has_next") & (F.col("next__e") < F.col("_e"))})
        # only rows that start while such a row is in force have to be looked up
        found = with_running_max(found, order, F.when(F.col("_looks"), F.col("_e")), "_before", inclusive=False)
        met = F.coalesce(F.col("_before") > F.col("_f"), F.lit(False)).alias("_met")
        return found.where("not _never").select(*rows.columns, "_at", "_looks", met, F.least("_e", "next__f").alias("_end"))

    ranked = materialize(by_group_size(rows, step, rows_per_bucket))
    simple = ranked.where("not _looks").select("*", F.col("_f").alias("_from"))
    parents = _until_last_start(ranked.select(G, "_at", "_f", "_e", "_looks", "_met"), rows_per_bucket)
    parents = materialize(parents.select(G, "_at", "_f", "_e", "_until"))
    later = ranked.where("_met").select(G, "_at", "_f", "_e", "_t")
    ranked = ranked.drop("_end")
    free = ranked.where("_looks").join(_pieces_between(parents, _paired(parents, later), rows_per_bucket), [G, "_at"])
    both = simple.select(*rows.columns, "_from", "_end").unionByName(free.select(*rows.columns, "_from", "_end"))
    both = both.where(F.col("_end") - F.col("_from") >= F.lit(max(offset_units(spec.offset, dtype), 1)))
    return back_to_bounds(both.withColumns({"_f": F.col("_from"), "_e": F.col("_end")}), spec, h.columns, dtype)


def fixes_per_key(h: DataFrame, spec: HistorySpec, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Number of rows lying inside another row of the same key, for keys with any.

    By start, longest first, a row lies inside another one if an earlier row
    ends no sooner, so a running maximum of the ends finds it without pairs.  Of
    equal periods all but one count, whichever comes first.
    """
    order = ["_f", -F.col("_e")]
    rows = with_buckets(ordinal_rows(h, spec).select(G, "_f", "_e"), order, rows_per_bucket)
    rows = with_running_max(rows, order, "_e", "_covered", inclusive=False)
    fixed = rows.where(F.col("_covered") >= F.col("_e")).groupBy(G).agg(F.count(F.lit(1)).alias("fixes"))
    return fixed.select(*[F.col(f"{G}.{k}").alias(k) for k in spec.keys], "fixes")


def _ordered(h: DataFrame, spec: HistorySpec, keep_inverted: bool, rows_per_bucket: int) -> tuple[DataFrame, list]:
    rows = ordinal_rows(h, spec, keep_inverted=keep_inverted)
    order = ["_f", *(spec.order_by or ["_t"])]
    return with_buckets(rows, order, rows_per_bucket), order


def key_batches(h: DataFrame, spec: HistorySpec, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Numbers versions within their key in start order; flags single-version keys.

    Inverted rows take part.  Adds ``position`` (1-based), ``n_versions`` and
    ``single``.
    """
    rows, order = _ordered(h, spec, True, rows_per_bucket)
    rows = with_neighbors(rows, order, position="position", size="n_versions")
    rows = rows.withColumn("single", F.col("n_versions") == 1)
    return drop_sequence_columns(rows).drop(*INTERNAL)


def detect_conflicts(h: DataFrame, spec: HistorySpec, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Labels each version by its relation to the next version of its key.

    ``inverted`` (its own start after its end), ``none`` (no next row),
    ``same_start``, ``contains_next``, ``partial`` or ``none``.  Inverted rows
    take part in the order.
    """
    dtype = h.schema[spec.valid_from].dataType
    rows, order = _ordered(h, spec, True, rows_per_bucket)
    rows = rows.withColumn("_to", to_ordinal(spec.valid_to, dtype))
    rows = with_neighbors(rows, order, nxt=["_f", "_to"])
    label = (
        F.when(F.col("_f") > F.col("_to"), "inverted")
        .when(~F.col("_has_next"), "none")
        .when(F.col("next__f") == F.col("_f"), "same_start")
        .when(F.col("next__to") <= F.col("_to"), "contains_next")
        .when(F.col("next__f") <= F.col("_to"), "partial")
        .otherwise("none")
    )
    rows = rows.withColumn("conflict", label)
    return drop_sequence_columns(rows).drop(*INTERNAL, "_to", "next__f", "next__to")


def drop_inverted(h: DataFrame, spec: HistorySpec) -> DataFrame:
    """Deletes versions whose start lies after their end; equal bounds stay."""
    return h.where(F.col(spec.valid_from) <= F.col(spec.valid_to))


def defer_same_start(h: DataFrame, spec: HistorySpec, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """One pass of the same-start rule, on original values.

    A version that starts together with the next version of its key is moved
    to start one offset after that version ends; the result may be inverted.
    """
    dtype = h.schema[spec.valid_from].dataType
    off = offset_units(spec.offset, dtype)
    rows, order = _ordered(h, spec, False, rows_per_bucket)
    rows = rows.withColumn("_to", to_ordinal(spec.valid_to, dtype))
    rows = with_neighbors(rows, order, nxt=["_f", "_to"])
    moved = F.col("_has_next") & (F.col("next__f") == F.col("_f"))
    rows = rows.withColumn(
        spec.valid_from, F.when(moved, from_ordinal(F.col("next__to") + F.lit(off), dtype)).otherwise(F.col(spec.valid_from))
    )
    return drop_sequence_columns(rows).drop(*INTERNAL, "_to", "next__f", "next__to")


def split_sandwich(h: DataFrame, spec: HistorySpec, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """One pass of the split rule, on original values.

    A version containing the next version of its key (``next.from >= from`` and
    ``next.to <= to``) is replaced by its ``left`` part ``[from, next.from -
    offset]`` and its ``right`` part ``[next.to + offset, to]``, each kept only
    when not inverted; other versions stay ``whole``.  Adds ``piece``.
    """
    dtype = h.schema[spec.valid_from].dataType
    off = offset_units(spec.offset, dtype)
    rows, order = _ordered(h, spec, False, rows_per_bucket)
    rows = rows.withColumn("_to", to_ordinal(spec.valid_to, dtype))
    rows = with_neighbors(rows, order, nxt=["_f", "_to"])
    split = F.col("_has_next") & (F.col("next__f") >= F.col("_f")) & (F.col("next__to") <= F.col("_to"))
    pieces = F.when(
        split,
        F.array(
            F.struct(F.lit("left").alias("piece"), F.col("_f").alias("pf"), (F.col("next__f") - F.lit(off)).alias("pt")),
            F.struct(F.lit("right").alias("piece"), (F.col("next__to") + F.lit(off)).alias("pf"), F.col("_to").alias("pt")),
        ),
    ).otherwise(F.array(F.struct(F.lit("whole").alias("piece"), F.col("_f").alias("pf"), F.col("_to").alias("pt"))))
    rows = rows.withColumn("_piece", F.explode(pieces)).where(F.col("_piece.pf") <= F.col("_piece.pt"))
    rows = rows.withColumn("piece", F.col("_piece.piece"))
    rows = rows.withColumn(spec.valid_from, from_ordinal(F.col("_piece.pf"), dtype))
    rows = rows.withColumn(spec.valid_to, from_ordinal(F.col("_piece.pt"), dtype))
    return drop_sequence_columns(rows).drop(*INTERNAL, "_to", "next__f", "next__to", "_piece")


def coverage_gaps(h: DataFrame, spec: HistorySpec, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Per key, the periods between its first start and last end that no row covers.

    Rows are taken in start order; a gap opens where a row starts after the
    largest end seen so far (plus nothing: ends are already ``to + offset``).
    Returns the key columns and the gap's bounds in the history's convention
    (closed periods end one offset before the next row starts).
    """
    dtype = h.schema[spec.valid_from].dataType
    off = offset_units(spec.offset, dtype)
    rows = ordinal_rows(h.select(*spec.keys, spec.valid_from, spec.valid_to, *(spec.order_by or ())), spec)
    order = ["_f", "_e", *(spec.order_by or ["_t"])]
    rows = with_buckets(rows, order, rows_per_bucket)
    rows = with_running_max(rows, order, "_e", "_covered", inclusive=False)
    gaps = rows.where(F.col("_covered").isNotNull() & (F.col("_f") > F.col("_covered")))
    return gaps.select(
        *[F.col(k) for k in spec.keys],
        from_ordinal("_covered", dtype).alias(spec.valid_from),
        from_ordinal(F.col("_f") - F.lit(off), dtype).alias(spec.valid_to),
    )
