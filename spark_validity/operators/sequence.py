"""Order-dependent steps per group that stay parallel when one group is huge.

A window partitioned by an entity key sends each key to one task.  That is the
cheapest plan as long as no key is too large for a task, and the functions here
do just that.  When one key holds a large share of all rows (a spot tariff with
a version every few seconds, say), :func:`with_buckets` cuts such keys into
ranges of consecutive rows, and the later steps work in two levels:

1. a window over ``(group, range)`` does the row-level work in parallel;
2. what crosses the edge of a range (the previous row, the number of rows
   before, a running maximum) is carried over from a table with one row per
   range.

Cuts are taken from a sample of the rows in their order, so ranges hold about
equally many rows however the rows are spread over time.  There are at most
``2 * MOST_RANGES`` ranges of large groups, whatever the size of the data; only
tables of that bounded size are broadcast.

Conventions: ``G`` is a struct column naming the group (struct equality treats
null fields as equal, so payload groups are null-safe), ``B`` the range (only
there if some group was cut, null in groups that were not), and ``order`` a list
of ascending column names or expressions that is a total order within the group.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

G = "_g"
B = "_b"
#: Rows of one group that a single task sorts at most.
ROWS_PER_BUCKET = 1_000_000
#: Rows of many groups that a single task sorts, so that it need not spill.
ROWS_PER_TASK = 500_000
#: A range never holds less than this part of all rows.
MOST_RANGES = 4096
#: Rows sampled per range to find where it ends.
SAMPLES = 32

OrderSpec = Sequence[Column | str]


def _cols(order: OrderSpec) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def _ranges_before(cuts: str, here: Column) -> Column:
    """How many of the sorted ``cuts`` are not beyond ``here``, by halving steps."""
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(MOST_RANGES.bit_length() + 1))])
    return F.aggregate(
        steps, F.lit(0), lambda at, step: F.when(F.get(F.col(cuts), at + step - 1) <= here, at + step).otherwise(at)
    )


def _large_groups(df: DataFrame, rows_per_bucket: int, group: str) -> tuple[DataFrame | None, int, int]:
    """The groups that have to be cut, if there are any, the rows of a range, and all rows."""
    sizes = df.groupBy(group).agg(F.count(F.lit(1)).alias("_n"))
    whole = sizes.agg(F.sum("_n").alias("all"), F.max("_n").alias("most")).first()
    rows = max(rows_per_bucket, -(-(whole["all"] or 0) // MOST_RANGES))
    return (sizes.where(F.col("_n") > rows).select(group) if (whole["most"] or 0) > rows else None), rows, whole["all"] or 0


def by_group_size(df: DataFrame, step: Callable[[DataFrame, int | None], DataFrame], rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """``step(rows, rows_per_bucket)`` on the groups that have to be cut, and ``step(rows, None)`` on all others, stacked.

    Several windows in different orders then share one shuffle for all groups that
    fit into a task; only the rows of larger groups are dealt out anew for each order.
    That shuffle has more tasks the more rows there are, so that their memory does not grow.
    ``df`` is read several times, so a costly one should be stored before.
    """
    large, _, rows = _large_groups(df, rows_per_bucket, G)
    tasks = -(-rows // ROWS_PER_TASK)

    def dealt(some: DataFrame) -> DataFrame:
        return some.repartition(tasks, G) if tasks > df.sparkSession.sparkContext.defaultParallelism else some

    if large is None:
        return step(dealt(df), None)
    large = F.broadcast(large)
    return step(dealt(df.join(large, G, "left_anti")), None).unionByName(step(df.join(large, G, "left_semi"), rows_per_bucket))


def with_buckets(df: DataFrame, order: OrderSpec, rows_per_bucket: int | None = ROWS_PER_BUCKET, group: str = G, bucket: str = B) -> DataFrame:
    """Adds the range ``_b`` of each row, if some group has more than ``rows_per_bucket`` rows.

    Counting the groups runs a job over ``df``, so a costly ``df`` should be
    stored before.  ``None`` says that every group fits into a task.
    """
    if rows_per_bucket is None:
        return df
    large, rows, _ = _large_groups(df, rows_per_bucket, group)
    if large is None:
        return df
    every = max(rows // SAMPLES, 1)
    step = max(rows // every, 1)
    here = F.struct(*[c.alias(f"o{i}") for i, c in enumerate(_cols(order))])
    sample = df.join(F.broadcast(large), group, "left_semi").where(F.pmod(F.xxhash64(*_cols(order)), F.lit(every)) == 0)
    found = sample.groupBy(group).agg(F.array_sort(F.collect_list(here)).alias("_s"))
    cuts = found.select(group, F.filter("_s", lambda x, i: (i + 1) % step == 0).alias("_cuts"))
    return df.join(F.broadcast(cuts), group, "left").withColumn(bucket, F.when(F.col("_cuts").isNotNull(), _ranges_before("_cuts", here))).drop("_cuts")


def _carried(local: DataFrame, per_range: list[Column], over_ranges: list[Column], group: str, bucket: str) -> DataFrame:
    """Rows of ``local`` with what the earlier or later ranges of their group hand over."""
    ranges = local.where(F.col(bucket).isNotNull()).groupBy(group, bucket).agg(*per_range)
    return local.join(F.broadcast(ranges.select(group, bucket, *over_ranges)), [group, bucket], "left")


def with_neighbors(
    df: DataFrame,
    order: OrderSpec,
    prev: Sequence[str] = (),
    nxt: Sequence[str] = (),
    position: str | None = None,
    size: str | None = None,
    prefix_prev: str = "prev_",
    prefix_next: str = "next_",
) -> DataFrame:
    """Adds the previous and next row's columns, the 1-based position and the group's row count.

    ``prev_<c>``/``next_<c>`` are null at the group's ends; ``_has_prev`` and
    ``_has_next`` tell a missing neighbour from a null value.  Needs
    :func:`with_buckets` first.
    """
    cut = B in df.columns
    keys = [G, B] if cut else [G]
    w = Window.partitionBy(*keys).orderBy(*_cols(order))
    added = {prefix_prev + c: F.lag(c).over(w) for c in prev} | {prefix_next + c: F.lead(c).over(w) for c in nxt}
    added["_has_prev"] = F.lag(F.lit(True), 1, False).over(w)
    added["_has_next"] = F.lead(F.lit(True), 1, False).over(w)
    if position or cut:
        added[position or "_rn"] = F.row_number().over(w)
    if size:
        added[size] = F.count(F.lit(1)).over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    local = df.select("*", *[c.alias(name) for name, c in added.items()])
    if not cut:
        return local
    bw = Window.partitionBy(G).orderBy(B)
    before, everything = (bw.rowsBetween(Window.unboundedPreceding, end) for end in (-1, Window.unboundedFollowing))
    last = F.struct(F.lit(True).alias("there"), *[F.col(c).alias(f"p{i}") for i, c in enumerate(prev)])
    first = F.struct(F.lit(True).alias("there"), *[F.col(c).alias(f"n{i}") for i, c in enumerate(nxt)])
    row = F.col(position or "_rn")
    out = _carried(
        local,
        [
            F.first(F.when(~F.col("_has_next"), last), ignorenulls=True).alias("_last"),
            F.first(F.when(~F.col("_has_prev"), first), ignorenulls=True).alias("_first"),
            F.max(row).cast("long").alias("_rows"),
        ],
        [
            F.lag("_last").over(bw).alias("_before"),
            F.lead("_first").over(bw).alias("_after"),
            F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_skipped"),
            F.sum("_rows").over(everything).alias("_all"),
        ],
        G,
        B,
    )
    joined = {prefix_prev + c: F.when(F.col("_has_prev"), F.col(prefix_prev + c)).otherwise(F.col(f"_before.p{i}")) for i, c in enumerate(prev)}
    joined |= {prefix_next + c: F.when(F.col("_has_next"), F.col(prefix_next + c)).otherwise(F.col(f"_after.n{i}")) for i, c in enumerate(nxt)}
    joined["_has_prev"] = F.col("_has_prev") | F.col("_before").isNotNull()
    joined["_has_next"] = F.col("_has_next") | F.col("_after").isNotNull()
    if position:
        joined[position] = row + F.coalesce("_skipped", F.lit(0))
    if size:
        joined[size] = F.coalesce("_all", size)
    return out.withColumns(joined).drop("_before", "_after", "_skipped", "_all", "_rn")


def with_running_max(
    df: DataFrame,
    order: OrderSpec,
    value: Column | str,
    name: str,
    inclusive: bool = True,
    group: str = G,
    bucket: str = B,
) -> DataFrame:
    """Adds ``name``: the maximum of ``value`` over the group's rows up to this one.

    With ``inclusive=False`` the current row is left out.  Nulls are skipped;
    the result is null when every value so far is null.  Needs
    :func:`with_buckets` first.
    """
    v = F.col(value) if isinstance(value, str) else value
    cut = bucket in df.columns
    keys = [group, bucket] if cut else [group]
    w = Window.partitionBy(*keys).orderBy(*_cols(order)).rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    if not cut:
        return df.withColumn(name, F.max(v).over(w))
    local = df.withColumn("_v", v)
    local = local.withColumn(name, F.max("_v").over(w))
    before = Window.partitionBy(group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    out = _carried(local, [F.max("_v").alias("_most")], [F.max("_most").over(before).alias("_carry")], group, bucket)
    return out.withColumn(name, F.greatest(name, "_carry")).drop("_v", "_carry")


def drop_sequence_columns(df: DataFrame) -> DataFrame:
    return df.drop(B, "_has_prev", "_has_next")
