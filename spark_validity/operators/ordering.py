"""Sorting a history and numbering its rows without a single-partition window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.workspace import materialize

LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def order_history(h: DataFrame, order: Sequence[str]) -> DataFrame:
    """Sorts by ``order`` (ascending, nulls first); a range-partitioned sort."""
    return h.orderBy(*[F.col(c).asc_nulls_first() for c in order])


def with_row_position(h: DataFrame, order: Sequence[str], name: str = "row_pos") -> DataFrame:
    """Adds the 1-based position of each row in ``order`` (ascending, nulls first).

    The rows are range-partitioned and sorted within partitions; each row's
    position is its index within its partition plus the number of rows in the
    partitions before it.  Only the per-partition counts (one row per
    partition) meet in one place.  Rows equal in every ``order`` column take
    consecutive positions in any order.
    """
    keys = [F.col(c).asc_nulls_first() for c in order]
    ranged = h.repartitionByRange(*keys).sortWithinPartitions(*keys)
    tagged = ranged.withColumn("_mid", F.monotonically_increasing_id())
    # stored once: a second run of the range partitioning may cut elsewhere
    tagged = materialize(tagged.withColumn("_part", F.shiftright("_mid", LOCAL_BITS)))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_cnt"))
    before = F.sum("_cnt").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select("_part", F.coalesce(before, F.lit(0)).alias("_offset"))
    local = F.col("_mid").bitwiseAND(F.lit((1 << LOCAL_BITS) - 1))
    out = tagged.join(F.broadcast(offsets), "_part")
    return out.withColumn(name, F.col("_offset") + local + F.lit(1)).drop("_mid", "_part", "_offset")
