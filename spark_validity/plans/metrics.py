"""Putting single-row aggregates side by side without a cartesian join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_row(parts: Sequence[DataFrame], columns: Sequence[str]) -> DataFrame:
    """Combines one-row aggregates into one row with ``columns`` (as ``bigint``).

    Each part is unpivoted to ``(metric, value)`` rows, the parts are stacked
    and a conditional aggregate turns them back into one row.  A missing value
    (an empty input) becomes 0.
    """
    stacked = None
    for p in parts:
        long = p.select(F.explode(F.map_from_arrays(F.array(*[F.lit(c) for c in p.columns]), F.array(*[F.col(c).cast("long") for c in p.columns]))).alias("metric", "value"))
        stacked = long if stacked is None else stacked.unionByName(long)
    return stacked.agg(*[F.coalesce(F.max(F.when(F.col("metric") == c, F.col("value"))), F.lit(0)).cast("long").alias(c) for c in columns])
