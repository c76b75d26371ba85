"""Checking histories before repair or coalescing: parse bounds, set bad rows aside.

Nothing is dropped silently: each check returns the rows it keeps and can
return the rows it refuses with a reason, so a job can write both.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions.periods import render_bound, shift, with_parsed_bounds


def bind_columns(df: DataFrame, key: str, valid_from: str, valid_to: str, key_name: str = "key") -> DataFrame:
    """Picks the key, start and end columns by exact name; the rest ride along.

    The result starts with ``key_name``, ``valid_from`` and ``valid_to``
    followed by every other column in its original order.  Naming a missing
    column is an error.
    """
    missing = [c for c in (key, valid_from, valid_to) if c not in df.columns]
    if missing:
        raise ValueError(f"no column named {missing}; columns are {df.columns}")
    rest = [c for c in df.columns if c not in (key, valid_from, valid_to)]
    return df.select(
        F.col(f"`{key}`").alias(key_name),
        F.col(f"`{valid_from}`").alias("valid_from"),
        F.col(f"`{valid_to}`").alias("valid_to"),
        *[F.col(f"`{c}`") for c in rest],
    )


def parse_validity(h: DataFrame, columns: Sequence[str], fmt: str, ok_col: str | None = "ok") -> DataFrame:
    """Replaces text bound columns by parsed values; ``ok`` is true when all parse.

    ``fmt`` is a strptime format; fields may have one or two digits and
    nothing else may surround them.  A bound that is null or does not name a
    real date or time becomes null.
    """
    tmp = {f"_parsed_{c}": c for c in columns}
    out = with_parsed_bounds(h, tmp, fmt)
    out = out.select(*[F.col(f"_parsed_{c}").alias(c) if c in columns else F.col(c) for c in h.columns])
    if ok_col:
        ok = F.lit(True)
        for c in columns:
            ok = ok & F.col(c).isNotNull()
        out = out.withColumn(ok_col, ok)
    return out


def format_validity(h: DataFrame, columns: Sequence[str], fmt: str) -> DataFrame:
    """Renders date or timestamp bounds as zero-padded text in ``fmt``."""
    out = h
    for c in columns:
        out = out.withColumn(c, render_bound(F.col(c), fmt))
    return out


def shift_boundary(h: DataFrame, column: str, offset, name: str | None = None, sign: int = 1) -> DataFrame:
    """Adds (``sign=1``) or subtracts the offset from a bound, keeping its type.

    Turning a closed end into a half-open one is ``shift_boundary(h, "valid_to",
    offset, "valid_end")``; year 9999 plus a second is held exactly.
    """
    dtype = h.schema[column].dataType
    return h.withColumn(name or column, shift(F.col(column), offset, dtype, sign))


def bound_reasons(h: DataFrame, valid_from: str, valid_to: str, fmt: str, reason_col: str = "reason") -> DataFrame:
    """Adds ``_pf``/``_pt`` (parsed bounds) and why the row cannot be repaired.

    ``missing_bound`` when a bound is null, else ``bad_format`` when a bound
    does not parse, else ``inverted`` when ``from > to``; null for usable rows
    (equal bounds are usable).
    """
    out = with_parsed_bounds(h, {"_pf": valid_from, "_pt": valid_to}, fmt)
    reason = (
        F.when(F.col(valid_from).isNull() | F.col(valid_to).isNull(), "missing_bound")
        .when(F.col("_pf").isNull() | F.col("_pt").isNull(), "bad_format")
        .when(F.col("_pf") > F.col("_pt"), "inverted")
    )
    return out.withColumn(reason_col, reason)


def typed_history(
    df: DataFrame, schema: StructType, required: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Enforces a typed schema; returns ``(rows, rejects)``.

    Columns are cast to the schema's types in its order.  A row with a null in
    a required column goes to ``rejects`` with ``reason`` naming the first such
    column (in ``required`` order); every other row is kept unchanged, repeated
    rows included.
    """
    typed = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    first_null = F.lit(None).cast("string")
    for c in reversed(list(required)):
        first_null = F.when(F.col(c).isNull(), F.lit(c)).otherwise(first_null)
    marked = typed.withColumn("_reason", first_null)
    rows = marked.where(F.col("_reason").isNull()).drop("_reason")
    rejects = marked.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return rows, rejects
