"""Scalar functions on period bounds: parse, render, shift and the ordinal form.

Every interval algorithm in this package works on an *ordinal* form of the
bounds: a ``long`` counting days (for ``date`` bounds) or microseconds (for
``timestamp_ntz`` bounds) since 1970-01-01.  Periods are held half-open,
``[_f, _e)`` with ``_e = valid_to + offset``, so closed and half-open histories
share one code path, and ``9999-12-31`` plus a day stays an ordinary number.
"""

from __future__ import annotations

import re
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, TimestampNTZType, TimestampType

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
MICROS_PER_DAY = 86_400_000_000

MONTHS = (
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
)

# Text that each strptime directive accepts.
DIRECTIVES = {
    "%Y": "[0-9]{4}",
    "%y": "[0-9]{2}",
    "%m": "[0-9]{1,2}",
    "%B": "(?i:" + "|".join(MONTHS) + ")",
    "%b": "(?i:" + "|".join(m[:3] for m in MONTHS) + ")",
    "%d": "[0-9]{1,2}",
    "%j": "[0-9]{1,3}",
    "%H": "[0-9]{1,2}",
    "%I": "[0-9]{1,2}",
    "%p": "(?i:AM|PM)",
    "%M": "[0-9]{1,2}",
    "%S": "[0-9]{1,2}",
    "%f": "[0-9]{1,6}",
}
TIME_DIRECTIVES = ("%H", "%I", "%p", "%M", "%S", "%f")


def format_parts(fmt: str) -> list[str]:
    """The directives of a strptime format and the characters between them, in order."""
    parts = re.findall(r"%.|[^%]|%", fmt, re.DOTALL)
    for part in parts:
        if part[0] == "%" and part != "%%" and part not in DIRECTIVES:
            raise ValueError(f"unsupported directive {part!r} in {fmt!r}")
    return parts


def strptime_regex(fmt: str) -> str:
    """Whole-text Java regex that a bound must match for ``fmt``, with a group per directive."""
    texts = (f"({DIRECTIVES[p]})" if p in DIRECTIVES else re.escape(p[-1]) for p in format_parts(fmt))
    return "^" + "".join(texts) + r"\z"


def has_time_part(fmt: str) -> bool:
    return any(d in format_parts(fmt) for d in TIME_DIRECTIVES)


# strptime formats whose shape Spark's string cast parses directly, and the cast's type.
CAST_FORMATS = {"%Y-%m-%d": "date", "%Y-%m-%d %H:%M:%S": "timestamp_ntz"}


def parse_bound(col: Column | str, fmt: str = "%Y-%m-%d") -> Column:
    """Parses text in strptime format ``fmt``; null when null or not a real date/time.

    Returns ``date`` when the format has no time part, else ``timestamp_ntz``.
    The text must match the format completely (no spaces or extra characters).
    Parsing never depends on the session time zone.
    """
    c = F.col(col) if isinstance(col, str) else col
    shape_ok = c.rlike(strptime_regex(fmt))
    if fmt in CAST_FORMATS:
        # Spark's own text-to-date/time cast reads exactly these shapes (one- or
        # two-digit fields) with a hand-written parser; the regex has already
        # refused the surrounding spaces the cast would trim.
        return F.when(shape_ok, c.try_cast(CAST_FORMATS[fmt]))
    moment = _moment(c, fmt)
    return F.when(shape_ok, moment if has_time_part(fmt) else moment.cast("date"))


def _moment(text: Column, fmt: str) -> Column:
    """Wall-clock time from the fields of ``text``; null if there is no such time.  Fields left out are the first of their kind."""
    regex = strptime_regex(fmt)
    fields = [p for p in format_parts(fmt) if p in DIRECTIVES]

    def field(name: str) -> Column:
        return F.regexp_extract(text, regex, fields.index(name) + 1)

    def number(name: str, default: int) -> Column:
        return field(name).try_cast("int") if name in fields else F.lit(default)

    year = number("%Y", 1900)
    if "%y" in fields:
        short = number("%y", 0)
        year = short + F.when(short >= 69, 1900).otherwise(2000)
    month = number("%m", 1)
    for name, length in (("%B", None), ("%b", 3)):
        if name in fields:
            names = F.array(*[F.lit(m[:length].lower()) for m in MONTHS])
            month = F.array_position(names, F.lower(field(name))).cast("int")
    hour = number("%H", 0)
    if "%I" in fields:
        half = number("%I", 12)
        afternoon = F.lower(field("%p")) == "pm" if "%p" in fields else F.lit(False)
        hour = F.when(half.between(1, 12), half % 12 + F.when(afternoon, 12).otherwise(0))
    second = number("%S", 0).cast("decimal(8,6)")
    if "%f" in fields:
        second = (second + F.rpad(field("%f"), 6, "0").try_cast("int") / F.lit(1_000_000)).cast("decimal(8,6)")
    found = F.try_make_timestamp_ntz(year, month, number("%d", 1), hour, number("%M", 0), second)
    if "%j" in fields:
        day = number("%j", 1)
        shifted = F.timestamp_add("DAY", day - 1, found)
        found = F.when((day >= 1) & (F.year(shifted) == year), shifted)
    return found


def with_parsed_bounds(df: DataFrame, columns: dict[str, str], fmt: str) -> DataFrame:
    """Adds parsed bound columns, ``{new_name: text_column}``, each parsed once per row.

    The parse is produced by a generator (``inline`` of a one-element array):
    filters on the parsed values are then not rewritten into copies of the
    parse expression, which would otherwise be evaluated once per reference.
    """
    parsed = F.struct(*[parse_bound(F.col(src), fmt).alias(name) for name, src in columns.items()])
    return df.select("*", F.inline(F.array(parsed)))


def render_bound(col: Column | str, fmt: str = "%Y-%m-%d") -> Column:
    """Renders a date or timestamp bound as text with zero-padded fields."""
    c = F.col(col) if isinstance(col, str) else col
    hour = F.hour(c) if has_time_part(fmt) else F.lit(0)
    half = (hour + 11) % 12 + 1

    def padded(number: Column, width: int) -> Column:
        digits = number.cast("string")
        return F.when(F.length(digits) < width, F.lpad(digits, width, "0")).otherwise(digits)

    names = F.element_at(F.array(*[F.lit(m) for m in MONTHS]), F.month(c))
    texts = {
        "%Y": lambda: padded(F.year(c), 4),
        "%y": lambda: padded(F.year(c) % 100, 2),
        "%m": lambda: padded(F.month(c), 2),
        "%B": lambda: names,
        "%b": lambda: F.substring(names, 1, 3),
        "%d": lambda: padded(F.dayofmonth(c), 2),
        "%j": lambda: padded(F.dayofyear(c), 3),
        "%H": lambda: padded(hour, 2),
        "%I": lambda: padded(half, 2),
        "%p": lambda: F.when(hour < 12, "AM").otherwise("PM"),
        "%M": lambda: padded(F.minute(c), 2),
        "%S": lambda: padded(F.second(c), 2),
        "%f": lambda: padded((F.date_part(F.lit("SECOND"), c) * 1_000_000).cast("long") % 1_000_000, 6),
    }
    return F.concat(*[texts[p]() if p in texts else F.lit(p[-1]) for p in format_parts(fmt)])


def to_ordinal(col: Column | str, dtype: DataType) -> Column:
    """Date → days since epoch; timestamp → microseconds since epoch (as long)."""
    c = F.col(col) if isinstance(col, str) else col
    if isinstance(dtype, DateType):
        return F.unix_date(c).cast("long")
    if isinstance(dtype, TimestampNTZType):
        # from the fields: a difference of timestamps would pass through the session time zone
        seconds = F.unix_date(c.cast("date")).cast("long") * 86_400 + F.hour(c) * 3_600 + F.minute(c) * 60
        return seconds * 1_000_000 + (F.date_part(F.lit("SECOND"), c) * 1_000_000).cast("long")
    if isinstance(dtype, TimestampType):
        return F.unix_micros(c)
    raise TypeError(f"period bounds must be date or timestamp, not {dtype.simpleString()}")


def from_ordinal(col: Column | str, dtype: DataType) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    if isinstance(dtype, DateType):
        return F.date_from_unix_date(c.cast("int"))
    if isinstance(dtype, TimestampNTZType):
        return F.timestamp_add("MICROSECOND", c, F.expr(EPOCH_NTZ))
    if isinstance(dtype, TimestampType):
        return F.timestamp_micros(c)
    raise TypeError(f"period bounds must be date or timestamp, not {dtype.simpleString()}")


def offset_units(offset: timedelta, dtype: DataType) -> int:
    """The offset in ordinal units; dates accept whole days only."""
    micros = (offset.days * 86_400 + offset.seconds) * 1_000_000 + offset.microseconds
    if isinstance(dtype, DateType):
        if micros % MICROS_PER_DAY:
            raise ValueError(f"offset {offset} is finer than a day; date bounds need whole days")
        return micros // MICROS_PER_DAY
    return micros


def shift(col: Column | str, offset: timedelta, dtype: DataType, sign: int = 1) -> Column:
    """Adds (or subtracts) ``offset`` keeping the column's type."""
    c = F.col(col) if isinstance(col, str) else col
    units = offset_units(offset, dtype) * sign
    if isinstance(dtype, DateType):
        return F.date_add(c, int(units))
    return F.timestamp_add("MICROSECOND", F.lit(units), c)


def bound_type(df: DataFrame, column: str) -> DataType:
    return df.schema[column].dataType
