"""Scalar functions on period bounds."""

from .periods import (
    from_ordinal,
    offset_units,
    parse_bound,
    render_bound,
    shift,
    strptime_regex,
    to_ordinal,
)

__all__ = [
    "from_ordinal",
    "offset_units",
    "parse_bound",
    "render_bound",
    "shift",
    "strptime_regex",
    "to_ordinal",
]
