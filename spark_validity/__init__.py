"""Validity-dated history tables on Spark: compress, repair, coalesce, report.

Histories are DataFrames of ``(key..., payload..., valid_from, valid_to)``
rows.  The operators are plain ``DataFrame -> DataFrame`` functions (see
:mod:`.operators`), parameterised by a :class:`HistorySpec`.
"""

from .spec import HistorySpec

__all__ = ["HistorySpec"]
