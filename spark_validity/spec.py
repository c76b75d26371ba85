"""Column roles of a validity-dated history table."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class HistorySpec:
    """Names the columns of a history table and how its periods are read.

    keys        entity key columns; rows of one key are versions of one entity
    valid_from  start bound column (inclusive)
    valid_to    end bound column; inclusive when ``offset`` is positive (closed
                periods, the next version starts at ``valid_to + offset``) and
                exclusive when ``offset`` is zero (half-open periods)
    offset      distance from one version's ``valid_to`` to the next one's
                ``valid_from``
    payload     columns compared when merging equal versions; ``None`` means
                every column that is not a key or a bound
    order_by    tie-break columns for versions with identical periods; a later
                row in this order wins.  ``None`` uses the payload.
    """

    keys: tuple[str, ...]
    valid_from: str
    valid_to: str
    offset: timedelta = timedelta(0)
    payload: tuple[str, ...] | None = None
    order_by: tuple[str, ...] | None = None
    extra: dict = field(default_factory=dict, compare=False)

    def __post_init__(self):
        object.__setattr__(self, "keys", tuple(self.keys))
        if self.payload is not None:
            object.__setattr__(self, "payload", tuple(self.payload))
        if self.order_by is not None:
            object.__setattr__(self, "order_by", tuple(self.order_by))
        if not self.keys:
            raise ValueError("a history needs at least one key column")
        if self.offset < timedelta(0):
            raise ValueError("offset must not be negative")

    def payload_of(self, df: DataFrame) -> list[str]:
        if self.payload is not None:
            return list(self.payload)
        bound = {*self.keys, self.valid_from, self.valid_to}
        return [c for c in df.columns if c not in bound and not c.startswith("_")]

    def tie_of(self, df: DataFrame) -> list[str]:
        return list(self.order_by) if self.order_by is not None else self.payload_of(df)

    def check(self, df: DataFrame) -> None:
        names = set(df.columns)
        wanted = [*self.keys, self.valid_from, self.valid_to, *(self.payload or ()), *(self.order_by or ())]
        missing = [c for c in wanted if c not in names]
        if missing:
            raise ValueError(f"history has no column(s) {missing}; columns are {df.columns}")
