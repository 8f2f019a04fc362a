"""Filter predicates for dashboard panels. An unset filter matches every row."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from dockclock.functions.times import timestamp_literal


@dataclass(frozen=True)
class TimeRange:
    """A time range with an inclusive start. A bound of ``None`` leaves that side unbounded."""

    start: datetime | None = None
    end: datetime | None = None
    includes_end: bool = True

    def without_end(self) -> "TimeRange":
        """Return a copy with an exclusive end, so adjacent ranges do not overlap."""
        return replace(self, includes_end=False)

    def contains(self, ts: str) -> str:
        """Return a SQL predicate that is true when ``ts`` is within the range."""
        bounds = []
        if self.start is not None:
            bounds.append(f"{ts} >= {timestamp_literal(self.start)}")
        if self.end is not None:
            bounds.append(
                f"{ts} {'<=' if self.includes_end else '<'} {timestamp_literal(self.end)}"
            )
        return f"({' AND '.join(bounds) or 'true'})"


ALL_TIME = TimeRange()


def matches_regex(column: str, pattern: str | None) -> Column:
    """Match rows where the column contains a match for the case-sensitive regex."""
    return F.lit(True) if pattern is None else F.col(column).rlike(pattern)


def matches_like(column: str, pattern: str | None) -> Column:
    """Match the whole value against a LIKE pattern in which only ``%`` and ``_`` are special."""
    return (
        F.lit(True)
        if pattern is None
        else F.col(column).like(pattern.replace("\\", "\\\\"))
    )


def is_one_of(column: str, values: Sequence | None) -> Column:
    """Match rows where the column is in ``values``."""
    return F.lit(True) if values is None else F.col(column).isin(list(values))


def equals(column: str, value: object | None) -> Column:
    """Match rows where the column equals ``value``."""
    return F.lit(True) if value is None else F.col(column) == value
