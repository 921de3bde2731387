"""Job scope filters: categories, month ranges and submission time windows."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column

# Default categories for a job: computer vision, robotics and machine learning.
TRACKED_CATEGORIES = ("cs.CV", "cs.RO", "cs.LG")


def parse_utc_minute(text: str) -> datetime:
    """Parse an ISO timestamp as UTC at minute precision, ignoring seconds and any time zone offset."""
    return datetime.fromisoformat(text[:16]).replace(tzinfo=UTC)


def to_yyyymm(day: date) -> int:
    """Convert a date to a ``yyyymm`` integer."""
    return day.year * 100 + day.month


@dataclass(frozen=True)
class MonthRange:
    """An inclusive range of ``yyyymm`` months, which may span years."""

    first: int
    last: int

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(
                f"the period starts ({self.first}) after it ends ({self.last})"
            )

    @classmethod
    def parse(cls, text: str) -> MonthRange:
        """One month, like ``2022-03``, or the first and the last, like ``2021-11:2022-02``."""
        first, _, last = text.partition(":")
        return cls(
            *(
                to_yyyymm(date.fromisoformat(f"{month}-01"))
                for month in (first, last or first)
            )
        )

    @classmethod
    def month_of(cls, day: date) -> MonthRange:
        return cls(to_yyyymm(day), to_yyyymm(day))

    def __contains__(self, month: int) -> bool:
        return self.first <= month <= self.last

    def covers(self, month: Column) -> Column:
        return month.between(self.first, self.last)


ALL_MONTHS = MonthRange(200001, 210012)


@dataclass(frozen=True)
class SubmissionWindow:
    """A submission time range from ``start`` to ``end``, including the entire ``end`` minute."""

    start: datetime
    end: datetime

    @classmethod
    def parse(cls, start: str, end: str) -> SubmissionWindow:
        return cls(parse_utc_minute(start), parse_utc_minute(end))

    @classmethod
    def month_to_date(cls, run_date: date) -> SubmissionWindow:
        """Return the window from the first of the month through the last minute of ``run_date``."""
        return cls(
            datetime.combine(run_date.replace(day=1), time(0, 0), UTC),
            datetime.combine(run_date, time(23, 59), UTC),
        )

    def covers(self, timestamp: Column) -> Column:
        """Return a range predicate built from plain comparisons, so Parquet can skip row groups."""
        return (timestamp >= self.start) & (timestamp < self.end + timedelta(minutes=1))
