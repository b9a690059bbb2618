"""Reporting periods."""

from __future__ import annotations

import calendar
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import date, timedelta


@dataclass(frozen=True, order=True)
class Period:
    """An inclusive date range from ``start`` to ``end``, usable as a collection of dates."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"period ends on {self.end}, before its start {self.start}"
            )

    @classmethod
    def day(cls, day: date) -> Period:
        return cls(day, day)

    @classmethod
    def month(cls, day: date) -> Period:
        """Return the calendar month that contains ``day``."""
        return cls(
            day.replace(day=1),
            day.replace(day=calendar.monthrange(day.year, day.month)[1]),
        )

    @classmethod
    def covering(cls, periods: Iterable[Period]) -> Period:
        """Return the shortest period that contains all of ``periods``."""
        starts, ends = zip(*((period.start, period.end) for period in periods))
        return cls(min(starts), max(ends))

    @classmethod
    def parse(cls, text: str) -> Period:
        """Parse a day (``2018-01-09``), a month (``2018-01``) or a range of either (``2018-01..2018-03``)."""
        bounds = [
            (
                cls.month(date.fromisoformat(f"{part}-01"))
                if part.count("-") == 1
                else cls.day(date.fromisoformat(part))
            )
            for part in text.split("..", 1)
        ]
        return cls(bounds[0].start, bounds[-1].end)

    @property
    def opening_date(self) -> date:
        """The day before ``start``, whose closing balances are this period's opening balances."""
        return self.start - timedelta(days=1)

    def months(self) -> list[Period]:
        """Return the calendar months that overlap this period, clipped to its bounds."""
        full_months = sorted({Period.month(day) for day in self})
        return [
            Period(max(month.start, self.start), min(month.end, self.end))
            for month in full_months
        ]

    def __len__(self) -> int:
        return (self.end - self.start).days + 1

    def __iter__(self) -> Iterator[date]:
        return (self.start + timedelta(days=offset) for offset in range(len(self)))

    def __contains__(self, day: date) -> bool:
        return self.start <= day <= self.end

    def __str__(self) -> str:
        return f"{self.start}..{self.end}"
