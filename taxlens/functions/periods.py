"""Run time and tax-month arithmetic.

A job runs for one explicit `as_of` (zone-less local time). Tax months are
calendar months, keyed as yyyyMM integers; M is the month of `as_of`. Month
offsets are parameters of a run, so they are worked out once here and enter the
plans as literals, which lets the scans prune on them.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# The run time used when a job is started without one: the end of the
# activity covered by the extracts (tax months 2023-01 to 2024-06, 2024-06 open).
DEFAULT_AS_OF = "2024-06-21 00:00:00"


def parse_as_of(as_of: str | datetime | None) -> datetime:
    """The run time as a naive datetime; strings are ISO `YYYY-MM-DD[ HH:MM:SS]`."""
    if as_of is None:
        as_of = DEFAULT_AS_OF
    if isinstance(as_of, datetime):
        return as_of.replace(tzinfo=None)
    return datetime.fromisoformat(str(as_of))


def as_of_text(as_of: str | datetime | None) -> str:
    return parse_as_of(as_of).strftime("%Y-%m-%d %H:%M:%S.%f")


def as_of_literal(as_of: str | datetime | None) -> Column:
    """The run time as a TIMESTAMP_NTZ literal (never the clock, never a zoned timestamp)."""
    return F.lit(as_of_text(as_of)).cast("timestamp_ntz")


@dataclass(frozen=True, order=True)
class TaxMonth:
    """A calendar tax month."""

    year: int
    month: int

    @staticmethod
    def of(as_of: str | datetime | None) -> "TaxMonth":
        ts = parse_as_of(as_of)
        return TaxMonth(ts.year, ts.month)

    @staticmethod
    def from_period(period: int) -> "TaxMonth":
        return TaxMonth(period // 100, period % 100)

    def shift(self, months: int) -> "TaxMonth":
        index = self.year * 12 + (self.month - 1) + months
        return TaxMonth(index // 12, index % 12 + 1)

    @property
    def period(self) -> int:
        return self.year * 100 + self.month

    @property
    def mm(self) -> str:
        """Two-digit month text, as the ledger stores it."""
        return f"{self.month:02d}"

    @property
    def yyyy(self) -> str:
        return f"{self.year:04d}"


def month_range(first: int, last: int) -> list[TaxMonth]:
    """Every month from `first` to `last` (yyyyMM), both included."""
    start, end = TaxMonth.from_period(first), TaxMonth.from_period(last)
    if end < start:
        raise ValueError(f"empty month range {first}..{last}")
    months, current = [], start
    while current <= end:
        months.append(current)
        current = current.shift(1)
    return months


def trailing_periods(ts: Column, offsets) -> list[Column]:
    """The first days of the calendar months `n` months before `ts`, per offset.

    Year rollover is handled by `add_months`; on a literal this folds to a constant.
    """
    start = F.trunc(ts, "month")
    return [F.add_months(start, -n) for n in offsets]


def period_labels(date: Column) -> tuple[Column, Column, Column]:
    """Two-digit month text, four-digit year text and the yyyyMM integer of a date."""
    return (
        F.date_format(date, "MM"),
        F.date_format(date, "yyyy"),
        (F.year(date) * 100 + F.month(date)).cast("int"),
    )


def period_of(ts: Column) -> Column:
    """The yyyyMM period of a time."""
    return (F.year(ts) * 100 + F.month(ts)).cast("int")


def period_index(period: Column) -> Column:
    """Consecutive month number of a yyyyMM period, so that M-1 is index - 1."""
    return (F.floor(period / 100) * 12 + (period % 100) - 1).cast("int")


def period_of_index(index: Column) -> Column:
    return (F.floor(index / 12) * 100 + (index % 12) + 1).cast("int")


#: The last period that timestamps are compared with; ledger rows can name any year.
_LAST_PERIOD = 9999_12


def is_calendar_month(period: Column) -> Column:
    """Whether a yyyyMM period names a month of the years 1 to 9999; NULL for NULL."""
    return (period % 100).between(1, 12) & period.between(1_01, _LAST_PERIOD)


def _first_day(period: Column) -> Column:
    day = F.make_date(F.floor(period / 100).cast("int"), (period % 100).cast("int"), F.lit(1))
    return F.when(period <= _LAST_PERIOD, day)


def month_start(period: Column) -> Column:
    """First instant of a yyyyMM period as TIMESTAMP_NTZ; NULL beyond the year 9999."""
    return _first_day(period).cast("timestamp_ntz")


def next_month_start(period: Column) -> Column:
    """First instant of the month after a yyyyMM period; NULL beyond the year 9999, so nothing is late for it."""
    return F.add_months(_first_day(period), 1).cast("timestamp_ntz")
