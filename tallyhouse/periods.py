"""Business date ranges and the default reporting calendar for the built-in queries."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ONE_DAY = timedelta(days=1)


@dataclass(frozen=True)
class Period:
    """Calendar days from ``first`` to ``last``, inclusive. A reversed range is empty."""

    first: date
    last: date

    @classmethod
    def of_day(cls, day: date) -> Period:
        return cls(day, day)

    @classmethod
    def of_report(cls, report_date: date) -> Period:
        """Return the period from the first of the previous month through the day before ``report_date``."""
        previous_month_end = report_date.replace(day=1) - ONE_DAY
        return cls(previous_month_end.replace(day=1), report_date - ONE_DAY)

    @property
    def eve(self) -> date:
        """The day before the period, whose closing balances are the period's opening balances."""
        return self.first - ONE_DAY

    def days(self) -> list[date]:
        return [
            self.first + timedelta(days=offset)
            for offset in range((self.last - self.first).days + 1)
        ]

    def month_ends(self) -> list[date]:
        return [day for day in self.days() if (day + ONE_DAY).day == 1]

    def holds(self, column: str) -> Column:
        return F.col(column).between(self.first, self.last)

    def __str__(self) -> str:
        return (
            f"{self.first}"
            if self.first == self.last
            else f"{self.first} to {self.last}"
        )


def collect_distinct_days(df: DataFrame, column: str) -> list[date]:
    """Collect a column's distinct dates in order. The result size is bounded by the date range, not the row count."""
    return sorted(df.agg(F.collect_set(column)).first()[0])


REPORT_DATE = date(2018, 2, 1)
REPORT_MONTH = Period.of_report(REPORT_DATE)
YEAR_TO_DATE = Period(date(2018, 1, 1), date(2018, 2, 28))
