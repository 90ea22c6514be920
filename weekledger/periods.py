"""Reporting dates and periods, all derived from the run date."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY = timedelta(days=1)
WEEK = timedelta(days=7)


def get_week_number(day: date) -> int:
    """Return the Sunday-based week of the year. Days before the first Sunday are in week 0."""
    return int(day.strftime("%U"))


def subtract_year(day: date) -> date:
    """Return the same month and day one year earlier; 29 February becomes the 28th."""
    return date(
        day.year - 1, day.month, 28 if (day.month, day.day) == (2, 29) else day.day
    )


def get_week_start(day: date) -> date:
    """Return the Sunday on or before ``day``."""
    return day - (day.isoweekday() % 7) * DAY


@dataclass(frozen=True)
class Period:
    """A date range, inclusive of both ends."""

    first: date
    last: date

    @property
    def days(self) -> int:
        """The length in days."""
        return (self.last - self.first).days + 1

    @property
    def weeks(self) -> int:
        """The length in full weeks."""
        return self.days // 7

    def whole_weeks(self) -> Period:
        """Return this period trimmed to complete Sunday-to-Saturday weeks."""
        return Period(
            get_week_start(self.first + 6 * DAY), get_week_start(self.last + DAY) - DAY
        )

    def holds(self, column: str = "date") -> Column:
        """Return a range predicate for this period that can be pushed down to Parquet and JDBC scans."""
        return F.expr(f"{column} BETWEEN DATE'{self.first}' AND DATE'{self.last}'")


@dataclass(frozen=True)
class AsOf:
    """Reporting periods for a run on ``run_date``. Data is included through the last complete day."""

    run_date: date
    history_years: int = 2

    @property
    def cutoff(self) -> date:
        """The last date included: the day before the run."""
        return self.run_date - DAY

    @property
    def year(self) -> int:
        """The reporting year."""
        return self.cutoff.year

    @property
    def last_year(self) -> int:
        """The comparison year."""
        return self.year - 1

    @property
    def year_to_date(self) -> Period:
        """1 January through the cutoff."""
        return Period(date(self.year, 1, 1), self.cutoff)

    @property
    def last_year_to_date(self) -> Period:
        """The equivalent year-to-date period of last year."""
        return Period(date(self.last_year, 1, 1), subtract_year(self.cutoff))

    @property
    def since_last_year(self) -> Period:
        """1 January of last year through the cutoff."""
        return Period(date(self.last_year, 1, 1), self.cutoff)

    @property
    def history(self) -> Period:
        """``history_years`` full years plus the year to date, which excludes placeholder dates."""
        return Period(date(self.year - self.history_years, 1, 1), self.cutoff)

    @property
    def both_years(self) -> tuple[Period, Period]:
        """The two year-to-date periods that the report compares."""
        return self.last_year_to_date, self.year_to_date

    def in_either_year(self, column: str = "date") -> Column:
        """Return a predicate matching dates in this year's or last year's year-to-date period."""
        return self.last_year_to_date.holds(column) | self.year_to_date.holds(column)


# Default reporting segment and run date.
DEFAULT_SEGMENT = "Segment A"
DEFAULT_AS_OF = AsOf(date(2018, 9, 24))
