"""The reporting calendar: weeks start on Sunday and never cross a year boundary.

Week 1 starts on a year's first Sunday and the days before it are week 0, so week numbers range from
0 to 53. This differs from the ISO numbering of Spark's ``weekofyear``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WEEK_NUMBER_SQL = "int((dayofyear({day}) + 7 - dayofweek({day})) div 7)"
WEEK_LABEL_SQL = (
    "concat(lpad(string({week}), 2, '0'), '_', lpad(string({year}), 4, '0'))"
)


def week_number(date_col: str = "date") -> Column:
    """Return the week number: the count of Sundays in the year up to and including the date."""
    return F.expr(WEEK_NUMBER_SQL.format(day=date_col))


def year_and_week(date_col: str = "date") -> dict[str, Column]:
    """Return the ``year`` and ``raw_week`` columns of a date, for use with ``withColumns``."""
    return {"year": F.expr(f"year({date_col})"), "raw_week": week_number(date_col)}


def week_label(week_col: str = "raw_week", year_col: str = "year") -> Column:
    """Format a week and year as a label such as ``05_2018``."""
    return F.expr(WEEK_LABEL_SQL.format(week=week_col, year=year_col))


def sunday_on_or_before(date_col: str = "date") -> Column:
    """Return the Sunday on or before the date, even if it falls in the previous year."""
    return F.expr(f"date_sub({date_col}, dayofweek({date_col}) - 1)")


def first_day_of_week(date_col: str = "date") -> Column:
    """Return the first date with the same year and week number."""
    return F.greatest(
        sunday_on_or_before(date_col), F.expr(f"trunc({date_col}, 'year')")
    )


def last_day_of_week(date_col: str = "date") -> Column:
    """Return the last date with the same year and week number."""
    return F.expr(
        f"least(date_add({date_col}, 7 - dayofweek({date_col})), make_date(year({date_col}), 12, 31))"
    )


def same_day_in_year(year: int, date_col: str = "date") -> Column:
    """Return the date with the same month and day in ``year``.

    29 February maps to 1 March in non-leap years.
    """
    return F.expr(
        f"date_add(make_date({year}, month({date_col}), 1), day({date_col}) - 1)"
    )
