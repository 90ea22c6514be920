"""Tests for week numbers, week labels and the periods derived from a run date."""

from datetime import date, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st

from weekledger.functions import weeks
from weekledger.periods import AsOf, Period


def test_week_columns_match_sunday_counts_over_full_calendar_cycle(spark):
    dates_df = spark.sql(
        "SELECT explode(sequence(DATE'1999-01-01', DATE'2028-12-31')) AS date"
    )
    columns = (weeks.week_number(), weeks.first_day_of_week(), weeks.last_day_of_week())
    rows = dates_df.select("date", *columns).collect()

    sunday_counts, days_by_week = {}, {}
    for day, week_number, _, _ in rows:
        sunday_counts[day.year] = sunday_counts.get(day.year, 0) + (
            day.isoweekday() == 7
        )
        assert week_number == sunday_counts[day.year]
        days_by_week.setdefault((day.year, week_number), []).append(day)
    for day, week_number, start, end in rows:
        assert (start, end) == (
            days_by_week[day.year, week_number][0],
            days_by_week[day.year, week_number][-1],
        )


def test_week_label_zero_pads_week_and_year(spark):
    df = spark.sql(
        "SELECT * FROM VALUES (5, 2018), (12, 2018), (0, 987) AS t(raw_week, year)"
    )
    assert [label for (label,) in df.select(weeks.week_label()).collect()] == [
        "05_2018",
        "12_2018",
        "00_0987",
    ]


@pytest.mark.parametrize(
    ("run_date", "cutoff", "last_years_cutoff"),
    [
        (date(2018, 9, 24), date(2018, 9, 23), date(2017, 9, 23)),
        (date(2018, 1, 1), date(2017, 12, 31), date(2016, 12, 31)),
        (date(2016, 3, 1), date(2016, 2, 29), date(2015, 2, 28)),
    ],
)
def test_ytd_periods_end_on_day_before_run_date(run_date, cutoff, last_years_cutoff):
    as_of = AsOf(run_date)
    assert as_of.year_to_date == Period(date(cutoff.year, 1, 1), cutoff)
    assert as_of.last_year_to_date == Period(
        date(cutoff.year - 1, 1, 1), last_years_cutoff
    )


@given(st.dates(date(1990, 1, 1), date(2050, 1, 1)), st.integers(13, 1000))
def test_whole_weeks_returns_longest_sunday_to_saturday_range(start_date, num_days):
    period = Period(start_date, start_date + timedelta(num_days))
    trimmed = period.whole_weeks()
    assert (trimmed.first.isoweekday(), trimmed.last.isoweekday()) == (7, 6)
    assert (
        0 <= (trimmed.first - period.first).days < 7
        and 0 <= (period.last - trimmed.last).days < 7
    )
