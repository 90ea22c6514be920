"""The sections of one segment's weekly report, each as a separate DataFrame.

All sections cover 1 January through the cutoff for this year and last year, keep duplicate facts, and
include week 0 even if it has no facts. Rounding is applied last, with ties rounded away from zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekledger.functions.money import sum_or_null
from weekledger.operators import weekly
from weekledger.operators.joins import join_and_aggregate
from weekledger.periods import DEFAULT_AS_OF, DEFAULT_SEGMENT, AsOf, Period
from weekledger.sources.tables import FACTS, Source, read_segment_members

REVENUE_COLUMNS = (
    "raw_week",
    "week",
    "gross_revenue",
    "net_revenue",
    "margin_percentage",
)


def pad_single_report(weekly_totals: DataFrame, as_of: AsOf) -> DataFrame:
    """Pad a single report's weekly totals with week 0, using ``cutoff`` as the report key."""
    cutoff_sql = f"DATE'{as_of.cutoff}' AS cutoff"
    return weekly.pad_week_zero(
        weekly_totals.selectExpr("*", cutoff_sql),
        weekly_totals.sparkSession.sql(f"SELECT {cutoff_sql}"),
        "cutoff",
    )


def aggregate_segment_weeks(
    spark: SparkSession, source: Source, segment: str, as_of: AsOf, *periods: Period
) -> DataFrame:
    """Compute the segment's padded weekly totals for ``periods`` (default: both years) in one scan of the facts."""
    facts = FACTS.read(
        spark, source, *weekly.FACT_COLUMNS, within=periods or as_of.both_years
    )
    return pad_single_report(
        weekly.weekly_totals(facts, read_segment_members(spark, source, segment)), as_of
    )


def _compute_weekly_revenue(
    spark: SparkSession, source: Source, segment: str, as_of: AsOf
) -> DataFrame:
    return weekly.with_revenue_and_margin(
        aggregate_segment_weeks(spark, source, segment, as_of)
    )


def _figures(
    spark: SparkSession, source: Source, segment: str, as_of: AsOf
) -> DataFrame:
    return weekly.with_weekly_metrics(
        aggregate_segment_weeks(spark, source, segment, as_of), "cutoff"
    )


def _compare_years(
    spark: SparkSession, source: Source, segment: str, as_of: AsOf
) -> DataFrame:
    return weekly.join_last_year(
        _figures(spark, source, segment, as_of), "cutoff", as_of.last_year
    )


def _sort_by_week(df: DataFrame, *columns: str) -> DataFrame:
    """Sort by week and select ``columns``. A single report is in one partition, so a local sort is enough."""
    return df.sortWithinPartitions("year", "raw_week").selectExpr(*columns)


def segment_ytd_filter(
    spark: SparkSession,
    source: Source,
    *,
    segment: str = DEFAULT_SEGMENT,
    as_of: AsOf = DEFAULT_AS_OF,
) -> DataFrame:
    """Return daily row counts and net revenue for the report's facts, for drilling down from weeks to days."""
    facts = FACTS.read(
        spark, source, "date", "customer_id", "revenue", within=as_of.both_years
    )
    measures = [
        F.expr("count(*) AS row_count"),
        sum_or_null("revenue").alias("net_revenue"),
    ]
    return join_and_aggregate(
        facts,
        read_segment_members(spark, source, segment),
        "customer_id",
        ["date"],
        measures,
    )


def weekly_revenue_margin(
    spark: SparkSession,
    source: Source,
    *,
    segment: str = DEFAULT_SEGMENT,
    as_of: AsOf = DEFAULT_AS_OF,
) -> DataFrame:
    """Return weekly gross revenue, net revenue and margin for both years."""
    return _sort_by_week(
        _compute_weekly_revenue(spark, source, segment, as_of), "year", *REVENUE_COLUMNS
    )


def week_zero_padding(
    spark: SparkSession,
    source: Source,
    *,
    segment: str = DEFAULT_SEGMENT,
    as_of: AsOf = DEFAULT_AS_OF,
) -> DataFrame:
    """Return last year's revenue and margin, padded with week 0 to align with this year's."""
    weekly_totals = aggregate_segment_weeks(
        spark, source, segment, as_of, as_of.last_year_to_date
    )
    return _sort_by_week(
        weekly.with_revenue_and_margin(weekly_totals).filter(
            f"year = {as_of.last_year}"
        ),
        *REVENUE_COLUMNS,
    )


def daily_avg_revenue(
    spark: SparkSession,
    source: Source,
    *,
    segment: str = DEFAULT_SEGMENT,
    as_of: AsOf = DEFAULT_AS_OF,
) -> DataFrame:
    """Return each week's average daily revenue, with the first date and day count used to compute it."""
    average_columns = (
        "first_date",
        "days",
        "daily_avg_gross_revenue",
        "daily_avg_net_revenue",
    )
    weekly_metrics = weekly.with_daily_averages(
        _compute_weekly_revenue(spark, source, segment, as_of)
    )
    return _sort_by_week(weekly_metrics, "year", "raw_week", "week", *average_columns)


def period_over_period(
    spark: SparkSession,
    source: Source,
    *,
    segment: str = DEFAULT_SEGMENT,
    as_of: AsOf = DEFAULT_AS_OF,
) -> DataFrame:
    """Return each week's unrounded revenue and its growth over the previous week with facts in the same year."""
    growth_columns = (
        "gross AS gross_revenue",
        "net AS net_revenue",
        *weekly.WEEK_GROWTH_COLUMNS,
    )
    weekly_metrics = weekly.with_week_growth(
        _compute_weekly_revenue(spark, source, segment, as_of), "cutoff"
    )
    return _sort_by_week(weekly_metrics, "year", "raw_week", "week", *growth_columns)


def year_over_year_growth(
    spark: SparkSession,
    source: Source,
    *,
    segment: str = DEFAULT_SEGMENT,
    as_of: AsOf = DEFAULT_AS_OF,
) -> DataFrame:
    """Return year-over-year growth for week 0 and the week numbers that have facts in both years."""
    matched_weeks = _compare_years(spark, source, segment, as_of).filter(
        "raw_week = 0 OR prior.first_date IS NOT NULL"
    )
    growth_columns = (*weekly.COMPARISON_COLUMNS, "net_yoy_growth_pct")
    return _sort_by_week(
        matched_weeks, "raw_week", "week", f"week_{as_of.last_year}", *growth_columns
    )


def _select_growth_column(
    spark: SparkSession, source: Source, segment: str, as_of: AsOf, column: str
) -> DataFrame:
    yoy_growth = year_over_year_growth(spark, source, segment=segment, as_of=as_of)
    return yoy_growth.select("raw_week", "week", f"week_{as_of.last_year}", column)


def yoy_gross_growth(
    spark: SparkSession,
    source: Source,
    *,
    segment: str = DEFAULT_SEGMENT,
    as_of: AsOf = DEFAULT_AS_OF,
) -> DataFrame:
    """Return only year-over-year gross revenue growth, as a percentage."""
    return _select_growth_column(
        spark, source, segment, as_of, "gross_percentage_year_over_year_growth"
    )


def yoy_net_growth(
    spark: SparkSession,
    source: Source,
    *,
    segment: str = DEFAULT_SEGMENT,
    as_of: AsOf = DEFAULT_AS_OF,
) -> DataFrame:
    """Return only year-over-year net revenue growth, as the plain ratio shown in the report."""
    return _select_growth_column(
        spark, source, segment, as_of, "net_percentage_year_over_year_growth"
    )


def yoy_net_growth_pct(
    spark: SparkSession,
    source: Source,
    *,
    segment: str = DEFAULT_SEGMENT,
    as_of: AsOf = DEFAULT_AS_OF,
) -> DataFrame:
    """Return only year-over-year net revenue growth, as a percentage."""
    return _select_growth_column(spark, source, segment, as_of, "net_yoy_growth_pct")


def this_year_block(
    spark: SparkSession,
    source: Source,
    *,
    segment: str = DEFAULT_SEGMENT,
    as_of: AsOf = DEFAULT_AS_OF,
) -> DataFrame:
    """Return the left half of the report: all of this year's metrics and the year-over-year comparison."""
    comparison = _compare_years(spark, source, segment, as_of)
    return _sort_by_week(
        comparison, "raw_week", *weekly.YEAR_COLUMNS, *weekly.COMPARISON_COLUMNS
    )


def last_year_block(
    spark: SparkSession,
    source: Source,
    *,
    segment: str = DEFAULT_SEGMENT,
    as_of: AsOf = DEFAULT_AS_OF,
) -> DataFrame:
    """Return all of last year's metrics, including weeks with no match in this year."""
    weekly_totals = aggregate_segment_weeks(
        spark, source, segment, as_of, as_of.last_year_to_date
    )
    last_year_metrics = weekly.with_weekly_metrics(weekly_totals, "cutoff").filter(
        f"year = {as_of.last_year}"
    )
    return _sort_by_week(last_year_metrics, "raw_week", *weekly.YEAR_COLUMNS)
