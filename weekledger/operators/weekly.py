"""Transformations that build any number of weekly reports from the facts in one pass.

The facts are read once and aggregated to weekly totals. Later steps process at most 108 rows per
report and share one partitioning by the report identifier (``report_key``), with no self-joins.
Each row includes its report's ``cutoff``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekledger.functions.money import (
    AMOUNT_COLUMNS,
    TOTAL_TYPE,
    amount_sums,
    round_to_integer,
    whole_growth,
    whole_ratio,
)
from weekledger.functions.weeks import week_label, year_and_week
from weekledger.operators.joins import join_and_aggregate

# Report columns after ``raw_week``: those shown for both years, and the year-over-year comparison.
YEAR_COLUMNS = (
    "week",
    "gross_revenue",
    "daily_avg_gross_revenue",
    "net_revenue",
    "daily_avg_net_revenue",
    "margin_percentage",
    "gross_percentage_period_over_period_growth",
    "net_percentage_period_over_period_growth",
)
COMPARISON_COLUMNS = (
    "gross_percentage_year_over_year_growth",
    "net_percentage_year_over_year_growth",
)

WEEK_GROWTH_COLUMNS = YEAR_COLUMNS[-2:]
FACT_COLUMNS = ("date", "customer_id", *AMOUNT_COLUMNS)
# Suffix for last year's columns when reports for different years share a table.
LAST_YEAR_SUFFIX = "ly"


def get_report_columns(suffix: int | str) -> list[str]:
    """Return the 19 report columns in order, with ``_<suffix>`` appended to last year's."""
    return [
        "raw_week",
        *YEAR_COLUMNS,
        *COMPARISON_COLUMNS,
        *(f"{column}_{suffix}" for column in YEAR_COLUMNS),
    ]


def weekly_agg_exprs() -> list[Column]:
    """Return the report's aggregate expressions: the earliest date and the three amount sums."""
    return [F.expr("min(date) AS first_date"), *amount_sums()]


def weekly_totals(
    facts_df: DataFrame, customers_df: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Aggregate the given customers' facts by ``keys``, year and week using :func:`weekly_agg_exprs`."""
    return join_and_aggregate(
        facts_df.withColumns(year_and_week()),
        customers_df,
        on="customer_id",
        keys=[*keys, "year", "raw_week"],
        measures=weekly_agg_exprs(),
        merge={"first_date": F.min},
    )


def pad_week_zero(
    weekly_df: DataFrame, reports_df: DataFrame, report_key: str
) -> DataFrame:
    """Ensure both years of each report have a week 0 row, null-filled if it has no facts.

    A year that starts on a Sunday has no week 0, so the placeholder row keeps the two years aligned.
    Other missing weeks are not filled.
    """
    key_cols = list(dict.fromkeys([report_key, "cutoff"]))
    padding_df = reports_df.selectExpr(
        *key_cols,
        "explode(array(year(cutoff) - 1, year(cutoff))) AS year",
        "0 AS raw_week",
    )
    return (
        weekly_df.unionByName(padding_df, allowMissingColumns=True)
        .repartition(report_key)
        .groupBy(*key_cols, "year", "raw_week")
        .agg(
            *(
                F.expr(f"max({column}) AS {column}")
                for column in ("first_date", *AMOUNT_COLUMNS)
            )
        )
    )


def with_revenue_and_margin(weekly_df: DataFrame) -> DataFrame:
    """Add exact ``net`` and ``gross``, their rounded values and the margin.

    Gross adds the three weekly sums, so it is null only if an amount is null for the entire week.
    """
    unrounded_df = weekly_df.selectExpr(
        "*",
        "revenue AS net",
        f"CAST(revenue + cost + datacost AS {TOTAL_TYPE}) AS gross",
    )
    return unrounded_df.withColumns(
        {
            "week": week_label(),
            "gross_revenue": round_to_integer("gross"),
            "net_revenue": round_to_integer("net"),
            "margin_percentage": whole_ratio("100 * net", "gross"),
        }
    )


def with_daily_averages(weekly_df: DataFrame) -> DataFrame:
    """Add average daily revenue over the ``days`` from a week's first fact through its year's cutoff.

    ``days`` is capped at 7, so only the latest weeks divide by fewer; a short week 0 does not.
    """
    elapsed_days = (
        "datediff(add_months(cutoff, 12 * (year - year(cutoff))), first_date) + 1"
    )
    return weekly_df.selectExpr(
        "*", f"if({elapsed_days} > 7, 7, {elapsed_days}) AS days"
    ).withColumns(
        {
            "daily_avg_gross_revenue": whole_ratio("gross", "days"),
            "daily_avg_net_revenue": whole_ratio("net", "days"),
        }
    )


def with_week_growth(weekly_df: DataFrame, report_key: str) -> DataFrame:
    """Add week-over-week growth, relative to the previous week with facts in the same year."""
    year_window = Window.partitionBy(report_key, "year").orderBy("raw_week")
    return weekly_df.withColumn(
        "previous", F.expr("lag(struct(gross, net))").over(year_window)
    ).withColumns(
        {
            "gross_percentage_period_over_period_growth": whole_growth(
                "gross", "previous.gross"
            ),
            "net_percentage_period_over_period_growth": whole_growth(
                "net", "previous.net"
            ),
        }
    )


def with_weekly_metrics(weekly_df: DataFrame, report_key: str) -> DataFrame:
    """Add all single-year metrics: revenue, margin, daily averages and week-over-week growth."""
    return with_week_growth(
        with_daily_averages(with_revenue_and_margin(weekly_df)), report_key
    )


def join_last_year(
    metrics_df: DataFrame, report_key: str, suffix: int | str
) -> DataFrame:
    """Return this year's weeks with last year's same-week metrics and year-over-year growth.

    The report defines net growth as a ratio (1 means doubled) but gross growth as a percentage;
    ``net_yoy_growth_pct`` is net growth as a percentage. Partial weeks are compared without
    adjustment.
    """
    same_week_window = Window.partitionBy(report_key, "raw_week").orderBy("year")
    prior_fields = ", ".join(["first_date", "gross", "net", *YEAR_COLUMNS])
    return (
        metrics_df.withColumn(
            "prior", F.expr(f"lag(struct({prior_fields}))").over(same_week_window)
        )
        .filter("year = year(cutoff)")
        .selectExpr(
            "*", *(f"prior.{column} AS {column}_{suffix}" for column in YEAR_COLUMNS)
        )
        .withColumns(
            {
                "gross_percentage_year_over_year_growth": whole_growth(
                    "gross", "prior.gross"
                ),
                "net_percentage_year_over_year_growth": whole_growth(
                    "net", "prior.net", factor=1
                ),
                "net_yoy_growth_pct": whole_growth("net", "prior.net"),
            }
        )
    )


def build_reports(
    padded_weeks_df: DataFrame, report_key: str, suffix: int | str
) -> DataFrame:
    """Build the final reports, with ``report_key``, ``cutoff`` and the 19 report columns."""
    yoy_df = join_last_year(
        with_weekly_metrics(padded_weeks_df, report_key), report_key, suffix
    )
    return yoy_df.selectExpr(
        *dict.fromkeys([report_key, "cutoff"]), *get_report_columns(suffix)
    )
