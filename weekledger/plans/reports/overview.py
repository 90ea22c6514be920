"""Full-history views of the calendar and the fact-dimension join underlying the report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekledger.functions.money import amount_sums, amount_totals
from weekledger.functions.weeks import (
    first_day_of_week,
    last_day_of_week,
    week_label,
    year_and_week,
)
from weekledger.operators.weekly import FACT_COLUMNS
from weekledger.sources.tables import CUSTOMERS, FACTS, Source


def fact_dim_join(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate all facts with a matching customer by year and segment.

    Null dates and null segments form their own groups. Pre-aggregating by customer keeps the
    join small and turns the distinct customer count into a row count.
    """
    customer_totals = (
        FACTS.read(spark, source, *FACT_COLUMNS)
        .groupBy("customer_id", F.expr("year(date) AS year"))
        .agg(F.expr("count(*) AS row_count"), *amount_sums())
    )
    return (
        customer_totals.join(
            CUSTOMERS.read(spark, source, "customer_id", "segment"), "customer_id"
        )
        .groupBy("year", "segment")
        .agg(
            F.expr("sum(row_count) AS row_count"),
            F.expr("count(*) AS customers"),
            *amount_totals(),
        )
    )


def week_of_year(spark: SparkSession, source: Source) -> DataFrame:
    """Return the reporting calendar: the week number, label and bounds for every date that has facts."""
    daily_counts = (
        FACTS.read(spark, source, "date")
        .filter("date IS NOT NULL")
        .groupBy("date")
        .count()
    )
    return daily_counts.withColumns(year_and_week()).select(
        "date",
        "year",
        "raw_week",
        week_label().alias("week"),
        first_day_of_week().alias("week_start"),
        last_day_of_week().alias("week_end"),
        F.col("count").alias("row_count"),
    )
