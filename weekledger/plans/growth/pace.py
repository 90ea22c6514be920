"""Year-over-year comparisons aligned by calendar date or weekday, avoiding week-number distortions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekledger.functions.money import (
    cast_to_total,
    growth_percent,
    net_and_gross_sums,
    sum_or_zero,
    total,
)
from weekledger.functions.weeks import same_day_in_year, week_number
from weekledger.operators.joins import join_and_aggregate
from weekledger.operators.sequences import fill_gaps
from weekledger.operators.weekly import FACT_COLUMNS
from weekledger.periods import DEFAULT_AS_OF, WEEK, AsOf, Period
from weekledger.sources.tables import FACTS, Source, read_segmented_customers

# Offset to the same weekday about a year earlier.
YEAR_OF_WEEKS = 52 * WEEK


def ytd_running_comparison(
    spark: SparkSession, source: Source, *, as_of: AsOf = DEFAULT_AS_OF
) -> DataFrame:
    """Compare year-to-date revenue and customer counts with the prior year, per segment and day.

    Each customer is counted on the date of its first fact in each year, which turns the running
    distinct count into a running sum.
    """
    facts = FACTS.read(spark, source, *FACT_COLUMNS, within=as_of.both_years)
    customers = read_segmented_customers(spark, source)
    first_seen_counts = (
        facts.groupBy("customer_id", F.year("date"))
        .agg(F.expr("min(date) AS date"))
        .join(customers, "customer_id")
        .groupBy("segment", "date")
        .agg(F.expr("count(*) AS customers"))
    )

    year_start = as_of.year_to_date.first
    year_by_suffix = {"_ytd": as_of.year, f"_ytd_{as_of.last_year}": as_of.last_year}
    metrics = {
        f"{name}{suffix}": (name, year)
        for suffix, year in year_by_suffix.items()
        for name in ("net", "gross", "customers")
    }
    daily_totals = (
        join_and_aggregate(
            facts, customers, "customer_id", ["segment", "date"], net_and_gross_sums()
        )
        .unionByName(first_seen_counts, allowMissingColumns=True)
        .repartition("segment")
        .groupBy(
            "segment",
            F.datediff(same_day_in_year(as_of.year), F.lit(year_start)).alias("day"),
        )
        .agg(
            *(
                F.expr(f"sum(if(year(date) = {year}, {name}, 0)) AS {metric}")
                for metric, (name, year) in metrics.items()
            )
        )
    )
    ytd_window = "OVER (PARTITION BY segment ORDER BY day)"
    return (
        fill_gaps(
            daily_totals, ["segment"], "day", first=0, last=as_of.year_to_date.days - 1
        )
        .selectExpr(
            "segment",
            f"date_add(DATE'{year_start}', day) AS date",
            *(
                f"coalesce(sum({metric}) {ytd_window}, 0) AS {metric}"
                for metric in metrics
            ),
        )
        .withColumns(
            {
                metric: cast_to_total(metric)
                for metric, (name, _) in metrics.items()
                if name != "customers"
            }
        )
        .withColumn(
            "net_growth_pct", growth_percent("net_ytd", f"net_ytd_{as_of.last_year}")
        )
    )


def like_for_like_growth(
    spark: SparkSession, source: Source, *, as_of: AsOf = DEFAULT_AS_OF
) -> DataFrame:
    """Compute weekly growth per segment against the same weekdays 52 weeks earlier.

    A partial week is compared only with the matching weekdays. The ``same_`` columns include only
    customers with facts in both periods, so they are unaffected by acquisition and churn.
    """
    current = as_of.year_to_date
    prior = Period(current.first - YEAR_OF_WEEKS, current.last - YEAR_OF_WEEKS)
    per_customer = (
        FACTS.read(
            spark, source, "date", "customer_id", "revenue", within=[current, prior]
        )
        # In late December the periods overlap, so the first days of the year count toward both.
        .selectExpr(
            "*",
            f"posexplode(array(date, date + {YEAR_OF_WEEKS.days})) AS (years_back, counted_on)",
        )
        .filter(current.holds("counted_on"))
        .groupBy("customer_id", week_number("counted_on").alias("raw_week"))
        .agg(
            sum_or_zero("revenue", "years_back = 0").alias("new"),
            sum_or_zero("revenue", "years_back = 1").alias("old"),
            F.expr("min(years_back) < max(years_back) AS in_both"),
        )
    )
    return (
        per_customer.join(read_segmented_customers(spark, source), "customer_id")
        .groupBy("segment", "raw_week")
        .agg(
            total("new").alias("net"),
            total("old").alias("net_prior"),
            growth_percent("sum(new)", "sum(old)").alias("growth_pct"),
            F.expr("count_if(in_both) AS same_customers"),
            total("new", "in_both").alias("same_net"),
            total("old", "in_both").alias("same_net_prior"),
        )
        .withColumn("same_growth_pct", growth_percent("same_net", "same_net_prior"))
    )
