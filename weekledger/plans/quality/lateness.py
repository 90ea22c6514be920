"""Data quality checks for late and missing facts, testing the assumption that data is complete through yesterday."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekledger.functions.money import (
    ROW_GROSS_SQL,
    cast_to_total,
    growth_percent,
    ratio,
    sum_or_zero,
    total,
)
from weekledger.functions.weeks import last_day_of_week, week_number
from weekledger.operators.joins import join_and_aggregate
from weekledger.operators.sequences import fill_gaps
from weekledger.operators.weekly import FACT_COLUMNS
from weekledger.periods import DEFAULT_AS_OF, AsOf
from weekledger.sources.tables import CAMPAIGNS, FACTS, Source, read_segmented_customers


def report_restatement(
    spark: SparkSession, source: Source, *, as_of: AsOf = DEFAULT_AS_OF
) -> DataFrame:
    """Compare originally published revenue with current revenue for each segment and week of this year.

    A week's published figures include the facts loaded by the end of the day after the week ended,
    or the day after the cutoff if that came first.
    """
    published_on = F.date_add(F.least(last_day_of_week(), F.lit(as_of.cutoff)), 1)
    measures = {
        "published_net": sum_or_zero("revenue", "NOT late"),
        "published_gross": sum_or_zero(ROW_GROSS_SQL, "NOT late"),
        "current_net": sum_or_zero("revenue"),
        "current_gross": sum_or_zero(ROW_GROSS_SQL),
    }
    customer_totals = (
        FACTS.read(
            spark, source, *FACT_COLUMNS, "loaded_at", within=[as_of.year_to_date]
        )
        .withColumns(
            {
                "raw_week": week_number(),
                "late": F.expr("date(loaded_at)") > published_on,
            }
        )
        .groupBy("customer_id", "raw_week")
        .agg(
            *(measure.alias(name) for name, measure in measures.items()),
            F.expr("count_if(late) AS late_facts"),
        )
    )
    return (
        customer_totals.join(read_segmented_customers(spark, source), "customer_id")
        .groupBy("segment", "raw_week")
        .agg(
            *(total(name).alias(name) for name in measures),
            F.expr("sum(late_facts) AS late_rows"),
            F.expr("count_if(late_facts > 0) AS late_customers"),
        )
        .withColumn("net_change_pct", growth_percent("current_net", "published_net"))
    )


def load_completeness(
    spark: SparkSession,
    source: Source,
    *,
    as_of: AsOf = DEFAULT_AS_OF,
    max_lag_days: int = 30,
) -> DataFrame:
    """Return the cumulative rows and revenue loaded per segment at each lag from 0 to ``max_lag_days`` days.

    Covers last year and this year. Shares are relative to everything loaded so far, regardless of
    lag. A day is complete once its last fact has been loaded.
    """
    lag_sql = f"greatest(0, least({max_lag_days + 1}, datediff(date(loaded_at), date))) AS lag_days"
    facts = FACTS.read(spark, source, "date", "customer_id", "revenue", "loaded_at")
    totals_by_lag = (
        join_and_aggregate(
            facts.filter(as_of.since_last_year.holds()).selectExpr("*", lag_sql),
            read_segmented_customers(spark, source),
            on="customer_id",
            keys=["segment", "date", "lag_days"],
            measures=[
                F.expr("count(*) AS row_count"),
                sum_or_zero("revenue").alias("net"),
            ],
        )
        .repartition("segment")
        .selectExpr(
            "*",
            "lag_days = max(lag_days) OVER (PARTITION BY segment, date) AS completes_day",
        )
        .groupBy("segment", "lag_days")
        .agg(
            F.expr("sum(row_count) AS row_count"),
            total("net").alias("net"),
            F.expr("count_if(completes_day) AS days"),
        )
    )
    running_window = "OVER (PARTITION BY segment ORDER BY lag_days)"
    segment_window = "OVER (PARTITION BY segment)"
    return (
        fill_gaps(
            totals_by_lag, ["segment"], "lag_days", first=0, last=max_lag_days + 1
        )
        .select(
            "segment",
            "lag_days",
            F.expr(f"coalesce(sum(row_count) {running_window}, 0) AS rows_known"),
            cast_to_total(f"sum(net) {running_window}").alias("net_known"),
            ratio(
                f"coalesce(sum(row_count) {running_window}, 0)",
                f"sum(row_count) {segment_window}",
            ).alias("row_share"),
            ratio(
                f"coalesce(sum(net) {running_window}, 0)", f"sum(net) {segment_window}"
            ).alias("net_share"),
            F.expr(f"coalesce(sum(days) {running_window}, 0) AS days_complete"),
        )
        .filter(f"lag_days <= {max_lag_days}")
    )


def campaign_missing_days(
    spark: SparkSession, source: Source, *, as_of: AsOf = DEFAULT_AS_OF
) -> DataFrame:
    """Find each campaign's booked date ranges that have no facts, classified by position in the booking.

    Gaps are derived from consecutive reported dates, which avoids exploding bookings into daily rows.
    The set of dates collected per campaign is bounded by the length of the history.
    """
    history = as_of.history
    expected_ranges = (
        CAMPAIGNS.read(spark, source, "campaign_id", "start_date", "end_date")
        .filter("start_date IS NOT NULL")
        .selectExpr(
            "campaign_id",
            f"greatest(start_date, DATE'{history.first}') AS first_due",
            f"least(end_date, DATE'{history.last}') AS last_due",
        )
        .filter("first_due <= last_due")
    )
    reported_dates = (
        FACTS.read(spark, source, "date", "campaign_id", within=[history])
        .groupBy("campaign_id")
        .agg(F.expr("sort_array(collect_set(date)) AS reported"))
    )
    gaps_sql = """
        filter(
            zip_with(array_prepend(seen, first_due - 1), array_append(seen, last_due + 1),
                     (before, after) -> struct(before + 1 AS gap_start, after - 1 AS gap_end)),
            gap -> gap.gap_start <= gap.gap_end)
    """
    return (
        expected_ranges.join(reported_dates, "campaign_id", "left")
        .selectExpr(
            "*",
            "filter(coalesce(reported, array()), day -> day >= first_due AND day <= last_due) AS seen",
        )
        .selectExpr("campaign_id", "first_due", "last_due", f"inline({gaps_sql})")
        .selectExpr(
            "campaign_id",
            "gap_start",
            "gap_end",
            "datediff(gap_end, gap_start) + 1 AS days",
            """CASE WHEN gap_start = first_due AND gap_end = last_due THEN 'never_reported'
                    WHEN gap_start = first_due THEN 'late_start'
                    WHEN gap_end = last_due THEN 'stopped'
                    ELSE 'hole'
               END AS kind""",
        )
    )
