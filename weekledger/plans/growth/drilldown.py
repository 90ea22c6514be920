"""Drill-downs into the report totals: multidimensional rollups and margin distributions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weekledger.functions.money import (
    AMOUNT_COLUMNS,
    net_and_gross_sums,
    percent,
    total,
)
from weekledger.functions.weeks import year_and_week
from weekledger.operators.joins import join_and_aggregate
from weekledger.operators.sequences import assign_range_blocks, with_running_aggregates
from weekledger.periods import DEFAULT_AS_OF, AsOf
from weekledger.sources.tables import (
    CAMPAIGNS,
    CUSTOMERS,
    FACT_KEY,
    FACTS,
    Source,
    read_segmented_customers,
)

MARGIN_PERCENTILES = (10, 50, 90)


def revenue_rollup(
    spark: SparkSession, source: Source, *, as_of: AsOf = DEFAULT_AS_OF
) -> DataFrame:
    """Aggregate revenue, margin and distinct customers by segment, channel and month, with all subtotals.

    ``by_segment`` and ``by_channel`` distinguish null dimension values from subtotal rows. Channel and
    time subtotals are computed per customer first. Each customer belongs to one segment, so a group's
    row count then equals its distinct customer count.
    """
    facts = FACTS.read(
        spark, source, *FACT_KEY, *AMOUNT_COLUMNS, within=[as_of.history]
    )
    monthly_totals = join_and_aggregate(
        facts.selectExpr("*", "trunc(date, 'month') AS month"),
        CAMPAIGNS.read(spark, source, "campaign_id", "channel"),
        on="campaign_id",
        keys=["customer_id", "channel", "month"],
        measures=net_and_gross_sums(),
        how="left",
        salted=True,
    ).withColumn("year", F.year("month"))

    grouping_sets = [
        ["customer_id", *channel_keys, *time_keys]
        for channel_keys in (["channel"], [])
        for time_keys in (["month"], ["year"], [])
    ]
    per_customer = monthly_totals.groupingSets(
        grouping_sets, "customer_id", "channel", "month", "year"
    ).agg(
        F.expr("grouping(channel) = 0 AS by_channel"),
        total("net").alias("net"),
        total("gross").alias("gross"),
    )
    group_keys = ["by_channel", "channel", "month", "year"]
    return (
        per_customer.join(
            CUSTOMERS.read(spark, source, "customer_id", "segment"), "customer_id"
        )
        .groupingSets([["segment", *group_keys], group_keys], "segment", *group_keys)
        .agg(
            F.expr("grouping(segment) = 0 AS by_segment"),
            total("net").alias("net_revenue"),
            total("gross").alias("gross_revenue"),
            percent("sum(net)", "sum(gross)").alias("margin_pct"),
            F.expr("count(*) AS customers"),
        )
        .selectExpr(
            "by_segment",
            "segment",
            "by_channel",
            "channel",
            "coalesce(left(string(month), 7), string(year), 'all') AS period",
            "net_revenue",
            "gross_revenue",
            "margin_pct",
            "customers",
        )
    )


def weekly_margin_percentiles(
    spark: SparkSession, source: Source, *, as_of: AsOf = DEFAULT_AS_OF
) -> DataFrame:
    """Compute exact percentiles and the gross-weighted median of campaign margins per segment and week.

    Only campaigns with positive gross revenue in the week are included. Campaigns are ranked in range
    blocks, so even a very large week never has to fit in a single partition.
    """
    group_keys = ["segment", "year", "raw_week"]
    facts = FACTS.read(
        spark, source, *FACT_KEY, *AMOUNT_COLUMNS, within=as_of.both_years
    )
    campaign_totals = join_and_aggregate(
        facts.filter("campaign_id IS NOT NULL").withColumns(year_and_week()),
        read_segmented_customers(spark, source),
        on="customer_id",
        keys=[*group_keys, "campaign_id"],
        measures=net_and_gross_sums(),
        salted=True,
    )
    margins = (
        campaign_totals.filter("gross > 0")
        .withColumn("margin", percent("net", "gross"))
        .drop("net")
    )
    sort_keys = ["margin", "campaign_id"]
    blocks = assign_range_blocks(margins, *group_keys, *sort_keys)
    ranked = with_running_aggregates(
        blocks, group_keys, "block", sort_keys, {"place": "1", "held": "gross"}
    )
    return ranked.groupBy(group_keys).agg(
        F.expr("count(*) AS campaigns"),
        *(
            _interpolate_percentile(percentile).alias(f"margin_p{percentile}")
            for percentile in MARGIN_PERCENTILES
        ),
        F.expr(
            "min(margin) FILTER (WHERE 2 * held >= held_overall) AS weighted_median"
        ),
    )


def _interpolate_percentile(percentile: int) -> Column:
    """Return the margin at ``percentile``, interpolating linearly between adjacent ranked rows."""
    rank_hundredths = f"(100 + {percentile} * (place_overall - 1))"
    lower, upper = (
        f"max(if(place = ({rank_hundredths} + {offset}) div 100, margin, NULL))"
        for offset in (0, 99)
    )
    return F.expr(f"{lower} + max({rank_hundredths} % 100) / 100 * ({upper} - {lower})")
