"""Attribution of year-over-year changes to customers and business dimensions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weekledger.functions.money import cast_to_total, percent, ratio, sum_or_zero, total
from weekledger.functions.weeks import week_number
from weekledger.operators.joins import join_and_aggregate
from weekledger.operators.per_customer import aggregate_year_to_date
from weekledger.operators.weekly import FACT_COLUMNS
from weekledger.periods import DAY, DEFAULT_AS_OF, WEEK, AsOf, Period
from weekledger.sources.tables import (
    CAMPAIGNS,
    CUSTOMERS,
    FACT_KEY,
    FACTS,
    Source,
    read_segmented_customers,
)
from weekledger.storage import materialize_with_metrics

_MOVEMENT_TYPE = """
    CASE WHEN rows_old = 0 THEN 'new'
         WHEN rows_new = 0 THEN 'lost'
         WHEN net_new > net_old THEN 'grown'
         WHEN net_new < net_old THEN 'shrunk'
         ELSE 'flat'
    END
"""
SLICE_ATTRIBUTES = ("segment", "industry", "market", "channel")
MAX_FIXED_ATTRIBUTES = 3


def revenue_bridge(
    spark: SparkSession, source: Source, *, as_of: AsOf = DEFAULT_AS_OF
) -> DataFrame:
    """Break down each segment's net revenue change by new, lost, grown, shrunk and flat customers.

    A segment's ``contribution_pct`` values sum to its percentage growth.
    """
    prior_column = f"net_{as_of.last_year}"
    current_column = f"net_{as_of.year}"
    return (
        aggregate_year_to_date(
            FACTS.read(
                spark, source, "date", "customer_id", "revenue", within=as_of.both_years
            ),
            as_of,
        )
        .join(read_segmented_customers(spark, source), "customer_id")
        .groupBy("segment", F.expr(f"{_MOVEMENT_TYPE} AS movement"))
        .agg(
            F.expr("count(*) AS customers"),
            total("net_old").alias(prior_column),
            total("net_new").alias(current_column),
        )
        .withColumn("net_change", cast_to_total(f"{current_column} - {prior_column}"))
        .withColumn(
            "contribution_pct",
            percent("net_change", f"sum({prior_column}) OVER (PARTITION BY segment)"),
        )
    )


def margin_mix_rate(
    spark: SparkSession, source: Source, *, as_of: AsOf = DEFAULT_AS_OF
) -> DataFrame:
    """Compute five margins per segment that bridge the prior year to the current year, one effect at a time.

    Retained (``kept``) customers have positive gross revenue in both years. The steps are: remove
    churned customers, apply current-year weights to retained customers (mix effect), apply their
    current-year margins (rate effect), and add new customers.
    """
    retained_current_gross = "sum(gross_new) FILTER (WHERE kept)"
    net_at_prior_rates = (
        "sum(try_divide(double(net_old), gross_old) * gross_new) FILTER (WHERE kept)"
    )
    return (
        aggregate_year_to_date(
            FACTS.read(spark, source, *FACT_COLUMNS, within=as_of.both_years),
            as_of,
            with_gross=True,
        )
        .selectExpr("*", "gross_old > 0 AND gross_new > 0 AS kept")
        .join(read_segmented_customers(spark, source), "customer_id")
        .groupBy("segment")
        .agg(
            F.expr("count_if(kept) AS kept_customers"),
            percent("sum(net_old)", "sum(gross_old)").alias(
                f"margin_{as_of.last_year}"
            ),
            percent(
                "sum(net_old) FILTER (WHERE kept)", "sum(gross_old) FILTER (WHERE kept)"
            ).alias(f"kept_margin_{as_of.last_year}"),
            percent(net_at_prior_rates, retained_current_gross).alias("mix_margin"),
            percent("sum(net_new) FILTER (WHERE kept)", retained_current_gross).alias(
                f"kept_margin_{as_of.year}"
            ),
            percent("sum(net_new)", "sum(gross_new)").alias(f"margin_{as_of.year}"),
        )
    )


def _yearly_net_exprs(year_start: date) -> list[Column]:
    return [
        sum_or_zero("revenue", f"date < DATE'{year_start}'").alias("net_old"),
        sum_or_zero("revenue", f"date >= DATE'{year_start}'").alias("net_new"),
    ]


def weekly_top_decliners(
    spark: SparkSession, source: Source, *, as_of: AsOf = DEFAULT_AS_OF, top: int = 10
) -> DataFrame:
    """Return the ``top`` customers by year-over-year revenue decline for each segment and week.

    Only weeks that are full and completed in both years are included. ``decline_share`` is the share
    of the total decline for that segment and week. Each task keeps only its local top N before the
    shuffle, and customer names are joined only to the final top N.
    """
    full_weeks = [
        period.whole_weeks() for period in (as_of.last_year_to_date, as_of.year_to_date)
    ]
    common_week_count = min(period.weeks for period in full_weeks)
    prior, current = (
        Period(period.first, period.first + common_week_count * WEEK - DAY)
        for period in full_weeks
    )
    declines = (
        FACTS.read(
            spark, source, "date", "customer_id", "revenue", within=[prior, current]
        )
        .groupBy("customer_id", week_number().alias("raw_week"))
        .agg(*_yearly_net_exprs(as_of.year_to_date.first))
        .withColumn("decline", cast_to_total("net_old - net_new"))
        .filter("decline > 0")
        .join(read_segmented_customers(spark, source), "customer_id")
    )
    decline_totals = declines.groupBy("segment", "raw_week").agg(
        F.expr("sum(decline) AS all_declines")
    )
    rank_expr = "row_number() OVER (PARTITION BY segment, raw_week ORDER BY decline DESC, customer_id)"
    return (
        declines.selectExpr("*", f"{rank_expr} AS position")
        .filter(f"position <= {top}")
        .join(decline_totals, ["segment", "raw_week"])
        .join(
            CUSTOMERS.read(spark, source, "customer_id", "customer_name"), "customer_id"
        )
        .withColumn("decline_share", ratio("decline", "all_declines"))
        .selectExpr(
            "segment",
            "raw_week",
            "position",
            "customer_id",
            "customer_name",
            f"net_old AS net_{as_of.last_year}",
            f"net_new AS net_{as_of.year}",
            "decline",
            "decline_share",
        )
    )


def decline_drivers(
    spark: SparkSession, source: Source, *, as_of: AsOf = DEFAULT_AS_OF, top: int = 25
) -> DataFrame:
    """Return the ``top`` slices with the largest revenue shortfall relative to overall growth.

    A slice fixes the values of one to three of segment, industry, market and channel. Its ``shortfall``
    is its expected revenue at the overall growth rate minus its actual revenue.
    """
    slices, grand_totals = materialize_with_metrics(
        _aggregate_slices(spark, source, as_of),
        *(
            F.expr(f"coalesce(max(if(fixed = 0, net_{suffix}, NULL)), 0) AS {suffix}")
            for suffix in ("old", "new")
        ),
    )
    # Scaling the shortfall by total prior-year revenue gives an integer, so ordering and ties are exact.
    sign = -1 if grand_totals["old"] < 0 else 1
    prior_cents, current_cents = (
        sign * int(grand_totals[suffix] * 100) for suffix in ("old", "new")
    )
    scaled_shortfall = f"CAST(net_old * 100 AS decimal(24,0)) * {current_cents}BD - CAST(net_new * 100 AS decimal(24,0)) * {prior_cents}BD"
    tie_breakers = ("fixed", *SLICE_ATTRIBUTES)
    return (
        slices.selectExpr("*", f"{scaled_shortfall} AS scaled")
        .filter(f"fixed > 0 AND scaled > 0 AND {prior_cents} != 0")
        .orderBy(F.desc("scaled"), *tie_breakers)
        .limit(top)
        .withColumn("shortfall", ratio("scaled", f"{100 * prior_cents}BD"))
        .selectExpr(
            f"row_number() OVER (ORDER BY scaled DESC, {', '.join(tie_breakers)}) AS position",
            *SLICE_ATTRIBUTES,
            f"net_old AS net_{as_of.last_year}",
            f"net_new AS net_{as_of.year}",
            "shortfall",
        )
    )


def _aggregate_slices(spark: SparkSession, source: Source, as_of: AsOf) -> DataFrame:
    """Aggregate prior- and current-year revenue per slice, plus a grand total row with ``fixed = 0``."""
    per_customer = join_and_aggregate(
        FACTS.read(spark, source, *FACT_KEY, "revenue", within=as_of.both_years),
        CAMPAIGNS.read(spark, source, "campaign_id", "channel"),
        on="campaign_id",
        keys=["customer_id", "channel"],
        measures=_yearly_net_exprs(as_of.year_to_date.first),
        how="left",
        salted=True,
    )
    net_sums = [total(column).alias(column) for column in ("net_old", "net_new")]
    non_null_count = " + ".join(
        f"int({attribute} IS NOT NULL)" for attribute in SLICE_ATTRIBUTES
    )
    return (
        per_customer.join(
            CUSTOMERS.read(
                spark, source, "customer_id", "segment", "industry", "market"
            ),
            "customer_id",
        )
        .groupBy(*SLICE_ATTRIBUTES)
        .agg(*net_sums)
        .cube(*SLICE_ATTRIBUTES)
        .agg(
            *net_sums,
            F.expr(f"{len(SLICE_ATTRIBUTES)} - bit_count(grouping_id()) AS fixed"),
        )
        .filter(f"fixed <= {MAX_FIXED_ATTRIBUTES} AND fixed = {non_null_count}")
    )
