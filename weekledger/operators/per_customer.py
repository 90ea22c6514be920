"""Per-customer fact aggregations by year, week or block of days.

Apply these before any join or window on customer to limit skew: the aggregated row count depends on
the number of periods rather than on how many facts a customer has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekledger.functions.money import ROW_GROSS_SQL, sum_or_zero
from weekledger.periods import AsOf, Period


def aggregate_year_to_date(
    facts_df: DataFrame, as_of: AsOf, with_gross: bool = False
) -> DataFrame:
    """Aggregate year-to-date facts per customer for the current (``new``) and prior (``old``) year.

    Returns ``rows_old``, ``net_old`` and, if ``with_gross`` is set, ``gross_old``, plus the matching
    ``_new`` columns. Null amounts and years without facts count as 0.
    """
    amounts = (
        {"net": "revenue", "gross": ROW_GROSS_SQL} if with_gross else {"net": "revenue"}
    )
    year_start = f"DATE'{as_of.year_to_date.first}'"
    agg_exprs = []
    for suffix, condition in {
        "old": f"date < {year_start}",
        "new": f"date >= {year_start}",
    }.items():
        agg_exprs.append(F.expr(f"count_if({condition}) AS rows_{suffix}"))
        agg_exprs += [
            sum_or_zero(amount, condition).alias(f"{name}_{suffix}")
            for name, amount in amounts.items()
        ]
    return (
        facts_df.filter(as_of.in_either_year()).groupBy("customer_id").agg(*agg_exprs)
    )


def aggregate_weekly_net(facts_df: DataFrame, period: Period) -> DataFrame:
    """Return ``customer_id``, ``week`` and ``net`` for each customer week that has facts.

    ``week`` is a zero-based index of seven-day intervals from the period start. It does not reset at
    year boundaries.
    """
    return (
        facts_df.filter(period.holds())
        .filter("customer_id IS NOT NULL")
        .groupBy(
            "customer_id",
            F.expr(f"int(datediff(date, DATE'{period.first}') div 7) AS week"),
        )
        .agg(sum_or_zero("revenue").alias("net"))
    )


def build_weekly_series(facts_df: DataFrame, period: Period) -> DataFrame:
    """Build each customer's weekly net revenue series, from its first active week to the period end.

    Returns ``customer_id`` and ``series``, an array of doubles with 0 for inactive weeks.
    """
    by_customer = aggregate_weekly_net(facts_df, period).groupBy("customer_id")
    gap_weeks = f"coalesce(get(weeks, place + 1).week, {period.weeks}) - entry.week - 1"
    padded_arrays = f"transform(weeks, (entry, place) -> array_prepend(array_repeat(0D, {gap_weeks}), entry.net))"
    collected_df = by_customer.agg(
        F.expr("sort_array(collect_list(struct(week, double(net) AS net))) AS weeks")
    )
    return collected_df.selectExpr("customer_id", f"flatten({padded_arrays}) AS series")


def aggregate_campaign_blocks(
    facts_df: DataFrame, period: Period, block_days: int
) -> DataFrame:
    """Aggregate facts by customer, campaign and ``block`` of ``block_days`` days (capped at 63).

    Returns ``first_date``, ``last_date``, ``net``, ``day_bits`` (a bitmask of the days with facts) and
    ``previous`` (the ``block`` and ``last_date`` of the campaign's previous active block). These allow
    distinct campaign counts without collecting a set of campaigns per customer.
    """
    day_offset = f"datediff(date, DATE'{period.first}')"
    block_size = min(block_days, 63)
    campaign_window = "OVER (PARTITION BY customer_id, campaign_id ORDER BY block)"
    return (
        facts_df.filter(period.holds())
        .filter("customer_id IS NOT NULL")
        .groupBy(
            "customer_id",
            "campaign_id",
            F.expr(f"int({day_offset} div {block_size}) AS block"),
        )
        .agg(
            F.expr("min(date) AS first_date"),
            F.expr("max(date) AS last_date"),
            F.expr(f"bit_or(shiftleft(1L, {day_offset} % {block_size})) AS day_bits"),
            sum_or_zero("revenue").alias("net"),
        )
        .selectExpr("*", f"lag(struct(block, last_date)) {campaign_window} AS previous")
    )
