"""Customer retention, churn and reactivation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekledger.functions.money import cast_to_total, ratio, sum_or_zero, total
from weekledger.operators.per_customer import aggregate_campaign_blocks
from weekledger.operators.sequences import fill_gaps
from weekledger.periods import DAY, DEFAULT_AS_OF, AsOf, Period
from weekledger.sources.tables import FACT_KEY, FACTS, Source


def cohort_retention(
    spark: SparkSession, source: Source, *, as_of: AsOf = DEFAULT_AS_OF
) -> DataFrame:
    """Compute retention for every complete month, with cohorts defined by first month with revenue.

    Only facts with positive revenue count. Customer and net revenue retention are both relative to the
    cohort's first month, and a customer may return after inactive months.
    """
    complete_months = Period(as_of.history.first, as_of.run_date.replace(day=1) - DAY)
    last_month_index = 12 * complete_months.last.year + complete_months.last.month - 1
    cohorts_df = (
        FACTS.read(
            spark, source, "date", "customer_id", "revenue", within=[complete_months]
        )
        .filter("customer_id IS NOT NULL AND revenue > 0")
        .groupBy("customer_id", F.expr("12 * year(date) + month(date) - 1 AS month"))
        .agg(sum_or_zero("revenue").alias("net"))
        .selectExpr("*", "min(month) OVER (PARTITION BY customer_id) AS first_month")
        .groupBy("first_month", F.expr("month - first_month AS months_since"))
        .agg(F.expr("count(*) AS active"), total("net").alias("net"))
    )
    cohort_window = "OVER (PARTITION BY first_month ORDER BY months_since)"
    return fill_gaps(
        cohorts_df,
        ["first_month"],
        "months_since",
        last=f"{last_month_index} - first_month",
    ).select(
        F.expr("make_date(first_month div 12, first_month % 12 + 1, 1) AS cohort"),
        "months_since",
        F.expr(f"first(active) {cohort_window} AS cohort_size"),
        F.expr("coalesce(active, 0) AS active_customers"),
        cast_to_total("net").alias("net"),
        ratio("coalesce(active, 0)", f"first(active) {cohort_window}").alias(
            "customer_retention"
        ),
        ratio("coalesce(net, 0)", f"first(net) {cohort_window}").alias("net_retention"),
    )


def customer_activity_spells(
    spark: SparkSession,
    source: Source,
    *,
    as_of: AsOf = DEFAULT_AS_OF,
    max_gap_days: int = 28,
) -> DataFrame:
    """Sessionize each customer's activity into spells: runs of active days at most ``max_gap_days`` apart.

    A spell's ``status`` is ``returned`` if another follows, ``lapsed`` if it ended more than
    ``max_gap_days`` before the cutoff, and ``running`` otherwise. Dates are bucketed into blocks too
    short to contain a spell-ending gap, so each spell consists of whole blocks. To count distinct
    campaigns, a campaign is skipped in a block if its previous block belongs to the same spell.
    """
    agg_exprs = [
        F.expr("min(first_date) AS first_date"),
        F.expr("max(last_date) AS last_date"),
        F.expr("bit_or(day_bits) AS day_bits"),
        total("net").alias("net"),
    ]
    blocks_df = (
        aggregate_campaign_blocks(
            FACTS.read(spark, source, *FACT_KEY, "revenue"),
            as_of.history,
            max_gap_days + 1,
        )
        .groupBy(
            "customer_id", "block", F.expr("coalesce(previous.block, -1) AS last_seen")
        )
        .agg(*agg_exprs, F.expr("count(campaign_id) AS campaigns"))
        .repartition("customer_id")
        .groupBy("customer_id", "block")
        .agg(
            *agg_exprs,
            F.expr("collect_list(struct(last_seen, campaigns)) AS sightings"),
        )
    )
    window = "OVER (PARTITION BY customer_id ORDER BY block)"
    is_spell_start = f"coalesce(gap > {max_gap_days}, true)"
    new_campaigns = "aggregate(sightings, 0L, (sum, seen) -> sum + if(seen.last_seen < opened_in, seen.campaigns, 0))"
    return (
        blocks_df.selectExpr(
            "*", f"datediff(first_date, lag(last_date) {window}) AS gap"
        )
        .selectExpr(
            "*",
            f"int(count_if({is_spell_start}) {window}) AS spell_no",
            f"max(if({is_spell_start}, block, NULL)) {window} AS opened_in",
            f"lead(block) {window} IS NULL AS is_latest",
        )
        .groupBy("customer_id", "spell_no")
        .agg(
            F.expr("min(first_date) AS first_date"),
            F.expr("max(last_date) AS last_date"),
            F.expr("int(sum(bit_count(day_bits))) AS active_days"),
            F.expr(f"sum({new_campaigns}) AS campaigns"),
            total("net").alias("net"),
            F.expr("max(if(block = opened_in, gap, NULL)) AS days_away"),
            F.expr(f"""CASE WHEN NOT bool_or(is_latest) THEN 'returned'
                         WHEN datediff(DATE'{as_of.cutoff}', max(last_date)) > {max_gap_days} THEN 'lapsed'
                         ELSE 'running'
                    END AS status"""),
        )
    )
