"""Audits of input data quality issues and their impact on the reported figures."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekledger.functions.money import (
    AMOUNT_COLUMNS,
    ROW_GROSS_SQL,
    TOTAL_TYPE,
    amount_sums,
    sum_or_null,
    sum_or_zero,
    total,
)
from weekledger.functions.weeks import year_and_week
from weekledger.operators.joins import (
    HotKeys,
    fits_in_broadcast,
    lookup_join,
    spread,
    join_and_aggregate,
)
from weekledger.operators.weekly import FACT_COLUMNS
from weekledger.periods import DEFAULT_AS_OF, DEFAULT_SEGMENT, AsOf
from weekledger.sources.tables import (
    CAMPAIGNS,
    CUSTOMERS,
    FACT_KEY,
    FACTS,
    Source,
    read_segmented_customers,
)
from weekledger.storage import materialize

_HAS_NULL_AMOUNT = " OR ".join(f"{amount} IS NULL" for amount in AMOUNT_COLUMNS)

# Row-level checks: results can differ between facts with the same key.
_AMOUNT_CHECKS = {"null_amount": "lacks_an_amount", "negative_revenue": "revenue < 0"}
# Key-level checks: all facts with the same key pass or fail together.
_KEY_CHECKS = ("null_date", "null_campaign", "repeated_key", "outside_booking")
# Customer-level checks: all facts for the same customer pass or fail together.
_CUSTOMER_CHECKS = {
    "null_customer": "customer_id IS NULL",
    "unknown_customer": "customer_id IS NOT NULL AND null_segment IS NULL",
    "null_segment": "null_segment",
    "near_segment": "near_segment",
}

# Segment names are normalized for comparison by lowercasing and removing regular and non-breaking spaces.
_SPACES = " \xa0"


def input_quality_audit(
    spark: SparkSession, source: Source, *, segment: str = DEFAULT_SEGMENT
) -> DataFrame:
    """Return the failed row count and affected revenue for each of ten data quality checks.

    A fact may fail several checks. ``near_segment`` flags customers excluded from the ``segment``
    report by a case or spacing mismatch. All checks share one pass: facts are aggregated by key, then
    by customer, and each check is evaluated at the coarsest possible grain.
    """
    facts = FACTS.read(spark, source, *FACT_KEY, *AMOUNT_COLUMNS)
    bookings = _select_bookings_to_check(
        facts, CAMPAIGNS.read(spark, source, "campaign_id", "start_date", "end_date")
    )
    customer_totals = _aggregate_by_check_result(facts, bookings)

    checks = {name: (name, "true") for name in _AMOUNT_CHECKS}
    checks |= {name: ("all", name) for name in _KEY_CHECKS}
    checks |= {name: ("all", condition) for name, condition in _CUSTOMER_CHECKS.items()}
    results = [
        F.struct(
            F.expr(f"'{name}' AS check_name"),
            F.expr(
                f"coalesce(sum(if({condition}, {measure_prefix}_rows, 0)), 0) AS failed_rows"
            ),
            total(f"{measure_prefix}_revenue", condition).alias("revenue"),
        )
        for name, (measure_prefix, condition) in checks.items()
    ]
    return (
        customer_totals.join(
            _check_customer_segments(spark, source, segment), "customer_id", "left"
        )
        .agg(
            F.array(*results).alias("results"),
            F.expr("coalesce(sum(all_rows), 0) AS total_rows"),
        )
        .selectExpr("inline(results)", "total_rows")
    )


def _aggregate_by_check_result(facts: DataFrame, bookings: DataFrame) -> DataFrame:
    """Aggregate row counts and revenue, overall and per amount check, by customer and key check result.

    Keys are nearly unique, so map-side aggregation would only waste memory. Facts are partitioned by
    campaign so each task sees few customers; only hot campaigns are partitioned by the full key.
    Hot keys are salted, and checked for duplicates after their partial aggregates are merged.
    """
    measures = {}
    for name, condition in {"all": "true", **_AMOUNT_CHECKS}.items():
        measures[f"{name}_rows"] = F.expr(f"count_if({condition})")
        measures[f"{name}_revenue"] = sum_or_zero("revenue", condition)
    row_count = facts.count()
    hot_keys = HotKeys(facts, "campaign_id", FACT_KEY)
    checked_facts = lookup_join(
        facts, bookings, "campaign_id", "left", hot_keys, row_count
    ).selectExpr(
        *FACT_KEY,
        "revenue",
        f"{_HAS_NULL_AMOUNT} AS lacks_an_amount",
        "date < start_date OR date > end_date AS outside_booking",
        f"if({hot_keys.test(FACT_KEY)}, spark_partition_id(), NULL) AS share",
    )
    partition_key = F.expr(
        f"hash(campaign_id, if({hot_keys.test('campaign_id')}, (date, customer_id), NULL), share)"
    )
    grouping_exprs = (
        "date IS NULL AS null_date",
        "campaign_id IS NULL AS null_campaign",
        "if(share IS NULL, all_rows > 1, NULL) AS repeats",
        "if(share IS NULL, NULL, date) AS hot_date",
        "if(share IS NULL, NULL, campaign_id) AS hot_campaign",
    )
    has_complete_key = "NOT (null_date OR null_campaign OR customer_id IS NULL)"
    return (
        spread(checked_facts.withColumn("lot", partition_key), row_count, "lot")
        .groupBy("lot", *FACT_KEY, "share", "outside_booking")
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .groupBy("customer_id", "outside_booking", *map(F.expr, grouping_exprs))
        .agg(*(F.sum(name).alias(name) for name in measures))
        .withColumn(
            "repeated_key",
            F.expr(f"coalesce(repeats, all_rows > 1) AND {has_complete_key}"),
        )
    )


def _select_bookings_to_check(facts: DataFrame, bookings: DataFrame) -> DataFrame:
    """Return all bookings if they can be broadcast, otherwise only those with facts outside their date range."""
    if fits_in_broadcast(bookings):
        return bookings
    date_ranges = facts.groupBy("campaign_id").agg(
        F.expr("min(date) AS first_date"), F.expr("max(date) AS last_date")
    )
    violations = bookings.join(date_ranges, "campaign_id").filter(
        "first_date < start_date OR last_date > end_date"
    )
    return materialize(violations.select(bookings.columns))


def _check_customer_segments(
    spark: SparkSession, source: Source, segment: str
) -> DataFrame:
    normalized_segment = segment.translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase, _SPACES)
    )
    matches_normalized = (
        F.translate("segment", string.ascii_uppercase + _SPACES, string.ascii_lowercase)
        == normalized_segment
    )
    return CUSTOMERS.read(spark, source, "customer_id", "segment").select(
        "customer_id",
        F.expr("segment IS NULL AS null_segment"),
        (matches_normalized & (F.col("segment") != segment)).alias("near_segment"),
    )


def gross_formula_comparison(
    spark: SparkSession, source: Source, *, as_of: AsOf = DEFAULT_AS_OF
) -> DataFrame:
    """Compare weekly gross revenue per segment under three null-handling strategies.

    Returns the reported figure, the figure from complete rows only, and the figure with nulls treated
    as 0. Also includes revenue with costs subtracted instead of added.
    """
    weekly_totals = join_and_aggregate(
        FACTS.read(spark, source, *FACT_COLUMNS, within=as_of.both_years).withColumns(
            year_and_week()
        ),
        read_segmented_customers(spark, source),
        on="customer_id",
        keys=["segment", "year", "raw_week"],
        measures=[
            *amount_sums(),
            sum_or_null("revenue + cost + datacost").alias("gross_complete_rows"),
            F.expr(f"count_if({_HAS_NULL_AMOUNT}) AS incomplete_rows"),
        ],
    )
    return weekly_totals.selectExpr(
        "segment",
        "year",
        "raw_week",
        f"CAST(revenue + cost + datacost AS {TOTAL_TYPE}) AS gross_reported",
        "gross_complete_rows",
        f"CAST({ROW_GROSS_SQL} AS {TOTAL_TYPE}) AS gross_nulls_as_zero",
        f"CAST(revenue - cost - datacost AS {TOTAL_TYPE}) AS revenue_less_costs",
        "incomplete_rows",
    )
