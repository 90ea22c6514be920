"""Check that estimates match exact values within their documented error bounds."""

import math

import numpy as np
import pytest

from tests.comparison import fetch
from weekledger.plans.estimates import sampling
from weekledger.plans.estimates.sketches import (
    estimate_distinct_counts,
    approx_active_customers,
    approx_revenue_quantiles,
)
from weekledger.sinks.tables import read_table
from weekledger.sources.tables import CUSTOMERS, FACTS

COMPARED_FACTS_SQL = """
    SELECT *, year(date) AS year, CAST(strftime(date, '%U') AS INTEGER) AS raw_week
    FROM fact_date_customer_campaign JOIN dim_customer USING (customer_id)
    WHERE segment IS NOT NULL AND year(date) IN (2017, 2018) AND strftime(date, '%m-%d') <= '09-23'
"""


def fetch_exact_aggregates(
    source_dir: str, columns: str, where: str = "true"
) -> list[tuple]:
    return fetch(
        source_dir,
        f"SELECT {columns} FROM ({COMPARED_FACTS_SQL}) WHERE {where} GROUP BY ALL ORDER BY ALL",
    )


def test_active_counts_are_within_five_percent(spark, varied_tables, tmp_path):
    distinct_ids_sql = "list(DISTINCT customer_id), list(DISTINCT campaign_id)"
    weeks = fetch_exact_aggregates(
        varied_tables, f"segment, year, raw_week, count(*), {distinct_ids_sql}"
    )
    estimates = {
        row[:3]: row
        for row in approx_active_customers(spark, varied_tables, tmp_path).collect()
    }
    assert len(estimates) == len(weeks)

    seen_ids = {}
    for segment, year, week, row_count, *id_lists in weeks:
        estimate = estimates[segment, year, week]
        assert estimate.row_count == row_count
        for metric, weekly_ids in zip(
            ("customers", "campaigns"), (set(ids) - {None} for ids in id_lists)
        ):
            ytd_ids = seen_ids.setdefault((metric, segment, year), set())
            ytd_ids |= weekly_ids
            assert estimate[metric] == pytest.approx(len(weekly_ids), rel=0.05, abs=2)
            assert estimate[f"{metric}_ytd"] == pytest.approx(
                len(ytd_ids), rel=0.05, abs=2
            )

    all_campaign_ids = set().union(
        *(ids for key, ids in seen_ids.items() if key[0] == "campaigns")
    )
    overall_estimate = estimate_distinct_counts(
        read_table(spark, f"{tmp_path}/activity_sketches")
    ).first()
    assert overall_estimate.campaigns == pytest.approx(len(all_campaign_ids), rel=0.05)


def test_quantiles_are_observed_values_within_rank_tolerance(spark, varied_tables):
    groups = fetch_exact_aggregates(
        varied_tables, "segment, year, list(revenue)", where="revenue IS NOT NULL"
    )
    estimates = {
        row[:2]: row for row in approx_revenue_quantiles(spark, varied_tables).collect()
    }
    assert len(estimates) == len(groups)
    for segment, year, values in groups:
        assert estimates[segment, year].row_count == len(values)
        for percentile in (10, 50, 90, 99):
            quantile = estimates[segment, year][f"p{percentile}"]
            assert quantile in values
            assert 100 * sum(value < quantile for value in values) <= (
                percentile + 0.2
            ) * len(values)
            assert 100 * sum(value <= quantile for value in values) >= (
                percentile - 0.2
            ) * len(values)


def test_sampled_revenue_is_within_four_standard_errors(spark, varied_tables):
    aggregates_sql = (
        "count(*), coalesce(sum(revenue::DOUBLE), 0), coalesce(sum(revenue ^ 2), 0)"
    )
    weeks = fetch_exact_aggregates(
        varied_tables,
        f"year, raw_week, {aggregates_sql}",
        where="segment = 'Segment A'",
    )
    estimates = {
        row[:2]: row
        for row in sampling.sampled_weekly_revenue(spark, varied_tables).collect()
    }
    assert estimates.keys() == {
        (year, week) for year in (2017, 2018) for week in range(39)
    } - {(2017, 0)}

    population_size = sum(row[2] for row in weeks)
    assert abs(
        sum(row.sampled_rows for row in estimates.values()) - population_size / 10
    ) <= 1.5 * math.sqrt(population_size)
    out_of_bounds = [
        abs(float(estimates[y, w].net_estimate) - net) > 12 * math.sqrt(sum_sq)
        for y, w, _, net, sum_sq in weeks
    ]
    assert sum(out_of_bounds) <= 0.05 * len(estimates)
    for row in (row for row in estimates.values() if row.sampled_rows <= 1):
        assert row.standard_error == pytest.approx(
            math.sqrt(0.9) * abs(float(row.net_estimate))
        )


def assert_matches_reference_bootstrap(
    interval, prior: np.ndarray, current: np.ndarray
) -> None:
    weights = np.random.default_rng(0).multinomial(
        len(prior), np.full(len(prior), 1 / len(prior)), size=10_000
    )
    prior_totals = weights @ prior
    current_totals = weights @ current
    growth_rates = (
        100
        * (current_totals - prior_totals)[prior_totals != 0]
        / prior_totals[prior_totals != 0]
    )
    assert interval.customers == len(prior)
    assert interval.growth_pct == (
        pytest.approx(100 * (current.sum() / prior.sum() - 1)) if prior.sum() else None
    )
    if not len(growth_rates):
        assert interval.growth_low is None and interval.growth_high is None
        return
    for bound, percentiles in (
        (interval.growth_low, (2, 8)),
        (interval.growth_high, (92, 98)),
    ):
        lower, upper = np.percentile(growth_rates, percentiles, method="inverted_cdf")
        assert np.clip(bound, lower, upper) == pytest.approx(bound)


def test_growth_intervals_match_reference_bootstrap(spark, varied_tables):
    yearly_cents_sql = ", ".join(
        f"coalesce(sum(100 * revenue) FILTER (year = {year}), 0)::BIGINT"
        for year in (2017, 2018)
    )
    customer_totals = fetch_exact_aggregates(
        varied_tables, f"segment, {yearly_cents_sql}, customer_id"
    )
    intervals = sampling.yoy_growth_interval(spark, varied_tables).collect()
    assert {row.segment for row in intervals} == {row[0] for row in customer_totals}
    for interval in intervals:
        prior, current = np.array(
            [row[1:3] for row in customer_totals if row[0] == interval.segment]
        ).T
        assert_matches_reference_bootstrap(interval, prior, current)


def test_growth_interval_for_large_segment_with_dominant_customer(spark):
    customers_df = spark.range(3072).selectExpr("id AS customer_id", "'S' AS segment")
    base_expr = "int(pow(1.07, pmod(hash(customer_id, date), 100)))"
    dominant_expr = "200 * (2400 - year(date))"
    dates_df = customers_df.selectExpr(
        "customer_id", "explode(array(DATE'2017-02-01', DATE'2018-02-01')) AS date"
    )
    facts_df = dates_df.selectExpr(
        "*", f"{base_expr} + if(customer_id = 0, {dominant_expr}, 0) AS revenue"
    )
    (interval,) = sampling.yoy_growth_interval(
        spark, {FACTS.name: facts_df, CUSTOMERS.name: customers_df}
    ).collect()
    revenues = np.array(
        [row.revenue for row in facts_df.orderBy("date", "customer_id").collect()]
    )
    assert_matches_reference_bootstrap(interval, *revenues.reshape(2, -1))


def test_large_churned_and_new_customers_do_not_cancel_out_in_bootstrap(
    spark, monkeypatch
):
    monkeypatch.setattr(sampling, "CUSTOMERS_PER_BLOCK", 1025)
    segments = {
        "one": [(5, 7)],
        "two": [(0, 7), (3, 1)],
        "three": [(4, 0), (-4, 1), (9, 9)],
    }
    for size in (1024, 1025, 4000):
        segments[str(size)] = [
            {683: (50_000, 100), 929: (100, 50_000)}.get(n, (100, 100))
            for n in range(size)
        ]
    rows = [
        (10_000 * len(revenues) + n, name, *pair)
        for name, revenues in segments.items()
        for n, pair in enumerate(revenues)
    ]
    customers_df = spark.createDataFrame(
        rows, "customer_id long, segment string, old int, new int"
    )
    facts_df = customers_df.selectExpr(
        "customer_id",
        "stack(2, '2017-02-01', old, '2018-02-01', new) AS (date, revenue)",
    )
    intervals = sampling.yoy_growth_interval(
        spark, {FACTS.name: facts_df, CUSTOMERS.name: customers_df}
    ).collect()
    assert len(intervals) == len(segments)
    for interval in intervals:
        assert_matches_reference_bootstrap(
            interval, *np.array(segments[interval.segment]).T
        )
