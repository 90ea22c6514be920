"""Test that the models beat their baselines on held-out data without data leakage."""

import math
from collections import Counter
from datetime import date, timedelta
from statistics import mean, median

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, fetch
from tests.warehouse import customer, fact, write_warehouse
from weekledger import AsOf
from weekledger.plans.models.amounts import fact_anomaly_scores, missing_cost_imputation
from weekledger.plans.models.churn import customer_churn_scores
from weekledger.plans.models.forecast import weekly_revenue_forecast
from weekledger.plans.models.outlook import year_end_outlook
from weekledger.plans.models.segmentation import (
    SEGMENTS,
    customer_behaviour_clusters,
    segment_prediction,
)
from weekledger.sinks.tables import read_table
from weekledger.sources.tables import CAMPAIGNS, CUSTOMERS, FACTS


def source_with_replaced_column(
    spark, folder: str, table, column: str, expression: str
) -> dict:
    """Load the source tables from a folder, replacing one column of `table` with a SQL expression."""
    source = {t.name: t.read(spark, folder) for t in (FACTS, CUSTOMERS, CAMPAIGNS)}
    return source | {
        table.name: source[table.name].withColumn(column, F.expr(expression))
    }


def facts_between(start_date: str, end_date: str) -> str:
    return f"{FACTS.name} WHERE customer_id IS NOT NULL AND date BETWEEN '{start_date}' AND '{end_date}'"


@pytest.mark.parametrize(
    ("job", "column"),
    [(weekly_revenue_forecast, "forecast"), (customer_churn_scores, "score")],
)
def test_training_includes_earliest_weeks(spark, medium_tables, job, column):
    truncated = source_with_replaced_column(
        spark, medium_tables, FACTS, "date", "if(date > '2016-03-26', date, NULL)"
    )
    full_sum, truncated_sum = (
        job(spark, source).agg(F.sum(column)).first()[0]
        for source in (medium_tables, truncated)
    )
    assert full_sum != pytest.approx(truncated_sum, rel=1e-6)


class TestForecast:
    def test_returns_four_weeks_per_active_customer_with_baseline_and_actual(
        self, spark, awkward_tables
    ):
        rows = weekly_revenue_forecast(spark, awkward_tables).collect()
        query = f"""
            SELECT *, (SELECT coalesce(sum(revenue), 0) FROM {FACTS.name} f
                       WHERE f.customer_id = a.customer_id AND date - week_start BETWEEN 0 AND 6)
            FROM (SELECT customer_id, DATE '2018-08-26' + unnest([0, 7, 14, 21]) AS week_start,
                         coalesce(sum(revenue), 0)::DOUBLE / 13
                  FROM {facts_between("2018-05-27", "2018-08-25")} GROUP BY 1) a
        """
        assert_same_rows(
            [(*row[:2], *row[3:]) for row in rows], fetch(awkward_tables, query)
        )
        assert all(math.isfinite(row.forecast) for row in rows)

    def test_beats_recent_mean_baseline_without_leakage(self, spark, medium_tables):
        rows = weekly_revenue_forecast(spark, medium_tables).collect()
        errors = {
            name: sum(abs(row[name] - float(row.actual)) for row in rows)
            for name in ("forecast", "baseline")
        }
        assert len(rows) >= 200 and errors["forecast"] < 0.75 * errors["baseline"]

        masked = source_with_replaced_column(
            spark, medium_tables, FACTS, "date", "if(date <= '2018-08-25', date, NULL)"
        )
        live_df = weekly_revenue_forecast(
            spark, masked, as_of=AsOf(date(2018, 8, 26)), backtest=False
        )
        assert_same_rows(live_df.collect(), [row[:4] for row in rows])


class TestChurn:
    def test_returns_probability_and_label_per_active_customer(
        self, spark, awkward_tables
    ):
        rows = customer_churn_scores(spark, awkward_tables).collect()
        query = f"""
            SELECT customer_id, max(date),
                   customer_id NOT IN (SELECT customer_id FROM {facts_between("2018-06-24", "2018-09-22")})
            FROM {facts_between("2018-03-25", "2018-06-23")} GROUP BY 1
        """
        assert_same_rows([row[:3] for row in rows], fetch(awkward_tables, query))
        assert all(0 <= row.score <= 1 for row in rows)

    def test_scores_meet_auc_and_calibration_targets_without_leakage(
        self, spark, medium_tables
    ):
        rows = customer_churn_scores(spark, medium_tables).collect()
        churned, retained = (
            [row.score for row in rows if row.lapsed is label]
            for label in (True, False)
        )
        assert (
            mean((pos > neg) + (pos == neg) / 2 for pos in churned for neg in retained)
            >= 0.8
        )
        assert mean(row.score for row in rows) == pytest.approx(
            len(churned) / len(rows), abs=0.15
        )

        masked = source_with_replaced_column(
            spark, medium_tables, FACTS, "date", "if(date <= '2018-06-23', date, NULL)"
        )
        live_df = customer_churn_scores(
            spark, masked, as_of=AsOf(date(2018, 6, 24)), backtest=False
        )
        assert_same_rows(live_df.collect(), [(*row[:2], row.score) for row in rows])


class TestSegments:
    def test_null_inputs_do_not_drop_customers(self, spark, awkward_tables):
        rows = segment_prediction(spark, awkward_tables).collect()
        query = f"""
            SELECT customer_id, if(segment IN {SEGMENTS}, segment, NULL) FROM dim_customer
            WHERE customer_id IN (SELECT customer_id FROM {facts_between("2016-01-01", "2018-09-23")})
        """
        assert_same_rows([row[:2] for row in rows], fetch(awkward_tables, query))
        assert all(
            row.predicted_segment in SEGMENTS and 0.2 <= row.confidence <= 1
            for row in rows
        )

    def test_predictions_beat_majority_class_without_label_leakage(
        self, spark, medium_tables
    ):
        labeled = [
            row
            for row in segment_prediction(spark, medium_tables).collect()
            if row.known_segment
        ]
        baseline_accuracy = max(
            Counter(row.known_segment for row in labeled).values()
        ) / len(labeled)
        accuracy = mean(row.predicted_segment == row.known_segment for row in labeled)
        assert accuracy >= baseline_accuracy + 0.25
        assert mean(row.confidence for row in labeled) == pytest.approx(
            accuracy, abs=0.15
        )

        least_confident = min(labeled, key=lambda row: row.confidence)
        predicate = f"customer_id = {least_confident.customer_id}"
        masked = source_with_replaced_column(
            spark,
            medium_tables,
            CUSTOMERS,
            "segment",
            f"if({predicate}, NULL, segment)",
        )
        assert segment_prediction(spark, masked).filter(predicate).first()[1:] == (
            None,
            *least_confident[2:],
        )

    def test_cluster_features_match_reference_sql(self, spark, awkward_tables):
        query = f"""
            SELECT customer_id, ln(sum(revenue)),
                   sum(revenue)::DOUBLE / sum(revenue + greatest(cost, 0) + greatest(datacost, 0)),
                   ln(count(DISTINCT date)), sum(if(year(date) = 2018, revenue, 0))::DOUBLE / sum(revenue)
            FROM {facts_between("2017-01-01", "2018-09-23")} AND revenue > 0 GROUP BY 1
        """
        features_df = customer_behaviour_clusters(spark, awkward_tables).drop("cluster")
        assert_same_rows(features_df.collect(), fetch(awkward_tables, query))

    def test_clusters_are_compact_and_converged(self, spark, medium_tables):
        data = np.array(customer_behaviour_clusters(spark, medium_tables).collect())
        points = data[:, 1:5] / data[:, 1:5].std(axis=0)
        clusters = data[:, 5].astype(int)
        assert set(clusters) == set(range(6))
        centroids = np.array(
            [points[clusters == cluster].mean(axis=0) for cluster in range(6)]
        )
        nearest = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        assert (nearest == clusters).mean() >= 0.95
        assert ((points - centroids[clusters]) ** 2).sum() <= 0.45 * (
            (points - points.mean(axis=0)) ** 2
        ).sum()

    def test_fewer_customers_than_clusters(self, spark, tmp_path):
        facts = [
            fact("2018-01-01", revenue, customer_id=revenue) for revenue in (1, 500)
        ]
        clusters_df = customer_behaviour_clusters(
            spark, write_warehouse(tmp_path, facts=facts)
        )
        assert_same_rows(
            clusters_df.select("customer_id", "cluster").collect(), [(1, 0), (500, 1)]
        )


class TestAmounts:
    def test_cost_estimates_are_finite_for_all_eligible_facts(
        self, spark, awkward_tables
    ):
        rows = missing_cost_imputation(spark, awkward_tables).collect()
        query = f"""
            SELECT date, customer_id, campaign_id, revenue, cost FROM {FACTS.name}
            WHERE revenue NOT NULL AND date BETWEEN '2016-01-01' AND '2018-09-23'
              AND (cost IS NULL OR date >= '2018-09-01')
        """
        assert_same_rows([row[:5] for row in rows], fetch(awkward_tables, query))
        assert all(math.isfinite(row.estimated_cost) for row in rows)

    def test_cost_estimates_beat_global_ratio_without_leakage(
        self, spark, medium_tables
    ):
        training = f"{FACTS.name} WHERE revenue + cost NOT NULL AND date BETWEEN '2016-01-01' AND '2018-08-31'"
        ((global_ratio,),) = fetch(
            medium_tables, f"SELECT sum(cost)::DOUBLE / sum(revenue) FROM {training}"
        )
        estimates_df = missing_cost_imputation(spark, medium_tables)
        holdout = [
            tuple(map(float, row[3:]))
            for row in estimates_df.filter("cost IS NOT NULL").collect()
        ]
        error = median(abs(estimate - cost) for _, cost, estimate in holdout)
        baseline_error = median(
            abs(revenue * global_ratio - cost) for revenue, cost, _ in holdout
        )
        assert len(holdout) >= 500 and error <= 0.4 * baseline_error

        perturbed = source_with_replaced_column(
            spark,
            medium_tables,
            FACTS,
            "cost",
            "if(date >= '2018-09-01', 9 * cost, cost)",
        )
        rerun_df = missing_cost_imputation(spark, perturbed)
        assert_same_rows(
            rerun_df.drop("cost").collect(), estimates_df.drop("cost").collect()
        )

    def test_anomaly_scores_are_finite_for_all_facts(
        self, spark, awkward_tables, no_broadcasts
    ):
        rows = fact_anomaly_scores(spark, awkward_tables).collect()
        assert_same_rows(
            [row[:7] for row in rows], FACTS.read(spark, awkward_tables).collect()
        )
        assert all(
            0 <= row.score < math.inf and row.needs_review == (row.reason is not None)
            for row in rows
        )

    def test_flags_only_injected_anomalies_for_review(self, spark, tmp_path):
        normal_facts = [
            fact(
                date(2018, 1, 1 + day),
                scale * (90 + day),
                scale * (140 + 2 * day),
                scale * 15,
                campaign_id=scale,
            )
            for scale in (1, 3, 10, 30, 100, 300, 1000, 3000, 10000, 30000)
            for day in range(30)
        ]
        valid_edge_cases = [
            fact("2018-03-01", -100, -160, -15),
            fact("2018-03-01", 100, None, None),
        ]
        anomalies = {
            "cost_does_not_fit_revenue": fact("2018-03-02", 100, -115, 15),
            "revenue_unusual": fact("2018-03-03", 30000, 48000, 4500, campaign_id=3),
            "datacost_does_not_fit_cost": fact(
                "2018-03-04", 1000, 1600, 15000, campaign_id=10
            ),
        }
        source = write_warehouse(
            tmp_path / "in",
            facts=[*normal_facts, *valid_edge_cases, *anomalies.values()],
        )
        fact_anomaly_scores(spark, source, tmp_path / "out")
        review_df = read_table(spark, f"{tmp_path}/out/review_list").selectExpr(
            "reason", "string(date)"
        )
        assert_same_rows(
            review_df.collect(),
            [(reason, row["date"]) for reason, row in anomalies.items()],
        )

    def test_flags_inflated_revenue_with_low_overall_review_rate(
        self, spark, medium_tables
    ):
        is_inflated = (
            "pmod(hash(date, campaign_id), 500) = 0 AND revenue > 5 AND cost > 0"
        )
        source = source_with_replaced_column(
            spark,
            medium_tables,
            FACTS,
            "revenue",
            f"if({is_inflated}, 100 * revenue, revenue)",
        )
        rates_df = fact_anomaly_scores(spark, source).selectExpr(
            "avg(int(needs_review))",
            f"avg(int(needs_review)) FILTER (WHERE {is_inflated})",
        )
        review_rate, recall = rates_df.first()
        assert review_rate < 0.03 and recall > 0.98


class TestOutlook:
    def test_details_sum_to_segment_totals_and_intervals_contain_outlook(
        self, spark, awkward_tables
    ):
        rows = year_end_outlook(spark, awkward_tables).collect()
        segment_totals = [row for row in rows if row.level == "segment"]
        for segment_total in segment_totals:
            detail_rows = [
                row
                for row in rows
                if row.segment == segment_total.segment and row.level != "segment"
            ]
            for column in (
                "net_to_date",
                "gross_to_date",
                "net_outlook",
                "gross_outlook",
            ):
                assert sum(row[column] for row in detail_rows) == segment_total[column]
        assert all(row.net_low <= row.net_outlook <= row.net_high for row in rows)
        query = f"""
            SELECT segment, sum(revenue) FROM {FACTS.name} JOIN dim_customer USING (customer_id)
            WHERE segment NOT NULL AND date BETWEEN '2018-01-01' AND '2018-09-23' GROUP BY 1
        """
        ytd_totals = [
            (row.segment, row.net_to_date) for row in segment_totals if row.net_to_date
        ]
        assert_same_rows(ytd_totals, fetch(awkward_tables, query))

    def test_prior_year_backtest_is_close_to_actuals(self, spark, medium_tables):
        rows = year_end_outlook(
            spark, medium_tables, as_of=AsOf(date(2017, 9, 24))
        ).collect()
        from_sql = f"FROM {FACTS.name} JOIN dim_customer USING (customer_id) WHERE year(date) = 2017 AND segment NOT NULL"
        ((net, gross),) = fetch(
            medium_tables,
            f"SELECT sum(revenue), sum(revenue) + sum(cost) + sum(datacost) {from_sql}",
        )
        segments = [row for row in rows if row.level == "segment"]
        assert float(sum(row.net_outlook for row in segments) / net) == pytest.approx(
            1, abs=0.1
        )
        assert float(
            sum(row.gross_outlook for row in segments) / gross
        ) == pytest.approx(1, abs=0.1)

        actuals = dict(
            fetch(
                medium_tables, f"SELECT customer_id, sum(revenue) {from_sql} GROUP BY 1"
            )
        )
        active = [
            row
            for row in rows
            if row.level == "customer" and row.net_outlook > row.net_to_date
        ]
        assert (
            0.7
            <= mean(
                row.net_low <= actuals[row.customer_id] <= row.net_high
                for row in active
            )
            <= 0.9
        )

    def test_interval_coverage_for_segments_and_inactive_customers_across_run_dates(
        self, spark, large_tables
    ):
        from_sql = f"FROM {FACTS.name} JOIN dim_customer USING (customer_id) WHERE year(date) = 2017 GROUP BY 1"
        actuals = dict(fetch(large_tables, f"SELECT segment, sum(revenue) {from_sql}"))
        actuals |= fetch(
            large_tables, f"SELECT customer_id, coalesce(sum(revenue), 0) {from_sql}"
        )
        run_dates = [date(2017, month, 24) for month in (4, 6, 8, 9, 11)]
        rows = [
            row
            for day in run_dates
            for row in year_end_outlook(spark, large_tables, as_of=AsOf(day)).collect()
        ]

        segments = [
            row for row in rows if row.level == "segment" and row.segment in SEGMENTS
        ]
        assert (
            mean(
                row.net_low <= actuals[row.segment] <= row.net_high for row in segments
            )
            >= 0.8
        )
        assert (
            median((row.net_high - row.net_low) / row.net_outlook for row in segments)
            < 0.4
        )
        inactive = [
            row
            for row in rows
            if row.level == "customer" and row.net_outlook == row.net_to_date
        ]
        assert all(row.net_low == row.net_outlook < row.net_high for row in inactive)
        assert (
            mean(
                row.net_low <= actuals[row.customer_id] <= row.net_high
                for row in inactive
            )
            >= 0.8
        )

    @pytest.mark.parametrize(
        "run_date", [date(2018, 1, 10), date(2018, 9, 24), date(2019, 1, 1)]
    )
    def test_extrapolates_constant_daily_revenue(self, spark, tmp_path, run_date):
        facts = [fact(date(2016, 1, 1) + timedelta(day), 10, 30) for day in range(1096)]
        source = write_warehouse(
            tmp_path,
            facts=facts,
            customers=[customer()],
            campaigns=[{"campaign_id": 1}],
        )
        segment_total = (
            year_end_outlook(spark, source, as_of=AsOf(run_date))
            .filter("level = 'segment'")
            .first()
        )
        assert (segment_total.net_outlook, segment_total.margin_pct) == (3650, 25)
