"""Check job output against expected results calculated manually on small datasets."""

from datetime import date, timedelta

import pytest

from tests.comparison import assert_same_rows
from tests.warehouse import customer, fact, write_warehouse
from weekledger.jobs import JOBS
from weekledger.plans.customers.weekly_series import customer_trend_break
from weekledger.sources.tables import FACTS

JOBS_BY_NAME = {job.__name__: job for job in JOBS}
A, B = "Segment A", "Segment B"
# Mondays of week 10 in the prior year and of weeks 9 and 10 in the current year.
OLD = date(2017, 3, 6)
FIRST = date(2018, 3, 5)
SECOND = date(2018, 3, 12)
MESSAGE_TEMPLATE = (
    '{{"date":"2018-03-12","customer_id":{0},"campaign_id":{0},"revenue":"{1}"}}'
)

SIX_FACTS = {
    "facts": [
        fact(OLD, 100, 100, 0, customer_id=1, campaign_id=1, loaded_at="2017-03-07"),
        fact(OLD, 50, 150, 0, customer_id=2, campaign_id=2, loaded_at="2017-03-07"),
        fact(FIRST, 60, 40, 0, customer_id=1, campaign_id=1, loaded_at="2018-03-06"),
        fact(
            SECOND, 90, 110, None, customer_id=1, campaign_id=1, loaded_at="2018-03-20"
        ),
        fact(SECOND, 30, 60, 10, customer_id=3, campaign_id=3, loaded_at="2018-03-13"),
        fact(SECOND, 5, 5, 0, customer_id=4, campaign_id=9, loaded_at="2018-03-13"),
    ],
    "customers": [
        customer(1, customer_name="One", industry="retail"),
        customer(2, parent_customer_id=1, industry="travel"),
        customer(3, parent_customer_id=2),
        customer(4, None),
    ],
    "campaigns": [
        {
            "campaign_id": 1,
            "channel": "video",
            "start_date": "2018-03-04",
            "end_date": "2018-03-07",
        },
        {"campaign_id": 2, "channel": "audio", "renews_campaign_id": 1},
        {"campaign_id": 3, "start_date": "2018-09-22"},
    ],
    "segment_changes": [
        {
            "change_id": change_id,
            "customer_id": 1,
            "segment": segment,
            "effective_date": day,
            "recorded_at": day,
        }
        for change_id, segment, day in [
            (1, B, "2018-03-10"),
            (2, B, "2018-04-01"),
            (3, None, "2018-05-01"),
        ]
    ],
    "feed": [
        {
            "message_id": message_id,
            "received_at": SECOND,
            "payload": MESSAGE_TEMPLATE.format(message_id, revenue),
        }
        for message_id, revenue in [(1, 100), (1, 100), (2, 7)]
    ],
}
SERIES = {
    "facts": [
        *(
            fact(f"2018-09-{10 + 7 * week}", 100 * (1 + week), customer_id=1)
            for week in range(2)
        ),
        *(
            fact(f"2018-09-{10 + 7 * week}", 10 * (1 + week), customer_id=2)
            for week in range(2)
        ),
        *(
            fact(date(2016, 2, day), net, customer_id=3)
            for day, net in enumerate([9, 11] * 7 + [17], start=1)
        ),
        *(
            fact(date(2017, 1, 1) + timedelta(weeks=week), 10, customer_id=4)
            for week in range(8)
        ),
    ],
    "customers": [customer(1), customer(2)],
}


def row_with_null_metrics(*keys: object, figures: int) -> tuple:
    return (*keys, *[None] * figures)


# Expected rows per job on SIX_FACTS. An optional leading SQL predicate filters the result before comparison.
SIX_FACTS_EXPECTED = {
    "fact_dim_join": [
        (2017, A, 2, 2, 150, 250, 0),
        (2018, A, 3, 2, 180, 210, 10),
        (2018, None, 1, 1, 5, 5, 0),
    ],
    "segment_ytd_filter": [(OLD, 2, 150), (FIRST, 1, 60), (SECOND, 2, 120)],
    "weekly_revenue_margin": [
        "year = 2018",
        row_with_null_metrics(2018, 0, "00_2018", figures=3),
        (2018, 9, "09_2018", 100, 60, 60),
        (2018, 10, "10_2018", 300, 120, 40),
    ],
    "week_zero_padding": [
        row_with_null_metrics(0, "00_2017", figures=3),
        (10, "10_2017", 400, 150, 38),
    ],
    "daily_avg_revenue": [
        "raw_week = 10",
        (2017, 10, "10_2017", OLD, 7, 57, 21),
        (2018, 10, "10_2018", SECOND, 7, 43, 17),
    ],
    "period_over_period": [
        "raw_week > 0",
        (2017, 10, "10_2017", 400, 150, None, None),
        (2018, 9, "09_2018", 100, 60, None, None),
        (2018, 10, "10_2018", 300, 120, 200, 100),
    ],
    "year_over_year_growth": [
        row_with_null_metrics(0, "00_2018", "00_2017", figures=3),
        (10, "10_2018", "10_2017", -25, 0, -20),
    ],
    "yoy_gross_growth": [
        (0, "00_2018", "00_2017", None),
        (10, "10_2018", "10_2017", -25),
    ],
    "yoy_net_growth": [(0, "00_2018", "00_2017", None), (10, "10_2018", "10_2017", 0)],
    "yoy_net_growth_pct": [
        (0, "00_2018", "00_2017", None),
        (10, "10_2018", "10_2017", -20),
    ],
    "this_year_block": [
        row_with_null_metrics(0, "00_2018", figures=9),
        row_with_null_metrics(9, "09_2018", 100, 14, 60, 9, 60, figures=4),
        (10, "10_2018", 300, 43, 120, 17, 40, 200, 100, -25, 0),
    ],
    "last_year_block": [
        row_with_null_metrics(0, "00_2017", figures=7),
        row_with_null_metrics(10, "10_2017", 400, 57, 150, 21, 38, figures=2),
    ],
    "revenue_concentration": [
        (1, A, 150, 1, 1, 150 / 185, "top"),
        (3, A, 30, 2, 2, 180 / 185, "middle"),
        (4, None, 5, 3, 1, 1.0, "tail"),
    ],
    "account_group_revenue": [
        (1, 1, 0, 3, 150, 180),
        (2, 1, 1, 2, 50, 30),
        (3, 1, 2, 1, 0, 30),
        (4, 4, 0, 1, 0, 5),
    ],
    "campaign_renewal_chains": [
        (1, 2, OLD, SECOND, 300, 700, 300 / 7),
        (3, 1, SECOND, SECOND, 30, 100, 30.0),
    ],
    "customer_activity_spells": [
        "customer_id = 1",
        (1, 1, OLD, OLD, 1, 1, 100, None, "returned"),
        (1, 2, FIRST, SECOND, 2, 1, 150, 364, "lapsed"),
    ],
    "customer_trailing_revenue": [
        "customer_id = 1",
        (1, OLD, 100, 100, 100, 200, 50.0, 1),
        (1, FIRST, 60, 60, 60, 100, 60.0, 1),
        (1, SECOND, 90, 90, 150, 300, 50.0, 1),
    ],
    "customer_calendar_growth": [
        "customer_id = 1 AND (net > 0 OR net_previous > 0)",
        (1, date(2017, 3, 5), 100, None, None, None, None, 0),
        (1, date(2017, 3, 12), 0, 100, None, -100.0, None, 1),
        (1, date(2018, 3, 4), 60, 0, 100, None, -40.0, 0),
        (1, date(2018, 3, 11), 90, 60, 0, 50.0, None, 0),
    ],
    "cohort_retention": [
        "cohort = '2017-03-01' AND months_since IN (0, 12, 17, 18)",
        (date(2017, 3, 1), 0, 2, 2, 150, 1.0, 1.0),
        (date(2017, 3, 1), 12, 2, 1, 150, 0.5, 1.0),
        (date(2017, 3, 1), 17, 2, 0, 0, 0.0, 0.0),
    ],
    "ytd_running_comparison": [
        "date IN ('2018-03-05', '2018-03-06', '2018-09-23')",
        (A, FIRST, 60, 100, 1, 0, 0, 0, None),
        (A, date(2018, 3, 6), 60, 100, 1, 150, 400, 2, -60.0),
        (A, date(2018, 9, 23), 180, 400, 2, 150, 400, 2, 20.0),
    ],
    "like_for_like_growth": [
        (A, 9, 60, 150, -60.0, 1, 60, 100, -40.0),
        (A, 10, 120, 0, None, 0, 0, 0, None),
    ],
    "revenue_bridge": [
        (A, "grown", 1, 100, 150, 50, 100 / 3),
        (A, "lost", 1, 50, 0, -50, -100 / 3),
        (A, "new", 1, 0, 30, 30, 20.0),
    ],
    # The only retained customer's margin is unchanged, so the mix margin equals the current-year margin.
    "margin_mix_rate": [(A, 1, 37.5, 50.0, 50.0, 50.0, 45.0)],
    "weekly_top_decliners": [
        (A, 10, 1, 2, None, 50, 0, 50, 50 / 60),
        (A, 10, 2, 1, "One", 100, 90, 10, 10 / 60),
    ],
    "decline_drivers": [
        (1, None, None, None, "audio", 50, 0, 185 / 3),
        (2, None, "travel", None, None, 50, 0, 185 / 3),
        (3, None, "travel", None, "audio", 50, 0, 185 / 3),
        (4, A, None, None, "audio", 50, 0, 185 / 3),
        (5, A, "travel", None, None, 50, 0, 185 / 3),
        (6, A, "travel", None, "audio", 50, 0, 185 / 3),
        (7, A, None, None, None, 150, 180, 5.0),
    ],
    "revenue_rollup": [
        "NOT by_segment AND period = '2018'",
        (False, None, True, "video", "2018", 150, 300, 50.0, 1),
        (False, None, True, None, "2018", 35, 110, 3500 / 110, 2),
        (False, None, False, None, "2018", 185, 410, 18_500 / 410, 3),
    ],
    "weekly_margin_percentiles": [
        (A, 2017, 10, 2, 27.5, 37.5, 47.5, 25.0),
        (A, 2018, 9, 1, 60.0, 60.0, 60.0, 60.0),
        (A, 2018, 10, 2, 31.5, 37.5, 43.5, 45.0),
    ],
    "input_quality_audit": [
        "failed_rows > 0 OR check_name = 'null_date'",
        ("null_date", 0, 0, 6),
        ("null_segment", 1, 5, 6),
        ("null_amount", 1, 90, 6),
        ("outside_booking", 3, 220, 6),
    ],
    "gross_formula_comparison": [
        (A, 2017, 10, 400, 400, 400, -100, 0),
        (A, 2018, 9, 100, 100, 100, 20, 0),
        (A, 2018, 10, 300, 100, 300, -60, 1),
    ],
    "report_restatement": [
        (A, 9, 60, 100, 60, 100, 0, 0, 0.0),
        (A, 10, 30, 100, 120, 300, 1, 1, 300.0),
    ],
    "load_completeness": [
        "lag_days IN (0, 7, 8)",
        (A, 0, 0, 0, 0.0, 0.0, 0),
        (A, 7, 4, 240, 0.8, 240 / 330, 2),
        (A, 8, 5, 330, 1.0, 1.0, 3),
    ],
    "campaign_missing_days": [
        (1, date(2018, 3, 4), date(2018, 3, 4), 1, "late_start"),
        (1, date(2018, 3, 6), date(2018, 3, 7), 2, "stopped"),
        (3, date(2018, 9, 22), date(2018, 9, 23), 2, "never_reported"),
    ],
    "feed_reconciliation": [(SECOND, 1, 1, 2, 107, 125, 52, -14.4)],
    "segment_history": [
        (1, 1, B, date(2018, 3, 10), date(2018, 5, 1), 1),
        (1, 2, None, date(2018, 5, 1), None, 3),
    ],
    "point_in_time_segment_revenue": [
        (A, 2017, 10, 2, 150, 400, 0),
        (A, 2018, 9, 1, 60, 100, 0),
        (A, 2018, 10, 1, 30, 100, 0),
        (B, 2018, 10, 1, 90, 200, 90),
    ],
}
SERIES_EXPECTED = {
    "customer_smoothed_revenue": ["customer_id = 1", (1, 2, 130.0, 3.0, 132.7, 100.0)],
    "seasonal_week_index": [
        (A, date(2018, 9, 9), 2, 110, 2 / 3),
        (A, date(2018, 9, 16), 2, 220, 4 / 3),
    ],
    "customer_revenue_outliers": [(3, date(2016, 2, 15), 17, 14, 10.0, 1.0, 7.0)],
    "customer_trend_break": [(4, date(2017, 2, 26), 10.0, 0.0, 1.0)],
}


@pytest.mark.parametrize("name", SIX_FACTS_EXPECTED | SERIES_EXPECTED)
def test_job_returns_expected_rows(spark, tmp_path, name):
    result_df = JOBS_BY_NAME[name](
        spark,
        write_warehouse(tmp_path, **(SERIES if name in SERIES_EXPECTED else SIX_FACTS)),
    )
    expected = (SIX_FACTS_EXPECTED | SERIES_EXPECTED)[name]
    if isinstance(expected[0], str):
        result_df = result_df.filter(expected[0])
        expected = expected[1:]
    assert_same_rows(result_df.collect(), expected)


def test_trend_break_picks_earliest_tied_split_and_keeps_cent_precision_on_large_totals(
    spark,
):
    # With 8 units per week for 9 weeks, then 3 per week for 36, the splits after weeks 9 and 45 score equally.
    weeks_df = spark.range(45).selectExpr("id", "explode(array(1, 2)) AS customer_id")
    exploded_df = weeks_df.selectExpr(
        "*", "explode(sequence(0, 300 * if(id < 9, 8, 3))) AS number"
    )
    revenue_expr = "if(number > 0, 9999999999.99, if(customer_id = 2 AND id = 20, 0.01, 0)) AS revenue"
    facts_df = exploded_df.selectExpr(
        "customer_id", "DATE'2017-01-01' + int(7 * id) AS date", revenue_expr
    )
    breaks_df = customer_trend_break(spark, {FACTS.name: facts_df}).select(
        "customer_id", "break_date"
    )
    assert_same_rows(
        breaks_df.collect(), [(1, date(2017, 3, 5)), (2, date(2017, 11, 12))]
    )
