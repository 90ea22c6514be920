"""Check job invariants that must hold for any input, using the edge-case tables."""

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, connect
from weekledger.jobs import JOBS
from weekledger.sources.tables import FACTS, SEGMENT_CHANGES

JOBS_BY_NAME = {job.__name__: job for job in JOBS}
COMPARED_FACTS_SQL = f"""(
    FROM {FACTS.name} JOIN dim_customer USING (customer_id)
    WHERE year(date) IN (2017, 2018) AND strftime(date, '%m-%d') <= '09-23'
)"""


def non_decreasing_sql(
    column: str, order_by: str, partition_by: str = "segment"
) -> str:
    return f"{column} >= lag({column}, 1, 0) OVER (PARTITION BY {partition_by} ORDER BY {order_by})"


# Maps each job to a SQL predicate that every row of its result ``r`` must satisfy.
INVARIANTS = {
    "revenue_concentration": f"{non_decreasing_sql('running_share', 'r.position', '1')} AND max(running_share) OVER () = 1",
    "cohort_retention": "months_since > 0 OR customer_retention = 1 AND net_retention = 1",
    "account_group_revenue": f"""
        sum(net_2017 + net_2018) FILTER (depth = 0) OVER () = (SELECT sum(revenue) FROM {COMPARED_FACTS_SQL})""",
    "campaign_renewal_chains": "sum(campaigns) OVER () = (SELECT count(*) FROM dim_campaign)",
    "ytd_running_comparison": f"{non_decreasing_sql('customers_ytd', 'date')} AND {non_decreasing_sql('customers_ytd_2017', 'date')}",
    "revenue_bridge": """
        round(sum(contribution_pct) OVER (PARTITION BY segment), 4) IS NOT DISTINCT FROM round(
            100 * sum(net_change) OVER (PARTITION BY segment) / nullif(sum(net_2017) OVER (PARTITION BY segment), 0), 4
        )""",
    "revenue_rollup": """
        sum(gross_revenue) OVER (PARTITION BY by_segment, by_channel, length(period))
        = max(gross_revenue) FILTER (NOT by_segment AND NOT by_channel AND period = 'all') OVER ()""",
    "gross_formula_comparison": """
        incomplete_rows > 0 OR gross_reported = gross_complete_rows AND gross_reported = gross_nulls_as_zero""",
    "load_completeness": f"{non_decreasing_sql('rows_known', 'lag_days')} AND {non_decreasing_sql('days_complete', 'lag_days')}",
    "segment_history": """
        valid_to IS NOT DISTINCT FROM lead(valid_from) OVER (PARTITION BY customer_id ORDER BY version)""",
    "point_in_time_segment_revenue": f"sum(row_count) OVER () <= (SELECT count(*) FROM {COMPARED_FACTS_SQL})",
    "week_of_year": "year(week_start) = r.year AND year(week_end) = r.year",
}


@pytest.mark.parametrize("name", INVARIANTS)
def test_all_rows_satisfy_job_invariant(spark, awkward_tables, name):
    with connect(awkward_tables) as connection:
        connection.register("r", JOBS_BY_NAME[name](spark, awkward_tables).toArrow())
        assert connection.sql(
            f"SELECT DISTINCT {INVARIANTS[name]} FROM r"
        ).fetchall() == [(True,)]


def test_trailing_revenue_ignores_future_facts(spark, awkward_tables):
    job = JOBS_BY_NAME["customer_trailing_revenue"]
    date_filter = "date < '2018-03-01'"
    filtered_source = {
        FACTS.name: FACTS.read(spark, awkward_tables).filter(date_filter)
    }
    assert_same_rows(
        job(spark, filtered_source).collect(),
        job(spark, awkward_tables).filter(date_filter).collect(),
    )


def test_segment_history_is_independent_of_input_order(spark, awkward_tables):
    reversed_source = {
        SEGMENT_CHANGES.name: SEGMENT_CHANGES.read(spark, awkward_tables).orderBy(
            F.desc("change_id")
        )
    }
    assert_same_rows(
        *(
            JOBS_BY_NAME["segment_history"](spark, source).collect()
            for source in (reversed_source, awkward_tables)
        )
    )
