"""Test that Spark SQL queries over the registered views match the job output."""

from datetime import date

from tests.comparison import assert_same_rows
from weekledger.plans.reports.sections import weekly_revenue_margin
from weekledger.sql_views import register_warehouse

WEEKLY_NET_SQL = """
    SELECT week(date), week_label(date), bigint(round(sum(revenue)))
    FROM fact_date_customer_campaign JOIN dim_customer USING (customer_id)
    WHERE segment = :segment AND date BETWEEN trunc(:cutoff, 'year') AND :cutoff
    GROUP BY ALL
"""


def test_parameterised_query_matches_weekly_report(spark, small_tables):
    session = spark.newSession()
    register_warehouse(session, small_tables)
    sql_df = session.sql(
        WEEKLY_NET_SQL, args={"segment": "Segment A", "cutoff": date(2018, 9, 23)}
    )
    job_df = (
        weekly_revenue_margin(spark, small_tables)
        .filter("year = 2018")
        .select("raw_week", "week", "net_revenue")
    )
    assert_same_rows(sql_df.collect(), job_df.collect())
