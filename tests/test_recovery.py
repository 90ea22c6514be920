"""Test that jobs using key salting or blockwise ranking stay correct after repeated loss of shuffle output."""

import pytest

from tests.comparison import assert_matches_sql
from weekledger.plans.customers.ranking import revenue_concentration
from weekledger.plans.growth.drilldown import weekly_margin_percentiles
from weekledger.plans.maintenance.facts import fact_corrections_merge
from weekledger.sql_text import load_sql
from weekledger.streaming.matching import stream_correction_match


@pytest.mark.parametrize(
    "job",
    [
        fact_corrections_merge,
        revenue_concentration,
        weekly_margin_percentiles,
        stream_correction_match,
    ],
)
def test_job_recovers_from_lost_shuffle_output(
    spark, awkward_tables, no_broadcasts, losses, job
):
    assert_matches_sql(job(spark, awkward_tables), load_sql(job), awkward_tables)
    assert len(losses) >= 2
