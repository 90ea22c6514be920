"""The audit's task count scales with the fact table size, and its results do not depend on partitioning."""

import re

import pytest

from tests.comparison import assert_matches_sql
from tests.warehouse import append_parquet_file, customer, fact, write_warehouse
from weekledger.operators import joins
from weekledger.plans.quality.audit import input_quality_audit
from weekledger.sources.tables import FACTS
from weekledger.sql_text import load_sql


@pytest.mark.parametrize(("broadcast_limit", "sample"), [("10m", 0.0), (-1, 1.0)])
def test_facts_are_aggregated_by_key_in_partitions_of_bounded_size(
    spark, tmp_path, monkeypatch, configure, plans_run, broadcast_limit, sample
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 10)
    monkeypatch.setattr(joins, "HOT_KEY_SAMPLE", sample)
    campaign = {"campaign_id": 1, "start_date": "2018-01-02", "end_date": "2018-01-31"}
    source = write_warehouse(tmp_path, customers=[customer()], campaigns=[campaign])
    for file_index in range(3):
        duplicated_facts = [
            fact("2018-01-01"),
            fact("2018-01-02", -5, None),
            fact(None),
        ]
        unique_facts = [
            fact("2018-02-01", campaign_id=100 * file_index + i) for i in range(27)
        ]
        append_parquet_file(source, FACTS, duplicated_facts + unique_facts)

    reference_sql = load_sql(input_quality_audit)
    plans = plans_run(
        lambda: assert_matches_sql(
            input_quality_audit(spark, source), reference_sql, source
        )
    )
    (plan,) = (plan for plan in plans if "repeated_key" in plan)
    plan_nodes = re.findall(
        r"HashAggregate\(keys=\[lot|Exchange .*",
        plan[plan.index("HashAggregate(keys=[lot") :],
    )
    assert plan_nodes[0] == plan_nodes[1] and re.match(
        r"Exchange hashpartitioning\(lot#\d+, 9\)", plan_nodes[2]
    )
