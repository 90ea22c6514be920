"""Test the physical plan properties that jobs need to scale to large inputs."""

import re

import pytest

from tests.comparison import assert_same_rows
from tests.warehouse import customer, fact, write_warehouse
from weekledger.plans.customers.ranking import revenue_concentration
from weekledger.plans.estimates.sketches import approx_active_customers
from weekledger.plans.growth import seasonality
from weekledger.plans.growth.explanations import weekly_top_decliners
from weekledger.plans.ingest.backup import dump_load_facts, report_from_sql_dump
from weekledger.plans.maintenance.facts import (
    fact_corrections_merge,
    fact_validate_publish,
)
from weekledger.plans.models.amounts import fact_anomaly_scores
from weekledger.plans.reports.sections import this_year_block
from weekledger.sources.tables import CUSTOMERS, FACTS


@pytest.fixture
def plan_of(capsys, configure):
    configure("spark.sql.maxMetadataStringLength", 2000)

    def get_physical_plan(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


def test_report_scans_facts_once_with_column_pruning_and_predicate_pushdown(
    spark, small_tables, plan_of
):
    plan = plan_of(this_year_block(spark, small_tables))
    (scan,) = (
        line for line in plan.splitlines() if "FileScan" in line and FACTS.name in line
    )
    pushdown = scan.partition("PushedFilters")[2]
    assert all(
        bound in pushdown
        for bound in ("2017-01-01", "2017-09-23", "2018-01-01", "2018-09-23")
    )
    assert "campaign_id" not in pushdown and "loaded_at" not in pushdown
    assert "EqualTo(segment,Segment A)" in plan
    assert re.findall(r"\w+Join", plan) == ["BroadcastHashJoin"]


def test_large_dimension_joins_preaggregated_facts_without_broadcast(
    spark, small_tables, plan_of, no_broadcasts
):
    plan = plan_of(this_year_block(spark, small_tables))
    assert "Broadcast" not in plan
    assert re.search(
        r"HashAggregate\(keys=\[customer_id.*partial_sum", plan.partition("Join")[2]
    )


def test_top_decliners_uses_partial_window_group_limit(spark, small_tables, plan_of):
    assert re.search(
        r"WindowGroupLimit.*10, Partial",
        plan_of(weekly_top_decliners(spark, small_tables)),
    )


def test_customer_ranking_avoids_global_sort(spark, small_tables, plan_of):
    sorts = re.findall(
        r"Sort \[(.*net#\d+ DESC.*)\]",
        plan_of(revenue_concentration(spark, small_tables)),
    )
    assert sorts and all("block" in keys for keys in sorts)


def test_tables_bucketed_by_customer_join_without_shuffle(
    spark, small_tables, plan_of, no_broadcasts
):
    source = {}
    for table in (FACTS, CUSTOMERS):
        table.read(spark, small_tables).write.bucketBy(4, "customer_id").saveAsTable(
            table.name
        )
        source[table.name] = spark.table(table.name)
    assert "hashpartitioning(customer_id" not in plan_of(this_year_block(spark, source))


def test_seasonal_model_join_fallback_matches_inlined_model(
    spark, awkward_tables, monkeypatch
):
    expected = seasonality.seasonal_week_index(
        spark, awkward_tables, iterations=2
    ).collect()
    monkeypatch.setattr(seasonality, "MAX_CONSTANT_BYTES", 0)
    assert_same_rows(
        seasonality.seasonal_week_index(spark, awkward_tables, iterations=2).collect(),
        expected,
    )


def test_reports_on_stored_facts_use_partition_pruning(spark, tmp_path, plan_of):
    facts = [
        fact(day) for day in ("2016-03-01", "2017-03-01", "2017-12-01", "2018-03-01")
    ]
    source = write_warehouse(tmp_path / "in", facts=facts, customers=[customer()])
    reports = {}
    for job, name in (
        (fact_validate_publish, "validated_facts"),
        (fact_corrections_merge, "merged_facts"),
    ):
        job(spark, source, tmp_path)
        tables = {
            FACTS.name: f"{tmp_path}/{name}",
            CUSTOMERS.name: f"{source}/{CUSTOMERS.name}",
        }
        reports[name] = this_year_block(spark, tables)
    assert re.search(
        r"PartitionFilters: \[[^\]]*201701[^\]]*201738[^\]]*201838",
        plan_of(reports["validated_facts"]),
    )
    assert (
        sum("merged_facts" in file for file in reports["merged_facts"].inputFiles())
        == 2
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", -1])
@pytest.mark.parametrize(
    ("job", "costly_steps"),
    [
        (fact_anomaly_scores, [r"AS score#"]),
        (dump_load_facts, [r"FileScan .*dump_lines"]),
        (
            report_from_sql_dump,
            [
                r"FileScan .*INSERT INTO `dim_customer",
                r"FileScan .*INSERT INTO `fact_date",
            ],
        ),
    ],
)
def test_costly_steps_run_once(
    spark, small_tables, configure, plans_run, broadcast_limit, job, costly_steps
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    plans = "\n".join(plans_run(lambda: job(spark, small_tables).collect()))
    assert [len(re.findall(pattern, plans)) for pattern in costly_steps] == [1] * len(
        costly_steps
    )


@pytest.mark.parametrize(
    ("limit", "shuffled_ids"), [("10m", set()), (-1, {"customer_id"})]
)
def test_campaign_sketches_are_built_before_shuffle(
    spark, small_tables, configure, plans_run, limit, shuffled_ids
):
    configure("spark.sql.autoBroadcastJoinThreshold", limit)
    plans = "\n".join(plans_run(lambda: approx_active_customers(spark, small_tables)))
    exchanges = re.findall(r"Exchange hash.*", plans)
    assert (
        exchanges
        and set(re.findall(r"customer_id|campaign_id", str(exchanges))) == shuffled_ids
    )
