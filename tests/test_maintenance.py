"""Check that table maintenance jobs are idempotent and resumable."""

from datetime import date, datetime
from pathlib import Path

import pytest

from tests.comparison import assert_matches_sql, assert_same_rows
from tests.warehouse import (
    append_parquet_file,
    correction,
    customer,
    fact,
    write_warehouse,
)
from weekledger import AsOf
from weekledger.plans.maintenance.facts import (
    fact_corrections_merge,
    fact_latest_load,
    fact_validate_publish,
)
from weekledger.plans.maintenance.segments import customer_dimension_upsert
from weekledger.plans.maintenance.totals import (
    merge_new_loads,
    report_from_weekly_totals,
    weekly_totals_incremental,
    get_weekly_totals_table,
)
from weekledger.plans.reports.business import weekly_business_report
from weekledger.sinks.tables import StoredTable, read_table
from weekledger.sources.tables import CORRECTIONS, CUSTOMERS, FACTS
from weekledger.sql_text import load_sql


def test_validation_writes_each_fact_once_to_week_partition_or_quarantine(
    spark, tmp_path
):
    facts = [
        fact("2018-01-07"),
        fact("2018-01-07"),
        fact(None),
        fact("2018-09-25"),
        fact("2018-01-07", customer_id=2),
    ]
    source = write_warehouse(tmp_path / "in", facts=facts, customers=[customer()])
    for _ in range(2):
        fact_validate_publish(spark, source, tmp_path / "out")
    (data_dir,) = StoredTable(spark, f"{tmp_path}/out/validated_facts").folders()
    assert spark.read.parquet(f"{data_dir}/year=2018/raw_week=1").count() == 2
    assert read_table(spark, f"{tmp_path}/out/validated_facts").count() == 2
    statuses_df = read_table(spark, f"{tmp_path}/out/quarantine/invalid_facts").select(
        "status"
    )
    assert_same_rows(
        statuses_df.collect(), [("no_date",), ("bad_date",), ("unknown_customer",)]
    )


def test_latest_load_deduplication_is_idempotent(spark, awkward_tables, tmp_path):
    first_pass_df = fact_latest_load(spark, awkward_tables, tmp_path)
    second_pass_df = fact_latest_load(spark, {FACTS.name: first_pass_df})
    assert_same_rows(
        second_pass_df.select(*FACTS.types).collect(),
        first_pass_df.select(*FACTS.types).collect(),
    )
    quarantined_count = read_table(
        spark, f"{tmp_path}/quarantine/keyless_facts"
    ).count()
    assert (
        quarantined_count + first_pass_df.selectExpr("sum(versions)").first()[0]
        == FACTS.read(spark, awkward_tables).count()
    )


def test_incremental_merge_rewrites_only_affected_partitions(spark, tmp_path):
    facts = [
        fact("2016-01-01", 1),
        fact("2018-01-01", 2),
        fact("2018-01-01", 2),
        fact("2018-01-02", 3),
    ]
    corrections = [
        correction(1, "2018-02-01", fact("2018-01-01", 20)),
        correction(2, "2018-02-01", facts[3], "remove"),
    ]
    source = write_warehouse(tmp_path / "in", facts=facts, corrections=corrections)
    output = tmp_path / "out"

    def merge_and_get_revenues() -> list[int]:
        return sorted(
            row.revenue
            for row in fact_corrections_merge(spark, source, output).collect()
        )

    assert merge_and_get_revenues() == merge_and_get_revenues() == [1, 3, 20]
    late_corrections = [
        correction(3, "2018-01-15", fact("2018-01-01", 99)),
        correction(4, "2018-03-01", facts[3], "delete"),
    ]
    append_parquet_file(source, CORRECTIONS, late_corrections)
    assert merge_and_get_revenues() == [1, 20]
    versions = [
        Path(data_dir).parent.name[:8]
        for data_dir in StoredTable(spark, f"{output}/merged_facts").folders()
    ]
    assert sorted(map(int, versions)) == [1, 2]
    (quarantined_row,) = read_table(spark, f"{output}/quarantine/corrections").collect()
    assert (quarantined_row.change_id, quarantined_row.fault) == (
        2,
        "unknown_change_type",
    )


def test_weekly_totals_are_independent_of_batch_boundaries_and_reruns(
    spark, awkward_tables, tmp_path
):
    for _ in range(2):
        merge_new_loads(
            get_weekly_totals_table(spark, str(tmp_path)),
            FACTS.read(spark, awkward_tables),
            datetime(2017, 1, 2),
        )
    totals_df = weekly_totals_incremental(
        spark, awkward_tables, tmp_path, batch_ends=[datetime(2018, 3, 5, 6)]
    )
    assert_matches_sql(totals_df, load_sql(weekly_totals_incremental), awkward_tables)


def test_report_from_totals_does_not_require_previous_loads(spark, tmp_path):
    old_load = [
        fact("2018-03-04", 10, loaded_at="2018-03-05"),
        fact("2017-03-05", 5, loaded_at="2018-03-05"),
    ]
    new_load = [fact("2018-03-05", 1), fact("2018-09-23", 7), fact("2018-09-24", 999)]
    for name, facts in {"old": old_load, "new": new_load}.items():
        source = write_warehouse(tmp_path / name, facts=facts, customers=[customer()])
        report_df = report_from_weekly_totals(spark, source, tmp_path / "out")
    assert [(row.raw_week, row.net_revenue) for row in report_df.collect()] == [
        (0, None),
        (9, 11),
        (38, 7),
    ]


@pytest.mark.parametrize(
    "run_date", [date(2016, 3, 1), date(2017, 3, 2), date(2018, 1, 1), date(2018, 1, 3)]
)
def test_report_from_totals_matches_report_from_facts_at_calendar_boundaries(
    spark, awkward_tables, run_date
):
    actual_df = report_from_weekly_totals(spark, awkward_tables, as_of=AsOf(run_date))
    expected_df = weekly_business_report(spark, awkward_tables, as_of=AsOf(run_date))
    assert actual_df.collect() == expected_df.collect()


def test_customer_dimension_upsert_is_idempotent(spark, awkward_tables, tmp_path):
    first_run, second_run = (
        customer_dimension_upsert(spark, awkward_tables, tmp_path).collect()
        for _ in range(2)
    )
    assert {row.outcome for row in first_run} == {"inserted", "updated", "unchanged"}
    assert {row.outcome for row in second_run} == {"unchanged"}
    assert {row.customer_id: row.segment for row in second_run} == {
        row.customer_id: row.segment for row in first_run
    }


def test_report_on_validated_facts_excludes_quarantined_rows(spark, tmp_path):
    facts = [fact("2018-03-05", 10), fact("2018-03-05", 1000, loaded_at="2018-03-01")]
    source = write_warehouse(tmp_path / "in", facts=facts, customers=[customer()])
    fact_validate_publish(spark, source, tmp_path / "out")
    validated_source = {
        FACTS.name: f"{tmp_path}/out/validated_facts",
        CUSTOMERS.name: f"{source}/{CUSTOMERS.name}",
    }
    assert [
        row.net_revenue
        for row in weekly_business_report(spark, validated_source).collect()
    ] == [None, 10]


@pytest.fixture
def stop_once(monkeypatch):
    """Return a helper that interrupts a job after its first update to the given table, then reruns it."""

    def interrupt_and_rerun(table_name: str, job):
        original_replace = StoredTable.replace

        def replace_and_interrupt(table, *args):
            original_replace(table, *args)
            if table.path.endswith(table_name):
                raise InterruptedError("stopped by the test")

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(StoredTable, "replace", replace_and_interrupt)
            job()
        return job()

    return interrupt_and_rerun


def test_totals_include_rest_of_partial_load_and_late_arriving_load(
    spark, tmp_path, stop_once
):
    partial_load = [fact("2018-03-05", 10, loaded_at="2018-03-10")]
    source = write_warehouse(
        tmp_path / "in", facts=partial_load, customers=[customer()]
    )
    output = tmp_path / "out"
    report_from_weekly_totals(spark, source, output)
    append_parquet_file(
        source,
        FACTS,
        [
            *partial_load,
            fact("2018-03-06", 2, loaded_at="2018-03-07"),
            fact("2017-03-06", 5),
        ],
    )

    totals_df = stop_once(
        "weekly_totals", lambda: weekly_totals_incremental(spark, source, output)
    )
    assert_matches_sql(totals_df, load_sql(weekly_totals_incremental), source)
    version = get_weekly_totals_table(spark, str(output)).version
    report = report_from_weekly_totals(spark, source, output).collect()
    assert (
        report == weekly_business_report(spark, source).collect()
        and report[1].net_revenue == 22
    )
    assert get_weekly_totals_table(spark, str(output)).version == version


def test_incremental_merge_adds_new_facts_unless_key_has_correction(
    spark, tmp_path, stop_once
):
    facts = [fact("2018-01-01", 1), fact("2018-01-02", 2), fact(None, 3)]
    corrections = [correction(1, "2018-09-24 05:00", fact("2018-01-01", 10))]
    source = write_warehouse(tmp_path / "in", facts=facts, corrections=corrections)
    output = tmp_path / "out"
    fact_corrections_merge(spark, source, output)
    append_parquet_file(
        source,
        FACTS,
        [*facts, fact("2018-01-01", 4, loaded_at="2018-10-01"), fact("2016-05-05", 5)],
    )

    merged_df = stop_once(
        "merged_facts", lambda: fact_corrections_merge(spark, source, output)
    )
    assert sorted(row.revenue for row in merged_df.collect()) == [2, 2, 3, 3, 5, 10]
    assert set(fact_corrections_merge(spark, source, output).inputFiles()) == set(
        merged_df.inputFiles()
    )


def test_incremental_upsert_applies_source_changes(spark, tmp_path):
    change = {
        "segment": "Logged",
        "effective_date": "2018-01-01",
        "recorded_at": "2018-01-01",
    }
    change_log = [
        {"change_id": customer_id, "customer_id": customer_id, **change}
        for customer_id in (1, 4)
    ]
    initial_source = write_warehouse(
        tmp_path / "before",
        customers=map(customer, (1, 2, 5)),
        segment_changes=change_log,
    )
    updated_customers = [
        customer(1),
        customer(2, "Moved"),
        customer(3),
        customer(4, customer_name="Now listed"),
    ]
    updated_source = write_warehouse(
        tmp_path / "after", customers=updated_customers, segment_changes=change_log[1:]
    )
    for source in (initial_source, updated_source):
        dimension_df = customer_dimension_upsert(spark, source, tmp_path / "out")
    rows = dimension_df.orderBy("customer_id").collect()
    assert [row.segment for row in rows] == [
        "Logged",
        "Moved",
        "Segment A",
        "Logged",
        "Segment A",
    ]
    assert rows[3].customer_name == "Now listed"
