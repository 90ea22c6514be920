"""Streaming results do not depend on batch boundaries, arrival order, failures or restarts."""

import json
import re
import threading
from datetime import datetime
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward import generate_edge_case_rows
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.warehouse import (
    TABLES_BY_KEYWORD,
    append_parquet_file,
    correction,
    customer,
    fact,
    write_warehouse,
)
from weekledger.operators import joins
from weekledger.sinks.tables import StoredTable, read_table
from weekledger.sources.feed import parse_messages
from weekledger.sources.tables import CORRECTIONS, FACTS, FEED
from weekledger.sql_text import load_sql
from weekledger.streaming.batches import Pace, is_batch_pending
from weekledger.streaming.budgets import stream_budget_alerts
from weekledger.streaming.matching import stream_correction_match
from weekledger.streaming.monitor import stream_load_monitor
from weekledger.streaming.provisional import stream_feed_to_facts
from weekledger.streaming.weekly import (
    stream_corrected_weekly_totals,
    stream_weekly_report,
)

STREAM_INPUTS = {
    stream_weekly_report: ["facts"],
    stream_corrected_weekly_totals: ["corrections"],
    stream_feed_to_facts: ["feed"],
    stream_load_monitor: ["facts"],
    stream_budget_alerts: ["facts"],
    stream_correction_match: ["facts", "corrections"],
}


@pytest.mark.parametrize("job", STREAM_INPUTS)
def test_shuffled_batches_match_sql_after_failure_on_each_table(
    spark, tmp_path, monkeypatch, configure, job
):
    configure("spark.weekledger.partitionDays", 364)
    source = str(tmp_path / "in")
    output = str(tmp_path / "out")
    for keyword, rows in generate_edge_case_rows().items():
        Random(1).shuffle(rows)
        num_files = 3 if keyword in STREAM_INPUTS[job] else 1
        for file_index in range(num_files):
            append_parquet_file(
                source, TABLES_BY_KEYWORD[keyword], rows[file_index::num_files]
            )

    original_replace = StoredTable.replace
    interrupted_paths = set()

    def replace_and_fail_once(table, partitions, rows, progress=None):
        original_replace(table, partitions, rows, progress)
        if progress == 1 and table.path not in interrupted_paths:
            interrupted_paths.add(table.path)
            raise InterruptedError("stopped by the test")

    monkeypatch.setattr(StoredTable, "replace", replace_and_fail_once)
    result_df = None
    while result_df is None:
        try:
            result_df = job(spark, source, output, pace=Pace(files_per_batch=1))
        except StreamingQueryException as error:
            assert "stopped by the test" in str(error)

    assert interrupted_paths
    assert_matches_sql(result_df, load_sql(job), source)
    if job is stream_feed_to_facts:
        invalid_df = (
            parse_messages(FEED.read(spark, source))
            .filter("reason IS NOT NULL")
            .select(*FEED.types, "reason")
        )
        assert_same_rows(
            read_table(spark, f"{output}/quarantine/messages").collect(),
            invalid_df.collect(),
        )


def test_budget_alert_fires_once_and_includes_entire_load(spark, tmp_path):
    partial_load = [fact("2018-01-01", 100, 10, loaded_at="2018-01-02")]
    source = write_warehouse(
        tmp_path / "in",
        facts=partial_load,
        campaigns=[{"campaign_id": 1, "budget": 100}],
    )

    def collect_alerts() -> list[tuple]:
        rows = stream_budget_alerts(spark, source, tmp_path / "out").collect()
        return sorted(
            (row.threshold_pct, row.reached_at.month, row.spend) for row in rows
        )

    assert collect_alerts() == [(80, 1, 110), (100, 1, 110)]
    append_parquet_file(
        source, FACTS, [fact("2018-01-01", -20, 0, loaded_at="2018-01-02")]
    )
    assert collect_alerts() == [(80, 1, 90)]
    append_parquet_file(
        source,
        FACTS,
        [
            fact(None, -50, 0, loaded_at="2018-06-01"),
            fact(None, 60, 0, loaded_at="2018-07-01"),
        ],
    )
    assert collect_alerts() == [(80, 1, 90), (100, 7, 100)]


def test_budget_alerts_scale_shuffle_partitions_with_batch_size(
    spark, tmp_path, monkeypatch, plans_run
):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 10)
    facts = [
        fact(None, campaign_id=n % 5, loaded_at=f"2018-{n % 9 + 1:02d}-01")
        for n in range(45)
    ]
    campaigns = [{"campaign_id": n, "budget": 100 + 90 * n} for n in range(5)]
    source = write_warehouse(tmp_path, facts=facts, campaigns=campaigns)
    append_parquet_file(source, FACTS, facts)
    statement = load_sql(stream_budget_alerts)
    plans = "\n".join(
        plans_run(
            lambda: assert_matches_sql(
                stream_budget_alerts(spark, source), statement, source
            )
        )
    )
    shuffles = re.findall(r"Exchange \w+\(.*\b(loaded_at|block)#.*, (\d+)\)", plans)
    assert set(shuffles) == {("loaded_at", "9"), ("block", "9")}


def test_correction_matches_late_arriving_facts(spark, tmp_path):
    source = write_warehouse(
        tmp_path / "in",
        corrections=[correction(1, "2018-03-31", fact("2018-01-01", 5))],
    )
    output = tmp_path / "out"
    assert_same_rows(
        stream_correction_match(spark, source, output).collect(),
        [(1, 0, None, None, 5)],
    )
    load_times = [
        "2018-02-28 23:59:59",
        "2018-03-01",
        "2018-03-31",
        "2018-03-31 00:00:01",
    ]
    append_parquet_file(
        source,
        FACTS,
        [
            fact("2018-01-01", 10**power, loaded_at=ts)
            for power, ts in enumerate(load_times)
        ],
    )
    assert_same_rows(
        stream_correction_match(spark, source, output).collect(),
        [(1, 2, datetime(2018, 3, 31), 110, 5)],
    )


def test_stale_correction_does_not_restore_deleted_week(spark, tmp_path):
    deletion = correction(2, "2018-03-01", fact("2018-01-01"), "delete")
    facts = [fact("2018-01-01"), fact("2018-01-07")]
    source = write_warehouse(
        tmp_path / "in", facts=facts, customers=[customer()], corrections=[deletion]
    )
    stream_corrected_weekly_totals(spark, source, tmp_path / "out")
    append_parquet_file(
        source, CORRECTIONS, [correction(3, "2018-02-01", fact("2018-01-01", 99))]
    )
    totals_df = stream_corrected_weekly_totals(spark, source, tmp_path / "out")
    assert_same_rows(totals_df.collect(), [("Segment A", 2018, 1, 1, 10, 30)])


def test_processing_time_trigger_picks_up_new_files(spark, tmp_path, monkeypatch):
    source = write_warehouse(
        tmp_path / "in", facts=[fact("2018-01-01", 1)], customers=[customer()]
    )
    original_replace = StoredTable.replace

    def replace_then_append_or_stop(table, partitions, rows, progress=None):
        original_replace(table, partitions, rows, progress)
        if progress == 0:
            append_parquet_file(source, FACTS, [fact("2018-01-02", 2)])
        else:
            threading.Thread(target=spark.streams.active[0].stop).start()

    monkeypatch.setattr(StoredTable, "replace", replace_then_append_or_stop)
    report_df = stream_weekly_report(spark, source, pace=Pace(every="1 second"))
    assert [row.net_revenue for row in report_df.collect()] == [3]


def test_rejects_table_ahead_of_checkpoint(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), "id bigint")
    table.append(spark.range(1), progress=5)
    assert not is_batch_pending(table, 5) and is_batch_pending(table, 6)
    with pytest.raises(RuntimeError, match="ahead"):
        is_batch_pending(table, 0)


def make_rows_for_day(day: str, record_id: int) -> dict[str, list[dict]]:
    """Build one campaign with a fact, a correction and a feed message for the given day."""
    row = fact(
        day,
        100,
        campaign_id=10_000 * int(day[5:7]),
        loaded_at=f"{day} 0{record_id % 10}:00",
    )
    payload = json.dumps(
        {name: row[name] for name in ("date", "customer_id", "campaign_id")}
    )
    return {
        "facts": [row],
        "corrections": [
            correction(
                record_id, f"{day} 12:00", row | {"customer_id": 1 + record_id // 9}
            )
        ],
        "feed": [{"message_id": record_id, "received_at": day, "payload": payload}],
        "campaigns": [{"campaign_id": row["campaign_id"], "budget": 140}],
    }


@pytest.mark.parametrize(
    "job",
    [
        stream_corrected_weekly_totals,
        stream_feed_to_facts,
        stream_budget_alerts,
        stream_correction_match,
    ],
)
def test_small_batch_does_not_read_or_rewrite_unaffected_partitions(
    spark, tmp_path, plans_run, job
):
    days = [
        make_rows_for_day(day, record_id)
        for record_id, day in enumerate(["2017-01-10", "2017-05-10", "2018-09-10"])
    ]
    tables = {
        keyword: [row for day in days for row in day[keyword]] for keyword in days[0]
    }
    source = write_warehouse(tmp_path / "in", customers=[customer()], **tables)
    output = tmp_path / "out"
    job(spark, source, output)
    table_paths = [
        str(versions_dir.parent) for versions_dir in output.rglob("_versions")
    ]
    folders_before = {
        path: folders
        for path in table_paths
        if len(folders := StoredTable(spark, path).folders()) == 3
    }
    for keyword in STREAM_INPUTS[job]:
        append_parquet_file(
            source,
            TABLES_BY_KEYWORD[keyword],
            make_rows_for_day("2018-09-10", 9)[keyword],
        )

    plans = "\n".join(plans_run(lambda: job(spark, source, output)))
    assert len(folders_before) == {
        stream_corrected_weekly_totals: 1,
        stream_budget_alerts: 3,
    }.get(job, 2)
    for path, folders in folders_before.items():
        assert (
            sum(bool(re.search(rf"{re.escape(folder)}\b", plans)) for folder in folders)
            == 1
        )
        assert len(set(folders) & set(StoredTable(spark, path).folders())) >= 2
    assert_matches_sql(job(spark, source, output), load_sql(job), source)


def test_sparse_corrections_push_down_exact_date_filter(spark, tmp_path, plans_run):
    facts = [fact(day) for day in ("2017-01-10", "2018-01-10", "2018-09-10")]
    corrections = [
        correction(1, "2018-10-01", facts[0]),
        correction(2, "2018-10-01", facts[2]),
    ]
    source = write_warehouse(
        tmp_path, facts=facts, customers=[customer()], corrections=corrections
    )
    plans = "\n".join(plans_run(lambda: stream_corrected_weekly_totals(spark, source)))
    assert re.search(
        rf"{FACTS.name}.*PushedFilters.*In\(date, \[2017-01-10,2018-09-10\]", plans
    )


def test_load_monitor_does_not_modify_caller_session_config(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        spark.conf, "set", lambda *setting: pytest.fail(f"changed {setting}")
    )
    source = write_warehouse(tmp_path / "in", facts=[fact("2018-01-01")])
    assert stream_load_monitor(spark, source, tmp_path / "out").count() == 4
    assert len(list(tmp_path.glob("out/load_windows/_checkpoint/state/0/[0-9]*"))) == 2
