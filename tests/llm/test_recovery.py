"""Corpus jobs return the same rows despite repeated shuffle output loss and clean up their intermediate data."""

import re
from pathlib import Path

import pytest

from tests.comparison import assert_same_rows
from weekledger.llm import blocks, queries


@pytest.mark.parametrize(
    "job",
    [
        queries.token_file_index,
        queries.packing_plan,
        queries.language_model_scores,
        queries.near_duplicates,
    ],
)
def test_recovers_from_lost_shuffle_output(spark, small_tables, request, job):
    expected = job(spark, small_tables).collect()
    shuffle_losses = request.getfixturevalue("losses")
    assert_same_rows(job(spark, small_tables).collect(), expected)
    assert shuffle_losses


def test_relayed_scores_match_direct_scores_despite_lost_shuffle_output(
    spark, small_tables, request, monkeypatch
):
    direct_scores = sorted(queries.language_model_scores(spark, small_tables).collect())
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 30_000)
    monkeypatch.setattr(blocks, "DIRECT_BLOCKS", 1)
    shuffle_losses = request.getfixturevalue("losses")
    relayed_scores = sorted(
        queries.language_model_scores(spark, small_tables).collect()
    )
    assert [tuple(row) for row in relayed_scores] == [
        pytest.approx(tuple(row), rel=1e-9) for row in direct_scores
    ]
    assert shuffle_losses


@pytest.mark.parametrize(
    "job", [queries.near_duplicates, queries.deduplicated_passages]
)
def test_partition_count_scales_with_blocks_without_changing_results(
    spark, small_tables, plans_run, monkeypatch, job
):
    expected = job(spark, small_tables).collect()
    actual = []
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 4096)
    plans = "\n".join(
        plans_run(lambda: actual.extend(job(spark, small_tables).collect()))
    )
    assert sorted(actual) == sorted(expected)
    partition_keys, partition_counts = zip(
        *re.findall(r"hashpartitioning\((block|sender|receiver)#\d+L, (\d+)\)", plans)
    )
    assert set(partition_keys) == {"block", "sender", "receiver"}
    assert min(map(int, partition_counts)) > int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )


def test_only_final_result_remains_in_checkpoint_dir(spark, small_tables):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.glob("*"))
    queries.benchmark_overlap(spark, small_tables)
    assert len(set(checkpoint_dir.glob("*")) - existing_paths) == 1


@pytest.mark.parametrize(
    ("job", "bulky"),
    [
        (queries.near_duplicates, "shared|across"),
        (queries.deduplicated_passages, "source_text"),
    ],
)
def test_data_larger_in_memory_than_on_disk_is_not_broadcast(
    spark, small_tables, plans_run, configure, job, bulky
):
    configure("spark.sql.ui.explainMode", "formatted")
    plans = "\n".join(plans_run(lambda: job(spark, small_tables)))
    broadcast_inputs = "\n".join(re.findall(r"\) BroadcastExchange\n(.*)", plans))
    assert (
        broadcast_inputs
        and re.search(bulky, plans)
        and not re.search(bulky, broadcast_inputs)
    )


def test_secret_scan_uses_no_python_udfs(spark, small_tables, plans_run):
    plans = "\n".join(
        plans_run(lambda: queries.credential_findings(spark, small_tables).collect())
    )
    assert "LeftSemi" in plans and not any(
        operator in plans for operator in ("Python", "Arrow", "Pandas", "NestedLoop")
    )
