"""Test that table updates are atomic and scratch directories use shared storage."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from weekledger.sinks import tables
from weekledger.sinks.tables import StoredTable, read_table, write_table
from weekledger.storage import materialize, scratch_scope, get_shared_folder


def make_dates_dataframe(spark, *days: str | None):
    values_sql = ", ".join("NULL" if day is None else f"'{day}'" for day in days)
    return spark.sql(f"SELECT explode(CAST(array({values_sql}) AS array<date>)) AS day")


def collect_dates(df) -> list[str]:
    return sorted(str(day) for (day,) in df.collect())


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path), "day date", dated_by="day", days=7)


def test_update_rewrites_only_affected_partitions(spark, table):
    table.append(make_dates_dataframe(spark, "2018-01-01", "2018-06-01", None))
    folders_before = set(table.folders())
    snapshot_df = table.read()
    update_df = make_dates_dataframe(spark, "2018-06-02")
    table.replace(table.partitions_of(update_df), update_df, progress={"step": 2})

    assert collect_dates(read_table(spark, table.path)) == [
        "2018-01-01",
        "2018-06-02",
        "None",
    ]
    assert collect_dates(snapshot_df) == ["2018-01-01", "2018-06-01", "None"]
    assert (
        table.unused_folders() == list(folders_before - set(table.folders()))
        and len(table.unused_folders()) == 1
    )
    assert StoredTable(spark, table.path).progress == {"step": 2}
    assert collect_dates(table.read(table.partitions_between(date(2018, 6, 2)))) == [
        "2018-06-02"
    ]
    assert collect_dates(
        table.read(table.partitions_between(date.min, date(2018, 1, 1)))
    ) == ["2018-01-01"]


def test_failed_update_preserves_previous_version(spark, table):
    table.append(make_dates_dataframe(spark, "2018-01-01"))
    with pytest.raises(PySparkException):
        table.overwrite(
            spark.range(9).selectExpr(
                "if(id < 8, DATE'2018-02-02', raise_error('stop')) AS day"
            )
        )
    assert collect_dates(read_table(spark, table.path)) == ["2018-01-01"]


def test_unused_folders_excludes_in_progress_writes(spark, tmp_path):
    unused = []
    table = StoredTable(
        spark,
        str(tmp_path),
        "day date",
        check=lambda _: unused.append(table.unused_folders()),
    )
    table.overwrite(make_dates_dataframe(spark, "2018-01-01"))
    assert unused == [[]]


def test_concurrent_writer_is_rejected(spark, table):
    stale_writer = StoredTable(spark, table.path, "day date")
    table.append(make_dates_dataframe(spark, "2018-01-01"))
    with pytest.raises(RuntimeError, match="another writer"):
        stale_writer.append(make_dates_dataframe(spark, "2018-01-02"))


def test_repeated_appends_trigger_compaction(spark, table, monkeypatch):
    monkeypatch.setattr(tables, "MAX_FOLDERS", 2)
    for _ in range(5):
        table.append(make_dates_dataframe(spark, "2018-01-01"))
    assert len(table.folders()) <= 2 and read_table(spark, table.path).count() == 5


def test_write_table_preserves_existing_files(spark, tmp_path):
    write_table(make_dates_dataframe(spark, "2018-01-01"), str(tmp_path), "days")
    (tmp_path / "days/notes.txt").write_text("someone else's")
    paths_before = set(tmp_path.rglob("*"))
    assert collect_dates(
        write_table(make_dates_dataframe(spark, "2018-01-02"), str(tmp_path), "days")
    ) == ["2018-01-02"]
    assert paths_before < set(tmp_path.rglob("*"))


def test_materialize_writes_to_session_checkpoint_dir(spark):
    (file,) = materialize(make_dates_dataframe(spark, "2018-01-01")).inputFiles()
    assert file.startswith(Path(spark.conf.get("spark.checkpoint.dir")).as_uri())


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    outer_df = materialize(make_dates_dataframe(spark, "2018-01-01"))
    with scratch_scope(spark):
        (file,) = materialize(outer_df).inputFiles()
    assert not Path(file.removeprefix("file://")).exists() and outer_df.count() == 1


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
