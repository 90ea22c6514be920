"""Check that the CLI exposes every job and forwards its options."""

from datetime import date

import pytest

from tests.warehouse import (
    append_parquet_file,
    correction,
    customer,
    fact,
    write_warehouse,
)
from weekledger.cli import build_parser, main
from weekledger.jobs import JOBS
from weekledger.sinks.tables import read_table
from weekledger.sources.tables import CORRECTIONS, FACTS

REPORT_ARGS = ["--segment", "Retail", "--run-date", "2020-03-01"]


@pytest.fixture
def folders(spark, tmp_path) -> list[str]:
    source = write_warehouse(
        tmp_path / "in",
        facts=[fact("2020-02-29", 42)],
        customers=[customer(1, "Retail")],
    )
    return ["--source", source, "--output", str(tmp_path / "out")]


def test_every_job_has_subcommand_with_help(capsys):
    parser = build_parser()
    assert "weekly-business-report" in parser.format_help()
    for job in JOBS:
        command = job.__name__.replace("_", "-")
        assert (
            parser.parse_args([command, "--source", "in", "--output", "out"]).job is job
        )
        with pytest.raises(SystemExit):
            parser.parse_args([command, "--help"])
        assert "--source" in capsys.readouterr().out


def test_cutoffs_are_parsed_as_dates():
    command = "daily-report-backfill --source in --output out --first-cutoff 2018-02-01 --last-cutoff 2018-02-03"
    args = build_parser().parse_args(command.split())
    assert (args.first_cutoff, args.last_cutoff) == (date(2018, 2, 1), date(2018, 2, 3))


def test_report_uses_segment_and_run_date_options(folders, tmp_path):
    assert main(["weekly-business-report", *folders, *REPORT_ARGS]) == 0
    assert (
        "8,08_2020,62,62,42,42,68,"
        in (tmp_path / "out/report_2020-02-29.csv").read_text()
    )


def test_table_option_overrides_input_with_upstream_output(folders, tmp_path):
    append_parquet_file(
        tmp_path / "in",
        CORRECTIONS,
        [correction(1, "2020-03-01", fact("2020-02-29", 80))],
    )
    assert main(["fact-corrections-merge", *folders]) == 0
    table_override = f"{FACTS.name}={tmp_path}/out/merged_facts"
    assert (
        main(
            [
                "weekly-business-report",
                *folders,
                "--table",
                table_override,
                *REPORT_ARGS,
            ]
        )
        == 0
    )
    assert (
        "8,08_2020,100,100,80,80,80,"
        in (tmp_path / "out/report_2020-02-29.csv").read_text()
    )


def test_analysis_result_is_written_under_job_name(spark, folders, tmp_path, capsys):
    assert main(["week-of-year", *folders]) == 0
    assert "08_2020" in capsys.readouterr().out
    assert read_table(spark, f"{tmp_path}/out/week_of_year").first().row_count == 1


def test_missing_table_exits_with_error_message(spark, tmp_path, capsys):
    assert (
        main(["week-of-year", "--source", str(tmp_path), "--output", str(tmp_path)])
        == 1
    )
    assert "there is no table at" in capsys.readouterr().err
