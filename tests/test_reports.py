"""Test report business rules against hand-calculated examples, and the output files of the report jobs."""

import csv
import json
from datetime import date
from pathlib import Path

import pytest

from tests.comparison import assert_same_rows
from tests.warehouse import append_parquet_file, customer, fact, write_warehouse
from weekledger import AsOf
from weekledger.plans.reports.backfill import daily_report_backfill
from weekledger.plans.reports.business import (
    all_segments_report,
    customer_weekly_report,
    weekly_business_report,
)
from weekledger.plans.reports.requests import requested_reports
from weekledger.sinks.tables import read_table
from weekledger.sources.tables import (
    CUSTOMERS,
    FACTS,
    REPORT_REQUESTS,
    MissingColumnsError,
)
from weekledger.storage import FileSystem

HEADER = """
    raw_week week gross_revenue daily_avg_gross_revenue net_revenue daily_avg_net_revenue margin_percentage
    gross_percentage_period_over_period_growth net_percentage_period_over_period_growth
    gross_percentage_year_over_year_growth net_percentage_year_over_year_growth
""".split()
HEADER += [f"{column}_2017" for column in HEADER[1:9]]

EXAMPLE_FACTS = [
    fact("2017-01-01", 100, 100, 0),
    fact("2017-01-15", 50, 50, 0),
    fact("2017-06-01", 999, 0, 0),
    fact("2017-09-17", 70, 70, 0),
    fact("2017-09-24", 999, 0, 0),
    fact("2018-01-02", 70, 140, 0),
    fact("2018-01-07", 150, None, 0),
    fact("2018-01-08", 150, 120, 0),
    fact("2018-01-21", "2.50", "-5.00", 0),
    fact("2018-01-28", 10, -10, 0),
    fact("2018-02-04", 0, 5, 0),
    fact("2018-02-11", 5, None, 0),
    fact("2018-09-18", 60, 60, 0),
    fact("2018-09-23", 40, 30, 0),
    fact("2018-09-24", 999, 0, 0),
    *(
        fact("2018-01-02", 999, 0, 0, customer_id=excluded_id)
        for excluded_id in (2, 3, 404, None)
    ),
    fact(None, 999, 0, 0),
]
EXAMPLE_CUSTOMERS = [
    customer(1),
    customer(2, "segment a"),
    customer(3, None),
    customer(4, "Segment A "),
]


def read_csv_rows(path: Path) -> list[list[str]]:
    with path.open(newline="") as file:
        return list(csv.reader(file))


def list_visible_files(folder: Path) -> list[str]:
    return sorted(
        entry.name for entry in folder.iterdir() if not entry.name.startswith(".")
    )


@pytest.fixture
def source(tmp_path):
    return write_warehouse(
        tmp_path / "in", facts=EXAMPLE_FACTS, customers=EXAMPLE_CUSTOMERS
    )


@pytest.fixture
def output(tmp_path):
    return tmp_path / "out"


@pytest.fixture(scope="module")
def weeks(spark, tmp_path_factory):
    folder = write_warehouse(
        tmp_path_factory.mktemp("worked"),
        facts=EXAMPLE_FACTS,
        customers=EXAMPLE_CUSTOMERS,
    )
    return {
        row.raw_week: row for row in weekly_business_report(spark, folder).collect()
    }


class TestFigures:
    def test_includes_only_current_year_weeks_with_segment_facts(self, weeks):
        assert list(weeks) == [0, 1, 3, 4, 5, 6, 37, 38]
        assert (
            weeks[0].net_revenue,
            weeks[38].net_revenue,
            weeks[38].net_revenue_2017,
        ) == (70, 40, 70)

    def test_metrics_for_typical_week(self, weeks):
        current_year = (1, "01_2018", 420, 60, 300, 43, 71, 100, 329, 110, 2)
        assert tuple(weeks[1]) == (
            *current_year,
            "01_2017",
            200,
            29,
            100,
            14,
            50,
            None,
            None,
        )

    def test_week_zero_metrics_are_null_when_year_starts_on_sunday(self, weeks):
        assert tuple(weeks[0])[9:] == (None, None, "00_2017", *[None] * 7)

    def test_growth_skips_missing_week_and_years_stay_aligned(self, weeks):
        assert (
            weeks[3].net_percentage_period_over_period_growth,
            weeks[3].net_revenue_2017,
        ) == (-99, 50)
        assert weeks[4].week_2017 is None

    def test_rounds_half_away_from_zero(self, weeks):
        assert (weeks[3].net_revenue, weeks[3].gross_revenue) == (3, -3)

    def test_division_by_zero_returns_null(self, weeks):
        assert weeks[4].margin_percentage is None
        assert weeks[5].gross_percentage_period_over_period_growth is None
        assert weeks[6].net_percentage_period_over_period_growth is None

    def test_gross_revenue_is_null_when_cost_is_null_all_week(self, weeks):
        assert (weeks[6].gross_revenue, weeks[6].net_revenue) == (None, 5)

    def test_daily_average_uses_fewer_than_seven_days_only_for_latest_weeks(
        self, weeks
    ):
        assert [weeks[week].daily_avg_net_revenue for week in (0, 37, 38)] == [
            70 / 7,
            60 / 6,
            40 / 1,
        ]


class TestSingleReport:
    def test_writes_csv_and_outbox_record_and_overwrites_on_rerun(
        self, spark, source, output
    ):
        weekly_business_report(
            spark, source, output, recipient="finance@example.invalid"
        )
        header, *rows = read_csv_rows(output / "report_2018-09-23.csv")
        assert header == HEADER
        assert [row[0] for row in rows] == ["0", "1", "3", "4", "5", "6", "37", "38"]
        assert rows[0] == [
            "0",
            "00_2018",
            "210",
            "30",
            "70",
            "10",
            "33",
            *[""] * 4,
            "00_2017",
            *[""] * 7,
        ]
        assert json.loads((output / "outbox/report_2018-09-23.json").read_text()) == {
            "recipient": "finance@example.invalid",
            "subject": "Report for 2018-09-23",
            "attachment": "report_2018-09-23.csv",
        }

        append_parquet_file(source, FACTS, [fact("2018-01-02", 7, 0, 0)])
        weekly_business_report(spark, source, output)
        assert read_csv_rows(output / "report_2018-09-23.csv")[1][4] == "77"
        assert list_visible_files(output) == ["outbox", "report_2018-09-23.csv"]

    def test_accepts_custom_segment_and_run_date(self, spark, source, output):
        df = weekly_business_report(
            spark, source, output, segment="segment a", as_of=AsOf(date(2019, 1, 4))
        )
        assert_same_rows(
            df.select("week", "net_revenue", "net_revenue_2018").collect(),
            [("00_2019", None, 999)],
        )
        assert (output / "report_2019-01-03.csv").is_file()

    def test_missing_column_raises_before_writing_output(self, spark, source, output):
        tables = {
            FACTS.name: FACTS.read(spark, source).drop("datacost"),
            CUSTOMERS.name: CUSTOMERS.read(spark, source),
        }
        with pytest.raises(MissingColumnsError, match="datacost"):
            weekly_business_report(spark, tables, output)
        assert not output.exists()


class TestManyReports:
    def test_similar_segment_names_get_distinct_files(self, spark, source, output):
        all_segments_report(spark, source, output)
        assert len({name.lower() for name in list_visible_files(output)}) == 3
        assert sorted(
            read_csv_rows(output / name)[1][4] for name in list_visible_files(output)
        ) == ["", "70", "999"]

    def test_each_request_produces_csv_and_outbox_record_or_is_rejected(
        self, spark, tmp_path, output
    ):
        cases = [
            (1, "Segment A", "2018-01-08"),
            (2, None, "2018-01-08"),
            (3, "Segment A", None),
        ]
        requests = [
            dict(request_id=n, segment=s, run_date=d, recipient="a@example.invalid")
            for n, s, d in cases
        ]
        source = write_warehouse(
            tmp_path / "in",
            facts=EXAMPLE_FACTS,
            customers=EXAMPLE_CUSTOMERS,
            requests=requests,
        )
        requested_reports(spark, source, output)

        (email,) = read_table(spark, f"{output}/outbox/requests").collect()
        assert (email.recipient, email.subject) == (
            "a@example.invalid",
            "Report for 2018-01-07",
        )
        assert email.attachment == "report_2018-01-07_request_1.csv"
        assert [row[4] for row in read_csv_rows(output / email.attachment)] == [
            "net_revenue",
            "70",
            "150",
        ]
        rejected_df = read_table(spark, f"{output}/rejected_requests").select(
            "request_id", "reason"
        )
        assert_same_rows(rejected_df.collect(), [(2, "no_segment"), (3, "no_run_date")])

    def test_request_with_placeholder_date_returns_empty_report(self, spark, source):
        append_parquet_file(
            source,
            REPORT_REQUESTS,
            [{"request_id": 1, "segment": "Segment A", "run_date": date.min}],
        )
        assert_same_rows(
            requested_reports(spark, source)
            .select("raw_week", "net_revenue")
            .collect(),
            [(0, None)],
        )

    def test_customer_report_rerun_overwrites_only_matching_cutoff(
        self, spark, source, output
    ):
        for run_day in (3, 4):
            customer_weekly_report(
                spark, source, output, as_of=AsOf(date(2018, 1, run_day))
            )
        append_parquet_file(source, FACTS, [fact("2018-01-02", 7, 0, 0)])
        customer_weekly_report(spark, source, output, as_of=AsOf(date(2018, 1, 4)))
        stored_df = read_table(spark, f"{output}/customer_reports").filter(
            "customer_id = 1"
        )
        assert_same_rows(
            stored_df.selectExpr("day(cutoff)", "net_revenue").collect(),
            [(2, 70), (3, 77)],
        )


class TestBackfill:
    def test_includes_only_facts_loaded_by_end_of_day_after_cutoff(
        self, spark, tmp_path
    ):
        facts = [
            fact("2017-12-31", 1, loaded_at="2018-01-01 23:59:59"),
            fact("2018-01-01", 10, loaded_at="2018-01-02 23:59:59"),
            fact("2018-01-01", 100, loaded_at="2018-01-03 00:00:00"),
        ]
        source = write_warehouse(tmp_path, facts=facts, customers=[customer()])
        reports_df = daily_report_backfill(
            spark, source, first_cutoff=date(2017, 12, 31), last_cutoff=date(2018, 1, 2)
        )
        assert_same_rows(
            reports_df.selectExpr("day(cutoff)", "week", "net_revenue").collect(),
            [
                (31, "00_2017", None),
                (31, "53_2017", 1),
                (1, "00_2018", 10),
                (2, "00_2018", 110),
            ],
        )

    def test_resumed_backfill_builds_only_missing_reports(
        self, spark, source, output, monkeypatch
    ):
        cutoff_range = {
            "first_cutoff": date(2018, 9, 20),
            "last_cutoff": date(2018, 9, 23),
        }
        original_move = FileSystem.move

        def fail_on_last_two_reports(fs, src, dst):
            if dst.endswith(("22.csv", "23.csv")):
                raise InterruptedError
            original_move(fs, src, dst)

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(FileSystem, "move", fail_on_last_two_reports)
            daily_report_backfill(spark, source, output, **cutoff_range)
        original_mtimes = {
            name: (output / name).stat().st_mtime_ns
            for name in list_visible_files(output)
        }
        assert list(original_mtimes) == [
            "report_2018-09-20.csv",
            "report_2018-09-21.csv",
        ]

        resumed_df = daily_report_backfill(spark, source, output, **cutoff_range)
        assert {
            name: (output / name).stat().st_mtime_ns for name in original_mtimes
        } == original_mtimes
        assert_same_rows(
            resumed_df.collect(),
            daily_report_backfill(spark, source, **cutoff_range).collect(),
        )
