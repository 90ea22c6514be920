"""Tests for ingestion from SQL dumps, databases and the message feed. All malformed input is synthetic."""

import gzip
import uuid
from collections import Counter
from datetime import date, timedelta
from decimal import Decimal

import duckdb
import pyarrow as pa
import pytest

from tests.awkward import CUSTOMER_INSERT, FACT_INSERT
from tests.comparison import assert_same_rows
from tests.warehouse import numbered_lines, write_warehouse
from weekledger.plans.ingest.backup import (
    dump_load_customers,
    dump_load_facts,
    report_from_sql_dump,
)
from weekledger.plans.reports.sections import weekly_revenue_margin
from weekledger.sinks.tables import read_table
from weekledger.sources.database import Database, build_partition_predicates
from weekledger.sources.feed import parse_messages
from weekledger.sources.sql_dump import read_dump_files
from weekledger.sources.tables import CUSTOMERS, FACTS, FEED


class TestBackup:
    def test_fact_load_quarantines_invalid_tuples_and_is_idempotent(
        self, spark, tmp_path
    ):
        tuples = [
            "('2018-02-03',1,2,-1.5,NULL,0)",
            "('2018-02-30',1,2,1,1,1)",
            "('0999-01-01',1,2,1,1,1)",
            "('2018-02-03', 1,2,1,1,1)",
            "('2018-02-03',1,2,12345678901,1,1)",
            "('2018-02-03',1,2,1,1)",
            "(NULL,NULL,NULL,NULL,NULL,NULL)",
            "('2018-02-03',1,2,1,1,1",
        ]
        source = write_warehouse(
            tmp_path / "in", dump_lines=numbered_lines(FACT_INSERT + ",".join(tuples))
        )
        for _ in range(2):
            loaded_df = dump_load_facts(spark, source, tmp_path / "out")
        assert_same_rows(
            loaded_df.collect(),
            [
                (1, 1, date(2018, 2, 3), 1, 2, Decimal("-1.5"), None, 0),
                (1, 7, *[None] * 6),
            ],
        )
        reasons = {
            row.tuple_no: row.reason
            for row in read_table(spark, f"{tmp_path}/out/quarantine/facts").collect()
        }
        assert reasons == {
            2: "impossible_date",
            3: "impossible_date",
            4: "malformed_field",
            5: "malformed_field",
            6: "field_count",
            8: "cut_off",
        }

    def test_customer_load_unescapes_text_and_keeps_tuples_before_parse_error(
        self, spark, tmp_path
    ):
        lines = numbered_lines(
            CUSTOMER_INSERT
            + r"(1,'old',NULL),(1,'a),(b; \'c\'\t\\n\q ü',''),(2,'ok','S'),(3,bad),(4,'lost','S');"
        )
        loaded_df = dump_load_customers(
            spark, write_warehouse(tmp_path / "in", dump_lines=lines), tmp_path / "out"
        )
        assert_same_rows(
            loaded_df.collect(),
            [(1, "a),(b; 'c'\t\\nq ü", "", 1, 2), (2, "ok", "S", 1, 1)],
        )
        quarantined_df = read_table(spark, f"{tmp_path}/out/quarantine/customers")
        assert_same_rows(quarantined_df.collect(), [(1, "(3,bad),(4,'lost','S');")])

    def test_long_statements_and_names_are_not_truncated(self, spark, tmp_path):
        tuples = [f"({customer_id},'name','S')" for customer_id in range(1, 30_000)] + [
            "(0,'" + r"x\'" * 100_000 + "','S')"
        ]
        source = write_warehouse(
            tmp_path,
            dump_lines=numbered_lines(CUSTOMER_INSERT + ",".join(tuples) + ";"),
        )
        stats_df = dump_load_customers(spark, source).selectExpr(
            "count(*)", "max(length(customer_name))"
        )
        assert tuple(stats_df.first()) == (30_000, 200_000)

    def test_line_ids_preserve_order_across_split_and_compressed_files(
        self, spark, tmp_path, configure
    ):
        configure("spark.sql.files.maxPartitionBytes", 1000)
        lines = [f"-- line {line_number}" for line_number in range(1, 501)]
        (tmp_path / "a.sql").write_text("\n".join(lines[:400]) + "\n")
        (tmp_path / "b.sql.gz").write_bytes(
            gzip.compress("\n".join(lines[400:]).encode())
        )
        lines_df = read_dump_files(spark, str(tmp_path)).select("line_id", "line")
        assert_same_rows(lines_df.collect(), enumerate(lines, start=1))

    def test_report_from_dump_matches_report_from_loaded_tables(self, spark, tmp_path):
        facts_sql = (
            FACT_INSERT
            + "('2018-01-07',1,1,30,60,10),('2017-01-01',1,1,5,5,0),('2018-01-07',2,1,9,9,9),(oops);"
        )
        (tmp_path / "backup.sql").write_text(
            f"{CUSTOMER_INSERT}(1,'a','Segment A'),(2,'b','Segment B');\n{facts_sql}\n"
        )
        source = str(tmp_path / "backup.sql")
        output = tmp_path / "out"
        dump_report = report_from_sql_dump(spark, source, output).collect()
        assert_same_rows(dump_report, [(2017, 1, 10, 5, 50), (2018, 1, 100, 30, 30)])
        assert (
            len(
                (output / "report_2018-09-23.csv")
                .read_text()
                .splitlines()[0]
                .split(",")
            )
            == 19
        )
        assert [
            row.text
            for row in read_table(spark, f"{output}/quarantine/tuples").collect()
        ] == ["(oops)"]

        dump_load_facts(spark, source, output)
        dump_load_customers(spark, source, output)
        assert_same_rows(
            weekly_revenue_margin(spark, str(output))
            .filter("raw_week > 0")
            .drop("week")
            .collect(),
            dump_report,
        )


@pytest.fixture(scope="module")
def database(spark, awkward_tables):
    """Load the edge-case tables into in-memory Derby, which ships with Spark and needs no server."""
    url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
    for table in (FACTS, CUSTOMERS):
        df = table.read(spark, awkward_tables).toDF(*map(str.upper, table.types))
        df.write.jdbc(f"{url};create=true", table.name)
    return Database(url, slices=12)


class TestDatabase:

    def test_report_reads_directly_from_database(self, spark, database, awkward_tables):
        expected = weekly_revenue_margin(spark, awkward_tables).collect()
        assert_same_rows(weekly_revenue_margin(spark, database).collect(), expected)

    def test_repr_hides_credentials(self):
        # Dummy password used only by this test.
        assert "sesame" not in repr(
            Database("jdbc:x://host/db?password=sesame", {"password": "sesame"})
        )

    def test_partitions_are_disjoint_complete_and_balanced_with_skewed_dates(self):
        days = [None, date(1970, 1, 1), date(2099, 12, 31), *[date(2018, 2, 1)] * 100]
        days += [date(2018, 1, 1) + timedelta(offset) for offset in range(200)]
        predicates = build_partition_predicates(
            list(Counter(days).items()), 10, "day", "id"
        )
        with duckdb.connect() as connection:
            connection.register(
                "t", pa.table({"day": days, "id": range(-49, len(days) - 49)})
            )
            partitions = [
                connection.sql(f"SELECT id FROM t WHERE {predicate}").fetchall()
                for predicate in predicates
            ]
        assert sorted(row_id for rows in partitions for (row_id,) in rows) == list(
            range(-49, len(days) - 49)
        )
        assert max(map(len, partitions)) <= len(days) / 10 + 1


def test_parse_messages_strictly_validates_payloads(spark, tmp_path):
    key = '"date":"2018-09-20","customer_id":7,"campaign_id":-9'
    nested_prefix = '[{"a":' * 20_000
    expected = {
        f"{{{key}}}": None,
        f' {{"extra":{{"date":[1]}}, "cost":null, "revenue":"-10.5", {key}}}\n': None,
        f'{{{key},"deep":{"[" * 1001}{"]" * 1001}}}': None,
        f'{{"deeper":{nested_prefix}"]"{"}]" * 20_000},"long":{"9" * 5000},{key}}}': None,
        f'{{"deeper":{nested_prefix}1,{"}]" * 20_000},{key}}}': "not_a_json_object",
        f'{{{key},"long":{"9" * 1001},"odd":NaN}}': "not_a_json_object",
        f'{{{key},"cost":{"9" * 1001}}}': "bad_cost",
        None: "no_payload",
        "": "not_a_json_object",
        "null": "not_a_json_object",
        f"[{{{key}}}]": "not_a_json_object",
        f"{{{key}": "not_a_json_object",
        f"{{{key},}}": "not_a_json_object",
        f"{{{key}}} trailing": "not_a_json_object",
        f"{{{key}}},{{{key}}}": "not_a_json_object",
        f"{{{key}}}]": "not_a_json_object",
        f"{{{key}}}".replace('"', "'"): "not_a_json_object",
        f"{{{key}}}".replace("09-20", "02-30"): "bad_date",
        f"{{{key}}}".replace("09-20", "9-20"): "bad_date",
        f"{{{key}}}".replace("date", "DATE"): "bad_date",
        f"{{{key}}}".replace(":7", ':"7"'): "bad_customer_id",
        f"{{{key}}}".replace(":7", ":7.0"): "bad_customer_id",
        f"{{{key}}}".replace(":-9", f":{2**63}"): "bad_campaign_id",
        f'{{{key},"revenue":10.5}}': "bad_revenue",
        f'{{{key},"cost":"1e3"}}': "bad_cost",
        f'{{{key},"datacost":"1\\n"}}': "bad_datacost",
    }
    feed = [
        {"message_id": 1, "received_at": "2018-09-20", "payload": payload}
        for payload in expected
    ]
    parsed_rows = parse_messages(
        FEED.read(spark, write_warehouse(tmp_path, feed=feed))
    ).collect()
    assert {row.payload: row.reason for row in parsed_rows} == expected
    valid_rows = [
        (row.date, row.campaign_id, row.revenue)
        for row in parsed_rows
        if row.reason is None
    ]
    assert_same_rows(
        valid_rows,
        [(date(2018, 9, 20), -9, None)] * 3
        + [(date(2018, 9, 20), -9, Decimal("-10.5"))],
    )
