"""Jobs that load tables from a SQL dump or build the report directly from one.

``source`` is either a folder containing the ``dump_lines`` table or the path to the ``.sql`` files.
Loaded tables are written under their warehouse names, so the output folder of the two load jobs can
be used as the source for other jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekledger.functions.money import AMOUNT_COLUMNS, amount_totals
from weekledger.functions.weeks import year_and_week
from weekledger.operators import weekly
from weekledger.periods import DEFAULT_AS_OF, DEFAULT_SEGMENT, AsOf
from weekledger.plans.reports.business import publish_report
from weekledger.plans.reports.sections import pad_single_report
from weekledger.sinks.tables import write_table, write_with_quarantine
from weekledger.sources import sql_dump
from weekledger.sources.tables import CUSTOMERS, FACTS, Source
from weekledger.storage import materialize, resolve_output_folder

_REJECT_COLUMNS = ("line_id", "tuple_no", "reason", "text")


def dump_load_facts(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Load facts from the dump into a typed table, writing malformed tuples to ``quarantine/facts``.

    A malformed tuple does not affect other tuples. Repeated statements are not deduplicated.
    """
    tuples = sql_dump.parse_fact_tuples(sql_dump.read_dump_lines(spark, source))
    tuples = tuples.withColumn("text", F.expr("if(reason IS NULL, NULL, text)"))
    columns_by_table = {
        FACTS.name: ["line_id", "tuple_no", *sql_dump.FACT_FIELDS],
        "quarantine/facts": _REJECT_COLUMNS,
    }
    loaded_facts, _ = write_with_quarantine(
        tuples,
        "reason IS NULL",
        resolve_output_folder(spark, output, "dump_load_facts"),
        columns_by_table,
    )
    return loaded_facts


def dump_load_customers(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Load customers from the dump, keeping the last tuple for each customer.

    Quote boundaries are ambiguous after a malformed tuple, so the rest of its line is written to
    ``quarantine/customers``.
    """
    lines = sql_dump.read_dump_lines(spark, source)
    customers = (
        sql_dump.parse_leading_customer_tuples(lines)
        .groupBy("customer_id")
        .agg(
            F.expr("max(struct(line_id, tuple_no, customer_name, segment)) AS last"),
            F.expr("count(*) AS times_listed"),
        )
        .selectExpr(
            "customer_id",
            "last.customer_name",
            "last.segment",
            "last.line_id",
            "times_listed",
        )
    )
    folder = resolve_output_folder(spark, output, "dump_load_customers")
    write_table(
        sql_dump.get_unparsed_customer_text(lines), folder, "quarantine/customers"
    )
    return write_table(customers, folder, CUSTOMERS.name)


def report_from_sql_dump(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    segment: str = DEFAULT_SEGMENT,
    as_of: AsOf = DEFAULT_AS_OF,
    recipient: str | None = None,
) -> DataFrame:
    """Write the weekly report that a database restored from the dump would produce.

    As in a restored database, duplicate customer rows fan out the join, so a customer that appears
    twice has its facts counted twice. Malformed tuples are written to ``quarantine/tuples``. Returns
    revenue and margin for the weeks that have facts.
    """
    lines = sql_dump.read_dump_lines(spark, source)
    facts = materialize(
        _aggregate_with_rejects(
            sql_dump.parse_fact_tuples(lines, sql_dump.ANY_ID_PATTERN), as_of
        )
    )
    customers = materialize(
        sql_dump.parse_all_customer_tuples(lines).drop("customer_name")
    )

    # Multiplying totals by each customer's row count is equivalent to joining every duplicate row.
    segment_customers = customers.filter(
        F.col("reason").isNull() & (F.col("segment") == segment)
    )
    customer_row_counts = segment_customers.groupBy("customer_id").agg(
        F.expr("count(*) AS listings")
    )
    weekly_totals = (
        facts.join(customer_row_counts, "customer_id")
        .withColumns(
            {amount: F.expr(f"{amount} * listings") for amount in AMOUNT_COLUMNS}
        )
        .groupBy("year", "raw_week")
        .agg(F.expr("min(first_date) AS first_date"), *amount_totals())
    )
    padded_report = materialize(pad_single_report(weekly_totals, as_of))

    folder = resolve_output_folder(spark, output, "report_from_sql_dump")
    tuples = facts.selectExpr(
        f"'{FACTS.name}' AS table_name", *_REJECT_COLUMNS
    ).unionByName(
        customers.selectExpr(f"'{CUSTOMERS.name}' AS table_name", *_REJECT_COLUMNS)
    )
    write_table(tuples.filter("reason IS NOT NULL"), folder, "quarantine/tuples")
    publish_report(padded_report, folder, as_of, recipient)
    weekly_metrics = weekly.with_revenue_and_margin(
        padded_report.filter("first_date IS NOT NULL")
    )
    return weekly_metrics.select(
        "year", "raw_week", "gross_revenue", "net_revenue", "margin_percentage"
    )


def _aggregate_with_rejects(tuples: DataFrame, as_of: AsOf) -> DataFrame:
    """Aggregate fact tuples and retain rejects in one pass, so the bulk of the dump is parsed only once.

    Valid facts in the reporting period are summed per customer and week. Each reject forms its own
    group, and all facts outside the period share one group; these groups have a null ``customer_id``.
    """
    is_reportable = F.col("reason").isNull() & as_of.in_either_year()
    group_keys = {"customer_id": F.col("customer_id"), **year_and_week()}
    return tuples.groupBy(
        *(
            F.when(is_reportable, value).alias(name)
            for name, value in group_keys.items()
        ),
        *(
            F.expr(f"if(reason IS NULL, NULL, {column}) AS {column}")
            for column in _REJECT_COLUMNS
        ),
    ).agg(*weekly.weekly_agg_exprs())
