"""On-demand reports driven by a table of requests, each with its own segment and run date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekledger.functions.money import amount_sums, amount_totals
from weekledger.functions.weeks import year_and_week
from weekledger.operators import weekly
from weekledger.operators.joins import join_and_aggregate
from weekledger.sinks import report_files
from weekledger.sinks.tables import write_table
from weekledger.sources.tables import (
    FACTS,
    REPORT_REQUESTS,
    Source,
    read_segmented_customers,
)
from weekledger.storage import materialize, resolve_output_folder


def requested_reports(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Build every requested report in a single scan of the facts.

    Writes ``report_<cutoff>_request_<id>.csv`` for each request and records the emails in
    ``outbox/requests``. Requests missing a segment or run date are written to ``rejected_requests``.
    """
    requests = REPORT_REQUESTS.read(spark, source).selectExpr(
        "*",
        "date_sub(run_date, 1) AS cutoff",
        "CASE WHEN segment IS NULL THEN 'no_segment' WHEN run_date IS NULL THEN 'no_run_date' END AS reason",
    )
    valid_requests = requests.filter("reason IS NULL").select(
        "request_id", "segment", "cutoff", "recipient"
    )
    padded_weeks = weekly.pad_week_zero(
        _aggregate_weeks_per_request(spark, source, valid_requests),
        valid_requests,
        "request_id",
    )
    reports = materialize(
        weekly.build_reports(padded_weeks, "request_id", weekly.LAST_YEAR_SUFFIX)
    )

    folder = resolve_output_folder(spark, output, "requested_reports")
    tag_sql = "concat('request_', string(request_id))"
    columns = weekly.get_report_columns(weekly.LAST_YEAR_SUFFIX)
    report_files.write_report_files(
        report_files.with_attachment(reports, tag_sql), columns, folder
    )
    report_files.record_mails(
        report_files.with_attachment(valid_requests, tag_sql), folder, "requests"
    )
    write_table(
        requests.filter("reason IS NOT NULL").drop("cutoff"),
        folder,
        "rejected_requests",
    )
    return reports.drop("cutoff")


def _aggregate_weeks_per_request(
    spark: SparkSession, source: Source, requests: DataFrame
) -> DataFrame:
    """Compute weekly totals for each request.

    Facts are pre-aggregated by segment and day before joining the requests, so each additional
    request costs at most two years of daily rows, regardless of the number of facts.
    """
    start_date, end_date = requests.selectExpr(
        "string(make_date(year(min(cutoff)) - 1, 1, 1))", "string(max(cutoff))"
    ).first()
    date_filter = (
        f"date BETWEEN DATE'{start_date}' AND DATE'{end_date}'" if end_date else "false"
    )
    facts = FACTS.read(spark, source, *weekly.FACT_COLUMNS).filter(date_filter)
    daily_totals = join_and_aggregate(
        facts,
        read_segmented_customers(spark, source),
        "customer_id",
        ["segment", "date"],
        amount_sums(),
    )
    request_periods = requests.selectExpr(
        "request_id",
        "segment",
        "cutoff",
        "explode(array(cutoff, add_months(cutoff, -12))) AS last_day",
    ).withColumn("year", F.year("last_day"))
    return (
        daily_totals.withColumns(year_and_week())
        .join(request_periods, ["segment", "year"])
        .filter("date <= last_day")
        .groupBy("request_id", "cutoff", "year", "raw_week")
        .agg(F.expr("min(date) AS first_date"), *amount_totals())
    )
