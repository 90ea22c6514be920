"""The weekly business report: for one segment, for every segment and for every customer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekledger.functions.weeks import year_and_week
from weekledger.operators import weekly
from weekledger.periods import DEFAULT_AS_OF, DEFAULT_SEGMENT, AsOf
from weekledger.plans.reports.sections import aggregate_segment_weeks
from weekledger.sinks import report_files
from weekledger.sinks.tables import StoredTable
from weekledger.sources.tables import CUSTOMERS, FACTS, Source, read_segmented_customers
from weekledger.storage import materialize, resolve_output_folder

# File name suffix for a segment: a readable slug plus a hash. The hash prevents collisions between
# segments that differ only in case or in characters that are not allowed in file names.
_SEGMENT_TAG = "concat(left(regexp_replace(segment, '[^A-Za-z0-9]+', '-'), 40), '_', left(sha2(segment, 256), 16))"


def weekly_business_report(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    segment: str = DEFAULT_SEGMENT,
    as_of: AsOf = DEFAULT_AS_OF,
    recipient: str | None = None,
) -> DataFrame:
    """Report one segment's year-to-date weekly revenue, margin and growth alongside last year's.

    Writes ``report_<cutoff>.csv``, overwriting any existing file for that day, records its email in
    the outbox and returns the rows of the file.
    """
    folder = resolve_output_folder(spark, output, "weekly_business_report")
    return publish_report(
        aggregate_segment_weeks(spark, source, segment, as_of), folder, as_of, recipient
    )


def publish_report(
    padded_weeks: DataFrame, folder: str, as_of: AsOf, recipient: str | None
) -> DataFrame:
    """Write a single report file, then its outbox record, and return the rows of the file."""
    spark = padded_weeks.sparkSession
    columns = weekly.get_report_columns(as_of.last_year)
    report = report_files.with_attachment(
        weekly.build_reports(padded_weeks, "cutoff", as_of.last_year)
    )
    report_files.write_report_files(report, columns, folder, tasks=1)
    report_files.record_mail(spark, folder, as_of.cutoff, recipient)
    return report_files.read_report_files(spark, folder, columns, [as_of.cutoff]).drop(
        "cutoff"
    )


def all_segments_report(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    as_of: AsOf = DEFAULT_AS_OF,
) -> DataFrame:
    """Write one report file per segment in the customers table, using a single scan of the facts."""
    facts = FACTS.read(spark, source, *weekly.FACT_COLUMNS, within=as_of.both_years)
    customers = read_segmented_customers(spark, source)
    cutoff = F.lit(as_of.cutoff)
    weekly_totals = weekly.weekly_totals(facts, customers, ["segment"]).withColumn(
        "cutoff", cutoff
    )
    segments = customers.select("segment").distinct().withColumn("cutoff", cutoff)
    reports = materialize(
        weekly.build_reports(
            weekly.pad_week_zero(weekly_totals, segments, "segment"),
            "segment",
            as_of.last_year,
        )
    )

    report_files.write_report_files(
        report_files.with_attachment(reports, _SEGMENT_TAG),
        weekly.get_report_columns(as_of.last_year),
        resolve_output_folder(spark, output, "all_segments_report"),
    )
    return reports.drop("cutoff")


def customer_weekly_report(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    as_of: AsOf = DEFAULT_AS_OF,
) -> DataFrame:
    """Write the reports for all known customers with facts in either year to a single table.

    The ``customer_reports`` table is partitioned by cutoff, and each run overwrites only its own partition.
    """
    facts = FACTS.read(spark, source, *weekly.FACT_COLUMNS, within=as_of.both_years)
    customers = CUSTOMERS.read(spark, source, "customer_id", "segment")
    cutoff = F.lit(as_of.cutoff)
    weekly_totals = (
        facts.withColumns(year_and_week())
        .groupBy("customer_id", "year", "raw_week")
        .agg(*weekly.weekly_agg_exprs())
        .withColumn("cutoff", cutoff)
    )
    active_customer_weeks = (
        weekly.pad_week_zero(
            weekly_totals, customers.withColumn("cutoff", cutoff), "customer_id"
        )
        .selectExpr(
            "*", "count(first_date) OVER (PARTITION BY customer_id) AS weeks_with_facts"
        )
        .filter("weeks_with_facts > 0")
    )
    # The reports are already partitioned by customer, so this join does not shuffle them again.
    reports = weekly.build_reports(
        active_customer_weeks, "customer_id", weekly.LAST_YEAR_SUFFIX
    ).join(customers, "customer_id")
    output_df = reports.selectExpr(
        "cutoff",
        "customer_id",
        "segment",
        *weekly.get_report_columns(weekly.LAST_YEAR_SUFFIX),
    )

    folder = resolve_output_folder(spark, output, "customer_weekly_report")
    partitions = [str(as_of.cutoff)]
    table = StoredTable(
        spark,
        f"{folder}/customer_reports",
        output_df.schema.toDDL(),
        dated_by="cutoff",
        days=1,
        rebalance=False,
    )
    table.replace(partitions, output_df)
    return (
        table.read(partitions)
        .drop("cutoff")
        .toDF("customer_id", "segment", *weekly.get_report_columns(as_of.last_year))
    )
