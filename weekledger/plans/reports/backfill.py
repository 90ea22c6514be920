"""Point-in-time backfill of daily report snapshots, each built from the facts loaded when it was due."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weekledger.functions.money import AMOUNT_COLUMNS, TOTAL_TYPE
from weekledger.functions.weeks import same_day_in_year
from weekledger.operators import weekly
from weekledger.periods import DAY, DEFAULT_AS_OF, DEFAULT_SEGMENT, AsOf, Period
from weekledger.sinks import report_files
from weekledger.sources.tables import FACTS, Source, read_segment_members
from weekledger.storage import FileSystem, materialize, resolve_output_folder


def daily_report_backfill(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    segment: str = DEFAULT_SEGMENT,
    first_cutoff: date | None = None,
    last_cutoff: date = DEFAULT_AS_OF.cutoff,
) -> DataFrame:
    """Backfill one report per cutoff from the facts loaded by the end of the following day.

    ``first_cutoff`` defaults to 1 January. Files are published only when complete, so an interrupted
    run resumes by building just the missing snapshots. Returns all snapshots in the range.
    """
    period = Period(first_cutoff or date(last_cutoff.year, 1, 1), last_cutoff)
    if period.days < 1:
        raise ValueError(
            f"the first cutoff {period.first} lies after the last cutoff {period.last}"
        )
    folder = resolve_output_folder(spark, output, "daily_report_backfill")
    existing_files = set(FileSystem(spark, folder).names(folder))
    cutoffs = [period.first + offset * DAY for offset in range(period.days)]
    completed = [
        cutoff
        for cutoff in cutoffs
        if report_files.get_report_file_name(cutoff) in existing_files
    ]
    is_single_year = period.first.year == period.last.year
    columns = weekly.get_report_columns(
        period.last.year - 1 if is_single_year else weekly.LAST_YEAR_SUFFIX
    )

    report_dfs = (
        [report_files.read_report_files(spark, folder, columns, completed)]
        if completed
        else []
    )
    for year, pending in groupby(
        sorted(set(cutoffs) - set(completed)), key=lambda cutoff: cutoff.year
    ):
        snapshots = materialize(
            _build_report_snapshots(spark, source, segment, list(pending))
        )
        report_files.write_report_files(
            report_files.with_attachment(snapshots),
            weekly.get_report_columns(year - 1),
            folder,
        )
        report_dfs.append(snapshots.toDF("cutoff", *columns))
    return reduce(lambda acc, df: acc.unionByName(df), report_dfs)


def _build_report_snapshots(
    spark: SparkSession, source: Source, segment: str, cutoffs: Sequence[date]
) -> DataFrame:
    """Build the reports for ascending cutoffs within one year in a single scan of the facts.

    A fact appears in every snapshot from its effective cutoff onward. Aggregating by that cutoff makes
    a week's totals in any snapshot a running sum, which avoids duplicating facts per snapshot.
    """
    first_cutoff = cutoffs[0]
    last_cutoff = cutoffs[-1]
    latest_as_of = AsOf(last_cutoff + DAY)
    effective_cutoff = F.greatest(
        same_day_in_year(latest_as_of.year),
        F.expr("date_sub(date(loaded_at), 1)"),
        F.lit(first_cutoff),
    )
    facts = (
        FACTS.read(spark, source, *weekly.FACT_COLUMNS, "loaded_at")
        .filter(latest_as_of.in_either_year())
        .filter(f"loaded_at < TIMESTAMP_NTZ'{latest_as_of.run_date + DAY}'")
        .withColumn("enters", effective_cutoff)
    )
    increments = weekly.weekly_totals(
        facts, read_segment_members(spark, source, segment), ["enters"]
    )

    running_window = Window.partitionBy("year", "raw_week").orderBy("enters")
    running_totals = increments.select(
        "year",
        "raw_week",
        "enters",
        F.coalesce(
            F.date_sub(F.lead("enters").over(running_window), 1), F.lit(last_cutoff)
        ).alias("holds_through"),
        F.min("first_date").over(running_window).alias("first_date"),
        *(
            F.sum(column).over(running_window).cast(TOTAL_TYPE).alias(column)
            for column in AMOUNT_COLUMNS
        ),
    )
    cutoffs_sql = ", ".join(f"DATE'{cutoff}'" for cutoff in cutoffs)
    weekly_totals = running_totals.selectExpr(
        "*", "explode(sequence(enters, holds_through)) AS cutoff"
    ).filter(f"cutoff IN ({cutoffs_sql})")
    padded_weeks = weekly.pad_week_zero(
        weekly_totals,
        spark.sql(f"SELECT explode(array({cutoffs_sql})) AS cutoff"),
        "cutoff",
    )
    return weekly.build_reports(padded_weeks, "cutoff", latest_as_of.last_year)
