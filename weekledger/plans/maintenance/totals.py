"""Incrementally maintained weekly totals per customer, and the report built from them."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekledger.functions.money import TOTALS_SCHEMA, amount_sums, amount_totals
from weekledger.functions.weeks import year_and_week
from weekledger.operators import weekly
from weekledger.operators.joins import join_and_aggregate
from weekledger.operators.loads import (
    DELIVERIES_SCHEMA,
    DELIVERY_KEY,
    PendingDeliveries,
)
from weekledger.periods import (
    DEFAULT_AS_OF,
    DEFAULT_SEGMENT,
    AsOf,
    Period,
    get_week_start,
)
from weekledger.plans.reports.business import publish_report
from weekledger.plans.reports.sections import pad_single_report
from weekledger.sinks.tables import StoredTable
from weekledger.sources.tables import FACTS, Source, read_segment_members
from weekledger.storage import materialize, resolve_output_folder

DEFAULT_BATCH_ENDS = (datetime(2018, 9, 1), datetime(2018, 9, 16))

_KEY = ("customer_id", "year", "raw_week")
_SCHEMA = f"customer_id bigint, year int, raw_week int, row_count bigint, first_date date, {TOTALS_SCHEMA}"
_LEDGER_SCHEMA = f"{DELIVERIES_SCHEMA}, customer_id bigint, {TOTALS_SCHEMA}"
_WEEK_START_SQL = "date_sub({day}, dayofweek({day}) - 1)"


def get_weekly_totals_table(spark: SparkSession, folder: str) -> StoredTable:
    """Return the weekly totals table in ``folder``. A week's start date (Sunday) determines its partition."""
    return StoredTable(
        spark,
        f"{folder}/weekly_totals",
        _SCHEMA,
        dated_by=_WEEK_START_SQL.format(day="first_date"),
    )


def merge_new_loads(
    totals: StoredTable, facts: DataFrame, loaded_before: datetime | None = None
) -> None:
    """Merge unprocessed facts into the totals, limited to loads before ``loaded_before`` if given.

    A ledger table tracks each load's contribution per customer and date. Loads can therefore arrive
    out of order, in parts or more than once, and the source can drop whole loads after they are
    processed. Only partitions with new facts are rewritten.
    """
    ledger_path = f"{totals.path}_by_load"
    week_start_sql = _WEEK_START_SQL.format(day="date")
    ledger = StoredTable(
        facts.sparkSession,
        ledger_path,
        _LEDGER_SCHEMA,
        dated_by=week_start_sql,
        days=totals.days,
    )
    if loaded_before:
        facts = facts.filter(f"loaded_at < TIMESTAMP_NTZ'{loaded_before}'")
    pending = PendingDeliveries(facts.filter("date IS NOT NULL"), ledger.read())
    if not pending:
        return
    entries = (
        pending.facts()
        .groupBy(*DELIVERY_KEY, "customer_id")
        .agg(F.expr("count(*) AS row_count"), *amount_sums())
    )
    entries = materialize(entries)

    # Write the totals before the ledger, so retrying an interrupted batch rebuilds them from the same entries.
    affected_partitions = totals.partitions_of(
        entries.withColumnRenamed("date", "first_date")
    )
    rebuilt_totals = (
        pending.without_regrown(ledger.read(affected_partitions))
        .unionByName(entries)
        .filter("customer_id IS NOT NULL")
        .withColumns(year_and_week())
        .groupBy(*_KEY)
        .agg(
            F.expr("sum(row_count) AS row_count"),
            F.expr("min(date) AS first_date"),
            *amount_totals(),
        )
    )
    totals.replace(affected_partitions, rebuilt_totals)
    stale_partitions = ledger.partitions_of(pending.regrown)
    ledger.replace(
        stale_partitions,
        pending.without_regrown(ledger.read(stale_partitions)).unionByName(entries),
    )


def weekly_totals_incremental(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    batch_ends: Sequence[datetime] = DEFAULT_BATCH_ENDS,
) -> DataFrame:
    """Incrementally update and return the stored weekly totals per customer.

    Unprocessed loads are merged in batches, using ``batch_ends`` as exclusive upper bounds, with a
    final batch for the remainder. The result does not depend on the batch boundaries.
    """
    facts = FACTS.read(spark, source, *weekly.FACT_COLUMNS, "loaded_at")
    totals = get_weekly_totals_table(
        spark, resolve_output_folder(spark, output, "weekly_totals_incremental")
    )
    for loaded_before in (*sorted(batch_ends), None):
        merge_new_loads(totals, facts, loaded_before)
    return totals.read()


def report_from_weekly_totals(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    segment: str = DEFAULT_SEGMENT,
    as_of: AsOf = DEFAULT_AS_OF,
    recipient: str | None = None,
) -> DataFrame:
    """Merge new loads and publish the weekly business report from the stored totals. Intended for daily runs.

    Weekly totals cannot be split by day, so the cutoff week of both years is read from the facts.
    After the first run, fact amounts are read only for those days (at most 14) and for new loads.
    """
    facts = FACTS.read(spark, source, *weekly.FACT_COLUMNS, "loaded_at")
    folder = resolve_output_folder(spark, output, "report_from_weekly_totals")
    totals = get_weekly_totals_table(spark, folder)
    merge_new_loads(totals, facts)

    last_year_week, this_year_week = (
        Period(get_week_start(day), day)
        for day in (as_of.last_year_to_date.last, as_of.cutoff)
    )
    in_cutoff_week = last_year_week.holds("first_date") | this_year_week.holds(
        "first_date"
    )
    cutoff_week_facts = (
        facts.withColumns(year_and_week())
        .withColumnRenamed("date", "first_date")
        .filter(in_cutoff_week)
    )
    stored_totals = totals.read(
        totals.partitions_between(
            get_week_start(as_of.since_last_year.first), as_of.cutoff
        )
    )
    combined = stored_totals.filter(~in_cutoff_week).unionByName(
        cutoff_week_facts, allowMissingColumns=True
    )
    segment_totals = join_and_aggregate(
        combined.filter(as_of.in_either_year("first_date")),
        read_segment_members(spark, source, segment),
        on="customer_id",
        keys=["year", "raw_week"],
        measures=[F.expr("min(first_date) AS first_date"), *amount_totals()],
        merge={"first_date": F.min},
    )
    return publish_report(
        pad_single_report(segment_totals, as_of), folder, as_of, recipient
    )
