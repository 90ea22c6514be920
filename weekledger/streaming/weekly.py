"""Weekly metrics per segment, updated incrementally from the fact and correction streams.

Rows dated after the cutoff are skipped permanently, so each cutoff has its own tables, in the folder
``through_<cutoff>``. To cover a full year, pass 1 January of the following year as the run date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekledger.functions.money import (
    AMOUNT_COLUMNS,
    ROW_GROSS_SQL,
    TOTAL_TYPE,
    TOTALS_SCHEMA,
    amount_totals,
    sum_or_zero,
    total,
)
from weekledger.functions.weeks import year_and_week
from weekledger.operators import weekly
from weekledger.operators.changes import (
    CORRECTION_COLUMNS,
    get_superseding_corrections,
    get_latest_corrections,
)
from weekledger.operators.joins import lookup_join, join_and_aggregate
from weekledger.operators.loads import build_date_filter
from weekledger.periods import DEFAULT_AS_OF, AsOf
from weekledger.sinks.tables import StoredTable
from weekledger.sources.tables import (
    CORRECTIONS,
    FACT_KEY,
    FACTS,
    Source,
    read_segmented_customers,
)
from weekledger.storage import materialize, resolve_output_folder
from weekledger.streaming.batches import CATCH_UP, Pace, is_batch_pending

_WEEK_KEY = ["segment", "year", "raw_week"]
_WEEK_SCHEMA = "segment string, year int, raw_week int"
_METRIC_COLUMNS = (
    "gross_revenue",
    "net_revenue",
    "margin_percentage",
    *weekly.WEEK_GROWTH_COLUMNS,
)
_REPORT_SCHEMA = ", ".join(
    [_WEEK_SCHEMA, *(f"{metric} bigint" for metric in _METRIC_COLUMNS), TOTALS_SCHEMA]
)
_CORRECTED_SCHEMA = f"{_WEEK_SCHEMA}, row_count bigint, net_revenue {TOTAL_TYPE}, gross_revenue {TOTAL_TYPE}"


def stream_weekly_report(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    as_of: AsOf = DEFAULT_AS_OF,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Maintain weekly revenue, margin and growth per segment since the start of last year.

    The ``segment_weeks`` table stores exact sums alongside the rounded metrics. Each batch adds to the
    sums of the weeks it has facts for, so a late-arriving fact also corrects the next week's growth.
    """
    facts = pace.read(spark, source, FACTS, *weekly.FACT_COLUMNS).filter(
        as_of.since_last_year.holds()
    )
    customers = read_segmented_customers(spark, source)
    folder = f"{resolve_output_folder(spark, output, 'stream_weekly_report')}/through_{as_of.cutoff}"
    report_table = StoredTable(spark, f"{folder}/segment_weeks", _REPORT_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not is_batch_pending(report_table, batch_id):
            return
        batch_totals = weekly.weekly_totals(batch_df, customers, ["segment"]).drop(
            "first_date"
        )
        grouped = (
            batch_totals.unionByName(report_table.read().drop(*_METRIC_COLUMNS))
            .repartition("segment")
            .groupBy(_WEEK_KEY)
        )
        metrics = weekly.with_week_growth(
            weekly.with_revenue_and_margin(grouped.agg(*amount_totals())), "segment"
        )
        report_table.overwrite(
            metrics.selectExpr(*_WEEK_KEY, *_METRIC_COLUMNS, *AMOUNT_COLUMNS), batch_id
        )

    return pace.run(facts, process_batch, report_table).drop(*AMOUNT_COLUMNS)


def stream_corrected_weekly_totals(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    as_of: AsOf = DEFAULT_AS_OF,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Maintain weekly totals per segment for this year and last, handling out-of-order corrections.

    The ``corrected_weeks`` table is initialized from the facts and then updated only by deltas, so facts
    and customers must not change while the output folder is in use. The latest correction for each
    key is stored in ``corrections_in_force``.
    """
    corrections = pace.read(spark, source, CORRECTIONS, *CORRECTION_COLUMNS).filter(
        as_of.in_either_year()
    )
    facts = FACTS.read(
        spark, source, *FACT_KEY, *AMOUNT_COLUMNS, within=as_of.both_years
    )
    customers = read_segmented_customers(spark, source)
    folder = f"{resolve_output_folder(spark, output, 'stream_corrected_weekly_totals')}/through_{as_of.cutoff}"
    totals_table = StoredTable(spark, f"{folder}/corrected_weeks", _CORRECTED_SCHEMA)
    corrections_table = StoredTable(
        spark,
        f"{folder}/corrections_in_force",
        corrections.schema.toDDL(),
        dated_by="date",
    )
    if not totals_table.version:
        totals_table.overwrite(
            _aggregate_deltas(facts.selectExpr("*", "1 AS sign"), customers)
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not is_batch_pending(corrections_table, batch_id):
            return
        previous_corrections = corrections_table.read(
            corrections_table.partitions_of(batch_df)
        )
        superseding = materialize(
            get_superseding_corrections(
                get_latest_corrections(batch_df), previous_corrections
            )
        )
        # Write the totals first, so a batch replayed after an interruption still reads the previous corrections.
        if is_batch_pending(totals_table, batch_id):
            pruned_facts = facts.filter(
                build_date_filter(superseding.filter("former IS NULL"))
            )
            totals_table.overwrite(
                _apply_deltas(
                    totals_table.read(),
                    _aggregate_deltas(
                        _build_deltas(superseding, pruned_facts), customers
                    ),
                ),
                batch_id,
            )
        affected_partitions = corrections_table.partitions_of(superseding)
        combined_corrections = corrections_table.read(affected_partitions).unionByName(
            superseding.drop("former")
        )
        corrections_table.replace(
            affected_partitions, get_latest_corrections(combined_corrections), batch_id
        )

    return pace.run(corrections, process_batch, totals_table)


def _build_deltas(corrections: DataFrame, facts: DataFrame) -> DataFrame:
    """Return the rows to add to the totals (``sign`` 1) and the rows to retract (``sign`` -1).

    A correction retracts the key's previous upsert or, if it is the key's first correction, the original facts.
    """
    upserts = corrections.filter("change_type = 'upsert'").selectExpr(
        *FACT_KEY, *AMOUNT_COLUMNS, "1 AS sign"
    )
    previous_upserts = corrections.filter("former.change_type = 'upsert'").selectExpr(
        *FACT_KEY, *(f"former.{column}" for column in AMOUNT_COLUMNS)
    )
    original_facts = lookup_join(
        facts,
        corrections.filter("former IS NULL").select(FACT_KEY),
        FACT_KEY,
        "left_semi",
    )
    return upserts.unionByName(
        previous_upserts.unionByName(original_facts).selectExpr("*", "-1 AS sign")
    )


def _aggregate_deltas(deltas: DataFrame, customers: DataFrame) -> DataFrame:
    measures = [
        F.expr("sum(sign) AS row_count"),
        sum_or_zero("if(sign < 0, -revenue, revenue)").alias("net_revenue"),
        sum_or_zero(f"if(sign < 0, -({ROW_GROSS_SQL}), {ROW_GROSS_SQL})").alias(
            "gross_revenue"
        ),
    ]
    return join_and_aggregate(
        deltas.withColumns(year_and_week()),
        customers,
        "customer_id",
        _WEEK_KEY,
        measures,
    )


def _apply_deltas(totals: DataFrame, deltas: DataFrame) -> DataFrame:
    amount_exprs = (
        total(column).alias(column) for column in ("net_revenue", "gross_revenue")
    )
    updated_totals = (
        deltas.unionByName(totals)
        .groupBy(_WEEK_KEY)
        .agg(F.expr("sum(row_count) AS row_count"), *amount_exprs)
    )
    return updated_totals.filter("row_count > 0")
