"""Current and point-in-time customer segments, derived from the segment change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekledger.functions.money import net_and_gross_sums, total
from weekledger.functions.weeks import year_and_week
from weekledger.operators.changes import get_daily_segment_changes, get_latest_per_key
from weekledger.operators.weekly import FACT_COLUMNS
from weekledger.periods import DEFAULT_AS_OF, AsOf
from weekledger.sinks.tables import StoredTable, write_table
from weekledger.sources.tables import CUSTOMERS, FACTS, SEGMENT_CHANGES, Source
from weekledger.storage import resolve_output_folder


def customer_dimension_upsert(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    as_of: AsOf = DEFAULT_AS_OF,
) -> DataFrame:
    """Upsert each customer's effective segment as of the cutoff into the stored ``dim_customer`` table.

    Each run first merges new and changed source customers. Customers found only in the change log are
    inserted. ``old_segment`` and ``outcome`` record how the change log affected each row in this run.
    """
    folder = resolve_output_folder(spark, output, "customer_dimension_upsert")
    schema = (
        f"{CUSTOMERS.schema}, source_segment string, old_segment string, outcome string"
    )
    customers_table = StoredTable(spark, f"{folder}/{CUSTOMERS.name}", schema)
    merged_customers = _merge_customers(
        customers_table.read(), CUSTOMERS.read(spark, source)
    )
    effective_changes = SEGMENT_CHANGES.read(spark, source).filter(
        f"effective_date <= DATE'{as_of.cutoff}'"
    )
    latest_changes = get_latest_per_key(
        effective_changes,
        ["customer_id"],
        ["effective_date", "recorded_at", "change_id"],
    )

    customers_table.overwrite(
        merged_customers.selectExpr(
            "* EXCEPT (segment)", "segment AS old_segment", "true AS listed"
        )
        .join(
            latest_changes.selectExpr(
                "customer_id", "segment AS assigned", "change_id"
            ),
            "customer_id",
            "full",
        )
        .selectExpr("*", "if(change_id IS NULL, old_segment, assigned) AS segment")
        .selectExpr(
            *CUSTOMERS.types,
            "source_segment",
            "old_segment",
            """CASE WHEN listed IS NULL THEN 'inserted'
                    WHEN segment <=> old_segment THEN 'unchanged'
                    ELSE 'updated'
               END AS outcome""",
        )
    )
    return customers_table.read().drop("source_segment")


def _merge_customers(
    stored_customers: DataFrame, source_customers: DataFrame
) -> DataFrame:
    """Merge stored and source customers, keeping the stored segment unless the source segment has changed."""
    existing = stored_customers.selectExpr("customer_id", "struct(*) AS old")
    incoming = source_customers.selectExpr("customer_id", "struct(*) AS new")
    attribute_columns = (
        column for column in CUSTOMERS.types if column not in ("customer_id", "segment")
    )
    return existing.join(incoming, "customer_id", "full").selectExpr(
        "customer_id",
        *(
            f"if(new IS NULL, old.{column}, new.{column}) AS {column}"
            for column in attribute_columns
        ),
        "if(new IS NULL OR new.segment <=> old.source_segment, old.segment, new.segment) AS segment",
        "if(new IS NULL, old.source_segment, new.segment) AS source_segment",
    )


def segment_history(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write ``segment_history``, an SCD Type 2 table of customer segments with no gaps or overlaps.

    ``valid_to`` is exclusive, and null for the latest version. A change that repeats the segment
    already in effect does not create a new version.
    """
    customer_window = "OVER (PARTITION BY customer_id ORDER BY effective_date)"
    history = (
        get_daily_segment_changes(SEGMENT_CHANGES.read(spark, source))
        .selectExpr("*", f"lag(struct(segment)) {customer_window} AS previous")
        .filter("previous IS NULL OR NOT (segment <=> previous.segment)")
        .selectExpr(
            "customer_id",
            f"row_number() {customer_window} AS version",
            "segment",
            "effective_date AS valid_from",
            f"lead(effective_date) {customer_window} AS valid_to",
            "change_id",
        )
    )
    return write_table(
        history,
        resolve_output_folder(spark, output, "segment_history"),
        "segment_history",
    )


def point_in_time_segment_revenue(
    spark: SparkSession, source: Source, *, as_of: AsOf = DEFAULT_AS_OF
) -> DataFrame:
    """Aggregate weekly revenue for both years by each customer's segment as of the fact date.

    Before a customer's first logged change, the segment from the customer table applies. ``moved_net``
    is the revenue that the standard report attributes differently. The as-of join unions changes and
    daily totals into one timeline per customer, so each day matches at most one change.
    """
    daily_totals = (
        FACTS.read(spark, source, *FACT_COLUMNS, within=as_of.both_years)
        .groupBy("customer_id", "date")
        .agg(F.expr("count(*) AS row_count"), *net_and_gross_sums())
    )
    changes = get_daily_segment_changes(SEGMENT_CHANGES.read(spark, source)).selectExpr(
        "customer_id", "effective_date AS date", "struct(segment) AS change"
    )
    running_window = "OVER (PARTITION BY customer_id ORDER BY date, row_count NULLS FIRST ROWS UNBOUNDED PRECEDING)"
    customers = CUSTOMERS.read(
        spark, source, "customer_id", "segment"
    ).withColumnRenamed("segment", "listed_segment")
    return (
        daily_totals.unionByName(changes, allowMissingColumns=True)
        .selectExpr("*", f"last(change, true) {running_window} AS in_force")
        .filter("row_count IS NOT NULL")
        .join(customers, "customer_id")
        .withColumns(
            {
                "segment": F.expr(
                    "if(in_force IS NULL, listed_segment, in_force.segment)"
                ),
                **year_and_week(),
            }
        )
        .filter("segment IS NOT NULL")
        .groupBy("segment", "year", "raw_week")
        .agg(
            F.expr("sum(row_count) AS row_count"),
            total("net").alias("net_revenue"),
            total("gross").alias("gross_revenue"),
            total("net", where="NOT (segment <=> listed_segment)").alias("moved_net"),
        )
    )
