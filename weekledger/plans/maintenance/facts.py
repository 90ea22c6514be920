"""Fact table maintenance: validation, deduplication and corrections."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekledger.functions.money import AMOUNT_COLUMNS, amount_sums, cast_to_total
from weekledger.functions.weeks import year_and_week
from weekledger.operators.changes import (
    CORRECTION_COLUMNS,
    CORRECTION_REJECT_REASON,
    apply_corrections,
    get_superseding_corrections,
    get_latest_corrections,
)
from weekledger.operators.joins import fits_in_broadcast, lookup_join
from weekledger.operators.loads import DELIVERIES_SCHEMA, PendingDeliveries
from weekledger.sinks.tables import StoredTable, write_table, write_with_quarantine
from weekledger.sources.tables import CORRECTIONS, CUSTOMERS, FACT_KEY, FACTS, Source
from weekledger.storage import materialize, resolve_output_folder

# Dates before this one are placeholders.
MIN_VALID_DATE = date(2000, 1, 1)

_STATUS = f"""
    CASE WHEN date IS NULL THEN 'no_date'
         WHEN date < DATE'{MIN_VALID_DATE}' OR date > date(loaded_at) THEN 'bad_date'
         WHEN is_unknown THEN 'unknown_customer'
         WHEN coalesce(revenue, cost, datacost) IS NULL THEN 'no_amounts'
         ELSE 'published'
    END
"""


def fact_validate_publish(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish valid facts partitioned by year and week, and quarantine invalid facts with their status.

    A single write populates both ``validated_facts`` (partitioned as ``year=.../raw_week=...``) and
    ``quarantine/invalid_facts``, so every fact lands unchanged in exactly one table. Returns the row
    counts and sums of the written data, which reconcile with the input.
    """
    facts_with_status = (
        _flag_unknown_customers(
            FACTS.read(spark, source), CUSTOMERS.read(spark, source, "customer_id")
        )
        .selectExpr(*FACTS.types, f"{_STATUS} AS status")
        .withColumns(year_and_week("if(status = 'published', date, NULL)"))
    )
    folder = resolve_output_folder(spark, output, "fact_validate_publish")
    columns_by_table = dict.fromkeys(
        ["validated_facts", "quarantine/invalid_facts"], [*FACTS.types, "status"]
    )
    published, quarantined = write_with_quarantine(
        facts_with_status,
        "status = 'published'",
        folder,
        columns_by_table,
        ["year", "raw_week"],
    )
    written_facts = published.unionByName(quarantined)
    return written_facts.groupBy("status", "year", "raw_week").agg(
        F.expr("count(*) AS row_count"), *amount_sums()
    )


def _flag_unknown_customers(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Add an ``is_unknown`` flag for facts with no matching customer.

    If the known IDs are too large to broadcast, join on the unknown IDs instead, which usually fit.
    """
    known_ids = customers.selectExpr("customer_id", "true AS listed")
    if fits_in_broadcast(known_ids):
        return lookup_join(facts, known_ids, "customer_id", "left").selectExpr(
            "*", "listed IS NULL AS is_unknown"
        )
    unknown_ids = (
        facts.select("customer_id")
        .distinct()
        .join(known_ids, "customer_id", "left_anti")
    )
    flagged_facts = lookup_join(
        facts,
        materialize(unknown_ids.selectExpr("customer_id", "true AS unlisted")),
        "customer_id",
        "left",
    )
    return flagged_facts.selectExpr(
        "*", "unlisted OR customer_id IS NULL AS is_unknown"
    )


def fact_latest_load(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write a fact table deduplicated by date, customer and campaign, keeping the most recently loaded row.

    Ties within a load are broken by the largest amounts, so the result is independent of row order.
    ``versions`` and ``dropped_revenue`` record what was deduplicated. Facts with an incomplete key
    are written to ``quarantine/keyless_facts``.
    """
    facts = FACTS.read(spark, source)
    has_key = " AND ".join(f"{column} IS NOT NULL" for column in FACT_KEY)
    latest_facts = (
        facts.filter(has_key)
        .groupBy(FACT_KEY)
        .agg(
            F.expr("max(struct(loaded_at, revenue, cost, datacost)) AS kept"),
            F.expr("count(*) AS versions"),
            F.expr("sum(revenue) AS all_revenue"),
        )
        .select(
            *FACT_KEY,
            *(f"kept.{column}" for column in (*AMOUNT_COLUMNS, "loaded_at")),
            "versions",
            cast_to_total("all_revenue - coalesce(kept.revenue, 0)").alias(
                "dropped_revenue"
            ),
        )
    )
    folder = resolve_output_folder(spark, output, "fact_latest_load")
    write_table(facts.filter(f"NOT ({has_key})"), folder, "quarantine/keyless_facts")
    return write_table(latest_facts, folder, "latest_facts")


def fact_corrections_merge(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Merge the correction log into ``merged_facts``, the stored copy of the facts, and return that table.

    Each run incrementally loads new source facts and any corrections that are now the latest for
    their key. A late-arriving fact does not override an existing correction. Only partitions that
    contain a new correction, or part of a load that has since grown, are rewritten; a run with no new
    data leaves the table untouched. The merge is atomic for readers. Corrections that cannot be
    applied are written to ``quarantine/corrections``.
    """
    corrections = CORRECTIONS.read(spark, source)
    folder = resolve_output_folder(spark, output, "fact_corrections_merge")
    invalid_corrections = corrections.selectExpr(
        "*", f"{CORRECTION_REJECT_REASON} AS fault"
    ).filter("fault IS NOT NULL")
    write_table(invalid_corrections, folder, "quarantine/corrections")

    facts_table = StoredTable(
        spark,
        f"{folder}/merged_facts",
        f"{FACTS.schema}, change_id bigint",
        dated_by="date",
    )
    deliveries_table = StoredTable(
        spark, f"{folder}/merged_deliveries", DELIVERIES_SCHEMA
    )
    corrections_schema = CORRECTIONS.schema_of(*CORRECTION_COLUMNS)
    corrections_table = StoredTable(
        spark, f"{folder}/merged_corrections", corrections_schema, dated_by="date"
    )
    pending = PendingDeliveries(
        FACTS.read(spark, source),
        deliveries_table.read(),
        interrupted=facts_table.progress == deliveries_table.version,
    )
    new_corrections = materialize(
        get_superseding_corrections(
            get_latest_corrections(corrections), corrections_table.read()
        ).drop("former")
    )
    if not pending and new_corrections.isEmpty() and facts_table.version:
        return facts_table.read()

    # Commit the facts first: retrying an interrupted merge just replaces the same rows again.
    affected_partitions = facts_table.partitions_of(
        new_corrections.select("date").union(pending.regrown.select("date"))
    )
    existing_facts = facts_table.read(affected_partitions)
    corrected_keys = corrections_table.read(
        corrections_table.partitions_of(pending.deliveries)
    ).select(FACT_KEY)
    facts = (
        pending.without_regrown(existing_facts.filter("change_id IS NULL"))
        .unionByName(existing_facts.filter("change_id IS NOT NULL"))
        .unionByName(
            lookup_join(pending.facts(), corrected_keys, FACT_KEY, "left_anti"),
            allowMissingColumns=True,
        )
    )
    facts_table.replace(
        affected_partitions,
        apply_corrections(facts, new_corrections),
        deliveries_table.version,
    )
    affected_partitions = corrections_table.partitions_of(new_corrections)
    corrections_table.replace(
        affected_partitions,
        get_latest_corrections(
            corrections_table.read(affected_partitions).unionByName(new_corrections)
        ),
    )
    deliveries_table.overwrite(
        pending.without_regrown(deliveries_table.read()).unionByName(pending.deliveries)
    )
    return facts_table.read()
