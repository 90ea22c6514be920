"""Match corrections to the recently loaded facts that they refer to."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekledger.functions.money import (
    AMOUNT_TYPE,
    TOTAL_TYPE,
    cast_to_total,
    sum_or_zero,
)
from weekledger.operators.joins import lookup_join
from weekledger.operators.loads import build_date_filter
from weekledger.operators.sequences import assign_range_blocks, with_running_aggregates
from weekledger.sinks.tables import StoredTable
from weekledger.sources.tables import CORRECTIONS, FACT_KEY, FACTS, Source
from weekledger.storage import materialize, resolve_output_folder
from weekledger.streaming.batches import CATCH_UP, Pace, is_batch_pending

# A correction matches facts with the same key that were loaded at most this long before it.
LOOKBACK = timedelta(days=30)

_FACT_COLUMNS = [*FACT_KEY, "loaded_at", "revenue"]
_CHANGE_COLUMNS = ["change_id", "changed_at", *FACT_KEY]
_MATCHES_SCHEMA = (
    f"{CORRECTIONS.schema_of(*_CHANGE_COLUMNS)}, matches bigint, last_loaded_at timestamp_ntz,"
    f" old_revenue {TOTAL_TYPE}, new_revenue {AMOUNT_TYPE}"
)


def stream_correction_match(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Maintain ``correction_matches``, which matches each correction to facts loaded in the preceding 30 days.

    ``matches`` is 0 if there are no recent facts. Either stream may run ahead: facts are retained in
    ``loaded_facts`` for future corrections, and new facts trigger rematching of corrections with the
    same key. Both tables are partitioned by business date, so a batch reads only its own dates.
    """
    facts = pace.read(spark, source, FACTS, *_FACT_COLUMNS).dropna(subset=FACT_KEY)
    changes = pace.read(
        spark, source, CORRECTIONS, *_CHANGE_COLUMNS, "revenue"
    ).withColumnRenamed("revenue", "new_revenue")
    output_dir = resolve_output_folder(spark, output, "stream_correction_match")
    loaded_facts = StoredTable(
        spark, f"{output_dir}/loaded_facts", facts.schema.toDDL(), dated_by="date"
    )
    matches = StoredTable(
        spark, f"{output_dir}/correction_matches", _MATCHES_SCHEMA, dated_by="date"
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if not is_batch_pending(matches, batch_id):
            return
        new_facts = batch.filter("change_id IS NULL").select(_FACT_COLUMNS)
        if is_batch_pending(loaded_facts, batch_id):
            loaded_facts.append(new_facts, batch_id)

        pending_changes = batch.filter("change_id IS NOT NULL").select(changes.columns)
        if candidate_partitions := matches.partitions_of(new_facts):
            pending_changes = pending_changes.unionByName(
                _filter_candidate_changes(
                    matches.read(candidate_partitions), new_facts
                ).select(changes.columns)
            )
        pending_changes = materialize(pending_changes.distinct())
        candidate_facts = loaded_facts.read(
            loaded_facts.partitions_of(pending_changes)
        ).filter(build_date_filter(pending_changes))
        affected_partitions = matches.partitions_of(pending_changes)
        unchanged_matches = matches.read(affected_partitions).join(
            pending_changes, "change_id", "left_anti"
        )
        matches.replace(
            affected_partitions,
            match_corrections(pending_changes, candidate_facts).unionByName(
                unchanged_matches
            ),
            batch_id,
        )

    combined_stream = facts.unionByName(changes, allowMissingColumns=True)
    return pace.run(combined_stream, process_batch, matches).drop(
        "changed_at", *FACT_KEY
    )


def _filter_candidate_changes(changes: DataFrame, facts: DataFrame) -> DataFrame:
    """Return changes made between their key's first load in ``facts`` and ``LOOKBACK`` after its last load."""
    load_ranges = facts.groupBy(FACT_KEY).agg(
        F.expr("min(loaded_at) AS first"), F.expr("max(loaded_at) AS last")
    )
    in_lookback_window = (
        f"changed_at >= first AND changed_at - INTERVAL {LOOKBACK.days} DAYS <= last"
    )
    return lookup_join(changes, materialize(load_ranges), FACT_KEY).filter(
        in_lookback_window
    )


def match_corrections(changes: DataFrame, facts: DataFrame) -> DataFrame:
    """Return each of the distinct ``changes`` with the count, latest load time and revenue of its recent facts.

    A key may have many changes and facts, so a many-to-many join is avoided. Both are unioned into a timeline,
    and each change takes the difference between the running fact totals at its timestamp and ``LOOKBACK`` earlier.
    """
    loads = (
        lookup_join(facts, changes.select(FACT_KEY).distinct(), FACT_KEY, "left_semi")
        .groupBy(*FACT_KEY, F.expr("loaded_at AS instant"))
        .agg(
            F.expr("count(*) AS facts"),
            F.expr("count(revenue) AS values"),
            sum_or_zero("revenue").alias("net"),
        )
        .selectExpr("*", "0 AS side")
    )
    # Timestamp ties sort by side: window start (-1), loads (0), window end (1), so both bounds are inclusive.
    window_bounds = f"stack(2, changed_at - INTERVAL {LOOKBACK.days} DAYS, -1, changed_at, 1) AS (instant, side)"
    events = loads.unionByName(
        changes.selectExpr("*", window_bounds), allowMissingColumns=True
    )
    timeline = assign_range_blocks(events, *FACT_KEY, "instant", "side", "change_id")
    running_sums = {f"{name}_so_far": name for name in ("facts", "values", "net")}
    return (
        with_running_aggregates(
            timeline,
            FACT_KEY,
            "block",
            ["instant", "side"],
            running_sums,
            {"newest": "if(side = 0, instant, NULL)"},
        )
        .filter("side != 0")
        .groupBy(changes.columns)
        .agg(
            F.expr("coalesce(sum(side * facts_so_far), 0) AS matches"),
            F.expr(
                "if(sum(side * facts_so_far) > 0, max(newest), NULL) AS last_loaded_at"
            ),
            F.when(
                F.expr("sum(side * values_so_far) > 0"),
                cast_to_total("sum(side * net_so_far)"),
            ).alias("old_revenue"),
        )
    )
