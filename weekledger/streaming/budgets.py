"""Streaming alerts for campaigns whose spend reaches a budget threshold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekledger.functions.money import (
    AMOUNT_TYPE,
    AMOUNT_COLUMNS,
    ROW_GROSS_SQL,
    TOTAL_TYPE,
    cast_to_total,
    to_cents_sql,
)
from weekledger.operators.joins import HotKeys, lookup_join, spread
from weekledger.sinks.tables import StoredTable
from weekledger.sources.tables import CAMPAIGNS, FACTS, Source
from weekledger.storage import (
    materialize,
    materialize_with_metrics,
    resolve_output_folder,
)
from weekledger.streaming.batches import CATCH_UP, Pace, is_batch_pending

THRESHOLD_PERCENTAGES = (80, 100)

# A campaign's loads are grouped into 16-day blocks, or one-minute blocks if the campaign is a hot key.
_LONG_BLOCK = "unix_date(date(loaded_at)) div 16"
_SHORT_BLOCK = (
    "1440L * unix_date(date(loaded_at)) + 60 * hour(loaded_at) + minute(loaded_at)"
)

# Campaigns booked at about the same time have adjacent ids and tend to appear in the same batches.
_CAMPAIGN_BUCKET = "pmod(campaign_id div 4096, 256)"

# Spend is stored in cents: a bigint holds nine million times the largest budget and is fast to sum.
_LOADS_SCHEMA = "campaign_id bigint, loaded_at timestamp_ntz, cents bigint"
_BALANCES_SCHEMA = "campaign_id bigint, cents bigint"
_ALERTS_SCHEMA = f"campaign_id bigint, threshold_pct int, reached_at timestamp_ntz, spend {TOTAL_TYPE}, budget {AMOUNT_TYPE}"


def stream_budget_alerts(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Maintain ``budget_alerts``: the loads at which a campaign's gross first reached 80% and 100% of budget.

    Later credits neither retract an alert nor let it fire again. Only campaigns in the current batch are
    evaluated, each from its earliest load in the batch onwards. If that load is late or continues a
    partial load, the campaign's alerts are recomputed from that point. Budgets are assumed not to change.
    """
    facts = pace.read(
        spark, source, FACTS, "campaign_id", *AMOUNT_COLUMNS, "loaded_at"
    ).filter("campaign_id IS NOT NULL")
    spend = facts.selectExpr(
        "campaign_id", "loaded_at", f"{to_cents_sql(ROW_GROSS_SQL)} AS cents"
    )
    budgets = CAMPAIGNS.read(spark, source, "campaign_id", "budget").filter(
        "budget > 0"
    )
    output_dir = resolve_output_folder(spark, output, "stream_budget_alerts")
    loads = StoredTable(
        spark,
        f"{output_dir}/campaign_loads",
        _LOADS_SCHEMA,
        dated_by="loaded_at",
        rebalance=False,
    )
    balances = StoredTable(
        spark,
        f"{output_dir}/campaign_balances",
        _BALANCES_SCHEMA,
        split_by=_CAMPAIGN_BUCKET,
    )
    alerts = StoredTable(
        spark, f"{output_dir}/budget_alerts", _ALERTS_SCHEMA, split_by=_CAMPAIGN_BUCKET
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if not is_batch_pending(alerts, batch_id):
            return
        total_cents = F.expr("sum(cents) AS cents")
        deltas, metrics = materialize_with_metrics(
            batch.groupBy("campaign_id").agg(
                total_cents,
                F.expr("min(loaded_at) AS since"),
                F.expr("count(*) AS facts"),
            ),
            F.expr("sum(facts) AS facts"),
            *map(
                F.expr,
                (
                    "min(since) AS since",
                    "min(campaign_id) AS lowest",
                    "max(campaign_id) AS highest",
                ),
            ),
        )
        if metrics["since"] is None:
            return
        deltas = deltas.drop("facts")
        row_count = metrics["facts"]
        if is_batch_pending(loads, batch_id):
            loads.append(_aggregate_spend_per_load(batch, row_count), batch_id)
        if is_batch_pending(balances, batch_id):
            affected_partitions = balances.partitions_of(deltas)
            balance_entries = deltas.drop("since").unionByName(
                balances.read(affected_partitions)
            )
            balances.replace(
                affected_partitions,
                balance_entries.groupBy("campaign_id").agg(total_cents),
                batch_id,
            )

        affected_campaigns = deltas.drop("cents")
        in_id_range = F.col("campaign_id").between(
            metrics["lowest"], metrics["highest"]
        )
        recent_loads = loads.read(
            loads.partitions_between(metrics["since"].date())
        ).filter(in_id_range)
        recent_loads = recent_loads.filter(
            f"loaded_at >= TIMESTAMP_NTZ'{metrics['since']}'"
        )
        if loads.version > 1:
            recent_loads = lookup_join(
                recent_loads,
                affected_campaigns,
                "campaign_id",
                count=recent_loads.count(),
            )
            recent_loads = materialize(
                recent_loads.filter("loaded_at >= since").drop("since")
            )
            row_count = recent_loads.count()
        balances_with_budgets = balances.read(balances.partitions_of(deltas)).join(
            budgets.filter(in_id_range), "campaign_id"
        )
        existing_alerts = alerts.read(alerts.partitions_of(deltas)).join(
            affected_campaigns, "campaign_id"
        )
        _update_alerts(
            alerts,
            existing_alerts,
            _find_threshold_breaches(recent_loads, row_count, balances_with_budgets),
            batch_id,
        )

    return pace.run(spend, process_batch, alerts)


def _aggregate_spend_per_load(batch: DataFrame, row_count: int) -> DataFrame:
    """Sum the spend of ``row_count`` facts per campaign and load, salting the key so a large load cannot skew a task.

    Rows are range-partitioned by load time so that each task writes to few table partitions.
    """
    key_columns = ["loaded_at", "campaign_id", "share"]
    salted = spread(
        batch.withColumn("share", F.spark_partition_id()),
        row_count,
        *key_columns,
        by_range=True,
    )
    return (
        salted.groupBy(key_columns)
        .agg(F.expr("sum(cents) AS cents"))
        .select("campaign_id", "loaded_at", "cents")
    )


def _update_alerts(
    alerts: StoredTable, existing_alerts: DataFrame, breaches: DataFrame, batch_id: int
) -> None:
    """Append new alerts, rewriting a partition only if one of its ``existing_alerts`` is no longer valid."""
    key_columns = ["campaign_id", "threshold_pct"]
    candidates = breaches.selectExpr(
        "*", "true AS holds", "false AS stored"
    ).unionByName(
        existing_alerts.selectExpr(
            "* EXCEPT (since)", "reached_at < since AS holds", "true AS stored"
        )
    )
    earliest_exprs = (
        f"min((reached_at, spend, budget)) FILTER (WHERE {flag}) AS {flag}"
        for flag in ("holds", "stored")
    )
    changes = materialize(
        candidates.groupBy(key_columns)
        .agg(*map(F.expr, earliest_exprs))
        .filter("NOT holds <=> stored")
    )
    affected_partitions = alerts.partitions_of(changes.filter("stored IS NOT NULL"))
    upserts = changes.filter("holds IS NOT NULL").select(*key_columns, "holds.*")
    alerts.replace(
        affected_partitions,
        alerts.read(affected_partitions)
        .join(changes, key_columns, "left_anti")
        .unionByName(upserts),
        batch_id,
    )


def _find_threshold_breaches(
    recent_loads: DataFrame, row_count: int, balances_with_budgets: DataFrame
) -> DataFrame:
    """Find loads, among the ``row_count`` most recent, at which a campaign's spend met or exceeded a threshold.

    Each time block's opening spend is derived by working back from the current balance. Per-load running
    totals are computed only for blocks that start below a threshold and have enough charges to reach it.
    Multiplying a percentage by a budget gives the threshold in cents.
    """
    is_hot_key = HotKeys(recent_loads, "campaign_id").test("campaign_id")
    loads = recent_loads.selectExpr(
        "*", f"if({is_hot_key}, {_SHORT_BLOCK}, {_LONG_BLOCK}) AS block"
    )
    can_reach_threshold = "pct * budget > opening AND pct * budget <= opening + charged"
    sum_exprs = map(
        F.expr, ("sum(cents) AS added", "sum(greatest(cents, 0)) AS charged")
    )
    loads = spread(loads, row_count, "campaign_id", "block")
    candidate_blocks = (
        spread(
            loads.groupBy("campaign_id", "block").agg(*sum_exprs),
            row_count,
            "campaign_id",
        )
        .join(balances_with_budgets, "campaign_id")
        .selectExpr(
            "*",
            "cents - sum(added) OVER (PARTITION BY campaign_id ORDER BY block DESC) AS opening",
        )
        .selectExpr(
            "*",
            f"filter(array{THRESHOLD_PERCENTAGES}, pct -> {can_reach_threshold}) AS thresholds",
        )
        .filter("size(thresholds) > 0")
        .select("campaign_id", "block", "budget", "opening", "thresholds")
    )
    running_window = "OVER (PARTITION BY campaign_id, block ORDER BY loaded_at)"
    return (
        loads.join(candidate_blocks, ["campaign_id", "block"])
        .selectExpr("*", f"opening + sum(cents) {running_window} AS spend")
        .selectExpr(
            "campaign_id",
            "explode(thresholds) AS threshold_pct",
            "loaded_at AS reached_at",
            "spend",
            "budget",
        )
        .filter("spend >= threshold_pct * budget")
        .withColumn("spend", cast_to_total("spend * 0.01"))
    )
