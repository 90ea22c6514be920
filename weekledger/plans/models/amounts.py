"""Cost imputation and anomaly detection based on per-campaign baselines."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from weekledger.operators.norms import Baselines, fit_baselines
from weekledger.periods import DEFAULT_AS_OF, AsOf
from weekledger.sinks.tables import write_table
from weekledger.sources.tables import CAMPAIGNS, CUSTOMERS, FACT_KEY, FACTS, Source
from weekledger.storage import resolve_output_folder

_COST_RATIO = "try_divide(double(cost), revenue)"
_MEASURES = {
    "level": "revenue",
    "cost_ratio": _COST_RATIO,
    "data_ratio": "1 + try_divide(double(datacost), cost)",
}
# Anomaly reason -> (actual amount, expected amount, measure whose spread scales the deviation).
_ANOMALY_CHECKS = {
    "revenue_unusual": ("abs(double(revenue))", "usual_level", "level"),
    "cost_does_not_fit_revenue": (
        "double(cost)",
        "revenue * usual_cost_ratio",
        "cost_ratio",
    ),
    "datacost_does_not_fit_cost": (
        "double(cost) + datacost",
        "cost * usual_data_ratio",
        "data_ratio",
    ),
}


def _fit_campaign_baselines(
    spark: SparkSession, source: Source, facts: DataFrame, measures: Mapping[str, str]
) -> Baselines:
    customers = CUSTOMERS.read(spark, source, "customer_id", "segment")
    return fit_baselines(
        facts,
        customers,
        CAMPAIGNS.read(spark, source, "campaign_id", "channel"),
        measures,
    )


def missing_cost_imputation(
    spark: SparkSession,
    source: Source,
    *,
    as_of: AsOf = DEFAULT_AS_OF,
    backtest: bool = True,
) -> DataFrame:
    """Impute missing costs as revenue times the baseline cost ratio, for facts with non-null revenue.

    With ``backtest``, the cutoff month is held out from fitting and its known costs are estimated
    too, so ``estimated_cost`` can be compared with ``cost``.
    """
    facts = FACTS.read(
        spark, source, *FACT_KEY, "revenue", "cost", within=[as_of.history]
    )
    facts = facts.filter("revenue IS NOT NULL")
    is_holdout = f"date >= DATE'{as_of.cutoff.replace(day=1)}'" if backtest else "false"
    baselines = _fit_campaign_baselines(
        spark, source, facts, {"cost_ratio": f"if({is_holdout}, NULL, {_COST_RATIO})"}
    )
    facts_to_impute = baselines.added_to(facts.filter(f"cost IS NULL OR {is_holdout}"))
    return facts_to_impute.selectExpr(
        *facts.columns, "revenue * usual_cost_ratio AS estimated_cost"
    )


def fact_anomaly_scores(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    review_from: float = 10.0,
) -> DataFrame:
    """Return every fact with an anomaly ``score`` and, if flagged for review, the primary ``reason``.

    Three deviations from the campaign baseline are computed, each scaled by its typical spread:
    revenue, cost given revenue, and data cost given cost. The score is their Euclidean norm, about 1
    for a typical fact. A credit that reverses a typical day's amounts is not anomalous, and a null
    amount contributes zero deviation. ``net_at_stake`` is revenue minus the revenue implied by the
    cost. All rows are written to ``fact_scores``, and those scoring at least ``review_from`` are
    also written to ``review_list``.
    """
    facts = FACTS.read(spark, source)
    baselines = _fit_campaign_baselines(spark, source, facts, _MEASURES)
    deviations = [
        f"coalesce({_log_distance_sql(amount, expected)} / {baselines.spreads[measure]}D, 0) AS {reason}"
        for reason, (amount, expected, measure) in _ANOMALY_CHECKS.items()
    ]
    reason_cases = " ".join(
        f"WHEN {reason} THEN '{reason}'" for reason in _ANOMALY_CHECKS
    )
    scores = (
        baselines.added_to(facts)
        .selectExpr("*", *deviations)
        .selectExpr(
            "*",
            f"sqrt({' + '.join(f'pow({reason}, 2)' for reason in _ANOMALY_CHECKS)}) AS score",
        )
        .selectExpr(
            *facts.columns,
            "score",
            f"score >= {review_from}D AS needs_review",
            f"if(score >= {review_from}D, CASE greatest({', '.join(_ANOMALY_CHECKS)}) {reason_cases} END, NULL) AS reason",
            "revenue - coalesce(cost / usual_cost_ratio, usual_level) AS net_at_stake",
        )
    )
    folder = resolve_output_folder(spark, output, "fact_anomaly_scores")
    stored_scores = write_table(scores, folder, "fact_scores")
    write_table(
        stored_scores.filter("needs_review").drop("needs_review").hint("rebalance"),
        folder,
        "review_list",
    )
    return stored_scores


def _log_distance_sql(amount: str, expected: str) -> str:
    """Return SQL for the distance between two amounts on a signed log1p scale, which is smooth through zero."""
    transformed = (
        f"if({value} < 0, 1 / (1 - ({value})), 1 + {value})"
        for value in (amount, expected)
    )
    return f"abs(ln({' / '.join(transformed)}))"
