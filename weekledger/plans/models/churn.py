"""Churn prediction for active customers."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekledger.operators.regression import weighted_sum_sql
from weekledger.periods import DAY, DEFAULT_AS_OF, AsOf, Period
from weekledger.sources.tables import FACTS, Source
from weekledger.storage import materialize_with_metrics

QUARTER_DAYS = 91
REGULARIZATION = 0.02

_PAST_YEAR_WINDOW = "OVER (PARTITION BY customer_id ORDER BY quarter RANGE BETWEEN 3 PRECEDING AND CURRENT ROW)"
# Features as of the end of each quarter in which the customer was active.
_FEATURES = {
    "idle_share": f"idle_days / {QUARTER_DAYS}",
    "log_idle_days": "log1p(idle_days)",
    "active_share": f"active_days / {QUARTER_DAYS}",
    "active_share_of_year": f"sum(active_days) {_PAST_YEAR_WINDOW} / {4 * QUARTER_DAYS}",
    "active_quarters": f"double(count(*) {_PAST_YEAR_WINDOW})",
}


def customer_churn_scores(
    spark: SparkSession,
    source: Source,
    *,
    as_of: AsOf = DEFAULT_AS_OF,
    backtest: bool = True,
) -> DataFrame:
    """Predict the probability that each customer active in the last quarter has no facts in the next.

    A logistic regression is trained on recency and frequency features from all earlier pairs of
    consecutive 13-week quarters. With ``backtest``, the last complete quarter is held out and
    ``lapsed`` marks who churned in it; otherwise the scores apply to the upcoming quarter.
    """
    facts = FACTS.read(spark, source, "date", "customer_id").filter(
        "customer_id IS NOT NULL"
    )
    history_end = as_of.history.whole_weeks().last
    train_end = history_end - (QUARTER_DAYS if backtest else 0) * DAY
    train_period = Period(as_of.history.first, train_end)
    latest_quarter = (train_period.days - 1) // QUARTER_DAYS

    is_training_row = f"quarter BETWEEN 1 AND {latest_quarter - 1}"
    features, metrics = materialize_with_metrics(
        _build_quarterly_features(facts, train_period),
        F.expr(f"count_if({is_training_row}) AS examples"),
        F.expr(f"count_if({is_training_row} AND label = 1) AS lapses"),
    )
    log_odds = _fit_log_odds_sql(
        features.filter(is_training_row), metrics["examples"], metrics["lapses"]
    )
    scores = features.filter(f"quarter = {latest_quarter}").selectExpr(
        "customer_id", "last_date", f"1 / (1 + exp(-{log_odds})) AS score"
    )
    if not backtest:
        return scores
    retained_customers = (
        facts.filter(Period(train_end + DAY, history_end).holds())
        .groupBy("customer_id")
        .count()
    )
    scores_with_outcomes = scores.join(retained_customers, "customer_id", "left")
    return scores_with_outcomes.selectExpr(
        "customer_id", "last_date", "count IS NULL AS lapsed", "score"
    )


def _build_quarterly_features(facts: DataFrame, period: Period) -> DataFrame:
    """Build features per customer and active quarter. ``label`` is 1 if the next quarter has no facts.

    Quarters are aligned to the end of the period, so the first may be partial. A quarter's active days
    fit in two 64-bit masks, so the distinct count needs no extra shuffle.
    """
    offset = f"(datediff(date, DATE'{period.first}') + {-period.days % QUARTER_DAYS})"
    bit_counts = (
        f"bit_count(bit_or(if(day div 64 = {bucket}, shiftleft(1L, day % 64), 0)))"
        for bucket in (0, 1)
    )
    next_active_quarter = (
        "lead(quarter) OVER (PARTITION BY customer_id ORDER BY quarter)"
    )
    return (
        facts.filter(period.holds())
        .selectExpr(
            "*",
            f"int({offset} div {QUARTER_DAYS}) AS quarter",
            f"{offset} % {QUARTER_DAYS} AS day",
        )
        .groupBy("customer_id", "quarter")
        .agg(
            F.expr("max(date) AS last_date"),
            F.expr(f"{QUARTER_DAYS - 1} - max(day) AS idle_days"),
            F.expr(f"{' + '.join(bit_counts)} AS active_days"),
        )
        .selectExpr(
            "customer_id",
            "quarter",
            "last_date",
            *(f"{feature} AS {name}" for name, feature in _FEATURES.items()),
            f"if({next_active_quarter} = quarter + 1, 0D, 1D) AS label",
        )
    )


def _fit_log_odds_sql(
    training_data: DataFrame, row_count: int, churn_count: int
) -> str:
    """Fit the model and return its log-odds as SQL. Fall back to the smoothed base rate if a class is missing."""
    if churn_count in (0, row_count):
        return f"ln({churn_count + 1} / {row_count - churn_count + 1})"
    vectors = training_data.select(
        array_to_vector(F.array(*_FEATURES)).alias("features"), "label"
    )
    model = GeneralizedLinearRegression(
        family="binomial", regParam=REGULARIZATION, tol=0.01
    ).fit(vectors)
    return weighted_sum_sql([model.intercept, *model.coefficients], ["1", *_FEATURES])
