"""Weekly net revenue forecasts for active customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekledger.functions.money import cast_to_total, sum_or_zero
from weekledger.operators.per_customer import aggregate_weekly_net
from weekledger.operators.regression import fit_median_regression
from weekledger.periods import DAY, DEFAULT_AS_OF, WEEK, AsOf, Period
from weekledger.sources.tables import FACTS, Source
from weekledger.storage import materialize

HORIZON_WEEKS = 4
RECENT_WEEKS = 13

# Weekly run rates from the median of a customer's last three days, last seven days and recent weeks.
# Medians are robust to outliers, such as an occasional amount that is 100 times too large.
_RUN_RATE_FEATURES = {
    "latest_pace": "7 * sort_array(slice(days, 5, 3))[1]",
    "week_pace": "7 * sort_array(days)[3]",
    "usual_pace": f"sort_array(concat(recent, array_repeat(0D, {RECENT_WEEKS} - size(recent))))[{RECENT_WEEKS // 2}]",
}
_TARGET_COLUMNS = [f"ahead_{weeks}" for weeks in range(1, HORIZON_WEEKS + 1)]


def weekly_revenue_forecast(
    spark: SparkSession,
    source: Source,
    *,
    as_of: AsOf = DEFAULT_AS_OF,
    backtest: bool = True,
) -> DataFrame:
    """Forecast four weeks for each customer active in the last 13 weeks, with the 13-week mean as a baseline.

    Each forecast is a weighted sum of three run rates, with weights fitted per horizon to minimize
    absolute error over the full history. A customer whose activity has stopped is forecast at 0,
    the most likely outcome. With ``backtest``, the last four complete weeks are held out and their
    ``actual`` revenue is included; otherwise the forecast covers the upcoming weeks.
    """
    facts = FACTS.read(spark, source, "date", "customer_id", "revenue")
    complete_weeks = as_of.history.whole_weeks()
    train_end = complete_weeks.last - (HORIZON_WEEKS if backtest else 0) * WEEK
    train_period = Period(complete_weeks.first, train_end)
    latest_week = train_period.weeks - 1

    features = materialize(_build_weekly_features(facts, train_period))
    training_data = features.filter(
        f"running AND week BETWEEN {RECENT_WEEKS - 1} AND {latest_week - HORIZON_WEEKS}"
    )
    formulas = fit_median_regression(
        training_data, list(_RUN_RATE_FEATURES), _TARGET_COLUMNS
    ).values()

    forecasts_sql = ", ".join(
        f"sum(if(running AND week = {latest_week}, {formula}, 0))"
        for formula in formulas
    )
    predictions = (
        features.filter(f"week > {latest_week - RECENT_WEEKS}")
        .groupBy("customer_id")
        .agg(
            F.expr(f"array({forecasts_sql}) AS forecasts"),
            F.expr(f"double(sum(net)) / {RECENT_WEEKS} AS baseline"),
        )
        .selectExpr(
            "customer_id", "posexplode(forecasts) AS (week, forecast)", "baseline"
        )
    )
    columns = [
        "customer_id",
        F.expr(f"date_add(DATE'{train_end}', 7 * week + 1) AS week_start"),
        "forecast",
        "baseline",
    ]
    if not backtest:
        return predictions.select(columns)
    actuals = aggregate_weekly_net(facts, Period(train_end + DAY, complete_weeks.last))
    return predictions.join(actuals, ["customer_id", "week"], "left").select(
        *columns, cast_to_total("net").alias("actual")
    )


def _build_weekly_features(facts: DataFrame, period: Period) -> DataFrame:
    """Build end-of-week run rates and future net revenue targets per customer and active week.

    A customer is ``running`` if it had a fact on one of the week's last two days.
    """
    daily_totals = ", ".join(
        f"round(coalesce(sum(if(day % 7 = {day}, amount, 0)), 0), 2)"
        for day in range(7)
    )

    def window_sql(start: str, end: str) -> str:
        return f"OVER (PARTITION BY customer_id ORDER BY week RANGE BETWEEN {start} AND {end})"

    return (
        facts.filter(period.holds())
        .filter("customer_id IS NOT NULL")
        .selectExpr(
            "*",
            f"datediff(date, DATE'{period.first}') AS day",
            "double(revenue) AS amount",
        )
        .groupBy("customer_id", F.expr("int(day div 7) AS week"))
        .agg(
            sum_or_zero("revenue").alias("net"),
            F.expr(f"array({daily_totals}) AS days"),
            F.expr("max(day % 7) AS last_day"),
        )
        .selectExpr(
            "*",
            f"collect_list(double(net)) {window_sql(f'{RECENT_WEEKS - 1} PRECEDING', 'CURRENT ROW')} AS recent",
            *(
                f"coalesce(max(double(net)) {window_sql(f'{step} FOLLOWING', f'{step} FOLLOWING')}, 0) AS {name}"
                for step, name in enumerate(_TARGET_COLUMNS, start=1)
            ),
        )
        .selectExpr(
            "customer_id",
            "week",
            "net",
            "last_day >= 5 AS running",
            *(f"{run_rate} AS {name}" for name, run_rate in _RUN_RATE_FEATURES.items()),
            *_TARGET_COLUMNS,
        )
    )
