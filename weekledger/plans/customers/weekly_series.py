"""Weekly revenue time series per customer. Weeks run Sunday to Saturday; inactive weeks are zero-filled."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekledger.functions.money import cast_to_total, growth_percent
from weekledger.operators.per_customer import aggregate_weekly_net, build_weekly_series
from weekledger.operators.sequences import fill_gaps
from weekledger.periods import DEFAULT_AS_OF, AsOf
from weekledger.sources.tables import FACTS, Source

# Damped-trend exponential smoothing parameters: level (alpha), trend (beta) and damping (phi).
LEVEL_SMOOTHING = 0.3
TREND_SMOOTHING = 0.1
DAMPING = 0.9

MIN_ACTIVE_WEEKS = 8
MIN_SPLIT_WEEKS = 4


def _read_revenue(spark: SparkSession, source: Source) -> DataFrame:
    return FACTS.read(spark, source, "date", "customer_id", "revenue")


def customer_calendar_growth(
    spark: SparkSession, source: Source, *, as_of: AsOf = DEFAULT_AS_OF
) -> DataFrame:
    """Compute week-over-week and 52-week growth, from each customer's first active week to its last.

    ``falling_weeks`` is the number of consecutive weekly declines up to and including that week.
    """
    period = as_of.history.whole_weeks()
    weekly_df = fill_gaps(
        aggregate_weekly_net(_read_revenue(spark, source), period),
        ["customer_id"],
        "week",
    )
    window = "OVER (PARTITION BY customer_id ORDER BY week)"
    return (
        weekly_df.withColumn("net", cast_to_total("net"))
        .selectExpr(
            "*",
            f"lag(net) {window} AS net_previous",
            f"lag(net, 52) {window} AS net_year_ago",
        )
        .select(
            "customer_id",
            F.expr(f"date_add(DATE'{period.first}', 7 * week) AS week_start"),
            "net",
            "net_previous",
            "net_year_ago",
            growth_percent("net", "net_previous").alias("week_growth_pct"),
            growth_percent("net", "net_year_ago").alias("year_growth_pct"),
            F.expr(
                f"week - max(if(net < net_previous, NULL, week)) {window} AS falling_weeks"
            ),
        )
    )


def customer_smoothed_revenue(
    spark: SparkSession, source: Source, *, as_of: AsOf = DEFAULT_AS_OF
) -> DataFrame:
    """Estimate each customer's current level and trend using damped-trend exponential smoothing.

    The series runs from the customer's first active week through the last complete week.
    ``mean_error`` is the mean absolute error of the in-sample one-week-ahead forecasts. The recurrence
    is computed as a fold over the customer's array of weekly revenue.
    """
    forecast = f"(state.level + {DAMPING}D * state.trend)"
    smoothed_state = f"""
        aggregate(
            slice(series, 2, size(series)),
            struct(series[0] AS level, 0D AS trend, 0D AS error),
            (state, net) -> struct(
                {forecast} + {LEVEL_SMOOTHING}D * (net - {forecast}) AS level,
                {DAMPING}D * state.trend + {TREND_SMOOTHING}D * {LEVEL_SMOOTHING}D * (net - {forecast}) AS trend,
                state.error + abs(net - {forecast}) AS error))
    """
    return (
        build_weekly_series(_read_revenue(spark, source), as_of.history.whole_weeks())
        .selectExpr(
            "customer_id", "size(series) AS weeks", f"{smoothed_state} AS state"
        )
        .selectExpr(
            "customer_id",
            "weeks",
            "state.level",
            "state.trend",
            f"{forecast} AS next_week",
            "try_divide(state.error, weeks - 1) AS mean_error",
        )
    )


def customer_trend_break(
    spark: SparkSession, source: Source, *, as_of: AsOf = DEFAULT_AS_OF
) -> DataFrame:
    """Find the best single change point in each customer's mean weekly revenue since the start of last year.

    Minimizing the within-group sum of squares is equivalent to maximizing the between-group sum of
    squares, which is derived from running sums: ``contrast ** 2 / (weeks * before * after)``.
    ``explained`` is its share of the total sum of squares. Splits are compared exactly, however large
    the amounts, and ties go to the earliest week.
    """
    period = as_of.since_last_year.whole_weeks()
    n_weeks = period.weeks
    full_window = "OVER (PARTITION BY customer_id)"
    active_df = (
        aggregate_weekly_net(_read_revenue(spark, source), period)
        .selectExpr("*", f"count(*) {full_window} AS active_weeks")
        .filter(f"active_weeks >= {MIN_ACTIVE_WEEKS}")
        .drop("active_weeks")
    )
    preceding_window = "OVER (PARTITION BY customer_id ORDER BY week ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    splits_df = (
        fill_gaps(active_df, ["customer_id"], "week", first=0, last=n_weeks - 1)
        .withColumns(
            {
                "net_before": cast_to_total(f"sum(net) {preceding_window}"),
                "net_all": cast_to_total(f"sum(net) {full_window}"),
            }
        )
        .selectExpr(
            "*",
            f"sum(pow({n_weeks} * coalesce(net, 0) - net_all, 2)) {full_window} / {n_weeks**2} AS deviation",
        )
        .filter(f"week BETWEEN {MIN_SPLIT_WEEKS} AND {n_weeks - MIN_SPLIT_WEEKS}")
        .selectExpr(
            "*",
            f"{n_weeks} * net_before - week * net_all AS contrast",
            f"week * ({n_weeks} - week) AS weight",
        )
        .selectExpr("*", "pow(contrast, 2) / weight AS merit")
        .transform(_with_exact_split_score)
    )
    score_order = "merit_high DESC, merit_low DESC, week"
    return (
        splits_df.selectExpr(
            "*",
            f"row_number() OVER (PARTITION BY customer_id ORDER BY {score_order}) AS place",
        )
        .filter("place = 1")
        .selectExpr(
            "customer_id",
            f"date_add(DATE'{period.first}', 7 * week) AS break_date",
            "double(net_before) / week AS mean_before",
            f"double(net_all - net_before) / ({n_weeks} - week) AS mean_after",
            f"try_divide(merit / {n_weeks}, deviation) AS explained",
        )
    )


def _with_exact_split_score(splits: DataFrame) -> DataFrame:
    """Add ``cents ** 2 / weight`` as high and low parts in base 10 ** 24, since the square can overflow a decimal.

    Eight decimal places are enough to distinguish any two different quotients.
    """
    sqrt_base, base = f"{10**12}BD", f"{10**24}BD"
    return (
        splits.selectExpr("*", "CAST(100 * abs(contrast) AS decimal(25,0)) AS cents")
        .selectExpr(
            "*",
            f"CAST(cents DIV {sqrt_base} AS decimal(13,0)) AS upper",
            f"cents % {sqrt_base} AS lower",
        )
        .selectExpr("*", f"2 * upper * lower * {sqrt_base} + lower * lower AS rest")
        .selectExpr("*", f"upper * upper + rest DIV {base} AS high")
        .selectExpr(
            *splits.columns,
            "(high - high % weight) / weight AS merit_high",
            f"100 * (high % weight * {base} + rest % {base}) / weight AS merit_low",
        )
    )
