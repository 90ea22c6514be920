"""Rolling metrics and outlier detection on daily customer revenue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weekledger.functions.money import (
    AMOUNT_COLUMNS,
    cast_to_total,
    net_and_gross_sums,
    percent,
    sum_or_zero,
)
from weekledger.operators.per_customer import aggregate_campaign_blocks
from weekledger.periods import DEFAULT_AS_OF, AsOf
from weekledger.sources.tables import FACT_KEY, FACTS, Source

SHORT_WINDOW_DAYS = 7
LONG_WINDOW_DAYS = 28
MIN_HISTORY_DAYS = 14


def _aggregate_daily(facts_df: DataFrame, as_of: AsOf, *agg_exprs: Column) -> DataFrame:
    filtered_df = facts_df.filter(as_of.history.holds()).filter(
        "customer_id IS NOT NULL"
    )
    return filtered_df.groupBy("customer_id", "date").agg(*agg_exprs)


def _trailing_window_sql(start: int | str, end: int = 0) -> str:
    return f"OVER (PARTITION BY customer_id ORDER BY date RANGE BETWEEN {start} PRECEDING AND {end} PRECEDING)"


def _rolling_sum(amount_col: str, days: int) -> Column:
    """Compute a rolling sum by subtracting two running sums, since Spark re-aggregates sliding frames per row."""
    running_sum, lagged_sum = (
        f"sum({amount_col}) {_trailing_window_sql('UNBOUNDED', end)}"
        for end in (0, days)
    )
    return cast_to_total(f"{running_sum} - coalesce({lagged_sum}, 0)")


def customer_trailing_revenue(
    spark: SparkSession, source: Source, *, as_of: AsOf = DEFAULT_AS_OF
) -> DataFrame:
    """Compute trailing 7- and 28-day revenue, plus 28-day margin and campaign count, per active customer day.

    The distinct campaign count is exact without collecting a set per window. It is a running sum of
    deltas: +1 on the day a campaign enters the window, and -1 when 28 days have passed since its last fact.
    """
    facts_df = FACTS.read(spark, source, *FACT_KEY, *AMOUNT_COLUMNS)
    daily_df = _aggregate_daily(facts_df, as_of, *net_and_gross_sums())
    entry_date = f"greatest(first_date, previous.last_date + {LONG_WINDOW_DAYS})"
    exit_date = f"last_date + {LONG_WINDOW_DAYS}"
    deltas_df = (
        aggregate_campaign_blocks(
            facts_df.filter("campaign_id IS NOT NULL"), as_of.history, LONG_WINDOW_DAYS
        )
        .selectExpr(
            "customer_id", f"stack(2, {entry_date}, 1, {exit_date}, -1) AS (date, step)"
        )
        .groupBy("customer_id", "date")
        .agg(F.expr("sum(step) AS step"))
        .filter("step != 0")
    )
    return (
        daily_df.unionByName(deltas_df, allowMissingColumns=True)
        .select(
            "customer_id",
            "date",
            "net",
            _rolling_sum("net", SHORT_WINDOW_DAYS).alias("net_7d"),
            _rolling_sum("net", LONG_WINDOW_DAYS).alias("net_28d"),
            _rolling_sum("gross", LONG_WINDOW_DAYS).alias("gross_28d"),
            F.expr(
                f"coalesce(sum(step) {_trailing_window_sql('UNBOUNDED')}, 0) AS campaigns"
            ),
        )
        .filter("net IS NOT NULL")
        .withColumns(
            {
                "margin_28d": percent("net_28d", "gross_28d"),
                "campaigns_28d": F.col("campaigns"),
            }
        )
        .drop("campaigns")
    )


def customer_revenue_outliers(
    spark: SparkSession,
    source: Source,
    *,
    as_of: AsOf = DEFAULT_AS_OF,
    spreads: int = 6,
) -> DataFrame:
    """Return customer days whose revenue is more than ``spreads`` MADs from the trailing median.

    The median and the median absolute deviation (MAD) use the customer's days with revenue in the
    preceding 28 days, of which at least 14 are required. The comparison is exact because it uses
    integer cents, with the median scaled by 2 and the MAD by 4.
    """

    def median_x2_sql(array_col: str) -> str:
        return (
            f"{array_col}[(history_days - 1) div 2] + {array_col}[history_days div 2]"
        )

    # Any contiguous half of the sorted history includes one of these two quartiles, so the distance to
    # the nearer one is a lower bound on the MAD. This prunes most days without sorting their deviations.
    q1 = "history[history_days div 4]"
    q3 = "history[history_days div 4 + (history_days + 1) div 2]"
    mad_lower_bound_x4 = f"2 * least(median_x2 - 2 * {q1}, 2 * {q3} - median_x2)"
    facts_df = FACTS.read(spark, source, "date", "customer_id", "revenue").filter(
        "revenue IS NOT NULL"
    )
    return (
        _aggregate_daily(facts_df, as_of, sum_or_zero("revenue").alias("net"))
        .selectExpr("*", "bigint(100 * net) AS cents")
        .selectExpr(
            "*",
            f"collect_list(cents) {_trailing_window_sql(LONG_WINDOW_DAYS, 1)} AS recent",
        )
        .filter(f"size(recent) >= {MIN_HISTORY_DAYS}")
        # Exploding a single-element array blocks predicate pushdown, which would duplicate the sort in later filters.
        .selectExpr(
            "*",
            "size(recent) AS history_days",
            "explode(array(sort_array(recent))) AS history",
        )
        .selectExpr("*", f"{median_x2_sql('history')} AS median_x2")
        .selectExpr("*", "2 * (2 * cents - median_x2) AS distance_x4")
        .filter(f"abs(distance_x4) > {spreads} * {mad_lower_bound_x4}")
        .selectExpr(
            "*",
            "explode(array(sort_array(transform(history, day -> abs(2 * day - median_x2))))) AS distances",
        )
        .selectExpr("*", f"{median_x2_sql('distances')} AS spread_x4")
        .filter(f"spread_x4 > 0 AND abs(distance_x4) > {spreads} * spread_x4")
        .selectExpr(
            "customer_id",
            "date",
            "net",
            "history_days",
            "median_x2 / 200 AS median_net",
            "spread_x4 / 400 AS spread",
            "distance_x4 / spread_x4 AS score",
        )
    )
