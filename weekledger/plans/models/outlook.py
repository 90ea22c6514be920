"""Year-end revenue and margin projections, rolled up from campaigns to segments.

Remaining revenue has three components: ``booked`` covers the remaining booked days of running
campaigns, ``further`` covers additional business from active customers in proportion to their run
rate, and ``newcomers`` covers customers who are currently idle or not yet known. Each component's
multiplier, which also captures seasonality, is fitted by running the same projection as of the same
date in prior years.
"""

from __future__ import annotations

from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekledger.functions.money import (
    AMOUNT_COLUMNS,
    ROW_GROSS_SQL,
    cast_to_total,
    percent,
    sum_or_zero,
    total,
)
from weekledger.operators.joins import HotKeys, lookup_join
from weekledger.periods import DEFAULT_AS_OF, AsOf
from weekledger.sources.tables import (
    CAMPAIGNS,
    FACT_KEY,
    FACTS,
    Source,
    read_segmented_customers,
)
from weekledger.storage import materialize

# Lookback windows for computing the run rate and for deciding whether a campaign is still running.
RUN_RATE_DAYS = 91
ACTIVE_WINDOW_DAYS = 3

_AMOUNTS = {"net": "revenue", "gross": ROW_GROSS_SQL}
# A fact's age is the number of days from its date to the cutoff date in the projected year.
_PERIOD_FILTERS = {
    "to_date": "age >= 0 AND year(date) = year",
    "recent": f"age BETWEEN 0 AND {RUN_RATE_DAYS - 1}",
    "later": "age < 0",
}


@dataclass(frozen=True)
class _ForecastComponent:
    """A component projected as ``basis`` times a multiplier fitted to its ``outcome`` in prior years."""

    basis: str
    outcome: str
    multiple_without_past: float


_FORECAST_COMPONENTS = {
    "booked": _ForecastComponent("net_booked", "delivered", 1.0),
    "further": _ForecastComponent(
        "net_further", "if(active, net_later - delivered, 0)", 1.0
    ),
    "newcomers": _ForecastComponent("net_at_pace", "if(active, 0, net_later)", 0.0),
}


@dataclass(frozen=True)
class _IntervalHalfWidth:
    """Half-width of a prediction interval, relative to the projected remaining revenue.

    ``single`` applies to one customer and comes from historical residuals. Aggregates combine an
    independent error term (``own``), which partly cancels out, with a systematic one (``shared``).
    """

    single: float
    own: float
    shared: float

    @property
    def in_net_revenue(self) -> str:
        remaining_net = "abs(net_outlook - net_to_date)"
        aggregate_half_width = f"hypot({self.own:.6f}D * sqrt(squares), {self.shared:.6f}D * {remaining_net})"
        return f"if(level = 'customer', {self.single:.6f}D * {remaining_net}, {aggregate_half_width})"


# Residuals of a past projection in net revenue: the total error, and the error due to margin alone.
_RESIDUALS = {
    "volume": "net_later - net_to_come",
    "margin": "net_later - gross_later * net_to_come / gross_to_come",
}
# The systematic error has a floor because a few years of history cannot cover every shock common to all customers.
_MIN_SHARED_ERRORS = {"volume": 0.05, "margin": 0.01}
_DEFAULT_HALF_WIDTHS = {
    "volume": _IntervalHalfWidth(1.0, 1.0, 0.5),
    "margin": _IntervalHalfWidth(0.2, 0.2, 0.1),
}

# An idle customer's potential reactivation revenue is scaled by its size (year-to-date net revenue).
_IS_IDLE = "level = 'customer' AND net_to_come = 0"
_CUSTOMER_SIZE = "greatest(net_to_date, 1)"
_DEFAULT_REACTIVATION_RATIO = 0.5


def year_end_outlook(
    spark: SparkSession,
    source: Source,
    *,
    as_of: AsOf = DEFAULT_AS_OF,
    coverage: float = 0.8,
) -> DataFrame:
    """Project full-year net, gross and margin per segment and customer, with prediction intervals.

    ``level`` is ``segment`` for a segment total, ``customer`` for each customer active this year or
    recently, and ``newcomers`` for revenue expected from others. Customer and newcomer amounts sum
    exactly to the segment total. Intervals target the ``coverage`` probability and are calibrated on
    leave-one-year-out projections of prior years. They are not additive, because independent customer
    errors partly cancel out. An idle customer's expected reactivation revenue is counted under
    newcomers, while its own upper bound allows for a typical reactivation.
    """
    customers = materialize(_aggregate_customer_years(spark, source, as_of))
    projections = materialize(
        _project_remaining_revenue(customers, _fit_multipliers(customers, as_of.year))
    )
    backtests = projections.filter(f"year < {as_of.year}")
    half_widths = _calibrate_half_widths(backtests, coverage)
    reactivation = f"if({_IS_IDLE} AND {as_of.run_date.year == as_of.year}, {_estimate_reactivation_ratio(backtests):.6f}D * {_CUSTOMER_SIZE}, 0)"

    margin = percent("net_outlook", "gross_outlook")
    margin_half_width = percent(
        half_widths["margin"].in_net_revenue, "abs(gross_outlook)"
    )
    return (
        projections.filter(f"year = {as_of.year}")
        .groupingSets(
            [["segment", "level", "customer_id"], ["segment"]],
            "level",
            "segment",
            "customer_id",
        )
        .agg(
            *(total(f"{name}_to_date").alias(f"{name}_to_date") for name in _AMOUNTS),
            *(
                total(f"{name}_to_date + {name}_to_come").alias(f"{name}_outlook")
                for name in _AMOUNTS
            ),
            F.expr("sum(net_to_come) AS net_to_come"),
            F.expr("sum(squares) AS squares"),
        )
        .withColumn("net_leeway", cast_to_total(half_widths["volume"].in_net_revenue))
        .select(
            F.expr("coalesce(level, 'segment') AS level"),
            "segment",
            "customer_id",
            "net_to_date",
            "gross_to_date",
            "net_outlook",
            cast_to_total(
                "greatest(net_outlook - net_leeway, least(net_to_date, net_outlook))"
            ).alias("net_low"),
            cast_to_total(f"net_outlook + net_leeway + {reactivation}").alias(
                "net_high"
            ),
            "gross_outlook",
            margin.alias("margin_pct"),
            (margin - margin_half_width).alias("margin_low"),
            (margin + margin_half_width).alias("margin_high"),
        )
    )


def _yearly_cutoff_sql(as_of: AsOf) -> str:
    return f"add_months(DATE'{as_of.cutoff}', 12 * (year - {as_of.year}))"


def _aggregate_campaign_years(facts: DataFrame, as_of: AsOf) -> DataFrame:
    """Aggregate each period's amounts and the age range of recent facts per year, customer and campaign."""
    first_year = as_of.history.first.year
    year_sql = "year(date)"
    if as_of.year_to_date.days < RUN_RATE_DAYS:
        # Early in the year, the run-rate window extends into the previous year.
        first_year = first_year + 1
        year_sql = f"explode(sequence(year(date), year(date + {RUN_RATE_DAYS})))"
    return (
        facts.selectExpr("*", f"{year_sql} AS year")
        .selectExpr("*", f"datediff({_yearly_cutoff_sql(as_of)}, date) AS age")
        .filter(
            f"year BETWEEN {first_year} AND {as_of.year} AND (year = year(date) OR age < {RUN_RATE_DAYS})"
        )
        .groupBy("year", "customer_id", "campaign_id")
        .agg(
            F.expr(f"min(age) FILTER (WHERE {_PERIOD_FILTERS['recent']}) AS youngest"),
            F.expr(f"max(age) FILTER (WHERE {_PERIOD_FILTERS['recent']}) AS oldest"),
            *(
                sum_or_zero(amount, condition).alias(f"{name}_{period}")
                for name, amount in _AMOUNTS.items()
                for period, condition in _PERIOD_FILTERS.items()
            ),
        )
    )


def _aggregate_customer_years(
    spark: SparkSession, source: Source, as_of: AsOf
) -> DataFrame:
    """Aggregate each component's basis as of the cutoff, and the actuals after it, per customer and year."""
    measures = [
        F.expr("count(youngest) > 0 AS active"),
        F.expr("double(sum(if(days_booked > 0, net_later, 0))) AS delivered"),
    ]
    for name in _AMOUNTS:
        recent_amount = f"if(net_recent > 0, double({name}_recent), 0)"
        measures += [
            total(f"{name}_to_date").alias(f"{name}_to_date"),
            F.expr(f"double(sum({name}_later)) AS {name}_later"),
            F.expr(
                f"sum({recent_amount} / coalesce(oldest + 1, 1) * days_booked) AS {name}_booked"
            ),
            F.expr(
                f"sum({recent_amount} / {RUN_RATE_DAYS} * (days_left - days_booked)) AS {name}_further"
            ),
            F.expr(
                f"sum({recent_amount} / {RUN_RATE_DAYS} * days_left) AS {name}_at_pace"
            ),
        ]
    facts = FACTS.read(
        spark, source, *FACT_KEY, *AMOUNT_COLUMNS, within=[as_of.history]
    )
    bookings = CAMPAIGNS.read(spark, source, "campaign_id", "end_date")
    remaining_booked_days = f"greatest(least(datediff(end_date, {_yearly_cutoff_sql(as_of)}), days_left), 0)"
    return (
        lookup_join(
            _aggregate_campaign_years(facts, as_of),
            bookings,
            "campaign_id",
            "left",
            HotKeys(facts, "campaign_id"),
        )
        .selectExpr(
            "*",
            f"datediff(make_date(year, 12, 31), {_yearly_cutoff_sql(as_of)}) AS days_left",
        )
        .selectExpr(
            "*",
            f"if(youngest < {ACTIVE_WINDOW_DAYS}, {remaining_booked_days}, 0) AS days_booked",
        )
        .groupBy("year", "customer_id")
        .agg(*measures)
        .join(read_segmented_customers(spark, source), "customer_id")
    )


def _fit_multipliers(customers: DataFrame, current_year: int) -> dict[str, str]:
    """Return SQL for each component's multiplier, fitted on past years excluding the row's own ``year``."""
    sums = (
        F.expr(f"struct(sum({component.outcome}), sum({component.basis})) AS {name}")
        for name, component in _FORECAST_COMPONENTS.items()
    )
    yearly_sums = (
        customers.filter(f"year < {current_year}").groupBy("year").agg(*sums).collect()
    )

    def fit_excluding_year(year: int, name: str) -> float:
        outcome, basis = (
            sum(row[name][index] for row in yearly_sums if row.year != year)
            for index in (0, 1)
        )
        return (
            max(outcome / basis, 0)
            if basis
            else _FORECAST_COMPONENTS[name].multiple_without_past
        )

    years = [current_year, *(row.year for row in yearly_sums)]
    return {
        name: f"CASE year {' '.join(f'WHEN {year} THEN {fit_excluding_year(year, name):.6f}D' for year in years)} END"
        for name in _FORECAST_COMPONENTS
    }


def _estimate_reactivation_ratio(backtests: DataFrame) -> float:
    """Estimate the median ratio of post-cutoff to year-to-date net revenue for reactivated customers."""
    reactivated = backtests.filter(f"{_IS_IDLE} AND net_to_date > 0 AND net_later > 0")
    return (
        reactivated.selectExpr(
            f"percentile_approx(net_later / {_CUSTOMER_SIZE}, 0.5)"
        ).first()[0]
        or _DEFAULT_REACTIVATION_RATIO
    )


def _project_remaining_revenue(
    customers: DataFrame, multipliers: dict[str, str]
) -> DataFrame:
    """Project each year's remaining revenue (``*_to_come``) per customer and for each segment's newcomers.

    ``squares`` is the sum of squared customer projections, used to scale the independent error term.
    Newcomers are assumed to have the same size distribution as existing customers.
    """
    booked, further, newcomers = (
        multipliers[component] for component in ("booked", "further", "newcomers")
    )
    customer_projections = customers.withColumns(
        {
            f"{name}_to_come": cast_to_total(
                f"{booked} * {name}_booked + {further} * {name}_further"
            )
            for name in _AMOUNTS
        }
    ).selectExpr("*", "'customer' AS level", "pow(net_to_come, 2) AS squares")
    newcomer_projections = customers.groupBy("year", "segment").agg(
        F.expr("'newcomers' AS level"),
        F.expr("bigint(NULL) AS customer_id"),
        F.expr(f"{newcomers} * sum(pow(net_at_pace, 2)) AS squares"),
        *(cast_to_total("0").alias(f"{name}_to_date") for name in _AMOUNTS),
        *(
            cast_to_total(f"{newcomers} * sum({name}_at_pace)").alias(f"{name}_to_come")
            for name in _AMOUNTS
        ),
        *(
            F.expr(f"sum(if(active, 0, {name}_later)) AS {name}_later")
            for name in _AMOUNTS
        ),
    )
    return customer_projections.select(newcomer_projections.columns).unionByName(
        newcomer_projections
    )


def _calibrate_half_widths(
    backtests: DataFrame, coverage: float
) -> dict[str, _IntervalHalfWidth]:
    """Calibrate the interval half-width for each kind of residual on prior-year projections."""
    calibration_data = backtests.filter("net_to_come > 0 AND gross_to_come > 0")
    quantile_exprs = (
        f"percentile_approx(abs({residual}) / net_to_come, {coverage}) AS {kind}"
        for kind, residual in _RESIDUALS.items()
    )
    quantiles = calibration_data.selectExpr(*quantile_exprs).first()
    if quantiles[0] is None:
        return _DEFAULT_HALF_WIDTHS

    segment_errors = calibration_data.groupBy("year", "segment").agg(
        F.expr("double(sum(net_to_come)) AS expected"),
        *(
            F.expr(f"sum(abs({residual})) AS {kind}_own")
            for kind, residual in _RESIDUALS.items()
        ),
        *(
            F.expr(f"abs(sum({residual})) AS {kind}_shared")
            for kind, residual in _RESIDUALS.items()
        ),
    )
    # For normally distributed errors, the standard deviation is sqrt(pi / 2) times the mean absolute error.
    error_columns = [
        f"{kind}_{scope}" for kind in _RESIDUALS for scope in ("own", "shared")
    ]
    stddevs = segment_errors.selectExpr(
        *(
            f"sqrt(pi() / 2) * sum({name}) / sum(expected) AS {name}"
            for name in error_columns
        )
    ).first()
    z_score = NormalDist().inv_cdf((1 + coverage) / 2)
    return {
        kind: _IntervalHalfWidth(
            quantiles[kind],
            z_score * stddevs[f"{kind}_own"],
            z_score * max(stddevs[f"{kind}_shared"], min_error),
        )
        for kind, min_error in _MIN_SHARED_ERRORS.items()
    }
