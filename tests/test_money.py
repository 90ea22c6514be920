"""Test decimal sums and rounded ratios against Python's exact arithmetic."""

from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from weekledger.functions import money

MAX_AMOUNT = Decimal("9999999999.99")
amounts = st.decimals(-MAX_AMOUNT, MAX_AMOUNT, places=2)
totals = st.decimals(-(10**15), 10**15, places=2) | st.decimals(-5, 5, places=2)
few_examples = settings(max_examples=8, deadline=None, database=None)


def round_half_away_from_zero(value: Fraction) -> int:
    return int(value + Fraction(1 if value > 0 else -1, 2))


@few_examples
@given(st.lists(amounts, min_size=1, max_size=200))
@example(
    [
        Decimal("0.07"),
        Decimal("0.29"),
        Decimal("-0.57"),
        Decimal("10485.76"),
        Decimal("-10485.77"),
    ]
)
def test_sums_are_exact(spark, values):
    values_sql = ", ".join(
        f"CAST('{value}' AS {money.AMOUNT_TYPE})" for value in values
    )
    df = spark.sql(f"SELECT explode(array({values_sql})) AS revenue")
    assert df.select(money.sum_or_null("revenue")).first()[0] == sum(values)


def test_sum_does_not_overflow_when_cents_exceed_int64(spark):
    count = 10_000_000
    df = spark.range(count).selectExpr(f"if(id >= 0, {MAX_AMOUNT}, 0) AS revenue")
    assert count * MAX_AMOUNT * 100 > 2**63
    assert df.select(money.sum_or_null("revenue")).first()[0] == count * MAX_AMOUNT


def test_sum_or_null_and_sum_or_zero_handle_all_null_input(spark):
    df = spark.sql(f"SELECT CAST(NULL AS {money.AMOUNT_TYPE}) AS cost")
    assert tuple(
        df.select(money.sum_or_null("cost"), money.sum_or_zero("cost")).first()
    ) == (None, 0)


@few_examples
@given(st.lists(st.tuples(totals, totals.filter(bool)), min_size=1, max_size=100))
@example([(5, 2), (-5, 2), (5, -2), (-5, -2), (Decimal("499999999999999.99"), 10**15)])
def test_ratios_round_half_away_from_zero(spark, pairs):
    values_sql = ", ".join(
        f"(CAST('{a}' AS {money.TOTAL_TYPE}), CAST('{b}' AS {money.TOTAL_TYPE}))"
        for a, b in pairs
    )
    df = spark.sql(f"SELECT * FROM VALUES {values_sql} AS t(a, b)").select(
        money.whole_ratio("a", "b")
    )
    assert [value for (value,) in df.collect()] == [
        round_half_away_from_zero(Fraction(a) / Fraction(b)) for a, b in pairs
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_division_by_zero_returns_null(spark, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    formulas = (
        money.whole_ratio,
        money.whole_growth,
        money.ratio,
        money.percent,
        money.growth_percent,
    )
    row = (
        spark.sql("SELECT 5.00 AS a, 0.00 AS b")
        .select(*(formula("a", "b") for formula in formulas))
        .first()
    )
    assert set(row) == {None}
