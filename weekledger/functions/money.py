"""Exact monetary sums, and the ratios and growth rates derived from them.

Division by zero always returns null, whether or not the session is in ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_COLUMNS = ("revenue", "cost", "datacost")
AMOUNT_TYPE = "decimal(12,2)"
TOTAL_TYPE = "decimal(22,2)"
TOTALS_SCHEMA = ", ".join(f"{amount} {TOTAL_TYPE}" for amount in AMOUNT_COLUMNS)

# Gross amount of a fact row, for jobs that treat null amounts as 0.
ROW_GROSS_SQL = "coalesce(revenue, 0) + coalesce(cost, 0) + coalesce(datacost, 0)"


def to_cents_sql(amount: str) -> str:
    """Return SQL that converts an amount to integer cents. The cast to double is lossless up to 15 digits."""
    return f"bigint(rint(double({amount}) * 100))"


def _sum_in_cents_sql(amount: str, where: str | None) -> str:
    """Return SQL that sums row-level amounts using 64-bit integers.

    Spark stores a sum of more than 18 digits as a byte array, which makes a scan-and-aggregate stage
    take about 50% longer. Summing the low 20 bits of the cents separately from the high bits avoids
    overflow even with trillions of maximum amounts in one group. 10485.76 is 2**20 cents.
    """
    cents = to_cents_sql(f"if({where}, {amount}, NULL)" if where else amount)
    return f"sum(shiftright({cents}, 20)) * 10485.76 + sum({cents} & 1048575) * 0.01"


def sum_or_null(amount: str, where: str | None = None) -> Column:
    """Return the exact sum of a row-level amount, or null if there are no non-null values."""
    return F.expr(f"CAST({_sum_in_cents_sql(amount, where)} AS {TOTAL_TYPE})")


def sum_or_zero(amount: str, where: str | None = None) -> Column:
    """Return the exact sum of a row-level amount, or 0 if there are no non-null values."""
    return F.expr(
        f"CAST(coalesce({_sum_in_cents_sql(amount, where)}, 0) AS {TOTAL_TYPE})"
    )


def amount_sums() -> list[Column]:
    """Sum row-level revenue, cost and datacost, keeping the column names."""
    return [sum_or_null(amount).alias(amount) for amount in AMOUNT_COLUMNS]


def net_and_gross_sums() -> list[Column]:
    """Return the ``net`` and ``gross`` sums of fact rows, treating null amounts as 0."""
    return [
        sum_or_zero("revenue").alias("net"),
        sum_or_zero(ROW_GROSS_SQL).alias("gross"),
    ]


def cast_to_total(value: str) -> Column:
    """Cast a value to ``TOTAL_TYPE``, replacing null with 0."""
    return F.expr(f"CAST(coalesce({value}, 0) AS {TOTAL_TYPE})")


def total(subtotal: str, where: str | None = None) -> Column:
    """Return the exact sum of pre-aggregated subtotals, or 0 if there are no non-null values."""
    return cast_to_total(
        f"sum(if({where}, {subtotal}, NULL))" if where else f"sum({subtotal})"
    )


def amount_totals() -> list[Column]:
    """Sum the subtotals from :func:`amount_sums`. A total is null if all its subtotals are null."""
    return [
        F.expr(f"CAST(sum({amount}) AS {TOTAL_TYPE}) AS {amount}")
        for amount in AMOUNT_COLUMNS
    ]


def round_to_integer(amount: str) -> Column:
    """Round an amount to an integer, with ties rounded away from zero."""
    return F.expr(f"bigint(round({amount}, 0))")


def whole_ratio(dividend: str, divisor: str) -> Column:
    """Round the exact quotient to an integer, with ties rounded away from zero.

    Decimal and floating-point division both round their result, which can push a quotient just
    below .5 across the rounding boundary. Integer division avoids this double rounding.
    """
    rounding_offset = f"if(({dividend}) < 0, -abs({divisor}), abs({divisor}))"
    return F.expr(
        f"(2 * ({dividend}) + {rounding_offset}) div nullif(2 * ({divisor}), 0)"
    )


def whole_growth(new: str, old: str, factor: int = 100) -> Column:
    """Return ``factor * (new - old) / old``, rounded as in :func:`whole_ratio`."""
    return whole_ratio(f"{factor} * (({new}) - ({old}))", old)


def ratio(dividend: str, divisor: str) -> Column:
    """Return the unrounded quotient as a double."""
    return F.expr(f"try_divide(double({dividend}), double({divisor}))")


def percent(part: str, base: str) -> Column:
    """Return ``part`` as an unrounded percentage of ``base``."""
    return ratio(f"100 * ({part})", base)


def growth_percent(new: str, old: str) -> Column:
    """Return the unrounded percentage change from ``old`` to ``new``."""
    return percent(f"({new}) - ({old})", old)
