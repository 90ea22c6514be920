"""Strict parsing of date and amount strings.

Spark's casts are lenient: they accept "1e3" as an amount and "2018-9" as a date. Input is validated
against these patterns first, so such strings are rejected instead of coerced.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
AMOUNT_PATTERN = r"-?[0-9]{1,10}(?:\.[0-9]{1,2})?"


def matches_fully(text: str, pattern: str) -> Column:
    """Return whether the entire string, including any trailing newline, matches ``pattern``."""
    return F.expr(text).rlike(rf"\A(?:{pattern})\z")


def strict_cast(text: str, pattern: str, data_type: str) -> Column:
    """Cast a string to ``data_type``, returning null if it does not match ``pattern`` or the cast fails."""
    return F.when(
        matches_fully(text, pattern), F.expr(f"try_cast({text} AS {data_type})")
    )
