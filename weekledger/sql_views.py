"""Expose warehouse tables and week numbering functions for ad hoc Spark SQL queries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession

from weekledger.functions.weeks import WEEK_LABEL_SQL, WEEK_NUMBER_SQL
from weekledger.sources.tables import CUSTOMERS, FACTS, Source, Table


def register_warehouse(
    spark: SparkSession, source: Source, tables: Sequence[Table] = (FACTS, CUSTOMERS)
) -> None:
    """Register a temporary view for each table, plus the ``week(date)`` and ``week_label(date)`` functions.

    The functions are SQL UDFs, so Spark inlines and compiles them like any other expression.
    """
    for table in tables:
        table.read(spark, source).createOrReplaceTempView(table.name)
    week_expr = WEEK_NUMBER_SQL.format(day="day")
    for name, body in {
        "week": week_expr,
        "week_label": WEEK_LABEL_SQL.format(week=week_expr, year="year(day)"),
    }.items():
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(day DATE) RETURN {body}"
        )
