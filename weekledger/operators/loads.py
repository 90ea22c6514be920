"""Detect facts that a job has not yet ingested, allowing for out-of-order and partial loads.

A *delivery* is the facts of one load for one business date. A job records the row count it ingested
for each. A delivery whose count has changed is reprocessed in full; one that is no longer in the
source is kept as ingested.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekledger.operators.joins import lookup_join
from weekledger.storage import materialize_with_metrics

DELIVERY_KEY = ["loaded_at", "date"]
DELIVERIES_SCHEMA = "loaded_at timestamp_ntz, date date, row_count bigint"

# Wrapping the key in a struct makes the join null-safe for null dates.
_DELIVERY_STRUCT = "struct(loaded_at, date) AS delivery"


def build_date_filter(df: DataFrame) -> Column:
    """Build a pushdown filter on the ``date`` values in ``df``. Distinct dates are few enough to collect."""
    days = [day for (day,) in df.selectExpr("unix_date(date)").distinct().collect()]
    in_list = ", ".join(
        f"date_from_unix_date({day})" for day in days if day is not None
    )
    predicates = [f"date IN ({in_list})"] * bool(in_list) + ["date IS NULL"] * (
        None in days
    )
    return F.expr(" OR ".join(predicates) or "false")


class PendingDeliveries:
    """The ``deliveries`` in ``facts`` that are missing from ``ingested`` or have a different ``row_count``.

    Detecting them scans two columns of the facts. ``regrown`` holds those that were partially ingested;
    if the last run was ``interrupted`` before recording its progress, that may be any of them.
    """

    def __init__(
        self, facts: DataFrame, ingested: DataFrame, interrupted: bool = False
    ):
        needs_reprocessing = "true" if interrupted else "taken > 0"
        ingested_counts = ingested.selectExpr(
            *DELIVERY_KEY, "0L AS row_count", "row_count AS taken"
        )
        counts = facts.selectExpr(
            *DELIVERY_KEY, "1L AS row_count", "0L AS taken"
        ).unionByName(ingested_counts)
        counts = counts.groupBy(DELIVERY_KEY).agg(
            F.expr("sum(row_count) AS row_count"), F.expr("sum(taken) AS taken")
        )
        changed, self._figures = materialize_with_metrics(
            counts.filter("row_count NOT IN (0, taken)"),
            F.expr("string(min(loaded_at)) AS since"),
            F.expr(f"count_if({needs_reprocessing}) AS regrown"),
        )
        self._facts = facts
        self._is_first = ingested.isEmpty()
        self.deliveries = changed.drop("taken")
        self.regrown = changed.filter(
            needs_reprocessing if self._figures["regrown"] else "false"
        )

    def __bool__(self) -> bool:
        return self._figures["since"] is not None

    def facts(self) -> DataFrame:
        """Return all facts in the pending deliveries."""
        if self._is_first or not self:
            return self._facts.filter(F.lit(bool(self)))
        recent_facts = self._facts.filter(
            f"loaded_at >= TIMESTAMP_NTZ'{self._figures['since']}'"
        )
        return _filter_by_deliveries(
            recent_facts.filter(build_date_filter(self.deliveries)),
            self.deliveries,
            "left_semi",
        )

    def without_regrown(self, df: DataFrame) -> DataFrame:
        """Filter out stored rows that belong to deliveries being reprocessed."""
        return (
            _filter_by_deliveries(df, self.regrown, "left_anti")
            if self._figures["regrown"]
            else df
        )


def _filter_by_deliveries(df: DataFrame, deliveries: DataFrame, how: str) -> DataFrame:
    return lookup_join(
        df.selectExpr("*", _DELIVERY_STRUCT),
        deliveries.selectExpr(_DELIVERY_STRUCT),
        "delivery",
        how,
    ).drop("delivery")
