"""Weekly seasonality indexes, adjusted for the mix of active customers."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekledger.functions.money import total
from weekledger.operators.joins import lookup_join
from weekledger.operators.per_customer import aggregate_weekly_net
from weekledger.periods import DEFAULT_AS_OF, AsOf
from weekledger.sources.tables import FACTS, Source, read_segmented_customers
from weekledger.storage import cached, materialize, materialize_with_metrics

# Upper bound on the JSON size of one week of one segment's model.
BYTES_PER_WEEK = 50
# Models up to this size (about 300 segments) are inlined as a literal; larger ones are joined.
MAX_CONSTANT_BYTES = 2 * 2**20

_MODEL_TYPE = "map<string, struct<nets: array<double>, indexes: array<double>>>"


def seasonal_week_index(
    spark: SparkSession,
    source: Source,
    *,
    as_of: AsOf = DEFAULT_AS_OF,
    iterations: int = 20,
) -> DataFrame:
    """Fit a seasonal index per segment and week, normalized to a mean of 1.

    Revenue is modeled as customer size times week index. Starting from indexes of 1, sizes and indexes
    are fitted alternately to the customer-weeks with positive revenue (``cells``). Sizes are never
    stored or shuffled: each iteration recomputes them from a row's active weeks and shuffles one
    vector per task and segment.
    """
    period = as_of.history.whole_weeks()
    week_sequence = f"sequence(0, {period.weeks - 1})"
    customers = materialize(
        aggregate_weekly_net(
            FACTS.read(spark, source, "date", "customer_id", "revenue"), period
        )
        .filter("net > 0")
        .groupBy("customer_id")
        .agg(
            F.expr("sort_array(collect_list(struct(week, net))) AS cells"),
            F.expr("sum(net) AS net"),
        )
        .join(read_segmented_customers(spark, source), "customer_id")
    )
    segments, metrics = materialize_with_metrics(
        customers.selectExpr("segment", "inline(cells)")
        .groupBy("segment", "week")
        .agg(F.expr("count(*) AS customers"), total("net").alias("net"))
        .groupBy("segment")
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(week, struct(customers, net)))) AS week_totals"
            )
        ),
        F.expr(
            f"coalesce(sum(octet_length(segment) + {period.weeks * BYTES_PER_WEEK}), 0) AS bytes"
        ),
    )
    # Customers with the same active weeks are equivalent to one customer of their combined size.
    is_active = (
        f"transform({week_sequence}, week -> double(array_contains(weeks, week)))"
    )
    patterns = materialize(
        customers.groupBy("segment", F.expr("cells.week AS weeks"))
        .agg(F.expr("double(sum(net)) AS net"))
        .withColumn("is_active", array_to_vector(F.expr(is_active)))
    )

    weekly_net = f"transform({week_sequence}, week -> coalesce(double(week_totals[week].net), 0D))"
    initial_indexes = f"array_repeat(1D, {period.weeks})"
    fit = segments.selectExpr(
        "segment",
        f"struct({weekly_net} AS nets, {initial_indexes} AS indexes) AS model",
    )
    attach_model = (
        _attach_model_as_literal
        if metrics["bytes"] <= MAX_CONSTANT_BYTES
        else _attach_model_by_join
    )
    with cached(patterns):
        for _ in range(iterations):
            fit = _refit(attach_model(patterns, fit))
        fit = materialize(fit)

    mean_index = (
        "aggregate(model.indexes, 0D, (sum, index) -> sum + index) / size(week_totals)"
    )
    return (
        segments.join(fit, "segment")
        .selectExpr(
            "segment",
            "model",
            f"{mean_index} AS mean",
            "explode(week_totals) AS (week, cells)",
        )
        .selectExpr(
            "segment",
            f"date_add(DATE'{period.first}', 7 * week) AS week_start",
            "cells.*",
            "model.indexes[week] / mean AS week_index",
        )
    )


def _attach_model_as_literal(patterns: DataFrame, fit: DataFrame) -> DataFrame:
    """Add each pattern's segment model from a map literal to avoid a join. The combined models must be small."""
    json_entries = (
        model_json[1:-1]
        for (model_json,) in fit.selectExpr("to_json(map(segment, model))").collect()
    )
    return patterns.withColumn(
        "model",
        F.from_json(F.lit(f"{{{','.join(json_entries)}}}"), _MODEL_TYPE)[
            F.col("segment")
        ],
    )


def _attach_model_by_join(patterns: DataFrame, fit: DataFrame) -> DataFrame:
    return lookup_join(patterns, materialize(fit), "segment")


def _refit(patterns: DataFrame) -> DataFrame:
    """Run one iteration: estimate sizes from each pattern's ``model``, then refit each segment's indexes."""
    pattern_size = F.expr(
        "net / aggregate(weeks, 0D, (sum, week) -> sum + model.indexes[week])"
    )
    weekly_sizes = vector_to_array(Summarizer.sum(F.col("is_active"), pattern_size))
    indexes = "zip_with(nets, sizes, (net, size) -> if(net > 0, net / size, 0D))"
    return (
        patterns.groupBy("segment")
        .agg(weekly_sizes.alias("sizes"), F.expr("first(model.nets) AS nets"))
        .selectExpr("segment", f"struct(nets, {indexes} AS indexes) AS model")
    )
