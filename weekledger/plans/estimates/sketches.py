"""Approximate distinct counts and quantiles using fixed-size sketches that can be merged in any order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekledger.functions.weeks import year_and_week
from weekledger.operators.joins import lookup_join, join_and_aggregate
from weekledger.periods import DEFAULT_AS_OF, AsOf
from weekledger.sinks.tables import write_table
from weekledger.sources.tables import FACT_KEY, FACTS, Source, read_segmented_customers
from weekledger.storage import resolve_output_folder

# A HyperLogLog sketch of 2**14 registers takes up to 16 kB and has a standard error of 0.8 %.
SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
REVENUE_PERCENTILES = (10, 50, 90, 99)

_DISTINCT_COUNT_COLUMNS = {"customers": "customer_id", "campaigns": "campaign_id"}


def approx_active_customers(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    as_of: AsOf = DEFAULT_AS_OF,
) -> DataFrame:
    """Estimate weekly and year-to-date counts of active customers and campaigns per segment.

    Writes a customer sketch and a campaign sketch per segment and week to ``activity_sketches``.
    Year-to-date counts are computed by merging these sketches. Use :func:`estimate_distinct_counts`
    to do the same for any other set of weeks.
    """
    facts = FACTS.read(spark, source, *FACT_KEY, within=as_of.both_years)
    sketches = join_and_aggregate(
        facts.withColumns(year_and_week()),
        read_segmented_customers(spark, source),
        on="customer_id",
        keys=["segment", "year", "raw_week"],
        measures=[
            F.expr("count(*) AS row_count"),
            *(
                F.expr(f"hll_sketch_agg({column}, {SKETCH_BITS}) AS {name}_sketch")
                for name, column in _DISTINCT_COUNT_COLUMNS.items()
            ),
        ],
        merge={f"{name}_sketch": F.hll_union_agg for name in _DISTINCT_COUNT_COLUMNS},
    )
    stored_sketches = write_table(
        sketches,
        resolve_output_folder(spark, output, "approx_active_customers"),
        "activity_sketches",
    )
    ytd_window = "OVER (PARTITION BY segment, year ORDER BY raw_week)"
    return stored_sketches.selectExpr(
        "segment",
        "year",
        "raw_week",
        "row_count",
        *(
            f"hll_sketch_estimate({name}_sketch) AS {name}"
            for name in _DISTINCT_COUNT_COLUMNS
        ),
        *(
            f"hll_sketch_estimate(hll_union_agg({name}_sketch) {ytd_window}) AS {name}_ytd"
            for name in _DISTINCT_COUNT_COLUMNS
        ),
    )


def estimate_distinct_counts(sketches: DataFrame, *keys: str) -> DataFrame:
    """Merge stored sketches by ``keys`` and estimate the distinct ``customers`` and ``campaigns``."""
    estimates = (
        F.expr(f"hll_sketch_estimate(hll_union_agg({name}_sketch)) AS {name}")
        for name in _DISTINCT_COUNT_COLUMNS
    )
    return sketches.groupBy(*keys).agg(*estimates)


def approx_revenue_quantiles(
    spark: SparkSession, source: Source, *, as_of: AsOf = DEFAULT_AS_OF
) -> DataFrame:
    """Estimate percentiles of fact-level revenue per segment and year, without interpolation."""
    facts = FACTS.read(
        spark, source, "date", "customer_id", "revenue", within=as_of.both_years
    )
    probabilities = ", ".join(
        f"{percentile / 100}D" for percentile in REVENUE_PERCENTILES
    )
    return (
        lookup_join(
            facts.filter("revenue IS NOT NULL"),
            read_segmented_customers(spark, source),
            "customer_id",
        )
        .groupBy("segment", F.expr("year(date) AS year"))
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr(
                f"percentile_approx(revenue, array({probabilities}), {QUANTILE_ACCURACY}) AS quantiles"
            ),
        )
        .selectExpr(
            "segment",
            "year",
            "row_count",
            *(
                f"quantiles[{index}] AS p{percentile}"
                for index, percentile in enumerate(REVENUE_PERCENTILES)
            ),
        )
    )
