"""Sampling-based estimates with standard errors or confidence intervals, reproducible for a given seed."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekledger.functions.money import cast_to_total, growth_percent, sum_or_zero
from weekledger.functions.weeks import year_and_week
from weekledger.operators.joins import lookup_join, join_and_aggregate
from weekledger.operators.per_customer import aggregate_year_to_date
from weekledger.periods import DEFAULT_AS_OF, DEFAULT_SEGMENT, AsOf, get_week_number
from weekledger.sources.tables import (
    FACTS,
    Source,
    read_segment_members,
    read_segmented_customers,
)
from weekledger.storage import materialize

RESAMPLES = 2000
# Task sizing for the bootstrap; these do not affect the distribution of the result.
RESAMPLES_PER_TASK = 125
CUSTOMERS_PER_BLOCK = 2048


def sampled_weekly_revenue(
    spark: SparkSession,
    source: Source,
    *,
    segment: str = DEFAULT_SEGMENT,
    as_of: AsOf = DEFAULT_AS_OF,
    one_in: int = 10,
    seed: int = 1,
) -> DataFrame:
    """Estimate the segment's net revenue for every week of both years from a sample of the facts.

    Uses Bernoulli sampling with probability ``1 / one_in`` and scales the sample sum by ``one_in``.
    ``standard_error`` is the Horvitz-Thompson estimate of the standard error.
    """
    facts_df = FACTS.read(
        spark, source, "date", "customer_id", "revenue", within=as_of.both_years
    )
    sample_totals_df = join_and_aggregate(
        facts_df.sample(1 / one_in, seed).withColumns(year_and_week()),
        read_segment_members(spark, source, segment),
        on="customer_id",
        keys=["year", "raw_week"],
        measures=[
            F.expr("count(*) AS kept"),
            sum_or_zero("revenue").alias("net"),
            F.expr("sum(pow(revenue, 2)) AS squares"),
        ],
    )
    calendar_sql = " UNION ALL ".join(
        f"SELECT {period.first.year} AS year,"
        f" explode(sequence({get_week_number(period.first)}, {get_week_number(period.last)})) AS raw_week"
        for period in (as_of.last_year_to_date, as_of.year_to_date)
    )
    return (
        sample_totals_df.unionByName(spark.sql(calendar_sql), allowMissingColumns=True)
        .groupBy("year", "raw_week")
        .agg(
            F.expr("coalesce(sum(kept), 0) AS sampled_rows"),
            cast_to_total(f"{one_in} * sum(net)").alias("net_estimate"),
            F.expr(
                f"sqrt({one_in * (one_in - 1)} * coalesce(sum(squares), 0)) AS standard_error"
            ),
        )
    )


def yoy_growth_interval(
    spark: SparkSession, source: Source, *, as_of: AsOf = DEFAULT_AS_OF, seed: int = 1
) -> DataFrame:
    """Compute each segment's year-over-year growth with a 90% bootstrap confidence interval.

    A wide interval means that a few customers drive the change. Whatever the segment's size, each
    resample draws that many individual customers with replacement. Draws are first allocated to blocks
    of customers, then sampled within each block.
    """
    facts_df = FACTS.read(
        spark, source, "date", "customer_id", "revenue", within=as_of.both_years
    )
    customers_df = materialize(
        aggregate_year_to_date(facts_df, as_of).join(
            read_segmented_customers(spark, source), "customer_id"
        )
    )
    growth_expr = growth_percent("sum(net_new)", "sum(net_old)").alias("growth_pct")
    segments_df = materialize(
        customers_df.groupBy("segment").agg(
            F.expr("count(*) AS customers"), growth_expr
        )
    )
    blocks_df = lookup_join(customers_df, segments_df, "segment").selectExpr(
        "segment",
        f"xxhash64({seed}, segment, pmod(xxhash64(customer_id), customers DIV {CUSTOMERS_PER_BLOCK} + 1)) AS block",
        "customer_id",
        # Whole cents sum without floating-point error, so a resample with a zero prior-year total is detected.
        "double(100 * net_old) AS old",
        "double(100 * net_new) AS new",
    )
    intervals_df = (
        _compute_bootstrap_totals(
            blocks_df, materialize(_allocate_draws_to_blocks(blocks_df))
        )
        .groupBy("segment", "resample")
        .agg(growth_percent("sum(new)", "sum(old)").alias("growth"))
        .groupBy("segment")
        .agg(
            F.expr(
                "percentile_disc(0.05) WITHIN GROUP (ORDER BY growth) AS growth_low"
            ),
            F.expr(
                "percentile_disc(0.95) WITHIN GROUP (ORDER BY growth) AS growth_high"
            ),
        )
    )
    return segments_df.join(intervals_df, "segment")


def _allocate_draws_to_blocks(blocks_df: DataFrame) -> DataFrame:
    """Allocate multinomial ``draws``, weighted by block size, for each batch of resamples beginning at ``start``."""

    def allocate_draws(block_sizes: pa.Table) -> pa.Table:
        block_sizes = block_sizes.sort_by("block")
        customer_counts = block_sizes["count"].to_numpy()
        rng = np.random.default_rng(
            [
                block_sizes["block"][0].as_py() % 2**64,
                1 + block_sizes["start"][0].as_py(),
            ]
        )
        draws = rng.multinomial(
            customer_counts.sum(),
            customer_counts / customer_counts.sum(),
            RESAMPLES_PER_TASK,
        )
        return block_sizes.drop_columns("count").append_column(
            "draws", pa.array(draws.T.tolist())
        )

    batch_starts = F.expr(
        f"explode(sequence(0, {RESAMPLES - 1}, {RESAMPLES_PER_TASK}))"
    )
    block_sizes_df = (
        blocks_df.groupBy("segment", "block").count().withColumn("start", batch_starts)
    )
    schema = "segment string, block bigint, start int, draws array<bigint>"
    return block_sizes_df.groupBy("segment", "start").applyInArrow(
        allocate_draws, schema
    )


def _compute_bootstrap_totals(
    blocks_df: DataFrame, allocations_df: DataFrame
) -> DataFrame:
    """Return the ``old`` and ``new`` totals of the sampled customers for each block and resample."""

    def resample_block(customers: pa.Table, allocation: pa.Table) -> pa.Table:
        customers = customers.sort_by("customer_id")
        amounts = np.stack([customers["old"], customers["new"]])
        rng = np.random.default_rng(customers["block"][0].as_py() % 2**64)
        draw_counts = np.concatenate(allocation.sort_by("start")["draws"].to_pylist())
        old, new = zip(
            *(
                amounts[:, rng.integers(len(customers), size=count)].sum(axis=1)
                for count in draw_counts
            )
        )
        segment = pa.repeat(customers["segment"][0], len(draw_counts))
        return pa.table(
            {
                "segment": segment,
                "resample": np.arange(len(draw_counts)),
                "old": old,
                "new": new,
            }
        )

    cogrouped = blocks_df.groupBy("segment", "block").cogroup(
        allocations_df.groupBy("segment", "block")
    )
    return cogrouped.applyInArrow(
        resample_block, "segment string, resample bigint, old double, new double"
    )
