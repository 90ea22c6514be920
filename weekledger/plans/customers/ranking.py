"""Customer revenue concentration (Pareto analysis)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekledger.functions.money import ratio, sum_or_zero
from weekledger.operators.sequences import assign_range_blocks, with_running_aggregates
from weekledger.periods import DEFAULT_AS_OF, AsOf
from weekledger.sources.tables import CUSTOMERS, FACTS, Source

# A customer is in a tier if higher-ranked customers account for less than this percentage of revenue.
TIER_LIMITS = {"top": 80, "middle": 95}
LAST_TIER = "tail"


def revenue_concentration(
    spark: SparkSession, source: Source, *, as_of: AsOf = DEFAULT_AS_OF
) -> DataFrame:
    """Return the ranks, cumulative revenue share and tier of each customer with positive revenue this year.

    Ties are broken by ascending customer id. The ranking is exact, and sorting is done per block to
    avoid a single-partition sort.
    """
    revenue_df = (
        FACTS.read(
            spark, source, "date", "customer_id", "revenue", within=[as_of.year_to_date]
        )
        .groupBy("customer_id")
        .agg(sum_or_zero("revenue").alias("net"))
        .filter("net > 0")
        .join(CUSTOMERS.read(spark, source, "customer_id", "segment"), "customer_id")
    )
    order_by = ["net DESC", "customer_id"]
    blocks_df = assign_range_blocks(revenue_df, F.desc("net"), "customer_id")
    ranked_df = with_running_aggregates(
        blocks_df, [], "block", order_by, {"position": "1", "held": "net"}
    )
    tier_cases = " ".join(
        f"WHEN 100 * (held - net) < {limit} * held_overall THEN '{tier}'"
        for tier, limit in TIER_LIMITS.items()
    )
    return with_running_aggregates(
        ranked_df, ["segment"], "block", order_by, {"segment_position": "1"}
    ).select(
        "customer_id",
        "segment",
        "net",
        "position",
        "segment_position",
        ratio("held", "held_overall").alias("running_share"),
        F.expr(f"CASE {tier_cases} ELSE '{LAST_TIER}' END AS tier"),
    )
