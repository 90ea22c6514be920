"""Revenue rollups over customer ownership hierarchies and campaign renewal chains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekledger.functions.money import (
    AMOUNT_COLUMNS,
    cast_to_total,
    net_and_gross_sums,
    percent,
    total,
)
from weekledger.operators.hierarchy import find_roots, aggregate_subtrees
from weekledger.operators.per_customer import aggregate_year_to_date
from weekledger.periods import DEFAULT_AS_OF, AsOf
from weekledger.sources.tables import CAMPAIGNS, CUSTOMERS, FACTS, Source


def account_group_revenue(
    spark: SparkSession, source: Source, *, as_of: AsOf = DEFAULT_AS_OF
) -> DataFrame:
    """Return each customer's root and depth in its ownership tree, with subtree revenue for both years.

    A customer with no listed parent is a root. In an ownership cycle, the smallest id is the root.
    """
    edges_df = CUSTOMERS.read(spark, source, "customer_id", "parent_customer_id").toDF(
        "id", "parent"
    )
    totals_df = aggregate_year_to_date(
        FACTS.read(
            spark, source, "date", "customer_id", "revenue", within=as_of.both_years
        ),
        as_of,
    )
    hierarchy_df = (
        find_roots(edges_df)
        .join(totals_df.withColumnRenamed("customer_id", "id"), "id", "left")
        .withColumns(
            {
                "members": F.expr("1L"),
                "net_old": cast_to_total("net_old"),
                "net_new": cast_to_total("net_new"),
            }
        )
    )
    return aggregate_subtrees(
        hierarchy_df, ["members", "net_old", "net_new"]
    ).selectExpr(
        "id AS customer_id",
        "root AS root_id",
        "depth",
        "members",
        f"net_old AS net_{as_of.last_year}",
        f"net_new AS net_{as_of.year}",
    )


def campaign_renewal_chains(
    spark: SparkSession, source: Source, *, as_of: AsOf = DEFAULT_AS_OF
) -> DataFrame:
    """Compute lifetime revenue and margin for each connected component of the campaign renewal graph.

    A campaign renews at most one other, so two campaigns are connected if and only if they share a
    root. ``family_id`` is the smallest campaign id in the component.
    """
    edges_df = CAMPAIGNS.read(spark, source, "campaign_id", "renews_campaign_id").toDF(
        "id", "parent"
    )
    totals_df = (
        FACTS.read(
            spark,
            source,
            "date",
            "campaign_id",
            *AMOUNT_COLUMNS,
            within=[as_of.history],
        )
        .groupBy(F.expr("campaign_id AS id"))
        .agg(
            F.expr("min(date) AS first_date"),
            F.expr("max(date) AS last_date"),
            *net_and_gross_sums(),
        )
    )
    return (
        find_roots(edges_df)
        .join(totals_df, "id", "left")
        .groupBy("root")
        .agg(
            F.expr("min(id) AS family_id"),
            F.expr("count(*) AS campaigns"),
            F.expr("min(first_date) AS first_date"),
            F.expr("max(last_date) AS last_date"),
            total("net").alias("net_revenue"),
            total("gross").alias("gross_revenue"),
            percent("sum(net)", "sum(gross)").alias("margin_pct"),
        )
        .drop("root")
    )
