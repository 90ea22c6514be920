"""Reconciliation of the message feed's provisional figures against the facts loaded later."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekledger.functions.money import growth_percent, sum_or_zero, total
from weekledger.operators.joins import lookup_join
from weekledger.periods import Period
from weekledger.sources.feed import parse_messages
from weekledger.sources.tables import FACT_KEY, FACTS, FEED, Source
from weekledger.storage import materialize, materialize_with_metrics


def feed_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Compare net revenue and key coverage between the feed and the facts for each date in the feed.

    Valid messages are deduplicated; facts are not. ``net_gap_pct`` is the feed's excess over the facts,
    so errors of opposite sign cancel out. ``absolute_gap`` sums the absolute difference for each key.
    """
    feed_totals = materialize(
        parse_messages(FEED.read(spark, source, "message_id", "payload").distinct())
        .groupBy(
            *(
                F.expr(f"if(reason IS NULL, {column}, NULL) AS {column}")
                for column in FACT_KEY
            )
        )
        .agg(sum_or_zero("revenue").alias("fed"))
    ).filter("date IS NOT NULL")
    feed_dates, bounds = materialize_with_metrics(
        feed_totals.select("date").distinct(),
        F.min("date").alias("min"),
        F.max("date").alias("max"),
    )
    facts = FACTS.read(spark, source, *FACT_KEY, "revenue")
    facts_in_range = facts.filter(
        Period(bounds["min"], bounds["max"]).holds() if bounds["min"] else "false"
    )
    fact_totals = (
        lookup_join(facts_in_range, feed_dates, "date", "left_semi")
        .groupBy(FACT_KEY)
        .agg(sum_or_zero("revenue").alias("loaded"))
    )
    return (
        feed_totals.join(fact_totals, FACT_KEY, "full")
        .groupBy("date")
        .agg(
            F.expr("count(fed + loaded) AS keys_in_both"),
            F.expr("count_if(loaded IS NULL) AS keys_only_in_feed"),
            F.expr("count_if(fed IS NULL) AS keys_only_in_facts"),
            total("fed").alias("feed_net"),
            total("loaded").alias("fact_net"),
            total("abs(coalesce(fed, 0) - coalesce(loaded, 0))").alias("absolute_gap"),
        )
        .withColumn("net_gap_pct", growth_percent("feed_net", "fact_net"))
    )
