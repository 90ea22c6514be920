"""Estimate baselines for each customer-campaign pair using hierarchical shrinkage.

A campaign with many facts relies on its own data. One with few or none is shrunk toward the customer's
other campaigns, and those toward their peer group: all campaigns with the same segment and channel.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekledger.operators.joins import HotKeys, lookup_join
from weekledger.storage import materialize, materialize_with_metrics

# Weight of the parent-level baseline, as a pseudo-count of a campaign's facts or a customer's campaigns.
PRIOR_FACTS = 1.0
PRIOR_CAMPAIGNS = 0.2
# Values a campaign needs before its min and max are trimmed and its standard deviation counts toward the spread.
MIN_FACTS = 4
MIN_SPREAD = 0.05

# Wrapping the keys in a struct makes the join null-safe.
_PAIR_KEY = "struct(customer_id, campaign_id) AS pair"
_PEER_GROUP_KEY = "struct(segment, channel) AS peers"


@dataclass(frozen=True)
class Baselines:
    """Each measure's baseline per campaign, and its typical standard deviation on a log scale."""

    per_pair: DataFrame
    spreads: Mapping[str, float]

    def added_to(self, facts: DataFrame) -> DataFrame:
        """Add ``usual_<measure>`` columns to ``facts``, a subset of those the baselines were fitted on."""
        return lookup_join(
            facts.selectExpr("*", _PAIR_KEY), self.per_pair, "pair", "left"
        ).drop("pair")


def fit_baselines(
    facts: DataFrame,
    customers: DataFrame,
    campaigns: DataFrame,
    measures: Mapping[str, str],
) -> Baselines:
    """Fit geometric-mean baselines in one scan of ``facts``, using only each measure's positive values.

    ``customers`` supplies ``segment``, and ``campaigns`` supplies ``channel``.
    """
    pair_stats, global_stats = materialize_with_metrics(
        _compute_campaign_stats(facts, measures),
        *(F.expr(f"coalesce(avg({name}_mean), 0) AS {name}") for name in measures),
        # The geometric mean is robust to the few campaigns that contain an outlier.
        *(
            F.expr(f"coalesce(exp(avg(ln({name}_scatter))), 1) AS {name}_spread")
            for name in measures
        ),
    )
    hot_ids = HotKeys(pair_stats, "campaign_id", "customer_id")
    with_channel = lookup_join(pair_stats, campaigns, "campaign_id", "left", hot_ids)
    with_segment = lookup_join(with_channel, customers, "customer_id", "left", hot_ids)
    enriched_stats = materialize(
        with_segment.selectExpr(
            "* EXCEPT (segment, channel, campaign_id)", _PEER_GROUP_KEY, _PAIR_KEY
        )
    )

    baselines = enriched_stats.selectExpr(
        "*", *(f"{global_stats[name]:.6f}D AS usual_{name}" for name in measures)
    )
    group_keys = ("peers", "customer_id")
    hot_groups = HotKeys(enriched_stats, *group_keys)
    for group_key in group_keys:
        offsets = baselines.groupBy(group_key).agg(
            *(
                F.expr(
                    f"sum({name}_mean - usual_{name}) / (count({name}_mean) + {PRIOR_CAMPAIGNS}) AS {name}_offset"
                )
                for name in measures
            )
        )
        baselines = (
            lookup_join(baselines, materialize(offsets), group_key, "left", hot_groups)
            .withColumns(
                {
                    f"usual_{name}": F.expr(
                        f"usual_{name} + coalesce({name}_offset, 0)"
                    )
                    for name in measures
                }
            )
            .drop(*(f"{name}_offset" for name in measures))
        )

    def build_pair_baseline_sql(name: str) -> str:
        pair_offset = f"({name}_mean - usual_{name}) * {name}_count / ({name}_count + {PRIOR_FACTS})"
        return (
            f"exp(round(usual_{name} + coalesce({pair_offset}, 0), 6)) AS usual_{name}"
        )

    per_pair = materialize(
        baselines.selectExpr("pair", *map(build_pair_baseline_sql, measures))
    )
    return Baselines(
        per_pair, {name: round(global_stats[f"{name}_spread"], 6) for name in measures}
    )


def _compute_campaign_stats(facts: DataFrame, measures: Mapping[str, str]) -> DataFrame:
    """Compute the count, trimmed mean and standard deviation of each log-transformed measure.

    Trimming makes the mean robust to outliers while needing only single-pass aggregates.
    """
    agg_exprs = []
    for name in measures:
        has_min_facts = f"count({name}) >= {MIN_FACTS}"
        trimmed_mean = (
            f"try_divide(sum({name}) - min({name}) - max({name}), count({name}) - 2)"
        )
        agg_exprs += [
            f"count({name}) AS {name}_count",
            f"if({has_min_facts}, {trimmed_mean}, avg({name})) AS {name}_mean",
            f"if({has_min_facts}, greatest(stddev_pop({name}), {MIN_SPREAD}), NULL) AS {name}_scatter",
        ]
    log_measures = facts.selectExpr(
        "*", *(f"ln({measure}) AS {name}" for name, measure in measures.items())
    )
    return log_measures.groupBy("customer_id", "campaign_id").agg(
        *map(F.expr, agg_exprs)
    )
