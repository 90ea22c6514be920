"""Behavioural customer segmentation: classification into known segments, and clustering."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekledger.functions.money import ratio, sum_or_zero
from weekledger.operators.joins import HotKeys, lookup_join
from weekledger.periods import DEFAULT_AS_OF, AsOf
from weekledger.sources.tables import CUSTOMERS, FACTS, Source
from weekledger.storage import materialize, materialize_with_metrics

SEGMENTS = ("Segment A", "Segment B", "Segment C", "Segment D", "Segment E")
FOLDS = 10
# Pseudo-count that smooths the segment shares of each industry or market towards the overall shares.
PRIOR_CUSTOMERS = 8
MIN_VARIANCE = 1e-4

_CATEGORICAL_FEATURES = ("industry", "market")
_NUMERIC_FEATURES = {
    "log_revenue": "avg(ln(revenue))",
    "margin": "avg(if(revenue > 0 AND cost > 0, double(revenue) / (revenue + cost + greatest(datacost, 0)), NULL))",
}
_CLUSTER_FEATURES = ("log_net", "margin", "log_days", "recent_share")


def _array_sql(items: Iterable[str]) -> str:
    return f"array({', '.join(items)})"


def segment_prediction(
    spark: SparkSession,
    source: Source,
    *,
    as_of: AsOf = DEFAULT_AS_OF,
    segments: Sequence[str] = SEGMENTS,
) -> DataFrame:
    """Predict the most likely of ``segments``, with its probability, for every known customer with facts.

    Uses naive Bayes on typical daily revenue, margin, industry and market. Customers are hashed into
    ten folds by id, and each fold is scored by a model trained on the other nine. ``known_segment``
    therefore never leaks into its own prediction, and comparing it with ``predicted_segment`` gives
    the cross-validated accuracy. All ten models are fitted in the same few aggregations.
    """
    labels = range(len(segments))
    segment_names = F.lit(list(segments))
    customers = materialize(
        FACTS.read(
            spark,
            source,
            "date",
            "customer_id",
            "revenue",
            "cost",
            "datacost",
            within=[as_of.history],
        )
        .groupBy("customer_id")
        .agg(
            *(
                F.expr(f"{feature} AS {name}")
                for name, feature in _NUMERIC_FEATURES.items()
            )
        )
        .join(
            CUSTOMERS.read(
                spark, source, "customer_id", "segment", *_CATEGORICAL_FEATURES
            ),
            "customer_id",
        )
        .withColumn("label", F.array_position(segment_names, F.col("segment")) - 1)
        .selectExpr("*", f"int(pmod(xxhash64(customer_id), {FOLDS})) AS fold")
    )
    training_data = customers.filter("label >= 0").withColumn(
        "fold", F.expr(f"explode(array_remove(sequence(0, {FOLDS - 1}), fold))")
    )
    # The profiles have only one row per fold, so they are safe to broadcast.
    enriched = customers.join(
        F.broadcast(_fit_segment_profiles(training_data, labels)), "fold", "left"
    )
    hot_keys = HotKeys(
        customers, *(["fold", feature] for feature in _CATEGORICAL_FEATURES)
    )
    for feature in _CATEGORICAL_FEATURES:
        label_counts = F.expr(
            f"{_array_sql(f'count_if(label = {label})' for label in labels)} AS in_{feature}"
        )
        counts_by_value = materialize(
            training_data.groupBy("fold", feature).agg(label_counts)
        )
        enriched = lookup_join(
            enriched, counts_by_value, ["fold", feature], "left", hot_keys
        )

    log_posteriors = _array_sql(
        _log_posterior_sql(label, len(segments)) for label in labels
    )
    softmax_denominator = " + ".join(
        f"exp(evidence[{label}] - array_max(evidence))" for label in labels
    )
    return enriched.selectExpr("*", f"{log_posteriors} AS evidence").select(
        "customer_id",
        F.expr("if(label >= 0, segment, NULL) AS known_segment"),
        segment_names[
            F.expr("int(array_position(evidence, array_max(evidence))) - 1")
        ].alias("predicted_segment"),
        F.expr(f"round(1 / ({softmax_denominator}), 6) AS confidence"),
    )


def _fit_segment_profiles(training_data: DataFrame, labels: range) -> DataFrame:
    """Compute the class priors and each numeric feature's class means and pooled variance, per fold."""
    priors = _array_sql(
        f"(count_if(label = {label}) + 1) / (count(*) + {len(labels)})"
        for label in labels
    )
    columns = [f"{priors} AS shares"]
    for feature in _NUMERIC_FEATURES:
        class_values = [f"if(label = {label}, {feature}, NULL)" for label in labels]
        sum_of_squares = " + ".join(
            f"coalesce(var_pop({values}) * count({values}), 0)"
            for values in class_values
        )
        columns.append(
            f"{_array_sql(f'coalesce(avg({values}), avg({feature}))' for values in class_values)} AS {feature}_means"
        )
        columns.append(
            f"greatest(try_divide({sum_of_squares}, count({feature})), {MIN_VARIANCE}) AS {feature}_variance"
        )
    return training_data.groupBy("fold").agg(*map(F.expr, columns))


def _log_posterior_sql(label: int, segments: int) -> str:
    """Return SQL for one segment's unnormalized log posterior. Null or unseen feature values are ignored."""
    prior = f"coalesce(shares[{label}], 1 / {segments})"
    terms = [
        f"ln(in_{feature}[{label}] / {prior} + {PRIOR_CUSTOMERS})"
        for feature in _CATEGORICAL_FEATURES
    ]
    terms += [
        f"-pow({feature} - {feature}_means[{label}], 2) / (2 * {feature}_variance)"
        for feature in _NUMERIC_FEATURES
    ]
    return " + ".join([f"ln({prior})", *(f"coalesce({term}, 0)" for term in terms)])


def customer_behaviour_clusters(
    spark: SparkSession,
    source: Source,
    *,
    as_of: AsOf = DEFAULT_AS_OF,
    clusters: int = 6,
    seed: int = 1,
) -> DataFrame:
    """Cluster customers with k-means on net revenue, margin, active days and this year's share of revenue.

    Uses facts with positive revenue since the start of last year. Features are scaled to unit
    variance, and clusters are numbered from the smallest customers to the largest.
    """
    customers, stddevs = materialize_with_metrics(
        _build_cluster_features(spark, source, as_of),
        *(
            F.expr(f"if(min({name}) < max({name}), stddev_pop({name}), 0) AS {name}")
            for name in _CLUSTER_FEATURES
        ),
    )
    scaled_features = [
        f"{name} / {stddev:.8e}" for name, stddev in stddevs.items() if stddev
    ]
    if not scaled_features:
        return customers.selectExpr("*", "0 AS cluster")
    vectors = customers.select(
        array_to_vector(F.expr(_array_sql(scaled_features))).alias("features")
    )
    centroids = sorted(
        map(
            tuple,
            KMeans(k=clusters, seed=seed, maxIter=50, tol=0.02)
            .fit(vectors)
            .clusterCenters(),
        )
    )
    distances = _array_sql(
        " + ".join(
            f"pow({feature} - ({value:.8e}), 2)"
            for feature, value in zip(scaled_features, centroid)
        )
        for centroid in centroids
    )
    return customers.selectExpr("*", f"{distances} AS distances").selectExpr(
        *customers.columns,
        "int(array_position(distances, array_min(distances))) - 1 AS cluster",
    )


def _build_cluster_features(
    spark: SparkSession, source: Source, as_of: AsOf
) -> DataFrame:
    """Build the four clustering features per customer. Distinct days are counted with 64-day bitmasks."""
    return (
        FACTS.read(
            spark,
            source,
            "date",
            "customer_id",
            "revenue",
            "cost",
            "datacost",
            within=[as_of.since_last_year],
        )
        .filter("customer_id IS NOT NULL AND revenue > 0")
        .groupBy("customer_id", F.expr("unix_date(date) div 64"))
        .agg(
            sum_or_zero("revenue").alias("net"),
            sum_or_zero("revenue + greatest(cost, 0) + greatest(datacost, 0)").alias(
                "gross"
            ),
            sum_or_zero("revenue", f"date >= DATE'{as_of.year_to_date.first}'").alias(
                "recent"
            ),
            F.expr("bit_count(bit_or(shiftleft(1L, unix_date(date) % 64))) AS days"),
        )
        .groupBy("customer_id")
        .agg(
            F.expr("ln(sum(net)) AS log_net"),
            ratio("sum(net)", "sum(gross)").alias("margin"),
            F.expr("ln(sum(days)) AS log_days"),
            ratio("sum(recent)", "sum(net)").alias("recent_share"),
        )
    )
