"""Distributed connected components for graphs of any size."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekledger.llm.scratch import bounded_groups
from weekledger.operators.joins import lookup_join
from weekledger.storage import materialize, materialize_with_metrics

EDGES_PER_GROUP = 250_000
_EDGE_SCHEMA = "node bigint, root bigint"


def _contract_to_stars(edges: pa.Table | pa.RecordBatch) -> dict[str, np.ndarray]:
    """Contract each component of a batch of edges to a star rooted at its smallest node."""
    nodes, endpoints = np.unique(
        np.concatenate([edges["node"], edges["root"]]), return_inverse=True
    )
    left, right = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
    leaves = np.flatnonzero(nodes[roots] != nodes)
    return {"node": nodes[leaves], "root": nodes[roots[leaves]]}


def connected_components(
    edges: DataFrame, edges_per_group: int = EDGES_PER_GROUP
) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``edges`` must have two non-null integer columns. Each iteration contracts bounded-size groups of
    edges to stars, then points every edge at its root's root (pointer jumping), which halves long paths.
    Edges are grouped by their larger endpoint to avoid skew on the root of a large component.
    """
    stars = edges.toDF("node", "root").mapInArrow(
        lambda batches: map(pa.record_batch, map(_contract_to_stars, batches)),
        _EDGE_SCHEMA,
    )
    stars, metrics = materialize_with_metrics(stars, F.count("*").alias("edges"))
    while metrics["edges"]:
        num_groups = math.ceil(metrics["edges"] / edges_per_group)
        grouped_edges = bounded_groups(
            stars.withColumn("group", F.pmod(F.xxhash64("node"), F.lit(num_groups))),
            "group",
            num_groups,
        )
        stars = materialize(
            grouped_edges.applyInArrow(
                lambda group: pa.table(_contract_to_stars(group)), _EDGE_SCHEMA
            )
        )
        if num_groups == 1:
            break
        next_roots = materialize(
            stars.groupBy("node").agg(F.min("root")).toDF("root", "onward")
        )
        joined_edges, metrics = materialize_with_metrics(
            lookup_join(stars, next_roots, "root", "left"),
            F.count("*").alias("edges"),
            F.count("onward").alias("moved"),
        )
        if metrics["moved"] == 0 and metrics["edges"] == next_roots.count():
            break
        stars = joined_edges.select("node", F.coalesce("onward", "root").alias("root"))
    return stars
