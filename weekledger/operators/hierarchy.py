"""Traverse parent-child hierarchies of any depth by pointer jumping.

Every node holds a pointer to an ancestor. Each pass replaces it with that ancestor's pointer, which
at least doubles the distance covered, so the number of passes is logarithmic in the maximum depth.
Each pass is materialized to truncate the lineage and tolerate executor loss.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekledger.operators.joins import fits_in_broadcast, lookup_join
from weekledger.storage import materialize_with_metrics

# Jumps per pass when the pointers can be broadcast, since extra jumps then need no shuffle.
BROADCAST_JUMPS = 4


def _choose_jumps_per_pass(pointers: DataFrame) -> int:
    return BROADCAST_JUMPS if fits_in_broadcast(pointers) else 1


def find_roots(edges: DataFrame) -> DataFrame:
    """Return ``id``, ``parent`` and ``root`` for ``edges``, which maps each unique ``id`` to its ``parent``.

    A node whose parent is null or unknown is a root, as is the node with the smallest id in a cycle.
    Roots are returned with a null parent, so the result is a forest.
    """
    known_parents = edges.selectExpr("id AS parent", "id AS pointer")
    paths = lookup_join(edges, known_parents, "parent", "left").selectExpr(
        "id",
        "parent",
        "if(pointer IS NULL, id, NULL) AS root",
        "pointer",
        "id AS smallest",
    )
    resolved = paths.limit(0)
    while True:
        paths, metrics = materialize_with_metrics(
            paths, F.expr("count_if(root IS NULL) AS under_way")
        )
        nodes = resolved.unionByName(paths)
        if not metrics["under_way"]:
            return nodes.selectExpr(
                "id", "if(id = root, NULL, parent) AS parent", "root"
            )
        resolved = resolved.unionByName(paths.filter("root IS NOT NULL"))
        paths = _jump_pointers(paths.filter("root IS NULL"), nodes)


def _jump_pointers(paths: DataFrame, nodes: DataFrame) -> DataFrame:
    """Extend each path with the path of the ancestor it points to.

    ``smallest`` is the minimum id visited. If both segments have the same minimum, the path has visited
    that node twice and covered a full cycle, so that node is the cycle's minimum and becomes the root.
    """
    ancestors = nodes.selectExpr(
        "id AS pointer",
        "root AS its_root",
        "pointer AS its_pointer",
        "smallest AS its_smallest",
    )
    for _ in range(_choose_jumps_per_pass(ancestors)):
        paths = lookup_join(paths, ancestors, "pointer", "left").selectExpr(
            "id",
            "parent",
            "coalesce(root, its_root, if(smallest = its_smallest, smallest, NULL)) AS root",
            "its_pointer AS pointer",
            "least(smallest, its_smallest) AS smallest",
        )
    return paths


def aggregate_subtrees(forest: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return each node's ``id``, ``root`` and ``depth``, with ``measures`` summed over it and its descendants.

    ``forest`` is the result of :func:`find_roots` with the measures added. When the pointers span
    ``n`` levels, a node's sums cover the top ``n`` levels of its subtree. Propagating them to the nodes
    ``n``, ``2n``, ... levels up counts every descendant once, without enumerating all ancestors.
    """
    nodes = forest.selectExpr(
        "id", "root", "parent AS pointer", "int(parent IS NOT NULL) AS depth", *measures
    )
    while True:
        nodes, metrics = materialize_with_metrics(
            nodes, F.expr("count(pointer) AS under_way")
        )
        if not metrics["under_way"]:
            return nodes.drop("pointer")
        nodes = _propagate_to_ancestors(nodes, measures)


def _propagate_to_ancestors(nodes: DataFrame, measures: Sequence[str]) -> DataFrame:
    ancestors = nodes.selectExpr(
        "id AS pointer", "pointer AS its_pointer", "depth AS its_depth"
    )
    active_nodes = nodes.filter("pointer IS NOT NULL").selectExpr(
        "*", "array(id) AS receivers"
    )
    for _ in range(_choose_jumps_per_pass(ancestors)):
        active_nodes = lookup_join(
            active_nodes, ancestors, "pointer", "left"
        ).selectExpr(
            "root",
            "if(pointer IS NULL, receivers, array_append(receivers, pointer)) AS receivers",
            "its_pointer AS pointer",
            "depth + coalesce(its_depth, 0) AS depth",
            *measures,
        )
    contributions = active_nodes.selectExpr(
        "*", "posexplode(receivers) AS (jumps, id)"
    ).selectExpr(
        "id",
        "root",
        "if(jumps = 0, pointer, NULL) AS pointer",
        "if(jumps = 0, depth, NULL) AS depth",
        *measures,
    )
    dtypes = dict(nodes.dtypes)
    return (
        contributions.unionByName(nodes.filter("pointer IS NULL"))
        .groupBy("id", "root")
        .agg(
            F.expr("max(pointer) AS pointer"),
            F.expr("max(depth) AS depth"),
            *(
                F.expr(f"CAST(sum({measure}) AS {dtypes[measure]}) AS {measure}")
                for measure in measures
            ),
        )
    )
