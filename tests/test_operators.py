"""Test that custom operators match the plain joins, windows and recursion they replace."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from weekledger.operators.hierarchy import find_roots, aggregate_subtrees
from weekledger.operators.joins import (
    HotKeys,
    fits_in_broadcast,
    lookup_join,
    shuffle_lookup_join,
    join_and_aggregate,
)
from weekledger.operators.regression import fit_median_regression
from weekledger.operators.sequences import (
    fill_gaps,
    assign_range_blocks,
    with_running_aggregates,
)
from weekledger.storage import materialize


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which 50% of rows have key 7 and 10% have a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 7 WHEN id % 10 != 1 THEN id % 101 END"
    return spark.range(0, 8000, numPartitions=4).selectExpr("id", f"{key_expr} AS key")


@pytest.fixture
def dimension(spark):
    return spark.range(60).selectExpr("id AS key", "id % 3 AS kind")


def test_fits_in_broadcast_respects_session_threshold(dimension, configure):
    assert fits_in_broadcast(dimension)
    configure("spark.sql.autoBroadcastJoinThreshold", 100)
    assert not fits_in_broadcast(dimension)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(skewed, dimension, no_broadcasts, how):
    assert_same_rows(
        lookup_join(skewed, dimension, "key", how).collect(),
        skewed.join(dimension, "key", how).collect(),
    )


@pytest.mark.parametrize("shape", ["one_partition", "exact_copies"])
def test_salted_lookup_spreads_hot_key_across_partitions(
    skewed, dimension, no_broadcasts, configure, shape
):
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.shuffle.partitions", 16)
    df = skewed.repartition(1) if shape == "one_partition" else skewed.select("key")
    partition_sizes_df = (
        lookup_join(df, dimension, "key", "left")
        .groupBy(F.spark_partition_id())
        .count()
    )
    assert max(row["count"] for row in partition_sizes_df.collect()) < 3000


def test_hot_key_detection_runs_once_and_is_skipped_for_broadcast_joins(
    skewed, dimension, configure, plans_run
):
    df = skewed.selectExpr("key", "if(id % 3 = 0, -1, id) AS other")
    hot_keys = HotKeys(df, "key", "other")

    def build_lookup_joins():
        joined_df = lookup_join(df, dimension, "key", "left", hot_keys)
        lookup_join(
            joined_df, dimension.toDF("other", "other_kind"), "other", "left", hot_keys
        )

    assert plans_run(build_lookup_joins) == []
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    assert len(plans_run(build_lookup_joins)) == 1
    assert df.filter(hot_keys.test("other")).select("other").distinct().collect() == [
        (-1,)
    ]
    assert (
        df.filter(hot_keys.test("key")).filter("key = 7").count()
        == df.filter("key = 7").count()
    )


def test_shuffle_lookup_avoids_broadcast_despite_small_compressed_size(
    skewed, dimension, plans_run
):
    large_df = materialize(
        dimension.selectExpr("key", "array_repeat(kind, 50000) AS values")
    )
    assert fits_in_broadcast(large_df)
    joined_df = shuffle_lookup_join(skewed, large_df, ["key"]).selectExpr(
        "id", "values[0]"
    )
    assert "Broadcast" not in "".join(plans_run(joined_df.collect))
    assert_same_rows(
        joined_df.collect(),
        skewed.join(dimension, "key").select("id", "kind").collect(),
    )


def test_join_and_aggregate_matches_plain_join_without_broadcast(
    skewed, dimension, no_broadcasts
):
    measures = [F.count("*").alias("rows"), F.min("id").alias("first")]
    totals_df = join_and_aggregate(
        skewed, dimension, "key", ["kind"], measures, merge={"first": F.min}
    )
    assert_same_rows(
        totals_df.collect(),
        skewed.join(dimension, "key").groupBy("kind").agg(*measures).collect(),
    )


def test_blockwise_running_aggregates_match_single_window(skewed, configure):
    configure("spark.sql.adaptive.enabled", "false")
    blocks_df = assign_range_blocks(skewed, "id")
    assert blocks_df.select("block").distinct().count() > 1
    running_df = with_running_aggregates(
        blocks_df, ["key"], "block", ["id"], {"added": "id"}, {"peak": "id % 977"}
    )
    window = "OVER (PARTITION BY key ORDER BY id)"
    expected_df = skewed.selectExpr(
        "id",
        f"sum(id) {window}",
        f"max(id % 977) {window}",
        "sum(id) OVER (PARTITION BY key)",
    )
    assert_same_rows(
        running_df.select("id", "added", "peak", "added_overall").collect(),
        expected_df.collect(),
    )


def test_gaps_are_filled_with_nulls(spark):
    df = spark.sql(
        "SELECT * FROM VALUES ('a', 1, 10), ('a', 3, 30), ('b', 2, 20) AS t(key, day, value)"
    )
    filled_rows = [("a", 1, 10), ("a", 2, None), ("a", 3, 30), ("b", 2, 20)]
    padding_rows = [("a", 0, None), ("b", 0, None), ("b", 1, None), ("b", 3, None)]
    assert_same_rows(fill_gaps(df, ["key"], "day").collect(), filled_rows)
    assert_same_rows(
        fill_gaps(df, ["key"], "day", first=0, last=3).collect(),
        filled_rows + padding_rows,
    )


def path_to_root(node: int, parents: dict[int, int | None]) -> list[int]:
    path = [node]
    while (parent := parents[path[-1]]) in parents:
        if parent in path:
            return path[: path.index(min(path[path.index(parent) :])) + 1]
        path.append(parent)
    return path


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_pointer_jumping_matches_naive_traversal(spark, configure, threshold):
    configure("spark.sql.autoBroadcastJoinThreshold", threshold)
    rng = Random(3)
    ids = rng.sample(range(1000), 300)
    parents = {
        node: rng.choice([None, node, 5000, ids[0], *rng.choices(ids, k=8)])
        for node in ids
    }
    parents |= dict(zip(ids[:70], ids[1:71])) | {ids[70]: ids[33]}
    values_sql = ", ".join(
        f"({node}L, bigint({'NULL' if parent is None else parent}))"
        for node, parent in parents.items()
    )

    forest_df = find_roots(
        spark.sql(f"SELECT * FROM VALUES {values_sql} AS t(id, parent)")
    )
    totals_df = aggregate_subtrees(
        forest_df.selectExpr("*", "1L AS members"), ["members"]
    )

    paths = {node: path_to_root(node, parents) for node in ids}
    subtree_sizes = Counter(node for path in paths.values() for node in path)
    expected = [
        (node, path[-1], len(path) - 1, subtree_sizes[node])
        for node, path in paths.items()
    ]
    assert_same_rows(
        totals_df.select("id", "root", "depth", "members").collect(), expected
    )


def test_median_regression_is_robust_to_outliers(spark):
    training_df = spark.range(2000).selectExpr(
        "100D * (id % 17) AS a", "100D * (id % 29) AS b", "id"
    )
    training_df = training_df.selectExpr(
        "*", "(0.9 * a + 0.2 * b) * if(id % 50 = 0, 100, 1) AS y"
    )
    formula = fit_median_regression(training_df, ["a", "b"], ["y"])["y"]
    assert spark.sql(f"SELECT {formula} FROM VALUES (1000, 100) AS t(a, b)").first()[
        0
    ] == pytest.approx(920, rel=0.01)
