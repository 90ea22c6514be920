"""Helpers for corpus-sized shuffles and intermediate tables, cleaned up as soon as they are no longer needed."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, GroupedData, SparkSession

from weekledger.storage import scratch_folder, scratch_scope

# Rows can be several megabytes, so the Parquet writer must check the row group size early and flush often.
_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
}
# Without this, shuffle files remain until their query plan is garbage-collected. It does not affect results.
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

GROUPS_PER_TASK = 8


def bounded_groups(rows: DataFrame, key: str, n_groups: int) -> GroupedData:
    """Group by ``key``, expecting about ``n_groups`` groups of a few megabytes each.

    Repartitions if the session has too few shuffle partitions, so that task size stays bounded.
    """
    n_partitions = n_groups // GROUPS_PER_TASK
    if n_partitions > int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        rows = rows.repartition(n_partitions, key)
    return rows.groupBy(key)


def store(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize ``rows`` in a scratch table that survives executor loss, and clean up upstream shuffle files."""
    spark = rows.sparkSession
    folder = folder or scratch_folder(spark)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        rows.write.mode("append").options(**_WRITE_OPTIONS).parquet(folder)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, delete the scratch tables created in the block, except the one stored by the yielded function."""
    result_dir = scratch_folder(spark)
    with scratch_scope(spark):
        yield lambda df: store(df, result_dir)
