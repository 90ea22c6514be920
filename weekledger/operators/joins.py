"""Skew-resistant joins between fact and dimension tables.

Dimensions grow with the business, so they are only broadcast when under the session's broadcast
threshold. Otherwise the facts are pre-aggregated before the shuffle, or their hot keys are salted
across many tasks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

# The most frequent keys in a sample are salted. Any other key holds at most 1/MAX_HOT_KEYS of the rows,
# and adaptive query execution still splits its partition if it is too large.
MAX_HOT_KEYS = 200
HOT_KEY_SAMPLE = 0.01

# The number of narrow rows one task can sort or group in about 100 MB.
ROWS_PER_TASK = 500_000


def broadcast_limit(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasts are turned off."""
    return spark._jconf.autoBroadcastJoinThreshold()


def fits_in_broadcast(table: DataFrame) -> bool:
    """Return whether the table's size is known to be within the session's broadcast threshold."""
    size_bytes = int(
        str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return size_bytes <= broadcast_limit(table.sparkSession)


def spread(
    rows: DataFrame, count: int, *keys: str, by_range: bool = False
) -> DataFrame:
    """Repartition about ``count`` rows by ``keys``, so that partitions grow in number rather than in size.

    By default, Spark uses a fixed number of partitions and coalesces them by compressed size,
    which for narrow rows greatly underestimates the memory needed to sort or group them.
    """
    if count <= ROWS_PER_TASK:
        return rows
    num_partitions = max(
        math.ceil(count / ROWS_PER_TASK),
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    return (
        rows.repartitionByRange(num_partitions, *keys)
        if by_range
        else rows.repartition(num_partitions, *keys)
    )


def _to_column_list(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def _key_hash_sql(key: str | Sequence[str]) -> str:
    return f"xxhash64({', '.join(_to_column_list(key))})"


class HotKeys:
    """The most frequent join key values of a DataFrame. They affect query plans, never results.

    All ``keys`` are counted in a single pass over a sample, lazily, when a join first needs one.
    """

    def __init__(self, rows: DataFrame, *keys: str | Sequence[str]):
        self._rows = rows
        self._hashes = [_key_hash_sql(key) for key in keys]

    @cached_property
    def _commonest(self) -> list[Row]:
        hashes_sql = f"posexplode(array({', '.join(self._hashes)})) AS (place, hash)"
        counts = (
            self._rows.sample(HOT_KEY_SAMPLE, seed=0)
            .selectExpr(hashes_sql)
            .groupBy("place", "hash")
            .count()
        )
        return (
            counts.filter("count > 1")
            .orderBy(F.desc("count"))
            .take(MAX_HOT_KEYS * len(self._hashes))
        )

    def test(self, key: str | Sequence[str]) -> str:
        """Return a SQL predicate that matches the hot values of ``key``."""
        key_index = self._hashes.index(_key_hash_sql(key))
        in_list = ", ".join(
            f"{row['hash']}L" for row in self._commonest if row["place"] == key_index
        )
        return f"{_key_hash_sql(key)} IN ({in_list})" if in_list else "false"


def join_and_aggregate(
    rows: DataFrame,
    dimension: DataFrame,
    on: str,
    keys: Sequence[str],
    measures: Sequence[Column],
    merge: Mapping[str, Callable[[str], Column]] | None = None,
    how: str = "inner",
    salted: bool = False,
) -> DataFrame:
    """Compute ``rows.join(dimension, on, how).groupBy(keys).agg(measures)`` without shuffling raw rows.

    If the dimension is too large to broadcast, the measures are pre-aggregated by the join key and
    the ``keys`` present in ``rows``, which reduces even the hottest join key to a few rows.
    The subtotals are then summed, or combined with the function given in ``merge``.
    If ``keys`` includes another id, a join key may still have many subtotals; set ``salted`` in that case.
    """
    if fits_in_broadcast(dimension):
        return rows.join(F.broadcast(dimension), on, how).groupBy(*keys).agg(*measures)
    pre_agg_keys = [on, *(key for key in keys if key != on and key in rows.columns)]
    subtotals = rows.groupBy(*pre_agg_keys).agg(*measures)
    final_aggs = [
        (merge or {})
        .get(measure.name, F.sum)(measure.name)
        .cast(measure.dataType)
        .alias(measure.name)
        for measure in subtotals.schema.fields[len(pre_agg_keys) :]
    ]
    joined = (
        lookup_join(subtotals, dimension, on, how, HotKeys(rows, on))
        if salted
        else subtotals.join(dimension, on, how)
    )
    return joined.groupBy(*keys).agg(*final_aggs)


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    hot_keys: HotKeys | None = None,
    count: int = 0,
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` with few rows per key; ``how`` must be inner or a left join type.

    If the table is too large to broadcast, the hot keys of ``rows`` are salted. Detecting them scans
    the key columns. Pass ``hot_keys`` to share that scan across joins, or to run it on a cheaper
    upstream DataFrame. Pass the row ``count`` to repartition ``rows`` with :func:`spread`.
    """
    if fits_in_broadcast(table):
        return rows.join(F.broadcast(table), _to_column_list(on), how)
    return _salted_join(rows, table, _to_column_list(on), how, hot_keys, count)


def shuffle_lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Join like :func:`lookup_join` but never broadcast, for tables of long, highly compressible values.

    Spark estimates a table's size from its files, and such values may be a thousand times larger in memory.
    """
    return _salted_join(rows, table.hint("merge"), _to_column_list(on), how, hot_keys)


def _salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: list[str],
    how: str,
    hot_keys: HotKeys | None,
    count: int = 0,
) -> DataFrame:
    is_hot = (hot_keys or HotKeys(rows, keys)).test(keys)
    num_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_rows = rows.withColumn(
        "_salt",
        F.expr(f"if({is_hot}, int(pmod({_row_hash_sql(rows)}, {num_salts})), 0)"),
    )
    replicated_table = table.withColumn(
        "_salt", F.expr(f"explode(sequence(0, if({is_hot}, {num_salts - 1}, 0)))")
    )
    return (
        spread(salted_rows, count, *keys, "_salt")
        .join(replicated_table, [*keys, "_salt"], how)
        .drop("_salt")
    )


def _row_hash_sql(rows: DataFrame) -> str:
    """Return a SQL hash expression for salting that is deterministic across task retries.

    Ids, dates and timestamps distinguish rows within an input partition; the partition id
    distinguishes exact duplicates across partitions.
    """
    hash_columns = [
        column
        for column, dtype in rows.dtypes
        if dtype in ("int", "bigint", "date", "timestamp_ntz")
    ]
    return f"xxhash64({', '.join(['spark_partition_id()', *hash_columns])})"
