"""Operations on ordered rows: gap filling, and running aggregates that avoid a single-partition sort."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekledger.storage import materialize


def _window_sql(
    keys: Sequence[str], order_by: Sequence[str] = (), frame: str = ""
) -> str:
    partition_clause = f"PARTITION BY {', '.join(keys)}" if keys else ""
    order_clause = f"ORDER BY {', '.join(order_by)}" if order_by else ""
    return f"OVER ({partition_clause} {order_clause} {frame})"


def fill_gaps(
    df: DataFrame,
    keys: Sequence[str],
    index_col: str,
    first: int | str | None = None,
    last: int | str | None = None,
) -> DataFrame:
    """Add a null-filled row for each missing value of the integer ``index_col`` within each key.

    Index values must be unique per key and lie between ``first`` and ``last`` inclusive, which default
    to the key's minimum and maximum. Each row is exploded to cover the gap after it, which avoids a
    join to a calendar table.
    """
    window = _window_sql(keys, [index_col])
    value_cols = [column for column in df.columns if column not in (*keys, index_col)]
    return (
        df.selectExpr(
            "*",
            f"if(lag({index_col}) {window} IS NULL, {index_col if first is None else first}, {index_col}) AS _from",
            f"coalesce(lead({index_col}) {window} - 1, {index_col if last is None else last}) AS _through",
        )
        .selectExpr("*", "explode(sequence(_from, _through)) AS _slot")
        .selectExpr(
            *keys,
            f"_slot AS {index_col}",
            *(
                f"if(_slot = {index_col}, {column}, NULL) AS {column}"
                for column in value_cols
            ),
        )
    )


def assign_range_blocks(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Range-partition the rows into roughly equal blocks and add the partition id as ``block``.

    Range boundaries are sampled, so the result is materialized to give every consumer the same blocks.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn("block", F.spark_partition_id())
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    block_col: str,
    order_by: Sequence[str],
    sum_exprs: Mapping[str, str],
    max_exprs: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add exact running sums and maxima per key, even when keys are heavily skewed.

    ``block_col`` splits a key's rows into ranges and must be non-decreasing in ``order_by`` order. Each
    block is sorted independently and seeded with an offset row that aggregates all preceding blocks,
    so the cross-block window sees only one row per block. ``sum_exprs`` and ``max_exprs`` map new
    column names to expressions. ``<name>_overall`` holds the aggregate over all rows of the key.
    """
    agg_funcs = {
        **dict.fromkeys(sum_exprs, "sum"),
        **dict.fromkeys(max_exprs or {}, "max"),
    }
    values_df = df.selectExpr(
        "*",
        *(
            f"{expr} AS {name}"
            for name, expr in {**sum_exprs, **(max_exprs or {})}.items()
        ),
    )

    preceding_window = _window_sql(
        keys, [block_col], "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    offsets_df = (
        values_df.groupBy(*keys, block_col)
        .agg(*(F.expr(f"{func}({name}) AS {name}") for name, func in agg_funcs.items()))
        .selectExpr(
            *keys,
            block_col,
            "true AS _opening",
            *(
                f"{func}({name}) {_window_sql(keys)} AS {name}_overall"
                for name, func in agg_funcs.items()
            ),
            *(
                f"{func}({name}) {preceding_window} AS {name}"
                for name, func in agg_funcs.items()
            ),
        )
    )
    running_window = _window_sql(
        [*keys, block_col],
        ["_opening NULLS LAST", *order_by],
        "ROWS UNBOUNDED PRECEDING",
    )
    return (
        values_df.unionByName(offsets_df, allowMissingColumns=True)
        .selectExpr(
            *df.columns,
            "_opening",
            *(
                f"{func}({name}) {running_window} AS {name}"
                for name, func in agg_funcs.items()
            ),
            *(
                f"first({name}_overall) {running_window} AS {name}_overall"
                for name in agg_funcs
            ),
        )
        .filter("_opening IS NULL")
        .drop("_opening")
    )
