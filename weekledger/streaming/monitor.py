"""Volume and lateness metrics for incoming facts, used to detect an outage before the report is published."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekledger.functions.money import TOTAL_TYPE, sum_or_zero, total
from weekledger.sinks.tables import StoredTable
from weekledger.sources.tables import FACTS, Source
from weekledger.storage import resolve_output_folder
from weekledger.streaming.batches import CATCH_UP, Pace, create_isolated_session

WINDOW_HOURS = 24
SLIDE_HOURS = 6
# State is only a few rows per day regardless of fact volume, and each partition needs its own state store.
STATE_PARTITIONS = 2

_COUNT_CONDITIONS = {
    "row_count": "true",
    "late_rows": "datediff(date(loaded_at), date) > 1",
    "undated_rows": "date IS NULL",
}
_SCHEMA = f"window_start timestamp_ntz, {', '.join(f'{name} bigint' for name in _COUNT_CONDITIONS)}, revenue {TOTAL_TYPE}"


def stream_load_monitor(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Maintain ``load_windows``: total, late and undated fact counts and revenue per 24-hour sliding window.

    Windows are based on load time. A fact is late if it is loaded more than a day after its date.
    The stream aggregates each fact once, into a six-hour tumbling window; only those aggregates,
    four per day, are exploded into the overlapping windows.
    """
    tumbling_totals = (
        pace.read(
            create_isolated_session(spark, STATE_PARTITIONS),
            source,
            FACTS,
            "date",
            "revenue",
            "loaded_at",
        )
        .groupBy(F.window("loaded_at", f"{SLIDE_HOURS} hours")["start"].alias("start"))
        .agg(
            *(
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in _COUNT_CONDITIONS.items()
            ),
            sum_or_zero("revenue").alias("revenue"),
        )
    )
    windows_table = StoredTable(
        spark,
        f"{resolve_output_folder(spark, output, 'stream_load_monitor')}/load_windows",
        _SCHEMA,
    )
    window_starts_sql = ", ".join(
        f"start - INTERVAL {hours} HOURS"
        for hours in range(0, WINDOW_HOURS, SLIDE_HOURS)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        sliding_windows = batch_df.selectExpr(
            "*", f"explode(array({window_starts_sql})) AS window_start"
        ).groupBy("window_start")
        count_exprs = (F.expr(f"sum({name}) AS {name}") for name in _COUNT_CONDITIONS)
        windows_table.overwrite(
            sliding_windows.agg(*count_exprs, total("revenue").alias("revenue")),
            batch_id,
        )

    return pace.run(tumbling_totals, process_batch, windows_table, mode="complete")
