"""Write streaming micro-batches to stored tables with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from weekledger.sinks.tables import StoredTable
from weekledger.sources.tables import Source, Table
from weekledger.storage import scratch_scope


@dataclass(frozen=True)
class Pace:
    """Trigger interval and micro-batch size for a stream.

    If ``every`` is an interval such as "5 minutes", the job keeps running and polls for new files at
    that interval. If unset, the job processes the available files and returns.
    """

    every: str | None = None
    files_per_batch: int = 1000

    def read(
        self, spark: SparkSession, source: Source, table: Table, *columns: str
    ) -> DataFrame:
        """Read the given columns of a table (all by default) as a stream."""
        return table.read_stream(
            spark, source, *columns, files_per_batch=self.files_per_batch
        )

    def run(
        self,
        stream: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        output_table: StoredTable,
        mode: str = "append",
    ) -> DataFrame:
        """Call ``process_batch`` on each micro-batch and return the rows of ``output_table`` when the stream ends.

        The checkpoint is stored in the directory of ``output_table``, so the two are kept or moved together.
        """

        def process_batch_with_cleanup(batch: DataFrame, batch_id: int) -> None:
            with scratch_scope(batch.sparkSession):
                process_batch(batch, batch_id)

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = (
            stream.writeStream.outputMode(mode)
            .foreachBatch(process_batch_with_cleanup)
            .trigger(**trigger)
        )
        query = writer.option(
            "checkpointLocation", f"{output_table.path}/_checkpoint"
        ).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return output_table.read()


CATCH_UP = Pace()


def create_isolated_session(
    spark: SparkSession, shuffle_partitions: int
) -> SparkSession:
    """Create a session with the config of ``spark`` and its own shuffle partition count, leaving other jobs unaffected."""
    session = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(name):
            session.conf.set(name, value)
    session.conf.set("spark.sql.shuffle.partitions", shuffle_partitions)
    return session


def is_batch_pending(table: StoredTable, batch_id: int) -> bool:
    """Return whether this batch has yet to be committed to a table that tracks progress by batch id.

    After a restart, Spark replays the last batch, which some of a job's tables may already contain.
    """
    if table.progress is not None and table.progress > batch_id:
        raise RuntimeError(
            f"{table.path} is ahead of the stream's checkpoint; start in a new output folder"
        )
    return table.progress != batch_id
