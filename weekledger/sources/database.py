"""JDBC source that reads relational database tables in parallel partitions."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Database:
    """A JDBC connection.

    ``options``, including credentials, are passed unchanged to Spark's JDBC reader. ``slices`` is the
    approximate number of partitions, and therefore connections, used to read one table.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    slices: int = 8

    @property
    def _properties(self) -> dict[str, str]:
        return {"fetchsize": "10000", "preferTimestampNTZ": "true", **self.options}

    def query(self, spark: SparkSession, statement: str) -> DataFrame:
        """Push a query down to the database and return its result. Intended for small aggregates."""
        return spark.read.jdbc(
            self.url, f"({statement}) summary", properties=self._properties
        )

    def row_count(self, spark: SparkSession, table: str) -> int:
        """Return a table's row count, computed by the database."""
        return int(self.query(spark, f"SELECT COUNT(*) AS n FROM {table}").first()[0])

    def read_by_id(self, spark: SparkSession, table: str, id_column: str) -> DataFrame:
        """Read a full table, partitioned into equal-width ranges of ``id_column``."""
        bounds_query = f"SELECT MIN({id_column}) AS lowest, MAX({id_column}) AS highest FROM {table}"
        lower_bound, upper_bound = (
            int(bound or 0) for bound in self.query(spark, bounds_query).first()
        )
        return spark.read.jdbc(
            self.url,
            table,
            id_column,
            lower_bound,
            upper_bound,
            self.slices,
            properties=self._properties,
        )

    def read_by_date(
        self, spark: SparkSession, table: str, date_column: str, id_column: str
    ) -> DataFrame:
        """Read a full table, partitioned into date ranges with similar row counts.

        Equal-width ranges would be skewed: a few placeholder dates extend the span over a century,
        leaving all real rows in one partition. Rows are counted per day in the database, so the size
        of the collected result is bounded by the number of dates.
        """
        counts = self.query(
            spark,
            f"SELECT {date_column}, COUNT(*) AS n FROM {table} GROUP BY {date_column}",
        )
        daily_counts = (
            counts.toDF("day", "n")
            .selectExpr("date(day) AS day", "bigint(n) AS n")
            .groupBy("day")
            .sum("n")
        )
        predicates = build_partition_predicates(
            daily_counts.collect(), self.slices, date_column, id_column
        )
        return spark.read.jdbc(
            self.url, table, predicates=predicates, properties=self._properties
        )


def build_partition_predicates(
    daily_counts: Sequence[tuple[date | None, int]],
    num_partitions: int,
    date_column: str,
    id_column: str,
) -> list[str]:
    """Build SQL predicates that assign every row to exactly one of several similarly sized partitions.

    A range that is oversized because of a single skewed date is split further by ``id_column``.
    """
    target_size = max(
        1, math.ceil(sum(row_count for _, row_count in daily_counts) / num_partitions)
    )
    ranges = [
        (
            f"{date_column} IS NULL",
            sum(row_count for day, row_count in daily_counts if day is None),
        )
    ]
    start_predicate = f"{date_column} IS NOT NULL"
    range_size = 0
    for day, row_count in sorted(
        entry for entry in daily_counts if entry[0] is not None
    ):
        if range_size and range_size + row_count > target_size:
            ranges.append(
                (f"{start_predicate} AND {date_column} < '{day}'", range_size)
            )
            start_predicate = f"{date_column} >= '{day}'"
            range_size = 0
        range_size += row_count
    ranges.append((start_predicate, range_size))

    predicates = []
    for predicate, row_count in ranges:
        num_buckets = math.ceil(row_count / target_size)
        if num_buckets > 1:
            bucket_expr = f"ABS(MOD(COALESCE({id_column}, 0), {num_buckets}))"
            predicates += [
                f"{predicate} AND {bucket_expr} = {bucket}"
                for bucket in range(num_buckets)
            ]
        else:
            predicates.append(predicate)
    return predicates
