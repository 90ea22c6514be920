"""Warehouse table names and schemas, with readers for every supported source."""

from __future__ import annotations

import posixpath
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession

from weekledger.functions.money import AMOUNT_TYPE, AMOUNT_COLUMNS
from weekledger.periods import Period
from weekledger.sinks.tables import StoredTable, is_stored_table
from weekledger.sources.database import Database
from weekledger.storage import FileSystem

# Supported sources: a directory containing ``<table>.parquet`` or tables stored by upstream jobs,
# a database, or a mapping from table name to DataFrame or path.
Source = str | Database | Mapping[str, DataFrame | str]

FACT_KEY = ["date", "customer_id", "campaign_id"]


class MissingColumnsError(ValueError):
    """Raised when a source table is missing a required column."""


@dataclass(frozen=True)
class Table:
    """A table's name and schema. JDBC reads are partitioned by the date or id column."""

    name: str
    types: Mapping[str, str]
    id_column: str
    date_column: str | None = None

    @property
    def schema(self) -> str:
        """The full schema as a DDL string."""
        return self.schema_of(*self.types)

    def schema_of(self, *columns: str) -> str:
        """Return the schema of the given columns as a DDL string."""
        return ", ".join(f"{column} {self.types[column]}" for column in columns)

    def read(
        self,
        spark: SparkSession,
        source: Source,
        *columns: str,
        within: Sequence[Period] = (),
    ) -> DataFrame:
        """Read the given columns (all by default), cast to their declared types. Raise if any is missing.

        ``within`` filters rows to the given periods and prunes a stored table's other partitions.
        """
        df = self._typed(self._stored_in(spark, source, within), columns)
        return (
            df.filter(
                reduce(or_, (period.holds(self.date_column) for period in within))
            )
            if within
            else df
        )

    def read_stream(
        self, spark: SparkSession, source: Source, *columns: str, files_per_batch: int
    ) -> DataFrame:
        """Like :meth:`read`, but stream existing and new Parquet files from the table's directory."""
        location = self.place_in(spark, source)
        if isinstance(location, DataFrame):
            return self._typed(location, columns)
        if not isinstance(location, str):
            raise ValueError(
                f"{self.name} can be streamed only from plain Parquet files"
            )
        # The file stream source requires a directory or a glob, so express a single file as a glob.
        parent_dir, name = posixpath.split(location)
        path = (
            posixpath.join(parent_dir, f"{{{name}}}")
            if FileSystem(spark, location).is_file(location)
            else location
        )
        reader = spark.readStream.schema(self.schema).option(
            "maxFilesPerTrigger", files_per_batch
        )
        # By default, Spark skips files with a timestamp over a week older than the newest file's.
        return self._typed(reader.option("maxFileAge", "36500d").parquet(path), columns)

    def place_in(
        self, spark: SparkSession, source: Source
    ) -> str | StoredTable | Database | DataFrame:
        """Resolve this table's location in ``source``. Plain Parquet files resolve to their path."""
        if isinstance(source, Database):
            return source
        location = (
            source[self.name]
            if isinstance(source, Mapping)
            else f"{source}/{self.name}"
        )
        if isinstance(location, DataFrame):
            return location
        fs = FileSystem(spark, location)
        for path in (f"{location}.parquet", location):
            if fs.exists(path):
                return StoredTable(spark, path) if is_stored_table(fs, path) else path
        raise FileNotFoundError(f"there is no table at {location}")

    def _typed(self, df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
        required_columns = columns or tuple(self.types)
        available_columns = {column.lower() for column in df.columns}
        if missing := [
            column for column in required_columns if column not in available_columns
        ]:
            raise MissingColumnsError(
                f"{self.name} lacks needed columns: {', '.join(missing)}"
            )
        return df.selectExpr(
            *(
                f"CAST({column} AS {self.types[column]}) AS {column}"
                for column in required_columns
            )
        )

    def _stored_in(
        self, spark: SparkSession, source: Source, within: Sequence[Period]
    ) -> DataFrame:
        match self.place_in(spark, source):
            case str(path):
                return spark.read.parquet(path)
            case StoredTable() as table:
                return (
                    table.read_covering(self.date_column, within)
                    if within
                    else table.read()
                )
            case Database() as database if self.date_column:
                return database.read_by_date(
                    spark, self.name, self.date_column, self.id_column
                )
            case Database() as database:
                return database.read_by_id(spark, self.name, self.id_column)
            case df:
                return df


_KEY_AND_AMOUNTS = {
    "date": "date",
    "customer_id": "bigint",
    "campaign_id": "bigint",
    **dict.fromkeys(AMOUNT_COLUMNS, AMOUNT_TYPE),
}

FACTS = Table(
    "fact_date_customer_campaign",
    {**_KEY_AND_AMOUNTS, "loaded_at": "timestamp_ntz"},
    id_column="campaign_id",
    date_column="date",
)
CUSTOMERS = Table(
    "dim_customer",
    {
        "customer_id": "bigint",
        "customer_name": "string",
        "segment": "string",
        "industry": "string",
        "market": "string",
        "parent_customer_id": "bigint",
    },
    id_column="customer_id",
)
CAMPAIGNS = Table(
    "dim_campaign",
    {
        "campaign_id": "bigint",
        "customer_id": "bigint",
        "campaign_name": "string",
        "channel": "string",
        "start_date": "date",
        "end_date": "date",
        "budget": AMOUNT_TYPE,
        "renews_campaign_id": "bigint",
    },
    id_column="campaign_id",
)
CORRECTIONS = Table(
    "fact_corrections",
    {
        "change_id": "bigint",
        "changed_at": "timestamp_ntz",
        "change_type": "string",
        **_KEY_AND_AMOUNTS,
        "reason": "string",
    },
    id_column="change_id",
)
SEGMENT_CHANGES = Table(
    "segment_changes",
    {
        "change_id": "bigint",
        "customer_id": "bigint",
        "segment": "string",
        "effective_date": "date",
        "recorded_at": "timestamp_ntz",
    },
    id_column="change_id",
)
FEED = Table(
    "fact_feed",
    {"message_id": "bigint", "received_at": "timestamp_ntz", "payload": "string"},
    id_column="message_id",
)
DUMP_LINES = Table(
    "dump_lines",
    {"line_id": "bigint", "file_name": "string", "line": "string"},
    id_column="line_id",
)
REPORT_REQUESTS = Table(
    "report_requests",
    {
        "request_id": "bigint",
        "segment": "string",
        "run_date": "date",
        "recipient": "string",
    },
    id_column="request_id",
)

TABLES = (
    FACTS,
    CUSTOMERS,
    CAMPAIGNS,
    CORRECTIONS,
    SEGMENT_CHANGES,
    FEED,
    DUMP_LINES,
    REPORT_REQUESTS,
)


def read_segmented_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Read ``customer_id`` and ``segment`` for customers with a non-null segment."""
    return CUSTOMERS.read(spark, source, "customer_id", "segment").filter(
        "segment IS NOT NULL"
    )


def read_segment_members(
    spark: SparkSession, source: Source, segment: str
) -> DataFrame:
    """Read ``customer_id`` for customers in ``segment``. Matching is case- and whitespace-sensitive."""
    customers = CUSTOMERS.read(spark, source, "customer_id", "segment")
    if isinstance(source, Database):
        # Compare as binary in Spark. A pushed-down string filter would use the database's looser collation.
        return customers.filter(
            customers["segment"].cast("binary") == segment.encode()
        ).select("customer_id")
    return customers.filter(customers["segment"] == segment).select("customer_id")
