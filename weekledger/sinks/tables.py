"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet folder in place would expose a mix of old and new rows, and a crash could lose
both. Instead, each update is written to a new folder under ``data/`` and committed with a small JSON
manifest, ``_versions/<n>.json``, which lists the table's folders and records the job's progress.
Until the manifest exists, readers and restarted jobs see the previous version.

A table supports one writer at a time. Nothing is ever deleted; see :meth:`StoredTable.unused_folders`.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import date, timedelta
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weekledger.periods import Period, get_week_number
from weekledger.storage import FileSystem

# Session config key for the number of days per partition in newly created tables.
PARTITION_DAYS_SETTING = "spark.weekledger.partitionDays"
DEFAULT_PARTITION_DAYS = 56
# A partition is compacted into one folder once appends have spread it over this many.
MAX_FOLDERS = 32

_PARTITION = "part"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_SINGLE_PARTITION = "all"

_log = logging.getLogger(__name__)


def write_table(
    rows: DataFrame, folder: str, name: str, folders_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table ``name`` with ``rows`` and return the stored rows."""
    table = StoredTable(
        rows.sparkSession,
        f"{folder}/{name}",
        _get_schema_ddl(rows),
        folders_by=folders_by,
    )
    table.overwrite(rows)
    return table.read().selectExpr(*rows.columns)


def write_with_quarantine(
    rows: DataFrame,
    is_valid_sql: str,
    folder: str,
    tables: Mapping[str, Sequence[str]],
    folders_by: Sequence[str] = (),
) -> list[DataFrame]:
    """Split ``rows`` into a table of valid rows and a quarantine table in a single pass.

    ``tables`` maps the two table names, in that order, to their columns. The quarantine is committed first.
    """
    spark = rows.sparkSession
    fs = FileSystem(rows.sparkSession, folder)
    target_tables = [
        StoredTable(
            spark,
            f"{folder}/{name}",
            _get_schema_ddl(rows.select(*columns, *folders_by)),
            folders_by=folders_by,
        )
        for name, columns in tables.items()
    ]
    flagged_df = rows.selectExpr("*", f"if({is_valid_sql}, 0, 1) AS zone")
    with fs.staging_folder(folder) as staging_path:
        output_df = (
            flagged_df.hint("rebalance", "zone", *folders_by)
            if folders_by
            else flagged_df
        )
        output_df.write.parquet(staging_path, partitionBy=["zone", *folders_by])
        for zone in (1, 0):
            target_tables[zone].adopt(f"{staging_path}/zone={zone}")
    return [table.read() for table in target_tables]


def _get_schema_ddl(rows: DataFrame) -> str:
    return ", ".join(f"{column} {data_type}" for column, data_type in rows.dtypes)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest version of the stored table at ``path``."""
    return StoredTable(spark, path).read()


def is_stored_table(fs: FileSystem, path: str) -> bool:
    """Return whether ``path`` holds a stored table, committed or not, rather than plain Parquet files."""
    return not fs.is_file(path) and fs.exists(f"{path}/data")


class StoredTable:
    """The latest version of the table at ``path``.

    Readers need only the path; writers also pass the DDL ``schema``. For tables that grow over time,
    the date expression ``dated_by`` partitions rows into ranges of ``days`` days, named by their start
    date, and an update rewrites only the affected partitions. ``split_by`` does the same for a
    low-cardinality expression. Other tables are written in full, with Hive-style partitioning on
    any ``folders_by`` columns.

    ``rebalance`` shuffles the rows so that each folder gets a few large files; disable it when an
    update writes to only one or two folders. ``check`` is called with the written rows of each update
    and can raise to abort the commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        *,
        dated_by: str | None = None,
        days: int | None = None,
        split_by: str | None = None,
        folders_by: Sequence[str] = (),
        rebalance: bool = True,
        check: Callable[[DataFrame], None] | None = None,
    ):
        self.path = path
        self._spark = spark
        self._files = FileSystem(spark, path)
        self._folders_by = folders_by
        self._rebalance = rebalance
        self._check = check
        self.version = self._newest_version()
        if self.version:
            self._state = json.loads(
                self._files.read_text(self._version_file(self.version))
            )
        elif schema is None:
            raise FileNotFoundError(f"there is no table at {path}")
        else:
            days = days or int(
                spark.conf.get(PARTITION_DAYS_SETTING, str(DEFAULT_PARTITION_DAYS))
            )
            self._state = {
                "dated_by": dated_by,
                "days": days,
                "split_by": split_by,
                "folders": {},
                "progress": None,
            }
        if schema:
            self._state |= {"schema": schema, "folders_by": list(folders_by)}
        self._is_partitioned = bool(
            self._state["dated_by"] or self._state.get("split_by")
        )

    @property
    def progress(self) -> Any:
        """The job progress recorded by the latest commit."""
        return self._state["progress"]

    @property
    def days(self) -> int:
        """The number of days per partition in a date-partitioned table."""
        return self._state["days"]

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the existing partitions that ``rows`` map to. The date range bounds the number collected."""
        if not self._state["folders"] or not self._is_partitioned:
            return list(self._state["folders"])
        partition_values = (
            rows.select(self._partition())
            .distinct()
            .selectExpr(f"string({_PARTITION})")
            .collect()
        )
        return sorted(
            {name or _NULL_PARTITION for (name,) in partition_values}
            & self._state["folders"].keys()
        )

    def partitions_between(self, first: date, last: date = date.max) -> list[str]:
        """Return the existing partitions that overlap the dates from ``first`` to ``last``, inclusive."""
        lower_bound = (
            str(first - timedelta(self._state["days"]))
            if first.toordinal() > self._state["days"]
            else ""
        )
        return [
            name for name in self._state["folders"] if lower_bound < name <= str(last)
        ]

    def folders(self, partitions: Collection[str] | None = None) -> list[str]:
        """Return the folders of the given partitions (default: all). Any Parquet reader can open them."""
        partition_folders = self._state["folders"]
        selected = (
            partition_folders
            if partitions is None
            else [name for name in partition_folders if name in partitions]
        )
        return [
            f"{self.path}/{folder}"
            for name in selected
            for folder in partition_folders[name]
        ]

    def unused_folders(self) -> list[str]:
        """Return folders from past updates that this version does not reference, for a retention policy to expire."""
        referenced = set(self.folders())
        names = self._files.names(f"{self.path}/data")
        update_folders = [
            f"data/{name}" for name in names if name < f"{self.version + 1:08d}"
        ]
        candidates = [
            f"{self.path}/{folder}"
            for update_folder in update_folders
            for folder in self._partitions_in(update_folder).values()
        ]
        return [folder for folder in candidates if folder not in referenced]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the given partitions (default: all). Later updates do not change the result."""
        if folders := self.folders(partitions):
            return self._spark.read.schema(self._state["schema"]).parquet(*folders)
        return self._spark.sql(
            f"SELECT inline(CAST(array() AS array<struct<{self._state['schema']}>>))"
        ).limit(0)

    def read_covering(self, column: str, periods: Sequence[Period]) -> DataFrame:
        """Read a superset of the rows whose date ``column`` is in ``periods``, pruning date or week partitions."""
        if self._state["dated_by"] == column:
            return self.read(
                {
                    name
                    for period in periods
                    for name in self.partitions_between(period.first, period.last)
                }
            )
        if self._state.get("folders_by") != ["year", "raw_week"]:
            return self.read()
        week_ranges = (
            [
                100 * day.year + get_week_number(day)
                for day in (period.first, period.last)
            ]
            for period in periods
        )
        return self.read().filter(
            " OR ".join(
                f"100 * year + raw_week BETWEEN {low} AND {high}"
                for low, high in week_ranges
            )
        )

    def overwrite(self, rows: DataFrame, progress: Any = None) -> None:
        """Overwrite the entire table with ``rows``."""
        self.replace(list(self._state["folders"]), rows, progress)

    def append(self, rows: DataFrame, progress: Any = None) -> None:
        """Append ``rows`` to the table."""
        self.replace([], rows, progress)

    def replace(
        self, partitions: Collection[str], rows: DataFrame, progress: Any = None
    ) -> None:
        """Atomically drop ``partitions``, append ``rows`` and record ``progress``."""
        folders = {
            name: list(paths)
            for name, paths in self._state["folders"].items()
            if name not in partitions
        }
        if partitions_to_compact := [
            name for name, paths in folders.items() if len(paths) >= MAX_FOLDERS
        ]:
            rows = rows.unionByName(self.read(partitions_to_compact))
            folders = {
                name: paths
                for name, paths in folders.items()
                if name not in partitions_to_compact
            }
        for name, folder in self._write(rows).items():
            folders.setdefault(name, []).append(folder)
        self._publish(folders, progress)

    def adopt(self, staging_path: str) -> None:
        """Commit a staged Parquet folder as the entire table, or an empty table if the folder is missing."""
        update_folder = self._next_update()
        for folder in (staging_path, f"{self.path}/data"):
            self._files.make_folder(folder)
        self._files.move(staging_path, f"{self.path}/{update_folder}")
        self._publish({_SINGLE_PARTITION: [update_folder]}, None)

    def _next_update(self) -> str:
        return f"data/{self.version + 1:08d}-{uuid.uuid4().hex}"

    def _publish(self, folders: dict[str, list[str]], progress: Any) -> None:
        state = {**self._state, "folders": folders, "progress": progress}
        version_file = self._version_file(self.version + 1)
        if self._files.exists(version_file):
            raise RuntimeError(f"another writer has updated {self.path}")
        self._files.write_text(version_file, json.dumps(state))
        self.version, self._state = self.version + 1, state
        _log.info("published version %d of %s", self.version, self.path)

    def _partition(self) -> Column:
        if split_by := self._state.get("split_by"):
            return F.expr(f"{split_by} AS {_PARTITION}")
        date_sql = f"date({self._state['dated_by']})"
        return F.expr(
            f"date_sub({date_sql}, pmod(unix_date({date_sql}), {self._state['days']})) AS {_PARTITION}"
        )

    def _write(self, rows: DataFrame) -> dict[str, str]:
        update_folder = self._next_update()
        partition_columns = list(self._folders_by)
        if self._is_partitioned:
            rows = rows.select("*", self._partition())
            partition_columns = [_PARTITION]
        output_df = (
            rows.hint("rebalance", *partition_columns)
            if partition_columns and self._rebalance
            else rows
        )
        output_df.write.parquet(
            f"{self.path}/{update_folder}", partitionBy=partition_columns or None
        )
        if self._check:
            self._check(
                self._spark.read.schema(self._state["schema"]).parquet(
                    f"{self.path}/{update_folder}"
                )
            )
        return self._partitions_in(update_folder)

    def _partitions_in(self, update_folder: str) -> dict[str, str]:
        if not self._is_partitioned:
            return {_SINGLE_PARTITION: update_folder}
        entries = self._files.names(f"{self.path}/{update_folder}")
        return {
            entry.partition("=")[2]: f"{update_folder}/{entry}" for entry in entries
        }

    def _version_file(self, version: int) -> str:
        return f"{self.path}/_versions/{version:08d}.json"

    def _newest_version(self) -> int:
        """Find the latest version by exponential search, which relies on versions being contiguous from 1."""
        version, step = 0, 1
        while step:
            if self._files.exists(self._version_file(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version
