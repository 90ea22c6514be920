"""CSV report files and their email outbox records.

No email is sent here. A separate mailer reads the records under ``outbox/`` and attaches the named files.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekledger.sinks.tables import write_table
from weekledger.storage import FileSystem

# Prefixes for the file name and email subject; each is followed by the cutoff as yyyy-mm-dd.
FILE_PREFIX = "report_"
SUBJECT_PREFIX = "Report for "

FILE_EXTENSION = ".csv"
OUTBOX = "outbox"

_log = logging.getLogger(__name__)


def get_report_file_name(cutoff: date) -> str:
    """Return the report file name for a cutoff date."""
    return f"{FILE_PREFIX}{cutoff}{FILE_EXTENSION}"


def with_attachment(reports: DataFrame, tag_sql: str | None = None) -> DataFrame:
    """Add an ``attachment`` column with the file name built from ``cutoff`` and the optional ``tag_sql``."""
    stem_sql = f"concat_ws('_', string(cutoff), string({tag_sql or 'NULL'}))"
    return reports.withColumn(
        "attachment", F.expr(f"concat('{FILE_PREFIX}', {stem_sql}, '{FILE_EXTENSION}')")
    )


def write_report_files(
    reports: DataFrame, columns: Sequence[str], folder: str, tasks: int | None = None
) -> None:
    """Write one CSV file per ``attachment``, with a header, rows sorted by week and nulls as empty fields.

    A report has at most 54 rows, so each file is written by a single task. Files are written in
    parallel to a hidden staging folder and then renamed one at a time, so readers see either the
    old report or the new one, never a partial file.
    """
    spark = reports.sparkSession
    fs = FileSystem(spark, folder)
    with fs.staging_folder(folder) as staging_path:
        (
            reports.selectExpr("attachment", *columns)
            .repartition(tasks or spark.sparkContext.defaultParallelism, "attachment")
            .sortWithinPartitions("attachment", "raw_week")
            .write.partitionBy("attachment")
            .options(header=True, maxRecordsPerFile=0)
            .csv(staging_path)
        )
        for partition_folder in fs.names(staging_path):
            (part_file,) = fs.names(f"{staging_path}/{partition_folder}")
            target_path = f"{folder}/{partition_folder.removeprefix('attachment=')}"
            fs.move(f"{staging_path}/{partition_folder}/{part_file}", target_path)
            _log.info("published %s", target_path)


def read_report_files(
    spark: SparkSession, folder: str, columns: Sequence[str], cutoffs: Sequence[date]
) -> DataFrame:
    """Read the report files for ``cutoffs`` with an explicit schema, adding ``cutoff`` as the first column."""

    def get_data_type(column: str) -> str:
        return (
            "int"
            if column == "raw_week"
            else "string" if column.startswith("week") else "bigint"
        )

    schema = ", ".join(f"{column} {get_data_type(column)}" for column in columns)
    df = spark.read.csv(
        [f"{folder}/{get_report_file_name(cutoff)}" for cutoff in cutoffs],
        schema,
        header=True,
    )
    return df.selectExpr(
        f"date(substring(_metadata.file_name, {len(FILE_PREFIX) + 1}, 10)) AS cutoff",
        "*",
    )


def record_mail(
    spark: SparkSession, folder: str, cutoff: date, recipient: str | None
) -> None:
    """Write the outbox record for a report, overwriting any existing record for that cutoff."""
    email = {
        "recipient": recipient,
        "subject": f"{SUBJECT_PREFIX}{cutoff}",
        "attachment": get_report_file_name(cutoff),
    }
    FileSystem(spark, folder).write_text(
        f"{folder}/{OUTBOX}/{FILE_PREFIX}{cutoff}.json", json.dumps(email) + "\n"
    )


def record_mails(emails: DataFrame, folder: str, table_name: str) -> None:
    """Write ``emails`` to the outbox table ``table_name``. Requires ``cutoff`` and ``attachment`` columns."""
    outbox_records = emails.withColumn(
        "subject", F.expr(f"concat('{SUBJECT_PREFIX}', string(cutoff))")
    )
    write_table(outbox_records, f"{folder}/{OUTBOX}", table_name)
