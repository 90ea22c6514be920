"""Corpus table definitions and the key columns that operators use to identify a document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekledger.sources.tables import Table

DOCUMENTS = Table(
    "documents",
    {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    id_column="doc_id",
)
LABELS = Table(
    "labels", {"doc_id": "bigint", "quality": "int", "toxic": "int"}, id_column="doc_id"
)
BENCHMARK = Table(
    "benchmark", {"item_id": "string", "text": "string"}, id_column="item_id"
)

ROW_KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"


def _doc_id(docs: DataFrame) -> Column:
    return docs["doc_id"].cast("bigint").alias("doc_id")


def _text(docs: DataFrame) -> Column:
    return F.coalesce(docs["text"].cast("string"), F.lit(""))


def select_id_and_text(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``extra_cols``, replacing null text with an empty string."""
    return docs.select(_doc_id(docs), _text(docs).alias("text"), *extra_cols)


def row_key(docs: DataFrame) -> Column:
    """Build a key for joining results back to their source row, even if its id is null or shared with another text."""
    return F.struct(_doc_id(docs), F.xxhash64(_text(docs)).alias("text_hash")).alias(
        "row_key"
    )


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. Null ids match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)
