"""Synthetic documents for testing the corpus operators."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Document = tuple[int | None, str | None]

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "row_key",
    "kind",
    "block",
    "size",
    "start",
    "score",
    "group",
    "document",
    "tail",
    "held_out",
    "a.b",
)


def words(
    seed: object, num_words: int, syllables: str = "ka lo mi ne su ta ri vo pe zu é ß"
) -> list[str]:
    """Generate random words deterministically from a seed."""
    rng = random.Random(repr(seed))
    syllable_choices = syllables.split()
    return [
        "".join(rng.choices(syllable_choices, k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def random_text(seed: object, num_words: int) -> str:
    """Generate a string of space-separated random words."""
    return " ".join(words(seed, num_words))


def replace_words(text: str, *positions: int) -> str:
    """Replace the words at the given positions with new ones."""
    return " ".join(
        f"new{i}x{sum(positions)}" if i in positions else word
        for i, word in enumerate(text.split())
    )


def make_edge_case_documents(long_doc_words: int = 60_000) -> list[Document]:
    """Return null, empty, blank, unusual Unicode and very long texts; duplicate rows; and null, duplicate and extreme ids."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\x0b\x0c\r "),
        (9004, "12 345 !?"),
        (
            9005,
            "ÉCOLE école İstanbul 漢字 \U0001f600 no break é \x00 \x1c <|endoftext|> It's",
        ),
        (9006, random_text("long", long_doc_words)),
        (9007, random_text("repeated row", 70)),
        (9007, random_text("repeated row", 70)),
        (9008, random_text("one text", 30)),
        (9008, random_text("another text", 40)),
        (None, random_text("no id", 60)),
        (None, None),
        (-(2**63), "Smallest"),
        (2**63 - 1, "the largest id"),
    ]


def make_dataframe(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    """Create a two-partition DataFrame with extra columns that collide with the operators' internal names."""
    df = spark.createDataFrame(list(rows), schema).coalesce(2)
    return df.select("*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def read_sample_rows(folder: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as row tuples."""
    table: pa.Table = pq.read_table(
        f"{folder}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*(column.to_pylist() for column in table.columns)))
