"""Convert raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Results
are written to Parquet and read back, so executor loss forces at most the current stage to be recomputed.
All stages except the last preserve the columns of ``docs``, and empty input yields empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekledger.llm.corpus import BENCHMARK, DOCUMENTS
from weekledger.llm.credentials import mask_credentials
from weekledger.llm.decontamination import drop_contaminated
from weekledger.llm.jaccard import drop_near_duplicates
from weekledger.llm.language_id import filter_by_language_score, train_identifier
from weekledger.llm.packing import pack_documents
from weekledger.llm.queries import TOKENIZER
from weekledger.llm.tokens import TokenEncoder, tokenizer_path
from weekledger.session import build_session
from weekledger.storage import resolve_output_folder


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set ``lang`` to the predicted language and drop documents without one, such as null and empty texts.

    The identifier is trained on documents that already have a ``lang``; unlabelled ones are classified too.
    """
    return filter_by_language_score(docs, train_identifier(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate rows and exact or near-duplicate texts, keeping the smallest id in each group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, BENCHMARK.read(spark, sf_dir))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials and recompute ``n_chars``. No rows are dropped, and null texts remain null."""
    return mask_credentials(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, append end token id 1, and return chunks packed into 2,048-token sequences."""
    chunks = pack_documents(docs, TokenEncoder(tokenizer_path(TOKENIZER), end_id=1))
    return chunks.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("secret_scan", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result to a new folder under ``output_dir``."""
    folder = resolve_output_folder(spark, output_dir, "corpus-pipeline")
    docs = DOCUMENTS.read(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "source", help="the folder with the tables documents and benchmark"
    )
    parser.add_argument("output", help="a new folder for the results of the stages")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.source, arguments.output)
