"""Jobs that apply the corpus operators to whole tables, each callable as ``job(spark, source)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weekledger.llm.corpus import BENCHMARK, DOCUMENTS, LABELS, in_fold
from weekledger.llm.credentials import find_credentials
from weekledger.llm.decontamination import find_contamination
from weekledger.llm.jaccard import near_duplicate_groups
from weekledger.llm.language_id import identify_languages, train_identifier
from weekledger.llm.language_model import score_documents
from weekledger.llm.packing import pack_documents
from weekledger.llm.passages import remove_repeated_passages
from weekledger.llm.token_files import read_token_files, write_token_files
from weekledger.llm.tokens import TokenEncoder, tokenizer_path
from weekledger.llm.toxicity import classify_documents, train_classifier_chain
from weekledger.sources.tables import Source
from weekledger.storage import resolve_output_folder

TOKENIZER = "word_bpe_49k.json"


def _read_texts(spark: SparkSession, source: Source) -> DataFrame:
    return DOCUMENTS.read(spark, source, "doc_id", "text")


def token_file_index(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as seekable token files with EOS id 2, then read them back to build an index.

    Returns each document's token offset, token count, and the CRC-32 of its token ids.
    """
    output_dir = resolve_output_folder(spark, output, "token-files")
    write_token_files(
        _read_texts(spark, source),
        output_dir,
        TokenEncoder(tokenizer_path(TOKENIZER, tokenizer_dir), end_id=2),
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def toxicity_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Score each document's toxicity with a classifier chain that first predicts spam (``quality`` of 0)."""
    docs = _read_texts(spark, source)
    labels = LABELS.read(spark, source).withColumn("spam", 1 - F.col("quality"))
    scores = classify_documents(
        docs, train_classifier_chain(docs, labels, ["spam", "toxic"])
    )
    return scores.selectExpr(
        "doc_id",
        "toxic_probability > 0.5 AS toxic",
        "toxic_probability",
        "spam_probability",
    )


def language_model_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained with a fifth of the ids held out."""
    return score_documents(_read_texts(spark, source), held_out=in_fold(1, 5))


def predicted_languages(spark: SparkSession, source: Source) -> DataFrame:
    """Predict each document's language with a model trained with a quarter of the ids held out."""
    docs = DOCUMENTS.read(spark, source, "doc_id", "text", "lang")
    held_out = in_fold(2, 4)
    predictions = identify_languages(docs, train_identifier(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def near_duplicates(spark: SparkSession, source: Source) -> DataFrame:
    """Assign each document to a near-duplicate group, using five-word shingles and a Jaccard threshold of 0.8."""
    return near_duplicate_groups(_read_texts(spark, source))


def _format_spans(spans: Column) -> Column:
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def credential_findings(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's strong findings as counts by kind and a digest, plus all spans as ``kind:start:end``."""
    count_cols = (
        F.expr(f"bigint(size(filter(spans, span -> span.kind = '{kind}'))) AS n_{kind}")
        for kind in ("assign", "access", "hex")
    )
    return find_credentials(_read_texts(spark, source)).select(
        "doc_id",
        *count_cols,
        F.sha2(_format_spans(F.filter("spans", lambda span: span.strong)), 256).alias(
            "base_sha256"
        ),
        _format_spans(F.col("spans")).alias("spans"),
    )


def benchmark_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's count of words covered by benchmark 10-grams, and a digest of the matched item ids."""
    return find_contamination(
        _read_texts(spark, source), BENCHMARK.read(spark, source)
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit_words)) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "size(hit_words) > 0 AS contaminated",
    )


def packing_plan(
    spark: SparkSession, source: Source, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents, terminated by EOS id 1, into 2,048-token sequences and return each chunk's position."""
    chunks = pack_documents(
        _read_texts(spark, source),
        TokenEncoder(tokenizer_path(TOKENIZER, tokenizer_dir), end_id=1),
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def deduplicated_passages(spark: SparkSession, source: Source) -> DataFrame:
    """Remove passages of 50 or more words duplicated from earlier documents, and list their sources."""
    deduplicated = remove_repeated_passages(_read_texts(spark, source))
    source_doc_ids = F.sort_array(F.array_distinct("passages.source_doc_id")).alias(
        "source_doc_ids"
    )
    return deduplicated.select(
        "doc_id", "removed_chars", source_doc_ids, "passages", "text"
    )
