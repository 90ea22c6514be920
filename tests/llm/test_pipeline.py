"""Each pipeline stage filters or redacts the expected rows, and clean documents are packed into sequences."""

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from tests.comparison import assert_same_rows
from tests.llm.samples import (
    replace_words,
    make_dataframe,
    make_edge_case_documents,
    random_text,
)
from weekledger.llm.corpus import DOCUMENTS
from weekledger.llm.queries import TOKENIZER
from weekledger.llm.tokens import tokenizer_path
from weekledger.storage import materialize


def test_each_stage_cleans_targeted_rows_and_keeps_valid_edge_cases(spark, tmp_path):
    benchmark_text = random_text("item", 12)
    text = random_text("original", 100)
    spark.createDataFrame(
        [(1, benchmark_text)], "item_id long, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    # The password is a dummy test value.
    text_with_secret = f"{random_text(4, 30)} password=made-up-password"
    redacted_text = f"{random_text(4, 30)} [REDACTED]"
    rows = [
        (1, text),
        (2, replace_words(text, 50)),
        (3, f"{random_text(3, 30)} {benchmark_text}"),
        (4, text_with_secret),
        *make_edge_case_documents(20_000),
    ]
    docs_df = make_dataframe(
        spark,
        [(*row, "en" if row[0] else None, None, None) for row in rows],
        DOCUMENTS.schema,
    )

    rows_with_letters = [row for row in rows if any(map(str.isalpha, row[1] or ""))]
    deduplicated_rows = {row for row in rows_with_letters if row[0] != 2}
    decontaminated_rows = {row for row in deduplicated_rows if row[0] != 3}
    redacted_rows = decontaminated_rows - {(4, text_with_secret)} | {(4, redacted_text)}
    *filters, (_, pack) = corpus_pipeline.STAGES
    for (_, stage), expected in zip(
        filters,
        (rows_with_letters, deduplicated_rows, decontaminated_rows, redacted_rows),
        strict=True,
    ):
        input_dtypes = docs_df.dtypes
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        assert docs_df.dtypes == input_dtypes
        assert_same_rows(docs_df.select("doc_id", "text").collect(), expected)
    assert docs_df.filter("n_chars <=> length(text)").count() == len(redacted_rows)

    pieces = pack(spark, docs_df, str(tmp_path)).collect()
    tokenizer = Tokenizer.from_file(tokenizer_path(TOKENIZER))
    assert sum(piece.length for piece in pieces) == sum(
        len(tokenizer.encode(text)) + 1 for _, text in redacted_rows
    )
    (piece,) = (piece for piece in pieces if piece.doc_id == 4)
    assert np.frombuffer(piece.ids, "<u4").tolist() == [
        *tokenizer.encode(redacted_text).ids,
        1,
    ]


def test_filter_stages_reduce_sample_corpus_row_count(spark, small_tables, tmp_path):
    packed_df = corpus_pipeline.run(spark, small_tables, str(tmp_path))
    counts = [
        spark.read.parquet(f"{tmp_path}/{name}").count()
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert (
        198
        <= counts[0]
        > counts[1]
        > counts[2]
        == counts[3]
        == packed_df.select("doc_id").distinct().count()
        > 150
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    for table, schema in (
        ("documents", DOCUMENTS.schema),
        ("benchmark", "item_id long, text string"),
    ):
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{table}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
