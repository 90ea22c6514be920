"""Test that every block receives correct corpus-wide counts through direct and relayed exchanges."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from tests.llm.samples import make_dataframe, make_edge_case_documents, random_text
from weekledger.llm import blocks
from weekledger.llm.blocks import Blocks, add_up
from weekledger.llm.corpus import select_id_and_text
from weekledger.llm.passages import remove_repeated_passages
from weekledger.llm.text import Words

DOCS = [
    (doc_id, f"common {random_text(doc_id, 60)}") for doc_id in range(300)
] + make_edge_case_documents(2000)


@pytest.mark.parametrize(
    ("direct_blocks", "partners"), [(1000, range(100, 200)), (1, range(8, 30))]
)
def test_relays_preserve_counts_and_reduce_fan_in(
    spark, monkeypatch, direct_blocks, partners
):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 1000)
    monkeypatch.setattr(blocks, "DIRECT_BLOCKS", direct_blocks)

    def count_word_hashes(rows):
        return np.unique(Words(rows["text"]).hashes(), return_counts=True)

    def compute_word_totals(rows, remote_counts):
        words = Words(rows["text"])
        _, first_indices, local_counts = np.unique(
            words.hashes(), return_index=True, return_counts=True
        )
        return pa.table(
            {
                "word": words.phrases(first_indices, first_indices + 1),
                "total": local_counts + remote_counts,
            }
        )

    doc_blocks = Blocks.of(select_id_and_text(make_dataframe(spark, DOCS)))
    replies = doc_blocks.exchange(
        count_word_hashes,
        add_up,
        lambda keys, counts: np.array([len(keys), counts.sum()]),
        turns=2,
    )
    expected = Counter(
        word.decode()
        for _, text in DOCS
        for word in (text or "").encode().lower().split()
    )
    actual = doc_blocks.revisit(
        compute_word_totals, "word string, total long", replies
    ).collect()
    assert set(actual) == set(expected.items())
    assert replies.selectExpr("sum(census[0])", "sum(census[1])").first() == (
        len(expected),
        expected.total(),
    )
    max_fan_in_df = (
        replies.groupBy("receiver")
        .agg(F.count_distinct("sender").alias("senders"))
        .agg(F.max("senders"))
    )
    assert max_fan_in_df.first()[0] in partners


def test_relays_resolve_passage_source_with_extreme_ids(spark, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 1000)
    monkeypatch.setattr(blocks, "DIRECT_BLOCKS", 1)
    source_id = -(2**63)
    other_ids = [2**63 - 1, *range(40)]
    docs = [
        (doc_id, f"before{doc_id} {random_text('shared', 80)} after{doc_id}")
        for doc_id in [*other_ids, source_id]
    ]
    result_df = remove_repeated_passages(make_dataframe(spark, docs)).select(
        "doc_id", "passages.source_doc_id", "text"
    )
    expected = [
        (doc_id, [source_id], f"before{doc_id}  after{doc_id}") for doc_id in other_ids
    ]
    assert_same_rows(result_df.collect(), [*expected, (source_id, [], docs[-1][1])])
