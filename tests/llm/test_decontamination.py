"""Test the prefix-filtered join against a brute-force sliding-window reference implementation."""

import re

import pytest

from tests.comparison import assert_matches_sql, assert_same_rows
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    replace_words,
    make_dataframe,
    make_edge_case_documents,
    random_text,
    words,
)
from weekledger.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    find_contamination,
)
from weekledger.llm.queries import benchmark_overlap
from weekledger.sql_text import load_sql

QUESTION = words("question", 30)
ITEMS = [
    (2, " ".join(QUESTION)),
    (2, " ".join(QUESTION)),
    (10, " ".join(QUESTION[5:17]).replace("k", "K")),
    (3, "Two words"),
    (4, "solo"),
    (5, "one, two; three four"),
    (6, "la " * 12),
    (7, " ".join(words("long", 60_000)[-10:])),
    (None, "an item without id"),
    (8, None),
    (9, " ?! "),
]
TEXTS = [
    f"{random_text(1, 20)} {'-'.join(QUESTION)}.\n{random_text(2, 5)} {' '.join(QUESTION[20:])}",
    " ".join(QUESTION[:10]),
    " ".join(QUESTION[:9]),
    " ".join(QUESTION[9:18]),
    " ".join(QUESTION[::-1]),
    "TWO_WORDS and two",
    "words solo solos",
    "one two three",
    "four, one two three four",
    "la " * 9,
    "la " * 25,
    "an item without id",
]


def split(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_contamination(text: str | None) -> tuple[int, list[int], list[str]]:
    doc_words = split(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_words in (
        (item_id, split(item_text)) for item_id, item_text in ITEMS
    ):
        width = min(len(item_words), 10)
        ngrams = {
            tuple(item_words[start : start + width])
            for start in range(len(item_words) - width + 1)
        } - {()}
        for start in (
            start
            for start in range(len(doc_words))
            if tuple(doc_words[start : start + width]) in ngrams
        ):
            matched_positions.update(range(start, start + width))
            matched_item_ids.add(item_id)
    return (
        len(doc_words),
        sorted(matched_positions),
        sorted(map(str, matched_item_ids - {None})),
    )


def make_items_dataframe(spark, items):
    return make_dataframe(spark, items, "item_id long, text string")


def test_contamination_matches_sliding_window_reference(spark, no_broadcasts):
    docs = [
        *enumerate(TEXTS),
        (0, TEXTS[0]),
        (0, TEXTS[1]),
        (None, TEXTS[1]),
        *make_edge_case_documents(),
    ]
    actual = find_contamination(
        make_dataframe(spark, docs), make_items_dataframe(spark, ITEMS)
    ).collect()
    assert_same_rows(
        actual, [(doc_id, *reference_contamination(text)) for doc_id, text in docs]
    )


def test_keeps_uncontaminated_rows_with_all_columns(spark):
    docs = [(1, text) for text in TEXTS] + make_edge_case_documents(100)
    expected = [
        (doc_id, text, *["extra"] * len(CONFLICTING_COLUMNS))
        for doc_id, text in docs
        if not reference_contamination(text)[1]
    ]
    assert_same_rows(
        drop_contaminated(
            make_dataframe(spark, docs), make_items_dataframe(spark, ITEMS)
        ).collect(),
        expected,
    )


def test_lower_overlap_threshold_tolerates_word_substitutions(spark):
    item = " ".join(QUESTION)
    docs = make_dataframe(
        spark,
        enumerate(
            [f"before {replace_words(item, 12)} after", replace_words(item, 7, 20)]
        ),
    )
    result_df = find_contamination(
        docs,
        make_items_dataframe(spark, [(1, item)]),
        OverlapConfig(window_words=30, percent=80),
    )
    assert_same_rows(
        result_df.collect(), [(0, 32, list(range(1, 31)), ["1"]), (1, 30, [], [])]
    )


@pytest.mark.parametrize(
    ("docs", "items", "expected"),
    [([], ITEMS, []), ([(1, "solo")], [], [(1, 1, [], [])])],
)
def test_handles_empty_documents_or_benchmark(spark, docs, items, expected):
    assert (
        find_contamination(
            make_dataframe(spark, docs), make_items_dataframe(spark, items)
        ).collect()
        == expected
    )


def test_benchmark_overlap_matches_sql_on_sample_corpus(spark, medium_tables):
    assert_matches_sql(
        benchmark_overlap(spark, medium_tables),
        load_sql(benchmark_overlap),
        medium_tables,
    )
