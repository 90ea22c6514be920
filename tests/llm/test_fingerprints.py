"""Test that piecewise hashes remain similar after local edits and differ for unrelated texts."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import assert_same_rows
from tests.llm.samples import (
    replace_words,
    make_dataframe,
    make_edge_case_documents,
    random_text,
)
from weekledger.llm.fingerprints import (
    compare,
    edit_distance,
    fingerprint_documents,
    fingerprint_versions,
    fingerprint_similarity,
    piecewise_hash,
)


def text_similarity(left: str, right: str) -> float:
    return compare(piecewise_hash(left.encode()), piecewise_hash(right.encode()))


@settings(deadline=None)
@given(st.text("abc", max_size=70), st.text("abc", max_size=70))
def test_edit_distance_matches_dynamic_programming_reference(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                prev_row[j]
                if left_char == right_char
                else 1 + min(row[-1], prev_row[j + 1])
            )
    assert edit_distance(left, right) == row[-1]


@pytest.mark.parametrize("length", [150, 1000, 40_000])
def test_similarity_decreases_with_edit_size(length):
    text = random_text("text", length)
    other_text = random_text("other", length)
    half_replaced = text[: len(text) // 2] + other_text[: len(text) // 2]
    assert text_similarity(text, text) == 1
    assert (
        text_similarity(text, f"a new start {text}") > 0.9
        and text_similarity(text, replace_words(text, length // 3)) > 0.9
    )
    assert (
        0.25
        < text_similarity(text, half_replaced)
        == text_similarity(half_replaced, text)
        < 0.75
    )
    assert text_similarity(text, other_text) == 0


def test_adjacent_block_sizes_are_comparable_but_distant_sizes_score_zero():
    text = random_text("growing", 8000)
    block_sizes = [
        int(piecewise_hash(text[:length].encode()).split(":")[0])
        for length in (5000, 10_000, 40_000)
    ]
    assert block_sizes[1] == 2 * block_sizes[0] and block_sizes[2] > 2 * block_sizes[0]
    assert (
        text_similarity(text[:5000], text[:10_000]) > 0.5
        and text_similarity(text[:5000], text[:40_000]) == 0
    )


def test_suffix_affects_fingerprint_of_long_or_repetitive_text():
    for text in (random_text("long", 50_000), "ab" * 50_000):
        fingerprints = {
            piecewise_hash(f"{text} {suffix}".encode()) for suffix in range(8)
        }
        assert len(fingerprints) > 4 and max(map(len, fingerprints)) < 110


def test_repetitive_prefix_does_not_dominate_similarity():
    for seed in range(40):
        prefix = f"{random_text(('line', seed), 8)}\n" * 70
        body = random_text(("body", seed), 2000)
        other_body = random_text(("other body", seed), 2000)
        assert text_similarity(prefix + body, prefix + other_body) < 0.3
        assert text_similarity(prefix + body, prefix + replace_words(body, 1000)) > 0.9
        assert text_similarity(prefix + body, body) > 0.7


def test_fingerprints_edge_case_documents(spark):
    docs = make_edge_case_documents()
    expected = [
        (doc_id, piecewise_hash((text or "").encode())) for doc_id, text in docs
    ]
    assert_same_rows(
        fingerprint_documents(make_dataframe(spark, docs)).collect(), expected
    )
    assert (9001, "3::") in expected
    assert fingerprint_documents(make_dataframe(spark, [])).collect() == []


def test_version_similarity_matches_stored_fingerprint_similarity(spark):
    text = random_text("versions", 400)
    versions = [(1, text, replace_words(text, 200)), (2, None, ""), (3, text, None)]
    versions_df = make_dataframe(spark, versions, "id int, old string, new string")
    result_df = fingerprint_versions(versions_df, "old", ["new"], ["id"])
    actual = (
        result_df.select(
            "near_new", fingerprint_similarity("fingerprint", "new_fingerprint")
        )
        .orderBy("id")
        .collect()
    )
    assert actual == [
        (value, value)
        for value in (text_similarity(text, replace_words(text, 200)), 1.0, 0.0)
    ]
    assert spark.sql("SELECT '3::' AS a, string(NULL) AS b").select(
        fingerprint_similarity("a", "b")
    ).first() == (None,)
