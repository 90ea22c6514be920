"""Repeated passages are removed from every document except the first, and all other text is preserved."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import assert_same_rows
from tests.llm.samples import (
    replace_words,
    make_dataframe,
    make_edge_case_documents,
    random_text,
    read_sample_rows,
    words,
)
from weekledger.llm import blocks, passages
from weekledger.llm.compact_windows import compact_windows, merge_intervals
from weekledger.llm.passages import remove_repeated_passages
from weekledger.llm.queries import deduplicated_passages


def word_ngrams(text: str, width: int) -> set[tuple]:
    tokens = text.encode().lower().split()
    return {
        tuple(tokens[start : start + width]) for start in range(len(tokens) - width + 1)
    }


def assert_sound_and_complete(rows: list, texts: dict[int, str]) -> None:
    """Assert that each removed passage mostly matches its source and no 50-word span remains intact in two documents."""
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    seen_ngrams = set()
    for row in rows:
        text, retained_segments, position = texts[row.doc_id], [], 0
        for passage in row.passages:
            removed_text = text[passage.start : passage.end]
            removed_shingles = word_ngrams(removed_text, 5)
            source_shingles = word_ngrams(texts[passage.source_doc_id], 5)
            assert (
                passage.source_doc_id < row.doc_id and len(removed_text.split()) >= 50
            )
            assert len(removed_shingles & source_shingles) >= 0.8 * len(
                removed_shingles
            )
            retained_segments.append(text[position : passage.start])
            position = max(position, passage.end)
        retained_segments.append(text[position:])
        assert (row.text, row.removed_chars) == (
            "".join(retained_segments),
            len(text) - len("".join(retained_segments)),
        )
        retained_ngrams = set().union(
            *(word_ngrams(segment, 50) for segment in retained_segments)
        )
        assert not retained_ngrams & seen_ngrams
        seen_ngrams |= retained_ngrams


def find_repeated_words(texts: dict[int, str]) -> set[tuple[int, int]]:
    """Return (doc_id, position) for each word a passage shares with an earlier document, comparing all pairs."""
    tokens_by_doc = {doc_id: text.split() for doc_id, text in sorted(texts.items())}
    shingles = {
        doc_id: list(zip(*(tokens[offset:] for offset in range(5))))
        for doc_id, tokens in tokens_by_doc.items()
    }
    repeated = set()
    for source_id, doc_id in combinations(shingles, 2):
        source_shingles = set(shingles[source_id])
        is_shared, intervals = [
            shingle in source_shingles for shingle in shingles[doc_id]
        ], []
        for start in range(len(is_shared) - 45 if sum(is_shared) >= 41 else 0):
            if sum(is_shared[start : start + 46]) >= 41:
                intervals.append(
                    (
                        (
                            intervals.pop()[0]
                            if intervals and intervals[-1][1] >= start
                            else start
                        ),
                        start + 46,
                    )
                )
        for interval in intervals:
            positions = [
                position for position in range(*interval) if is_shared[position]
            ]
            if positions[-1] - positions[0] >= 45:
                repeated |= {
                    (doc_id, position + offset)
                    for position in positions
                    for offset in range(5)
                }
    return repeated


def get_removed_words(rows: list, texts: dict[int, str]) -> set[tuple[int, int]]:
    return {
        (row.doc_id, position)
        for row in rows
        for passage in row.passages
        for position in range(
            *(
                len(texts[row.doc_id][:char_offset].split())
                for char_offset in passage[:2]
            )
        )
    }


def wrap_in_unique_words(bodies: list[str]) -> dict[int, str]:
    return {
        doc_id: f"before{doc_id} {body} after{doc_id}"
        for doc_id, body in enumerate(bodies)
    }


def make_overlapping_fragments(text: str, repeats: int = 1) -> list[str]:
    """Return overlapping fragments of up to 30 words, each followed by unique filler words."""
    tokens = text.split()
    stops = [*range(6, len(tokens) + 4, 4)] * repeats
    return [
        " ".join(tokens[max(0, stop - 30) : stop] + words((text, n), 50))
        for n, stop in enumerate(stops)
    ]


def make_fragment_and_variant_documents() -> dict[int, str]:
    # Synthetic test data: templates split into fragments and copied with up to three words replaced.
    rng, bodies = random.Random(7), []
    for template in (random_text(("template", i), 70 + 10 * i) for i in range(8)):
        positions = range(len(template.split()))
        bodies += make_overlapping_fragments(template) * rng.randint(0, 1)
        bodies += [
            replace_words(template, *rng.sample(positions, rng.randint(0, 3)))
            for _ in range(25)
        ]
    return wrap_in_unique_words(bodies)


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 9), max_size=20), min_size=1, max_size=3),
    st.integers(1, 6),
)
def test_each_long_subsequence_maps_to_one_window_with_its_min_hash(texts, width):
    hashes = np.array(sum(texts, []), np.uint64) << np.uint64(32)
    offsets = np.cumsum([0, *map(len, texts)])
    left, centre, right = windows = compact_windows(
        hashes, offsets[:-1], offsets[1:], width
    )
    first, stop = windows.starts(width)
    for doc_start, doc_end in zip(offsets, offsets[1:]):
        for start, end in (
            (start, end)
            for start in range(doc_start, doc_end)
            for end in range(start + width, doc_end + 1)
        ):
            in_window = (
                (left <= start) & (start <= centre) & (centre < end) & (end <= right)
            )
            assert hashes[centre[in_window]].tolist() == [hashes[start:end].min()]
            assert end - start > width or np.array_equal(
                in_window, (first <= start) & (start < stop)
            )


def test_intervals_merge_only_within_their_group():
    groups, starts, stops = np.array(
        [(7, 4, 6), (-1, 0, 9), (7, 0, 4), (7, 3, 5), (7, 7, 8), (-1, 2, 3), (-1, 2, 4)]
    ).T
    order, merged_offsets, max_overlaps = merge_intervals(groups, starts, stops)
    assert [
        sorted(indices.tolist()) for indices in np.split(order, merged_offsets[1:])
    ] == [[1, 5, 6], [0, 2, 3], [4]]
    assert max_overlaps.tolist() == [3, 2, 1]


def test_signatures_are_evenly_distributed_across_shards():
    batch = pa.record_batch({"doc_id": [1], "text": [random_text("spread", 20_000)]})
    signatures, _ = passages._request_origins(passages.PassageConfig(), batch)
    assert (
        np.bincount((signatures >> 60).astype(int)).max() < 1.3 * len(signatures) / 16
    )


def test_injected_passages_are_removed_at_exact_word_boundaries(spark, no_broadcasts):
    passage = random_text("passage", 140)
    min_length_passage = random_text("shortest", 50)
    too_short = random_text("short", 49)
    long_doc_suffix = " ".join(words("long", 60_000)[-55:])
    injected = {
        1: passage,
        2: passage,
        3: replace_words(passage, 70).replace("k", "K"),
        4: min_length_passage,
        5: min_length_passage,
    }
    injected |= {
        6: too_short,
        7: too_short,
        8: f"{random_text(8, 60)} {random_text(8, 60)}",
        9: "la " * 300 + "la",
        10: "la " * 80 + "la",
    }
    injected |= {9100: long_doc_suffix, None: passage}
    source_ids = {2: 1, 3: 1, 5: 4, 10: 9, 9100: 9006}
    docs = [
        (doc_id, f"é{doc_id} {body}\n{doc_id}é") for doc_id, body in injected.items()
    ] * 2 + make_edge_case_documents()

    expected = []
    for doc_id, text in docs:
        removed = injected[doc_id] if doc_id in source_ids else ""
        spans = (
            [
                (
                    text.index(removed),
                    text.index(removed) + len(removed),
                    source_ids[doc_id],
                )
            ]
            if removed
            else []
        )
        expected.append(
            (doc_id, len(removed), spans, (text or "").replace(removed, ""))
        )
    actual = remove_repeated_passages(make_dataframe(spark, docs)).collect()
    assert_same_rows(
        [(*row[:2], [span[:3] for span in row.passages], row.text) for row in actual],
        expected,
    )
    assert {row.passages[0].similarity for row in actual if row.passages} == {
        1.0,
        131 / 141,
    }


def test_overlapping_fragments_leave_no_duplicate_passages(spark, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 10_000)
    rng = random.Random(4)
    source_words = words("whole", 900)
    fragments = [source_words[start : start + 42] for start in range(0, 900, 3)]
    fragments += [
        source_words[start : start + rng.randint(50, 56)]
        for start in range(0, 800, 70)
        for _ in range(3)
    ]
    texts = {
        n: " ".join([random_text((n, 1), 45), *fragment, random_text((n, 2), 45)])
        for n, fragment in enumerate(fragments)
    }
    actual = remove_repeated_passages(make_dataframe(spark, texts.items())).collect()
    assert_sound_and_complete(actual, texts)
    assert sum(row.removed_chars > 0 for row in actual) == 24


def test_finds_near_duplicate_when_earlier_fragments_share_its_min_hashes(spark):
    passage = random_text("hidden", 70)
    texts = wrap_in_unique_words(
        [*make_overlapping_fragments(passage), passage, replace_words(passage, 35)]
    )
    *fragments, source, duplicate = (
        remove_repeated_passages(make_dataframe(spark, texts.items()))
        .orderBy("doc_id")
        .collect()
    )
    assert duplicate.text == f"before{duplicate.doc_id}  after{duplicate.doc_id}"
    assert [span.source_doc_id for span in duplicate.passages] == [source.doc_id]
    assert not any(row.passages for row in [*fragments, source])


def test_removes_all_brute_force_matches_from_variants(spark, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 10_000)
    texts = make_fragment_and_variant_documents()
    actual = remove_repeated_passages(make_dataframe(spark, texts.items())).collect()
    assert len(find_repeated_words(texts) - get_removed_words(actual, texts)) == 0
    assert_sound_and_complete(actual, texts)


def test_finds_source_among_hundreds_of_documents_sharing_its_shingles(spark):
    passage = random_text("crowded", 70)
    texts = wrap_in_unique_words(
        [*make_overlapping_fragments(passage, 40), passage, replace_words(passage, 35)]
    )
    modified_df = remove_repeated_passages(make_dataframe(spark, texts.items())).filter(
        "removed_chars > 0"
    )
    assert modified_df.select("doc_id", "passages.source_doc_id").collect() == [
        (len(texts) - 1, [len(texts) - 2])
    ]


def make_line_pair_documents(num_lines: int) -> dict[int, str]:
    # Synthetic test data: all pairs of lines that are each too short to be a passage, plus a few duplicate pairs.
    lines = [
        " ".join(f"line{line}word{word}" for word in range(30))
        for line in range(num_lines)
    ]
    bodies = [" ".join(pair) for pair in combinations(lines, 2)]
    random.Random(3).shuffle(bodies)
    return wrap_in_unique_words(bodies + bodies[-5:])


def test_common_lines_do_not_cause_all_pairs_comparison(spark, monkeypatch):
    original_store = passages.store
    candidate_counts = []

    def store_and_count_pairs(df):
        stored_df = original_store(df)
        if "holder" in stored_df.columns:
            candidate_counts.append(stored_df.count())
        return stored_df

    monkeypatch.setattr(passages, "store", store_and_count_pairs)
    monkeypatch.setattr(passages, "_OPEN_REACH", 1)
    texts = make_line_pair_documents(30)
    actual = remove_repeated_passages(make_dataframe(spark, texts.items())).collect()
    assert get_removed_words(actual, texts) == find_repeated_words(texts) != set()
    assert candidate_counts and sum(candidate_counts) < len(texts)


@pytest.mark.parametrize("listed", [0, 10_000])
def test_partner_filtering_misses_no_repeated_passages(spark, monkeypatch, listed):
    monkeypatch.setattr(passages, "_OPEN_REACH", 1)
    monkeypatch.setattr(passages, "_LISTED_PARTNERS", listed)
    # Synthetic test data: texts made of runs that each repeat a single word.
    rng = random.Random(5)
    repetitive_texts = [
        " ".join(f"w{rng.randrange(40)} " * rng.randint(12, 49) for _ in range(3))
        for _ in range(150)
    ]
    repetitive_texts += [
        f"{random_text(i, 9)} {text}" for i, text in enumerate(repetitive_texts[100:])
    ]
    texts = wrap_in_unique_words(
        [*make_fragment_and_variant_documents().values(), *repetitive_texts]
    )
    removed_words = get_removed_words(
        remove_repeated_passages(make_dataframe(spark, texts.items())).collect(), texts
    )
    variants = dict(list(texts.items())[: -len(repetitive_texts)])
    assert len(find_repeated_words(variants) - removed_words) == 0
    for duplicate_id in range(len(texts) - 50, len(texts)):
        assert (
            find_repeated_words(
                {doc_id: texts[doc_id] for doc_id in (duplicate_id - 50, duplicate_id)}
            )
            <= removed_words
        )


def test_removes_exact_duplicate_when_source_has_earlier_partial_match(spark):
    quotes = [words(("quoted", i), 50 + i % 3) for i in range(20)]
    sources = [
        " ".join([*quote[:48], random_text(("body", i), 120), *quote])
        for i, quote in enumerate(quotes)
    ]
    texts = wrap_in_unique_words([*sources, *map(" ".join, quotes)])
    actual = remove_repeated_passages(make_dataframe(spark, texts.items())).collect()
    assert sum(row.removed_chars > 0 for row in actual) == len(quotes)
    assert get_removed_words(actual, texts) == find_repeated_words(texts)
    assert_sound_and_complete(actual, texts)


def test_adjacent_passages_are_attributed_to_their_own_sources(spark):
    texts = {doc_id: random_text(doc_id, 70) for doc_id in range(6)}
    texts[6] = " ".join(texts.values())
    actual = (
        remove_repeated_passages(make_dataframe(spark, texts.items()))
        .orderBy("doc_id")
        .collect()
    )
    assert_sound_and_complete(actual, texts)
    assert [passage.source_doc_id for passage in actual[6].passages] == list(
        range(6)
    ) and actual[6].text.isspace()


def test_sample_corpus_keeps_one_copy_of_each_passage(spark, medium_tables):
    actual = deduplicated_passages(spark, medium_tables).collect()
    assert_sound_and_complete(
        actual, dict(read_sample_rows(medium_tables, "documents", "doc_id", "text"))
    )


def test_tables_without_passages_are_unchanged(spark):
    assert remove_repeated_passages(make_dataframe(spark, [])).collect() == []
    assert remove_repeated_passages(
        make_dataframe(spark, [(1, "too short")])
    ).collect() == [(1, 0, [], "too short")]
