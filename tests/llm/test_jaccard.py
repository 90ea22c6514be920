"""The filtered similarity join finds the same pairs and groups as a brute-force all-pairs comparison."""

import random
from itertools import combinations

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
from weekledger.llm import blocks, jaccard
from weekledger.llm.components import connected_components
from weekledger.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)
from weekledger.llm.queries import near_duplicates
from weekledger.sql_text import load_sql


def shingles(text: str | None, width: int = 5) -> frozenset:
    tokens = (text or "").encode().lower().split()
    return frozenset(
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    )


def brute_force_similar_pairs(
    shingle_sets: list[frozenset], threshold_percent: int
) -> list[tuple[int, int]]:
    pairs = combinations(enumerate(shingle_sets), 2)
    return [
        (i, j)
        for (i, a), (j, b) in pairs
        if a & b and 100 * len(a & b) >= threshold_percent * len(a | b)
    ]


def reference_components(
    num_nodes: int, edges: list[tuple[int, int]]
) -> list[set[int]]:
    components = [{node} for node in range(num_nodes)]
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            for node in components[dst]:
                components[node] = components[src]
    return components


def expected_groups(
    docs: list, similarity: SimilarityConfig = SimilarityConfig()
) -> list[tuple]:
    shingle_sets = [shingles(text, similarity.shingle_words) for _, text in docs]
    groups = reference_components(
        len(docs), brute_force_similar_pairs(shingle_sets, similarity.percent)
    )
    group_ids = (
        min((docs[i][0] for i in group if docs[i][0] is not None), default=None)
        for group in groups
    )
    return [
        (doc_id, len(shingle_set), group_id)
        for (doc_id, _), shingle_set, group_id in zip(docs, shingle_sets, group_ids)
    ]


def make_near_duplicate_documents() -> list:
    """Build borderline near-duplicates, a long chain, pairs at and just below the threshold, and a shared footer."""
    rng = random.Random(1)
    original = random_text("original", 120)
    chain_words = words("ribbon", 400)
    boundary_words = words("edge", 105)
    texts = [
        replace_words(original, *rng.sample(range(120), rng.randint(1, 3)))
        for _ in range(70)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 9)]
    texts += [" ".join(boundary_words[:length]) for length in (84, 104)] + [
        " ".join(boundary_words[::-1][:length]) for length in (84, 105)
    ]
    texts += [
        f"{random_text('footer', 40)} {random_text(seed, rng.randint(0, 14))}"
        for seed in range(40)
    ]
    texts += ["Two WORDS", "two\twords\n", "two words more", "ÉCOLE", "éCOLE"]
    texts += ["la " * 5, "la " * 90, random_text("no id", 60)]
    rng.shuffle(texts)
    return (
        list(enumerate(texts))
        + make_edge_case_documents(20_000)
        + [(9100, replace_words(random_text("long", 20_000), 5, 19_999))]
    )


@pytest.mark.parametrize(
    ("similarity", "pivot_passes"),
    [(SimilarityConfig(), 4), (SimilarityConfig(60, 2, 2), 0)],
)
def test_groups_match_brute_force(
    spark, monkeypatch, no_broadcasts, similarity, pivot_passes
):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 20_000)
    monkeypatch.setattr(jaccard, "PIVOT_PASSES", pivot_passes)
    monkeypatch.setattr(jaccard, "TILE", 16)
    docs = make_near_duplicate_documents()
    assert_same_rows(
        near_duplicate_groups(make_dataframe(spark, docs), similarity).collect(),
        expected_groups(docs, similarity),
    )


def test_similar_pairs_match_brute_force_over_distinct_shingle_sets(spark):
    docs = [
        (doc_id, text)
        for doc_id, text in make_near_duplicate_documents()
        if doc_id is not None
    ]
    min_ids = {
        shingles(text): doc_id for doc_id, text in sorted(docs, key=lambda doc: -doc[0])
    }
    shingle_sets = list(min_ids)
    similar_sets = [
        (shingle_sets[i], shingle_sets[j])
        for i, j in brute_force_similar_pairs(shingle_sets, 80)
    ]
    expected = [
        (*sorted([min_ids[a], min_ids[b]]), len(a & b) / len(a | b))
        for a, b in similar_sets
    ]
    expected += [
        (min_ids[shingle_set], doc_id, 1.0)
        for doc_id, text in docs
        if (shingle_set := shingles(text)) and min_ids[shingle_set] != doc_id
    ]
    assert_same_rows(similar_pairs(make_dataframe(spark, docs)).collect(), expected)
    assert 0.8 in [similarity for *_, similarity in expected]


def test_large_cluster_is_connected_without_verifying_all_pairs(spark, monkeypatch):
    candidate_counts = []
    original_verify = jaccard._verified

    def count_and_verify(pairs_df, *args):
        candidate_counts.append(pairs_df.distinct().count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(jaccard, "_verified", count_and_verify)
    original = random_text("family", 150)
    docs = [
        (doc_id, f"{replace_words(original, doc_id % 150)} copy{doc_id}")
        for doc_id in range(1200)
    ]
    assert near_duplicate_groups(make_dataframe(spark, docs)).select(
        "component_id"
    ).distinct().collect() == [(0,)]
    assert sum(candidate_counts) < 10 * len(docs)


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    text = random_text("kept", 100)
    unique_docs = [(1, text), (4, None), (5, ""), (None, "alone")]
    docs = [
        (3, replace_words(text, 50)),
        (2, text),
        (None, text),
        *unique_docs,
        *unique_docs,
    ]
    expected = [(*doc, *["extra"] * len(CONFLICTING_COLUMNS)) for doc in unique_docs]
    assert_same_rows(
        drop_near_duplicates(make_dataframe(spark, docs)).collect(), expected
    )


def test_sample_corpus_groups_match_sql(spark, medium_tables):
    assert_matches_sql(
        near_duplicates(spark, medium_tables), load_sql(near_duplicates), medium_tables
    )


def test_empty_table_has_no_groups(spark):
    assert near_duplicate_groups(make_dataframe(spark, [])).collect() == []


def test_connected_components_span_multiple_edge_groups(spark):
    rng = random.Random(2)
    path = random.Random(3).sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *((599, leaf) for leaf in range(300, 400)),
        (400, 400),
    ]
    edges += [(rng.randrange(401, 599), rng.randrange(401, 599)) for _ in range(120)]
    rng.shuffle(edges)
    roots_df = connected_components(
        spark.createDataFrame(edges, "a long, b long"), edges_per_group=100
    )
    expected = [
        (node, min(component))
        for node, component in enumerate(reference_components(600, edges))
        if node != min(component)
    ]
    assert_same_rows(roots_df.collect(), expected)
