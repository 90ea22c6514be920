"""The distributed language model matches a Python reference and beats its unigram baseline on held-out text."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.samples import make_dataframe, make_edge_case_documents
from weekledger.llm import blocks
from weekledger.llm.language_model import maximise_likelihood, score_documents
from weekledger.llm.queries import language_model_scores


def trigrams(text: str | None) -> list[tuple]:
    tokens = ["start", "start", *(text or "").encode().lower().split(), "end"]
    return list(zip(tokens, tokens[1:], tokens[2:]))


class ReferenceNgramCounts:
    def __init__(self, texts: list[str | None]):
        ngrams = [
            ngram[offset:]
            for text in texts
            for ngram in trigrams(text)
            for offset in range(3)
        ]
        self.grams = Counter(ngrams)
        self.contexts = Counter(ngram[:-1] for ngram in ngrams)
        self.vocabulary = sum(len(ngram) == 1 for ngram in self.grams)

    def estimates(
        self, ngram: tuple, vocab_size: int
    ) -> tuple[tuple[int, int], list[float]]:
        suffixes = [
            suffix
            for suffix in (ngram[2:], ngram[1:], ngram)
            if self.contexts[suffix[:-1]]
        ]
        bucket = len(suffixes), self.contexts[suffixes[-1][:-1]].bit_length()
        return bucket, [
            1 / (vocab_size + 1),
            *(self.grams[suffix] / self.contexts[suffix[:-1]] for suffix in suffixes),
        ]


def reference_em(estimates: list[list[float]], prior: np.ndarray) -> np.ndarray:
    weights = prior
    estimates = np.reshape(estimates, (-1, len(prior)))
    for _ in range(50):
        expected_counts = (weights * estimates / (estimates @ weights)[:, None]).sum(
            axis=0
        ) + 20 * prior
        weights = expected_counts / expected_counts.sum()
    return weights


def generate_markov_text(seed: int) -> str:
    """Generate text from a noisy second-order Markov chain."""
    rng, states = random.Random(seed), [0, 1]
    for _ in range(rng.randint(0, 80)):
        states.append(
            (states[-1] + 3 * states[-2]) % 23
            if rng.random() < 0.7
            else int(rng.expovariate(0.05))
        )
    return " ".join(f"W{state}" for state in states[2:])


def test_scores_match_reference_model_across_multiple_blocks(spark, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 9000)
    docs_df = make_dataframe(
        spark,
        make_edge_case_documents(20_000)
        + [(doc_id, generate_markov_text(doc_id)) for doc_id in range(300)],
    )
    held_out = F.col("doc_id") % 5 == 1
    rows = docs_df.select(
        "doc_id",
        "text",
        held_out.alias("unseen"),
        F.expr("pmod(xxhash64(doc_id), 10) part"),
    ).collect()
    train_rows = [row for row in rows if not row.unseen]
    full_model = ReferenceNgramCounts([row.text for row in train_rows])
    tuning_model = ReferenceNgramCounts([row.text for row in train_rows if row.part])

    estimates_by_bucket = defaultdict(list)
    for ngram in (
        ngram for row in train_rows if not row.part for ngram in trigrams(row.text)
    ):
        bucket, estimates = tuning_model.estimates(ngram, full_model.vocabulary)
        estimates_by_bucket[bucket].append(estimates)
        estimates_by_bucket[bucket[0]].append(estimates)
    priors = {
        order: reference_em(
            estimates_by_bucket[order], np.full(order + 1, 1 / (order + 1))
        )
        for order in (1, 2, 3)
    }
    weights = {
        (order, count_bits): reference_em(
            estimates_by_bucket[order, count_bits], priors[order]
        )
        for order in priors
        for count_bits in range(20)
    }

    actual = {
        (row.doc_id, row.n_tokens): row
        for row in score_documents(docs_df, held_out).collect()
    }
    assert len(actual) == len(set(rows))
    for row in rows:
        ngrams, train_tokens = trigrams(row.text), full_model.contexts[()]
        unigram_counts, result = [
            full_model.grams[ngram[2:]] for ngram in ngrams
        ], actual[row.doc_id, len(ngrams)]
        base_score = sum(
            math.log10(
                (count + 0.5) / (train_tokens + 0.5 * (full_model.vocabulary + 1))
            )
            for count in unigram_counts
        )
        mixtures = (
            full_model.estimates(ngram, full_model.vocabulary) for ngram in ngrams
        )
        score = sum(
            math.log10(weights[bucket] @ estimates) for bucket, estimates in mixtures
        )
        assert result.held_out == bool(row.unseen)
        assert (result.n_known, result.train_tokens) == (
            sum(map(bool, unigram_counts)),
            train_tokens,
        )
        assert result.base_score == pytest.approx(base_score, rel=1e-9)
        assert result.score == pytest.approx(score, rel=5e-3)


def test_expectation_maximisation_recovers_mixture_weights():
    estimates = np.array([[0.5, 0.9], [0.5, 0.1]])
    token_counts = 1e6 * estimates @ [0.25, 0.75]
    weights = maximise_likelihood(
        np.full((2, 2), 0.5), np.array([0, 0]), token_counts, estimates
    )
    assert weights == pytest.approx(np.array([[0.25, 0.75], [0.5, 0.5]]), abs=1e-3)


def test_model_beats_unigram_baseline_on_held_out_documents(spark, medium_tables):
    scores_df = language_model_scores(spark, medium_tables).filter("held_out")
    count, score, base_score = scores_df.agg(
        F.count("*"), F.sum("score"), F.sum("base_score")
    ).first()
    assert 150 < count < 250 and base_score < score < 0


def test_all_tokens_are_out_of_vocabulary_without_training_documents(spark):
    assert score_documents(
        make_dataframe(spark, [(1, "a b")]), held_out=True
    ).collect() == [(1, True, 3, 0, 0, 0.0, 0.0)]
    assert score_documents(make_dataframe(spark, [])).collect() == []
