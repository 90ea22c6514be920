"""Score texts with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability interpolates a uniform estimate and the maximum-likelihood estimates of every order.
The mixture weights depend on the token's bucket: the length of the longest context seen in training, and
the log2 of its count. They are fitted by expectation-maximisation (EM) on a validation fold of the
training documents, whose own counts are subtracted during the fit.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekledger.llm.arrays import GOLDEN_RATIO_64, segment_sums
from weekledger.llm.blocks import Blocks, add_up
from weekledger.llm.corpus import select_id_and_text
from weekledger.llm.scratch import store, workspace
from weekledger.llm.text import Words, ngram_hashes

MAX_ORDER = 6
_HELD_OUT, _COUNTED, _DELETED = range(3)
_END_TOKEN_HASH = np.uint64(GOLDEN_RATIO_64)
_LOG2_BUCKETS = 64
_EM_STEPS = 50
_PRIOR_TOKENS = 20
_SCORES_SCHEMA = (
    "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint,"
    " base_score double, score double"
)


class CorpusStats(NamedTuple):
    """Size statistics for a training corpus. ``vocabulary`` is the number of distinct tokens."""

    documents: int
    tokens: int
    vocabulary: int


def _ngram_keys(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the key of the n-gram ending at each token, per order, and the text offsets. Only unigram keys are odd."""
    words = Words(texts)
    tokens = np.insert(words.hashes(), words.offsets[1:], _END_TOKEN_HASH)
    offsets = words.offsets + np.arange(len(words.offsets))
    keys = np.stack(
        [
            ngram_hashes(tokens, offsets, width, ending=True)
            for width in range(1, order + 1)
        ]
    )
    keys &= ~np.uint64(1)
    keys[0] |= np.uint64(1)
    return keys, offsets


def _is_training(rows: pa.RecordBatch) -> bool:
    return rows["kind"][0].as_py() != _HELD_OUT


def _count_ngrams(order: int, rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = np.unique(_ngram_keys(rows["text"], order)[0], return_counts=True)
    return keys, counts * _is_training(rows)


def _compute_shard_stats(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    end_key = _ngram_keys(pa.array([""]), 1)[0].item()
    unigram_mask = (keys & np.uint64(1) == 1) & (counts[:, 0] > 0)
    return np.array(
        CorpusStats(
            counts[keys == end_key].sum(),
            counts[unigram_mask].sum(),
            unigram_mask.sum(),
        )
    )


def _collect_corpus_stats(replies: DataFrame) -> CorpusStats:
    sums = replies.agg(
        *(F.sum(F.col("census")[i]) for i in range(len(CorpusStats._fields)))
    ).first()
    return CorpusStats(*(total or 0 for total in sums))


def _counts_by_token(
    texts: pa.Array, order: int, other_counts: np.ndarray, own: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's n-gram count per order, and the text offsets. This block is counted only if ``own``."""
    keys, offsets = _ngram_keys(texts, order)
    _, inverse, local_counts = np.unique(keys, return_inverse=True, return_counts=True)
    return (other_counts + local_counts * own)[inverse].reshape(keys.shape), offsets


def estimates_and_buckets(
    counts: np.ndarray, offsets: np.ndarray, totals: CorpusStats
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each token's probability estimates (uniform first) and bucket from its n-gram counts.

    Every word is followed by a token, so a context's count equals that of the n-gram one position earlier.
    """
    context_counts = np.full(counts.shape, totals.tokens)
    context_counts[1:, 1:] = counts[:-1, :-1]
    context_counts[1:, offsets[:-1]] = totals.documents
    n_seen_contexts = (context_counts > 0).sum(axis=0)
    np.maximum(context_counts, 1, out=context_counts)
    estimates = np.full(
        (len(counts) + 1, len(n_seen_contexts)), 1 / (totals.vocabulary + 1)
    )
    np.divide(counts, context_counts, out=estimates[1:])
    longest_context_counts = context_counts[
        n_seen_contexts - 1, np.arange(len(n_seen_contexts))
    ]
    return estimates, n_seen_contexts * _LOG2_BUCKETS + np.log2(
        longest_context_counts
    ).astype(np.int64)


def _aggregate_held_out_tokens(
    order: int,
    kept: CorpusStats,
    rows: pa.RecordBatch,
    every: np.ndarray,
    deleted: np.ndarray,
) -> pa.Table:
    """Aggregate tokens into cells by bucket and log2-binned estimates. The cell count is bounded for any corpus."""
    counts, offsets = _counts_by_token(rows["text"], order, every - deleted, own=False)
    estimates, buckets = estimates_and_buckets(counts, offsets, kept)
    cells = buckets
    for estimate in estimates[1:]:
        cells = cells * _LOG2_BUCKETS + np.where(
            estimate > 0, 2 - np.frexp(estimate)[1], 0
        )
    cells, inverse = np.unique(cells, return_inverse=True)
    sums = {
        f"sum_{i}": np.bincount(inverse, estimate)
        for i, estimate in enumerate(estimates)
    }
    return pa.table({"cell": cells, "tokens": np.bincount(inverse), **sums})


def maximise_likelihood(
    prior: np.ndarray, groups: np.ndarray, n_tokens: np.ndarray, estimates: np.ndarray
) -> np.ndarray:
    """Fit one row of mixture weights per group using EM. Groups with few tokens stay close to their prior."""
    weights = prior
    for _ in range(_EM_STEPS):
        responsibilities = weights[groups] * estimates
        responsibilities *= (n_tokens / responsibilities.sum(axis=1))[:, None]
        expected_counts = np.column_stack(
            [np.bincount(groups, column, len(prior)) for column in responsibilities.T]
        )
        weights = expected_counts + _PRIOR_TOKENS * prior
        weights /= weights.sum(axis=1, keepdims=True)
    return weights


def _fit_mixture_weights(
    deleted: Blocks, counts: DataFrame, totals: CorpusStats, order: int
) -> np.ndarray:
    fold_counts = deleted.exchange(
        partial(_count_ngrams, order), add_up, _compute_shard_stats
    )
    fold_stats = _collect_corpus_stats(fold_counts)
    train_stats = CorpusStats(
        totals.documents - fold_stats.documents,
        totals.tokens - fold_stats.tokens,
        totals.vocabulary,
    )
    sum_columns = [f"sum_{i}" for i in range(order + 1)]
    schema = ", ".join(
        ["cell bigint, tokens bigint", *(f"{name} double" for name in sum_columns)]
    )
    cells = deleted.revisit(
        partial(_aggregate_held_out_tokens, order, train_stats),
        schema,
        counts,
        fold_counts,
    )
    aggregated = store(
        cells.groupBy("cell").agg(
            *(F.sum(name).alias(name) for name in ("tokens", *sum_columns))
        )
    )

    cell_ids, n_tokens, *estimate_sums = (
        column.to_numpy() for column in aggregated.toArrow().sort_by("cell").columns
    )
    buckets = cell_ids // _LOG2_BUCKETS**order
    estimates = np.column_stack(estimate_sums) / n_tokens[:, None]
    # An order with an unseen context has no estimate, so its weight stays zero.
    uniform_prior = np.tri(order + 1) / np.arange(1, order + 2)[:, None]
    by_context_length = maximise_likelihood(
        uniform_prior, buckets // _LOG2_BUCKETS, n_tokens, estimates
    )
    return maximise_likelihood(
        np.repeat(by_context_length, _LOG2_BUCKETS, axis=0),
        buckets,
        n_tokens,
        estimates,
    )


def _score_block(
    weights: np.ndarray, totals: CorpusStats, rows: pa.RecordBatch, replies: np.ndarray
) -> pa.Table:
    counts, offsets = _counts_by_token(
        rows["text"], weights.shape[1] - 1, replies, own=_is_training(rows)
    )
    estimates, buckets = estimates_and_buckets(counts, offsets, totals)
    interpolated = sum(
        weight[buckets] * estimate for weight, estimate in zip(weights.T, estimates)
    )
    baseline = (counts[0] + 0.5) / (totals.tokens + 0.5 * (totals.vocabulary + 1))
    return pa.table(
        {
            "doc_id": rows["doc_id"],
            "held_out": rows["kind"].to_numpy() == _HELD_OUT,
            "n_tokens": np.diff(offsets),
            "n_known": segment_sums(counts[0] > 0, offsets),
            "train_tokens": np.full(len(rows), totals.tokens),
            "base_score": segment_sums(np.log10(baseline), offsets),
            "score": segment_sums(np.log10(interpolated), offsets),
        }
    )


def score_documents(
    docs: DataFrame, held_out: Column | bool = False, order: int = 3, n_folds: int = 10
) -> DataFrame:
    """Train a model on all documents that are not ``held_out``, and score every document with it.

    Text is split on ASCII whitespace with A-Z lowercased, and one end token is appended.
    All n-grams are counted by 63-bit hash without pruning, and the counts are never collected to the driver.
    One of ``n_folds`` folds of the training documents is excluded to fit the mixture weights, then included
    in the final model. All out-of-vocabulary words are treated as a single unknown token.

    Returns each row's ``n_tokens``, ``n_known`` (seen in training), ``train_tokens``, and two log10
    probabilities: the model's ``score``, and ``base_score`` from a unigram model with add-0.5 smoothing.
    A null or empty text is just the end token, and long texts are not truncated. Duplicate rows count
    each time, a null ``held_out`` is treated as false, and other columns are ignored. With no training
    documents, all scores are 0.
    """
    if not 1 <= order <= MAX_ORDER or n_folds < 2:
        raise ValueError(
            f"the order must be from 1 to {MAX_ORDER}, and there must be at least two parts"
        )
    docs = select_id_and_text(docs, F.lit(held_out).alias("held_out"))
    is_validation = F.pmod(F.xxhash64("doc_id"), F.lit(n_folds)) == 0
    kind = (
        F.when(F.col("held_out"), _HELD_OUT)
        .when(is_validation, _DELETED)
        .otherwise(_COUNTED)
    )
    with workspace(docs.sparkSession) as persist_result:
        blocks = Blocks.of(docs, kind)
        counts = blocks.exchange(
            partial(_count_ngrams, order), add_up, _compute_shard_stats, turns=order
        )
        totals = _collect_corpus_stats(counts)
        weights = _fit_mixture_weights(blocks.only(_DELETED), counts, totals, order)
        return persist_result(
            blocks.revisit(
                partial(_score_block, weights, totals), _SCORES_SCHEMA, counts
            )
        )
