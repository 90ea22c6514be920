"""Predict toxicity categories with a classifier chain (Read et al., 2009).

Each category has a logistic regression over hashed words, their stems, and the probabilities of the
preceding categories. During training those probabilities are predicted out of fold, so a later model
weights an earlier one according to its accuracy on held-out texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekledger.llm.arrays import mix64, segment_ids
from weekledger.llm.corpus import select_id_and_text
from weekledger.llm.hashing import string_hashes
from weekledger.llm.linear import (
    LinearModel,
    Sample,
    SparseRows,
    draw_sample,
    fit,
    logistic_loss,
    sigmoid,
)
from weekledger.llm.text import NOT_ALPHANUMERIC, Words, iter_chunks
from weekledger.storage import materialize

_HASH_BITS = 22
_STEM_LENGTH = 5
_TOP_WORD_COUNT = 8192
# The log-likelihood ratio at which a word's weight is shrunk by half, to discount chance associations.
_SHRINKAGE_COUNT = 10
_REGULARIZATION = 3e-7


def word_features(texts: pa.Array) -> SparseRows:
    """Extract hashed word and stem features from each full text, ignoring punctuation and ASCII case.

    A stem is a fixed-length word prefix. It lets the model generalize to unseen forms of an insult.
    """
    words = Words(texts, NOT_ALPHANUMERIC)
    vocabulary = words.vocabulary.to_numpy(zero_copy_only=False)
    stems = pa.array(
        [word.decode(errors="replace")[:_STEM_LENGTH] for word in vocabulary],
        pa.string(),
    )
    has_stem = (pc.utf8_length(stems).to_numpy() == _STEM_LENGTH)[words.codes]
    hashes = np.append(
        words.hashes(),
        mix64(string_hashes(stems.view(pa.binary())))[words.codes[has_stem]],
    )
    row_indices = segment_ids(words.offsets)
    row_indices = np.append(row_indices, row_indices[has_stem])
    return SparseRows.of_occurrences(
        row_indices, hashes >> np.uint64(64 - _HASH_BITS), len(texts), _HASH_BITS
    )


def _compute_log_count_ratios(
    features: SparseRows, is_positive: np.ndarray
) -> np.ndarray:
    """Compute each word's log-count ratio between positive and negative texts; 0 for all but the most discriminative.

    Scaling by it lets a few rare insults outweigh a long text of harmless words (Wang and Manning, 2012).
    """
    in_positive = np.repeat(is_positive, np.diff(features.offsets))
    words, counts = np.unique_counts(features.columns)
    pos_counts = np.bincount(
        words.searchsorted(np.sort(features.columns[in_positive])), minlength=len(words)
    )
    prior = (in_positive.sum() + 1) / (len(in_positive) + 2)
    pos_rate = (pos_counts + 2 * prior) / (counts + 2)
    llr = pos_counts * np.log(pos_rate / prior) + (counts - pos_counts) * np.log(
        (1 - pos_rate) / (1 - prior)
    )
    shrinkage = llr**2 / (llr**2 + _SHRINKAGE_COUNT**2)
    top_indices = np.argsort(-llr, kind="stable")[:_TOP_WORD_COUNT]
    scale = np.zeros(1 << _HASH_BITS, np.float32)
    scale[words[top_indices]] = (
        shrinkage * np.abs(np.log(pos_rate / (1 - pos_rate) * (1 - prior) / prior))
    )[top_indices]
    return scale


def _fit_category_model(
    sample: Sample,
    train_mask: np.ndarray,
    is_positive: np.ndarray,
    previous_probs: Sequence[np.ndarray],
) -> LinearModel:
    features = sample.features.take(train_mask)
    is_positive = is_positive[train_mask]
    scale = _compute_log_count_ratios(features, is_positive)
    dense = [probs[train_mask] for probs in previous_probs]
    return fit(
        features,
        is_positive,
        sample.importance[train_mask],
        scale,
        logistic_loss,
        _REGULARIZATION,
        dense,
    )


@dataclass(frozen=True)
class ClassifierChain:
    """One model per category, in prediction order."""

    links: Mapping[str, LinearModel]

    def predict(self, texts: pa.Array) -> list[np.ndarray]:
        """Return one array of probabilities per category. Texts without words score 0."""
        features, probabilities = word_features(texts), []
        for model in self.links.values():
            probabilities.append(
                sigmoid(model.margins(features, probabilities))
                * (np.diff(features.offsets) > 0)
            )
        return probabilities


def train_classifier_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    sample_size: int = 12_000,
    num_folds: int = 3,
) -> ClassifierChain:
    """Train a model for each of the ``categories`` (0/1 columns of ``labels``), in the given order.

    At most ``sample_size`` documents are used. Rare label combinations are sampled first and
    reweighted to their true frequency. A null label excludes the row for that category only. For
    duplicate ids, the maximum label and the lexicographically greatest text are used. A category
    with no labels is predicted with a constant probability of 0.5.
    """
    if num_folds < 2 or not categories:
        raise ValueError("a chain needs a category and at least two folds")
    label_aggs = [
        F.max(labels[category].cast("int")).alias(f"label_{index}")
        for index, category in enumerate(categories)
    ]
    doc_labels = materialize(
        labels.groupBy(labels["doc_id"].cast("bigint").alias("doc_id")).agg(*label_aggs)
    )
    sample = draw_sample(
        select_id_and_text(docs),
        doc_labels.dropna("all", subset=doc_labels.columns[1:]),
        word_features,
        sample_size,
    )

    fold_ids = mix64(sample.labels["doc_id"].to_numpy().view(np.uint64)) % np.uint64(
        num_folds
    )
    models, previous_probs = {}, []
    for category, label in zip(categories, sample.labels.columns[1:]):
        is_labeled = label.is_valid().to_numpy()
        is_positive = label.fill_null(0).to_numpy() > 0
        models[category] = _fit_category_model(
            sample, is_labeled, is_positive, previous_probs
        )
        if len(models) < len(categories):
            margins = np.zeros(len(label))
            for fold in range(num_folds):
                model = _fit_category_model(
                    sample, is_labeled & (fold_ids != fold), is_positive, previous_probs
                )
                np.copyto(
                    margins,
                    model.margins(sample.features, previous_probs),
                    where=fold_ids == fold,
                )
            previous_probs.append(sigmoid(margins))
    return ClassifierChain(models)


def classify_documents(docs: DataFrame, chain: ClassifierChain) -> DataFrame:
    """Score each row's full text, returning ``doc_id`` and one ``<category>_probability`` per category.

    Null texts and texts without words score 0 in every category. Identical texts get identical scores,
    whether their ids are distinct, duplicated or null. Other columns are ignored, and empty input
    produces no rows.
    """
    output_columns = [f"{category}_probability" for category in chain.links]

    def classify_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            yield pa.record_batch(
                [chunk["doc_id"], *chain.predict(chunk["text"])],
                ["doc_id", *output_columns],
            )

    return select_id_and_text(docs).mapInArrow(
        classify_partition,
        ", ".join(["doc_id bigint", *(f"`{name}` double" for name in output_columns)]),
    )
