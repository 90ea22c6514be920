"""Two-stage language identification: predict the language family, then the language within that family.

Both stages use one-vs-one voting among linear support vector machines (SVMs) on byte n-grams. Each
within-family SVM is trained on only its two languages, so it learns just what distinguishes them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from weekledger.llm.arrays import GOLDEN_RATIO_64, unpack
from weekledger.llm.corpus import select_id_and_text
from weekledger.llm.linear import (
    LinearModel,
    SparseRows,
    draw_sample,
    fit,
    sigmoid,
    squared_hinge_loss,
)
from weekledger.llm.text import iter_chunks
from weekledger.storage import materialize

UNDETERMINED = "und"

# Families of languages that are easily confused, by ISO 639-1 code.
FAMILIES = {
    "Baltic": ("lt", "lv"),
    "Celtic": ("br", "cy", "ga", "gd"),
    "Finnic": ("et", "fi"),
    "Germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "Indo-Aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "Malayic": ("id", "ms"),
    "Romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "Slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "Turkic": ("az", "kk", "ky", "tr", "uz"),
}

_HASH_BITS = 18
_NGRAM_BYTES = (2, 3)
_REGULARISATION = 1e-4
# Maps the SVM's target margin of 1 to a confidence of 98%.
_CONFIDENCE_SLOPE = 4
# Keep chunks small enough for their n-grams to fit in the CPU cache.
_CHUNK_BYTES = 1 << 17
# Lowercase ASCII letters and map all other ASCII characters to 0, the word boundary marker.
_CASE_FOLD_TABLE = bytes(
    code if code > 127 or chr(code).isalpha() else 0 for code in range(256)
).lower()


def ngram_features(texts: pa.Array) -> SparseRows:
    """Extract hashed byte n-gram features from each full text, including word boundaries."""
    data, offsets = unpack(texts, np.uint8)
    pad_width = max(_NGRAM_BYTES) - 1
    padded = (
        np.insert(data, np.repeat(offsets[:-1], pad_width), 0)
        .tobytes()
        .translate(_CASE_FOLD_TABLE)
    )
    windows = np.ndarray(len(padded), "<u4", padded + bytes(4), strides=(1,)).copy()
    row_indices = np.repeat(
        np.arange(len(texts), dtype=np.uint32), np.diff(offsets) + pad_width
    )
    rows, columns = [], []
    for width in _NGRAM_BYTES:
        ngrams = windows & np.uint32((1 << 8 * width) - 1)
        rows.append(row_indices[ngrams != 0])
        columns.append(
            (ngrams[ngrams != 0] | np.uint32(width << 24))
            * np.uint32(GOLDEN_RATIO_64 >> 32)
            >> np.uint32(32 - _HASH_BITS)
        )
    return SparseRows.of_occurrences(
        np.concatenate(rows), np.concatenate(columns), len(texts), _HASH_BITS
    )


@dataclass(frozen=True)
class OneVsOneClassifier:
    """One SVM per pair of ``classes``, keyed by class indices. A positive margin is a vote for the first class."""

    classes: list[str]
    machines: Mapping[tuple[int, int], LinearModel]

    @classmethod
    def train(
        cls, features: SparseRows, labels: np.ndarray, sample_weight: np.ndarray
    ) -> OneVsOneClassifier:
        """Train on the rows with a positive sample weight."""
        classes = sorted(set(labels[sample_weight > 0]))
        models = {}
        for (i, pos_label), (j, neg_label) in combinations(enumerate(classes), 2):
            mask = ((labels == pos_label) | (labels == neg_label)) & (sample_weight > 0)
            examples = (
                features.take(mask),
                labels[mask] == pos_label,
                sample_weight[mask],
            )
            models[i, j] = fit(
                *examples, np.ones(1 << _HASH_BITS), squared_hinge_loss, _REGULARISATION
            )
        return cls(classes, models)

    def vote(self, features: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's predicted class and its lowest pairwise confidence, which also breaks ties."""
        votes = np.zeros((len(self.classes), len(features.offsets) - 1))
        confidence = np.ones_like(votes)
        for (i, j), model in self.machines.items():
            pos_prob = sigmoid(_CONFIDENCE_SLOPE * model.margins(features))
            for class_index, prob in ((i, pos_prob), (j, 1 - pos_prob)):
                votes[class_index] += prob > 0.5
                np.minimum(confidence[class_index], prob, out=confidence[class_index])
        predicted = (2 * votes + confidence).argmax(axis=0)
        return (
            np.array(self.classes, object)[predicted],
            confidence[predicted, np.arange(len(predicted))],
        )


@dataclass(frozen=True)
class LanguageIdentifier:
    """A family classifier (``between``) and one language classifier per family (``within``, empty if untrained)."""

    between: OneVsOneClassifier
    within: Mapping[str, OneVsOneClassifier]

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's predicted language and score, the product of the two stages' confidences."""
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.within:
            features = ngram_features(texts)
            has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            families, confidence = self.between.vote(features)
            for family, classifier in self.within.items():
                mask = has_letter & (families == family)
                languages[mask], scores[mask] = classifier.vote(features.take(mask))
            scores *= confidence
        return languages, scores


def train_identifier(
    docs: DataFrame,
    sample_size: int = 4000,
    families: Mapping[str, Iterable[str]] = FAMILIES,
) -> LanguageIdentifier:
    """Train on the ``text`` and ``lang`` of at most ``sample_size`` documents, sampled evenly across languages.

    A language not listed in ``families`` is treated as its own family. Rows with no id, no language
    or no letters are excluded from training, and duplicate rows count once.
    """
    labelled = select_id_and_text(
        docs, docs["lang"].cast("string").alias("lang")
    ).filter(F.col("lang") != UNDETERMINED)
    labelled = labelled.filter(F.col("text").rlike(r"\p{L}"))
    labels = materialize(labelled.select("doc_id", "lang"))
    sample = draw_sample(labelled, labels, ngram_features, sample_size)
    language_to_family = {
        language: family
        for family, languages in families.items()
        for language in languages
    }
    languages = np.array(sample.labels["lang"].to_pylist(), object)
    family_labels = np.array(
        [language_to_family.get(language, language) for language in languages], object
    )
    family_classifier = OneVsOneClassifier.train(
        sample.features, family_labels, sample.importance
    )
    language_classifiers = {
        family: OneVsOneClassifier.train(
            sample.features, languages, sample.importance * (family_labels == family)
        )
        for family in family_classifier.classes
    }
    return LanguageIdentifier(family_classifier, language_classifiers)


def _with_predictions(df: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Replace the ``text`` column with ``lang_pred`` and ``score``."""

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, _CHUNK_BYTES):
            languages, scores = identifier.predict(chunk["text"])
            predicted = chunk.drop_columns("text").append_column(
                "lang_pred", pa.array(languages, pa.string())
            )
            yield predicted.append_column("score", pa.array(scores))

    prediction_fields = [
        StructField("lang_pred", StringType()),
        StructField("score", DoubleType()),
    ]
    return df.mapInArrow(
        predict, StructType([*df.drop("text").schema.fields, *prediction_fields])
    )


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and a ``score`` from 0 to 1 for each row, based only on its full text.

    A text that is null or has no letters gets ``und`` and 0, as does every text if the identifier is
    untrained. Exact ties go to the label that sorts first. Duplicate rows and rows with a null id
    are treated like any other, other columns are ignored, and empty input returns no rows.
    """
    return _with_predictions(select_id_and_text(docs), identifier)


def filter_by_language_score(
    docs: DataFrame, identifier: LanguageIdentifier, min_score: float = 0.4
) -> DataFrame:
    """Keep the rows scoring at least ``min_score``, with all columns and ``lang`` set to the predicted language.

    The default rejects predictions that are close to chance in both stages. An untrained identifier
    rejects only texts with no letters, and leaves ``lang`` unchanged.
    """
    if not identifier.within:
        return docs.filter(docs["text"].rlike(r"\p{L}"))
    predicted = _with_predictions(
        select_id_and_text(docs, F.struct("*").alias("document")), identifier
    )
    accepted = predicted.filter(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    )
    return accepted.select(
        F.col("document").withField("lang", F.col("lang_pred")).alias("kept")
    ).select("kept.*")
