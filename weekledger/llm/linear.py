"""Linear text classifiers: Spark draws and featurises a bounded sample, and NumPy fits the weights."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekledger.llm.arrays import lengths_to_offsets, pack, segment_sums, unpack
from weekledger.llm.text import iter_chunks
from weekledger.operators.joins import lookup_join
from weekledger.storage import materialize

# Maps margins to the element-wise loss and its derivative.
LossFn = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]

_MAX_ITERATIONS = 60
_LBFGS_HISTORY_SIZE = 8
_TOLERANCE = 1e-3


@dataclass(frozen=True)
class SparseRows:
    """A matrix in compressed sparse row (CSR) format."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of_occurrences(
        cls, rows: np.ndarray, columns: np.ndarray, n_rows: int, bits: int
    ) -> SparseRows:
        """Build L2-normalised rows. Each value is the square root of its column's relative frequency in the row."""
        key_dtype = np.uint32 if n_rows << bits < 1 << 32 else np.uint64
        keys, counts = np.unique_counts(
            rows.astype(key_dtype) << bits | columns.astype(key_dtype)
        )
        offsets = keys.searchsorted(np.arange(n_rows + 1, dtype=key_dtype) << bits)
        frequencies = counts / np.repeat(
            segment_sums(counts, offsets), np.diff(offsets)
        )
        return cls(
            offsets,
            (keys & (1 << bits) - 1).astype(np.int32),
            np.sqrt(frequencies, dtype=np.float32),
        )

    def take(self, mask: np.ndarray) -> SparseRows:
        """Return the rows where ``mask`` is true."""
        lengths = np.diff(self.offsets)[mask]
        value_mask = np.repeat(mask, np.diff(self.offsets))
        return SparseRows(
            lengths_to_offsets(lengths),
            self.columns[value_mask],
            self.values[value_mask],
        )

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector of column weights."""
        return segment_sums(
            weights.astype(np.float32, copy=False).take(self.columns) * self.values,
            self.offsets,
        )

    def transposed_dot(self, weights: np.ndarray, n_columns: int) -> np.ndarray:
        """Multiply the transposed matrix by a vector of row weights."""
        return np.bincount(
            self.columns,
            np.repeat(weights, np.diff(self.offsets)) * self.values,
            n_columns,
        )


@dataclass(frozen=True)
class LinearModel:
    """A linear model with sparse feature weights, a few dense feature weights and a bias."""

    weights: np.ndarray
    dense_weights: np.ndarray
    bias: float

    def margins(
        self, features: SparseRows, dense: Sequence[np.ndarray] = ()
    ) -> np.ndarray:
        """Return each row's margin. A positive margin predicts the positive class."""
        return (
            features.dot(self.weights)
            + sum(map(np.multiply, self.dense_weights, dense))
            + self.bias
        )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def logistic_loss(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the logistic loss and its derivative."""
    return np.logaddexp(0, -margins), -sigmoid(-margins)


def squared_hinge_loss(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the squared hinge loss (a smooth SVM loss) and its derivative."""
    hinge = np.maximum(1 - margins, 0)
    return hinge**2, -2 * hinge


def _minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Run L-BFGS with backtracking line search on a strongly convex objective that returns its value and gradient."""
    value, gradient = objective(params)
    history: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(_MAX_ITERATIONS):
        step, alphas = -gradient, []
        for param_delta, grad_delta in reversed(history):
            alphas.append(param_delta @ step / (param_delta @ grad_delta))
            step -= alphas[-1] * grad_delta
        if history:
            step *= history[-1][0] @ history[-1][1] / (history[-1][1] @ history[-1][1])
        for param_delta, grad_delta in history:
            step += (
                alphas.pop() - grad_delta @ step / (param_delta @ grad_delta)
            ) * param_delta
        while (trial := objective(params + step))[0] > value + 1e-4 * (
            gradient @ step
        ) and step @ step > 1e-18:
            step /= 2
        if trial[0] >= value:
            break
        converged = len(history) == _LBFGS_HISTORY_SIZE and trial[0] > value * (
            1 - _TOLERANCE
        )
        history = [*history, (step, trial[1] - gradient)][-_LBFGS_HISTORY_SIZE:]
        params, (value, gradient) = params + step, trial
        if converged or step @ history[-1][1] <= 0:
            break
    return params


def fit(
    features: SparseRows,
    is_positive: np.ndarray,
    sample_weight: np.ndarray,
    scale: np.ndarray,
    loss: LossFn,
    l2_penalty: float,
    dense: Sequence[np.ndarray] = (),
) -> LinearModel:
    """Minimise the mean loss, weighted by ``sample_weight``, plus ``l2_penalty`` / 2 times the squared weights.

    Sparse columns are multiplied by ``scale`` during fitting; a scale of 0 excludes the column.
    """
    active = np.flatnonzero(scale * np.bincount(features.columns, minlength=len(scale)))
    column_map = np.full(len(scale), -1, np.int32)
    column_map[active] = np.arange(len(active))
    columns = column_map[features.columns]
    mask = columns >= 0
    compact = SparseRows(
        lengths_to_offsets(segment_sums(mask, features.offsets)),
        columns[mask],
        features.values[mask],
    )
    signs = np.where(is_positive, 1.0, -1.0)
    row_weights = sample_weight / sample_weight.sum()
    active_scale = scale[active]

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        model = LinearModel(
            params[: len(active)] * active_scale, params[len(active) : -1], params[-1]
        )
        losses, derivatives = loss(signs * model.margins(compact, dense))
        row_grads = derivatives * signs * row_weights
        gradient = np.r_[
            compact.transposed_dot(row_grads, len(active)) * active_scale,
            [row_grads @ x for x in dense],
            row_grads.sum(),
        ]
        return (
            losses @ row_weights + l2_penalty / 2 * (params @ params),
            gradient + l2_penalty * params,
        )

    best_params = _minimise(objective, np.zeros(len(active) + len(dense) + 1))
    weights = np.zeros(len(scale), np.float32)
    weights[active] = best_params[: len(active)] * active_scale
    return LinearModel(weights, best_params[len(active) : -1], best_params[-1])


@dataclass(frozen=True)
class Sample:
    """Labelled rows sorted by ``doc_id``. ``importance`` is the sample weight: how many rows each one represents."""

    labels: pa.Table
    features: SparseRows
    importance: np.ndarray


def draw_sample(
    docs: DataFrame,
    labels: DataFrame,
    featurise: Callable[[pa.Array], SparseRows],
    size: int,
) -> Sample:
    """Draw a stratified sample of at most ``size`` documents, roughly balanced across label combinations.

    ``labels`` contains ``doc_id`` and the label columns, and is joined to ``docs`` on their common
    columns. Sampling uses a hash of the id, so it does not depend on partitioning.
    """
    label_cols = [column for column in labels.columns if column != "doc_id"]
    labels = labels.filter("doc_id IS NOT NULL").withColumn(
        "stratum", F.xxhash64(F.to_json(F.struct(*label_cols)))
    )
    strata = materialize(
        labels.groupBy("stratum").agg(F.count("*").alias("population"))
    )
    priority = F.expr("pmod(xxhash64(doc_id), 1000000007) * double(population)")
    sampled = materialize(
        lookup_join(labels, strata, "stratum")
        .orderBy(priority, "doc_id", "stratum")
        .limit(size)
    )
    matched = docs.join(
        F.broadcast(sampled.distinct()),
        [column for column in docs.columns if column in sampled.columns],
    )
    texts = matched.groupBy(*sampled.columns).agg(F.max("text").alias("text"))

    def extract_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            rows = featurise(chunk["text"])
            featurised = chunk.drop_columns("text").append_column(
                "columns", pack(rows.columns, rows.offsets)
            )
            yield featurised.append_column("values", pack(rows.values, rows.offsets))

    table = texts.mapInArrow(
        extract_features, f"{sampled.schema.toDDL()}, columns binary, values binary"
    ).toArrow()
    table = table.sort_by([("doc_id", "ascending"), ("stratum", "ascending")])
    columns, offsets = unpack(table["columns"], np.int32)
    _, stratum, n_sampled = np.unique(
        table["stratum"].to_numpy(), return_inverse=True, return_counts=True
    )
    features = SparseRows(offsets, columns, unpack(table["values"], np.float32)[0])
    return Sample(
        table.select(["doc_id", *label_cols]),
        features,
        table["population"].to_numpy() / n_sampled[stratum],
    )
