"""Document scoring with a factorisation machine (Rendle, "Factorization Machines", 2010).

Each document is encoded as a sparse vector of hashed words, structural statistics and hashed
metadata. Each feature has a weight and a small vector of latent factors, and the interaction of two
features is the dot product of their factor vectors. The sum of all pairwise interactions takes time
linear in the number of features, since for each factor

    sum over i < j of (v_i x_i)(v_j x_j)  =  ((sum of v_i x_i)^2 - sum of (v_i x_i)^2) / 2.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, lit, pmod, struct, xxhash64

from dimweave.functions.columns import quoted
from dimweave.llm.expressions import sanitize_text, text_digest
from dimweave.llm.workers import map_rows
from dimweave.runtime import ScratchSpace

Features = tuple[np.ndarray, np.ndarray]

# Byte classes whose relative frequencies in a text are used as features.
_BYTE_CLASSES = [
    list(chars.encode())
    for chars in (
        string.ascii_uppercase,
        string.digits,
        ".,;:",
        "!?",
        "#*$%&|<>=_~^{}[]\\",
        "\n",
    )
]
_NUM_STATISTICS = len(_BYTE_CLASSES) + 6
# Statistics are in [0, 1] and the word vector has unit L2 norm. Scaling lets the statistics dominate.
_STATISTICS_SCALE = 3.0
_METADATA_BUCKETS = 256


@dataclass(frozen=True)
class FeatureSpace:
    """Feature vector layout: a bias term, text statistics, ``metadata`` columns and hashed words.

    Numeric metadata is bucketed by order of magnitude; other metadata is hashed by value.
    """

    metadata: tuple[str, ...] = ()
    word_buckets: int = 1 << 15

    @property
    def size(self) -> int:
        """The number of features."""
        return (
            1
            + _NUM_STATISTICS
            + _METADATA_BUCKETS * len(self.metadata)
            + self.word_buckets
        )

    def columns(self) -> list[Column]:
        """Return the input columns for :meth:`features`."""
        return [sanitize_text().cast("binary"), *map(col, quoted(self.metadata))]

    def features(self, text: bytes, *metadata: object) -> Features:
        """Return a document's sparse feature vector as unique indices and their values."""
        word_counts = Counter(text.lower().split())
        hashes = (
            np.fromiter(map(crc32, word_counts), np.int64, len(word_counts))
            % self.word_buckets
        )
        buckets, inverse_indices = np.unique(hashes, return_inverse=True)
        term_frequencies = np.bincount(
            inverse_indices, list(word_counts.values())
        ) / max(word_counts.total(), 1)
        metadata_indices = [
            1 + _NUM_STATISTICS + _METADATA_BUCKETS * i + _metadata_bucket(value)
            for i, value in enumerate(metadata)
        ]
        non_word_values = [
            1.0,
            *(_STATISTICS_SCALE * _statistics(text, word_counts)),
            *[1.0] * len(metadata_indices),
        ]
        indices = [
            [*range(1 + _NUM_STATISTICS), *metadata_indices],
            self.size - self.word_buckets + buckets,
        ]
        values = np.concatenate(
            [non_word_values, np.sqrt(term_frequencies)], dtype=np.float32
        )
        return np.concatenate(indices, dtype=np.int32), values


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training a factorisation machine.

    At most ``max_rows`` labelled documents are sampled by id hash and partitioned into groups of
    about ``rows_per_task``. In each of the ``rounds``, every group trains a copy of the model with
    AdaGrad for ``epochs`` epochs, and the resulting parameters are averaged.
    """

    max_rows: int = 20_000
    rows_per_task: int = 2_500
    factors: int = 8
    rounds: int = 3
    epochs: int = 3
    learning_rate: float = 0.1
    regularisation: float = 1e-4
    seed: int = 0


@dataclass(frozen=True)
class FactorisationMachine:
    """Binary classifier. ``parameters`` has one row per feature: its weight, then its factors."""

    space: FeatureSpace
    parameters: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        space: FeatureSpace = FeatureSpace(),
        config: TrainingConfig = TrainingConfig(),
    ) -> FactorisationMachine:
        """Train a model from ``labels``, which has ``doc_id`` and a ``label`` of 0 or 1.

        Rows with a null id or label are skipped. Duplicate ids use their mean label and a single
        text. With no training examples, every score is 0.5. Results do not depend on partitioning.
        """
        with ScratchSpace(docs.sparkSession) as scratch:
            examples = scratch.store(
                _build_training_examples(docs, labels, space, config)
            )
            num_groups = math.ceil(examples.count() / config.rows_per_task)
            parameters = np.zeros((space.size, 1 + config.factors), np.float32)
            if not num_groups:
                return cls(space, parameters)
            rng = np.random.default_rng(config.seed)
            parameters[:, 1:] = rng.normal(0, 0.01, (space.size, config.factors))
            grouped_examples = examples.withColumn(
                "group", pmod(F.hash("doc_id"), lit(num_groups))
            )
            for _ in range(config.rounds):
                parameters = _run_averaging_round(grouped_examples, parameters, config)
            return cls(space, parameters)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` column with the predicted probability of label 1, without a shuffle.

        Null text is scored as empty text, and null metadata is treated as its own category. Long
        texts are not truncated, duplicate rows get identical scores, and empty input gives empty
        output. An existing ``score`` column is overwritten.
        """
        space = self.space
        broadcast_parameters = docs.sparkSession.sparkContext.broadcast(self.parameters)

        def predict_probability(*inputs: object) -> float:
            indices, values = space.features(*inputs)
            return _sigmoid(compute_margin(broadcast_parameters.value[indices], values))

        return docs.withColumn(
            "score", map_rows(predict_probability, "double", *space.columns())
        )


def compute_margin(parameters: np.ndarray, values: np.ndarray) -> float:
    """Return the log odds for feature ``values`` and their corresponding rows of ``parameters``."""
    terms = parameters * values[:, None]
    sums = terms.sum(axis=0, dtype=np.float64)
    return float(sums[0] + (sums[1:] @ sums[1:] - np.square(terms[:, 1:]).sum()) / 2)


def _sigmoid(log_odds: float) -> float:
    return (1 + math.tanh(log_odds / 2)) / 2


def _statistics(text: bytes, word_counts: Counter) -> np.ndarray:
    """Compute text statistics in [0, 1]. A square-root transform helps separate small ratios."""
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    lines = [line for line in text.split(b"\n") if line.strip()]
    n_words = max(word_counts.total(), 1)
    ratios = [
        *(
            byte_counts[byte_class].sum() / max(len(text), 1)
            for byte_class in _BYTE_CLASSES
        ),
        (max(word_counts.values(), default=1) - 1) / n_words,
        (len(lines) - len(set(lines))) / max(len(lines), 1),
    ]
    repeat_ratio = 1 - len(word_counts) / n_words
    length_features = [math.log2(n_words) / 20, len(text) / n_words / 30]
    return np.array(
        [
            *np.sqrt(ratios),
            repeat_ratio,
            repeat_ratio**4,
            *np.minimum(length_features, 1),
        ]
    )


def _metadata_bucket(value: object) -> int:
    if isinstance(value, (int, float)):
        value = math.frexp(value)[1]
    return crc32(str(value).encode()) % _METADATA_BUCKETS


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, space: FeatureSpace, config: TrainingConfig
) -> DataFrame:
    """Return ``(doc_id, label, indices, values)`` for at most ``max_rows`` documents."""
    sampled_labels = (
        labels.dropna(subset=["doc_id", "label"])
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(config.max_rows)
    )
    input_cols = [
        column.alias(f"input_{i}") for i, column in enumerate(space.columns())
    ]
    documents = docs.select(
        "doc_id", struct(text_digest(), *input_cols).alias("document")
    )
    labelled_docs = (
        documents.join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("document").alias("document"))
    )
    feature_args = [col(f"document.input_{i}") for i in range(len(input_cols))]
    features = map_rows(
        space.features, "indices array<int>, values array<float>", *feature_args
    )
    return labelled_docs.select("doc_id", "label", features.alias("x")).select(
        "doc_id", "label", "x.*"
    )


def _run_averaging_round(
    grouped_examples: DataFrame, parameters: np.ndarray, config: TrainingConfig
) -> np.ndarray:
    """Train on each group independently and average the resulting parameters.

    Collects one copy of the parameters per group to the driver; ``max_rows`` bounds the group count.
    """

    def train_group(group: pa.Table) -> pa.Table:
        rows = group.sort_by("doc_id")
        sparse_vectors = zip(rows["indices"], rows["values"])
        examples = [
            (indices.values.to_numpy(), x.values.to_numpy())
            for indices, x in sparse_vectors
        ]
        updated_parameters = _run_adagrad(
            parameters.copy(), examples, rows["label"].to_pylist(), config
        )
        return pa.table(
            {"group": rows["group"][:1], "parameters": [updated_parameters.tobytes()]}
        )

    results = (
        grouped_examples.groupBy("group")
        .applyInArrow(train_group, "group int, parameters binary")
        .collect()
    )
    flat_parameters = [
        np.frombuffer(buffer, np.float32) for _, buffer in sorted(results)
    ]
    return np.mean(flat_parameters, axis=0).reshape(parameters.shape)


def _run_adagrad(
    parameters: np.ndarray,
    examples: Sequence[Features],
    labels: list[float],
    config: TrainingConfig,
) -> np.ndarray:
    """Minimise the logistic loss with per-example AdaGrad updates."""
    rng = np.random.default_rng(config.seed)
    squared_grad_sums = np.ones_like(parameters)
    for _ in range(config.epochs):
        for i in rng.permutation(len(examples)):
            indices, values = examples[i]
            active_parameters = parameters[indices]
            terms = active_parameters * values[:, None]
            margin_gradient = (terms.sum(axis=0) - terms) * values[:, None]
            margin_gradient[:, 0] = values
            error = _sigmoid(compute_margin(active_parameters, values)) - labels[i]
            gradient = (
                error * margin_gradient + config.regularisation * active_parameters
            )
            squared_grad_sums[indices] += np.square(gradient)
            parameters[indices] -= (
                config.learning_rate * gradient / np.sqrt(squared_grad_sums[indices])
            )
    return parameters
