"""Toxicity scoring with a sparse logistic regression trained by FTRL-proximal.

A text's features are its distinct hashed words, stems, bigrams and skip-grams. Per-coordinate learning rates let the
model learn a rare insult from a few examples, and the L1 penalty keeps nearly all other weights at exactly zero.
See McMahan et al., "Ad Click Prediction: a View from the Trenches", KDD 2013.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logkiln.llm.batches import parent_indices, run_start_mask, with_computed_columns
from logkiln.llm.corpus import sample_per_label, sanitise_text
from logkiln.llm.words import (
    ALPHANUMERIC_CATEGORIES,
    RaggedArray,
    TokenizedTexts,
    alphabet,
)
from logkiln.operators.evaluation import materialize

# Word offsets for unigrams, bigrams, and skip-grams that skip one or two words.
_SKIP_GRAM_OFFSETS = ((0,), (0, 1), (0, 2), (0, 3))
# Unigrams are also truncated to these lengths, so learned weights generalize to other inflections.
_STEM_LENGTHS = (5, 7)

# Each feature type has its own index range, so the many word pairs cannot collide with a predictive unigram.
_BITS_PER_KIND = 21
_FIRST_PAIR_INDEX = (len(_STEM_LENGTHS) + 1) << _BITS_PER_KIND
_BIAS_INDEX = (len(_STEM_LENGTHS) + len(_SKIP_GRAM_OFFSETS)) << _BITS_PER_KIND

# Values of active features. Pairs are numerous and mostly noise, and the bias should adapt faster than common words.
_WORD_VALUE = 1.0
_PAIR_VALUE = 0.25
_BIAS_VALUE = 4.0

_MAX_BUFFERED_FEATURES = 2**24


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL-proximal hyperparameters. Each learning rate is `alpha / (beta + sqrt(sum of squared gradients))`."""

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 15.0
    l2: float = 0.1
    epochs: int = 8


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted indices of the nonzero weights and their log-odds contributions. Size is bounded by the hash range."""

    coordinates: np.ndarray
    weights: np.ndarray
    bias: float
    letters: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        hash_mask = np.zeros(2**_BITS_PER_KIND, bool)
        hash_mask[self.coordinates % 2**_BITS_PER_KIND] = True
        features = _extract_features(texts, self.letters, hash_mask)
        positions = np.searchsorted(self.coordinates, features.values).clip(
            max=len(self.coordinates) - 1
        )
        weights = self.weights[positions] * (
            self.coordinates[positions] == features.values
        )
        return _sigmoid(
            self.bias + np.bincount(parent_indices(features.sizes), weights, len(texts))
        )


def _extract_features(
    texts: pa.Array, char_table: np.ndarray, hash_mask: np.ndarray | None = None
) -> RaggedArray:
    """Return the sorted, distinct feature indices of each text."""
    tokens = TokenizedTexts(texts, char_table)
    word_hashes, keys = tokens.hashes(), []
    for feature_type, ngrams in enumerate(
        [
            *map(tokens.hashes, _STEM_LENGTHS),
            *map(word_hashes.grams, _SKIP_GRAM_OFFSETS),
        ]
    ):
        hashes = (ngrams.values >> (64 - _BITS_PER_KIND)).view(np.int64)
        positions = (
            np.arange(len(hashes))
            if hash_mask is None
            else np.flatnonzero(hash_mask.take(hashes))
        )
        text_indices = np.searchsorted(ngrams.offsets, positions, "right") - 1
        keys.append(
            text_indices << 32 | feature_type << _BITS_PER_KIND | hashes[positions]
        )
    keys = np.sort(np.concatenate(keys))
    keys = keys[run_start_mask(keys)]
    return RaggedArray(
        keys.astype(np.int32), np.searchsorted(keys, np.arange(len(texts) + 1) << 32)
    )


def _feature_values(indices: np.ndarray) -> np.ndarray:
    """Return the feature values for `indices`, which must be in ascending order."""
    counts = np.diff(
        [0, *np.searchsorted(indices, [_FIRST_PAIR_INDEX, _BIAS_INDEX]), len(indices)]
    )
    return np.repeat(np.float32([_WORD_VALUE, _PAIR_VALUE, _BIAS_VALUE]), counts)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


class _FtrlOptimizer:
    """FTRL-proximal optimizer with two accumulators per coordinate, `z` and `sqrt(n)` in the paper's notation."""

    def __init__(self, settings: FtrlConfig) -> None:
        self._settings = settings
        self._pull = np.zeros(_BIAS_INDEX + 1, np.float32)
        self._root_squares = np.zeros(_BIAS_INDEX + 1, np.float32)

    def _weights(self, z: np.ndarray, sqrt_n: np.ndarray) -> np.ndarray:
        """Compute weights from the given accumulators. The last entry must be the bias, which has no L1 penalty."""
        settings = self._settings
        penalty = z.clip(-settings.l1, settings.l1)
        penalty[-1] = 0
        return (penalty - z) / ((settings.beta + sqrt_n) / settings.alpha + settings.l2)

    def study(self, examples: list[tuple[np.ndarray, int]]) -> None:
        """Train on `examples` for the configured number of epochs, shuffling them with a fixed seed."""
        rng = np.random.default_rng(0)
        for _ in range(self._settings.epochs):
            for i in rng.permutation(len(examples)):
                features, label = examples[i]
                self._update(np.append(features, _BIAS_INDEX), label)

    def _update(self, indices: np.ndarray, label: int) -> None:
        z = self._pull[indices]
        sqrt_n = self._root_squares[indices]
        values = _feature_values(indices)
        weights = self._weights(z, sqrt_n)
        gradient = (_sigmoid((weights * values).sum().clip(-30, 30)) - label) * values
        new_sqrt_n = np.sqrt(sqrt_n**2 + gradient**2)
        self._pull[indices] = (
            z + gradient - (new_sqrt_n - sqrt_n) / self._settings.alpha * weights
        )
        self._root_squares[indices] = new_sqrt_n

    def sparse_weights(self) -> pa.RecordBatch:
        """Return the indices of the nonzero weights and their log-odds contributions, with the bias last."""
        indices = np.append(
            np.flatnonzero(np.abs(self._pull[:_BIAS_INDEX]) > self._settings.l1),
            _BIAS_INDEX,
        )
        weights = self._weights(
            self._pull[indices], self._root_squares[indices]
        ) * _feature_values(indices)
        return pa.record_batch(
            {"coordinate": indices, "weight": weights.astype(np.float64)}
        )


def _fit(
    settings: FtrlConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Train on a stream of examples, buffering them in chunks to bound memory use."""
    optimizer = _FtrlOptimizer(settings)
    buffer = []
    feature_count = 0
    for batch in batches:
        for features, label in zip(
            batch["features"].to_numpy(zero_copy_only=False), batch["toxic"].to_pylist()
        ):
            buffer.append((features, label))
            feature_count += len(features)
            if feature_count >= _MAX_BUFFERED_FEATURES:
                optimizer.study(buffer)
                buffer, feature_count = [], 0
    optimizer.study(buffer)
    yield optimizer.sparse_weights()


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_label: int = 4_000,
    settings: FtrlConfig = FtrlConfig(),
) -> ToxicityModel:
    """Fit a model on a deterministic sample of `labels` (`doc_id`, `toxic`), with at most `rows_per_label` per class.

    Labels that are null, not 0 or 1, or have no matching document are ignored, and duplicates count once. If several
    texts share an id, only one is used. The bias is corrected for the sampling. With no examples, every score is 0.
    """
    valid_labels = labels.select("doc_id", F.col("toxic").cast("int")).filter(
        "doc_id IS NOT NULL AND toxic IN (0, 1)"
    )
    sample = materialize(
        sample_per_label(valid_labels, "toxic", rows_per_label),
        odds_factor="max(if(toxic = 1, stands_for, 1)) / max(if(toxic = 0, stands_for, 1))",
    )
    labelled_df = docs.select("doc_id", "text").join(sample.join_side, "doc_id")
    texts = labelled_df.groupBy("draw", "toxic").agg(
        F.min(sanitise_text()).alias("text")
    )
    char_table = alphabet(ALPHANUMERIC_CATEGORIES)

    def featurize(text_batch: pa.Array) -> list[pa.Array]:
        features = _extract_features(text_batch, char_table)
        return [pa.ListArray.from_arrays(features.offsets, features.values)]

    examples = materialize(
        with_computed_columns(
            texts, F.col("text"), featurize, "features array<int>"
        ).drop("text")
    )
    if not examples.rows:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), -math.inf, char_table)
    # Updates are sequential, so train in a single task. The sample size does not grow with the corpus.
    sorted_df = examples.frame.coalesce(1).sortWithinPartitions("draw")
    fitted = sorted_df.mapInArrow(
        partial(_fit, settings), "coordinate bigint, weight double"
    ).toArrow()
    indices = fitted["coordinate"].to_numpy()
    weights = fitted["weight"].to_numpy()
    bias = float(weights[-1]) + math.log(sample.metrics["odds_factor"])
    return ToxicityModel(indices[:-1], weights[:-1], bias, char_table)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score`, the probability that `text` is toxic, without a shuffle.

    The score depends only on `text`, so duplicate rows get equal scores and nulls in other columns have no effect.
    A null or empty text has no features and is scored from the bias alone.
    """
    return with_computed_columns(
        docs, sanitise_text(), lambda texts: [model.score(texts)], "score double"
    )
