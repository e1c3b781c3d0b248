"""Toxicity scores from logistic regression over hashed word n-grams and skip-grams.

The weights are learned with FTRL-proximal (McMahan et al., KDD 2013). Per-coordinate learning
rates let rare words train as fast as frequent ones, and L1 regularisation leaves most weights at
exactly zero. Shards of the examples are fitted in parallel and their weights averaged (Mann et
al., NIPS 2009), so training needs one shuffle and scoring needs none.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import GOLDEN_GAMMA, count_pairs, mix64
from tillhouse.llm.batches import (
    Batches,
    map_arrow_partitions,
    apply_text_udf,
    rebatch_by_size,
    valid_utf8_text,
)
from tillhouse.llm.words import ALPHANUMERIC_RULE, TokenizedTexts, hash_bytes
from tillhouse.policy import MB
from tillhouse.storage.scratch import ScratchDirectory, materialize

# Word pairs at these distances are features: 1 gives bigrams, 2 gives skip-grams.
PAIR_DISTANCES = (1, 2)
# Prefix lengths in bytes, used as approximate stems so that forms of a longer word share features.
STEM_BYTES = (4, 5, 6)
# Features are unsigned 32-bit hashes, so this id cannot collide with one.
INTERCEPT = -1
THRESHOLD = 0.5

SHARD_EXAMPLES = 4_000
SHARD_BYTES = 20 * MB
MAX_WEIGHTS = 4_000_000


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    Labelled documents are downsampled to at most `max_examples` by a hash of their id.
    A feature must occur in at least `min_examples` examples of a shard. The per-coordinate
    learning rate is alpha / (beta + sqrt(sum of squared gradients)).
    """

    max_examples: int = 100_000
    min_examples: int = 3
    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 3.0
    l2: float = 0.1
    epochs: int = 6
    step_examples: int = 32


def fit(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Train the model and return it as a table of `feature` and its non-zero `weight`.

    `labels` has `doc_id` and `toxic` (0 or 1). Rows with a null in either are ignored, and a
    document with several labels is toxic if any of them is 1. Documents that share an id are
    deduplicated to the row with the smallest hash. With no training examples the model is empty
    and scores every document 0.
    """
    doc_labels = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    doc_labels = doc_labels.agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
    with ScratchDirectory(docs.sparkSession) as scratch:
        train_labels = scratch.keep(doc_labels)
        if (n_labels := train_labels.count()) > config.max_examples:
            train_labels = scratch.keep(
                _sample_labels(train_labels, config.max_examples, n_labels)
            )
        n_shards = max(
            1, math.ceil(min(n_labels, config.max_examples) / SHARD_EXAMPLES)
        )
        examples = (
            docs.select("doc_id", "text")
            .join(F.broadcast(train_labels), "doc_id")
            .select(
                "doc_id",
                "toxic",
                F.xxhash64("text", "doc_id").alias("draw"),
                valid_utf8_text(),
            )
            .groupBy("doc_id", "toxic")
            .agg(F.min_by("text", "draw").alias("text"), F.min("draw").alias("draw"))
            .repartitionById(n_shards, F.pmod("draw", F.lit(n_shards)).cast("int"))
            .sortWithinPartitions("draw")
        )
        schema = "feature bigint, weight double, examples bigint"
        shard_weights = scratch.keep(
            map_arrow_partitions(examples, partial(_fit_shards, config), schema)
        )
        n_examples = (
            shard_weights.where(F.col("feature") == INTERCEPT)
            .agg(F.sum("examples"))
            .first()[0]
        )
        weighted_mean = F.sum(F.col("weight") * F.col("examples")) / (n_examples or 1)
        return materialize(
            shard_weights.groupBy("feature").agg(
                F.round(weighted_mean, 9).alias("weight")
            )
        )


def score(docs: DataFrame, model: DataFrame) -> DataFrame:
    """Add `score`, from 0 to 1, and `predicted`, which is 1 when the score is at least 0.5.

    Scoring uses the full text and no other column. Null text, or text with no words, is scored
    from the intercept alone.
    """
    table = model.select("feature", "weight").limit(MAX_WEIGHTS + 1).toArrow()
    if len(table) > MAX_WEIGHTS:
        raise ValueError(
            f"the model has over {MAX_WEIGHTS} weights; fit it with a larger l1"
        )
    weights = pd.Series(
        table["weight"].to_numpy(), table["feature"].to_numpy()
    ).sort_index()
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(weights)
    scored = docs.withColumn(
        "score",
        apply_text_udf(lambda texts: _scores(texts, broadcast_weights.value), "double"),
    )
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def _sample_labels(labels: DataFrame, sample_size: int, n_labels: int) -> DataFrame:
    """Return the `sample_size` labels with the smallest hashes, sorting only about twice as many."""
    uniform_hash = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / 2.0**53
    return (
        labels.where(uniform_hash < 2 * sample_size / n_labels)
        .orderBy(uniform_hash)
        .limit(sample_size)
    )


def _extract_features(tokens: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and feature hash of every feature occurrence."""
    text_indices = [tokens.owners]
    hashes = [tokens.hashes]
    for size in STEM_BYTES:
        long_words = np.flatnonzero(tokens.ends - tokens.starts > size)
        text_indices.append(tokens.owners[long_words])
        hashes.append(
            hash_bytes(
                tokens.data, tokens.starts[long_words], tokens.starts[long_words] + size
            )
        )
    for distance in PAIR_DISTANCES:
        same_text = tokens.owners[distance:] == tokens.owners[:-distance]
        pairs = (
            tokens.hashes[:-distance] * pow(GOLDEN_GAMMA, distance, 2**64)
            + tokens.hashes[distance:]
        )
        text_indices.append(tokens.owners[distance:][same_text])
        hashes.append(mix64(pairs[same_text]))
    return np.concatenate(text_indices), (np.concatenate(hashes) >> 32).view(np.int64)


def _normalize_counts(counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the square root of the count per 100 words, adding 30 words to smooth short texts."""
    return np.sqrt(100 * counts / (lengths + 30))


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def _scores(texts: pa.Array, weights: pd.Series) -> pa.Array:
    tokens = TokenizedTexts(texts, ALPHANUMERIC_RULE)
    text_indices, features = _extract_features(tokens)
    weight_indices = weights.index.get_indexer(features)
    matched = np.flatnonzero(weight_indices >= 0)
    text_indices, weight_indices, counts = count_pairs(
        text_indices[matched], weight_indices[matched]
    )
    contributions = weights.to_numpy()[weight_indices] * _normalize_counts(
        counts, tokens.counts[text_indices]
    )
    margins = np.bincount(text_indices, contributions, len(texts)) + weights.get(
        INTERCEPT, -np.inf
    )
    return pa.array(_sigmoid(margins))


class _MiniBatch:
    """The examples of one update, as a sparse matrix whose columns are its distinct `features`."""

    def __init__(self, examples: pa.RecordBatch) -> None:
        tokens = TokenizedTexts(examples["text"], ALPHANUMERIC_RULE)
        rows, features, counts = count_pairs(*_extract_features(tokens))
        columns, self.features = pd.factorize(features.astype(np.uint32))
        self.rows = rows.astype(np.uint16)
        self.columns = columns.astype(np.int32)
        self.values = _normalize_counts(counts, tokens.counts[rows]).astype(np.float32)
        self.labels = examples["toxic"].to_numpy(zero_copy_only=False).astype(float)

    def restrict(self, vocabulary: pd.Index) -> None:
        """Drop out-of-vocabulary features and map the rest to their vocabulary indices."""
        indices = vocabulary.get_indexer(self.features)[self.columns]
        in_vocabulary = indices >= 0
        self.rows, self.values = self.rows[in_vocabulary], self.values[in_vocabulary]
        columns, self.features = pd.factorize(indices[in_vocabulary].astype(np.int32))
        self.columns = columns.astype(np.int32)

    def margins(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, weights[self.columns] * self.values, len(self.labels)
        )

    def gradient(self, errors: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.columns, errors[self.rows] * self.values, len(self.features)
        )


class Ftrl:
    """FTRL-proximal optimiser, tracking per-coordinate sums of adjusted and squared gradients."""

    def __init__(self, n_features: int, config: TrainingConfig) -> None:
        self._training = config
        self._sums = np.zeros(n_features)
        self._squares = np.zeros(n_features)

    def weights(self, indices: np.ndarray | slice = slice(None)) -> np.ndarray:
        sums, config = self._sums[indices], self._training
        denominator = (
            config.beta + np.sqrt(self._squares[indices])
        ) / config.alpha + config.l2
        return (np.clip(sums, -config.l1, config.l1) - sums) / denominator

    def update(
        self, indices: np.ndarray, weights: np.ndarray, gradient: np.ndarray
    ) -> None:
        old_squares = self._squares[indices]
        self._squares[indices] = new_squares = old_squares + gradient**2
        sigma = (np.sqrt(new_squares) - np.sqrt(old_squares)) / self._training.alpha
        self._sums[indices] += gradient - sigma * weights


def _build_vocabulary(minibatches: list[_MiniBatch], min_examples: int) -> pd.Index:
    features = np.concatenate([batch.features[batch.columns] for batch in minibatches])
    features.sort()
    shifted = features[min_examples - 1 :]
    return pd.Index(pd.unique(shifted[shifted == features[: len(shifted)]]))


def _log_count_ratios(minibatches: list[_MiniBatch], n_features: int) -> np.ndarray:
    """Return each feature's absolute smoothed log-count ratio between the two classes.

    Features are scaled by this ratio (Wang and Manning, ACL 2012). Otherwise common words, which
    have the largest values, would dominate the few discriminative ones.
    """
    total_counts = np.zeros(n_features)
    toxic_counts = np.zeros(n_features)
    for batch in minibatches:
        total_counts[batch.features] += np.bincount(batch.columns)
        toxic_counts[batch.features] += np.bincount(
            batch.columns, batch.labels[batch.rows]
        )
    toxic_share = (toxic_counts.sum() + 1) / (total_counts.sum() + 2)
    return np.abs(
        np.log(
            (toxic_counts / toxic_share + 2)
            / ((total_counts - toxic_counts) / (1 - toxic_share) + 2)
        )
    )


def _fit_shards(config: TrainingConfig, batches: Batches) -> Iterator[dict]:
    for shard in rebatch_by_size(batches, SHARD_BYTES):
        batch_size = config.step_examples
        minibatches = [
            _MiniBatch(shard[start : start + batch_size])
            for start in range(0, len(shard), batch_size)
        ]
        vocabulary = _build_vocabulary(minibatches, config.min_examples)
        for batch in minibatches:
            batch.restrict(vocabulary)
        feature_scales = _log_count_ratios(minibatches, len(vocabulary))
        optimizer = Ftrl(len(vocabulary), config)

        n_toxic = sum(batch.labels.sum() for batch in minibatches)
        intercept = math.log((n_toxic + 0.5) / (len(shard) - n_toxic + 0.5))
        squared_gradient_sum = 0.0
        for batch in minibatches * config.epochs:
            weights = optimizer.weights(batch.features)
            batch_scales = feature_scales[batch.features]
            errors = (
                _sigmoid(batch.margins(weights * batch_scales) + intercept)
                - batch.labels
            )
            optimizer.update(
                batch.features, weights, batch.gradient(errors) * batch_scales
            )
            squared_gradient_sum += errors.sum() ** 2
            intercept -= errors.sum() / (1 + math.sqrt(squared_gradient_sum))

        weights = optimizer.weights() * feature_scales
        nonzero = np.flatnonzero(weights)
        yield {
            "feature": np.append(vocabulary[nonzero].astype(np.int64), INTERCEPT),
            "weight": np.append(weights[nonzero], intercept),
            "examples": np.full(len(nonzero) + 1, len(shard)),
        }
