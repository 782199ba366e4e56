"""Classify text quality with logistic regression on hashed word n-grams.

The model is trained with FTRL-Proximal (McMahan et al., KDD 2013). Shards of the training sample are processed in
parallel, and their optimiser states are averaged after each round. Scoring is one sparse dot product with a
fixed-size weight vector, so it needs no shuffle.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, col, crc32, expr, lit, pmod, xxhash64

from footfall.llm import arrays
from footfall.llm.corpus import document_id, read_corpus_table, utf8
from footfall.llm.words import WHITE_SPACE, Words, build_byte_classes, ngram_hashes
from footfall.operators.skew import lookup
from footfall.workspace import table_snapshot

THRESHOLD = 0.7

_FEATURE_BITS = 18
_BIAS = 1 << _FEATURE_BITS
_SHARD_BYTES = 8 << 20
_MIN_UPDATES = 1000

_ALPHABET = build_byte_classes(
    WHITE_SPACE, string.digits.encode(), string.punctuation.encode()
)
# Character class per byte: uppercase, digit, or one class per punctuation mark. All other bytes count as lowercase.
_CHAR_CLASSES = np.full(256, ord("a"), np.int64)
_CHAR_CLASSES[list(string.ascii_uppercase.encode())] = ord("A")
_CHAR_CLASSES[list(string.digits.encode())] = ord("0")
_CHAR_CLASSES[list(string.punctuation.encode())] = list(string.punctuation.encode())


@dataclass(frozen=True)
class TrainingSettings:
    """Training hyperparameters. At most ``max_examples`` labelled documents are sampled by id hash.

    ``alpha`` and ``beta`` control the FTRL learning rate; ``l1`` and ``l2`` control regularisation.
    """

    max_examples: int = 20_000
    rounds: int = 3
    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute the FTRL weights from the sums of adjusted gradients ``z`` and squared gradients ``n``."""
        return (
            -np.sign(z)
            * np.maximum(np.abs(z) - self.l1, 0)
            / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)
        )


class _SparseRows(NamedTuple):
    features: np.ndarray
    values: np.ndarray
    offsets: np.ndarray


def _extract_features(texts: pa.Array) -> _SparseRows:
    """Extract word and word-shape unigrams and bigrams, weighted by square-root relative frequency, plus a bias.

    Shapes generalise to unseen words: they encode the first and last character classes and whether the word just occurred.
    """
    words = Words.of(texts, _ALPHABET)
    hashes = words.hashes()
    row_indices = arrays.offsets_to_row_indices(words.offsets)
    is_repeat = np.zeros(len(hashes), bool)
    for lag in (1, 2):
        is_repeat[lag:] |= (hashes[lag:] == hashes[:-lag]) & (
            row_indices[lag:] == row_indices[:-lag]
        )
    shapes = arrays.mix64(
        _CHAR_CLASSES[words.data[words.starts]] << 9
        | _CHAR_CLASSES[words.data[words.ends - 1]] << 1
        | is_repeat
    )
    packed_keys = [np.arange(len(texts)) << _FEATURE_BITS + 1 | _BIAS]
    for sequence in (hashes, shapes):
        for width in (1, 2):
            ngrams, offsets = ngram_hashes(sequence, words.offsets, width)
            packed_keys.append(
                arrays.offsets_to_row_indices(offsets) << _FEATURE_BITS + 1
                | ngrams.view(np.int64) & _BIAS - 1
            )
    packed_keys = np.sort(np.concatenate(packed_keys))
    runs = arrays.run_offsets(packed_keys)
    rows, features = np.divmod(packed_keys[runs[:-1]], 2 * _BIAS)
    offsets = arrays.run_offsets(rows)
    values = np.sqrt(np.diff(runs) / np.diff(runs[offsets])[rows])
    values[offsets[1:] - 1] = 1
    return _SparseRows(features, values, offsets)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression model with one weight per hashed feature, followed by the bias."""

    weights: np.ndarray

    def score(self, spark: SparkSession, column: str = "text") -> Column:
        """Return the probability that a text is high quality. Null or empty texts are scored by the bias alone."""
        weights = spark.sparkContext.broadcast(self.weights)

        @arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            margins = np.zeros(len(texts))
            for rows in arrays.row_slices(texts):
                features, values, offsets = _extract_features(texts[rows])
                margins[rows] = np.add.reduceat(
                    weights.value[features] * values, offsets[:-1]
                )
            return pa.array(_sigmoid(margins))

        return quality_score(utf8(column))


def train_quality_model(
    docs: DataFrame, labels: DataFrame, training: TrainingSettings = TrainingSettings()
) -> QualityModel:
    """Train a model to predict ``labels.quality`` (0 or 1, keyed by ``doc_id``) from the full document text alone.

    Labels that are null or have a null or unmatched id are ignored. Multiple labels for a document are averaged,
    and duplicate rows count once. Null and empty texts train only the bias. With no training examples, every score
    is 0.5. The model doesn't depend on row order or partitioning.
    """
    spark = docs.sparkSession
    texts = docs.select(document_id(), utf8().alias("text"))
    mean_labels = (
        labels.select(document_id(), "quality")
        .dropna()
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
    )
    matched_labels = mean_labels.join(texts.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = table_snapshot(
        matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
            training.max_examples
        )
    )
    examples = table_snapshot(lookup(texts, sampled_labels, ["doc_id"]).distinct())
    shards = max(1, math.ceil(examples.bytes / _SHARD_BYTES))
    sharded = examples.frame.withColumn(
        "shard", pmod(F.hash("doc_id"), lit(shards))
    ).repartitionById(shards, "shard")

    state = np.zeros((2, _BIAS + 1))
    for round_index in range(training.rounds if examples.rows else 0):
        train_fn = partial(
            _train_shard,
            start=spark.sparkContext.broadcast(state),
            training=training,
            seed=round_index,
        )
        deltas = sharded.mapInArrow(
            train_fn, "feature long, shard int, z double, n double"
        )
        sorted_deltas = "array_sort(collect_list(struct(shard, z, n)))"
        sums = (
            expr(
                f"aggregate({sorted_deltas}, 0D, (total, step) -> total + step.{name}) AS {name}"
            )
            for name in "zn"
        )
        updates = deltas.groupBy("feature").agg(*sums).toArrow()
        state[:, updates["feature"].to_numpy()] += (
            np.stack([updates["z"], updates["n"]]) / shards
        )
    return QualityModel(training.weights(*state))


def _train_shard(
    batches: Iterator[pa.RecordBatch],
    start: Broadcast,
    training: TrainingSettings,
    seed: int,
) -> Iterator[pa.RecordBatch]:
    """Run online FTRL updates over one shard's examples and yield the per-feature state deltas."""
    if not (batches := list(batches)):
        return
    shard = pa.Table.from_batches(batches).sort_by(
        [("doc_id", "ascending"), ("text", "ascending")]
    )
    examples = []
    for batch in arrays.split_batches(shard.to_batches(), "text"):
        features, values, offsets = _extract_features(batch["text"])
        examples += zip(
            np.split(features, offsets[1:-1]),
            np.split(values, offsets[1:-1]),
            batch["label"].to_numpy(),
        )
    z, n = state = start.value.copy()
    rng = np.random.default_rng(seed)
    for _ in range(math.ceil(_MIN_UPDATES / len(examples))):
        for index in rng.permutation(len(examples)):
            features, values, label = examples[index]
            n_old = n[features]
            weights = training.weights(z[features], n_old)
            gradients = (_sigmoid(np.sum(weights * values)) - label) * values
            n[features] = n_new = n_old + gradients**2
            z[features] += (
                gradients - (np.sqrt(n_new) - np.sqrt(n_old)) / training.alpha * weights
            )
    deltas = state - start.value
    updated = np.flatnonzero(deltas.any(axis=0))
    shard_ids = pa.repeat(shard["shard"][0], len(updated))
    yield pa.record_batch(
        {
            "feature": updated,
            "shard": shard_ids,
            "z": deltas[0, updated],
            "n": deltas[1, updated],
        }
    )


def filter_by_quality_score(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows whose text scores at least ``threshold``, leaving the schema unchanged."""
    return docs.where(model.score(docs.sparkSession) >= threshold)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, holding a quarter of them out of training for evaluation."""
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    docs = read_corpus_table(spark, data_dir, "documents")
    model = train_quality_model(
        docs, read_corpus_table(spark, data_dir, "labels").where(~held_out)
    )
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), model.score(spark).alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))
