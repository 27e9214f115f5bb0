"""Toxicity scoring with sparse logistic regression over hashed word n-grams and skip-grams.

Shards of the labelled documents are trained in parallel with FTRL-proximal, and their weights are
averaged. L1 regularization keeps the model sparse, so scoring is one scan with a small broadcast.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm.arrays import (
    Ragged,
    SparseTable,
    from_binary,
    slice_batches,
    lengths_to_offsets,
    ragged_arange,
    release_memory,
)
from tideline.llm.ftrl import Ftrl
from tideline.llm.hashing import chain, hash_spans
from tideline.llm.words import find_words, hash_ngrams, is_between
from tideline.llm.workspace import workspace
from tideline.sources.scratch import materialize

THRESHOLD = 0.5

# Unigrams, bigrams, and skip-grams that skip one or two words.
SKIP_GRAM_OFFSETS = ((0,), (0, 1), (0, 2), (0, 3))
# Word prefixes of these byte lengths are also features, to catch inflections unseen in training.
STEM_BYTES = (4, 5, 6, 7)

_BIAS_FEATURE = 0
# Smoothing for a feature's log-count ratio: a pseudo-count of texts at the base toxicity rate.
_PRIOR_TEXTS = 12
_TYPICAL_WORD_COUNT = 300
_SHARD_BYTES = 10 * 2**20
_SLICE_BYTES = 2**18


class _FeatureVectors(NamedTuple):
    """Sparse vectors: each text's distinct feature hashes (including the bias) and their values."""

    features: Ragged
    values: np.ndarray


class ToxicityModel(NamedTuple):
    """A sparse model of 32-bit feature hashes and their non-zero weights."""

    features: np.ndarray
    weights: np.ndarray

    def score(self, spark: SparkSession, text: Column) -> Column:
        """Return the probability that `text` as a whole is toxic.

        The score is 0 if the text is null or has no words, or if the model is empty.
        """
        broadcast_model = spark.sparkContext.broadcast((self.features, self.weights))

        @F.arrow_udf("double")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            features, weights = broadcast_model.value
            weight_table = SparseTable(features, weights)
            for texts in batches:
                scores = [
                    _predict_probabilities(vectors, weight_table)
                    for vectors in _vectorize_in_slices(texts)
                ]
                yield pa.array(np.concatenate(scores) * (len(features) > 0))
            release_memory()

        return toxicity(F.make_valid_utf8(text))


def train_toxicity(
    docs: DataFrame, labels: DataFrame, max_rows: int = 40_000, learner: Ftrl = Ftrl()
) -> ToxicityModel:
    """Train a model on the `text` of the `docs` that appear in `labels` (`doc_id`, `toxic` 0 or 1).

    At most `max_rows` labelled ids are sampled by hash, which also bounds the model size. Null ids,
    labels and texts are ignored. An id with multiple labels is toxic if any label is, and an id
    with multiple texts uses the one that sorts first. The model is empty if there are no examples.
    """
    sampled_labels = (
        labels.select("doc_id", F.col("toxic").cast("int"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    with workspace(docs.sparkSession):
        examples = materialize(
            docs.select("doc_id", "text")
            .dropna()
            .join(F.broadcast(sampled_labels), "doc_id")
            .groupBy("doc_id", "toxic")
            .agg(F.make_valid_utf8(F.min("text")).alias("text"))
        )
        total_bytes = examples.agg(F.sum(F.octet_length("text"))).first()[0] or 1
        shard_id = F.pmod(
            F.hash("doc_id", F.lit(1)), math.ceil(total_bytes / _SHARD_BYTES)
        )
        shard_models = examples.groupBy(shard_id.alias("shard")).applyInArrow(
            lambda shard: _fit_shard(shard, learner),
            "examples long, features binary, weights binary",
        )
        return _average_shard_models(shard_models.toArrow())


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score` (0 to 1) and `predicted` (1 if the score is at least `THRESHOLD`) to `docs`.

    Scores depend only on `text`, so duplicate rows get the same score. Existing columns with
    either name are overwritten.
    """
    scored_df = docs.withColumn("score", model.score(docs.sparkSession, F.col("text")))
    return scored_df.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the rows of `docs` that score below `THRESHOLD`, without adding columns."""
    return docs.where(model.score(docs.sparkSession, F.col("text")) < THRESHOLD)


def _fit_shard(shard: pa.Table, learner: Ftrl) -> pa.Table:
    shard = shard.sort_by("doc_id")
    labels = shard["toxic"].to_numpy()
    slices = list(_vectorize_in_slices(shard["text"]))
    doc_features = [row for vectors in slices for row in vectors.features.rows()]
    features, scales = _select_toxic_features(doc_features, labels)
    feature_index = SparseTable(features, np.arange(1, len(features) + 1))
    examples = []
    for vectors in slices:
        feature_ids = feature_index[vectors.features.values]
        active = Ragged(feature_ids - 1, vectors.features.offsets).where(
            feature_ids > 0
        )
        values = Ragged(
            vectors.values[feature_ids > 0] * scales[active.values], active.offsets
        )
        examples.extend(zip(active.rows(), values.rows()))
    weights = learner.fit(examples, labels, len(features)) * scales
    nonzero = weights != 0
    serialized = {
        "features": [features[nonzero].tobytes()],
        "weights": [weights[nonzero].tobytes()],
    }
    return pa.table({"examples": [len(shard)], **serialized})


def _select_toxic_features(
    doc_features: list[np.ndarray], labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features seen in multiple texts and overrepresented in toxic ones, with scales.

    Scaling by the log-count ratio (Wang and Manning, "Baselines and bigrams", 2012) lets a rare
    but predictive word overcome the L1 penalty long before a common word does by chance.
    """
    features, doc_counts = np.unique(np.concatenate(doc_features), return_counts=True)
    features = features[doc_counts > 1]
    doc_counts = doc_counts[doc_counts > 1]
    toxic_features = np.concatenate(
        [row if label else row[:0] for row, label in zip(doc_features, labels)]
    )
    toxic_counts = SparseTable(*np.unique(toxic_features, return_counts=True))[features]
    base_rate = (toxic_counts.sum() + 1) / (doc_counts.sum() + 2)
    odds = (toxic_counts + _PRIOR_TEXTS * base_rate) / (
        doc_counts - toxic_counts + _PRIOR_TEXTS * (1 - base_rate)
    )
    log_ratios = np.maximum(np.log(odds * (1 - base_rate) / base_rate), 0)
    scales = np.where(features == _BIAS_FEATURE, 1, log_ratios**2 / 2)
    return features[scales > 0], scales[scales > 0]


def _average_shard_models(shards: pa.Table) -> ToxicityModel:
    weights = from_binary(shards["weights"], "f8")
    shard_sizes = shards["examples"].to_numpy()
    features, inverse = np.unique(
        from_binary(shards["features"], "u4").values, return_inverse=True
    )
    shard_fractions = np.repeat(
        shard_sizes / max(shard_sizes.sum(), 1), weights.lengths
    )
    return ToxicityModel(
        features, np.bincount(inverse, weights.values * shard_fractions).astype(float)
    )


def _predict_probabilities(
    vectors: _FeatureVectors, weights: SparseTable
) -> np.ndarray:
    features = vectors.features
    margins = np.add.reduceat(
        weights[features.values] * vectors.values, features.offsets[:-1]
    )
    return np.where(features.lengths > 1, (1 + np.tanh(margins / 2)) / 2, 0.0)


def _vectorize_in_slices(
    texts: pa.Array | pa.ChunkedArray,
) -> Iterator[_FeatureVectors]:
    batches = pa.table({"text": texts}).to_batches()
    return (
        _vectorize(batch["text"])
        for batch in slice_batches(batches, max_bytes=_SLICE_BYTES)
    )


def _vectorize(texts: pa.Array) -> _FeatureVectors:
    """Build hashed feature vectors whose values are the square roots of the feature counts.

    Values are scaled down for long texts, where any feature is more likely to occur by chance.
    """
    lowercased = from_binary(pc.utf8_lower(texts))
    words = find_words(lowercased, _is_alphanumeric(lowercased.values))
    hashes = words.hashes()
    feature_groups = [
        hash_ngrams(hashes, word_offsets) for word_offsets in SKIP_GRAM_OFFSETS
    ]
    for stem_length in STEM_BYTES:
        stems = hash_spans(
            words.data, words.starts, np.minimum(words.lengths, stem_length)
        )
        feature_groups.append(Ragged(chain(stems, stem_length), words.offsets))

    offsets = lengths_to_offsets(1 + sum(group.lengths for group in feature_groups))
    feature_hashes = np.full(offsets[-1], _BIAS_FEATURE, np.uint32)
    write_offsets = offsets[:-1]
    for group in feature_groups:
        feature_hashes[ragged_arange(write_offsets, group.lengths).values] = (
            group.values.astype(np.uint32)
        )
        write_offsets = write_offsets + group.lengths
    features, counts = Ragged(feature_hashes, offsets).tally()
    length_norm = (
        _TYPICAL_WORD_COUNT / np.maximum(hashes.lengths, _TYPICAL_WORD_COUNT / 10)
    ) ** 0.25
    values = np.sqrt(counts, dtype=np.float32) * np.repeat(
        length_norm.astype("f4"), features.lengths
    )
    values[features.values == _BIAS_FEATURE] = 1
    return _FeatureVectors(features, values)


def _is_alphanumeric(data: np.ndarray) -> np.ndarray:
    """Return a byte mask of digits, lowercase letters and non-ASCII except common punctuation."""
    mask = is_between(data, "a", "z") | is_between(data, "0", "9") | (data >= 0x80)
    # These UTF-8 lead bytes cover U+0080 to U+00BF and U+2000 to U+2FFF (punctuation and symbols).
    for lead_byte, width in ((0xC2, 2), (0xE2, 3)):
        mask[np.flatnonzero(data == lead_byte)[:, None] + np.arange(width)] = False
    return mask
