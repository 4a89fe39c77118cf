"""Text quality classifier based on supervised subword embeddings (Joulin et al., 2017).

A text is represented by the mean embedding of its hashed words and character n-grams plus the mean embedding of its
word bigrams. A softmax layer maps this to probabilities for poor (0) and good (1). The embeddings and the output layer
are trained jointly.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import map_texts, pieces
from tallyhouse.llm.words import (
    Ragged,
    Words,
    hash_character_ngrams,
    permute_uint64,
    shingles,
    softmax,
)

BUCKET_BITS = 18
_NUM_CLASSES = 2
_NGRAM_SIZES = (2, 4)
# Bigrams already seen in the same text all map to this feature, which lets the model detect repetitive text.
_REPEATED_BIGRAM_FEATURE = 1 << BUCKET_BITS


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. The labelled sample is capped at ``sample_rows`` rows and ``sample_bytes`` bytes."""

    sample_rows: int = 6_000
    sample_bytes: int = 24 << 20
    dimensions: int = 8
    epochs: int = 5
    learning_rate: float = 0.2
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray


@dataclass(frozen=True)
class _Features:
    """Hashed features of a batch: buckets for each distinct word, its character n-grams and each text's bigrams."""

    texts: Ragged
    words: np.ndarray
    ngrams: Ragged
    pairs: Ragged

    @classmethod
    def of(cls, texts: pa.Array) -> "_Features":
        words = Words.of(texts)
        hashes = words.vocabulary_hashes()
        bigrams = shingles(Ragged(hashes[words.texts.values], words.texts.offsets), 2)
        text_bigram_keys = bigrams.values + permute_uint64(
            bigrams.owners().astype(np.uint64)
        )
        first_seen_ranks = (
            pa.array(text_bigram_keys).dictionary_encode().indices.to_numpy()
        )
        is_first_occurrence = (
            np.diff(np.maximum.accumulate(first_seen_ranks), prepend=-1) > 0
        )
        bigram_buckets = np.where(
            is_first_occurrence,
            _hash_to_bucket(bigrams.values),
            _REPEATED_BIGRAM_FEATURE,
        )
        ngrams = hash_character_ngrams(words.spelled(), *_NGRAM_SIZES, BUCKET_BITS)
        return cls(
            words.texts,
            _hash_to_bucket(hashes),
            ngrams,
            Ragged(bigram_buckets, bigrams.offsets),
        )

    def averages(self, weights: np.ndarray) -> np.ndarray:
        """Given one weight per bucket, return each text's subword mean plus bigram mean, or 0 if it has no words."""
        sums = self.texts.dot(self.ngrams.dot(weights) + weights[self.words])
        counts = self.texts.dot(self.ngrams.lengths() + 1)
        return sums / np.maximum(counts, 1) + self.pairs.dot(weights) / np.maximum(
            self.pairs.lengths(), 1
        )

    def bags(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's distinct buckets and their combined weights in the subword and bigram means."""
        for i in range(len(self.texts)):
            word_ids = self.texts.row(i)
            feature_groups = [
                np.append(self.words[word_ids], self.ngrams.concatenated(word_ids)),
                self.pairs.row(i),
            ]
            histograms = [
                np.unique(group, return_counts=True) for group in feature_groups
            ]
            buckets, inverse = np.unique(
                np.concatenate([distinct for distinct, _ in histograms]),
                return_inverse=True,
            )
            weights = np.concatenate(
                [counts / counts.sum() for _, counts in histograms]
            )
            yield buckets, np.bincount(inverse, weights).astype(np.float32)


def train_quality_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Train the classifier with SGD on the full texts of a bounded, deterministic sample of labelled documents.

    ``labels`` maps ``doc_id`` to a ``quality`` of 0 or 1. Other values and nulls are ignored, and conflicting labels
    resolve to the lower one. Null text is treated as empty. With no training data, the model scores every text 0.5.
    """
    sample = _sample_labelled_docs(docs, labels, config)
    bags = [
        bag
        for batch in pieces(sample.to_batches())
        for bag in _Features.of(batch["text"]).bags()
    ]
    targets = np.eye(_NUM_CLASSES, dtype=np.float32)[sample["quality"].to_numpy()]

    rng = np.random.default_rng(config.seed)
    embeddings = np.zeros((_REPEATED_BIGRAM_FEATURE + 1, config.dimensions), np.float32)
    output = rng.normal(
        0, config.dimensions**-0.5, (_NUM_CLASSES, config.dimensions)
    ).astype(np.float32)
    bias = np.zeros(_NUM_CLASSES, np.float32)
    order = np.concatenate([rng.permutation(len(bags)) for _ in range(config.epochs)])
    for step, example in enumerate(order):
        buckets, weights = bags[example]
        vectors = embeddings.take(buckets, axis=0)
        hidden = weights @ vectors
        error = (
            config.learning_rate
            * (1 - step / len(order))
            * (targets[example] - softmax(output @ hidden + bias))
        )
        if len(buckets):
            # Divide by the squared norm so the mean embedding gets the same step size regardless of text length.
            embeddings[buckets] = vectors + np.outer(
                weights / (weights @ weights), error @ output
            )
        output += np.outer(error, hidden) / (1 + hidden @ hidden)
        bias += error
    return QualityModel(embeddings, output, bias)


def score_quality(
    docs: DataFrame, model: QualityModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns and ``score``, the probability that each row's full ``text`` is good quality.

    Null and empty texts are scored from the bias alone, and identical texts get identical scores. Duplicate rows are
    preserved, empty input gives empty output, and ``score`` overwrites a ``keep`` column of the same name. No shuffle
    is required.
    """
    # Averaging commutes with the output layer, so broadcast only two logits per bucket (2 MiB in total).
    logits = docs.sparkSession.sparkContext.broadcast(model.output @ model.embeddings.T)
    bias = model.bias

    def score_batch(texts: pa.Array) -> list:
        features = _Features.of(texts)
        return [
            softmax(
                np.stack([features.averages(row) for row in logits.value])
                + bias[:, None]
            )[1]
        ]

    return map_texts(docs, score_batch, "score double", keep)


def _hash_to_bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> pa.Table:
    """Sample labelled documents in hash order. Texts exceeding the remaining budget are skipped, never truncated."""
    sample_key = F.xxhash64("doc_id", F.lit(config.seed)).alias("lot")
    labels_by_doc = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").groupBy(
        "doc_id"
    )
    sampled_labels = (
        labels_by_doc.agg(F.min("quality").cast("int").alias("quality"), sample_key)
        .orderBy("lot")
        .limit(config.sample_rows)
    )
    labelled_docs = docs.selectExpr("doc_id", "coalesce(text, '') AS text").join(
        F.broadcast(sampled_labels), "doc_id"
    )

    sizes = labelled_docs.groupBy("lot").agg(
        F.count("*"), F.sum(F.octet_length("text"))
    )
    rows_left = config.sample_rows
    bytes_left = config.sample_bytes
    skipped_keys = []
    for key, num_rows, num_bytes in sorted(sizes.collect()):
        if num_rows <= rows_left and num_bytes <= bytes_left:
            rows_left = rows_left - num_rows
            bytes_left = bytes_left - num_bytes
        else:
            skipped_keys.append(key)
    sample = labelled_docs.where(~F.col("lot").isin(skipped_keys)).toArrow()
    return sample.sort_by([("lot", "ascending"), ("text", "ascending")])
