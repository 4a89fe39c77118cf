"""Language identification by multinomial naive Bayes over hashed character n-grams."""

import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import map_texts, pieces
from tallyhouse.llm.words import SPACE, Ragged, Words, hash_character_ngrams, softmax

UNDETERMINED = "und"
# The model holds one float per language and bucket: 1 MiB per language, regardless of corpus size.
BUCKET_BITS = 18
MAX_LANGUAGES = 256
_MAX_NGRAM_SIZE = 4


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray


def train_language_model(docs: DataFrame, smoothing: float = 0.1) -> LanguageModel:
    """Train the classifier on the n-gram counts of each full ``text``, using ``lang`` as the label.

    Rows with a null in either column are ignored, and duplicate rows are counted each time. Counts are pre-aggregated
    per partition to avoid skew from a dominant language. Raises ``ValueError`` for more than ``MAX_LANGUAGES`` labels.
    """
    labelled = docs.select("lang", "text").dropna()
    doc_counts = dict(labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    languages = sorted(doc_counts)

    partial_counts = labelled.mapInArrow(
        _count_ngrams, "lang string, bucket bigint, seen double"
    )
    totals = (
        partial_counts.groupBy("lang", "bucket")
        .agg(F.sum("seen").alias("seen"))
        .toArrow()
    )
    counts = np.full((len(languages), 1 << BUCKET_BITS), smoothing)
    language_indices = pc.index_in(
        totals["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    counts[language_indices, totals["bucket"].to_numpy()] += totals["seen"].to_numpy()

    priors = np.array([doc_counts[language] for language in languages], np.float64)
    log_probabilities = np.log(counts / counts.sum(axis=1, keepdims=True)).astype(
        np.float32
    )
    return LanguageModel(languages, np.log(priors / priors.sum()), log_probabilities)


def identify_languages(
    docs: DataFrame, model: LanguageModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each row's ``keep`` columns, predicted language ``lang_pred`` and posterior probability ``score``.

    Prediction uses only the full ``text`` and requires no shuffle. Text that is null or has no letters gets ``und``
    with score 0, as does all text if the model has no languages. Ties are broken alphabetically. Duplicate rows are
    preserved, empty input gives empty output, and the two new columns replace ``keep`` columns of the same name.
    """
    broadcast_log_probs = docs.sparkSession.sparkContext.broadcast(
        model.log_probabilities
    )
    labels = np.array([*model.languages, UNDETERMINED], object)
    log_priors = model.log_priors

    def predict(texts: pa.Array) -> list:
        if not len(log_priors):
            return [[UNDETERMINED] * len(texts), np.zeros(len(texts))]
        words, ngrams = _extract_features(texts)
        log_likelihoods = np.stack(
            [
                words.dot(ngrams.dot(log_probs))
                for log_probs in broadcast_log_probs.value
            ]
        )
        posteriors = softmax(log_likelihoods + log_priors[:, None])
        has_letters = (
            pc.match_substring_regex(texts, r"\pL")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        return [
            labels[np.where(has_letters, posteriors.argmax(axis=0), -1)],
            posteriors.max(axis=0) * has_letters,
        ]

    return map_texts(docs, predict, "lang_pred string, score double", keep)


def _extract_features(texts: pa.Array) -> tuple[Ragged, Ragged]:
    """Return sparse text-by-word and word-by-bucket matrices whose product gives the n-gram counts.

    Text is lowercased, and characters other than letters and combining marks are treated as spaces.
    """
    words = Words.of(pc.utf8_lower(texts))
    code_points = words.spelled()
    char_map = np.full(code_points.values.max(initial=0) + 1, SPACE, np.uint32)
    letters = [
        code
        for code in pc.unique(code_points.values).to_pylist()
        if unicodedata.category(chr(code))[0] in "LM"
    ]
    char_map[letters] = letters
    ngrams = hash_character_ngrams(
        Ragged(char_map[code_points.values], code_points.offsets),
        1,
        _MAX_NGRAM_SIZE,
        BUCKET_BITS,
    )
    return words.texts, ngrams


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros(1 << BUCKET_BITS))
    # Sort by language so that the texts in a chunk share more vocabulary.
    for chunk in pieces(batch.sort_by("lang") for batch in batches):
        for language in pc.unique(chunk["lang"]):
            words, ngrams = _extract_features(
                chunk["text"].filter(pc.equal(chunk["lang"], language))
            )
            weights = np.repeat(
                np.bincount(words.values, minlength=len(ngrams)), ngrams.lengths()
            )
            counts[language.as_py()] += np.bincount(
                ngrams.values, weights, 1 << BUCKET_BITS
            )
    for language, bucket_counts in counts.items():
        buckets = np.flatnonzero(bucket_counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(buckets)),
                "bucket": buckets,
                "seen": bucket_counts[buckets],
            }
        )
