"""Pipeline that turns raw documents into a tokenised training mix.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages except the last return
the ``documents`` schema; extra columns are dropped. Every stage processes full texts, handles duplicate rows
consistently and returns empty output for empty input. Ties are broken by the lowest ``doc_id``. Rows with a null
``doc_id`` pass through until the mixing stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.language_id import (
    UNDETERMINED,
    identify_languages,
    train_language_model,
)
from tallyhouse.llm.line_dedup import dedup_lines
from tallyhouse.llm.minhash import drop_near_duplicates
from tallyhouse.llm.mixing import mix_sources
from tallyhouse.llm.queries import default_piece_model, read_corpus_table
from tallyhouse.llm.steps import StepMaterializer
from tallyhouse.llm.tokens import encode_texts

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents scoring below ``MIN_LANGUAGE_SCORE`` and fill null ``lang`` values with the prediction.

    Null texts and texts with no letters are also dropped. If no row has a ``lang`` label to train on, all are dropped.
    """
    predictions = identify_languages(
        docs, train_language_model(docs), keep=DOCUMENT_COLUMNS
    )
    accepted = predictions.where(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= MIN_LANGUAGE_SCORE)
    )
    return accepted.withColumn("lang", F.coalesce("lang", "lang_pred")).select(
        DOCUMENT_COLUMNS
    )


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicate lines, keeping the first occurrence, then drop documents with null or blank text."""
    deduped = StepMaterializer(spark).keep(
        dedup_lines(docs.select(DOCUMENT_COLUMNS)).select(DOCUMENT_COLUMNS)
    )
    return deduped.where(F.col("text").rlike(r"\S")).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ``doc_id`` in each near-duplicate cluster (80% similarity on five-word shingles, transitive).

    Documents with null or empty text are always kept.
    """
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def even_out_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the same total word count, downsampling large sources. A document sampled twice yields two rows.

    A null ``source`` is treated as a separate source. Rows with a null id or no words are never sampled.
    """
    return mix_sources(docs.select(DOCUMENT_COLUMNS))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as SentencePiece token ids. Null or empty text yields no tokens."""
    return encode_texts(docs, default_piece_model(), keep=["doc_id", "lang", "source"])


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", cut_repeated_lines),
    ("near_dedup", keep_one_of_near_duplicates),
    ("source_mixing", even_out_sources),
    ("sentencepiece", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output to shared storage for the next to read."""
    docs = read_corpus_table(spark, sf_dir)
    materializer = StepMaterializer(spark)
    for _, stage in STAGES:
        docs = materializer.keep(stage(spark, docs, sf_dir))
    return docs
