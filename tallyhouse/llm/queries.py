"""Corpus queries over a directory of Parquet tables: ``documents``, ``labels``, ``embeddings`` and ``pages``."""

import os
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.language_id import identify_languages, train_language_model
from tallyhouse.llm.line_dedup import dedup_lines
from tallyhouse.llm.minhash import MinHashConfig, cluster_near_duplicates
from tallyhouse.llm.mixing import plan_mix
from tallyhouse.llm.passages import dedup_passages
from tallyhouse.llm.quality import score_quality, train_quality_model
from tallyhouse.llm.tokens import encode_texts
from tallyhouse.llm.top_k import top_matches
from tallyhouse.llm.warc import PAGE_URN, read_archives, write_archives
from tallyhouse.sources.scratch import Scratch

QUALITY_THRESHOLD = 0.7


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def default_piece_model() -> str:
    """Return the path of the default SentencePiece model, based on the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def held_out() -> Column:
    """Return a predicate selecting the 25% of documents held out from training for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using 80% similarity on two-word shingles."""
    return cluster_near_duplicates(
        read_corpus_table(spark, data_dir), MinHashConfig(shingle_words=2)
    )


def texts_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are at least 80% similar to an earlier line in the corpus."""
    deduped = dedup_lines(read_corpus_table(spark, data_dir).select("doc_id", "text"))
    return deduped.withColumn("n_removed", F.size("removed_lines"))


def temperature_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per sample of a corpus-sized training stream, rebalancing sources by temperature sampling."""
    return plan_mix(read_corpus_table(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the documents that are not held out."""
    docs = read_corpus_table(spark, data_dir).withColumn("held_out", held_out())
    return identify_languages(
        docs, train_language_model(docs.where("NOT held_out")), ["doc_id", "held_out"]
    )


def nearest_vectors(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Find the top ``k`` neighbours of every 50th embedding by inner product, with components quantised to 1/256."""
    is_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    weights = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")))
    vectors = (
        read_corpus_table(spark, data_dir, "embeddings")
        .where(is_finite)
        .select("vec_id", weights.alias("weights"))
    )
    return top_matches(vectors.where("vec_id % 50 = 0"), vectors, k)


def document_tokens(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode each document as token ids, with SentencePiece parity and round-trip checks."""
    return encode_texts(
        read_corpus_table(spark, data_dir), model_path or default_piece_model()
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's quality score and class with a model trained on the labels that are not held out."""
    docs = read_corpus_table(spark, data_dir).withColumn("held_out", held_out())
    model = train_quality_model(
        docs, read_corpus_table(spark, data_dir, "labels").where(~held_out())
    )
    scored = score_quality(docs, model, ["doc_id", "held_out"])
    return scored.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives with payload deduplication, then read the records back."""
    archive_dir = Scratch(spark).path("archives")
    write_archives(
        read_corpus_table(spark, data_dir, "pages"), archive_dir, datetime.now(UTC)
    )

    def to_page_id(col_name: str) -> Column:
        return F.replace(col_name, F.lit(PAGE_URN)).try_cast("bigint")

    records = read_archives(spark, archive_dir).withColumns(
        {"page_id": to_page_id("record_id"), "refers_to": to_page_id("refers_to")}
    )
    return records.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "fault",
    )


def texts_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that match an earlier document exactly or with at least 80% similarity."""
    return dedup_passages(read_corpus_table(spark, data_dir))
