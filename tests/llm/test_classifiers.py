import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import quality
from tallyhouse.llm.language_id import identify_languages, train_language_model
from tallyhouse.llm.quality import TrainingConfig, score_quality, train_quality_model
from tallyhouse.llm.queries import (
    document_languages,
    document_quality,
    held_out,
    read_corpus_table,
)
from tests.llm.corpus import index_by_id, documents, generate_text
from tests.support import make_dataframe, to_sorted_tuples, get_sample_dir

LABELS_SCHEMA = "doc_id bigint, quality int"


def ngrams(text):
    padded = [f" {word} " for word in text.split()]
    grams = (
        word[start : start + n]
        for word in padded
        for n in range(1, 5)
        for start in range(len(word) - n + 1)
    )
    return [gram for gram in grams if gram != " "]


def test_language_scores_match_naive_bayes_posteriors(spark):
    train_rows = [
        (1, "the hen then", "en"),
        (2, "he ran", "en"),
        (3, "der herr über", "de"),
        (4, None, "fr"),
        (5, "x"),
    ]
    model = train_language_model(
        documents(spark, train_rows, "doc_id bigint, text string, lang string")
    )

    def joint_score(lang, text):
        examples = [example for _, example, label in train_rows[:3] if label == lang]
        counts = Counter(ngrams(" ".join(examples)))
        return len(examples) * math.prod(
            (counts[gram] + 0.1) / (counts.total() + 0.1 * 2**18)
            for gram in ngrams(text)
        )

    rows = [
        (1, "HER, 42 n!"),
        (2, None),
        (3, ""),
        (4, "12 + 3́"),
        (None, "über " * 300_000),
        (1, "HER, 42 n!"),
    ]
    docs_df = documents(spark, rows).withColumn("score", F.lit("mine"))
    de_posterior = pytest.approx(
        joint_score("de", "her n")
        / (joint_score("de", "her n") + joint_score("en", "her n")),
        rel=1e-3,
    )
    predictions = to_sorted_tuples(
        identify_languages(docs_df, model, keep=["doc_id", "score"])
    )
    assert (
        model.languages == ["de", "en"]
        and predictions[0] == (None, "de", 1.0)
        and predictions[1] == predictions[2]
    )
    assert predictions[2:] == [
        (1, "de", de_posterior),
        (2, "und", 0),
        (3, "und", 0),
        (4, "und", 0),
    ]


def test_language_id_handles_ties_and_empty_inputs(spark):
    tied_df = documents(
        spark,
        [(1, "same", "nl"), (2, "same", "af")],
        "doc_id bigint, text string, lang string",
    )
    assert to_sorted_tuples(
        identify_languages(tied_df, train_language_model(tied_df))
    ) == [(1, "af", 0.5), (2, "af", 0.5)]
    assert to_sorted_tuples(
        identify_languages(tied_df, train_language_model(tied_df.limit(0)))
    ) == [(1, "und", 0), (2, "und", 0)]
    assert (
        to_sorted_tuples(
            identify_languages(tied_df.limit(0), train_language_model(tied_df))
        )
        == []
    )


@pytest.fixture(scope="module")
def misleading_dir(spark, tmp_path_factory):
    """Write the sample tables with mislabelled held-out rows to detect leakage into training."""
    data_dir = tmp_path_factory.mktemp("misleading")
    for table, column, wrong_label in [
        ("documents", "lang", F.lit("xx")),
        ("labels", "quality", 1 - F.col("quality")),
    ]:
        df = read_corpus_table(spark, get_sample_dir("sf0.01"), table)
        mislabelled_df = df.withColumn(
            column, F.when(held_out(), wrong_label).otherwise(df[column])
        )
        mislabelled_df.write.parquet(f"{data_dir}/{table}.parquet")
    return str(data_dir)


def test_language_accuracy_on_held_out_set(spark, misleading_dir):
    predictions_df = document_languages(spark, misleading_dir).join(
        read_corpus_table(spark, get_sample_dir("sf0.01")), "doc_id"
    )
    is_correct = [
        predicted == lang
        for _, predicted, lang in to_sorted_tuples(
            predictions_df.where("held_out"), "doc_id", "lang_pred", "lang"
        )
    ]
    assert len(is_correct) > 200 and sum(is_correct) / len(is_correct) > 0.98


def test_quality_recall_per_class_on_held_out_set(spark, misleading_dir):
    labels_df = read_corpus_table(spark, get_sample_dir("sf0.01"), "labels")
    predictions_df = (
        document_quality(spark, misleading_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
    )
    recalls = dict(
        to_sorted_tuples(
            predictions_df.groupBy("quality").agg(
                F.expr("avg(int(predicted = quality))")
            )
        )
    )
    assert recalls[0] > 0.85 and recalls[1] > 0.95


def test_quality_scoring_handles_edge_cases_and_column_name_collisions(spark):
    rows = [
        (n, generate_text(n, 40, vocabulary=50).replace(" ", " $$$ " if n % 2 else " "))
        for n in range(60)
    ]
    labels_df = make_dataframe(
        spark,
        LABELS_SCHEMA,
        [
            *((n, 1 - n % 2) for n in range(40)),
            (None, 1),
            (41, None),
            (42, 7),
            (999, 0),
        ],
    )
    edge_case_rows = [(100, None), (101, ""), (None, "w1 $$$ " * 200_000), rows[59]]
    docs_df = documents(spark, rows + edge_case_rows).withColumns(
        {"score": F.lit("mine"), "quality": F.lit(1)}
    )
    scored_df = score_quality(
        docs_df, train_quality_model(docs_df, labels_df), keep=["doc_id", "score"]
    )
    scores = {doc_id: row["score"] for doc_id, row in index_by_id(scored_df).items()}
    assert (
        scored_df.count() == 64
        and 0 < scores[100] == scores[101] < 1
        and scores[None] < 0.3
    )
    assert all((scores[n] > 0.7) == (n % 2 == 0) for n in range(40, 60))

    empty_model = train_quality_model(docs_df.limit(0), labels_df)
    assert set(to_sorted_tuples(score_quality(docs_df, empty_model), "score")) == {
        (0.5,)
    }
    assert not to_sorted_tuples(score_quality(docs_df.limit(0), empty_model))


def test_training_sample_respects_limits_without_truncating_texts(spark):
    docs_df = documents(
        spark, [(n, "x" * (5000 if n % 5 == 0 else 100)) for n in range(100)]
    )
    labels_df = make_dataframe(spark, LABELS_SCHEMA, [(n, n % 2) for n in range(100)])
    sample = quality._sample_labelled_docs(
        docs_df, labels_df, TrainingConfig(sample_rows=30, sample_bytes=1500)
    )
    assert sample["text"].to_pylist() == ["x" * 100] * 15
    assert (
        quality._sample_labelled_docs(
            docs_df, labels_df, TrainingConfig(sample_rows=30)
        ).num_rows
        == 30
    )
