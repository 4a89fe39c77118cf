from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tallyhouse.llm.queries import default_piece_model
from tests.llm.corpus import documents, generate_text, records


def test_pipeline_applies_every_stage(spark, tmp_path, monkeypatch):
    notice = "all rights reserved by the made up press"
    story = generate_text(1, 120)
    words = story.split()
    rows = [
        (1, f"{story}\n{notice}", "en", "books"),
        (2, f"{generate_text(2, 40)}\n{notice}", None, "books"),
        (3, story, "en", "books"),
        (4, f"{' '.join(words[:60])}\n{' '.join(words[60:])}", "en", "books"),
        (5, "1234 5678", "en", "books"),
        (6, None, None, None),
        (7, "", "en", "books"),
        *[(8, generate_text(8, 200) + "long" * 50_000, "en", None)] * 2,
        (None, generate_text(3, 20), "en", "web"),
        *((doc_id, generate_text(doc_id, 50), "en", "web") for doc_id in range(10, 50)),
    ]
    docs = documents(
        spark, rows, "doc_id bigint, text string, lang string, source string"
    )
    colliding_columns = dict.fromkeys(
        ["score", "removed_lines", "kept", "epoch", "token_ids"], F.lit("mine")
    )
    docs = docs.withColumn("n_chars", F.length("text").cast("bigint"))
    docs.withColumns(colliding_columns).write.parquet(f"{tmp_path}/documents.parquet")
    inputs = []

    def capture_input(stage):
        return lambda spark, docs, sf_dir: inputs.append(records(docs)) or stage(
            spark, docs, sf_dir
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    token_rows = records(corpus_pipeline.run(spark, str(tmp_path)))

    non_web_ids = [
        sorted(row["doc_id"] for row in stage_rows if row["source"] != "web")
        for stage_rows in inputs
    ]
    assert non_web_ids[:4] == [
        [*range(1, 9), 8],
        [1, 2, 3, 4, 8, 8],
        [1, 2, 4, 8, 8],
        [1, 2, 8, 8],
    ]
    # The two small sources are upsampled to two epochs, while the web source is downsampled.
    assert non_web_ids[4] == [1, 1, 2, 2, 8, 8, 8, 8]
    assert [
        any(row["doc_id"] is None for row in stage_rows) for stage_rows in inputs
    ] == [True] * 4 + [False]
    assert all(list(stage_rows[0]) == docs.columns for stage_rows in inputs[1:])
    mixed = {row["doc_id"]: row for row in inputs[-1]}
    encoder = SentencePieceProcessor(default_piece_model())
    assert (
        list(mixed[2].values())
        == [2, generate_text(2, 40), "en", "books", len(generate_text(2, 40))]
        and len(mixed) < 43
    )
    assert len(token_rows) == len(inputs[-1])
    assert all(
        row["token_ids"] == encoder.encode(mixed[row["doc_id"]]["text"])
        for row in token_rows
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    documents(spark, [], schema).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
