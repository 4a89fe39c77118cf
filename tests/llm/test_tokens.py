import random
import struct
import tracemalloc
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    UNIGRAM,
    UNKNOWN,
    PieceModel,
)
from tallyhouse.llm.queries import default_piece_model, read_corpus_table
from tallyhouse.llm.tokens import _Codec, decode_tokens, encode_texts
from tests.llm.corpus import documents, generate_text, records
from tests.support import to_sorted_tuples, get_sample_dir


def generate_edge_case_texts(count):
    rng = random.Random(0)
    parts = [
        *"abe .,\n\t\r\x00▁é́ß漢𝄞🙂-=",
        "  ",
        " " * 17,
        "the",
        "ing",
        "<s>",
        "</s>",
        "<unk>",
        "<0x41>",
        "===",
        "ааа",
    ]
    return ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(count)]


def field(field_number, value):
    def encode_varint(n):
        return (
            bytes([n]) if n < 0x80 else bytes([n & 0x7F | 0x80]) + encode_varint(n >> 7)
        )

    if isinstance(value, float):
        return encode_varint(field_number * 8 + 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return encode_varint(field_number * 8) + encode_varint(value)
    return encode_varint(field_number * 8 + 2) + encode_varint(len(value)) + value


def build_unigram_model(algorithm=UNIGRAM):
    """Serialize a synthetic SentencePiece model that collapses extra spaces and uses byte fallback."""
    rng = random.Random(1)
    pieces = [("<unk>", 0.0, UNKNOWN), ("<s>", 0.0, CONTROL), ("</s>", 0.0, CONTROL)]
    pieces += [(f"<0x{byte:02X}>", 0.0, BYTE) for byte in range(256)]
    texts = [
        *"▁abethings<>/=.,x041uk",
        "▁a",
        "ab",
        "▁the",
        "the",
        "he",
        "ing",
        "be",
        "▁be",
    ]
    pieces += [(text, rng.uniform(-9, -2), NORMAL) for text in texts]
    entries = (
        field(1, field(1, text.encode()) + field(2, score) + field(3, kind))
        for text, score, kind in pieces
    )
    return (
        b"".join(entries)
        + field(2, field(3, algorithm) + field(35, 1))
        + field(3, field(1, b"identity"))
    )


@pytest.fixture(params=["bpe", "unigram"])
def model_path(request, tmp_path):
    (tmp_path / "unigram.model").write_bytes(build_unigram_model())
    return (
        default_piece_model()
        if request.param == "bpe"
        else str(tmp_path / "unigram.model")
    )


@pytest.fixture
def codec(spark, monkeypatch):
    """Load the executor-side codec in the test process, using a stubbed TaskContext."""
    monkeypatch.setattr(TaskContext, "get", lambda: SimpleNamespace(cpus=lambda: 1))
    return _Codec.load(spark, default_piece_model())


def test_rebuilt_tokenizer_matches_sentencepiece_on_full_texts(model_path):
    tokenizer = PieceModel.parse(Path(model_path).read_bytes()).tokenizer()
    reference = SentencePieceProcessor(model_path)
    for text in generate_edge_case_texts(3000):
        ids = tokenizer.encode(text).ids
        assert ids == reference.encode(text), repr(text)
        assert "▁" in text or tokenizer.decode(ids) == reference.decode(ids), repr(text)


def test_corpus_encoding_and_decoding_match_sentencepiece(spark, model_path):
    sample = [
        row.text
        for row in read_corpus_table(spark, get_sample_dir("sf0.001")).collect()
    ]
    texts = [
        *generate_edge_case_texts(1500),
        *sample,
        generate_text(1, 250_000),
        "x" * 20_000,
        None,
    ]
    docs = documents(spark, [*enumerate(texts), (None, "a"), (None, "a")]).withColumn(
        "n_tokens", F.lit("mine")
    )
    encoded_df = encode_texts(
        docs.withColumn("original", F.col("text")),
        model_path,
        keep=["original", "n_tokens"],
    )
    rows = records(decode_tokens(encoded_df, model_path))
    reference = SentencePieceProcessor(model_path)
    assert len(rows) == len(texts) + 2
    for row in rows:
        text = row["original"] or ""
        assert row["token_ids"] == reference.encode(text) and row["parity"], repr(text)
        assert row["text"] == reference.decode(row["token_ids"]), repr(text)
        assert (row["n_tokens"], row["round_trip"]) == (
            len(row["token_ids"]),
            row["text"] == text,
        )


def test_word_cache_has_low_memory_overhead(codec):
    num_words = 50_000
    text = " ".join(f"w{i}" for i in range(num_words))
    codec.encode(["the first text loads the model"])
    baseline_bytes = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        codec.encode([text])
        retained_bytes = (
            tracemalloc.get_traced_memory()[0]
            + pa.total_allocated_bytes()
            - baseline_bytes
        )
    finally:
        tracemalloc.stop()
    assert retained_bytes / num_words < 60


def test_encodes_correctly_when_word_cache_is_full(codec, monkeypatch):
    monkeypatch.setattr("tallyhouse.llm.tokens.REMEMBERED_BYTES", 200_000)
    reference = SentencePieceProcessor(default_piece_model())
    codec.encode([""])
    baseline_bytes = pa.total_allocated_bytes()
    for text in (generate_text(seed, 3000, vocabulary=50_000) for seed in range(10)):
        assert codec.encode([text])[0].values.tolist() == reference.encode(text)
    assert pa.total_allocated_bytes() - baseline_bytes < 250_000


def test_reports_tokenizer_backend_mismatch(spark, monkeypatch):
    mismatched_tokenizer = PieceModel.parse(build_unigram_model()).tokenizer()
    monkeypatch.setattr(PieceModel, "tokenizer", lambda _: mismatched_tokenizer)
    docs = documents(spark, [(1, "the thing"), (2, ""), (3, "the")], partitions=1)
    encoded_df = encode_texts(docs, default_piece_model())
    assert to_sorted_tuples(encoded_df, "doc_id", "parity", "round_trip") == [
        (1, False, False),
        (2, True, True),
        (3, False, False),
    ]


def test_decode_handles_null_special_and_invalid_token_ids(spark):
    word_ids = SentencePieceProcessor(default_piece_model()).encode("word")
    truncated_char_ids = [3 + 0xE2, 3 + 0x96]
    sequences = [
        None,
        [],
        [1, *word_ids, 2],
        [None, -5, 10**6, *word_ids],
        [*word_ids, *truncated_char_ids],
    ]
    df = spark.createDataFrame(
        list(enumerate(sequences)), "number int, token_ids array<int>"
    )
    texts = [
        text
        for _, text in to_sorted_tuples(
            decode_tokens(df, default_piece_model()), "number", "text"
        )
    ]
    assert texts == [None, "", "word", "word", "word��"]
    assert (
        to_sorted_tuples(encode_texts(documents(spark, []), default_piece_model()))
        == []
    )


@pytest.mark.parametrize(
    "content",
    [
        b"",
        b"plain text, not a model",
        build_unigram_model()[:-3],
        build_unigram_model(algorithm=4),
    ],
)
def test_rejects_invalid_or_unsupported_model_files(content):
    with pytest.raises(ValueError):
        PieceModel.parse(content)
