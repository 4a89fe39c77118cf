"""SentencePiece encoding and decoding of a corpus, with the ``tokenizers`` library as the backend."""

import os
import re
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm.batches import map_texts, record_batch
from tallyhouse.llm.piece_model import SPACE_MARKER, PieceModel
from tallyhouse.llm.words import Ragged

# Limits for each Python worker's word cache: maximum word length in characters and total size in bytes.
_REMEMBERED_LENGTH = 32
REMEMBERED_BYTES = 20 << 20
# The backends allocate about 1 KB per word in a call, and the process rarely releases that memory.
_WORDS_PER_CALL = 2000
_WORD_ENTRY_SCHEMA = pa.schema(
    {"word": pa.string(), "ids": pa.list_(pa.int32()), "agreed": pa.bool_()}
)
# Matches the first space between two words. The dummy prefix restores it when the next word is encoded separately.
_WORD_BREAK = re.compile(
    f" (?<=[^ {SPACE_MARKER}] )(?=[ {SPACE_MARKER}]*+.)", re.DOTALL
)
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


def encode_texts(
    docs: DataFrame, model_path: str, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Tokenize each row's full ``text``, returning the ``keep`` columns, ``token_ids``, ``n_tokens`` and two checks.

    ``parity`` is true if SentencePiece produces the same ids for every word. ``round_trip`` is true if the ids decode
    to the original text, which fails when the model loses information by normalising or treating U+2581 as a space.

    Null and empty texts produce no ids and pass both checks. Duplicate rows are preserved, empty input gives empty
    output, and the new columns overwrite ``keep`` columns of the same name. No shuffle is required. Each task uses
    ``spark.task.cpus`` threads. The model file is read only on the driver.
    """
    codec = _Codec.load(docs.sparkSession, model_path)

    def encode(column: pa.Array) -> list:
        texts = [
            text.decode(errors="replace")
            for text in column.fill_null("").cast(pa.binary()).to_pylist()
        ]
        ids, parity = codec.encode(texts)
        return [
            ids.to_arrow(),
            ids.lengths(),
            parity,
            [text == decoded for text, decoded in zip(texts, codec.decode(ids))],
        ]

    return map_texts(
        docs,
        encode,
        "token_ids array<int>, n_tokens bigint, parity boolean, round_trip boolean",
        keep,
    )


def decode_tokens(df: DataFrame, model_path: str) -> DataFrame:
    """Decode ``token_ids`` into a ``text`` column, overwriting any existing one.

    A null array decodes to null. Control pieces, null ids and out-of-vocabulary ids are skipped, and each invalid
    UTF-8 byte is replaced with U+FFFD.
    """
    codec = _Codec.load(df.sparkSession, model_path)

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            lengths = id_lists.value_lengths().fill_null(0).to_numpy()
            texts = codec.decode(
                Ragged.of_lengths(id_lists.flatten().fill_null(-1).to_numpy(), lengths)
            )
            yield pc.if_else(id_lists.is_valid(), pa.array(texts, pa.string()), None)

    return df.withColumn("text", decode("token_ids"))


class _Codec:
    """Per-task encoder and decoder. Most words recur, so they are encoded and verified once and then cached."""

    def __init__(self, engines: Broadcast, model: PieceModel):
        self._engines = engines
        self._word_by_word = model.encodes_word_by_word()
        self._prefix = re.compile(
            b" *" if model.squeeze_spaces else b" ?" if model.dummy_prefix else b""
        )

    @classmethod
    def load(cls, spark: SparkSession, model_path: str) -> "_Codec":
        serialized = Path(model_path).read_bytes()
        model = PieceModel.parse(serialized)
        engines = {
            "tokenizer": model.tokenizer(),
            "original": SentencePieceProcessor(model_proto=serialized),
            "surfaces": pa.array(model.surfaces(), pa.binary()),
            # Word cache. Each worker process populates its own copy and reuses it across tasks.
            "known": _WORD_ENTRY_SCHEMA.empty_table(),
        }
        return cls(spark.sparkContext.broadcast(engines), model)

    def encode(self, texts: list[str]) -> tuple[Ragged, np.ndarray]:
        """Return each text's token ids and whether they match SentencePiece's output."""
        split_texts = (
            _WORD_BREAK.split(text) if self._word_by_word else [text] for text in texts
        )
        word_lists = pa.array(split_texts, pa.list_(pa.string()))
        dict_encoded = word_lists.flatten().dictionary_encode()
        words = Ragged.of_lengths(
            dict_encoded.indices.to_numpy(), word_lists.value_lengths().to_numpy()
        )

        entries = self._entries(dict_encoded.dictionary)
        ids = entries["ids"].combine_chunks().take(words.values)
        parity = words.reduce(
            np.logical_and, entries["agreed"].to_numpy()[words.values]
        )
        return (
            Ragged(ids.values.to_numpy(), ids.offsets.to_numpy()[words.offsets]),
            parity,
        )

    def decode(self, ids: Ragged) -> list[str]:
        surfaces = self._engines.value["surfaces"]
        ids = ids.where((ids.values >= 0) & (ids.values < len(surfaces)))
        joined = pc.binary_join(
            pa.ListArray.from_arrays(
                ids.offsets.astype(np.int32), surfaces.take(ids.values)
            ),
            b"",
        )
        return [
            _decode_utf8(raw[self._prefix.match(raw).end() :])
            for raw in joined.to_pylist()
        ]

    def _entries(self, words: pa.Array) -> pa.Table:
        """Return the entries for the given distinct words in input order, encoding any cache misses."""
        cache = self._engines.value["known"]
        hits = cache.filter(pc.is_in(cache["word"], words))
        misses = words.filter(pc.invert(pc.is_in(words, hits["word"])))
        batches = (
            misses.slice(start, _WORDS_PER_CALL).to_pylist()
            for start in range(0, len(misses), _WORDS_PER_CALL)
        )
        new_entries = pa.Table.from_batches(
            map(self._encode_words, batches), _WORD_ENTRY_SCHEMA
        )
        self._remember(new_entries)
        entries = pa.concat_tables([hits, new_entries])
        return entries.take(pc.index_in(words, entries["word"]))

    def _remember(self, entries: pa.Table) -> None:
        cache = self._engines.value["known"]
        cacheable = entries.filter(
            pc.less_equal(pc.utf8_length(entries["word"]), _REMEMBERED_LENGTH)
        )
        if len(cacheable) and cache.nbytes + cacheable.nbytes <= REMEMBERED_BYTES:
            self._engines.value["known"] = pa.concat_tables(
                [cache, cacheable]
            ).combine_chunks()

    def _encode_words(self, words: list[str]) -> pa.RecordBatch:
        """Return each word with its token ids and whether they match SentencePiece's output."""
        num_threads = TaskContext.get().cpus()
        os.environ.setdefault("RAYON_NUM_THREADS", str(num_threads))
        os.environ.setdefault("TOKENIZERS_PARALLELISM", str(num_threads > 1).lower())
        encodings = self._engines.value["tokenizer"].encode_batch_fast(
            words, add_special_tokens=False
        )
        actual = [encoding.ids for encoding in encodings]
        expected = self._engines.value["original"].encode(
            words, num_threads=num_threads
        )
        return record_batch(
            [
                words,
                actual,
                [ids == expected_ids for ids, expected_ids in zip(actual, expected)],
            ],
            _WORD_ENTRY_SCHEMA,
        )


def _decode_utf8(raw: bytes) -> str:
    try:
        return raw.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE.sub("�", raw.decode(errors="surrogateescape"))
