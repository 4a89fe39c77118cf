"""NumPy implementation of ``line_screen`` with a much lower cost per word. Numeric arrays are serialized as binary."""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import map_chunks, map_texts
from tallyhouse.llm.line_screen import CROWDED_FROM, FREQUENCY_BUCKETS, limit_partitions
from tallyhouse.llm.steps import StepMaterializer
from tallyhouse.llm.words import Ragged, Words
from tallyhouse.session import shuffle_partitions

_WIDE = ["rank", "previous", "doc_id", "low_bits", "high_bits"]
_NARROW = ["line_no", "size", "place"]
_POSTING_DTYPE = np.dtype(
    [*((name, np.int64) for name in _WIDE), *((name, np.int32) for name in _NARROW)]
)
_POSTINGS_PER_GROUP = 500_000
# If a word occurs in more lines of similar size than this, filtering is skipped and all its postings are candidates.
_MOST_NEIGHBOURS = 512
# Bit layout of a rank: the word's log frequency in the high bits, followed by its 32-bit hash.
_LEVEL_BITS, _HASH_BITS = 13, 32


def hashed_lines(texts: DataFrame) -> DataFrame:
    """Return each line that contains words, with a ``digest`` of its word set and the set's 32-bit word ``hashes``."""

    def hash_words(batch: pa.RecordBatch) -> list:
        lowered = [
            text.decode(errors="replace").lower()
            for text in batch["text"].cast(pa.binary()).to_pylist()
        ]
        lines = pc.split_pattern(pa.array(lowered), "\n")
        words = Words.of(lines.flatten())
        occurrences = np.sort(words.texts.owners() << _HASH_BITS | words.texts.values)
        sets = Ragged(occurrences.astype(np.uint32), words.texts.offsets).where(
            np.diff(occurrences, prepend=-1) > 0
        )
        hashes = words.vocabulary_hashes()[sets.values]

        docs = Ragged.of_lengths(sets.lengths(), lines.value_lengths().to_numpy())
        columns = [
            batch["doc_id"].take(docs.owners()),
            docs.places(),
            sets.reduce(np.add, hashes).view(np.int64),
        ]
        columns.append(_pack_rows(Ragged(hashes.astype(np.uint32), sets.offsets)))
        return [pc.filter(column, sets.lengths() > 0) for column in columns]

    return map_chunks(
        texts, hash_words, "doc_id bigint, line_no int, digest bigint, hashes binary"
    )


def described_lines(
    hashed: DataFrame, percent: int, steps: StepMaterializer
) -> DataFrame:
    """Compute each line's ``size``, ``prefix`` ranks and a 128-bit bitmap in which each word flips one bit."""
    counts = limit_partitions(hashed.select("hashes")).mapInArrow(
        _count_words, "bucket bigint, uses bigint"
    )
    counts = steps.keep(
        counts.groupBy("bucket").agg(F.sum("uses").alias("uses"))
    ).toArrow()
    frequency_table = np.zeros(FREQUENCY_BUCKETS, np.uint16)
    frequency_table[counts["bucket"].to_numpy()] = _quantize_frequency(
        counts["uses"].to_numpy()
    )
    broadcast_table = hashed.sparkSession.sparkContext.broadcast(frequency_table)

    def compute_features(column: pa.Array) -> list:
        sets = _unpack_rows(column, np.uint32)
        ranks = (
            broadcast_table.value[sets.values % FREQUENCY_BUCKETS].astype(np.uint64)
            << _HASH_BITS
            | sets.values
        )
        line_keys = sets.owners().astype(np.uint64) << (_LEVEL_BITS + _HASH_BITS)
        ordered = Ragged(np.sort(line_keys | ranks) ^ line_keys, sets.offsets)
        lengths = sets.lengths() * (100 - percent) // 100 + 1
        prefixes = Ragged.of_lengths(
            ordered.values[ordered.places() < np.repeat(lengths, sets.lengths())],
            lengths,
        )
        bit_masks = np.int64(1) << (sets.values & 63)
        is_high = sets.values >= 2**31
        bitmap_halves = (
            sets.reduce(np.bitwise_xor, bit_masks * in_half)
            for in_half in (~is_high, is_high)
        )
        return [sets.lengths(), *bitmap_halves, _pack_rows(prefixes)]

    feature_schema = "size int, low_bits bigint, high_bits bigint, prefix binary"
    return map_texts(
        hashed,
        compute_features,
        feature_schema,
        ["doc_id", "line_no", "digest"],
        ["hashes"],
    )


def suspect_postings(lines: DataFrame, percent: int) -> DataFrame:
    """Return one posting per line and prefix word for which another line with that word passes the filters.

    Postings are partitioned by word into groups of bounded size. Hot key postings are spread across the groups by
    ``doc_id`` and returned unfiltered.
    """
    estimated_postings = (
        lines.agg(F.sum("size") * (100 - percent) / 100 + F.count("*")).first()[0] or 0
    )
    num_groups = max(
        math.ceil(estimated_postings / _POSTINGS_PER_GROUP),
        2 * shuffle_partitions(lines.sparkSession),
    )
    min_hot_rank = int(_quantize_frequency(CROWDED_FROM)) << _HASH_BITS

    def partition_postings(batch: pa.RecordBatch) -> list:
        prefixes = _unpack_rows(batch["prefix"], np.int64)
        rank = prefixes.values
        line_idx = prefixes.owners()
        position = prefixes.places()
        group = (
            np.where(rank < min_hot_rank, rank, batch["doc_id"].to_numpy()[line_idx])
            % num_groups
        )
        order = np.argsort(group)
        postings = np.empty(len(rank), _POSTING_DTYPE)
        postings["rank"], postings["place"] = rank[order], position[order]
        postings["previous"] = np.where(position > 0, np.roll(rank, 1), -1)[order]
        for name in set(_POSTING_DTYPE.names).intersection(batch.schema.names):
            postings[name] = batch[name].to_numpy()[line_idx[order]]
        group_ids, counts = np.unique(group, return_counts=True)
        return [group_ids, _pack_rows(Ragged.of_lengths(postings, counts))]

    def filter_postings(group: pa.Table) -> pa.Table:
        postings = _unpack_rows(
            group["postings"].combine_chunks(), _POSTING_DTYPE
        ).values
        candidates = postings[
            _has_candidate_match(postings, percent) | (postings["rank"] >= min_hot_rank)
        ]
        columns = {
            name: pa.array(candidates[name].copy()) for name in _POSTING_DTYPE.names
        }
        return pa.table(
            columns
            | {
                "previous": pc.if_else(
                    candidates["previous"] < 0, None, columns["previous"]
                )
            }
        )

    partitioned = map_chunks(
        lines, partition_postings, "group bigint, postings binary", ["prefix"]
    )
    schema = ", ".join(
        [*(f"{name} bigint" for name in _WIDE), *(f"{name} int" for name in _NARROW)]
    )
    return partitioned.groupBy("group").applyInArrow(filter_postings, schema)


def _has_candidate_match(postings: np.ndarray, percent: int) -> np.ndarray:
    """Return a mask of the postings that have a candidate match.

    Postings are sorted by word and size, then each is compared with its successors until the length filter fails.
    """
    order = np.lexsort((postings["size"], postings["rank"]))
    names = ("rank", "size", "place", "previous", "low_bits", "high_bits")
    rank, size, pos, previous, low, high = (
        np.append(postings[name][order].astype(np.int64), -1) for name in names
    )
    low = low.view(np.uint64)
    high = high.view(np.uint64)
    suffix_len = size - pos

    matched = np.zeros(len(rank), bool)
    active = np.flatnonzero(
        suffix_len[:-1] * (100 + percent) >= 2 * size[:-1] * percent
    )
    for distance in range(1, _MOST_NEIGHBOURS + 1):
        neighbours = active + distance
        active = active[
            (rank[active] == rank[neighbours])
            & (size[active] * 100 >= size[neighbours] * percent)
        ]
        if not len(active):
            break
        x, y = active, active + distance
        hamming_distance = np.bitwise_count(low[x] ^ low[y]).astype(
            np.int64
        ) + np.bitwise_count(high[x] ^ high[y])
        x = x[
            hamming_distance * (100 + percent) <= (size[x] + size[y]) * (100 - percent)
        ]
        y = x + distance
        position_filter = (
            np.minimum(suffix_len[x], suffix_len[y]) * (100 + percent)
            >= (size[x] + size[y]) * percent
        )
        passing = x[
            position_filter & ((previous[x] != previous[y]) | (previous[x] < 0))
        ]
        matched[passing] = matched[passing + distance] = True

    result = np.empty(len(postings), bool)
    result[order] = (matched | np.isin(rank, rank[active]))[:-1]
    return result


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(FREQUENCY_BUCKETS, np.int64)
    for batch in batches:
        np.add.at(
            counts,
            _unpack_rows(batch["hashes"], np.uint32).values % FREQUENCY_BUCKETS,
            1,
        )
    buckets = np.flatnonzero(counts)
    yield pa.record_batch({"bucket": buckets, "uses": counts[buckets]})


def _quantize_frequency(uses: np.ndarray | int) -> np.ndarray:
    return np.minimum(np.log2(uses) * 256, 2**_LEVEL_BITS - 1).astype(np.uint16)


def _pack_rows(rows: Ragged) -> pa.Array:
    offsets = pa.py_buffer((rows.offsets * rows.values.itemsize).astype(np.int32))
    return pa.Array.from_buffers(
        pa.binary(),
        len(rows),
        [None, offsets, pa.py_buffer(rows.values.view(np.uint8))],
    )


def _unpack_rows(column: pa.Array, dtype: np.dtype) -> Ragged:
    values = np.frombuffer(
        pc.binary_join(pa.ListArray.from_arrays([0, len(column)], column), b"")[
            0
        ].as_buffer(),
        dtype,
    )
    return Ragged.of_lengths(
        values, pc.binary_length(column).to_numpy() // values.itemsize
    )
