"""Exact similarity search for windows that are near-duplicates of a window in an earlier document.

Uses prefix filtering (Xiao, Wang, Lin and Yu, 2008). With shingles sorted by ascending frequency, two similar windows
have their first common shingle within a short prefix of both, so only windows with overlapping prefixes are compared.
Windows that share only a small fragment never become candidates, however many there are. Windows are processed in
blocks of 64, and a subset of a block's windows is stored as a bitmask.
"""

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import map_chunks
from tallyhouse.llm.compact_windows import runs, spread
from tallyhouse.llm.repetition import Passage, PassageDedupConfig
from tallyhouse.llm.shared_keys import (
    is_new,
    lookup_shared_keys,
    map_doc_groups,
    pack_rows,
    aggregate_shared_keys,
)
from tallyhouse.llm.steps import StepMaterializer
from tallyhouse.llm.words import Ragged, shingles
from tallyhouse.operators.joins import lookup_join, many_to_many_join

BLOCKS_TYPE = "array<struct<block: int, words: binary, held: bigint, unmatched: bigint, partial: bigint>>"

_WINDOWS_PER_BLOCK = 64
_BLOCKS_PER_BATCH = 1024
_CANDIDATE_GROWTH_FACTOR = 16
_BLOCK = ["doc_id", "block"]
_OTHER_BLOCK = ["partner", "other_block"]
_POSTING_LIST_KEYS = ["shingle", "other_size", "other_room"]
_PENDING_CONDITION = "(unmatched | partial) != 0"
_PREFIX_SCHEMA = "doc_id bigint, block int, shingle bigint, size int, room int, unmatched bigint, partial bigint"
_MATCH_SCHEMA = "doc_id bigint, block int, first int, last int, first_word int, last_word int, alike bigint, whole bigint"


def build_window_blocks(
    texts: Ragged,
    indexed: np.ndarray,
    unmatched: np.ndarray,
    partial: np.ndarray,
    rule: PassageDedupConfig,
) -> tuple[np.ndarray, dict]:
    """Build the blocks that contain ``indexed`` windows, each with its words and some context on either side.

    An ``unmatched`` window needs any match, and a ``partial`` one needs a full match from its first word to its last.
    The flag arrays are aligned with the texts' words. Returns each block's row index in ``texts`` and the block fields,
    where ``held`` is the bitmask of indexed windows.
    """
    window_counts = np.maximum(texts.lengths() - rule.words + 1, 0)
    rows, blocks = spread(
        np.zeros(len(texts), np.int64), -(-window_counts // _WINDOWS_PER_BLOCK)
    )
    starts = (texts.offsets[rows] + blocks * _WINDOWS_PER_BLOCK)[:, None] + np.arange(
        _WINDOWS_PER_BLOCK
    )
    exists = starts < (texts.offsets[:-1] + window_counts)[rows, None]
    masks = [
        _pack_bitmasks(flags.take(starts, mode="clip") & exists).ravel()
        for flags in (indexed, unmatched, partial)
    ]
    non_empty = np.flatnonzero(masks[0])
    rows = rows[non_empty]
    positions = (
        starts[non_empty, :1] - rule.shingle_words + np.arange(_words_per_block(rule))
    )
    in_bounds = (positions >= texts.offsets[rows, None]) & (
        positions < texts.offsets[rows + 1, None]
    )
    words = (texts.values.take(positions, mode="clip") * in_bounds).ravel()
    fields = {
        "block": blocks[non_empty],
        "words": pack_rows(
            Ragged.of_lengths(words, [_words_per_block(rule)] * len(rows))
        ),
    }
    return rows, fields | {
        name: mask[non_empty]
        for name, mask in zip(("held", "unmatched", "partial"), masks)
    }


def assign_batches(blocks: DataFrame) -> DataFrame:
    """Assign each block a batch id (``lot``). Materialize the result before searching so the ids stay stable."""
    return blocks.withColumn(
        "lot", F.expr(f"monotonically_increasing_id() DIV {_BLOCKS_PER_BATCH}")
    )


def exclude_windows(blocks: DataFrame, windows: DataFrame) -> DataFrame:
    """Remove the windows identified by ``doc_id`` and start word ``first``, dropping blocks that become empty."""
    per_block = windows.groupBy(
        "doc_id", F.expr(f"int(first DIV {_WINDOWS_PER_BLOCK}) AS block")
    )
    masks = per_block.agg(F.expr("bit_or(shiftleft(1L, first)) AS gone")).hint(
        "shuffle_hash"
    )
    remaining = blocks.join(masks, _BLOCK, "left").withColumn(
        "held", F.expr("held & ~coalesce(gone, 0L)")
    )
    return remaining.where("held != 0").drop("gone")


def search_windows(
    blocks: DataFrame, rule: PassageDedupConfig, steps: StepMaterializer
) -> list[DataFrame]:
    """Find the runs of pending windows that match an earlier document, with their first and last common words.

    A window is first compared with the earliest document in the posting list of each of its prefix shingles. Only while
    it lacks the match it needs do later rounds add more candidates, eventually all of them. A large cluster of
    near-duplicates therefore costs a few comparisons per window. Returns one DataFrame per round that had candidates.
    """
    prefixes = _build_prefix_index(blocks, rule, steps)
    pending = prefixes.where(_PENDING_CONDITION)
    index_entries = prefixes.select(*_BLOCK, "shingle", "size", "room").toDF(
        *_OTHER_BLOCK, *_POSTING_LIST_KEYS
    )
    posting_stats = index_entries.groupBy(*_POSTING_LIST_KEYS).agg(
        F.count("*").alias("holders"), F.min("partner").alias("earliest")
    )
    pending_shingles = pending.groupBy("shingle").agg(F.max("doc_id").alias("latest"))
    posting_stats = steps.keep(
        posting_stats.join(pending_shingles, "shingle")
        .where("earliest < latest")
        .drop("latest")
    )

    candidate_filter = "earliest < doc_id AND size <= other_room AND other_size <= room"
    probes, probe_count = steps.keep_counted(
        lookup_join(pending, posting_stats, ["shingle"]).where(candidate_filter)
    )
    # A document has the same relative rank in all its posting lists, so a window's shingles yield the same few candidates.
    probe_rank = F.expr(
        "if(partner = earliest, 0, 1 + floor(pmod(xxhash64(partner), 1L << 32) / (1L << 32) * holders))"
    )
    postings = steps.keep(
        lookup_join(index_entries, posting_stats, _POSTING_LIST_KEYS).select(
            *_POSTING_LIST_KEYS, *_OTHER_BLOCK, probe_rank.alias("turn")
        )
    )

    results, rank_start, rank_stop = [], 0, 1
    while probe_count:
        candidates = many_to_many_join(
            probes,
            postings.where(F.col("turn").between(rank_start, rank_stop - 1)),
            _POSTING_LIST_KEYS,
        )
        pairs = candidates.where("partner < doc_id").groupBy(*_BLOCK, *_OTHER_BLOCK)
        pairs, pair_count = steps.keep_counted(
            pairs.agg(F.expr("bit_or(unmatched | partial) AS wanted"))
        )
        if pair_count:
            matches = steps.keep(_match_block_pairs(pairs, blocks, rule))
            results.append(matches.drop("block", "alike", "whole"))
            probes = _filter_pending_probes(probes, matches)
        probes, probe_count = steps.keep_counted(
            probes.where(F.col("holders") >= rank_stop)
        )
        rank_start = rank_stop
        rank_stop = rank_stop * _CANDIDATE_GROWTH_FACTOR
    return results


def _build_prefix_index(
    blocks: DataFrame, rule: PassageDedupConfig, steps: StepMaterializer
) -> DataFrame:
    """Index the prefix shingles of each block's windows, excluding shingles that occur in only one document."""

    def emit_shingle_counts(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        hashes, rows, positions = _get_indexed_shingles(batch, rule)
        return (
            hashes[rows, positions],
            batch["doc_id"].to_numpy()[rows],
            np.ones(len(rows), np.int64),
        )

    with StepMaterializer(blocks.sparkSession) as count_steps:
        counts = aggregate_shared_keys(
            blocks,
            emit_shingle_counts,
            blocks.count() * (_WINDOWS_PER_BLOCK + rule.width - 1),
            count_steps,
            add_up=True,
        )
        return steps.keep(
            map_doc_groups(
                blocks,
                counts,
                lambda batch, stats: _select_prefix_shingles(batch, stats, rule),
                _PREFIX_SCHEMA,
            )
        )


def _get_indexed_shingles(
    batch: pa.RecordBatch, rule: PassageDedupConfig
) -> tuple[np.ndarray, ...]:
    """Return each block's shingle hashes, and the row indices and positions of those inside an indexed window."""
    hashes = _unpack_blocks(batch["words"], rule).shingles[
        :, rule.shingle_words : -rule.shingle_words
    ]
    cumulative_starts = np.cumsum(
        np.pad(_unpack_bitmasks(batch["held"]), ((0, 0), (rule.width, rule.width - 1))),
        axis=1,
    )
    return hashes, *np.nonzero(
        cumulative_starts[:, rule.width :] > cumulative_starts[:, : -rule.width]
    )


def _select_prefix_shingles(
    batch: pa.RecordBatch, stats: np.ndarray, rule: PassageDedupConfig
) -> list:
    """Return each prefix shingle with its window's set ``size`` and the maximum set size of a match (``room``).

    If this is two windows' first common shingle, only later shingles can also be shared, which is too few for a larger
    set to match. A block's windows share one row per shingle, with the loosest bounds; windows that can match a set of
    any size share a separate row.
    """
    hashes, block_idx, positions = _get_indexed_shingles(batch, rule)
    shared, stats = lookup_shared_keys(hashes[block_idx, positions], stats)
    block_idx = block_idx[shared]
    positions = positions[shared]
    counts, seen = np.zeros(hashes.shape, np.int64), np.zeros(hashes.shape, bool)
    counts[block_idx, positions], seen[block_idx, positions] = (
        stats["value"],
        stats["earliest"] < batch["doc_id"].to_numpy()[block_idx],
    )
    # A full match is only possible if the window's first and last shingles both occur in earlier documents.
    pending_flags = (
        _unpack_bitmasks(batch["unmatched"]),
        _unpack_bitmasks(batch["partial"])
        & seen[:, :_WINDOWS_PER_BLOCK]
        & seen[:, -_WINDOWS_PER_BLOCK:],
    )

    order = np.lexsort((hashes, counts))
    hashes, counts = (
        np.take_along_axis(values, order, 1) for values in (hashes, counts)
    )
    ranks = np.empty(hashes.shape, np.int32)
    np.put_along_axis(
        ranks,
        order,
        np.maximum.accumulate(is_new(hashes) * np.arange(hashes.shape[1]), axis=1),
        1,
    )
    rows, starts = np.nonzero(_unpack_bitmasks(batch["held"]))
    windows = np.sort(sliding_window_view(ranks, rule.width, axis=1)[rows, starts])
    is_first = is_new(windows)
    sizes = np.count_nonzero(is_first, axis=1)
    # Move duplicate shingles to the end so that each window starts with its prefix.
    with_duplicates = np.flatnonzero(sizes < rule.width)
    windows[with_duplicates] = np.sort(
        np.where(is_first[with_duplicates], windows[with_duplicates], hashes.shape[1])
    )
    windows = windows[:, : rule.width - rule.percent * rule.width // 100 + 1]
    max_overlap = sizes[:, None] - np.arange(windows.shape[1])
    is_shared = windows >= np.count_nonzero(counts == 0, axis=1)[rows, None]
    window_idx, positions = np.nonzero(
        is_shared & (100 * max_overlap >= rule.percent * max_overlap[:, :1])
    )

    rows, starts, ranks, sizes = (
        rows[window_idx],
        starts[window_idx],
        windows[window_idx, positions],
        sizes[window_idx],
    )
    max_match_sizes = np.minimum(
        max_overlap[window_idx, positions] * (100 + rule.percent) // rule.percent
        - sizes,
        rule.width,
    )
    keys = 2 * (rows * hashes.shape[1] + ranks) + (max_match_sizes == rule.width)
    order = np.argsort(keys)
    group_starts = np.flatnonzero(is_new(keys[order]))
    return [
        *(batch[name].take(rows[order[group_starts]]) for name in _BLOCK),
        hashes[rows, ranks][order[group_starts]].view(np.int64),
        np.minimum.reduceat(sizes[order], group_starts),
        np.maximum.reduceat(max_match_sizes[order], group_starts),
        *(
            np.bitwise_or.reduceat(
                (flags[rows, starts].astype(np.int64) << starts)[order], group_starts
            )
            for flags in pending_flags
        ),
    ]


def _match_block_pairs(
    pairs: DataFrame, blocks: DataFrame, rule: PassageDedupConfig
) -> DataFrame:
    """Compare each block's pending (``wanted``) windows with all indexed windows of its candidate block."""

    def compare_batch(batch: pa.RecordBatch) -> list:
        probes, candidates = (
            map(Passage, *_unpack_blocks(batch[name], rule))
            for name in ("words", "other_words")
        )
        block_keys = zip(*(batch[name].to_pylist() for name in _BLOCK))
        rows = []
        starts = np.arange(_WINDOWS_PER_BLOCK) + rule.shingle_words
        flags = (_unpack_bitmasks(batch[name]) for name in ("wanted", "held"))
        for (doc_id, block), probe, candidate, pending, indexed in zip(
            block_keys, probes, candidates, *flags
        ):
            is_similar = np.zeros(_WINDOWS_PER_BLOCK, bool)
            is_similar[pending] = _has_similar_window(
                probe.shingles,
                starts[pending],
                candidate.shingles,
                starts[indexed],
                rule,
            )
            for first, last in (starts[list(run)] for run in runs(is_similar)):
                first_word, last_word = rule.common_span(probe, first, last, candidate)
                is_full_match = (starts >= first_word) & (
                    starts + rule.words - 1 <= last_word
                )
                positions = (
                    np.array([first, last, first_word, last_word])
                    + block * _WINDOWS_PER_BLOCK
                    - rule.shingle_words
                )
                rows.append(
                    (
                        doc_id,
                        block,
                        *positions,
                        *_pack_bitmasks(is_similar),
                        *_pack_bitmasks(is_full_match),
                    )
                )
        return list(np.array(rows, np.int64).reshape(-1, 8).T)

    candidate_blocks = blocks.select(*_BLOCK, "words", "held").toDF(
        *_OTHER_BLOCK, "other_words", "held"
    )
    with_probe_words = lookup_join(pairs, blocks.select(*_BLOCK, "words"), _BLOCK)
    enriched_pairs = lookup_join(
        with_probe_words, candidate_blocks, _OTHER_BLOCK, keys_like=pairs
    )
    return map_chunks(
        enriched_pairs, compare_batch, _MATCH_SCHEMA, ["words", "other_words"]
    )


def _has_similar_window(
    hashes: np.ndarray,
    starts: np.ndarray,
    candidate_hashes: np.ndarray,
    candidate_starts: np.ndarray,
    rule: PassageDedupConfig,
) -> np.ndarray:
    """Return whether each window meets the Jaccard similarity threshold with any candidate window."""
    distinct_hashes, shingle_ids = np.unique(
        np.concatenate([hashes, candidate_hashes]), return_inverse=True
    )
    all_starts = np.concatenate([starts, len(hashes) + candidate_starts])
    membership = np.zeros((len(all_starts), len(distinct_hashes)), np.float32)
    membership[
        np.arange(len(all_starts))[:, None],
        shingle_ids[all_starts[:, None] + np.arange(rule.width)],
    ] = 1
    probe_sets = membership[: len(starts)]
    candidate_sets = membership[len(starts) :]
    size_sums = probe_sets.sum(axis=1)[:, None] + candidate_sets.sum(axis=1)
    return (
        (100 + rule.percent) * (probe_sets @ candidate_sets.T)
        >= rule.percent * size_sums
    ).any(axis=1)


def _filter_pending_probes(probes: DataFrame, matches: DataFrame) -> DataFrame:
    matched_masks = matches.groupBy(*_BLOCK).agg(
        F.bit_or("alike").alias("alike"), F.bit_or("whole").alias("whole")
    )
    pending_masks = {
        "unmatched": F.expr("unmatched & ~coalesce(alike, 0)"),
        "partial": F.expr("partial & ~coalesce(whole, 0)"),
    }
    return (
        probes.join(matched_masks, _BLOCK, "left")
        .withColumns(pending_masks)
        .where(_PENDING_CONDITION)
        .drop("alike", "whole")
    )


def _words_per_block(rule: PassageDedupConfig) -> int:
    return _WINDOWS_PER_BLOCK + rule.words - 1 + 2 * rule.shingle_words


def _unpack_blocks(column: pa.Array, rule: PassageDedupConfig) -> Passage:
    """Decode packed blocks into word and shingle matrices with one row per block."""
    words = np.frombuffer(b"".join(column.to_pylist()), np.uint64)
    hashes = shingles(
        Ragged.of_lengths(words, [_words_per_block(rule)] * len(column)),
        rule.shingle_words,
    ).values
    return Passage(words.reshape(len(column), -1), hashes.reshape(len(column), -1))


def _pack_bitmasks(flags: np.ndarray) -> np.ndarray:
    return np.packbits(flags, axis=-1, bitorder="little").view(np.int64)


def _unpack_bitmasks(masks: pa.Array) -> np.ndarray:
    return (
        np.unpackbits(masks.to_numpy().view(np.uint8), bitorder="little")
        .view(bool)
        .reshape(-1, _WINDOWS_PER_BLOCK)
    )
