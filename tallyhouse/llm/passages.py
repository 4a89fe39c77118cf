"""Substring deduplication: remove passages that are exact or near duplicates of text in an earlier document.

1. For each of several hash functions, a text's windows are grouped into compact windows by their min-hash.
2. A compact window whose min-hash occurs in several documents is paired with the earliest of them. A passage shared by
   a million documents therefore produces a million candidates rather than all pairs.
3. Where these windows overlap for enough hash functions, the text is verified against the paired positions.
4. The earliest document may share only a fragment. Windows that collide under every hash function but have no exact
   match there are therefore grouped with each other by content, so no exact duplicate is missed.
5. After excluding exact duplicates, the windows that collide under enough hash functions are searched against each
   other. Any window still unmatched is thus compared with every earlier document that could match, at every position.
"""

import re
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.alignment import compare_segments
from tallyhouse.llm.batches import map_chunks, map_texts
from tallyhouse.llm.compact_windows import (
    build_cartesian_nodes,
    count_interval_coverage,
    runs,
    spread,
    window_digests,
)
from tallyhouse.llm.fingerprints import SPANS_TYPE
from tallyhouse.llm.repetition import PassageDedupConfig, hashed_words
from tallyhouse.llm.shared_keys import (
    is_new,
    lookup_shared_keys,
    map_doc_groups,
    pack_rows,
    aggregate_shared_keys,
    unpack_rows,
)
from tallyhouse.llm.steps import StepMaterializer
from tallyhouse.llm.window_search import (
    BLOCKS_TYPE,
    assign_batches,
    search_windows,
    build_window_blocks,
    exclude_windows,
)
from tallyhouse.llm.words import WORD_PATTERN, Ragged, shingles
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.merge import union_all
from tallyhouse.sources.scratch import observe_metrics

_REQUESTS_PER_GROUP = 256
# When a segment's partner is its own document, the shift column instead flags how many hash functions collide on it.
_ENOUGH, _ALL = 0, 1
_WINDOWS_SCHEMA = "lot bigint, doc_id bigint, windows binary"
_CANDIDATES_SCHEMA = "doc_id bigint, partner bigint, shift int, first int, last int"
_VERIFICATION_SCHEMA = (
    "found array<struct<first: int, last: int, first_word: int, last_word: int>>, "
    f"doubtful array<struct<first: int, digest: bigint>>, blocks {BLOCKS_TYPE}"
)


def dedup_passages(
    docs: DataFrame,
    rule: PassageDedupConfig = PassageDedupConfig(),
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Remove passages that also occur under a smaller ``doc_id``, returning each row's ``keep`` columns and ``text``.

    ``removed`` lists the passages as zero-based, end-exclusive code point spans of the original text, and
    ``removed_words`` counts their words. A span starts and ends with words found in both documents, is at least one
    window long, and includes trailing whitespace. Matching is case-insensitive for ASCII letters. Repetition within a
    single document is preserved.

    Null texts and texts shorter than a window are unchanged. Rows with a null ID are unchanged and do not affect other
    rows. Duplicate rows count as one document and each get its result. The new columns replace ``keep`` columns of the
    same name, and empty input gives empty output.
    """
    ranges = F.collect_list(F.struct("first_word", "last_word")).alias("removed")
    duplicates = _find_duplicate_runs(docs, rule).groupBy("doc_id").agg(ranges)
    input_columns = dict.fromkeys(
        name for name in ["doc_id", "text", *keep] if name.lower() != "removed"
    )

    def dedup_batch(texts: pa.Array, word_ranges: pa.Array) -> list:
        return list(
            zip(
                *(
                    _remove_passages(*row, rule.words)
                    for row in zip(texts.to_pylist(), word_ranges.to_pylist())
                )
            )
        )

    joined = docs.select(*input_columns).join(duplicates, "doc_id", "left")
    return map_texts(
        joined,
        dedup_batch,
        f"text string, removed_words bigint, removed {SPANS_TYPE}",
        keep,
        ["text", "removed"],
    )


def find_duplicate_windows(
    docs: DataFrame, rule: PassageDedupConfig = PassageDedupConfig()
) -> DataFrame:
    """Return runs of duplicate windows per ``doc_id``, as the word offsets of the ``first`` and ``last`` window."""
    return _find_duplicate_runs(docs, rule).select("doc_id", "first", "last")


def _find_duplicate_runs(docs: DataFrame, rule: PassageDedupConfig) -> DataFrame:
    """Find runs of duplicate windows, with the ``first_word`` and ``last_word`` shared with the earlier document."""
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "text").dropna()
    with StepMaterializer(docs.sparkSession) as steps:
        matches, blocks = _find_earliest_and_exact_matches(texts, rule, steps)
        return StepMaterializer(docs.sparkSession).keep(
            union_all([*matches, *search_windows(blocks, rule, steps)])
        )


def _find_earliest_and_exact_matches(
    texts: DataFrame, rule: PassageDedupConfig, result_steps: StepMaterializer
) -> tuple[list[DataFrame], DataFrame]:
    """Return the earliest-document matches and exact matches, plus the window blocks that remain to be searched."""
    with StepMaterializer(texts.sparkSession) as steps:
        with StepMaterializer(texts.sparkSession) as candidate_steps:
            candidates = steps.keep(
                _generate_candidates(texts, rule, candidate_steps).distinct()
            )
        with StepMaterializer(texts.sparkSession) as verification_steps:
            same_doc = candidates.where("partner = doc_id").drop("partner")
            cross_doc = _with_excerpts(
                candidates.where("partner != doc_id"), texts, rule, verification_steps
            )
            results = steps.keep(
                _verify_candidates(
                    cross_doc.unionByName(same_doc, allowMissingColumns=True),
                    texts,
                    rule,
                )
            )

        unresolved = results.select("doc_id", F.inline("doubtful"))
        exact_matches = lookup_join(
            unresolved, _find_earliest_docs(unresolved, "digest", steps), ["digest"]
        )
        span_exprs = [
            "first",
            "first AS last",
            "first AS first_word",
            f"first + {rule.words - 1} AS last_word",
        ]
        exact_duplicates = result_steps.keep(
            exact_matches.where("doc_id > partner").selectExpr("doc_id", *span_exprs)
        )
        matches = result_steps.keep(results.select("doc_id", F.inline("found")))
        blocks = exclude_windows(
            results.select("doc_id", F.inline("blocks")), exact_duplicates
        )
        return [matches, exact_duplicates], result_steps.keep(assign_batches(blocks))


def _window_dtype(rule: PassageDedupConfig) -> np.dtype:
    """Return the dtype of a compact window. Its first and last window starts are offsets back from its centre."""
    offset_type = np.min_scalar_type(rule.width)
    return np.dtype(
        [
            ("signature", np.uint64),
            ("centre", np.int32),
            ("to_first", offset_type),
            ("to_last", offset_type),
        ]
    )


def _build_compact_windows(piece: pa.RecordBatch, rule: PassageDedupConfig) -> list:
    """Build and pack each text's compact windows. The batch forms one group (``lot``), keyed by its first doc ID."""
    texts = rule.shingles(piece["text"])
    trees = [
        build_cartesian_nodes(texts, rule.width, seed) for seed in range(rule.hashes)
    ]
    nodes = np.hstack(
        [
            [t.centre, t.first, t.last, np.full(len(t.centre), seed)]
            for seed, t in enumerate(trees)
        ]
    )
    centre, first, last, seed = nodes[:, np.argsort(nodes[0], kind="stable")]
    windows = np.empty(len(centre), _window_dtype(rule))
    offsets = centre.searchsorted(texts.offsets)
    windows["signature"] = texts.values[centre] + seed.astype(np.uint64)
    windows["centre"] = centre - np.repeat(texts.offsets[:-1], np.diff(offsets))
    windows["to_first"], windows["to_last"] = centre - first, centre - last
    return [
        np.full(len(texts), piece["doc_id"][0].as_py()),
        piece["doc_id"],
        pack_rows(Ragged(windows, offsets)),
    ]


def _find_earliest_docs(df: DataFrame, key: str, steps: StepMaterializer) -> DataFrame:
    """Return each key shared by multiple documents, with their minimum ``doc_id`` as ``partner``."""
    id_bounds = df.groupBy(key).agg(
        F.min("doc_id").alias("partner"), F.max("doc_id").alias("latest")
    )
    return steps.keep(id_bounds.where("partner < latest").drop("latest"))


def _generate_candidates(
    texts: DataFrame, rule: PassageDedupConfig, steps: StepMaterializer
) -> DataFrame:
    """Generate segments to verify, pairing each shared signature with its first centre in the earliest document."""
    dtype = _window_dtype(rule)

    def extract_signatures(lot: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        unpacked = unpack_rows(lot["windows"], dtype)
        return (
            unpacked.values["signature"],
            np.repeat(lot["doc_id"].to_numpy(), unpacked.lengths()),
            unpacked.values["centre"],
        )

    windows = map_chunks(
        texts, partial(_build_compact_windows, rule=rule), _WINDOWS_SCHEMA
    )
    windows, metrics = observe_metrics(
        windows, size=F.coalesce(F.sum(F.length("windows")), F.lit(0))
    )
    windows = steps.keep(windows.where(F.length("windows") > 0))
    shared_keys = aggregate_shared_keys(
        windows,
        extract_signatures,
        metrics.get["size"] // dtype.itemsize,
        steps,
        add_up=False,
    )
    return map_doc_groups(
        windows,
        shared_keys,
        partial(_merge_candidate_segments, rule=rule),
        _CANDIDATES_SCHEMA,
    )


def _merge_candidate_segments(
    lot: pa.RecordBatch, heads: np.ndarray, rule: PassageDedupConfig
) -> list:
    """Merge each document's intervals across hash functions, grouped by partner and shift.

    Runs of windows that collide under enough hash functions are emitted with the document as its own partner, and
    those that collide under all of them are emitted again. Intervals from one hash function never overlap, so a
    window's coverage count equals the number of hash functions that collide on it.
    """
    doc_windows = unpack_rows(lot["windows"], _window_dtype(rule))
    doc_ids = lot["doc_id"].to_numpy()
    shared, heads = lookup_shared_keys(doc_windows.values["signature"], heads)
    windows = doc_windows.values.take(shared)
    rows = doc_windows.owners()[shared]
    # Positions are relative to the whole batch, with a gap after each document.
    offsets = np.cumsum(
        np.insert(
            doc_windows.reduce(np.maximum, doc_windows.values["centre"]) + 2, 0, 0
        )
    )
    firsts, lasts = (
        offsets[rows] + windows["centre"] - windows[name]
        for name in ("to_first", "to_last")
    )
    coverage = count_interval_coverage(firsts, lasts)
    prefix_counts = np.cumsum(np.insert(coverage >= rule.enough, 0, False))
    is_candidate = (prefix_counts[lasts + 1] > prefix_counts[firsts]) & (
        heads["earliest"] != doc_ids[rows]
    )

    intervals = np.array(
        [rows, heads["earliest"], heads["value"] - windows["centre"], firsts, lasts]
    )[:, is_candidate]
    intervals = intervals[:, np.lexsort(intervals[3::-1])]
    group_offsets = np.cumsum(is_new(intervals[:3]).any(axis=0)) * (
        offsets[-1] + rule.width + 1
    )
    prev_max_end = np.maximum.accumulate(np.insert(group_offsets + intervals[4], 0, 0))[
        :-1
    ]
    boundaries = np.flatnonzero(
        group_offsets + intervals[3] > prev_max_end + rule.width
    )
    segments = [
        [*intervals[:4, boundaries], np.maximum.reduceat(intervals[4], boundaries)]
    ]
    for level, min_coverage in ((_ENOUGH, rule.enough), (_ALL, rule.hashes)):
        first, last = (
            np.array(runs(coverage >= min_coverage), np.int64).reshape(-1, 2).T
        )
        row = offsets.searchsorted(first, "right") - 1
        segments.append([row, doc_ids[row], np.full(len(row), level), first, last])
    row, partner, shift, first, last = np.hstack(segments)
    return [doc_ids[row], partner, shift, first - offsets[row], last - offsets[row]]


def _with_excerpts(
    candidates: DataFrame,
    texts: DataFrame,
    rule: PassageDedupConfig,
    steps: StepMaterializer,
) -> DataFrame:
    """Add an excerpt of the partner document around each segment. Partners are tokenized once per request group."""
    group_counts = candidates.groupBy("partner").agg(
        F.ceil(F.count("*") / _REQUESTS_PER_GROUP).alias("lots")
    )
    joined = lookup_join(
        candidates, steps.keep(group_counts.where("lots > 1")), ["partner"], "left"
    )
    request = F.struct("doc_id", "first", "last", "shift")
    requests = joined.groupBy("partner", F.pmod(F.hash(request), "lots")).agg(
        F.collect_list(request).alias("requests")
    )

    partners = lookup_join(
        requests,
        texts.withColumnRenamed("doc_id", "partner"),
        ["partner"],
        keys_like=candidates,
    )
    tokenized = partners.select(
        "partner",
        "requests",
        F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0).alias("words"),
    )
    start = F.greatest(F.col("first") + F.col("shift") - rule.shingle_words, F.lit(0))
    words = F.slice(
        "words",
        start + 1,
        F.col("last") - F.col("first") + rule.words + 2 * rule.shingle_words,
    )
    excerpt = F.array_join(words, " ").alias("excerpt")
    exploded = tokenized.select("partner", "words", F.inline("requests"))
    return steps.keep(
        exploded.select(
            "doc_id", "first", "last", (F.col("shift") - start).alias("shift"), excerpt
        )
    )


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, rule: PassageDedupConfig
) -> DataFrame:
    """Verify the candidate segments, returning one row per document that has any.

    Each row holds the duplicate windows (``found``), unresolved windows (``doubtful``) and ``blocks`` to search.
    """
    segments = F.collect_list(F.struct("first", "last", "shift", "excerpt")).alias(
        "stretches"
    )
    joined = texts.join(candidates.groupBy("doc_id").agg(segments), "doc_id")
    return map_texts(
        joined,
        partial(_verify_batch, rule=rule),
        _VERIFICATION_SCHEMA,
        ["doc_id"],
        ["text", "stretches"],
    )


def _verify_batch(
    column: pa.Array, stretches: pa.ListArray, rule: PassageDedupConfig
) -> list[pa.Array]:
    """Verify all segments in a batch at once. Windows are indexed by the offset of their first word in the batch."""
    words = hashed_words(column)
    segments = stretches.flatten()
    excerpts = hashed_words(segments.field("excerpt"))
    is_same_doc = np.array(segments.field("excerpt").is_null())
    rows = np.repeat(np.arange(len(words)), stretches.value_lengths().to_numpy())
    first, last, shift = (
        segments.field(name).to_numpy().astype(np.int64)
        for name in ("first", "last", "shift")
    )
    # Different texts with the same ID each receive all of that ID's segments, so clamp them to the end of the text.
    begin = words.offsets[rows] + first
    end = np.minimum(words.offsets[rows] + last, words.offsets[rows + 1] - rule.words)

    def build_mask(firsts: np.ndarray, lasts: np.ndarray) -> np.ndarray:
        return (
            count_interval_coverage(
                firsts[firsts <= lasts], lasts[firsts <= lasts], len(words.values)
            )[: len(words.values)]
            > 0
        )

    paired = np.flatnonzero((begin <= end) & (excerpts.lengths() >= rule.words))
    starts = begin[paired]
    lengths = (end - begin + rule.words)[paired]
    doc_segments = Ragged.of_lengths(words.values[spread(starts, lengths)[1]], lengths)
    partner_segments = Ragged.of_lengths(
        excerpts.concatenated(paired), excerpts.lengths()[paired]
    )
    comparison = compare_segments(
        doc_segments, partner_segments, (first + shift)[paired], rule
    )
    is_exact = np.zeros(len(words.values), bool)
    is_exact[starts[comparison.equal[0]] + comparison.equal[1]] = True
    matches = starts[comparison.found[0]] + comparison.found[1:]
    match_rows = rows[paired[comparison.found[0]]]
    is_matched = build_mask(matches[0], matches[1])
    is_fully_covered = build_mask(matches[2], matches[3] - rule.words + 1)
    is_candidate, all_collide = (
        build_mask(begin[mask], end[mask])
        for mask in (is_same_doc, is_same_doc & (shift == _ALL))
    )

    unresolved = np.flatnonzero(all_collide & ~is_exact)
    hashes = shingles(words, rule.shingle_words)
    unresolved_rows = words.offsets.searchsorted(unresolved, "right") - 1
    unresolved -= words.offsets[unresolved_rows]
    digests = window_digests(hashes.values, rule.width)[
        hashes.offsets[unresolved_rows] + unresolved
    ].view(np.int64)
    matches = dict(
        zip(
            ("first", "last", "first_word", "last_word"),
            matches - words.offsets[match_rows],
        )
    )
    return [
        _group_structs_by_row(len(words), match_rows, matches),
        _group_structs_by_row(
            len(words), unresolved_rows, {"first": unresolved, "digest": digests}
        ),
        _group_structs_by_row(
            len(words),
            *build_window_blocks(
                words, is_candidate & ~is_exact, ~is_matched, ~is_fully_covered, rule
            ),
        ),
    ]


def _group_structs_by_row(
    num_rows: int, row_indices: np.ndarray, fields: dict
) -> pa.ListArray:
    """Group structs into one list for each of ``num_rows`` rows. The input must be sorted by ``row_indices``."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(
        row_indices.searchsorted(np.arange(num_rows + 1)).astype(np.int32), structs
    )


def _remove_passages(
    text: str | None, word_ranges: list[dict] | None, min_words: int
) -> tuple[str | None, int, list[tuple[int, int]]]:
    if not text or not word_ranges:
        return text, 0, []
    starts = [*(word.start() for word in re.finditer(WORD_PATTERN, text)), len(text)]
    firsts, lasts = np.array(
        [
            (word_range["first_word"], word_range["last_word"])
            for word_range in word_ranges
        ]
    ).T
    is_duplicate = count_interval_coverage(firsts, lasts)[: len(starts) - 1] > 0
    passages = [
        (first, last + 1)
        for first, last in runs(is_duplicate)
        if last + 1 - first >= min_words
    ]
    spans = [(starts[first], starts[end]) for first, end in passages]
    boundaries = [0, *(boundary for span in spans for boundary in span), len(text)]
    remaining_text = "".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
    return remaining_text, sum(end - first for first, end in passages), spans
