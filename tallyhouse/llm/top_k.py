"""Exact top-k search by inner product with MaxScore pruning (Turtle and Flood, 1995).

Each vector dimension is treated as a term, and its postings are the candidates' weights in that dimension.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tallyhouse.llm.words import Ragged

# Number of candidates per batch. Thresholds and score bounds are recomputed between batches.
_RUN = 128
_NO_SCORE = -(2**62)


def top_matches(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    shard_rows: int = 65_536,
    block_rows: int = 8_192,
) -> DataFrame:
    """Return each query's top ``k`` candidates by inner product as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and signed integer ``weights``; other columns are ignored. Candidates are partitioned
    into shards of about ``shard_rows`` rows and queries into blocks of about ``block_rows``. Each task searches one shard
    for one block, so neither input is broadcast and only k rows per query and shard are merged.

    Self-matches are excluded and ties are broken by the smaller id. If there are fewer than k candidates, all are
    returned. Rows with a null id, a null weights array or a null weight are dropped, and short vectors are zero-padded.
    Rows are deduplicated by id, keeping the lexicographically greatest vector. An error is raised if inner products
    could overflow 62 bits.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = _filter_valid_vectors(queries)
    candidates = _filter_valid_vectors(candidates)
    num_blocks = max(math.ceil(queries.count() / block_rows), 1)
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    num_shards = max(
        math.ceil(candidates.count() / shard_rows), math.ceil(parallelism / num_blocks)
    )

    def partition_and_replicate(
        df: DataFrame,
        partition_col: str,
        num_partitions: int,
        replica_col: str,
        num_replicas: int,
    ) -> GroupedData:
        partitioned = df.withColumn(
            partition_col, F.pmod(F.hash("vec_id"), F.lit(num_partitions))
        )
        replicated = partitioned.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
        )
        return replicated.groupBy("shard", "block")

    def search(query_block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(query_block, shard, k)

    query_blocks = partition_and_replicate(
        queries, "block", num_blocks, "shard", num_shards
    )
    cogrouped = query_blocks.cogroup(
        partition_and_replicate(candidates, "shard", num_shards, "block", num_blocks)
    )
    matches = cogrouped.applyInArrow(
        search, "query_id bigint, vec_id bigint, score bigint"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "cast(weights AS array<bigint>) AS weights"
    )
    return typed.where(
        F.col("vec_id").isNotNull()
        & F.forall("weights", lambda weight: weight.isNotNull())
    )


def _search_shard(query_block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    (query_ids, queries), (ids, vectors) = _to_sorted_matrix(
        query_block
    ), _to_sorted_matrix(shard)
    num_terms = min(queries.shape[1], vectors.shape[1])
    queries, vectors = queries[:, :num_terms], vectors[:, :num_terms]
    score_bound = np.dot(
        *(
            np.abs(matrix.astype(np.float64)).max(axis=0, initial=0)
            for matrix in (queries, vectors)
        )
    )
    if score_bound >= -_NO_SCORE:
        raise OverflowError("inner products of these weights may not fit 62 bits")
    # Below 2^53, float64 represents every partial sum exactly and multiplies matrices much faster than int64.
    dtype = np.float64 if score_bound < 2**53 else np.int64

    best_scores = np.full((len(queries), k), _NO_SCORE)
    best_ids = np.zeros((len(queries), k), np.int64)
    for start in range(0, len(ids), _RUN):
        query_idx, row_idx, scores = find_pairs_above_threshold(
            queries, vectors[start : start + _RUN].T, best_scores[:, -1], dtype
        )
        not_self = ids[start + row_idx] != query_ids[query_idx]
        _update_top_k(
            best_scores,
            best_ids,
            query_idx[not_self],
            ids[start + row_idx[not_self]],
            scores[not_self],
        )
    matches = np.nonzero(best_scores > _NO_SCORE)
    return pa.table(
        {
            "query_id": query_ids[matches[0]],
            "vec_id": best_ids[matches],
            "score": best_scores[matches],
        }
    )


def find_pairs_above_threshold(
    queries: np.ndarray,
    postings: np.ndarray,
    thresholds: np.ndarray,
    dtype: type = np.int64,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query indices, candidate indices and scores of pairs that exceed the query's threshold.

    ``postings`` has one row per term. A query's lowest-bound terms are non-essential if their bounds sum to no more than
    the threshold. Essential terms are scored first. Non-essential terms are then probed in descending bound order, and
    a pair is pruned once it can no longer exceed the threshold.
    """
    bounds = np.maximum(
        np.maximum(queries * postings.max(axis=1), queries * postings.min(axis=1)), 0
    )
    term_order = np.argsort(bounds, axis=1)
    cumulative_bounds = np.pad(
        np.cumsum(np.take_along_axis(bounds, term_order, axis=1), axis=1),
        ((0, 0), (1, 0)),
    )
    is_essential_sorted = cumulative_bounds[:, 1:] > thresholds[:, None]
    is_essential = np.zeros_like(is_essential_sorted)
    np.put_along_axis(is_essential, term_order, is_essential_sorted, axis=1)
    partial_scores = (
        (queries * is_essential).astype(dtype) @ postings.astype(dtype)
    ).astype(np.int64)

    # These lookup tables are indexed by slot, which encodes a pair's query and its number of unprobed terms.
    slot_thresholds = (thresholds[:, None] - cumulative_bounds).ravel()
    slot_terms = np.pad(term_order, ((0, 0), (1, 0))).ravel()
    slot_weights = np.pad(
        np.take_along_axis(queries, term_order, axis=1), ((0, 0), (1, 0))
    ).ravel()
    slots_per_query = cumulative_bounds.shape[1]
    has_unprobed_terms = np.arange(slot_thresholds.size) % slots_per_query > 0
    num_unprobed = (~is_essential_sorted).sum(axis=1)
    initial_slots = np.arange(len(queries)) * slots_per_query + num_unprobed

    query_idx, row_idx = np.nonzero(
        partial_scores > slot_thresholds[initial_slots, None]
    )
    slots = initial_slots[query_idx]
    scores = partial_scores[query_idx, row_idx]
    for _ in range(num_unprobed.max(initial=0)):
        scores += slot_weights[slots] * postings[slot_terms[slots], row_idx]
        slots -= has_unprobed_terms[slots]
        unpruned = np.flatnonzero(scores > slot_thresholds[slots])
        slots = slots[unpruned]
        row_idx = row_idx[unpruned]
        scores = scores[unpruned]
    return slots // slots_per_query, row_idx, scores


def _update_top_k(
    best_scores: np.ndarray,
    best_ids: np.ndarray,
    query_idx: np.ndarray,
    ids: np.ndarray,
    scores: np.ndarray,
) -> None:
    """Merge new matches into each query's running top-k, in place."""
    updated_queries = np.unique(query_idx)
    k = best_scores.shape[1]
    query_idx = np.concatenate([np.repeat(updated_queries, k), query_idx])
    ids = np.append(best_ids[updated_queries], ids)
    scores = np.append(best_scores[updated_queries], scores)
    order = np.lexsort((ids, -scores, query_idx))
    top_k_idx = order[
        np.searchsorted(query_idx[order], updated_queries)[:, None] + np.arange(k)
    ]
    best_scores[updated_queries], best_ids[updated_queries] = (
        scores[top_k_idx],
        ids[top_k_idx],
    )


def _to_sorted_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct ids and their vectors sorted by id, so a later candidate must strictly exceed a threshold."""
    weight_lists = table["weights"].combine_chunks()
    ids = table["vec_id"].to_numpy()
    ragged = Ragged.of_lengths(
        weight_lists.flatten().to_numpy(), weight_lists.value_lengths().to_numpy()
    )
    has_value = np.arange(ragged.lengths().max(initial=0)) < ragged.lengths()[:, None]
    vectors = np.zeros(has_value.shape, np.int64)
    vectors[has_value] = ragged.values
    descending_order = np.lexsort((*vectors.T[::-1], ids))[::-1]
    ids, first_idx = np.unique(ids[descending_order], return_index=True)
    return ids, vectors[descending_order[first_idx]]
