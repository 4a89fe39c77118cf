import math
import random

import numpy as np
import pytest
from pyspark.errors import PythonException

from tallyhouse.llm.queries import nearest_vectors
from tallyhouse.llm.top_k import find_pairs_above_threshold, top_matches
from tests.support import to_sorted_tuples

VECTORS_SCHEMA = "vec_id bigint, weights array<bigint>"


def find_top_k_brute_force(queries, candidates, k):
    matches = []
    for query_id, query in sorted(queries):
        other_candidates = (
            candidate for candidate in candidates if candidate[0] != query_id
        )
        scores = [
            (-sum(map(math.prod, zip(query, vector))), vec_id)
            for vec_id, vector in other_candidates
        ]
        matches += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], start=1)
        ]
    return matches


@pytest.mark.parametrize("seed", range(20))
def test_pruning_returns_exactly_the_pairs_above_threshold(seed):
    rng = np.random.default_rng(seed)
    queries = rng.integers(-9, 10, (7, 12))
    postings = rng.integers(-9, 10, (12, 40))
    postings *= rng.random(postings.shape) < (seed + 1) / 20
    thresholds = rng.integers(-60, 200, 7)
    scores = queries @ postings
    expected = [
        (query, row, scores[query, row])
        for query, row in zip(*np.nonzero(scores > thresholds[:, None]))
    ]
    assert (
        list(zip(*find_pairs_above_threshold(queries, postings, thresholds)))
        == expected
    )


@pytest.mark.parametrize("spread", [1, 300, 2**28])
def test_top_k_matches_brute_force(spark, spread):
    rng = random.Random(spread)
    vectors = [
        [rng.randint(-spread, spread) for _ in range(rng.choice([0, 3, 8, 8]))]
        for _ in range(700)
    ]
    rows = list(zip(rng.sample(range(-900, 9000), 1000), vectors + vectors[:1] * 300))
    candidates = spark.createDataFrame(
        [*rows, rows[5], (None, [1]), (9001, None), (9002, [1, None])], VECTORS_SCHEMA
    )
    queries = spark.createDataFrame(
        [*rows[::20], rows[0], (9001, None)], VECTORS_SCHEMA
    )
    queries = queries.selectExpr("*", "1 AS shard", "2 AS score")
    assert to_sorted_tuples(
        top_matches(queries, candidates, 5, shard_rows=400, block_rows=8)
    ) == find_top_k_brute_force(rows[::20], rows, 5)


def test_quantization_rounds_down_and_skips_invalid_embeddings(spark, tmp_path):
    valid_rows = [(0, [0.5, -0.001]), (50, [0.25, 1.0]), (7, [-1.0, 0.3]), (-100, [])]
    invalid_rows = [
        (100, None),
        (150, [1.0, None]),
        (200, [math.nan, 0.0]),
        (8, [math.inf, 0.0]),
        (9, [-math.inf, 0.0]),
    ]
    embeddings = spark.createDataFrame(
        valid_rows + invalid_rows, "vec_id bigint, embedding array<float>"
    )
    embeddings.write.parquet(f"{tmp_path}/embeddings.parquet")
    quantized = [(0, [128, -1]), (50, [64, 256]), (-100, []), (7, [-256, 76])]
    assert to_sorted_tuples(
        nearest_vectors(spark, str(tmp_path))
    ) == find_top_k_brute_force(quantized[:3], quantized, 5)


def test_empty_input_returns_no_matches_and_overflow_raises(spark):
    overflow_df = spark.createDataFrame([(1, [2**40]), (2, [2**40])], VECTORS_SCHEMA)
    empty_df = spark.createDataFrame([], VECTORS_SCHEMA)
    assert (
        to_sorted_tuples(top_matches(empty_df, overflow_df, 5))
        == to_sorted_tuples(top_matches(overflow_df, empty_df, 5))
        == []
    )
    with pytest.raises(PythonException, match="62 bits"):
        top_matches(overflow_df, overflow_df, 1).collect()
