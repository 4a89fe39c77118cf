import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import minhash
from tallyhouse.llm.components import find_min_reachable_ids
from tallyhouse.llm.minhash import (
    MinHashConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tallyhouse.llm.steps import StepMaterializer
from tallyhouse.llm.words import WORD_PATTERN
from tallyhouse.sources.scratch import Scratch
from tests.llm.corpus import documents, replace_random_words, generate_text
from tests.support import (
    CLUSTER_LIKE_CONF,
    make_dataframe,
    to_sorted_tuples,
    get_sample_dir,
    session_settings,
)


def shingle_set(text, size):
    words = re.findall(
        WORD_PATTERN, re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    )
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    }


def label_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while mismatched_edges := [
        edge for edge in edges if labels[edge[0]] != labels[edge[1]]
    ]:
        for source, target in mismatched_edges:
            labels[source] = labels[target] = min(labels[source], labels[target])
    return labels


def deduplicate_brute_force(rows, shingle_size):
    shingles = {doc_id: shingle_set(text, shingle_size) for doc_id, text in rows}
    edges = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(shingles.items(), 2)
        if (overlap := len(left & right))
        and 100 * overlap >= 80 * (len(left) + len(right) - overlap)
    ]
    labels = label_connected_components(shingles, edges)
    return sorted(
        (doc_id, len(shingles[doc_id]), labels[doc_id], labels[doc_id] == doc_id)
        for doc_id in shingles
    )


def generate_edge_case_texts():
    """Generate borderline near-duplicates, a chain of edits, texts sharing only boilerplate, and other edge cases."""
    original = generate_text(1, 100)
    boilerplate = generate_text(2, 12)
    edit_chain = [generate_text(3, 150)]
    for step in range(25):
        edit_chain.append(replace_random_words(edit_chain[-1], 100 + step, 3))
    return [
        *(replace_random_words(original, seed, seed % 7) for seed in range(60)),
        *edit_chain,
        *(
            f"{boilerplate} {generate_text(seed, seed % 5, vocabulary=3)}"
            for seed in range(40)
        ),
        *[
            None,
            None,
            "",
            " \t\n",
            "one",
            "ONE",
            "one\x0btwo",
            "One  Two",
            "É",
            "é",
            "a\xa0b",
            "a a a a",
            "a a",
        ],
        "a b c d e",
        "a b c d e f",
        generate_text(4, 60_000),
        replace_random_words(generate_text(4, 60_000), 5, 500),
    ]


@pytest.mark.parametrize("size", [2, 5])
def test_clusters_match_brute_force(spark, as_on_a_cluster, size):
    sample = [
        row.text
        for row in spark.read.parquet(
            f"{get_sample_dir('sf0.001')}/documents.parquet"
        ).collect()
    ]
    texts = generate_edge_case_texts() + sample
    rows = list(zip(random.Random(size).sample(range(-500, 2**40), len(texts)), texts))
    assert to_sorted_tuples(
        cluster_near_duplicates(documents(spark, rows), MinHashConfig(size))
    ) == deduplicate_brute_force(rows, size)


def test_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    pair_counts = []
    original_confirmed = minhash._confirmed

    def spy_confirmed(pairs_df, *args):
        pair_counts.append(pairs_df.distinct().count())
        return original_confirmed(pairs_df, *args)

    monkeypatch.setattr(minhash, "_confirmed", spy_confirmed)
    rows = [
        (doc_id, replace_random_words(generate_text(1, 300), doc_id, 2))
        for doc_id in range(600)
    ]
    assert set(
        to_sorted_tuples(
            cluster_near_duplicates(documents(spark, rows)), "component_id"
        )
    ) == {(0,)}
    assert sum(pair_counts) < 5 * len(rows)


def test_pairs_at_threshold_share_lsh_bucket():
    originals = [generate_text(seed, 91, vocabulary=10**9) for seed in range(2000)]
    texts = originals + [
        text.rsplit(" ", 10)[0] + " " + generate_text(-seed, 10)
        for seed, text in enumerate(originals, 1)
    ]
    bucket_keys = np.array(
        minhash._compute_sketches(pa.array(texts), MinHashConfig(2))[2].to_pylist()
    ).reshape(2, len(originals), -1)
    match_counts = (bucket_keys[0] == bucket_keys[1]).sum(axis=1)
    assert match_counts.min() >= 2 and match_counts.mean() == pytest.approx(
        20 * 0.8**3, rel=0.03
    )


def test_drop_near_duplicates_preserves_all_input_columns(spark):
    text = generate_text(1, 30)
    rows = [
        (2, text, "x"),
        (1, text, "y"),
        (1, text, "y"),
        (None, text, "z"),
        (3, None, None),
    ]
    docs_df = documents(
        spark, rows, "doc_id bigint, text string, kept string"
    ).withColumn("digest", F.lit(0))
    assert to_sorted_tuples(drop_near_duplicates(docs_df)) == to_sorted_tuples(
        docs_df.where("doc_id IS DISTINCT FROM 2")
    )


def test_empty_input_returns_no_rows(spark):
    assert to_sorted_tuples(cluster_near_duplicates(documents(spark, []))) == []


@pytest.mark.parametrize("settings", [{}, CLUSTER_LIKE_CONF])
def test_labels_components_without_moving_edges_to_single_partition(
    spark, monkeypatch, settings
):
    plans, original_keep = [], Scratch.keep

    def spy_keep(scratch, df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return original_keep(scratch, df)

    monkeypatch.setattr(Scratch, "keep", spy_keep)
    rng = random.Random(0)
    edges = [(rng.randrange(90), rng.randrange(90, 100)) for _ in range(40)] + [
        (201, 200),
        (201, 202),
    ]
    with session_settings(spark, settings):
        labels_df = find_min_reachable_ids(
            make_dataframe(spark, "source bigint, target bigint", edges),
            StepMaterializer(spark),
        )
    assert plans and not any("Repartition 1," in plan for plan in plans)
    assert dict(to_sorted_tuples(labels_df)) == label_connected_components(
        {node for edge in edges for node in edge}, edges
    )


def test_candidate_pair_in_multiple_buckets_is_generated_once(spark, monkeypatch):
    candidate_pairs = []
    original_pairs_across_classes = minhash._pairs_across_classes

    def spy_pairs_across_classes(*args):
        pairs_df = original_pairs_across_classes(*args)
        candidate_pairs.extend(map(frozenset, to_sorted_tuples(pairs_df)))
        return pairs_df

    monkeypatch.setattr(minhash, "_pairs_across_classes", spy_pairs_across_classes)
    rows = [
        (doc_id, replace_random_words(generate_text(1, 300), doc_id, 10))
        for doc_id in range(40)
    ]
    assert to_sorted_tuples(
        cluster_near_duplicates(documents(spark, rows), MinHashConfig(2))
    ) == deduplicate_brute_force(rows, 2)
    assert candidate_pairs and len(candidate_pairs) == len(set(candidate_pairs))
