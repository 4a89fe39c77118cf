import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.mixing import MixTarget, fit_exponent, mix_sources, plan_mix
from tests.llm.corpus import documents, generate_text, records
from tests.support import to_sorted_tuples

SOURCE_DOCS_SCHEMA = "doc_id bigint, text string, source string"
SIZES = {9000: 1, 400: 2, 200: 1}


def weights(exponent):
    powers = [size**exponent for size, count in SIZES.items() for _ in range(count)]
    return [power / sum(powers) for power in powers]


def test_exponent_meets_entropy_target():
    exponent = fit_exponent(SIZES, MixTarget(entropy=0.8, most_epochs=100))
    assert -sum(
        weight * math.log(weight) for weight in weights(exponent)
    ) == pytest.approx(0.8 * math.log(4))


def test_epoch_limit_takes_precedence_over_entropy_target():
    exponent = fit_exponent(SIZES, MixTarget(entropy=1, most_epochs=3))
    assert weights(exponent)[-1] * 10_000 / 200 == pytest.approx(3)


def test_balanced_mix_is_unchanged_and_infeasible_budget_raises():
    assert (
        fit_exponent({100: 5, 101: 5}, MixTarget())
        == fit_exponent({7: 1}, MixTarget())
        == 1
    )
    with pytest.raises(ValueError, match="cannot be drawn"):
        fit_exponent(SIZES, MixTarget(budget=20_001))


def test_samples_fill_each_quota_without_gaps_regardless_of_order_and_partitioning(
    spark, as_on_a_cluster
):
    sources = ["web"] * 16 + ["books", "books", "code", None]
    rows = [
        (doc_id, generate_text(doc_id, 1 + doc_id % 23), sources[doc_id % 20])
        for doc_id in range(1200)
    ]
    target = MixTarget(entropy=0.9, most_epochs=4, block_tokens=200)
    plan_df = plan_mix(documents(spark, rows, SOURCE_DOCS_SCHEMA), target)
    assert not re.search(
        "Python|Pandas|MapInArrow",
        plan_df._jdf.queryExecution().executedPlan().toString(),
    )
    assert to_sorted_tuples(plan_df) == to_sorted_tuples(
        plan_mix(documents(spark, rows[::-1], SOURCE_DOCS_SCHEMA, partitions=7), target)
    )

    token_counts = Counter()
    samples_by_source = defaultdict(list)
    for _, text, source in rows:
        token_counts[source] += len(text.split())
    for sample in sorted(records(plan_df), key=lambda sample: sample["token_offset"]):
        samples_by_source[sample["source"]].append(sample)
    for source, num_tokens in token_counts.items():
        samples, last = samples_by_source[source], samples_by_source[source][-1]
        weight = num_tokens ** last["exponent"] / sum(
            count ** last["exponent"] for count in token_counts.values()
        )
        assert last["quota"] == round(weight * token_counts.total())
        ends = [sample["token_offset"] + sample["n_tokens"] for sample in samples]
        assert [sample["token_offset"] for sample in samples] == [
            0,
            *ends[:-1],
        ] and ends[-2] < last["quota"] <= ends[-1]
        assert all(
            sample["epoch"] == sample["token_offset"] // num_tokens
            for sample in samples
        )
        assert len({(sample["doc_id"], sample["epoch"]) for sample in samples}) == len(
            samples
        )
    assert (
        samples_by_source["web"][-1]["epoch"] == 0
        and samples_by_source[None][-1]["epoch"] >= 2
    )
    ids_by_epoch = [
        [
            sample["doc_id"]
            for sample in samples_by_source["books"]
            if sample["epoch"] == epoch
        ]
        for epoch in (0, 1)
    ]
    assert ids_by_epoch[0][: len(ids_by_epoch[1])] != ids_by_epoch[1]


def test_handles_edge_cases_and_column_name_collisions(spark):
    rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (2, "c " * 200_000, "x"),
        (3, "", "x"),
        (4, None, "y"),
        (None, "d", "z"),
    ]
    docs_df = documents(spark, rows, SOURCE_DOCS_SCHEMA).withColumns(
        {"epoch": F.lit("mine"), "n_tokens": F.lit(-1)}
    )
    assert to_sorted_tuples(mix_sources(docs_df)) == to_sorted_tuples(
        docs_df.where("doc_id <= 2")
    )


def test_empty_input_returns_no_rows(spark):
    assert to_sorted_tuples(plan_mix(documents(spark, [], SOURCE_DOCS_SCHEMA))) == []
