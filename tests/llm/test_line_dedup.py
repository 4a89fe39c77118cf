import random
import re

import pytest

from tallyhouse.llm import line_screen, line_screen_numpy
from tallyhouse.llm.line_dedup import dedup_lines
from tallyhouse.llm.steps import StepMaterializer
from tallyhouse.llm.words import WORD_PATTERN
from tests.llm.corpus import documents, replace_random_words, generate_text
from tests.support import to_sorted_tuples


def deduplicate_lines_brute_force(rows, percent):
    seen, result = set(), []
    for doc_id, text in sorted(rows):
        lines, removed = text.split("\n"), []
        for index, line in enumerate(lines):
            words = frozenset(re.findall(WORD_PATTERN, line.lower()))
            if words and any(
                100 * len(words & other) >= percent * len(words | other)
                for other in seen
            ):
                removed.append(index)
            seen.add(words)
        result.append(
            (
                doc_id,
                "\n".join(
                    line for index, line in enumerate(lines) if index not in removed
                ),
                removed,
            )
        )
    return result


def generate_edge_case_rows():
    """Mix small-vocabulary lines, which often match by chance, with near-duplicates of short and very long lines."""
    rng = random.Random(0)
    lines = [
        generate_text(seed, rng.randint(1, 14), vocabulary=14) for seed in range(500)
    ]
    lines += [
        replace_random_words(generate_text(1, 30), seed, seed % 6)
        for seed in range(300)
    ]
    lines += [
        replace_random_words(generate_text(2, 4000), seed, 150 * seed)
        for seed in range(5)
    ]
    lines += [
        "",
        " ",
        "\r",
        "Äpfel und Birnen\r",
        "birnen\tUND  äpfel",
        "a b c d",
        "a b c d e",
        "a b c x y",
    ] * 2
    rng.shuffle(lines)
    return [
        ((400 - start) * 2**54 + 1, "\n".join(lines[start : start + 6]))
        for start in range(0, len(lines), 6)
    ]


@pytest.mark.parametrize(
    "screen", [line_screen, line_screen_numpy], ids=["built_in", "numpy"]
)
@pytest.mark.parametrize(
    ("percent", "crowded_from"), [(80, line_screen.CROWDED_FROM), (60, 100)]
)
def test_removed_lines_match_brute_force(
    spark, as_on_a_cluster, monkeypatch, screen, percent, crowded_from
):
    monkeypatch.setattr(screen, "CROWDED_FROM", crowded_from)
    monkeypatch.setattr(line_screen_numpy, "_MOST_NEIGHBOURS", 50)
    deduped_df = dedup_lines(
        documents(spark, generate_edge_case_rows()),
        percent,
        use_numpy=screen is line_screen_numpy,
    )
    assert to_sorted_tuples(deduped_df) == deduplicate_lines_brute_force(
        generate_edge_case_rows(), percent
    )


@pytest.mark.parametrize("use_numpy", [False, True])
def test_handles_edge_cases_and_column_name_collisions_with_udfs_only_for_numpy(
    spark, monkeypatch, use_numpy
):
    plans, original_keep = [], StepMaterializer.keep

    def spy_keep(materializer, df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return original_keep(materializer, df)

    monkeypatch.setattr(StepMaterializer, "keep", spy_keep)
    rows = [
        (None, "a b", 1),
        (1, "a b\n\nb a", 2),
        (1, "a b\n\nb a", 2),
        (2, "A B", 3),
        (3, None, 4),
        (4, "", None),
    ]
    docs_df = documents(
        spark,
        rows,
        "doc_id bigint, text string, lines int, removed_lines string",
        partitions=6,
    )
    deduped_df = dedup_lines(docs_df, use_numpy=use_numpy)
    assert to_sorted_tuples(deduped_df) == [
        (None, "a b", 1, []),
        (1, "a b\n", 2, [2]),
        (1, "a b\n", 2, [2]),
        (2, "", 3, [0]),
        (3, None, 4, []),
        (4, "", None, []),
    ]
    assert bool(re.search("Python|Pandas|MapInArrow", "".join(plans))) == use_numpy
    # Projecting the word-count lookup table as its own column would copy it into every row.
    assert " AS rarity" not in "".join(plans)


@pytest.mark.parametrize("use_numpy", [False, True])
def test_empty_input_returns_no_rows(spark, use_numpy):
    assert (
        to_sorted_tuples(dedup_lines(documents(spark, []), use_numpy=use_numpy)) == []
    )
