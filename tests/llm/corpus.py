"""Helpers for building small test corpora. All texts are synthetic."""

import random

from tests.support import make_dataframe

DOCS_SCHEMA = "doc_id bigint, text string"


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def replace_random_words(text: str, seed: int, num_replacements: int) -> str:
    """Replace ``num_replacements`` randomly chosen words with new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"new{seed}x{index}"
    return " ".join(words)


def documents(spark, rows, schema: str = DOCS_SCHEMA, partitions: int = 3):
    return make_dataframe(spark, schema, rows).repartition(partitions)


def records(df) -> list[dict]:
    return df.toArrow().to_pylist()


def index_by_id(df, key: str = "doc_id") -> dict:
    return {row[key]: row for row in records(df)}
