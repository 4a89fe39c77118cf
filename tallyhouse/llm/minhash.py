"""Near-duplicate document detection using MinHash LSH with tensored banding (Andoni and Indyk, 2006).

Each document gets m small groups of min-hashes, called half keys, and each pair of them is the key of one hash table.
For example, 20 half keys of 3 hashes give 190 tables with 6-hash keys from 60 min-hashes; plain banding needs 1,140.
Documents that share a bucket in any table are candidates, and each edge is verified against the full shingle sets.
"""

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import map_chunks, map_texts
from tallyhouse.llm.components import find_min_reachable_ids
from tallyhouse.llm.steps import StepMaterializer
from tallyhouse.llm.words import Words, permute_uint64, shingles
from tallyhouse.operators.joins import (
    lookup_join,
    many_to_many_join,
    materialize_unless_small,
)

_PARITY_WORDS = 8
_SKETCH_SCHEMA = (
    "n_shingles bigint, digest binary, halves array<bigint>, parity array<bigint>"
)


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and LSH parameters.

    Documents match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least ``percent``.
    With the defaults, the false negative rate is 1 in 77,000 at exactly 80% similarity, and lower above that.
    """

    shingle_words: int = 5
    percent: int = 80
    half_keys: int = 20
    hashes_per_half: int = 3


def cluster_near_duplicates(
    docs: DataFrame, likeness: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the smallest ID in the document's connected component. Shingles are built from the whole
    ``text`` after ASCII lowercasing; a text shorter than the shingle size is one shingle. Identical sets are
    deduplicated first. Each bucket member is then compared with the bucket's most central member, and after that only
    with members still in a different component. A group of duplicates therefore costs about one comparison per
    document, and bucket sizes are not capped.

    Null texts and texts without words match nothing. Rows with a null ID are kept, with a null component. Duplicate
    rows each get the same result, other columns are ignored, and empty input gives empty output.
    """
    docs = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    with StepMaterializer(docs.sparkSession) as steps:
        sketches = steps.keep(
            map_texts(
                docs,
                lambda texts: _compute_sketches(texts, likeness),
                _SKETCH_SCHEMA,
                ["doc_id"],
            )
        )
        equal_sets = sketches.where("doc_id IS NOT NULL AND n_shingles > 0").groupBy(
            "digest", "n_shingles"
        )
        sketch_aggs = (F.first(name).alias(name) for name in ("halves", "parity"))
        sets = steps.keep(equal_sets.agg(F.min("doc_id").alias("doc_id"), *sketch_aggs))

        members = _find_lsh_bucket_members(sets, steps)
        texts = steps.keep(docs.join(members.select("doc_id").distinct(), "doc_id"))
        centre_pairs = members.where("doc_id != centre").selectExpr(
            "doc_id AS source", "centre AS target"
        )
        edges = _confirmed(centre_pairs, texts, likeness, steps)
        labels = find_min_reachable_ids(edges, steps)
        extra_edges = _confirmed(
            _pairs_across_classes(members, labels, sets, likeness, steps),
            texts,
            likeness,
            steps,
        )
        if not extra_edges.isEmpty():
            labels = find_min_reachable_ids(edges.union(extra_edges), steps)

        components = steps.keep(
            _with_component_ids(sets, labels).select("digest", "component_id")
        )
        rows = lookup_join(
            sketches.select("doc_id", "n_shingles", "digest"),
            components,
            ["digest"],
            "left",
        )
        component = F.when(F.isnotnull("doc_id"), F.coalesce("component_id", "doc_id"))
        is_kept = F.equal_null("doc_id", component).alias("kept")
        return StepMaterializer(docs.sparkSession).keep(
            rows.select(
                "doc_id", "n_shingles", component.alias("component_id"), is_kept
            )
        )


def drop_near_duplicates(
    docs: DataFrame, likeness: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return the rows of ``docs`` that ``cluster_near_duplicates`` keeps, unchanged: one document per component."""
    duplicate_ids = materialize_unless_small(
        cluster_near_duplicates(docs, likeness).where("NOT kept").select("doc_id")
    )
    return docs.join(duplicate_ids, "doc_id", "left_anti").select(docs["*"])


def _compute_sketches(texts: pa.Array, likeness: MinHashConfig) -> list:
    """Compute each shingle set's size, digest, half keys and a parity bitmap in which each shingle flips one bit."""
    hashes = shingles(Words.of(pc.ascii_lower(texts)).hashed(), likeness.shingle_words)
    for i in range(len(hashes)):
        hashes.row(i).sort()
    sets = hashes.where(
        (hashes.values != np.roll(hashes.values, 1)) | (hashes.places() == 0)
    )

    seeds = np.arange(likeness.half_keys * likeness.hashes_per_half, dtype=np.uint64)
    half_keys = np.zeros((likeness.half_keys, len(sets)), np.uint64)
    for i, multiplier in enumerate(permute_uint64(seeds) | np.uint64(1)):
        key_idx = i % likeness.half_keys
        half_keys[key_idx] = permute_uint64(
            half_keys[key_idx] ^ sets.reduce(np.minimum, sets.values * multiplier), i
        )

    num_bits = 64 * _PARITY_WORDS
    flips = np.bincount(
        sets.owners() * num_bits + sets.values.view(np.int64) % num_bits,
        minlength=len(sets) * num_bits,
    )
    parity = np.packbits(flips & 1).view(np.int64)
    return [
        sets.lengths(),
        [xxhash.xxh3_128_digest(sets.row(i).tobytes()) for i in range(len(sets))],
        pa.FixedSizeListArray.from_arrays(
            half_keys.T.ravel().view(np.int64), likeness.half_keys
        ),
        pa.FixedSizeListArray.from_arrays(parity, _PARITY_WORDS),
    ]


def _find_lsh_bucket_members(sets: DataFrame, steps: StepMaterializer) -> DataFrame:
    """Return each ``doc_id`` in every ``bucket`` with multiple members, along with the bucket's ``centre``.

    The centre is the member with the most frequent half keys. A half key unique to one document cannot be part of a
    shared key, so most table keys are never generated.
    """
    half_keys = sets.select("doc_id", F.explode("halves").alias("half"))
    shared = steps.keep(half_keys.groupBy("half").count().where("count > 1"))
    centrality = (F.sum("count") + F.hash("doc_id") / 2**33).alias("pull")
    shared_by_doc = lookup_join(half_keys, shared, ["half"]).groupBy("doc_id")
    shared_by_doc = steps.keep(
        shared_by_doc.agg(
            F.sort_array(F.collect_set("half")).alias("halves"), centrality
        )
    )

    exploded = shared_by_doc.select("*", F.posexplode("halves").alias("place", "first"))
    paired = exploded.select(
        "*",
        F.explode(F.slice("halves", F.col("place") + 2, F.size("halves"))).alias(
            "second"
        ),
    )
    keys = paired.select(
        "doc_id", "pull", F.xxhash64("first", "second").alias("bucket")
    )
    buckets = keys.groupBy("bucket").agg(
        F.max_by("doc_id", "pull").alias("centre"), F.count("*").alias("members")
    )
    centres = steps.keep(buckets.where("members > 1").drop("members"))
    return steps.keep(lookup_join(keys.drop("pull"), centres, ["bucket"]))


def _pairs_across_classes(
    members: DataFrame,
    labels: DataFrame,
    sets: DataFrame,
    likeness: MinHashConfig,
    steps: StepMaterializer,
) -> DataFrame:
    """Return the candidate pairs within each bucket that could still merge two components.

    A bucket's largest component is never joined with itself. Documents from different components are paired in every
    bucket they share, so only the first such bucket emits the pair.
    """
    labelled = steps.keep(_with_component_ids(members.drop("centre"), labels))
    components = labelled.groupBy("bucket", "component_id").count().groupBy("bucket")
    buckets = components.agg(
        F.max_by("component_id", "count").alias("largest"),
        F.count("*").alias("classes"),
    )
    candidates = lookup_join(
        labelled, steps.keep(buckets.where("classes > 1")), ["bucket"]
    )
    candidates = candidates.selectExpr(
        "bucket", "doc_id", "component_id", "component_id != largest AS is_stray"
    )
    candidates = steps.keep(
        candidates.join(
            sets.select("doc_id", "n_shingles", "parity", "halves"), "doc_id"
        )
    )

    others = candidates.withColumnsRenamed(
        {name: f"other_{name}" for name in candidates.columns if name != "bucket"}
    )
    pairs = many_to_many_join(candidates.where("is_stray"), others, ["bucket"])
    pairs = pairs.where(
        "NOT other_is_stray OR component_id < other_component_id"
    ).where(_passes_similarity_prefilter(likeness))
    shared_half_keys = F.sort_array(F.array_intersect("halves", "other_halves"))
    pairs = pairs.where(
        F.col("bucket")
        == F.xxhash64(F.get(shared_half_keys, 0), F.get(shared_half_keys, 1))
    )
    return pairs.selectExpr("doc_id AS source", "other_doc_id AS target")


def _passes_similarity_prefilter(likeness: MinHashConfig) -> Column:
    """Check whether a pair can reach the similarity threshold, given its set sizes and parity bitmaps.

    The size difference and Hamming distance are lower bounds on the symmetric difference, so no true match is rejected.
    """
    size = F.col("n_shingles")
    other_size = F.col("other_n_shingles")
    limit = (size + other_size) * (100 - likeness.percent)
    hamming_distance = sum(
        F.expr(f"bit_count(parity[{i}] ^ other_parity[{i}])")
        for i in range(_PARITY_WORDS)
    )
    scale = 100 + likeness.percent
    return (F.abs(size - other_size) * scale <= limit) & (
        hamming_distance * scale <= limit
    )


def _confirmed(
    pairs: DataFrame, texts: DataFrame, likeness: MinHashConfig, steps: StepMaterializer
) -> DataFrame:
    """Return the pairs that meet the Jaccard threshold, computed on the actual shingles rather than their hashes."""

    def verify_pairs(batch: pa.RecordBatch) -> list:
        shingle_set = lru_cache(maxsize=4)(
            lambda text: _shingle_set(text, likeness.shingle_words)
        )
        is_similar = []
        for text_pair in zip(
            batch["source_text"].to_pylist(), batch["target_text"].to_pylist()
        ):
            first, second = map(shingle_set, text_pair)
            overlap = len(first & second)
            is_similar.append(
                overlap > 0
                and 100 * overlap
                >= likeness.percent * (len(first) + len(second) - overlap)
            )
        return [batch[side].filter(is_similar) for side in ("source", "target")]

    pairs = with_texts = steps.keep(pairs.distinct())
    for side in ("source", "target"):
        side_texts = texts.selectExpr(
            f"doc_id AS {side}", f"binary(coalesce(text, '')) AS {side}_text"
        )
        with_texts = lookup_join(with_texts, side_texts, [side], keys_like=pairs)
    return steps.keep(
        map_chunks(
            with_texts, verify_pairs, pairs.schema, ["source_text", "target_text"]
        )
    )


def _shingle_set(text: bytes, size: int) -> set[tuple[bytes, ...]]:
    words = text.lower().split()
    return set(zip(*(words[start:] for start in range(min(size, len(words))))))


def _with_component_ids(rows: DataFrame, labels: DataFrame) -> DataFrame:
    return rows.join(labels, "doc_id", "left").withColumn(
        "component_id", F.coalesce("component_id", "doc_id")
    )
