"""Candidate filtering for the set-similarity join in ``line_dedup``, using built-in Spark expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.steps import StepMaterializer
from tallyhouse.session import shuffle_partitions

LINE = ["doc_id", "line_no"]
# Number of hash buckets for word counts. Caps the frequency table sent to each task at 8 MiB.
FREQUENCY_BUCKETS = 1 << 20
# Hot key threshold: when a word occurs in more lines than this, those lines are never sent to a single task.
CROWDED_FROM = 1 << 16
_BUCKETS_PER_CHUNK = 1 << 10
_OTHER_WHITESPACE = "\t\v\f\r"


def word_set(line: Column) -> Column:
    """Return the distinct lowercase words in a line.

    Splitting on one character is much cheaper than on a regex, so other whitespace is replaced first where present.
    """
    has_other_whitespace = F.greatest(
        *(line.contains(char) for char in _OTHER_WHITESPACE)
    )
    normalized = F.when(
        has_other_whitespace, F.regexp_replace(line, f"[{_OTHER_WHITESPACE}]", " ")
    ).otherwise(line)
    return F.array_except(F.split(F.lower(normalized), " "), F.array(F.lit("")))


def hashed_lines(texts: DataFrame) -> DataFrame:
    """Return one row per line with a ``digest`` of its text and the 32-bit ``hashes`` of its distinct words."""
    lines = texts.select(
        "doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    hashes = F.transform(word_set(F.col("line")), lambda word: F.hash(word))
    return lines.select(
        *LINE, F.xxhash64("line").alias("digest"), hashes.alias("hashes")
    )


def limit_partitions(rows: DataFrame) -> DataFrame:
    """Coalesce to fewer partitions before counting words.

    Each task emits counts for most buckets, so a few large tasks shuffle much less data than many small ones.
    """
    spark = rows.sparkSession
    return rows.coalesce(
        max(spark.sparkContext.defaultParallelism, shuffle_partitions(spark) // 8)
    )


def _build_frequency_table(hashed: DataFrame, steps: StepMaterializer) -> Column:
    """Build an array of counts per bucket, left-shifted so that adding a word's 32-bit hash gives its rank."""
    words = limit_partitions(hashed).select(F.explode("hashes").alias("hash"))
    buckets = words.selectExpr(f"hash & {FREQUENCY_BUCKETS - 1} AS bucket")
    counts = (
        buckets.union(
            hashed.sparkSession.range(FREQUENCY_BUCKETS).selectExpr("int(id)")
        )
        .groupBy("bucket")
        .count()
    )
    counts = counts.selectExpr(
        "bucket", f"shiftleft(least(count, {1 << 30}), 32) AS uses"
    )
    chunks = counts.groupBy(F.expr(f"bucket DIV {_BUCKETS_PER_CHUNK} AS chunk"))
    chunks = chunks.agg(
        F.sort_array(F.collect_list(F.struct("bucket", "uses")))["uses"].alias("uses")
    )
    table = chunks.agg(
        F.flatten(
            F.sort_array(F.collect_list(F.struct("chunk", "uses")))["uses"]
        ).alias("uses")
    )
    return steps.keep(table).scalar()


def described_lines(
    hashed: DataFrame, percent: int, steps: StepMaterializer
) -> DataFrame:
    """Compute the ``size``, ``prefix`` ranks and bitmap (two 64-bit halves) of each line that contains words.

    Each word flips one of the 128 bits. Hash collisions only add candidates, since both words stay in the ordering.
    """
    # coalesce makes the ranks non-nullable, so Spark sorts them as primitives.
    ranks = f"sort_array(transform(hashes, hash -> coalesce(rarity[hash & {FREQUENCY_BUCKETS - 1}] + hash, 0L)))"
    return (
        hashed.where("size(hashes) > 0")
        .withColumn("rarity", _build_frequency_table(hashed, steps))
        .selectExpr(
            "digest",
            "size(hashes) AS size",
            "aggregate(hashes, 0L, (bits, hash) -> IF(hash < 0, bits ^ shiftleft(1L, hash), bits)) AS low_bits",
            "aggregate(hashes, 0L, (bits, hash) -> IF(hash < 0, bits, bits ^ shiftleft(1L, hash))) AS high_bits",
            f"slice({ranks}, 1, int(size(hashes) * {100 - percent}L DIV 100) + 1) AS prefix",
            *LINE,
        )
    )


def suspect_postings(lines: DataFrame, percent: int) -> DataFrame:
    """Return one posting per line and prefix word for which another line with that word passes the filters.

    The semi join stops at a posting's first match and emits no pairs. Hot key postings are returned unfiltered.
    """
    min_hot_rank = CROWDED_FROM << 32
    # Both sides must keep the same column names for Spark to reuse the shuffle exchange.
    left, right = (
        _postings(lines).where(F.col("rank") < min_hot_rank).alias(side)
        for side in ("own", "other")
    )
    is_match = F.expr("own.rank = other.rank") & passes_filters(
        percent, "own.", "other."
    )
    is_different_line = F.expr(
        "own.doc_id != other.doc_id OR own.line_no != other.line_no"
    )
    hot = _postings(lines.where(F.element_at("prefix", -1) >= min_hot_rank)).where(
        F.col("rank") >= min_hot_rank
    )
    return left.join(right, is_match & is_different_line, "left_semi").union(hot)


def _postings(lines: DataFrame) -> DataFrame:
    postings = lines.select("*", F.posexplode("prefix").alias("place", "rank"))
    return postings.withColumn("previous", F.get("prefix", F.col("place") - 1)).drop(
        "prefix"
    )


def passes_filters(percent: int, x: str = "", y: str = "other_") -> Column:
    """Check whether two lines can reach the similarity threshold, assuming they join on their rarest shared word.

    ``x`` and ``y`` are the column name prefixes of the two sides.
    """
    total_size = f"({x}size + {y}size)"
    hamming_distance = (
        f"bit_count({x}low_bits ^ {y}low_bits) + bit_count({x}high_bits ^ {y}high_bits)"
    )
    bitmap_filter = (
        f"({hamming_distance}) * {100 + percent}L <= {total_size} * {100 - percent}L"
    )
    length_filter = (
        f"least({x}size, {y}size) * 100L >= greatest({x}size, {y}size) * {percent}L"
    )
    position_filter = f"least({x}size - {x}place, {y}size - {y}place) * {100 + percent}L >= {total_size} * {percent}L"
    not_already_paired = f"coalesce({x}previous != {y}previous, true)"
    return F.expr(
        " AND ".join(
            [bitmap_filter, length_filter, position_filter, not_already_paired]
        )
    )
