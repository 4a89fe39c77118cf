"""Temperature mixing: sample a training stream that upweights small sources relative to their share of the corpus.

A source's weight is its token share raised to an exponent, then normalised: 1 keeps the natural distribution and 0
weights all sources equally. Documents are processed with built-in Spark expressions only.
"""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.steps import StepMaterializer
from tallyhouse.llm.words import WORD_PATTERN
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordered import add_running_totals, cumulative_frame

_BISECTION_STEPS = 50


@dataclass(frozen=True)
class MixTarget:
    """Targets and limits for the source mix.

    The weights are flattened until their entropy reaches ``entropy`` times that of a uniform distribution, provided
    no source is read more than ``most_epochs`` times. The stream has ``budget`` tokens (the corpus size by default)
    and is shuffled in blocks of about ``block_tokens``.
    """

    entropy: float = 0.95
    most_epochs: float = 2.0
    budget: int | None = None
    block_tokens: int = 16_384
    seed: int = 0


def fit_exponent(sources_by_size: Mapping[int, int], target: MixTarget) -> float:
    """Find the exponent that meets the target, given a mapping from token count to number of sources.

    Entropy and repetition both decrease as the exponent goes from 0 to 1, so each bound is found by bisection. Raises
    ``ValueError`` if even the natural distribution cannot fill the budget within ``most_epochs``.
    """
    total_tokens = _power_sum(sources_by_size, 1)
    num_sources = sum(sources_by_size.values())
    budget = total_tokens if target.budget is None else target.budget
    if num_sources and budget > target.most_epochs * total_tokens:
        raise ValueError(
            f"{budget} tokens cannot be drawn from {total_tokens:.0f} in {target.most_epochs} epochs"
        )
    if len(sources_by_size) < 2:
        return 1.0

    def is_below_target_entropy(exponent: float) -> bool:
        norm = _power_sum(sources_by_size, exponent)
        weights = [
            (size**exponent / norm, count) for size, count in sources_by_size.items()
        ]
        entropy = -math.fsum(
            count * weight * math.log(weight) for weight, count in weights
        )
        return entropy < target.entropy * math.log(num_sources)

    def is_within_epoch_limit(exponent: float) -> bool:
        min_size = min(sources_by_size)
        return (
            budget * min_size**exponent / _power_sum(sources_by_size, exponent)
            <= target.most_epochs * min_size
        )

    return max(
        _find_min_exponent(is_below_target_entropy),
        _find_min_exponent(is_within_epoch_limit),
    )


def plan_mix(
    docs: DataFrame, target: MixTarget = MixTarget(), token_count: Column | None = None
) -> DataFrame:
    """Build the sampling plan, with one row for each time a document is sampled.

    Each source's documents are hash-partitioned into blocks. Every ``epoch`` reads the blocks in a new permutation
    until the source's ``quota`` (its ``weight`` times the budget) is reached; the last document may exceed it.
    ``token_offset`` is where the document's ``n_tokens`` start in its source's stream. Sorting by ``position``, that
    offset as a fraction of the quota, interleaves the sources by weight. ``token_count`` gives a document's number of
    tokens and defaults to the word count of its ``text``. Sampling is independent of the input partitioning.

    A null ``source`` is treated as a separate source. Rows with a null ``doc_id`` or no tokens are never sampled,
    duplicate rows count as one document, other columns are ignored, and empty input gives empty output.
    """
    steps = StepMaterializer(docs.sparkSession)
    token_count = (
        F.regexp_count("text", F.lit(WORD_PATTERN))
        if token_count is None
        else token_count
    )
    doc_sizes = steps.keep(
        docs.select(
            "doc_id", "source", token_count.cast("bigint").alias("n_tokens")
        ).distinct()
    )
    doc_sizes = doc_sizes.where("doc_id IS NOT NULL AND n_tokens > 0")
    quotas = _compute_quotas(
        steps.keep(doc_sizes.groupBy("source").agg(F.sum("n_tokens").alias("size"))),
        target,
    )

    doc_hash = F.xxhash64("doc_id", F.lit(target.seed))
    with_blocks = lookup_join(doc_sizes, quotas, ["source"], null_safe=True)
    with_blocks = with_blocks.withColumn(
        "block", F.pmod(doc_hash, F.ceil(F.col("size") / target.block_tokens))
    )
    block_window = cumulative_frame(
        Window.partitionBy("source", "block").orderBy(doc_hash, "doc_id", "n_tokens")
    )
    with_offsets = steps.keep(
        with_blocks.withColumn(
            "ahead", F.sum("n_tokens").over(block_window) - F.col("n_tokens")
        )
    )

    blocks = with_offsets.groupBy("source", "block", "size", "quota").agg(
        F.sum("n_tokens").alias("block_size")
    )
    epochs = F.sequence(F.lit(0), F.expr("int((quota - 1) DIV size)"))
    schedule = blocks.where("quota > 0").select(
        "source", "block", "block_size", F.explode(epochs).alias("epoch")
    )
    schedule = schedule.withColumn(
        "turn", F.xxhash64("source", "epoch", "block", F.lit(target.seed))
    )
    schedule = add_running_totals(
        schedule, ["source"], ["epoch", "turn", "block"], through=F.col("block_size")
    )
    block_starts = steps.keep(
        schedule.selectExpr(
            "source", "block", "epoch", "through - block_size AS block_start"
        )
    )

    samples = lookup_join(
        with_offsets, block_starts, ["source", "block"], null_safe=True
    )
    samples = samples.withColumn(
        "token_offset", F.col("block_start") + F.col("ahead")
    ).where("token_offset < quota")
    position_exprs = ["token_offset", "token_offset / quota AS position"]
    return samples.selectExpr(
        "doc_id",
        "source",
        "epoch",
        "n_tokens",
        *position_exprs,
        "quota",
        "weight",
        "exponent",
    )


def mix_sources(
    docs: DataFrame, target: MixTarget = MixTarget(), token_count: Column | None = None
) -> DataFrame:
    """Return each row of ``docs``, unchanged, once for every time ``plan_mix`` samples its ``doc_id``."""
    return docs.join(
        plan_mix(docs, target, token_count).select("doc_id"), "doc_id"
    ).select(*docs.columns)


def _compute_quotas(sizes: DataFrame, target: MixTarget) -> DataFrame:
    # Collect only the distinct sizes: for n tokens in total there are fewer than sqrt(2n), regardless of source count.
    sources_by_size = dict(sizes.groupBy("size").count().collect())
    exponent = fit_exponent(sources_by_size, target)
    budget = _power_sum(sources_by_size, 1) if target.budget is None else target.budget
    weight = F.pow("size", exponent) / _power_sum(sources_by_size, exponent)
    quota = F.least(
        F.round(weight * budget), F.floor(F.col("size") * target.most_epochs)
    ).cast("bigint")
    return sizes.withColumns(
        {"weight": weight, "quota": quota, "exponent": F.lit(exponent)}
    )


def _power_sum(sources_by_size: Mapping[int, int], exponent: float) -> float:
    return math.fsum(count * size**exponent for size, count in sources_by_size.items())


def _find_min_exponent(predicate: Callable[[float], bool]) -> float:
    """Find the smallest exponent that satisfies a monotonic ``predicate``, or return 1 if none does."""
    low, high = 0.0, 1.0
    for _ in range(_BISECTION_STEPS):
        middle = (low + high) / 2
        low, high = (low, middle) if predicate(middle) else (middle, high)
    return high
