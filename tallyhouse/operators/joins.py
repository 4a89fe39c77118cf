"""Skew-aware joins that spread hot keys across tasks."""

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.session import shuffle_partitions
from tallyhouse.sources.scratch import Scratch

_SALT = "_salt"
_SAMPLE_FRACTION = 0.01
_SALT_BUCKETS_PER_TASK = 8
_SCREEN_WORDS = 2**18


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def materialize_unless_small(
    df: DataFrame, scratch: Scratch | None = None
) -> DataFrame:
    """Materialize a DataFrame unless its estimated size is already within the broadcast threshold.

    Spark estimates a filtered or joined table to be as large as its inputs. Materializing gives it an accurate size,
    so a small lookup table is broadcast and the other side of the join avoids a shuffle.
    """
    return df if fits_broadcast(df) else (scratch or Scratch(df.sparkSession)).keep(df)


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    where: Column | None = None,
    null_safe: bool = False,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join on shared key columns, with an optional extra join condition.

    A lookup table within the broadcast threshold is left for Spark to broadcast. Otherwise, skewed keys are salted to
    spread their rows across tasks, and only their lookup rows are replicated. Skew is detected by sampling ``df``, or
    ``keys_like`` if it is a cheaper source of the same keys. Sampling affects only the partitioning, never the result.
    """
    keys = list(on)
    if not fits_broadcast(lookup) and (
        skewed_keys := _busy_keys(df if keys_like is None else keys_like, keys)
    ):
        df, lookup = _salt_skewed_keys(df, lookup, keys, skewed_keys, _SALT)
        keys.append(_SALT)
    aliases = {key: f"_lookup_{key}" for key in keys}
    conds = [
        F.equal_null(key, alias) if null_safe else F.col(key) == F.col(alias)
        for key, alias in aliases.items()
    ]
    joined = df.join(
        lookup.withColumnsRenamed(aliases),
        conds if where is None else [*conds, where],
        how,
    )
    return joined.drop(_SALT, *aliases.values())


def many_to_many_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join that handles key skew on either side.

    Keys that are skewed in ``right`` are split into salt buckets, and their ``left`` rows are replicated to each one.
    """
    keys = list(on)
    right = right.dropna(subset=keys)
    if fits_broadcast(right) or not (skewed_keys := _busy_keys(right, keys)):
        return lookup_join(left, right, keys, how)
    right, left = _salt_skewed_keys(
        right.withColumn("_matched", F.lit(True)), left, keys, skewed_keys, "_piece"
    )
    joined = lookup_join(left, right, [*keys, "_piece"], how)
    # A skewed key always has matches, so its unmatched rows come only from empty salt buckets and must be dropped.
    return joined.where(F.col("_matched") | ~F.xxhash64(*keys).isin(*skewed_keys)).drop(
        "_piece", "_matched"
    )


class KeyBitmapFilter:
    """A Bloom-style filter that excludes rows whose key is definitely not in ``keys``, without a shuffle.

    Each key sets one bit in a fixed-size bitmap, which can be broadcast regardless of the number of keys. Hash
    collisions cause false positives, but there are no false negatives, even for null keys. Key types must match on
    both sides.
    """

    def __init__(self, keys: DataFrame, scratch: Scratch):
        self._columns = keys.columns
        word, mask = self._place(keys.columns)
        self._words = F.broadcast(
            scratch.keep(
                keys.groupBy(word.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
            )
        )

    def passed(self, df: DataFrame) -> DataFrame:
        return df.join(self._words, self._is_set(), "left_semi")

    def others(self, df: DataFrame, where: Column | None = None) -> DataFrame:
        """Return all rows except those that match both the bitmap and the optional ``where`` condition."""
        return df.join(
            self._words,
            self._is_set() if where is None else self._is_set() & where,
            "left_anti",
        )

    def _is_set(self) -> Column:
        word, mask = self._place(self._columns)
        return (word == F.col("_word")) & (mask.bitwiseAND(F.col("_bits")) != 0)

    @staticmethod
    def _place(columns: list[str]) -> tuple[Column, Column]:
        key_hash = F.xxhash64(*columns)
        mask = F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), F.pmod(key_hash, 64).cast("int")
        )
        return F.pmod(F.shiftright(key_hash, 6), _SCREEN_WORDS), mask


def _busy_keys(df: DataFrame, keys: list[str]) -> dict[int, float]:
    """Map the hash of each skewed key to its estimated load, measured in tasks.

    A key is skewed if its rows would fill at least half a task, so there are at most twice as many such keys as tasks.
    """
    num_tasks = shuffle_partitions(df.sparkSession)
    sample = df.select(F.xxhash64(*keys).alias("key")).sample(_SAMPLE_FRACTION, seed=0)
    counts = dict(
        sample.rollup("key").count().orderBy(F.desc("count")).take(2 * num_tasks + 1)
    )
    sample_size = counts.pop(None, 0)
    load_by_key = {
        key: count / sample_size * num_tasks
        for key, count in counts.items()
        if count > 1
    }
    return {key: load for key, load in load_by_key.items() if load >= 0.5}


def _salt_skewed_keys(
    df: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    skewed_keys: dict[int, float],
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Salt each skewed key into buckets much smaller than a task, replicating its lookup rows to every bucket.

    Keys with the same bucket count share one ``isin`` check.
    """
    hashes_by_count = defaultdict(list)
    for key, load in skewed_keys.items():
        hashes_by_count[
            2 ** math.ceil(math.log2(load * _SALT_BUCKETS_PER_TASK))
        ].append(key)
    key_hash = F.xxhash64(*keys)
    num_buckets = F.coalesce(
        *(F.when(key_hash.isin(hashes), n) for n, hashes in hashes_by_count.items()),
        F.lit(1),
    )
    # The input partition ID spreads duplicate rows and, unlike a random number, is stable across task retries.
    salt = F.pmod(F.hash(F.spark_partition_id(), *df.columns), num_buckets)
    return df.withColumn(salt_col, salt), lookup.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
