"""Select and validate versions of effective-dated rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.ordered import before

_OPEN_END = "DATE'9999-12-31'"

# Resolves overlaps by folding over a key's versions in start order. Intervals before a new version's start are final
# ('settled'). Those extending past its end stay 'pending' after it, so nesting depth bounds the pending array's size.
_RESOLVE_OVERLAPS_SQL = """
aggregate(
    versions,
    named_struct('settled', slice(versions, 1, 0), 'pending', slice(versions, 1, 0)),
    (state, new) -> named_struct(
        'settled', concat(state.settled, transform(
            filter(state.pending, old -> old.lo < new.lo),
            old -> named_struct('lo', old.lo, 'hi', least(old.hi, date_sub(new.lo, 1)), 'row', old.row))),
        'pending', concat(array(new), transform(
            filter(state.pending, old -> old.hi > new.hi),
            old -> named_struct('lo', greatest(old.lo, date_add(new.hi, 1)), 'hi', old.hi, 'row', old.row)))),
    state -> concat(state.settled, state.pending))
"""


def get_latest_versions(
    versions: DataFrame, keys: Sequence[str], start_col: str, columns: Sequence[str]
) -> DataFrame:
    """Return ``columns`` from each key's latest row by ``start_col``, which must be unique within a key."""
    return versions.groupBy(*keys).agg(
        *(F.max_by(name, start_col).alias(name) for name in columns)
    )


def keep_first(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order``. Null keys compare equal; empty ``keys`` is a no-op.

    Spark reduces each input partition to one row per key before the shuffle, so skewed keys add no extra cost.
    """
    if not keys:
        return df
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        df.withColumn("_place", row_number).where(F.col("_place") == 1).drop("_place")
    )


def build_timeline(
    versions: DataFrame,
    key: str,
    start: Column,
    last_day: Column,
    columns: Sequence[str],
) -> DataFrame:
    """Build non-overlapping ``valid_from`` to ``valid_to`` intervals, each with the effective version's columns.

    Where versions overlap, the latest start takes precedence; when a nested version ends, the older one applies again.
    A null ``last_day`` is open-ended. A key has at most one version per start date, which bounds the size of its group.
    """
    last_day = F.coalesce(last_day, F.expr(_OPEN_END))
    version = F.struct(
        start.alias("lo"), last_day.alias("hi"), F.struct(*columns).alias("row")
    )
    sorted_versions = F.sort_array(F.collect_list(version)).alias("versions")
    return (
        versions.where(start <= last_day)
        .groupBy(key)
        .agg(sorted_versions)
        .selectExpr(
            key, f"inline(IF(size(versions) = 1, versions, {_RESOLVE_OVERLAPS_SQL}))"
        )
        .selectExpr(key, "lo AS valid_from", "hi AS valid_to", "row.*")
    )


def is_effective_on(date_col: str) -> Column:
    """Return the join condition that matches a date to its validity interval in a timeline."""
    return F.col(date_col).between(F.col("valid_from"), F.col("valid_to"))


def find_version_issues(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find issues in versions effective from ``start_date`` through ``last_day``. A null ``last_day`` is open-ended.

    ``finding`` is ``repeated`` for rows that share a start date, which then count as one version with the latest end;
    ``empty`` for a version that ends before it starts; and ``overlap`` or ``gap`` relative to the latest date covered
    by any earlier version.
    """
    deduplicated = (
        versions.dropna(subset=[*keys, "start_date"])
        .groupBy(*keys, "start_date")
        .agg(
            F.count("*").alias("copies"),
            F.max(F.coalesce("last_day", F.expr(_OPEN_END))).alias("last_day"),
        )
    )
    has_days = F.col("start_date") <= F.col("last_day")
    prev_end = F.max(F.when(has_days, F.col("last_day"))).over(
        before(Window.partitionBy(*keys).orderBy("start_date"))
    )
    gap_days = F.col("uncovered")
    findings = F.array(
        F.when(F.col("copies") > 1, "repeated"),
        F.when(~has_days, "empty")
        .when(gap_days < 0, "overlap")
        .when(gap_days > 0, "gap"),
    )
    return (
        deduplicated.withColumn("uncovered", F.datediff("start_date", prev_end) - 1)
        .withColumn("finding", F.explode(findings))
        .where(F.isnotnull("finding"))
        .select(
            *keys,
            "start_date",
            "finding",
            F.when(F.col("finding") == "gap", gap_days).alias("gap_days"),
        )
    )
