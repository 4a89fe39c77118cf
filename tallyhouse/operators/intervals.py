"""Merge date intervals and range-join them to dates without a per-key Cartesian product."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import is_valid_on_inclusive
from tallyhouse.operators.joins import (
    lookup_join,
    many_to_many_join,
    materialize_unless_small,
)
from tallyhouse.operators.ordered import before, cumulative_frame


def mark_islands(
    intervals: DataFrame, keys: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Add ``island``: the start date of the row's run of overlapping or adjacent intervals (gaps and islands).

    Pass at most one row per key and start date, so each window partition is bounded by the number of calendar days.
    """
    by_start = Window.partitionBy(*keys).orderBy(start_col)
    is_contiguous = F.datediff(start_col, F.max(end_col).over(before(by_start))) <= 1
    with_starts = intervals.withColumn(
        "island", F.when(is_contiguous, None).otherwise(F.col(start_col))
    )
    return with_starts.withColumn(
        "island", F.max("island").over(cumulative_frame(by_start))
    )


def point_in_interval_join(
    points: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    date_col: str,
    start_col: str,
    end_col: str,
) -> DataFrame:
    """Join each point to all intervals of its key that contain its date. Bounds are inclusive; a null end is unbounded.

    The join is binned by month: each interval is replicated for the months it overlaps in which its key has points,
    and each point is compared only with the intervals in its own month.
    """
    points = points.withColumn("_month", F.trunc(date_col, "month"))
    months = points.select(*keys, "_month").distinct()
    overlaps_month = (F.col(start_col) <= F.last_day("_month")) & (
        F.isnull(end_col) | (F.col(end_col) >= F.col("_month"))
    )
    monthly_intervals = lookup_join(
        intervals, materialize_unless_small(months), keys, where=overlaps_month
    )
    candidates = many_to_many_join(
        points, materialize_unless_small(monthly_intervals), [*keys, "_month"]
    )
    return candidates.where(
        is_valid_on_inclusive(start_col, end_col, F.col(date_col))
    ).drop("_month")
