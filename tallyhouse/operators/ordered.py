"""Row numbers and running totals over groups of any size.

A window function processes each group in a single task. To avoid that, rows are first range-partitioned into evenly
sized slices. A row's running total is its total within the slice plus the totals of all preceding slices.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.functions.money import SUBTOTAL, or_zero
from tallyhouse.operators.joins import lookup_join, materialize_unless_small
from tallyhouse.session import shuffle_partitions
from tallyhouse.sources.scratch import materialize

SLICE = "_slice"
_ROWS_PER_CHUNK = 10_000


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Return the window frame from a group's first row through the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def before(window: WindowSpec) -> WindowSpec:
    """Return the window frame of all rows in a group that precede the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def assign_ordered_slices(rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition rows into evenly sized slices and add a slice ID that follows the sort order.

    Ties are broken by input partition ID, so tied rows may span slices. The result is materialized because Spark
    resamples the range boundaries each time it executes a plan.
    """
    num_slices = shuffle_partitions(rows.sparkSession)
    partitioned = rows.withColumn("_origin", F.spark_partition_id()).repartitionByRange(
        num_slices, *order, "_origin"
    )
    return materialize(
        partitioned.drop("_origin").withColumn(SLICE, F.spark_partition_id())
    )


def accumulate(
    sliced: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **values: Column,
) -> DataFrame:
    """Add each value's running total per ``keys`` to the output of ``assign_ordered_slices``. Nulls count as zero."""
    df = sliced.withColumns({name: or_zero(value) for name, value in values.items()})
    types = {
        name: SUBTOTAL if dtype.startswith("decimal") else "bigint"
        for name, dtype in df.dtypes
        if name in values
    }
    slice_keys = [*keys, SLICE]

    preceding_slices = before(Window.partitionBy(*keys).orderBy(SLICE))
    offsets = (
        df.groupBy(*slice_keys)
        .agg(*(F.sum(name).alias(name) for name in values))
        .select(
            *slice_keys,
            *(
                F.sum(name).over(preceding_slices).alias(f"_carried_{name}")
                for name in values
            ),
        )
        .dropna(how="all", subset=[f"_carried_{name}" for name in values])
    )
    slice_window = cumulative_frame(Window.partitionBy(*slice_keys).orderBy(*order))
    partitioned = df.repartitionById(shuffle_partitions(df.sparkSession), SLICE)
    sums = {
        name: F.sum(name).over(slice_window).cast(dtype)
        for name, dtype in types.items()
    }
    subtotals = partitioned.withColumns(sums)
    totals = {
        name: (F.col(name) + or_zero(f"_carried_{name}").cast(dtype)).cast(dtype)
        for name, dtype in types.items()
    }
    joined = lookup_join(
        subtotals,
        materialize_unless_small(offsets),
        slice_keys,
        "left",
        null_safe=True,
        keys_like=sliced,
    )
    return joined.withColumns(totals).drop(*(f"_carried_{name}" for name in values))


def add_running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **values: Column,
) -> DataFrame:
    """Add each value's running total per ``keys``. A constant value of 1 produces row numbers."""
    return accumulate(
        assign_ordered_slices(rows, [*keys, *order]), keys, order, **values
    ).drop(SLICE)


def expand_range(
    rows: DataFrame, first: Column, last: Column, output_col: str
) -> DataFrame:
    """Explode each row into one per integer from ``first`` through ``last``, splitting long ranges across tasks."""
    bounded = rows.withColumns(
        {"_first": first.cast("bigint"), "_last": last.cast("bigint")}
    ).where("_first <= _last")
    chunks = bounded.withColumn(
        "_first", F.explode(F.sequence("_first", "_last", F.lit(_ROWS_PER_CHUNK)))
    )
    partitioned = chunks.repartition(
        shuffle_partitions(rows.sparkSession), *chunks.columns
    )
    numbers = F.sequence(
        "_first", F.least("_last", F.col("_first") + (_ROWS_PER_CHUNK - 1))
    )
    return partitioned.withColumn(output_col, F.explode(numbers)).drop(
        "_first", "_last"
    )
