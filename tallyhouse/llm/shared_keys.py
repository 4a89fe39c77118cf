"""Find hash keys shared by multiple documents when there are too many keys to use one row per key.

Input rows are divided into groups of bounded size, identified by the ``lot`` column. Each group pre-aggregates its keys
and emits one packed row per key range. Spark shuffles each range to a single task for the final aggregation, then
shuffles the results back to their groups. This limits skew: a task receives a key once per group, regardless of how
many documents contain it.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm.batches import record_batch
from tallyhouse.llm.steps import StepMaterializer
from tallyhouse.llm.words import Ragged
from tallyhouse.session import shuffle_partitions, estimate_task_count

_KEY_STATS_DTYPE = np.dtype(
    [("key", np.uint64), ("earliest", np.int64), ("value", np.int64), ("shared", bool)]
)


def aggregate_shared_keys(
    df: DataFrame,
    extract_keys: Callable[[pa.RecordBatch], Sequence],
    max_keys: int,
    materializer: StepMaterializer,
    *,
    add_up: bool,
) -> DataFrame:
    """For each ``lot``, return packed statistics (``tallies``) for its keys that occur in multiple documents.

    ``extract_keys`` returns parallel arrays of keys, document ids and values for a batch, with at most ``max_keys`` keys
    across all batches. Each key's statistics hold its ``earliest`` document and a ``value``: the sum of all values if
    ``add_up`` is true, otherwise the minimum value in the earliest document.
    """
    num_ranges = max(
        shuffle_partitions(df.sparkSession),
        estimate_task_count(df.sparkSession, max_keys),
    )
    schema = StructType.fromDDL("lot bigint, key_range int, tallies binary")
    arrow_schema = to_arrow_schema(schema)

    def pre_aggregate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group_ids = batch["lot"].to_numpy()
            for start, end in pairwise(
                [*np.flatnonzero(is_new(group_ids)), len(group_ids)]
            ):
                keys, doc_ids, values = extract_keys(batch.slice(start, end - start))
                stats, _ = _reduce_by_key(
                    keys, doc_ids, values, np.zeros(len(keys), bool), add_up
                )
                key_range = (stats["key"] >> np.uint64(32)) * np.uint64(
                    num_ranges
                ) >> np.uint64(32)
                offsets = np.flatnonzero(is_new(key_range))
                packed = pack_rows(Ragged(stats, np.append(offsets, len(stats))))
                yield record_batch(
                    [
                        np.full(len(offsets), group_ids[start]),
                        key_range[offsets],
                        packed,
                    ],
                    arrow_schema,
                )

    def merge_partials(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            batch = _to_record_batch(pa.Table.from_batches(batches))
            partials = unpack_rows(batch["tallies"], _KEY_STATS_DTYPE)
            stats, inverse = _reduce_by_key(
                *(partials.values[name] for name in _KEY_STATS_DTYPE.names), add_up
            )
            shared = Ragged(inverse, partials.offsets).where(stats["shared"][inverse])
            packed = pack_rows(Ragged(stats.take(shared.values), shared.offsets))
            yield record_batch(
                [batch["lot"], batch["key_range"], packed], arrow_schema
            ).filter(shared.lengths() > 0)

    partial_stats = df.mapInArrow(pre_aggregate, schema).repartitionById(
        num_ranges, "key_range"
    )
    return materializer.keep(
        partial_stats.mapInArrow(merge_partials, schema).drop("key_range")
    )


def map_doc_groups(
    df: DataFrame,
    key_stats: DataFrame,
    func: Callable[[pa.RecordBatch, np.ndarray], Sequence],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group's rows and statistics sorted by key, dropping groups with no shared keys."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_group(group: pa.Table, packed_stats: pa.Table) -> pa.Table:
        if not packed_stats.num_rows:
            return arrow_schema.empty_table()
        stats = unpack_rows(
            packed_stats["tallies"].combine_chunks(), _KEY_STATS_DTYPE
        ).values
        columns = func(_to_record_batch(group), stats.take(np.argsort(stats["key"])))
        return pa.Table.from_batches([record_batch(columns, arrow_schema)])

    return (
        df.groupBy("lot")
        .cogroup(key_stats.groupBy("lot"))
        .applyInArrow(process_group, schema)
    )


def lookup_shared_keys(
    keys: np.ndarray, stats: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and statistics of a group's shared keys. ``stats`` must be sorted by key."""
    shared_keys = stats["key"].copy()
    order = np.argsort(keys)
    stats_indices = np.empty(len(keys), np.int64)
    stats_indices[order] = shared_keys.searchsorted(keys[order])
    positions = np.flatnonzero(shared_keys.take(stats_indices, mode="clip") == keys)
    return positions, stats.take(stats_indices[positions])


def pack_rows(rows: Ragged) -> pa.Array:
    """Pack each row's values into a single binary value."""
    buffers = [
        None,
        pa.py_buffer(rows.offsets * rows.values.itemsize),
        pa.py_buffer(rows.values.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(rows), buffers)


def unpack_rows(column: pa.Array, dtype: np.dtype) -> Ragged:
    rows = column.to_numpy(zero_copy_only=False)
    return Ragged.of_lengths(
        np.frombuffer(b"".join(rows), dtype),
        [len(row) // dtype.itemsize for row in rows],
    )


def is_new(sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each run of equal values along the last axis."""
    is_run_start = np.ones(sorted_values.shape, bool)
    is_run_start[..., 1:] = sorted_values[..., 1:] != sorted_values[..., :-1]
    return is_run_start


def _to_record_batch(table: pa.Table) -> pa.RecordBatch:
    return pa.record_batch(
        [column.combine_chunks() for column in table.columns], schema=table.schema
    )


def _reduce_by_key(
    keys: np.ndarray,
    doc_ids: np.ndarray,
    values: np.ndarray,
    already_shared: np.ndarray,
    add_up: bool,
) -> tuple[np.ndarray, np.ndarray]:
    """Return one statistics record per distinct key, sorted by key, and the record index for each input key."""
    order = np.argsort(keys)
    keys = keys[order]
    doc_ids = doc_ids[order]
    values = values[order].astype(np.int64, copy=False)
    is_run_start = is_new(keys)
    starts = np.flatnonzero(is_run_start)
    run_ids = np.cumsum(is_run_start) - 1
    duplicates = np.flatnonzero(~is_run_start)
    earliest = doc_ids[starts]
    is_shared = np.zeros(len(starts), bool)
    np.minimum.at(earliest, run_ids[duplicates], doc_ids[duplicates])
    is_later_doc = doc_ids != earliest[run_ids]
    is_shared[run_ids[is_later_doc | already_shared[order]]] = True
    if not add_up:
        values[is_later_doc] = np.iinfo(np.int64).max
    agg_values = values[starts]
    (np.add if add_up else np.minimum).at(
        agg_values, run_ids[duplicates], values[duplicates]
    )

    stats = np.empty(len(starts), _KEY_STATS_DTYPE)
    inverse = np.empty(len(keys), np.int64)
    stats["key"], stats["earliest"], stats["value"], stats["shared"] = (
        keys[starts],
        earliest,
        agg_values,
        is_shared,
    )
    inverse[order] = run_ids
    return stats, inverse
