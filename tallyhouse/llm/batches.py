"""Helpers for applying numpy and Arrow functions to text columns in size-bounded chunks."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Intermediate arrays are roughly a dozen times the size of the input, so limit the text a task processes at once.
CHUNK_BYTES = 1 << 20


def pieces(
    batches: Iterable[pa.RecordBatch], text_cols: Sequence[str] = ("text",)
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of whole rows, each with at most ``CHUNK_BYTES`` of text excluding its first row."""
    for batch in batches:
        if batch.num_rows:
            row_sizes = sum(_estimate_byte_sizes(batch[name]) for name in text_cols)
            split_points = (
                np.flatnonzero(np.diff(np.cumsum(row_sizes) // CHUNK_BYTES)) + 1
            )
            for start, end in pairwise([0, *split_points, batch.num_rows]):
                yield batch.slice(start, end - start)


def record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch with the given schema from Arrow arrays, numpy arrays or lists."""
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: StructType | str,
    text_cols: Sequence[str] = ("text",),
) -> DataFrame:
    """Apply ``func`` to each chunk of rows. It must return equal-length columns but may change the row count."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in pieces(batches, text_cols):
            yield record_batch(func(chunk), arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_texts(
    df: DataFrame,
    func: Callable[..., Sequence],
    added_ddl: str,
    keep: Sequence[str],
    text_cols: Sequence[str] = ("text",),
) -> DataFrame:
    """Return, for each row, the ``keep`` columns followed by the columns that ``func`` computes from ``text_cols``.

    ``added_ddl`` is the schema of the computed columns, which replace any ``keep`` columns of the same name.
    """
    added_schema = StructType.fromDDL(added_ddl)
    passthrough_cols = [name for name in keep if name.lower() not in added_schema.names]
    schema = StructType(
        [*df.select(*passthrough_cols).schema.toNullable(), *added_schema]
    )

    def append_columns(chunk: pa.RecordBatch) -> list:
        return [
            *(chunk[name] for name in passthrough_cols),
            *func(*(chunk[name] for name in text_cols)),
        ]

    return map_chunks(
        df.select(*dict.fromkeys([*passthrough_cols, *text_cols])),
        append_columns,
        schema,
        text_cols,
    )


def _estimate_byte_sizes(column: pa.Array) -> np.ndarray:
    """Return each value's size in bytes. For lists, the size is estimated from the element count."""
    if not pa.types.is_list(column.type):
        return pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64)
    lengths = column.value_lengths().fill_null(0).to_numpy().astype(np.int64)
    return lengths * (column.nbytes // max(lengths.sum(), 1))
