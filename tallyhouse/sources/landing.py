"""Read many small CSV files with mixed encodings, each stored as one row of binary content."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.conversions import parse_as
from tallyhouse.functions.delimited import (
    field_at,
    split_fields,
    split_records,
    with_fields,
)
from tallyhouse.functions.encodings import DETECTABLE_ENCODINGS, decode, detect_encoding
from tallyhouse.schemas import EXTRACT_LINES
from tallyhouse.sources.scratch import Scratch
from tallyhouse.tablespec import TableSpec


def read_landing_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory or glob as one row per file. ``file_id`` is a hash of the file path."""
    files_df = spark.read.format("binaryFile").load(path)
    return files_df.selectExpr(
        "xxhash64(path) AS file_id",
        "substring_index(path, '/', -1) AS file_name",
        "content AS file_bytes",
    )


def split_files(
    files_df: DataFrame, scratch: Scratch, separator: str = ","
) -> DataFrame:
    """Split files into records, numbered from 0 (the header). An empty file yields one row with a null ``record``.

    An optional ``charset`` column sets a file's ``encoding``; if it is absent or null, the encoding is detected. The
    bytes are read once and the records are materialized in ``scratch`` so that a large file can be parsed in parallel.
    """
    encoding = detect_encoding(F.col("file_bytes"))
    charsets = set(DETECTABLE_ENCODINGS)
    if "charset" in files_df.columns:
        encoding = F.coalesce("charset", encoding)
        charsets.update(files_df.agg(F.collect_set("charset")).first()[0])
    records = split_records(
        decode(F.col("file_bytes"), F.col("encoding"), sorted(charsets)), separator
    )
    numbered_records = F.posexplode_outer(records).alias("record_no", "record")
    return scratch.keep(
        files_df.withColumn("encoding", encoding).select(
            "file_id", "file_name", "encoding", numbered_records
        )
    )


def file_encodings(records_df: DataFrame) -> DataFrame:
    return records_df.where("record_no IS NULL OR record_no = 0").select(
        "file_id", "file_name", "encoding"
    )


def as_extract_lines(records_df: DataFrame, table: TableSpec) -> DataFrame:
    """Convert records to the ``EXTRACT_LINES`` schema that the loaders expect, using ``file_id`` as ``file_no``."""
    lines_df = records_df.dropna(subset="record").selectExpr(
        "file_id AS file_no", "record_no + 1 AS line_no", "record"
    )
    return EXTRACT_LINES.conform(
        lines_df.withColumns(
            {"table_name": F.lit(table.name), "line_text": F.col("record")}
        )
    )


def read_records(
    records_df: DataFrame, columns: Sequence[str], separator: str = ","
) -> DataFrame:
    """Parse non-header records into string columns by position, with each record's field count in ``width``.

    Empty and missing fields are null.
    """
    return with_fields(
        records_df.where("record_no > 0"), split_fields(F.col("record"), separator)
    ).select(
        "file_id",
        "file_name",
        F.col("record_no").cast("bigint"),
        "encoding",
        F.array_size("fields").alias("width"),
        *(
            field_at(position, null_tokens=[""]).alias(name)
            for position, name in enumerate(columns)
        ),
    )


def read_typed_records(
    records_df: DataFrame, table: TableSpec, separator: str = ","
) -> DataFrame:
    """Parse records into the table's types. ``problem`` reports a field count mismatch or an unparseable value."""
    typed_columns = {
        field.name: parse_as(F.col(field.name), field.type)
        for field in table.fields
        if field.type != "string"
    }
    expected_field_count = len(table.fields)
    error_message = F.coalesce(
        F.when(
            F.col("width") != expected_field_count,
            F.format_string(f"%d fields instead of {expected_field_count}", "width"),
        ),
        *(
            F.when(F.isnotnull(name) & value.isNull(), f"unreadable {name}")
            for name, value in typed_columns.items()
        ),
    )
    return read_records(records_df, table.columns, separator).withColumns(
        {**typed_columns, "problem": error_message}
    )
