"""Read and write CSV files on a file system."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.conversions import format_as_text
from tallyhouse.functions.delimited import join_fields, split_records
from tallyhouse.functions.encodings import (
    UTF_8,
    UTF_16BE,
    UTF_16LE,
    decode,
    resolve_unicode_encoding,
)
from tallyhouse.operators.merge import union_all
from tallyhouse.sources.filesystem import Location
from tallyhouse.sources.scratch import Scratch, observe_metrics

_LATIN_1 = "ISO-8859-1"


def read_csv(
    spark: SparkSession,
    path: str,
    separator: str = ";",
    *,
    encoding: str = UTF_8,
    schema: str | None = None,
    infer_types: bool = False,
    quoted_line_breaks: bool = False,
) -> DataFrame:
    """Read CSV files that have the same header, failing on malformed records.

    ``schema`` is applied by position. Without it, columns are strings unless ``infer_types`` is set; inference drops
    leading zeros from codes. Setting ``quoted_line_breaks`` makes files non-splittable.
    """
    unicode_encoding = resolve_unicode_encoding(encoding)
    df = spark.read.csv(
        path,
        schema=schema,
        sep=separator,
        encoding=unicode_encoding or _LATIN_1,
        header=True,
        escape='"',
        mode="FAILFAST",
        inferSchema=infer_types,
        multiLine=quoted_line_breaks or unicode_encoding in (UTF_16LE, UTF_16BE),
    )
    if unicode_encoding:
        return df
    if schema is None:
        df = df.toDF(
            *(
                name.encode(_LATIN_1).decode(encoding, errors="replace")
                for name in df.columns
            )
        )
    binary_columns = {
        name: F.encode(f"`{name}`", _LATIN_1)
        for name, data_type in df.dtypes
        if data_type == "string"
    }
    return df.withColumns(
        {
            name: decode(raw, F.lit(encoding), [encoding])
            for name, raw in binary_columns.items()
        }
    )


def export_folder(df: DataFrame, path: str, separator: str = ";") -> int:
    """Write a DataFrame to a new directory of UTF-8 part files, each with a header, and return the row count.

    Suitable for data of any size. Nothing is written if the DataFrame is empty.
    """
    if df.isEmpty():
        return 0
    observed_df, observation = observe_metrics(
        df.select(*_format_columns_as_text(df)), rows=F.count("*")
    )
    write_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "emptyValue": "",
    }
    observed_df.write.csv(path, sep=separator, header=True, escape='"', **write_options)
    return observation.get["rows"]


def export_file(df: DataFrame, path: str, separator: str = ";") -> int:
    """Write a single UTF-8 file with a header, overwriting any existing file, and return the row count.

    If the DataFrame is empty, nothing is written and any existing file is kept. Lines are formatted in parallel but
    written by a single task, so this suits reports; ``export_folder`` is faster for large tables.
    """
    spark = df.sparkSession
    with Scratch(spark) as scratch:
        lines_df, observation = observe_metrics(
            df.select(
                join_fields(_format_columns_as_text(df), separator).alias("line")
            ),
            rows=F.count("*"),
        )
        lines_df = scratch.keep(lines_df)
        row_count = observation.get["rows"]
        if row_count:
            header_df = spark.range(1, numPartitions=1).select(
                F.lit(separator.join(df.columns)).alias("line"), "id"
            )
            ordered_df = (
                union_all([header_df, lines_df])
                .coalesce(1)
                .sortWithinPartitions(F.asc_nulls_last("id"))
            )
            ordered_df.select("line").write.text(scratch.path("export"))
            export_dir = Location(spark, scratch.path("export"))
            (export_dir / export_dir.names()[0]).copy_to(Location(spark, path))
    return row_count


def read_file_records(
    spark: SparkSession, path: str, separator: str = ";"
) -> DataFrame:
    """Read an exported file's records as raw text for inspection. Return no rows if the file does not exist."""
    exists = Location(spark, path).exists()
    content_df = (
        spark.read.text(path, wholetext=True)
        if exists
        else spark.sql("SELECT '' AS value")
    )
    records_df = content_df.select(
        F.posexplode(split_records(F.col("value"), separator))
    )
    return records_df.selectExpr("col AS line_text", "pos = 0 AS is_header")


def _format_columns_as_text(df: DataFrame) -> list[Column]:
    return [
        format_as_text(F.col(name), data_type).alias(name)
        for name, data_type in df.dtypes
    ]
