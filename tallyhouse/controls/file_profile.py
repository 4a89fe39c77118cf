"""Infer column types for schemaless files and profile the type inconsistencies in each column."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.conversions import DECIMAL_REGEX, match_or_null
from tallyhouse.functions.delimited import (
    field_at,
    has_content,
    split_fields,
    with_fields,
)
from tallyhouse.operators.joins import lookup_join, materialize_unless_small
from tallyhouse.sources.extracts import HEADER_LINE

_FILE_KEY = ["table_name", "file_no"]
_FIELD_TYPES = ("null", "integer", "decimal", "text")


def profile_files(lines: DataFrame) -> DataFrame:
    """Count values by type for each file and column position, and infer the narrowest type that fits them all.

    The delimiter is a semicolon if the file's header contains one, and a comma otherwise.
    """
    headers = lines.where((F.col("line_no") == HEADER_LINE) & has_content("line_text"))
    headers = with_fields(
        headers.withColumn("semicolons", F.col("line_text").contains(";")), _fields()
    )
    layouts = materialize_unless_small(
        headers.select(*_FILE_KEY, "semicolons", F.col("fields").alias("names"))
    )

    # Include the header line so that header-only files still have their columns listed.
    cells = with_fields(lookup_join(lines, layouts, _FILE_KEY), _fields()).select(
        "*", F.posexplode("names")
    )
    is_data = F.col("is_data")
    cells = cells.withColumn(
        "is_data", (F.col("line_no") != HEADER_LINE) & F.isnotnull("fields")
    )
    cells = cells.withColumn("field", F.when(is_data, field_at(F.col("pos"))))
    typed_cells = cells.withColumn(
        "kind", F.when(is_data, _infer_field_type(F.col("field")))
    )

    counts = [
        F.count_if(F.col("kind") == field_type).alias(f"{field_type}_fields")
        for field_type in _FIELD_TYPES
    ]
    stats = typed_cells.groupBy(*_FILE_KEY, "pos", "col").agg(
        *counts, F.max(F.length("field")).alias("max_length")
    )
    inferred_type = (
        F.when((F.col("text_fields") > 0) | F.isnull("max_length"), "string")
        .when(F.col("decimal_fields") > 0, "double")
        .otherwise("bigint")
    )
    return stats.select(
        *_FILE_KEY,
        (F.col("pos") + 1).alias("column_no"),
        F.lower(F.trim("col")).alias("column_name"),
        *(f"{field_type}_fields" for field_type in _FIELD_TYPES),
        inferred_type.alias("inferred_type"),
        "max_length",
    )


def _fields() -> Column:
    line = F.col("line_text")
    fields = F.when(F.col("semicolons"), split_fields(line, ";")).otherwise(
        split_fields(line, ",")
    )
    return F.when(has_content("line_text"), fields)


def _infer_field_type(field: Column) -> Column:
    return (
        F.when(field.isNull(), "null")
        .when(match_or_null(field, DECIMAL_REGEX).isNull(), "text")
        .when(field.contains(".") | field.try_cast("bigint").isNull(), "decimal")
        .otherwise("integer")
    )
