"""Column expressions for parsing and serializing delimited text.

Spark's CSV reader uses one header for a whole directory and cannot distinguish lines with too few fields from lines
with too many. The loads need headers and field counts per file, so they parse raw lines with these expressions.
"""

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Field values that represent null in extracts.
NULL_TOKENS = ("", "NA", "NULL")

_QUOTED_FIELD_REGEX = r'"(?:[^"]++|"")*+"'


def has_content(line_col: str) -> Column:
    return F.coalesce(F.col(line_col).rlike(r"\S"), F.lit(False))


def split_records(text: Column, separator: str) -> Column:
    """Split text on LF or CRLF into non-empty records, preserving line breaks inside quoted fields."""
    quoted_field_regex = rf"(?<![^{re.escape(separator)}\n]){_QUOTED_FIELD_REGEX}"
    return F.regexp_extract_all(
        text, F.lit(rf'(?:[^"\r\n]++|{quoted_field_regex}|"|\r(?!\n))++'), 0
    )


def ends_inside_quotes(text: Column, separator: str) -> Column:
    """Check whether the text ends in an unterminated quoted field. Only a leading quote opens a quoted field."""
    escaped_sep = re.escape(separator)
    field_regex = rf'(?:{_QUOTED_FIELD_REGEX}|(?!"))[^{escaped_sep}]*+{escaped_sep}'
    return text.contains('"') & text.rlike(rf'\A(?:{field_regex})*+"(?:[^"]++|"")*+\z')


def split_fields(record: Column, separator: str) -> Column:
    """Split a record into fields, unquoting them but otherwise leaving them unchanged."""
    escaped_sep = re.escape(separator)
    field_regex = F.lit(
        rf"((?:{_QUOTED_FIELD_REGEX})?+[^{escaped_sep}]*+){escaped_sep}"
    )
    unquoted_fields = F.transform(
        F.regexp_extract_all(F.concat(record, F.lit(separator)), field_regex, 1),
        _unquote,
    )
    return F.when(record.contains('"'), unquoted_fields).otherwise(
        F.split(record, escaped_sep)
    )


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.like('"%"'), unescaped).otherwise(field)


def with_fields(df: DataFrame, fields: Column) -> DataFrame:
    """Add the ``fields`` array column, evaluated once per row.

    The optimizer would inline a plain projection into every downstream field filter; a one-row generator prevents this.
    """
    return df.withColumn("fields", F.explode(F.array(fields)))


def field_at(
    position: Column | int, null_tokens: Sequence[str] = NULL_TOKENS
) -> Column:
    """Return the element of ``fields`` at a zero-based position, or null if it is missing or a null token."""
    field = F.get("fields", position)
    return F.when(~field.isin(*null_tokens), field)


def join_fields(fields: Iterable[Column], separator: str) -> Column:
    """Join fields into a delimited record, writing nulls as empty fields and quoting only where required."""

    def format_field(text: Column) -> Column:
        quoted = F.concat(
            F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.when(text.rlike(rf'[{re.escape(separator)}"\r\n]'), quoted).otherwise(
            F.coalesce(text, F.lit(""))
        )

    return F.concat_ws(separator, *map(format_field, fields))
