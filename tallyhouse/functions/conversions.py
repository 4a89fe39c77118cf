"""Conversions between text and typed values. Malformed or overflowing input yields null instead of failing the job."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE = "yyyy-MM-dd"
ISO_TIME = "yyyy-MM-dd HH:mm:ss"

INTEGER_REGEX = "-?[0-9]+"
DECIMAL_REGEX = r"-?[0-9]+(?:\.[0-9]+)?"
_DATE_TOKEN_REGEXES = {
    "yyyy": "(?!0000)[0-9]{4}",
    "MM": "[0-9]{2}",
    "dd": "[0-9]{2}",
    "M": "[0-9]{1,2}",
    "d": "[0-9]{1,2}",
}
_DATE_TOKEN_REGEXES |= dict.fromkeys(("HH", "mm", "ss"), "[0-9]{2}")


def match_or_null(text: Column, regex: str) -> Column:
    """Return the trimmed text if it fully matches ``regex``, otherwise null.

    Spark's casts also accept plus signs, exponents and longer years, which indicate corrupt data in an extract.
    """
    return F.when(text.rlike(rf"\A *{regex} *\z"), F.trim(text))


def _date_pattern_to_regex(pattern: str) -> str:
    tokens = (match.group() for match in re.finditer(r"([A-Za-z])\1*|[^']", pattern))
    return "".join(
        _DATE_TOKEN_REGEXES.get(token, ".+?") if token.isalpha() else re.escape(token)
        for token in tokens
    )


def parse_date(text: Column, pattern: str = ISO_DATE) -> Column:
    """Parse a date using a Spark pattern. Single letters, as in ``d.M.yyyy``, make leading zeros optional."""
    return F.try_to_date(match_or_null(text, _date_pattern_to_regex(pattern)), pattern)


def parse_timestamp(text: Column, pattern: str = ISO_TIME) -> Column:
    """Parse a timestamp, interpreting it as UTC."""
    return F.try_to_timestamp(
        F.concat(match_or_null(text, _date_pattern_to_regex(pattern)), F.lit("Z")),
        F.lit(pattern + "X"),
    )


def parse_number(text: Column, data_type: str) -> Column:
    """Parse a number with an optional minus sign and, for non-integer types, an optional fractional part."""
    return match_or_null(
        text, INTEGER_REGEX if data_type.endswith("int") else DECIMAL_REGEX
    ).try_cast(data_type)


def parse_as(text: Column, data_type: str, date_pattern: str = ISO_DATE) -> Column:
    if data_type == "string":
        return text
    if data_type == "date":
        return parse_date(text, date_pattern)
    if data_type == "timestamp":
        return parse_timestamp(text)
    if data_type == "boolean":
        return text.try_cast(data_type)
    return parse_number(text, data_type)


def normalize_code(text: Column) -> Column:
    """Strip a numeric code's fractional part and leading zeros (643.0 to 643, 036 to 36); null if not numeric."""
    integer_part = F.substring_index(match_or_null(text, DECIMAL_REGEX), ".", 1)
    digits = F.regexp_replace(integer_part, "^(-?)0*(?=[0-9])", "$1")
    return F.replace(digits, F.lit("-0"), F.lit("0"))


def format_as_text(value: Column, data_type: str) -> Column:
    """Format a value for file output. Decimals keep their full scale and never use scientific notation."""
    if scale_match := re.fullmatch(r"decimal\(\d+,([1-9]\d*)\)", data_type):
        return F.call_function(
            "format_number", value, F.lit("0." + "0" * int(scale_match[1]))
        )
    if data_type == "timestamp":
        return F.convert_timezone(None, F.lit("UTC"), value).cast("string")
    return value.cast("string")
