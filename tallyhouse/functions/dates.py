"""Date and time expressions that are independent of the session time zone."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
_MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def utc_date_sql(timestamp: str) -> str:
    micros = f"unix_micros({timestamp})"
    return f"date_from_unix_date(CAST(({micros} - pmod({micros}, {_MICROS_PER_DAY})) DIV {_MICROS_PER_DAY} AS INT))"


def utc_date(timestamp: str) -> Column:
    return F.expr(utc_date_sql(timestamp))


def utc_midnight(day: Column) -> Column:
    return F.timestamp_micros(F.unix_date(day).cast("bigint") * _MICROS_PER_DAY)


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def time_slot(timestamp: Column | str, slot_seconds: int) -> Column:
    """Return the index of the fixed-width time slot containing the timestamp, counted from the Unix epoch."""
    micros = F.unix_micros(timestamp)
    slot_micros = F.lit(slot_seconds * MICROS_PER_SECOND)
    return F.call_function("div", micros - F.pmod(micros, slot_micros), slot_micros)


def is_valid_on_inclusive(start_col: str, end_col: str, day: Column | date) -> Column:
    """Check whether ``day`` is in the validity range [start, end]. A null end is open; a null start never matches."""
    return (F.col(start_col) <= day) & (F.isnull(end_col) | (F.col(end_col) >= day))


def is_valid_on_exclusive(start_col: str, end_col: str, day: Column | date) -> Column:
    """Check whether ``day`` is in the half-open validity range [start, end)."""
    return (F.col(start_col) <= day) & (F.isnull(end_col) | (F.col(end_col) > day))


def day_array(days: Iterable[date]) -> Column:
    """Build an array literal of dates."""
    return F.expr("array({})".format(", ".join(f"DATE'{day}'" for day in days))).cast(
        "array<date>"
    )


def covered_days(days: Iterable[date], start_col: str, end_col: str) -> Column:
    """Filter ``days`` to those within a version's validity range, inclusive of both ends."""
    return F.filter(
        day_array(days), lambda day: is_valid_on_inclusive(start_col, end_col, day)
    )
