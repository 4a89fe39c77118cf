"""Identify extract lines that a load would drop or reject, so they can be fixed before loading."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.constraints import KEY_CLASH
from tallyhouse.operators.joins import lookup_join, materialize_unless_small
from tallyhouse.operators.merge import union_all
from tallyhouse.plans.running import run_concurrently
from tallyhouse.sources.extracts import (
    CORE_EXTRACTS,
    HEADER,
    HEADER_LINE,
    ExtractFormat,
    convert_lines,
    split_lines,
)
from tallyhouse.sources.scratch import Scratch
from tallyhouse.sources.warehouse import Warehouse

DUPLICATE_KEY = "repeated_key"
_FILE_KEYS = ["table_name", "file_no"]


def quarantine_extracts(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Write and return ``stg.extract_quarantine``, with counts per file and reason in ``logs.extract_violations``."""
    with warehouse.audit.run("extract_quarantine", "Check extracts"), Scratch(
        warehouse.spark
    ) as scratch:
        checks = (
            partial(_select_candidate_lines, lines, extract, scratch)
            for extract in CORE_EXTRACTS.values()
        )
        candidates = union_all(run_concurrently(warehouse.spark, checks))
        violations = _find_header_violations(candidates).unionByName(
            _find_line_violations(candidates, scratch)
        )
        rejects_file = (F.col("reason") != DUPLICATE_KEY).alias("rejects_file")
        quarantine_rows = violations.select(
            *_FILE_KEYS, "line_no", "reason", rejects_file, "line_text"
        )
        quarantined = warehouse.publish("stg", "extract_quarantine", quarantine_rows)
        counts = quarantined.groupBy(*_FILE_KEYS, "reason").agg(
            F.count("*").alias("lines")
        )
        warehouse.publish("logs", "extract_violations", counts)
    return quarantined


def _select_candidate_lines(
    lines: DataFrame, extract: ExtractFormat, scratch: Scratch
) -> DataFrame:
    """Select lines with a validation error or a key, using a common schema with both raw and converted keys."""
    key = F.array(*(F.col(name).cast("string") for name in extract.table.key)).cast(
        "array<string>"
    )
    has_key = F.lit(bool(extract.table.key)) & F.col("is_data") & F.isnull("fault")
    parsed = split_lines(lines, extract, scratch).withColumn(
        "written_key", F.when(has_key, key)
    )
    converted = convert_lines(parsed, extract).withColumn(
        "converted_key", F.when(F.isnotnull("written_key"), key)
    )
    candidates = (
        converted if extract.table.key else converted.where(F.isnotnull("fault"))
    )
    return scratch.keep(
        candidates.select(
            *_FILE_KEYS, "line_no", "line_text", "fault", "written_key", "converted_key"
        )
    )


def _find_header_violations(candidates: DataFrame) -> DataFrame:
    header_text = F.max(
        F.when(F.col("line_no") == HEADER_LINE, F.col("line_text"))
    ).alias("line_text")
    invalid_files = (
        candidates.where(F.col("fault") == HEADER).groupBy(*_FILE_KEYS).agg(header_text)
    )
    return invalid_files.withColumns(
        {"line_no": F.lit(HEADER_LINE).cast("bigint"), "reason": F.lit(HEADER)}
    )


def _find_line_violations(candidates: DataFrame, scratch: Scratch) -> DataFrame:
    raw_key_counts = (
        candidates.where(F.isnotnull("written_key"))
        .groupBy(*_FILE_KEYS, "written_key", "converted_key")
        .agg(F.min("line_no").alias("kept_line_no"), F.count("*").alias("lines"))
    )
    duplicate_keys = raw_key_counts.where("lines > 1").select(
        *_FILE_KEYS, "written_key", "kept_line_no"
    )
    key_collisions = (
        raw_key_counts.groupBy(*_FILE_KEYS, "converted_key")
        .agg(F.count("*").alias("spellings"))
        .where("spellings > 1")
    )

    lines = candidates.where(~F.col("fault").eqNullSafe(HEADER))
    lines = lookup_join(
        lines,
        materialize_unless_small(duplicate_keys, scratch),
        [*_FILE_KEYS, "written_key"],
        "left",
    )
    lines = lookup_join(
        lines,
        materialize_unless_small(key_collisions, scratch),
        [*_FILE_KEYS, "converted_key"],
        "left",
        keys_like=candidates,
    )
    reason = F.coalesce(
        F.when(F.col("line_no") > F.col("kept_line_no"), DUPLICATE_KEY),
        "fault",
        F.when(F.isnotnull("spellings"), KEY_CLASH),
    )
    return lines.select(
        *_FILE_KEYS, "line_no", "line_text", reason.alias("reason")
    ).where(F.isnotnull("reason"))
