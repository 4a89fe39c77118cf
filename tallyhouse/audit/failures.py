"""Group free-text failure messages into recurring causes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.audit.log import FAILED
from tallyhouse.audit.runs import job_target

NO_MESSAGE = "<no message>"

# (pattern, replacement) pairs that mask the variable parts of an error message. Applied in order.
_MASKING_RULES = (
    (r"(?m)^[ \t]+(?:at |in |File \"|\.\.\. ).*$", ""),
    (r"\b[a-z][a-z0-9]*+:/++\S++|(?<![\w/])(?:/[\w.=-]++){2,}+", "<path>"),
    (r"(?U)(?<![\w.-])[\w.-]++(?<=\.csv|\.json|\.parquet|\.txt)", "<file>"),
    (r"\b\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}\b", "<id>"),
    (r"\b\d{4}-\d{2}-\d{2}(?:[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d++)?)?)?", "<date>"),
    (
        r"(?<![\w.-])[A-Za-z][\w-]*+(?:\.[A-Za-z][\w-]*+)++(?<!Error|Exception)",
        "<name>",
    ),
    (r"\"[^\"\n]*+\"|(?<!\w)'[^'\n]*+'", "<text>"),
    (r"\b0x\p{XDigit}++\b|(?<![\w-])-\d++(?:[.,]\d++)?|\d++(?:[.,]\d++)?", "<n>"),
    (r"\s++", " "),
)


def normalize_error_message(message: Column) -> Column:
    """Strip stack frames, mask names, paths, dates and numbers, and deduplicate lines across the full message."""
    *masking_rules, whitespace_rule = _MASKING_RULES
    for pattern, replacement in masking_rules:
        message = F.regexp_replace(message, pattern, replacement)
    deduped = F.array_join(F.array_distinct(F.split(message, r"\r?\n")), " ")
    return F.coalesce(
        F.nullif(F.trim(F.regexp_replace(deduped, *whitespace_rule)), F.lit("")),
        F.lit(NO_MESSAGE),
    )


def group_failures(runs: DataFrame) -> DataFrame:
    """Aggregate failed runs by cause and target, with the affected site count, latest message and total per cause."""
    site = F.when(
        F.col("table_name").contains("."), F.substring_index("table_name", ".", 1)
    )
    groups = (
        runs.where(F.col("status") == FAILED)
        .groupBy(
            normalize_error_message(F.col("message")).alias("cause"),
            job_target().alias("target"),
        )
        .agg(
            F.count("*").alias("failures"),
            F.count_distinct(site).alias("sites"),
            F.min("start_time").alias("first_failed_at"),
            F.max("start_time").alias("last_failed_at"),
            F.max_by("message", F.struct("start_time", "table_name")).alias(
                "latest_message"
            ),
        )
    )
    return groups.withColumn(
        "cause_failures", F.sum("failures").over(Window.partitionBy("cause"))
    )
