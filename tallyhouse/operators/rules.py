"""Caller-defined cleansing: deduplicate, transform, cast and validate, always in that order."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from types import MappingProxyType

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.conversions import (
    ISO_DATE,
    ISO_TIME,
    format_as_text,
    parse_date,
    parse_number,
    parse_timestamp,
)
from tallyhouse.functions.dates import utc_midnight
from tallyhouse.operators.versions import keep_first

_NUMBER_TYPES = ("tinyint", "smallint", "int", "bigint", "float", "double", "decimal")


@dataclass(frozen=True)
class Cast:
    """Cast a column in place, or ``into`` another column. Values that cannot be cast become null.

    ``pattern`` is a Spark datetime pattern for dates and timestamps. For numbers, it is a regular expression that the
    entire string must match.
    """

    column: str
    type: str
    pattern: str | None = None
    into: str | None = None

    def convert(self, source_type: str) -> Column | None:
        """Return the cast expression, or None if the target type is unsupported."""
        text = format_as_text(F.col(self.column), source_type)
        if self.type == source_type:
            return F.col(self.column)
        if self.type == "string":
            return text
        if self.type == "date":
            return parse_date(text, self.pattern or ISO_DATE)
        if self.type == "timestamp" and source_type == "date":
            return utc_midnight(F.col(self.column))
        if self.type == "timestamp":
            return parse_timestamp(text, self.pattern or ISO_TIME)
        if self.type.partition("(")[0] not in _NUMBER_TYPES:
            return None
        if source_type == "string":
            valid_text = (
                F.when(text.rlike(rf"\A(?:{self.pattern})\z"), text)
                if self.pattern
                else text
            )
            return parse_number(valid_text, self.type)
        return F.col(self.column).try_cast(self.type)


@dataclass(frozen=True)
class RowValidator:
    """A condition that every row must meet. A null result counts as a failure."""

    name: str
    passes: Column


@dataclass(frozen=True)
class FileValidator:
    """An aggregate condition that must hold per file, or over all rows if the input is not file-based."""

    name: str
    passes: Column


@dataclass(frozen=True)
class TableValidator:
    """A check on the entire DataFrame. In a multi-file load, it accepts or rejects all files together."""

    name: str
    passes: Callable[[DataFrame], bool]


@dataclass(frozen=True)
class RuleSet:
    """Cleansing and validation rules for a table. An empty rule set is a no-op.

    Rows are deduplicated on ``keys``, keeping the first by ``order``. File loads sum ``control_amount`` per file for
    reconciliation against the sender's control total.
    """

    keys: Sequence[str] = ()
    order: Sequence[Column | str] = ()
    transforms: Sequence[Callable[[DataFrame], DataFrame]] = ()
    casts: Sequence[Cast] = ()
    validators: Sequence[RowValidator | FileValidator | TableValidator] = ()
    control_amount: Column | None = None

    @property
    def row_validators(self) -> list[RowValidator]:
        return [
            validator
            for validator in self.validators
            if isinstance(validator, RowValidator)
        ]


# Rule sets keyed by table name.
TableRules = Mapping[str, RuleSet]
NO_RULES: TableRules = MappingProxyType({})


def lowercase_columns(df: DataFrame) -> DataFrame:
    return df.toDF(*(name.lower() for name in df.columns))


def apply_rules(df: DataFrame, rules: RuleSet) -> DataFrame:
    """Cleanse rows and lowercase the column names. Casts of missing columns or to unsupported types are skipped."""
    df = keep_first(df, rules.keys, rules.order)
    for transform in rules.transforms:
        df = df.transform(transform)
    types = {name.lower(): data_type for name, data_type in df.dtypes}
    applicable_casts = (cast for cast in rules.casts if cast.column.lower() in types)
    converted = {
        cast.into or cast.column: cast.convert(types[cast.column.lower()])
        for cast in applicable_casts
    }
    return lowercase_columns(
        df.withColumns(
            {name: value for name, value in converted.items() if value is not None}
        )
    )


def failed_rule(rules: RuleSet) -> Column:
    """Return a column with the name of the first row validator that each row fails, or null if all pass."""
    failures = (
        F.when(validator.passes, None).otherwise(validator.name)
        for validator in rules.row_validators
    )
    return F.coalesce(*failures, F.lit(None).cast("string"))


def first_failure(df: DataFrame, rules: RuleSet) -> Column:
    """Return an aggregate expression naming the first validator that a group fails, or null if all pass.

    Row and file validators share a single aggregation pass. Table validators run eagerly on the entire DataFrame.
    """

    def build_check(validator: RowValidator | FileValidator | TableValidator) -> Column:
        if isinstance(validator, RowValidator):
            return F.count_if(validator.passes) == F.count("*")
        return (
            validator.passes
            if isinstance(validator, FileValidator)
            else F.lit(validator.passes(df))
        )

    failures = (
        F.when(build_check(validator), None).otherwise(validator.name)
        for validator in rules.validators
    )
    return F.coalesce(*failures, F.lit(None).cast("string"))


def first_failed_validator(df: DataFrame, rules: RuleSet) -> str | None:
    """Return the name of the first validator that the DataFrame as a whole fails, or None if all pass."""
    return df.agg(first_failure(df, rules)).first()[0] if rules.validators else None
