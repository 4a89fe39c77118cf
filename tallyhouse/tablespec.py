"""Table specifications: columns, constraints and partitioning."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Field:
    """A column with its Spark SQL type and the constraints enforced on load."""

    name: str
    type: str
    required: bool = False
    max_length: int | None = None


@dataclass(frozen=True)
class Partition:
    """A partition column and the SQL expression that computes it.

    A ``coarse`` column has few distinct values per write, so no repartition is needed to keep the file count low.
    """

    name: str
    type: str
    expression: str
    coarse: bool = False


# Spark only overwrites safely at the partition level, so otherwise unpartitioned tables get one constant partition.
SINGLE_PARTITION = Partition("storage_part", "int", "0", coarse=True)


def partition_by_day(column: str) -> Partition:
    return Partition(column, "date", column)


def partition_by_value(column: str, data_type: str) -> Partition:
    return Partition(column, data_type, column, coarse=True)


def partition_by_month(column: str) -> Partition:
    return Partition("storage_month", "date", f"trunc({column}, 'month')", coarse=True)


def partition_by_year(column: str) -> Partition:
    return Partition("storage_year", "int", f"year({column})")


def partition_by_hash(column: str, shards: int) -> Partition:
    return Partition("storage_shard", "int", f"pmod(hash({column}), {shards})")


def make_optional_fields(
    data_type: str, *names: str, max_length: int | None = None
) -> tuple[Field, ...]:
    """Create a nullable field of the given type for each name."""
    return tuple(Field(name, data_type, max_length=max_length) for name in names)


@dataclass(frozen=True)
class TableSpec:
    """A warehouse table definition. ``key`` is empty when identical rows represent distinct facts."""

    layer: str
    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    partitions: tuple[Partition, ...] = (SINGLE_PARTITION,)

    @classmethod
    def describing(cls, layer: str, name: str, df: DataFrame) -> TableSpec:
        """Build a spec with no constraints from a DataFrame's schema."""
        return cls(layer, name, tuple(Field(*column) for column in df.dtypes))

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def value_columns(self) -> list[str]:
        return [name for name in self.columns if name not in self.key]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    def renamed(self, layer: str, name: str, *extra_fields: Field) -> TableSpec:
        """Return a copy of this spec with a new layer and name, appending any extra fields."""
        return replace(self, layer=layer, name=name, fields=self.fields + extra_fields)

    def conform(self, df: DataFrame) -> DataFrame:
        """Select this table's columns by name and cast them to their declared types."""
        return df.selectExpr(
            *(
                f"CAST({field.name} AS {field.type}) AS {field.name}"
                for field in self.fields
            )
        )
