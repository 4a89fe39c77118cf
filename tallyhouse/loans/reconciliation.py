"""Data quality checks for the loan source tables and reconciliation against extracts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.conversions import format_as_text
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.merge import union_all
from tallyhouse.schemas import DEALS

_DATE_COLUMN = "effective_from_date"
_VERSION_KEYS = ["deal_rk", _DATE_COLUMN]


def count_mart_discrepancies(
    deals: DataFrame, holidays: DataFrame, products: DataFrame
) -> DataFrame:
    """Count the rows that the loan-holiday mart would drop, leave unmatched or duplicate, per effective date.

    Inputs are pre-aggregated to counts per join key, so this stays cheap even where the mart's joins would fan out.
    """
    holiday_counts = holidays.groupBy(*_VERSION_KEYS).agg(
        F.count("*").alias("holidays")
    )
    product_counts = products.groupBy("product_rk", _DATE_COLUMN).agg(
        F.count("*").alias("products")
    )
    deal_counts = deals.groupBy(*_VERSION_KEYS, "product_rk").agg(
        F.count("*").alias("deal_rows")
    )
    joined = lookup_join(
        deal_counts,
        product_counts,
        ["product_rk", _DATE_COLUMN],
        "left",
        keys_like=deals,
    )
    joined = joined.join(holiday_counts, _VERSION_KEYS, "left")
    orphan_holidays = holiday_counts.join(
        deals.select(*_VERSION_KEYS).distinct(), _VERSION_KEYS, "left_anti"
    )
    parts = [
        joined.selectExpr(
            _DATE_COLUMN,
            "deal_rows",
            "IF(products IS NULL, deal_rows, 0) AS deals_without_product",
            "IF(holidays > 1 OR products > 1, deal_rows, 0) AS deals_multiplied",
            "deal_rows * coalesce(holidays, 1) * coalesce(products, 1) AS mart_rows",
        ),
        holiday_counts.selectExpr(_DATE_COLUMN, "holidays AS holiday_rows"),
        product_counts.selectExpr(_DATE_COLUMN, "products AS product_rows"),
        orphan_holidays.selectExpr(_DATE_COLUMN, "holidays AS holidays_without_deal"),
    ]
    metrics = ["deal_rows", "holiday_rows", "product_rows"]
    metrics += [
        "deals_without_product",
        "holidays_without_deal",
        "deals_multiplied",
        "mart_rows",
    ]
    return (
        union_all(parts)
        .groupBy(_DATE_COLUMN)
        .agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in metrics))
    )


def find_field_changes(extract: DataFrame, stored: DataFrame) -> DataFrame:
    """Return one row per changed field for deal versions with exactly one distinct row in each input."""
    compared_fields = [
        field for field in DEALS.fields if field.name not in _VERSION_KEYS
    ]
    values = F.struct(*(field.name for field in compared_fields))

    def get_unambiguous_versions(df: DataFrame, name: str) -> DataFrame:
        min_max = [F.min(values).alias(name), F.max(values).alias("top")]
        versions = df.dropna(subset=_VERSION_KEYS).groupBy(*_VERSION_KEYS).agg(*min_max)
        return versions.where(F.col(name) == F.col("top")).drop("top")

    comparisons = (
        F.struct(
            F.lit(field.name).alias("column_name"),
            format_as_text(F.col(f"stored.{field.name}"), field.type).alias(
                "stored_value"
            ),
            format_as_text(F.col(f"extract.{field.name}"), field.type).alias(
                "extract_value"
            ),
        )
        for field in compared_fields
    )
    changed = (
        get_unambiguous_versions(stored, "stored")
        .join(get_unambiguous_versions(extract, "extract"), _VERSION_KEYS)
        .where("stored != extract")
    )
    return changed.select(*_VERSION_KEYS, F.inline(F.array(*comparisons))).where(
        ~F.equal_null("stored_value", "extract_value")
    )
