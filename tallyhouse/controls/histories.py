"""Detect and repair gaps, overlaps and redundant versions in effective-dated tables."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.marts.dimensions import ACCOUNT_ATTRIBUTES, build_account_timeline
from tallyhouse.operators.merge import union_all
from tallyhouse.operators.ordered import cumulative_frame
from tallyhouse.operators.versions import find_version_issues
from tallyhouse.periods import Period
from tallyhouse.schemas import ACCOUNTS, DEALS, PRODUCTS, RATES
from tallyhouse.tablespec import TableSpec

# (entity key, start date, inclusive end date) expressions for each effective-dated table.
VALIDITY_COLUMNS = {
    ACCOUNTS: ("account_rk", "data_actual_date", "data_actual_end_date"),
    RATES: ("currency_rk", "data_actual_date", "date_sub(data_actual_end_date, 1)"),
    DEALS: ("deal_rk", "effective_from_date", "effective_to_date"),
    PRODUCTS: ("product_rk", "effective_from_date", "effective_to_date"),
}
_ENTITY_KEY = ["table_name", "entity_rk"]


def find_history_issues(tables: dict[TableSpec, DataFrame]) -> DataFrame:
    """Find duplicate, empty and overlapping versions, and gaps between versions, in the given tables."""
    return find_version_issues(_union_versions(tables), _ENTITY_KEY)


def overlapping_versions(
    accounts: DataFrame, rates: DataFrame, period: Period
) -> DataFrame:
    """Return the account and rate versions that overlap an earlier version within ``period``."""
    not_expired = F.isnull("last_day") | (F.col("last_day") >= period.first)
    versions = _union_versions({ACCOUNTS: accounts, RATES: rates})
    in_period = versions.where((F.col("start_date") <= period.last) & not_expired)
    return (
        find_version_issues(in_period, _ENTITY_KEY)
        .where(F.col("finding") == "overlap")
        .select(*_ENTITY_KEY, "start_date")
    )


def rebuild_account_history(accounts: DataFrame) -> DataFrame:
    """Merge contiguous date ranges with identical attributes into numbered versions. Gaps are preserved."""
    account_window = Window.partitionBy("account_rk").orderBy("valid_from")
    attributes = F.struct(*ACCOUNT_ATTRIBUTES)
    is_contiguous = (
        F.datediff("valid_from", F.lag("valid_to").over(account_window)) == 1
    )
    is_same_version = F.coalesce(
        is_contiguous & (F.lag(attributes).over(account_window) == attributes),
        F.lit(False),
    )
    return (
        build_account_timeline(accounts, ACCOUNT_ATTRIBUTES)
        .withColumn("is_new", ~is_same_version)
        .withColumn(
            "version_no",
            F.count_if("is_new").over(cumulative_frame(account_window)).cast("int"),
        )
        .groupBy("account_rk", "version_no", *ACCOUNT_ATTRIBUTES)
        .agg(
            F.min("valid_from").alias("valid_from"), F.max("valid_to").alias("valid_to")
        )
        .select(
            "account_rk", "version_no", "valid_from", "valid_to", *ACCOUNT_ATTRIBUTES
        )
    )


def _union_versions(tables: dict[TableSpec, DataFrame]) -> DataFrame:
    return union_all(
        df.selectExpr(f"'{table.name}'", *VALIDITY_COLUMNS[table]).toDF(
            *_ENTITY_KEY, "start_date", "last_day"
        )
        for table, df in tables.items()
    )
