"""Find orphaned foreign keys. The marts silently drop such rows or leave them unmatched."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.marts.dimensions import build_account_timeline
from tallyhouse.marts.legs import explode_posting_legs
from tallyhouse.operators.merge import union_all
from tallyhouse.operators.versions import is_effective_on


def find_foreign_key_violations(
    postings: DataFrame,
    snapshots: DataFrame,
    accounts: DataFrame,
    deals: DataFrame,
    holidays: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """Return one row per failed check and key, with the number of affected legs or rows. Null keys are ignored."""
    row_checks = {
        "snapshot_unknown_account": (snapshots, accounts, "account_rk"),
        "deal_unknown_account": (deals, accounts, "account_rk"),
        "deal_unknown_product": (deals, products, "product_rk"),
        "holiday_unknown_deal": (holidays, deals, "deal_rk"),
    }
    violations = [_find_orphan_keys(name, *check) for name, check in row_checks.items()]
    return union_all([_find_leg_violations(postings, snapshots, accounts), *violations])


def _find_orphan_keys(
    check_name: str, child_df: DataFrame, parent_df: DataFrame, key: str
) -> DataFrame:
    orphans = (
        child_df.dropna(subset=key)
        .groupBy(key)
        .count()
        .join(parent_df.select(key).distinct(), key, "left_anti")
    )
    return orphans.select(F.lit(check_name), key, "count").toDF(
        "check_name", "key_value", "affected"
    )


def _find_leg_violations(
    postings: DataFrame, snapshots: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Run all three posting leg checks in a single pass over the postings."""
    timeline = build_account_timeline(accounts, ["currency_rk"]).withColumnRenamed(
        "account_rk", "covered_rk"
    )
    unmatched_count = F.sum(F.when(F.isnull("covered_rk"), F.col("count")))
    legs = (
        explode_posting_legs(postings)
        .groupBy("account_rk", "oper_date")
        .count()
        .join(
            timeline,
            (F.col("account_rk") == F.col("covered_rk")) & is_effective_on("oper_date"),
            "left",
        )
        .groupBy("account_rk")
        .agg(F.sum("count").alias("legs"), unmatched_count.alias("uncovered"))
    )
    for flag_col, df in {"has_version": accounts, "has_snapshot": snapshots}.items():
        legs = legs.join(
            df.select("account_rk").distinct().withColumn(flag_col, F.lit(True)),
            "account_rk",
            "left",
        )

    checks: dict[str, Column] = {
        "leg_unknown_account": F.when(F.isnull("has_version"), F.col("legs")),
        "leg_outside_validity": F.when(F.col("has_version"), F.col("uncovered")),
        "leg_without_snapshot": F.when(F.isnull("has_snapshot"), F.col("legs")),
    }
    unpivoted = legs.withColumns(checks).unpivot(
        "account_rk", list(checks), "check_name", "affected"
    )
    return unpivoted.dropna(subset="affected").select(
        "check_name", F.col("account_rk").alias("key_value"), "affected"
    )
