"""Group related borrowers whose risk must be assessed together."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import total
from tallyhouse.operators.graphs import connected_components
from tallyhouse.operators.joins import lookup_join, materialize_unless_small
from tallyhouse.sources.scratch import materialize

# Clients who share a value in one of these columns are related.
LINK_COLUMNS = ("deal_rk", "account_rk", "agreement_rk")


def group_borrowers(deals: DataFrame, holidays: DataFrame) -> DataFrame:
    """Return each client's group size and exposure, grouping transitively by shared deals, accounts or agreements.

    Clients who share a value are linked only to the one with the smallest key, which gives the same connected
    components as linking all pairs. Each deal is counted once, at its maximum ``deal_sum``.
    """
    client_deals = deals.dropna(subset="client_rk")
    link_values = client_deals.unpivot(
        "client_rk", list(LINK_COLUMNS), "tie", "value"
    ).dropna(subset="value")
    hubs = link_values.groupBy("tie", "value").agg(
        F.min("client_rk").alias("source"), F.max("client_rk").alias("last")
    )
    shared_values = materialize_unless_small(hubs.where("source != last").drop("last"))
    edges = lookup_join(link_values, shared_values, ["tie", "value"]).selectExpr(
        "source", "client_rk AS target"
    )
    components = connected_components(edges).withColumnRenamed("node", "client_rk")

    # All clients of a deal are in the same group, so the deal can be attributed to any one of them.
    holiday_deals = (
        holidays.select("deal_rk").distinct().withColumn("has_holiday", F.lit(True))
    )
    client_totals = (
        client_deals.dropna(subset="deal_rk")
        .groupBy("deal_rk")
        .agg(F.min("client_rk").alias("client_rk"), F.max("deal_sum").alias("deal_sum"))
        .join(holiday_deals, "deal_rk", "left")
        .groupBy("client_rk")
        .agg(
            F.count("*").alias("deals"),
            F.sum("deal_sum").alias("exposure"),
            F.count("has_holiday").alias("deferred"),
        )
    )
    members = materialize(
        client_deals.select("client_rk")
        .distinct()
        .join(components, "client_rk", "left")
        .withColumn("component", F.coalesce("component", "client_rk"))
        .join(client_totals, "client_rk", "left")
    )
    groups = members.groupBy("component").agg(
        F.min("client_rk").alias("group_id"),
        F.count("*").alias("group_clients"),
        F.coalesce(F.sum("deals"), F.lit(0)).alias("group_deals"),
        total("exposure").alias("group_exposure"),
        (F.count_if(F.col("deferred") > 0) > 0).alias("group_has_holiday"),
    )
    return lookup_join(
        members.select("client_rk", "component"),
        materialize_unless_small(groups),
        ["component"],
    ).drop("component")
