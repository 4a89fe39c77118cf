"""Analyse the payment graph, where each posting is an edge from its debit account to its credit account."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.marts.legs import DEBIT, explode_posting_legs
from tallyhouse.operators.graphs import (
    connected_components,
    find_directed_triangles,
    find_earliest_arrivals,
    page_rank,
)
from tallyhouse.operators.joins import lookup_join, materialize_unless_small
from tallyhouse.sources.scratch import materialize


def build_payment_edges(postings: DataFrame) -> DataFrame:
    """Return one edge per posting between two different accounts."""
    edges = postings.selectExpr(
        "debet_account_rk AS source", "credit_account_rk AS target", "oper_date AS day"
    )
    return edges.where("source != target")


def cluster_accounts(postings: DataFrame) -> DataFrame:
    """Return each account with its connected component's ID (smallest key), account count and posting count."""
    accounts = (
        explode_posting_legs(postings)
        .groupBy("account_rk")
        .agg(F.count_if(F.col("side") == DEBIT).alias("debits"))
    )
    components = connected_components(build_payment_edges(postings)).withColumnRenamed(
        "node", "account_rk"
    )
    members = accounts.join(components, "account_rk", "left")
    members = members.withColumn("component", F.coalesce("component", "account_rk"))
    members = materialize(members)
    clusters = members.groupBy("component").agg(
        F.min("account_rk").alias("cluster_id"),
        F.count("*").alias("cluster_accounts"),
        F.sum("debits").alias("cluster_postings"),
    )
    return lookup_join(members, materialize_unless_small(clusters), ["component"]).drop(
        "component", "debits"
    )


def rank_by_flow(postings: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute each account's PageRank, with edges weighted by posting count, and its number of payers."""
    edges = (
        postings.groupBy("debet_account_rk", "credit_account_rk")
        .count()
        .toDF("source", "target", "weight")
    )
    edges = materialize(edges)
    endpoints = edges.selectExpr(
        "stack(2, source, false, target, source != target) AS (node, is_paid)"
    )
    accounts = endpoints.groupBy("node").agg(F.count_if("is_paid").alias("payers"))
    scores = page_rank(
        accounts.select("node"), edges.where("source != target"), iterations, damping
    )
    return scores.join(accounts, "node").withColumnRenamed("node", "account_rk")


def trace_funds(postings: DataFrame, source_accounts: DataFrame) -> DataFrame:
    """Find the other accounts reachable from the sources through positive payments with non-decreasing dates."""
    edges = materialize(
        build_payment_edges(postings.where("debet_amount > 0")).distinct()
    )
    arrivals = find_earliest_arrivals(
        source_accounts.selectExpr("account_rk AS node"), edges
    )
    return arrivals.withColumnRenamed("node", "account_rk")


def find_payment_cycles(postings: DataFrame) -> DataFrame:
    """Find same-day payment cycles of three accounts, with the posting count of each edge."""
    grouped_edges = build_payment_edges(postings.where("debet_amount > 0")).groupBy(
        "day", "source", "target"
    )
    cycles = find_directed_triangles(
        materialize(grouped_edges.agg(F.count("*").alias("weight"))), within="day"
    )
    vertices = {
        name: F.col("corners")[index]
        for index, name in enumerate(("first", "second", "third"))
    }
    return cycles.select(
        F.col("day").alias("oper_date"),
        *(
            vertex["node"].alias(f"{name}_account_rk")
            for name, vertex in vertices.items()
        ),
        *(
            vertex["weight"].alias(f"{name}_postings")
            for name, vertex in vertices.items()
        ),
    )
