"""Entry points that run the network analyses on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.accounts import SETTLEMENTS_LEDGER
from tallyhouse.marts.dimensions import find_accounts_by_prefix
from tallyhouse.network.borrowers import group_borrowers
from tallyhouse.network.payments import (
    cluster_accounts,
    find_payment_cycles,
    rank_by_flow,
    trace_funds,
)
from tallyhouse.schemas import ACCOUNTS, DEALS, HOLIDAYS, POSTINGS
from tallyhouse.sources.tables import read_table, read_tables


def account_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts connected by postings. A small cluster is self-contained and can be reconciled on its own."""
    return cluster_accounts(read_table(spark, data_dir, POSTINGS))


def account_flow_rank(
    spark: SparkSession, data_dir: str, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each account's PageRank centrality in the payment graph."""
    return rank_by_flow(read_table(spark, data_dir, POSTINGS), iterations, damping)


def funds_trace(
    spark: SparkSession, data_dir: str, ledger_account: str = SETTLEMENTS_LEDGER
) -> DataFrame:
    """Find accounts that funds from a ledger account could have reached, with the earliest date and fewest hops."""
    postings, accounts = read_tables(spark, data_dir, POSTINGS, ACCOUNTS)
    return trace_funds(postings, find_accounts_by_prefix(accounts, ledger_account))


def circular_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments that cycle through three accounts within one business day, inflating turnover."""
    return find_payment_cycles(read_table(spark, data_dir, POSTINGS))


def related_borrowers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group borrowers linked by shared deals, accounts or agreements, with each group's total exposure."""
    return group_borrowers(*read_tables(spark, data_dir, DEALS, HOLIDAYS))
