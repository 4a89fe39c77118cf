"""Compare the graph jobs with simple single-machine reference implementations."""

from collections import Counter, defaultdict
from datetime import date

import pytest

from tallyhouse.network import queries
from tallyhouse.operators import graphs
from tallyhouse.schemas import ACCOUNTS, DEALS, HOLIDAYS, POSTINGS
from tests.awkward import EdgeCaseBankGenerator
from tests.support import (
    CLUSTER_LIKE_CONF,
    to_sorted_tuples,
    get_sample_dir,
    session_settings,
    read_input_rows,
    write_tables,
)


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request, spark, tmp_path, empty_dir, monkeypatch):
    if request.param != "awkward":
        yield get_sample_dir("sf0.001") if request.param == "sample" else empty_dir
        return
    tables = EdgeCaseBankGenerator(seed=2).tables()
    # A payment chain where the longer path arrives before the direct edge, and the last hop predates the previous one.
    chain = [
        (1, 900, 901),
        (2, 901, 902),
        (2, 902, 903),
        (9, 900, 903),
        (5, 903, 904),
        (4, 904, 905),
    ]
    tables[POSTINGS] += [
        (date(2018, 1, day), payee, payer, 1, 1) for day, payer, payee in chain
    ]
    tables[ACCOUNTS] += [("2018-01-01", "2018-01-01", 900, "30233", "A", 1, "810")]
    monkeypatch.setattr(graphs, "LINKS_PER_SHARD", 3)
    with session_settings(spark, CLUSTER_LIKE_CONF):
        yield write_tables(tmp_path, tables)


def find_connected_components(node_sets):
    components = []
    for nodes in map(set, node_sets):
        overlapping = [component for component in components if component & nodes]
        components = [
            component for component in components if not component & nodes
        ] + [nodes.union(*overlapping)]
    return components


def read_payment_edges(data_dir):
    return [
        (row["debet_account_rk"], row["credit_account_rk"])
        for row in read_input_rows(data_dir, POSTINGS)
    ]


def test_account_clusters(spark, data_dir):
    edges = read_payment_edges(data_dir)
    expected = [
        (
            account,
            min(component),
            len(component),
            sum(payer in component for payer, _ in edges),
        )
        for component in find_connected_components(edges)
        for account in component
    ]
    assert to_sorted_tuples(queries.account_clusters(spark, data_dir)) == sorted(
        expected
    )


def test_each_long_chain_forms_one_component(spark):
    edges_df = (
        spark.range(1000)
        .selectExpr("id AS source", "id + 1 AS target")
        .where("source != 700")
    )
    assert to_sorted_tuples(
        graphs.connected_components(edges_df).groupBy("component").count(), "count"
    ) == [(300,), (701,)]


def test_account_flow_rank(spark, data_dir):
    accounts = sorted(
        {account for edge in read_payment_edges(data_dir) for account in edge}
    )
    edge_weights = Counter(
        edge for edge in read_payment_edges(data_dir) if edge[0] != edge[1]
    )
    out_weights = Counter(payer for payer, _ in edge_weights.elements())
    scores = {account: 1 / len(accounts) for account in accounts}
    for _ in range(20):
        dangling_mass = sum(
            score for account, score in scores.items() if not out_weights[account]
        )
        contributions = defaultdict(float)
        for (payer, payee), weight in edge_weights.items():
            contributions[payee] += scores[payer] * weight / out_weights[payer]
        scores = {
            account: (0.15 + 0.85 * dangling_mass) / len(accounts)
            + 0.85 * contributions[account]
            for account in accounts
        }

    in_degrees = Counter(payee for _, payee in edge_weights)
    expected = [
        (account, pytest.approx(scores[account], rel=1e-12), in_degrees[account])
        for account in accounts
    ]
    assert to_sorted_tuples(queries.account_flow_rank(spark, data_dir)) == expected


def test_funds_trace(spark, data_dir):
    sources = {
        row["account_rk"]
        for row in read_input_rows(data_dir, ACCOUNTS)
        if row["account_number"].startswith("30233")
    }
    out_edges = defaultdict(set)
    for row in read_input_rows(data_dir, POSTINGS):
        if (row["debet_amount"] or 0) > 0:
            out_edges[row["debet_account_rk"]].add(
                (row["credit_account_rk"], row["oper_date"])
            )

    hops, frontier, depth = {}, {(source, date.min) for source in sources}, 0
    while frontier:
        hops |= dict.fromkeys(frontier, depth)
        frontier = {
            (payee, day)
            for payer, arrival_date in frontier
            for payee, day in out_edges[payer]
            if day >= arrival_date
        } - set(hops)
        depth += 1
    arrivals = defaultdict(list)
    for (account, day), hop_count in hops.items():
        arrivals[account].append((str(day), hop_count))
    expected = [
        (account, *map(min, zip(*paths)))
        for account, paths in arrivals.items()
        if account not in sources
    ]
    assert to_sorted_tuples(queries.funds_trace(spark, data_dir)) == sorted(expected)


def test_related_borrowers(spark, data_dir):
    deal_rows = [
        row for row in read_input_rows(data_dir, DEALS) if row["client_rk"] is not None
    ]
    deals_with_holiday = {row["deal_rk"] for row in read_input_rows(data_dir, HOLIDAYS)}
    clients_by_key = defaultdict(set)
    for row in deal_rows:
        for column in ("client_rk", "deal_rk", "account_rk", "agreement_rk"):
            if row[column] is not None:
                clients_by_key[column, row[column]].add(row["client_rk"])

    expected = []
    for component in find_connected_components(clients_by_key.values()):
        amounts_by_deal = defaultdict(list)
        for row in deal_rows:
            if row["client_rk"] in component and row["deal_rk"] is not None:
                amounts_by_deal[row["deal_rk"]] += (
                    [] if row["deal_sum"] is None else [row["deal_sum"]]
                )
        exposure = sum(max(amounts, default=0) for amounts in amounts_by_deal.values())
        expected += [
            (
                client,
                min(component),
                len(component),
                len(amounts_by_deal),
                exposure,
                bool(deals_with_holiday & set(amounts_by_deal)),
            )
            for client in component
        ]
    assert to_sorted_tuples(queries.related_borrowers(spark, data_dir)) == sorted(
        expected
    )
