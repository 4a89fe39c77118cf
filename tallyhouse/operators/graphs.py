"""Iterative graph algorithms on edge lists with ``source`` and ``target`` columns.

Each iteration is checkpointed to shared storage, so losing an executor costs at most one iteration.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup_join, materialize_unless_small
from tallyhouse.operators.merge import union_all
from tallyhouse.session import shuffle_partitions
from tallyhouse.sources.scratch import Scratch, checkpoint, materialize, observe_metrics

# Target number of edges per shard. Sharding spreads a high-degree node's edges over many tasks to avoid skew.
LINKS_PER_SHARD = 10_000
_EDGES_PER_TASK = 10_000_000


def connected_components(links: DataFrame) -> DataFrame:
    """Label each ``node`` connected to another node with an arbitrary representative of its ``component``.

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020): nodes are ranked by a hash, and each merges into a
    nearby low-ranked node. Each iteration removes a constant fraction of the nodes, so even a long path converges in
    O(log n) iterations.
    """
    with Scratch(links.sparkSession) as scratch:
        merges = []
        for iteration in count():
            endpoints = [
                F.least("source", "target").alias("source"),
                F.greatest("source", "target").alias("target"),
            ]
            links, observation = observe_metrics(
                links.where("source != target").select(*endpoints).distinct(),
                links=F.count("*"),
            )
            links = scratch.keep(links)
            if merges and not observation.get["links"]:
                break
            merges.append(scratch.keep(_find_merge_targets(links, iteration, scratch)))
            links = _relabel(
                _relabel(links, merges[-1], "source", links),
                merges[-1],
                "target",
                links,
            )

        labels = merges.pop()
        for previous_merge in reversed(merges):
            labels = _relabel(
                previous_merge,
                materialize_unless_small(labels, scratch),
                "component",
                previous_merge,
            )
        return materialize(labels)


def _find_merge_targets(
    links: DataFrame, iteration: int, scratch: Scratch
) -> DataFrame:
    """Map each node to its lowest-ranked neighbour or that neighbour's lowest-ranked neighbour, whichever ranks lower.

    The two-hop lookahead contracts a whole star in one iteration, regardless of the rank of its centre.
    """

    def hash_rank(node_col: str) -> Column:
        return F.xxhash64(F.lit(iteration), node_col)

    neighbours = links.selectExpr(
        "stack(2, source, target, target, source) AS (node, near)"
    )
    lowest = materialize_unless_small(
        neighbours.groupBy("node").agg(
            F.min_by("near", hash_rank("near")).alias("near")
        ),
        scratch,
    )
    merge_target = F.when(
        hash_rank("near") < hash_rank("far"), F.col("near")
    ).otherwise(F.col("far"))
    return lookup_join(lowest, lowest.toDF("near", "far"), ["near"]).select(
        "node", merge_target.alias("component")
    )


def _relabel(
    rows: DataFrame, labels: DataFrame, column: str, keys_like: DataFrame
) -> DataFrame:
    label_lookup = labels.selectExpr(f"node AS {column}", "component AS label")
    labelled = lookup_join(rows, label_lookup, [column], "left", keys_like=keys_like)
    return labelled.withColumn(column, F.coalesce("label", column)).drop("label")


def page_rank(
    nodes: DataFrame, links: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` over distinct edges with a ``weight``.

    Runs a fixed number of iterations. Dangling nodes (no outgoing edges) distribute their score over all nodes.
    """
    outgoing = links.groupBy("source").agg(
        F.sum("weight").alias("sent"), _shard_count().alias("shards")
    )
    outgoing = materialize_unless_small(outgoing)
    transitions = lookup_join(links, outgoing, ["source"]).selectExpr(
        "source", "shards", "target", "weight / sent AS share"
    )
    node_shards = nodes.join(
        outgoing.selectExpr("source AS node", "shards"), "node", "left"
    )
    node_shards, observation = observe_metrics(
        node_shards, nodes=F.count("*"), dead_ends=F.count_if(F.isnull("shards"))
    )
    node_shards = checkpoint(node_shards)
    num_nodes = max(observation.get["nodes"], 1)

    scores = node_shards.withColumn("score", F.lit(1 / num_nodes))
    dangling_mass = observation.get["dead_ends"] / num_nodes
    with _cache_sharded_edges(transitions, links.count()) as cached_edges:
        for _ in range(iterations):
            contribs = _propagate_state(scores, cached_edges).selectExpr(
                "target AS node", "score * share AS received"
            )
            score = (
                1 - damping + damping * dangling_mass
            ) / num_nodes + damping * F.coalesce(F.sum("received"), F.lit(0.0))
            incoming = union_all([node_shards, contribs]).groupBy("node")
            scores = incoming.agg(F.max("shards").alias("shards"), score.alias("score"))
            scores, observation = observe_metrics(
                scores, stranded=F.sum(F.when(F.isnull("shards"), F.col("score")))
            )
            scores = checkpoint(scores)
            dangling_mass = observation.get["stranded"] or 0.0
    return scores.select("node", "score")


def find_earliest_arrivals(origins: DataFrame, links: DataFrame) -> DataFrame:
    """Find the nodes reachable from ``origins`` along paths with non-decreasing ``day``.

    ``first_reached`` is a node's earliest arrival date and ``fewest_hops`` is the length of its shortest such path.
    Iteration k expands only the nodes whose arrival date improved at hop k.
    """
    shards = materialize_unless_small(
        links.groupBy("source").agg(_shard_count().alias("shards"))
    )
    target_shards = shards.selectExpr("source AS target", "shards AS target_shards")
    edges = lookup_join(
        lookup_join(links, shards, ["source"]),
        target_shards,
        ["target"],
        "left",
        keys_like=links,
    )
    frontier = origins.join(
        shards.withColumnRenamed("source", "node"), "node", "left"
    ).selectExpr(
        "node",
        "shards",
        "DATE'0001-01-01' AS first_reached",
        "CAST(NULL AS DATE) AS previously",
        "0 AS hops",
    )
    with Scratch(links.sparkSession) as scratch, _cache_sharded_edges(
        edges, links.count()
    ) as cached_edges:
        reader = links.sparkSession.read.schema(frontier.schema)
        for hops in count():
            frontier, observation = observe_metrics(frontier, nodes=F.count("*"))
            frontier.write.parquet(scratch.path("arrivals"), mode="append")
            arrivals = reader.parquet(scratch.path("arrivals"))
            if not observation.get["nodes"]:
                break
            frontier = _relax_edges(arrivals, hops, cached_edges, scratch)
        aggregates = [
            F.min("first_reached").alias("first_reached"),
            F.min("hops").alias("fewest_hops"),
        ]
        return materialize(arrivals.where("hops > 0").groupBy("node").agg(*aggregates))


def _relax_edges(
    arrivals: DataFrame, hops: int, cached_edges: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return the nodes whose arrival date improves with one more hop. Only their own previous arrivals are shuffled.

    Edges dated on or after a node's previous arrival (``previously``) have already been traversed and are skipped.
    """
    frontier_edges = _propagate_state(
        arrivals.where(F.col("hops") == hops), cached_edges
    )
    candidates = frontier_edges.where(
        "day >= first_reached AND (previously IS NULL OR day < previously)"
    )
    aggregates = [
        F.max("target_shards").alias("shards"),
        F.min("day").alias("first_reached"),
    ]
    candidates = scratch.keep(
        candidates.groupBy(F.col("target").alias("node")).agg(*aggregates)
    )
    visited = (
        arrivals.join(candidates, "node", "left_semi")
        .groupBy("node")
        .agg(F.min("first_reached").alias("previously"))
    )
    improved = candidates.join(visited, "node", "left").where(
        "previously IS NULL OR first_reached < previously"
    )
    return improved.withColumn("hops", F.lit(hops + 1))


def _shard_count() -> Column:
    return F.ceil(F.count("*") / LINKS_PER_SHARD).cast("int")


@contextmanager
def _cache_sharded_edges(links: DataFrame, size: int) -> Iterator[DataFrame]:
    """Cache edges partitioned by source and shard, so iterations shuffle only node state and never the edges."""
    sharded = links.withColumn("shard", F.pmod(F.hash(*links.columns), "shards")).drop(
        "shards"
    )
    num_partitions = max(
        size // _EDGES_PER_TASK,
        min(size // LINKS_PER_SHARD + 1, shuffle_partitions(links.sparkSession)),
    )
    cached_edges = sharded.repartition(num_partitions, "source", "shard").persist()
    try:
        cached_edges.count()
        yield cached_edges
    finally:
        cached_edges.unpersist()


def _propagate_state(state: DataFrame, cached_edges: DataFrame) -> DataFrame:
    """Replicate each node's state across its shards and join it to the node's outgoing edges."""
    replicated = state.withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1))
    )
    return cached_edges.join(
        replicated.withColumnRenamed("node", "source").hint("shuffle_hash"),
        ["source", "shard"],
    )


def find_directed_triangles(links: DataFrame, within: str) -> DataFrame:
    """Return one row per directed cycle of three distinct edges with the same value in the ``within`` column.

    ``corners`` lists the nodes in cycle order from the smallest, each with the ``weight`` of its outgoing edge.
    Each cycle is enumerated only from its lowest-degree node (Schank and Wagner, 2005), so a hub's edges are never
    paired with each other and m edges produce O(m^1.5) candidates.
    """
    endpoints = links.selectExpr(
        within, "stack(2, source, true, target, false) AS (node, sends)"
    )
    degrees = endpoints.groupBy(within, "node").agg(
        F.count("*").alias("degree"), F.count_if("sends").alias("sent")
    )
    transit_nodes = materialize_unless_small(
        degrees.where("sent BETWEEN 1 AND degree - 1").drop("sent")
    )
    ranked = links
    for end in ("source", "target"):
        ranked = lookup_join(
            ranked,
            transit_nodes.toDF(within, end, f"{end}_degree"),
            [within, end],
            keys_like=links,
        )
    is_ascending = "(source_degree < target_degree OR source_degree = target_degree AND source < target) AS rises"
    ranked = materialize(
        ranked.selectExpr(within, "source", "target", "weight", is_ascending)
    )

    out_edges = ranked.where("rises").selectExpr(
        within, "source AS a", "target AS b", "weight AS a_weight"
    )
    in_edges = ranked.where("NOT rises").selectExpr(
        within, "source AS c", "target AS a", "weight AS c_weight"
    )
    closing_edges = ranked.selectExpr(
        within, "source AS b", "target AS c", "weight AS b_weight"
    )
    paths = materialize(out_edges.join(in_edges, [within, "a"]).where("b != c"))
    cycles = lookup_join(paths, closing_edges, [within, "b", "c"])

    def build_rotation(*names: str) -> Column:
        return F.array(
            *(
                F.expr(f"struct({name} AS node, {name}_weight AS weight)")
                for name in names
            )
        )

    vertices = F.least(
        build_rotation("a", "b", "c"),
        build_rotation("b", "c", "a"),
        build_rotation("c", "a", "b"),
    )
    return cycles.select(within, vertices.alias("corners"))
