"""Connected components and PageRank over a DataFrame of `(source, target)` edges.

Each iteration uses only joins and aggregations with map-side combine, so a node's neighbours are
never collected in one task. Results are materialized between iterations, and searches run to convergence.
No iteration uses a broadcast join, so the graph never passes through the driver.
"""

import functools
import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersift.operators.skew import shuffled_join
from ledgersift.sources.scratch import Snapshot, materialize, snapshot

ENDS = ("source", "target")

_PASSES_PER_SNAPSHOT = 5


def join_node_attributes(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Join each attribute `x` of `nodes` as `source_x` and `target_x`, dropping edges with an unmatched endpoint."""
    for endpoint in ENDS:
        column_names = [
            endpoint if name == "node" else f"{endpoint}_{name}"
            for name in nodes.columns
        ]
        edges = shuffled_join(edges, nodes.toDF(*column_names), [endpoint])
    return edges


def _edge_and_reverse() -> Column:
    reverse_edge = F.struct(
        F.col("target").alias("source"), F.col("source").alias("target")
    )
    return F.array(F.struct(*ENDS), reverse_edge)


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Add the reverse of every edge and deduplicate."""
    return edges.select(F.inline(_edge_and_reverse())).distinct()


def compose_group_mappings(mappings: list[DataFrame]) -> DataFrame:
    """Compose the `(node, group)` mappings of successive contractions, starting with the smallest."""

    def compose(coarse: DataFrame, fine: DataFrame) -> DataFrame:
        joined = shuffled_join(
            fine,
            coarse.select("node", "group").toDF("group", "final"),
            ["group"],
            "left",
        )
        return joined.select("node", F.coalesce("final", "group").alias("group"))

    return functools.reduce(compose, reversed(mappings)).select("node", "group")


def _assign_local_groups(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its parent (lowest-hash neighbour) or its grandparent, whichever has the lower hash."""
    hash_rank = F.struct(F.xxhash64("target", F.lit(seed)).alias("lot"), "target")
    parents = edges.groupBy("source").agg(F.min(hash_rank).alias("pick"))
    grandparents = parents.toDF("target", "next_pick")
    joined = shuffled_join(
        parents.withColumn("target", F.col("pick.target")), grandparents, ["target"]
    )
    return joined.select("source", F.least("pick", "next_pick")["target"]).toDF(
        "node", "group"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each node's connected component as `(node, group)`, ignoring edge direction.

    Uses randomised contraction, following Boegeholz, Brand and Todor (2020). A hub's leaves collapse
    in one iteration, and even a long chain shrinks by a constant factor per iteration.
    """
    remaining = snapshot(symmetrize_edges(edges))
    mappings = []
    for seed in itertools.count():
        mappings.append(materialize(_assign_local_groups(remaining.rows, seed)))
        contracted = (
            join_node_attributes(remaining.rows, mappings[-1])
            .select("source_group", "target_group")
            .toDF(*ENDS)
        )
        remaining = remaining.superseded_by(
            contracted.where(F.col("source") != F.col("target")).distinct(),
            size=F.count("*"),
        )
        if not remaining.metrics["size"]:
            return compose_group_mappings(mappings)


def _trim_sources_and_sinks(edges: Snapshot) -> Snapshot:
    """Drop nodes with no incoming or no outgoing edges, until an iteration removes under 20% of the edges."""
    while previous_size := edges.metrics["size"]:
        endpoints = edges.rows.select(
            F.posexplode(F.array(*ENDS)).alias("side", "node")
        )
        inner_nodes = (
            endpoints.groupBy("node")
            .agg((F.min("side") < F.max("side")).alias("passes_on"))
            .where("passes_on")
        )
        edges = edges.superseded_by(
            join_node_attributes(edges.rows, inner_nodes.select("node")),
            size=F.count("*"),
        )
        if edges.metrics["size"] > 0.8 * previous_size:
            break
    return edges


def _pass_labels_on(labels: DataFrame, arcs: DataFrame) -> DataFrame:
    """Run one round of min-label propagation: send changed labels along `arcs` and apply pointer jumping."""

    def send_messages(edges: DataFrame, senders: DataFrame) -> DataFrame:
        outgoing = senders.select("way", "node", "label").toDF("way", "source", "offer")
        return shuffled_join(edges, outgoing, ["way", "source"]).withColumnRenamed(
            "target", "node"
        )

    shortcuts = labels.select("way", "label.node", "node").toDF(*arcs.columns)
    messages = send_messages(arcs, labels.where("changed")).union(
        send_messages(shortcuts, labels)
    )
    current_label = F.min("label")
    candidate_label = F.min("offer")
    return (
        labels.unionByName(messages, allowMissingColumns=True)
        .groupBy("node", "way")
        .agg(
            F.least(current_label, candidate_label).alias("label"),
            (candidate_label < current_label).alias("changed"),
        )
    )


def _find_landmarks(edges: DataFrame, seed: int) -> DataFrame:
    """For each node, find the top-ranked node that reaches it (`up`) and that is reachable from it (`down`).

    High-degree nodes rank first, since they tend to belong to the large components. Pointer jumping
    propagates labels along long chains in few iterations.
    """
    arcs = edges.select(F.posexplode(_edge_and_reverse()).alias("way", "arc")).select(
        "way", "arc.*"
    )
    rank = F.struct(
        (-F.floor(F.log2("count"))).alias("tier"),
        F.xxhash64("node", F.lit(seed)).alias("lot"),
        "node",
    )
    degrees = arcs.groupBy(F.col("source").alias("node")).count()
    initial_labels = degrees.select("node", F.explode(F.lit([0, 1])), rank, F.lit(True))
    changed_count = F.count_if("changed")
    labels = snapshot(
        initial_labels.toDF("node", "way", "label", "changed"), changed=changed_count
    )
    while labels.metrics["changed"]:
        labels = labels.superseded_by(
            _pass_labels_on(labels.rows, arcs), changed=changed_count
        )
    upstream, downstream = (
        F.max(F.when(F.col("way") == direction, F.col("label.node")))
        for direction in (0, 1)
    )
    return labels.superseded_by(
        labels.rows.groupBy("node").agg(upstream.alias("up"), downstream.alias("down"))
    ).rows


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Return `(node, group)` for all nodes on a directed cycle, plus some singleton components.

    Mutually reachable nodes share both landmarks (see `_find_landmarks`). Nodes whose two landmarks
    are the same node form that node's component. Edges between nodes with different landmarks are on
    no cycle and are dropped, splitting the rest into ever smaller subgraphs that are searched in parallel.
    """
    remaining = _trim_sources_and_sinks(
        snapshot(edges.select(*ENDS), size=F.count("*"))
    )
    components = edges.select(*ENDS).toDF("node", "group").limit(0)
    for seed in itertools.count():
        if not remaining.metrics["size"]:
            return components
        landmarks = _find_landmarks(remaining.rows, seed)
        is_resolved = F.col("up") == F.col("down")
        components = components.union(landmarks.where(is_resolved).select("node", "up"))
        candidate_edges = join_node_attributes(
            remaining.rows, landmarks.where(~is_resolved)
        ).where(
            (F.col("source_up") == F.col("target_up"))
            & (F.col("source_down") == F.col("target_down"))
        )
        remaining = _trim_sources_and_sinks(
            remaining.superseded_by(candidate_edges.select(*ENDS), size=F.count("*"))
        )


def personalized_pagerank(
    edges: DataFrame, seeds: DataFrame, damping: float, iterations: int
) -> DataFrame:
    """Return unnormalised personalized PageRank as `(node, score)` for the nodes reachable from `seeds`.

    Each node distributes its score across its outgoing edges in proportion to their `weight`.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("sent"))
    transition_prob = (F.col("weight") / F.col("sent")).alias("share")
    transitions = materialize(
        shuffled_join(edges, out_weights, ["source"]).select(*ENDS, transition_prob)
    )
    restart_scores = seeds.select("node", F.lit(1 - damping).alias("score"))
    scores = seeds.select("node", F.lit(1.0).alias("score"))
    for iteration in range(1, iterations + 1):
        scored_edges = shuffled_join(
            transitions, scores.withColumnRenamed("node", "source"), ["source"]
        )
        contributions = scored_edges.select(
            "target", damping * F.col("score") * F.col("share")
        )
        scores = (
            restart_scores.union(contributions)
            .groupBy("node")
            .agg(F.sum("score").alias("score"))
        )
        if iteration % _PASSES_PER_SNAPSHOT == 0:
            scores = materialize(scores)
    return scores
