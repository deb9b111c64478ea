"""Community detection by modularity optimization, based on the Louvain method (Blondel et al., 2008).

A local moving phase first assigns nodes to their best community. Communities then merge in parallel
until no merge increases modularity. A final local moving phase corrects poor early assignments.
"""

import itertools
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersift.operators.graphs import (
    ENDS,
    symmetrize_edges,
    connected_components,
    compose_group_mappings,
    join_node_attributes,
)
from ledgersift.operators.skew import shuffled_join
from ledgersift.sources.scratch import Snapshot, materialize, snapshot

# Moving every node in the same iteration would make neighbours oscillate between communities.
_MOVING_PERCENT = 70

# The first local moving phase stops below this relative modularity gain. The final one runs to convergence.
_HANDOVER_GAIN = 0.05

# A high-degree node's edges are salted into buckets of about this size to spread them across tasks.
_LINKS_PER_LANE = 20_000
_LINKS_PER_TASK = 1_000_000


def _num_salt_buckets(degree_col: str) -> Column:
    return F.ceil(F.col(degree_col) / _LINKS_PER_LANE)


def _repartition_salted(df: DataFrame, node_col: str, link_ends: int) -> DataFrame:
    parallelism = min(
        df.sparkSession.sparkContext.defaultParallelism, link_ends // _LINKS_PER_LANE
    )
    # Use at least two partitions, since a join would reshuffle a single one.
    return df.repartition(
        max(2, parallelism, link_ends // _LINKS_PER_TASK), node_col, "lane"
    )


@contextmanager
def _partitioned_adjacency(
    links: DataFrame, degrees: DataFrame, link_ends: int
) -> Iterator[DataFrame]:
    """Yield a persisted adjacency list with one row per node and `contact` (a neighbour or the node itself).

    The rows stay partitioned by contact to avoid reshuffling the edges in every iteration.
    """
    salt = F.pmod(F.xxhash64("source"), _num_salt_buckets("target_degree"))
    neighbours = links.select("source", "source_degree", "target", salt, F.lit(False))
    self_loops = degrees.select("node", "degree", "node", F.lit(0), F.lit(True))
    df = neighbours.toDF("node", "degree", "contact", "lane", "is_own").union(
        self_loops
    )
    df = (
        _repartition_salted(df, "contact", link_ends)
        .sortWithinPartitions("contact", "lane")
        .persist(StorageLevel.DISK_ONLY)
    )
    try:
        # Spark's planner only uses a cached DataFrame's partitioning once the cache is materialized.
        df.count()
        yield df
    finally:
        df.unpersist()


def _candidate_communities(
    contacts: DataFrame, members: DataFrame, link_ends: int
) -> DataFrame:
    """Return each node's candidate communities, with their `volume` and its edge count to each (`ties`)."""
    volumes = members.groupBy("group").agg(
        F.sum("degree").cast("double").alias("volume")
    )
    all_salts = F.explode(F.sequence(F.lit(0), _num_salt_buckets("degree") - 1)).alias(
        "lane"
    )
    memberships = shuffled_join(members, volumes, ["group"])
    memberships = memberships.select(
        F.col("node").alias("contact"), all_salts, "group", "volume"
    )
    salt = F.pmod(F.xxhash64("group"), _num_salt_buckets("degree"))
    candidates = contacts.join(
        memberships.hint("merge"), ["contact", "lane"]
    ).withColumn("lane", salt)
    return (
        _repartition_salted(candidates, "node", link_ends)
        .groupBy("node", "lane", "degree", "group")
        .agg(
            F.count_if(~F.col("is_own")).alias("ties"),
            *(F.max(name).alias(name) for name in ("is_own", "volume")),
        )
    )


def _wishes(
    contacts: DataFrame, members: DataFrame, link_ends: int, seed: int
) -> Snapshot:
    """Add the best community (`wish`) to each `(node, degree, group)` and compute the current modularity."""
    degree, is_own = F.col("degree"), F.col("is_own")
    gain = (
        F.col("ties")
        - degree * (F.col("volume") - F.when(is_own, degree).otherwise(0)) / link_ends
    )
    modularity_term = (F.col("ties") - degree * F.col("volume") / link_ends) / link_ends
    best_per_bucket = (
        _candidate_communities(contacts, members, link_ends)
        .groupBy("node", "lane", "degree")
        .agg(
            F.max(F.when(is_own, F.col("group"))).alias("group"),
            F.max(F.when(is_own, modularity_term)).alias("share"),
            F.max(
                F.struct(gain, is_own, F.xxhash64("group", F.lit(seed)), "group")
            ).alias("wish"),
        )
        .drop("lane")
    )
    is_hub = degree > _LINKS_PER_LANE
    max_aggs = (F.max(name).alias(name) for name in ("group", "share", "wish"))
    hubs = best_per_bucket.where(is_hub).groupBy("node", "degree").agg(*max_aggs)
    best_moves = (
        best_per_bucket.where(~is_hub)
        .union(hubs)
        .withColumn("wish", F.col("wish.group"))
    )
    # A decimal sum is independent of row order, which keeps the iteration count deterministic.
    modularity = F.sum(F.col("share").cast("decimal(38,30)")).cast("double")
    return snapshot(
        best_moves,
        modularity=modularity,
        restless=F.count_if(F.col("wish") != F.col("group")),
    )


def _run_local_moves(
    contacts: DataFrame, members: DataFrame, link_ends: int, min_gain: float = 0
) -> Snapshot:
    """Move nodes between communities while the relative modularity gain per iteration exceeds `min_gain`."""
    best = _wishes(contacts, members, link_ends, 0)
    for seed in itertools.count(1):
        if not best.metrics["restless"]:
            return best
        should_move = (
            F.pmod(F.xxhash64(F.lit(seed), "node"), F.lit(100)) < _MOVING_PERCENT
        )
        group = (
            F.when(should_move, F.col("wish")).otherwise(F.col("group")).alias("group")
        )
        candidate = _wishes(
            contacts, best.rows.select("node", "degree", group), link_ends, seed
        )
        gain = candidate.metrics["modularity"] - best.metrics["modularity"]
        best, rejected = (candidate, best) if gain > 0 else (best, candidate)
        rejected.discard()
        if gain <= min_gain * abs(best.metrics["modularity"]):
            return best


def _modularity_gain(target_degree: Column, link_ends: int) -> Column:
    """Compute the modularity gain from merging an edge's source into a community of the given degree."""
    expected_weight = F.col("source_degree").cast("double") * target_degree / link_ends
    return (F.col("weight") - expected_weight) * 2 / link_ends


def _select_best_links(links: DataFrame, link_ends: int, seed: int) -> DataFrame:
    """Select each community's edge with the highest positive gain, breaking ties by a symmetric hash (`lot`)."""
    edge_hash = F.xxhash64(F.least(*ENDS), F.greatest(*ENDS), F.lit(seed))
    best = F.max(
        F.struct("gain", "lot", "target", "weight", "source_degree", "target_degree")
    )
    candidates = links.withColumns(
        {"gain": _modularity_gain(F.col("target_degree"), link_ends), "lot": edge_hash}
    ).where(F.col("gain") > 0)
    return (
        candidates.groupBy("source").agg(best.alias("best")).select("source", "best.*")
    )


def _plan_merges(choices: DataFrame, link_ends: int) -> DataFrame:
    """Return `(node, degree, group)` merge assignments for communities that can still gain modularity.

    Mutual best matches merge, and a community with no incoming proposal joins its target. The rest are unchanged.
    """
    is_incoming = F.col("side") == 1
    best_target = F.max(F.when(~is_incoming, F.col("target")))
    best_source = F.max(F.when(is_incoming, F.struct("gain", "lot", "source")))[
        "source"
    ]
    proposal_stats = (
        choices.select("*", F.posexplode(F.array(*ENDS)).alias("side", "node"))
        .groupBy("node")
        .agg(
            F.least("node", F.when(best_target == best_source, best_target)).alias(
                "home"
            ),
            F.sum(F.when(is_incoming, F.col("source_degree"))).alias("queue"),
        )
    )
    # Estimate the target's degree after earlier queued merges. Otherwise a hub would absorb all its neighbours.
    queue_fraction = F.pmod("lot", F.lit(1024)) / 1024
    estimated_degree = F.col("target_degree") + queue_fraction * (
        F.col("target_queue") - F.col("source_degree")
    )
    should_merge = F.col("source_queue").isNull() & (
        _modularity_gain(estimated_degree, link_ends) > 0
    )
    group = F.when(should_merge, F.col("target_home")).otherwise(F.col("source_home"))
    merges = join_node_attributes(choices, proposal_stats).select(
        "source", "source_degree", group
    )
    return merges.toDF("node", "degree", "group")


def _contract_graph(links: DataFrame, merges: DataFrame) -> DataFrame:
    """Aggregate edges between merged communities. Those with no positive gain are pruned, as they cannot gain later."""
    degrees = merges.groupBy("group").agg(F.sum("degree").alias("degree"))
    assignments = shuffled_join(merges.select("node", "group"), degrees, ["group"])
    return (
        join_node_attributes(links.select(*ENDS, "weight"), assignments)
        .where(F.col("source_group") != F.col("target_group"))
        .groupBy(
            *(F.col(f"{end}_group").alias(end) for end in ENDS),
            "source_degree",
            "target_degree",
        )
        .agg(F.sum("weight").alias("weight"))
    )


def _merge_communities(
    links: DataFrame, members: DataFrame, link_ends: int
) -> Snapshot:
    """Merge communities until no merge increases modularity, and return the updated `members`."""
    contracted = snapshot(
        _contract_graph(links.withColumn("weight", F.lit(1)), members)
    )
    levels = []
    for seed in itertools.count():
        best_links = snapshot(
            _select_best_links(contracted.rows, link_ends, seed), size=F.count("*")
        )
        if not best_links.metrics["size"]:
            break
        levels.append(
            best_links.superseded_by(_plan_merges(best_links.rows, link_ends))
        )
        contracted = contracted.superseded_by(
            _contract_graph(contracted.rows, levels[-1].rows)
        )
    groups = compose_group_mappings([members, *(level.rows for level in levels)])
    merged = snapshot(members.select("node", "degree").join(groups, "node"))
    for intermediate in (best_links, contracted, *levels):
        intermediate.discard()
    return merged


def find_communities(edges: DataFrame) -> DataFrame:
    """Deterministically find connected communities in an undirected graph, as `(node, degree, group)` rows."""
    symmetric_edges = snapshot(symmetrize_edges(edges), size=F.count("*"))
    link_ends = max(symmetric_edges.metrics["size"], 1)
    degrees = materialize(
        symmetric_edges.rows.groupBy("source").count().toDF("node", "degree")
    )
    links = symmetric_edges.superseded_by(
        join_node_attributes(symmetric_edges.rows, degrees)
    )

    with _partitioned_adjacency(links.rows, degrees, link_ends) as adjacency:
        initial = _run_local_moves(
            adjacency,
            degrees.withColumn("group", F.col("node")),
            link_ends,
            _HANDOVER_GAIN,
        )
        merged = _merge_communities(links.rows, initial.rows, link_ends)
        members = _run_local_moves(adjacency, merged.rows, link_ends).rows

    # Moving a node can disconnect its old community. Splitting it into connected components improves modularity.
    internal_edges = join_node_attributes(links.rows.select(*ENDS), members).where(
        F.col("source_group") == F.col("target_group")
    )
    components = members.select("node", "degree").join(
        connected_components(internal_edges), "node", "left"
    )
    for intermediate in (links, initial, merged):
        intermediate.discard()
    return components.withColumn("group", F.coalesce("group", "node"))
