"""Group and score accounts using the transfer graph."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersift.functions.ledger import TRANSACTION_KEY
from ledgersift.functions.money import to_money, sum_of, sum_money
from ledgersift.operators import graphs
from ledgersift.operators.cleanse import deduplicate, transfers_between_accounts
from ledgersift.operators.communities import find_communities
from ledgersift.operators.skew import shuffled_join, skew_join
from ledgersift.sources.scratch import materialize


def _build_weighted_edges(transactions: DataFrame, weight: Column) -> DataFrame:
    """Aggregate transfers into one directed edge per originator and beneficiary, weighted by `weight`."""
    pairs = transfers_between_accounts(transactions).groupBy(
        "originator_id", "beneficiary_id"
    )
    return materialize(pairs.agg(weight).toDF(*graphs.ENDS, "weight"))


def _with_group_stats(
    members: DataFrame, internal_edges: DataFrame, *aliases: str
) -> DataFrame:
    """Add each group's minimum account id, size and volume to its members, as columns named by `aliases`."""
    aggregates = [F.min("node"), F.count("node"), sum_money("weight")]
    group_stats = (
        members.unionByName(internal_edges, allowMissingColumns=True)
        .groupBy("group")
        .agg(*(column.alias(name) for column, name in zip(aggregates, aliases)))
    )
    return shuffled_join(members, group_stats, ["group"]).select(
        F.col("node").alias("account_id"), *aliases
    )


def transfer_networks(transactions: DataFrame) -> DataFrame:
    """Find the weakly connected components of the transfer graph."""
    edges = _build_weighted_edges(transactions, sum_of(to_money("amount")))
    members = materialize(graphs.connected_components(edges))
    internal_edges = skew_join(
        edges.withColumnRenamed("source", "node"), members, ["node"]
    ).select("group", "weight")
    return _with_group_stats(
        members, internal_edges, "network_id", "network_size", "network_volume"
    )


def find_circular_flow_groups(transactions: DataFrame) -> DataFrame:
    """Find the strongly connected components of the transfer graph that have at least two accounts."""
    edges = _build_weighted_edges(transactions, sum_of(to_money("amount")))
    members = graphs.strongly_connected_components(edges)
    internal_edges = (
        graphs.join_node_attributes(edges, members)
        .where(F.col("source_group") == F.col("target_group"))
        .select(F.col("source_group").alias("group"), "weight")
    )
    return _with_group_stats(
        members, internal_edges, "group_id", "group_size", "internal_volume"
    ).where(F.col("group_size") > 1)


def detect_transfer_communities(transactions: DataFrame) -> DataFrame:
    """Detect dense communities in the transfer graph. Edges are unweighted, so duplicate rows have no effect."""
    edges = (
        transfers_between_accounts(transactions)
        .select("originator_id", "beneficiary_id")
        .toDF(*graphs.ENDS)
    )
    members = materialize(find_communities(edges))
    group_stats = members.groupBy("group").agg(
        F.min("node").alias("community_id"), F.count("*").alias("community_size")
    )
    return skew_join(members, group_stats, ["group"]).select(
        F.col("node").alias("account_id"),
        F.col("degree").alias("links"),
        "community_id",
        "community_size",
    )


def _flagged_transactions(transactions: DataFrame) -> DataFrame:
    """Return transactions still flagged after deduplication. Only keys with a flagged row are deduplicated."""
    is_flagged = F.col("is_system_flagged") == 1
    hashed = transactions.withColumn("transaction", F.xxhash64(*TRANSACTION_KEY))
    flagged_keys = materialize(
        hashed.where(is_flagged).select("transaction").distinct()
    )
    return deduplicate(
        skew_join(hashed, flagged_keys, ["transaction"], "left_semi")
    ).where(is_flagged)


def propagate_risk(
    transactions: DataFrame, damping: float = 0.85, iterations: int = 20
) -> DataFrame:
    """Score risk with personalized PageRank, seeded from flagged accounts and weighted by transfer amount.

    `transactions` may contain duplicates.
    """
    edges = _build_weighted_edges(
        transactions.where(F.col("amount") > 0).select(*TRANSACTION_KEY).distinct(),
        F.sum("amount"),
    )
    node_ids = edges.select(F.explode(F.array(*graphs.ENDS)).alias("node")).distinct()
    flagged_accounts = (
        _flagged_transactions(transactions)
        .select("originator_id", F.lit(True))
        .distinct()
    )
    nodes = materialize(
        node_ids.join(flagged_accounts.toDF("node", "is_seed"), "node", "left").fillna(
            False
        )
    )
    scores = graphs.personalized_pagerank(
        edges, nodes.where("is_seed"), damping, iterations
    )
    return nodes.join(scores, "node", "left").select(
        F.col("node").alias("account_id"),
        "is_seed",
        F.coalesce("score", F.lit(0.0)).alias("risk_score"),
    )
