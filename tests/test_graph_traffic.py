"""Test that graph iterations send no data through the driver and keep shuffle volume bounded."""

import random

from pyspark.sql import functions as F

from ledgersift.operators import communities, networks, skew
from ledgersift.sources.scratch import materialize
from tests.compare import assert_rows, get_final_plan, create_dataframe, collect_rows
from tests.traffic import watching_writes


def test_circular_flow_detection_avoids_broadcast(spark):
    transfers = [("TRANSFER", 1.5, *pair) for pair in ("ab", "ba", "bc")]
    ledger_df = create_dataframe(
        spark,
        transfers,
        "tx_type string, amount double, originator_id string, beneficiary_id string",
    )
    with watching_writes() as row_counts:
        groups_df = materialize(networks.find_circular_flow_groups(ledger_df))
    assert_rows(groups_df, [("a", "a", 2, 3.0), ("b", "a", 2, 3.0)])
    assert row_counts["ShuffleExchange"] and not row_counts["BroadcastExchange"]


def test_shuffled_join_splits_skewed_partition(spark, configure):
    configure(
        {
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        }
    )
    skewed_df = spark.range(30_000, numPartitions=8).withColumn(
        "key", F.expr("if(id % 3 = 0, 0, id % 1000)")
    )
    joined_df = skew.shuffled_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    assert "skew=true" in get_final_plan(
        joined_df.groupBy("key").agg(F.max("id"), F.max("count"))
    )


def _random_edges(spark, num_nodes, num_samples):
    rng = random.Random(5)
    pairs = {
        tuple(sorted(map(str, rng.sample(range(num_nodes), 2))))
        for _ in range(num_samples)
    }
    return create_dataframe(spark, sorted(pairs), "source string, target string")


def test_community_iteration_shuffles_each_edge_endpoint_once(
    spark, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    edges_df = _random_edges(spark, 30, 600)
    propose_moves = communities._wishes
    shuffle_counts = []

    def track_shuffle_rows(*args):
        with watching_writes() as row_counts:
            result = propose_moves(*args)
        shuffle_counts.append(row_counts["ShuffleExchange"])
        return result

    monkeypatch.setattr(communities, "_wishes", track_shuffle_rows)
    communities.find_communities(edges_df)
    assert 0 < max(shuffle_counts) <= 2 * edges_df.count() + 5 * 30


def test_salting_hubs_does_not_change_communities(spark, monkeypatch):
    edges_df = _random_edges(spark, 16, 40)
    unsalted_rows = collect_rows(communities.find_communities(edges_df))
    monkeypatch.setattr(communities, "_LINKS_PER_LANE", 3)
    assert_rows(communities.find_communities(edges_df), unsalted_rows)
