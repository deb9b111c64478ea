"""Tests that work on a hot key, which may hold a third of all rows, is split without changing the results."""

import random
import statistics

import pytest
from pyspark.sql import functions as F

from ledgersift.operators import cleanse, conversations, lookups, skew, traces
from ledgersift.plans import oversight_sql
from ledgersift.sources.inputs import read_input
from ledgersift.sources.layout import SILVER
from tests.compare import (
    assert_matches_sql,
    assert_rows,
    get_final_plan,
    create_dataframe,
)


def test_skew_join_splits_hot_key_when_joining_own_aggregate(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        }
    )
    skewed_df = spark.range(30_000, numPartitions=8).withColumn(
        "key", F.expr("if(id % 3 = 0, 0, id % 1000)")
    )
    key_counts_df = skewed_df.groupBy("key").count()
    assert "skew=true" not in get_final_plan(skewed_df.join(key_counts_df, "key"))
    aggregated_df = (
        skew.skew_join(skewed_df, key_counts_df, ["key"])
        .groupBy("key")
        .agg(F.max("id"), F.max("count"))
    )
    assert "skew=true" in get_final_plan(aggregated_df)


@pytest.mark.parametrize("block_size", [None, 16], ids=["ranges", "given blocks"])
def test_running_aggregates_carry_over_across_blocks(spark, configure, block_size):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(2)
    rows = [
        (rng.choice("abbbbc"), i, None if i < 150 or i % 3 else rng.randrange(-99, 99))
        for i in range(600)
    ]
    value_col = F.col("value")
    result_df = skew.with_running(
        create_dataframe(spark, rows, "key string, at int, value int"),
        ["key"],
        ["at"],
        F.floor(F.col("at") / block_size) if block_size else None,
        total=skew.running_sum(value_col),
        least=skew.running_min(value_col),
        greatest=skew.running_max(value_col),
    )
    expected = []
    for row in rows:
        window_values = [
            other[2]
            for other in rows[: row[1] + 1]
            if other[0] == row[0] and other[2] is not None
        ]
        expected.append(
            (
                *row,
                *(
                    agg_func(window_values) if window_values else None
                    for agg_func in (sum, min, max)
                ),
            )
        )
    assert_rows(result_df, expected)


def test_banded_lower_median_is_exact(spark):
    rng = random.Random(4)
    groups = {
        size: [rng.randrange(-40, 400) for _ in range(size)]
        for size in [*range(1, 30), 2000]
    }
    df = create_dataframe(
        spark,
        [(key, value) for key, values in groups.items() for value in values],
        "key int, value long",
    )
    expected = [
        (key, statistics.median_low(values))
        for key, values in groups.items()
        if key >= 2
    ]
    assert_rows(
        skew.lower_median(df, "key", "value", min_rows=2, band_width=25), expected
    )


def test_deduplication_uses_partial_aggregation_before_shuffle(spark, small_data):
    plan = get_final_plan(
        cleanse.to_silver(read_input(spark, small_data, "ledger_raw"))
    )
    assert plan.count("Exchange") == 1 and plan.index("Exchange") < plan.index(
        "partial_"
    )


def test_latest_transactions_are_limited_before_shuffle(sample_warehouse):
    plan = get_final_plan(
        lookups.collect_latest_records(sample_warehouse.table(SILVER), 10)
    )
    assert plan.count("Exchange") == 1 and plan.index("Exchange") < plan.index(
        "row_number(), 10, Partial"
    )


@pytest.mark.parametrize(
    ("check", "sql"),
    [
        (conversations.call_results, oversight_sql.TOOL_CALL_RESULTS),
        (conversations.profile_first_outcomes, oversight_sql.PROFILE_FIRST_AUDIT),
        (conversations.severe_result_outcomes, oversight_sql.MISSED_SEVERE_FINDINGS),
    ],
    ids=["call results", "profile first", "severe results"],
)
def test_conversations_split_into_blocks_match_reference_sql(
    spark, awkward_data, check, sql
):
    assert_matches_sql(
        check(read_input(spark, awkward_data, "agent_messages"), turns_per_block=5),
        awkward_data,
        sql,
    )


def test_traces_split_into_segments_match_reference_sql(spark, awkward_data):
    steps_df, requests_df = (
        read_input(spark, awkward_data, table)
        for table in ("node_steps", "text_requests")
    )
    routes_df = traces.validate_routes(steps_df, requests_df, steps_per_stretch=3)
    assert_matches_sql(routes_df, awkward_data, oversight_sql.RUN_ROUTE_AUDIT)
