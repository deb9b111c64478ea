"""Tests for shuffle volume: the initial build shuffles a table once, and later merges shuffle only changed rows."""

from datetime import timedelta

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersift.operators import activity, cleanse, deliveries
from ledgersift.plans import incremental, layers
from ledgersift.sources import layout
from ledgersift.sources.inputs import SCHEMAS
from tests.awkward import START
from tests.compare import assert_rows, create_dataframe, collect_rows
from tests.traffic import count_rows_by_operator, watching_writes

STORED_ROW_COUNT = 5_000


def _make_transaction(number, balance=0.0):
    return (
        1 + number % 48,
        "TRANSFER",
        float(number),
        f"C{number % 25}",
        float(number),
        balance,
        "C9",
        None,
        None,
        0,
        0,
    )


@pytest.fixture
def ledger(spark, configure) -> DataFrame:
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    return create_dataframe(
        spark, map(_make_transaction, range(STORED_ROW_COUNT)), SCHEMAS["ledger_raw"]
    )


@pytest.fixture
def feed(spark) -> DataFrame:
    """Return a feed with one correction and one new transaction for each of the 25 accounts."""
    rows = [
        (number, START, *_make_transaction(number, 1.0))
        for number in range(STORED_ROW_COUNT - 25, STORED_ROW_COUNT + 25)
    ]
    return create_dataframe(spark, rows, SCHEMAS["ledger_feed"])


def test_merge_with_history_does_not_shuffle_stored_tables(warehouse, ledger, feed):
    history_table = layout.transaction_history(warehouse)
    history_table.replace(
        deliveries.build_initial_versions(
            incremental.store_mergeable_silver(warehouse, ledger)
        )
    )
    with watching_writes() as row_counts:
        incremental.merge_with_history(warehouse, feed)
    assert_rows(
        history_table.read().groupBy("change").count(),
        [("LOADED", STORED_ROW_COUNT), ("CORRECTED", 25), ("INSERTED", 25)],
    )
    assert 0 < row_counts["ShuffleExchange"] < STORED_ROW_COUNT / 2


def test_merge_with_history_versions_hot_key_alongside_regular_keys(
    spark, warehouse, ledger, feed
):
    hot_key_rows = [
        (n, START + timedelta(seconds=n), *_make_transaction(7, float(n // 10_000)))
        for n in range(40_000)
    ]
    history_table = layout.transaction_history(warehouse)
    history_table.replace(
        deliveries.build_initial_versions(
            incremental.store_mergeable_silver(warehouse, ledger)
        )
    )
    incremental.merge_with_history(
        warehouse,
        feed.union(create_dataframe(spark, hot_key_rows, SCHEMAS["ledger_feed"])),
    )
    versions_df = (
        history_table.read()
        .where("amount = 7")
        .select("version", "delivery_id", F.isnull("valid_to"))
    )
    assert_rows(
        versions_df,
        [(1, None, False), (2, 10_000, False), (3, 20_000, False), (4, 30_000, True)],
    )
    assert history_table.read().count() == STORED_ROW_COUNT + 53


def test_silver_is_stored_with_one_shuffle(warehouse, ledger):
    with watching_writes() as row_counts:
        silver_df = layers.store_silver(warehouse, ledger)
    assert_rows(silver_df.drop("ingested_at"), collect_rows(cleanse.to_silver(ledger)))
    assert row_counts["ShuffleExchange"] == STORED_ROW_COUNT


def test_silver_deduplicates_hot_key_before_range_partitioning(
    spark, warehouse, ledger
):
    duplicates = [
        (None, *_make_transaction(7, float(n % 5) or None)[1:]) for n in range(40_000)
    ]
    skewed_df = ledger.union(create_dataframe(spark, duplicates, SCHEMAS["ledger_raw"]))
    with watching_writes() as row_counts:
        silver_df = layers.store_silver(warehouse, skewed_df)
    assert_rows(
        silver_df.drop("ingested_at"), collect_rows(cleanse.to_silver(skewed_df))
    )
    assert row_counts["ShuffleExchange"] < 1.1 * STORED_ROW_COUNT


def test_daily_subtotals_do_not_expand_rows_per_account(ledger):
    summary_df = activity.daily_summary(cleanse.to_silver(ledger))
    expected_groups = [
        ("ALL", None),
        ("TYPE", None),
        *((level, day) for level in ("DAY", "DAY_TYPE") for day in (1, 2)),
    ]
    assert_rows(
        summary_df.select("level", "day", "accounts"),
        [(*group, 25) for group in expected_groups],
    )
    assert count_rows_by_operator(summary_df)["Expand"] < 25


def test_silver_build_and_profile_update_each_shuffle_silver_once(
    warehouse, ledger, feed
):
    with watching_writes() as build_row_counts:
        incremental.store_mergeable_silver(warehouse, ledger)
    incremental.store_mergeable_gold(warehouse)
    incremental.merge_deliveries(warehouse, feed)
    with watching_writes() as update_row_counts:
        changes_df = incremental.update_profiles(warehouse, feed)
    assert_rows(changes_df, [(f"C{number}", "CHANGED", "NONE") for number in range(25)])
    assert 0 < update_row_counts["ShuffleExchange"] < 1.5 * STORED_ROW_COUNT
    assert build_row_counts["ShuffleExchange"] == STORED_ROW_COUNT


def test_merge_and_compaction_do_not_shuffle_unchanged_rows(warehouse, ledger, feed):
    incremental.store_mergeable_silver(warehouse, ledger)
    with watching_writes() as row_counts:
        incremental.merge_deliveries(warehouse, feed)
        merged_rows = collect_rows(warehouse.table(layout.SILVER))
        layout.mergeable_silver(warehouse).compact()
    assert_rows(warehouse.table("silver_base"), merged_rows)
    assert (
        len(merged_rows) == STORED_ROW_COUNT + 25
        and 0 < row_counts["ShuffleExchange"] < STORED_ROW_COUNT / 2
    )
