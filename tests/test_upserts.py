from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from ledgersift.operators.deliveries import split_into_batches, build_initial_versions
from ledgersift.plans import incremental, incremental_sql
from ledgersift.sources import upserts
from ledgersift.sources.inputs import SCHEMAS
from ledgersift.sources.layout import GOLD, HISTORY, SILVER, transaction_history
from ledgersift.sources.upserts import MergeableTable
from ledgersift.sources.warehouse import Warehouse
from tests.awkward import START
from tests.compare import (
    assert_matches_sql,
    assert_rows,
    create_dataframe,
    collect_rows,
)

ROW_SCHEMA = "id int, value string"
STORED = [(1, "old"), (2, "kept"), (3, "kept"), (None, "old")]
CHANGES = [(1, "new"), (None, "new"), (4, "new")]
MERGED = [*CHANGES, *STORED[1:3]]


@pytest.fixture
def table(spark, tmp_path) -> MergeableTable:
    items_table = MergeableTable(
        Warehouse.open(spark, "upserts", str(tmp_path)), "items", ["id"]
    )
    items_table.replace(create_dataframe(spark, STORED, ROW_SCHEMA))
    return items_table


@contextmanager
def _fail_after_partial_write(monkeypatch, condition: str) -> Iterator[None]:
    """Make an upsert fail after writing only the rows that match `condition`."""
    original_append = Warehouse.append

    def partial_append(warehouse, name, df):
        original_append(warehouse, name, df.where(condition))
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Warehouse, "append", partial_append)
        yield


@pytest.mark.parametrize("stored", [1_000, 100_000])
def test_upsert_writes_only_changed_rows_regardless_of_table_size(
    spark, table, tmp_path, stored
):
    table.replace(spark.range(stored).selectExpr("int(id)", "'old' as value"))
    files_before = set(tmp_path.rglob("*.parquet"))
    table.upsert(
        spark.range(0, stored, stored // 100).selectExpr("int(id)", "'new' as value")
    )
    files_after = set(tmp_path.rglob("*.parquet"))
    assert (
        files_before < files_after
        and sum(pq.read_metadata(path).num_rows for path in files_after - files_before)
        == 100
    )
    assert_rows(
        table.read().groupBy("value").count(), [("new", 100), ("old", stored - 100)]
    )


def test_interrupted_upsert_loses_no_rows_and_completes_on_retry(
    spark, table, tmp_path, monkeypatch
):
    with _fail_after_partial_write(monkeypatch, "id = 1"):
        table.upsert(create_dataframe(spark, CHANGES, ROW_SCHEMA))
    assert_rows(table.read(), [CHANGES[0], *STORED[1:]])
    table.upsert(create_dataframe(spark, CHANGES, ROW_SCHEMA))
    table.upsert(create_dataframe(spark, [], ROW_SCHEMA))
    for df in (
        spark.table("upserts.items"),
        Warehouse.open(spark, "upserts_again", str(tmp_path)).table("items"),
    ):
        assert_rows(df, MERGED)


def test_replace_discards_interrupted_upsert(spark, table, monkeypatch):
    with _fail_after_partial_write(monkeypatch, "id = 1"):
        table.upsert(create_dataframe(spark, CHANGES, ROW_SCHEMA))
    assert_rows(table.replace(create_dataframe(spark, STORED, ROW_SCHEMA)), STORED)
    table.warehouse.replace("items", create_dataframe(spark, STORED, ROW_SCHEMA))
    with pytest.raises(ValueError, match="cannot be merged into"):
        table.upsert(create_dataframe(spark, CHANGES, ROW_SCHEMA))


def test_changes_are_deduplicated_at_revision_limit_and_compacted_at_size_threshold(
    spark, table, monkeypatch
):
    monkeypatch.setattr(upserts, "_MAX_REVISIONS", 1)
    table.upsert(create_dataframe(spark, [(1, "superseded")], ROW_SCHEMA))
    table.upsert(create_dataframe(spark, CHANGES, ROW_SCHEMA))
    assert_rows(table.warehouse.table("items_changes").select("id", "value"), CHANGES)
    MergeableTable(table.warehouse, "items", ["id"], min_fold_bytes=0).upsert(
        create_dataframe(spark, [(5, "new")], ROW_SCHEMA)
    )
    assert table.warehouse.table("items_changes").isEmpty()
    assert_rows(table.read(), [*MERGED, (5, "new")])


def test_out_of_order_merge_keeps_latest_correction_and_clears_discrepancy(
    spark, warehouse
):
    def make_transaction(account, new_balance, flag):
        return (
            1,
            "TRANSFER",
            10.0,
            account,
            100.0,
            new_balance,
            "C9000",
            None,
            None,
            0,
            flag,
        )

    def make_feed(*deliveries):
        rows = [
            (delivery_id, START + timedelta(hours=delivery_id), *row)
            for delivery_id, row in deliveries
        ]
        return create_dataframe(spark, rows, SCHEMAS["ledger_feed"])

    later_df = make_feed(
        (2, make_transaction("C1001", 90.0, 0)), (3, make_transaction("C1002", 90.0, 0))
    )
    earlier_df = make_feed((1, make_transaction("C1001", 5.0, 1)))
    incremental.store_mergeable_silver(
        warehouse,
        create_dataframe(
            spark, [make_transaction("C1001", 0.0, 1)], SCHEMAS["ledger_raw"]
        ),
    )
    incremental.store_mergeable_gold(warehouse)
    for batch_df in (later_df, earlier_df):
        incremental.merge_deliveries(warehouse, batch_df)
    assert_rows(
        warehouse.table(SILVER).select("originator_id", "delivery_id"),
        [("C1001", 2), ("C1002", 3)],
    )

    assert_rows(
        incremental.update_profiles(warehouse, later_df),
        [("C1001", "CHANGED", "SEVERE"), ("C1002", "NEW", None)],
    )
    assert_rows(incremental.update_profiles(warehouse, later_df), [])
    assert_rows(
        warehouse.table(GOLD),
        [(account, 1, 10.0, 10.0, 1, 0.0, 0) for account in ("C1001", "C1002")],
    )


def test_history_matches_reference_sql_with_one_ingestion_timestamp_per_run(
    spark, awkward_data, warehouse
):
    history_df = incremental.transaction_revisions(
        spark, awkward_data, warehouse, runs=2
    )
    assert_matches_sql(
        history_df.drop("ingested_at"),
        awkward_data,
        incremental_sql.TRANSACTION_VERSIONS,
    )
    timestamps = set(collect_rows(history_df.select("ingested_at")))
    assert len(timestamps) == 3 and (None,) not in timestamps
    assert (
        set(collect_rows(warehouse.table(SILVER).select("ingested_at"))) == timestamps
    )


def test_replayed_and_interrupted_merges_do_not_lose_or_duplicate_versions(
    spark, warehouse, monkeypatch
):
    def make_transaction(balance):
        return (
            None,
            "TRANSFER",
            10.0,
            "C1001",
            100.0,
            balance,
            "C9000",
            None,
            None,
            0,
            0,
        )

    balances = [90.0, float("nan"), float("nan"), None, None, 90.0]
    rows = [
        (n, START + timedelta(hours=n // 4), *make_transaction(balance))
        for n, balance in enumerate(balances)
    ]
    first_batch_df, second_batch_df = split_into_batches(
        create_dataframe(spark, rows, SCHEMAS["ledger_feed"]), 2
    )
    silver_df = incremental.store_mergeable_silver(
        warehouse,
        create_dataframe(spark, [make_transaction(90.0)], SCHEMAS["ledger_raw"]),
    )
    transaction_history(warehouse).replace(build_initial_versions(silver_df))
    with _fail_after_partial_write(monkeypatch, "version = 3"):
        incremental.merge_with_history(warehouse, first_batch_df)
    version_timestamps = collect_rows(
        warehouse.table(HISTORY).select("version", "ingested_at")
    )
    for batch_df in (first_batch_df, second_batch_df, first_batch_df):
        incremental.merge_with_history(warehouse, batch_df)

    history_df = warehouse.table(HISTORY)
    one_hour_later = START + timedelta(hours=1)
    expected = [
        (1, "LOADED", None, START),
        (2, "CORRECTED", 1, START),
        (3, "CORRECTED", 3, one_hour_later),
    ]
    assert_rows(
        history_df.select("version", "change", "delivery_id", "valid_to"),
        [*expected, (4, "CORRECTED", 5, None)],
    )
    assert len(version_timestamps) == 2 and set(version_timestamps) < set(
        collect_rows(history_df.select("version", "ingested_at"))
    )
