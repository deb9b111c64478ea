"""Incremental updates of silver and gold from deliveries, without a full rebuild from bronze."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgersift.functions.ledger import ACCOUNT_FIRST_KEY, classify_severity
from ledgersift.operators import cleanse, deliveries, profiles
from ledgersift.operators.lookups import filter_transactions_by_accounts
from ledgersift.sources.inputs import read_input
from ledgersift.sources.layout import (
    GOLD,
    SILVER,
    mergeable_gold,
    mergeable_silver,
    transaction_history,
)
from ledgersift.sources.scratch import materialize, scratch_scope
from ledgersift.sources.upserts import prefilter_by_values
from ledgersift.sources.warehouse import Warehouse


def store_mergeable_silver(warehouse: Warehouse, bronze: DataFrame) -> DataFrame:
    """Overwrite silver in the layout that `merge_deliveries` requires, with null delivery metadata."""
    null_delivery_columns = {
        "received_at": F.lit(None).cast("timestamp"),
        "delivery_id": F.lit(None).cast("long"),
    }
    silver = cleanse.with_ingestion_timestamp(cleanse.to_sorted_silver(bronze))
    return mergeable_silver(warehouse).replace(
        silver.withColumns(null_delivery_columns), is_sorted=True
    )


def store_mergeable_gold(warehouse: Warehouse) -> DataFrame:
    """Overwrite gold from the silver table, in the layout that `update_profiles` requires."""
    return mergeable_gold(warehouse).replace(
        profiles.build_risk_profiles(warehouse.table(SILVER))
    )


def merge_deliveries(
    warehouse: Warehouse, feed: DataFrame, at: datetime | None = None
) -> None:
    """Upsert the latest delivery of each transaction into silver, replacing the entire row.

    Rows store their delivery metadata, so the merge is idempotent and batches can be applied in any order.
    `ingested_at` is set to `at`, or the current time by default, on inserted and updated rows only.
    """
    incoming = cleanse.with_audit_columns(
        deliveries.latest_deliveries(cleanse.valid_rows(feed))
    )
    mergeable_silver(warehouse).upsert(
        cleanse.with_ingestion_timestamp(incoming, at), resolve=deliveries.arrived_later
    )


def merge_with_history(warehouse: Warehouse, feed: DataFrame) -> None:
    """Merge the next batch of deliveries in arrival order, keeping superseded versions in the history table.

    A batch can be replayed at any time, even after an interrupted run, without losing or duplicating a version.
    """
    history = transaction_history(warehouse)
    ingested_at = datetime.now(UTC)
    with scratch_scope(warehouse.spark):
        incoming = cleanse.with_ingestion_timestamp(
            cleanse.with_audit_columns(cleanse.valid_rows(feed)), ingested_at
        )
        history.upsert(
            deliveries.compute_version_changes(
                history.near(incoming, ACCOUNT_FIRST_KEY), incoming
            )
        )
        merge_deliveries(warehouse, feed, ingested_at)


def update_profiles(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Recompute from silver the profiles affected by a merged feed, upsert them, and return the changes.

    Recomputing instead of applying deltas lets a correction clear a flag and makes the update idempotent.
    """
    gold = mergeable_gold(warehouse)
    valid_deliveries = cleanse.valid_rows(feed)
    affected_accounts = valid_deliveries.select(
        F.col("originator_id").alias("account_id")
    )
    silver = prefilter_by_values(
        mergeable_silver(warehouse).read(), valid_deliveries, "originator_id"
    )
    new_profiles = profiles.build_risk_profiles(
        filter_transactions_by_accounts(silver, affected_accounts)
    )
    old_profiles = prefilter_by_values(gold.read(), affected_accounts, "account_id")
    changes = materialize(
        profiles.detect_profile_changes(new_profiles, old_profiles).where(
            F.col("change") != "UNCHANGED"
        )
    )
    gold.upsert(changes.select(*profiles.PROFILE_COLUMNS))
    return changes.select("account_id", "change", "previous_severity")


def silver_upsert(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build silver from the raw ledger, then upsert new, late-arriving and corrected deliveries into it."""
    warehouse = warehouse or Warehouse.scratch(spark)
    store_mergeable_silver(warehouse, read_input(spark, data_dir, "ledger_raw"))
    merge_deliveries(warehouse, read_input(spark, data_dir, "ledger_feed"))
    return (
        mergeable_silver(warehouse)
        .read()
        .select(*cleanse.SILVER_COLUMNS, "delivery_id")
    )


def gold_incremental_update(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build silver and gold, apply the deliveries, and report which profiles are new or changed."""
    warehouse = warehouse or Warehouse.scratch(spark)
    feed = read_input(spark, data_dir, "ledger_feed")
    store_mergeable_silver(warehouse, read_input(spark, data_dir, "ledger_raw"))
    store_mergeable_gold(warehouse)
    merge_deliveries(warehouse, feed)
    changes = update_profiles(warehouse, feed)

    severity = classify_severity(F.col("total_discrepancy_amount"))
    previous_severity = F.when(F.col("change").isNull(), severity).otherwise(
        F.col("previous_severity")
    )
    return (
        warehouse.table(GOLD)
        .join(changes, "account_id", "left")
        .select(
            *profiles.PROFILE_COLUMNS,
            F.coalesce("change", F.lit("UNCHANGED")).alias("change"),
            previous_severity.alias("previous_severity"),
            severity.alias("severity"),
        )
    )


def transaction_revisions(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    runs: int = 3,
) -> DataFrame:
    """Merge deliveries into silver in batches, keeping every version as an audit trail of corrections."""
    warehouse = warehouse or Warehouse.scratch(spark)
    silver = store_mergeable_silver(
        warehouse, read_input(spark, data_dir, "ledger_raw")
    )
    transaction_history(warehouse).replace(
        deliveries.build_initial_versions(silver), is_sorted=True
    )
    for batch in deliveries.split_into_batches(
        read_input(spark, data_dir, "ledger_feed"), runs
    ):
        merge_with_history(warehouse, batch)
    return transaction_history(warehouse).read()
