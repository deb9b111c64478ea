"""Streaming jobs that update the ledger tables and raise alerts from incoming files and deliveries."""

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgersift.functions.clock import MICROS_PER_SECOND, micros_between
from ledgersift.functions.ledger import (
    START_EPOCH_HOUR,
    HIGH_RISK_TYPES,
    ACCOUNT_FIRST_KEY,
    timestamp_to_step,
    step_start,
)
from ledgersift.functions.money import HALF_CENT, to_money, sum_money
from ledgersift.operators import cleanse, profiles
from ledgersift.operators.deliveries import arrival_sort_struct
from ledgersift.sources import csv_files
from ledgersift.sources.layout import BRONZE, GOLD, SILVER, mergeable_gold
from ledgersift.sources.warehouse import Warehouse
from ledgersift.streaming import sinks
from ledgersift.streaming.clock import (
    deduplicate_on_watermark,
    deduplicate_first_seen,
    with_arrival_watermark,
)


def deduplicate_deliveries(feed: DataFrame) -> DataFrame:
    """Emit the first delivery of each valid transaction in the batch it arrives in. Requires update output mode.

    Duplicates can arrive arbitrarily late, so there is no watermark and state grows with the ledger.
    """
    valid_df = cleanse.valid_rows(feed)
    deduplicated_df = deduplicate_first_seen(
        valid_df, ACCOUNT_FIRST_KEY, arrival_sort_struct(valid_df)
    )
    return cleanse.with_audit_columns(deduplicated_df).select(
        *cleanse.SILVER_COLUMNS, "delivery_id", "received_at"
    )


def start_bronze_stream(
    landing_dir: str, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append each CSV file that arrives in `landing_dir` to the bronze table, exactly once."""
    return sinks.append_to_table(
        csv_files.stream_ledger_csv(warehouse.spark, landing_dir),
        warehouse,
        BRONZE,
        trigger_interval,
    )


def start_silver_stream(
    feed: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append the first delivery of each valid transaction to the silver table."""
    append = functools.partial(sinks.append_batch, warehouse, SILVER)
    return sinks.for_each_batch(
        deduplicate_deliveries(feed),
        "update",
        append,
        warehouse,
        SILVER,
        trigger_interval,
    )


def _build_profiles(partial_aggregates_df: DataFrame) -> DataFrame:
    totals_df = partial_aggregates_df.groupBy("account_id").agg(
        *profiles.merge_partial_aggregates(),
        F.min("severe_since").alias("severe_since"),
        F.max("last_batch").alias("last_batch"),
    )
    return profiles.with_severity(totals_df.withColumns(profiles.finalize_measures()))


def add_to_gold(warehouse: Warehouse, transactions: DataFrame, batch_id: int) -> None:
    """Merge a batch of new transactions into the gold account profiles.

    Each profile stores its exact partial aggregates and the last batch ID applied to it, so
    reprocessing a batch after a restart is idempotent.
    """

    def merge_profiles(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        already_applied_df = existing_df.where(F.col("last_batch") >= batch_id)
        return _build_profiles(existing_df.unionByName(updates_df)).join(
            already_applied_df, "account_id", "left_anti"
        )

    severe_since = F.when(
        F.col("orig_balance_discrepancy") >= HALF_CENT, F.col("received_at")
    ).alias("severe_since")
    last_batch = F.lit(batch_id).cast("long").alias("last_batch")
    updates_df = _build_profiles(
        profiles.to_partial_aggregates(transactions, severe_since, last_batch)
    )
    gold_table = mergeable_gold(warehouse)
    if warehouse.exists(GOLD):
        gold_table.upsert(updates_df, merge_profiles)
    else:
        gold_table.replace(updates_df)


def start_gold_stream(
    feed: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert the profiles changed by each batch of deliveries into the gold table."""
    upsert = functools.partial(add_to_gold, warehouse)
    return sinks.for_each_batch(
        deduplicate_deliveries(feed),
        "update",
        upsert,
        warehouse,
        GOLD,
        trigger_interval,
    )


def velocity_alerts(
    feed: DataFrame,
    min_transactions: int = 5,
    window_steps: int = 24,
    slide_steps: int = 6,
    max_late_hours: int = 24,
) -> DataFrame:
    """Flag accounts with at least `min_transactions` transfers and withdrawals in a sliding window, as it closes.

    Deliveries that arrive more than `max_late_hours` after the end of their step are dropped.
    """
    max_late_seconds = (max_late_hours + 1) * 3600
    on_time_df = (
        cleanse.valid_rows(feed)
        .withColumn("booked_at", step_start(F.col("step")))
        .where(F.col("tx_type").isin(*HIGH_RISK_TYPES))
        .where(
            micros_between("booked_at", "received_at")
            <= max_late_seconds * MICROS_PER_SECOND
        )
        .select(
            "booked_at",
            "tx_type",
            "amount",
            F.col("originator_id").alias("account_id"),
            "beneficiary_id",
        )
    )
    window = F.window(
        "booked_at",
        f"{window_steps} hours",
        f"{slide_steps} hours",
        f"{START_EPOCH_HOUR % slide_steps} hours",
    )
    return (
        deduplicate_on_watermark(
            with_arrival_watermark(
                on_time_df, "booked_at", feed, "received_at", max_late_seconds
            )
        )
        .groupBy(window, "account_id")
        .agg(
            F.count("*").alias("tx_count"),
            sum_money(to_money("amount")).alias("volume"),
        )
        .where(F.col("tx_count") >= min_transactions)
        .select(
            "account_id",
            timestamp_to_step(F.col("window.start")).alias("window_start_step"),
            "tx_count",
            "volume",
        )
    )
