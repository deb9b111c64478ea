"""Deduplication and versioning of live deliveries: ledger rows that may repeat or correct a transaction at any time."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersift.functions.ledger import ACCOUNT_FIRST_KEY
from ledgersift.operators.cleanse import DETAIL_COLUMNS, SILVER_COLUMNS
from ledgersift.operators.skew import (
    running_max,
    running_sum,
    split_hot_keys,
    skew_join,
    with_plain_running,
    with_running,
)
from ledgersift.sources.scratch import materialize

ARRIVAL_ORDER = ("received_at", "delivery_id")
VERSION_COLUMNS = (
    *SILVER_COLUMNS,
    "version",
    "change",
    "delivery_id",
    "valid_from",
    "valid_to",
    "ingested_at",
)


def arrival_sort_struct(df: DataFrame) -> Column:
    """Pack the non-key columns into a struct that sorts by arrival order. Null arrivals sort first."""
    value_columns = [
        name for name in df.columns if name not in (*ACCOUNT_FIRST_KEY, *ARRIVAL_ORDER)
    ]
    return F.struct(*ARRIVAL_ORDER, *value_columns)


def _deduplicate_by_transaction(df: DataFrame, agg_expr: Column) -> DataFrame:
    deduplicated = df.groupBy(*ACCOUNT_FIRST_KEY).agg(agg_expr.alias("chosen"))
    return deduplicated.select(*ACCOUNT_FIRST_KEY, "chosen.*").select(*df.columns)


def earliest_deliveries(df: DataFrame) -> DataFrame:
    """Deduplicate by transaction, keeping the entire row that arrived first."""
    return _deduplicate_by_transaction(df, F.min(arrival_sort_struct(df)))


def latest_deliveries(df: DataFrame) -> DataFrame:
    """Deduplicate by transaction, keeping the entire row that arrived last."""
    return _deduplicate_by_transaction(df, F.max(arrival_sort_struct(df)))


def _with_transaction_key(df: DataFrame) -> DataFrame:
    """Add the composite key as a `transaction` struct, so joins on it are null-safe."""
    return df.withColumn("transaction", F.struct(*ACCOUNT_FIRST_KEY))


def arrived_later(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the changes that are new transactions or arrived after their transaction's stored row."""
    arrival = F.struct(*ARRIVAL_ORDER)
    stored_arrivals = _with_transaction_key(stored).select(
        "transaction", arrival.alias("stored_arrival")
    )
    joined = _with_transaction_key(changes).join(stored_arrivals, "transaction", "left")
    return joined.where(
        F.coalesce(arrival > F.col("stored_arrival"), F.lit(True))
    ).select(*changes.columns)


def split_into_batches(feed: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split a feed into batches covering equal intervals of arrival time, earliest first."""
    received_micros = F.unix_micros("received_at")
    min_ts, max_ts = feed.agg(F.min(received_micros), F.max(received_micros)).first()
    if min_ts is None:
        return []
    interval = (max_ts - min_ts) // num_batches + 1
    return [
        feed.where(received_micros.between(start, start + interval - 1))
        for start in range(min_ts, max_ts + 1, interval)
    ]


def build_initial_versions(silver: DataFrame) -> DataFrame:
    """Convert each row of a newly built silver table into version 1 of its transaction."""
    null_ts = F.lit(None).cast("timestamp")
    initial_values = {
        "version": F.lit(1),
        "change": F.lit("LOADED"),
        "valid_from": null_ts,
        "valid_to": null_ts,
    }
    return silver.withColumns(initial_values).select(*VERSION_COLUMNS)


def _number_versions_with(
    running_agg: Callable[..., DataFrame], df: DataFrame
) -> DataFrame:
    """Number the current versions and subsequent deliveries, dropping consecutive duplicates."""
    order_by = ["valid_from", "delivery_id"]
    details = F.struct(*DETAIL_COLUMNS)
    # Emulate lag() without sorting all deliveries of a transaction in a single task: each row gets a copy
    # (`is_echo`) that sorts right after it, so the latest copy before a row is that row's predecessor.
    lag_value = F.when(F.col("is_echo"), F.struct(*order_by, details.alias("details")))
    df = df.withColumn("is_echo", F.explode(F.lit([False, True])))
    df = running_agg(
        df, ["transaction"], [*order_by, "is_echo"], before=running_max(lag_value)
    )
    changed = df.where(~F.col("is_echo") & ~details.eqNullSafe(F.col("before.details")))
    numbered = running_agg(
        changed,
        ["transaction"],
        order_by,
        number=running_sum(F.coalesce("version", F.lit(1))),
    )
    change_type = F.coalesce(
        "change", F.when(F.col("number") == 1, "INSERTED").otherwise("CORRECTED")
    )
    return numbered.withColumns(
        {"version": F.col("number").cast("int"), "change": change_type}
    )


def _number_versions(current: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Assign version numbers, using the more expensive blockwise aggregation only for hot keys."""
    regular_df, hot_df = split_hot_keys(
        current.unionByName(deliveries, allowMissingColumns=True), ACCOUNT_FIRST_KEY
    )
    versions = _number_versions_with(with_plain_running, regular_df)
    return (
        versions
        if hot_df is None
        else versions.unionByName(_number_versions_with(with_running, hot_df))
    )


def compute_version_changes(history: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the SCD Type 2 versions to insert or close in `history` for a batch of cleaned, timestamped deliveries.

    Numbering starts from the version that was current before a transaction's first delivery in the
    batch, so version numbers are stable on replay, however much of this or later batches is already stored.
    """
    sort_key = F.struct("valid_from", "delivery_id")
    version_key = ["transaction", "version"]
    deliveries = _with_transaction_key(
        incoming.withColumnRenamed("received_at", "valid_from")
    )
    first_arrivals = deliveries.groupBy("transaction").agg(
        F.min(sort_key).alias("start")
    )
    stored = materialize(
        skew_join(_with_transaction_key(history), first_arrivals, ["transaction"])
    )
    current = (
        stored.where(sort_key < F.col("start"))
        .groupBy("transaction")
        .agg(F.max_by(F.struct(*VERSION_COLUMNS), "version").alias("latest"))
        .select("transaction", "latest.*")
    )
    versions = materialize(
        _number_versions(current, deliveries)
        .select("transaction", *VERSION_COLUMNS)
        .drop("valid_to")
    )
    successors = versions.where(F.col("version") > 1)
    end_times = successors.select(
        "transaction", F.col("version") - 1, "valid_from"
    ).toDF(*version_key, "valid_to")
    existing = stored.select(
        *version_key, F.struct("valid_to", "ingested_at").alias("known")
    )
    return (
        versions.join(end_times, version_key, "left")
        .join(existing, version_key, "left")
        .where(
            F.col("known").isNull()
            | (F.col("known.valid_to").isNull() & F.col("valid_to").isNotNull())
        )
        .withColumn("ingested_at", F.coalesce("known.ingested_at", "ingested_at"))
        .select(*VERSION_COLUMNS)
    )
