"""Streaming guard and health metrics over an out-of-order log of lookup calls."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgersift.functions.clock import MICROS_PER_SECOND, micros_between, millis_between
from ledgersift.operators.guard_rules import DEFAULT_POLICY, GuardPolicy
from ledgersift.operators.guards import CALL_COLUMNS, quota_key, label_next_calls
from ledgersift.sources.warehouse import Warehouse
from ledgersift.streaming import sinks
from ledgersift.streaming.clock import deduplicate_on_watermark, with_arrival_watermark


def deduplicate_on_time_calls(log: DataFrame, max_late_seconds: float) -> DataFrame:
    """Drop late calls and deduplicate the rest, emitting each once the watermark passes it."""
    is_on_time = (
        micros_between("ts", "logged_at") <= max_late_seconds * MICROS_PER_SECOND
    )
    on_time_df = log.where(is_on_time).select(*CALL_COLUMNS, "logged_at")
    return deduplicate_on_watermark(
        with_arrival_watermark(on_time_df, "ts", log, "logged_at", max_late_seconds)
    )


def guard_state_table_name(table: str, batch_id: int) -> str:
    """Return a batch's guard state table name. Two tables alternate so a retry's input state stays intact."""
    return f"{table}_guards_{batch_id % 2}"


def start_guard_stream(
    log: DataFrame,
    warehouse: Warehouse,
    table: str,
    policy: GuardPolicy = DEFAULT_POLICY,
    max_late_seconds: float = 20,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that appends the final status of every on-time call.

    Calls are buffered in Spark's state store, partitioned by call, until the watermark passes them.
    Keying state by scope would skew a hot scope's whole batch onto one task, so each micro-batch is
    labelled in slices like a static log, starting from the previous batch's quotas and error counts.
    """

    def label_batch(batch_df: DataFrame, batch_id: int) -> None:
        state_df = (
            warehouse.table(guard_state_table_name(table, batch_id - 1))
            if batch_id
            else None
        )
        labels_df, state_df = label_next_calls(batch_df, state_df, policy)
        sinks.append_batch(
            warehouse,
            table,
            labels_df.select("call_id", "scope_id", "status"),
            batch_id,
        )
        warehouse.replace(guard_state_table_name(table, batch_id), state_df)

    return sinks.for_each_batch(
        deduplicate_on_time_calls(log, max_late_seconds),
        "append",
        label_batch,
        warehouse,
        table,
        trigger_interval,
    )


def call_health(
    log: DataFrame, window: str = "5 minutes", max_late_seconds: float = 600
) -> DataFrame:
    """Compute traffic, error rate and logging delay per scope and window, emitted as each window closes.

    Streaming does not support exact distinct counts, so calls are pre-aggregated per account.
    """
    per_account_df = (
        deduplicate_on_time_calls(log, max_late_seconds)
        .groupBy(
            F.window("ts", window),
            "scope_id",
            quota_key(F.col("account_id")).alias("account"),
        )
        .agg(
            F.count("*").alias("calls"),
            F.count_if("is_error").alias("errors"),
            F.max(millis_between("ts", "logged_at")).alias("max_delay_ms"),
        )
    )
    measures = {
        "calls": F.sum("calls"),
        "errors": F.sum("errors"),
        "error_rate": F.sum("errors") / F.sum("calls"),
        "accounts": F.count("*"),
        "max_delay_ms": F.max("max_delay_ms"),
    }
    health_df = per_account_df.groupBy("window", "scope_id").agg(
        *(value.alias(name) for name, value in measures.items())
    )
    return health_df.select(
        "scope_id", F.col("window.start").alias("window_start"), *measures
    )
