"""Backfills for the streaming jobs. Each replays its full input log and returns the output table.

To run a job on a live source, start it from `ledgersift.streaming` with that source and a trigger interval.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgersift.operators.profiles import PROFILE_COLUMNS
from ledgersift.plans.layers import build_tables
from ledgersift.sources.inputs import read_input
from ledgersift.sources.layout import BRONZE, GOLD, SILVER
from ledgersift.sources.warehouse import Warehouse
from ledgersift.streaming import assistant, calls, ledger
from ledgersift.streaming.replay import MIN_BATCHES, replay_files, replay_log
from ledgersift.streaming.sinks import BATCH_ID, append_to_table


def _run_append_stream(
    log_df: DataFrame,
    arrival_col: str,
    job: Callable[[DataFrame], DataFrame],
    table: str,
    waves: int,
) -> DataFrame:
    warehouse = Warehouse.scratch(log_df.sparkSession)
    replay_log(
        log_df,
        arrival_col,
        lambda stream_df: append_to_table(job(stream_df), warehouse, table),
        waves,
    )
    return warehouse.table(table)


def bronze_file_stream(
    spark: SparkSession, data_dir: str, waves: int = MIN_BATCHES
) -> DataFrame:
    """Ingest each ledger CSV file into bronze exactly once as it lands."""
    warehouse = Warehouse.scratch(spark)
    lines_df = read_input(spark, data_dir, "ledger_lines")
    replay_files(
        lines_df,
        lambda landing_dir: ledger.start_bronze_stream(landing_dir, warehouse),
        waves,
    )
    return warehouse.table(BRONZE)


def silver_stream(
    spark: SparkSession, data_dir: str, waves: int = MIN_BATCHES
) -> DataFrame:
    """Clean and deduplicate the ledger feed, appending each transaction to silver once."""
    warehouse = Warehouse.scratch(spark)
    feed_df = read_input(spark, data_dir, "ledger_feed")
    replay_log(
        feed_df,
        "received_at",
        lambda stream_df: ledger.start_silver_stream(stream_df, warehouse),
        waves,
    )
    return warehouse.table(SILVER).drop(BATCH_ID)


def gold_stream(
    spark: SparkSession, data_dir: str, waves: int = MIN_BATCHES
) -> DataFrame:
    """Update risk profiles from the ledger feed and record when each first became severe."""
    warehouse = Warehouse.scratch(spark)
    feed_df = read_input(spark, data_dir, "ledger_feed")
    replay_log(
        feed_df,
        "received_at",
        lambda stream_df: ledger.start_gold_stream(stream_df, warehouse),
        waves,
    )
    return warehouse.table(GOLD).select(*PROFILE_COLUMNS, "severity", "severe_since")


def velocity_alert_stream(
    spark: SparkSession, data_dir: str, waves: int = MIN_BATCHES
) -> DataFrame:
    """Alert on accounts with many transfers and withdrawals in a 24-hour sliding window."""
    feed_df = read_input(spark, data_dir, "ledger_feed")
    return _run_append_stream(
        feed_df, "received_at", ledger.velocity_alerts, "velocity_alerts", waves
    )


def guard_call_stream(
    spark: SparkSession, data_dir: str, waves: int = MIN_BATCHES
) -> DataFrame:
    """Label an out-of-order stream of lookup calls with their circuit breaker and rate limit status."""
    warehouse = Warehouse.scratch(spark)
    log_df = read_input(spark, data_dir, "call_log")
    replay_log(
        log_df,
        "logged_at",
        lambda stream_df: calls.start_guard_stream(stream_df, warehouse, "call_labels"),
        waves,
    )
    return warehouse.table("call_labels").drop(BATCH_ID)


def call_health_stream(
    spark: SparkSession, data_dir: str, waves: int = MIN_BATCHES
) -> DataFrame:
    """Monitor lookup traffic, error rate and logging delay per process in five-minute windows."""
    return _run_append_stream(
        read_input(spark, data_dir, "call_log"),
        "logged_at",
        calls.call_health,
        "call_health",
        waves,
    )


def tool_timeout_stream(
    spark: SparkSession, data_dir: str, waves: int = MIN_BATCHES
) -> DataFrame:
    """Alert on every tool call that gets no result within a minute."""
    messages_df = read_input(spark, data_dir, "agent_messages")
    return _run_append_stream(
        messages_df, "sent_at", assistant.unanswered_calls, "tool_timeouts", waves
    )


def audit_request_stream(
    spark: SparkSession, data_dir: str, waves: int = MIN_BATCHES
) -> DataFrame:
    """Answer each incoming free-text request exactly once from the stored ledger tables."""
    warehouse = build_tables(spark, data_dir)
    table = "live_answers"
    requests_df = read_input(spark, data_dir, "text_requests")
    terms_df = read_input(spark, data_dir, "redaction_terms")
    replay_log(
        requests_df,
        "requested_at",
        lambda stream_df: assistant.start_answer_stream(
            stream_df, warehouse, table, terms_df
        ),
        waves,
    )
    return warehouse.table(table).drop(BATCH_ID)
