"""Streaming jobs that answer audit requests and detect tool call timeouts in conversations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgersift.functions.clock import MICROS_PER_SECOND
from ledgersift.operators.conversations import tool_calls
from ledgersift.operators.findings import (
    answer_from_reports,
    audit_reports,
    screened_accounts,
)
from ledgersift.sources.layout import GOLD, REPORTS, SILVER
from ledgersift.sources.upserts import prefilter_by_values
from ledgersift.sources.warehouse import Warehouse, range_partition_and_sort
from ledgersift.streaming import sinks
from ledgersift.streaming.clock import (
    deduplicate_first_seen,
    is_end_of_input,
    with_arrival_watermark,
)


def start_answer_stream(
    requests_df: DataFrame,
    warehouse: Warehouse,
    table: str,
    terms_df: DataFrame,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Answer each request once from the reports written by `store_reports`, and append the redacted answer.

    Micro-batches read only those reports, which are built first if missing. Duplicates can arrive
    arbitrarily late, so the state store retains every request indefinitely.
    """
    if not warehouse.exists(REPORTS):
        store_reports(warehouse)

    def answer_batch(batch_df: DataFrame, batch_id: int) -> None:
        screened_df = screened_accounts(batch_df)
        reports_df = prefilter_by_values(
            warehouse.table(REPORTS),
            screened_df.dropna(subset="account_id"),
            "account_id",
        )
        sinks.append_batch(
            warehouse,
            table,
            answer_from_reports(screened_df, reports_df, terms_df),
            batch_id,
        )

    deduplicated_df = deduplicate_first_seen(
        requests_df.where(~is_end_of_input("requested_at")),
        ["request_id"],
        F.struct("requested_at", "text"),
    )
    return sinks.for_each_batch(
        deduplicated_df, "update", answer_batch, warehouse, table, trigger_interval
    )


def store_reports(warehouse: Warehouse) -> DataFrame:
    """Write each account's audit report from silver and gold. Rerun after a refresh to update running streams."""
    reports_df = audit_reports(warehouse.table(GOLD), warehouse.table(SILVER))
    return warehouse.replace(
        REPORTS, range_partition_and_sort(reports_df, "account_id")
    )


def unanswered_calls(messages: DataFrame, timeout_seconds: int = 60) -> DataFrame:
    """Return tool calls with no result within the timeout, emitted about two timeout intervals after the call.

    A join would be many-to-many when a call ID is reused, so this aggregates over tumbling windows
    one timeout long. A call is answered if and only if the last result in its window is at or after
    the call, or the first result in the next window is within the timeout. Two timestamps per window
    are therefore enough to evaluate all of its calls.
    """
    group_keys = ["conv_id", "tool_call_id"]
    call_struct = F.struct("turn", "call_no", "tool_name", "called_at")
    calls_df = tool_calls(messages).select(
        *group_keys, F.col("called_at").alias("at"), call_struct.alias("call")
    )

    # A result answers calls made in [sent_at - timeout, sent_at]. Assign each endpoint to its own window.
    sent_micros = F.unix_micros("sent_at")
    interval_bounds = F.array(
        sent_micros - timeout_seconds * MICROS_PER_SECOND, sent_micros
    )
    results_df = (
        messages.where((F.col("role") == "tool") & F.col("tool_call_id").isNotNull())
        .select(*group_keys, F.posexplode(interval_bounds).alias("end", "micros"))
        .withColumn("at", F.timestamp_micros("micros"))
    )
    called_micros = F.unix_micros("called_at")
    is_answered = (called_micros >= F.col("answered_from")) | (
        called_micros <= F.col("answered_until")
    )
    return (
        with_arrival_watermark(
            calls_df.unionByName(results_df, allowMissingColumns=True),
            "at",
            messages,
            "sent_at",
            timeout_seconds,
        )
        .groupBy(F.window("at", f"{timeout_seconds} seconds"), *group_keys)
        .agg(
            F.collect_set("call").alias("calls"),
            F.min(F.when(F.col("end") == 0, F.col("micros"))).alias("answered_from"),
            F.max(F.when(F.col("end") == 1, F.col("micros"))).alias("answered_until"),
        )
        .select("*", F.inline("calls"))
        .where(~F.coalesce(is_answered, F.lit(False)))
        .select("conv_id", "turn", "call_no", "tool_call_id", "tool_name", "called_at")
    )
