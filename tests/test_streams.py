"""Streaming tests that run one micro-batch at a time, restarting from the checkpoint for each batch."""

from datetime import timedelta
from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pytest

from ledgersift.plans import streams, streams_sql
from ledgersift.sources.inputs import SCHEMAS
from ledgersift.sources.layout import BRONZE, GOLD, REPORTS, SILVER
from ledgersift.sources.warehouse import Warehouse
from ledgersift.streaming import assistant, calls, ledger, sinks
from ledgersift.streaming.clock import build_end_of_input_record
from tests.awkward import START
from tests.compare import assert_matches_sql, assert_rows, create_dataframe
from tests.sample import LEDGER_CSV

OUTPUT_TABLE = "output"


def _timestamp_at(seconds: float):
    return START + timedelta(seconds=seconds)


class StreamHarness:
    """Append batches to a source directory and run the streaming query to completion after each one."""

    def __init__(self, warehouse, source_table, start):
        self._spark = warehouse.spark
        self._schema = SCHEMAS[source_table]
        self._start = start
        self._inbox = warehouse.path("inbox")

    def deliver(self, *rows: tuple, then_close: str | None = None) -> None:
        batch_df = create_dataframe(self._spark, rows, self._schema)
        if then_close:
            batch_df = batch_df.union(build_end_of_input_record(batch_df, then_close))
        batch_df.write.mode("append").parquet(self._inbox)
        self.catch_up()

    def catch_up(self) -> None:
        self._start(
            self._spark.readStream.schema(self._schema).parquet(self._inbox)
        ).awaitTermination()


def _create_append_harness(warehouse, source_table, transform) -> StreamHarness:
    return StreamHarness(
        warehouse,
        source_table,
        lambda stream_df: sinks.append_to_table(
            transform(stream_df), warehouse, OUTPUT_TABLE
        ),
    )


def _delete_last_commit(warehouse, table) -> int:
    """Delete the last commit to simulate a crash between writing and committing a batch, and return its batch ID."""
    commits_dir = Path(urlparse(warehouse.path(f"{table}_checkpoint")).path, "commits")
    last_commit = max(commits_dir.glob("[0-9]*"))
    for path in commits_dir.glob(f"*{last_commit.name}*"):
        path.unlink()
    return int(last_commit.name)


def _make_delivery(delivery_id, new_balance, amount=10.0, step=1, seconds=None):
    received_at = _timestamp_at(delivery_id if seconds is None else seconds)
    return (
        delivery_id,
        received_at,
        step,
        "TRANSFER",
        amount,
        "C1001",
        100.0,
        new_balance,
        "C1002",
        None,
        None,
        0,
        0,
    )


@pytest.fixture(autouse=True)
def few_state_stores(configure):
    configure({"spark.sql.shuffle.partitions": "1"})


def test_silver_stream_keeps_first_delivery_on_batch_replay(warehouse):
    harness = StreamHarness(
        warehouse,
        "ledger_feed",
        lambda stream_df: ledger.start_silver_stream(stream_df, warehouse),
    )
    harness.deliver(_make_delivery(2, 1.0), _make_delivery(1, 90.0))
    harness.deliver(_make_delivery(3, 2.0), _make_delivery(4, 0.0, amount=20.0))
    _delete_last_commit(warehouse, SILVER)
    harness.catch_up()
    assert_rows(
        warehouse.table(SILVER).select("delivery_id", "new_balance_orig"),
        [(1, 90.0), (4, 0.0)],
    )


def test_gold_stream_is_idempotent_on_batch_replay(warehouse):
    harness = StreamHarness(
        warehouse,
        "ledger_feed",
        lambda stream_df: ledger.start_gold_stream(stream_df, warehouse),
    )
    harness.deliver(_make_delivery(1, 90.0))
    assert warehouse.table(GOLD).first().severity == "NONE"
    harness.deliver(_make_delivery(2, 2.0), _make_delivery(3, 0.0, amount=20.0))
    _delete_last_commit(warehouse, GOLD)
    harness.catch_up()
    profile_df = warehouse.table(GOLD).select(
        "total_transactions", "total_discrepancy_amount", "severe_since"
    )
    assert_rows(profile_df, [(2, 80.0, _timestamp_at(3))])


def test_requests_are_answered_exactly_once_despite_duplicates_and_replay(
    spark, sample_warehouse
):
    terms_df = create_dataframe(spark, [], SCHEMAS["redaction_terms"])
    harness = StreamHarness(
        sample_warehouse,
        "text_requests",
        lambda stream_df: assistant.start_answer_stream(
            stream_df, sample_warehouse, OUTPUT_TABLE, terms_df
        ),
    )
    # The requests are synthetic test data.
    harness.deliver((1, "Audit C99999.", 1, _timestamp_at(0)))
    harness.deliver(
        (1, "Audit C99999.", 1, _timestamp_at(0)),
        (2, "Hello.", 1, _timestamp_at(1)),
        (2, "Hello.", 1, _timestamp_at(1)),
    )
    _delete_last_commit(sample_warehouse, OUTPUT_TABLE)
    harness.catch_up()
    assert_rows(
        sample_warehouse.table(OUTPUT_TABLE).select("request_id", "status"),
        [(1, "OK"), (2, "NO_ACCOUNT")],
    )


def test_answer_stream_does_not_read_silver_or_gold(spark, sample_warehouse):
    assistant.store_reports(sample_warehouse)
    source_path = sample_warehouse.path("more_requests")
    terms_df = create_dataframe(spark, [], SCHEMAS["redaction_terms"])
    # The request is synthetic test data.
    create_dataframe(
        spark, [(1, "Audit C99999.", 1, _timestamp_at(0))], SCHEMAS["text_requests"]
    ).write.parquet(source_path)
    requests_df = spark.readStream.schema(SCHEMAS["text_requests"]).parquet(source_path)
    with mock.patch.object(
        Warehouse, "table", autospec=True, side_effect=Warehouse.table
    ) as table_spy:
        assistant.start_answer_stream(
            requests_df, sample_warehouse, "more_answers", terms_df
        ).awaitTermination()
    assert {call.args[1] for call in table_spy.call_args_list} == {REPORTS}
    assert sample_warehouse.table("more_answers").first().status == "OK"


def test_bronze_stream_ingests_only_new_files_after_restart(spark, warehouse, tmp_path):
    (tmp_path / "monday.csv").write_text(LEDGER_CSV)
    ledger.start_bronze_stream(str(tmp_path), warehouse).awaitTermination()
    (tmp_path / "tuesday.csv").write_text(LEDGER_CSV)
    reopened_warehouse, reader_warehouse = (
        Warehouse.open(spark, warehouse.namespace + suffix, warehouse.location)
        for suffix in "12"
    )
    ledger.start_bronze_stream(str(tmp_path), reopened_warehouse).awaitTermination()
    assert reader_warehouse.table(BRONZE).count() == 26


@pytest.mark.parametrize(
    ("name", "waves"), [("guard_call_stream", 1), ("call_health_stream", 8)]
)
def test_results_are_independent_of_batch_boundaries(spark, awkward_data, name, waves):
    result_df = getattr(streams, name)(spark, awkward_data, waves)
    assert_matches_sql(result_df, awkward_data, getattr(streams_sql, name.upper()))


def test_guard_stream_buffers_calls_until_watermark_and_evicts_idle_scopes(warehouse):
    def make_call(call_id, scope, event_seconds, logged_seconds, fails=False):
        return (
            call_id,
            scope,
            "C1001",
            _timestamp_at(event_seconds),
            fails,
            None,
            _timestamp_at(logged_seconds),
        )

    def read_statuses():
        return warehouse.table(OUTPUT_TABLE).select("call_id", "status")

    harness = StreamHarness(
        warehouse,
        "call_log",
        lambda stream_df: calls.start_guard_stream(stream_df, warehouse, OUTPUT_TABLE),
    )
    harness.deliver(
        make_call(1, 1, 0, 0, True), make_call(2, 1, 100, 100), make_call(3, 2, 0, 0)
    )
    assert_rows(read_statuses(), [(1, "DATABASE_ERROR"), (3, "OK")])
    harness.deliver(
        make_call(4, 1, 80, 100, True),
        make_call(5, 1, 79, 100),
        make_call(2, 1, 100, 100),
        then_close="logged_at",
    )
    last_batch_id = _delete_last_commit(warehouse, OUTPUT_TABLE)
    harness.catch_up()
    assert_rows(
        read_statuses(),
        [(1, "DATABASE_ERROR"), (3, "OK"), (4, "DATABASE_ERROR"), (2, "CIRCUIT_OPEN")],
    )
    assert_rows(
        warehouse.table(
            calls.guard_state_table_name(OUTPUT_TABLE, last_batch_id)
        ).select("lane"),
        [(1,)],
    )


def test_windows_close_on_arrival_time_despite_far_future_step(warehouse):
    harness = _create_append_harness(
        warehouse,
        "ledger_feed",
        lambda stream_df: ledger.velocity_alerts(stream_df, min_transactions=2),
    )
    harness.deliver(_make_delivery(1, 0.0), _make_delivery(2, 0.0, step=2**31 - 1))
    harness.deliver(
        _make_delivery(3, 0.0, amount=5.0),
        _make_delivery(4, 0.0, amount=-1.0, seconds=38 * 3600),
    )
    assert_rows(
        warehouse.table(OUTPUT_TABLE),
        [("C1001", start, 2, 15.0) for start in (-17, -11)],
    )


def test_pending_tool_call_survives_restart(warehouse):
    def make_tool_call(turn, call_id):
        return (
            1,
            turn,
            "assistant",
            "",
            None,
            [{"id": call_id, "name": "lookup"}],
            None,
            _timestamp_at(59),
        )

    def make_tool_result(turn, call_id, seconds):
        return 1, turn, "tool", "[]", None, None, call_id, _timestamp_at(seconds)

    # The conversation is synthetic test data.
    harness = _create_append_harness(
        warehouse, "agent_messages", assistant.unanswered_calls
    )
    harness.deliver(make_tool_call(1, "prompt"), make_tool_call(2, "slow"))
    harness.deliver(
        make_tool_result(3, "prompt", 119), make_tool_result(4, "slow", 122)
    )
    assert_rows(
        warehouse.table(OUTPUT_TABLE), [(1, 2, 1, "slow", "lookup", _timestamp_at(59))]
    )
