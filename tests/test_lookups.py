import json

import pytest

from ledgersift.operators import lookups
from ledgersift.plans import guards, guards_sql, lookups_sql
from ledgersift.plans import lookups as lookup_jobs
from ledgersift.sources.layout import GOLD, SILVER
from tests.compare import get_final_plan, collect_rows, fetch_sql_rows


def _with_parsed_payload(rows: list[tuple]) -> list[tuple]:
    return sorted(
        (*row[:-1], json.loads(row[-1], object_pairs_hook=list)) for row in rows
    )


# The SQL injection attempt is synthetic test data.
@pytest.mark.parametrize(
    "account", ["C20002", "c99999", " C99999", "C9999%", "x' OR '1'='1", None]
)
def test_account_lookup_requires_exact_match(sample_warehouse, account):
    assert lookups.get_profile(sample_warehouse.table(GOLD), account).isEmpty()
    assert lookups.get_recent_transactions(
        sample_warehouse.table(SILVER), account
    ).isEmpty()


@pytest.mark.parametrize(
    ("limit", "count"), [(None, 5), (1, 1), ("-3", 3), (500, 5), (0, 0)]
)
def test_recent_transactions_are_ordered_latest_first(sample_warehouse, limit, count):
    recent_df = lookups.get_recent_transactions(
        sample_warehouse.table(SILVER), "C99999", limit
    )
    expected = [
        (1, 4, "DEBIT"),
        (2, 4, "PAYMENT"),
        (3, 3, "CASH_OUT"),
        (4, 2, "TRANSFER"),
        (5, 1, "PAYMENT"),
    ]
    assert (
        collect_rows(recent_df.select("recency_rank", "step", "tx_type"))
        == expected[:count]
    )


def test_single_lookup_pushes_down_filter_and_avoids_full_sort(sample_warehouse):
    plan = get_final_plan(
        lookups.get_recent_transactions(sample_warehouse.table(SILVER), "C99999")
    )
    assert "EqualTo(originator_id,C99999)" in plan and "TakeOrderedAndProject" in plan
    assert "Exchange" not in plan and "old_balance" not in plan


def test_lookup_payloads_match_reference_sql(spark, awkward_data, awkward_warehouse):
    answers = collect_rows(
        lookup_jobs.answer_lookups(spark, awkward_data, awkward_warehouse)
    )
    assert {row[1] for row in answers} == {
        "OK",
        "NOT_FOUND",
        "INVALID_INPUT",
        "UNKNOWN_TOOL",
    }
    assert _with_parsed_payload(answers) == _with_parsed_payload(
        fetch_sql_rows(awkward_data, lookups_sql.LOOKUP_PAYLOADS)
    )


def test_only_admitted_calls_return_ledger_data(spark, awkward_data, awkward_warehouse):
    answers = collect_rows(
        guards.guarded_payloads(spark, awkward_data, awkward_warehouse)
    )
    expected = fetch_sql_rows(awkward_data, guards_sql.GUARDED_LOOKUPS)
    assert sorted(row[:3] for row in answers) == sorted(row[:3] for row in expected)
    messages = set()
    for _, status, record_count, payload in answers:
        records = json.loads(payload)
        assert [record.get("status", "OK") for record in records] == [status] * max(
            record_count, 1
        )
        messages.add(records[0].get("message"))
    assert {
        lookups.CIRCUIT_OPEN,
        lookups.RATE_LIMITED % "unknown",
        lookups.DATABASE_ERROR,
    } <= messages


def test_records_json_preserves_order_and_null_fields(spark, awkward_data):
    payloads = collect_rows(lookup_jobs.records_json(spark, awkward_data))
    assert _with_parsed_payload(payloads) == _with_parsed_payload(
        fetch_sql_rows(awkward_data, lookups_sql.RECORD_PAYLOADS)
    )
