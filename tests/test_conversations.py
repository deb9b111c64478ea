"""Test conversation checks against hand-computed results. All chat turns are synthetic."""

from datetime import timedelta

from ledgersift.operators import conversations
from ledgersift.sources.inputs import SCHEMAS
from tests.awkward import PROFILE, START, TRANSACTIONS
from tests.compare import assert_rows, create_dataframe

SEVERE_PROFILE = '[{"account_id": "C12345", "total_discrepancy_amount": 1500.0}]'


def _tool_call_turn(tool: str) -> tuple:
    return (
        "assistant",
        "",
        [{"id": tool, "name": tool, "args": '{"account_id": "C12345"}'}],
    )


def _create_messages_df(spark, *dialogues: list[tuple]):
    """Build a messages DataFrame from `(role, text, tool calls, tool call ID)` turns, one second apart."""
    rows = [
        (
            conv_id,
            turn,
            role,
            text,
            None,
            *[*tool_fields, None, None][:2],
            START + timedelta(seconds=turn),
        )
        for conv_id, turns in enumerate(dialogues)
        for turn, (role, text, *tool_fields) in enumerate(turns)
    ]
    return create_dataframe(spark, rows, SCHEMAS["agent_messages"])


def test_routes_to_auditor_until_request_is_answered(spark):
    request = ("user", "Look into C12345.")
    finding = ("assistant", "Nothing stands out.")
    messages_df = _create_messages_df(
        spark,
        [request],
        [request, finding, ("user", "Thanks.")],
        [request, _tool_call_turn(PROFILE), ("tool", SEVERE_PROFILE)],
        [request, finding, ("user", "And M55555, or C66666?")],
        [("user", "Hello.")],
    )
    assert_rows(
        conversations.route_conversations(messages_df).select(
            "conv_id", "next_node", "active_account_id"
        ),
        [
            (0, "auditor_worker", "C12345"),
            (1, "FINISH", "C12345"),
            (2, "auditor_worker", "C12345"),
            (3, "auditor_worker", "M55555"),
            (4, "FINISH", None),
        ],
    )


def test_distinguishes_compliant_from_noncompliant_audits(spark):
    request = ("user", "Look into C12345.")
    result = ("tool", SEVERE_PROFILE, None, PROFILE)
    messages_df = _create_messages_df(
        spark,
        [
            request,
            _tool_call_turn(PROFILE),
            result,
            _tool_call_turn(TRANSACTIONS),
            ("assistant", "C12345 is SEVERE: 1,500.00 is missing."),
        ],
        [
            request,
            _tool_call_turn(TRANSACTIONS),
            _tool_call_turn(PROFILE),
            result,
            ("assistant", "Fine. It paid C77777 about 20.50."),
        ],
    )
    call_order_df = conversations.profile_first_outcomes(messages_df).select(
        "conv_id", "outcome"
    )
    assert_rows(call_order_df, [(0, "PROFILE_FIRST"), (1, "PROFILE_LATER")])
    findings_df = conversations.severe_result_outcomes(messages_df).select(
        "conv_id", "outcome"
    )
    assert_rows(findings_df, [(0, "REPORTED"), (1, "MISSED")])
    results_df = (
        conversations.call_results(messages_df)
        .where("conv_id = 0")
        .select("status", "latency_ms")
    )
    assert_rows(results_df, [("OK", 1000), ("NO_RESULT", None)])
    assert_rows(
        conversations.ungrounded_accounts(messages_df), [(1, 4, "C77777", None, 1)]
    )
    assert_rows(conversations.ungrounded_amounts(messages_df), [(1, 4, 20.5, None, 1)])


def test_grounding_ignores_number_format_and_flags_ungrounded_integer_amounts(spark):
    messages_df = _create_messages_df(
        spark,
        [
            ("tool", '[{"amount": 1.23456785E7}]'),
            ("assistant", "It moved 12,345,678.50."),
        ],
        [
            ("tool", '[{"amount": 499.99999999999994}]'),
            ("assistant", "It is short by 500.00."),
        ],
        [
            ("user", "Anything above 5000?"),
            ("assistant", "Nothing is above 5,000.00 or € 5000."),
        ],
        [
            ("user", "And C12345?"),
            (
                "assistant",
                "In 3 of its 1200 transfers it sent $9,000,000, 7,500 and $40.",
            ),
        ],
    )
    ungrounded_df = conversations.ungrounded_amounts(messages_df).select(
        "conv_id", "amount"
    )
    assert_rows(ungrounded_df, [(3, 9_000_000.0), (3, 7_500.0), (3, 40.0)])


def test_json_validation_accepts_duplicate_keys_and_rejects_forged_sentinel(spark):
    call = (
        "assistant",
        "",
        [
            {
                "id": "a",
                "name": TRANSACTIONS,
                "args": '{"account_id": "C12345", "x": 1, "x": 2}',
            }
        ],
    )
    duplicate_key_json = '[{"total_discrepancy_amount": 5.0, "note": 1, "note": 2}]'
    forged_json = '[{"total_discrepancy_amount":5.0}],"end of document"] junk'
    messages_df = _create_messages_df(
        spark,
        [call, ("tool", duplicate_key_json, None, "a")],
        [call, ("tool", forged_json, None, "a")],
    )
    results_df = conversations.call_results(messages_df).select(
        "conv_id", "account_id", "status", "record_count"
    )
    assert_rows(results_df, [(0, "C12345", "OK", 1), (1, "C12345", "MALFORMED", 0)])
    assert_rows(
        conversations.severe_result_outcomes(messages_df),
        [(0, 1, None, 5.0, None, "NO_FINDING")],
    )
