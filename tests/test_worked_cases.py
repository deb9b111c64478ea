"""Job tests on small edge-case datasets with hand-calculated expected results. All text data is synthetic."""

from datetime import date, timedelta

import pytest

from ledgersift.operators.quality import (
    ReconciliationError,
    check_layers,
    compute_control_totals,
)
from ledgersift.plans import (
    audits,
    detection,
    estimates,
    layers,
    lookups,
    monitoring,
    networks,
    oversight,
    quality,
    reporting,
)
from ledgersift.sources.inputs import SCHEMAS, read_input
from ledgersift.sources.layout import GOLD, SILVER
from tests.awkward import START
from tests.compare import assert_rows, create_dataframe, collect_rows

A, B, C, SHOP = "C1001", "C1002", "C1003", "M2001"


def _timestamp_at(seconds: float):
    return START + timedelta(seconds=seconds)


def _make_transaction(
    step,
    amount,
    sender=A,
    receiver=B,
    kind="TRANSFER",
    own=(None, None),
    other=(None, None),
    **labels,
):
    return (
        step,
        kind,
        float(amount),
        sender,
        *own,
        receiver,
        *other,
        labels.get("fraud", 0),
        labels.get("flag"),
    )


@pytest.fixture
def tables(spark, tmp_path):
    """Return a helper that writes input tables as Parquet and returns the job arguments (session, input path)."""

    def write_inputs(ledger_raw=(), **other_tables):
        for name, rows in {"ledger_raw": ledger_raw, **other_tables}.items():
            create_dataframe(spark, rows, SCHEMAS[name]).coalesce(1).write.parquet(
                str(tmp_path / f"{name}.parquet")
            )
        return spark, str(tmp_path)

    return write_inputs


def test_profile_history_and_as_of_lookup_boundaries(tables):
    ledger = [
        _make_transaction(24, 1.005),
        _make_transaction(25, 2, own=(5.0, 3.0), flag=1),
        _make_transaction(None, 4, own=(9.0, 4.0)),
    ]
    requests = [
        (1, A, None, None, 23),
        (2, A, None, None, 24),
        (3, A, None, None, 25),
        (4, B, None, None, 25),
    ]
    inputs = tables(ledger, lookup_requests=requests)
    expected_history = [
        (A, 1, 2, 1, 1.01, 1.01, 1, None, None),
        (A, 2, None, 2, 3.01, 1.51, 2, 0.0, 1),
    ]
    assert_rows(reporting.profile_history(*inputs), expected_history)
    assert_rows(
        lookups.profile_as_of_request(*inputs),
        [
            (1, 0, 0.0, None, "NOT_FOUND", "SEVERE"),
            (2, 1, 1.01, None, "UNKNOWN", "SEVERE"),
            (3, 2, 3.01, 0.0, "NONE", "SEVERE"),
            (4, 0, 0.0, None, "NOT_FOUND", "NOT_FOUND"),
        ],
    )


def test_discrepancy_evidence_limits_include_ranks_10_and_50(tables):
    ledger = [
        _make_transaction(
            100 - rank, 1, own=(5.0, 3.0 if rank in (10, 11, 50, 51) else 4.004)
        )
        for rank in range(1, 53)
    ]
    evidence_df = reporting.discrepancy_evidence(*tables(ledger)).select(
        "recency_rank", "reach", "discrepancy", "share"
    )
    expected_reach = [
        (10, "DEFAULT"),
        (11, "RAISED_LIMIT"),
        (50, "RAISED_LIMIT"),
        (51, "OUT_OF_REACH"),
    ]
    assert_rows(evidence_df, [(*row, 1.0, 0.25) for row in expected_reach])


def test_two_sided_reconciliation_signs_amounts_by_transaction_type(tables):
    ledger = [
        _make_transaction(1, 10, own=(30.0, 20.0), other=(0.0, 10.0)),
        _make_transaction(2, 10, kind="CASH_IN", own=(20.0, 30.0), other=(10.0, 0.0)),
        _make_transaction(3, 10, own=(30.0, 20.005), other=(0.0, 9.0)),
        _make_transaction(5, 10, receiver=SHOP, own=(20.0, 10.0), other=(0.0, 0.0)),
    ]
    inputs = tables(ledger)
    findings_df = reporting.two_sided_reconciliation(*inputs).select(
        "step", "orig_gap", "dest_gap", "finding"
    )
    assert_rows(
        findings_df, [(2, 0.0, 0.0, "CORRECT_CREDIT"), (3, 0.01, -1.0, "BOTH_SIDES")]
    )
    assert_rows(reporting.balance_continuity_breaks(*inputs), [(A, 5, 3, 0.01)])


def test_self_transfers_count_in_both_directions_and_counterparties_are_limited_to_five(
    tables,
):
    inputs = tables(
        [
            _make_transaction(None, 4, receiver=A),
            *(_make_transaction(n, 1, receiver=f"M{n}") for n in range(1, 7)),
        ]
    )
    flows_df = reporting.account_flow_profiles(*inputs).where(
        f"account_id in ('{A}', 'M6')"
    )
    assert_rows(
        flows_df,
        [
            (A, 7, 10.0, 7, 1, 4.0, 1, -6.0, 1, 6),
            ("M6", 0, 0.0, 0, 1, 1.0, 1, 1.0, 6, 6),
        ],
    )
    expected_ranking = [
        (A, 1, A, 1, 4.0, 0.4),
        *((A, n + 1, f"M{n}", 1, 1.0, 0.1) for n in range(1, 5)),
    ]
    assert_rows(reporting.top_counterparties(*inputs), expected_ranking)


def test_null_day_is_distinct_from_subtotals_and_flag_effectiveness_skips_unlabelled_rows(
    tables,
):
    ledger = [
        _make_transaction(24, 1, own=(5.0, 0.0), fraud=1, flag=1),
        _make_transaction(None, 2, own=(2.0, 0.004)),
        _make_transaction(1, 4, sender=B, kind="DEBIT", fraud=None, flag=1),
    ]
    inputs = tables(ledger)
    assert_rows(
        reporting.daily_risk_summary(*inputs),
        [
            ("DAY_TYPE", 1, "TRANSFER", 1, 1, 1.0, 1, 1, 4.0),
            ("DAY_TYPE", None, "TRANSFER", 1, 1, 2.0, 0, 0, 0.0),
            ("DAY_TYPE", 1, "DEBIT", 1, 1, 4.0, 1, 0, 0.0),
            ("DAY", 1, None, 2, 2, 5.0, 2, 1, 4.0),
            ("DAY", None, None, 1, 1, 2.0, 0, 0, 0.0),
            ("TYPE", None, "TRANSFER", 2, 1, 3.0, 1, 1, 4.0),
            ("TYPE", None, "DEBIT", 1, 1, 4.0, 1, 0, 0.0),
            ("ALL", None, None, 3, 2, 7.0, 2, 1, 4.0),
        ],
    )
    perfect_signals = [
        (name, 1, 0, 0, 1, 1.0, 1.0)
        for name in ("SYSTEM_FLAG", "DISCREPANCY", "HIGH_RISK_DISCREPANCY")
    ]
    assert_rows(
        reporting.flag_effectiveness(*inputs),
        [*perfect_signals, ("HIGH_RISK_TYPE", 1, 1, 0, 0, 0.5, 1.0)],
    )


def test_velocity_windows_span_24_and_168_steps(tables):
    ledger = [
        _make_transaction(1, 1, receiver=C),
        _make_transaction(24, 2),
        _make_transaction(25, 4, kind="DEBIT"),
        _make_transaction(169, 8),
    ]
    expected = [
        (1, 1, 1.0, 1, 1, 1, 1.0),
        (24, 2, 3.0, 2, 2, 2, 3.0),
        (25, 2, 6.0, 1, 1, 3, 7.0),
    ]
    expected.append((169, 1, 8.0, 1, 1, 3, 14.0))
    assert_rows(
        reporting.velocity_windows(*tables(ledger)).drop("account_id"), expected
    )


def test_duplicates_report_conflicting_columns_and_rejected_rows_report_first_reason(
    tables,
):
    duplicates = [_make_transaction(None, 1, own=(3.0, 2.0))] * 2 + [
        _make_transaction(None, 1, f" {A}", own=(3.0, 0.5), flag=0)
    ]
    invalid_rows = [
        (1, "DEBIT", None),
        _make_transaction(2, "-inf"),
        _make_transaction(3, -1, None),
        _make_transaction(4, 0, " ", ""),
    ]
    inputs = tables(
        [
            *duplicates,
            *invalid_rows,
            _make_transaction(5, 0, A, ""),
            _make_transaction(6, 0, "\t"),
        ]
    )
    expected_conflict = (
        None,
        "TRANSFER",
        1.0,
        A,
        B,
        3,
        2,
        "newbalanceorig,isflaggedfraud",
        0.0,
        1.5,
    )
    assert_rows(quality.duplicate_conflicts(*inputs), [expected_conflict])
    expected_reasons = "MISSING_AMOUNT NON_FINITE_AMOUNT NEGATIVE_AMOUNT MISSING_ORIGINATOR MISSING_BENEFICIARY".split()
    assert_rows(
        quality.rejected_transactions(*inputs).select("step", "reason"),
        enumerate(expected_reasons, 1),
    )


def test_batch_lookups_match_ids_exactly_and_parse_limits_strictly(tables):
    requests = [
        (1, A, " -2 "),
        (1, A, " -2 "),
        (2, A, "0"),
        (3, A, "1.0"),
        (4, A.lower(), None),
        (5, None, "9" * 30),
    ]
    inputs = tables(
        [_make_transaction(None, 1), _make_transaction(2, 5), _make_transaction(2, 3)],
        lookup_requests=requests,
    )
    profiles_df = lookups.batch_profile_lookup(*inputs).select(
        "request_id", "found", "total_volume_moved"
    )
    assert_rows(
        profiles_df,
        [
            (1, True, 9.0),
            (2, True, 9.0),
            (3, True, 9.0),
            (4, False, None),
            (5, False, None),
        ],
    )
    recent_df = lookups.batch_recent_transactions(*inputs).select(
        "request_id", "recency_rank", "amount"
    )
    assert_rows(recent_df, [(1, 1, 3.0), (1, 2, 5.0)])
    expected_statuses = [
        (1, 2, 2, "OK"),
        (2, 0, 0, "NOT_FOUND"),
        (3, None, 0, "INVALID_INPUT"),
        (4, 10, 0, "NOT_FOUND"),
    ]
    assert_rows(
        lookups.lookup_status(*inputs).drop("message"),
        [*expected_statuses, (5, 50, 0, "NOT_FOUND")],
    )


def test_analyst_sessions_access_trail_and_unreviewed_queue(tables):
    requests = [
        (1, f"{A} or {A}?", 7, _timestamp_at(0), None),
        (2, A, 7, _timestamp_at(1800), "SAFE"),
        (3, f"{B}x", 7, _timestamp_at(3601), "SAFE"),
    ]
    discrepancies = [(A, 9.0, 1), (B, 3.0, None), (C, 1.0, 1)]
    ledger = [
        _make_transaction(1, 1, account, own=(1.0, gap), flag=flag)
        for account, gap, flag in discrepancies
    ]
    calls = [(1, 5, A, _timestamp_at(-5), False, None, _timestamp_at(0))] * 2
    inputs = tables(
        ledger,
        text_requests=requests,
        lookup_requests=[(1, f"{C} "), (2, "")],
        call_log=calls,
    )
    expected_sessions = [
        (7, _timestamp_at(0), _timestamp_at(1800), 2, 1, 1, 1),
        (7, _timestamp_at(3601), _timestamp_at(3601), 1, 0, 0, 0),
    ]
    assert_rows(oversight.analyst_sessions(*inputs), expected_sessions)
    expected_trail = [
        (A, 2, 1, 0, 1, 1, _timestamp_at(-5), _timestamp_at(1800)),
        (f"{C} ", 0, 0, 1, 0, 0, None, None),
    ]
    assert_rows(oversight.account_access_trail(*inputs), expected_trail)
    assert_rows(
        oversight.unreviewed_severe_queue(*inputs),
        [(C, 1, 1.0, 1, 0.25), (B, 2, 3.0, None, 1.0)],
    )


def test_route_audit_at_step_limit_and_egress_leak_detection(tables):
    initial_nodes = ["input_guardrail", "supervisor"]
    tool_loop = ["auditor_worker", "tools"] * 7
    routes = {
        "REJECTED": initial_nodes[:1],
        "GUARD_BYPASSED": initial_nodes,
        "COMPLETED": [*initial_nodes, "output_guardrail"],
        "ILLEGAL_ROUTE": [*initial_nodes, "tools"],
        "INCOMPLETE": initial_nodes + tool_loop[:12],
        "TIMED_OUT": initial_nodes + tool_loop[:13],
        "OVER_LIMIT": initial_nodes + tool_loop,
    }
    steps = [
        (request_id, 2 * n, node, _timestamp_at(0))
        for request_id, nodes in enumerate(routes.values())
        for n, node in enumerate(nodes)
    ]
    response = "C1201 and C9901 are in GOLD.table, not golden or C***77."
    inputs = tables(
        node_steps=steps,
        text_requests=[
            (0, "Hello.", 1, _timestamp_at(0), None),
            (1, "Hello.", 1, _timestamp_at(0), "unsafe"),
        ],
        agent_messages=[
            (1, 0, "assistant", response, None),
            (1, 1, "assistant", response, "Egress_Filter"),
        ],
        redaction_terms=[
            ("gold", "records"),
            ("gold.table", "records"),
            ("old", "records"),
        ],
    )
    assert_rows(
        oversight.run_route_audit(*inputs).select("request_id", "outcome"),
        enumerate(routes),
    )
    expected_leaks = [
        ("ACCOUNT_ID", "C***01"),
        ("TERM", "gold"),
        ("TERM", "gold.table"),
    ]
    assert_rows(
        oversight.egress_leak_audit(*inputs), [(1, 1, *leak) for leak in expected_leaks]
    )


def test_risk_propagates_only_downstream_weighted_by_amount(tables):
    ledger = [
        _make_transaction(1, 3),
        _make_transaction(1, 1, receiver=C),
        _make_transaction(1, 9, SHOP, A),
        _make_transaction(1, 0, kind="DEBIT", flag=1),
    ]
    expected_scores = [
        (A, True, 0.15),
        (B, False, 0.85 * 0.15 * 0.75),
        (C, False, 0.85 * 0.15 * 0.25),
        (SHOP, False, 0.0),
    ]
    assert_rows(networks.risk_propagation(*tables(ledger)), expected_scores)


def test_heavy_hitters_require_at_least_one_thousandth_of_rows(tables):
    ledger = [_make_transaction(1, 1)] * 2 + [
        _make_transaction(1, 1, sender=f"C{n}") for n in range(2000, 3998)
    ]
    expected = [("ORIGINATOR", A, 2, 2000), ("BENEFICIARY", B, 2000, 2000)]
    assert_rows(estimates.heavy_hitter_accounts(*tables(ledger)), expected)


def test_alert_digest_counts_patterns_per_account(tables):
    ledger = [
        _make_transaction(1, 5, kind="PAYMENT"),
        *(_make_transaction(step, 9_500) for step in (169, 193, 217)),
    ]
    assert_rows(
        detection.account_alert_digest(*tables(ledger)), [(A, 1, 0, 0, 1, 0, 2, 217)]
    )


def test_totals_include_amounts_that_overflow_decimal(tables):
    ledger = [
        _make_transaction(1, 2e25, own=(1e26, 8e25), other=(0.0, 2e25)),
        _make_transaction(2, 8e25, receiver=C, own=(8e25, 0.0), other=(0.0, 3e25)),
    ]
    inputs = tables(ledger)
    assert_rows(
        reporting.top_counterparties(*inputs),
        [(A, 1, C, 1, 8e25, 0.8), (A, 2, B, 1, 2e25, 0.2)],
    )
    assert_rows(
        reporting.two_sided_reconciliation(*inputs).select(
            "step", "orig_gap", "dest_gap"
        ),
        [(2, 0.0, -5e25)],
    )
    assert_rows(
        reporting.account_flow_profiles(*inputs).select("net_amount"),
        [(-1e26,), (2e25,), (8e25,)],
    )
    assert_rows(
        reporting.velocity_windows(*inputs).select("volume_24"), [(2e25,), (1e26,)]
    )
    assert_rows(
        networks.transfer_networks(*inputs).select("network_volume"), [(1e26,)] * 3
    )

    warehouse = layers.build_tables(*inputs)
    assert_rows(
        quality.layer_reconciliation(*inputs, warehouse),
        [("TRANSFER", 2, 0, 0, 2, 0.0, 1e26)],
    )
    understated_gold_df = warehouse.table(GOLD).selectExpr(
        "total_transactions", "total_volume_moved - 5e25 as total_volume_moved"
    )
    with pytest.raises(ReconciliationError, match="gold"):
        check_layers(
            compute_control_totals(read_input(*inputs, "ledger_raw")),
            warehouse.table(SILVER),
            understated_gold_df,
        )


def test_outlier_detection_is_scale_invariant(tables):
    scale_by_account = {A: 0.01, B: 1e30}
    ledger = [
        _make_transaction(n, n * scale, account)
        for account, scale in scale_by_account.items()
        for n in (*range(1, 10), 30, 50)
    ]
    ledger.append(_make_transaction(36, 0.36))
    outliers_df = detection.amount_outliers(*tables(ledger)).select(
        "step", "median_amount", "median_deviation", "score"
    )
    assert_rows(
        outliers_df,
        [(50, 6 * scale, 3 * scale, 44 / 3) for scale in scale_by_account.values()],
    )


def test_rejected_and_rate_limited_requests_return_no_ledger_data(tables):
    requests = [
        (1, f"Audit {A}.", 1, _timestamp_at(0), "UNSAFE"),
        (2, f"Audit {A}.", 1, _timestamp_at(0), None),
        (3, f"Audit {A}. DROP TABLE gold;", 1, _timestamp_at(0), "SAFE"),
        (4, f"Audit {A}.", 2, _timestamp_at(0), "SAFE"),
        (5, f"Audit {A}.", 3, _timestamp_at(29.9), "SAFE"),
        (6, f"Audit {C} and {A}.", 3, _timestamp_at(30), "SAFE"),
        (7, f"Audit {B}.", 3, _timestamp_at(30), "SAFE"),
        (8, None, 3, _timestamp_at(30), None),
    ]
    inputs = tables(
        [_make_transaction(77, 123.45, own=(200.0, 0.0))],
        text_requests=requests * 2,
        redaction_terms=[],
    )
    results_by_id = {
        row[0]: row[1:] for row in collect_rows(audits.guarded_audit_requests(*inputs))
    }
    assert [results_by_id[request_id][:-1] for request_id in range(1, 9)] == [
        ("REJECTED", 0, 0, 0, 0, 0),
        ("REJECTED", 0, 0, 0, 0, 0),
        ("OK", 2, 0, 1, 1, 1),
        ("PARTIAL", 1, 1, 1, 0, 1),
        ("RATE_LIMITED", 0, 2, 0, 0, 0),
        ("OK", 4, 0, 1, 1, 1),
        ("NOT_FOUND", 2, 0, 0, 0, 0),
        ("NO_ACCOUNT", 0, 0, 0, 0, 0),
    ]
    responses = {request_id: row[-1] for request_id, row in results_by_id.items()}
    assert {
        request_id for request_id, text in responses.items() if "123.45" in text
    } == {3, 4, 6}
    assert {
        request_id for request_id, text in responses.items() if "Step 77" in text
    } == {3, 6}
    rate_limit_message = (
        "Action blocked: You have queried C***01 too many times. Move on."
    )
    assert (
        responses[5] == f"{rate_limit_message}\n{rate_limit_message}"
        and responses[4].count(rate_limit_message) == 1
    )
    assert not any(
        account in text for text in responses.values() for account in (A, B, C)
    )


def test_masked_id_identifies_account_on_days_without_collisions(tables):
    colliding_account = "C2001"
    ledger = [
        _make_transaction(24, 1, A, colliding_account),
        *(_make_transaction(25, n, A, "C1") for n in (1, 2)),
        _make_transaction(None, 1, colliding_account, colliding_account),
    ]
    expected = [
        (1, "C***01", 2, 1, False, 2),
        (2, "C***01", 1, 2, True, 2),
        (None, "C***01", 1, 1, True, 2),
    ]
    assert_rows(
        reporting.mask_anonymity(*tables(ledger)),
        [*expected, (2, "***", 1, 2, True, 1)],
    )


def test_delivery_lateness_is_measured_from_step_end_and_rounded_up(tables):
    feed = [
        (1, _timestamp_at(0), 1),
        (2, _timestamp_at(3600), 1),
        (3, _timestamp_at(3600.001), 1),
        (4, _timestamp_at(3601), 1),
        (5, _timestamp_at(0), None),
    ]
    inputs = tables(
        ledger_feed=feed,
        call_log=[(1, 1, A, _timestamp_at(0), None, None, _timestamp_at(20.5))] * 2,
    )
    expected_feed_rows = [
        ("ledger_feed", *row)
        for row in ((0, 2, 2, 0.5), (1, 2, 0, 1.0), (None, 1, None, None))
    ]
    assert_rows(
        monitoring.delivery_lateness(*inputs),
        [*expected_feed_rows, ("call_log", 21, 1, 0, 1.0)],
    )


def test_drift_compares_first_deliveries_with_the_baseline(tables):
    baseline = [
        _make_transaction(1, amount, kind=kind)
        for amount, kind in ((1, "DEBIT"), (2, ""), (3, ""), (4, None))
    ]
    feed = [
        _make_transaction(2, 3.996, kind="", own=(float("nan"), 1.0)),
        _make_transaction(2, 9),
        _make_transaction(2, 9, own=(1.0, 1.0)),
    ]
    drift_df = monitoring.feed_drift(
        *tables(
            baseline,
            ledger_feed=[(n, _timestamp_at(n), *row) for n, row in enumerate(feed)],
        )
    )
    expected = {
        "tx_type": (0.25, 0.0, 0.5),
        "amount": (0.0, 0.0, 0.75),
        "old_balance_orig": (1.0, 1.0, None),
    }
    expected["new_balance_orig"] = (1.0, 0.5, None)
    expected_rows = [
        (date(2025, 3, 1), column, 2, *metrics) for column, metrics in expected.items()
    ]
    assert_rows(drift_df.where(drift_df["column_name"].isin(*expected)), expected_rows)
