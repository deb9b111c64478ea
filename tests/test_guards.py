import random
import re
from datetime import timedelta
from unittest import mock

import numpy as np
import pytest

from ledgersift.operators import guards as slicing
from ledgersift.operators.guard_forecast import _Courses
from ledgersift.operators.guard_rules import DEFAULT_POLICY, Guard, GuardPolicy
from ledgersift.operators.guards import label_calls, label_next_calls, summarize_outages
from tests.awkward import START
from tests.compare import assert_rows, create_dataframe, collect_rows

CALLS_SCHEMA = (
    "call_id long, scope_id long, account_id string, ts timestamp, is_error boolean"
)
MICROS_PER_SECOND = 1_000_000


@pytest.mark.parametrize(
    ("calls", "statuses"),
    [
        (
            "A@0 A@1 A@2 A@3 A@29 A@30 A@30 A@31",
            "OK OK OK LIMITED LIMITED OK LIMITED OK",
        ),
        (
            "A@0! B@1! C@2 C@60 C@61! D@120 D@121 D@122! E@123",
            "ERROR ERROR OPEN OPEN ERROR OPEN OK ERROR OK",
        ),
        ("A@0 A@1 A@2! A@3 B@4! A@5", "OK OK ERROR LIMITED ERROR OPEN"),
    ],
)
def test_policy_is_enforced_when_state_is_restored_between_calls(calls, statuses):
    """`A@3` is a call for account A at second 3, and `!` marks one that fails if it is admitted."""
    state, actual_statuses = None, []
    for call_id, (account, second, error_marker) in enumerate(
        re.findall(r"(\w)@(\d+)(!?)", calls)
    ):
        guard = Guard(DEFAULT_POLICY, state)
        actual_statuses.append(
            guard.decide(
                call_id, int(second) * MICROS_PER_SECOND, account, bool(error_marker)
            )[0].split("_")[-1]
        )
        state = guard.save(int(second) * MICROS_PER_SECOND)
    assert actual_statuses == statuses.split()


def test_saved_state_evicts_idle_accounts_but_retains_errors():
    guard = Guard(DEFAULT_POLICY)
    guard.decide(1, 0, "C1001", False)
    assert (
        guard.save(29 * MICROS_PER_SECOND)
        and guard.save(30 * MICROS_PER_SECOND) is None
    )
    guard.decide(2, 40 * MICROS_PER_SECOND, "C1001", True)
    state = guard.save(10**6 * MICROS_PER_SECOND)
    assert state and "C1001" not in state


def test_limits_must_be_positive():
    with pytest.raises(ValueError):
        GuardPolicy(max_calls=0)


def _label_from_history(calls: list[tuple], policy: GuardPolicy) -> list[tuple]:
    """Label each call by scanning all previously admitted calls, keeping no other state."""
    admitted, labels = [], []
    for call in sorted(set(calls), key=lambda call: (call[3], call[0])):
        call_id, scope, account, ts, is_error = call
        history = [
            ((ts - prior[3]).total_seconds(), prior[2], prior[4])
            for prior in admitted
            if prior[1] == scope
        ]
        recent_calls = history[-(policy.max_errors or 1) :]
        has_tripped = len(recent_calls) == policy.max_errors and all(
            failed for *_, failed in recent_calls
        )
        if has_tripped and recent_calls[-1][0] < policy.timeout_seconds:
            labels.append((call_id, "CIRCUIT_OPEN"))
        elif (
            sum(
                age < policy.window_seconds and prior_account == account
                for age, prior_account, _ in history
            )
            == policy.max_calls
        ):
            labels.append((call_id, "RATE_LIMITED"))
        else:
            admitted.append(call)
            labels.append((call_id, "DATABASE_ERROR" if is_error else "OK"))
    return labels


def _generate_high_volume_log() -> list[tuple]:
    rng = random.Random(5)
    calls = [
        (
            call_id,
            rng.choice([0, 1, 1, 1, 1, 2]),
            rng.choice("AAAB"),
            START + timedelta(seconds=rng.randrange(1500)),
        )
        + (rng.random() < 0.3,)
        for call_id in range(900)
    ]
    return calls + calls[::7]


@pytest.mark.parametrize(
    "policy",
    [
        DEFAULT_POLICY,
        GuardPolicy(2, 45, max_errors=None),
        GuardPolicy(None, max_errors=3, timeout_seconds=20),
    ],
    ids=["both", "rate limit", "breaker"],
)
def test_scope_spanning_multiple_slices_matches_sequential_labels(
    spark, configure, policy
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "37"})
    labelled_df = label_calls(
        create_dataframe(spark, _generate_high_volume_log(), CALLS_SCHEMA),
        policy,
        slices=7,
    )
    assert_rows(
        labelled_df.select("call_id", "status"),
        _label_from_history(_generate_high_volume_log(), policy),
    )


def test_incremental_batches_match_sequential_labels(spark):
    labels, guard_states = [], None
    for start_second, end_second in [(0, 700), (700, 710), (710, 1500)]:
        start_ts, end_ts = (
            START + timedelta(seconds=second) for second in (start_second, end_second)
        )
        batch_df = create_dataframe(
            spark,
            {
                call
                for call in _generate_high_volume_log()
                if start_ts <= call[3] < end_ts
            },
            CALLS_SCHEMA,
        )
        labelled_df, guard_states = label_next_calls(batch_df, guard_states, slices=4)
        labels += collect_rows(labelled_df.select("call_id", "status"))
    assert_rows(
        labels, _label_from_history(_generate_high_volume_log(), DEFAULT_POLICY)
    )


def test_long_outage_state_propagates_across_all_slices(spark):
    calls = [
        (second, 1, f"C{second}", START + timedelta(seconds=second), second < 600)
        for second in range(650)
    ]
    labelled_df = label_calls(create_dataframe(spark, calls, CALLS_SCHEMA), slices=5)
    assert_rows(
        labelled_df.select("call_id", "status"),
        _label_from_history(calls, DEFAULT_POLICY),
    )
    assert collect_rows(summarize_outages(labelled_df)) == [
        (1, 1, calls[1][3], calls[601][3], 9, 590, 590)
    ]


def test_release_time_forecast_matches_simulation_from_any_initial_state():
    rng = random.Random(8)
    for _ in range(2000):
        capacity = rng.randint(1, 4)
        hold_duration = rng.randint(1, 12)
        call_times = sorted(
            rng.choices(range(rng.randint(1, 90)), k=rng.randint(1, 70))
        )
        initial_releases = sorted(
            rng.choices(range(hold_duration + 1), k=rng.randint(0, capacity))
        )
        releases = list(initial_releases)
        for call_time in call_times:
            if sum(release > call_time for release in releases) < capacity:
                releases.append(call_time + hold_duration)
        forecast = _Courses.over(
            np.array(call_times), capacity, hold_duration
        ).freed_after(initial_releases, capacity, hold_duration)
        assert [release for release in forecast if release > call_times[-1]] == [
            release for release in releases if release > call_times[-1]
        ]


@pytest.mark.parametrize(
    ("accounts", "fails", "jitter"),
    [(1, False, 0), (3, False, 0.6), (5, True, 0)],
    ids=["runaway loop", "three uneven loops", "endless outage"],
)
def test_iterations_grow_sublinearly_with_slices_under_sustained_load(
    spark, accounts, fails, jitter
):
    rng = random.Random(2)
    guard = Guard(DEFAULT_POLICY)
    offsets_micros = [
        round((0.7 * n + jitter * rng.random()) * MICROS_PER_SECOND)
        for n in range(20_000)
    ]
    calls = [
        (n, 1, f"C{n % accounts}", START + timedelta(microseconds=offset), fails)
        for n, offset in enumerate(offsets_micros)
    ]
    expected = [
        (call[0], *guard.decide(call[0], offset, call[2], fails))
        for call, offset in zip(calls, offsets_micros)
    ]
    for num_slices, max_iterations in ((4, 3), (64, 4)):
        with mock.patch.object(
            slicing, "snapshot", wraps=slicing.snapshot
        ) as snapshot_spy:
            labelled_df = label_calls(
                create_dataframe(spark, calls, CALLS_SCHEMA), slices=num_slices
            )
        assert (
            sum(
                "status" in call.args[0].columns for call in snapshot_spy.call_args_list
            )
            <= max_iterations
        )
        assert_rows(labelled_df.select("call_id", "status", "outage_id"), expected)
