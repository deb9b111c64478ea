"""Forecast guard state across slices in which the state never resets.

During a runaway loop or a long outage, the calls admitted in a slice depend on its entry state.
Both cases can be modelled as a quota, since the circuit breaker admits one trial call per timeout.
With `n` slots, the next admitted call is the later of the call after the last admitted one and the
first call once the `n`-th most recent admission expires. This recurrence distributes over `max`, so
the admission schedule from any state is the maximum of the schedules of unused quotas, each started
when one slot is released. Each slice stores the tails of those schedules in lookup tables, which can
propagate a state through any number of slices.

Forecasts ignore interactions between the rate limiter and the circuit breaker. They only choose the entry
states for the next labelling pass; a wrong forecast is detected and replaced like any other stale entry state.
"""

import json
import math
import sys
from bisect import bisect_left
from collections import Counter, deque
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle

from ledgersift.operators.guard_rules import GuardPolicy, State

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum number of start times sampled per lookup table. Forecasts between samples may be wrong.
_MAX_STARTS = 4_096

# Per lane, each pass labels this many times as many slices as the previous pass labelled correctly.
_GROWTH_FACTOR = 16

_NEVER = 2**63 - 1


class _Courses(NamedTuple):
    """Admission times for an unused quota: one row per admission from index `skipped`, one column per start time."""

    starts: list[int]
    skipped: int
    rows: list[list[int]]

    @classmethod
    def over(cls, times: np.ndarray, capacity: int, ttl_micros: int) -> "_Courses":
        end = len(times)
        expiry_indices = np.append(np.searchsorted(times, times + ttl_micros), end)
        start_indices = np.unique(times[: expiry_indices[0] + 1], return_index=True)[1]
        sample_indices = (
            np.linspace(0, len(start_indices) - 1, min(len(start_indices), _MAX_STARTS))
            .round()
            .astype(int)
        )
        start_indices = np.append(start_indices[sample_indices], end)

        rows, skipped = deque([start_indices]), 0
        while rows[-1][0] < end:
            next_indices = np.minimum(rows[-1] + 1, end)
            rows.append(
                np.maximum(next_indices, expiry_indices[rows[-capacity]])
                if len(rows) >= capacity
                else next_indices
            )
            if len(rows) > 2 * capacity and rows[-1][-2] < end:
                rows.popleft()
                skipped += 1
        times = np.append(times, _NEVER)
        return cls(
            times[start_indices].tolist(), skipped, times[np.array(rows)].tolist()
        )

    def freed_after(
        self, entry_expiries: list[int], capacity: int, ttl_micros: int
    ) -> list[int]:
        """Return the expiry times of the quota slots at the end of the slice, given those at its start."""
        expiries = sorted(entry_expiries)[-capacity:]
        columns = [0] * (capacity - len(expiries)) + [
            bisect_left(self.starts, expires_at) for expires_at in expiries
        ]
        for row in range(capacity - 1 if self.skipped else 0, len(self.rows)):
            admitted_at = max(
                self.rows[row - lag][column]
                for lag, column in enumerate(columns[: row + 1])
            )
            if admitted_at < _NEVER:
                expiries.append(admitted_at + ttl_micros)
        return expiries[-capacity:]


def build_forecast_tables(calls: pd.DataFrame, policy: GuardPolicy) -> str:
    """Build a labelled slice's JSON lookup tables for any outage and for rate-limited accounts with no idle window."""
    last_ts = int(calls["at"].iloc[-1])
    status = calls["status"]
    window = policy.window_micros
    is_over_limit = calls["account"].isin(
        calls["account"][status == "RATE_LIMITED"].unique()
    )
    quota_tables = {
        account: _Courses.over(times.to_numpy(), policy.max_calls, window)
        for account, times in calls[is_over_limit & (status != "CIRCUIT_OPEN")].groupby(
            "account"
        )["at"]
        if np.diff(times, prepend=calls["at"].iloc[0], append=last_ts).max() < window
    }
    trial_times = calls["at"][status != "RATE_LIMITED"].to_numpy()
    in_outage = policy.max_errors and len(trial_times) and not (status == "OK").any()
    return json.dumps(
        [
            last_ts,
            quota_tables,
            _Courses.over(trial_times, 1, policy.timeout_micros) if in_outage else None,
        ]
    )


def _predict_exit_state(
    entry_state: str | None, boundary: dict, policy: GuardPolicy
) -> str | None:
    """Predict the exit state a slice would have if it were labelled from `entry_state`."""
    if entry_state == boundary["entry_state"] or not boundary["tables"]:
        return boundary["exit_state"]
    last_ts, quota_tables, outage_table = json.loads(boundary["tables"])
    state, recorded_entry, exit_state = map(
        State.load, (entry_state, boundary["entry_state"], boundary["exit_state"])
    )
    open_until = -math.inf if state.open_until is None else state.open_until
    if last_ts < open_until:
        return state.save(last_ts)

    new_holds = (Counter(exit_state.holds) - Counter(recorded_entry.holds)).elements()
    holds = [hold for hold in (*state.holds, *new_holds) if hold[1] not in quota_tables]
    entry_expiries = {account: [] for account in quota_tables}
    for expires_at, account in state.holds:
        entry_expiries.get(account, []).append(expires_at)
    for account, table in quota_tables.items():
        exit_expiries = _Courses(*table).freed_after(
            entry_expiries[account], policy.max_calls, policy.window_micros
        )
        holds += [(expires_at, account) for expires_at in exit_expiries]
    if outage_table and state.errors == policy.max_errors:
        exit_state = state._replace(
            open_until=_Courses(*outage_table).freed_after(
                [open_until], 1, policy.timeout_micros
            )[0]
        )
    return exit_state._replace(holds=holds).save(last_ts)


def forecast_entry_states(lane: pa.Table, policy: GuardPolicy) -> pa.Table:
    """Given one lane's slice boundaries, return the slices to relabel and the `forecast` entry state of each.

    The first stale slice always gets its exact entry state, so every pass makes progress.
    """
    boundaries = lane.sort_by("slice").to_pylist()
    first_stale = next(
        index for index, boundary in enumerate(boundaries) if boundary["is_stale"]
    )
    latest_attempt = max(boundary["attempt"] for boundary in boundaries)
    max_slices = _GROWTH_FACTOR * (
        1
        + sum(
            boundary["attempt"] == latest_attempt
            for boundary in boundaries[:first_stale]
        )
    )
    state = boundaries[first_stale]["handed_over"]
    forecasts = []
    for boundary in boundaries[first_stale:]:
        if state != boundary["entry_state"] and len(forecasts) < max_slices:
            forecasts.append(
                {
                    "slice": boundary["slice"],
                    "lane": boundary["lane"],
                    "forecast": state,
                }
            )
        state = _predict_exit_state(state, boundary, policy)
    return pa.Table.from_pylist(
        forecasts,
        pa.schema([*lane.select(["slice", "lane"]).schema, ("forecast", pa.string())]),
    )
