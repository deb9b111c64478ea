"""Rate limiter and circuit breaker for ledger lookups.

Only admitted calls consume quota, so each label depends on earlier labels and cannot be computed with a
windowed count. Batch and streaming both advance from one admitted call to the next, skipping runs of rejected calls.
"""

import json
import sys
from bisect import bisect_left
from collections import Counter, deque
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

from pyspark import cloudpickle

from ledgersift.functions.clock import MICROS_PER_SECOND

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class GuardPolicy:
    """Allow at most `max_calls` per account and window; open the circuit after `max_errors` consecutive failures.

    Set either maximum to None to disable that rule.
    """

    max_calls: int | None = 3
    window_seconds: float = 30
    max_errors: int | None = 2
    timeout_seconds: float = 60

    def __post_init__(self):
        limits = (
            self.max_calls,
            self.window_seconds,
            self.max_errors,
            self.timeout_seconds,
        )
        if any(limit is not None and limit <= 0 for limit in limits):
            raise ValueError(f"limits must be positive: {self}")

    @property
    def window_micros(self) -> int:
        return round(self.window_seconds * MICROS_PER_SECOND)

    @property
    def timeout_micros(self) -> int:
        return round(self.timeout_seconds * MICROS_PER_SECOND)


DEFAULT_POLICY = GuardPolicy()


class CallBatch(NamedTuple):
    """Columnar batch of time-ordered calls. `run_ends[i]` is the index of the next call for a different account."""

    ids: list[int]
    times: list[int]
    accounts: list[str | None]
    fails: list[bool]
    run_ends: list[int]


class State(NamedTuple):
    """Serializable guard state. `holds` lists the quota slots in use as `(expires_at, account)` pairs."""

    errors: int = 0
    open_until: int | None = None
    outage_id: int | None = None
    holds: tuple[tuple[int, str], ...] = ()

    @classmethod
    def load(cls, state_json: str | None) -> "State":
        if not state_json:
            return cls()
        *breaker_fields, holds = json.loads(state_json)
        return cls(*breaker_fields, tuple(map(tuple, holds)))

    def save(self, now: int) -> str | None:
        """Serialize the state that can affect calls from `now` on as canonical JSON, or return None if empty."""
        open_until = (
            self.open_until
            if self.open_until is not None and now < self.open_until
            else None
        )
        holds = sorted(
            hold
            for hold in self.holds
            if hold[0] > (now if open_until is None else open_until)
        )
        return (
            json.dumps([self.errors, open_until, self.outage_id, holds])
            if self.errors or holds
            else None
        )


class Guard:
    """Rate limiter and circuit breaker for one scope. Timestamps are in microseconds; calls must be in time order."""

    def __init__(self, policy: GuardPolicy, state_json: str | None = None):
        self._max_calls = policy.max_calls
        self._max_errors = policy.max_errors
        self._window = policy.window_micros
        self._timeout = policy.timeout_micros
        self._errors, self._open_until, self._outage_id, admitted = State.load(
            state_json
        )
        self._admitted = deque(admitted)
        self._used = (
            dict(Counter(account for _, account in admitted)) if admitted else {}
        )

    def decide(
        self, call_id: int, timestamp: int, account: str, is_error: bool
    ) -> tuple[str, int | None]:
        """Return a call's status and the outage it starts, falls within or ends, identified by its first call's ID."""
        outage_id = self._outage_id
        if self._open_until is not None and timestamp < self._open_until:
            return "CIRCUIT_OPEN", outage_id
        if self._max_calls and not self._take_quota(timestamp, account):
            return "RATE_LIMITED", outage_id
        if not is_error:
            self._errors, self._outage_id = 0, None
            return "OK", outage_id
        if self._max_errors:
            self._errors = min(self._errors + 1, self._max_errors)
            if self._errors == self._max_errors:
                self._open_until = timestamp + self._timeout
                self._outage_id = call_id if outage_id is None else outage_id
        return "DATABASE_ERROR", self._outage_id

    def decide_runs(
        self, calls: CallBatch, index: int, end: int
    ) -> Iterator[tuple[int, str | None, int | None]]:
        """Yield `(count, status, outage_id)` runs for rows in `[index, end)`. Rows without an account get no status."""
        ids, times, accounts, error_flags, run_ends = calls
        while index < end:
            account = accounts[index]
            status, outage_id = (
                self.decide(ids[index], times[index], account, error_flags[index])
                if account
                else (None, None)
            )
            if status == "CIRCUIT_OPEN":
                next_index = bisect_left(times, self._open_until, index, end)
            elif status == "RATE_LIMITED":
                next_index = bisect_left(
                    times, self._admitted[0][0], index, min(end, run_ends[index])
                )
            else:
                next_index = index + 1
            yield next_index - index, status, outage_id
            index = next_index

    def save(self, now: int) -> str | None:
        """Serialize the current `State`. Quota usage expires over time, but the error count does not."""
        return State(
            self._errors, self._open_until, self._outage_id, tuple(self._admitted)
        ).save(now)

    def _take_quota(self, timestamp: int, account: str) -> bool:
        self._release_quota(timestamp)
        used = self._used.get(account, 0)
        if used >= self._max_calls:
            return False
        self._used[account] = used + 1
        self._admitted.append((timestamp + self._window, account))
        return True

    def _release_quota(self, now: int) -> None:
        while self._admitted and self._admitted[0][0] <= now:
            _, account = self._admitted.popleft()
            self._used[account] -= 1
            if not self._used[account]:
                del self._used[account]
