"""Label a call log with rate limiter and circuit breaker decisions, even when it is skewed towards one scope.

A lane is the key that owns one guard state. The log is range-partitioned by lane and time into
equally sized slices, which are labelled in parallel, each starting from an empty state. A segment
(the part of a lane in one slice) that continues from the previous slice is then relabelled from
that slice's exit state, until all boundary states match. A guard's state expires during idle
periods, so one extra pass is usually enough. For a lane that is never idle, `guard_forecast`
computes the entry states of many slices at once, so the number of passes is logarithmic in the
number of slices. No task ever holds more than one slice's calls.
"""

import itertools
import sys
from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from ledgersift.operators.guard_forecast import (
    forecast_entry_states,
    build_forecast_tables,
)
from ledgersift.operators.guard_rules import (
    DEFAULT_POLICY,
    CallBatch,
    Guard,
    GuardPolicy,
)
from ledgersift.sources.scratch import Snapshot, union_snapshots, snapshot

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CALL_COLUMNS = ("call_id", "scope_id", "account_id", "ts", "is_error")

_PIECE = ["slice", "lane"]
_CALL_ORDER = ["lane", "at", "call_id"]
_LABELS = pa.schema(
    {
        "status": pa.string(),
        "outage_id": pa.int64(),
        "exit_state": pa.string(),
        "tables": pa.string(),
    }
)


def quota_key(account_id: Column) -> Column:
    """Return the rate limit key for a call. Calls with a null or empty account share one key."""
    return F.when(account_id != "", account_id).otherwise("unknown")


def _guard_inputs() -> dict[str, Column]:
    return {
        "at": F.unix_micros("ts"),
        "account": quota_key(F.col("account_id")),
        "fails": F.coalesce("is_error", F.lit(False)),
    }


def _assign_lanes(calls: DataFrame, policy: GuardPolicy) -> DataFrame:
    # Without a circuit breaker, a scope's accounts share no state, so each gets its own lane.
    lane = (
        F.col("scope_id")
        if policy.max_errors
        else F.concat_ws(":", "account", "scope_id")
    )
    return calls.withColumns(_guard_inputs()).withColumns(
        {"lane": lane, "entry_state": F.lit(None).cast("string")}
    )


@dataclass
class _LaneSegment:
    """Task-local labelling state for the part of a lane that falls in one slice."""

    slice: int
    lane: int | str
    first_call: int
    entry_state: str | None
    guard: Guard
    needs_seam: bool
    last_at: int = 0
    labelled: list[pa.RecordBatch] = field(default_factory=list)

    def seam(self, policy: GuardPolicy) -> dict:
        """Build the segment's boundary row, which holds its entry and exit states and has no status."""
        states = {
            "entry_state": self.entry_state,
            "exit_state": self.guard.save(self.last_at),
        }
        tables = (
            build_forecast_tables(
                pa.Table.from_batches(self.labelled).to_pandas(), policy
            )
            if self.labelled
            else None
        )
        return {
            "slice": self.slice,
            "lane": self.lane,
            "call_id": self.first_call,
            **states,
            "tables": tables,
        }


def _run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the end offset of the last run."""
    changes = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return np.flatnonzero(np.concatenate([[True], changes, [True]]))


@dataclass(frozen=True)
class _Labeller:
    """A `mapInArrow` function that labels sorted segments, each from the `entry_state` on its first row.

    Emits a boundary row for the first and last segment of each slice, or for every segment if `all_seams` is set.
    Rows with a null account only carry an initial state and are not treated as calls.
    """

    policy: GuardPolicy
    all_seams: bool
    with_tables: bool = False

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment = None
        for batch in batches:
            names = (*_PIECE, "entry_state", "call_id", "at", "account", "fails")
            slices, lanes, entry_states, *columns = (
                batch[name].to_numpy(zero_copy_only=False) for name in names
            )
            account_bounds = _run_bounds(columns[2])
            calls = CallBatch(
                *(
                    column.tolist()
                    for column in (
                        *columns,
                        np.repeat(account_bounds[1:], np.diff(account_bounds)),
                    )
                )
            )
            runs, segment_ranges, completed_segments = [], [], []
            for start, end in itertools.pairwise(_run_bounds(slices, lanes).tolist()):
                slice_id = slices.item(start)
                lane = lanes.item(start)
                entry_state = entry_states[start]
                is_new_slice = segment is None or slice_id != segment.slice
                if is_new_slice or lane != segment.lane:
                    if segment and (is_new_slice or segment.needs_seam):
                        completed_segments.append(segment)
                    guard = Guard(self.policy, entry_state)
                    segment = _LaneSegment(
                        slice_id,
                        lane,
                        calls.ids[start],
                        entry_state,
                        guard,
                        is_new_slice or self.all_seams,
                    )
                runs += segment.guard.decide_runs(calls, start, end)
                segment.last_at = calls.times[end - 1]
                if self.with_tables:
                    segment_ranges.append((segment, start, end))

            run_lengths, *labels = zip(*runs)
            run_indices = np.repeat(np.arange(len(runs)), run_lengths)
            labels = [
                pa.array(values, dtype).take(run_indices)
                for values, dtype in zip(labels, _LABELS.types)
            ]
            schema = pa.schema(
                [*(column.with_nullable(True) for column in batch.schema), *_LABELS]
            )
            labelled = pa.record_batch(
                [*batch.columns, *labels, *[pa.nulls(len(batch))] * 2], schema=schema
            )
            for seg, start, end in segment_ranges:
                seg.labelled.append(
                    labelled.select(["at", "account", "status"])[start:end]
                )
            yield labelled.filter(batch["account"].is_valid())
            yield pa.RecordBatch.from_pylist(
                [completed.seam(self.policy) for completed in completed_segments],
                schema=schema,
            )
        if segment:
            yield pa.RecordBatch.from_pylist([segment.seam(self.policy)], schema=schema)


def _run_labelling_pass(
    segments: DataFrame, labeller: _Labeller, number: int
) -> Snapshot:
    """Run one labelling pass over sorted segments, and snapshot the labelled calls and boundary rows."""
    schema = StructType([*segments.schema.toNullable(), *from_arrow_schema(_LABELS)])
    return snapshot(
        segments.mapInArrow(labeller, schema)
        .drop(*_guard_inputs())
        .withColumn("attempt", F.lit(number))
    )


def _get_boundary_states(attempt: Snapshot) -> DataFrame:
    boundaries = attempt.rows.where(F.col("status").isNull())
    return boundaries.select(
        *_PIECE,
        F.col("call_id").alias("first_call"),
        "entry_state",
        "exit_state",
        "tables",
        "attempt"
    )


def _flag_stale_segments(boundaries: DataFrame) -> DataFrame:
    """Return each segment's latest boundary row, flagged stale if its entry state isn't the previous exit state."""
    lane_window = Window.partitionBy("lane").orderBy("slice")
    is_stale = F.lag("slice").over(lane_window).isNotNull() & ~F.col(
        "handed_over"
    ).eqNullSafe(F.col("entry_state"))
    return (
        boundaries.withColumn(
            "latest", F.max("attempt").over(lane_window.rangeBetween(0, 0))
        )
        .where(F.col("attempt") == F.col("latest"))
        .withColumn("handed_over", F.lag("exit_state").over(lane_window))
        .withColumns(
            {
                "is_stale": is_stale,
                "redo": is_stale,
                "ends_lane": F.lead("slice").over(lane_window).isNull(),
            }
        )
    )


def _with_forecasts(boundaries: DataFrame, policy: GuardPolicy) -> DataFrame:
    """Replace `handed_over` with forecast entry states in lanes that still have stale segments."""
    stale_lanes = boundaries.join(
        boundaries.where("is_stale").select("lane"), "lane", "left_semi"
    ).groupBy("lane")
    schema = boundaries.select(*_PIECE, F.col("exit_state").alias("forecast")).schema
    forecasts = stale_lanes.applyInArrow(
        lambda lane: forecast_entry_states(lane, policy), schema
    )
    return (
        boundaries.drop("redo", "handed_over")
        .join(forecasts.withColumn("redo", F.lit(True)), _PIECE, "left")
        .withColumnRenamed("forecast", "handed_over")
    )


def _segments_to_relabel(first_attempt: Snapshot, boundaries: Snapshot) -> DataFrame:
    """Return the sorted calls to relabel, with the updated entry state on the first row of each segment."""
    slice_ids = boundaries.metrics["slices_to_redo"]
    return (
        first_attempt.rows.where(
            F.col("slice").isin(slice_ids) & F.col("status").isNotNull()
        )
        .join(
            boundaries.rows.where("redo").select(*_PIECE, "first_call", "handed_over"),
            _PIECE,
        )
        .withColumn(
            "entry_state",
            F.when(F.col("call_id") == F.col("first_call"), F.col("handed_over")),
        )
        .withColumns(_guard_inputs())
        .repartitionById(
            len(slice_ids),
            F.array_position(F.lit(slice_ids), F.col("slice")).cast("int"),
        )
        .sortWithinPartitions("slice", *_CALL_ORDER)
    )


def _label_until_converged(
    df: DataFrame, labeller: _Labeller, slices: int | None
) -> tuple[DataFrame, DataFrame]:
    """Relabel stale segments until all boundary states match, and return the labelled calls and boundary rows."""
    partitioned = (
        df.repartitionByRange(slices, *_CALL_ORDER)
        if slices
        else df.repartitionByRange(*_CALL_ORDER)
    )
    segments = partitioned.sortWithinPartitions(*_CALL_ORDER).withColumn(
        "slice", F.spark_partition_id()
    )
    attempts = [_run_labelling_pass(segments, labeller, 0)]
    # Only a slice's first segment can be stale, so this list is bounded by the number of slices.
    stale_slices = F.collect_list(F.when(F.col("redo"), F.col("slice")))
    boundaries = snapshot(
        _flag_stale_segments(_get_boundary_states(attempts[0])),
        slices_to_redo=stale_slices,
    )
    while boundaries.metrics["slices_to_redo"]:
        stale_segments = _segments_to_relabel(attempts[0], boundaries).select(
            *segments.columns
        )
        attempts.append(
            _run_labelling_pass(
                stale_segments, replace(labeller, with_tables=True), len(attempts)
            )
        )
        updates = _get_boundary_states(attempts[-1])
        boundaries = boundaries.superseded_by(
            _flag_stale_segments(
                boundaries.rows.select(*updates.columns).union(updates)
            ),
            slices_to_redo=stale_slices,
        )
        if boundaries.metrics["slices_to_redo"]:
            boundaries = boundaries.superseded_by(
                _with_forecasts(boundaries.rows, labeller.policy),
                slices_to_redo=stale_slices,
            )
    labelled = union_snapshots(attempts).where(F.col("status").isNotNull())
    if len(attempts) > 1:
        # Safe to broadcast: at most one segment per slice was relabelled.
        final_attempts = boundaries.rows.where(F.col("attempt") > 0).select(
            *_PIECE, F.col("attempt").alias("final")
        )
        labelled = labelled.join(F.broadcast(final_attempts), _PIECE, "left")
        labelled = labelled.where(F.col("attempt") == F.coalesce("final", F.lit(0)))
    return labelled, boundaries.rows


def label_calls(
    calls: DataFrame, policy: GuardPolicy = DEFAULT_POLICY, slices: int | None = None
) -> DataFrame:
    """Deduplicate calls and add `status` and `outage_id`, processing each scope in `(ts, call_id)` order.

    `calls` must contain `CALL_COLUMNS`. `slices` defaults to the number of shuffle partitions.
    """
    labelled, _ = _label_until_converged(
        _assign_lanes(calls.distinct(), policy),
        _Labeller(policy, all_seams=False),
        slices,
    )
    return labelled.select(*calls.columns, "status", "outage_id")


def label_next_calls(
    calls: DataFrame,
    guard_states: DataFrame | None,
    policy: GuardPolicy = DEFAULT_POLICY,
    slices: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Label an incremental batch, and return its calls with their `status` and the updated guard states.

    `calls` must be deduplicated and later than all previous batches. `guard_states` is the
    `(lane, state)` table returned for the previous batch. A lane is evicted from it once its quota
    usage has expired, unless it has errors, which never expire.
    """
    start_micros = calls.agg(F.min(F.unix_micros("ts"))).first()[0]
    inputs = _assign_lanes(calls, policy)
    if guard_states is None:
        guard_states = inputs.select("lane", F.col("entry_state").alias("state")).limit(
            0
        )
    if start_micros is None:
        return calls.withColumn("status", F.lit(None).cast("string")), guard_states
    initial_states = guard_states.toDF("lane", "entry_state").withColumns(
        {"at": F.lit(start_micros - 1), "call_id": F.lit(0)}
    )
    inputs = inputs.unionByName(initial_states, allowMissingColumns=True)
    labelled, boundaries = _label_until_converged(
        inputs, _Labeller(policy, all_seams=True), slices
    )
    final_states = (
        boundaries.where("ends_lane")
        .select("lane", F.col("exit_state").alias("state"))
        .dropna()
    )
    return labelled.select(*calls.columns, "status"), final_states


def summarize_outages(labelled_calls: DataFrame) -> DataFrame:
    """Return one row per outage, from the failure that opened the circuit breaker to the scope's next success."""
    status = F.col("status")
    is_opening_call = F.col("call_id") == F.col("outage_id")
    per_account = (
        labelled_calls.where(F.col("outage_id").isNotNull())
        .groupBy("scope_id", "outage_id", quota_key(F.col("account_id")))
        .agg(
            F.max(F.when(is_opening_call, F.col("ts"))).alias("opened_at"),
            F.max(F.when(status == "OK", F.col("ts"))).alias("recovered_at"),
            F.count_if((status == "DATABASE_ERROR") & ~is_opening_call).alias(
                "failed_trials"
            ),
            F.count_if(status == "CIRCUIT_OPEN").alias("blocked_calls"),
        )
    )
    return per_account.groupBy(
        "scope_id", F.col("outage_id").alias("opening_call_id")
    ).agg(
        F.max("opened_at").alias("opened_at"),
        F.max("recovered_at").alias("recovered_at"),
        F.sum("failed_trials").alias("failed_trials"),
        F.sum("blocked_calls").alias("blocked_calls"),
        F.count_if(F.col("blocked_calls") > 0).alias("blocked_accounts"),
    )
