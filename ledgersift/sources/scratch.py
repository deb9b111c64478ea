"""Intermediate tables in the cluster's shared checkpoint directory.

Lineage is truncated by writing Parquet and reading it back. This survives executor loss and gives
the planner accurate size statistics, so a join side is broadcast only if it is actually small.
"""

import functools
import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from pathlib import Path
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from ledgersift.session import is_local
from ledgersift.sources.files import ManagedFolder

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder in `spark.checkpoint.dir`. Only a local session may do without one."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return Path(tempfile.gettempdir()).resolve().as_uri()


@functools.cache
def _session_folder(spark: SparkSession, root: str) -> str:
    folder = ManagedFolder(spark, root, "ledgersift")
    folder.remove_at_exit()
    return str(folder)


def create_scratch_folder(spark: SparkSession, prefix: str) -> ManagedFolder:
    """Create a shared directory that is deleted when its `scratch_scope` ends, or otherwise at application exit."""
    return ManagedFolder(
        spark,
        _scope_folder.get() or _session_folder(spark, get_checkpoint_root(spark)),
        prefix,
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete this scope's scratch data on exit, so it does not accumulate in long-running applications."""
    folder = create_scratch_folder(spark, "scope")
    token = _scope_folder.set(str(folder))
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.remove()


@dataclass(frozen=True)
class Snapshot:
    """A materialized intermediate table and the metrics observed while writing it."""

    rows: DataFrame
    metrics: dict[str, Any]
    folder: ManagedFolder

    def discard(self) -> None:
        """Delete the snapshot's files. Call only once nothing depends on `rows`."""
        self.folder.remove()

    def superseded_by(self, rows: DataFrame, **metrics: Column) -> "Snapshot":
        """Materialize the next iteration's state, then discard this snapshot."""
        next_snapshot = snapshot(rows, **metrics)
        self.discard()
        return next_snapshot


def snapshot(rows: DataFrame, **metrics: Column) -> Snapshot:
    """Materialize `rows` to Parquet, collecting `metrics` in the same pass."""
    spark = rows.sparkSession
    folder = create_scratch_folder(spark, "table")
    observation = Observation()
    if metrics:
        rows = rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    rows.write.mode("append").parquet(str(folder))
    materialized_df = spark.read.schema(rows.schema).parquet(str(folder))
    return Snapshot(materialized_df, observation.get if metrics else {}, folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize `rows` to avoid recomputation in a plan that reads them several times."""
    return snapshot(rows).rows


def union_snapshots(snapshots: Sequence[Snapshot]) -> DataFrame:
    """Union any number of snapshots with the same schema in a single scan."""
    first_df = snapshots[0].rows
    return first_df.sparkSession.read.schema(first_df.schema).parquet(
        *(str(snap.folder) for snap in snapshots)
    )
