"""Backfills that replay a complete log through a streaming job.

The log is moved, unchanged, into a landing directory in several batches. After each batch, the job
resumes from its checkpoint and stops once it has caught up, like a scheduled incremental run.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgersift.session import default_settings
from ledgersift.sources import csv_files
from ledgersift.sources.files import SharedPath
from ledgersift.sources.scratch import create_scratch_folder
from ledgersift.streaming.clock import build_end_of_input_record

MIN_BATCHES = 3
ROWS_PER_CORE_PER_BATCH = 2_000_000

# Controls whether a run ends with a no-data micro-batch to close windows. The next replay batch would close them anyway.
_NO_DATA_BATCHES_CONF = "spark.sql.streaming.noDataMicroBatches.enabled"


def _assign_replay_batch(df: DataFrame, position: Column, min_batches: int) -> Column:
    """Label rows by equal-width buckets of `position`, using more batches if the log is large for the cluster."""
    row_count, min_position, max_position = (
        df.agg(F.count("*"), F.min(position), F.max(position)).fillna(0).first()
    )
    rows_per_batch = (
        ROWS_PER_CORE_PER_BATCH * df.sparkSession.sparkContext.defaultParallelism
    )
    num_batches = max(min_batches, row_count // rows_per_batch + 1)
    batch_number = F.least(
        F.width_bucket(position, F.lit(min_position), F.lit(max_position), num_batches),
        F.lit(num_batches),
    )
    return F.lpad(batch_number.cast("string"), len(str(num_batches)), "0")


def _await_and_stop(query: StreamingQuery) -> None:
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _replay_batches(
    spark: SparkSession,
    staging_dir: SharedPath,
    start_query: Callable[[str], StreamingQuery],
) -> None:
    landing_dir = create_scratch_folder(spark, "inbox")
    for batch_index, name in enumerate(
        name for name in staging_dir.names() if name.startswith("wave=")
    ):
        if batch_index:
            with default_settings(spark, {_NO_DATA_BATCHES_CONF: "false"}):
                query = start_query(str(landing_dir))
            _await_and_stop(query)
        (staging_dir / name).move_to(landing_dir / name)
    _await_and_stop(start_query(str(landing_dir)))
    landing_dir.remove()


def replay_log(
    log: DataFrame,
    arrival_col: str,
    start_query: Callable[[DataFrame], StreamingQuery],
    min_batches: int = MIN_BATCHES,
) -> None:
    """Replay a log through a streaming job in `arrival_col` order, then signal the end of input."""
    spark = log.sparkSession
    batch_label = _assign_replay_batch(log, F.unix_micros(arrival_col), min_batches)
    staging_dir = create_scratch_folder(spark, "replay") / "waves"
    batched_df = log.union(build_end_of_input_record(log, arrival_col)).withColumn(
        "wave", batch_label
    )
    batched_df.write.partitionBy("wave").parquet(str(staging_dir))
    reader = spark.readStream.schema(log.schema).option("recursiveFileLookup", "true")
    _replay_batches(
        spark, staging_dir, lambda landing_dir: start_query(reader.parquet(landing_dir))
    )


def replay_files(
    lines_df: DataFrame,
    start_query: Callable[[str], StreamingQuery],
    min_batches: int = MIN_BATCHES,
) -> None:
    """Replay all archived CSV lines as batches of files for a job that watches a landing directory."""
    staging_dir = create_scratch_folder(lines_df.sparkSession, "replay") / "waves"
    csv_files.write_landing_files(
        lines_df.withColumn(
            "wave", _assign_replay_batch(lines_df, F.col("file_id"), min_batches)
        ),
        str(staging_dir),
        "wave",
    )
    _replay_batches(lines_df.sparkSession, staging_dir, start_query)
