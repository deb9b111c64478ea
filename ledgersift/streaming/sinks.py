"""Checkpointed, exactly-once streaming sinks for warehouse tables.

With a `trigger_interval` such as "1 minute", a stream keeps running. Without one, it processes all
available input and stops.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ledgersift.session import default_settings, is_local
from ledgersift.sources.files import SharedPath
from ledgersift.sources.scratch import scratch_scope, snapshot
from ledgersift.sources.warehouse import Warehouse

BATCH_ID = "batch_id"

_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _state_store_settings(spark: SparkSession) -> dict[str, str]:
    """Return RocksDB state store settings. Some jobs have unbounded state, so it is kept on disk, not on the heap."""
    settings = {
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    if is_local(spark):
        # Each shuffle partition commits its own state store, and Spark defaults to 200 partitions.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return settings


def _build_stream_writer(
    rows: DataFrame, warehouse: Warehouse, table: str, trigger_interval: str | None
) -> DataStreamWriter:
    writer = rows.writeStream.option(
        "checkpointLocation", warehouse.path(f"{table}_checkpoint")
    )
    return (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )


def append_to_table(
    rows: DataFrame,
    warehouse: Warehouse,
    table: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append a stream to a table."""
    SharedPath(warehouse.spark, warehouse.path(table)).make_folder()
    writer = _build_stream_writer(rows, warehouse, table, trigger_interval).format(
        warehouse.table_format
    )
    with default_settings(rows.sparkSession, _state_store_settings(rows.sparkSession)):
        return writer.option("path", warehouse.path(table)).toTable(
            warehouse.qualified(table)
        )


def for_each_batch(
    rows: DataFrame,
    output_mode: str,
    write_batch: Callable[[DataFrame, int], None],
    warehouse: Warehouse,
    table: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Pass each micro-batch to `write_batch`, which must be idempotent for a given batch ID.

    The batch is materialized and read back through the warehouse's session, so it can be reused and
    its joins get adaptive query execution, which Spark disables in a stateful stream's own session.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(warehouse.spark):
            snapshot_path = str(snapshot(batch_df).folder)
            write_batch(
                warehouse.spark.read.schema(batch_df.schema).parquet(snapshot_path),
                batch_id,
            )

    writer = _build_stream_writer(rows, warehouse, table, trigger_interval).outputMode(
        output_mode
    )
    with default_settings(rows.sparkSession, _state_store_settings(rows.sparkSession)):
        return writer.foreachBatch(process_batch).start()


def append_batch(
    warehouse: Warehouse, table: str, rows: DataFrame, batch_id: int
) -> None:
    """Append a batch as its own partition, which is overwritten if the batch is retried."""
    warehouse.put_partition(table, rows, BATCH_ID, batch_id)
