"""A recovery drill that uses fault injection to show that the ledger tables stay readable after failed refreshes."""

from dataclasses import dataclass

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgersift.operators.profiles import MEASURES
from ledgersift.plans.layers import refresh_tables
from ledgersift.sources.inputs import LEDGER_COLUMNS, read_input
from ledgersift.sources.layout import GOLD, SILVER
from ledgersift.sources.scratch import Snapshot, union_snapshots, snapshot
from ledgersift.sources.warehouse import Warehouse

_DRILL_FAILURE = "the recovery drill stopped this write on purpose"


@dataclass(frozen=True)
class _FailingWarehouse(Warehouse):
    """A warehouse that injects a failure into the last task of any overwrite of `failing_table`."""

    failing_table: str = ""

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        if name == self.failing_table:
            failing_df = self.spark.range(1, numPartitions=1).where(
                F.assert_true(F.col("id") < 0, _DRILL_FAILURE).isNull()
            )
            df = df.unionByName(failing_df.select(), allowMissingColumns=True)
        return super().replace(name, df)


def _simulate_refresh_failure(
    warehouse: Warehouse, ledger: DataFrame, table: str
) -> None:
    warehouse_args = (
        warehouse.spark,
        warehouse.namespace,
        warehouse.location,
        warehouse.table_format,
    )
    try:
        refresh_tables(_FailingWarehouse(*warehouse_args, failing_table=table), ledger)
    except SparkRuntimeException as error:
        if _DRILL_FAILURE not in str(error):
            raise
    else:
        raise RuntimeError(f"the refresh did not report that writing {table} failed")


def _snapshot_tables(warehouse: Warehouse, phase: str) -> Snapshot:
    silver_counts = (
        warehouse.table(SILVER)
        .groupBy("originator_id")
        .count()
        .toDF("account_id", "silver_rows")
    )
    accounts = silver_counts.join(warehouse.table(GOLD), "account_id", "left")
    return snapshot(
        accounts.select(
            F.lit(phase).alias("phase"), "account_id", "silver_rows", *MEASURES
        )
    )


def refresh_recovery(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Refresh the tables from an updated ledger three times, and return a snapshot of their state after each run.

    The first run injects a failure into the silver write, and the second into the gold write. The
    third completes the refresh with no repair between runs.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    ledger = read_input(spark, data_dir, "ledger_raw")
    refresh_tables(warehouse, ledger)
    updated_ledger = ledger.union(
        read_input(spark, data_dir, "ledger_feed").select(*LEDGER_COLUMNS)
    )
    snapshots = []
    for table in (SILVER, GOLD):
        _simulate_refresh_failure(warehouse, updated_ledger, table)
        snapshots.append(_snapshot_tables(warehouse, f"{table.upper()}_FAILED"))
    refresh_tables(warehouse, updated_ledger)
    return union_snapshots([*snapshots, _snapshot_tables(warehouse, "COMPLETE")])
