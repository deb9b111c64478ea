"""The medallion layers that jobs read from: typed rows (bronze), transactions (silver), profiles (gold)."""

from pyspark.sql import DataFrame, SparkSession

from ledgersift.operators import cleanse, profiles
from ledgersift.sources import csv_files
from ledgersift.sources.inputs import read_input
from ledgersift.sources.layout import BRONZE, GOLD, SILVER
from ledgersift.sources.scratch import create_scratch_folder
from ledgersift.sources.warehouse import Warehouse, range_partition_and_sort


def store_bronze(warehouse: Warehouse, csv_path: str) -> DataFrame:
    """Overwrite the bronze table from the CSV files at `csv_path`."""
    return warehouse.replace(
        BRONZE, csv_files.read_ledger_csv(warehouse.spark, csv_path)
    )


def store_silver(warehouse: Warehouse, bronze: DataFrame | None = None) -> DataFrame:
    """Overwrite the silver table from `bronze`, which defaults to the stored bronze table.

    Each file holds a range of accounts, so a lookup reads only one or two files. Range partitioning
    uses the full key, so a skewed account is still spread across many tasks.
    """
    silver = cleanse.to_sorted_silver(
        warehouse.table(BRONZE) if bronze is None else bronze
    )
    return warehouse.replace(SILVER, cleanse.with_ingestion_timestamp(silver))


def store_gold(warehouse: Warehouse) -> DataFrame:
    """Overwrite the gold table from the stored silver table."""
    return warehouse.replace(
        GOLD,
        range_partition_and_sort(
            profiles.build_risk_profiles(warehouse.table(SILVER)), "account_id"
        ),
    )


def refresh_tables(warehouse: Warehouse, ledger: DataFrame) -> DataFrame:
    """Overwrite bronze with typed ledger rows, rebuild silver and then gold, and return gold.

    Each layer is built from the stored upstream layer and replaced atomically. A failure leaves the
    layer being written and all downstream layers unchanged. The run can then be retried, or
    resumed with `store_silver` or `store_gold`.
    """
    warehouse.replace(BRONZE, ledger)
    store_silver(warehouse)
    return store_gold(warehouse)


def refresh(
    spark: SparkSession,
    csv_path: str,
    namespace: str,
    table_format: str = "parquet",
    location: str | None = None,
) -> DataFrame:
    """Rebuild all three tables from CSV files using `refresh_tables`, and return gold."""
    warehouse = Warehouse.open(spark, namespace, location, table_format)
    return refresh_tables(warehouse, csv_files.read_ledger_csv(spark, csv_path))


def read_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute silver transactions from `ledger_raw` without writing a table."""
    return cleanse.to_silver(read_input(spark, data_dir, "ledger_raw"))


def read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the five key columns of `read_silver`, which are cheaper to compute."""
    return cleanse.distinct_transactions(read_input(spark, data_dir, "ledger_raw"))


def read_valid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid rows of `ledger_raw`, including duplicates, for jobs that need no deduplication."""
    return cleanse.valid_rows(read_input(spark, data_dir, "ledger_raw"))


def build_tables(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> Warehouse:
    """Build the silver and gold tables from `ledger_raw`, for jobs that query them."""
    warehouse = warehouse or Warehouse.scratch(spark)
    store_silver(warehouse, read_input(spark, data_dir, "ledger_raw"))
    store_gold(warehouse)
    return warehouse


def land_csv(spark: SparkSession, data_dir: str) -> str:
    """Write `ledger_lines` as CSV files to a new landing directory and return its path."""
    landing_dir = str(create_scratch_folder(spark, "landing") / "files")
    csv_files.write_landing_files(
        read_input(spark, data_dir, "ledger_lines"), landing_dir
    )
    return landing_dir
