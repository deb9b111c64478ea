"""Individual stages of the ledger pipeline, for inspecting the output of each transformation."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgersift.operators import cleanse
from ledgersift.plans.layers import land_csv, read_valid_rows, store_silver
from ledgersift.sources import csv_files
from ledgersift.sources.inputs import read_input
from ledgersift.sources.layout import BRONZE, SILVER
from ledgersift.sources.warehouse import Warehouse


def ledger_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed CSV files with the declared schema, without writing a table."""
    return csv_files.read_ledger_csv(spark, land_csv(spark, data_dir))


def table_overwrite(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite the bronze table with already typed ledger data."""
    return (warehouse or Warehouse.scratch(spark)).replace(
        BRONZE, read_input(spark, data_dir, "ledger_raw")
    )


def table_scan(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the silver table, then read it back by name as a downstream job would."""
    warehouse = warehouse or Warehouse.scratch(spark)
    store_silver(warehouse, read_input(spark, data_dir, "ledger_raw"))
    return warehouse.table(SILVER).select(*cleanse.SILVER_COLUMNS)


def standardize_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the raw columns, trim IDs and normalize the transaction type, without dropping rows."""
    return cleanse.standardize(read_input(spark, data_dir, "ledger_raw"))


def integrity_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the standardized rows that have a valid amount and both account IDs."""
    return read_valid_rows(spark, data_dir)


def balance_discrepancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the discrepancy between the originator's balance change and the amount to each valid row."""
    return cleanse.with_discrepancy(integrity_filter(spark, data_dir))


def high_risk_type_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the valid rows that are transfers or withdrawals."""
    return cleanse.with_high_risk_flag(integrity_filter(spark, data_dir))


def ingest_stamp(
    spark: SparkSession, data_dir: str, at: datetime | None = None
) -> DataFrame:
    """Add the same ingestion timestamp to every valid row in this run."""
    return cleanse.with_ingestion_timestamp(integrity_filter(spark, data_dir), at)


def dedup_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically deduplicate the valid rows to one per transaction."""
    return cleanse.deduplicate(integrity_filter(spark, data_dir))
