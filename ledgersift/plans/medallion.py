"""Jobs that build the medallion tables and assess account risk."""

from pyspark.sql import DataFrame, SparkSession

from ledgersift.operators import profiles
from ledgersift.plans.layers import (
    build_tables,
    land_csv,
    read_silver,
    refresh,
    store_bronze,
    store_silver,
)
from ledgersift.sources.inputs import read_input
from ledgersift.sources.layout import GOLD
from ledgersift.sources.warehouse import Warehouse


def bronze_ingest(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Ingest the source CSV files into the bronze table without dropping any data rows."""
    return store_bronze(
        warehouse or Warehouse.scratch(spark), land_csv(spark, data_dir)
    )


def silver_build(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Clean and deduplicate the raw ledger into the silver table."""
    return store_silver(
        warehouse or Warehouse.scratch(spark), read_input(spark, data_dir, "ledger_raw")
    )


def gold_build(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Aggregate the silver table into the gold table of risk profiles."""
    return build_tables(spark, data_dir, warehouse).table(GOLD)


def medallion_refresh(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run an idempotent full refresh of bronze, silver and gold from the source CSV files."""
    warehouse = warehouse or Warehouse.scratch(spark)
    return refresh(
        spark,
        land_csv(spark, data_dir),
        warehouse.namespace,
        warehouse.table_format,
        warehouse.location,
    )


def risk_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every account's risk profile directly from the raw ledger without writing any tables."""
    return profiles.build_risk_profiles(read_silver(spark, data_dir))


def severity_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's total balance discrepancy and its severity."""
    profiles_with_severity = profiles.with_severity(risk_profiles(spark, data_dir))
    return profiles_with_severity.select(
        "account_id", "total_discrepancy_amount", "severity"
    )
