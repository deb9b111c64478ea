"""Data quality jobs that report the rows rejected or deduplicated before the silver layer."""

from pyspark.sql import DataFrame, SparkSession

from ledgersift.functions.money import to_double
from ledgersift.operators import quality
from ledgersift.plans.layers import build_tables
from ledgersift.sources.inputs import read_input
from ledgersift.sources.layout import GOLD, SILVER
from ledgersift.sources.scratch import materialize
from ledgersift.sources.warehouse import Warehouse


def csv_validation(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Quarantine CSV lines that fail schema validation, and count valid and invalid lines per file."""
    warehouse = warehouse or Warehouse.scratch(spark)
    lines = read_input(spark, data_dir, "ledger_lines")
    file_summaries = materialize(quality.summarize_files(lines))
    invalid_lines = warehouse.replace(
        "quarantined_lines", quality.offending_lines(lines, file_summaries)
    )
    warehouse.replace("line_counts", quality.line_counts(file_summaries, invalid_lines))
    return invalid_lines


def rejected_transactions(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Quarantine rows that fail the integrity filter, recording a rejection reason for each."""
    rejected_df = quality.rejected_rows(read_input(spark, data_dir, "ledger_raw"))
    return (warehouse or Warehouse.scratch(spark)).replace(
        "rejected_transactions", rejected_df
    )


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate transactions, since a profile can depend on which record deduplication keeps."""
    return quality.find_duplicate_conflicts(read_input(spark, data_dir, "ledger_raw"))


def layer_reconciliation(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compute control totals from bronze, and fail if the stored silver and gold tables do not match them.

    If `warehouse` is provided, its existing tables are validated. Otherwise, both tables are built first.
    """
    warehouse = warehouse or build_tables(spark, data_dir)
    totals = materialize(
        quality.compute_control_totals(read_input(spark, data_dir, "ledger_raw"))
    )
    quality.check_layers(totals, warehouse.table(SILVER), warehouse.table(GOLD))
    return totals.withColumns(
        {name: to_double(name) for name in ("duplicate_amount", "silver_amount")}
    )
