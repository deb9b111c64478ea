"""Approximate aggregation jobs that use bounded-size sketches with a small, known error."""

from pyspark.sql import DataFrame, SparkSession

from ledgersift.operators import sketches, traces
from ledgersift.plans.layers import read_valid_rows
from ledgersift.sources.inputs import read_input
from ledgersift.sources.warehouse import Warehouse


def approx_active_accounts(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store daily account sketches and use them to estimate daily and weekly active accounts."""
    daily_sketches = sketches.build_daily_account_sketches(
        read_valid_rows(spark, data_dir)
    )
    return sketches.estimate_active_accounts(
        (warehouse or Warehouse.scratch(spark)).replace(
            "account_sketches", daily_sketches
        )
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount quantiles per transaction type, for setting alert thresholds."""
    return sketches.estimate_amount_quantiles(read_valid_rows(spark, data_dir))


def heavy_hitter_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent originators and beneficiaries in the raw ledger."""
    return sketches.find_heavy_hitters(read_valid_rows(spark, data_dir))


def node_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily latency quantiles for each stage of an investigation."""
    return traces.estimate_latency_quantiles(read_input(spark, data_dir, "node_steps"))
