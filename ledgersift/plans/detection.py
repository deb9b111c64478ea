"""Money laundering detection jobs. Keyword arguments are forwarded to the operator and documented there."""

from pyspark.sql import DataFrame, SparkSession

from ledgersift.operators import alerts, cycles, trails, typologies
from ledgersift.plans.layers import read_silver, read_transactions, read_valid_rows


def structuring_alerts(spark: SparkSession, data_dir: str, **thresholds) -> DataFrame:
    """Detect funds split into repeated transfers or withdrawals just under a reporting threshold."""
    return typologies.structuring_episodes(
        read_transactions(spark, data_dir), **thresholds
    )


def fan_in_fan_out(spark: SparkSession, data_dir: str, **thresholds) -> DataFrame:
    """Detect accounts that receive transfers from, or send them to, many counterparties in one day."""
    return typologies.detect_fan_patterns(
        read_transactions(spark, data_dir), **thresholds
    )


def dormant_reactivations(
    spark: SparkSession, data_dir: str, **thresholds
) -> DataFrame:
    """Detect accounts that make a transfer or withdrawal after at least a week of inactivity."""
    return typologies.dormant_reactivations(
        read_transactions(spark, data_dir), **thresholds
    )


def amount_outliers(spark: SparkSession, data_dir: str, **thresholds) -> DataFrame:
    """Detect transaction amounts far above the originating account's median."""
    return typologies.amount_outliers(read_transactions(spark, data_dir), **thresholds)


def pass_through_transfers(
    spark: SparkSession, data_dir: str, **thresholds
) -> DataFrame:
    """Detect money mule activity: incoming transfers paid out almost in full within a day."""
    return trails.fundings(read_valid_rows(spark, data_dir), **thresholds)


def layering_chains(spark: SparkSession, data_dir: str, **thresholds) -> DataFrame:
    """Trace each pass-through payment back through mule accounts to its source account."""
    return trails.trace_layering_chains(
        pass_through_transfers(spark, data_dir, **thresholds)
    )


def round_trip_cycles(spark: SparkSession, data_dir: str, **thresholds) -> DataFrame:
    """Detect transfers that return to their sender through one or two intermediaries within three days."""
    return cycles.round_trips(read_valid_rows(spark, data_dir), **thresholds)


def trace_flagged_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace funds from system-flagged transfers forward in time, through any number of accounts."""
    return trails.trace_flagged_money(read_silver(spark, data_dir))


def account_alert_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate alerts per account, so that accounts matching several patterns can be reviewed first."""
    return alerts.alert_digest(read_transactions(spark, data_dir))
