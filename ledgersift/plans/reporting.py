"""Reports on the ledger: reconciliation, activity, history and exports."""

from pyspark.sql import DataFrame, SparkSession

from ledgersift.operators import activity, profiles, reconciliation
from ledgersift.plans.layers import read_silver, read_transactions
from ledgersift.sources.warehouse import Warehouse, clustered


def profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of risk profiles, with an end-of-day version for each day a profile changed."""
    return profiles.build_profile_history(read_silver(spark, data_dir))


def masked_ledger_export(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Export transactions for external auditors, partitioned by day, with all account IDs masked."""
    masked_df = clustered(activity.masked_ledger(read_silver(spark, data_dir)), "day")
    return (warehouse or Warehouse.scratch(spark)).export(
        "masked_ledger", masked_df, partition_by="day"
    )


def discrepancy_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each severe account's transactions with discrepancies, and whether they fall within the lookup limit."""
    return reconciliation.get_discrepancy_evidence(read_silver(spark, data_dir))


def two_sided_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile both parties' balances to separate posting errors from valid credits flagged by the debit-only rule."""
    return reconciliation.reconcile_both_parties(read_silver(spark, data_dir))


def balance_continuity_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unexplained balance changes between an account's consecutive transactions."""
    return reconciliation.find_continuity_breaks(read_silver(spark, data_dir))


def account_flow_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate inflows and outflows per account, including receive-only accounts."""
    return activity.flow_profiles(read_transactions(spark, data_dir))


def top_counterparties(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return each account's top beneficiaries by volume and their share of its outflow."""
    return activity.top_counterparties(read_transactions(spark, data_dir), count)


def daily_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report volume, active accounts, flags and discrepancies by day and type, with subtotals."""
    return activity.daily_summary(read_silver(spark, data_dir))


def flag_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure fraud detection precision and recall for the system flag, high-risk types and discrepancy rule."""
    return activity.signal_quality(read_silver(spark, data_dir))


def velocity_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's activity over rolling one-day and one-week windows, which profiles do not cover."""
    return activity.velocity_windows(read_transactions(spark, data_dir))


def mask_anonymity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct accounts per masked ID and day in the export, to find masks that identify a single account."""
    return activity.mask_anonymity(read_transactions(spark, data_dir))
