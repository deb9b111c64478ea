"""Standardize, validate and deduplicate raw ledger rows (bronze) into transactions (silver)."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersift.functions.ledger import (
    HIGH_RISK_TYPES,
    ACCOUNT_FIRST_KEY,
    TRANSACTION_KEY,
)
from ledgersift.functions.money import is_finite
from ledgersift.operators.skew import split_hot_keys

# Bronze column name -> silver column name.
SILVER_COLUMN_MAPPING = {
    "step": "step",
    "type": "tx_type",
    "amount": "amount",
    "nameorig": "originator_id",
    "oldbalanceorg": "old_balance_orig",
    "newbalanceorig": "new_balance_orig",
    "namedest": "beneficiary_id",
    "oldbalancedest": "old_balance_dest",
    "newbalancedest": "new_balance_dest",
    "isfraud": "is_actual_fraud",
    "isflaggedfraud": "is_system_flagged",
}

DETAIL_COLUMNS = tuple(
    name for name in SILVER_COLUMN_MAPPING.values() if name not in TRANSACTION_KEY
)
SILVER_COLUMNS = (
    *SILVER_COLUMN_MAPPING.values(),
    "orig_balance_discrepancy",
    "is_high_risk_tx_type",
)


def standardize(bronze: DataFrame) -> DataFrame:
    """Rename columns to the silver schema, trim the ids, and trim and upper-case the type."""
    return bronze.withColumnsRenamed(SILVER_COLUMN_MAPPING).withColumns(
        {
            "tx_type": F.upper(F.trim("tx_type")),
            "originator_id": F.trim("originator_id"),
            "beneficiary_id": F.trim("beneficiary_id"),
        }
    )


def is_valid() -> Column:
    """Check that a standardized row has a finite amount >= 0 and both ids. A null result means invalid."""
    amount = F.col("amount")
    has_valid_amount = (amount >= 0) & is_finite(amount)
    return (
        has_valid_amount
        & (F.col("originator_id") != "")
        & (F.col("beneficiary_id") != "")
    )


def valid_rows(bronze: DataFrame) -> DataFrame:
    """Return the standardized rows that pass validation, including duplicates."""
    return standardize(bronze).where(is_valid())


def with_discrepancy(df: DataFrame) -> DataFrame:
    """Add the originator's balance discrepancy: abs(old balance - amount - new balance).

    Every type is treated as a debit, so a correctly booked credit has a discrepancy of twice its
    amount. The value is unrounded, and null unless both balances are finite.
    """
    old_balance = F.col("old_balance_orig")
    new_balance = F.col("new_balance_orig")
    abs_diff = F.abs(old_balance - F.col("amount") - new_balance)
    return df.withColumn(
        "orig_balance_discrepancy",
        F.when(is_finite(old_balance) & is_finite(new_balance), abs_diff),
    )


def with_high_risk_flag(
    df: DataFrame, types: Sequence[str] = HIGH_RISK_TYPES
) -> DataFrame:
    """Add `is_high_risk_tx_type`: 1 for the given types and 0 for any other, including null."""
    flag = F.coalesce(F.col("tx_type").isin(*types).cast("int"), F.lit(0))
    return df.withColumn("is_high_risk_tx_type", flag)


def with_audit_columns(df: DataFrame) -> DataFrame:
    """Add the derived silver columns: the balance discrepancy and the high-risk flag."""
    return with_high_risk_flag(with_discrepancy(df))


def with_ingestion_timestamp(
    df: DataFrame, timestamp: datetime | None = None
) -> DataFrame:
    """Add a constant `ingested_at` column, defaulting to the current timestamp."""
    return df.withColumn(
        "ingested_at", F.current_timestamp() if timestamp is None else F.lit(timestamp)
    )


def deduplicate(df: DataFrame) -> DataFrame:
    """Keep the first standardized row per transaction key, ordered by the detail columns with nulls last.

    Duplicates may conflict, so a deterministic tie-break keeps profiles reproducible. Partial
    aggregation collapses duplicates before the shuffle, however many there are.
    """
    sort_cols = []
    for name in DETAIL_COLUMNS:
        sort_cols += [F.col(name).isNull().alias(f"{name}_is_missing"), name]
    deduplicated = df.groupBy(*ACCOUNT_FIRST_KEY).agg(
        F.min(F.struct(*sort_cols)).alias("least")
    )
    return deduplicated.select(*TRANSACTION_KEY, "least.*").select(
        *SILVER_COLUMN_MAPPING.values()
    )


def to_silver(bronze: DataFrame) -> DataFrame:
    """Return valid, deduplicated transactions with their audit columns."""
    return with_audit_columns(deduplicate(valid_rows(bronze)))


def to_sorted_silver(bronze: DataFrame) -> DataFrame:
    """Return the `to_silver` rows, range-partitioned and sorted by `ACCOUNT_FIRST_KEY` in one shuffle.

    Range partitioning co-locates duplicates, so they are removed within each partition. Hot keys
    are deduplicated beforehand to avoid skewed tasks.
    """
    df, hot_df = split_hot_keys(
        valid_rows(bronze).select(*SILVER_COLUMN_MAPPING.values()), ACCOUNT_FIRST_KEY
    )
    if hot_df is not None:
        df = df.union(deduplicate(hot_df))
    deduplicated = deduplicate(df.repartitionByRange(*ACCOUNT_FIRST_KEY))
    return with_audit_columns(deduplicated.sortWithinPartitions(*ACCOUNT_FIRST_KEY))


def distinct_transactions(bronze: DataFrame) -> DataFrame:
    """Return only the transaction keys of `to_silver`, skipping the other six columns and the sort."""
    return valid_rows(bronze).select(*TRANSACTION_KEY).distinct()


def transfers_between_accounts(transactions: DataFrame) -> DataFrame:
    """Return transfers, excluding self-transfers."""
    is_transfer = F.col("tx_type") == "TRANSFER"
    return transactions.where(
        is_transfer & (F.col("originator_id") != F.col("beneficiary_id"))
    )


def dated_transfers(transactions: DataFrame) -> DataFrame:
    """Return transfers with a non-null step, excluding self-transfers."""
    return transfers_between_accounts(transactions).where(F.col("step").isNotNull())
