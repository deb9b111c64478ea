"""The ledger's transaction key, step-to-time conversions and severity classification."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgersift.functions.clock import period_index

# The ledger has no transaction id, so these columns form the natural key of a transaction.
TRANSACTION_KEY = ("step", "tx_type", "amount", "originator_id", "beneficiary_id")

# The same key with the account first. Grouping in this order leaves rows sorted for account lookups.
ACCOUNT_FIRST_KEY = ("originator_id", "step", "amount", "beneficiary_id", "tx_type")

# Each step is one hour. This is the start of step 1, in hours since the Unix epoch.
START_EPOCH_HOUR = int(datetime(2025, 3, 1, tzinfo=UTC).timestamp()) // 3600
STEPS_PER_DAY = 24

# Transaction types that move funds to where the bank can no longer trace them.
HIGH_RISK_TYPES = ("TRANSFER", "CASH_OUT")


def day_of(step: Column) -> Column:
    """Return the day number of a step. Steps 1 to 24 are day 1."""
    return F.ceil(step / STEPS_PER_DAY).cast("int")


def step_start(step: Column) -> Column:
    """Return the start timestamp of a step."""
    return F.timestamp_seconds((step.cast("long") - 1 + START_EPOCH_HOUR) * 3600)


def timestamp_to_step(timestamp: Column) -> Column:
    """Return the step that contains a timestamp."""
    return (period_index(timestamp, 3600) - START_EPOCH_HOUR + 1).cast("int")


def classify_severity(total_discrepancy: Column) -> Column:
    """Return NONE if an account's ledger reconciles, SEVERE if not, or UNKNOWN if it cannot be checked."""
    return (
        F.when(total_discrepancy > 0, "SEVERE")
        .when(total_discrepancy == 0, "NONE")
        .otherwise("UNKNOWN")
    )


def explode_parties() -> Column:
    """Explode a transaction into originator and beneficiary rows with `account_id` and `is_sender`."""
    sender = F.struct(
        F.col("originator_id").alias("account_id"), F.lit(True).alias("is_sender")
    )
    receiver = F.struct(
        F.col("beneficiary_id").alias("account_id"), F.lit(False).alias("is_sender")
    )
    return F.inline(F.array(sender, receiver))


def latest_first_order() -> list[Column]:
    """Return the latest-first sort order for an account's transactions. Silver keys are unique, so there are no ties."""
    return [
        F.desc_nulls_last("step"),
        F.asc_nulls_last("tx_type"),
        F.asc_nulls_last("amount"),
        F.asc_nulls_last("beneficiary_id"),
    ]
