"""Per-account summary of alerts from multiple detectors, for investigation triage."""

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersift.operators import cycles, trails, typologies
from ledgersift.sources.scratch import materialize

# Pattern name -> (detector, account column, step column).
PATTERNS = {
    "structuring_episodes": (
        typologies.structuring_episodes,
        "account_id",
        "last_step",
    ),
    "pass_throughs": (trails.fundings, "originator_id", "step"),
    "round_trips": (cycles.round_trips, "account_id", "return_step"),
    "reactivations": (typologies.dormant_reactivations, "account_id", "step"),
    "outliers": (typologies.amount_outliers, "originator_id", "step"),
}


def alert_digest(transactions: DataFrame) -> DataFrame:
    """Return each alerted account's counts by pattern, number of distinct `patterns` and latest alert step."""
    input_df = materialize(transactions)
    alerts = (
        detect(input_df).select(account, step, F.lit(pattern))
        for pattern, (detect, account, step) in PATTERNS.items()
    )
    counts = {pattern: F.count_if(F.col("pattern") == pattern) for pattern in PATTERNS}
    return (
        functools.reduce(DataFrame.union, alerts)
        .toDF("account_id", "step", "pattern")
        .groupBy("account_id")
        .agg(
            *(count.alias(pattern) for pattern, count in counts.items()),
            sum((count > 0).cast("int") for count in counts.values()).alias("patterns"),
            F.max("step").alias("last_alert_step"),
        )
    )
