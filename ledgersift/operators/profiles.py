"""Build current and point-in-time risk profiles (gold), one per originating account."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ledgersift.functions.ledger import day_of, classify_severity
from ledgersift.functions.money import to_double, to_money, mean_money, sum_of
from ledgersift.operators.skew import skew_join

MEASURES = (
    "total_transactions",
    "total_volume_moved",
    "avg_tx_size",
    "high_risk_tx_count",
    "total_discrepancy_amount",
    "has_prior_system_flags",
)
PROFILE_COLUMNS = ("account_id", *MEASURES)

# A profile's exact partial aggregates and their merge functions. Any partitioning merges to the same result.
_PARTIAL_AGG_FUNCTIONS = {
    "tally_count": F.sum,
    "tally_high_risk": F.sum,
    "tally_flag": F.max,
}
_MONEY_PARTIAL_COLUMNS = ("tally_volume", "tally_discrepancy")

# Replaces a null step and sorts after every valid step.
_STEP_SENTINEL = 2**31


def to_partial_aggregates(silver: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Map each transaction to partial aggregates for its account's profile, plus `extra_columns`."""
    return silver.select(
        F.col("originator_id").alias("account_id"),
        *extra_columns,
        F.lit(1).alias("tally_count"),
        to_money("amount").alias("tally_volume"),
        F.col("is_high_risk_tx_type").alias("tally_high_risk"),
        to_money("orig_balance_discrepancy").alias("tally_discrepancy"),
        F.col("is_system_flagged").alias("tally_flag"),
    )


def merge_partial_aggregates() -> list[Column]:
    """Return the expressions that merge a group's partial aggregates."""
    return [
        agg_fn(name).alias(name)
        for name, agg_fn in (
            _PARTIAL_AGG_FUNCTIONS | dict.fromkeys(_MONEY_PARTIAL_COLUMNS, sum_of)
        ).items()
    ]


def _merge_partials_over_window(window: WindowSpec) -> dict[str, Column]:
    counts = {
        name: agg_fn(name).over(window)
        for name, agg_fn in _PARTIAL_AGG_FUNCTIONS.items()
    }
    return counts | {name: sum_of(name, over=window) for name in _MONEY_PARTIAL_COLUMNS}


def finalize_measures() -> dict[str, Column]:
    """Return the expressions that derive the six published measures from a row's partial aggregates."""
    count = F.col("tally_count")
    volume = F.col("tally_volume")
    return {
        "total_transactions": count,
        "total_volume_moved": to_double(volume),
        "avg_tx_size": mean_money(volume, count),
        "high_risk_tx_count": F.col("tally_high_risk"),
        "total_discrepancy_amount": to_double("tally_discrepancy"),
        "has_prior_system_flags": F.col("tally_flag"),
    }


def build_risk_profiles(silver: DataFrame) -> DataFrame:
    """Build one profile per originator. Accounts that only receive money have no profile."""
    totals = (
        to_partial_aggregates(silver)
        .groupBy("account_id")
        .agg(*merge_partial_aggregates())
    )
    return totals.withColumns(finalize_measures()).select(*PROFILE_COLUMNS)


def with_severity(profiles: DataFrame) -> DataFrame:
    """Add `severity`, classified on whole cents so that floating-point error does not affect it."""
    return profiles.withColumn(
        "severity", classify_severity(F.col("total_discrepancy_amount"))
    )


def detect_profile_changes(
    current_profiles: DataFrame, previous_profiles: DataFrame
) -> DataFrame:
    """Label each current profile as NEW, CHANGED or UNCHANGED, and add its previous severity."""
    previous = F.col("before")
    current = F.struct(*MEASURES)
    return current_profiles.join(
        previous_profiles.select("account_id", current.alias("before")),
        "account_id",
        "left",
    ).select(
        *PROFILE_COLUMNS,
        F.when(previous.isNull(), "NEW")
        .when(previous == current, "UNCHANGED")
        .otherwise("CHANGED")
        .alias("change"),
        F.when(
            previous.isNotNull(),
            classify_severity(previous["total_discrepancy_amount"]),
        ).alias("previous_severity"),
    )


def build_profile_history(silver: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one end-of-day profile per day of change, valid until `valid_to_day`.

    The window runs over daily aggregates, so even a hot key contributes at most one row per day.
    """
    partials = to_partial_aggregates(
        silver.where(F.col("step").isNotNull()),
        day_of(F.col("step")).alias("valid_from_day"),
    )
    day_window = Window.partitionBy("account_id").orderBy("valid_from_day")
    return (
        partials.groupBy("account_id", "valid_from_day")
        .agg(*merge_partial_aggregates())
        .withColumns(
            {
                **_merge_partials_over_window(day_window),
                "valid_to_day": F.lead("valid_from_day").over(day_window),
            }
        )
        .withColumns(finalize_measures())
        .select("account_id", "valid_from_day", "valid_to_day", *MEASURES)
    )


def get_profiles_as_of(requests: DataFrame, silver: DataFrame) -> DataFrame:
    """Return each request's account profile as of its `ledger_step`, plus the current severity.

    Requested steps are unioned with the account's hourly aggregates as empty rows. A single
    running total then serves every request, avoiding a join between requests and transactions.
    """

    def step_or_sentinel(step_column: str) -> Column:
        return F.coalesce(F.col(step_column).cast("long"), F.lit(_STEP_SENTINEL)).alias(
            "moment"
        )

    def count_over(window: WindowSpec) -> Column:
        return F.sum("tally_count").over(window)

    def sum_money_over(name: str, window: WindowSpec) -> Column:
        return to_double(sum_of(f"tally_{name}", over=window))

    def severity_over(window: WindowSpec) -> Column:
        return F.when(
            count_over(window) > 0,
            classify_severity(sum_money_over("discrepancy", window)),
        )

    requested_steps = requests.select(
        "request_id", "account_id", step_or_sentinel("ledger_step")
    )
    request_markers = requested_steps.select(
        "account_id", "moment", F.lit(True).alias("is_asked")
    )
    account_window = Window.partitionBy("account_id")
    running_window = account_window.orderBy("moment")
    as_of_profile = F.struct(
        count_over(running_window).alias("known_transactions"),
        sum_money_over("volume", running_window).alias("known_volume"),
        sum_money_over("discrepancy", running_window).alias("known_discrepancy"),
        severity_over(running_window).alias("severity_then"),
    )
    timeline = (
        to_partial_aggregates(silver, step_or_sentinel("step"))
        .unionByName(request_markers, allowMissingColumns=True)
        .groupBy("account_id", "moment")
        .agg(*merge_partial_aggregates(), F.max("is_asked").alias("is_asked"))
        .withColumns(
            {
                "known": F.when(F.col("moment") < _STEP_SENTINEL, as_of_profile),
                "severity_now": severity_over(account_window),
            }
        )
        .where("is_asked")
    )
    return (
        skew_join(
            requested_steps.distinct(), timeline, ["account_id", "moment"], "left"
        )
        .select("request_id", "known.*", "severity_now")
        .fillna(0, ["known_transactions", "known_volume"])
        .fillna("NOT_FOUND", ["severity_then", "severity_now"])
    )
