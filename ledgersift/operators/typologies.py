"""Detect known money laundering typologies in the activity of a single account.

Windows partitioned by account in this module run over one row per step. Partition size is therefore
bounded by the number of time steps, regardless of how many transactions the account has.
"""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgersift.functions.ledger import (
    HIGH_RISK_TYPES,
    TRANSACTION_KEY,
    explode_parties,
    day_of,
)
from ledgersift.functions.money import (
    OVERFLOW_THRESHOLD,
    to_double,
    to_money,
    net,
    round_to_cents,
    sum_of,
    sum_money,
)
from ledgersift.operators.cleanse import dated_transfers
from ledgersift.operators.evaluation import with_computed_once
from ledgersift.operators.skew import lower_median, skew_join
from ledgersift.sources.scratch import materialize

# Width of the histogram buckets used to locate medians. Each holds at most 100,000 distinct amounts.
_MEDIAN_BUCKET_WIDTH = 1_000


def structuring_episodes(
    transactions: DataFrame,
    band: tuple[float, float] = (9_000, 10_000),
    max_gap_steps: int = 24,
    min_pieces: int = 3,
) -> DataFrame:
    """Find sequences of transfers and withdrawals just below a reporting threshold, the upper bound of `band`."""
    amount, step = F.col("amount"), F.col("step")
    candidates = transactions.where(
        F.col("tx_type").isin(*HIGH_RISK_TYPES)
        & step.isNotNull()
        & (amount >= band[0])
        & (amount < band[1])
    ).withColumnRenamed("originator_id", "account_id")
    step_window = Window.partitionBy("account_id").orderBy("step")
    is_same_episode = (
        step.cast("long") - F.lag("step").over(step_window) <= max_gap_steps
    )
    episodes = (
        candidates.select("account_id", "step")
        .distinct()
        .withColumn("starts_at", F.when(is_same_episode, None).otherwise(step))
        .select(
            "account_id",
            "step",
            F.max("starts_at").over(step_window).alias("first_step"),
        )
    )
    return (
        skew_join(candidates, episodes, ["account_id", "step"])
        .groupBy("account_id", "first_step")
        .agg(
            F.max("step").alias("last_step"),
            F.count("*").alias("pieces"),
            sum_money(to_money("amount")).alias("total_amount"),
            F.count_distinct("beneficiary_id").alias("beneficiaries"),
        )
        .where(F.col("pieces") >= min_pieces)
    )


def detect_fan_patterns(transactions: DataFrame, min_partners: int = 10) -> DataFrame:
    """Find the days on which an account has transfers from (fan-in) or to (fan-out) many counterparties."""
    is_sender = F.col("is_sender")
    is_fan_in = F.col("senders") >= min_partners
    is_fan_out = F.col("recipients") >= min_partners
    return (
        dated_transfers(transactions)
        .groupBy("originator_id", "beneficiary_id", day_of(F.col("step")).alias("day"))
        .agg(sum_of(to_money("amount")).alias("money"))
        .select("day", "money", explode_parties())
        .groupBy("account_id", "day")
        .agg(
            F.count_if(~is_sender).alias("senders"),
            F.count_if(is_sender).alias("recipients"),
            sum_money("money", where=~is_sender).alias("amount_in"),
            sum_money("money", where=is_sender).alias("amount_out"),
        )
        .where(is_fan_in | is_fan_out)
        .withColumn(
            "pattern",
            F.when(~is_fan_out, "FAN_IN").when(~is_fan_in, "FAN_OUT").otherwise("BOTH"),
        )
    )


def dormant_reactivations(
    transactions: DataFrame, min_idle_steps: int = 168
) -> DataFrame:
    """Find the transfers and withdrawals that reactivate an account dormant for at least `min_idle_steps`."""
    is_sender = F.col("is_sender")
    is_outflow = is_sender & F.col("tx_type").isin(*HIGH_RISK_TYPES)
    step_window = Window.partitionBy("account_id").orderBy("step")
    return (
        transactions.where(F.col("step").isNotNull())
        .select("*", explode_parties())
        .groupBy("account_id", "step")
        .agg(
            to_double(sum_of(to_money("amount"), where=is_outflow)).alias(
                "high_risk_amount"
            ),
            F.max(F.when(is_sender, F.col("amount"))).alias("largest_sent"),
        )
        .select(
            "account_id",
            "step",
            (F.col("step").cast("long") - F.lag("step").over(step_window)).alias(
                "idle_steps"
            ),
            "high_risk_amount",
            F.max("largest_sent")
            .over(step_window.rowsBetween(Window.unboundedPreceding, -1))
            .alias("prior_max_amount"),
        )
        .where(
            F.col("high_risk_amount").isNotNull()
            & (F.col("idle_steps") >= min_idle_steps)
        )
    )


def amount_outliers(
    transactions: DataFrame, min_score: float = 10, min_transactions: int = 10
) -> DataFrame:
    """Find amounts more than `min_score` median absolute deviations (MAD) above their originator's median.

    Both the median and the MAD are exact.
    """
    account_col = "originator_id"
    excess = F.col("excess")
    mad = F.col("median")
    amounts = with_computed_once(transactions, money=round_to_cents("amount"))
    medians = lower_median(
        amounts, account_col, "money", _MEDIAN_BUCKET_WIDTH, min_transactions
    )
    centred = materialize(
        skew_join(amounts, medians, [account_col]).select(
            *TRANSACTION_KEY,
            F.col("median").alias("median_amount"),
            net(F.col("money"), -F.col("median")).alias("excess"),
        )
    )
    account_mads = lower_median(
        centred.withColumn("distance", F.abs(excess)),
        account_col,
        "distance",
        _MEDIAN_BUCKET_WIDTH,
    )
    exceeds_in_cents = to_money(excess)["cents"] > to_money(mad)["cents"] * Decimal(
        str(min_score)
    )
    is_outlier = F.when(
        F.greatest(excess, mad) > OVERFLOW_THRESHOLD, excess / mad > min_score
    ).otherwise(exceeds_in_cents)
    return (
        skew_join(centred.where(excess > 0), account_mads.where(mad > 0), [account_col])
        .where(is_outlier)
        .select(
            *TRANSACTION_KEY,
            "median_amount",
            mad.alias("median_deviation"),
            (excess / mad).alias("score"),
        )
    )
