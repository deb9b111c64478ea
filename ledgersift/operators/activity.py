"""Account activity and transaction volume aggregations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgersift.functions.ledger import (
    HIGH_RISK_TYPES,
    STEPS_PER_DAY,
    explode_parties,
    day_of,
)
from ledgersift.functions.money import (
    HALF_CENT,
    to_double,
    to_money,
    is_finite,
    sum_of,
    times,
    sum_money,
)
from ledgersift.functions.text import mask_id
from ledgersift.sources.scratch import materialize

STEPS_PER_WEEK = 7 * STEPS_PER_DAY


def flow_profiles(transactions: DataFrame) -> DataFrame:
    """Compute inflows and outflows per account. Pre-aggregates by account pair to count distinct counterparties."""
    is_sender = F.col("is_sender")
    money = F.col("money")

    def build_flow_aggs(
        condition: Column, count_alias: str, amount_alias: str, parties_alias: str
    ) -> list[Column]:
        return [
            F.sum(F.when(condition, F.col("tx_count")).otherwise(0)).alias(count_alias),
            sum_money(money, where=condition).alias(amount_alias),
            F.count_if(condition).alias(parties_alias),
        ]

    pair_totals = transactions.groupBy("originator_id", "beneficiary_id").agg(
        F.count("*").alias("tx_count"),
        sum_of(to_money("amount")).alias("money"),
        F.min("step").alias("first_step"),
        F.max("step").alias("last_step"),
    )
    return (
        pair_totals.select("*", explode_parties())
        .groupBy("account_id")
        .agg(
            *build_flow_aggs(is_sender, "sent_count", "sent_amount", "beneficiaries"),
            *build_flow_aggs(
                ~is_sender, "received_count", "received_amount", "originators"
            ),
            sum_money(times(money, F.when(is_sender, -1).otherwise(1))).alias(
                "net_amount"
            ),
            F.min("first_step").alias("first_step"),
            F.max("last_step").alias("last_step"),
        )
    )


def top_counterparties(transactions: DataFrame, count: int = 5) -> DataFrame:
    """Return each originator's top beneficiaries by volume, with their share of its total outflow.

    The account subtotal is ranked alongside the beneficiaries and always sorts first, which avoids
    a join. Spark pushes the rank limit below the shuffle, so no account needs a full sort.
    """
    pair_keys = ["originator_id", "beneficiary_id"]
    volume = F.col("volume")
    beneficiary = F.col("beneficiary_id")
    rank_window = Window.partitionBy("originator_id").orderBy(
        beneficiary.isNotNull(),
        volume.desc(),
        F.desc("money.vast"),
        F.desc("money.cents"),
        beneficiary,
    )
    return (
        transactions.select(*pair_keys, to_money("amount").alias("money"))
        .groupingSets([pair_keys, ["originator_id"]], *pair_keys)
        .agg(F.count("*").alias("tx_count"), sum_of("money").alias("money"))
        .withColumn("volume", to_double("money"))
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= count + 1)
        .select(
            F.col("originator_id").alias("account_id"),
            (F.col("place") - 1).alias("volume_rank"),
            "beneficiary_id",
            "tx_count",
            volume,
            F.try_divide(
                volume, F.max(volume).over(Window.partitionBy("originator_id"))
            ).alias("share"),
        )
        .where(F.col("volume_rank") > 0)
    )


def _count_active_accounts(transactions: DataFrame) -> DataFrame:
    """Compute the exact distinct originator count for each cube `cell`, including subtotals.

    Each account is aggregated to its distinct (day, type) pairs, a set bounded by the date range.
    It is then counted once in every cell that covers any of those pairs.
    """

    def build_cell_key(
        level: str, day: Column | None = None, tx_type: Column | None = None
    ) -> Column:
        day = F.lit(day).cast("int")
        tx_type = F.lit(tx_type).cast("string")
        return F.struct(
            F.lit(level).alias("level"), day.alias("day"), tx_type.alias("tx_type")
        )

    cell_keys = F.concat(
        F.transform(
            "active",
            lambda pair: build_cell_key("DAY_TYPE", pair["day"], pair["tx_type"]),
        ),
        F.transform(
            F.array_distinct("active.day"), lambda day: build_cell_key("DAY", day=day)
        ),
        F.transform(
            F.array_distinct("active.tx_type"),
            lambda tx_type: build_cell_key("TYPE", tx_type=tx_type),
        ),
        F.array(build_cell_key("ALL")),
    )
    return (
        transactions.groupBy("originator_id")
        .agg(F.collect_set(F.struct("day", "tx_type")).alias("active"))
        .select("originator_id", F.explode(cell_keys).alias("cell"))
        .groupBy("cell")
        .agg(F.count("originator_id").alias("accounts"))
    )


def daily_summary(silver: DataFrame) -> DataFrame:
    """Aggregate volume, active accounts, flags and discrepancies by day and type, with all subtotals.

    The cube expands each row into four, so its input is pre-aggregated by day and type. Distinct
    account counts are not additive and are computed separately.
    """
    transactions = silver.withColumn("day", day_of(F.col("step")))
    daily_totals = transactions.groupBy("day", "tx_type").agg(
        F.count("*").alias("tx_count"),
        sum_of(to_money("amount")).alias("money"),
        F.count_if(F.col("is_system_flagged") == 1).alias("flagged_count"),
        F.count_if(F.col("orig_balance_discrepancy") >= HALF_CENT).alias(
            "faulty_count"
        ),
        sum_of(to_money("orig_balance_discrepancy")).alias("discrepancy"),
    )

    def sum_or_zero(col_name: str) -> Column:
        return F.coalesce(F.sum(col_name), F.lit(0)).alias(col_name)

    # Spark's cube omits the grand total on empty input. An all-null row forces it without affecting the totals.
    placeholder_row = silver.sparkSession.range(1, numPartitions=1).select()
    totals = (
        daily_totals.unionByName(placeholder_row, allowMissingColumns=True)
        .cube("day", "tx_type")
        .agg(
            sum_or_zero("tx_count"),
            sum_money("money").alias("volume"),
            sum_or_zero("flagged_count"),
            sum_or_zero("faulty_count"),
            sum_money("discrepancy").alias("discrepancy_amount"),
            F.lit(["DAY_TYPE", "DAY", "TYPE", "ALL"])[F.grouping_id()].alias("level"),
        )
        .where((F.col("tx_count") > 0) | (F.col("level") == "ALL"))
    )
    keys = ("level", "day", "tx_type")
    accounts = F.coalesce("accounts", F.lit(0)).alias("accounts")
    summary = totals.join(
        _count_active_accounts(transactions), F.struct(*keys) == F.col("cell"), "left"
    )
    return summary.select(
        *keys,
        "tx_count",
        accounts,
        "volume",
        "flagged_count",
        "faulty_count",
        "discrepancy_amount",
    )


def signal_quality(silver: DataFrame) -> DataFrame:
    """Compute the confusion matrix, precision and recall of each fraud signal over labelled rows."""
    discrepancy = F.col("orig_balance_discrepancy")
    is_high_risk = F.col("is_high_risk_tx_type") == 1
    has_discrepancy = is_finite(discrepancy) & (discrepancy >= HALF_CENT)
    signals = {
        "SYSTEM_FLAG": F.col("is_system_flagged") == 1,
        "HIGH_RISK_TYPE": is_high_risk,
        "DISCREPANCY": has_discrepancy,
        "HIGH_RISK_DISCREPANCY": is_high_risk & has_discrepancy,
    }

    def build_confusion_matrix(name: str, signal: Column) -> Column:
        is_flagged = F.coalesce(signal, F.lit(False))
        is_fraud = F.col("is_actual_fraud") == 1
        return F.struct(
            F.lit(name).alias("signal"),
            F.count_if(is_flagged & is_fraud).alias("true_positives"),
            F.count_if(is_flagged & ~is_fraud).alias("false_positives"),
            F.count_if(~is_flagged & is_fraud).alias("false_negatives"),
            F.count_if(~is_flagged & ~is_fraud).alias("true_negatives"),
        )

    true_positives = F.col("true_positives")
    return (
        silver.where(F.col("is_actual_fraud").isin(0, 1))
        .agg(
            F.array(
                *(
                    build_confusion_matrix(name, signal)
                    for name, signal in signals.items()
                )
            ).alias("signals")
        )
        .select(F.inline("signals"))
        .withColumn(
            "precision",
            F.try_divide(true_positives, true_positives + F.col("false_positives")),
        )
        .withColumn(
            "recall",
            F.try_divide(true_positives, true_positives + F.col("false_negatives")),
        )
    )


def _hourly_activity(transactions: DataFrame) -> DataFrame:
    """Aggregate by account and `hour`, with the change in the rolling 24-hour distinct beneficiary count.

    A beneficiary is counted from each payment until 24 hours later or its next payment, whichever is first.
    """
    dated_transactions = transactions.where(F.col("step").isNotNull()).withColumn(
        "step", F.col("step").cast("long")
    )
    next_payment_step = F.lead("step").over(
        Window.partitionBy("account_id", "beneficiary_id").orderBy("step")
    )
    is_payment = F.col("edge") == 0
    return (
        dated_transactions.groupBy(
            F.col("originator_id").alias("account_id"), "beneficiary_id", "step"
        )
        .agg(
            F.count("*").alias("tx_count"),
            sum_of(to_money("amount")).alias("money"),
            F.count_if(F.col("tx_type").isin(*HIGH_RISK_TYPES)).alias("high_risk"),
        )
        .withColumn("until", F.least(F.col("step") + STEPS_PER_DAY, next_payment_step))
        .select("*", F.posexplode(F.array("step", "until")).alias("edge", "hour"))
        .groupBy("account_id", "hour")
        .agg(
            *(
                F.sum(F.when(is_payment, F.col(name))).alias(name)
                for name in ("tx_count", "high_risk")
            ),
            sum_of("money", where=is_payment).alias("money"),
            F.sum(F.when(is_payment, 1).otherwise(-1)).alias("beneficiary_change"),
        )
    )


def velocity_windows(transactions: DataFrame) -> DataFrame:
    """Compute rolling 24-hour and 7-day metrics for each account at every step where it sent a payment.

    The windows run over hourly aggregates, so rows per account are bounded by the date range.
    """
    window = Window.partitionBy("account_id").orderBy("hour")
    day_window = window.rangeBetween(1 - STEPS_PER_DAY, 0)
    week_window = window.rangeBetween(1 - STEPS_PER_WEEK, 0)
    metrics = {
        "tx_count_24": F.sum("tx_count").over(day_window),
        "volume_24": to_double(sum_of("money", over=day_window)),
        "high_risk_count_24": F.sum("high_risk").over(day_window),
        "beneficiaries_24": F.sum("beneficiary_change").over(window),
        "tx_count_168": F.sum("tx_count").over(week_window),
        "volume_168": to_double(sum_of("money", over=week_window)),
    }
    active_hours = (
        _hourly_activity(transactions)
        .withColumns(metrics)
        .where(F.col("tx_count").isNotNull())
    )
    return active_hours.select(
        "account_id", F.col("hour").cast("int").alias("step"), *metrics
    )


def masked_ledger(silver: DataFrame) -> DataFrame:
    """Mask account ids and drop balances and fraud labels for external sharing."""
    return silver.select(
        day_of(F.col("step")).alias("day"),
        "step",
        "tx_type",
        "amount",
        mask_id(F.col("originator_id")).alias("originator_mask"),
        mask_id(F.col("beneficiary_id")).alias("beneficiary_mask"),
        "is_high_risk_tx_type",
        "orig_balance_discrepancy",
    )


def mask_anonymity(transactions: DataFrame) -> DataFrame:
    """Count the accounts that share each masked id in `masked_ledger`, per day and across all days."""
    same_mask = mask_id(F.col("originator_id")) == mask_id(F.col("beneficiary_id"))
    account_days = materialize(
        transactions.select(
            day_of(F.col("step")).alias("day"),
            same_mask.alias("same_mask"),
            explode_parties(),
        )
        .groupBy("day", "account_id")
        .agg(F.count_if(F.col("is_sender") | ~F.col("same_mask")).alias("transactions"))
        .withColumn("mask", mask_id(F.col("account_id")))
    )
    daily = account_days.groupBy("day", "mask").agg(
        F.count("*").alias("accounts"),
        F.sum("transactions").alias("transactions"),
        (F.count("*") == 1).alias("is_identifying"),
    )
    overall = account_days.groupBy("mask").agg(
        F.count_distinct("account_id").alias("accounts_all_days")
    )
    return daily.join(overall, "mask").select(*daily.columns, "accounts_all_days")
