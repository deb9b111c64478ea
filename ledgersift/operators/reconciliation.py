"""Identify the transactions that cause ledger reconciliation failures."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgersift.functions.ledger import TRANSACTION_KEY, latest_first_order
from ledgersift.functions.limits import DEFAULT_LIMIT, MAX_LIMIT
from ledgersift.functions.money import (
    HALF_CENT,
    to_money,
    is_finite,
    net,
    round_to_cents,
    sum_money,
)
from ledgersift.operators.evaluation import with_computed_once
from ledgersift.operators.skew import running_sum, skew_join, with_running
from ledgersift.sources.scratch import materialize

# Balances are compared in buckets of this width, each holding at most 100,000 distinct values.
_BALANCE_BUCKET_WIDTH = 1_000

# Identifies a transition between two consecutive active steps of an account.
_TRANSITION_KEYS = ["account_id", "step", "previous_step"]


def _is_merchant(account_id: Column) -> Column:
    """Check whether the account is a merchant. The ledger does not track merchant balances."""
    return account_id.startswith("M")


def get_discrepancy_evidence(silver: DataFrame) -> DataFrame:
    """Return each transaction with a discrepancy and its share of the account's total discrepancy.

    `reach` indicates which lookup limit, if any, would include the transaction.
    """
    discrepancy = F.col("discrepancy")
    rank = F.col("recency_rank")
    transactions = silver.select(
        *TRANSACTION_KEY,
        round_to_cents("orig_balance_discrepancy").alias("discrepancy"),
    )
    ranked = with_running(
        transactions,
        ["originator_id"],
        latest_first_order(),
        recency_rank=running_sum(F.lit(1)),
    )
    unreconciled = ranked.where(discrepancy > 0)
    totals = unreconciled.groupBy("originator_id").agg(
        sum_money(to_money(discrepancy)).alias("account_total")
    )
    lookup_tier = (
        F.when(rank <= DEFAULT_LIMIT, "DEFAULT")
        .when(rank <= MAX_LIMIT, "RAISED_LIMIT")
        .otherwise("OUT_OF_REACH")
    )
    return skew_join(unreconciled, totals, ["originator_id"]).select(
        *TRANSACTION_KEY,
        discrepancy,
        (discrepancy / F.col("account_total")).alias("share"),
        rank,
        lookup_tier.alias("reach"),
    )


def reconcile_both_parties(silver: DataFrame) -> DataFrame:
    """Reconcile both parties using signed amounts, separating true discrepancies from correctly posted credits."""
    is_credit = F.col("tx_type") == "CASH_IN"
    signed_amount = F.when(is_credit, -F.col("amount")).otherwise(F.col("amount"))

    def balance_gap(side: str, expected_change: Column) -> Column:
        old_balance = F.col(f"old_balance_{side}")
        new_balance = F.col(f"new_balance_{side}")
        return F.when(
            is_finite(old_balance) & is_finite(new_balance),
            net(new_balance, -old_balance, -expected_change),
        )

    has_balances = ~_is_merchant(F.col("beneficiary_id"))
    gaps = with_computed_once(
        silver,
        orig_gap=balance_gap("orig", -signed_amount),
        dest_gap=F.when(has_balances, balance_gap("dest", signed_amount)),
    )
    orig_mismatch = F.col("orig_gap") != 0
    dest_mismatch = F.col("dest_gap") != 0
    finding = (
        F.when(orig_mismatch & dest_mismatch, "BOTH_SIDES")
        .when(orig_mismatch, "ORIGINATOR")
        .when(dest_mismatch, "BENEFICIARY")
        .when(
            is_credit & (F.col("amount") >= HALF_CENT) & ~orig_mismatch,
            "CORRECT_CREDIT",
        )
    )
    findings = gaps.select(
        *TRANSACTION_KEY, "orig_gap", "dest_gap", finding.alias("finding")
    )
    return findings.where(F.col("finding").isNotNull())


def _balance_entries(silver: DataFrame) -> DataFrame:
    """Unpivot each transaction to one `(step, account_id, old, new)` row per party with known balances."""

    def build_entry(account_column: str, old_column: str, new_column: str) -> Column:
        return F.struct(
            F.col(account_column).alias("account_id"),
            F.col(old_column).alias("old"),
            F.col(new_column).alias("new"),
        )

    party_entries = F.array(
        build_entry("originator_id", "old_balance_orig", "new_balance_orig"),
        build_entry("beneficiary_id", "old_balance_dest", "new_balance_dest"),
    )
    entries = silver.where(F.col("step").isNotNull()).select(
        "step", F.inline(party_entries)
    )
    valid_entries = entries.where(
        ~_is_merchant(F.col("account_id"))
        & is_finite(F.col("old"))
        & is_finite(F.col("new"))
    )
    return valid_entries.withColumns(
        {"old": round_to_cents("old"), "new": round_to_cents("new")}
    )


def _step_transitions(entries: DataFrame) -> DataFrame:
    """Return each transition with the smallest `gap` between its min/max opening and closing balances.

    `is_final` marks the gap as exact: neither step has more than two entries, or the ranges are disjoint.
    """
    step_window = Window.partitionBy("account_id").orderBy("step")
    opening_bounds = [F.col("least_old"), F.col("greatest_old")]
    closing_bounds = [F.col("least_new"), F.col("greatest_new")]
    gap = F.least(
        *(
            F.abs(opening - closing)
            for opening in opening_bounds
            for closing in closing_bounds
        )
    )
    is_disjoint = (opening_bounds[0] > closing_bounds[1]) | (
        opening_bounds[1] < closing_bounds[0]
    )
    return (
        entries.groupBy("account_id", "step")
        .agg(
            (F.count("*") > 2).alias("is_busy"),
            *(F.min(side).alias(f"least_{side}") for side in ("old", "new")),
            *(F.max(side).alias(f"greatest_{side}") for side in ("old", "new")),
        )
        .withColumns(
            {
                "previous_step": F.lag("step").over(step_window),
                "least_new": F.lag("least_new").over(step_window),
                "greatest_new": F.lag("greatest_new").over(step_window),
                "is_busy": F.lag("is_busy").over(step_window) | F.col("is_busy"),
            }
        )
        .where(F.col("previous_step").isNotNull())
        .select(
            *_TRANSITION_KEYS,
            gap.alias("gap"),
            (~F.col("is_busy") | is_disjoint).alias("is_final"),
        )
    )


def _min_balance_gaps(entries: DataFrame, transitions: DataFrame) -> DataFrame:
    """Compute the minimum `gap` between any opening and any closing balance of each transition.

    Once both sets of balances are sorted together, the minimum lies between adjacent values, which
    avoids a cross join. Adjacent values are compared within each bucket, then across buckets.
    """

    def adjacent_gap(lower: Column, upper: Column) -> Column:
        return F.when(
            lower["side"] != upper["side"], upper["balance"] - lower["balance"]
        )

    transition_steps = transitions.select(
        *_TRANSITION_KEYS,
        F.posexplode(F.array("step", "previous_step")).alias("side", "entry_step"),
    )
    within_bucket_gaps = F.transform(
        "points", lambda point, index: adjacent_gap(point, F.get("points", index + 1))
    )
    cross_bucket_gap = adjacent_gap(
        F.lag("highest").over(Window.partitionBy(*_TRANSITION_KEYS).orderBy("band")),
        F.col("lowest"),
    )
    bucket_bounds = {
        "lowest": F.element_at("points", 1),
        "highest": F.element_at("points", -1),
    }
    return (
        skew_join(
            entries.withColumnRenamed("step", "entry_step"),
            transition_steps,
            ["account_id", "entry_step"],
        )
        .withColumn("balance", F.array("old", "new")[F.col("side")])
        .groupBy(
            *_TRANSITION_KEYS,
            F.floor(F.col("balance") / _BALANCE_BUCKET_WIDTH).alias("band"),
        )
        .agg(F.sort_array(F.collect_set(F.struct("balance", "side"))).alias("points"))
        .withColumns({"gap": F.array_min(within_bucket_gaps), **bucket_bounds})
        .withColumn("gap", F.least("gap", cross_bucket_gap))
        .groupBy(*_TRANSITION_KEYS)
        .agg(F.min("gap").alias("gap"))
    )


def find_continuity_breaks(silver: DataFrame) -> DataFrame:
    """Find steps where no opening balance matches a closing balance of the account's previous active step.

    Per-step min/max balances resolve most transitions. Only the rest need a full balance comparison.
    """
    entries = materialize(_balance_entries(silver))
    candidates = materialize(_step_transitions(entries).where(F.col("gap") > 0))
    resolved = candidates.where("is_final").drop("is_final")
    unresolved = candidates.where(~F.col("is_final"))
    breaks = resolved.union(_min_balance_gaps(entries, unresolved)).where(
        F.col("gap") > 0
    )
    return breaks.select(*_TRANSITION_KEYS, round_to_cents("gap").alias("smallest_gap"))
