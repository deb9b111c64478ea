"""Trace the flow of funds between accounts, backward and forward in time."""

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgersift.functions.clock import floor_div
from ledgersift.functions.ledger import HIGH_RISK_TYPES, TRANSACTION_KEY
from ledgersift.functions.money import to_money, round_to_cents
from ledgersift.operators.cleanse import dated_transfers
from ledgersift.operators.evaluation import with_computed_once
from ledgersift.operators.skew import running_min, skew_join, with_running
from ledgersift.sources.scratch import Snapshot, materialize, union_snapshots, snapshot

# An outflow is 90% to 100% of its funding transfer, so candidate amounts span a ratio of 10/9. Amount bands
# are slightly narrower than that, so the funding transfer is in the outflow's band or one of the next two.
_LEAST_SHARE = Decimal("0.9")
_BAND_RATIO = 1.1
_BANDS_ABOVE = 2

# Columns of an edge in the transfer graph: a single transfer, or a shortcut spanning several.
_LEG = ("account_id", "departs", "beneficiary_id", "arrives", "hops")

# Most paths end within this many iterations, before shortcuts are worth the cost of building them.
_PASSES_WITHOUT_SHORTCUTS = 8


def _latest_funding_steps(
    outflows: DataFrame, inflows: DataFrame, max_wait_steps: int
) -> DataFrame:
    """Return the distinct outflows that have a funding transfer, with the latest funding step.

    A band is narrower than the range of matching amounts, so it contains a match only if its minimum
    or maximum amount matches. Each outflow is joined to a bounded number of these hourly summaries,
    never to the individual inflows.
    """
    amount = F.col("money")
    step = F.col("step").cast("long")
    funding_step = F.col("funding_step").cast("long")
    band = F.floor(F.log(F.greatest(amount, F.lit(0.01))) / math.log(_BAND_RATIO))
    funding_period = floor_div(funding_step, max_wait_steps)

    def get_outflow_range(funding: Column) -> Column:
        lower = (
            F.ceil(to_money(funding)["cents"] * _LEAST_SHARE, 2).cast("double")
            + to_money(funding)["vast"] * _LEAST_SHARE
        )
        return F.struct(lower.alias("from"), funding.alias("to"))

    def is_in_range(range_col: str) -> Column:
        return amount.between(F.col(range_col)["from"], F.col(range_col)["to"])

    summaries = (
        inflows.groupBy("originator_id", "funding_step", band.alias("band"))
        .agg(
            get_outflow_range(F.min(amount)).alias("least"),
            get_outflow_range(F.max(amount)).alias("greatest"),
        )
        .withColumn(
            "band", F.explode(F.sequence(F.col("band") - _BANDS_ABOVE, F.col("band")))
        )
        .withColumn("period", F.explode(F.array(funding_period, funding_period + 1)))
    )
    binned_outflows = with_computed_once(
        outflows, band=band, period=floor_div(step, max_wait_steps)
    )
    return (
        skew_join(
            binned_outflows, materialize(summaries), ["originator_id", "band", "period"]
        )
        .where(
            (step - funding_step).between(1, max_wait_steps)
            & (is_in_range("least") | is_in_range("greatest"))
        )
        .groupBy(*TRANSACTION_KEY, "money")
        .agg(F.max("funding_step").alias("funding_step"))
    )


def fundings(rows: DataFrame, max_wait_steps: int = 24) -> DataFrame:
    """Find each transfer or withdrawal that forwards 90% to 100% of a recent incoming transfer.

    The funding transfer is the latest match, with ties broken by smallest amount, then lowest sender ID.
    Once its step is known, one sorted pass finds the smallest inflow in that step that covers the outflow.
    `rows` may contain duplicates.
    """
    is_outflow = (
        F.col("tx_type").isin(*HIGH_RISK_TYPES)
        & (F.col("amount") > 0)
        & F.col("step").isNotNull()
    )
    inflow = F.struct(
        F.col("amount").alias("funding_amount"),
        F.col("originator_id").alias("funder_id"),
    )
    rounded = rows.withColumn("money", round_to_cents("amount"))
    inflows = materialize(
        dated_transfers(rounded)
        .select("beneficiary_id", "step", "money", inflow)
        .toDF("originator_id", "funding_step", "money", "inflow")
        .distinct()
    )
    funded_outflows = _latest_funding_steps(
        rounded.where(is_outflow), inflows, max_wait_steps
    )
    merged = with_running(
        funded_outflows.unionByName(inflows, allowMissingColumns=True),
        ["originator_id", "funding_step"],
        [F.desc("money"), F.asc_nulls_last("inflow"), "step", "beneficiary_id"],
        funding=running_min(F.col("inflow")),
    )
    return merged.where(F.col("inflow").isNull()).select(
        *TRANSACTION_KEY, "funding.funder_id", "funding_step", "funding.funding_amount"
    )


def trace_layering_chains(funded_outflows: DataFrame) -> DataFrame:
    """Trace each row of `fundings` back to its root, the transfer that has no funding transfer itself.

    Uses pointer jumping: each iteration replaces a row's ancestor with that ancestor's own, doubling the distance.
    """
    funding_key = F.struct(
        F.col("funding_step").alias("step"),
        F.lit("TRANSFER").alias("tx_type"),
        F.col("funding_amount").alias("amount"),
        F.col("funder_id").alias("originator_id"),
        F.col("originator_id").alias("beneficiary_id"),
    )
    open_count = F.count_if("is_open")
    edges = funded_outflows.select(
        F.struct(*TRANSACTION_KEY), funding_key, F.lit(1), F.lit(True)
    )
    chains = snapshot(
        edges.toDF("own", "ancestor", "depth", "is_open"), still_open=open_count
    )
    while chains.metrics["still_open"]:
        ancestors = chains.rows.select(
            "own", F.struct("ancestor", "depth", "is_open")
        ).toDF("ancestor", "next")
        advanced = skew_join(
            chains.rows.where("is_open"), ancestors, ["ancestor"], "left"
        ).select(
            "own",
            F.coalesce("next.ancestor", "ancestor").alias("ancestor"),
            (F.col("depth") + F.coalesce("next.depth", F.lit(0))).alias("depth"),
            F.coalesce("next.is_open", F.lit(False)).alias("is_open"),
        )
        chains = chains.superseded_by(
            advanced.union(chains.rows.where(~F.col("is_open"))), still_open=open_count
        )
    return chains.rows.select(
        "own.*",
        "depth",
        F.col("ancestor.originator_id").alias("source_account"),
        F.col("ancestor.step").alias("source_step"),
        F.col("ancestor.amount").alias("source_amount"),
    )


def _initial_shortcuts(transfers: DataFrame) -> DataFrame:
    """Pick one transfer per account and step whose funds can be forwarded, with the earliest forwarding step."""
    last_departures = (
        transfers.groupBy("account_id")
        .agg(F.max("departs"))
        .toDF("beneficiary_id", "last")
    )
    forwardable = skew_join(transfers, last_departures, ["beneficiary_id"]).where(
        F.col("arrives") <= F.col("last")
    )
    lookahead_window = Window.partitionBy("beneficiary_id").orderBy(F.desc("arrives"))
    next_departures = (
        forwardable.select("beneficiary_id", "arrives", F.lit(None).alias("goes_on"))
        .union(forwardable.select("account_id", "departs", "departs"))
        .groupBy("beneficiary_id", "arrives")
        .agg(F.min("goes_on").alias("goes_on"))
        .withColumn("goes_on", F.min("goes_on").over(lookahead_window))
        .dropna()
    )
    return (
        skew_join(forwardable, next_departures, ["beneficiary_id", "arrives"])
        .groupBy("account_id", "departs")
        .agg(F.min(F.struct("goes_on", *_LEG[2:])).alias("leg"))
        .select("account_id", "departs", "leg.*")
    )


def _double_shortcuts(shortcuts: DataFrame) -> DataFrame:
    """Join each shortcut to its successor, doubling its hop count."""
    first = shortcuts.select(
        "account_id", "departs", F.struct("beneficiary_id", "goes_on").alias("via")
    )
    join_key = F.struct(
        F.col("account_id").alias("beneficiary_id"), F.col("departs").alias("goes_on")
    )
    second = shortcuts.withColumns({"via": join_key, "hops": 2 * F.col("hops")}).drop(
        "account_id", "departs"
    )
    return skew_join(first, second, ["via"]).select(*shortcuts.columns)


def _improvements(legs: DataFrame, known: list[Snapshot]) -> Snapshot:
    """Return the new arrivals `(account_id, step, length)` that are Pareto-optimal in step and path length."""
    candidates = (
        legs.groupBy("beneficiary_id", "arrives")
        .agg(F.min("hops"))
        .toDF("account_id", "step", "length")
    )
    existing = (
        union_snapshots(known).join(candidates, "account_id", "left_semi")
        if known
        else candidates.limit(0)
    )
    arrivals = candidates.withColumn("is_new", F.lit(True)).union(
        existing.withColumn("is_new", F.lit(False))
    )
    step_window = Window.partitionBy("account_id").orderBy("step", "length", "is_new")
    prior_min_length = F.min("length").over(
        step_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    marked = arrivals.withColumn(
        "is_new",
        F.col("is_new") & F.coalesce(F.col("length") < prior_min_length, F.lit(True)),
    )
    return snapshot(marked.where("is_new").drop("is_new"), earliest=F.min("step"))


def trace_flagged_money(silver: DataFrame) -> DataFrame:
    """Find the accounts reachable from flagged transfers, with the earliest step and minimum number of transfers.

    Each iteration expands the arrivals improved by the previous one, and writes only its own improvements.
    For long paths, each iteration also adds shortcut edges twice as long as the previous ones. These keep
    their hop counts, so the number of iterations is logarithmic in path length. Shortcuts follow the earliest
    outgoing transfer, so each branch where another edge is better still costs a few iterations.
    """
    edge_columns = (
        "originator_id",
        "step",
        "beneficiary_id",
        "step",
        F.lit(1).cast("long"),
    )
    dated_edges = dated_transfers(silver).select(*edge_columns, "is_system_flagged")
    transfers = snapshot(dated_edges.toDF(*_LEG, "flag"), size=F.count("*"))
    arrivals = [_improvements(transfers.rows.where("flag = 1"), [])]
    shortcuts = []
    while (earliest := arrivals[-1].metrics["earliest"]) is not None:
        edges = transfers.rows.select(*_LEG)
        if len(arrivals) == _PASSES_WITHOUT_SHORTCUTS:
            shortcuts.append(
                snapshot(
                    _initial_shortcuts(edges.where(F.col("departs") >= earliest)),
                    size=F.count("*"),
                )
            )
        # A shortcut with more hops than there are transfers must contain a cycle.
        if (
            shortcuts
            and shortcuts[-1].metrics["size"]
            and 2 ** len(shortcuts) <= transfers.metrics["size"]
        ):
            shortcuts.append(
                snapshot(_double_shortcuts(shortcuts[-1].rows), size=F.count("*"))
            )
        if len(shortcuts) > 1:
            edges = edges.union(union_snapshots(shortcuts[1:]).select(*_LEG))
        outgoing = skew_join(
            edges.where(F.col("departs") >= earliest), arrivals[-1].rows, ["account_id"]
        )
        outgoing = outgoing.where(F.col("departs") >= F.col("step")).withColumn(
            "hops", F.col("hops") + F.col("length")
        )
        arrivals.append(_improvements(outgoing, arrivals))
    for intermediate in (transfers, *shortcuts):
        intermediate.discard()
    aggregates = F.min("step").alias("first_step"), F.min("length").cast("int").alias(
        "min_transfers"
    )
    return union_snapshots(arrivals).groupBy("account_id").agg(*aggregates)
