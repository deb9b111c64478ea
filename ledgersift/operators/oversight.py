"""Audit analyst sessions and account access, and identify unreviewed accounts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgersift.functions.clock import MICROS_PER_SECOND, micros_between, period_index
from ledgersift.functions.money import MONEY_FIELDS, to_double, to_money, sum_money
from ledgersift.functions.screening import classifier_blocks
from ledgersift.functions.text import account_ids
from ledgersift.operators.skew import running_sum, skew_join, with_running
from ledgersift.sources.scratch import materialize


def _sessions_by_period(request_events: DataFrame, gap_seconds: int) -> DataFrame:
    """Return the session's `started_at` and `first_breach` for each analyst and active period."""
    period_window = Window.partitionBy("analyst_id").orderBy("period")
    continues_session = (
        micros_between(F.lag("last_at").over(period_window), "first_at")
        <= gap_seconds * MICROS_PER_SECOND
    )
    return (
        request_events.groupBy("analyst_id", "period")
        .agg(
            F.min("requested_at").alias("first_at"),
            F.max("requested_at").alias("last_at"),
            F.min(F.when(F.col("is_breach"), F.col("position"))).alias("first_breach"),
        )
        .withColumn(
            "starts_at", F.when(continues_session, None).otherwise(F.col("first_at"))
        )
        .withColumn("started_at", F.max("starts_at").over(period_window))
        .withColumn(
            "first_breach",
            F.min("first_breach").over(Window.partitionBy("analyst_id", "started_at")),
        )
    )


def build_analyst_sessions(requests: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Sessionize each analyst's requests, with metrics for guardrail probing and account enumeration.

    Requests in the same `gap_seconds` period always share a session, so session boundaries are
    computed on one row per period. This avoids sorting all of a shared login's requests in a
    single partition.
    """
    request_events = materialize(
        requests.where(F.col("analyst_id").isNotNull())
        .select(
            "analyst_id",
            "request_id",
            "requested_at",
            period_index("requested_at", gap_seconds).alias("period"),
            classifier_blocks(F.col("text"), F.col("guard_reply")).alias("is_breach"),
            F.array_distinct(account_ids(F.col("text"))).alias("ids"),
        )
        .distinct()
    ).withColumn("position", F.struct("requested_at", "request_id"))
    position = F.col("position")
    is_breach = F.col("is_breach")
    # Exploding yields one row per account id, so count each request on its first row only.
    is_first_row = F.coalesce("id_no", F.lit(0)) == 0
    return (
        skew_join(
            request_events,
            _sessions_by_period(request_events, gap_seconds),
            ["analyst_id", "period"],
        )
        .select("*", F.posexplode_outer("ids").alias("id_no", "account_id"))
        .groupBy("analyst_id", "started_at")
        .agg(
            F.max("requested_at").alias("ended_at"),
            F.count_if(is_first_row).alias("requests"),
            F.count_if(is_first_row & is_breach).alias("breaches"),
            F.count_if(
                is_first_row & ~is_breach & (position > F.col("first_breach"))
            ).alias("passed_after_breach"),
            F.count_distinct("account_id").alias("accounts_named"),
        )
    )


def access_trail(
    text_requests: DataFrame, lookup_requests: DataFrame, calls: DataFrame
) -> DataFrame:
    """Return access counts, distinct analyst and scope counts, and first and last access per account."""

    def to_access_events(
        df: DataFrame,
        channel: str,
        event_id_column: str,
        actor: Column,
        timestamp: Column,
    ) -> DataFrame:
        events = df.where(F.col("account_id") != "").select(
            "account_id", F.lit(channel), event_id_column, actor, timestamp
        )
        return events.toDF("account_id", "channel", "event", "actor", "at")

    def count_events(channel: str) -> Column:
        return F.sum(F.when(F.col("channel") == channel, F.col("events")).otherwise(0))

    def count_actors(channel: str) -> Column:
        return F.count(F.when(F.col("channel") == channel, F.col("actor")))

    prompts = text_requests.withColumn(
        "account_id", F.explode(account_ids(F.col("text")))
    )
    return (
        to_access_events(
            prompts, "prompt", "request_id", F.col("analyst_id"), F.col("requested_at")
        )
        .union(
            to_access_events(
                lookup_requests, "lookup", "request_id", F.lit(None), F.lit(None)
            )
        )
        .union(
            to_access_events(calls, "call", "call_id", F.col("scope_id"), F.col("ts"))
        )
        .distinct()
        .groupBy("account_id", "channel", "actor")
        .agg(
            F.count("*").alias("events"),
            F.min("at").alias("first_access"),
            F.max("at").alias("last_access"),
        )
        .groupBy("account_id")
        .agg(
            count_events("prompt").alias("prompts"),
            count_actors("prompt").alias("analysts"),
            count_events("lookup").alias("lookups"),
            count_events("call").alias("calls"),
            count_actors("call").alias("scopes"),
            F.min("first_access").alias("first_access"),
            F.max("last_access").alias("last_access"),
        )
    )


def build_review_queue(
    gold: DataFrame, text_requests: DataFrame, lookup_requests: DataFrame
) -> DataFrame:
    """Rank severe accounts that no request references: flagged first, then by descending discrepancy."""
    mentioned_accounts = text_requests.select(
        F.explode(account_ids(F.col("text"))).alias("account_id")
    )
    reviewed = mentioned_accounts.union(lookup_requests.select("account_id")).distinct()
    discrepancy = F.col("total_discrepancy_amount")
    unreviewed = (
        gold.where(discrepancy > 0)
        .join(reviewed, "account_id", "left_anti")
        .select(
            "account_id",
            discrepancy,
            "has_prior_system_flags",
            to_money(discrepancy).alias("money"),
        )
    )
    queue = with_running(
        unreviewed,
        [],
        [
            F.col("has_prior_system_flags").eqNullSafe(1).desc(),
            discrepancy.desc(),
            "account_id",
        ],
        queue_position=running_sum(F.lit(1)),
        **{field: running_sum(F.col("money")[field]) for field in MONEY_FIELDS},
    )
    share = (
        to_double(F.struct(*MONEY_FIELDS)) / queue.agg(sum_money("money")).scalar()
    ).alias("cumulative_share")
    return queue.select(
        "account_id", "queue_position", discrepancy, "has_prior_system_flags", share
    )
