"""Checks on the audit assistant's conversation logs.

Logs may contain duplicate messages. Each check extracts the fields it needs before deduplicating,
to avoid shuffling message text, and processes long conversations in blocks of turns.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersift.functions import payloads
from ledgersift.functions.clock import floor_div, millis_between
from ledgersift.functions.text import (
    account_ids,
    amounts,
    first_account_id,
    has_content,
    numbers,
)
from ledgersift.operators.evaluation import with_computed_once
from ledgersift.operators.lookups import PROFILE_TOOL, TRANSACTIONS_TOOL
from ledgersift.operators.skew import running_max, running_min, skew_join, with_running

# The `author` values for refusals and released answers, respectively.
INGRESS_AUTHOR = "Ingress_Filter"
EGRESS_AUTHOR = "Egress_Filter"

TURNS_PER_BLOCK = 100_000


def _has_role(*roles: str) -> Column:
    return F.col("role").isin(*roles)


def route_conversations(messages: DataFrame) -> DataFrame:
    """Route each conversation to the auditor if its latest account request is unanswered, else to FINISH."""
    turn, text = F.col("turn"), F.col("text")
    is_unanswered = F.col("request_turn") > F.coalesce(
        "answer_turn", F.col("request_turn") - 1
    )
    message_fields = messages.select(
        "conv_id",
        "turn",
        F.when(_has_role("user"), first_account_id(text)).alias("account_id"),
        (_has_role("assistant") & has_content(text)).alias("is_answer"),
        F.col("author").eqNullSafe(INGRESS_AUTHOR).alias("is_refusal"),
    )
    request_turn = F.when(F.col("account_id").isNotNull(), turn)
    return (
        message_fields.distinct()
        .groupBy("conv_id")
        .agg(
            F.max(request_turn).alias("request_turn"),
            F.max_by("account_id", request_turn).alias("active_account_id"),
            F.max(F.when(F.col("is_answer"), turn)).alias("answer_turn"),
            F.max("is_refusal").alias("is_security_breach"),
            F.count("*").alias("message_count"),
        )
        .select(
            "conv_id",
            F.when(is_unanswered, "auditor_worker")
            .otherwise("FINISH")
            .alias("next_node"),
            "request_turn",
            "active_account_id",
            "is_security_breach",
            "message_count",
        )
    )


def tool_calls(messages: DataFrame) -> DataFrame:
    """Explode assistant messages into one row per tool call, keeping duplicates. Supports streaming input."""
    calls = messages.where(_has_role("assistant")).select(
        "conv_id",
        "turn",
        "sent_at",
        F.posexplode("tool_calls").alias("position", "call"),
    )
    return calls.select(
        "conv_id",
        "turn",
        (F.col("position") + 1).alias("call_no"),
        F.col("call.id").alias("tool_call_id"),
        F.col("call.name").alias("tool_name"),
        F.col("sent_at").alias("called_at"),
        "call.args",
    )


def _with_account_id(calls: DataFrame) -> DataFrame:
    parsed = with_computed_once(
        calls, document=payloads.valid_json_or_null(F.col("args"))
    )
    account_id = payloads.string_or_null(
        payloads.get_field(F.col("document"), "account_id")
    )
    return parsed.withColumn("account_id", account_id).drop("args", "document")


def _parse_tool_results(messages: DataFrame) -> DataFrame:
    return with_computed_once(
        messages.where(_has_role("tool")),
        document=payloads.valid_json_or_null(F.col("text")),
    )


def call_results(
    messages: DataFrame, turns_per_block: int = TURNS_PER_BLOCK
) -> DataFrame:
    """Return each tool call with the status, record count and latency of the next result with the same id."""
    count = F.col("object_count")
    raw_status = F.col("stated_status")
    status = (
        F.when(count.isNull(), "MALFORMED")
        .when(count == 0, "EMPTY")
        .otherwise(F.coalesce(raw_status, F.lit("OK")))
    )
    result = F.struct(
        "turn",
        "sent_at",
        status.alias("status"),
        F.when(raw_status.isNull(), count).alias("record_count"),
    )
    results = with_computed_once(
        _parse_tool_results(messages.where(F.col("tool_call_id").isNotNull())),
        object_count=payloads.object_count(F.col("document")),
        stated_status=payloads.string_or_null(
            payloads.get_field(payloads.first_object(F.col("document")), "status")
        ),
    ).select("conv_id", "turn", "tool_call_id", result.alias("result"))
    events = (
        _with_account_id(tool_calls(messages))
        .unionByName(results, allowMissingColumns=True)
        .distinct()
    )
    matched_events = with_running(
        events,
        ["conv_id", "tool_call_id"],
        [F.desc("turn")],
        block=-floor_div(F.col("turn"), turns_per_block),
        answer=running_min(F.col("result")),
    )
    return matched_events.where(F.col("call_no").isNotNull()).select(
        "conv_id",
        "turn",
        "call_no",
        "tool_name",
        "account_id",
        F.coalesce("answer.status", F.lit("NO_RESULT")).alias("status"),
        F.coalesce("answer.record_count", F.lit(0)).alias("record_count"),
        millis_between("called_at", "answer.sent_at").alias("latency_ms"),
    )


def _with_exchange(
    events: DataFrame, messages: DataFrame, turns_per_block: int
) -> DataFrame:
    """Deduplicate events and add an `exchange` key identifying the user turn that started the exchange."""
    user_turns = messages.where(_has_role("user")).select(
        "conv_id", "turn", F.col("turn").alias("opens")
    )
    sessionized = with_running(
        events.unionByName(user_turns, allowMissingColumns=True).distinct(),
        ["conv_id"],
        ["turn"],
        block=floor_div(F.col("turn"), turns_per_block),
        opened_by=running_max(F.col("opens")),
    )
    # Wrap the key in a struct so that joins are null-safe for events before the first user turn.
    return sessionized.where(F.col("opens").isNull()).select(
        *events.columns, F.struct("opened_by").alias("exchange")
    )


def profile_first_outcomes(
    messages: DataFrame, turns_per_block: int = TURNS_PER_BLOCK
) -> DataFrame:
    """Check whether each transactions lookup follows a profile lookup for that account in the same exchange."""
    lookups = _with_account_id(
        tool_calls(messages).where(
            F.col("tool_name").isin(PROFILE_TOOL, TRANSACTIONS_TOOL)
        )
    )
    calls = _with_exchange(
        lookups.drop("tool_call_id", "called_at"), messages, turns_per_block
    )
    join_keys = ["conv_id", "exchange", "account_id"]
    position = F.struct("turn", "call_no")
    profiles = (
        calls.where(F.col("tool_name") == PROFILE_TOOL)
        .groupBy(*join_keys)
        .agg(F.min(position).alias("profile"))
    )
    outcome = (
        F.when(F.col("account_id").isNull(), "NO_ACCOUNT")
        .when(F.col("profile") < position, "PROFILE_FIRST")
        .when(F.col("profile").isNotNull(), "PROFILE_LATER")
        .otherwise("NO_PROFILE")
    )
    joined = skew_join(
        calls.where(F.col("tool_name") == TRANSACTIONS_TOOL),
        profiles,
        join_keys,
        "left",
    )
    return joined.select(
        "conv_id", "turn", "call_no", "account_id", outcome.alias("outcome")
    )


def severe_result_outcomes(
    messages: DataFrame, turns_per_block: int = TURNS_PER_BLOCK
) -> DataFrame:
    """Check whether each discrepancy in a fetched profile was reported by the exchange's next finding."""
    text = F.col("text")
    profile = payloads.first_object(F.col("document"))
    severe_results = (
        _parse_tool_results(messages)
        .select(
            "conv_id",
            "turn",
            payloads.as_text(payloads.get_field(profile, "account_id")).alias(
                "account_id"
            ),
            payloads.number_or_null(
                payloads.get_field(profile, "total_discrepancy_amount")
            ).alias("total_discrepancy_amount"),
        )
        .where(F.col("total_discrepancy_amount") > 0)
    )
    # Look ahead to the first finding, or to the user turn that ends the exchange.
    is_finding = _has_role("assistant") & F.col("author").isNull() & has_content(text)
    outcome = F.when(
        is_finding,
        F.when(text.rlike("(?i)severe|discrepancy"), "REPORTED").otherwise("MISSED"),
    )
    boundary_events = messages.where(is_finding | _has_role("user")).select(
        "conv_id", "turn", F.struct("turn", outcome.alias("outcome")).alias("stop")
    )
    matched_events = with_running(
        severe_results.unionByName(
            boundary_events, allowMissingColumns=True
        ).distinct(),
        ["conv_id"],
        [F.desc("turn")],
        block=-floor_div(F.col("turn"), turns_per_block),
        next_stop=running_min(F.col("stop")),
    )
    return matched_events.where(F.col("stop").isNull()).select(
        *severe_results.columns,
        F.when(F.col("next_stop.outcome").isNotNull(), F.col("next_stop.turn")).alias(
            "finding_turn"
        ),
        F.coalesce("next_stop.outcome", F.lit("NO_FINDING")).alias("outcome"),
    )


def _find_ungrounded_facts(
    messages: DataFrame, facts: Column, fact_col: str
) -> DataFrame:
    """Find `facts` in assistant messages that appear in no earlier user or tool message of the conversation."""
    mentions = messages.select(
        "conv_id",
        "turn",
        "role",
        "author",
        F.posexplode(facts).alias("position", fact_col),
    )
    evidence = (
        mentions.where(_has_role("user", "tool"))
        .groupBy("conv_id", fact_col)
        .agg(F.min("turn").alias("supplied_at"))
    )
    assistant_mentions = mentions.where(_has_role("assistant")).distinct()
    return (
        skew_join(assistant_mentions, evidence, ["conv_id", fact_col], "left")
        .where(F.col("supplied_at").isNull() | (F.col("supplied_at") > F.col("turn")))
        .groupBy("conv_id", "turn", fact_col, "author")
        .agg(F.count("*").cast("int").alias("mentions"))
    )


def ungrounded_accounts(messages: DataFrame) -> DataFrame:
    """Find account ids that the assistant mentioned before they appeared in a user message or tool result."""
    return _find_ungrounded_facts(messages, account_ids(F.col("text")), "account_id")


def ungrounded_amounts(messages: DataFrame) -> DataFrame:
    """Find amounts that the assistant hallucinated or calculated itself.

    Any earlier number from a user or tool can ground an amount, regardless of format. Values are compared in cents.
    """
    text = F.col("text")
    return _find_ungrounded_facts(
        messages,
        F.when(_has_role("assistant"), amounts(text)).otherwise(numbers(text)),
        "amount",
    )
