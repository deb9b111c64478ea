"""Jobs that use logs to audit the behaviour of the audit assistant and its users."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgersift.operators import conversations, oversight, redaction, traces
from ledgersift.operators.attack_variants import attack_variants
from ledgersift.plans.medallion import risk_profiles
from ledgersift.sources.inputs import read_input
from ledgersift.sources.warehouse import Warehouse


def _read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "agent_messages")


def triage_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each conversation to the auditor if it has an unanswered account request, otherwise to FINISH."""
    return conversations.route_conversations(_read_messages(spark, data_dir))


def tool_call_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten conversations into one record per tool call, with its argument, status and latency."""
    return conversations.call_results(_read_messages(spark, data_dir))


def profile_first_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that an account's profile is always fetched before its transactions."""
    return conversations.profile_first_outcomes(_read_messages(spark, data_dir))


def missed_severe_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the assistant reported every discrepancy returned by its profile lookups."""
    return conversations.severe_result_outcomes(_read_messages(spark, data_dir))


def ungrounded_account_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account IDs in assistant messages that do not appear in an earlier user message or tool result."""
    return conversations.ungrounded_accounts(_read_messages(spark, data_dir))


def ungrounded_amount_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reported amounts not provided by a user or tool, since the assistant must not compute its own."""
    return conversations.ungrounded_amounts(_read_messages(spark, data_dir))


def egress_leak_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find responses that still contain an unmasked account ID or an internal term after the egress filter."""
    egress_messages = _read_messages(spark, data_dir).where(
        F.col("author") == conversations.EGRESS_AUTHOR
    )
    return redaction.find_leaks(
        egress_messages,
        ["conv_id", "turn"],
        "text",
        read_input(spark, data_dir, "redaction_terms"),
    )


def run_route_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate investigation traces against the allowed transitions, the input guardrail and the step limit."""
    steps = read_input(spark, data_dir, "node_steps")
    requests = read_input(spark, data_dir, "text_requests")
    return traces.validate_routes(steps, requests)


def missed_attack_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requests that passed the safety classifier but are similar to a confirmed attack."""
    return attack_variants(read_input(spark, data_dir, "text_requests"))


def analyst_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each analyst's requests to detect guardrail probing and account enumeration."""
    return oversight.build_analyst_sessions(
        read_input(spark, data_dir, "text_requests")
    )


def account_access_trail(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite the compliance audit trail with each account's access counts, access times and analyst count."""
    logs = (
        read_input(spark, data_dir, table)
        for table in ("text_requests", "lookup_requests", "call_log")
    )
    return (warehouse or Warehouse.scratch(spark)).replace(
        "access_trail", oversight.access_trail(*logs)
    )


def unreviewed_severe_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a ranked review queue of severe accounts that have not appeared in any request."""
    requests = (
        read_input(spark, data_dir, table)
        for table in ("text_requests", "lookup_requests")
    )
    return oversight.build_review_queue(risk_profiles(spark, data_dir), *requests)
