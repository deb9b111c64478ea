"""Jobs that replay the lookup call log through the rate limiter and the circuit breaker."""

from pyspark.sql import DataFrame, SparkSession

from ledgersift.operators import guards, lookups
from ledgersift.operators.guard_rules import DEFAULT_POLICY, GuardPolicy
from ledgersift.plans.layers import build_tables
from ledgersift.sources.inputs import read_input
from ledgersift.sources.layout import GOLD, SILVER
from ledgersift.sources.warehouse import Warehouse


def _label_logged_calls(
    spark: SparkSession, data_dir: str, policy: GuardPolicy, *extra: str
) -> DataFrame:
    call_log = read_input(spark, data_dir, "call_log")
    return guards.label_calls(call_log.select(*guards.CALL_COLUMNS, *extra), policy)


def guard_calls(
    spark: SparkSession, data_dir: str, policy: GuardPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Label each logged lookup with its status after applying both the circuit breaker and the rate limit."""
    return _label_logged_calls(spark, data_dir, policy).select(
        "call_id", "scope_id", "status"
    )


def rate_limit_calls(
    spark: SparkSession,
    data_dir: str,
    max_calls: int = DEFAULT_POLICY.max_calls,
    window_seconds: float = DEFAULT_POLICY.window_seconds,
) -> DataFrame:
    """Label the logged lookups that exceed their account's rate limit."""
    return guard_calls(
        spark, data_dir, GuardPolicy(max_calls, window_seconds, max_errors=None)
    )


def circuit_break_calls(
    spark: SparkSession,
    data_dir: str,
    max_errors: int = DEFAULT_POLICY.max_errors,
    timeout_seconds: float = DEFAULT_POLICY.timeout_seconds,
) -> DataFrame:
    """Label the logged lookups that the circuit breaker rejects after repeated database errors."""
    policy = GuardPolicy(
        max_calls=None, max_errors=max_errors, timeout_seconds=timeout_seconds
    )
    return guard_calls(spark, data_dir, policy)


def circuit_outages(
    spark: SparkSession, data_dir: str, policy: GuardPolicy = DEFAULT_POLICY
) -> DataFrame:
    """List the outages that tripped the circuit breaker, with their duration and blocked lookup counts."""
    return guards.summarize_outages(_label_logged_calls(spark, data_dir, policy))


def guarded_lookups(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    policy: GuardPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Serve the logged calls from the stored tables, subject to the guard policy."""
    warehouse = warehouse or build_tables(spark, data_dir)
    labelled_calls = _label_logged_calls(spark, data_dir, policy, "tool_name")
    return lookups.serve_calls(
        labelled_calls, warehouse.table(SILVER), warehouse.table(GOLD)
    )


def guarded_payloads(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    policy: GuardPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Return the exact response payload for each logged call: its records as JSON, or the guard's rejection."""
    warehouse = warehouse or build_tables(spark, data_dir)
    labelled_calls = _label_logged_calls(spark, data_dir, policy, "tool_name")
    return lookups.answer_calls(
        labelled_calls, warehouse.table(SILVER), warehouse.table(GOLD)
    )
