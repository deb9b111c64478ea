"""Free-text jobs: request screening, report generation and redaction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgersift.functions.screening import (
    DEFAULT_RULES,
    REJECTION_MESSAGE,
    ScreeningRules,
)
from ledgersift.operators import findings, redaction, requests
from ledgersift.operators.guard_rules import DEFAULT_POLICY
from ledgersift.plans.layers import build_tables
from ledgersift.sources.inputs import read_input
from ledgersift.sources.layout import GOLD, SILVER
from ledgersift.sources.warehouse import Warehouse


def _read_drafts(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    return read_input(spark, data_dir, "draft_reports").withColumnRenamed(
        "text", column
    )


def screen_requests(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    rules: ScreeningRules = DEFAULT_RULES,
) -> DataFrame:
    """Screen requests for attacks before any ledger data is read.

    Accepted requests go to the `verdict=SAFE` partition, and the rest to `verdict=UNSAFE` with a rejection message.
    """
    incoming = read_input(spark, data_dir, "text_requests")
    screened = requests.screen(incoming, rules).withColumn(
        "response", F.when(F.col("is_security_breach"), REJECTION_MESSAGE)
    )
    exported = (warehouse or Warehouse.scratch(spark)).export(
        "screened_requests", screened, partition_by="verdict"
    )
    return exported.drop(
        "text", "analyst_id", "requested_at", "guard_reply", "response"
    )


def classifier_verdicts(
    spark: SparkSession, data_dir: str, rules: ScreeningRules = DEFAULT_RULES
) -> DataFrame:
    """Parse the safety classifier's replies into verdicts and compare them with rule-based screening."""
    return requests.compare_with_classifier(
        read_input(spark, data_dir, "text_requests"), rules
    )


def extract_account_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the account IDs mentioned in each free-text request."""
    return requests.count_account_mentions(read_input(spark, data_dir, "text_requests"))


def mask_account_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask account IDs in draft findings, leaving all other text unchanged."""
    return redaction.mask_accounts(
        _read_drafts(spark, data_dir, "masked_text"), "masked_text"
    )


def scrub_technical_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace internal terms in draft findings, leaving all other text unchanged."""
    terms = read_input(spark, data_dir, "redaction_terms")
    return redaction.scrub_terms(
        _read_drafts(spark, data_dir, "scrubbed_text"),
        "draft_id",
        "scrubbed_text",
        terms,
    )


def redact_drafts(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Mask IDs and replace internal terms in draft findings, and export only the redacted text."""
    terms = read_input(spark, data_dir, "redaction_terms")
    redacted = redaction.redact(
        _read_drafts(spark, data_dir, "redacted_text"),
        "draft_id",
        "redacted_text",
        terms,
    )
    return (warehouse or Warehouse.scratch(spark)).export("released_texts", redacted)


def audit_report(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Generate one plain-language finding per account from the gold and silver tables."""
    warehouse = warehouse or build_tables(spark, data_dir)
    return findings.audit_reports(warehouse.table(GOLD), warehouse.table(SILVER))


def store_answers(
    text_requests: DataFrame,
    warehouse: Warehouse,
    output_table: str,
    terms: DataFrame,
    rules: ScreeningRules = DEFAULT_RULES,
) -> DataFrame:
    """Answer `(request_id, text)` rows from the warehouse's silver and gold tables, overwriting `output_table`."""
    request_texts = text_requests.select("request_id", "text")
    answers = findings.answer_requests(
        request_texts, warehouse.table(SILVER), warehouse.table(GOLD), terms, rules
    )
    return warehouse.replace(output_table, answers)


def audit_requests(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Produce one redacted answer per free-text request: screen, look up, report and redact."""
    return store_answers(
        read_input(spark, data_dir, "text_requests"),
        warehouse or build_tables(spark, data_dir),
        "audit_answers",
        read_input(spark, data_dir, "redaction_terms"),
    )


def store_guarded_answers(
    text_requests: DataFrame,
    warehouse: Warehouse,
    output_table: str,
    terms: DataFrame,
    max_calls: int = DEFAULT_POLICY.max_calls,
    window_seconds: float = DEFAULT_POLICY.window_seconds,
) -> DataFrame:
    """Like `store_answers`, for rows that also have `requested_at` and the classifier's `guard_reply`."""
    silver = warehouse.table(SILVER)
    gold = warehouse.table(GOLD)
    answers = findings.answer_guarded_requests(
        text_requests, silver, gold, terms, max_calls, window_seconds
    )
    return warehouse.replace(output_table, answers)


def guarded_audit_requests(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    max_calls: int = DEFAULT_POLICY.max_calls,
    window_seconds: float = DEFAULT_POLICY.window_seconds,
) -> DataFrame:
    """Answer free-text requests subject to the safety classifier and rate limit. Rejected requests get no ledger data."""
    incoming = read_input(spark, data_dir, "text_requests")
    terms = read_input(spark, data_dir, "redaction_terms")
    warehouse = warehouse or build_tables(spark, data_dir)
    return store_guarded_answers(
        incoming, warehouse, "guarded_answers", terms, max_calls, window_seconds
    )
