"""Build plain-language audit reports and assemble them into responses to free-text requests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersift.functions.limits import DEFAULT_LIMIT
from ledgersift.functions.money import HALF_CENT, money_text
from ledgersift.functions.screening import (
    DEFAULT_RULES,
    REJECTION_MESSAGE,
    ScreeningRules,
    classifier_blocks,
)
from ledgersift.functions.text import account_ids
from ledgersift.operators import lookups
from ledgersift.operators.guard_rules import GuardPolicy
from ledgersift.operators.guards import label_calls
from ledgersift.operators.profiles import with_severity
from ledgersift.operators.redaction import redact
from ledgersift.operators.skew import skew_join
from ledgersift.sources.scratch import materialize

MISSING_ACCOUNT_MESSAGE = "Please name the account to audit by its full account ID."


def _build_sentence(*parts: str | Column) -> Column:
    """Concatenate string literals and columns, rendering nulls as "unknown"."""
    return F.concat(
        *(
            (
                F.lit(part)
                if isinstance(part, str)
                else F.coalesce(part.cast("string"), F.lit("unknown"))
            )
            for part in parts
        )
    )


def _format_money(column: str) -> Column:
    return money_text(F.col(column))


def _aggregate_evidence(silver: DataFrame, limit: int) -> DataFrame:
    has_discrepancy = F.col("orig_balance_discrepancy") >= HALF_CENT
    line = F.concat_ws(
        " ",
        _build_sentence(
            "- Step ", F.col("step"), ": ", F.nullif(F.col("tx_type"), F.lit(""))
        ),
        _build_sentence(
            "of ", _format_money("amount"), " to ", F.col("beneficiary_id")
        ),
        F.when(
            has_discrepancy,
            _build_sentence(
                "(faulty: discrepancy of ",
                _format_money("orig_balance_discrepancy"),
                ")",
            ),
        ),
    )
    return (
        lookups.get_latest_transactions_per_account(silver, limit)
        .groupBy("account_id")
        .agg(
            F.count("*").cast("int").alias("evidence_count"),
            F.count_if(has_discrepancy).cast("int").alias("faulty_count"),
            F.array_join(lookups.collect_in_rank_order(line), "\n").alias("evidence"),
        )
    )


def _format_profile() -> Column:
    return F.concat_ws(
        ", ",
        _build_sentence(
            "Account ",
            F.col("account_id"),
            ": transactions ",
            F.col("total_transactions"),
        ),
        _build_sentence("total volume ", _format_money("total_volume_moved")),
        _build_sentence("average amount ", _format_money("avg_tx_size")),
        _build_sentence("high-risk transactions ", F.col("high_risk_tx_count")),
        _build_sentence(
            "total discrepancy ", _format_money("total_discrepancy_amount")
        ),
        _build_sentence("prior system flag ", F.col("has_prior_system_flags")),
    )


def _format_verdict() -> Column:
    severity = F.col("severity")
    violation = _build_sentence(
        "This is a ledger violation: the balances differ from the booked amounts by a total discrepancy of ",
        _format_money("total_discrepancy_amount"),
        ".",
    )
    reason = (
        F.when(severity == "SEVERE", violation)
        .when(
            severity == "NONE",
            "Every balance that can be checked agrees with the booked amount.",
        )
        .otherwise(
            "No transaction records both balances, so the ledger cannot be checked."
        )
    )
    return _build_sentence("Assessment: ", severity, ". ", reason)


def audit_reports(
    gold: DataFrame, silver: DataFrame, limit: int = DEFAULT_LIMIT
) -> DataFrame:
    """Build one report per account in `silver`, with its profile, latest transactions and verdict."""
    evidence_note = F.when(
        F.col("faulty_count") > 0, "The transactions marked above contribute to it."
    ).otherwise("No listed transaction shows the discrepancy; it lies further back.")
    verdict = F.concat_ws(
        " ", _format_verdict(), F.when(F.col("severity") == "SEVERE", evidence_note)
    )
    report = F.concat_ws(
        "\n", _format_profile(), F.lit("Latest transactions:"), "evidence", verdict
    )
    return (
        with_severity(gold)
        .join(_aggregate_evidence(silver, limit), "account_id")
        .select(
            "account_id",
            "severity",
            "evidence_count",
            "faulty_count",
            report.alias("report"),
        )
    )


def _build_requested_reports(
    accounts: DataFrame, silver: DataFrame, gold: DataFrame
) -> DataFrame:
    return audit_reports(
        lookups.filter_profiles_by_accounts(gold, accounts),
        lookups.filter_transactions_by_accounts(silver, accounts),
    )


def _explode_account_ids(
    requests: DataFrame, is_rejected: Column, *keep_columns: str
) -> DataFrame:
    ids = F.when(~F.col("is_rejected"), F.array_distinct(account_ids(F.col("text"))))
    screened = requests.withColumn("is_rejected", is_rejected)
    return materialize(
        screened.select(
            *keep_columns, "is_rejected", F.explode_outer(ids).alias("account_id")
        ).distinct()
    )


def screened_accounts(
    requests: DataFrame, rules: ScreeningRules = DEFAULT_RULES
) -> DataFrame:
    """Screen each request and replace its `text` with one row per `account_id` mentioned, or a null ID if none.

    Requests flagged `is_rejected` have their account IDs dropped here, so they never join to ledger data.
    """
    return _explode_account_ids(
        requests, rules.is_breach(F.col("text")), *requests.drop("text").columns
    )


def _assemble_responses(
    sections: DataFrame,
    keep_columns: list[str],
    lookup_status: Column,
    terms: DataFrame,
    **counts: Column
) -> DataFrame:
    """Concatenate each request's `section` values in account order, then redact the complete response."""
    is_rejected = F.col("is_rejected")
    no_account = F.col("sections")[0]["account_id"].isNull()
    status = (
        F.when(is_rejected, "REJECTED")
        .when(no_account, "NO_ACCOUNT")
        .otherwise(lookup_status)
    )
    text = F.array_join(F.col("sections.section"), "\n")
    response = (
        F.when(is_rejected, REJECTION_MESSAGE)
        .when(no_account, MISSING_ACCOUNT_MESSAGE)
        .otherwise(text)
    )
    responses = sections.groupBy(*keep_columns, "is_rejected").agg(
        *(count.cast("int").alias(name) for name, count in counts.items()),
        F.sort_array(F.collect_list(F.struct("account_id", "section"))).alias(
            "sections"
        ),
    )
    responses = responses.select(
        *keep_columns, status.alias("status"), *counts, response.alias("response")
    )
    return redact(responses, "request_id", "response", terms).select(*responses.columns)


def answer_from_reports(
    requested_accounts: DataFrame, reports: DataFrame, terms: DataFrame
) -> DataFrame:
    """Build one redacted response per request from the outputs of `screened_accounts` and `audit_reports`."""
    section = F.coalesce("report", lookups.format_not_found_message(lookups.NO_PROFILE))
    return _assemble_responses(
        skew_join(requested_accounts, reports, ["account_id"], "left").withColumn(
            "section", section
        ),
        requested_accounts.drop("is_rejected", "account_id").columns,
        F.when(F.col("accounts_found") == 0, "NOT_FOUND").otherwise("OK"),
        terms,
        accounts_named=F.count("account_id"),
        accounts_found=F.count("severity"),
        accounts_severe=F.count_if(F.col("severity") == "SEVERE"),
    )


def answer_requests(
    requests: DataFrame,
    silver: DataFrame,
    gold: DataFrame,
    terms: DataFrame,
    rules: ScreeningRules = DEFAULT_RULES,
) -> DataFrame:
    """Return one redacted response per request, keeping `request_id` and all other columns except `text`.

    Each account's report is built once, however many requests mention it.
    """
    requested_accounts = screened_accounts(requests, rules)
    return answer_from_reports(
        requested_accounts,
        _build_requested_reports(requested_accounts, silver, gold),
        terms,
    )


def _with_admitted_count(
    requested_accounts: DataFrame, policy: GuardPolicy
) -> DataFrame:
    """Add `admitted`, the number of lookups (0-2) allowed per request and account. The profile lookup comes first."""
    calls = requested_accounts.where(F.col("account_id").isNotNull()).select(
        F.col("request_id").alias("call_id"),
        F.lit(0).alias("scope_id"),
        "account_id",
        F.col("requested_at").alias("ts"),
        F.lit(False).alias("is_error"),
        F.explode(F.lit([1, 2])).alias("lookup"),
    )
    labelled = label_calls(calls, policy).withColumnRenamed("call_id", "request_id")
    admitted_counts = labelled.groupBy("request_id", "account_id").agg(
        F.count_if(F.col("status") == "OK").alias("admitted")
    )
    return materialize(
        requested_accounts.join(admitted_counts, ["request_id", "account_id"], "left")
    )


def answer_guarded_requests(
    requests: DataFrame,
    silver: DataFrame,
    gold: DataFrame,
    terms: DataFrame,
    max_calls: int,
    window_seconds: float,
) -> DataFrame:
    """Answer requests subject to the safety classifier's `guard_reply` and a rate limit shared by all callers.

    Requests that the classifier blocked or failed on trigger no lookups. All others look up each
    account's profile and then its transactions, at `requested_at`. Rate-limited lookups are never
    joined to the ledger.
    """
    is_blocked = classifier_blocks(F.col("text"), F.col("guard_reply"))
    admitted_count = F.col("admitted")
    requested_accounts = _explode_account_ids(
        requests, is_blocked, "request_id", "requested_at"
    )
    admissions = _with_admitted_count(
        requested_accounts, GuardPolicy(max_calls, window_seconds, max_errors=None)
    )
    fully_admitted = admissions.where(admitted_count == 2)
    profile_only = admissions.where(admitted_count == 1)
    summary = F.concat_ws("\n", _format_profile(), _format_verdict()).alias("report")
    summaries = with_severity(
        lookups.filter_profiles_by_accounts(gold, profile_only)
    ).select("account_id", "severity", summary)
    lookup_results = (
        skew_join(
            fully_admitted,
            _build_requested_reports(fully_admitted, silver, gold),
            ["account_id"],
            "left",
        )
        .unionByName(
            skew_join(profile_only, summaries, ["account_id"], "left"),
            allowMissingColumns=True,
        )
        .unionByName(
            admissions.where(F.coalesce(admitted_count, F.lit(0)) == 0),
            allowMissingColumns=True,
        )
    )

    report_text = F.when(
        admitted_count > 0,
        F.coalesce("report", lookups.format_not_found_message(lookups.NO_PROFILE)),
    )
    rate_limit_messages = F.array_repeat(
        F.format_string(lookups.RATE_LIMITED, "account_id"),
        (2 - admitted_count).cast("int"),
    )
    lookup_status = (
        F.when(F.col("lookups_admitted") == 0, "RATE_LIMITED")
        .when(F.col("lookups_refused") > 0, "PARTIAL")
        .when(F.col("profiles_shown") == 0, "NOT_FOUND")
        .otherwise("OK")
    )
    return _assemble_responses(
        lookup_results.withColumn(
            "section", F.concat_ws("\n", report_text, rate_limit_messages)
        ),
        ["request_id"],
        lookup_status,
        terms,
        lookups_admitted=F.coalesce(F.sum(admitted_count), F.lit(0)),
        lookups_refused=F.coalesce(F.sum(2 - admitted_count), F.lit(0)),
        profiles_shown=F.count("severity"),
        transactions_shown=F.coalesce(F.sum("evidence_count"), F.lit(0)),
        accounts_severe=F.count_if(F.col("severity") == "SEVERE"),
    )
