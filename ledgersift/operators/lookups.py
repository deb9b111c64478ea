"""Risk profile and recent transaction lookups, for a single account or a table of requests.

Account ids are always compared as values: they are never trimmed or interpolated into SQL.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgersift.functions.ledger import latest_first_order
from ledgersift.functions.limits import (
    DEFAULT_LIMIT,
    INVALID_LIMIT_MESSAGE,
    MAX_LIMIT,
    clamp_limit,
    parse_limit,
)
from ledgersift.functions.money import to_double, to_money, sum_of
from ledgersift.functions.payloads import records_json, status_json
from ledgersift.operators.guards import quota_key
from ledgersift.operators.profiles import MEASURES, PROFILE_COLUMNS
from ledgersift.operators.skew import skew_join

# Tool names that identify the two lookups in requests and logs.
PROFILE_TOOL = "get_customer_risk_profile"
TRANSACTIONS_TOOL = "get_recent_transactions"

# Messages for lookups that return no records.
NO_PROFILE = "No risk profile found for account %s."
NO_TRANSACTIONS_MESSAGE = "No recent transactions found for account %s."
UNKNOWN_TOOL_MESSAGE = "No such lookup."

# Messages for calls that fail or are rejected by the guard.
CIRCUIT_OPEN = "CRITICAL: Database offline. Halt investigation and report failure."
RATE_LIMITED = "Action blocked: You have queried %s too many times. Move on."
DATABASE_ERROR = "Execution failed."

# Transaction columns included in lookup results.
RECORD_COLUMNS = (
    "step",
    "tx_type",
    "amount",
    "beneficiary_id",
    "is_high_risk_tx_type",
    "orig_balance_discrepancy",
)


def format_not_found_message(template: str) -> Column:
    """Format a not-found message with the row's `account_id`."""
    return F.format_string(template, F.coalesce("account_id", F.lit("")))


def get_profile(gold: DataFrame, account_id: str | None) -> DataFrame:
    """Return an account's profile, or an empty DataFrame if the account is unknown."""
    return gold.where(F.col("account_id") == F.lit(account_id)).select(*PROFILE_COLUMNS)


def get_transactions(silver: DataFrame, account_id: str | None) -> DataFrame:
    """Return all transactions originated by an account."""
    return silver.where(F.col("originator_id") == F.lit(account_id))


def get_recent_transactions(
    silver: DataFrame, account_id: str | None, limit: int | str | None = None
) -> DataFrame:
    """Return the latest transactions originated by an account. Raises ValueError for an invalid limit."""
    latest = (
        get_transactions(silver, account_id)
        .orderBy(*latest_first_order())
        .limit(parse_limit(limit))
    )
    return latest.select(_recency_rank().alias("recency_rank"), *RECORD_COLUMNS)


def _recency_rank() -> Column:
    return F.row_number().over(
        Window.partitionBy("originator_id").orderBy(*latest_first_order())
    )


def filter_transactions_by_accounts(
    silver: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return the transactions whose originator is in `accounts.account_id`, which may contain duplicates."""
    originator_ids = accounts.select(
        F.col("account_id").alias("originator_id")
    ).distinct()
    return skew_join(silver, originator_ids, ["originator_id"], "left_semi")


def filter_profiles_by_accounts(gold: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the profiles whose account is in `accounts.account_id`, which may contain duplicates."""
    return gold.join(
        accounts.select("account_id").distinct(), "account_id", "left_semi"
    ).select(*PROFILE_COLUMNS)


def get_latest_transactions_per_account(silver: DataFrame, limit: int) -> DataFrame:
    """Return each account's latest `limit` transactions, with their `recency_rank`.

    The limit is a literal, so Spark also applies it before the shuffle and never sorts an account's full history.
    """
    ranked = silver.withColumn("recency_rank", _recency_rank()).where(
        F.col("recency_rank") <= limit
    )
    return ranked.select(
        F.col("originator_id").alias("account_id"), "recency_rank", *RECORD_COLUMNS
    )


def collect_in_rank_order(value: Column) -> Column:
    """Collect `value` from `get_latest_transactions_per_account` rows into an array, newest first."""
    return F.sort_array(F.collect_list(F.struct("recency_rank", value.alias("value"))))[
        "value"
    ]


def collect_latest_records(silver: DataFrame, limit: int) -> DataFrame:
    """Return one row per account, with its latest `limit` transactions in a `records` array."""
    records = collect_in_rank_order(F.struct(*RECORD_COLUMNS))
    return (
        get_latest_transactions_per_account(silver, limit)
        .groupBy("account_id")
        .agg(records.alias("records"))
    )


def with_limits(requests: DataFrame, *extra_columns: str) -> DataFrame:
    """Deduplicate requests and add the clamped limit `k`, which is null if `raw_limit` is invalid."""
    return requests.select(
        "request_id", *extra_columns, clamp_limit(F.col("raw_limit")).alias("k")
    ).distinct()


def attach_profiles(requests: DataFrame, gold: DataFrame) -> DataFrame:
    """Left join each request to its account's profile. `found` is false for unknown accounts."""
    distinct_requests = requests.select("request_id", "account_id").distinct()
    is_found = F.col("total_transactions").isNotNull().alias("found")
    return skew_join(distinct_requests, gold, ["account_id"], "left").select(
        "request_id", "account_id", is_found, *MEASURES
    )


def attach_recent_transactions(requests: DataFrame, silver: DataFrame) -> DataFrame:
    """Return the latest transactions for each request, up to that request's limit.

    Callers should prefilter `silver` with `filter_transactions_by_accounts`.
    """
    valid_requests = with_limits(requests, "account_id").where(F.col("k") > 0)
    records = collect_latest_records(silver, MAX_LIMIT)
    return (
        skew_join(valid_requests, records, ["account_id"])
        .select(
            "request_id",
            F.posexplode(F.slice("records", 1, F.col("k"))).alias("position", "record"),
        )
        .select("request_id", (F.col("position") + 1).alias("recency_rank"), "record.*")
    )


def _transactions_status_and_message(row_count: Column) -> tuple[Column, Column]:
    is_invalid = F.col("k").isNull()
    status = (
        F.when(is_invalid, "INVALID_INPUT")
        .when(row_count > 0, "OK")
        .otherwise("NOT_FOUND")
    )
    message = F.when(is_invalid, INVALID_LIMIT_MESSAGE).when(
        row_count == 0, format_not_found_message(NO_TRANSACTIONS_MESSAGE)
    )
    return status, message


def _returned_row_count(available_count: Column) -> Column:
    return F.least(
        F.coalesce(available_count, F.lit(0)), F.coalesce("k", F.lit(0))
    ).cast("int")


def get_lookup_statuses(requests: DataFrame, gold: DataFrame) -> DataFrame:
    """Return the status, message and row count of each transactions lookup, using only the counts in `gold`."""
    status, message = _transactions_status_and_message(F.col("row_count"))
    return (
        skew_join(with_limits(requests, "account_id"), gold, ["account_id"], "left")
        .withColumn("row_count", _returned_row_count(F.col("total_transactions")))
        .select(
            "request_id",
            "k",
            "row_count",
            status.alias("status"),
            message.alias("message"),
        )
    )


def answer_lookups(
    requests: DataFrame, silver: DataFrame, gold: DataFrame
) -> DataFrame:
    """Return one JSON payload per request: its records or a status object. Invalid requests never fail the job."""
    is_profile_lookup = F.col("tool_name") == PROFILE_TOOL
    is_transactions_lookup = F.col("tool_name") == TRANSACTIONS_TOOL
    records = collect_latest_records(
        filter_transactions_by_accounts(silver, requests.where(is_transactions_lookup)),
        MAX_LIMIT,
    )
    accounts = filter_profiles_by_accounts(gold, requests).join(
        records, "account_id", "left"
    )

    def select_by_tool(
        profile: Column, transactions: Column, default: int | str | None = None
    ) -> Column:
        return (
            F.when(is_profile_lookup, profile)
            .when(is_transactions_lookup, transactions)
            .otherwise(default)
        )

    count = F.col("record_count")
    status = F.col("status")
    has_profile = F.col("total_transactions").isNotNull()
    records_status, records_message = _transactions_status_and_message(count)
    records_payload = select_by_tool(
        records_json(F.array(F.struct(*PROFILE_COLUMNS))),
        records_json(F.slice("records", 1, count)),
    )
    error_payload = status_json(
        status,
        select_by_tool(
            format_not_found_message(NO_PROFILE), records_message, UNKNOWN_TOOL_MESSAGE
        ),
    )
    return (
        skew_join(
            with_limits(requests, "account_id", "tool_name"),
            accounts,
            ["account_id"],
            "left",
        )
        .withColumn(
            "record_count",
            select_by_tool(
                has_profile.cast("int"), _returned_row_count(F.array_size("records")), 0
            ),
        )
        .withColumn(
            "status",
            select_by_tool(
                F.when(count > 0, "OK").otherwise("NOT_FOUND"),
                records_status,
                "UNKNOWN_TOOL",
            ),
        )
        .select(
            "request_id",
            status,
            count,
            F.when(count > 0, records_payload)
            .otherwise(error_payload)
            .alias("payload"),
        )
    )


def serve_calls(
    labelled_calls: DataFrame, silver: DataFrame, gold: DataFrame
) -> DataFrame:
    """Run lookups for calls labelled OK. Other calls keep their status and are never joined to the ledger tables."""
    is_profile_lookup = F.col("tool_name") == PROFILE_TOOL
    is_transactions_lookup = F.col("tool_name") == TRANSACTIONS_TOOL
    allowed_calls = labelled_calls.where(F.col("status") == "OK")
    transaction_stats = (
        get_latest_transactions_per_account(
            filter_transactions_by_accounts(
                silver, allowed_calls.where(is_transactions_lookup)
            ),
            DEFAULT_LIMIT,
        )
        .groupBy("account_id")
        .agg(
            F.count("*").cast("int").alias("rows_shown"),
            to_double(sum_of(to_money("orig_balance_discrepancy"))).alias(
                "rows_discrepancy"
            ),
        )
    )
    is_found = F.col("total_transactions").isNotNull()
    accounts = filter_profiles_by_accounts(gold, allowed_calls).join(
        transaction_stats, "account_id", "left"
    )
    served_calls = skew_join(allowed_calls, accounts, ["account_id"], "left").select(
        "call_id",
        F.when(
            is_profile_lookup | is_transactions_lookup,
            F.when(is_found, "OK").otherwise("NOT_FOUND"),
        )
        .otherwise("UNKNOWN_TOOL")
        .alias("status"),
        F.when(is_profile_lookup, is_found.cast("int"))
        .when(is_transactions_lookup, F.col("rows_shown"))
        .alias("record_count"),
        F.when(is_profile_lookup, F.col("total_discrepancy_amount"))
        .when(is_transactions_lookup, F.col("rows_discrepancy"))
        .alias("discrepancy_shown"),
    )
    blocked_calls = labelled_calls.where(F.col("status") != "OK").select(
        "call_id", "status"
    )
    return served_calls.unionByName(blocked_calls, allowMissingColumns=True).fillna(
        0, ["record_count"]
    )


def answer_calls(
    labelled_calls: DataFrame, silver: DataFrame, gold: DataFrame
) -> DataFrame:
    """Return a JSON payload for each call: the lookup result if it is labelled OK, otherwise an error message."""
    status = F.col("status")
    allowed_calls = labelled_calls.where(status == "OK").withColumnRenamed(
        "call_id", "request_id"
    )
    responses = answer_lookups(
        allowed_calls.withColumn("raw_limit", F.lit(str(DEFAULT_LIMIT))), silver, gold
    )
    message = (
        F.when(status == "CIRCUIT_OPEN", CIRCUIT_OPEN)
        .when(
            status == "RATE_LIMITED",
            F.format_string(RATE_LIMITED, quota_key(F.col("account_id"))),
        )
        .otherwise(DATABASE_ERROR)
    )
    error_responses = labelled_calls.where(status != "OK").select(
        "call_id", status, F.lit(0), status_json(status, message)
    )
    return responses.withColumnRenamed("request_id", "call_id").union(error_responses)
