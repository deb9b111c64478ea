"""Jobs that look up profiles and recent transactions.

Jobs that accept a warehouse query its stored tables. If none is provided, they build the tables first.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgersift.functions import payloads
from ledgersift.functions.limits import DEFAULT_LIMIT, parse_limit
from ledgersift.operators import cleanse, lookups, profiles
from ledgersift.plans.layers import build_tables, read_silver, read_valid_rows
from ledgersift.plans.medallion import silver_build
from ledgersift.sources.inputs import read_input
from ledgersift.sources.layout import GOLD, SILVER
from ledgersift.sources.warehouse import Warehouse

# Default account ID for the single-account lookups.
DEFAULT_ACCOUNT = "C1000000007"


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "lookup_requests")


def _read_requested_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute silver for the requested accounts only, filtering before deduplication."""
    requested_rows = lookups.filter_transactions_by_accounts(
        read_valid_rows(spark, data_dir), _read_requests(spark, data_dir)
    )
    return cleanse.with_audit_columns(cleanse.deduplicate(requested_rows))


def profile_lookup(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    account_id: str | None = DEFAULT_ACCOUNT,
) -> DataFrame:
    """Fetch the stored risk profile of one account."""
    return lookups.get_profile(
        (warehouse or build_tables(spark, data_dir)).table(GOLD), account_id
    )


def recent_transactions(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    account_id: str | None = DEFAULT_ACCOUNT,
    limit: int | str | None = DEFAULT_LIMIT,
) -> DataFrame:
    """Fetch the latest stored transactions of one account, up to a capped limit."""
    row_limit = parse_limit(limit)
    silver = warehouse.table(SILVER) if warehouse else silver_build(spark, data_dir)
    return lookups.get_recent_transactions(silver, account_id, row_limit)


def records_json(
    spark: SparkSession, data_dir: str, limit: int | str | None = DEFAULT_LIMIT
) -> DataFrame:
    """Serialize each account's latest transactions as a JSON array, newest first."""
    records = lookups.collect_latest_records(
        read_silver(spark, data_dir), parse_limit(limit)
    )
    return records.select(
        "account_id", payloads.records_json(F.col("records")).alias("payload")
    )


def limit_clamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each request's raw transaction limit and clamp it to the allowed range."""
    return lookups.with_limits(_read_requests(spark, data_dir), "raw_limit")


def batch_profile_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each lookup request to its account's risk profile."""
    gold = profiles.build_risk_profiles(_read_requested_silver(spark, data_dir))
    return lookups.attach_profiles(_read_requests(spark, data_dir), gold)


def batch_recent_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest transactions for every lookup request, each with its own limit."""
    return lookups.attach_recent_transactions(
        _read_requests(spark, data_dir), _read_requested_silver(spark, data_dir)
    )


def lookup_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a status and message for every request instead of an empty result or an error."""
    gold = profiles.build_risk_profiles(_read_requested_silver(spark, data_dir))
    return lookups.get_lookup_statuses(_read_requests(spark, data_dir), gold)


def answer_lookups(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Export a JSON response for every lookup request, overwriting the output directory."""
    warehouse = warehouse or build_tables(spark, data_dir)
    responses = lookups.answer_lookups(
        _read_requests(spark, data_dir), warehouse.table(SILVER), warehouse.table(GOLD)
    )
    return warehouse.export("lookup_answers", responses)


def profile_as_of_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the point-in-time profile for each lookup, with its severity at request time and now."""
    return profiles.get_profiles_as_of(
        _read_requests(spark, data_dir), _read_requested_silver(spark, data_dir)
    )
