"""Ledger table names, and the merge keys of the tables that support upserts."""

from ledgersift.functions.ledger import ACCOUNT_FIRST_KEY
from ledgersift.sources.upserts import MergeableTable
from ledgersift.sources.warehouse import Warehouse

BRONZE = "bronze"
SILVER = "silver"
GOLD = "gold"
HISTORY = "transaction_history"
REPORTS = "account_reports"


def mergeable_silver(warehouse: Warehouse) -> MergeableTable:
    return MergeableTable(warehouse, SILVER, ACCOUNT_FIRST_KEY)


def mergeable_gold(warehouse: Warehouse) -> MergeableTable:
    return MergeableTable(warehouse, GOLD, ["account_id"])


def transaction_history(warehouse: Warehouse) -> MergeableTable:
    """Return the history table, which holds every version of each silver row."""
    return MergeableTable(warehouse, HISTORY, [*ACCOUNT_FIRST_KEY, "version"])
