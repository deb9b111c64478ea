"""DuckDB SQL for the individual stages of the ledger pipeline."""

from ledgersift.plans.medallion_sql import (
    BRONZE_INGEST,
    DISCREPANCY,
    HIGH_RISK,
    IS_VALID,
    SILVER,
    STANDARD_COLUMNS,
)

LEDGER_CSV_SCAN = BRONZE_INGEST
TABLE_OVERWRITE = "SELECT * FROM ledger_raw"
TABLE_SCAN = SILVER
STANDARDIZE_LEDGER = f"SELECT {STANDARD_COLUMNS} FROM ledger_raw"
INTEGRITY_FILTER = f"SELECT * FROM ({STANDARDIZE_LEDGER}) WHERE {IS_VALID}"
BALANCE_DISCREPANCY = f"SELECT *, {DISCREPANCY} FROM ({INTEGRITY_FILTER})"
HIGH_RISK_TYPE_FLAG = f"SELECT *, {HIGH_RISK} FROM ({INTEGRITY_FILTER})"
DEDUP_TRANSACTIONS = (
    f"SELECT * EXCLUDE (orig_balance_discrepancy, is_high_risk_tx_type) FROM ({SILVER})"
)
