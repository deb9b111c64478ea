"""DuckDB SQL for the incremental jobs, expressed as full rebuilds."""

from ledgersift.plans.medallion_sql import (
    DISCREPANCY,
    GOLD_BUILD,
    HIGH_RISK,
    IS_VALID,
    KEY_COLUMNS,
    SILVER,
    STANDARD_COLUMNS,
    build_gold_sql,
    severity,
)

VALID_DELIVERIES = f"""
SELECT * FROM (SELECT {STANDARD_COLUMNS}, {DISCREPANCY}, {HIGH_RISK}, delivery_id, received_at FROM ledger_feed)
WHERE {IS_VALID}
"""

SILVER_UPSERT = f"""
SELECT * EXCLUDE (received_at) FROM (({SILVER}) UNION ALL BY NAME ({VALID_DELIVERIES}))
QUALIFY row_number() OVER (PARTITION BY {KEY_COLUMNS} ORDER BY received_at DESC NULLS LAST, delivery_id DESC) = 1
"""

GOLD_INCREMENTAL_UPDATE = f"""
SELECT fresh.*,
    CASE WHEN stale.account_id IS NULL THEN 'NEW' WHEN fresh IS DISTINCT FROM stale THEN 'CHANGED'
        ELSE 'UNCHANGED' END AS change,
    if(stale.account_id IS NULL, NULL, {severity("stale.total_discrepancy_amount")}) AS previous_severity,
    {severity("fresh.total_discrepancy_amount")} AS severity
FROM ({build_gold_sql(SILVER_UPSERT)}) AS fresh LEFT JOIN ({GOLD_BUILD}) AS stale ON fresh.account_id = stale.account_id
"""

# The transaction history table, excluding run timestamps.
TRANSACTION_VERSIONS = f"""
WITH states AS (
    SELECT *, [old_balance_orig, new_balance_orig, old_balance_dest, new_balance_dest,
        is_actual_fraud, is_system_flagged] AS details
    FROM (({SILVER}) UNION ALL BY NAME ({VALID_DELIVERIES}))
    QUALIFY details IS DISTINCT FROM
        lag(details) OVER (PARTITION BY {KEY_COLUMNS} ORDER BY received_at NULLS FIRST, delivery_id)
)
SELECT * EXCLUDE (details, delivery_id, received_at), (row_number() OVER arrivals)::INT AS version,
    CASE WHEN delivery_id IS NULL THEN 'LOADED' WHEN version = 1 THEN 'INSERTED' ELSE 'CORRECTED' END AS change,
    delivery_id, received_at AS valid_from, lead(received_at) OVER arrivals AS valid_to
FROM states WINDOW arrivals AS (PARTITION BY {KEY_COLUMNS} ORDER BY received_at NULLS FIRST, delivery_id)
"""
