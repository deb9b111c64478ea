"""DuckDB SQL for the lookup jobs. JSON payloads match Spark's after parsing, not byte for byte."""

from ledgersift.plans.lookups import DEFAULT_ACCOUNT
from ledgersift.plans.medallion_sql import WITH_LEDGER, severity

_RECORD_COLUMNS = "step, tx_type, amount, beneficiary_id, is_high_risk_tx_type, orig_balance_discrepancy"

_REQUESTS = """
SELECT DISTINCT *,
    CASE WHEN raw_limit IS NULL THEN 10
        WHEN regexp_full_match(raw_limit, ' *[+-]?0*[1-9][0-9]{2,} *') THEN 50
        WHEN regexp_full_match(raw_limit, ' *[+-]?[0-9]+ *') THEN least(abs(raw_limit::INT), 50) END AS k
FROM lookup_requests
"""

PROFILE_LOOKUP = (
    f"{WITH_LEDGER} SELECT * FROM gold WHERE account_id = '{DEFAULT_ACCOUNT}'"
)

RECENT_TRANSACTIONS = f"""{WITH_LEDGER}
SELECT recency::INT AS recency_rank, {_RECORD_COLUMNS} FROM silver WHERE originator_id = '{DEFAULT_ACCOUNT}' AND recency <= 10
"""

RECORD_PAYLOADS = f"""{WITH_LEDGER}
SELECT originator_id AS account_id, to_json(list(struct_pack({_RECORD_COLUMNS}) ORDER BY recency))::VARCHAR AS payload
FROM silver WHERE recency <= 10 GROUP BY originator_id
"""

LIMIT_CLAMP = f"SELECT request_id, raw_limit, k FROM ({_REQUESTS})"

BATCH_PROFILE_LOOKUP = f"""{WITH_LEDGER}
SELECT request_id, asked.account_id, gold.account_id IS NOT NULL AS found, gold.* EXCLUDE (account_id)
FROM ({_REQUESTS}) AS asked LEFT JOIN gold ON asked.account_id = gold.account_id
"""

BATCH_RECENT_TRANSACTIONS = f"""{WITH_LEDGER}
SELECT request_id, recency::INT AS recency_rank, {_RECORD_COLUMNS}
FROM ({_REQUESTS}) JOIN silver ON account_id = originator_id AND recency <= k
"""

_TRANSACTION_ANSWERS = f"""
SELECT request_id, k, count(recency)::INT AS row_count,
    CASE WHEN k IS NULL THEN 'INVALID_INPUT' WHEN row_count = 0 THEN 'NOT_FOUND' ELSE 'OK' END AS status,
    CASE WHEN k IS NULL THEN 'Invalid limit parameter provided. Must be an integer.'
        WHEN row_count = 0 THEN concat('No recent transactions found for account ', account_id, '.') END AS message,
    tool_name, to_json(list(struct_pack({_RECORD_COLUMNS}) ORDER BY recency)) AS records
FROM ({_REQUESTS}) LEFT JOIN silver ON account_id = originator_id AND recency <= k
GROUP BY request_id, k, account_id, tool_name
"""

LOOKUP_STATUS = f"{WITH_LEDGER} SELECT request_id, k, row_count, status, message FROM ({_TRANSACTION_ANSWERS})"

LOOKUP_PAYLOADS = f"""{WITH_LEDGER},
answers(request_id, status, record_count, message, records) AS (
    SELECT request_id, status, row_count, message, records
    FROM ({_TRANSACTION_ANSWERS}) WHERE tool_name = 'get_recent_transactions'
    UNION ALL
    SELECT request_id, if(gold.account_id IS NULL, 'NOT_FOUND', 'OK'), (gold.account_id IS NOT NULL)::INT,
        concat('No risk profile found for account ', asked.account_id, '.'), to_json([gold])
    FROM ({_REQUESTS}) AS asked LEFT JOIN gold ON asked.account_id = gold.account_id
    WHERE tool_name = 'get_customer_risk_profile'
    UNION ALL
    SELECT request_id, 'UNKNOWN_TOOL', 0, 'No such lookup.', NULL FROM ({_REQUESTS})
    WHERE coalesce(tool_name, '') NOT IN ('get_recent_transactions', 'get_customer_risk_profile')
)
SELECT request_id, status, record_count,
    if(status = 'OK', records, to_json([struct_pack(status, message)]))::VARCHAR AS payload
FROM answers
"""

PROFILE_AS_OF_REQUEST = f"""{WITH_LEDGER}
SELECT request_id, count(*) FILTER (step <= ledger_step) AS known_transactions,
    coalesce(sum(money) FILTER (step <= ledger_step), 0)::DOUBLE AS known_volume,
    (sum(discrepancy) FILTER (step <= ledger_step))::DOUBLE AS known_discrepancy,
    if(known_transactions = 0, 'NOT_FOUND', {severity("known_discrepancy")}) AS severity_then,
    if(count(money) = 0, 'NOT_FOUND', {severity("sum(discrepancy)")}) AS severity_now
FROM ({_REQUESTS}) LEFT JOIN silver ON account_id = originator_id GROUP BY request_id
"""
