"""DuckDB SQL for the expected output of each streaming job after all input is processed."""

from ledgersift.plans.guards_sql import labelled
from ledgersift.plans.incremental_sql import VALID_DELIVERIES
from ledgersift.plans.medallion_sql import (
    BRONZE_WITH_FILES,
    KEY_COLUMNS,
    MEASURES,
    severity,
)
from ledgersift.plans.oversight_sql import WITH_MESSAGES

BRONZE_FILE_STREAM = BRONZE_WITH_FILES

SILVER_STREAM = f"""{VALID_DELIVERIES}
QUALIFY row_number() OVER (PARTITION BY {KEY_COLUMNS} ORDER BY received_at, delivery_id) = 1
"""

GOLD_STREAM = f"""
SELECT originator_id AS account_id, {MEASURES}, {severity()} AS severity,
    min(received_at) FILTER (orig_balance_discrepancy >= 0.005) AS severe_since
FROM ({SILVER_STREAM}) GROUP BY originator_id
"""

VELOCITY_ALERT_STREAM = f"""
WITH timely AS (
    SELECT DISTINCT {KEY_COLUMNS} FROM ({VALID_DELIVERIES})
    WHERE is_high_risk_tx_type = 1
        AND epoch_us(received_at) <= epoch_us(TIMESTAMP '2025-03-01') + (step::BIGINT + 24) * 3600000000
)
SELECT originator_id AS account_id, start::INT AS window_start_step, count(*) AS tx_count,
    sum(amount::DECIMAL(30, 2))::DOUBLE AS volume
FROM (SELECT *, unnest(generate_series(step - 23, step)) AS start FROM timely)
WHERE (start - 1) % 6 = 0 GROUP BY originator_id, start HAVING count(*) >= 5
"""

GUARD_CALL_STREAM = f"""
SELECT call_id, scope_id, status
FROM ({labelled("(FROM call_log WHERE epoch_us(logged_at) - epoch_us(ts) <= 20000000)")})
"""

CALL_HEALTH_STREAM = """
SELECT scope_id, to_timestamp(floor(epoch_us(ts) / 300000000) * 300) AS window_start, count(*) AS calls,
    count(*) FILTER (is_error) AS errors, errors / calls AS error_rate,
    count(DISTINCT coalesce(nullif(account_id, ''), 'unknown')) AS accounts,
    floor(max(delay) / 1000)::BIGINT AS max_delay_ms
FROM (SELECT DISTINCT *, epoch_us(logged_at) - epoch_us(ts) AS delay FROM call_log)
WHERE delay <= 600000000 GROUP BY scope_id, window_start
"""

TOOL_TIMEOUT_STREAM = f"""{WITH_MESSAGES}
SELECT conv_id, turn, call_no, id AS tool_call_id, name AS tool_name, sent_at AS called_at
FROM calls
WHERE NOT EXISTS (
    FROM messages AS result
    WHERE result.conv_id = calls.conv_id AND result.tool_call_id = calls.id AND role = 'tool'
        AND epoch_us(result.sent_at) - epoch_us(calls.sent_at) BETWEEN 0 AND 60000000
)
"""
