"""DuckDB SQL for the guard jobs, using a recursive CTE that processes one call per scope in each iteration."""

from ledgersift.plans.medallion_sql import WITH_LEDGER


def labelled(
    table: str = "call_log", rate_limit: bool = True, breaker: bool = True
) -> str:
    """Build SQL for the distinct calls in `table` with their `account`, per-scope row number `n`, and `status`."""
    return f"""
    WITH RECURSIVE calls AS MATERIALIZED (
        SELECT *, coalesce(nullif(account_id, ''), 'unknown') AS account, epoch_us(ts) AS micros,
            row_number() OVER (PARTITION BY scope_id ORDER BY ts, call_id) AS n
        FROM (SELECT DISTINCT * FROM {table})
    ),
    walk(scope_id, n, status, errors, open_until, admitted) AS (
        SELECT DISTINCT scope_id, 0::BIGINT, '', 0, 0::BIGINT, []::STRUCT(who VARCHAR, since BIGINT)[] FROM calls
        UNION ALL
        SELECT scope_id, n, verdict,
            CASE verdict WHEN 'OK' THEN 0 WHEN 'DATABASE_ERROR' THEN errors + 1 ELSE errors END,
            if(verdict = 'DATABASE_ERROR', micros + 60000000, open_until),
            if(verdict IN ('OK', 'DATABASE_ERROR'), list_append(recent, {{who: account, since: micros}}), recent)
        FROM (
            SELECT calls.*, errors, open_until,
                [used FOR used IN admitted IF micros - used.since < 30000000] AS recent,
                CASE WHEN {breaker} AND errors >= 2 AND micros < open_until THEN 'CIRCUIT_OPEN'
                    WHEN {rate_limit} AND len([own FOR own IN recent IF own.who = account]) >= 3 THEN 'RATE_LIMITED'
                    WHEN is_error THEN 'DATABASE_ERROR' ELSE 'OK' END AS verdict
            FROM walk JOIN calls ON calls.scope_id = walk.scope_id AND calls.n = walk.n + 1
        )
    )
    SELECT calls.*, status FROM calls JOIN walk USING (scope_id, n)
    """


GUARD_CALLS = f"SELECT call_id, scope_id, status FROM ({labelled()})"
RATE_LIMIT_CALLS = f"SELECT call_id, scope_id, status FROM ({labelled(breaker=False)})"
CIRCUIT_BREAK_CALLS = (
    f"SELECT call_id, scope_id, status FROM ({labelled(rate_limit=False)})"
)

CIRCUIT_OUTAGES = f"""
WITH runs AS (
    SELECT *, count(*) FILTER (status = 'OK') OVER (
        PARTITION BY scope_id ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS run
    FROM ({labelled()})
)
SELECT scope_id, (list(call_id ORDER BY n) FILTER (status = 'DATABASE_ERROR'))[2] AS opening_call_id,
    (list(ts ORDER BY n) FILTER (status = 'DATABASE_ERROR'))[2] AS opened_at,
    max(ts) FILTER (status = 'OK') AS recovered_at,
    count(*) FILTER (status = 'DATABASE_ERROR') - 2 AS failed_trials,
    count(*) FILTER (status = 'CIRCUIT_OPEN') AS blocked_calls,
    count(DISTINCT account) FILTER (status = 'CIRCUIT_OPEN') AS blocked_accounts
FROM runs GROUP BY scope_id, run HAVING failed_trials >= 0
"""

GUARDED_LOOKUPS = f"""{WITH_LEDGER},
results AS (
    SELECT account_id, 'get_customer_risk_profile' AS tool_name, 1 AS records, total_discrepancy_amount AS shown
    FROM gold
    UNION ALL
    SELECT originator_id, 'get_recent_transactions', count(*), sum(discrepancy)::DOUBLE
    FROM silver WHERE recency <= 10 GROUP BY originator_id
)
SELECT call_id,
    CASE WHEN calls.status <> 'OK' THEN calls.status
        WHEN coalesce(tool_name, '') NOT IN ('get_customer_risk_profile', 'get_recent_transactions') THEN 'UNKNOWN_TOOL'
        WHEN records IS NULL THEN 'NOT_FOUND' ELSE 'OK' END AS status,
    if(calls.status = 'OK', coalesce(records, 0), 0)::INT AS record_count,
    if(calls.status = 'OK', shown, NULL) AS discrepancy_shown
FROM ({labelled()}) AS calls LEFT JOIN results USING (account_id, tool_name)
"""
