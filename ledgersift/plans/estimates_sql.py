"""DuckDB SQL that computes exact reference values for the approximate aggregation jobs."""

from ledgersift.plans.stages_sql import INTEGRITY_FILTER

HEAVY_HITTER_ACCOUNTS = f"""
SELECT side, account_id, count(*) AS estimated_rows, (sum(count(*)) OVER (PARTITION BY side))::BIGINT AS total_rows
FROM (
    SELECT unnest(['ORIGINATOR', 'BENEFICIARY']) AS side, unnest([originator_id, beneficiary_id]) AS account_id
    FROM ({INTEGRITY_FILTER})
)
GROUP BY side, account_id QUALIFY estimated_rows * 1000 >= total_rows
"""

EXACT_ACTIVE_ACCOUNTS = f"""
WITH dated AS (SELECT *, ceil(step / 24)::INT AS seen FROM ({INTEGRITY_FILTER}) WHERE step IS NOT NULL)
SELECT day, count(DISTINCT originator_id) FILTER (seen = day) AS originators,
    count(DISTINCT beneficiary_id) FILTER (seen = day) AS beneficiaries,
    count(DISTINCT originator_id) AS originators_7d, count(DISTINCT beneficiary_id) AS beneficiaries_7d
FROM (SELECT DISTINCT seen AS day FROM dated) JOIN dated ON seen BETWEEN day - 6 AND day GROUP BY day
"""

SORTED_AMOUNTS = f"SELECT tx_type, list(amount ORDER BY amount) AS amounts FROM ({INTEGRITY_FILTER}) GROUP BY tx_type"

SORTED_DURATIONS = """
SELECT node, make_timestamp(epoch_us(started_at))::DATE AS run_date, list(duration_ms ORDER BY duration_ms) AS durations
FROM (SELECT DISTINCT * FROM node_steps WHERE duration_ms >= 0) GROUP BY node, run_date
"""
