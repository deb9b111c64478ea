"""DuckDB SQL for the detection jobs, using naive all-pairs joins and recursive CTEs."""

from ledgersift.plans.medallion_sql import KEY_COLUMNS, WITH_LEDGER

WITH_TRANSFERS = f"""{WITH_LEDGER},
transfers AS MATERIALIZED (
    SELECT originator_id AS sender, beneficiary_id AS receiver, step::BIGINT AS hour, day, amount AS sent, money,
        is_system_flagged
    FROM silver WHERE tx_type = 'TRANSFER' AND originator_id <> beneficiary_id
)
"""

STRUCTURING_ALERTS = f"""{WITH_LEDGER},
banded AS (
    SELECT *, step::BIGINT - lag(step) OVER (PARTITION BY originator_id ORDER BY step) AS gap
    FROM silver WHERE is_high_risk_tx_type = 1 AND step IS NOT NULL AND amount >= 9000 AND amount < 10000
),
numbered AS (
    SELECT *, count(*) FILTER (gap > 24) OVER (PARTITION BY originator_id ORDER BY step) AS episode FROM banded
)
SELECT originator_id AS account_id, min(step) AS first_step, max(step) AS last_step, count(*) AS pieces,
    sum(money)::DOUBLE AS total_amount, count(DISTINCT beneficiary_id) AS beneficiaries
FROM numbered GROUP BY originator_id, episode HAVING count(*) >= 3
"""

FAN_IN_FAN_OUT = f"""{WITH_TRANSFERS},
sides AS (SELECT *, unnest([sender, receiver]) AS account_id FROM transfers WHERE day IS NOT NULL)
SELECT account_id, day, count(DISTINCT sender) FILTER (account_id = receiver) AS senders,
    count(DISTINCT receiver) FILTER (account_id = sender) AS recipients,
    sum(if(account_id = receiver, money, 0))::DOUBLE AS amount_in,
    sum(if(account_id = sender, money, 0))::DOUBLE AS amount_out,
    CASE WHEN senders >= 10 AND recipients >= 10 THEN 'BOTH' WHEN senders >= 10 THEN 'FAN_IN'
        ELSE 'FAN_OUT' END AS pattern
FROM sides GROUP BY account_id, day HAVING senders >= 10 OR recipients >= 10
"""

DORMANT_REACTIVATIONS = f"""{WITH_LEDGER},
moves AS (
    SELECT originator_id AS account_id, step, sum(money)::DOUBLE AS high_risk_amount
    FROM silver WHERE is_high_risk_tx_type = 1 GROUP BY originator_id, step
),
activity AS (
    SELECT unnest([originator_id, beneficiary_id]) AS account_id, step AS seen, originator_id, amount FROM silver
)
SELECT account_id, step, step::BIGINT - max(seen) AS idle_steps, high_risk_amount,
    max(amount) FILTER (originator_id = account_id) AS prior_max_amount
FROM moves JOIN activity USING (account_id) WHERE seen < step
GROUP BY account_id, step, high_risk_amount HAVING idle_steps >= 168
"""

AMOUNT_OUTLIERS = f"""{WITH_LEDGER},
centres AS (
    SELECT originator_id, list(money ORDER BY money)[(count(*) + 1) // 2] AS centre
    FROM silver GROUP BY originator_id HAVING count(*) >= 10
),
spreads AS (
    SELECT originator_id, centre, list_sort(list(abs(money - centre)))[(count(*) + 1) // 2] AS spread
    FROM silver JOIN centres USING (originator_id) GROUP BY originator_id, centre
)
SELECT {KEY_COLUMNS}, centre::DOUBLE AS median_amount, spread::DOUBLE AS median_deviation,
    (money - centre)::DOUBLE / spread::DOUBLE AS score
FROM silver JOIN spreads USING (originator_id) WHERE spread > 0 AND money - centre > 10 * spread
"""

_WITH_FUNDINGS = f"""{WITH_TRANSFERS},
fundings AS MATERIALIZED (
    SELECT {KEY_COLUMNS}, sender AS funder_id, hour::INT AS funding_step, sent AS funding_amount
    FROM silver JOIN transfers ON receiver = originator_id AND step - hour BETWEEN 1 AND 24
    WHERE is_high_risk_tx_type = 1 AND amount > 0 AND silver.money BETWEEN transfers.money * 0.9 AND transfers.money
    QUALIFY row_number() OVER (PARTITION BY {KEY_COLUMNS} ORDER BY hour DESC, sent, sender) = 1
)
"""

PASS_THROUGH_TRANSFERS = f"{_WITH_FUNDINGS} SELECT * FROM fundings"

LAYERING_CHAINS = f"""{_WITH_FUNDINGS},
walk(own, depth, source_account, source_step, source_amount, mule) AS (
    SELECT struct_pack({KEY_COLUMNS}), 1, funder_id, funding_step, funding_amount, originator_id FROM fundings
    UNION ALL
    SELECT own, depth + 1, funder_id, funding_step, funding_amount, originator_id
    FROM walk JOIN fundings ON ({KEY_COLUMNS}) = (source_step, 'TRANSFER', source_amount, source_account, mule)
)
SELECT own.*, depth, source_account, source_step, source_amount
FROM walk QUALIFY depth = max(depth) OVER (PARTITION BY own)
"""

ROUND_TRIP_CYCLES = f"""{WITH_TRANSFERS},
legs AS (SELECT * FROM transfers WHERE sent > 0),
trips(account_id, first_hop, second_hop, first_hour, last_hour) AS (
    SELECT a.sender, b.sender, NULL::VARCHAR, a.hour, b.hour
    FROM legs AS a JOIN legs AS b ON a.receiver = b.sender AND b.receiver = a.sender AND a.hour < b.hour
    UNION ALL
    SELECT a.sender, b.sender, c.sender, a.hour, c.hour
    FROM legs AS a JOIN legs AS b ON a.receiver = b.sender AND a.hour < b.hour
    JOIN legs AS c ON b.receiver = c.sender AND c.receiver = a.sender AND b.hour < c.hour
)
SELECT account_id, first_hop, second_hop, min(first_hour)::INT AS start_step,
    min([first_hour, last_hour])[2]::INT AS return_step
FROM trips WHERE last_hour - first_hour <= 72 GROUP BY account_id, first_hop, second_hop
"""

TRACE_FLAGGED_MONEY = f"""{WITH_TRANSFERS},
arrivals(account_id, arrival, length) USING KEY (account_id, arrival) AS (
    SELECT DISTINCT receiver, hour, 1 FROM transfers WHERE is_system_flagged = 1 AND hour IS NOT NULL
    UNION ALL
    SELECT DISTINCT receiver, hour, arrivals.length + 1
    FROM arrivals JOIN transfers ON sender = arrivals.account_id AND hour >= arrivals.arrival
    ANTI JOIN recurring.arrivals AS known ON known.account_id = receiver AND known.arrival = hour
)
SELECT account_id, min(arrival)::INT AS first_step, min(length) AS min_transfers FROM arrivals GROUP BY account_id
"""

ACCOUNT_ALERT_DIGEST = f"""
SELECT account_id, count(*) FILTER (pattern = 'structuring') AS structuring_episodes,
    count(*) FILTER (pattern = 'pass-through') AS pass_throughs,
    count(*) FILTER (pattern = 'round trip') AS round_trips,
    count(*) FILTER (pattern = 'reactivation') AS reactivations, count(*) FILTER (pattern = 'outlier') AS outliers,
    count(DISTINCT pattern)::INT AS patterns, max(step) AS last_alert_step
FROM (
    SELECT account_id, last_step AS step, 'structuring' AS pattern FROM ({STRUCTURING_ALERTS})
    UNION ALL SELECT originator_id, step, 'pass-through' FROM ({PASS_THROUGH_TRANSFERS})
    UNION ALL SELECT account_id, return_step, 'round trip' FROM ({ROUND_TRIP_CYCLES})
    UNION ALL SELECT account_id, step, 'reactivation' FROM ({DORMANT_REACTIVATIONS})
    UNION ALL SELECT originator_id, step, 'outlier' FROM ({AMOUNT_OUTLIERS})
)
GROUP BY account_id
"""
