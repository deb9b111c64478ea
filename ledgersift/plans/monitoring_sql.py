"""DuckDB SQL for the monitoring jobs. Drift is computed by comparing each date with the full baseline."""

from ledgersift.plans.medallion_sql import SILVER
from ledgersift.plans.streams_sql import SILVER_STREAM

DELIVERY_LATENESS = """
WITH delays AS (
    SELECT 'ledger_feed' AS source,
        epoch_us(received_at) - epoch_us(TIMESTAMP '2025-03-01') - step::HUGEINT * 3600000000 AS micros
    FROM ledger_feed
    UNION ALL
    SELECT 'call_log', epoch_us(logged_at) - epoch_us(ts) FROM (SELECT DISTINCT * FROM call_log)
), counts AS (
    SELECT source, if(micros < 0, 0, (micros + 999999) // 1000000)::BIGINT AS delay_seconds, count(*) AS arrivals
    FROM delays GROUP BY ALL
)
SELECT *, (sum(arrivals) OVER (whole ORDER BY delay_seconds DESC) - arrivals)::BIGINT AS later_arrivals,
    sum(arrivals) OVER (whole ORDER BY delay_seconds) / sum(arrivals) OVER whole AS kept_share
FROM counts WHERE delay_seconds IS NOT NULL WINDOW whole AS (PARTITION BY source)
UNION ALL BY NAME FROM counts WHERE delay_seconds IS NULL
"""

_MONEY_COLUMNS = "amount old_balance_orig new_balance_orig old_balance_dest new_balance_dest orig_balance_discrepancy".split()
_UNPIVOTED_VALUES = " UNION ALL ".join(
    [
        f"SELECT day, '{name}', {name}::VARCHAR, NULL FROM both_sides"
        for name in ("tx_type", "is_system_flagged")
    ]
    + [
        f"SELECT day, '{name}', NULL, try_cast({name} AS DECIMAL(30, 2)) FROM both_sides"
        for name in _MONEY_COLUMNS
    ]
)

FEED_DRIFT = f"""
WITH both_sides AS (({SILVER}) UNION ALL BY NAME (SELECT *, received_at::DATE AS day FROM ({SILVER_STREAM}))),
cells(day, column_name, category, money) AS ({_UNPIVOTED_VALUES}),
counts AS (
    SELECT feed_date, column_name, category, money, category IS NULL AND money IS NULL AS missing,
        count(day) AS live, count(*) - count(day) AS base
    FROM (SELECT DISTINCT day AS feed_date FROM cells WHERE day IS NOT NULL)
    JOIN cells ON day IS NULL OR day = feed_date GROUP BY ALL
), shares AS (
    SELECT *, live / nullif(sum(live) OVER whole, 0) - base / nullif(sum(base) OVER whole, 0) AS at_value,
        sum(live) OVER so_far / nullif(sum(live) OVER whole, 0)
            - sum(base) OVER so_far / nullif(sum(base) OVER whole, 0) AS up_to_value
    FROM counts WHERE NOT missing
    WINDOW whole AS (PARTITION BY feed_date, column_name),
        so_far AS (PARTITION BY feed_date, column_name ORDER BY money)
), distances AS (
    SELECT feed_date, column_name, if(count(category) > 0, sum(abs(at_value)) / 2, max(abs(up_to_value))) AS distance
    FROM shares GROUP BY ALL
)
SELECT feed_date, column_name, sum(live)::BIGINT AS live_rows,
    sum(base * missing::INT) / nullif(sum(base), 0) AS baseline_missing,
    sum(live * missing::INT) / sum(live) AS live_missing, distance
FROM counts LEFT JOIN distances USING (feed_date, column_name) GROUP BY feed_date, column_name, distance
"""
