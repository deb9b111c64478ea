"""DuckDB SQL for the ledger reports, written as naive all-pairs joins."""

from ledgersift.plans.medallion_sql import KEY_COLUMNS, MEASURES, WITH_LEDGER

PROFILE_HISTORY = f"""{WITH_LEDGER},
days AS (SELECT DISTINCT originator_id AS account_id, day AS valid_from_day FROM silver WHERE day IS NOT NULL)
SELECT account_id, valid_from_day,
    lead(valid_from_day) OVER (PARTITION BY account_id ORDER BY valid_from_day) AS valid_to_day, {MEASURES}
FROM days JOIN silver ON account_id = originator_id AND day <= valid_from_day GROUP BY account_id, valid_from_day
"""

MASKED_LEDGER_EXPORT = f"""{WITH_LEDGER}
SELECT day, step, tx_type, amount,
    if(length(originator_id) > 3, left(originator_id, 1) || '***' || right(originator_id, 2), '***') AS originator_mask,
    if(length(beneficiary_id) > 3, left(beneficiary_id, 1) || '***' || right(beneficiary_id, 2), '***')
        AS beneficiary_mask,
    is_high_risk_tx_type, orig_balance_discrepancy
FROM silver
"""

DISCREPANCY_EVIDENCE = f"""{WITH_LEDGER}
SELECT {KEY_COLUMNS}, silver.discrepancy::DOUBLE AS discrepancy,
    silver.discrepancy::DOUBLE / sum(silver.discrepancy) OVER (PARTITION BY originator_id) AS share,
    recency AS recency_rank,
    CASE WHEN recency <= 10 THEN 'DEFAULT' WHEN recency <= 50 THEN 'RAISED_LIMIT' ELSE 'OUT_OF_REACH' END AS reach
FROM silver WHERE silver.discrepancy > 0
"""

TWO_SIDED_RECONCILIATION = f"""{WITH_LEDGER},
exact AS (
    SELECT {KEY_COLUMNS}, if(tx_type = 'CASH_IN', money, -money) AS expected,
        try_cast(COLUMNS('^(old|new)_balance') AS DECIMAL(30, 2))
    FROM silver
)
SELECT {KEY_COLUMNS}, (new_balance_orig - old_balance_orig - expected)::DOUBLE AS orig_gap,
    if(beneficiary_id LIKE 'M%', NULL, new_balance_dest - old_balance_dest + expected)::DOUBLE AS dest_gap,
    CASE WHEN orig_gap <> 0 AND dest_gap <> 0 THEN 'BOTH_SIDES' WHEN orig_gap <> 0 THEN 'ORIGINATOR'
        WHEN dest_gap <> 0 THEN 'BENEFICIARY'
        WHEN tx_type = 'CASH_IN' AND expected > 0 AND orig_gap = 0 THEN 'CORRECT_CREDIT' END AS finding
FROM exact WHERE finding IS NOT NULL
"""

BALANCE_CONTINUITY_BREAKS = f"""{WITH_LEDGER},
entries AS (
    SELECT * FROM (
        SELECT originator_id AS account_id, step, old_balance_orig AS opening, new_balance_orig AS closing FROM silver
        UNION ALL
        SELECT beneficiary_id, step, old_balance_dest, new_balance_dest FROM silver
    )
    WHERE account_id NOT LIKE 'M%' AND step IS NOT NULL AND isfinite(opening) AND isfinite(closing)
),
ranked AS (SELECT *, dense_rank() OVER (PARTITION BY account_id ORDER BY step) AS n FROM entries)
SELECT later.account_id, later.step, earlier.step AS previous_step,
    min(abs(later.opening::DECIMAL(30, 2) - earlier.closing::DECIMAL(30, 2)))::DOUBLE AS smallest_gap
FROM ranked AS later JOIN ranked AS earlier ON later.account_id = earlier.account_id AND later.n = earlier.n + 1
GROUP BY ALL HAVING smallest_gap > 0
"""

ACCOUNT_FLOW_PROFILES = f"""{WITH_LEDGER},
sides AS (
    SELECT originator_id AS account_id, beneficiary_id AS partner, true AS sends, step, money FROM silver
    UNION ALL
    SELECT beneficiary_id, originator_id, false, step, money FROM silver
)
SELECT account_id, count(*) FILTER (sends) AS sent_count, sum(if(sends, money, 0))::DOUBLE AS sent_amount,
    count(DISTINCT partner) FILTER (sends) AS beneficiaries,
    count(*) FILTER (NOT sends) AS received_count, sum(if(sends, 0, money))::DOUBLE AS received_amount,
    count(DISTINCT partner) FILTER (NOT sends) AS originators,
    sum(if(sends, -money, money))::DOUBLE AS net_amount, min(step) AS first_step, max(step) AS last_step
FROM sides GROUP BY account_id
"""

TOP_COUNTERPARTIES = f"""{WITH_LEDGER}
SELECT originator_id AS account_id,
    (row_number() OVER (PARTITION BY originator_id ORDER BY sum(money) DESC, beneficiary_id))::INT AS volume_rank,
    beneficiary_id, count(*) AS tx_count, sum(money)::DOUBLE AS volume,
    sum(money)::DOUBLE / nullif(sum(sum(money)) OVER (PARTITION BY originator_id), 0) AS share
FROM silver GROUP BY originator_id, beneficiary_id QUALIFY volume_rank <= 5
"""

DAILY_RISK_SUMMARY = f"""{WITH_LEDGER}
SELECT ['DAY_TYPE', 'DAY', 'TYPE', 'ALL'][grouping(day, tx_type) + 1] AS level, day, tx_type, count(*) AS tx_count,
    count(DISTINCT originator_id) AS accounts, coalesce(sum(money), 0)::DOUBLE AS volume,
    count(*) FILTER (is_system_flagged = 1) AS flagged_count,
    count(*) FILTER (orig_balance_discrepancy >= 0.005) AS faulty_count,
    coalesce(sum(discrepancy) FILTER (orig_balance_discrepancy >= 0.005), 0)::DOUBLE AS discrepancy_amount
FROM silver GROUP BY CUBE (day, tx_type)
"""

FLAG_EFFECTIVENESS = f"""{WITH_LEDGER},
outcomes AS (
    SELECT signal, is_actual_fraud = 1 AS fraud,
        coalesce(CASE signal WHEN 'SYSTEM_FLAG' THEN is_system_flagged = 1
            WHEN 'HIGH_RISK_TYPE' THEN is_high_risk_tx_type = 1
            WHEN 'DISCREPANCY' THEN orig_balance_discrepancy >= 0.005
            ELSE is_high_risk_tx_type = 1 AND orig_balance_discrepancy >= 0.005 END, false) AS fired
    FROM unnest(['SYSTEM_FLAG', 'HIGH_RISK_TYPE', 'DISCREPANCY', 'HIGH_RISK_DISCREPANCY']) AS signals(signal)
    LEFT JOIN silver ON is_actual_fraud IN (0, 1)
)
SELECT signal, count(*) FILTER (fired AND fraud) AS true_positives,
    count(*) FILTER (fired AND NOT fraud) AS false_positives, count(*) FILTER (NOT fired AND fraud) AS false_negatives,
    count(*) FILTER (NOT fired AND NOT fraud) AS true_negatives,
    true_positives / nullif(true_positives + false_positives, 0) AS "precision",
    true_positives / nullif(true_positives + false_negatives, 0) AS recall
FROM outcomes GROUP BY signal
"""

VELOCITY_WINDOWS = f"""{WITH_LEDGER},
pairs AS (
    SELECT originator_id AS account_id, ends.step, ends.step::BIGINT - silver.step AS age,
        money, is_high_risk_tx_type, beneficiary_id
    FROM (SELECT DISTINCT originator_id, step FROM silver) AS ends JOIN silver USING (originator_id)
)
SELECT account_id, step, count(*) FILTER (age < 24) AS tx_count_24, (sum(money) FILTER (age < 24))::DOUBLE AS volume_24,
    count(*) FILTER (age < 24 AND is_high_risk_tx_type = 1) AS high_risk_count_24,
    count(DISTINCT beneficiary_id) FILTER (age < 24) AS beneficiaries_24,
    count(*) AS tx_count_168, sum(money)::DOUBLE AS volume_168
FROM pairs WHERE age BETWEEN 0 AND 167 GROUP BY account_id, step
"""

MASK_ANONYMITY = f"""{WITH_LEDGER},
shown AS (
    SELECT *, if(length(id) > 3, left(id, 1) || '***' || right(id, 2), '***') AS mask
    FROM (SELECT day, ({KEY_COLUMNS}) AS booking, unnest([originator_id, beneficiary_id]) AS id FROM silver)
)
SELECT day, mask, count(DISTINCT id) AS accounts, count(DISTINCT booking) AS transactions,
    accounts = 1 AS is_identifying,
    (SELECT count(DISTINCT id) FROM shown AS ever WHERE ever.mask = shown.mask) AS accounts_all_days
FROM shown GROUP BY day, mask
"""
