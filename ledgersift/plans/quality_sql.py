"""DuckDB SQL for the data quality jobs."""

from ledgersift.plans.medallion_sql import (
    CSV_CELLS,
    IS_VALID,
    KEY_COLUMNS,
    LEDGER_COLUMNS,
    WITH_LEDGER,
)
from ledgersift.plans.stages_sql import BALANCE_DISCREPANCY, STANDARDIZE_LEDGER

CSV_VALIDATION = rf"""
WITH judged AS (
    SELECT *, regexp_extract_all('{LEDGER_COLUMNS}', '\w+') AS names,
        [i FOR i IN [1, 3, 5, 6, 8, 9, 10, 11]
            IF cells[i] IS NOT NULL AND if(i IN (1, 10, 11), ints[i], doubles[i]) IS NULL][1] AS unparsed,
        [i FOR i IN [1, 2, 3] IF cells[i] IS NULL][1] AS missing,
        CASE WHEN is_header THEN if([lower(cell) FOR cell IN cells] IS DISTINCT FROM names, 'BAD_HEADER', NULL)
            WHEN len(cells) <> 11 THEN 'CELL_COUNT'
            WHEN unparsed IS NOT NULL THEN 'BAD_VALUE'
            WHEN missing IS NOT NULL THEN 'MISSING_REQUIRED' END AS reason
    FROM ({CSV_CELLS})
)
SELECT file_id, line_no, reason,
    if(reason IN ('BAD_VALUE', 'MISSING_REQUIRED'), names[coalesce(unparsed, missing)], NULL) AS column_name, line
FROM judged WHERE reason IS NOT NULL
"""

REJECTED_TRANSACTIONS = """
SELECT *,
    CASE WHEN amount IS NULL THEN 'MISSING_AMOUNT'
        WHEN NOT isfinite(amount) THEN 'NON_FINITE_AMOUNT'
        WHEN amount < 0 THEN 'NEGATIVE_AMOUNT'
        WHEN coalesce(trim(nameorig, ' '), '') = '' THEN 'MISSING_ORIGINATOR'
        WHEN coalesce(trim(namedest, ' '), '') = '' THEN 'MISSING_BENEFICIARY' END AS reason
FROM ledger_raw WHERE reason IS NOT NULL
"""

DUPLICATE_CONFLICTS = f"""
SELECT {KEY_COLUMNS}, count(*) AS copies,
    count(DISTINCT [old_balance_orig, new_balance_orig, old_balance_dest, new_balance_dest,
        is_actual_fraud, is_system_flagged]) AS versions,
    concat_ws(',',
        if(count(DISTINCT [old_balance_orig]) > 1, 'oldbalanceorg', NULL),
        if(count(DISTINCT [new_balance_orig]) > 1, 'newbalanceorig', NULL),
        if(count(DISTINCT [old_balance_dest]) > 1, 'oldbalancedest', NULL),
        if(count(DISTINCT [new_balance_dest]) > 1, 'newbalancedest', NULL),
        if(count(DISTINCT [is_actual_fraud]) > 1, 'isfraud', NULL),
        if(count(DISTINCT [is_system_flagged]) > 1, 'isflaggedfraud', NULL)) AS differing_columns,
    min(orig_balance_discrepancy::DECIMAL(30, 2))::DOUBLE AS min_discrepancy,
    max(orig_balance_discrepancy::DECIMAL(30, 2))::DOUBLE AS max_discrepancy
FROM ({BALANCE_DISCREPANCY}) GROUP BY {KEY_COLUMNS} HAVING count(*) > 1
"""

LAYER_RECONCILIATION = f"""{WITH_LEDGER},
raw AS (
    SELECT tx_type, count(*) AS bronze_rows, count(*) FILTER ({IS_VALID}) AS valid_rows,
        sum(if({IS_VALID}, amount, 0)::DECIMAL(30, 2)) AS valid_money
    FROM ({STANDARDIZE_LEDGER}) GROUP BY tx_type
)
SELECT raw.tx_type, bronze_rows, bronze_rows - valid_rows AS rejected_rows,
    valid_rows - count(money) AS duplicate_rows, count(money) AS silver_rows,
    (valid_money - coalesce(sum(money), 0))::DOUBLE AS duplicate_amount,
    coalesce(sum(money), 0)::DOUBLE AS silver_amount
FROM raw LEFT JOIN silver ON raw.tx_type IS NOT DISTINCT FROM silver.tx_type
GROUP BY raw.tx_type, bronze_rows, valid_rows, valid_money
"""
