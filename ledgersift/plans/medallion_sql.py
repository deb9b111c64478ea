"""DuckDB SQL for the ledger tables. The other SQL modules build on these statements."""

LEDGER_COLUMNS = """step, type, amount, nameorig, oldbalanceorg, newbalanceorig,
    namedest, oldbalancedest, newbalancedest, isfraud, isflaggedfraud"""

KEY_COLUMNS = "step, tx_type, amount, originator_id, beneficiary_id"

CSV_CELLS = r"""
SELECT file_id, line_no, line,
    line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header,
    [nullif(trim(cell, '"'), '') FOR cell IN regexp_extract_all(line || ',', '("[^"]*"|[^,]*),', 1)] AS cells,
    [CASE WHEN regexp_full_match(cell, '[+-]?\d+') THEN try_cast(cell AS INT) END FOR cell IN cells] AS ints,
    [CASE WHEN regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|-?Inf')
        THEN cell::DOUBLE END FOR cell IN cells] AS doubles
FROM ledger_lines WHERE regexp_matches(line, '\S')
"""

BRONZE_WITH_FILES = f"""
SELECT * FROM (
    SELECT file_id, ints[1], cells[2], doubles[3], cells[4], doubles[5], doubles[6],
        cells[7], doubles[8], doubles[9], ints[10], ints[11]
    FROM ({CSV_CELLS}) WHERE NOT is_header
) AS parsed(file_id, {LEDGER_COLUMNS})
"""

BRONZE_INGEST = f"SELECT {LEDGER_COLUMNS} FROM ({BRONZE_WITH_FILES})"

STANDARD_COLUMNS = """step, upper(trim(type, ' ')) AS tx_type, amount, trim(nameorig, ' ') AS originator_id,
    oldbalanceorg AS old_balance_orig, newbalanceorig AS new_balance_orig, trim(namedest, ' ') AS beneficiary_id,
    oldbalancedest AS old_balance_dest, newbalancedest AS new_balance_dest,
    isfraud AS is_actual_fraud, isflaggedfraud AS is_system_flagged"""

IS_VALID = (
    "isfinite(amount) AND amount >= 0 AND originator_id <> '' AND beneficiary_id <> ''"
)

DISCREPANCY = """CASE WHEN isfinite(old_balance_orig) AND isfinite(new_balance_orig)
    THEN abs((old_balance_orig - amount) - new_balance_orig) END AS orig_balance_discrepancy"""

HIGH_RISK = "CASE WHEN tx_type IN ('TRANSFER', 'CASH_OUT') THEN 1 ELSE 0 END AS is_high_risk_tx_type"

MEASURES = """count(*) AS total_transactions,
    sum(amount::DECIMAL(30, 2))::DOUBLE AS total_volume_moved,
    ((sum(amount::DECIMAL(30, 2) * 200)::HUGEINT + count(*)) // (2 * count(*))) / 100 AS avg_tx_size,
    sum(is_high_risk_tx_type)::BIGINT AS high_risk_tx_count,
    sum(orig_balance_discrepancy::DECIMAL(30, 2))::DOUBLE AS total_discrepancy_amount,
    max(is_system_flagged) AS has_prior_system_flags"""


def severity(total_expr: str = "total_discrepancy_amount") -> str:
    return f"CASE WHEN {total_expr} > 0 THEN 'SEVERE' WHEN {total_expr} = 0 THEN 'NONE' ELSE 'UNKNOWN' END"


def build_silver_sql(bronze_relation: str) -> str:
    return f"""
    SELECT *, {DISCREPANCY}, {HIGH_RISK}
    FROM (SELECT {STANDARD_COLUMNS} FROM {bronze_relation}) WHERE {IS_VALID}
    QUALIFY row_number() OVER (
        PARTITION BY {KEY_COLUMNS}
        ORDER BY old_balance_orig, new_balance_orig, old_balance_dest, new_balance_dest,
            is_actual_fraud, is_system_flagged
    ) = 1
    """


def build_gold_sql(silver_sql: str) -> str:
    return f"SELECT originator_id AS account_id, {MEASURES} FROM ({silver_sql}) GROUP BY originator_id"


SILVER = build_silver_sql("ledger_raw")
GOLD_BUILD = build_gold_sql(SILVER)
RISK_PROFILES = GOLD_BUILD
MEDALLION_REFRESH = build_gold_sql(build_silver_sql(f"({BRONZE_INGEST})"))

# Shared WITH clause defining the `silver` and `gold` CTEs. `silver` adds exact decimal `money` and `discrepancy`.
WITH_LEDGER = f"""
WITH RECURSIVE silver AS (
    SELECT *, amount::DECIMAL(30, 2) AS money, orig_balance_discrepancy::DECIMAL(30, 2) AS discrepancy,
        ceil(step / 24)::INT AS day,
        row_number() OVER (PARTITION BY originator_id ORDER BY step DESC, tx_type, amount, beneficiary_id) AS recency
    FROM ({SILVER})
),
gold AS ({GOLD_BUILD})
"""

SEVERITY_FLAG = f"SELECT account_id, total_discrepancy_amount, {severity()} AS severity FROM ({GOLD_BUILD})"
