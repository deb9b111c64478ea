"""DuckDB SQL for the expected table state after each phase of the recovery drill."""

from ledgersift.plans.medallion_sql import (
    LEDGER_COLUMNS,
    SILVER,
    build_gold_sql,
    build_silver_sql,
)

_UPDATED_SILVER = build_silver_sql(
    f"(FROM ledger_raw UNION ALL SELECT {LEDGER_COLUMNS} FROM ledger_feed)"
)
_PHASES = [
    ("SILVER_FAILED", SILVER, SILVER),
    ("GOLD_FAILED", _UPDATED_SILVER, SILVER),
    ("COMPLETE", _UPDATED_SILVER, _UPDATED_SILVER),
]

REFRESH_RECOVERY = " UNION ALL ".join(f"""
    SELECT '{phase}' AS phase, *
    FROM (SELECT originator_id AS account_id, count(*) AS silver_rows FROM ({silver_sql}) GROUP BY originator_id)
    LEFT JOIN ({build_gold_sql(gold_source_sql)}) USING (account_id)
    """ for phase, silver_sql, gold_source_sql in _PHASES)
