"""Input tables and their explicit schemas. Schema inference is never used."""

from pyspark.sql import DataFrame, SparkSession

# The columns of a ledger export, in file order.
LEDGER_COLUMNS = {
    "step": "int",
    "type": "string",
    "amount": "double",
    "nameorig": "string",
    "oldbalanceorg": "double",
    "newbalanceorig": "double",
    "namedest": "string",
    "oldbalancedest": "double",
    "newbalancedest": "double",
    "isfraud": "int",
    "isflaggedfraud": "int",
}
_LEDGER = ", ".join(f"{name} {dtype}" for name, dtype in LEDGER_COLUMNS.items())

SCHEMAS = {
    "ledger_raw": _LEDGER,
    "ledger_lines": "file_id bigint, line_no bigint, line string",
    "ledger_feed": f"delivery_id bigint, received_at timestamp, {_LEDGER}",
    "lookup_requests": (
        "request_id bigint, account_id string, raw_limit string, tool_name string, ledger_step int"
    ),
    "call_log": (
        "call_id bigint, scope_id bigint, account_id string, ts timestamp, is_error boolean, "
        "tool_name string, logged_at timestamp"
    ),
    "text_requests": (
        "request_id bigint, text string, analyst_id bigint, requested_at timestamp, guard_reply string"
    ),
    "node_steps": "request_id bigint, step_no int, node string, started_at timestamp, duration_ms bigint",
    "agent_messages": (
        "conv_id bigint, turn bigint, role string, text string, author string, "
        "tool_calls array<struct<id: string, name: string, args: string>>, "
        "tool_call_id string, sent_at timestamp"
    ),
    "draft_reports": "draft_id bigint, text string",
    "redaction_terms": "term string, term_class string",
}


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read `<data_dir>/<table>.parquet`, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[table]).parquet(f"{data_dir}/{table}.parquet")
