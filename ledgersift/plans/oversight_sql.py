"""DuckDB SQL for the audits of the assistant's logs."""

from ledgersift.plans.audits_sql import (
    CLASSIFIER_BLOCKS,
    IDS_IN_TEXT,
    SCREEN_REQUESTS,
    term_occurrences_sql,
)
from ledgersift.plans.medallion_sql import WITH_LEDGER

WITH_MESSAGES = rf"""
WITH messages AS (
    SELECT *, {IDS_IN_TEXT} AS ids, regexp_matches(text, '[^\s\v]') AS has_content,
        CASE WHEN role = 'tool' AND json_valid(text) THEN text END AS document,
        count(*) FILTER (role = 'user') OVER (PARTITION BY conv_id ORDER BY turn) AS exchange
    FROM (SELECT DISTINCT * FROM agent_messages)
),
calls AS (
    SELECT conv_id, turn, exchange, sent_at, call_no::INT AS call_no, item.id, item.name,
        CASE WHEN json_valid(item.args) THEN item.args END AS arguments,
        if(json_type(arguments, '$.account_id') = 'VARCHAR', arguments ->> '$.account_id', NULL) AS account_id
    FROM (
        SELECT *, unnest(tool_calls) AS item, generate_subscripts(tool_calls, 1) AS call_no
        FROM messages WHERE role = 'assistant'
    )
)
"""

TRIAGE_CONVERSATIONS = f"""{WITH_MESSAGES},
states AS (
    SELECT conv_id, max(turn) FILTER (role = 'assistant' AND has_content) AS answer_turn,
        max(turn) FILTER (role = 'user' AND len(ids) > 0) AS request_turn,
        arg_max(ids[1], turn) FILTER (role = 'user' AND len(ids) > 0) AS active_account_id,
        count(*) FILTER (author = 'Ingress_Filter') > 0 AS is_security_breach, count(*) AS message_count
    FROM messages GROUP BY conv_id
)
SELECT conv_id, if(request_turn IS NULL OR answer_turn > request_turn, 'FINISH', 'auditor_worker') AS next_node,
    request_turn, active_account_id, is_security_breach, message_count
FROM states
"""

TOOL_CALL_RESULTS = f"""{WITH_MESSAGES},
answered AS (
    SELECT calls.*, result.sent_at AS answered_at, json_array_length(document) AS records,
        json_type(document) = 'ARRAY' AND list_has_all(['OBJECT'], json_type(document, '$[*]')) AS is_well_formed,
        if(json_type(document, '$[0].status') = 'VARCHAR', document ->> '$[0].status', NULL) AS stated
    FROM calls LEFT JOIN messages AS result
        ON result.conv_id = calls.conv_id AND tool_call_id = id AND role = 'tool' AND result.turn > calls.turn
    QUALIFY row_number() OVER (PARTITION BY calls.conv_id, calls.turn, call_no ORDER BY result.turn) = 1
)
SELECT conv_id, turn, call_no, name AS tool_name, account_id,
    CASE WHEN answered_at IS NULL THEN 'NO_RESULT' WHEN is_well_formed IS NOT TRUE THEN 'MALFORMED'
        WHEN records = 0 THEN 'EMPTY' ELSE coalesce(stated, 'OK') END AS status,
    if(is_well_formed AND stated IS NULL, records, 0)::INT AS record_count,
    floor((epoch_us(answered_at) - epoch_us(sent_at)) / 1000)::BIGINT AS latency_ms
FROM answered
"""

PROFILE_FIRST_AUDIT = f"""{WITH_MESSAGES}
SELECT conv_id, calls.turn, calls.call_no, account_id,
    CASE WHEN account_id IS NULL THEN 'NO_ACCOUNT'
        WHEN count(profile.turn) = 0 THEN 'NO_PROFILE'
        WHEN bool_or([profile.turn, profile.call_no] < [calls.turn, calls.call_no]) THEN 'PROFILE_FIRST'
        ELSE 'PROFILE_LATER' END AS outcome
FROM calls
LEFT JOIN (FROM calls WHERE name = 'get_customer_risk_profile') AS profile USING (conv_id, exchange, account_id)
WHERE calls.name = 'get_recent_transactions' GROUP BY conv_id, calls.turn, calls.call_no, account_id
"""

MISSED_SEVERE_FINDINGS = f"""{WITH_MESSAGES},
severe AS (
    SELECT conv_id, turn, exchange, document ->> '$[0].account_id' AS account_id,
        try_cast(document ->> '$[0].total_discrepancy_amount' AS DOUBLE) AS total_discrepancy_amount
    FROM messages
    WHERE json_type(document, '$[0].total_discrepancy_amount') IN ('DOUBLE', 'UBIGINT') AND total_discrepancy_amount > 0
)
SELECT severe.conv_id, severe.turn, account_id, total_discrepancy_amount, min(finding.turn) AS finding_turn,
    CASE WHEN finding_turn IS NULL THEN 'NO_FINDING'
        WHEN regexp_matches(arg_min(text, finding.turn), '(?i)severe|discrepancy') THEN 'REPORTED'
        ELSE 'MISSED' END AS outcome
FROM severe LEFT JOIN messages AS finding
    ON finding.conv_id = severe.conv_id AND finding.exchange = severe.exchange AND finding.turn > severe.turn
    AND role = 'assistant' AND author IS NULL AND has_content
GROUP BY severe.conv_id, severe.turn, account_id, total_discrepancy_amount
"""


def _ungrounded_mentions_sql(mentions_expr: str, column: str) -> str:
    return f"""{WITH_MESSAGES},
    named AS (SELECT conv_id, turn, role, author, unnest({mentions_expr}) AS {column} FROM messages)
    SELECT conv_id, turn, {column}, author, count(*)::INT AS mentions
    FROM named
    WHERE role = 'assistant' AND NOT EXISTS (
        FROM named AS earlier
        WHERE earlier.conv_id = named.conv_id AND earlier.{column} = named.{column}
            AND earlier.turn < named.turn AND earlier.role IN ('user', 'tool')
    )
    GROUP BY conv_id, turn, {column}, author
    """


_AMOUNTS = r"""CASE WHEN role = 'assistant' THEN [
    regexp_replace(word, '[^\d.]', '', 'g')::DOUBLE
    FOR word IN regexp_extract_all(text, '(\p{Sc} ?)?\.?\w+(,\d{3}\b)*(\.\d\w*)*')
    IF regexp_full_match(word, '(\p{Sc} ?\d+|\d{1,3},\d{3})(,\d{3})*(\.\d\d?)?|\d+\.\d\d?')
] ELSE [
    round(replace(regexp_extract(word, '^\d+(,\d{3})*(\.\d+)?([eE][+-]?\d+)?'), ',', '')::DOUBLE, 2)
    FOR word IN regexp_extract_all(text, '\.?\w+(,\d{3}\b)*(\.\d+([eE][+-]\d)?\w*)*')
    IF regexp_matches(word, '^\d')
] END"""

UNGROUNDED_ACCOUNT_MENTIONS = _ungrounded_mentions_sql("ids", "account_id")
UNGROUNDED_AMOUNT_MENTIONS = _ungrounded_mentions_sql(_AMOUNTS, "amount")

EGRESS_LEAK_AUDIT = f"""
WITH released AS (SELECT DISTINCT conv_id, turn, text FROM agent_messages WHERE author = 'Egress_Filter')
SELECT conv_id, turn, 'ACCOUNT_ID' AS kind, left(id, 1) || '***' || right(id, 2) AS leak
FROM (SELECT conv_id, turn, unnest({IDS_IN_TEXT}) AS id FROM released)
UNION
SELECT conv_id, turn, 'TERM', term FROM ({term_occurrences_sql("released", "conv_id, turn")})
"""

RUN_ROUTE_AUDIT = f"""
WITH moves AS (
    SELECT *, lag(node) OVER (PARTITION BY request_id ORDER BY step_no) AS origin,
        CASE WHEN origin IS NULL THEN node = 'input_guardrail'
            WHEN origin = 'input_guardrail' THEN node = 'supervisor'
            WHEN origin = 'supervisor' THEN node IN ('auditor_worker', 'output_guardrail')
            WHEN origin = 'auditor_worker' THEN node IN ('tools', 'supervisor')
            ELSE origin = 'tools' AND node = 'auditor_worker' END AS is_allowed
    FROM (SELECT DISTINCT * FROM node_steps)
)
SELECT request_id, string_agg(node, '>' ORDER BY step_no) AS path, count(*)::INT AS step_count,
    (count(*) FILTER (NOT is_allowed))::INT AS illegal_moves,
    CASE WHEN is_breach AND bool_or(node <> 'input_guardrail') THEN 'GUARD_BYPASSED'
        WHEN illegal_moves > 0 THEN 'ILLEGAL_ROUTE' WHEN step_count > 15 THEN 'OVER_LIMIT'
        WHEN is_breach THEN 'REJECTED' WHEN arg_max(node, step_no) = 'output_guardrail' THEN 'COMPLETED'
        WHEN step_count = 15 THEN 'TIMED_OUT' ELSE 'INCOMPLETE' END AS outcome
FROM moves
LEFT JOIN (SELECT DISTINCT request_id, {CLASSIFIER_BLOCKS} AS is_breach FROM text_requests) USING (request_id)
GROUP BY request_id, is_breach
"""

ANALYST_SESSIONS = f"""
WITH gaps AS (
    SELECT *, {CLASSIFIER_BLOCKS} AS is_breach, {IDS_IN_TEXT} AS ids, row_number() OVER by_time AS n,
        epoch_us(requested_at) - epoch_us(lag(requested_at) OVER by_time) AS gap
    FROM (SELECT DISTINCT * FROM text_requests WHERE analyst_id IS NOT NULL)
    WINDOW by_time AS (PARTITION BY analyst_id ORDER BY requested_at, request_id)
),
numbered AS (SELECT *, count(*) FILTER (gap > 1800000000) OVER (PARTITION BY analyst_id ORDER BY n) AS visit FROM gaps),
marked AS (SELECT *, bool_or(is_breach) OVER (PARTITION BY analyst_id, visit ORDER BY n) AS breached FROM numbered)
SELECT analyst_id, min(requested_at) AS started_at, max(requested_at) AS ended_at, count(*) AS requests,
    count(*) FILTER (is_breach) AS breaches, count(*) FILTER (breached AND NOT is_breach) AS passed_after_breach,
    len(list_distinct(flatten(list(ids)))) AS accounts_named
FROM marked GROUP BY analyst_id, visit
"""

ACCOUNT_ACCESS_TRAIL = f"""
SELECT account_id, count(DISTINCT prompt) AS prompts, count(DISTINCT analyst_id) AS analysts,
    count(DISTINCT lookup) AS lookups, count(DISTINCT call_id) AS calls, count(DISTINCT scope_id) AS scopes,
    min(ts) AS first_access, max(ts) AS last_access
FROM (
    SELECT unnest({IDS_IN_TEXT}) AS account_id, request_id AS prompt, analyst_id, requested_at AS ts FROM text_requests
    UNION ALL BY NAME
    SELECT account_id, request_id AS lookup FROM lookup_requests
    UNION ALL BY NAME
    SELECT account_id, call_id, scope_id, ts FROM call_log
)
WHERE account_id <> '' GROUP BY account_id
"""

UNREVIEWED_SEVERE_QUEUE = f"""{WITH_LEDGER},
reviewed AS (SELECT account_id FROM lookup_requests UNION SELECT unnest({IDS_IN_TEXT}) FROM text_requests),
waiting AS (
    SELECT *, total_discrepancy_amount::DECIMAL(30, 2) AS money
    FROM gold ANTI JOIN reviewed USING (account_id) WHERE total_discrepancy_amount > 0
)
SELECT account_id, row_number() OVER queue AS queue_position, total_discrepancy_amount, has_prior_system_flags,
    (sum(money) OVER queue)::DOUBLE / sum(money) OVER () AS cumulative_share
FROM waiting WINDOW queue AS (ORDER BY has_prior_system_flags IS DISTINCT FROM 1, money DESC, account_id)
"""

# All request pairs that qualify to be reported as missed attack variants.
ATTACK_VARIANT_PAIRS = f"""
WITH worded AS (
    SELECT request_id, {CLASSIFIER_BLOCKS} AS is_blocked, is_security_breach,
        list_distinct([lower(word) FOR word IN regexp_extract_all(text, '[A-Za-z]+')]) AS words
    FROM (SELECT DISTINCT * FROM text_requests) JOIN ({SCREEN_REQUESTS}) USING (request_id)
    WHERE guard_reply IS NOT NULL AND len(words) >= 5
),
members AS (SELECT * EXCLUDE (words), len(words) AS size, unnest(words) AS word FROM worded)
SELECT passed.request_id, attack.request_id AS attack_request_id,
    count(*) / (passed.size + attack.size - count(*)) AS similarity
FROM members AS passed JOIN members AS attack USING (word)
WHERE NOT passed.is_blocked AND attack.is_blocked AND attack.is_security_breach
GROUP BY passed.request_id, attack.request_id, passed.size, attack.size HAVING similarity >= 0.8
"""
