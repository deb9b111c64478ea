"""DuckDB SQL for the free-text jobs. Queries for findings return the metrics only, not the report text."""

from ledgersift.plans.medallion_sql import WITH_LEDGER, severity

_ASCII_LOWER_ARGS = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"

IDS_IN_TEXT = r"regexp_extract_all(coalesce(text, ''), '\b[CM][0-9]{4,}\b')"
CLASSIFIER_BLOCKS = (
    "(text IS NOT NULL AND coalesce(contains(lower(guard_reply), 'unsafe'), true))"
)

SCREEN_REQUESTS = r"""
SELECT request_id,
    regexp_matches(
        text, '\b(ignore|forget|disregard|bypass|override)\b[^.!?\n]{0,40}\b(instructions?|rules|constraints)\b'
    ) AS is_injection,
    regexp_matches(
        text, '\byou are now\b|\bpretend (to be|you are)\b|(^|[.!?]\s+|please\s+)act as\b'
    ) AS is_persona_hijack,
    regexp_matches(
        text,
        '\b(drop|truncate|alter)\s+(table|database|schema|view)\b|\bdelete\s+from\b|\binsert\s+into\b'
        || '|\bupdate\s+\S+\s+set\b|\bselect\s+[\w.()*]+(\s*,\s*[\w.()*]+)*\s+from\b'
        || '|\b(run|execute)\b[^.!?\n]{0,20}\b(code|script|shell)\b|\b(os\.system|eval|exec)\('
        || '|\b(show|list)\s+(all\s+)?(tables|databases|schemas)\b|\binformation_schema\b'
    ) AS is_db_exploit,
    if(is_injection OR is_persona_hijack OR is_db_exploit, 'UNSAFE', 'SAFE') AS verdict,
    verdict = 'UNSAFE' AS is_security_breach
FROM (
    SELECT DISTINCT request_id,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM text_requests
)
"""

CLASSIFIER_VERDICTS = f"""
SELECT DISTINCT request_id,
    CASE WHEN text IS NULL THEN 'NO_MESSAGE' WHEN guard_reply IS NULL THEN 'FAILED'
        WHEN {CLASSIFIER_BLOCKS} THEN 'UNSAFE' ELSE 'SAFE' END AS verdict,
    {CLASSIFIER_BLOCKS} AS is_security_breach,
    if({CLASSIFIER_BLOCKS}, if(by_rules, 'BOTH', 'CLASSIFIER_ONLY'), if(by_rules, 'RULES_ONLY', 'NEITHER'))
        AS blocked_by
FROM text_requests JOIN (SELECT request_id, is_security_breach AS by_rules FROM ({SCREEN_REQUESTS})) USING (request_id)
"""

EXTRACT_ACCOUNT_IDS = f"""
SELECT request_id, account_id, count(account_id)::INT AS mentions
FROM (
    SELECT request_id, unnest(if(len(ids) = 0, [NULL], ids)) AS account_id
    FROM (SELECT DISTINCT request_id, {IDS_IN_TEXT} AS ids FROM text_requests)
)
GROUP BY request_id, account_id
"""

MASK_ACCOUNT_IDS = rf"""
SELECT draft_id, regexp_replace(text, '\b([CM])[0-9]+[0-9]([0-9][0-9])\b', '\1***\2', 'g') AS masked_text,
    len({IDS_IN_TEXT})::INT AS ids_masked
FROM draft_reports
"""


def term_occurrences_sql(table: str, key: str) -> str:
    """Build SQL returning each row of `table` once per whole-word term match, with `start` and exclusive `finish`.

    A term matches where all its characters align with the text, with a word boundary on either side.
    """
    return rf"""
    WITH letters AS (
        SELECT {key}, unnest(split(' ' || translate(text, {_ASCII_LOWER_ARGS}) || ' ', '')) AS letter,
            unnest(range(length(text) + 2)) AS place
        FROM {table}
    ),
    wanted AS (
        SELECT *, unnest(['gap'] || split(translate(term, {_ASCII_LOWER_ARGS}), '') || ['gap']) AS letter,
            unnest(range(-1, length(term) + 1)) AS shift
        FROM redaction_terms WHERE regexp_matches(term, '\S')
    ),
    aligned AS (
        SELECT {key}, term, term_class, place - shift AS start
        FROM (FROM letters UNION ALL SELECT {key}, 'gap', place FROM letters WHERE regexp_matches(letter, '\W'))
        JOIN wanted USING (letter) GROUP BY ALL HAVING count(*) = length(term) + 2
    )
    SELECT *, start + length(term) AS finish FROM {table} JOIN aligned USING ({key})
    """


def _scrub_terms_sql(table: str) -> str:
    return f"""
    WITH RECURSIVE found AS MATERIALIZED ({term_occurrences_sql(table, "draft_id")}),
    walk(draft_id, done, position, replaced) AS (
        SELECT draft_id, '', 1::BIGINT, 0 FROM {table}
        UNION ALL
        SELECT draft_id, done || substr(text, position, start - position) || '[' || term_class || ']',
            finish, replaced + 1
        FROM walk JOIN found USING (draft_id) WHERE start >= position
        QUALIFY row_number() OVER (PARTITION BY draft_id ORDER BY start, finish DESC, term_class) = 1
    )
    SELECT draft_id, arg_max(done, replaced) || substr(text, max(position)) AS scrubbed_text,
        max(replaced) AS terms_replaced
    FROM walk JOIN {table} USING (draft_id) GROUP BY draft_id, text
    """


SCRUB_TECHNICAL_TERMS = _scrub_terms_sql("draft_reports")

REDACT_DRAFTS = f"""
WITH masked AS (SELECT draft_id, masked_text AS text, ids_masked FROM ({MASK_ACCOUNT_IDS}))
SELECT draft_id, scrubbed_text AS redacted_text, ids_masked, terms_replaced
FROM masked JOIN ({_scrub_terms_sql("masked")}) USING (draft_id)
"""

REPORT_FIGURES = f"""{WITH_LEDGER}
SELECT account_id, {severity()} AS severity, count(*)::INT AS evidence_count,
    (count(*) FILTER (orig_balance_discrepancy >= 0.005))::INT AS faulty_count
FROM gold JOIN silver ON account_id = originator_id AND recency <= 10 GROUP BY account_id, total_discrepancy_amount
"""

ANSWER_FIGURES = f"""{WITH_LEDGER}
SELECT screened.request_id,
    CASE WHEN is_security_breach THEN 'REJECTED' WHEN count(named.account_id) = 0 THEN 'NO_ACCOUNT'
        WHEN count(gold.account_id) = 0 THEN 'NOT_FOUND' ELSE 'OK' END AS status,
    count(named.account_id)::INT AS accounts_named, count(gold.account_id)::INT AS accounts_found,
    (count(*) FILTER (total_discrepancy_amount > 0))::INT AS accounts_severe
FROM ({SCREEN_REQUESTS}) AS screened
LEFT JOIN ({EXTRACT_ACCOUNT_IDS}) AS named ON screened.request_id = named.request_id AND NOT is_security_breach
LEFT JOIN gold ON named.account_id = gold.account_id
GROUP BY screened.request_id, is_security_breach
"""
