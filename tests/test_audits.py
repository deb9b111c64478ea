"""Tests for audit reports, responses and redaction. All requests and drafts are synthetic."""

import random
import re

import pytest

from ledgersift.functions.screening import REJECTION_MESSAGE
from ledgersift.operators import cleanse, findings, profiles, redaction
from ledgersift.plans import audits, audits_sql, streams
from ledgersift.sources.inputs import SCHEMAS
from ledgersift.sources.layout import GOLD, SILVER
from tests.compare import (
    assert_matches_sql,
    assert_rows,
    create_dataframe,
    collect_rows,
)

FULL_ID = re.compile(r"\b[CM][0-9]{4,}\b", re.ASCII)


@pytest.fixture(scope="module")
def answers(spark, awkward_data, awkward_warehouse):
    return audits.audit_requests(spark, awkward_data, awkward_warehouse)


def test_report_lists_profile_evidence_and_assessment_in_order(sample_warehouse):
    reports_df = findings.audit_reports(
        sample_warehouse.table(GOLD), sample_warehouse.table(SILVER), limit=4
    )
    reports = dict(collect_rows(reports_df.select("account_id", "report")))
    assert reports["C99999"].splitlines() == [
        "Account C99999: transactions 5, total volume 10000.00, average amount 2000.00, "
        "high-risk transactions 2, total discrepancy 500.00, prior system flag 1",
        "Latest transactions:",
        "- Step 4: DEBIT of 500.00 to C20004",
        "- Step 4: PAYMENT of 1500.00 to M10001",
        "- Step 3: CASH_OUT of 2000.00 to C20003",
        "- Step 2: TRANSFER of 5000.00 to C20002 (faulty: discrepancy of 500.00)",
        "Assessment: SEVERE. This is a ledger violation: the balances differ from the booked amounts by a "
        "total discrepancy of 500.00. The transactions marked above contribute to it.",
    ]
    assert "total discrepancy unknown, prior system flag unknown" in reports["C40004"]
    assert "- Step 7: unknown of 0.00" in reports["C40004"]
    assert not re.search(
        "severe|faulty", reports["C40004"] + reports["C12345"], re.IGNORECASE
    )


def test_report_notes_when_discrepancy_predates_listed_transactions(spark):
    rows = [
        (step, "DEBIT", 1.0, "C1001", 2.0, float(step > 1), "C1002")
        for step in range(1, 12)
    ]
    silver_df = cleanse.to_silver(create_dataframe(spark, rows, SCHEMAS["ledger_raw"]))
    finding = findings.audit_reports(
        profiles.build_risk_profiles(silver_df), silver_df
    ).first()
    assert (
        finding[1:4] == ("SEVERE", 10, 0)
        and "No listed transaction shows the discrepancy" in finding.report
    )


def test_report_metrics_match_sql(spark, awkward_data, awkward_warehouse):
    reports_df = audits.audit_report(spark, awkward_data, awkward_warehouse)
    assert_matches_sql(
        reports_df.where("report IS NOT NULL").drop("report"),
        awkward_data,
        audits_sql.REPORT_FIGURES,
    )


def test_response_metrics_match_sql(answers, awkward_data):
    assert_matches_sql(
        answers.drop("response"), awkward_data, audits_sql.ANSWER_FIGURES
    )


def test_responses_mask_ids_and_rejections_omit_ledger_data(answers):
    rows = answers.collect()
    assert not [row for row in rows if FULL_ID.search(row.response)]
    assert {row.response for row in rows if row.status == "REJECTED"} == {
        REJECTION_MESSAGE
    }
    assert {row.response for row in rows if row.status == "NO_ACCOUNT"} == {
        findings.MISSING_ACCOUNT_MESSAGE
    }
    for row in rows:
        assert row.response.count("Assessment: SEVERE") == row.accounts_severe
        assert (
            row.response.count("No risk profile found")
            == row.accounts_named - row.accounts_found
        )


def test_response_sorts_accounts_and_applies_redaction_last(spark, sample_warehouse):
    requests_df = create_dataframe(
        spark, [(1, "Compare C55555 with C12345.")] * 2, "request_id long, text string"
    )
    terms_df = create_dataframe(
        spark, [("payment", "records")], SCHEMAS["redaction_terms"]
    )
    [answer] = audits.store_answers(
        requests_df, sample_warehouse, "answers", terms_df
    ).collect()
    lines = answer.response.splitlines()
    assert (
        lines[0].startswith("Account C***45")
        and lines[-1] == "No risk profile found for account C***55."
    )
    assert "- Step 5: [records] of 0.10 to M***01" in lines


def test_streaming_responses_match_batch(spark, awkward_data, answers, configure):
    configure({"spark.sql.shuffle.partitions": "2"})
    streamed_df = streams.audit_request_stream(spark, awkward_data)
    assert_rows(
        streamed_df.where("requested_at IS NOT NULL").drop("requested_at"),
        collect_rows(answers),
    )


def test_screening_partitions_output_by_verdict(spark, small_data, warehouse):
    screened_df = audits.screen_requests(spark, small_data, warehouse)
    table_path = warehouse.path("screened_requests")
    passed, rejected = (
        spark.read.parquet(f"{table_path}/verdict={verdict}").collect()
        for verdict in ("SAFE", "UNSAFE")
    )
    assert {(row.is_security_breach, row.response) for row in passed} == {(False, None)}
    assert {(row.is_security_breach, row.response) for row in rejected} == {
        (True, REJECTION_MESSAGE)
    }
    assert (
        all(row.text for row in rejected)
        and len(passed) + len(rejected) == screened_df.count()
    )


def _reference_redact(text: str, terms: list[tuple[str, str]]) -> tuple[str, int]:
    def is_boundary(position: int) -> bool:
        return position < 0 or not re.match(
            r"\w", text[position : position + 1], re.ASCII
        )

    redacted, count, offset = "", 0, 0
    while offset < len(text):
        matches = [
            (-len(term), label)
            for term, label in terms
            if term.strip()
            and is_boundary(offset - 1)
            and is_boundary(offset + len(term))
            if text[offset : offset + len(term)].encode().lower()
            == term.encode().lower()
        ]
        length, replacement = (
            (-min(matches)[0], f"[{min(matches)[1]}]") if matches else (1, text[offset])
        )
        redacted, count, offset = (
            redacted + replacement,
            count + bool(matches),
            offset + length,
        )
    return redacted, count


@pytest.mark.parametrize("max_compiled_terms", [100, 0], ids=["pattern", "join"])
def test_regex_and_join_redaction_match_reference(spark, max_compiled_terms):
    rng = random.Random(3)
    terms = [("a", "b"), ("A", "a"), ("a b", "x"), ("b a", "y"), ("a.", "$0")]
    terms += [("(b)", "\\"), ("é", "e"), ("😀", "z"), (" ", "-")]
    texts = [
        "".join(rng.choices("aAb_  .()éÉ😀\n", k=rng.randrange(25))) for _ in range(400)
    ]
    drafts_df = create_dataframe(
        spark, enumerate([*texts, None]), "id int, text string"
    )
    terms_df = create_dataframe(spark, terms, SCHEMAS["redaction_terms"])
    redacted_df = redaction.scrub_terms(
        drafts_df, "id", "text", terms_df, max_compiled_terms
    )
    expected = [
        (draft_id, *_reference_redact(text, terms))
        for draft_id, text in enumerate(texts)
    ]
    assert_rows(redacted_df, [*expected, (len(texts), None, 0)])


def test_redaction_without_terms_masks_only_ids(spark):
    drafts_df = create_dataframe(spark, [(1, "tool C12345")], "id int, text string")
    empty_terms_df = create_dataframe(spark, [], SCHEMAS["redaction_terms"])
    assert_rows(
        redaction.redact(drafts_df, "id", "text", empty_terms_df),
        [(1, "tool C***45", 1, 0)],
    )
