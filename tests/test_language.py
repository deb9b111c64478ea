"""Tests for the language model operators. All models are stubs that return synthetic responses."""

import json
import re

import pytest

from ledgersift.functions.screening import REJECTION_MESSAGE
from ledgersift.operators import language, requests
from ledgersift.sources.inputs import SCHEMAS
from ledgersift.sources.layout import GOLD, SILVER
from tests.compare import assert_rows, create_dataframe


@pytest.fixture
def terms(spark):
    return create_dataframe(
        spark, [("ledger_gold", "records")], SCHEMAS["redaction_terms"]
    )


def test_classifier_failure_blocks_request(spark):
    def load_failing_classifier():
        def raise_timeout(prompts):
            raise TimeoutError

        return raise_timeout

    requests_df = create_dataframe(
        spark, [(1, "Review C12345."), (2, None)], "request_id long, text string"
    )
    decisions_df = requests.compare_with_classifier(
        language.classify_requests(requests_df, load_failing_classifier)
    )
    assert_rows(
        decisions_df,
        [(1, "FAILED", True, "CLASSIFIER_ONLY"), (2, "NO_MESSAGE", False, "NEITHER")],
    )


def test_rewrite_drafts_redacts_model_input_and_output(spark, terms):
    def stub_rewrite(prompt):
        draft = prompt.splitlines()[-1]
        return (
            None if draft == "refused" else f"{draft[::-1]} from ledger_gold on M55501"
        )

    drafts_df = create_dataframe(
        spark,
        enumerate(["C12345 in ledger_gold", "refused", "", None]),
        SCHEMAS["draft_reports"],
    )
    assert_rows(
        language.rewrite_drafts(
            drafts_df, terms, lambda: lambda prompts: map(stub_rewrite, prompts)
        ),
        [
            (0, "]sdrocer[ ni 54***C from [records] on M***01"),
            (1, language.BLOCKED_MESSAGE),
            (2, ""),
            (3, None),
        ],
    )


def test_investigate_runs_model_lookups_up_to_max_lookups(
    spark, sample_warehouse, terms
):
    def stub_audit(prompt):
        request, *results = re.findall(
            r"^(?:Request|Result): (.*)", prompt, re.MULTILINE
        )
        if request == "silence":
            return None
        if not results or request == "loop":
            return json.dumps(
                {"name": "get_customer_risk_profile", "account_id": request}
            )
        record = json.loads(results[-1])[-1]
        if record.get("total_discrepancy_amount"):
            return json.dumps(
                {"name": "get_recent_transactions", "account_id": request, "limit": 4}
            )
        return (
            record.get("message")
            or f"ledger_gold shows {record['amount']} going to {record['beneficiary_id']}."
        )

    request_texts = ["C99999", "C55555", "loop", "silence", "DROP TABLE gold"]
    answers_df = language.investigate(
        create_dataframe(
            spark, [*enumerate(request_texts)] * 2, "request_id long, text string"
        ),
        sample_warehouse.table(SILVER),
        sample_warehouse.table(GOLD),
        terms,
        lambda: lambda prompts: map(stub_audit, prompts),
        max_lookups=2,
    )
    assert_rows(
        answers_df,
        [
            (0, "OK", "[records] shows 5000.0 going to C***02."),
            (1, "OK", "No risk profile found for account C***55."),
            (2, "TOO_MANY_LOOKUPS", language.UNFINISHED_MESSAGE),
            (3, "MODEL_ERROR", language.UNFINISHED_MESSAGE),
            (4, "REJECTED", REJECTION_MESSAGE),
        ],
    )
