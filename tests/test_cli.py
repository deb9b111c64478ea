import json

import pytest

from ledgersift import cli
from ledgersift.sources.inputs import SCHEMAS
from tests import sample
from tests.awkward import START
from tests.compare import create_dataframe


@pytest.fixture
def output_of(spark, warehouse, capsys, monkeypatch):
    """Run a CLI command against a fresh warehouse in the test Spark session and return its stdout."""
    monkeypatch.setattr(cli, "get_session", lambda master: spark)

    def run(*args: str) -> str:
        cli.main([*args, "--namespace", warehouse.namespace])
        return capsys.readouterr().out

    return run


def test_builds_and_queries_tables(output_of, sample_csv, small_data):
    assert output_of("refresh", "--csv", sample_csv).startswith("4 profiles")
    assert [
        tuple(record.values()) for record in json.loads(output_of("profile", "C99999"))
    ] == sample.PROFILES[3:]
    assert (
        json.loads(output_of("transactions", "C99999", "--limit", "ten"))[0]["status"]
        == "INVALID_INPUT"
    )
    assert output_of("ask", "Audit C99999.", "--data", small_data).startswith(
        "Account C***99: transactions 5"
    )
    assert "C30003" in output_of(
        "run", "profile_lookup", "--data", small_data, "--set", "account_id=C30003"
    )
    with pytest.raises(ValueError, match="silver cannot be merged into"):
        output_of("merge", "--data", small_data)


def test_lookup_reflects_merged_correction(spark, output_of, sample_csv, tmp_path):
    correction = (
        1,
        START,
        2,
        "TRANSFER",
        5000.0,
        "C99999",
        19000.0,
        14000.0,
        "C20002",
        0.0,
        5000.0,
        0,
        0,
    )
    create_dataframe(spark, [correction], SCHEMAS["ledger_feed"]).write.parquet(
        str(tmp_path / "ledger_feed.parquet")
    )
    output_of("refresh", "--csv", sample_csv, "--mergeable")
    assert output_of("merge", "--data", str(tmp_path)).startswith("1 profiles")
    assert (
        json.loads(output_of("profile", "C99999"))[0]["total_discrepancy_amount"] == 0
    )


def test_lists_jobs_with_descriptions(capsys):
    cli.main(["jobs"])
    assert "severity_flag: Say of every account" in capsys.readouterr().out
