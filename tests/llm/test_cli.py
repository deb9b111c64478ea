import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from ledgersift.llm import cli


def test_help_lists_jobs_with_descriptions(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert "near_duplicates The class of exact and near copies" in " ".join(
        capsys.readouterr().out.split()
    )


def test_writes_output_and_fails_if_path_already_exists(
    spark, medium_data, stored_documents, library_encode, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "get_session", lambda master: spark)
    arguments = [
        "token_trees",
        "--data",
        medium_data,
        "--output",
        str(tmp_path / "counts"),
    ]
    cli.main(arguments)
    with pytest.raises(AnalysisException, match="already exists"):
        cli.main(arguments)
    token_counts = (
        pq.read_table(tmp_path / "counts").sort_by("doc_id")["n_tokens"].to_pylist()
    )
    assert token_counts == [
        len(library_encode(row["text"])) for row in stored_documents
    ]
