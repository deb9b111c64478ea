import base64
import os
from collections.abc import Callable
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
import tiktoken

from ledgersift.llm import bpe, jobs


@pytest.fixture(scope="session")
def vocabulary() -> bpe.Vocabulary:
    return jobs.read_vocabulary()


@pytest.fixture(scope="session")
def library_encode() -> Callable[[str], list[int]]:
    """Return a reference tiktoken encoder built from the same BPE merge ranks."""
    lines = Path(os.environ["TOKENIZER_DIR"], jobs.RANK_FILE).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="session")
def stored_documents(medium_data) -> list[dict]:
    return (
        pq.read_table(f"{medium_data}/documents.parquet").sort_by("doc_id").to_pylist()
    )


@pytest.fixture(scope="session")
def run_sql(medium_data) -> Callable[[str], list[tuple]]:
    connection = duckdb.connect()
    for table in jobs.SCHEMAS:
        connection.read_parquet(f"{medium_data}/{table}.parquet").create_view(table)
    return lambda sql: connection.sql(sql).fetchall()
