import hashlib
import sys

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgersift.llm import bpe, jobs
from ledgersift.llm.ragged import Ragged
from ledgersift.llm.texts import char_kinds
from tests.compare import assert_rows, create_dataframe
from tests.llm.corpus import column, documents

# Fragments that exercise the boundary cases of the pre-tokenization regex.
EDGE_CASE_FRAGMENTS = [
    *"''  \n\t\x1c\x85\xa0stmdrevlS1²é中!🙂",
    chr(0x3000),
    chr(0x301),
    "'ll",
    "'re",
    "aa",
]
edge_case_text = st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map(
    "".join
)


def _encode(texts, vocabulary):
    return [
        token_ids.tolist()
        for token_ids in bpe.encode_shard(
            Ragged.of(pa.array(texts, pa.string())), vocabulary
        )
    ]


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(edge_case_text, max_size=6))
def test_pretokenize_matches_split_pattern(texts):
    data = Ragged.of(pa.array(texts, pa.string()))
    pretokens = bpe.pretokenize(data, char_kinds(data.values)).as_bytes().to_pylist()
    assert pretokens == [
        pretoken.encode()
        for text in texts
        for pretoken in regex.findall(bpe.SPLIT_PATTERN, text)
    ]


@settings(deadline=None, database=None, max_examples=200)
@given(st.lists(edge_case_text | st.text(), max_size=6))
def test_token_ids_match_tiktoken(vocabulary, library_encode, texts):
    assert _encode(texts, vocabulary) == list(map(library_encode, texts))


def test_encode_matches_tiktoken_on_code_points_vocabulary_and_long_runs(
    vocabulary, library_encode
):
    chars = [
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point < 0xE000
    ]
    tokens = [token.decode(errors="ignore") for token in vocabulary.tokens.to_pylist()]
    runs = [
        unit * count
        for unit in ("a", " ", "ab", "0", ".", "\n", "é")
        for count in (2, 3, 7, 64, 1001)
    ]
    texts = (
        ["'s".join(chars[n : n + 4096]) for n in range(0, 0x34000, 4096)]
        + tokens
        + runs
    )
    assert _encode(texts, vocabulary) == list(map(library_encode, texts))


def test_token_digests_match_checksums_of_tiktoken_ids_and_text(
    spark, medium_data, stored_documents, library_encode
):
    def build_expected_row(row):
        token_ids = np.array(library_encode(row["text"]), "<u4")
        return (
            row["doc_id"],
            len(token_ids),
            *(
                hashlib.sha256(data).hexdigest()
                for data in (token_ids, row["text"].encode())
            ),
        )

    assert_rows(
        jobs.token_digests(spark, medium_data),
        map(build_expected_row, stored_documents),
    )


@pytest.mark.parametrize("packed", [False, True])
def test_encode_decode_round_trip(spark, vocabulary, packed):
    texts = [
        None,
        "",
        " ",
        "<|endoftext|>",
        "naïve 中文 🙂\r\n",
        "z" * 2_000_001,
        "again",
        "again",
    ]
    encoded_df = bpe.encode(
        documents(spark, texts), vocabulary, packed=packed, shard_bytes=16
    )
    assert column(bpe.decode(encoded_df, vocabulary), "decoded") == [
        (text or "").encode() for text in texts
    ]


def test_out_of_vocabulary_ids_decode_to_null(spark, vocabulary):
    token_id_lists = [[0, 1], None, [], [0, None], [-1], [0, 10**6]]
    encoded_df = create_dataframe(
        spark, enumerate(token_id_lists), "doc_id int, token_ids array<int>"
    )
    assert column(bpe.decode(encoded_df, vocabulary), "decoded") == [
        b'!"',
        b"",
        b"",
        None,
        None,
        None,
    ]


def test_build_vocabulary_rejects_inconsistent_merge_ranks():
    with pytest.raises(ValueError, match="not a merge"):
        bpe.build_vocabulary(
            {bytes([byte]): byte for byte in range(256)} | {b"abc": 256, b"ab": 257}
        )
