"""Byte-level BPE encoding and decoding, applying a vocabulary's merges across the corpus.

Texts are encoded in batches. Each task deduplicates the words in a shard of the corpus, indexes the
positions of adjacent token pairs, and applies each merge once, in rank order, at all matching
positions. Words are encoded independently, so results are consistent across shards without a shuffle.
"""

import base64
import functools
import heapq
import itertools
from collections.abc import Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgersift.llm.documents import valid_text
from ledgersift.llm.kernels import Columns, map_slices
from ledgersift.llm.ragged import Ragged
from ledgersift.llm.texts import SPACE, is_char_start, char_kinds

# The standard GPT-2 pre-tokenization regex. `pretokenize` reproduces its matches exactly.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

# Bytes of text encoded per shard. Larger shards re-encode fewer words, but memory use is about 25x the shard size.
SHARD_BYTES = 4 << 20

_NONE = -1


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary whose token ids are ranks. `pairs` is sorted, and `pairs[i]` merges into `merged[i]`."""

    tokens: pa.Array
    byte_ids: np.ndarray
    pairs: np.ndarray
    merged: np.ndarray

    def merge_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged token id for each adjacent pair, or -1 if the pair has no merge."""
        pairs = (left.astype(np.int64) << 32) | right
        indices = np.searchsorted(self.pairs, pairs)
        return np.where(self.pairs[indices] == pairs, self.merged[indices], _NONE)


def _find_last_merge(token: bytes, ranks: dict[bytes, int]) -> int:
    """Apply lower-ranked merges to a token's bytes and return the final pair of ids, packed into one integer."""
    token_rank = ranks[token]
    parts = [bytes([byte]) for byte in token]
    while len(parts) > 2:
        rank, i = min(
            (ranks.get(a + b, token_rank), i)
            for i, (a, b) in enumerate(itertools.pairwise(parts))
        )
        if rank >= token_rank:
            raise ValueError(f"token {token!r} is not a merge of two earlier tokens")
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return ranks[parts[0]] << 32 | ranks[parts[1]]


def build_vocabulary(ranks: dict[bytes, int]) -> Vocabulary:
    """Build a vocabulary by recovering the merges from token ranks. All 256 single bytes must be tokens."""
    merges = sorted(
        (_find_last_merge(token, ranks), rank)
        for token, rank in ranks.items()
        if len(token) > 1
    )
    # Append a sentinel that matches no pair to keep binary search results in bounds.
    pairs, merged = zip(*merges, (np.iinfo(np.int64).max, _NONE))
    token_by_rank = {rank: token for token, rank in ranks.items()}
    return Vocabulary(
        tokens=pa.array(
            [token_by_rank.get(rank) for rank in range(max(token_by_rank) + 1)],
            pa.large_binary(),
        ),
        byte_ids=np.array([ranks[bytes([byte])] for byte in range(256)], np.int32),
        pairs=np.array(pairs, np.int64),
        merged=np.array(merged, np.int32),
    )


@functools.lru_cache(maxsize=4)
def _parse_ranks(content: bytes) -> Vocabulary:
    lines = map(bytes.split, filter(None, content.splitlines()))
    return build_vocabulary(
        {base64.b64decode(token): int(rank) for token, rank in lines}
    )


def read_vocabulary(path: str | Path) -> Vocabulary:
    """Read a `.tiktoken` rank file. The vocabulary is serialized with tasks, so executors do not need the file."""
    return _parse_ranks(Path(path).read_bytes())


def pretokenize(texts: Ragged, char_classes: np.ndarray) -> Ragged:
    """Split texts into pre-tokens, one row per `SPLIT_PATTERN` match, sharing the input byte buffer."""
    data = texts.values
    is_text_boundary = np.zeros(len(data) + 1, bool)
    is_text_boundary[texts.offsets] = True
    is_split = is_text_boundary.copy()
    is_split[1:-1] |= char_classes[1:] != char_classes[:-1]

    # Split off the last whitespace character before a word. If it is a space, attach it to the word.
    last_space = np.flatnonzero(
        (char_classes[:-1] == SPACE)
        & (char_classes[1:] != SPACE)
        & ~is_text_boundary[1:-1]
    )
    is_split[last_space[data[last_space] == ord(" ")] + 1] = False
    while (is_continuation := ~is_char_start(data[last_space])).any():
        last_space -= is_continuation
    is_split[last_space] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_split[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, byte in enumerate(suffix, 1):
            matches = matches[~is_text_boundary[matches + offset]]
            matches = matches[data[matches + offset] == byte]
        is_split[matches + 1], is_split[matches + 1 + len(suffix)] = False, True
    return Ragged(data, np.flatnonzero(is_split))


def apply_merges(words: Ragged, vocabulary: Vocabulary) -> Ragged:
    """Apply BPE merges to non-empty words and return their token ids.

    Each word is a doubly linked list of tokens. `positions_by_rank` maps each merge rank to the
    positions of its pairs. A merged token only forms new pairs with its two neighbors, and those
    pairs have higher ranks, so a single pass in rank order is enough.
    """
    sentinel = len(words.values)
    tokens = np.append(vocabulary.byte_ids[words.values], np.int32(_NONE))
    next_pos = np.arange(1, sentinel + 2, dtype=np.int32)
    prev_pos = np.arange(-1, sentinel, dtype=np.int32)
    next_pos[words.offsets[1:] - 1] = next_pos[sentinel] = prev_pos[words.offsets] = (
        sentinel
    )
    pending_ranks = np.full(sentinel + 1, _NONE, np.int32)
    positions_by_rank: dict[int, np.ndarray] = {}
    rank_heap: list[int] = []

    def enqueue_pairs(positions: np.ndarray) -> None:
        ranks = pending_ranks[positions] = vocabulary.merge_of(
            tokens[positions], tokens[next_pos[positions]]
        )
        entries = np.sort(((ranks.astype(np.int64) << 32) | positions)[ranks != _NONE])
        ranks = entries >> 32
        positions = entries & 0xFFFFFFFF
        boundaries = (np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist()
        for start, end in itertools.pairwise(
            [0, *boundaries, len(entries)] if len(entries) else []
        ):
            positions_by_rank[rank := int(ranks[start])] = positions[start:end]
            heapq.heappush(rank_heap, rank)

    enqueue_pairs(np.arange(sentinel))
    while rank_heap:
        rank = heapq.heappop(rank_heap)
        left = positions_by_rank.pop(rank)
        left = left[pending_ranks[left] == rank]
        if not len(left):
            continue
        right = next_pos[left]
        if tokens[left[0]] == tokens[right[0]]:
            # Pairs overlap in a run of identical tokens, so merge alternate pairs starting from the left.
            indices = np.arange(len(left))
            run_starts = np.maximum.accumulate(
                np.where(np.append(False, right[:-1] == left[1:]), 0, indices)
            )
            left = left[(indices - run_starts) % 2 == 0]
            right = next_pos[left]
        tokens[left] = rank
        tokens[right] = pending_ranks[right] = _NONE
        successors = next_pos[left] = next_pos[right]
        prev_pos[successors] = left
        predecessors = prev_pos[left]
        enqueue_pairs(
            np.concatenate([left, predecessors[tokens[predecessors] != rank]])
        )
    return words.holding(tokens[:-1]).where(tokens[:-1] != _NONE)


def encode_distinct(
    pretokens: Ragged, vocabulary: Vocabulary
) -> tuple[Ragged, np.ndarray]:
    """Return the token ids of the distinct pre-tokens, and each input pre-token's row index into them."""
    words = pretokens.as_bytes().dictionary_encode()
    return (
        apply_merges(Ragged.of(words.dictionary), vocabulary),
        words.indices.to_numpy(),
    )


def encode_shard(texts: Ragged, vocabulary: Vocabulary) -> Ragged:
    """Return the token ids of each text in a shard."""
    pretokens = pretokenize(texts, char_kinds(texts.values))
    ids, row_indices = encode_distinct(pretokens, vocabulary)
    return Ragged.of(ids.as_lists().take(row_indices)).joined(
        np.searchsorted(pretokens.offsets, texts.offsets)
    )


def decode_ids(ids: Ragged, vocabulary: Vocabulary) -> pa.Array:
    """Decode each row of token ids to bytes. Rows with an out-of-vocabulary id decode to null."""
    in_range = (ids.values >= 0) & (ids.values < len(vocabulary.tokens))
    tokens = vocabulary.tokens.take(
        pa.array(np.where(in_range, ids.values, 0).astype(np.int32), mask=~in_range)
    )
    has_invalid_id = ids.sums(tokens.is_null().to_numpy(zero_copy_only=False)) > 0
    return (
        Ragged.of(tokens)
        .joined(ids.offsets)
        .as_bytes()
        .take(pa.array(np.arange(len(ids)), mask=has_invalid_id))
    )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    passthrough_cols: Sequence[str] = ("doc_id",),
    packed: bool = False,
    round_trip: bool = False,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Tokenize each row's full `text` and return `passthrough_cols`, `n_tokens` and `token_ids`.

    `token_ids` is an array or, if `packed`, a binary value of little-endian uint32s, the format used
    in training files. `round_trip` adds the output of `decode`, computed in the same pass.

    No special tokens are used. Null or empty text produces no ids. Each input row produces one output
    row, including duplicates, and other columns are not read.
    """

    def kernel(texts: pa.Array) -> Columns:
        ids = encode_shard(Ragged.of(texts), vocabulary)
        return {
            "n_tokens": ids.sizes(),
            "token_ids": (
                ids.holding(ids.values.astype("<u4")).as_bytes()
                if packed
                else ids.as_lists()
            ),
            "decoded": decode_ids(ids, vocabulary) if round_trip else None,
        }

    schema = (
        f"n_tokens bigint, token_ids {'binary' if packed else 'array<int>'}"
        + ", decoded binary" * round_trip
    )
    return map_slices(
        docs, kernel, [valid_text()], schema, passthrough_cols, shard_bytes
    )


def _unpack_ids(column: pa.Array) -> Ragged:
    rows = Ragged.of(column)
    if pa.types.is_nested(column.type):
        return rows
    if (rows.offsets % 4).any():
        raise ValueError("packed token ids must take four bytes each")
    return Ragged(rows.values.view("<u4"), rows.offsets // 4)


def decode(
    df: DataFrame, vocabulary: Vocabulary, passthrough_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode packed or unpacked `token_ids` and return `passthrough_cols` and a binary `decoded` column.

    The output is binary because a token sequence can end in the middle of a character. Null or empty
    `token_ids` decode to empty bytes. Rows containing a null or out-of-vocabulary id decode to null.
    """

    def kernel(column: pa.Array) -> Columns:
        return {"decoded": decode_ids(_unpack_ids(column), vocabulary)}

    return map_slices(df, kernel, ["token_ids"], "decoded binary", passthrough_cols)
