"""Incremental token counting that avoids re-encoding the whole text after an edit.

Each document has a segment tree whose leaves are short runs of pre-tokens and whose nodes store the
character and token counts of their subtrees. The leaves affected by an edit are looked up by character
position. Only those are re-encoded, and the sums in their ancestors are updated.

Leaves end only at stable boundaries, where the character class changes after anything but whitespace
or an apostrophe. No pre-token or lookahead crosses such a boundary, regardless of the surrounding text,
so an edit needs only one unchanged character of context on each side.
"""

import itertools
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersift.llm.bpe import SHARD_BYTES, Vocabulary, encode_distinct, pretokenize
from ledgersift.llm.documents import valid_text
from ledgersift.llm.kernels import Columns, map_slices
from ledgersift.llm.ragged import Ragged
from ledgersift.llm.texts import SPACE, is_char_start, char_kinds

TREE_SCHEMA = "struct<chars: array<int>, tokens: array<int>>"
EDITS_SCHEMA = "array<struct<start: int, length: int, replacement: string>>"

_CUTS_PER_LEAF = 16


class _Leaves(NamedTuple):
    chars: list[int]
    tokens: list[int]


class _Tree(NamedTuple):
    """Array-backed segment tree. Node 1 is the root, node `n` has children `2n` and `2n + 1`, and leaves fill the second half."""

    chars: list[int]
    tokens: list[int]

    @classmethod
    def over(cls, leaves: _Leaves) -> "_Tree":
        width = 1 << max(len(leaves.chars) - 1, 0).bit_length()
        tree = cls(
            *([0] * width + counts + [0] * (width - len(counts)) for counts in leaves)
        )
        for sums in tree:
            for node in range(width - 1, 0, -1):
                sums[node] = sums[2 * node] + sums[2 * node + 1]
        return tree

    def leaf_at(self, position: int) -> tuple[int, int]:
        """Return the index and start offset of the leaf containing `position`, clamped to the text."""
        position = min(max(position, 0), self.chars[1] - 1)
        node, start, width = 1, 0, len(self.chars) // 2
        while node < width:
            node *= 2
            if position >= start + self.chars[node]:
                start += self.chars[node]
                node += 1
        return node, start

    def replace(self, first: int, last: int, leaves: _Leaves) -> None:
        """Replace nodes `first` through `last` with `leaves`, merging them in pairs if needed to fit."""
        per_node = 1 if len(leaves.chars) <= last - first + 1 else 2
        for sums, counts in zip(self, leaves):
            sums[first : last + 1] = (
                sum(counts[i * per_node : (i + 1) * per_node])
                for i in range(last - first + 1)
            )
            low, high = first // 2, last // 2
            while low:
                for node in range(low, high + 1):
                    sums[node] = sums[2 * node] + sums[2 * node + 1]
                low, high = low // 2, high // 2


class _Region(NamedTuple):
    """Leaves `first` through `last` of a tree, with their edited text."""

    first: int
    last: int
    text: str


def _build_leaves(column: pa.Array, vocabulary: Vocabulary) -> Iterator[_Leaves]:
    """Encode each text and yield its per-leaf character and token counts."""
    texts = Ragged.of(column)
    kinds = char_kinds(texts.values)
    pretokens = pretokenize(texts, kinds)
    token_ids, rows = encode_distinct(pretokens, vocabulary)

    splits = pretokens.offsets[1:-1]
    stable_splits = splits[
        (kinds[splits - 1] != kinds[splits])
        & (kinds[splits - 1] != SPACE)
        & (texts.values[splits - 1] != ord("'"))
    ]
    split_ranges = zip(
        np.searchsorted(stable_splits, texts.offsets[:-1], "right"),
        np.searchsorted(stable_splits, texts.offsets[1:]),
    )
    leaf_splits = [
        stable_splits[start + _CUTS_PER_LEAF - 1 : end : _CUTS_PER_LEAF]
        for start, end in split_ranges
    ]
    bounds = np.unique(np.concatenate([texts.offsets, *leaf_splits]))

    char_counts = (
        Ragged(texts.values, bounds).sums(is_char_start(texts.values)).tolist()
    )
    token_counts = (
        Ragged(rows, np.searchsorted(pretokens.offsets, bounds))
        .sums(token_ids.sizes()[rows])
        .tolist()
    )
    for start, end in itertools.pairwise(
        np.searchsorted(bounds, texts.offsets).tolist()
    ):
        yield _Leaves(char_counts[start:end], token_counts[start:end])


def _normalise_edits(
    edits: list[dict | None] | None, text_length: int
) -> list[tuple[int, int, str]]:
    """Return sorted, non-overlapping `(start, end, replacement)` tuples, clamped to the text."""
    valid_edits = [edit for edit in edits or () if edit and edit["start"] is not None]
    normalised, last_end = [], 0
    for start, length, replacement in sorted(
        (e["start"], e["length"] or 0, e["replacement"] or "") for e in valid_edits
    ):
        clamped_start = min(max(start, last_end), text_length)
        last_end = min(max(start + length, clamped_start), text_length)
        normalised.append((clamped_start, last_end, replacement))
    return normalised


def _splice_text(
    text: str, edits: list[tuple[int, int, str]], start: int, end: int
) -> str:
    parts = []
    for edit_start, edit_end, replacement in edits:
        parts += text[start:edit_start], replacement
        start = edit_end
    return "".join(parts) + text[start:end]


def _find_affected_regions(
    text: str, tree: _Tree, edits: list[tuple[int, int, str]]
) -> list[_Region]:
    """Return the leaf regions covering each edit plus one character on each side. Overlapping regions are merged."""
    groups = []
    for edit in edits:
        first, last = tree.leaf_at(edit[0] - 1), tree.leaf_at(edit[1])
        if not groups or groups[-1][1] < first:
            groups.append([first, last, []])
        groups[-1][1] = last
        groups[-1][2].append(edit)
    return [
        _Region(
            first,
            last,
            _splice_text(text, region_edits, start, last_start + tree.chars[last]),
        )
        for (first, start), (last, last_start), region_edits in groups
    ]


def _update_tree(tree: _Tree, changes: list[tuple[_Region, _Leaves]]) -> _Tree:
    """Update the tree in place, or rebuild it if a region's new leaves do not fit in its nodes."""
    if all(
        len(leaves.chars) <= 2 * (region.last - region.first + 1)
        for region, leaves in changes
    ):
        for region, leaves in changes:
            tree.replace(region.first, region.last, leaves)
        return tree
    width = len(tree.chars) // 2
    for region, leaves in reversed(changes):
        for sums, counts in zip(tree, leaves):
            sums[region.first : region.last + 1] = counts
    return _Tree.over(
        _Leaves(*([count for count in sums[width:] if count] for sums in tree))
    )


def _tree_columns(trees: list[_Tree]) -> Columns:
    sums = [pa.array(column, pa.list_(pa.int32())) for column in zip(*trees)]
    return {
        "n_tokens": [tree.tokens[1] for tree in trees],
        "tree": pa.StructArray.from_arrays(sums, _Tree._fields),
    }


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, carry: Sequence[str] = ("doc_id", "text")
) -> DataFrame:
    """Count tokens in each `text`, returning the `carry` columns, `n_tokens` and a `tree` to store for later edits.

    Null and empty texts have zero tokens. Each input row produces one output row, including
    duplicates. Other columns are not read.
    """

    def kernel(texts: pa.Array) -> Columns:
        return _tree_columns(
            [_Tree.over(leaves) for leaves in _build_leaves(texts, vocabulary)]
        )

    return map_slices(
        docs,
        kernel,
        [valid_text()],
        f"n_tokens bigint, tree {TREE_SCHEMA}",
        carry,
        SHARD_BYTES,
    )


def _load_or_rebuild_trees(
    texts: list[str], stored_trees: pa.Array, vocabulary: Vocabulary
) -> list[_Tree]:
    """Load the stored trees, rebuilding any that are null or do not match the length of their text."""
    trees = [
        _Tree(chars.tolist(), tokens.tolist())
        for chars, tokens in zip(*map(Ragged.of, stored_trees.flatten()))
    ]
    stale_rows = [
        row for row, tree in enumerate(trees) if tree.chars[1:2] != [len(texts[row])]
    ]
    for row, leaves in zip(
        stale_rows,
        _build_leaves(
            pa.array([texts[row] for row in stale_rows], pa.string()), vocabulary
        ),
    ):
        trees[row] = _Tree.over(leaves)
    return trees


def apply_edits(
    docs: DataFrame, vocabulary: Vocabulary, carry: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Apply each row's `edits` to its `text` and `tree`, as returned by `count_tokens` or a previous call.

    Returns the `carry` columns, `n_tokens_before`, the updated `text`, `n_tokens` and `tree`, and
    `n_recoded_chars`, the total size of the regions re-encoded for the edits. Trees that are null or
    do not match the text length are rebuilt first, so the input can include new documents.

    Each edit (see `EDITS_SCHEMA`) replaces `length` characters from `start`, a zero-based offset into
    the original text. Edits, including duplicates, are applied in order of start, length and replacement,
    and are clamped to the part of the text not yet replaced. A null text or replacement is treated as
    empty and a null length as 0. A null list, edit or start is a no-op.
    """

    def kernel(
        column: pa.Array, stored_trees: pa.Array, edit_lists: pa.Array
    ) -> Columns:
        texts = column.fill_null("").to_pylist()
        trees = _load_or_rebuild_trees(texts, stored_trees, vocabulary)
        n_tokens_before = [tree.tokens[1] for tree in trees]
        edits = [
            _normalise_edits(raw_edits, len(text))
            for raw_edits, text in zip(edit_lists.to_pylist(), texts)
        ]
        affected = list(map(_find_affected_regions, texts, trees, edits))
        new_leaves = _build_leaves(
            pa.array(
                [region.text for regions in affected for region in regions], pa.string()
            ),
            vocabulary,
        )
        changes = [
            [(region, next(new_leaves)) for region in regions] for regions in affected
        ]
        return {
            "n_tokens_before": n_tokens_before,
            "text": [
                _splice_text(text, row_edits, 0, len(text))
                for text, row_edits in zip(texts, edits)
            ],
            **_tree_columns(list(map(_update_tree, trees, changes))),
            "n_recoded_chars": [
                sum(len(region.text) for region in regions) for regions in affected
            ],
        }

    inputs = [valid_text(), F.col("tree").cast(TREE_SCHEMA), "edits"]
    schema = f"n_tokens_before bigint, text string, n_tokens bigint, tree {TREE_SCHEMA}, n_recoded_chars bigint"
    return map_slices(docs, kernel, inputs, schema, carry, SHARD_BYTES)
