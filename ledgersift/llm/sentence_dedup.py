"""Passage-level deduplication based on spans of consecutive sentences."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgersift.llm.documents import DOC_KEY, with_doc_key, unpack_rows, with_findings
from ledgersift.llm.kernels import SOURCE_ROWS, Columns, map_slices
from ledgersift.llm.ragged import Ragged, Spans, sizes_to_offsets, ranges
from ledgersift.llm.texts import (
    NEWLINE,
    is_char_start,
    bytes_at,
    hash_spans,
    is_any_of,
    is_space,
    mix64,
    split_words,
)
from ledgersift.sources.scratch import materialize

_STOPS, _CLOSERS = b".!?", b"\"')]"
# Chinese and Japanese terminators (three bytes each) end a sentence without trailing whitespace.
_CJK_TERMINATORS = [
    int.from_bytes(terminator.encode(), "little") for terminator in "。！？"
]

_POSITION_COLUMNS = [*DOC_KEY, "start", "end"]


@dataclass(frozen=True)
class SpanSize:
    """Size thresholds for duplicate spans. Sizes are in UTF-8 bytes, excluding whitespace.

    A span covers `sentences` sentences, or more if needed to reach `min_bytes`, so a few short stock
    phrases never count as a duplicate. With long sentences, a span ends early at `enough_bytes`, provided
    it contains a complete sentence. The truncated sentence is used for matching but is not removed.

    A passage in run-on text may contain no span. Setting `passage_words` gives each such passage of that
    many words a fallback span covering two thirds of them, so no exact duplicate of that length is missed.
    The remaining third may be left at either end of the duplicate.
    """

    sentences: int = 3
    min_bytes: int = 64
    enough_bytes: int = 160
    passage_words: int | None = None

    def __post_init__(self) -> None:
        if not (self.sentences >= 1 and 1 <= self.min_bytes <= self.enough_bytes):
            raise ValueError(
                "a span needs a sentence, and 1 <= min_bytes <= enough_bytes"
            )
        if self.passage_words is not None and self.passage_words < 2:
            raise ValueError("a passage needs at least two words")


def _sentence_breaks(texts: Ragged, spaces: np.ndarray) -> np.ndarray:
    """Return sentence boundaries as byte offsets: newlines, and whitespace after a terminator and optional closing mark."""
    data = texts.values
    is_text_start = np.zeros(len(data) + 1, bool)
    is_text_start[texts.offsets] = True
    after_closer = spaces[
        is_any_of(data[spaces - 1], _CLOSERS) & ~is_text_start[spaces - 1]
    ]
    cjk_candidates = np.flatnonzero(data >= 0xE0)
    breaks = (
        texts.offsets,
        spaces[(data[spaces] == NEWLINE) | is_any_of(data[spaces - 1], _STOPS)],
        after_closer[is_any_of(data[after_closer - 2], _STOPS)],
        cjk_candidates[np.isin(bytes_at(data, cjk_candidates, 3), _CJK_TERMINATORS)]
        + 3,
    )
    return np.sort(np.concatenate(breaks))


def _min_span_ends(bounds: np.ndarray, size: SpanSize) -> np.ndarray:
    """Return the end offset of the shortest span starting at each sentence. It may exceed the last bound."""
    starts = bounds[:-1]
    padded = np.append(bounds, np.full(size.sentences, bounds[-1] + 1))
    end_indices = np.maximum(
        np.arange(len(starts)) + size.sentences,
        np.searchsorted(bounds, starts + size.min_bytes),
    )
    return np.minimum(
        padded[end_indices], np.maximum(starts + size.enough_bytes, bounds[1:])
    )


def _sentence_spans(
    bounds: np.ndarray, text_bounds: np.ndarray, size: SpanSize
) -> np.ndarray:
    """Return start and end offsets of the shortest span starting at each sentence and the shortest ending at each.

    Together they cover every complete sentence of a longer duplicate passage, including both ends.
    """
    forward_ends = _min_span_ends(bounds, size)
    backward_starts = -_min_span_ends(-bounds[::-1], size)[::-1]
    spans = np.hstack([[bounds[:-1], forward_ends], [backward_starts, bounds[1:]]])
    rows = np.tile(np.searchsorted(text_bounds, bounds[:-1], "right") - 1, 2)
    return spans[
        :, (spans[0] >= text_bounds[rows]) & (spans[1] <= text_bounds[rows + 1])
    ]


def _fallback_word_spans(
    texts: Ragged, spans: np.ndarray, passage_words: int
) -> np.ndarray:
    """Return start and end offsets of one word n-gram for each passage that contains none of the `spans`.

    Spans touching a passage boundary are ignored because they depend on the surrounding text. The
    n-gram starts at the word with the minimum hash, so all copies of a passage select the same one,
    as do most overlapping passages.
    """
    words = split_words(texts)
    ngram_size = 2 * passage_words // 3
    offsets = sizes_to_offsets(words.ends - words.starts)
    hashes = hash_spans(texts.values, words).values
    first_words = ranges(
        words.offsets[:-1], np.maximum(np.diff(words.offsets) - passage_words + 1, 0)
    )
    starts, ends = spans[:, np.argsort(spans[0])]
    min_ends = np.minimum.accumulate(np.append(ends, offsets[-1])[::-1])[::-1]
    uncovered = first_words[
        min_ends[np.searchsorted(starts, offsets[first_words], "right")]
        >= offsets[first_words + passage_words]
    ]

    anchors = uncovered
    for step in range(1, passage_words - ngram_size + 1):
        anchors = np.where(
            hashes[uncovered + step] < hashes[anchors], uncovered + step, anchors
        )
    anchors = pd.unique(anchors)
    return offsets[np.stack([anchors, anchors + ngram_size])]


def _fingerprint_spans(column: pa.Array, size: SpanSize) -> Columns:
    """Return each `span` hash with the character range `[start, end)` to remove if it is a duplicate."""
    texts = Ragged.of(column)
    space_mask = is_space(texts.values)
    spaces = np.flatnonzero(space_mask)
    stripped = texts.where(~space_mask)
    breaks = _sentence_breaks(texts, spaces)
    # Sentence `n` is `stripped.values[bounds[n]:bounds[n + 1]]`. Span offsets also index into `stripped`.
    bounds = pd.unique(breaks - np.searchsorted(spaces, breaks))
    spans = _sentence_spans(bounds, stripped.offsets, size)
    removals = bounds[
        np.stack(
            [
                np.searchsorted(bounds, spans[0]),
                np.searchsorted(bounds, spans[1], "right") - 1,
            ]
        )
    ]
    if size.passage_words:
        word_spans = _fallback_word_spans(texts, spans, size.passage_words)
        spans = np.hstack([spans, word_spans])
        removals = np.hstack([removals, word_spans])
    # A span generated twice must not count as a duplicate of itself.
    distinct = ~pd.Index(spans[0] << 32 | spans[1]).duplicated()
    spans = spans[:, distinct]
    removals = removals[:, distinct]
    rows = np.searchsorted(stripped.offsets, spans[0], "right") - 1

    # In the original text, a sentence or word extends to the next one, so it includes trailing whitespace.
    byte_offsets = removals + np.searchsorted(
        spaces - np.arange(len(spaces)), removals, "right"
    )
    continuation_bytes = np.flatnonzero(~is_char_start(texts.values))
    (starts, ends), text_offsets = (
        pos - np.searchsorted(continuation_bytes, pos)
        for pos in (byte_offsets, texts.offsets)
    )
    return {
        SOURCE_ROWS: rows,
        "span": hash_spans(stripped.values, Spans(*spans, stripped.offsets)).values,
        "start": starts - text_offsets[rows],
        "end": np.minimum(ends, text_offsets[rows + 1]) - text_offsets[rows],
        "is_later": np.zeros(len(rows), bool),
    }


def _mark_local_duplicates(table: pa.Table) -> Columns:
    """Flag duplicate spans within a task and give each its own shuffle key.

    Only a task's first occurrence of a span needs global comparison. This avoids skew: a passage found
    in every document sends one row per task to the same partition, rather than one row per document.
    """
    spans = {
        name: table[name].to_numpy(zero_copy_only=False).copy()
        for name in table.column_names
    }
    repeated = np.flatnonzero(pd.Index(spans["span"]).duplicated(keep=False))
    occurrences = pd.DataFrame(
        {name: spans[name][repeated] for name in ("span", *_POSITION_COLUMNS)}, repeated
    ).sort_values(_POSITION_COLUMNS)
    duplicates = occurrences.index[occurrences.duplicated("span")]
    identical_rows = occurrences.index[occurrences.duplicated()]
    spans["is_later"][duplicates] = True
    spans["span"][duplicates] = mix64(
        mix64(spans["doc"][duplicates])
        + spans["digest"][duplicates]
        + spans["start"][duplicates]
    )
    return {name: np.delete(column, identical_rows) for name, column in spans.items()}


def _merged(starts: Column, ends: Column) -> Column:
    """Merge overlapping or adjacent spans. `starts` and `ends` must each be sorted in ascending order."""
    merged_starts = F.filter(
        starts, lambda start, i: F.coalesce(F.get(ends, i - 1) < start, F.lit(True))
    )
    merged_ends = F.filter(
        ends, lambda end, i: F.coalesce(end < F.get(starts, i + 1), F.lit(True))
    )
    return F.zip_with(
        merged_starts,
        merged_ends,
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )


def _remove_spans(text: str | None, spans: list[tuple[int, int]] | None) -> str | None:
    if not spans:
        return None
    parts, position = [], 0
    for start, end in spans:
        segment = text[position:start]
        # Preserve a line break so that removing a span does not join separate lines.
        if (
            segment
            and "\n" in text[start:end]
            and not segment.rstrip(" \t").endswith("\n")
        ):
            segment = segment.rstrip(" \t") + "\n"
        parts.append(segment)
        position = end
    return (
        "".join(parts) + text[position:]
        if position < len(text)
        else "".join(parts).rstrip()
    )


def remove_repeated_spans(docs: DataFrame, size: SpanSize = SpanSize()) -> DataFrame:
    """Remove every sentence in a duplicate span from `text`.

    Spans are compared by 64-bit hash, ignoring whitespace, both within and across documents. The
    first occurrence, ordered by `doc_id` and then position, is kept. Adds `removed_spans`, the
    character ranges `[start, end)` in the original text, and `n_removed_chars`. If a passage starts
    or ends mid-sentence, only its complete sentences are removed. Only the word n-grams enabled by
    `size.passage_words` can remove part of a sentence.

    All rows are kept, even if their text becomes empty. Null and empty texts are unchanged. Rows
    with the same id and text count as one document, and null ids sort last. Output columns replace
    input columns of the same name.
    """
    spans = map_slices(
        with_doc_key(docs),
        lambda texts: _fingerprint_spans(texts, size),
        ["text"],
        "span bigint, start int, end int, is_later boolean",
        carry=DOC_KEY,
        combine=_mark_local_duplicates,
    )
    is_duplicate = F.col("is_later") | (
        F.rank().over(Window.partitionBy("span").orderBy(*_POSITION_COLUMNS)) > 1
    )
    intervals = F.collect_set(F.struct("start", "end"))
    removals = materialize(
        spans.withColumn("is_later", is_duplicate)
        .where("is_later")
        .groupBy(*DOC_KEY)
        .agg(
            F.sort_array(intervals.start).alias("starts"),
            F.sort_array(intervals.end).alias("ends"),
        )
        .select(*DOC_KEY, _merged(F.col("starts"), F.col("ends")).alias("spans"))
    )

    removed = F.coalesce("spans", F.array())
    # Only send texts with spans to remove to the Python UDF.
    affected_text = F.when(F.col("spans").isNotNull(), F.make_valid_utf8("row.text"))
    return unpack_rows(
        with_findings(with_doc_key(docs), removals),
        text=F.coalesce(
            F.udf(_remove_spans, "string", useArrow=True)(affected_text, "spans"),
            "row.text",
        ),
        removed_spans=removed,
        n_removed_chars=F.aggregate(
            removed,
            F.lit(0).cast("long"),
            lambda total, span: total + span.end - span.start,
        ),
    )
