"""Text quality metrics and filters, and removal of boilerplate lines repeated across a host's documents."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersift.llm.documents import (
    DOC_KEY,
    with_doc_key,
    unpack_rows,
    with_findings,
    remove_lines,
)
from ledgersift.llm.kernels import Columns, map_slices
from ledgersift.llm.ragged import Ragged
from ledgersift.llm.texts import (
    GOLDEN_GAMMA,
    NEWLINE,
    is_char_start,
    hash_spans,
    hash_windows,
    is_any_of,
    is_space,
    to_lowercase,
    split_words,
)
from ledgersift.operators.skew import skew_join
from ledgersift.sources.scratch import materialize

_SYMBOLS = b"#*$%&|<>"
_WINDOW_WORDS = 5
_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
_DOC_HOST_KEY = (*DOC_KEY, "host")


@dataclass(frozen=True)
class QualityRules:
    """Document-level and line-level quality thresholds.

    A text fails outright with fewer than `min_words` words, or more than `max_repeat_percent` of them
    in repeated five-word windows. A line is boilerplate when it appears in more than `max_line_documents`
    of its host's documents, regardless of host size. A document is marked `depleted` when removing
    boilerplate leaves fewer than `min_words` words, or less than `min_remaining_share` of its words.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_line_documents: int = 3
    min_remaining_share: float = 0.5


def _duplicated_within_row(hashes: Ragged, keep: str | bool) -> np.ndarray:
    return pd.Index(hashes.values + hashes.owners() * GOLDEN_GAMMA).duplicated(keep)


def _count_repeated_words(words: Ragged) -> np.ndarray:
    """Count the words in each text covered by a window that occurs more than once in that text."""
    windows = hash_windows(words, _WINDOW_WORDS)
    repeated = np.flatnonzero(_duplicated_within_row(windows, keep=False))
    row_ids = np.searchsorted(windows.offsets, repeated, "right") - 1
    is_covered = np.zeros(len(words.values), bool)
    for offset in range(_WINDOW_WORDS):
        is_covered[repeated + (words.offsets - windows.offsets)[row_ids] + offset] = (
            True
        )
    return words.sums(is_covered)


def _hash_normalised_lines(column: pa.Array) -> Ragged:
    """Hash each non-blank line after lowercasing, removing whitespace and replacing every digit with 0."""
    texts = to_lowercase(column)
    texts = texts.where(~is_space(texts.values) | (texts.values == NEWLINE))
    texts.values[is_any_of(texts.values, b"123456789")] = ord("0")
    return hash_spans(texts.values, texts.runs(texts.values != NEWLINE))


def _compute_metrics(column: pa.Array) -> Columns:
    texts = Ragged.of(column)
    data = texts.values
    words = split_words(texts)
    lines = texts.runs(data != NEWLINE)
    words_per_line = np.searchsorted(words.starts, lines.ends) - np.searchsorted(
        words.starts, lines.starts
    )
    has_words = words_per_line > 0
    line_hashes = hash_spans(data, lines).where(has_words)
    line_ends = np.flatnonzero(data == NEWLINE)
    line_offsets = np.searchsorted(line_ends, texts.offsets)[line_hashes.owners()]
    return {
        "n_words": np.diff(words.offsets),
        "word_chars": texts.sums(is_char_start(data) & ~is_space(data)),
        "n_symbols": texts.sums(is_any_of(data, _SYMBOLS)),
        "n_dup_lines": line_hashes.sums(
            _duplicated_within_row(line_hashes, keep="first")
        ),
        "n_repeat_words": _count_repeated_words(hash_spans(data, words)),
        "line": _hash_normalised_lines(column).as_lists(),
        "number": line_hashes.holding(
            np.searchsorted(line_ends, lines.starts[has_words]) - line_offsets
        ).as_lists(),
        "words": line_hashes.holding(words_per_line[has_words]).as_lists(),
    }


def _find_boilerplate(metrics: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the line numbers and word counts of boilerplate lines as `removed`, for each document that has any."""
    lines = metrics.select(
        *_DOC_HOST_KEY, F.inline(F.arrays_zip("line", "number", "words"))
    )
    host_line_hash = F.xxhash64("host", "line")
    frequent_lines = (
        lines.groupBy("host", "line")
        .agg(F.count_distinct("digest").alias("documents"))
        .where(F.col("documents") > rules.max_line_documents)
        .select(host_line_hash.alias("line"))
    )
    return (
        lines.withColumn("line", host_line_hash)
        .join(materialize(frequent_lines), "line", "left_semi")
        .groupBy(*_DOC_HOST_KEY)
        .agg(F.sort_array(F.collect_set(F.struct("number", "words"))).alias("removed"))
    )


def _evaluate_rules(docs: DataFrame, rules: QualityRules, host: str) -> DataFrame:
    schema = ", ".join(f"{name} bigint" for name in _METRIC_COLUMNS)
    schema += ", line array<bigint>, number array<int>, words array<int>"
    keyed_docs = with_doc_key(docs, host=F.xxhash64(host))
    metrics = materialize(
        map_slices(
            keyed_docs,
            _compute_metrics,
            ["text"],
            schema,
            carry=(*_DOC_HOST_KEY, "doc_id"),
        )
    )

    n_words = F.col("n_words")
    n_removed = F.col("n_removed_words")
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    too_few_remaining = (n_words - n_removed < rules.min_words) | (
        n_words - n_removed < rules.min_remaining_share * n_words
    )
    removed_words = F.aggregate(
        F.coalesce("removed.words", F.array()),
        F.lit(0).cast("long"),
        lambda acc, x: acc + x,
    )
    return (
        skew_join(metrics, _find_boilerplate(metrics, rules), _DOC_HOST_KEY, "left")
        .withColumns(
            {
                "removed_lines": F.coalesce("removed.number", F.array()),
                "n_removed_words": removed_words,
            }
        )
        .withColumns(
            {
                "base_failed": base_failed,
                "depleted": (n_removed > 0) & too_few_remaining,
            }
        )
        .withColumn("kept", ~F.col("base_failed") & ~F.col("depleted"))
    )


def assess(
    docs: DataFrame, rules: QualityRules = QualityRules(), host: str = "source"
) -> DataFrame:
    """Compute quality metrics and evaluate the rules for every row. Texts are read once and never shuffled.

    Words are split on ASCII whitespace. Returns `doc_id`, `n_words`, `word_chars` (code points in
    words), `n_symbols`, `n_dup_lines` (non-blank lines that duplicate an earlier line),
    `n_repeat_words`, the flags `base_failed`, `kept` and `depleted`, and the boilerplate counts
    `n_removed_lines` and `n_removed_words`.

    Boilerplate matching ignores case and whitespace and treats all digits as equal. Documents with
    identical text count once, so duplicates do not turn a text into boilerplate. A null host is treated
    as a regular host. Null and empty texts have no words and are not kept. Returns one row per input
    row, including duplicates. Other columns are not read.
    """
    return _evaluate_rules(docs, rules, host).select(
        "doc_id",
        *_METRIC_COLUMNS,
        "base_failed",
        "kept",
        "depleted",
        F.size("removed_lines").cast("long").alias("n_removed_lines"),
        "n_removed_words",
    )


def keep_good(
    docs: DataFrame, rules: QualityRules = QualityRules(), host: str = "source"
) -> DataFrame:
    """Return the rows that pass `assess`, with all columns preserved and boilerplate removed from `text`."""
    affected = _evaluate_rules(docs, rules, host).where(
        ~F.col("kept") | (F.col("n_removed_words") > 0)
    )
    findings = materialize(
        affected.select(*_DOC_HOST_KEY, "kept", "removed_lines").distinct()
    )
    annotated = with_findings(
        with_doc_key(docs, host=F.xxhash64(host)), findings, _DOC_HOST_KEY
    )
    valid_docs = annotated.where(F.coalesce("kept", F.lit(True)))
    return unpack_rows(
        valid_docs, text=remove_lines(F.col("row.text"), F.col("removed_lines"))
    )
