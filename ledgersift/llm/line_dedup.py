"""Deduplicate runs of consecutive lines using winnowing fingerprints.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) keeps only the minimum line n-gram hash in each
window. Identical runs at least one window long therefore share a fingerprint, and only positions
with a repeated fingerprint need further comparison. A line may be a whole paragraph, so a run that
is shorter than a window but has many words is fingerprinted separately.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersift.functions.key_filter import bloom_filter_join
from ledgersift.llm.documents import (
    DOC_KEY,
    with_doc_key,
    unpack_rows,
    with_findings,
    remove_lines,
)
from ledgersift.operators.skew import skew_join
from ledgersift.sources.scratch import snapshot

_TRIM_CHARS = " \t\r\x0b\x0c"
_WORD_PATTERN = r"[^\s\p{IsHan}]+|\p{IsHan}"


def _hash_lines(docs: DataFrame, min_words: int) -> DataFrame:
    """Return the `hashes`, line `numbers` and word counts (`words`) of each document's non-blank lines.

    Word counts are capped at `min_words`, since any run containing such a line already qualifies.
    """

    def hash_line(line: Column, line_number: Column) -> Column:
        word_count = (F.size(F.split(line, _WORD_PATTERN, min_words + 1)) - 1).alias(
            "words"
        )
        return F.struct(
            F.xxhash64(F.btrim(line, F.lit(_TRIM_CHARS))).alias("hashes"),
            line_number.alias("numbers"),
            word_count,
        )

    lines = F.filter(
        F.transform(F.split("text", "\n"), hash_line),
        lambda line: line.hashes != F.xxhash64(F.lit("")),
    )
    return (
        with_doc_key(docs)
        .select(*DOC_KEY, lines.alias("lines"))
        .select(*DOC_KEY, "lines.hashes", "lines.numbers", "lines.words")
    )


def _winnow_fingerprints(lines: DataFrame, min_run: int, gram_lines: int) -> DataFrame:
    """Select the minimum n-gram hash per window of `min_run` lines, with the lines of all windows containing it."""
    max_offset = min_run - gram_lines
    last_index = F.size("hashes") - 1

    # Fetch lines individually, since `slice` would copy a long document's whole array each time.
    def hash_ngram(position: Column) -> Column:
        fingerprint = F.xxhash64(
            *(F.get("hashes", position + n) for n in range(gram_lines))
        )
        return F.struct(fingerprint.alias("fingerprint"), position.alias("at"))

    def with_context(position: Column) -> Column:
        context_indices = F.sequence(
            F.greatest(position - max_offset, F.lit(0)),
            F.least(position + min_run - 1, last_index),
        )
        hashes = F.transform(context_indices, lambda i: F.get("hashes", i)).alias(
            "hashes"
        )
        line_numbers = F.transform(
            context_indices, lambda i: F.get("numbers", i)
        ).alias("numbers")
        return F.struct(
            hash_ngram(position).fingerprint.alias("fingerprint"), hashes, line_numbers
        )

    starts = F.sequence(F.lit(0), last_index - min_run + 1)
    minima = F.transform(
        starts,
        lambda start: F.array_min(
            F.array(*(hash_ngram(start + n) for n in range(max_offset + 1)))
        ).at,
    )
    fingerprints = F.transform(F.array_distinct(minima), with_context)
    return lines.where(F.size("hashes") >= min_run).select(
        *DOC_KEY, F.inline(fingerprints)
    )


def _fingerprint_long_runs(
    lines: DataFrame, run_length: int, min_words: int
) -> DataFrame:
    """Fingerprint every run of `run_length` lines with at least `min_words` words, without context lines."""

    def get_run_values(col_name: str, start: Column) -> list[Column]:
        return [F.get(col_name, start + n) for n in range(run_length)]

    def fingerprint_run(start: Column) -> Column:
        hashes, numbers = (
            F.array(*get_run_values(col_name, start)).alias(col_name)
            for col_name in ("hashes", "numbers")
        )
        # Include the run length in the hash so a run cannot match the winnowed n-gram at the same position.
        return F.struct(
            F.xxhash64(F.lit(run_length), *get_run_values("hashes", start)).alias(
                "fingerprint"
            ),
            hashes,
            numbers,
        )

    starts = F.sequence(F.lit(0), F.size("hashes") - run_length)
    long_run_starts = F.filter(
        starts, lambda start: sum(get_run_values("words", start)) >= min_words
    )
    return lines.where(F.size("hashes") >= run_length).select(
        *DOC_KEY, F.inline(F.transform(long_run_starts, fingerprint_run))
    )


def _find_duplicate_lines(fingerprints: DataFrame, min_run: int) -> DataFrame:
    """Return each document's line numbers in duplicate runs, excluding the first occurrence of each run.

    To avoid pairwise comparisons, each occurrence of a repeated fingerprint is expanded into all
    windows of `min_run` lines that contain it, and these are grouped by hash. Cost stays linear in
    occurrences, even for a line in a third of all documents. Overlapping matches cover the full run.
    Occurrences with fewer than `min_run` lines are compared as is.
    """
    repeated = snapshot(
        fingerprints.groupBy("fingerprint")
        .count()
        .where("count > 1")
        .select("fingerprint")
    )

    def hash_window(start: Column) -> Column:
        run_hash = F.xxhash64(F.slice("hashes", start, min_run))
        return F.struct(
            run_hash.alias("run"), F.slice("numbers", start, min_run).alias("numbers")
        )

    windows = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size("hashes") - min_run + 1, F.lit(1))),
        hash_window,
    )
    matched = bloom_filter_join(repeated.rows, fingerprints, "fingerprint")
    runs = repeated.superseded_by(matched.select(*DOC_KEY, F.inline(windows))).rows
    position = F.struct(*DOC_KEY, F.col("numbers")[0].alias("line"))
    first_occurrences = (
        runs.groupBy("run")
        .agg(F.min(position).alias("first"), F.count("*").alias("count"))
        .where("count > 1")
    )
    return (
        skew_join(runs, first_occurrences, ["run"])
        .where(position > F.col("first"))
        .select(*DOC_KEY, F.explode("numbers").alias("number"))
        .groupBy(*DOC_KEY)
        .agg(F.sort_array(F.collect_set("number")).alias("numbers"))
    )


def remove_repeated_runs(
    docs: DataFrame, min_run: int = 3, gram_lines: int = 2, min_words: int = 50
) -> DataFrame:
    """Remove duplicate runs of lines from `text`, keeping the first occurrence.

    A run qualifies if it has at least `min_run` lines or at least `min_words` words, even in a single
    line. Words are split on ASCII whitespace, and each Han character counts as one word.

    All qualifying duplicates are found. Lines are trimmed and compared by 64-bit hash; blank lines are
    ignored for matching and preserved. Occurrences are ordered by `doc_id`, then position, and may be
    within the same document. `gram_lines`, the number of lines per fingerprint, only affects
    performance. Adds `removed_lines` (zero-based line numbers) and `n_removed_lines`.

    No rows are dropped, even if all their text is removed. Null and empty texts are unchanged. Rows
    with the same id and text count as one document, and null ids sort last. Output columns overwrite
    input columns of the same name.
    """
    if not 1 <= gram_lines <= min_run:
        raise ValueError("gram_lines must lie between 1 and min_run")
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    lines = snapshot(_hash_lines(docs, min_words))
    fingerprints = _winnow_fingerprints(lines.rows, min_run, gram_lines)
    for run_length in range(1, min_run):
        fingerprints = fingerprints.unionByName(
            _fingerprint_long_runs(lines.rows, run_length, min_words)
        )
    duplicate_lines = lines.superseded_by(
        _find_duplicate_lines(fingerprints, min_run)
    ).rows
    removed_lines = F.coalesce("numbers", F.array())
    return unpack_rows(
        with_findings(with_doc_key(docs), duplicate_lines),
        text=remove_lines(F.col("row.text"), F.col("numbers")),
        removed_lines=removed_lines,
        n_removed_lines=F.size(removed_lines).cast("long"),
    )
