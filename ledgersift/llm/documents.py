"""Document keys and helpers for joining results back to input rows.

A document is identified by its `doc_id` and text, so rows that share both are treated as one document
and get the same result. Documents are ordered by ID, nulls last, with ties broken by a hash of the
text. The original input columns are packed into a struct to avoid name collisions with intermediate
columns.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersift.functions import key_filter
from ledgersift.operators.skew import skew_join

DOC_KEY = ("doc", "digest")

_MAX_ID = (1 << 63) - 1


def valid_text() -> Column:
    """Return the `text` column with invalid UTF-8 sequences replaced by U+FFFD."""
    return F.make_valid_utf8(F.col("text").cast("string"))


def with_doc_key(docs: DataFrame, **extra_columns: Column) -> DataFrame:
    """Select `DOC_KEY`, `doc_id`, `text`, the original columns as a `row` struct, and any extra columns."""
    return docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_ID)).alias("doc"),
        F.xxhash64("text").alias("digest"),
        F.col("doc_id").alias("doc_id"),
        valid_text().alias("text"),
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in extra_columns.items()),
    )


def unpack_rows(df: DataFrame, **result_columns: Column) -> DataFrame:
    """Expand the `row` struct and append `result_columns`, overwriting columns with the same name."""
    row = F.col("row")
    for name, value in result_columns.items():
        row = row.withField(name, value)
    return df.select(row.alias("row")).select("row.*")


def with_texts(doc_keys: DataFrame, docs: DataFrame) -> DataFrame:
    """Join `text` onto a materialized table of document keys, prefiltering `docs` to reduce the shuffle."""
    key_hash = F.xxhash64(*DOC_KEY)
    candidates = key_filter.filter_possible_matches(
        with_doc_key(docs).select(*DOC_KEY, "text"),
        key_hash,
        key_filter.build(doc_keys, key_hash),
    )
    return candidates.dropDuplicates(list(DOC_KEY)).join(doc_keys, list(DOC_KEY))


def split_by_findings(
    keyed_docs: DataFrame, findings: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `with_doc_key` rows into possible matches for the materialized `findings` and definite misses.

    The misses can skip the join. This scans the input twice but is cheaper than shuffling their text.
    If `findings` exceeds the filter's capacity, every row is returned as a possible match.
    """
    if findings.count() > key_filter.CAPACITY:
        return keyed_docs, keyed_docs.limit(0)
    key_hash = F.xxhash64(*DOC_KEY)
    findings_filter = key_filter.build(findings, key_hash)
    return key_filter.filter_possible_matches(
        keyed_docs, key_hash, findings_filter
    ), key_filter.filter_definite_misses(keyed_docs, key_hash, findings_filter)


def with_findings(
    keyed_docs: DataFrame, findings: DataFrame, join_keys: Sequence[str] = DOC_KEY
) -> DataFrame:
    """Left join `with_doc_key` rows to the materialized `findings`, which must have at most one row per key."""
    candidates, unmatched = split_by_findings(keyed_docs, findings)
    return skew_join(candidates, findings, join_keys, "left").unionByName(
        unmatched, allowMissingColumns=True
    )


def remove_lines(text: Column, line_numbers: Column) -> Column:
    """Remove the given lines from `text`. `line_numbers` must be zero-based and in ascending order."""
    previous = F.array_prepend(F.slice(line_numbers, 1, F.size(line_numbers) - 1), -1)
    masks = F.zip_with(
        line_numbers,
        previous,
        lambda a, b: F.array_append(F.array_repeat(F.lit(False), a - b - 1), True),
    )
    lines = F.zip_with(
        F.split(text, "\n"),
        F.flatten(masks),
        lambda line, is_removed: F.when(is_removed, None).otherwise(line),
    )
    return F.when(F.size(line_numbers) > 0, F.array_join(lines, "\n")).otherwise(text)
