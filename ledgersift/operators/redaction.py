"""Redact account ids and internal terms from released texts.

Terms match literally, ignoring ASCII case, when not adjacent to an ASCII letter, digit or
underscore. A short term list is compiled into a single regex and needs no shuffle. A longer list
stays in a DataFrame and is joined with the n-grams of each text.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersift.functions.text import (
    ACCOUNT_ID,
    WORD_END,
    WORD_START,
    account_ids,
    ascii_lower,
    has_content,
    mask_id,
    mask_ids_in,
)
from ledgersift.operators.evaluation import with_computed_once
from ledgersift.operators.skew import skew_join

MAX_COMPILED_TERMS = 200

# A token is a word or a single non-word character. Every whole-word match is a sequence of tokens.
_TOKEN_PATTERN = r"\w+|\W"


def _normalize_terms(terms: DataFrame) -> DataFrame:
    return terms.where(has_content(F.col("term"))).withColumn(
        "phrase", ascii_lower(F.col("term"))
    )


def _tokens(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_TOKEN_PATTERN), 0)


def _find_term_matches(
    texts: DataFrame, keys: Sequence[str], column: str, phrases: DataFrame
) -> DataFrame:
    """Find every whole-word match of a `phrase`, with its `start` token index and `length` in tokens."""
    tokens = F.col("tokens")
    start = F.col("start")
    length = F.col("length")
    phrase_lengths = phrases.agg(
        F.collect_set(F.array_size(_tokens(F.col("phrase"))))
    ).scalar()

    def is_boundary(position: Column) -> Column:
        return ~F.coalesce(F.get(tokens, position).rlike(r"\A\w"), F.lit(False))

    candidates = (
        with_computed_once(texts, tokens=_tokens(ascii_lower(F.col(column))))
        .withColumn("lengths", phrase_lengths)
        .select(*keys, tokens, "lengths", F.posexplode(tokens).alias("start", "token"))
        .where(is_boundary(start - 1))
        .withColumn("length", F.explode("lengths"))
        .where((start + length <= F.array_size(tokens)) & is_boundary(start + length))
        .select(
            *keys,
            start,
            length,
            F.array_join(F.slice(tokens, start + 1, length), "").alias("phrase"),
        )
    )
    return skew_join(candidates, phrases, ["phrase"])


def _scrub_by_pattern(
    texts: DataFrame, column: str, labels: dict[str, str]
) -> DataFrame:
    """Split each text on a regex of all terms, then reassemble it with labels in place of the matches."""
    if not labels:
        return texts.withColumn("terms_replaced", F.lit(0))
    longest_first = sorted(labels, key=lambda phrase: (-len(phrase), phrase))
    first_chars = re.escape("".join(sorted({phrase[0] for phrase in labels})))
    pattern = f"(?i)(?=[{first_chars}]){WORD_START}(?:{'|'.join(map(re.escape, longest_first))}){WORD_END}"
    label_map = F.map_from_arrays(F.lit(list(labels)), F.lit(list(labels.values())))
    text, matches = F.col(column), F.col("_found")

    def append_label(segment: Column, term: Column) -> Column:
        return F.concat_ws("", segment, F.try_element_at(label_map, ascii_lower(term)))

    segments = F.regexp_extract_all(text, F.lit(rf"(?s)(.*?)(?:{pattern}|\z)"), 1)
    scrubbed = F.array_join(F.zip_with(segments, matches, append_label), "")
    match_count = F.coalesce(F.array_size(matches), F.lit(0))
    return (
        with_computed_once(texts, _found=F.regexp_extract_all(text, F.lit(pattern), 0))
        .withColumns(
            {
                column: F.when(match_count > 0, scrubbed).otherwise(text),
                "terms_replaced": match_count,
            }
        )
        .drop("_found")
    )


def _scrub_by_join(
    texts: DataFrame, keys: Sequence[str], column: str, labels: DataFrame
) -> DataFrame:
    """Find term matches with a join, then greedily replace non-overlapping matches from left to right."""
    tokens = F.col("_tokens")
    selected_matches = F.col("_kept")
    start = F.col("start")
    length = F.col("length")
    match = F.struct(
        start, (-length).alias("longest_first"), (start + length).alias("end"), "label"
    )

    def append_if_disjoint(acc: Column, candidate: Column) -> Column:
        is_disjoint = candidate["start"] >= F.element_at(acc, -1)["end"]
        return F.when(is_disjoint, F.array_append(acc, candidate)).otherwise(acc)

    def segment_with_label(segment_start: Column, next_match: Column) -> Column:
        segment_end = F.coalesce(next_match["start"], F.array_size(tokens))
        return F.concat_ws(
            "",
            F.slice(tokens, segment_start + 1, segment_end - segment_start),
            next_match["label"],
        )

    matches_by_text = (
        _find_term_matches(texts, keys, column, labels)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list(match)).alias("matches"))
        .select(
            *keys,
            F.aggregate("matches", F.slice("matches", 1, 1), append_if_disjoint).alias(
                "_kept"
            ),
        )
    )
    scrubbed = F.array_join(
        F.zip_with(
            F.array_prepend(selected_matches["end"], 0),
            selected_matches,
            segment_with_label,
        ),
        "",
    )
    match_count = F.coalesce(F.array_size(selected_matches), F.lit(0))
    return (
        with_computed_once(
            texts.join(matches_by_text, list(keys), "left"),
            _tokens=F.when(match_count > 0, _tokens(F.col(column))),
        )
        .withColumns(
            {
                column: F.when(match_count > 0, scrubbed).otherwise(F.col(column)),
                "terms_replaced": match_count,
            }
        )
        .select(*texts.columns, "terms_replaced")
    )


def mask_accounts(texts: DataFrame, column: str) -> DataFrame:
    """Mask the account ids in a column, and count them in `ids_masked`."""
    match_count = F.coalesce(F.regexp_count(column, F.lit(ACCOUNT_ID)), F.lit(0))
    return texts.withColumns(
        {column: mask_ids_in(F.col(column)), "ids_masked": match_count}
    )


def scrub_terms(
    texts: DataFrame,
    key: str,
    column: str,
    terms: DataFrame,
    max_compiled_terms: int = MAX_COMPILED_TERMS,
) -> DataFrame:
    """Replace each term in a column with its class in brackets, and count replacements in `terms_replaced`.

    Overlaps are resolved by leftmost match, then longest match, then the class that sorts first.
    Inserted labels are not rescanned. `key` must uniquely identify a row of `texts`.
    """
    labels = (
        _normalize_terms(terms)
        .groupBy("phrase")
        .agg(F.format_string("[%s]", F.min("term_class")).alias("label"))
    )
    label_rows = labels.take(max_compiled_terms + 1)
    if len(label_rows) > max_compiled_terms:
        return _scrub_by_join(texts, [key], column, labels)
    return _scrub_by_pattern(texts, column, dict(label_rows))


def redact(texts: DataFrame, key: str, column: str, terms: DataFrame) -> DataFrame:
    """Mask the ids in a column, then scrub its terms. Null and empty texts pass through."""
    return scrub_terms(mask_accounts(texts, column), key, column, terms)


def find_leaks(
    texts: DataFrame, keys: Sequence[str], column: str, terms: DataFrame
) -> DataFrame:
    """Return the distinct account ids and terms left unredacted in each text.

    Ids are masked in the output. Overlapping terms are all reported.
    """
    leaked_ids = texts.select(
        *keys, F.explode(account_ids(F.col(column))).alias("id")
    ).select(
        *keys, F.lit("ACCOUNT_ID").alias("kind"), mask_id(F.col("id")).alias("leak")
    )
    leaked_terms = _find_term_matches(
        texts, keys, column, _normalize_terms(terms)
    ).select(*keys, F.lit("TERM"), "term")
    return leaked_ids.union(leaked_terms).distinct()
