"""Detect benchmark items in training documents, including edited or partly paraphrased copies.

Uses seed-and-extend, as in sequence search. Each item's word n-grams are its seeds. When a document
contains a seed, the surrounding passage is extracted and verified against the item with Smith-Waterman
alignment. The benchmark can be any size because only a fixed-size filter is broadcast.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersift.functions import key_filter
from ledgersift.functions.key_filter import might_contain
from ledgersift.llm.documents import (
    DOC_KEY,
    with_doc_key,
    unpack_rows,
    valid_text,
    with_findings,
    with_texts,
)
from ledgersift.llm.kernels import SOURCE_ROWS, Columns, map_slices
from ledgersift.llm.ragged import Ragged
from ledgersift.llm.texts import (
    LETTER,
    NUMBER,
    char_kinds,
    hash_spans,
    hash_windows,
    to_lowercase,
    pad_han_chars,
)
from ledgersift.operators.skew import skew_join
from ledgersift.sources.scratch import snapshot

# Alignment scores, per word.
MATCH, MISMATCH, GAP = 2, -1, -1


@dataclass(frozen=True)
class SearchConfig:
    """Seed length and match thresholds.

    Every n-gram of `seed_words` words in an item is a seed, however common. Frequency cannot distinguish
    a stock phrase from a widely leaked item, so matching relies on alignment alone and each document's
    result is independent of the other documents.

    A match must score at least `min_similarity` times the score of an exact copy, although `enough_words`
    matching words are always sufficient. To avoid chance matches on short items, it must also reach
    the score of `min_words` matching words, or of the whole item if that is shorter.
    """

    seed_words: int = 3
    min_similarity: float = 0.5
    min_words: int = 8
    enough_words: int = 13


def _hash_words(column: pa.Array) -> Ragged:
    """Split text into lowercase alphanumeric tokens and hash them. Each Han character is its own token."""
    texts = to_lowercase(pad_han_chars(column))
    char_types = char_kinds(texts.values)
    return hash_spans(
        texts.values, texts.runs((char_types == LETTER) | (char_types == NUMBER))
    )


def _align_block(items: np.ndarray, passages: np.ndarray) -> np.ndarray:
    """Run vectorized Smith-Waterman on a batch of pairs, one item word at a time.

    Each cell packs its score in the high 32 bits and the alignment start in the low 32 bits, so no
    traceback is needed. With a linear gap penalty, gaps along a row reduce to a cumulative maximum.
    """
    initial_cells = np.arange(passages.shape[1] + 1)
    gap_penalties = initial_cells * (GAP << 32)
    cells = np.tile(initial_cells, (len(items), 1))
    column_max = cells.copy()
    for words in items.T:
        diagonal = cells[:, :-1] + np.where(
            passages == words[:, None], MATCH << 32, MISMATCH << 32
        )
        cells[:, 1:] = np.maximum(diagonal, cells[:, 1:] + (GAP << 32))
        cells = (
            np.maximum.accumulate(
                np.maximum(cells, initial_cells) - gap_penalties, axis=1
            )
            + gap_penalties
        )
        np.maximum(column_max, cells, out=column_max)
    ends = (column_max >> 32).argmax(axis=1)
    best_cells = column_max[np.arange(len(items)), ends]
    return np.stack([best_cells >> 32, best_cells & 0xFFFFFFFF, ends])


def align(items: Ragged, passages: Ragged) -> np.ndarray:
    """Return the best local alignment of each pair as a (3, n) array of score, passage start and passage end."""
    alignments = np.zeros((3, len(items)), np.int64)
    lengths = items.sizes()
    for length in np.unique(lengths):
        row_indices = np.flatnonzero(lengths == length)
        passage_batch = passages.take(row_indices)
        padded = np.zeros((len(row_indices), passage_batch.sizes().max()), np.int64)
        padded[passage_batch.owners(), passage_batch.places()] = passage_batch.values
        alignments[:, row_indices] = _align_block(
            items.take(row_indices).values.reshape(len(row_indices), length), padded
        )
    return alignments


def _tokenize_benchmark(benchmark: DataFrame, ngram_size: int) -> DataFrame:
    """Deduplicate items by text, keeping the lowest `item_id`, and compute their hashed `words` and `grams`."""

    def tokenize_batch(texts: pa.Array) -> Columns:
        words = _hash_words(texts)
        return {
            "words": words.as_lists(),
            "grams": hash_windows(words, ngram_size).as_lists(),
        }

    distinct_items = benchmark.groupBy(valid_text().alias("text")).agg(
        F.min("item_id").alias("item_id")
    )
    items = distinct_items.withColumn("item", F.xxhash64("text"))
    return map_slices(
        items,
        tokenize_batch,
        ["text"],
        "words array<bigint>, grams array<bigint>",
        ("item", "item_id"),
    )


def _find_seed_hits(docs: DataFrame, seeds: DataFrame, ngram_size: int) -> DataFrame:
    """Find the positions of document n-grams that pass the seed filter. May include false positives."""
    seed_filter = docs.sparkSession.sparkContext.broadcast(
        key_filter.collect_filter(key_filter.build(seeds, F.col("gram")))
    )

    def find_hits(texts: pa.Array) -> Columns:
        words = _hash_words(texts)
        ngrams = hash_windows(words, ngram_size)
        hits = np.flatnonzero(might_contain(seed_filter.value, ngrams.values))
        row_indices = np.searchsorted(ngrams.offsets, hits, "right") - 1
        return {
            SOURCE_ROWS: row_indices,
            "gram": ngrams.values[hits],
            "position": hits - ngrams.offsets[row_indices],
        }

    return map_slices(
        with_doc_key(docs), find_hits, ["text"], "gram bigint, position int", DOC_KEY
    )


def _passage_bounds(hits: DataFrame, seeds: DataFrame) -> DataFrame:
    """Collect each document's candidate `passages`, merging hits that imply a similar start for the same item."""
    item_start = F.col("position") - F.col("offset")
    length = F.col("length")
    padding = F.ceil(length / 2)
    return (
        skew_join(hits, seeds, ["gram"])
        .groupBy(*DOC_KEY, "item", "length", F.floor(item_start / length))
        .agg(
            (F.min(item_start) - padding).alias("start"),
            (F.max(item_start) + length + padding).alias("end"),
        )
        .groupBy(*DOC_KEY)
        .agg(F.collect_list(F.struct("item", "start", "end")).alias("passages"))
    )


def _extract_passages(
    texts: pa.Array, items: pa.Array, starts: pa.Array, ends: pa.Array
) -> Columns:
    words = _hash_words(texts)
    item_hashes = Ragged.of(items)
    row_indices = item_hashes.owners()
    clipped_starts, clipped_ends = (
        np.clip(Ragged.of(bound).values, 0, words.sizes()[row_indices])
        for bound in (starts, ends)
    )
    passages = words.cut(
        words.offsets[row_indices] + clipped_starts,
        words.offsets[row_indices] + clipped_ends,
    )
    return {
        SOURCE_ROWS: row_indices,
        "item": item_hashes.values,
        "first": clipped_starts,
        "passage": passages.as_lists(),
    }


def _align_passages(passages: pa.Array, items: pa.Array, firsts: pa.Array) -> Columns:
    scores, starts, ends = align(Ragged.of(items), Ragged.of(passages))
    return {
        "score": scores,
        "start_word": firsts.to_numpy() + starts,
        "end_word": firsts.to_numpy() + ends,
    }


def _find_contaminated_docs(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig
) -> DataFrame:
    """Return a materialized table of contaminated documents with their count of `items` and `closest` match."""
    items = snapshot(
        _tokenize_benchmark(benchmark, config.seed_words).withColumn(
            "length", F.size("words")
        )
    )
    seeds = items.rows.select(
        "item", "length", F.posexplode("grams").alias("offset", "gram")
    )
    hits = snapshot(_find_seed_hits(docs, seeds, config.seed_words))
    bounds = hits.superseded_by(_passage_bounds(hits.rows, seeds))

    extracted_passages = map_slices(
        with_texts(bounds.rows, docs),
        _extract_passages,
        ["text", "passages.item", "passages.start", "passages.end"],
        "item bigint, first int, passage array<bigint>",
        carry=DOC_KEY,
    )
    # Materialize so that no task runs two Python workers at once if the items are small enough to broadcast.
    passages = bounds.superseded_by(extracted_passages)
    alignments = map_slices(
        skew_join(passages.rows, items.rows, ["item"]),
        _align_passages,
        ["passage", "words", "first"],
        "score int, start_word int, end_word int",
        carry=(*DOC_KEY, "item", "item_id", "length"),
        size=1 << 19,
    )
    length = F.col("length")
    required_words = F.least(
        F.greatest(config.min_similarity * length, F.lit(config.min_words)),
        F.lit(config.enough_words),
    )
    similarity = (F.col("score") / (MATCH * length)).alias("similarity")
    best_alignment = F.max(
        F.struct(
            similarity,
            -F.col("start_word"),
            -F.col("end_word"),
            "start_word",
            "end_word",
        )
    )
    closest_match = F.min(
        F.struct(
            -F.col("similarity"), "item_id", "start_word", "end_word", "similarity"
        )
    )
    contaminated_docs = passages.superseded_by(
        alignments.where(F.col("score") >= MATCH * F.least(required_words, length))
        .groupBy(*DOC_KEY, "item", "item_id")
        .agg(best_alignment.alias("best"))
        .select(
            *DOC_KEY, "item_id", "best.similarity", "best.start_word", "best.end_word"
        )
        .groupBy(*DOC_KEY)
        .agg(F.count("*").alias("items"), closest_match.alias("closest"))
    )
    items.discard()
    return contaminated_docs.rows


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Add `contaminated`, `n_items` and the closest match in `benchmark` (`item_id`, `text`).

    The match is reported as `item_id`, `similarity` (1 for an exact copy, 0 for a clean row) and the
    word range `[start_word, end_word)`. Words are case-insensitive alphanumeric sequences or single
    Han characters. Ties are broken by lowest item ID, then by earliest position.

    Null and empty texts are treated as clean. Items are deduplicated by text, and items shorter than
    a seed never match. All rows are preserved, including duplicates, and result columns overwrite
    input columns with the same name.
    """
    return unpack_rows(
        with_findings(
            with_doc_key(docs), _find_contaminated_docs(docs, benchmark, config)
        ),
        contaminated=F.col("items").isNotNull(),
        n_items=F.coalesce("items", F.lit(0)),
        item_id=F.col("closest.item_id"),
        similarity=F.coalesce("closest.similarity", F.lit(0.0)),
        start_word=F.col("closest.start_word"),
        end_word=F.col("closest.end_word"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Drop the rows that `flag_contaminated` would flag and return the rest unchanged."""
    return unpack_rows(
        with_findings(
            with_doc_key(docs), _find_contaminated_docs(docs, benchmark, config)
        ).where(F.col("items").isNull())
    )
