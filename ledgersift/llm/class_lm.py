"""Score text with a class-based bigram language model (Brown et al., 1992).

The probability of a word is P(class | previous word's class) * P(word | class). Text is tokenized by
lowercasing A-Z and splitting on ASCII whitespace, and one end-of-text token is appended to each
document.

Counts for the full vocabulary stay in a distributed table. Frequent words are looked up in a
size-limited broadcast variable and the rest through a join, so the join has no hot keys.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersift.llm.documents import valid_text
from ledgersift.llm.kernels import Columns, map_slices, partial_counts, count_by_key
from ledgersift.llm.ragged import Ragged
from ledgersift.llm.texts import bytes_at, hash_spans, mix64, split_words
from ledgersift.llm.word_classes import BOUNDARY, exchange
from ledgersift.sources.scratch import materialize, snapshot

# Words too rare to cluster individually are bucketed by suffix, and each bucket is assigned one class.
_NUM_WORD_BUCKETS = 1 << 10
_SUFFIX_BYTES = 3
_TRANSITION_PRIOR = 0.5


@dataclass(frozen=True)
class ClusteringConfig:
    """Model size and word clustering settings.

    The exchange algorithm runs for `rounds` iterations, assigning the `clustered_words` most frequent
    words and the suffix buckets of all other words to `classes` classes. At most `broadcast_words`
    words are broadcast with their counts (16 bytes each); the clustered words are a subset of these.
    """

    classes: int = 64
    clustered_words: int = 10_000
    rounds: int = 8
    broadcast_words: int = 1 << 20


@dataclass(frozen=True)
class ClassModel:
    """A fitted model, valid only while the scratch space that stores `vocabulary` exists.

    `classes` is indexed by unit ID: the text boundary, then the suffix buckets, then the clustered words.
    `log_steps[a, b]` is log10(P(class b | class a) * P(unseen word | class b)). A word seen `c` times
    is `c + 1` times as likely as an unseen word.
    """

    vocabulary: DataFrame
    frequent: Broadcast
    clustered: pd.Index
    classes: np.ndarray
    log_steps: np.ndarray
    texts: int
    tokens: int
    distinct_tokens: int


def _hash_words(column: pa.Array) -> Ragged:
    """Hash each word, storing its suffix bucket ID in the low bits."""
    texts = Ragged.of(pc.ascii_lower(column))
    spans = split_words(texts)
    suffix_lengths = np.minimum(spans.ends - spans.starts, _SUFFIX_BYTES)
    bucket_ids = mix64(
        bytes_at(texts.values, spans.ends - suffix_lengths, suffix_lengths)
    ) & (_NUM_WORD_BUCKETS - 1)
    hashes = hash_spans(texts.values, spans)
    return hashes.holding(hashes.values & -_NUM_WORD_BUCKETS | bucket_ids)


def _to_unit_ids(word_hashes: np.ndarray, clustered_words: pd.Index) -> np.ndarray:
    ranks = clustered_words.get_indexer(word_hashes)
    return 1 + np.where(
        ranks < 0, word_hashes & (_NUM_WORD_BUCKETS - 1), _NUM_WORD_BUCKETS + ranks
    )


def _build_bigrams(tokens: Ragged) -> tuple[np.ndarray, Ragged]:
    """Return the previous and current token of each bigram, padding both ends of each text with `BOUNDARY`."""
    previous = np.insert(tokens.values, tokens.offsets[:-1], BOUNDARY)
    current = np.insert(tokens.values, tokens.offsets[1:], BOUNDARY)
    return previous, Ragged(current, tokens.offsets + np.arange(len(tokens) + 1))


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("key").agg(F.sum("count").alias("count"))


def _top_word_counts(vocabulary: DataFrame, limit: int) -> pd.Series:
    """Return up to `limit` top word counts, descending. A histogram finds the cutoff without a global sort."""
    count_bin = F.floor(8 * F.log2("count"))
    histogram = sorted(vocabulary.groupBy(count_bin).count().collect(), reverse=True)
    cumulative_words = np.cumsum([count for _, count in histogram])
    cutoff_bin = max(
        (row[0] for row, total in zip(histogram, cumulative_words) if total > limit),
        default=-1,
    )
    table = (
        vocabulary.where(count_bin > cutoff_bin)
        .toArrow()
        .sort_by([("count", "descending"), ("key", "ascending")])
    )
    return pd.Series(table["count"].to_numpy(), table["key"].to_numpy())


def _smoothed_log_probs(
    vocabulary: DataFrame,
    clustered_words: pd.Index,
    classes: np.ndarray,
    transitions: np.ndarray,
) -> np.ndarray:
    """Compute `log_steps` with a prior on transitions and add-one smoothing per class, including unseen words."""
    bucket_counts = (
        vocabulary.groupBy(F.col("key").bitwiseAND(_NUM_WORD_BUCKETS - 1).alias("pool"))
        .count()
        .toArrow()
    )
    bucket_sizes = np.bincount(
        bucket_counts["pool"].to_numpy(),
        bucket_counts["count"].to_numpy(),
        _NUM_WORD_BUCKETS,
    )
    bucket_sizes = bucket_sizes - np.bincount(
        clustered_words.to_numpy() & (_NUM_WORD_BUCKETS - 1),
        minlength=_NUM_WORD_BUCKETS,
    )
    class_sizes = np.bincount(
        classes[1:],
        np.append(bucket_sizes, np.ones(len(clustered_words))),
        len(transitions),
    )
    emission_totals = transitions.sum(axis=0) + class_sizes + 1
    emission_totals[BOUNDARY] = 1
    smoothed = transitions + _TRANSITION_PRIOR
    return np.log10(smoothed / smoothed.sum(axis=1, keepdims=True) / emission_totals)


def fit(docs: DataFrame, config: ClusteringConfig = ClusteringConfig()) -> ClassModel:
    """Fit a model by counting all words and bigrams and clustering the words into classes.

    Null text is treated as empty, and duplicate rows are counted each time. With empty input, the
    model assigns the same probability to every class.
    """
    word_counts = partial_counts(
        docs, lambda texts: count_by_key(_hash_words(texts).values), [valid_text()]
    )
    vocabulary = snapshot(_sum_counts(word_counts), size=F.count("*"))
    top_counts = _top_word_counts(vocabulary.rows, config.broadcast_words)
    clustered_words = top_counts.index[: config.clustered_words].copy(deep=True)
    num_units = 1 + _NUM_WORD_BUCKETS + len(clustered_words)

    def count_unit_bigrams(texts: pa.Array) -> Columns:
        words = _hash_words(texts)
        previous, current = _build_bigrams(
            words.holding(_to_unit_ids(words.values, clustered_words))
        )
        return count_by_key(previous * num_units + current.values)

    bigrams = _sum_counts(
        partial_counts(docs, count_unit_bigrams, [valid_text()])
    ).select(
        F.expr(f"int(key div {num_units})").alias("first"),
        (F.col("key") % num_units).cast("int").alias("second"),
        "count",
    )
    classes, transitions = exchange(bigrams, num_units, config.classes, config.rounds)
    num_texts = int(transitions[BOUNDARY].sum())
    return ClassModel(
        vocabulary=vocabulary.rows,
        frequent=docs.sparkSession.sparkContext.broadcast(top_counts),
        clustered=clustered_words,
        classes=classes,
        log_steps=_smoothed_log_probs(
            vocabulary.rows, clustered_words, classes, transitions
        ),
        texts=num_texts,
        tokens=int(transitions.sum()),
        distinct_tokens=vocabulary.metrics["size"] + (num_texts > 0),
    )


def get_word_classes(words: Sequence[str], model: ClassModel) -> list[int]:
    """Return the class ID of each word, for inspecting a model."""
    return model.classes[
        _to_unit_ids(_hash_words(pa.array(words)).values, model.clustered)
    ].tolist()


def score(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Compute the log probability of each document's full `text` under the model.

    Returns `doc_id`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`, `base_score`
    (log10 probability under an add-one unigram baseline), `score` (log10 probability under the model)
    and per-token `perplexity`. Null or empty text is scored as a single end-of-text token. The output
    has one row per input row, including duplicates. Only `doc_id` and `text` are read.
    """
    top_counts = model.frequent
    clustered_words = model.clustered
    classes = model.classes
    log_probs = model.log_steps

    def score_batch(texts: pa.Array) -> Columns:
        words = _hash_words(texts)
        previous, current = _build_bigrams(
            words.holding(classes[_to_unit_ids(words.values, clustered_words)])
        )
        ranks = top_counts.value.index.get_indexer(words.values)
        matched_ranks = words.holding(ranks).where(ranks >= 0)
        return {
            "n_tokens": current.sizes(),
            "steps": current.sums(log_probs[previous, current.values]),
            "known": matched_ranks.sizes(),
            "weight": matched_ranks.sums(
                np.log10(top_counts.value.to_numpy()[matched_ranks.values] + 1)
            ),
            "others": words.where(ranks < 0).as_lists(),
        }

    schema = "n_tokens bigint, steps double, known bigint, weight double, others array<bigint>"
    scored = map_slices(docs, score_batch, [valid_text()], schema, carry=["doc_id"])
    # Materialize the generated row IDs so they stay stable if a downstream task is retried.
    scored = materialize(scored.withColumn("row", F.monotonically_increasing_id()))
    rare_word_stats = (
        scored.select("row", F.explode("others").alias("key"))
        .join(model.vocabulary, "key")
        .groupBy("row")
        .agg(
            F.count("*").alias("rare_known"),
            F.sum(F.log10(F.col("count") + 1)).alias("rare_weight"),
        )
    )

    log_count_sum = F.col("weight") + F.coalesce("rare_weight", F.lit(0))
    num_tokens = F.col("n_tokens")
    base_score = (
        log_count_sum
        + F.log10(F.lit(model.texts + 1))
        - num_tokens * F.log10(F.lit(model.tokens + model.distinct_tokens + 1))
    )
    return scored.join(rare_word_stats, "row", "left").select(
        "doc_id",
        "n_tokens",
        (
            F.col("known") + F.coalesce("rare_known", F.lit(0)) + int(model.texts > 0)
        ).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        base_score.alias("base_score"),
        (log_count_sum + F.col("steps")).alias("score"),
        F.pow(F.lit(10), -(log_count_sum + F.col("steps")) / num_tokens).alias(
            "perplexity"
        ),
    )
