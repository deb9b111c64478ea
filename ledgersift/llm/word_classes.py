"""Exchange clustering: reassign words to classes to increase the likelihood of a class bigram model.

Following Uszkoreit and Brants (2008), only a subset of the words may move in each round, after which
exact class counts are recomputed. Executors count each word's neighbours by class and find the words
whose reassignment would improve the likelihood. Only those are collected, with one row of class counts
each, and reassigned sequentially, so the result does not depend on how the bigrams are partitioned.

Word and class ids start at 1. Word 0 marks the boundary between texts and is the only member of class 0.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersift.llm.kernels import (
    Columns,
    map_chunks,
    map_slices,
    partial_counts,
    count_by_key,
)
from ledgersift.llm.ragged import Ragged, sizes_to_offsets, row_sizes
from ledgersift.sources.scratch import snapshot

BOUNDARY = 0

# Adjacency lists are read in every round, so they are packed as bytes that Spark does not need to decode.
_NEIGHBOUR_DTYPE = np.dtype([("other", "<i4"), ("count", "<i8")])


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def _x_log_x_delta(counts: np.ndarray, increments: np.ndarray | float) -> np.ndarray:
    return _x_log_x(counts + increments) - _x_log_x(counts)


def class_log_likelihood(transitions: np.ndarray) -> float:
    """Return the class-dependent part of the corpus log-likelihood."""
    return _x_log_x(transitions).sum() - 2 * _x_log_x(transitions.sum(axis=1)).sum()


def exchange_gains(
    transitions: np.ndarray,
    current_class: int,
    before: np.ndarray,
    after: np.ndarray,
    self_loops: int,
) -> np.ndarray:
    """Return the `class_log_likelihood` gain from adding a word to each class after removing it from `current_class`.

    `before` and `after` count its predecessors and successors by class, excluding the word itself.
    `self_loops` counts how often the word follows itself.
    """
    remaining = transitions.astype(np.float64)
    class_counts = transitions.sum(axis=1)
    word_count = after.sum() + self_loops
    class_counts[current_class] -= word_count
    remaining[current_class] -= after
    remaining[:, current_class] -= before
    remaining[current_class, current_class] -= self_loops
    gains = _x_log_x_delta(
        remaining.diagonal(), before + after + self_loops
    ) - 2 * _x_log_x_delta(class_counts, word_count)
    for counts, increments in ((remaining, after), (remaining.T, before)):
        nonzero = np.flatnonzero(increments)
        deltas = _x_log_x_delta(counts[:, nonzero], increments[nonzero])
        deltas[nonzero, np.arange(len(nonzero))] = 0
        gains += deltas.sum(axis=1)
    return gains


def _pack_neighbours(
    word_ids: np.ndarray, neighbour_ids: np.ndarray, counts: np.ndarray, n_words: int
) -> pa.Array:
    """Serialise the adjacency list of each word id below `n_words` to bytes."""
    order = np.argsort(word_ids)
    neighbours = np.rec.fromarrays(
        [neighbour_ids[order], counts[order]], _NEIGHBOUR_DTYPE
    )
    return Ragged(
        neighbours, sizes_to_offsets(np.bincount(word_ids, minlength=n_words))
    ).as_bytes()


def _unpack_neighbours(chunks: pa.Array) -> Ragged:
    """Deserialise each list of chunks from `_pack_neighbours` into one adjacency list."""
    data = Ragged.of(chunks.flatten()).joined(sizes_to_offsets(row_sizes(chunks)))
    return Ragged(
        data.values.view(_NEIGHBOUR_DTYPE), data.offsets // _NEIGHBOUR_DTYPE.itemsize
    )


def _build_adjacency_lists(bigrams: DataFrame) -> DataFrame:
    """Collect the neighbours `before` and `after` each `word` with their counts, bounded by the vocabulary size.

    Each task packs its own bigrams by word, so it shuffles one row per word rather than one per bigram.
    """

    def kernel(table: pa.Table) -> Columns:
        first, second, counts = (
            table[name].to_numpy() for name in ("first", "second", "count")
        )
        is_present = np.bincount(np.append(first, second)) > 0
        return {
            "word": np.flatnonzero(is_present),
            "before": _pack_neighbours(second, first, counts, len(is_present)).filter(
                is_present
            ),
            "after": _pack_neighbours(first, second, counts, len(is_present)).filter(
                is_present
            ),
        }

    by_word = (
        map_chunks(bigrams, kernel, "word int, before binary, after binary")
        .repartition("word")
        .groupBy("word")
    )
    return by_word.agg(
        F.collect_list("before").alias("before"), F.collect_list("after").alias("after")
    )


def _count_transitions(
    neighbours: DataFrame, classes: np.ndarray, width: int
) -> np.ndarray:
    """Return the matrix of class-to-class transition counts."""

    def kernel(chunks: pa.Array, words: pa.Array) -> Columns:
        after = _unpack_neighbours(chunks)
        flat_indices = (
            classes[words.to_numpy()][after.owners()] * width
            + classes[after.values["other"]]
        )
        return count_by_key(flat_indices, after.values["count"])

    partials = partial_counts(neighbours, kernel, ["after", "word"]).toArrow()
    return np.bincount(
        partials["key"].to_numpy(), partials["count"].to_numpy(), width * width
    ).reshape(width, width)


def _reassign_classes(
    active_words: DataFrame, classes: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return the class assignments after moving each of `active_words` to its highest-gain class."""
    width = len(transitions)

    def find_best_class(counts: np.ndarray, word: int, context: np.ndarray) -> int:
        return (
            1
            + exchange_gains(
                counts, classes[word], context[:width], context[width:-1], context[-1]
            )[1:].argmax()
        )

    def kernel(preceding: pa.Array, following: pa.Array, words: pa.Array) -> Columns:
        candidate_contexts = {}
        for word, *adjacency_lists in zip(
            words.to_pylist(),
            _unpack_neighbours(preceding),
            _unpack_neighbours(following),
        ):
            before, after = (
                np.bincount(
                    classes[edges["other"]],
                    edges["count"] * (edges["other"] != word),
                    width,
                )
                for edges in adjacency_lists
            )
            context = np.concatenate(
                [before, after, [adjacency_lists[1]["count"].sum() - after.sum()]]
            )
            if find_best_class(transitions, word, context) != classes[word]:
                candidate_contexts[word] = context
        return {
            "word": list(candidate_contexts),
            "context": list(candidate_contexts.values()),
        }

    inputs = ["before", "after", "word"]
    candidates = (
        map_slices(active_words, kernel, inputs, "word int, context array<double>")
        .toArrow()
        .sort_by("word")
    )
    # Update the counts after each move. Simultaneous moves would put dissimilar words in the same small class.
    new_classes = classes.copy()
    counts = transitions.copy()
    for word, context in zip(
        candidates["word"].to_numpy(), Ragged.of(candidates["context"].combine_chunks())
    ):
        new_classes[word] = find_best_class(counts, word, context)
        for class_id, sign in ((classes[word], -1), (new_classes[word], 1)):
            counts[:, class_id] += sign * context[:width]
            counts[class_id] += sign * context[width:-1]
            counts[class_id, class_id] += sign * context[-1]
    return new_classes


def exchange(
    bigrams: DataFrame, n_words: int, n_classes: int, n_rounds: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the class of each word id below `n_words` and the class transition counts, given `(first, second, count)` rows.

    Classes are initially assigned round-robin. If a round's simultaneous moves lower the likelihood,
    it is rolled back and later rounds move fewer words at once.
    """
    neighbours = snapshot(_build_adjacency_lists(bigrams))
    classes = np.append(BOUNDARY, 1 + np.arange(n_words - 1) % n_classes)
    transitions = _count_transitions(neighbours.rows, classes, n_classes + 1)
    n_buckets = 2
    for round_index in range(n_rounds):
        bucket = F.pmod(
            F.xxhash64("word", F.lit(round_index // n_buckets)), F.lit(n_buckets)
        )
        active_words = neighbours.rows.where(
            (bucket == round_index % n_buckets) & (F.col("word") != BOUNDARY)
        )
        new_classes = _reassign_classes(active_words, classes, transitions)
        if np.array_equal(new_classes, classes):
            continue
        new_transitions = _count_transitions(
            neighbours.rows, new_classes, n_classes + 1
        )
        if class_log_likelihood(new_transitions) >= class_log_likelihood(transitions):
            classes = new_classes
            transitions = new_transitions
        else:
            n_buckets *= 2
    neighbours.discard()
    return classes, transitions
