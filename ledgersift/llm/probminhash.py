"""Weighted word shingles, ProbMinHash signatures (Ertl, 2020) and exact similarity.

Each text is represented as a sorted list of hashed shingles, including duplicates. Similarity is
measured by the probability Jaccard index (Moulton and Jiang, 2018), which reduces to the ordinary
Jaccard index when no shingle repeats.
"""

import numpy as np
import pyarrow as pa

from ledgersift.llm.ragged import Ragged, sizes_to_offsets
from ledgersift.llm.texts import (
    GOLDEN_GAMMA,
    hash_rows,
    hash_spans,
    hash_windows,
    to_lowercase,
    mix64,
    split_words,
    pad_han_chars,
)

_MAX_ARRIVALS_AT_ONCE = 32


def build_shingles(column: pa.Array, shingle_words: int) -> Ragged:
    """Build sorted, hashed shingles of `shingle_words` lowercased words. A shorter text with any words yields one."""
    texts = to_lowercase(pad_han_chars(column))
    words = hash_spans(texts.values, split_words(texts))
    windows = hash_windows(words, shingle_words)
    is_short = (words.sizes() > 0) & (words.sizes() < shingle_words)
    short_rows = np.flatnonzero(is_short)
    values = np.insert(
        windows.values, windows.offsets[short_rows], hash_rows(words.take(short_rows))
    )
    shingles = Ragged(values, sizes_to_offsets(windows.sizes() + is_short))
    for row in shingles:
        row.sort()
    return shingles


def count_shingles(shingles: Ragged) -> tuple[Ragged, Ragged]:
    """Return the distinct shingles of each text and their counts."""
    is_boundary = np.ones(len(shingles.values) + 1, bool)
    is_boundary[1:-1] = shingles.values[1:] != shingles.values[:-1]
    is_boundary[shingles.offsets] = True
    distinct = shingles.where(is_boundary[:-1])
    return distinct, distinct.holding(np.diff(np.flatnonzero(is_boundary)))


def compute_signatures(shingles: Ragged, num_slots: int) -> np.ndarray:
    """Compute a signature of `num_slots` shingles per text. Slot collision probability equals text similarity.

    Each shingle is a Poisson process with its weight as the rate, seeded by its hash. Arrivals are
    assigned to random slots, and each slot keeps the earliest. A shingle stops once its arrival time
    exceeds every slot's minimum, so most shingles of a long text draw a single arrival.
    """
    distinct, counts = count_shingles(shingles)
    elements, weights, row_ids = distinct.values, counts.values, distinct.owners()
    last_times = np.zeros(len(elements))
    min_times = np.full(len(shingles) * num_slots, np.inf)
    signatures = np.zeros(len(min_times), np.int64)
    num_drawn = 0
    while len(elements):
        batch_size = min(max(num_drawn // 2, 1), _MAX_ARRIVALS_AT_ONCE)
        bits = mix64(
            elements
            + np.arange(num_drawn + 1, num_drawn + batch_size + 1)[:, None]
            * GOLDEN_GAMMA
        )
        uniform = ((bits >> 24) + (1 << 39) + 0.5) / (1 << 40)
        times = last_times - np.cumsum(np.log(uniform), axis=0) / weights
        slot_indices = row_ids * num_slots + ((bits & 0xFFFFFF) * num_slots >> 24)
        np.minimum.at(min_times, slot_indices.ravel(), times.ravel())
        min_indices = np.flatnonzero(times == min_times[slot_indices])
        signatures[slot_indices.ravel()[min_indices]] = elements[
            min_indices % len(elements)
        ]

        active = np.flatnonzero(
            times[-1] < min_times.reshape(-1, num_slots).max(axis=1)[row_ids]
        )
        elements, weights, row_ids, last_times = (
            values[active] for values in (elements, weights, row_ids, times[-1])
        )
        num_drawn += batch_size
    return signatures.reshape(-1, num_slots)


def similarity(
    left: np.ndarray,
    left_weights: np.ndarray,
    right: np.ndarray,
    right_weights: np.ndarray,
) -> float:
    """Compute the exact probability Jaccard index of two non-empty texts from their `count_shingles` output.

    The index is the sum, over the shared shingles `i`, of `1 / sum(max(x[j] / x[i], y[j] / y[i]))`.
    Sorting them by `x / y` turns the inner sums into cumulative sums.
    """
    positions = np.minimum(np.searchsorted(right, left), len(right) - 1)
    is_shared = right[positions] == left
    x = left_weights[is_shared]
    y = right_weights[positions[is_shared]]
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    x_suffix_sum = left_weights.sum() - x.cumsum() + x
    y_prefix_sum = right_weights.sum() - y.sum() + y.cumsum() - y
    return float((1 / (x_suffix_sum / x + y_prefix_sum / y)).sum())


def similarity_bound(left_overlap: np.ndarray, right_overlap: np.ndarray) -> np.ndarray:
    """Return an upper bound on similarity, given the fraction of each text's weight on shared shingles."""
    product = left_overlap * right_overlap
    return product / np.maximum(
        left_overlap + right_overlap - product, np.finfo(float).tiny
    )
