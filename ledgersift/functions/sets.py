"""Compact set sketches for finding candidate pairs with high Jaccard similarity."""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BITMAP_FIELDS = ("bits_0", "bits_1")


def jaccard(left: Column, right: Column) -> Column:
    """Compute the Jaccard similarity of two arrays, treated as sets."""
    return F.array_size(F.array_intersect(left, right)) / F.array_size(
        F.array_union(left, right)
    )


def _bit_mask(item: Column, word_index: int) -> Column:
    """Return an item's mask for one 64-bit bitmap word, or 0 if it hashes to another word."""
    position = F.pmod(F.hash(item), F.lit(64 * len(_BITMAP_FIELDS))) - 64 * word_index
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), position)
    return F.when(position.between(0, 63), bit).otherwise(0)


def sketch_agg(item: Column) -> Column:
    """Aggregate distinct items into a sketch: the set size and a bitmap of the item hashes."""
    bitmap = [
        F.bit_or(_bit_mask(item, i)).alias(name)
        for i, name in enumerate(_BITMAP_FIELDS)
    ]
    return F.struct(F.count(item).alias("size"), *bitmap)


def array_sketch(items: Column) -> Column:
    """Build a sketch from an array of distinct items."""

    def build_word(word_index: int) -> Column:
        return F.aggregate(
            items,
            F.lit(0).cast("long"),
            lambda acc, item: acc.bitwiseOR(_bit_mask(item, word_index)),
        )

    return F.struct(
        F.array_size(items).alias("size"),
        *(build_word(i).alias(name) for i, name in enumerate(_BITMAP_FIELDS))
    )


def may_be_similar(left: Column, right: Column, threshold: float) -> Column:
    """Check whether two sketched sets could meet the Jaccard threshold.

    There are no false negatives: each differing bit implies an item in the symmetric difference.
    """
    hamming_distance = sum(
        F.bit_count(left[name].bitwiseXOR(right[name])) for name in _BITMAP_FIELDS
    )
    min_symmetric_diff = F.greatest(
        hamming_distance, F.abs(left["size"] - right["size"])
    )
    return min_symmetric_diff <= (left["size"] + right["size"]) * (
        (1 - threshold) / (1 + threshold) + 1e-9
    )


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def minhash_band_keys(items: Column, bands: int, hashes_per_band: int) -> Column:
    """Compute one MinHash LSH key per band for a non-empty array.

    Two sets with Jaccard similarity s share a key with probability `1 - (1 - s ** hashes_per_band) ** bands`.
    """

    @F.arrow_udf("array<bigint>")
    def compute_band_keys(sets: pa.Array) -> pa.Array:
        unique_hashes, inverse = np.unique(
            sets.flatten().to_numpy().view(np.uint64), return_inverse=True
        )
        offsets = sets.offsets.to_numpy()
        starts = offsets[:-1] - offsets[0]
        keys = np.zeros((bands, len(sets)), np.uint64)
        for i, salt in enumerate(
            _splitmix64(np.arange(1, bands * hashes_per_band + 1, dtype=np.uint64))
        ):
            min_hashes = np.minimum.reduceat(
                _splitmix64(unique_hashes ^ salt)[inverse], starts
            )
            keys[i % bands] = _splitmix64(keys[i % bands] + min_hashes)
        key_offsets = np.arange(len(sets) + 1, dtype=np.int32) * bands
        return pa.ListArray.from_arrays(key_offsets, keys.T.ravel().view(np.int64))

    return compute_band_keys(F.transform(items, lambda item: F.xxhash64(item)))
