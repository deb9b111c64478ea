"""A fixed-size Bloom filter over 64-bit hashes, used to prefilter a large table before a join.

The filter has at most `NUM_SLOTS` words regardless of key count, so it can always be broadcast.
Overfilling it only raises the false positive rate; the join itself is still exact.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_SLOTS = 1 << 20
# Key count at which the false positive rate reaches about 50%.
CAPACITY = 32 * NUM_SLOTS

# Each key sets three bits in one word, selected by the 6-bit fields of the key at these offsets.
_SHIFTS = (32, 40, 48)


def _slot(key: Column) -> Column:
    return key.bitwiseAND(NUM_SLOTS - 1)


def _bit_mask(key: Column) -> Column:
    first, second, third = (
        F.call_function(
            "shiftleft",
            F.lit(1).cast("long"),
            F.shiftright(key, shift).bitwiseAND(63).cast("int"),
        )
        for shift in _SHIFTS
    )
    return first.bitwiseOR(second).bitwiseOR(third)


def build(df: DataFrame, key: Column) -> DataFrame:
    """Build the Bloom filter as a DataFrame with one row per non-zero word."""
    return df.groupBy(_slot(key).alias("_slot")).agg(
        F.bit_or(_bit_mask(key)).alias("_word")
    )


def _is_set(key: Column) -> Column:
    return (_slot(key) == F.col("_slot")) & (
        F.col("_word").bitwiseAND(_bit_mask(key)) == _bit_mask(key)
    )


def filter_possible_matches(
    df: DataFrame, key: Column, bloom_df: DataFrame
) -> DataFrame:
    """Return rows whose key matches the filter, including false positives, without a shuffle."""
    return df.join(F.broadcast(bloom_df), _is_set(key), "left_semi")


def filter_definite_misses(
    df: DataFrame, key: Column, bloom_df: DataFrame
) -> DataFrame:
    """Return the rows that `filter_possible_matches` excludes."""
    return df.join(F.broadcast(bloom_df), _is_set(key), "left_anti")


def bloom_filter_join(small_df: DataFrame, large_df: DataFrame, key: str) -> DataFrame:
    """Inner join on a hash column, dropping most unmatched rows of `large_df` before the shuffle."""
    return small_df.join(
        filter_possible_matches(large_df, F.col(key), build(small_df, F.col(key))), key
    )


def collect_filter(bloom_df: DataFrame) -> np.ndarray:
    """Collect the filter into an 8 MiB NumPy array for use in a kernel."""
    table = bloom_df.toArrow()
    bitmap = np.zeros(NUM_SLOTS, np.int64)
    bitmap[table["_slot"].to_numpy()] = table["_word"].to_numpy()
    return bitmap


def might_contain(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    words = bitmap[keys & (NUM_SLOTS - 1)]
    first, second, third = (words >> ((keys >> shift) & 63) for shift in _SHIFTS)
    return (first & second & third & 1).astype(bool)
