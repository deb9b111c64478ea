"""Joins, running aggregates and medians that stay parallel under heavy key skew."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgersift.sources.scratch import materialize

# A key is considered hot at roughly 10,000 rows or more.
_SAMPLE_FRACTION = 0.002
_HOT_KEY_SAMPLE_THRESHOLD = 20


def skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames so that adaptive query execution can split a hot key across tasks.

    Spark splits a skewed join only if both sides come directly from a shuffle and no downstream
    operator reuses the join's partitioning, which rules out joining rows to their own aggregate.
    Adding the key hash to the join keys forces dedicated shuffles. Key types must match on both sides.
    """
    key_hash = F.xxhash64(*keys)
    left = left.withColumn("_key_hash", key_hash)
    right = right.withColumn("_key_hash", key_hash)
    return left.join(right, ["_key_hash", *keys], how).drop("_key_hash")


def shuffled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left `skew_join` that never broadcasts, for use in iterative algorithms.

    Broadcasts go through the driver, which would otherwise collect a state table on every iteration.
    The key hash appears only in the join condition here, so it adds no column to the rows.
    """
    right_keys = [f"_other_{key}" for key in keys]
    conditions = [
        F.xxhash64(*keys) == F.xxhash64(*right_keys),
        *(F.col(a) == F.col(b) for a, b in zip(keys, right_keys)),
    ]
    joined = left.join(
        right.withColumnsRenamed(dict(zip(keys, right_keys))).hint("merge"),
        conditions,
        how,
    )
    return joined.select(
        *keys, *(name for name in joined.columns if name not in (*keys, *right_keys))
    )


class RunningAggregate(NamedTuple):
    """An aggregate over `value` whose partial results for two row ranges can be combined."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column) -> RunningAggregate:
    return RunningAggregate(
        value, F.sum, lambda prior, current: F.coalesce(prior + current, prior, current)
    )


def running_min(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.min, F.least)


def running_max(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.max, F.greatest)


def _prior_block_totals(
    blocks: DataFrame, keys: Sequence[str], totals: dict[str, RunningAggregate]
) -> DataFrame:
    """Return the totals of a key's preceding blocks as `_carry`, for every block except its first."""
    prior_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry = F.struct(
        *(
            total.aggregate(name).over(prior_window).alias(name)
            for name, total in totals.items()
        )
    )
    return (
        blocks.groupBy(*keys, "_block")
        .agg(
            *(
                total.aggregate(total.value).alias(name)
                for name, total in totals.items()
            )
        )
        .select(
            *keys,
            "_block",
            F.when(F.count("*").over(prior_window) > 0, carry).alias("_carry"),
        )
        .where(F.col("_carry").isNotNull())
    )


def with_running(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    block: Column | None = None,
    **totals: RunningAggregate,
) -> DataFrame:
    """Add running aggregates per non-null key, over the current row and all preceding rows in `order`.

    A plain window would sort all rows of a key in one task. Here the window covers one block of a key,
    and a second window, over one summary row per block, supplies the totals of the preceding blocks.

    `block` must be non-decreasing in `order`, and must bound the number of rows per key and block value.
    If omitted, the rows are range-partitioned into blocks of similar size, which costs an extra shuffle.
    """
    if block is None:
        blocks = materialize(
            rows.repartitionByRange(*keys, *order).withColumn(
                "_block", F.spark_partition_id()
            )
        )
        # Only a range's first key can start in an earlier range, so this has at most one row per shuffle partition.
        prior_totals = F.broadcast(_prior_block_totals(blocks, keys, totals))
    else:
        blocks = materialize(rows.withColumn("_block", block))
        prior_totals = _prior_block_totals(blocks, keys, totals)

    running_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    columns = {
        name: total.combine(
            F.col("_carry")[name], total.aggregate(total.value).over(running_window)
        )
        for name, total in totals.items()
    }
    return (
        blocks.join(prior_totals, [*keys, "_block"], "left")
        .withColumns(columns)
        .drop("_block", "_carry")
    )


def with_plain_running(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **totals: RunningAggregate,
) -> DataFrame:
    """Compute `with_running` in a single shuffle, for keys that are known to fit in one task."""
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return rows.withColumns(
        {
            name: total.aggregate(total.value).over(running_window)
            for name, total in totals.items()
        }
    )


def split_hot_keys(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into those whose key easily fits in one task and those with a hot key (None if there are none).

    Hot keys are detected by sampling. Each row is in exactly one output, with all other rows of its key.
    """
    key_hash = F.xxhash64(*keys)
    counts = (
        rows.select(key_hash.alias("_frequent"))
        .sample(_SAMPLE_FRACTION, seed=0)
        .groupBy("_frequent")
        .count()
    )
    hot_keys = counts.where(F.col("count") >= _HOT_KEY_SAMPLE_THRESHOLD).drop("count")
    if hot_keys.isEmpty():
        return rows, None
    hot_keys = F.broadcast(materialize(hot_keys))
    is_hot_key = key_hash == F.col("_frequent")
    return rows.join(hot_keys, is_hot_key, "left_anti"), rows.join(
        hot_keys, is_hot_key, "left_semi"
    )


def lower_median(
    rows: DataFrame, key: str, value_col: str, band_width: int, min_rows: int = 1
) -> DataFrame:
    """Return the exact lower median of `value_col` as `(key, median)`. Values must be rounded to whole cents.

    A histogram locates the band that contains the median. Only that band's distinct values are sorted,
    and `band_width` bounds their number. Keys with fewer than `min_rows` rows are excluded.
    """
    banded = rows.select(
        key,
        value_col,
        F.floor(F.col(value_col).cast("double") / band_width).alias("band"),
    )
    key_window = Window.partitionBy(key)
    contains_median = F.col("position").between(1, F.col("count"))

    def count_rows_below(column: str) -> Column:
        return F.sum("count").over(key_window.orderBy(column)) - F.col("count")

    median_bands = (
        banded.groupBy(key, "band")
        .count()
        .withColumn("size", F.sum("count").over(key_window))
        .withColumn("position", F.ceil(F.col("size") / 2) - count_rows_below("band"))
        .where(contains_median & (F.col("size") >= min_rows))
        .select(key, "band", "position")
    )
    return (
        skew_join(banded, median_bands, [key, "band"])
        .groupBy(key, "position", value_col)
        .count()
        .withColumn("position", F.col("position") - count_rows_below(value_col))
        .where(contains_median)
        .select(key, F.col(value_col).alias("median"))
    )
