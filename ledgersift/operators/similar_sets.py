"""Candidate generation for Jaccard similarity joins, using prefix filtering (Xiao et al., 2008) and bucket splitting.

With items sorted by ascending frequency, two similar sets must share an item within a short prefix,
so both land in that item's bucket. The same holds for their next shared item. An oversized bucket
is therefore split recursively on the next item, as long as that reduces the number of pairs.
Buckets are never truncated, so there are no false negatives.
"""

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersift.functions.sets import may_be_similar
from ledgersift.operators.skew import running_sum, skew_join, with_running
from ledgersift.sources.scratch import Snapshot, materialize, union_snapshots, snapshot

# Try a split when a bucket's pair count exceeds this multiple of the rows the split would write.
_PAIRS_PER_ROW = 16
# Accept a split only if less than this fraction of the pairs remains, which bounds the number of iterations.
_MAX_REMAINING_FRACTION = 2 / 3


def _pairs_in_bucket() -> Column:
    return (
        F.count_if("is_smaller").cast("double") * F.count_if(~F.col("is_smaller"))
    ).alias("pairs")


def _rank_items_by_rarity(members: DataFrame) -> DataFrame:
    """Rank each set's items by ascending global frequency, returning `(id, position, item)`."""
    item_frequencies = members.groupBy("item").agg(F.count("*").alias("holders"))
    with_frequency = skew_join(members.select("id", "item"), item_frequencies, ["item"])
    ranked_items = with_running(
        with_frequency, ["id"], ["holders", "item"], position=running_sum(F.lit(1))
    )
    return materialize(ranked_items.drop("holders"))


def _extend_prefixes(entries: DataFrame, ranked_items: DataFrame) -> DataFrame:
    """Assign each set to a child bucket for every possible next shared item, skipping at most `may_skip` items."""
    skipped = F.col("skipped")
    advanced = entries.withColumn(
        "skipped", F.explode(F.sequence(F.lit(0), "may_skip"))
    ).withColumns(
        {
            "position": F.col("position") + skipped + 1,
            "may_skip": F.col("may_skip") - skipped,
        }
    )
    return skew_join(advanced, ranked_items, ["id", "position"]).select(
        *entries.drop("bucket", "parent").columns,
        F.col("bucket").alias("parent"),
        F.xxhash64("bucket", "item").alias("bucket"),
    )


def _find_oversized_buckets(entries: DataFrame, depth: int) -> Snapshot:
    """Find the buckets worth splitting. Their minimum required overlap must exceed the `depth` items matched so far."""
    bucket_stats = entries.groupBy(F.col("bucket").alias("parent")).agg(
        _pairs_in_bucket(),
        F.sum(F.col("may_skip") + 1).alias("rows"),
        F.min(F.when(F.col("is_smaller"), F.col("must_share"))).alias("must_share"),
    )
    oversized = bucket_stats.where(
        (F.col("pairs") > _PAIRS_PER_ROW * F.col("rows"))
        & (F.col("must_share") > depth)
    )
    return snapshot(
        oversized.select("parent", F.col("pairs").alias("unsplit")), size=F.count("*")
    )


def _refine_buckets(entries: DataFrame, ranked_items: DataFrame) -> DataFrame:
    """Split oversized buckets and return the final entries, with each set's maximum overlap there as `can_share`."""
    level = snapshot(_extend_prefixes(entries, ranked_items))
    finalized = []
    for depth in itertools.count(1):
        bounded = level.rows.withColumn(
            "can_share", F.col("outline.size") - F.col("position") + depth
        )
        oversized = _find_oversized_buckets(level.rows, depth)
        if not oversized.metrics["size"]:
            return bounded.union(union_snapshots(finalized)) if finalized else bounded
        oversized_entries = skew_join(
            level.rows,
            oversized.rows.toDF("bucket", "unsplit"),
            ["bucket"],
            "left_semi",
        )
        children = snapshot(_extend_prefixes(oversized_entries, ranked_items))
        pair_counts = (
            children.rows.groupBy("parent", "bucket")
            .agg(_pairs_in_bucket())
            .groupBy("parent")
            .sum("pairs")
        )
        reduced = pair_counts.join(oversized.rows, "parent").where(
            F.col("sum(pairs)") < _MAX_REMAINING_FRACTION * F.col("unsplit")
        )
        split = oversized.superseded_by(reduced.select("parent"))
        unsplit = skew_join(
            bounded, split.rows.toDF("bucket"), ["bucket"], "left_anti"
        ).select(*bounded.columns)
        finalized.append(level.superseded_by(unsplit))
        level = children.superseded_by(
            children.rows.join(split.rows, "parent", "left_semi").select(
                *children.rows.columns
            )
        )
        split.discard()


def generate_bucket_pairs(
    members: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    """Return a `(small, large)` pair of outlines, each with its `id`, for every bucket in which two sets are compared.

    Within a bucket, sets are grouped by size and maximum possible overlap, and only groups that
    can reach the threshold together are paired.
    """
    is_smaller = F.col("is_smaller")
    size = F.col("outline.size").cast("long")
    min_overlap = F.ceil(
        size * F.when(is_smaller, 2 * threshold / (1 + threshold)).otherwise(threshold)
        - 1e-9
    )
    root_entries = sets.withColumn(
        "is_smaller", F.explode(F.lit([True, False]))
    ).select(
        "id",
        "outline",
        "is_smaller",
        min_overlap.alias("must_share"),
        (size - min_overlap).alias("may_skip"),
        F.lit(0).alias("position"),
        F.xxhash64(F.col("side") == is_smaller).alias("bucket"),
    )
    entries = _refine_buckets(root_entries, _rank_items_by_rarity(members))
    outline_with_id = F.struct("outline.*", "id")
    large_keys = ["bucket", "large_size", "large_can_share"]
    small = entries.where(is_smaller).select(
        "bucket", "can_share", outline_with_id.alias("small")
    )
    large = (
        entries.where(~is_smaller)
        .select("bucket", size, "can_share", outline_with_id)
        .toDF(*large_keys, "large")
    )
    required_overlap = (F.col("small.size") + F.col("large_size")) * (
        threshold / (1 + threshold)
    ) - 1e-9
    can_match = (F.least("can_share", "large_can_share") >= required_overlap) & (
        F.col("small.size") <= F.col("large_size")
    )
    matched_groups = skew_join(
        small, large.select(*large_keys).distinct(), ["bucket"]
    ).where(can_match)
    return skew_join(matched_groups, large, large_keys)


def find_candidate_pairs(
    members: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    """Return distinct `(small, large)` candidates, a superset of the pairs whose similarity meets the threshold.

    `members` has one `(id, item)` row per item, and `sets` has one `(id, outline, side)` row per set.
    Sets whose `side` is true are paired with those where it is false. Sets with a null `side` are self-joined.
    """
    small, large = F.col("small"), F.col("large")
    bucket_pairs = generate_bucket_pairs(members, sets, threshold)
    return (
        bucket_pairs.where(may_be_similar(small, large, threshold) & (small < large))
        .select(small, large)
        .distinct()
    )
