"""Cluster near-duplicate documents using ProbMinHash, LSH banding and exact verification.

1. Documents with identical shingles are collapsed into one *content* hash, so copies add no further cost.
2. Contents whose signatures match in a band share a bucket. Each bucket is assigned to its most
   connected member, the *pivot*, and all buckets of a pivot form a *candidate group*.
3. Each member is verified against its pivot, which resolves a group of near-duplicates in linear time.
4. A member that does not match the pivot may still match another member. An exact upper bound prunes
   those that cannot, and the rest are compared in *tiles* (block pairs) of bounded size, which emit
   only edges that merge two components. Buckets are never truncated, and pairs are never materialised.
5. The duplicate classes are the connected components of the resulting graph.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersift.functions import key_filter
from ledgersift.functions.key_filter import bloom_filter_join, filter_possible_matches
from ledgersift.llm.documents import (
    DOC_KEY,
    with_doc_key,
    split_by_findings,
    unpack_rows,
    with_texts,
)
from ledgersift.llm.kernels import Columns, map_slices
from ledgersift.llm.probminhash import (
    build_shingles,
    compute_signatures,
    similarity,
    similarity_bound,
    count_shingles,
)
from ledgersift.llm.ragged import Ragged
from ledgersift.llm.texts import hash_rows, mix64
from ledgersift.operators.graphs import connected_components
from ledgersift.operators.skew import skew_join
from ledgersift.sources.scratch import Snapshot, materialize, snapshot

# Floating-point tolerance, so pairs exactly at the threshold are not lost to rounding.
_ROUNDING = 1e-9


@dataclass(frozen=True)
class NearDedupConfig:
    """Near-duplicate settings. Texts match when their `shingle_words`-word shingles have similarity >= `threshold`.

    Banding misses a pair of similarity `s` with probability `(1 - s ** band_slots) ** bands`: by
    default 2 in 100,000 at 0.8, and 4 in 100 million at 0.85. A tile holds two blocks, each limited to
    about `block_texts` texts or `block_shingles` shingles; these two settings only affect performance.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 36
    band_slots: int = 6
    block_texts: int = 512
    block_shingles: int = 250_000


def _compute_signatures(docs: DataFrame, nearness: NearDedupConfig) -> DataFrame:
    """Compute each row's `content` hash (null if the text has no words) and LSH `buckets`."""

    def hash_batch(texts: pa.Array) -> Columns:
        shingles = build_shingles(texts, nearness.shingle_words)
        signatures = compute_signatures(
            shingles, nearness.bands * nearness.band_slots
        ).reshape(len(texts), nearness.bands, -1)
        buckets = np.arange(nearness.bands)
        for slot in range(nearness.band_slots):
            buckets = mix64(buckets + signatures[:, :, slot])
        content_hashes = pa.array(hash_rows(shingles), mask=shingles.sizes() == 0)
        return {"content": content_hashes, "buckets": list(buckets)}

    return map_slices(
        with_doc_key(docs),
        hash_batch,
        ["text"],
        "content bigint, buckets array<bigint>",
        (*DOC_KEY, "doc_id"),
    )


def _group_by_content(signatures: DataFrame) -> DataFrame:
    """Return the row count (`rows`), `first` document and `buckets` for each content hash."""
    first_doc = F.min(F.struct(*DOC_KEY, "doc_id")).alias("first")
    by_content = signatures.where("content is not null").groupBy("content")
    return by_content.agg(
        F.count("*").alias("rows"), first_doc, F.first("buckets").alias("buckets")
    )


def _build_candidate_groups(contents: DataFrame) -> Snapshot:
    """Return `(pivot, content)` for every member of a candidate group, including the pivot.

    A content's `reach` is the total size of its shared buckets. In a group of edited copies the
    original has the largest total, and is also the member that matches the most others.
    """
    entries = contents.select("content", F.explode("buckets").alias("bucket"))
    bucket_sizes = snapshot(entries.groupBy("bucket").count().where("count > 1"))
    shared_buckets = bucket_sizes.superseded_by(
        bloom_filter_join(bucket_sizes.rows, entries, "bucket")
    )
    members = (
        shared_buckets.rows.groupBy("content")
        .agg(F.sum("count").alias("reach"), F.collect_list("bucket").alias("buckets"))
        .select("content", "reach", F.explode("buckets").alias("bucket"))
    )
    pivots = members.groupBy("bucket").agg(
        F.max(F.struct("reach", F.col("content").alias("pivot"))).alias("best")
    )
    candidates = skew_join(shared_buckets.rows, pivots, ["bucket"]).select(
        "best.pivot", "content"
    )
    return shared_buckets.superseded_by(candidates.distinct())


def _shingle_candidates(
    docs: DataFrame, contents: DataFrame, candidates: DataFrame, shingle_words: int
) -> Snapshot:
    """Recompute `shingles` for each content hash in a candidate group from one representative text."""

    def shingle_batch(texts: pa.Array) -> Columns:
        return {"shingles": build_shingles(texts, shingle_words).as_lists()}

    doc_keys = snapshot(
        contents.join(candidates, "content", "left_semi").select(
            "content", "first.doc", "first.digest"
        )
    )
    texts = with_texts(doc_keys.rows, docs)
    return doc_keys.superseded_by(
        map_slices(
            texts, shingle_batch, ["text"], "shingles array<bigint>", ["content"]
        )
    )


def _compare_to_pivots(
    candidates: DataFrame, shingled: DataFrame, threshold: float
) -> DataFrame:
    """Return each non-pivot member with its shingle count (`size`) and whether it matches the pivot (`close`)."""

    def compare_batch(member_shingles: pa.Array, pivot_shingles: pa.Array) -> Columns:
        shingles = Ragged.of(member_shingles)
        pairs = zip(
            *count_shingles(shingles), *count_shingles(Ragged.of(pivot_shingles))
        )
        return {
            "size": shingles.sizes(),
            "close": [similarity(*pair) >= threshold for pair in pairs],
        }

    members = candidates.where(F.col("content") != F.col("pivot"))
    pivot = F.col("pivot")
    pivots = filter_possible_matches(
        shingled.toDF("pivot", "pivot_shingles"),
        pivot,
        key_filter.build(members, pivot),
    )
    pairs = bloom_filter_join(members, shingled, "content").join(pivots, "pivot")
    return map_slices(
        pairs,
        compare_batch,
        ["shingles", "pivot_shingles"],
        "size int, close boolean",
        candidates.columns,
    )


def _find_isolated_members(
    members: DataFrame, shingled: DataFrame, nearness: NearDedupConfig
) -> DataFrame:
    """Find members with too much weight on unique shingles to match any other member of their group.

    This catches documents that share only a template or a passage, however many there are. Groups
    that fit in one block are skipped, since pruning would cost more than comparing their tiles.
    """
    is_large = (F.count("*") > nearness.block_texts) | (
        F.sum("size") > nearness.block_shingles
    )
    large_groups = (
        members.groupBy("pivot")
        .agg((is_large & ~F.min("close")).alias("crowded"))
        .where("crowded")
    )
    large_group_members = bloom_filter_join(
        skew_join(members, large_groups, ["pivot"]), shingled, "content"
    )
    shingles = large_group_members.select(
        "pivot", "content", "size", F.explode("shingles").alias("shingle")
    )
    content_bounds = F.min("content").alias("content"), F.max("content").alias("last")
    return (
        shingles.groupBy("pivot", "shingle")
        .agg(*content_bounds, F.sum(1 / F.col("size")).alias("share"))
        .where(F.col("content") == F.col("last"))
        .groupBy("pivot", "content")
        .agg(F.sum("share").alias("share"))
        .where(1 - F.col("share") < nearness.threshold - _ROUNDING)
    )


def _tiled(members: DataFrame, nearness: NearDedupConfig) -> DataFrame:
    """Partition each candidate group into blocks and replicate members to each tile `(low, high)` of their `block`.

    Members that match the pivot go in separate blocks, numbered last. They are already in the same
    class, so these blocks are not paired with each other.
    """

    def count_blocks(condition: Column) -> Column:
        by_shingles = F.sum(F.when(condition, F.col("size"))) / nearness.block_shingles
        return F.ceil(
            F.greatest(F.count_if(condition) / nearness.block_texts, by_shingles)
        )

    is_close = F.col("close")
    far_blocks = F.col("far_blocks")
    close_blocks = F.col("close_blocks")
    unresolved_groups = (
        members.groupBy("pivot")
        .agg(
            count_blocks(~is_close).alias("far_blocks"),
            count_blocks(is_close).alias("close_blocks"),
            F.count("*").alias("count"),
        )
        .where((far_blocks > 0) & (F.col("count") > 1))
    )
    block = F.when(is_close, far_blocks + F.pmod("content", close_blocks)).otherwise(
        F.pmod("content", far_blocks)
    )
    paired_blocks = F.sequence(
        F.lit(0), F.when(is_close, far_blocks).otherwise(far_blocks + close_blocks) - 1
    )
    return (
        skew_join(members, unresolved_groups, ["pivot"])
        .select(
            "pivot",
            "content",
            "close",
            block.alias("block"),
            F.explode(paired_blocks).alias("partner"),
        )
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
    )


def _find_tile_edges(tile: pa.Table, threshold: float) -> pa.Table:
    """Return enough edges to connect all matches between a tile's two blocks, or within its single block."""
    tile = tile.sort_by([("block", "ascending"), ("content", "ascending")])
    contents = tile["content"].to_numpy()
    blocks = tile["block"].to_numpy()
    shingles, weights = count_shingles(Ragged.of(tile["shingles"].combine_chunks()))
    codes, unique_shingles = pd.factorize(shingles.values)
    norm_weights = weights.values / weights.sums(weights.values)[weights.owners()]
    components = np.where(tile["close"].to_numpy(), -1, np.arange(len(tile)))
    high_block_start = np.searchsorted(blocks, tile["high"][0].as_py())

    edges = []
    row_weights = np.zeros(len(unique_shingles))
    for row in np.flatnonzero(blocks == tile["low"][0].as_py()):
        row_slice = slice(*shingles.offsets[row : row + 2])
        first_candidate = max(row + 1, high_block_start)
        start = shingles.offsets[first_candidate]
        other_codes = Ragged(codes[start:], shingles.offsets[first_candidate:] - start)
        row_weights[codes[row_slice]] = norm_weights[row_slice]
        shared_weights = row_weights[other_codes.values]
        row_weights[codes[row_slice]] = 0
        bounds = similarity_bound(
            other_codes.sums(shared_weights),
            other_codes.sums(norm_weights[start:] * (shared_weights > 0)),
        )
        candidates = first_candidate + np.flatnonzero(bounds >= threshold)
        while len(candidates := candidates[components[candidates] != components[row]]):
            other, candidates = candidates[0], candidates[1:]
            if (
                similarity(shingles[row], weights[row], shingles[other], weights[other])
                >= threshold
            ):
                edges.append((row, other))
                components[components == components[other]] = components[row]
    sources, targets = contents[np.array(edges, np.intp).reshape(-1, 2).T]
    return pa.table({"source": sources, "target": targets})


def _find_duplicate_edges(
    docs: DataFrame, contents: DataFrame, nearness: NearDedupConfig
) -> Snapshot:
    """Return verified edges that connect all near-duplicate contents sharing an LSH bucket."""
    threshold = nearness.threshold - _ROUNDING
    candidates = _build_candidate_groups(contents)
    shingled = _shingle_candidates(
        docs, contents, candidates.rows, nearness.shingle_words
    )
    members = candidates.superseded_by(
        _compare_to_pivots(candidates.rows, shingled.rows, threshold)
    )

    isolated = _find_isolated_members(members.rows, shingled.rows, nearness)
    tiled = snapshot(
        _tiled(
            members.rows.join(materialize(isolated), ["pivot", "content"], "left_anti"),
            nearness,
        )
    )
    tiles = bloom_filter_join(tiled.rows, shingled.rows, "content").groupBy(
        "pivot", "low", "high"
    )
    tile_edges = tiles.applyInArrow(
        lambda tile: _find_tile_edges(tile, threshold), "source bigint, target bigint"
    )
    edges = members.superseded_by(
        tile_edges.union(members.rows.where("close").select("pivot", "content"))
    )
    tiled.discard()
    shingled.discard()
    return edges


def _assign_duplicate_classes(docs: DataFrame, nearness: NearDedupConfig) -> DataFrame:
    """Return each row's key and `doc_id`, with its class's canonical document (`first`) and row count (`rows`)."""
    signatures = materialize(_compute_signatures(docs, nearness))
    contents = materialize(_group_by_content(signatures))
    edges = _find_duplicate_edges(docs, contents, nearness)
    components = connected_components(edges.rows).toDF("content", "group")
    edges.discard()

    grouped = contents.join(components, "content", "left").withColumn(
        "group", F.coalesce("group", "content")
    )
    classes = grouped.groupBy("group").agg(
        F.min("first").alias("first"), F.sum("rows").alias("rows")
    )
    class_by_content = skew_join(grouped.select("content", "group"), classes, ["group"])
    return skew_join(signatures, class_by_content, ["content"], "left").select(
        *DOC_KEY,
        "doc_id",
        F.coalesce("first", F.struct(*DOC_KEY, "doc_id")).alias("first"),
        F.coalesce("rows", F.lit(1)).alias("rows"),
    )


def _is_canonical() -> Column:
    return F.struct(*DOC_KEY) == F.struct("first.doc", "first.digest")


def duplicate_classes(
    docs: DataFrame, nearness: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Return `doc_id`, `class_id`, `class_size` (in rows) and `is_duplicate` for every input row.

    A class contains texts that match directly or transitively. Its canonical document, the first by
    `doc_id` with nulls last, supplies the class id and is the only one not marked as a duplicate. Words are
    split on ASCII whitespace, with each Han character as one word, then lowercased and compared by 64-bit
    hash. A text that is null or has no words forms its own class. Rows with the same id and text count as
    one document and get the same result. Other columns are not read.
    """
    return _assign_duplicate_classes(docs, nearness).select(
        "doc_id",
        F.col("first.doc_id").alias("class_id"),
        F.col("rows").alias("class_size"),
        (~_is_canonical()).alias("is_duplicate"),
    )


def drop_near_duplicates(
    docs: DataFrame, nearness: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Keep one unchanged row for the canonical document of each class in `duplicate_classes`."""
    doc_counts = (
        _assign_duplicate_classes(docs, nearness)
        .groupBy(*DOC_KEY, _is_canonical().alias("is_first"))
        .count()
    )
    duplicates = materialize(doc_counts.where("not is_first or count > 1"))
    affected, unaffected = split_by_findings(
        with_doc_key(docs).select(*DOC_KEY, "row"), duplicates
    )
    canonical = affected.dropDuplicates(list(DOC_KEY)).join(
        duplicates.where("not is_first"), list(DOC_KEY), "left_anti"
    )
    return unpack_rows(canonical.unionByName(unaffected))
