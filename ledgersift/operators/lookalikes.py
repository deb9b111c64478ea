"""Find accounts with similar beneficiary sets without an all-pairs comparison."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersift.functions.sets import sketch_agg
from ledgersift.operators.similar_sets import find_candidate_pairs
from ledgersift.operators.skew import skew_join
from ledgersift.sources.scratch import materialize

ACCOUNTS_PER_TILE = 1_000


def _group_identical_sets(members: DataFrame, min_beneficiaries: int) -> DataFrame:
    """Group accounts that have identical beneficiary sets.

    Each account gets its set's sketch (`outline`) and its group's size (`twins`) and representative (`leader`).
    """
    beneficiary = F.col("beneficiary")
    fingerprint = F.array(
        *(F.bit_xor(F.xxhash64(F.lit(salt), beneficiary)) for salt in range(2))
    )
    sets = (
        members.groupBy("account")
        .agg(fingerprint.alias("fingerprint"), sketch_agg(beneficiary).alias("outline"))
        .where(F.col("outline.size") >= min_beneficiaries)
    )
    representatives = sets.groupBy("fingerprint", "outline").agg(
        F.min("account").alias("leader"), F.count("*").alias("twins")
    )
    return skew_join(sets, representatives, ["fingerprint", "outline"]).drop(
        "fingerprint"
    )


def _find_candidate_pairs(members: DataFrame, threshold: float) -> DataFrame:
    """Return a superset of the similar pairs of sets, with the sum of each pair's set sizes."""
    items = members.withColumnsRenamed({"account": "id", "beneficiary": "item"})
    sets = items.select(
        "id", "outline", F.lit(None).cast("boolean").alias("side")
    ).distinct()
    pairs = find_candidate_pairs(items, sets, threshold)
    total_size = F.col("small.size") + F.col("large.size")
    return pairs.select("small.id", "large.id", total_size).toDF(
        "account", "other", "sizes"
    )


def _find_similar_sets(members: DataFrame, threshold: float) -> DataFrame:
    """Return `(account, other, shared, similarity)` for pairs whose Jaccard similarity is at least `threshold`.

    Sets are kept as one row per member, because a hub account's set is too large for an array.
    """
    candidate_members = skew_join(
        _find_candidate_pairs(members, threshold), members, ["account"]
    )
    other_members = members.select(F.col("account").alias("other"), "beneficiary")
    similarity = F.col("shared") / (F.col("sizes") - F.col("shared"))
    return (
        skew_join(
            candidate_members, other_members, ["other", "beneficiary"], "left_semi"
        )
        .groupBy("account", "other", "sizes")
        .agg(F.count("*").alias("shared"))
        .select("account", "other", "shared", similarity.alias("similarity"))
        .where(F.col("similarity") >= threshold)
    )


def _expand_account_pairs(
    representative_pairs: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Expand representative pairs into account pairs. One side is salted to spread large groups across tasks."""
    tile_count = F.ceil(F.col("twins") / ACCOUNTS_PER_TILE)
    representatives = accounts.where(F.col("account") == F.col("leader"))
    tiles = representatives.select(
        "account", F.explode(F.sequence(F.lit(0), tile_count - 1)).alias("tile")
    )
    left_accounts = accounts.select(
        "leader", F.pmod(F.xxhash64("account"), tile_count), "account"
    )
    right_accounts = accounts.select("leader", "account")

    pairs = skew_join(representative_pairs, tiles, ["account"])
    pairs = skew_join(pairs, right_accounts.toDF("other", "other_id"), ["other"])
    pairs = skew_join(
        pairs, left_accounts.toDF("account", "tile", "one_id"), ["account", "tile"]
    )
    return pairs.where(
        (F.col("account") != F.col("other")) | (F.col("one_id") < F.col("other_id"))
    ).select(
        F.least("one_id", "other_id").alias("account_a"),
        F.greatest("one_id", "other_id").alias("account_b"),
        F.col("shared").alias("shared_beneficiaries"),
        "similarity",
    )


def find_lookalike_accounts(
    transactions: DataFrame, threshold: float = 0.7, min_beneficiaries: int = 5
) -> DataFrame:
    """Return all pairs of originators whose beneficiary sets have a Jaccard similarity of at least `threshold`.

    There are no false negatives. Accounts with identical sets are searched once, through one
    representative. `transactions` may contain duplicates.
    """
    members = materialize(
        transactions.select("originator_id", "beneficiary_id")
        .toDF("account", "beneficiary")
        .distinct()
    )
    accounts = materialize(_group_identical_sets(members, min_beneficiaries))
    representatives = accounts.where(F.col("account") == F.col("leader"))
    representative_members = materialize(
        skew_join(members, representatives.select("account", "outline"), ["account"])
    )
    identical_pairs = representatives.where(F.col("twins") > 1).select(
        "account", "leader", "outline.size", F.lit(1.0)
    )
    return _expand_account_pairs(
        _find_similar_sets(representative_members, threshold).union(identical_pairs),
        accounts,
    )
