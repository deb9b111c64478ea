"""Detect near-duplicates of confirmed attacks among requests that passed the safety classifier."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersift.functions.screening import (
    DEFAULT_RULES,
    ScreeningRules,
    has_unsafe_label,
)
from ledgersift.functions.sets import (
    minhash_band_keys,
    jaccard,
    may_be_similar,
    array_sketch,
)
from ledgersift.functions.text import ascii_lower
from ledgersift.operators.evaluation import with_computed_once
from ledgersift.operators.graphs import ENDS, symmetrize_edges
from ledgersift.operators.similar_sets import find_candidate_pairs
from ledgersift.operators.skew import skew_join
from ledgersift.sources.scratch import materialize


def _build_word_sets(
    requests: DataFrame, rules: ScreeningRules, min_words: int
) -> DataFrame:
    """Tokenize passed requests and confirmed attacks into sorted, distinct `words`."""
    text = F.col("text")
    is_attack = has_unsafe_label(F.col("guard_reply"))
    words = F.sort_array(
        F.array_distinct(F.regexp_extract_all(ascii_lower(text), F.lit("[a-z]+"), 0))
    )
    labelled = requests.where(
        is_attack.isNotNull() & (~is_attack | rules.is_breach(text))
    )
    tokenized = with_computed_once(labelled, words=words).where(
        F.array_size("words") >= min_words
    )
    return tokenized.select(
        "request_id", is_attack.alias("is_attack"), "words"
    ).distinct()


def _explode_bands(word_sets: DataFrame, alias: str) -> DataFrame:
    return word_sets.select(
        F.explode("bands").alias("band"), F.struct("id", "outline.*").alias(alias)
    )


def _lsh_candidate_pairs(
    requests: DataFrame, attacks: DataFrame, threshold: float
) -> DataFrame:
    """Pair each request with one representative attack from each matching MinHash band."""
    representatives = (
        _explode_bands(attacks, "attack")
        .groupBy("band")
        .agg(F.min("attack").alias("attack"))
    )
    return (
        skew_join(_explode_bands(requests, "suspect"), representatives, ["band"])
        .where(may_be_similar(F.col("suspect"), F.col("attack"), threshold))
        .select("suspect.id", F.col("attack.id").alias("attack_request_id"))
        .distinct()
    )


def _exhaustive_candidate_pairs(
    requests: DataFrame, attacks: DataFrame, threshold: float
) -> DataFrame:
    """Return a superset of the request-attack pairs that meet the threshold, in both orders."""
    word_sets = requests.unionByName(attacks).withColumnRenamed("is_attack", "side")
    pairs = find_candidate_pairs(
        word_sets.select("id", F.explode("words").alias("item")), word_sets, threshold
    )
    return symmetrize_edges(pairs.select("small.id", "large.id").toDF(*ENDS)).toDF(
        "id", "attack_request_id"
    )


def _best_matches(
    requests: DataFrame, attacks: DataFrame, candidates: DataFrame, threshold: float
) -> DataFrame:
    """Return the most similar candidate attack for each request's `words`, if it meets the threshold."""
    attack_words = attacks.select("id", "words").toDF(
        "attack_request_id", "attack_words"
    )
    pairs = skew_join(candidates, requests.select("id", "words"), ["id"])
    pairs = skew_join(pairs, attack_words, ["attack_request_id"])
    match = F.struct(
        jaccard(F.col("words"), F.col("attack_words")).alias("similarity"),
        "attack_request_id",
    )
    return (
        pairs.groupBy("words")
        .agg(F.max(match).alias("match"))
        .where(F.col("match.similarity") >= threshold)
    )


def attack_variants(
    requests: DataFrame,
    threshold: float = 0.8,
    min_words: int = 5,
    rules: ScreeningRules = DEFAULT_RULES,
    bands: int = 32,
    hashes_per_band: int = 8,
) -> DataFrame:
    """Match each passed request to an attack with a word-set Jaccard similarity of at least `threshold`.

    Word sets are deduplicated before the search. One match per request is enough, so an LSH pass first
    checks a single attack per MinHash band, which handles large near-duplicate clusters in linear time.
    Unmatched requests fall back to an exact search, so the band settings affect cost but not recall.
    """
    tokenized = materialize(_build_word_sets(requests, rules, min_words))
    words = F.col("words")
    word_sets = materialize(
        tokenized.groupBy("is_attack", "words")
        .agg(F.min("request_id").alias("id"))
        .withColumns(
            {
                "outline": array_sketch(words),
                "bands": minhash_band_keys(words, bands, hashes_per_band),
            }
        )
    )
    attacks = word_sets.where("is_attack")
    passed = word_sets.where(~F.col("is_attack"))
    lsh_matches = materialize(
        _best_matches(
            passed, attacks, _lsh_candidate_pairs(passed, attacks, threshold), threshold
        )
    )
    unmatched = materialize(passed.join(lsh_matches, "words", "left_anti"))
    fallback_matches = _best_matches(
        unmatched,
        attacks,
        _exhaustive_candidate_pairs(unmatched, attacks, threshold),
        threshold,
    )
    variants = skew_join(
        tokenized.where(~F.col("is_attack")),
        lsh_matches.union(fallback_matches),
        ["words"],
    )
    return variants.select("request_id", "match.attack_request_id", "match.similarity")
