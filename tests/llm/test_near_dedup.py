import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ledgersift.llm import jobs, near_dedup
from ledgersift.llm.near_dedup import (
    NearDedupConfig,
    drop_near_duplicates,
    duplicate_classes,
)
from ledgersift.llm.probminhash import (
    build_shingles,
    compute_signatures,
    similarity,
    similarity_bound,
    count_shingles,
)
from tests.compare import assert_rows
from tests.llm.corpus import (
    column,
    documents,
    perturb_text,
    random_han_text,
    random_text,
    words,
)


def _shingles(text: str, width: int = 5) -> Counter:
    tokens = text.lower().split()
    return Counter(
        tuple(tokens[i : i + width]) for i in range(max(len(tokens) - width + 1, 1))
    )


def _reference_probability_jaccard(x: Counter, y: Counter) -> float:
    weight_pairs = Counter((x[key], y[key]) for key in x.keys() | y.keys())
    shared = ((a, b, count) for (a, b), count in weight_pairs.items() if a and b)
    return sum(
        count / sum(n * max(c / a, d / b) for (c, d), n in weight_pairs.items())
        for a, b, count in shared
    )


def _brute_force_clusters(texts: list[str]) -> list[int]:
    """Return the near-duplicate cluster ID of each text by comparing all pairs."""
    shingles, cluster_ids = list(map(_shingles, texts)), list(range(len(texts)))
    hash_sets = [set(map(hash, counts)) for counts in shingles]
    for a, b in itertools.combinations(range(len(texts)), 2):
        if (
            cluster_ids[a] != cluster_ids[b]
            and hash_sets[a] & hash_sets[b]
            and _reference_probability_jaccard(shingles[a], shingles[b]) >= 0.8
        ):
            min_id, max_id = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = [
                min_id if label == max_id else label for label in cluster_ids
            ]
    return cluster_ids


def test_weighted_similarity_upper_bound_and_estimate_agree_with_reference():
    rng = random.Random(4)
    for _ in range(25):
        texts = [
            " ".join(
                rng.choices("abcdefgh", [rng.random() ** 3 for _ in range(8)], k=40)
            )
            for _ in range(2)
        ]
        x, y = (_shingles(text, 1) for text in texts)
        shingles = build_shingles(pa.array(texts), 1)
        (left, right), (left_weights, right_weights) = count_shingles(shingles)
        exact = _reference_probability_jaccard(x, y)
        assert similarity(left, left_weights, right, right_weights) == pytest.approx(
            exact
        )
        overlap_ratios = (
            sum(a[key] for key in b) / a.total() for a, b in ((x, y), (y, x))
        )
        assert similarity_bound(*overlap_ratios) >= exact - 1e-12
        left_signature, right_signature = compute_signatures(shingles, 2048)
        assert np.mean(left_signature == right_signature) == pytest.approx(
            exact, abs=0.045
        )


def test_signature_is_independent_of_other_texts_in_batch():
    texts = ["one", random_text(1, 30), None, random_text(2, 5000)]
    batch_signatures = compute_signatures(build_shingles(pa.array(texts), 5), 64)
    for text, signature in zip(texts, batch_signatures):
        assert np.array_equal(
            compute_signatures(build_shingles(pa.array([text], pa.string()), 5), 64)[0],
            signature,
        )


@pytest.mark.parametrize(
    "nearness",
    [NearDedupConfig(), NearDedupConfig(block_texts=7)],
    ids=["one tile", "many tiles"],
)
def test_clusters_match_brute_force_near_similarity_threshold(spark, nearness):
    rng = random.Random(6)
    texts = [random_text(1, 150)]
    for seed in range(130):
        texts.append(
            perturb_text(
                rng.choice([texts[0], rng.choice(texts)]),
                seed,
                rng.choice([0.01, 0.02, 0.04]),
            )
        )
    texts += [random_text(seed, 60) for seed in range(200, 220)] + texts[:9]
    rng.shuffle(texts)
    expected = _brute_force_clusters(texts)
    assert 40 < len(set(expected)) < 110
    assert (
        column(duplicate_classes(documents(spark, texts), nearness), "class_id")
        == expected
    )


def test_handles_threshold_boundary_short_texts_and_transitive_matches(spark):
    base, chain = words(1, 104), words(2, 400)
    texts = [
        " ".join(base),
        " ".join(base[:84]),
        " ".join(base[21:]),
        "Hello  world",
        "hello WORLD",
        "world hello",
    ]
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 300, 10)]
    expected = [
        (0, 0, 2, False),
        (1, 0, 2, True),
        (2, 2, 1, False),
        (3, 3, 2, False),
        (4, 3, 2, True),
    ]
    expected += [
        (5, 5, 1, False),
        *((doc_id, 6, 30, doc_id > 6) for doc_id in range(6, 36)),
    ]
    assert_rows(duplicate_classes(documents(spark, texts)), expected)
    assert_rows(
        drop_near_duplicates(documents(spark, texts)),
        [(doc_id, texts[doc_id]) for doc_id in (0, 2, 3, 5, 6)],
    )


def test_detects_near_duplicates_in_text_without_spaces(spark):
    original = random_han_text(1, 300)
    texts = [
        original,
        original[:100] + random_han_text(2, 3) + original[102:],
        original[:150] + random_han_text(3, 150),
        None,
    ]
    assert column(duplicate_classes(documents(spark, texts)), "class_id") == [
        0,
        0,
        2,
        3,
    ]


def test_prunes_close_duplicates_and_template_only_matches_before_tiling(
    spark, monkeypatch
):
    original = random_text(1, 200)
    template = random_text(2, 70)
    texts = [f"{original} copy{n}" for n in range(1500)] + [
        f"{template} {random_text(n, 25)}" for n in range(10, 1510)
    ]
    original_tiled, row_counts = near_dedup._tiled, []

    def spy_tiled(members, config):
        row_counts.append(original_tiled(members, config).count())
        return original_tiled(members, config)

    monkeypatch.setattr(near_dedup, "_tiled", spy_tiled)
    cluster_ids = column(
        duplicate_classes(documents(spark, texts), NearDedupConfig(block_texts=32)),
        "class_id",
    )
    assert cluster_ids == [0] * 1500 + list(range(1500, 3000))
    assert row_counts[0] < 100


def test_job_matches_brute_force_clusters(spark, medium_data, stored_documents):
    expected = _brute_force_clusters([row["text"] for row in stored_documents])
    assert column(jobs.near_duplicates(spark, medium_data), "class_id") == expected
