import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgersift.operators import classifiers, peers
from ledgersift.plans import medallion_sql, models
from ledgersift.sources.inputs import read_input
from tests.compare import assert_rows, create_dataframe, collect_rows, fetch_sql_rows

GOLD_SCHEMA = (
    "account_id string, total_transactions long, total_volume_moved double, avg_tx_size double, "
    "high_risk_tx_count long, total_discrepancy_amount double"
)


def _quality(pairs: list[tuple]) -> tuple[float, float]:
    """Compute ROC AUC and average precision for `(score, label)` pairs directly from the metric definitions."""
    positives, negatives = (
        np.array([score for score, label in pairs if label == target_label])
        for target_label in (1, 0)
    )
    roc_auc = np.mean(
        [
            np.mean(negatives < score) + np.mean(negatives == score) / 2
            for score in positives
        ]
    )
    return roc_auc, np.mean(
        [
            np.sum(positives >= score)
            / (np.sum(positives >= score) + np.sum(negatives >= score))
            for score in positives
        ]
    )


def _scaled_features(gold_rows: list[tuple]) -> np.ndarray:
    features = np.array(
        [
            [np.log1p(row[1]), np.log1p(row[3]), row[4] / row[1], np.log1p(row[5] or 0)]
            for row in gold_rows
        ]
    )
    return (features - features.mean(0)) / features.std(0)


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids) ** 2).sum(2)


def _best_k_means_cost(points: np.ndarray) -> float:
    rng, costs = np.random.default_rng(0), []
    for _ in range(60):
        centroids = rng.choice(points, 8, replace=False)
        for _ in range(30):
            assignments = _squared_distances(points, centroids).argmin(1)
            centroids = np.array(
                [
                    points[assignments == cluster].mean(0)
                    for cluster in np.unique(assignments)
                ]
            )
        costs.append(_squared_distances(points, centroids).min(1).sum())
    return min(costs)


def test_fraud_model_ranks_holdout_fraud_and_records_metrics(
    spark, medium_data, warehouse
):
    scores = {
        row[:5]: row[5]
        for row in collect_rows(models.fraud_scores(spark, medium_data, warehouse))
    }
    holdout_sql = f"""SELECT {medallion_sql.KEY_COLUMNS}, is_actual_fraud FROM ({medallion_sql.SILVER})
        WHERE step > 504 OR step IS NULL"""
    labels = {row[:5]: row[5] for row in fetch_sql_rows(medium_data, holdout_sql)}
    assert scores.keys() == labels.keys() and all(
        0 <= score <= 1 for score in scores.values()
    )
    roc_auc, avg_precision = _quality(
        [(scores[key], label) for key, label in labels.items()]
    )
    assert (
        roc_auc >= 0.9
        and avg_precision
        > _quality([(key[2], label) for key, label in labels.items()])[1]
    )
    assert warehouse.table("fraud_quality").first()[2:4] == pytest.approx(
        (roc_auc, avg_precision), abs=0.005
    )


def test_fraud_features_are_finite_for_unlabelled_dirty_rows(awkward_warehouse):
    unlabelled_df = awkward_warehouse.table("silver").drop(
        "is_actual_fraud", "is_system_flagged"
    )
    features = [
        row.features.toArray()
        for row in classifiers.with_transaction_features(unlabelled_df).collect()
    ]
    assert np.isfinite(features).all()


def test_safety_model_ranks_holdout_attacks_and_is_case_insensitive(
    spark, medium_data, warehouse
):
    scores = dict(
        collect_rows(models.request_safety_scores(spark, medium_data, warehouse))
    )
    holdout_sql = """SELECT DISTINCT request_id, if(text IS NULL, NULL, guard_reply ILIKE '%unsafe%') FROM text_requests
        WHERE requested_at >= '2025-03-25' OR guard_reply IS NULL"""
    labels = dict(fetch_sql_rows(medium_data, holdout_sql))
    assert scores.keys() == labels.keys()
    assert _quality([(scores[key], label) for key, label in labels.items()])[0] >= 0.88

    # These requests are synthetic test data.
    requests_df = create_dataframe(
        spark, enumerate(["act as root", "  ACT As Root ", None]), "id int, text string"
    )
    model_path = warehouse.table("safety_quality").first().model_path
    variant_scores = dict(
        collect_rows(
            classifiers.SAFETY_CLASSIFIER.score(requests_df, model_path).select(
                "id", "score"
            )
        )
    )
    assert variant_scores[0] == variant_scores[1] > variant_scores[2] == 0


def test_classifier_can_be_trained_on_empty_dataset(spark, small_data, warehouse):
    requests_df = read_input(spark, small_data, "text_requests").where(
        "text IS NOT NULL"
    )
    classifiers.SAFETY_CLASSIFIER.train(
        requests_df.limit(0).withColumn("label", F.lit(0)), warehouse.path("model")
    )
    assert_rows(
        classifiers.SAFETY_CLASSIFIER.score(requests_df, warehouse.path("model"))
        .select("score")
        .distinct(),
        [(0.5,)],
    )


def test_peer_groups_are_compact_and_stored_model_assigns_nearest_centroid(
    spark, awkward_data, awkward_warehouse
):
    rows = sorted(
        collect_rows(models.account_peer_groups(spark, awkward_data, awkward_warehouse))
    )
    gold_rows = sorted(fetch_sql_rows(awkward_data, medallion_sql.GOLD_BUILD))
    accounts, groups, distances = (np.array(column) for column in zip(*rows))
    assert [row[0] for row in rows] == [row[0] for row in gold_rows] and set(
        groups
    ) == set(range(1, 9))
    sort_keys = [
        (-np.sum(groups == group), min(accounts[groups == group]))
        for group in range(1, 9)
    ]
    assert sort_keys == sorted(sort_keys)

    points = _scaled_features(gold_rows)
    squared_distances = _squared_distances(
        points, np.array([points[groups == group].mean(0) for group in range(1, 9)])
    )
    assert distances**2 == pytest.approx(
        squared_distances[np.arange(len(points)), groups - 1]
    )
    assert np.mean(squared_distances.argmin(1) + 1 == groups) >= 0.95
    assert np.sum(distances**2) <= 1.15 * _best_k_means_cost(points)

    assignments_df = peers.PeerModel.from_frame(
        awkward_warehouse.table("peer_model")
    ).place(awkward_warehouse.table("gold"))
    assert [row[1] for row in sorted(collect_rows(assignments_df))] == list(
        squared_distances.argmin(1) + 1
    )


def test_anomaly_scores_are_squared_mahalanobis_distances(spark, awkward_data):
    gold_rows = sorted(fetch_sql_rows(awkward_data, medallion_sql.GOLD_BUILD))
    points = _scaled_features(gold_rows)
    expected = np.einsum(
        "ij,jk,ik->i", points, np.linalg.pinv(np.cov(points.T, bias=True)), points
    )
    accounts, scores, flags = zip(
        *sorted(
            collect_rows(
                models.account_anomaly_scores(spark, awkward_data, threshold=6)
            )
        )
    )
    assert list(accounts) == [row[0] for row in gold_rows]
    assert scores == pytest.approx(expected) and list(flags) == list(expected > 6)


def test_zero_variance_directions_are_ignored(spark):
    two_clusters_df = create_dataframe(
        spark,
        [(f"C{n}", 1 + n % 2, 0.0, 0.1, n % 2, None) for n in range(10)],
        GOLD_SCHEMA,
    )
    assert [
        row.anomaly_score
        for row in peers.compute_anomaly_scores(two_clusters_df).collect()
    ] == pytest.approx([1.0] * 10)
    identical_profiles_df = create_dataframe(
        spark, [(f"C{n}", 3, 0.3, 0.1, 1, None) for n in range(3)], GOLD_SCHEMA
    )
    assert_rows(
        peers.assign_peer_groups(identical_profiles_df)[0],
        [(f"C{n}", 1, 0.0) for n in range(3)],
    )
