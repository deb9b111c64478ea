"""Unsupervised analysis of risk profiles: peer group clustering and anomaly scoring."""

import itertools
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgersift.sources.scratch import materialize

FEATURES = ("activity", "typical_size", "high_risk_share", "discrepancy")

# The 99.9th percentile of the chi-squared distribution with four degrees of freedom, one per feature.
ANOMALY_THRESHOLD = 18.47

Point = list[float]


def build_profile_features(gold: DataFrame) -> DataFrame:
    """Compute the four `FEATURES` for each account. Counts and amounts are log-transformed."""
    return gold.select(
        "account_id",
        F.log1p("total_transactions"),
        F.log1p("avg_tx_size"),
        F.col("high_risk_tx_count") / F.col("total_transactions"),
        F.log1p(F.coalesce("total_discrepancy_amount", F.lit(0.0))),
    ).toDF("account_id", *FEATURES)


@dataclass(frozen=True)
class FeatureScaler:
    """Standardizes each feature to zero mean and unit variance. Constant features have a factor of 0."""

    means: Point
    factors: Point

    def columns(self) -> list[Column]:
        return [
            (F.col(name) - mean) * factor
            for name, mean, factor in zip(FEATURES, self.means, self.factors)
        ]


def _compute_scaler_and_correlation(
    features: DataFrame,
) -> tuple[FeatureScaler, np.ndarray]:
    """Compute the feature scaler and correlation matrix in a single aggregation."""

    def zero_filled_array(values: list[Column]) -> Column:
        return F.array(*(F.coalesce(value, F.lit(0.0)) for value in values))

    def scale_factor(name: str) -> Column:
        return F.when(
            F.min(name) < F.max(name), F.try_divide(F.lit(1), F.stddev_pop(name))
        )

    means, factors, covariances = features.agg(
        zero_filled_array([F.avg(name) for name in FEATURES]),
        zero_filled_array([scale_factor(name) for name in FEATURES]),
        zero_filled_array(
            [
                F.covar_pop(*sorted(pair))
                for pair in itertools.product(FEATURES, repeat=2)
            ]
        ),
    ).first()
    return FeatureScaler(means, factors), np.reshape(
        covariances, (len(FEATURES), -1)
    ) * np.outer(factors, factors)


def compute_anomaly_scores(
    gold: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Score profiles by squared Mahalanobis distance from the mean, ignoring zero-variance components."""
    features = materialize(build_profile_features(gold))
    scaler, correlation = _compute_scaler_and_correlation(features)
    eigenvalues, eigenvectors = np.linalg.eigh(correlation)
    scaled, score = scaler.columns(), F.lit(0.0)
    for eigenvalue, eigenvector in zip(eigenvalues.tolist(), eigenvectors.T.tolist()):
        if eigenvalue > 1e-10:
            score += (
                F.pow(
                    sum(value * weight for value, weight in zip(scaled, eigenvector)), 2
                )
                / eigenvalue
            )
    scored = features.select("account_id", score.alias("anomaly_score"))
    return scored.withColumn("is_anomaly", F.col("anomaly_score") > threshold)


def _centroid_distances(scaler: FeatureScaler, centroids: list[Point]) -> Column:
    scaled = scaler.columns()
    squared_distances = [
        sum(F.pow(value - coord, 2) for value, coord in zip(scaled, centroid))
        for centroid in centroids
    ]
    return F.array(*map(F.sqrt, squared_distances))


def _nearest_centroid(distances: Column) -> Column:
    return F.array_position(distances, F.array_min(distances)).cast("int")


@dataclass(frozen=True)
class PeerModel:
    """A fitted feature scaler and the peer group centroids, ordered by group number."""

    scaling: FeatureScaler
    group_means: list[Point]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to a single-row DataFrame."""
        return spark.range(1, numPartitions=1).select(
            F.lit(self.scaling.means).alias("feature_means"),
            F.lit(self.scaling.factors).alias("feature_factors"),
            F.lit(self.group_means).alias("group_means"),
        )

    @classmethod
    def from_frame(cls, model_df: DataFrame) -> "PeerModel":
        row = model_df.first()
        return cls(
            FeatureScaler(row.feature_means, row.feature_factors), row.group_means
        )

    def place(self, gold: DataFrame) -> DataFrame:
        """Assign accounts, including unseen ones, to the peer group with the nearest centroid."""
        distances = F.col("distances")
        assignment = {
            "peer_group": _nearest_centroid(distances),
            "distance": F.array_min(distances),
        }
        with_distances = build_profile_features(gold).withColumn(
            "distances", _centroid_distances(self.scaling, self.group_means)
        )
        return with_distances.withColumns(assignment).select("account_id", *assignment)


def _fit_best_centroids(
    features: DataFrame, scaler: FeatureScaler, num_groups: int, num_restarts: int
) -> list[Point]:
    """Return the centroids of the lowest-cost k-means run, since a single run may reach a poor local optimum."""
    if not any(scaler.factors):
        return [[0.0] * len(FEATURES)]
    vectors = features.select(
        array_to_vector(F.array(*scaler.columns())).alias("features")
    )

    def fit(seed: int) -> KMeansModel:
        return KMeans(k=num_groups, seed=seed, maxIter=50, tol=0.01).fit(vectors)

    with ThreadPoolExecutor(num_restarts) as pool:
        futures = [
            pool.submit(inheritable_thread_target(vectors.sparkSession)(fit), seed)
            for seed in range(num_restarts)
        ]
    best_model = min(
        (future.result() for future in futures),
        key=lambda model: model.summary.trainingCost,
    )
    return [centroid.tolist() for centroid in best_model.clusterCenters()]


def assign_peer_groups(
    gold: DataFrame, num_groups: int = 8, num_restarts: int = 4
) -> tuple[DataFrame, PeerModel]:
    """Cluster accounts into peer groups, numbered by descending size.

    Returns each account's group and distance from the group centroid, along with the fitted model.
    """
    features = materialize(build_profile_features(gold))
    scaler, _ = _compute_scaler_and_correlation(features)
    centroids = _fit_best_centroids(features, scaler, num_groups, num_restarts)
    with_distances = features.withColumn(
        "distances", _centroid_distances(scaler, centroids)
    )
    clustered = with_distances.withColumn(
        "cluster", _nearest_centroid(F.col("distances"))
    )
    mean = F.array(*map(F.avg, scaler.columns()))
    clusters = (
        clustered.groupBy("cluster")
        .agg(
            F.count("*").alias("size"),
            F.min("account_id").alias("least"),
            mean.alias("mean"),
        )
        .orderBy(F.desc("size"), "least")
        .take(num_groups)
    )
    model = PeerModel(scaler, [cluster.mean for cluster in clusters] or centroids)
    group_number = F.array_position(
        F.lit([cluster.cluster for cluster in clusters] or [1]), F.col("cluster")
    ).cast("int")
    distance = F.element_at(
        _centroid_distances(scaler, model.group_means), F.col("peer_group")
    ).alias("distance")
    return (
        clustered.withColumn("peer_group", group_number).select(
            "account_id", "peer_group", distance
        ),
        model,
    )
