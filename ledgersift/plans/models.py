"""Jobs that train, save and apply models."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgersift.functions.ledger import TRANSACTION_KEY
from ledgersift.functions.screening import has_unsafe_label
from ledgersift.operators import classifiers, peers
from ledgersift.plans.layers import read_silver
from ledgersift.plans.medallion import risk_profiles
from ledgersift.sources.inputs import read_input
from ledgersift.sources.warehouse import Warehouse


def _train_and_score(
    classifier: classifiers.Classifier,
    train_df: DataFrame,
    inference_df: DataFrame,
    keys: Sequence[str],
    warehouse: Warehouse,
) -> DataFrame:
    """Train and save a new model version, then overwrite the score and evaluation metric tables."""
    model_path = f"{warehouse.path(f'{classifier.name}_models')}/{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"
    classifier.train(train_df, model_path)
    predictions = classifier.score(inference_df, model_path).select(
        *keys, "label", "score"
    )
    scores = warehouse.replace(f"{classifier.name}_scores", predictions)
    metrics = classifiers.ranking_metrics(scores).withColumn(
        "model_path", F.lit(model_path)
    )
    warehouse.replace(f"{classifier.name}_quality", metrics)
    return scores


def fraud_scores(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    last_training_step: int = 504,
) -> DataFrame:
    """Train a fraud model on labeled transactions through `last_training_step`, and score later or undated ones."""
    silver = read_silver(spark, data_dir).withColumnRenamed("is_actual_fraud", "label")
    in_train_period = F.col("step") <= last_training_step
    train_df = silver.where(in_train_period & F.col("label").isin(0, 1))
    inference_df = silver.where(~in_train_period | in_train_period.isNull())
    warehouse = warehouse or Warehouse.scratch(spark)
    scores = _train_and_score(
        classifiers.FRAUD_CLASSIFIER, train_df, inference_df, TRANSACTION_KEY, warehouse
    )
    return scores.select(*TRANSACTION_KEY, F.col("score").alias("fraud_score"))


def request_safety_scores(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    training_ends: datetime = datetime(2025, 3, 25, tzinfo=UTC),
) -> DataFrame:
    """Train on the safety classifier's labels, and score later requests and those it returned no reply for."""
    label = F.when(
        F.col("text").isNotNull(), has_unsafe_label(F.col("guard_reply")).cast("int")
    )
    requests = read_input(spark, data_dir, "text_requests").withColumn("label", label)
    is_train_candidate = (F.col("requested_at") < F.lit(training_ends)) & F.col(
        "guard_reply"
    ).isNotNull()
    train_df, inference_df = (
        requests.where(condition).select("request_id", "text", "label").distinct()
        for condition in (is_train_candidate & label.isNotNull(), ~is_train_candidate)
    )
    warehouse = warehouse or Warehouse.scratch(spark)
    scores = _train_and_score(
        classifiers.SAFETY_CLASSIFIER, train_df, inference_df, ["request_id"], warehouse
    )
    return scores.select("request_id", F.col("score").alias("unsafe_score"))


def account_peer_groups(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Cluster accounts into peer groups by behaviour, and save the model for assigning new accounts."""
    groups, model = peers.assign_peer_groups(risk_profiles(spark, data_dir))
    (warehouse or Warehouse.scratch(spark)).replace("peer_model", model.to_frame(spark))
    return groups


def account_anomaly_scores(
    spark: SparkSession, data_dir: str, threshold: float = peers.ANOMALY_THRESHOLD
) -> DataFrame:
    """Compute an unsupervised anomaly score for each risk profile relative to all accounts."""
    return peers.compute_anomaly_scores(risk_profiles(spark, data_dir), threshold)
