"""Logistic regression classifiers for transaction fraud and malicious requests, trained on logged labels."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgersift.functions.ledger import STEPS_PER_DAY
from ledgersift.functions.money import HALF_CENT, is_finite
from ledgersift.functions.screening import DEFAULT_RULES
from ledgersift.functions.text import ascii_lower
from ledgersift.operators.evaluation import with_computed_once
from ledgersift.sources.scratch import materialize

NUM_TEXT_FEATURES = 2**16
_SCORE_BINS = 100_000


def with_transaction_features(silver: DataFrame) -> DataFrame:
    """Add a `features` vector derived from each transaction's own columns, excluding both fraud labels."""
    amount = F.col("amount")
    old_balance = F.col("old_balance_orig")
    # Apply log1p twice so that a few outliers from data entry errors don't dominate.
    log_amount = F.log1p(F.log1p(F.coalesce(amount, F.lit(0.0))))
    balance_fraction = F.when(
        is_finite(old_balance) & (old_balance > 0),
        F.least(amount / old_balance, F.lit(1.0)),
    )
    dest_balance_change = F.col("new_balance_dest") - F.col("old_balance_dest")
    # These features only apply to outgoing transfers and withdrawals.
    features = {
        "money leaves": F.lit(1),
        "by transfer": F.col("tx_type") == "TRANSFER",
        "size": log_amount,
        "share of the balance": balance_fraction,
        "root of that share": F.sqrt(balance_fraction),
        "balance unknown": balance_fraction.isNull(),
        "account emptied": F.col("new_balance_orig") == 0,
        "originator off": F.col("orig_balance_discrepancy") >= HALF_CENT,
        "beneficiary was empty": F.col("old_balance_dest") == 0,
        "beneficiary off": F.abs(dest_balance_change - amount) >= HALF_CENT,
        "whole hundreds": amount % 100 == 0,
        "at night": F.pmod(F.col("step"), F.lit(STEPS_PER_DAY)) <= 6,
    }
    values = [
        F.coalesce(expr.cast("double") * F.col("is_high_risk_tx_type"), F.lit(0.0))
        for expr in features.values()
    ]
    return silver.withColumn("features", array_to_vector(F.array(log_amount, *values)))


def with_text_features(requests: DataFrame) -> DataFrame:
    """Add a `features` vector of hashed words, symbols, bigrams and screening rule violations.

    The features ignore ASCII case, leading and trailing spaces, and the values of numbers.
    """
    text = F.col("plain_text")
    tokens = F.col("tokens")
    bigrams = F.transform(
        tokens, lambda token, index: F.concat_ws(" ", token, F.get(tokens, index + 1))
    )
    rule_flags = F.array_compact(
        F.array(
            *(F.when(flag, name) for name, flag in DEFAULT_RULES.flags(text).items())
        )
    )
    normalized = with_computed_once(
        requests, plain_text=ascii_lower(F.trim(F.coalesce("text", F.lit(""))))
    )
    tokens_expr = F.regexp_extract_all(
        F.regexp_replace(text, "[0-9]+", "0"), F.lit(r"\w+|\S"), 0
    )
    tokenized = with_computed_once(normalized, tokens=tokens_expr).withColumn(
        "terms", F.concat(tokens, bigrams, rule_flags)
    )
    hashing_tf = HashingTF(
        inputCol="terms",
        outputCol="features",
        numFeatures=NUM_TEXT_FEATURES,
        binary=True,
    )
    return hashing_tf.transform(tokenized).select(*requests.columns, "features")


@dataclass(frozen=True)
class Classifier:
    """Logistic regression over the features added by `featurize`. Rows with a null `subject` column score 0."""

    name: str
    subject: str
    featurize: Callable[[DataFrame], DataFrame]
    regularization: float
    standardize: bool

    def train(self, examples: DataFrame, model_path: str) -> None:
        """Fit the model on a binary `label` (0 or 1) and save it to a new directory."""
        # Laplace smoothing: one empty example per class allows fitting when a class is missing from the data.
        prior = examples.sparkSession.range(2, numPartitions=1).select(
            F.col("id").cast("int").alias("label")
        )
        training = self.featurize(examples.unionByName(prior, allowMissingColumns=True))
        estimator = LogisticRegression(
            regParam=self.regularization,
            standardization=self.standardize,
            maxIter=50,
            tol=1e-4,
        )
        estimator.fit(materialize(training.select("features", "label"))).save(
            model_path
        )

    def score(self, df: DataFrame, model_path: str) -> DataFrame:
        """Add `score`, the saved model's predicted probability of label 1."""
        predictions = LogisticRegressionModel.load(model_path).transform(
            self.featurize(df)
        )
        score = F.when(F.col(self.subject).isNull(), 0.0).otherwise(
            vector_to_array("probability")[1]
        )
        return predictions.select(*df.columns, score.alias("score"))


FRAUD_CLASSIFIER = Classifier(
    "fraud", "amount", with_transaction_features, regularization=1e-4, standardize=True
)
SAFETY_CLASSIFIER = Classifier(
    "safety", "text", with_text_features, regularization=1e-2, standardize=False
)


def ranking_metrics(scored: DataFrame) -> DataFrame:
    """Return one row with class counts, ROC AUC and average precision for scores between 0 and 1.

    AUC is null unless both classes are present. Curves are computed over fixed score bins rather than rows.
    """
    label = F.col("label")
    bins = scored.groupBy(F.floor(F.col("score") * _SCORE_BINS).alias("bin")).agg(
        F.count_if(label == 1).alias("hits"), F.count_if(label == 0).alias("misses")
    )
    score_window = Window.orderBy(F.desc("bin"))
    positives = F.col("hits")
    negatives = F.col("misses")
    cumulative_positives = F.sum(positives).over(score_window)
    curves = bins.withColumns(
        {
            "pairs_in_order": negatives * (cumulative_positives - positives / 2),
            "precision": F.try_divide(
                cumulative_positives, F.sum(positives + negatives).over(score_window)
            ),
        }
    )
    return curves.agg(
        F.sum(positives).alias("positives"),
        F.sum(negatives).alias("negatives"),
        F.try_divide(
            F.sum("pairs_in_order"), F.sum(positives).cast("double") * F.sum(negatives)
        ).alias("area_under_roc"),
        F.try_divide(F.sum(positives * F.col("precision")), F.sum(positives)).alias(
            "average_precision"
        ),
    )
