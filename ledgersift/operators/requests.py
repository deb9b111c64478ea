"""Screen free-text requests and extract account mentions. Duplicate requests are counted once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersift.functions import screening
from ledgersift.functions.screening import DEFAULT_RULES, ScreeningRules
from ledgersift.functions.text import account_ids


def screen(requests: DataFrame, rules: ScreeningRules = DEFAULT_RULES) -> DataFrame:
    """Deduplicate requests and add a flag per attack type and the resulting verdict."""
    flags = rules.flags(F.col("text"))
    is_breach = F.greatest(*flags)
    verdict_columns = {
        "verdict": F.when(is_breach, "UNSAFE").otherwise("SAFE"),
        "is_security_breach": is_breach,
    }
    return requests.withColumns(flags).distinct().withColumns(verdict_columns)


def compare_with_classifier(
    requests: DataFrame, rules: ScreeningRules = DEFAULT_RULES
) -> DataFrame:
    """Return the safety classifier's verdict for each request and whether the screening rules agree."""
    text, reply = F.col("text"), F.col("guard_reply")
    blocked_by_classifier = F.col("is_security_breach")
    blocked_by_rules = F.col("breaks_rules")
    blocked_by = (
        F.when(blocked_by_classifier & blocked_by_rules, "BOTH")
        .when(blocked_by_classifier, "CLASSIFIER_ONLY")
        .when(blocked_by_rules, "RULES_ONLY")
        .otherwise("NEITHER")
    )
    decisions = requests.select(
        "request_id",
        screening.classifier_verdict(text, reply).alias("verdict"),
        screening.classifier_blocks(text, reply).alias("is_security_breach"),
        rules.is_breach(text).alias("breaks_rules"),
    )
    return (
        decisions.distinct().withColumn("blocked_by", blocked_by).drop("breaks_rules")
    )


def count_account_mentions(requests: DataFrame) -> DataFrame:
    """Count mentions per request and account. A request with no mentions gets a null `account_id`."""
    return (
        requests.select("request_id", account_ids(F.col("text")).alias("ids"))
        .dropDuplicates(["request_id"])
        .select("request_id", F.explode_outer("ids").alias("account_id"))
        .groupBy("request_id", "account_id")
        .agg(F.count("account_id").cast("int").alias("mentions"))
    )
