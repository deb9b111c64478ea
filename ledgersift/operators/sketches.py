"""Approximate aggregations using bounded-size sketches. Input rows must be valid but need no deduplication.

Each scan task builds its own partial sketches. They are merged in two stages, so that no single task
has to merge them all.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgersift.functions.ledger import day_of

SIDES = {"ORIGINATOR": "originator_id", "BENEFICIARY": "beneficiary_id"}

# Number of first-stage merge groups: roughly the square root of the task count for a 100 TB scan.
_NUM_SALT_BUCKETS = 1_024


def _partition_salt() -> Column:
    return (F.spark_partition_id() % _NUM_SALT_BUCKETS).alias("branch")


def estimate_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    accuracy: int,
    **quantiles: float,
) -> DataFrame:
    """Estimate the named quantiles of a double or bigint `value_col` per key, with its exact `count` and `max`.

    Each quantile is a value from the input. It comes from a KLL sketch, sized so that a rank error of
    `1 / accuracy` is more than three standard errors.
    """
    dtype = dict(df.dtypes)[value_col]
    sketch_size = F.lit(4 * accuracy)
    sketch = F.call_function(f"kll_sketch_agg_{dtype}", value_col, sketch_size).alias(
        "sketch"
    )
    merged = F.call_function(f"kll_merge_agg_{dtype}", "sketch", sketch_size)
    estimates = F.call_function(
        f"kll_sketch_get_quantile_{dtype}", merged, F.lit(list(quantiles.values()))
    )
    return (
        df.select(*keys, value_col, _partition_salt())
        .groupBy(*keys, "branch")
        .agg(F.count("*").alias("count"), F.max(value_col).alias("max"), sketch)
        .groupBy(*keys)
        .agg(
            F.sum("count").alias("count"),
            F.max("max").alias("max"),
            estimates.alias("estimates"),
        )
        .select(
            *keys,
            "count",
            *(
                F.col("estimates")[index].alias(name)
                for index, name in enumerate(quantiles)
            ),
            "max",
        )
    )


def build_daily_account_sketches(df: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Build one HyperLogLog sketch per day and role. The default size is 16 KB, with a standard error of 0.8%."""
    return (
        df.where(F.col("step").isNotNull())
        .select(day_of(F.col("step")).alias("day"), *SIDES.values(), _partition_salt())
        .groupBy("day", "branch")
        .agg(
            *(
                F.hll_sketch_agg(column, lg_config_k).alias(role)
                for role, column in SIDES.items()
            )
        )
        .groupBy("day")
        .agg(*(F.hll_union_agg(role).alias(role) for role in SIDES))
        .unpivot("day", list(SIDES), "role", "sketch")
    )


def estimate_active_accounts_between(
    sketches: DataFrame, first_day: int, last_day: int
) -> DataFrame:
    """Estimate the number of distinct accounts per role over an inclusive range of days."""
    account_count = F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("accounts")
    return (
        sketches.where(F.col("day").between(first_day, last_day))
        .groupBy("role")
        .agg(account_count)
    )


def estimate_active_accounts(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing 7-day distinct counts of originators and beneficiaries."""
    age = F.col("age")

    def estimate_distinct(role: str, days: int) -> Column:
        return F.hll_sketch_estimate(
            F.hll_union_agg(
                F.when((F.col("role") == role) & (age < days), F.col("sketch"))
            )
        )

    return (
        sketches.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .groupBy((F.col("day") + age).alias("day"))
        .agg(
            (F.min(age) == 0).alias("has_rows"),
            estimate_distinct("ORIGINATOR", 1).alias("originators"),
            estimate_distinct("BENEFICIARY", 1).alias("beneficiaries"),
            estimate_distinct("ORIGINATOR", 7).alias("originators_7d"),
            estimate_distinct("BENEFICIARY", 7).alias("beneficiaries_7d"),
        )
        .where("has_rows")
        .drop("has_rows")
    )


def estimate_amount_quantiles(df: DataFrame, accuracy: int = 5_000) -> DataFrame:
    """Estimate amount quantiles per transaction type using `estimate_quantiles`."""
    estimates = estimate_quantiles(
        df, ["tx_type"], "amount", accuracy, p50=0.5, p90=0.9, p99=0.99, p999=0.999
    )
    return estimates.withColumnRenamed("count", "row_count").drop("max")


def find_heavy_hitters(df: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find accounts that appear in at least `min_share` of all rows on one side. `min_share` must be at least 0.0002.

    Frequent-items sketches undercount an account by less than half that share, so every heavy hitter
    ranks in the top `4 / min_share` for its side. A second scan counts only those candidates, which
    avoids shuffling all of the ledger's accounts.
    """
    parties = (
        df.select(*SIDES.values())
        .toDF(*SIDES)
        .unpivot([], list(SIDES), "side", "party")
    )
    top_k = F.call_function(
        "approx_top_k",
        "party",
        F.lit(round(4 / min_share)),
        F.lit(round(32 / min_share)),
    )
    rank_window = Window.partitionBy("side").orderBy(F.desc("weight"), "party")
    candidates = (
        parties.select("*", _partition_salt())
        .groupBy("side", "branch")
        .agg(top_k.alias("frequent"))
        .select("side", F.inline("frequent"))
        .groupBy("side", F.col("item").alias("party"))
        .agg(F.sum("count").alias("weight"))
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= round(4 / min_share))
        .select("side", "party", F.col("party").alias("account_id"))
    )
    return (
        parties.join(F.broadcast(candidates), ["side", "party"], "left")
        .groupBy("side", "account_id")
        .agg(F.count("*").alias("estimated_rows"))
        .withColumn(
            "total_rows", F.sum("estimated_rows").over(Window.partitionBy("side"))
        )
        .where(
            F.col("account_id").isNotNull()
            & (F.col("estimated_rows") / F.col("total_rows") >= min_share)
        )
    )
