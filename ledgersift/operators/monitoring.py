"""Monitor late-arriving data and distribution drift, to validate the assumptions that other jobs rely on."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersift.functions.clock import (
    MICROS_PER_SECOND,
    floor_div,
    micros_between,
    utc_date,
)
from ledgersift.functions.ledger import START_EPOCH_HOUR
from ledgersift.functions.money import is_finite, round_to_cents
from ledgersift.operators.skew import running_max, running_sum, skew_join, with_running
from ledgersift.sources.scratch import materialize

CATEGORY_COLUMNS = ("tx_type", "is_system_flagged")
MONEY_COLUMNS = (
    "amount",
    "old_balance_orig",
    "new_balance_orig",
    "old_balance_dest",
    "new_balance_dest",
    "orig_balance_discrepancy",
)

_DELAYS_PER_BLOCK = 100_000
_SERIES_KEYS = ["feed_date", "column_name"]


def _ceil_to_seconds(micros: Column) -> Column:
    return -floor_div(-micros, MICROS_PER_SECOND)


def compute_lateness(feed: DataFrame, call_log: DataFrame) -> DataFrame:
    """Count arrivals per source and delay in seconds, with what that allowed lateness would drop and keep.

    Delay is measured from the end of the step for feed records, and from the call time for calls.
    Early arrivals have a delay of 0. Feed records without a step are grouped into one row with a
    null delay and are excluded from the shares.
    """
    step_end = (F.col("step").cast("long") + START_EPOCH_HOUR) * 3600
    feed_delays = feed.select(
        F.lit("ledger_feed"), _ceil_to_seconds(F.unix_micros("received_at")) - step_end
    )
    call_delays = call_log.select(
        "call_id", _ceil_to_seconds(micros_between("ts", "logged_at")).alias("delay")
    ).distinct()
    delay = F.col("delay_seconds")
    arrivals = F.col("arrivals")
    counts = materialize(
        feed_delays.union(call_delays.select(F.lit("call_log"), "delay"))
        .toDF("source", "delay_seconds")
        .groupBy("source", F.when(delay < 0, 0).otherwise(delay).alias("delay_seconds"))
        .agg(F.count("*").alias("arrivals"))
    )
    known_delays = counts.where(delay.isNotNull())
    cumulative = with_running(
        known_delays,
        ["source"],
        [delay],
        floor_div(delay, _DELAYS_PER_BLOCK),
        kept=running_sum(arrivals),
    )
    metrics = {
        "later_arrivals": F.col("total") - F.col("kept"),
        "kept_share": F.col("kept") / F.col("total"),
    }
    return (
        skew_join(
            cumulative,
            known_delays.groupBy("source").agg(F.sum(arrivals).alias("total")),
            ["source"],
        )
        .withColumns(metrics)
        .select(*counts.columns, *metrics)
        .unionByName(counts.where(delay.isNull()), allowMissingColumns=True)
    )


def _value_counts(df: DataFrame) -> DataFrame:
    """Count each `category` or `money` value per date and column. Both are null for missing values."""

    def build_entry(
        name: str, category: Column | None = None, money: Column | None = None
    ) -> Column:
        values = F.lit(category).cast("string").alias("category"), F.lit(money).cast(
            "double"
        ).alias("money")
        return F.struct(F.lit(name).alias("column_name"), *values)

    entries = [build_entry(name, category=F.col(name)) for name in CATEGORY_COLUMNS]
    entries += [
        build_entry(name, money=F.when(is_finite(F.col(name)), round_to_cents(name)))
        for name in MONEY_COLUMNS
    ]
    return (
        df.select("feed_date", F.inline(F.array(*entries)))
        .groupBy(*_SERIES_KEYS, "category", "money")
        .count()
    )


def _total_variation_distances(counts: DataFrame, sample_sizes: DataFrame) -> DataFrame:
    """Compute the total variation distance per date and column.

    Both distributions sum to 1, so this is the sum of the positive differences between live and baseline shares.
    """
    is_baseline = F.col("feed_date").isNull()
    baseline = counts.where(is_baseline).select(
        "column_name", "category", F.col("count").alias("expected")
    )
    joined = skew_join(
        counts.where(~is_baseline), baseline, ["column_name", "category"], "left"
    )
    share_diff = F.col("count") / F.col("live_values") - F.coalesce(
        "expected", F.lit(0)
    ) / F.col("baseline_values")
    distance = F.sum(F.greatest(share_diff, F.lit(0.0))).alias("distance")
    return (
        skew_join(joined, sample_sizes, _SERIES_KEYS)
        .groupBy(*_SERIES_KEYS)
        .agg(distance)
    )


def _ks_distances(counts: DataFrame, sample_sizes: DataFrame) -> DataFrame:
    """Compute the Kolmogorov-Smirnov distance per date and column.

    The largest CDF difference occurs at or just below a live value. A single sorted pass ranks the
    live values of all dates against the baseline, which avoids replicating the baseline per date.
    """
    is_baseline = F.col("feed_date").isNull()
    count = F.col("count")
    ranked = with_running(
        counts,
        ["column_name"],
        ["money", "feed_date"],
        baseline_rank=running_sum(F.when(is_baseline, count).otherwise(0)),
        nearest=running_max(F.when(is_baseline, F.struct("money", "count"))),
    )
    live = with_running(
        ranked.where(~is_baseline),
        _SERIES_KEYS,
        ["money"],
        live_rank=running_sum(count),
    )
    baseline_ties = F.when(
        F.col("nearest.money") == F.col("money"), F.col("nearest.count")
    ).otherwise(0)

    def compute_cdf_diff(
        live_offset: Column | int, baseline_offset: Column | int
    ) -> Column:
        live_cdf = (F.col("live_rank") - live_offset) / F.col("live_values")
        return F.abs(
            live_cdf
            - (F.col("baseline_rank") - baseline_offset) / F.col("baseline_values")
        )

    distance = F.max(
        F.greatest(compute_cdf_diff(0, 0), compute_cdf_diff(count, baseline_ties))
    ).alias("distance")
    return (
        skew_join(live, sample_sizes, _SERIES_KEYS).groupBy(*_SERIES_KEYS).agg(distance)
    )


def compute_drift(baseline: DataFrame, live: DataFrame) -> DataFrame:
    """Compute the exact distance between live and baseline distributions, per column and UTC date of `received_at`.

    Null, NaN and infinite values are reported as missing rates and excluded from `distance`,
    which ranges from 0 to 1 and is null if either side has no valid values.
    """
    live_with_date = live.withColumn("feed_date", utc_date("received_at"))
    counts = materialize(
        _value_counts(baseline.unionByName(live_with_date, allowMissingColumns=True))
    )
    is_baseline = F.col("feed_date").isNull()
    is_category = F.isnotnull("category")
    is_money = F.isnotnull("money")
    valid_count = F.sum(F.when(is_category | is_money, F.col("count")).otherwise(0))
    totals = counts.groupBy(*_SERIES_KEYS).agg(
        F.sum("count").alias("live_rows"), valid_count.alias("live_values")
    )
    baseline_totals = (
        totals.where(is_baseline)
        .drop("feed_date")
        .toDF("column_name", "baseline_rows", "baseline_values")
    )
    sample_sizes = materialize(
        totals.where(~is_baseline).join(baseline_totals, "column_name", "left")
    )

    def compute_missing_rate(side: str) -> Column:
        return (
            (F.col(f"{side}_rows") - F.col(f"{side}_values")) / F.col(f"{side}_rows")
        ).alias(f"{side}_missing")

    nonzero_sizes = sample_sizes.where(
        (F.col("live_values") > 0) & (F.col("baseline_values") > 0)
    )
    distances = _total_variation_distances(counts.where(is_category), nonzero_sizes)
    distances = distances.union(_ks_distances(counts.where(is_money), nonzero_sizes))
    drift = sample_sizes.join(distances, _SERIES_KEYS, "left")
    return drift.select(
        *_SERIES_KEYS,
        "live_rows",
        compute_missing_rate("baseline"),
        compute_missing_rate("live"),
        "distance",
    )
