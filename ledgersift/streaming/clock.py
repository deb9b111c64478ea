"""Arrival-time watermarks, the end-of-input sentinel and streaming deduplication."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sentinel arrival time that marks the end of input, in epoch microseconds. Later than any real timestamp.
END_OF_INPUT = 9 * 10**18


def build_end_of_input_record(template_df: DataFrame, arrival_col: str) -> DataFrame:
    """Build the sentinel record that a producer sends last to close all windows and flush buffered rows."""
    sentinel_time = F.timestamp_micros(F.lit(END_OF_INPUT)).alias(arrival_col)
    sentinel_df = template_df.sparkSession.range(1, numPartitions=1).select(
        sentinel_time
    )
    return template_df.limit(0).unionByName(sentinel_df, allowMissingColumns=True)


def is_end_of_input(arrival_col: str) -> Column:
    """Return whether a row is the end-of-input sentinel, whose other columns are all null."""
    return F.unix_micros(arrival_col) == END_OF_INPUT


def with_arrival_watermark(
    events_df: DataFrame,
    event_time_col: str,
    arrivals_df: DataFrame,
    arrival_col: str,
    max_late_seconds: float,
) -> DataFrame:
    """Add a watermark to `events_df` that trails the latest arrival time by the allowed lateness.

    `arrivals_df` is the unfiltered stream, in arrival order. Late rows must already be filtered out
    of `events_df`. An event-time watermark would stall while all rows are filtered out, and a single
    far-future timestamp would make it drop valid rows.
    """
    # The extra second keeps rows that tie with the latest arrival but come in the next batch.
    watermark_df = arrivals_df.select(
        F.col(arrival_col).alias(event_time_col)
    ).withWatermark(event_time_col, f"{max_late_seconds + 1} seconds")
    # This filter drops every row. Spark cannot push it below the watermark, which must see every arrival.
    empty_watermark_df = watermark_df.where(
        F.unix_micros(event_time_col) > END_OF_INPUT
    )
    return empty_watermark_df.unionByName(events_df, allowMissingColumns=True)


def deduplicate_on_watermark(events_df: DataFrame) -> DataFrame:
    """Deduplicate rows, emitting each once the watermark passes it. Requires append output mode.

    Unlike streaming `dropDuplicates`, this partially aggregates before the shuffle, so a heavily
    duplicated row does not cause skew.
    """
    return events_df.groupBy(*events_df.columns).count().drop("count")


def deduplicate_first_seen(
    df: DataFrame, keys: Sequence[str], fields: Column
) -> DataFrame:
    """Deduplicate by key, keeping the minimum `fields` struct from the key's first batch. Requires update output mode.

    Streaming `dropDuplicates` keeps an arbitrary row and shuffles all of a key's duplicates to one task.
    This aggregates them before the shuffle, and treats a key as new if it has appeared in only one batch.
    """
    return (
        df.select(
            *keys, fields.alias("fields"), F.current_timestamp().alias("batch_time")
        )
        .groupBy(*keys)
        .agg(
            F.min("fields").alias("first"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
        .where("is_new")
        .select(*keys, "first.*")
    )
