"""Jobs that monitor the live inputs for late data and drift."""

from pyspark.sql import DataFrame, SparkSession

from ledgersift.operators import cleanse, monitoring
from ledgersift.operators.deliveries import earliest_deliveries
from ledgersift.plans.layers import read_silver
from ledgersift.sources.inputs import read_input


def delivery_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival delays for the ledger feed and call log, and how many rows each watermark delay would drop."""
    return monitoring.compute_lateness(
        read_input(spark, data_dir, "ledger_feed"),
        read_input(spark, data_dir, "call_log"),
    )


def feed_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily per-column drift between the live feed and the baseline ledger used to set thresholds."""
    live_feed = earliest_deliveries(
        cleanse.valid_rows(read_input(spark, data_dir, "ledger_feed"))
    )
    return monitoring.compute_drift(
        read_silver(spark, data_dir), cleanse.with_audit_columns(live_feed)
    )
