"""Graph and similarity jobs that link accounts, so that related cases are investigated together."""

from pyspark.sql import DataFrame, SparkSession

from ledgersift.operators import lookalikes, networks
from ledgersift.plans.layers import read_transactions, read_valid_rows


def transfer_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into the connected components of the transfer graph."""
    return networks.transfer_networks(read_transactions(spark, data_dir))


def circular_flow_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the strongly connected components of the transfer graph, where money can flow in a cycle."""
    return networks.find_circular_flow_groups(read_transactions(spark, data_dir))


def transfer_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the transfer graph into densely connected communities that are small enough to investigate."""
    return networks.detect_transfer_communities(read_valid_rows(spark, data_dir))


def risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate risk scores from flagged to unflagged accounts, weighted by transfer amount."""
    return networks.propagate_risk(read_valid_rows(spark, data_dir))


def lookalike_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account pairs with similar beneficiary sets, a sign that one person controls both."""
    return lookalikes.find_lookalike_accounts(read_valid_rows(spark, data_dir))
