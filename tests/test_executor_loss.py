"""Test that iterative jobs and jobs that use partition IDs return the same results after executor loss."""

import pytest

from ledgersift.plans import (
    guards,
    guards_sql,
    networks,
    networks_sql,
    reporting,
    reporting_sql,
)
from tests.compare import assert_matches_sql


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (guards.guard_calls, guards_sql.GUARD_CALLS),
        (reporting.discrepancy_evidence, reporting_sql.DISCREPANCY_EVIDENCE),
        (networks.transfer_networks, networks_sql.TRANSFER_NETWORKS),
    ],
    ids=["slices", "ranges", "passes"],
)
def test_results_match_sql_after_shuffle_output_loss(
    spark, awkward_data, configure, losing_executors, job, sql
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert_matches_sql(job(spark, awkward_data), awkward_data, sql)
