"""Test that every job with a reference SQL query matches it exactly on dirty data."""

import importlib
import importlib.util

import pyarrow.parquet as pq
import pytest

from ledgersift.plans.catalog import all_jobs
from ledgersift.sources.inputs import SCHEMAS
from tests.compare import assert_matches_sql


def _sql_for(job) -> str | None:
    module_name = f"{job.__module__}_sql"
    if importlib.util.find_spec(module_name):
        return getattr(importlib.import_module(module_name), job.__name__.upper(), None)
    return None


@pytest.mark.parametrize(
    "name", [name for name, job in all_jobs().items() if _sql_for(job)]
)
def test_job_matches_reference_sql(spark, awkward_data, configure, name):
    job = all_jobs()[name]
    configure({"spark.sql.codegen.wholeStage": "true"})
    if name.endswith("_stream"):
        configure({"spark.sql.shuffle.partitions": "2"})
    assert_matches_sql(job(spark, awkward_data), awkward_data, _sql_for(job))


@pytest.mark.parametrize(
    "name",
    [
        "medallion_refresh",
        "daily_risk_summary",
        "flag_effectiveness",
        "guard_calls",
        "transfer_networks",
        "feed_drift",
    ],
)
def test_job_matches_reference_sql_on_empty_tables(spark, small_data, tmp_path, name):
    for table in SCHEMAS:
        pq.write_table(
            pq.read_schema(f"{small_data}/{table}.parquet").empty_table(),
            tmp_path / f"{table}.parquet",
        )
    job = all_jobs()[name]
    assert_matches_sql(job(spark, str(tmp_path)), str(tmp_path), _sql_for(job))
