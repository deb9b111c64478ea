from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from ledgersift.session import default_settings
from ledgersift.sources import scratch


def test_snapshots_use_checkpoint_root_and_are_deleted_on_scope_exit(spark):
    checkpoint_root = Path(urlparse(scratch.get_checkpoint_root(spark)).path)
    with scratch.scratch_scope(spark):
        snapshot = scratch.snapshot(spark.range(5), total=F.sum("id"))
        files = [Path(urlparse(uri).path) for uri in snapshot.rows.inputFiles()]
        assert snapshot.metrics == {"total": 10} and snapshot.rows.count() == 5
        assert files and all(file.is_relative_to(checkpoint_root) for file in files)
    assert checkpoint_root.exists() and not any(file.exists() for file in files)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_root(mock_spark)


def test_default_settings_apply_only_to_unset_keys_and_revert_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with default_settings(spark, {configured_key: "99", unset_key: "7"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "7")
    assert spark.conf.get(unset_key, None) is None
