"""Test that jobs using per-task aggregation or generated row IDs return the same result after shuffle output is lost."""

import pytest

from ledgersift.llm import class_lm, jobs
from tests.compare import assert_rows, collect_rows


def _scores(spark, data_dir):
    docs = jobs.read_table(spark, data_dir, "documents")
    return class_lm.score(
        docs,
        class_lm.fit(docs, class_lm.ClusteringConfig(8, 50, 1, broadcast_words=200)),
    )


@pytest.mark.parametrize(
    "job", [jobs.without_repeated_passages, _scores], ids=["spans", "scores"]
)
def test_results_are_unchanged_after_shuffle_output_loss(
    spark, small_data, configure, request, job
):
    expected = collect_rows(job(spark, small_data))
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    request.getfixturevalue("losing_executors")
    assert_rows(job(spark, small_data), expected)
