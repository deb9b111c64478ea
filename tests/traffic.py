"""Counting the rows that the operators of a plan handle."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

from pyspark.sql import DataFrame, DataFrameWriter


def _count_subtree_rows(plan) -> Counter:
    kind = plan.getClass().getSimpleName().removesuffix("Exec")
    metrics = plan.metrics()
    if kind == "AdaptiveSparkPlan":
        return _count_subtree_rows(plan.executedPlan())
    if kind.endswith("QueryStage"):
        return _count_subtree_rows(plan.plan())
    metric = "shuffleRecordsWritten" if kind == "ShuffleExchange" else "numOutputRows"
    own = Counter(
        {kind: metrics.apply(metric).value() if metrics.contains(metric) else 0}
    )
    children = plan.children()
    return sum(
        (
            _count_subtree_rows(children.apply(number))
            for number in range(children.size())
        ),
        own,
    )


def count_rows_by_operator(result: DataFrame) -> Counter:
    """Run a plan, and give the rows that left each kind of physical operator."""
    execution = result.select("*")._jdf.queryExecution()
    execution.toRdd().count()
    return _count_subtree_rows(execution.executedPlan())


@contextmanager
def watching_writes() -> Iterator[Counter]:
    """Add up `rows_by_operator` over everything that is written inside."""
    total, start = Counter(), DataFrameWriter.__init__

    def watched(writer: DataFrameWriter, rows: DataFrame) -> None:
        total.update(count_rows_by_operator(rows))
        start(writer, rows)

    with mock.patch.object(DataFrameWriter, "__init__", watched):
        yield total
