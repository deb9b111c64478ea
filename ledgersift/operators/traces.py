"""Route validation and latency metrics for the execution traces of investigations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersift.functions.clock import floor_div, utc_date
from ledgersift.functions.screening import classifier_blocks
from ledgersift.operators.sketches import estimate_quantiles

# The investigation workflow: start and end nodes, allowed transitions and step limit.
FIRST_NODE = "input_guardrail"
LAST_NODE = "output_guardrail"
ALLOWED_TRANSITIONS = {
    "input_guardrail": ("supervisor",),
    "supervisor": ("auditor_worker", "output_guardrail"),
    "auditor_worker": ("tools", "supervisor"),
    "tools": ("auditor_worker",),
}
MAX_STEPS = 15

STEPS_PER_CHUNK = 100_000


def _count_invalid_transitions(sources: Column, targets: Column) -> Column:
    """Count the transitions from `sources[i]` to `targets[i + 1]` that are not in `ALLOWED_TRANSITIONS`."""

    def is_invalid(source: Column, index: Column) -> Column:
        target = F.get(targets, index + 1)
        allowed = [
            (source == node) & target.isin(*successors)
            for node, successors in ALLOWED_TRANSITIONS.items()
        ]
        return target.isNotNull() & ~F.greatest(*allowed)

    return F.array_size(F.filter(sources, is_invalid))


def validate_routes(
    steps: DataFrame, requests: DataFrame, steps_per_stretch: int = STEPS_PER_CHUNK
) -> DataFrame:
    """Validate each investigation's path against the allowed transitions, the input guardrail and the step limit.

    Very long traces are validated in chunks, and only the resulting path strings are concatenated.
    """
    nodes, chunks = F.col("nodes"), F.col("stretches")
    chunk = F.struct(
        "stretch_no",
        F.array_join(nodes, ">").alias("path"),
        F.element_at(nodes, 1).alias("first"),
        F.element_at(nodes, -1).alias("last"),
    )
    traces = (
        steps.groupBy(
            "request_id",
            floor_div(F.col("step_no"), steps_per_stretch).alias("stretch_no"),
        )
        .agg(
            F.sort_array(F.collect_set(F.struct("step_no", "node")))["node"].alias(
                "nodes"
            )
        )
        .groupBy("request_id")
        .agg(
            F.sort_array(F.collect_list(chunk)).alias("stretches"),
            F.sum(F.array_size(nodes)).cast("int").alias("step_count"),
            F.sum(_count_invalid_transitions(nodes, nodes)).alias("illegal_within"),
            F.max(F.exists(nodes, lambda node: node != FIRST_NODE)).alias(
                "passed_guard"
            ),
        )
    )
    invalid_start = (chunks[0]["first"] != FIRST_NODE).cast("int")
    invalid_count = (
        F.col("illegal_within")
        + _count_invalid_transitions(chunks["last"], chunks["first"])
        + invalid_start
    )
    breaches = requests.where(classifier_blocks(F.col("text"), F.col("guard_reply")))
    outcome = (
        F.when(F.col("is_breach") & F.col("passed_guard"), "GUARD_BYPASSED")
        .when(F.col("illegal_moves") > 0, "ILLEGAL_ROUTE")
        .when(F.col("step_count") > MAX_STEPS, "OVER_LIMIT")
        .when(F.col("is_breach"), "REJECTED")
        .when(F.element_at(chunks, -1)["last"] == LAST_NODE, "COMPLETED")
        .when(F.col("step_count") == MAX_STEPS, "TIMED_OUT")
        .otherwise("INCOMPLETE")
    )
    return (
        traces.join(
            breaches.select("request_id", F.lit(True).alias("is_breach")).distinct(),
            "request_id",
            "left",
        )
        .withColumns(
            {
                "path": F.array_join(chunks["path"], ">"),
                "illegal_moves": invalid_count.cast("int"),
            }
        )
        .select(
            "request_id",
            "path",
            "step_count",
            "illegal_moves",
            outcome.alias("outcome"),
        )
    )


def estimate_latency_quantiles(steps: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Estimate daily latency quantiles per node using `estimate_quantiles`."""
    timed_steps = (
        steps.where(F.col("duration_ms") >= 0)
        .distinct()
        .withColumn("run_date", utc_date("started_at"))
    )
    estimates = estimate_quantiles(
        timed_steps,
        ["node", "run_date"],
        "duration_ms",
        accuracy,
        p50_ms=0.5,
        p95_ms=0.95,
        p99_ms=0.99,
    )
    return estimates.withColumnsRenamed({"count": "steps", "max": "max_ms"})
