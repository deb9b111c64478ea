"""Round-trip detection: funds that return to the sender through one or two intermediate accounts.

Cycles are detected on distinct account pairs first, and only then filtered by timing. A cycle is
represented as an array of `legs`, each with its `source` and the `steps` at which transfers occurred.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersift.operators.cleanse import dated_transfers
from ledgersift.operators.evaluation import with_computed_once
from ledgersift.operators.graphs import ENDS, join_node_attributes
from ledgersift.operators.skew import skew_join
from ledgersift.sources.scratch import materialize


def _two_leg_cycles(edges: DataFrame) -> DataFrame:
    pairs = edges.groupBy(F.least(*ENDS), F.greatest(*ENDS))
    legs = pairs.agg(F.collect_list(F.struct("source", "steps")).alias("legs")).select(
        "legs"
    )
    return legs.where(F.array_size("legs") == 2)


def _three_leg_cycles(edges: DataFrame, max_steps: int) -> DataFrame:
    """Enumerate each directed triangle once, pruning some whose legs are too far apart in time.

    Each triangle is enumerated from its lowest-degree node. A node has at most O(sqrt(edge count))
    higher-degree neighbours, which avoids pairing up all the neighbours of a hub.
    """

    def select_legs(
        rows: DataFrame, source_col: str, target_col: str, leg_col: str
    ) -> DataFrame:
        return rows.select(*ENDS, F.struct("source", "steps")).toDF(
            source_col, target_col, leg_col
        )

    def starts_within_window(leg: str, other: str) -> Column:
        return (
            F.array_min(f"{leg}.steps").cast("long") - F.array_max(f"{other}.steps")
            <= max_steps
        )

    degrees = (
        edges.select(F.explode(F.array(*ENDS)).alias("node")).groupBy("node").count()
    )
    ranked = join_node_attributes(
        edges, degrees.select("node", F.struct("count", "node").alias("rank"))
    )
    oriented = materialize(
        ranked.select(
            *edges.columns, (F.col("source_rank") < F.col("target_rank")).alias("up")
        )
    )
    outgoing = select_legs(oriented.where("up"), "corner", "second", "outward")
    incoming = select_legs(oriented.where(~F.col("up")), "third", "corner", "homeward")
    wedges = skew_join(outgoing, incoming, ["corner"]).where(
        (F.col("second") != F.col("third"))
        & starts_within_window("outward", "homeward")
        & starts_within_window("homeward", "outward")
    )
    triangles = skew_join(
        wedges, select_legs(oriented, "second", "third", "across"), ["second", "third"]
    )
    return triangles.select(F.array("outward", "across", "homeward").alias("legs"))


def _earliest_round_trip(legs: Column, max_steps: int) -> Column:
    """Return the `start_step` and `return_step` of the earliest round trip within `max_steps`, or null."""

    def find_next_step(previous_step: Column, leg: Column) -> Column:
        return F.array_min(F.filter(leg["steps"], lambda step: step > previous_step))

    def build_trip(start_step: Column) -> Column:
        return_step = F.aggregate(F.slice(legs, 2, 2), start_step, find_next_step)
        return F.struct(
            start_step.alias("start_step"), return_step.alias("return_step")
        )

    trips = F.transform(legs[0]["steps"], build_trip)
    return F.array_min(
        F.filter(
            trips,
            lambda trip: trip["return_step"].cast("long") - trip["start_step"]
            <= max_steps,
        )
    )


def round_trips(rows: DataFrame, max_steps: int = 72) -> DataFrame:
    """Find transfer cycles with strictly increasing steps within `max_steps`. `rows` may contain duplicates."""
    edges = materialize(
        dated_transfers(rows.where(F.col("amount") > 0))
        .groupBy("originator_id", "beneficiary_id")
        .agg(F.collect_set("step"))
        .toDF(*ENDS, "steps")
    )
    legs = F.col("legs")
    leg_count = F.array_size("legs")
    rotations = F.transform(
        legs, lambda _, index: F.slice(F.concat(legs, legs), index + 1, leg_count)
    )
    cycles = _two_leg_cycles(edges).union(_three_leg_cycles(edges, max_steps))
    rotated = cycles.select(F.explode(rotations).alias("legs"))
    trips = with_computed_once(
        rotated, trip=_earliest_round_trip(legs, max_steps)
    ).where(F.col("trip").isNotNull())
    return trips.select(
        legs[0]["source"].alias("account_id"),
        legs[1]["source"].alias("first_hop"),
        F.get(legs, 2)["source"].alias("second_hop"),
        "trip.*",
    )
