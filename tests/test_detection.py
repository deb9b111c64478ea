"""Test the detectors against hand-computed results, covering boundary values and custom thresholds."""

from ledgersift.operators import cycles, trails, typologies
from tests.compare import assert_rows, create_dataframe

TRANSACTIONS_SCHEMA = "step int, tx_type string, amount double, originator_id string, beneficiary_id string"


def _create_transfers_df(spark, *rows: tuple):
    """Build a transfers DataFrame from `(step, amount, originator, beneficiary)` tuples."""
    return create_dataframe(
        spark,
        [
            (step, "TRANSFER", float(amount), *parties)
            for step, amount, *parties in rows
        ],
        TRANSACTIONS_SCHEMA,
    )


def test_structuring_respects_amount_band_max_gap_and_min_count(spark):
    steps_and_amounts = [(1, 400), (3, 499.99), (4, 500), (6, 450), (9, 450), (9, 460)]
    transfers_df = _create_transfers_df(
        spark, *((step, amount, "A", "B") for step, amount in steps_and_amounts)
    )
    episodes_df = typologies.structuring_episodes(
        transfers_df, band=(400, 500), max_gap_steps=2, min_pieces=2
    )
    assert_rows(episodes_df, [("A", 1, 3, 2, 899.99, 1), ("A", 9, 9, 2, 910.0, 1)])


def test_fan_patterns_count_distinct_counterparties_per_day(spark):
    incoming = [
        (1, 1, "A", "H"),
        (2, 2, "A", "H"),
        (24, 4, "B", "H"),
        (25, 8, "C", "H"),
        (26, 8, "H", "H"),
    ]
    transfers_df = _create_transfers_df(
        spark, *incoming, (5, 3, "H", "A"), (6, 3, "H", "C")
    )
    assert_rows(
        typologies.detect_fan_patterns(transfers_df, min_partners=2),
        [("H", 1, 2, 2, 7.0, 6.0, "BOTH")],
    )


def test_incoming_transfer_ends_dormancy(spark):
    transfers_df = _create_transfers_df(
        spark, (1, 5, "A", "B"), (11, 7, "B", "A"), (20, 9, "A", "C")
    )
    assert_rows(
        typologies.dormant_reactivations(transfers_df, min_idle_steps=10),
        [("B", 11, 10, 7.0, None)],
    )


def test_outlier_threshold_is_exclusive_and_uses_exact_cents(spark):
    amounts = [0.89, 0.89, 1.0, 1.0, 1.11, 1.33, 1.34]
    transfers_df = _create_transfers_df(
        spark, *((step, amount, "A", "B") for step, amount in enumerate(amounts))
    )
    outliers_df = typologies.amount_outliers(
        transfers_df, min_score=3, min_transactions=7
    )
    assert_rows(
        outliers_df.select("amount", "median_amount", "median_deviation"),
        [(1.34, 1.0, 0.11)],
    )


def test_funding_prefers_latest_step_then_smallest_amount_then_lowest_sender_id(spark):
    inflows = [
        (5, 90, "earlier"),
        (6, 89.99, "too small"),
        (6, 100, "Y"),
        (6, 100, "X"),
        (7, 100.01, "too large"),
    ]
    transfers_df = _create_transfers_df(
        spark,
        *((*inflow, "M") for inflow in inflows),
        (8, 90, "same step", "M"),
        (8, 90, "M", "Z"),
    )
    assert_rows(
        trails.fundings(transfers_df), [(8, "TRANSFER", 90.0, "M", "Z", "X", 6, 100.0)]
    )


def test_traces_long_layering_chain_to_source(spark):
    transfers_df = _create_transfers_df(
        spark, *((hop * 24, 1000 - hop, f"A{hop}", f"A{hop + 1}") for hop in range(60))
    )
    chains_df = trails.trace_layering_chains(trails.fundings(transfers_df))
    assert_rows(
        chains_df.select("step", "depth", "source_account"),
        [(hop * 24, hop, "A0") for hop in range(1, 60)],
    )


def test_each_cycle_rotation_requires_increasing_steps(spark):
    legs = [
        (1, "A", "B"),
        (20, "A", "B"),
        (21, "B", "C"),
        (25, "C", "A"),
        (26, "A", "B"),
        (26, "B", "C"),
    ]
    round_trips_df = cycles.round_trips(
        _create_transfers_df(spark, *((step, 1, *parties) for step, *parties in legs)),
        max_steps=5,
    )
    assert_rows(round_trips_df, [("A", "B", "C", 20, 25), ("B", "C", "A", 21, 26)])


def test_trace_tracks_earliest_and_shortest_paths_independently(spark):
    legs = [
        (5, "S", "A"),
        (4, "A", "before"),
        (9, "A", "C"),
        (5, "A", "B"),
        (6, "B", "C"),
        (7, "C", "D"),
    ]
    transfers_df = _create_transfers_df(
        spark, *((step, 1, *parties) for step, *parties in legs)
    )
    flagged_df = transfers_df.withColumn(
        "is_system_flagged", (transfers_df["originator_id"] == "S").cast("int")
    )
    assert_rows(
        trails.trace_flagged_money(flagged_df),
        [("A", 5, 1), ("B", 5, 2), ("C", 6, 2), ("D", 7, 4)],
    )
