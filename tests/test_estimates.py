from bisect import bisect_left, bisect_right

import pytest

from ledgersift.operators import sketches
from ledgersift.plans import estimates, estimates_sql
from tests.compare import collect_rows, fetch_sql_rows


def _assert_quantiles(quantiles, probabilities, values, rank_error):
    assert list(quantiles) == sorted(quantiles)
    for value, probability in zip(quantiles, probabilities, strict=True):
        assert value in values
        assert (
            bisect_left(values, value) <= (probability + rank_error) * len(values) + 1
        )
        assert (
            bisect_right(values, value) >= (probability - rank_error) * len(values) - 1
        )


def test_stored_sketches_estimate_active_accounts_within_five_percent(
    spark, awkward_data, warehouse
):
    approx_rows = sorted(
        collect_rows(estimates.approx_active_accounts(spark, awkward_data, warehouse))
    )
    exact_rows = sorted(
        fetch_sql_rows(awkward_data, estimates_sql.EXACT_ACTIVE_ACCOUNTS)
    )
    for row, exact_row in zip(approx_rows, exact_rows, strict=True):
        assert row[0] == exact_row[0] and row[1:] == pytest.approx(
            exact_row[1:], rel=0.05, abs=2
        )
    last_day, *_, originators, beneficiaries = exact_rows[-1]
    weekly_counts = dict(
        collect_rows(
            sketches.estimate_active_accounts_between(
                warehouse.table("account_sketches"), last_day - 6, last_day
            )
        )
    )
    assert weekly_counts == pytest.approx(
        {"ORIGINATOR": originators, "BENEFICIARY": beneficiaries}, rel=0.05, abs=2
    )


def test_amount_quantiles_are_within_rank_error(spark, medium_data):
    amounts = dict(fetch_sql_rows(medium_data, estimates_sql.SORTED_AMOUNTS))
    approx_rows = collect_rows(estimates.approx_amount_quantiles(spark, medium_data))
    assert {row[:2] for row in approx_rows} == {
        (tx_type, len(values)) for tx_type, values in amounts.items()
    }
    for tx_type, _, *quantiles in approx_rows:
        _assert_quantiles(quantiles, [0.5, 0.9, 0.99, 0.999], amounts[tx_type], 0.0005)


def test_latency_quantiles_are_within_rank_error(spark, awkward_data):
    durations = {
        row[:2]: row[2]
        for row in fetch_sql_rows(awkward_data, estimates_sql.SORTED_DURATIONS)
    }
    approx_rows = collect_rows(estimates.node_latency_quantiles(spark, awkward_data))
    exact_stats = {(*key, len(values), values[-1]) for key, values in durations.items()}
    assert {(*row[:3], row[-1]) for row in approx_rows} == exact_stats
    for row in approx_rows:
        _assert_quantiles(row[3:6], [0.5, 0.95, 0.99], durations[row[:2]], 0.002)
