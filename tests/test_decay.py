"""Tests that the exponential moving average matches a day-by-day reference implementation."""

import random
from collections import defaultdict

from clickmill.days import DayRange
from clickmill.operators import decay
from clickmill.plans.warehouse import Warehouse
from clickmill.schemas import TABLES
from clickmill.sources.tables import create_local_df
from tests.support import day, collect_sorted_rows


def _make_state_and_counts(spark, state_rows, count_rows):
    return (
        create_local_df(spark, state_rows, TABLES["device_bundle_state"]),
        create_local_df(spark, count_rows, TABLES["device_bundle_counts"]),
    )


def _reference_decay_step(
    state_rows: list[tuple], count_rows: list[tuple], run_date
) -> list[tuple]:
    sums = defaultdict(lambda: [0, 0.0])
    for device, bundle, count, ymd in count_rows:
        if ymd == run_date:
            sums[device, bundle, None][0] += count or 0
    for row_idx, (device, bundle, average, _) in enumerate(state_rows):
        sums[device, bundle, row_idx if None in (device, bundle) else None][
            1
        ] += average
    return [
        (device, bundle, (2 * daily_count + 14 * previous_avg) / 16, run_date)
        for (device, bundle, _), (daily_count, previous_avg) in sums.items()
        if daily_count > 0 or previous_avg > 0.01
    ]


def test_multi_day_advance_exactly_matches_daily_steps(spark):
    rng = random.Random(5)
    last_offset = decay.DAYS_PER_PASS + 15
    column_values = [*"abcdefgh", None], [*"xyz", "", None], [None, -1, 0, 1, 1, 40]
    count_rows = [
        (*map(rng.choice, column_values), day(day_offset))
        for day_offset in rng.choices(range(-2, last_offset + 3), k=150)
    ]
    initial_state = [
        ("a", "x", 0.01, day(0)),
        *[("b", "x", 0.006, day(0)), (None, "x", 3.0, day(0))] * 2,
    ]

    expected, current_state = [], initial_state
    for day_offset in range(1, last_offset + 1):
        current_state = _reference_decay_step(
            current_state, count_rows, day(day_offset)
        )
        expected += current_state if day_offset >= 40 else []
    input_dfs = _make_state_and_counts(
        spark, [*initial_state, ("c", "x", 9.0, day(-1))], count_rows
    )
    result_df = decay.advance(*input_dfs, day(0), DayRange(day(40), day(last_offset)))
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        _make_state_and_counts(spark, expected, [])[0]
    )


def test_single_event_is_retained_for_nineteen_more_days(spark):
    state_df, counts_df = _make_state_and_counts(spark, [], [("a", "x", 1, day(1))])
    assert decay.get_starting_day(state_df, counts_df) == day(0)
    history = collect_sorted_rows(
        decay.advance(state_df, counts_df, day(0), DayRange(day(-3), day(30))),
        "ymd",
        "cnt",
    )
    assert history[0] == (day(1), 0.125) and history[-1][0] == day(20)


def test_retention_threshold_is_exclusive_and_null_keys_never_match(spark):
    state_rows = [
        ("at", "x", 0.01, day(0)),
        ("above", "x", 0.016, day(0)),
        ("a", None, 8.0, day(0)),
    ]
    input_dfs = _make_state_and_counts(spark, state_rows, [("a", None, 8, day(1))])
    result_df = decay.advance(*input_dfs, day(0), DayRange.ending(day(1)))
    assert collect_sorted_rows(result_df, "device_id", "cnt") == [
        ("a", 1.0),
        ("a", 7.0),
        ("above", 0.014),
    ]
    assert decay.advance(*input_dfs, day(0), DayRange.ending(day(0))).count() == 3
    assert decay.advance(*input_dfs, day(0), DayRange.ending(day(-1))).isEmpty()


def test_resumes_from_stored_state_and_rerun_is_idempotent(spark, tmp_path):
    state_df, counts_df = _make_state_and_counts(
        spark, [("a", "x", 64.0, day(0))], [("a", "x", 8, day(2))]
    )
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.advance_state(counts_df, state_df, day(0), DayRange.ending(day(1)))
    for _ in range(2):
        warehouse.advance_state(
            counts_df, state_df.limit(0), day(0), DayRange.ending(day(2))
        )
        assert collect_sorted_rows(warehouse.state.read(), "ymd", "cnt") == [
            (day(1), 56.0),
            (day(2), 50.0),
        ]
