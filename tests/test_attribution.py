"""Tests for attribution window boundaries, null keys and duplicates."""

from unittest import mock

import pytest

from clickmill.days import DayRange
from clickmill.operators import attribution
from clickmill.plans.warehouse import Warehouse
from tests.support import day, collect_sorted_rows, table

INSTALL_DEFAULTS = {
    "click_source": 5,
    "install_conversion": 1,
    "event_conversion": 0,
    "revenue": 1.0,
    "h": 0,
}


@pytest.fixture
def clicks(spark):
    click_ids = [
        "first day",
        "last day",
        "too late",
        "too early",
        "wrong source",
        "twice",
        "twice",
        None,
    ]
    rows = [
        *({"click_id": click_id} for click_id in click_ids),
        {"click_id": "untracked", "click_source": 3},
    ]
    return table(spark, "click_log", rows, click_source=2, ymd=day(0), h=4)


@pytest.fixture
def callbacks(spark):
    arrivals = [
        ("first day", 0),
        ("last day", 15),
        ("too late", 16),
        ("too early", -1),
        ("twice", 2),
        ("twice", 2),
    ]
    rows = [
        {"click_id": click_id, "ymd": day(day_offset)}
        for click_id, day_offset in [*arrivals, (None, 0), ("untracked", 0)]
    ]
    rows.append({"click_id": "wrong source", "ymd": day(0), "click_source": None})
    return table(spark, "callback_log", rows, **INSTALL_DEFAULTS)


def test_window_is_inclusive_and_duplicate_keys_fan_out(clicks, callbacks):
    attributed_df = attribution.attribute_clicks(
        clicks, callbacks, DayRange.ending(day(0), 16)
    )
    assert collect_sorted_rows(attributed_df, "click_id", "revenue") == [
        (None, None),
        ("first day", 1.0),
        ("last day", 1.0),
        ("too early", None),
        ("too late", None),
        *[("twice", 1.0)] * 4,
        ("wrong source", None),
    ]


def test_per_click_attribution_deduplicates_callbacks(clicks, callbacks):
    per_click_df = (
        attribution.attribute_per_click(clicks, callbacks)
        .filter("converted = 1")
        .drop("ymd", "converted")
    )
    assert collect_sorted_rows(per_click_df) == [
        ("first day", 1, 0, 1.0),
        ("last day", 1, 15, 1.0),
        ("twice", 1, 2, 1.0),
    ]


def test_conversions_accumulate_with_click_age(clicks, callbacks):
    maturity = collect_sorted_rows(
        attribution.compute_conversion_maturity(clicks, callbacks),
        "age_days",
        "click_cnt",
        "convert_cnt",
    )
    assert maturity == [(age, 6, 1 + (age >= 2) + (age >= 15)) for age in range(16)]


def test_each_callback_has_exactly_one_outcome(clicks, callbacks):
    outcomes_df = (
        attribution.summarize_callback_outcomes(clicks, callbacks)
        .groupBy("outcome")
        .sum("callback_cnt")
    )
    assert dict(outcomes_df.collect()) == {
        "attributed": 4,
        "late": 1,
        "early": 1,
        "no_click": 2,
        "other_source": 1,
    }


def test_late_arriving_callback_replaces_unmatched_row_idempotently(
    spark, clicks, callbacks, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))

    def merge_and_get_revenue(day_offset: int) -> list[tuple]:
        warehouse.merge_night(clicks, callbacks, day(day_offset))
        return collect_sorted_rows(
            warehouse.attributed.read().filter("click_id = 'last day'"), "revenue"
        )

    assert [merge_and_get_revenue(day_offset) for day_offset in (14, 15, 15, 16)] == [
        [(None,)],
        [(1.0,)],
        [(1.0,)],
        [(1.0,)],
    ]
    assert (tmp_path / "attributed" / f"ymd={day(0)}" / "h=4").is_dir()


def test_merge_backfills_missed_runs_and_rewrites_only_changed_partitions(
    spark, tmp_path
):
    click_rows = [
        {"click_id": "a", "h": 1},
        {"click_id": "b", "h": 2},
        {"click_id": "c", "h": 1, "ymd": day(2)},
    ]
    clicks_df = table(spark, "click_log", click_rows, click_source=2, ymd=day(0))
    callbacks_df = table(
        spark, "callback_log", [{"click_id": "a", "ymd": day(1)}], **INSTALL_DEFAULTS
    )
    warehouse = Warehouse(spark, str(tmp_path))
    unchanged_partition = tmp_path / "attributed" / f"ymd={day(0)}" / "h=2"

    warehouse.merge_night(clicks_df, callbacks_df, day(0))
    files_before = set(unchanged_partition.iterdir())
    with mock.patch(
        "clickmill.sources.storage.write_document", side_effect=OSError
    ), pytest.raises(OSError):
        warehouse.merge_night(clicks_df, callbacks_df, day(3))
    warehouse.merge_night(clicks_df, callbacks_df, day(3))
    assert collect_sorted_rows(warehouse.attributed.read(), "click_id", "revenue") == [
        ("a", 1.0),
        ("b", None),
        ("c", None),
    ]
    assert set(unchanged_partition.iterdir()) == files_before
