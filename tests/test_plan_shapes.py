"""Tests that physical plans have the scans, joins and shuffles needed to scale to large inputs."""

import re

import pytest

from clickmill.days import DayRange
from clickmill.operators import cleaning, joins
from clickmill.plans.export import write_shards
from clickmill.plans.warehouse import Logs
from clickmill.queries import enrichment, market_statistics, matrix, warehouse
from clickmill.queries.enrichment_sql import ENRICHED_CANDIDATES
from clickmill.sources.tables import read_table
from tests.support import assert_same_rows, run_sql


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def steps(plan: str, operator_pattern: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator_pattern}\b", plan, re.MULTILINE))


def get_scan_details(plan: str, field_name: str) -> list[str]:
    return re.findall(rf"^{field_name}: (.*)$", plan, re.MULTILINE)


def test_trailing_stats_scan_once_with_date_pushdown_and_column_pruning(
    spark, data, plan_of
):
    plan = plan_of(market_statistics.trailing_segment_stats(spark, data))
    [filters], [columns] = get_scan_details(plan, "PushedFilters"), get_scan_details(
        plan, "ReadSchema"
    )
    assert "GreaterThanOrEqual(ymd" in filters and "LessThanOrEqual(ymd" in filters
    assert "device_id" not in columns
    assert steps(plan, "Exchange") == 2 and "Join" not in plan


def test_attribution_is_one_join_of_two_filtered_scans(spark, data, plan_of):
    clicks, callbacks = warehouse.read_click_and_callback_logs(spark, data)
    plan = plan_of(
        warehouse.select_attributed_clicks(
            clicks, callbacks, warehouse.open_days(clicks)
        )
    )
    assert steps(plan, r"\w+Join") == 1 and "referer" not in plan
    assert [
        "In(click_source" in filters and "(ymd," in filters
        for filters in get_scan_details(plan, "PushedFilters")
    ] == [
        True,
        True,
    ]


def test_multi_week_decayed_state_uses_one_shuffle(spark, data, plan_of):
    logs = Logs.read(spark, data)
    plan = plan_of(
        warehouse.state_on(logs, DayRange.ending(warehouse.open_days(logs.clicks).last))
    )
    assert steps(plan, "Exchange") == 1 and "Join" not in plan


def test_cleaning_splits_each_line_once(spark, data, plan_of):
    plan = plan_of(cleaning.clean_market(read_table(spark, data, "export_lines")))
    assert plan.count("split(") == 1 and steps(plan, "Exchange") == 0


def test_small_lookups_do_not_shuffle_candidates(spark, data, plan_of):
    assert (
        steps(plan_of(enrichment.enrich_scoring_candidates(spark, data)), "Exchange")
        == 0
    )


@pytest.mark.usefixtures("as_if_large")
def test_join_keys_are_profiled_once_for_all_large_lookups(spark, data, monkeypatch):
    profiled_key_sets = []
    original_take_census = joins.take_census

    def spy_take_census(df, key_sets, *args):
        profiled_key_sets.append(key_sets)
        return original_take_census(df, key_sets, *args)

    monkeypatch.setattr(joins, "MAX_DIMENSION_BYTES", 1 << 25)
    monkeypatch.setattr(joins, "take_census", spy_take_census)
    enriched_df = enrichment.enrich_scoring_candidates(spark, data)
    assert list(map(len, profiled_key_sets)) == [8]
    assert_same_rows(enriched_df, run_sql(ENRICHED_CANDIDATES, data))


def test_sharding_shuffles_text_once(spark, data, tmp_path, written_plans):
    write_shards(read_table(spark, data, "export_lines"), str(tmp_path), 100)
    assert [
        plan.count("Exchange") for plan in written_plans if "line:string" in plan
    ] == [1]
