"""Tests for trailing statistics, device history and enrichment on small inputs that can be verified by hand."""

import json
import random
from collections import Counter

import pytest

from clickmill.operators import (
    apps,
    candidates,
    cleaning,
    devices,
    dictionaries,
    enrichment,
    trailing,
)
from clickmill.plans import handover
from clickmill.plans.lookups import LookupStore
from clickmill.plans.market_statistics import MarketStatistics
from clickmill.queries import market_statistics, market_statistics_sql
from clickmill.schemas import CANDIDATE_FIELDS
from tests.support import (
    assert_same_rows,
    day,
    lines,
    make_market_clicks_df,
    collect_sorted_rows,
    run_sql,
    table,
)


def test_trailing_stats_use_previous_five_days_weighted_by_recency(spark):
    clicks_df = make_market_clicks_df(
        spark,
        [
            {"ymd": day(-days_ago), "event_conversion": int(days_ago in (0, 2, 6))}
            for days_ago in range(7)
        ],
    )
    stats_df = (
        trailing.compute_trailing_stats(clicks_df, [day(0)])
        .filter("seg = 'brand'")
        .drop(*trailing.KEY)
    )
    assert collect_sorted_rows(stats_df) == [(5, 1, 0.2, 4.3056, 1.0, 0.232256, 1)]


def test_conversion_rates_round_half_up(spark):
    clicks_df = make_market_clicks_df(
        spark, [{"install_conversion": int(i == 0)} for i in range(128)], ymd=day(-5)
    )
    stats_df = trailing.compute_trailing_stats(clicks_df, [day(0)])
    assert set(collect_sorted_rows(stats_df, "conv_r", "conv_r_f")) == {
        (0.007813, 0.007813)
    }


def test_backfill_overwrites_only_the_given_days(spark, tmp_path):
    statistics = MarketStatistics(spark, str(tmp_path))
    clicks_df = make_market_clicks_df(spark, [{}])
    statistics.backfill(clicks_df, [day(1), day(2)])
    statistics.backfill(clicks_df.union(clicks_df), [day(2)])
    assert set(collect_sorted_rows(statistics.stats_by_day.read(), "ymd", "req")) == {
        (day(1), 1),
        (day(2), 2),
    }


@pytest.mark.parametrize("rows", [[], [{}]], ids=["no clicks", "one day"])
def test_statistics_stage_handles_insufficient_history(spark, rows, tmp_path):
    summary = MarketStatistics(spark, str(tmp_path), "KWT").run(
        make_market_clicks_df(spark, rows)
    )
    assert (summary["train_day"], summary["test_day"]) == (
        None,
        day(0) if rows else None,
    )
    assert (summary["stat_cnt"], summary["log_cnt"]) == (0, len(rows))
    assert (tmp_path / "device_log_kwt").is_dir()


def test_device_log_merges_conversions_across_trailing_window(spark):
    events = [
        ("today", 0, "a"),
        ("both ends", 5, "b"),
        ("both ends", 1, "a"),
        ("both ends", 1, "a"),
        ("gone", 6, "a"),
    ]
    rows = [
        {"device_id": device_id, "ymd": day(-days_ago), "app_id": app_id}
        for device_id, days_ago, app_id in events
    ]
    log_df = devices.build_trailing_log(
        make_market_clicks_df(spark, rows, install_conversion=1), [day(0)]
    )
    assert collect_sorted_rows(log_df.drop("ymd")) == [
        ("both ends", 1, 2, ["a", "b"]),
        ("today", 7, 0, []),
    ]


def test_bundle_scores_match_daily_exponential_smoothing(spark):
    rng = random.Random(2)
    click_counts = Counter(
        (f"d{rng.randrange(25)}", rng.choice("xy"), rng.randrange(7))
        for _ in range(200)
    )
    rows = [
        {"device_id": device_id, "media_bundle": bundle, "ymd": day(-days_ago)}
        for device_id, bundle, days_ago in click_counts.elements()
    ]
    scores = devices.bundle_scores(
        make_market_clicks_df(spark, rows), [day(0)]
    ).collect()
    assert len(scores) == len(
        {
            (device_id, bundle)
            for device_id, bundle, days_ago in click_counts
            if 1 <= days_ago <= 5
        }
    )
    for _, device_id, bundle, score in scores:
        days_since_last_click = min(
            days_ago
            for click_device_id, _, days_ago in click_counts
            if click_device_id == device_id and days_ago >= 1
        )
        smoothed = 0.0
        for days_ago in range(5, days_since_last_click - 1, -1):
            click_cnt = click_counts[device_id, bundle, days_ago]
            smoothed = 0.4 * click_cnt + 0.6 * smoothed if smoothed else click_cnt
        assert score == pytest.approx(smoothed * 0.4 ** (days_since_last_click - 1))


def test_edge_case_strings_round_trip_through_json_log(spark, tmp_path):
    names = ["", "null", '["quoted"]', "back\\slash\n", "日本語 😀", "Case", "case"]
    rows = [
        {"device_id": device_id, "media_bundle": name, "app_id": name}
        for device_id in names
        for name in names
    ]
    clicks_df = make_market_clicks_df(
        spark,
        [*rows, {"device_id": "new", "ymd": day(0)}],
        ymd=day(-1),
        install_conversion=1,
    )
    log_df = devices.build_trailing_log(clicks_df, [day(0)])
    scores_df = devices.bundle_scores(clicks_df, [day(0)])
    exported_df = handover.write_device_log(log_df, scores_df, str(tmp_path))
    rows_by_device = {row.device_id: row for row in exported_df.collect()}
    assert json.loads(rows_by_device.pop("new").log_json) == [7, 0, [], {}]
    assert set(rows_by_device) == set(names)
    for row in rows_by_device.values():
        typed_values = [
            row.did_last,
            row.did_cnt,
            row.converted_apps,
            row.bundle_scores,
        ]
        assert (
            json.loads(row.log_json)
            == typed_values
            == [1, 1, sorted(names), dict.fromkeys(names, 1.0)]
        )


def test_json_log_contains_device_log_and_bundle_scores(spark, data):
    query = f"""
    SELECT ymd, device_id, did_last, did_cnt, len(converted_apps) AS app_cnt, count(score) AS bundle_cnt,
           coalesce(sum(score), 0) AS score_sum
    FROM ({market_statistics_sql.DEVICE_LOG})
    LEFT JOIN ({market_statistics_sql.BUNDLE_SCORES}) USING (ymd, device_id) GROUP BY ALL
    """
    assert_same_rows(
        market_statistics.device_log_json(spark, data).drop("log_json"),
        run_sql(query, data),
    )


def test_device_dictionary_keeps_first_line_regardless_of_date(spark):
    rows = [
        {"app_platform": None, "ymd": day(3)},
        {"device_id": "a"},
        {"brand": "known later"},
    ]
    dictionary_df = dictionaries.build_device_dictionary(
        make_market_clicks_df(spark, rows, device_id="z")
    )
    assert collect_sorted_rows(dictionary_df.drop("model", "os_version")) == [
        ("a", 1, 0, ""),
        ("z", 0, None, ""),
    ]


@pytest.fixture
def catalog(spark):
    rows = [
        {
            "app_id": "Chess",
            "category": "Superseded",
            "rating_value": 1.0,
            "price": 9.0,
        },
        {
            "app_id": "chess",
            "category": "Games",
            "rating_value": 2.0,
            "file_size": 131072,
        },
        {
            "app_id": "cards",
            "category": "GAMES",
            "rating_value": 5.0,
            "file_size": 2**32,
        },
        {
            "app_id": "cards",
            "category": "games",
            "rating_value": 3.0,
            "file_size": 2**20,
            "plat": 1,
        },
        {"app_id": "unused", "category": None, "rating_value": 0.5},
    ]
    return table(spark, "app_catalog", rows)


def test_app_lookups_deduplicate_keeping_entire_last_row(spark, catalog):
    lookup = apps.app_lookup(catalog)
    assert collect_sorted_rows(lookup.apps.filter("app_id = 'chess'")) == [
        (0, "chess", 1, 2.0, 0.0, 0.13)
    ]
    assert collect_sorted_rows(lookup.categories) == [
        ("", 2),
        ("games", 1),
        ("superseded", 0),
    ]
    ranks_df = table(
        spark,
        "app_ranks",
        [{"country": "SAU", "app_rank": 3}, {"country": "sau", "app_id": "Null"}],
    )
    assert collect_sorted_rows(apps.rank_lookup(ranks_df)) == [("sau", "", 0)]


def test_enrichment_joins_lookups_and_fills_defaults(spark, catalog, tmp_path):
    clicks = [
        {"app_id": "chess", "ymd": day(-1), "install_conversion": 1},
        {"app_id": "chess"},
        {"app_id": "cards"},
        {"app_id": "cards", "app_platform": 1},
        {"app_id": "chess", "app_platform": None},
    ]
    clicks = make_market_clicks_df(spark, clicks, device_id="d")
    ranks_df = table(
        spark, "app_ranks", [{"app_id": "chess", "country": "SAU", "app_rank": 3}]
    )
    store = LookupStore(MarketStatistics(spark, str(tmp_path)))
    columns = "line_no app_rank app_rate app_bundle did_last did_conv_app did_conv_bundle app_id_req_f".split()
    assert collect_sorted_rows(
        enrichment.enrich(clicks, store.build(clicks, catalog, ranks_df)), *columns
    ) == [
        (1, 3, 2.0, 1, 7, 0, 0, 0.0),
        (2, 3, 2.0, 1, 1, 1, 1, 1.4),
        (3, 500, 5.0, 1, 1, 0, 1, 0.0),
        (4, 500, 3.0, 1, 1, 0, 0, 0.0),
        (5, 3, 3.5, 3, 1, 1, 0, 1.4),
    ]

    candidate_lines = [
        " SAU,b,m,1,1,0,NEW,stranger,9,x,null,20240301,3\r",
        "sau,b,m,1,1,0,new,d,9,x,2,2024-03-01,3",
        "sau,b",
    ]
    unmatched_df = enrichment.enrich(
        cleaning.parse_candidates(lines(spark, candidate_lines)),
        store.load(),
        labelled=False,
    )
    assert collect_sorted_rows(unmatched_df, *columns, "convert", "con_type") == [
        (1, 500, 3.5, 3, 7, 0, 0, 0.0, 0, None)
    ]


def test_candidates_are_unconverted_offers_and_round_trip_through_csv(spark):
    rows = [
        {"app_id": "open", "con_type": 2, "media_bundle": "earlier", "h": 1},
        {"app_id": "open", "con_type": 6, "media_bundle": "later", "h": 2},
        {"app_id": "installed", "install_conversion": 1},
        {"app_id": "installed", "advertiser_id": "another"},
        {"app_id": "future", "ymd": day(0)},
        {"app_id": "open", "device_id": "null"},
    ]
    candidates_df = candidates.build_scoring_candidates(
        make_market_clicks_df(spark, rows, device_id="d", ymd=day(-1)), "SAU", day(0)
    )
    assert collect_sorted_rows(
        candidates_df, "app_id", "media_bundle", "h", "con_type"
    ) == [("open", "later", 2, con_type) for con_type in (2, 6)]
    csv_lines = [
        row.line
        for row in cleaning.to_csv_lines(candidates_df, CANDIDATE_FIELDS).collect()
    ]
    assert_same_rows(
        cleaning.parse_candidates(lines(spark, csv_lines)).drop("line_no"),
        candidates_df,
    )
