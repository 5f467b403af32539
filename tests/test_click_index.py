"""Tests that the click index has no false negatives, few false positives, and prunes partitions in nightly merges."""

import json
from random import Random

import pytest

from clickmill.days import DayRange
from clickmill.operators import attribution
from clickmill.plans.warehouse import Warehouse
from clickmill.queries import warehouse as warehouse_queries
from clickmill.schemas import TABLES
from clickmill.sources.storage import materialize
from tests.support import assert_same_rows, day, collect_sorted_rows, table


def get_true_and_candidate_pairs(clicks_df, callbacks_df) -> tuple[set, set]:
    click_keys, callback_keys = (
        set(
            collect_sorted_rows(
                log_df.filter("click_source IN (2, 5) AND click_id IS NOT NULL"),
                "click_id",
                "ymd",
                *extra_columns,
            )
        )
        for log_df, extra_columns in ((clicks_df, ["h"]), (callbacks_df, []))
    )
    partitions = {row[1:] for row in click_keys}
    candidate_pairs = {
        (*key, *partition)
        for key in callback_keys
        for partition in partitions
        if 0 <= (key[1] - partition[0]).days <= 15
    }
    return {
        pair for pair in candidate_pairs if (pair[0], *pair[2:]) in click_keys
    }, candidate_pairs


def test_lookup_has_no_false_negatives_and_few_false_positives(spark, data):
    true_pairs, candidate_pairs = get_true_and_candidate_pairs(
        *warehouse_queries.read_click_and_callback_logs(spark, data)
    )
    actual = collect_sorted_rows(
        warehouse_queries.callback_partition_lookup(spark, data)
    )
    assert (
        len(true_pairs) > 500
        and true_pairs <= set(actual) <= candidate_pairs
        and len(set(actual)) == len(actual)
    )
    assert len(actual) - len(true_pairs) <= len(candidate_pairs) / 20_000


def test_indexed_merge_matches_full_refresh_and_skips_unaffected_partitions(
    spark, tmp_path
):
    rng = Random(0)
    clicks_path = str(tmp_path / "clicks")
    click_rows = [
        {"click_id": f"c{rng.randrange(40)}", "ymd": day(n % 4), "h": n % 3}
        for n in range(60)
    ]
    clicks_df = table(
        spark,
        "click_log",
        [*click_rows, {"click_id": "quiet", "ymd": day(0), "h": 9}],
        click_source=2,
    )
    callback_rows = [
        {"click_id": f"c{rng.randrange(50)}", "ymd": day(n % 4), "revenue": float(n)}
        for n in range(24)
    ]
    callbacks_df = table(spark, "callback_log", callback_rows, click_source=2)
    warehouse = Warehouse(spark, str(tmp_path))
    clicks_df.write.partitionBy("ymd", "h").parquet(clicks_path)

    for day_offset in (0, 1, 3):
        if day_offset == 3:
            # Deliberately corrupt this partition so that the merge fails if it reads it.
            next(
                (tmp_path / "clicks" / f"ymd={day(0)}" / "h=9").glob("part-*")
            ).write_text("no table")
        stored_clicks_df = spark.read.schema(TABLES["click_log"]).parquet(clicks_path)
        warehouse.merge_night(
            stored_clicks_df, callbacks_df, day(day_offset), indexed=True
        )
    full_refresh_df = attribution.attribute_clicks(
        clicks_df, callbacks_df, DayRange(day(0), day(3))
    )
    assert_same_rows(
        warehouse.attributed.read(),
        full_refresh_df.select(warehouse.attributed.columns),
    )
