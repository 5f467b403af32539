"""Tests for the nightly job, training sample, vocabularies and wide feature vectors."""

import dataclasses
import json
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import explode, input_file_name, lit, sequence

from clickmill.operators import training_sample
from clickmill.operators.vocabulary import Vocabulary
from clickmill.plans.warehouse import STEPS, Logs, Warehouse
from clickmill.queries import warehouse, warehouse_sql
from clickmill.sources.tables import create_local_df
from tests.support import (
    assert_same_rows,
    day,
    is_within_binomial_tolerance,
    collect_sorted_rows,
    run_sql,
    table,
)


@pytest.fixture
def logs(spark):
    clicks = [
        {"click_id": "old", "ymd": day(-16)},
        {"click_id": "a", "ymd": day(-1)},
        {"click_id": "b", "ymd": day(0)},
    ]
    install = {
        "click_source": 2,
        "install_conversion": 1,
        "event_conversion": 0,
        "revenue": 2.5,
        "ymd": day(0),
        "h": 0,
    }
    device_bundle = {"device_id": "d", "media_bundle": "news"}
    return Logs(
        table(
            spark,
            "click_log",
            clicks,
            click_source=2,
            device_id="d",
            app_id="game",
            h=1,
        ),
        table(spark, "callback_log", [{"click_id": "a"}], **install),
        table(
            spark, "device_bundle_counts", [{**device_bundle, "cnt": 8, "ymd": day(0)}]
        ),
        table(
            spark,
            "device_bundle_state",
            [{**device_bundle, "cnt": 64.0, "ymd": day(-2)}],
        ),
        table(
            spark, "app_catalog", [{"app_id": "game", "price": 0.5, "file_size": 2**33}]
        ),
    )


def test_nightly_job_resumes_after_failure_and_is_idempotent(spark, logs, tmp_path):
    store = Warehouse(spark, str(tmp_path))
    with pytest.raises(AnalysisException):
        store.run_night(
            dataclasses.replace(logs, catalog=logs.catalog.drop("price")), day(0)
        )
    expected = [
        ("app_id", 1, 1.0),
        ("apps", 1, 0.5),
        ("attributed", 2, 2.5),
        ("media_bundle", 1, 1.0),
        ("model", 1, 1.0),
        ("sample", 1, 56.0),
        ("state", 1, 50.0),
    ]

    durations = store.run_night(
        dataclasses.replace(logs, clicks=logs.clicks.limit(0)), day(0), resume=True
    )
    assert tuple(durations) == STEPS
    assert collect_sorted_rows(store.totals(day(0))) == expected
    store.run_night(logs, day(0))
    assert collect_sorted_rows(store.totals(day(0))) == expected


def test_catalog_tables_update_incrementally_across_nightly_runs(spark, logs, tmp_path):
    store = Warehouse(spark, str(tmp_path), namespace="nights")
    store.run_night(logs, day(-1))
    next_day_logs = dataclasses.replace(
        logs, initial_state=logs.initial_state.withColumn("cnt", lit(0.0))
    )
    store.run_night(next_day_logs, day(0))
    inventory = collect_sorted_rows(store.inventory())
    assert collect_sorted_rows(spark.table("nights.state"), "ymd", "cnt") == [
        (day(-2), 64.0),
        (day(-1), 56.0),
        (day(0), 50.0),
    ]
    assert collect_sorted_rows(spark.sql("SHOW PARTITIONS nights.attributed")) == [
        (f"ymd={day(n)}/h=1",) for n in (-16, -1, 0)
    ]

    store.run_night(next_day_logs, day(0))
    assert collect_sorted_rows(store.inventory()) == inventory
    store.refresh_attribution(
        logs.clicks.where("click_id = 'a'"),
        logs.callbacks,
        store.rule.open_days(day(0)),
    )
    assert collect_sorted_rows(spark.table("nights.attributed"), "click_id") == [
        ("a",),
        ("old",),
    ]
    store.refresh_attribution(
        logs.clicks.limit(0), logs.callbacks, store.rule.open_days(day(0))
    )
    assert collect_sorted_rows(spark.table("nights.attributed"), "click_id") == [
        ("old",)
    ]


def test_duplicate_rows_are_sampled_independently(spark):
    click_df = table(
        spark, "click_log", [{"click_id": "c", "device_id": "d", "ymd": day(0), "h": 0}]
    )
    null_callback_columns = dict.fromkeys(
        ("revenue", "install_conversion", "event_conversion"), lit(None).cast("int")
    )
    duplicates_df = click_df.withColumns(null_callback_columns).withColumn(
        "nth", explode(sequence(lit(1), lit(20_000)))
    )
    sampled_count = training_sample.sample_clicks(duplicates_df, 0.1).count()
    assert (
        abs(sampled_count - 2000) <= 217
        and training_sample.sample_clicks(duplicates_df.repartition(5), 0.1).count()
        == sampled_count
    )
    assert training_sample.sample_clicks(duplicates_df, 1.0).count() == 20_000


def test_sample_keeps_every_conversion_and_is_stored_in_random_order(spark, data):
    sample_df = warehouse.training_sample_refresh(spark, data)
    assert_same_rows(
        sample_df.where("conversion > 0").drop("r"),
        run_sql(warehouse_sql.CONVERTED_SAMPLE, data),
    )
    file_order_pdf = (
        sample_df.withColumn("file", input_file_name())
        .toPandas()
        .sort_values("file", kind="stable")
    )
    assert file_order_pdf.groupby("ymd").r.is_monotonic_increasing.all()
    assert is_within_binomial_tolerance(
        (file_order_pdf.r.drop_duplicates() < 0.5).sum(),
        file_order_pdf.r.nunique(),
        0.5,
    )


def test_unconverted_clicks_are_downsampled_at_given_rate(spark, data):
    logs = Logs.read(spark, data)
    days = warehouse.open_days(logs.clicks)
    attributed_df = warehouse.select_attributed_clicks(
        logs.clicks, logs.callbacks, days
    )
    unsampled_df = training_sample.build_sample(
        attributed_df, warehouse.state_on(logs, days), negative_chance=1.0
    )
    assert_same_rows(
        unsampled_df.drop("r"), run_sql(warehouse_sql.UNSAMPLED_TRAINING_ROWS, data)
    )

    positives_df, sampled_df, full_df = (
        training_sample.sample_clicks(attributed_df, rate) for rate in (0.0, 0.1, 1.0)
    )
    assert is_within_binomial_tolerance(
        sampled_df.count() - positives_df.count(),
        full_df.count() - positives_df.count(),
        0.1,
    )
    assert_same_rows(
        sampled_df, training_sample.sample_clicks(attributed_df.repartition(5), 0.1)
    )


@pytest.fixture
def vocabulary(spark):
    counts = [
        ("media_bundle", "at the limit", 45, 45),
        ("media_bundle", "busy", 1000, 100),
        ("media_bundle", "", 92, 46),
        ("media_bundle", None, 94, 47),
        ("app_id", "game", 50, 21),
    ]
    catalog_df = table(
        spark,
        "app_catalog",
        [{"category_id": category_id} for category_id in (100, 20, 20, None)],
    )
    schema = "kind string, entry string, click_cnt long, convert_cnt long"
    return Vocabulary.build(create_local_df(spark, counts, schema), catalog_df)


def test_vocabulary_order_and_snapshot_round_trip(spark, vocabulary, tmp_path):
    assert collect_sorted_rows(vocabulary.entries) == [
        ("app_id", 0, "game"),
        ("category", 0, "20"),
        ("category", 1, "100"),
        ("media_bundle", 0, None),
        ("media_bundle", 1, ""),
        ("media_bundle", 2, "busy"),
    ]
    path = str(tmp_path / "snapshot.json")
    vocabulary.save(path)
    loaded = Vocabulary.load(spark, path)
    assert_same_rows(loaded.entries, vocabulary.entries)
    assert loaded.sizes == {"media_bundle": 3, "category": 2, "model": 0, "app_id": 1}
    expected_snapshot = {
        "media_bundle": [None, "", "busy"],
        "category": ["20", "100"],
        "model": [],
        "app_id": ["game"],
    }
    assert json.loads(Path(path).read_text()) == expected_snapshot
    with pytest.raises(FileExistsError):
        dataclasses.replace(
            vocabulary, entries=vocabulary.entries.replace("busy", "other")
        ).save(path)


def test_vocabulary_snapshot_has_no_size_limit(spark, tmp_path):
    size, path = 1_000_001, tmp_path / "large.json"
    entries_df = spark.range(size).selectExpr(
        "'model' AS kind", "int(id) AS idx", "string(id) AS entry"
    )
    Vocabulary(
        entries_df, {"media_bundle": 0, "category": 0, "model": size, "app_id": 0}
    ).save(str(path))
    assert json.loads(path.read_text())["model"] == list(map(str, range(size)))
    assert Vocabulary.load(spark, str(path)).entries.count() == size
