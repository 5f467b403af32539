"""Tests that warehouse joins prefilter rows that cannot match and return the same results as plain joins."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import (
    broadcast,
    col,
    date_add,
    expr,
    greatest,
    lit,
    md5,
    spark_partition_id,
)

from clickmill.days import DayRange
from clickmill.operators import attribution, joins, training_sample
from clickmill.plans.warehouse import Warehouse
from clickmill.session import with_settings
from clickmill.sources import tables
from tests.support import (
    assert_same_rows,
    day,
    get_physical_plan,
    collect_sorted_rows,
    table,
)

DAYS = DayRange(day(0), day(1))


@pytest.fixture
def unbroadcast(spark):
    """Disable automatic broadcast joins, as if both sides were too large to broadcast."""
    with with_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def logs(spark):
    """Return 2,003 clicks and callbacks for 5% of them, including null IDs, duplicates and out-of-window callbacks."""
    click_rows = [(f"c{n}", n % 2) for n in range(2000)] + [
        (None, 0),
        (None, 0),
        ("c0", 0),
    ]
    callback_rows = [(f"c{n}", n % 3 // 2 + n % 2) for n in range(100)] + [
        (None, 0),
        ("c0", 0),
        ("c101", 0),
        ("c102", 16),
    ]
    return [
        table(
            spark,
            name,
            [{"click_id": click_id, "ymd": day(offset)} for click_id, offset in rows],
            click_source=2,
            h=3,
        )
        for name, rows in (("click_log", click_rows), ("callback_log", callback_rows))
    ]


@pytest.fixture
def joined_clicks(monkeypatch) -> list[int]:
    """Record the number of clicks passed to each join with the callbacks."""
    counts = []

    def spy_fan_out_join(clicks, *args):
        counts.append(clicks.count())
        return joins.fan_out_join(clicks, *args)

    monkeypatch.setattr(attribution, "fan_out_join", spy_fan_out_join)
    return counts


def reference_attribution(clicks, callbacks):
    renamed_callbacks = callbacks.select(
        col("click_id").alias("reported_id"),
        col("ymd").alias("callback_ymd"),
        "revenue",
    )
    join_condition = (
        col("click_id") == col("reported_id")
    ) & attribution.DEFAULT_RULE.in_time()
    return clicks.join(renamed_callbacks, join_condition, "left").select(
        "click_id", "ymd", "revenue"
    )


@pytest.mark.usefixtures("unbroadcast")
@pytest.mark.parametrize(
    ("most_words", "most_joined"), [(1000, 300), (1, 2003)], ids=["roomy", "overfull"]
)
def test_clicks_without_callbacks_skip_the_join(
    logs, joined_clicks, monkeypatch, most_words, most_joined
):
    monkeypatch.setattr(joins, "MAX_DIMENSION_ROWS", most_words)
    clicks = logs[0]
    callbacks = logs[1].withColumn("revenue", lit(1.0))
    attributed_df = attribution.attribute_clicks(clicks, callbacks, DAYS)
    assert attributed_df.columns == [*clicks.columns, *attribution.CALLBACK_COLUMNS]
    assert_same_rows(
        attributed_df.select("click_id", "ymd", "revenue"),
        reference_attribution(clicks, callbacks),
    )
    assert 100 < sum(joined_clicks) <= most_joined


@pytest.mark.usefixtures("unbroadcast")
@pytest.mark.parametrize("namespace", [None, "compressed_warehouse"])
def test_all_attributed_clicks_are_stored_with_zstd_compression(
    spark, logs, tmp_path, namespace
):
    warehouse = Warehouse(spark, str(tmp_path), namespace=namespace)
    warehouse.refresh_attribution(*logs, DAYS)
    assert_same_rows(
        warehouse.attributed.read().select("click_id", "ymd", "revenue"),
        reference_attribution(*logs),
    )
    codecs = {
        pq.read_metadata(path).row_group(0).column(0).compression
        for path in tmp_path.rglob("*.parquet")
    }
    assert codecs == {"ZSTD"}


@pytest.mark.usefixtures("unbroadcast")
def test_state_of_unsampled_devices_is_not_shuffled(spark, monkeypatch):
    candidate_counts = []

    def spy_prefilter(*args):
        split_dfs = joins.sieve(*args)
        candidate_counts.append(split_dfs[0].count())
        return split_dfs

    monkeypatch.setattr(training_sample, "sieve", spy_prefilter)
    state_df, sampled_df = (
        table(
            spark,
            "device_bundle_state",
            [
                {"device_id": device_id, "ymd": day(offset)}
                for device_id, offset in rows
            ],
            cnt=1.0,
        )
        for rows in (
            [(f"d{n // 2}", n % 2) for n in range(2000)] + [(None, 0), ("d0", 0)],
            [(f"d{n}", 0) for n in range(50)] + [(None, 0), ("d1", 0)],
        )
    )
    filtered_rows = collect_sorted_rows(
        training_sample.filter_to_sampled_devices(state_df, sampled_df, "ymd"),
        "device_id",
        "ymd",
    )
    assert (
        filtered_rows == sorted((f"d{n}", day(0)) for n in (0, *range(50)))
        and sum(candidate_counts) < 250
    )


@pytest.mark.usefixtures("unbroadcast")
@pytest.mark.parametrize("indexed", [False, True])
def test_nightly_merge_joins_only_clicks_that_may_have_callbacks(
    spark, logs, joined_clicks, tmp_path, indexed
):
    warehouse = Warehouse(spark, str(tmp_path))
    clicks = logs[0]
    callbacks = logs[1].withColumn("revenue", lit(1.0))
    for run_date in DAYS:
        warehouse.merge_night(clicks, callbacks, run_date, indexed=indexed)
    expected_df = reference_attribution(clicks, callbacks.filter(DAYS.covers()))
    assert_same_rows(
        warehouse.attributed.read().select(expected_df.columns), expected_df
    )
    assert len(joined_clicks) == 2 and max(joined_clicks) < 300


def write_test_logs(spark, folder, *, in_order: bool):
    """Write and yield logs of 24,000 clicks (12 hours across two days, in eight files) and callbacks for 2% of them."""
    hour_index = expr("int(id / 2000)" if in_order else "int(id % 12)")
    click_columns = {
        "ymd": date_add(lit(day(0)), (hour_index / 6).cast("int")),
        "h": hour_index % 6,
    }
    click_id = md5(col("id").cast("string"))
    callback_columns = {
        "ymd": greatest(
            click_columns["ymd"], date_add(lit(day(0)), expr("int(id / 50 % 2)"))
        ),
        "h": lit(0),
    }
    callback_columns |= {"revenue": col("id") / 2}
    for name, step, columns in (
        ("click_log", 1, click_columns),
        ("callback_log", 50, callback_columns),
    ):
        template_df = table(spark, name, [{}], click_source=2)
        df = (
            spark.range(0, 24_000, step, 8)
            .crossJoin(broadcast(template_df))
            .withColumns(columns | {"click_id": click_id})
        )
        df.select(template_df.columns).write.parquet(f"{folder}/{name}")
        yield spark.read.parquet(f"{folder}/{name}")


@pytest.mark.usefixtures("unbroadcast")
@pytest.mark.parametrize("indexed", [False, True])
def test_nightly_merge_does_not_shuffle_log_clustered_by_hour(
    spark, tmp_path, written_plans, indexed
):
    warehouse, (clicks, callbacks) = Warehouse(spark, str(tmp_path)), write_test_logs(
        spark, tmp_path, in_order=True
    )
    for run_date in DAYS:
        written_plans.clear()
        warehouse.merge_night(clicks, callbacks, run_date, indexed=indexed)
        [plan] = (plan for plan in written_plans if "device_id" in plan)
        # Plan lines without a leading colon run from the write down the last branch, which holds the unmatched clicks.
        unmatched_branch = "\n".join(
            line for line in plan.splitlines() if not line.lstrip().startswith(":")
        )
        assert (
            "LeftAnti" in unmatched_branch
            and "Exchange hashpartitioning" not in unmatched_branch
        )
    expected_df = reference_attribution(clicks, callbacks)
    assert_same_rows(
        warehouse.attributed.read().select(expected_df.columns), expected_df
    )


@pytest.mark.usefixtures("unbroadcast")
def test_changed_hours_are_found_without_joining_all_clicks(spark, logs, monkeypatch):
    joined_counts = []

    def spy_lookup_join(clicks, *args, **kwargs):
        joined_counts.append(clicks.count())
        return joins.lookup_join(clicks, *args, **kwargs)

    monkeypatch.setattr(attribution, "lookup_join", spy_lookup_join)
    assert collect_sorted_rows(attribution.find_changed_hours(*logs, DAYS, day(0))) == [
        (day(0), 3),
        (day(1), 3),
    ]
    assert 0 < sum(joined_counts) < 150


@pytest.mark.usefixtures("unbroadcast")
def test_unordered_log_is_repartitioned_into_one_file_per_hour(spark, tmp_path):
    warehouse, (clicks, callbacks) = Warehouse(spark, str(tmp_path)), write_test_logs(
        spark, tmp_path, in_order=False
    )
    with with_settings(spark, {"spark.sql.files.minPartitionNum": "8"}):
        warehouse.refresh_attribution(clicks, callbacks, DAYS)
    expected_df = reference_attribution(clicks, callbacks)
    assert_same_rows(
        warehouse.attributed.read().select(expected_df.columns), expected_df
    )
    assert len(list((tmp_path / "attributed").rglob("part-*"))) == 12


def write_single_row_group(clicks, folder):
    clicks.coalesce(1).write.parquet(f"{folder}/one_group")
    return clicks.sparkSession.read.parquet(f"{folder}/one_group")


def max_rows_per_task(folder) -> int:
    """Return the most rows written by any one task. A task uses the same file name in every hourly partition."""
    rows_by_task = Counter()
    for path in folder.rglob("part-*"):
        rows_by_task[path.name] += pq.read_metadata(path).num_rows
    return max(rows_by_task.values())


@pytest.mark.parametrize(
    ("indexed", "threshold"), [(True, "-1"), (True, "10m"), (False, "-1")]
)
def test_nightly_merge_splits_oversized_row_group_across_tasks(
    spark, tmp_path, monkeypatch, indexed, threshold
):
    monkeypatch.setattr(tables, "MAX_SORTED_ROWS", 4000)
    warehouse, (clicks, callbacks) = Warehouse(spark, str(tmp_path)), write_test_logs(
        spark, tmp_path, in_order=True
    )
    clicks = write_single_row_group(clicks, tmp_path)
    with with_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        for run_date in DAYS:
            warehouse.merge_night(clicks, callbacks, run_date, indexed=indexed)
            assert max_rows_per_task(tmp_path / "attributed") <= 4000
    expected_df = reference_attribution(clicks, callbacks)
    assert_same_rows(
        warehouse.attributed.read().select(expected_df.columns), expected_df
    )
    assert len(list((tmp_path / "attributed").rglob("part-*"))) <= 2 * 12


def test_single_partition_log_is_split_across_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "MAX_SORTED_ROWS", 4000)
    warehouse, (clicks, callbacks) = Warehouse(spark, str(tmp_path)), write_test_logs(
        spark, tmp_path, in_order=True
    )
    warehouse.refresh_attribution(clicks.coalesce(1), callbacks, DAYS)
    assert (
        max_rows_per_task(tmp_path / "attributed") <= 4000
        and warehouse.attributed.read().count() == 24_000
    )


def test_write_splits_divide_skewed_partition_without_shuffle_and_keep_nulls_and_duplicates(
    spark, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_SORTED_ROWS", 5000)
    partition_expr = "CASE WHEN id < 18000 THEN 7 WHEN id < 19000 THEN -3 END AS folder"
    df = spark.range(0, 20_000, 1, 1).selectExpr(
        "if(id % 100 = 0, NULL, id DIV 2) AS key", partition_expr
    )
    split_df = tables.read_in_splits(
        df, tables.plan_write_splits(df, col("folder"), ["key"])
    )
    assert_same_rows(split_df, df)
    with with_settings(spark, tables.WRITE_SPLIT_SETTINGS):
        rows_by_task = Counter(
            collect_sorted_rows(split_df.select(spark_partition_id().alias("task")))
        )
    assert (
        len(rows_by_task) == 4
        and max(rows_by_task.values()) < 5500
        and "Exchange" not in get_physical_plan(split_df)
    )


@pytest.mark.parametrize(
    ("row_cnt", "share_cnt"), [(0, 0), (999, 0), (2000, 1), (16_000, 8), (16_001, 0)]
)
def test_write_splits_limit_rescans_or_fall_back_to_shuffle(
    spark, monkeypatch, row_cnt, share_cnt
):
    monkeypatch.setattr(tables, "MAX_SORTED_ROWS", 2000)
    assert (
        len(
            tables.plan_write_splits(
                spark.range(0, row_cnt, 1, 1), expr("id DIV 1000"), ["id"]
            )
        )
        == share_cnt
    )
