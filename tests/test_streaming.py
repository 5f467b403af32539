"""Test that streaming results match batch results regardless of batch boundaries, late data or failures."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit

from clickmill.days import DayRange
from clickmill.operators import cleaning, decay, devices, joins, trailing
from clickmill.plans.lookups import LookupStore
from clickmill.plans.market_statistics import MarketStatistics
from clickmill.sources.tables import read_table
from clickmill.streaming import landing
from clickmill.streaming.attribution import AttributionStream
from clickmill.streaming.decay import DecayedStateStream
from clickmill.streaming.market import (
    CandidateFeatureStream,
    CleanExportStream,
    DeviceUpsertStream,
    TrailingStatsStream,
)
from tests.support import (
    assert_same_rows,
    day,
    lines,
    make_market_clicks_df,
    collect_sorted_rows,
    table,
)


def feed_batches_with_failure(job, table_name: str, batches: list, base_dir) -> None:
    """Land and process each batch in order. The last one fails after writing its output, so it runs twice."""
    stream, original_apply = None, job.apply

    def apply_then_fail(batch_df, batch_id):
        original_apply(batch_df, batch_id)
        raise OSError("stopped before the batch was noted as done")

    for batch_number, batch_df in enumerate(batches, start=1):
        batch_df.write.mode("append").parquet(f"{base_dir}/landing")
        stream = stream or landing.read_landing_stream(
            batch_df.sparkSession, f"{base_dir}/landing", table_name
        )
        if batch_number == len(batches):
            job.apply = apply_then_fail
            with pytest.raises(StreamingQueryException, match="noted as done"):
                job.start(stream).awaitTermination()
            job.apply = original_apply
        job.start(stream).awaitTermination()


@pytest.fixture
def clicks(spark):
    rows = [
        {
            "device_id": f"d{n % 3}",
            "brand": f"b{n % 4}",
            "ymd": day(n % 9),
            "install_conversion": int(n % 5 == 0),
        }
        for n in range(40)
    ]
    return make_market_clicks_df(spark, rows)


def split_into_out_of_order_batches(df) -> list:
    return [df.filter("line_no > 10"), df.filter("line_no <= 10")]


def test_cleaning_appends_each_line_exactly_once(spark, data, tmp_path):
    export_df = read_table(spark, data, "export_lines")
    job = CleanExportStream(spark, str(tmp_path))
    feed_batches_with_failure(
        job, "export_lines", split_into_out_of_order_batches(export_df), tmp_path
    )
    assert_same_rows(job.result(), cleaning.clean_market(export_df))


def test_trailing_stats_count_late_rows_exactly_once(spark, clicks, tmp_path):
    job = TrailingStatsStream(spark, str(tmp_path))
    feed_batches_with_failure(
        job, "market_clicks", split_into_out_of_order_batches(clicks), tmp_path
    )
    assert_same_rows(
        job.result(), trailing.compute_trailing_stats(clicks, None).drop("gap_days")
    )


def test_device_upsert_handles_late_arriving_first_line(spark, clicks, tmp_path):
    job = DeviceUpsertStream(spark, str(tmp_path))
    feed_batches_with_failure(
        job, "market_clicks", split_into_out_of_order_batches(clicks), tmp_path
    )
    assert_same_rows(
        job.result(), devices.summarize_devices(clicks).drop("first_line_no")
    )


def test_device_upsert_writes_only_changed_rows_for_small_batch(spark, tmp_path):
    job = DeviceUpsertStream(spark, str(tmp_path))
    batches = [range(100), range(3), range(50, 200)]
    clicks = make_market_clicks_df(
        spark,
        [
            {"device_id": f"d{n}", "h": batch}
            for batch, ids in enumerate(batches)
            for n in ids
        ],
    )
    row_counts = []
    for batch_id in (0, 1, 1, 2, 2):
        job.apply(clicks.filter(col("h") == batch_id), batch_id)
        row_counts.append((job.table.read().count(), job.changes.read().count()))
        assert_same_rows(
            job.result(),
            devices.summarize_devices(clicks.filter(col("h") <= batch_id)).drop(
                "first_line_no"
            ),
        )
    assert row_counts == [(100, 0), (100, 3), (100, 3), (200, 0), (200, 0)]


def test_candidates_are_appended_exactly_once(spark, clicks, tmp_path):
    store = LookupStore(MarketStatistics(spark, str(tmp_path)))
    lookups = store.build(
        clicks, table(spark, "app_catalog", []), table(spark, "app_ranks", [])
    )
    job = CandidateFeatureStream(spark, str(tmp_path), lookups)
    raw_lines = [
        f"sau,b1,m,1,1,0,app,d1,9,x,2,{day(8):%Y%m%d},3",
        "not a candidate",
    ] * 8
    feed_batches_with_failure(
        job,
        "candidate_lines",
        split_into_out_of_order_batches(lines(spark, raw_lines)),
        tmp_path,
    )
    assert collect_sorted_rows(job.result(), "line_no", "did_last") == [
        (line_no, 1) for line_no in range(1, 17, 2)
    ]


@pytest.fixture
def counts(spark):
    def make_counts_df(*rows):
        records = [
            {"device_id": device_id, "cnt": cnt, "ymd": day(offset)}
            for device_id, cnt, offset in rows
        ]
        return table(spark, "device_bundle_counts", records, media_bundle="x")

    return make_counts_df


def test_decayed_pairs_and_expired_days_are_evicted(spark, counts, tmp_path):
    batches = [
        counts(("fades", 1, 1), ("stays", 90, 3)),
        counts(("stays", 7, 3), ("stays", 1, 25), ("late", 1, 2)),
    ]
    job = DecayedStateStream(spark, str(tmp_path))
    feed_batches_with_failure(job, "device_bundle_counts", batches, tmp_path)

    on_time_df = batches[0].union(batches[1]).filter("device_id <> 'late'")
    empty_state_df = table(spark, "device_bundle_state", [])
    assert_same_rows(
        job.result(),
        decay.advance(empty_state_df, on_time_df, day(0), DayRange.ending(day(25))),
    )
    assert collect_sorted_rows(job.state.read(), "device_id", "ymd") == [
        ("stays", day(24)),
        ("stays", day(25)),
    ]
    assert collect_sorted_rows(job.sums.read(), "ymd") == [
        (day(25),)
    ] and collect_sorted_rows(job.too_late.read(), "device_id") == [("late",)]


def test_decayed_state_handles_split_late_and_idle_days(spark, counts, tmp_path):
    batches = [
        counts(("fades", 1, 1), ("stays", 90, 3), ("cancelled", 1, 6)),
        counts(("cancelled", -1, 6), (None, 5, 25)),
        counts(("stays", 7, 2)),
    ]
    job = DecayedStateStream(spark, str(tmp_path), late_days=30)
    feed_batches_with_failure(job, "device_bundle_counts", batches, tmp_path)

    non_null_df = batches[0].union(batches[1]).union(batches[2]).dropna()
    expected_df = decay.advance(
        table(spark, "device_bundle_state", []),
        non_null_df,
        day(0),
        DayRange.ending(day(25)),
    )
    assert collect_sorted_rows(expected_df, "device_id") == [("stays",)]
    assert_same_rows(job.result(), expected_df)


def test_attribution_keeps_clicks_in_state_only_within_attribution_window(
    spark, tmp_path
):
    click_events = [
        ("last day", 0),
        ("too late", 0),
        (None, 0),
        ("waiting", 30),
        *[("hot", 0)] * 6,
    ]
    rows = [
        {"click_id": click_id, "ymd": day(offset), "h": hour}
        for hour, (click_id, offset) in enumerate(click_events)
    ]
    clicks = table(spark, "click_log", rows, click_source=2)
    callback_events = [("hot", 0), ("last day", 15), ("too late", 16), ("unknown", 30)]
    rows = [
        {"click_id": click_id, "ymd": day(offset)}
        for click_id, offset in callback_events
    ]
    callbacks = table(spark, "callback_log", rows, click_source=5, h=7)

    job = AttributionStream(
        spark,
        str(tmp_path),
        hot_ids=joins.find_hot_keys(clicks.filter("h > 3"), ["click_id"]),
    )
    is_first_batch = (col("ymd") == day(0)) & (col("h") < 6)
    logs = {"click_log": clicks, "callback_log": callbacks}
    landing.replay_history(
        job.start, logs, [is_first_batch, ~is_first_batch], str(tmp_path)
    )

    expected_settled = [
        (None, None),
        *[("hot", day(0))] * 6,
        ("last day", day(15)),
        ("too late", None),
    ]
    assert (
        collect_sorted_rows(job.settled.read(), "click_id", "callback_ymd")
        == expected_settled
    )
    assert collect_sorted_rows(job.arrived.read(), "click_id") == [("waiting",)]
    assert collect_sorted_rows(job.result(), "click_id", "callback_ymd") == [
        *expected_settled,
        ("waiting", None),
    ]
    state_df = (
        spark.read.format("statestore")
        .option("joinSide", "left")
        .load(f"{tmp_path}/progress")
    )
    assert collect_sorted_rows(state_df, "value.click_id") == [("waiting",)]


def make_attribution_logs(spark, click_events: list, callback_events: list) -> dict:
    def make_log_df(table_name: str, events: list):
        rows = [
            {"click_id": click_id, "ymd": day(offset), "h": hour}
            for hour, (click_id, offset) in enumerate(events)
        ]
        return table(spark, table_name, rows, click_source=2)

    return {
        "click_log": make_log_df("click_log", click_events),
        "callback_log": make_log_df("callback_log", callback_events),
    }


def test_attribution_has_no_duplicates_after_mid_batch_failure(
    spark, tmp_path, monkeypatch
):
    logs = make_attribution_logs(spark, [("a", 0), ("b", 1)], [("other", 0), ("a", 1)])
    job = AttributionStream(spark, str(tmp_path), partitions=2)
    landing.replay_history(job.start, logs, [col("ymd") == day(0)], str(tmp_path))
    assert collect_sorted_rows(job.result(), "click_id", "callback_ymd") == [
        ("a", None)
    ]

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(job, "arrived", None)
        landing.replay_history(job.start, logs, [col("ymd") == day(1)], str(tmp_path))
    assert job.settled.read().count() == 1 and collect_sorted_rows(
        job.result(), "click_id", "callback_ymd"
    ) == [("a", None)]

    resumed_job = AttributionStream(spark, str(tmp_path))
    landing.replay_history(resumed_job.start, logs, [lit(False)], str(tmp_path))
    assert collect_sorted_rows(resumed_job.result(), "click_id", "callback_ymd") == [
        ("a", day(1)),
        ("b", None),
    ]


def test_hot_callback_key_is_salted_across_state_partitions(spark, tmp_path):
    click_events = [("flood", 0), ("once", 0), ("never", 0), ("later", 30)]
    logs = make_attribution_logs(
        spark, click_events, [*[("flood", 1)] * 60, ("once", 1), ("unknown", 30)]
    )
    hot_callback_keys = joins.find_hot_keys(
        logs["click_log"].filter("click_id <> 'later'"), ["click_id"]
    )
    job = AttributionStream(
        spark, str(tmp_path), flooding_ids=hot_callback_keys, partitions=4
    )
    landing.replay_history(job.start, logs, [col("ymd") < day(30)], str(tmp_path))
    state_df = (
        spark.read.format("statestore")
        .option("joinSide", "right")
        .load(f"{tmp_path}/progress")
    )
    assert (
        state_df.filter("value.reported_id = 'flood'")
        .select("partition_id")
        .distinct()
        .count()
        > 1
    )

    landing.replay_history(job.start, logs, [col("ymd") == day(30)], str(tmp_path))
    expected = [
        *[("flood", day(1))] * 60,
        ("later", None),
        ("never", None),
        ("once", day(1)),
    ]
    assert collect_sorted_rows(job.result(), "click_id", "callback_ymd") == expected


def test_new_hot_keys_are_salted_without_losing_or_duplicating_rows(
    spark, tmp_path, monkeypatch
):
    early_clicks = [
        ("flood", 0),
        ("flood", 4),
        ("calm", 0),
        ("never", 1),
        *[("hot", 5)] * 20,
    ]
    early_callbacks = [("calm", 2), ("hot", 5), *[("flood", 5)] * 20]
    later_clicks = [*[("hot", 5)] * 20, ("flood", 17), ("last", 50)]
    later_callbacks = [
        ("hot", 6),
        *[("flood", 15)] * 20,
        *[("flood", 16)] * 20,
        ("last", 50),
    ]
    logs = make_attribution_logs(
        spark,
        early_clicks + later_clicks,
        [*early_callbacks, (None, 5), (None, 5), *later_callbacks],
    )
    is_early, job = col("h") < len(early_clicks), AttributionStream(
        spark, str(tmp_path), partitions=4
    )

    def is_salted(side: str, condition: str, salt_column: str) -> bool:
        salts, partitions = map(
            set,
            zip(
                *collect_sorted_rows(
                    job.state(side).filter(condition), salt_column, "partition_id"
                )
            ),
        )
        return len(salts) == 4 and len(partitions) > 1

    with pytest.raises(RuntimeError, match="catch up"):
        job.spread_hot_ids()
    landing.replay_history(job.start, logs, [is_early], str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(job, "_save_layout", None)
        job.spread_hot_ids(min_rows=10)
    assert [
        len(added_keys) for added_keys in job.spread_hot_ids(min_rows=10).values()
    ] == [1, 1]

    job = AttributionStream(spark, str(tmp_path))
    landing.replay_history(
        job.start, logs, [~is_early & (col("ymd") < day(50))], str(tmp_path)
    )
    assert is_salted("left", "click_id = 'hot'", joins.SALT_COLUMN)
    assert is_salted("right", "reported_id = 'flood'", "reported_salt")
    landing.replay_history(job.start, logs, [col("ymd") == day(50)], str(tmp_path))

    def get_callback_dates(click_id: str, click_offset: int) -> list:
        return [
            day(n)
            for key, n in early_callbacks + later_callbacks
            if key == click_id and 0 <= n - click_offset <= 15
        ] or [None]

    clicks = enumerate(early_clicks + later_clicks)
    expected = [
        (click[0], hour, callback_date)
        for hour, click in clicks
        for callback_date in get_callback_dates(*click)
    ]
    assert collect_sorted_rows(job.result(), "click_id", "h", "callback_ymd") == sorted(
        expected
    )


def test_state_store_is_read_only_when_a_key_nears_skew_threshold(
    spark, tmp_path, monkeypatch
):
    unskewed_events = [(f"c{n}", n % 2) for n in range(40)]
    logs = make_attribution_logs(
        spark,
        [*unskewed_events, ("flooded", 2)],
        [*unskewed_events, *[("flooded", 2)] * 12],
    )
    job = AttributionStream(spark, str(tmp_path), partitions=2)
    sides_read = []
    monkeypatch.setattr(
        job,
        "state",
        lambda side: sides_read.append(side) or AttributionStream.state(job, side),
    )

    landing.replay_history(job.start, logs, [col("ymd") < day(2)], str(tmp_path))
    assert (
        job.spread_hot_ids(min_rows=10) == {"hot_ids": [], "flooding_ids": []}
        and not sides_read
    )
    landing.replay_history(job.start, logs, [col("ymd") == day(2)], str(tmp_path))
    added_keys = job.spread_hot_ids(min_rows=10)
    assert (
        len(added_keys["hot_ids"]),
        len(added_keys["flooding_ids"]),
        sides_read,
    ) == (0, 1, ["left", "right"])
