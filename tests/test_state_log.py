"""Tests that the change log matches a day-by-day reference and that state holds only active device-bundle pairs."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import GroupedData

from clickmill.queries.streams import stream_state_change_log
from clickmill.sources import storage
from clickmill.streaming import landing
from clickmill.streaming.state_log import StateChangeLogStream
from tests.support import day, collect_sorted_rows, table
from tests.test_streaming import feed_batches_with_failure


def make_counts_df(spark, rows):
    records = [
        {"device_id": device, "cnt": cnt, "ymd": day(offset)}
        for device, cnt, offset in rows
    ]
    return table(spark, "device_bundle_counts", records, media_bundle="x")


def reference_state_log(rows) -> tuple[list[tuple], list[dict]]:
    """Return the expected change log and the state snapshot at the end of each day."""
    log, states = [], [{}]
    for offset in range(max(offset for *_, offset in rows) + 1):
        daily_counts, prev_state = Counter(), states[-1]
        for device, cnt, _ in (
            row for row in rows if row[2] == offset and row[0] is not None
        ):
            daily_counts[device] += cnt or 0
        active_keys = (
            key
            for key in {*daily_counts, *prev_state}
            if daily_counts[key] > 0 or prev_state.get(key, 0) > 0.01
        )
        states.append(
            state := {
                key: (2 * daily_counts[key] + 14 * prev_state.get(key, 0)) / 16
                for key in active_keys
            }
        )
        log += [
            (key, day(offset), "insert", state[key])
            for key in state.keys() - prev_state.keys()
        ]
        log += [
            (key, day(offset), "update", state[key])
            for key in state.keys() & prev_state.keys()
            if daily_counts[key]
        ]
        log += [
            (key, day(offset), "expire", None)
            for key in prev_state.keys() - state.keys()
        ]
    return sorted(log), states[1:]


def test_log_handles_split_days_cancelled_counts_reactivation_and_restart(
    spark, tmp_path
):
    rng = Random(0)

    def make_random_rows(first_day: int, last_day: int) -> list[tuple]:
        count_values = [None, -40, -1, 0, 1, 1, 2, 10**12]
        return [
            (
                f"d{rng.randrange(25)}",
                rng.choice(count_values),
                rng.randint(first_day, last_day),
            )
            for _ in range(40)
        ]

    batches = [
        [
            ("lone", 1, 0),
            ("revived", 1, 0),
            ("returns", 1, 1),
            ("cancelled", 3, 20),
            *make_random_rows(0, 20),
        ],
        [
            ("revived", 1, 20),
            ("cancelled", -3, 20),
            ("returns", 1, 30),
            *make_random_rows(20, 45),
            (None, 1, 60),
        ],
    ]
    job = StateChangeLogStream(spark, str(tmp_path), partitions=2)
    batch_dfs = [
        make_counts_df(spark, batches[0]),
        make_counts_df(spark, [*batches[1], ("late", 5, 19)]),
    ]
    feed_batches_with_failure(job, "device_bundle_counts", batch_dfs, tmp_path)

    expected_log, expected_states = reference_state_log(batches[0] + batches[1])
    assert {("lone", day(20), "expire"), ("revived", day(20), "update")} <= {
        row[:3] for row in expected_log
    }
    assert collect_sorted_rows(job.result().drop("media_bundle")) == expected_log
    assert collect_sorted_rows(job.too_late.read(), "device_id") == [("late",)]
    assert dict(
        collect_sorted_rows(job.state_on(day(33)), "device_id", "cnt")
    ) == pytest.approx(expected_states[33])
    state_store_df = (
        spark.read.format("statestore")
        .option("stateVarName", "latest_day")
        .load(f"{tmp_path}/progress")
    )
    assert {
        device for (device,) in collect_sorted_rows(state_store_df, "key.device_id")
    } == expected_states[60].keys() | expected_states[59].keys()


def test_batch_writes_only_changed_and_expired_pairs(spark, tmp_path):
    counts_df = make_counts_df(
        spark,
        [
            *((f"idle{n}", 1000, 0) for n in range(50)),
            ("faint", 1, 0),
            *[("busy", 1, 25)] * 500,
        ],
    )
    job = StateChangeLogStream(spark, str(tmp_path), partitions=2)
    landing.replay_history(
        job.start,
        {"device_bundle_counts": counts_df},
        [counts_df.ymd == day(0)],
        str(tmp_path),
    )
    counts_df.filter(counts_df.ymd > day(0)).coalesce(1).write.mode("append").parquet(
        f"{tmp_path}/device_bundle_counts"
    )
    query = job.start(
        landing.read_landing_stream(
            spark, f"{tmp_path}/device_bundle_counts", "device_bundle_counts"
        )
    )
    query.awaitTermination()

    written_df = job.log.read().filter(f"batch >= {query.recentProgress[0].batchId}")
    assert collect_sorted_rows(written_df, "device_id", "change_kind") == [
        ("busy", "insert"),
        ("faint", "expire"),
    ]
    assert (
        sum(
            progress.stateOperators[0].numRowsUpdated
            for progress in query.recentProgress
        )
        == 1
    )


def test_backfill_avoids_per_pair_state_store_calls(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        GroupedData,
        "transformWithState",
        lambda *_: pytest.fail("pairs are advanced one at a time"),
    )
    rows = [(f"d{n % 7}", n % 4 - 1, n * n % 50) for n in range(40)] + [("lone", 1, 0)]
    make_counts_df(spark, rows).write.parquet(
        f"{tmp_path}/device_bundle_counts.parquet"
    )
    assert (
        collect_sorted_rows(
            stream_state_change_log(spark, str(tmp_path)).drop("media_bundle")
        )
        == reference_state_log(rows)[0]
    )


def test_bulk_mode_matches_reference_across_split_days_and_restart(spark, tmp_path):
    rng = Random(1)

    def make_random_rows(first_day: int, last_day: int) -> list[tuple]:
        count_values = [None, -40, -1, 0, 1, 1, 2, 10**12]
        return [
            (
                f"d{rng.randrange(15)}",
                rng.choice(count_values),
                rng.randint(first_day, last_day),
            )
            for _ in range(25)
        ]

    batches = [
        [
            ("lone", 1, 0),
            ("revived", 1, 0),
            ("returns", 1, 0),
            ("cancelled", 3, 20),
            ("cut", 99, 19),
            *make_random_rows(0, 20),
        ],
        [("revived", 1, 20), ("cancelled", -3, 20), *make_random_rows(20, 20)],
        [("cut", -500, 21), ("returns", 1, 24), *make_random_rows(20, 25)],
        [("cut", 1, 40), *make_random_rows(25, 45), (None, 1, 70)],
    ]
    job = StateChangeLogStream(spark, str(tmp_path), partitions=2, bulk=True)
    batch_dfs = [
        make_counts_df(spark, rows)
        for rows in (*batches[:-1], [*batches[-1], ("late", 5, 19)])
    ]
    feed_batches_with_failure(job, "device_bundle_counts", batch_dfs, tmp_path)

    expected_log, expected_states = reference_state_log(
        [row for rows in batches for row in rows]
    )
    assert collect_sorted_rows(job.result().drop("media_bundle")) == expected_log
    assert collect_sorted_rows(job.too_late.read(), "device_id") == [("late",)]
    assert dict(
        collect_sorted_rows(job.state_on(day(33)), "device_id", "cnt")
    ) == pytest.approx(expected_states[33])
    # A pair expired early by a negative count keeps its state rows until its original expiry date, here day 74.
    assert {
        device for (device,) in collect_sorted_rows(job.held.read(), "device_id")
    } == {*expected_states[70], "cut"}
    job.apply(make_counts_df(spark, [(None, 1, 75)]), len(batches))
    assert {
        device for (device,) in collect_sorted_rows(job.held.read(), "device_id")
    } == expected_states[70].keys()
    assert collect_sorted_rows(job.result().drop("media_bundle")) == expected_log
    with pytest.raises(ValueError, match="begun with bulk=True"):
        StateChangeLogStream(spark, str(tmp_path)).start(batch_dfs[0])


def test_bulk_batch_writes_only_changed_and_expired_pairs_even_on_retry(
    spark, tmp_path, monkeypatch
):
    def fail_commit(*_):
        raise OSError("stopped before the batch was published")

    job = StateChangeLogStream(spark, str(tmp_path), bulk=True)
    job.apply(
        make_counts_df(
            spark, [*((f"idle{n}", 1000, 0) for n in range(50)), ("faint", 1, 0)]
        ),
        0,
    )
    batch_df = make_counts_df(spark, [("busy", 1, 25)] * 500)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="published"):
        patch.setattr(storage, "write_document", fail_commit)
        job.apply(batch_df, 1)
    assert job.result().count() == 51
    job.apply(batch_df, 1)
    job.apply(batch_df.limit(0), 2)

    written_rows = collect_sorted_rows(
        job.log.read().filter("batch > 0"), "device_id", "change_kind", "cnt"
    )
    assert written_rows == [("busy", "insert", 62.5), ("faint", "expire", None)]
    assert collect_sorted_rows(
        job.held.read().filter("batch > 0 OR device_id = 'faint'"), "device_id"
    ) == [("busy",)]
