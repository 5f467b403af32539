"""Change log of the moving average per (device, media bundle) pair, computed from a stream of daily counts.

An idle pair's average decays by a known factor, so its state is just its latest day with counts and its expiry day.
A batch writes only new counts and expirations. There are two state backends:

- Spark's state store, with one timer per pair. Idle pairs are never read, but each updated pair costs several round
  trips between Python and the JVM. This suits frequent batches that update few pairs.
- A state table that each batch joins with its counts in bulk. All active pairs are read, but each update is far
  cheaper. This suits batches of whole days, and backfills.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from datetime import date
from functools import partial
from itertools import islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    date_from_unix_date,
    datediff,
    expr,
    lit,
    max_by,
    size,
    sort_array,
    struct,
    unix_date,
    zeroifnull,
)
from pyspark.sql.streaming import (
    StatefulProcessor,
    StatefulProcessorHandle,
    StreamingQuery,
)
from pyspark.sql.streaming.stateful_processor import ExpiredTimerInfo, TimerValues

from clickmill.days import EPOCH, ONE_DAY, DayRange, get_day_range
from clickmill.operators.decay import (
    DEFAULT_SMOOTHING,
    DEVICE_BUNDLE_KEY,
    SmoothingConfig,
)
from clickmill.operators.ordering import get_last_per_key
from clickmill.schemas import TABLES
from clickmill.sources import storage
from clickmill.sources.tables import StoredTable, to_struct_type
from clickmill.streaming import landing

SCHEMA = (
    "device_id string, media_bundle string, ymd date, change_kind string, cnt double"
)

_MILLISECONDS_PER_DAY = 86_400_000

# A pair's latest day with counts and its expiry day (``due``). Negative counts can make it expire earlier, so the row
# is retained until all rows that it supersedes have expired too.
_STATE_FIELDS = "number int, previous double, today bigint, average double, due int, kept_until date"

# Output of a bulk step: change log rows, whose ``due`` is null, and state rows.
_STEP_SCHEMA = (
    f"device_id string, media_bundle string, {_STATE_FIELDS}, change_kind string"
)
_STEP_ARROW_TYPES = (
    pa.int32(),
    pa.float64(),
    pa.int64(),
    pa.float64(),
    pa.int32(),
    pa.date32(),
    pa.string(),
)


class _DayState(NamedTuple):
    """A pair's state on epoch day ``number``: previous day's average, count so far that day, and current average."""

    number: int
    previous: float | None = None
    today: int = 0
    average: float | None = None

    @property
    def change_kind(self) -> str | None:
        if self.previous is None:
            return None if self.average is None else "insert"
        return "expire" if self.average is None else "update" if self.today else None


def _compute_day_state(
    smoothing: SmoothingConfig, epoch_day: int, prev_avg: float | None, count: int
) -> _DayState:
    base_avg = prev_avg or 0.0
    return _DayState(
        epoch_day,
        prev_avg,
        count,
        smoothing.blend(base_avg, count) if smoothing.keeps(base_avg, count) else None,
    )


def _decay_until(
    smoothing: SmoothingConfig, state: _DayState, end_day: int | None
) -> _DayState:
    """Decay the average over idle days up to ``end_day``, stopping early on the day the pair expires."""
    epoch_day, prev_avg, _, avg = state
    while avg is not None and epoch_day != end_day:
        epoch_day, prev_avg = epoch_day + 1, avg
        avg = smoothing.blend(prev_avg, 0.0) if smoothing.keeps(prev_avg, 0.0) else None
    return (
        state if epoch_day == state.number else _DayState(epoch_day, prev_avg, 0, avg)
    )


def _take_in(
    smoothing: SmoothingConfig, stored: _DayState, counts: Iterable[tuple[int, int]]
) -> tuple[_DayState, list[_DayState]]:
    """Apply ``(epoch day, count)`` tuples, sorted by day, and return the pair's new state and the changes to log."""
    state, changes = stored, []
    for epoch_day, count in counts:
        if (decayed := _decay_until(smoothing, state, epoch_day)).number < epoch_day:
            if decayed is not state:
                changes.append(decayed)
            decayed = _DayState(epoch_day)
        state = _compute_day_state(
            smoothing, epoch_day, decayed.previous, decayed.today + count
        )
        # A row with a null change_kind retracts the change that an earlier batch logged for this day.
        if state.change_kind or stored.number == epoch_day and stored.change_kind:
            changes.append(state)
    return state, changes


class _PairAverageProcessor(StatefulProcessor):
    """Stores a pair's latest day state, which further counts may update, and the day its single timer is ``due``."""

    def __init__(self, smoothing: SmoothingConfig):
        self._smoothing = smoothing
        self._row = Row(*to_struct_type(SCHEMA).names)
        self._state_schema = to_struct_type(
            "number int, previous double, today bigint, average double, due int"
        )

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._handle, self._state = handle, handle.getValueState(
            "latest_day", self._state_schema
        )

    def handleInputRows(
        self, key: tuple, rows: Iterator[Row], timerValues: TimerValues
    ) -> Iterator[Row]:
        counts = Counter()
        watermark_day = timerValues.getCurrentWatermarkInMs() // _MILLISECONDS_PER_DAY
        for row in rows:
            counts[(row.ymd - EPOCH).days] += row.cnt or 0
        if None in key or not (
            epoch_days := sorted(day for day in counts if day >= watermark_day)
        ):
            return

        *fields, timer_day = self._state.get() or (epoch_days[0], None)
        state, changes = _take_in(
            self._smoothing,
            _DayState(*fields),
            ((day, counts[day]) for day in epoch_days),
        )
        yield from (self._change(key, change) for change in changes)

        if timer_day is not None:
            self._handle.deleteTimer(timer_day * _MILLISECONDS_PER_DAY)
        self._keep(state)

    def handleExpiredTimer(
        self, key: tuple, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo
    ) -> Iterator[Row]:
        *fields, timer_day = self._state.get()
        state = _DayState(*fields)
        if state.average is not None:
            yield self._change(
                key, state := _decay_until(self._smoothing, state, timer_day)
            )
        if (
            state.number
            < timerValues.getCurrentWatermarkInMs() // _MILLISECONDS_PER_DAY
        ):
            self._state.clear()
        else:
            self._keep(state)

    def _keep(self, state: _DayState) -> None:
        """Save the state and register a timer for the pair's expiry day.

        If the pair has already expired, the timer is set for the next day, as same-day counts can still reactivate it.
        """
        timer_day = max(
            _decay_until(self._smoothing, state, None).number, state.number + 1
        )
        self._state.update((*state, timer_day))
        self._handle.registerTimer(timer_day * _MILLISECONDS_PER_DAY)

    def _change(self, key: tuple, state: _DayState) -> Row:
        return self._row(
            *key, EPOCH + state.number * ONE_DAY, state.change_kind, state.average
        )


def _advance_pair_states(
    smoothing: SmoothingConfig,
    days: DayRange,
    names: list[str],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Apply each pair's ``counts`` to its stored state (``held``) and advance it to the end of ``days``."""
    first_day = (days.first - EPOCH).days
    last_day = (days.last - EPOCH).days
    for batch in batches:
        stored_states, counts = (
            zip(*(field.to_pylist() for field in structs.flatten()))
            for structs in (batch["held"], batch["counts"].flatten())
        )
        rows = []
        for row_index, num_counts in enumerate(
            batch["counts"].value_lengths().to_pylist()
        ):
            *fields, expiry_day, retain_until = next(stored_states)
            stored = (
                _DayState(first_day)
                if expiry_day is None
                else _decay_until(smoothing, _DayState(*fields), first_day)
            )
            state, changes = _take_in(smoothing, stored, islice(counts, num_counts))
            expired = _decay_until(smoothing, state, None)
            if state.number < expired.number <= last_day:
                changes.append(expired)
            rows += (
                (row_index, *change, None, None, change.change_kind)
                for change in changes
            )
            if (
                num_counts
                and (retain_until := max(expired.number, retain_until or first_day))
                >= last_day
            ):
                rows.append((row_index, *state, expired.number, retain_until, None))
        if rows:
            row_indices, *columns = zip(*rows)
            keys = batch.select(DEVICE_BUNDLE_KEY).take(pa.array(row_indices))
            yield pa.record_batch(
                [*keys.columns, *map(pa.array, columns, _STEP_ARROW_TYPES)], names
            )


def _advance_state_in_bulk(
    state_df: DataFrame,
    counts_df: DataFrame,
    days: DayRange,
    smoothing: SmoothingConfig,
) -> DataFrame:
    """Return the changes over ``days`` and the new state of the pairs with counts.

    The first day may already have received counts in an earlier batch.
    """
    sums_df = (
        counts_df.dropna(subset=DEVICE_BUNDLE_KEY)
        .filter(days.covers())
        .groupBy(*DEVICE_BUNDLE_KEY, "ymd")
        .agg(F.sum("cnt").alias("cnt"))
    )
    daily_df = sums_df.select(
        *DEVICE_BUNDLE_KEY, struct(unix_date("ymd"), zeroifnull("cnt")).alias("counted")
    )
    state_struct = struct(*_DayState._fields, "due", unix_date("kept_until"))
    pairs_df = (
        daily_df.unionByName(
            state_df.select(*DEVICE_BUNDLE_KEY, "batch", state_struct.alias("held")),
            allowMissingColumns=True,
        )
        # A pair has at most one row per day and one per batch, so map-side aggregation would only add a sort.
        .repartition(*DEVICE_BUNDLE_KEY)
        .groupBy(*DEVICE_BUNDLE_KEY)
        .agg(
            max_by("held", "batch").alias("held"),
            sort_array(collect_list("counted")).alias("counts"),
        )
    )
    expires_in_range = col("held.due").between(
        (days.first - EPOCH).days + 1, (days.last - EPOCH).days
    )
    advance_fn = partial(
        _advance_pair_states, smoothing, days, to_struct_type(_STEP_SCHEMA).names
    )
    return pairs_df.filter((size("counts") > 0) | expires_in_range).mapInArrow(
        advance_fn, _STEP_SCHEMA
    )


def _sum_counts_per_batch(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sums = (
            pa.table(batch)
            .group_by([*DEVICE_BUNDLE_KEY, "ymd"], use_threads=False)
            .aggregate([("cnt", "sum")])
        )
        yield from sums.rename_columns({"cnt_sum": "cnt"}).select(
            batch.schema.names
        ).to_batches()


class StateChangeLogStream:
    """Logs, for each day, the pairs that are new ('insert'), have new counts ('update') or have expired ('expire').

    Counts arrive in date order, and a day may span several batches; a later batch's row for a pair and day then
    supersedes the earlier one. Late counts for a closed day are routed to ``too_late``. Counts with a null device or
    bundle only advance event time.

    ``partitions`` sets the number of partitions that process the pairs. With ``bulk``, state is stored in the ``held``
    table; otherwise it is in the state store. The backend, and a state store's partition count, cannot change after
    the first start.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        smoothing: SmoothingConfig = DEFAULT_SMOOTHING,
        partitions: int | None = None,
        *,
        bulk: bool = False,
    ):
        if smoothing.floor <= 0:
            raise ValueError("pairs can only expire if the floor is above 0")
        self.spark = spark
        self.root = root
        self.smoothing = smoothing
        self.partitions = partitions
        self.bulk = bulk
        self.log = StoredTable(
            spark,
            f"{root}/log",
            f"{SCHEMA}, batch bigint",
            ("ymd", "batch"),
            gather=True,
        )
        counts_schema = f"{TABLES['device_bundle_counts']}, batch bigint"
        self.too_late = StoredTable(
            spark, f"{root}/too_late", counts_schema, ("batch",)
        )
        state_schema = (
            f"device_id string, media_bundle string, {_STATE_FIELDS}, batch bigint"
        )
        self.held = StoredTable(
            spark, f"{root}/held", state_schema, ("kept_until", "batch"), gather=True
        )

    def start(self, counts_df: DataFrame, **trigger: object) -> StreamingQuery:
        existing_dirs = storage.list_names(self.spark, self.root)
        if "progress" in existing_dirs and ("held" in existing_dirs) != self.bulk:
            raise ValueError(
                f"the stream in {self.root} was begun with bulk={not self.bulk}, and must go on that way"
            )
        if self.bulk:
            storage.make_folder(self.spark, self.held.path)
        stream_df = counts_df if self.bulk else self._through_state_store(counts_df)
        return landing.start_stateful_query(
            stream_df, self.apply, self.root, trigger, self.partitions
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Overwrite the batch's own partitions, so that retries are idempotent, and only then publish it to readers."""
        if self.bulk:
            self._apply_counts(batch_df, batch_id)
        else:
            self._apply_changes(batch_df, batch_id)

    def _apply_counts(self, counts_df: DataFrame, batch_id: int) -> None:
        last_published_id, open_day = self._published()
        if batch_id > last_published_id:
            input_days = get_day_range(counts_df)
            batch_col = lit(batch_id).alias("batch")
            if input_days and input_days.first < open_day:
                self.too_late.replace_touched(
                    counts_df.filter(col("ymd") < open_day).select("*", batch_col)
                )
            if input_days and (days := DayRange(open_day, input_days.last)):
                state_df = self.held.read(
                    day for day in self.held.days() if day >= open_day
                )
                step_df = _advance_state_in_bulk(
                    state_df.filter(col("batch") <= last_published_id),
                    counts_df,
                    days,
                    self.smoothing,
                )
                with storage.scratch_scope():
                    output_df = storage.materialize(step_df).select("*", batch_col)
                    log_columns = {
                        "ymd": date_from_unix_date("number"),
                        "cnt": col("average"),
                    }
                    self.log.replace_touched(
                        output_df.filter(col("due").isNull()).withColumns(log_columns)
                    )
                    self.held.replace_touched(output_df.filter(col("due").isNotNull()))
                open_day = days.last
            storage.write_document(self.spark, self._note(batch_id), open_day)
        # Purge expired state only after publishing, because a batch that is retried before then still needs it.
        if prev_open_day := storage.read_json_document(
            self.spark, self._note(batch_id - 1)
        ):
            self.held.empty_partitions(
                day
                for day in self.held.days()
                if date.fromisoformat(prev_open_day) <= day < open_day
            )

    def _through_state_store(self, counts_df: DataFrame) -> DataFrame:
        """Return the change stream, unioned with the pre-aggregated input counts in the ``arrived`` struct column."""
        # Pre-aggregate within each task so that a hot key does not skew the shuffle.
        sums_df = counts_df.mapInArrow(_sum_counts_per_batch, counts_df.schema)
        # Event time is noon and the watermark delay is one hour, so the watermark falls within the open day.
        event_time = landing.to_utc_midnight(col("ymd")) + expr("INTERVAL 12 HOURS")
        grouped = (
            sums_df.withColumn("noon", event_time)
            .withWatermark("noon", "1 hour")
            .groupBy(*DEVICE_BUNDLE_KEY)
        )
        changes_df = grouped.transformWithState(
            _PairAverageProcessor(self.smoothing), SCHEMA, "Append", "EventTime"
        )
        return changes_df.unionByName(
            sums_df.select(struct("*").alias("arrived")), allowMissingColumns=True
        )

    def _apply_changes(self, batch_df: DataFrame, batch_id: int) -> None:
        last_published_id, open_day = self._published()
        with storage.scratch_scope():
            # A replayed batch must still be consumed, because that is what updates the state store.
            batch_df, batch_col = storage.materialize(batch_df), lit(batch_id).alias(
                "batch"
            )
            if batch_id <= last_published_id:
                return
            self.log.replace_touched(
                batch_df.filter(col("arrived").isNull()).select("*", batch_col)
            )
            input_days = get_day_range(
                counts_df := batch_df.select("arrived.*", batch_col)
            )
            if input_days and input_days.first < open_day:
                self.too_late.replace_touched(counts_df.filter(col("ymd") < open_day))
        open_day = max(open_day, input_days.last) if input_days else open_day
        storage.write_document(self.spark, self._note(batch_id), open_day)

    def _note(self, batch_id: int) -> str:
        return f"{self.root}/published/{batch_id:012}.json"

    def _published(self) -> tuple[int, date]:
        """Return the ID of the last fully written batch and the open day (the latest day seen) as of that batch."""
        name, day = storage.read_latest_json_document(
            self.spark, f"{self.root}/published"
        ) or ("-1", EPOCH.isoformat())
        return int(name), date.fromisoformat(day)

    def result(self) -> DataFrame:
        """Return the published change log, deduplicated to at most one row per pair and day."""
        published_df = self.log.read().filter(col("batch") <= self._published()[0])
        return (
            get_last_per_key(published_df, [*DEVICE_BUNDLE_KEY, "ymd"], ["batch"])
            .drop("batch")
            .dropna(subset="change_kind")
        )

    def state_on(self, day: date) -> DataFrame:
        """Reconstruct each pair's average as of ``day`` from its latest change. The stream must have reached ``day``."""
        latest_df = get_last_per_key(
            self.result().filter(col("ymd") <= day), DEVICE_BUNDLE_KEY, ["ymd"]
        ).dropna(subset="cnt")
        decayed_avg = col("cnt") * F.pow(
            lit(self.smoothing.blend(1.0, 0.0)), datediff(lit(day), "ymd")
        )
        return latest_df.select(
            *DEVICE_BUNDLE_KEY, decayed_avg.alias("cnt"), lit(day).alias("ymd")
        )
