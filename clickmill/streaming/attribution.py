"""Streaming attribution of callbacks to clicks, with both input streams ordered by arrival day."""

import uuid
from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    greatest,
    lit,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from clickmill.days import EPOCH, get_day_range
from clickmill.functions import draws
from clickmill.operators import joins
from clickmill.operators.attribution import (
    CALLBACK_COLUMNS,
    DEFAULT_RULE,
    AttributionRule,
)
from clickmill.sources import storage
from clickmill.sources.tables import StoredTable
from clickmill.streaming import landing

CLICK_COLUMNS = ("click_id", "ymd", "h", "device_id", "app_id", "media_bundle")

SCHEMA = (
    "click_id string, ymd date, h int, device_id string, app_id string, media_bundle string, "
    "callback_ymd date, revenue double, install_conversion int, event_conversion int, batch bigint"
)

_CALLBACK_KEY_SCHEMA = "click_id string, ymd date, batch bigint"

_CLICK_KEY = ["click_id", "ymd"]

# A key with fewer state rows than this is not worth salting, regardless of its share of the state.
MIN_HOT_KEY_ROWS = 1000


class AttributionStream:
    """A stream-stream left outer join, watermarked on arrival day so that bad timestamps cannot drop rows.

    Matched rows are written to ``settled`` immediately. An unmatched click is written there once its attribution
    window expires, and is then evicted from the state. Every click is also stored in ``arrived`` until its day closes,
    so that ``result`` can include pending clicks. Callback ids are retained in ``reported`` for the same period.

    The state has ``partitions`` partitions, defaulting to the session's shuffle partitions. Clicks with a null id or
    one in ``hot_ids`` are salted across all of them, as are callbacks with an id in ``flooding_ids``. Both lists come
    from running ``joins.find_hot_keys`` on historical logs. All three settings are fixed on first start, because they
    determine the state layout. Use ``spread_hot_ids`` to add keys that become hot later.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        rule: AttributionRule = DEFAULT_RULE,
        hot_ids: Collection[int] = (),
        flooding_ids: Collection[int] = (),
        partitions: int | None = None,
    ):
        self.spark = spark
        self.root = root
        self.rule = rule
        initial_layout = {
            "hot_ids": list(hot_ids),
            "flooding_ids": list(flooding_ids),
            "salts": partitions or joins.shuffle_partitions(spark),
            "handovers": [],
        }
        _, self._salting = storage.read_latest_json_document(
            spark, f"{root}/layouts"
        ) or (None, initial_layout)
        self.settled = StoredTable(
            spark, f"{root}/settled", SCHEMA, ("ymd", "batch"), gather=True
        )
        self.arrived = StoredTable(spark, f"{root}/arrived", SCHEMA, ("ymd", "batch"))
        self.reported = StoredTable(
            spark,
            f"{root}/reported",
            _CALLBACK_KEY_SCHEMA,
            ("ymd", "batch"),
            gather=True,
        )

    @classmethod
    def sized_for(
        cls,
        clicks: DataFrame,
        callbacks: DataFrame,
        root: str,
        rule: AttributionRule = DEFAULT_RULE,
    ) -> "AttributionStream":
        """Create a job with its hot keys and partition count estimated from historical logs."""
        spark = clicks.sparkSession
        partitions = landing.estimate_state_partitions(clicks)
        log_dfs = (clicks, callbacks.filter(rule.can_match()))
        return cls(
            spark,
            root,
            rule,
            *(joins.find_hot_keys(df, ["click_id"], partitions) for df in log_dfs),
            partitions,
        )

    def start(
        self, clicks: DataFrame, callbacks: DataFrame, **trigger: object
    ) -> StreamingQuery:
        if saved_layout := storage.read_latest_json_document(
            self.spark, f"{self.root}/layouts"
        ):
            self._salting = saved_layout[1]
        else:
            self._save_layout(self._salting)
        arrival_time = landing.to_utc_midnight(col("ymd"))
        tracked_clicks = clicks.filter(self.rule.is_tracked()).select(*CLICK_COLUMNS)
        callback_keys = (
            callbacks.filter(self.rule.can_match()).select(*_CLICK_KEY).dropna()
        )
        clicks, callbacks = self._salted(
            tracked_clicks, callbacks.filter(self.rule.can_match())
        )
        clicks = clicks.withColumn("click_time", arrival_time)
        callbacks = callbacks.withColumns(
            {"callback_ymd": col("ymd"), "callback_time": arrival_time}
        )
        callbacks = callbacks.select(
            "click_id",
            joins.SALT_COLUMN,
            "callback_ymd",
            *CALLBACK_COLUMNS,
            "callback_time",
        )
        callbacks = callbacks.withColumnsRenamed(
            {"click_id": "reported_id", joins.SALT_COLUMN: "reported_salt"}
        )
        clicks = self._with_handed_over(clicks, "left")
        callbacks = self._with_handed_over(callbacks, "right")

        # The time range condition lets Spark evict old state. The extra hours allow for daylight saving changes.
        deadline = expr(f"click_time + INTERVAL {self.rule.wait_days} DAYS 2 HOURS")
        join_condition = (
            (col("click_id") == col("reported_id"))
            & (col(joins.SALT_COLUMN) == col("reported_salt"))
            & col("callback_time").between(col("click_time"), deadline)
            & self.rule.in_time()
        )
        # A day may span several micro-batches, so keep the watermark just behind the latest day seen.
        joined_df = clicks.withWatermark("click_time", "1 hour").join(
            callbacks.withWatermark("callback_time", "1 hour"), join_condition, "left"
        )
        # Each unmatched replica of a click emits a row. Keep only salt 0; ``apply`` checks whether another one matched.
        joined_df = joined_df.filter(
            col("callback_ymd").isNotNull()
            | ~self._is_flooded()
            | (col(joins.SALT_COLUMN) == 0)
        )
        output_df = joined_df.select(
            *CLICK_COLUMNS,
            "callback_ymd",
            *CALLBACK_COLUMNS,
            lit(True).alias("is_settled"),
        )
        output_df = output_df.unionByName(
            tracked_clicks.withColumn("is_settled", lit(False)),
            allowMissingColumns=True,
        )
        # Callback keys are neither settled nor pending, so their ``is_settled`` stays null.
        output_df = output_df.unionByName(callback_keys, allowMissingColumns=True)
        return landing.start_stateful_query(
            output_df, self.apply, self.root, trigger, self._salting["salts"]
        )

    def state(self, side: str) -> DataFrame:
        """Read the clicks ('left') or callbacks ('right') in the join state, with each row's ``partition_id``."""
        state_df = (
            self.spark.read.format("statestore")
            .option("joinSide", side)
            .load(f"{self.root}/progress")
        )
        return state_df.select("value.*", "partition_id")

    def spread_hot_ids(self, min_rows: int = MIN_HOT_KEY_ROWS) -> dict[str, list[int]]:
        """Detect new hot keys in the stopped job's state, and salt them from the next start onwards.

        A new hot key's existing state rows stay under salt 0. New rows on its skewed side are distributed over all
        salts, so the buffered rows on the other side are replicated to the remaining salts through a folder that the
        stream reads. The replicas take effect only once the new layout references them, so an interrupted migration
        has no effect. Returns the hashes of the added keys.

        Reading the state store rebuilds all of its partitions. Keys of the open days are therefore counted in
        ``arrived`` and ``reported`` first, and the state is read only if one reaches half the hot key threshold.
        """
        last_started_batch, last_committed_batch = (
            max(
                map(
                    int,
                    storage.list_names(self.spark, f"{self.root}/progress/{log_name}"),
                ),
                default=None,
            )
            for log_name in ("offsets", "commits")
        )
        if last_started_batch is None or last_started_batch != last_committed_batch:
            raise RuntimeError(
                "the job must have finished its latest batch; start it and let it catch up first"
            )

        salted_ids = self._salting["hot_ids"] + self._salting["flooding_ids"]
        clicks = self.arrived.read()
        callbacks = self.reported.read()
        # A callback stays in the join state only until both streams have passed its day.
        watermark_day = min(
            max(table.days(), default=EPOCH) for table in (self.arrived, self.reported)
        )
        stored_dfs = clicks, callbacks.filter(col("ymd") >= watermark_day)
        if not any(
            self._crowding(df, "click_id", salted_ids, min_rows, share=0.5)
            for df in stored_dfs
        ):
            return {"hot_ids": [], "flooding_ids": []}

        with storage.scratch_scope():
            clicks, callbacks = (
                storage.materialize(self.state(side)) for side in ("left", "right")
            )
            hot_callback_ids = self._crowding(
                callbacks, "reported_id", salted_ids, min_rows
            )
            hot_click_ids = self._crowding(
                clicks, "click_id", salted_ids + hot_callback_ids, min_rows
            )
            added_ids = {"hot_ids": hot_click_ids, "flooding_ids": hot_callback_ids}
            if hot_click_ids or hot_callback_ids:
                updates = added_ids | {
                    "handovers": [
                        self._hand_over(
                            clicks, callbacks, hot_click_ids, hot_callback_ids
                        )
                    ]
                }
                self._save_layout(
                    self._salting
                    | {
                        key: self._salting[key] + values
                        for key, values in updates.items()
                    }
                )
        return added_ids

    def _crowding(
        self,
        df: DataFrame,
        key: str,
        excluded_ids: Collection[int],
        min_rows: int,
        share: float = 1.0,
    ) -> list[int]:
        """Return the hashes of hot keys that are not in ``excluded_ids``. These are few enough to collect.

        The threshold is half an average partition or ``min_rows``, whichever is larger, scaled by ``share``.
        """
        threshold = share * max(df.count() / (2 * self._salting["salts"]), min_rows)
        counts = (
            df.filter(col(key).isNotNull() & ~joins.has_key_in([key], excluded_ids))
            .groupBy(xxhash64(key))
            .count()
        )
        return sorted(
            key_hash
            for key_hash, _ in counts.filter(col("count") >= threshold).collect()
        )

    def _hand_over(
        self,
        clicks: DataFrame,
        callbacks: DataFrame,
        hot_ids: Collection[int],
        flooding_ids: Collection[int],
    ) -> str:
        """Write replicas of the state rows for newly salted keys, and return the migration id they are tagged with."""
        # Older clicks would be dropped as late data, so advance their event time to the day both streams have reached.
        latest_days = [
            clicks.agg(F.max("ymd")).first()[0],
            callbacks.agg(F.max("callback_ymd")).first()[0],
        ]
        min_event_time = landing.to_utc_midnight(
            lit(min(day or EPOCH for day in latest_days))
        )
        clicks = clicks.withColumn("click_time", greatest("click_time", min_event_time))

        migration_id = uuid.uuid4().hex
        other_salts = lit(list(range(1, self._salting["salts"]))).cast("array<int>")
        for side, buffered_df, salt_col in (
            (
                "left",
                clicks.filter(joins.has_key_in(["click_id"], flooding_ids)),
                joins.SALT_COLUMN,
            ),
            (
                "right",
                callbacks.filter(joins.has_key_in(["reported_id"], hot_ids)),
                "reported_salt",
            ),
        ):
            replicas_df = buffered_df.withColumn(
                salt_col, explode(other_salts)
            ).withColumn("handover", lit(migration_id))
            replicas_df.write.mode("append").parquet(f"{self.root}/handed_over/{side}")
        return migration_id

    def _with_handed_over(self, df: DataFrame, side: str) -> DataFrame:
        storage.make_folder(self.spark, folder := f"{self.root}/handed_over/{side}")
        replicas_df = self.spark.readStream.schema(
            df.withColumn("handover", lit("")).schema
        ).parquet(folder)
        replicas_df = replicas_df.filter(
            col("handover").isin(self._salting["handovers"])
        ).drop("handover")
        # File sources make the salt nullable, but the state schema must match in batches with and without replicas.
        return df.unionByName(
            replicas_df.fillna(
                0, [field.name for field in df.schema if not field.nullable]
            )
        )

    def _save_layout(self, layout: dict) -> None:
        storage.write_document(
            self.spark,
            f"{self.root}/layouts/{len(layout['handovers']):06}.json",
            layout,
        )
        self._salting = layout

    def _is_flooded(self) -> Column:
        return joins.has_key_in(["click_id"], self._salting["flooding_ids"])

    def _salted(
        self, clicks: DataFrame, callbacks: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Salt hot keys: distribute the skewed side's rows over the salts, and replicate the other side to every salt."""
        num_salts = self._salting["salts"]
        is_callback_skewed = self._is_flooded()
        is_click_skewed = ~is_callback_skewed & (
            col("click_id").isNull()
            | joins.has_key_in(["click_id"], self._salting["hot_ids"])
        )

        def add_salt(df: DataFrame, distribute: Column, replicate: Column) -> DataFrame:
            first_salt = when(
                distribute, draws.below(num_salts, "salt", *df.columns).cast("int")
            ).otherwise(0)
            return df.withColumn(
                joins.SALT_COLUMN,
                explode(
                    sequence(
                        first_salt, when(replicate, num_salts - 1).otherwise(first_salt)
                    )
                ),
            )

        return add_salt(clicks, is_click_skewed, is_callback_skewed), add_salt(
            callbacks, is_callback_skewed, is_click_skewed
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch, partitioned by batch id so that retries are idempotent, then publish it to readers."""
        _, last_closed_day = self._published()
        with storage.scratch_scope():
            batch_df = storage.materialize(batch_df.withColumn("batch", lit(batch_id)))
            is_unmatched = col("is_settled") & col("callback_ymd").isNull()
            closing_days = get_day_range(batch_df.filter(is_unmatched))
            is_unconfirmed = is_unmatched & self._is_flooded()
            settled_df = batch_df.filter(col("is_settled") & ~is_unconfirmed)
            if closing_days and self._salting["flooding_ids"]:
                all_settled_df = self.settled.read(closing_days).unionByName(
                    settled_df.drop("is_settled")
                )
                matched_keys = all_settled_df.filter(
                    self._is_flooded() & col("callback_ymd").isNotNull()
                ).select(_CLICK_KEY)
                unmatched_df = batch_df.filter(is_unconfirmed).join(
                    storage.materialize(matched_keys.distinct()),
                    _CLICK_KEY,
                    "left_anti",
                )
                settled_df = settled_df.unionByName(unmatched_df)
            self.settled.replace_touched(settled_df)
            self.arrived.replace_touched(batch_df.filter(~col("is_settled")))
            self.reported.replace_touched(batch_df.filter(col("is_settled").isNull()))

        # Days close in order and as a whole, so the latest day with an unmatched row also closes all earlier days.
        new_closed_day = (
            max(last_closed_day, closing_days.last) if closing_days else last_closed_day
        )
        storage.write_document(
            self.spark, f"{self.root}/published/{batch_id:012}.json", new_closed_day
        )
        for table in (self.arrived, self.reported):
            table.empty_partitions(
                day for day in table.days() if last_closed_day < day <= new_closed_day
            )

    def _published(self) -> tuple[int, date]:
        """Return the id of the latest fully written batch, and the last closed day as of that batch."""
        batch_id, last_closed_day = storage.read_latest_json_document(
            self.spark, f"{self.root}/published"
        ) or ("-1", EPOCH.isoformat())
        return int(batch_id), date.fromisoformat(last_closed_day)

    def result(self) -> DataFrame:
        """Return every ingested click, once per callback or once if unmatched, even after an unclean shutdown."""
        batch_id, last_closed_day = self._published()
        settled_df, arrived_df = (
            table.read().filter(col("batch") <= batch_id)
            for table in (self.settled, self.arrived)
        )
        is_open = col("ymd") > last_closed_day
        matched_keys = settled_df.filter(is_open).select(_CLICK_KEY).distinct()
        pending_df = joins.lookup_join(
            arrived_df.filter(is_open), matched_keys, _CLICK_KEY, "left_anti"
        )
        return settled_df.unionByName(pending_df).drop("batch")
