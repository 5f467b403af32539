"""Maintain the moving average per device and media bundle from a stream of daily counts."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from clickmill.days import EPOCH, ONE_DAY, DayRange, get_day_range
from clickmill.operators import decay
from clickmill.schemas import TABLES
from clickmill.sources import storage
from clickmill.sources.tables import StoredTable
from clickmill.streaming import landing

log = logging.getLogger(__name__)


class DecayedStateStream:
    """Maintains state snapshots for the latest day, which new counts may still change, and for the day before.

    Each micro-batch writes its sums per device, bundle and day under its batch id, then recomputes the state from
    the latest snapshot that it cannot affect. It never overwrites its own inputs, so retries are idempotent. Counts
    with a null device or bundle are ignored.

    Counts up to ``late_days`` behind the latest day are still applied exactly. Earlier days are finalized: only the
    last finalized day's snapshot is retained, so fully decayed pairs are dropped from storage. Counts for a finalized
    day cannot be applied; they are quarantined in ``too_late`` and a warning is logged.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        smoothing: decay.SmoothingConfig = decay.DEFAULT_SMOOTHING,
        late_days: int = 0,
    ):
        self.spark = spark
        self.root = root
        self.smoothing = smoothing
        self.late_days = late_days
        sums_schema = TABLES["device_bundle_counts"] + ", batch bigint"
        self.sums = StoredTable(spark, f"{root}/sums", sums_schema, ("ymd", "batch"))
        self.too_late = StoredTable(spark, f"{root}/too_late", sums_schema, ("batch",))
        self.state = StoredTable(
            spark, f"{root}/state", TABLES["device_bundle_state"], ("ymd",)
        )

    def start(self, counts_df: DataFrame, **trigger: object) -> StreamingQuery:
        return landing.start(
            counts_df.writeStream.foreachBatch(self.apply), self.root, trigger
        )

    def apply(self, counts_df: DataFrame, batch_id: int) -> None:
        last_batch_id, watermarks = storage.read_latest_json_document(
            self.spark, f"{self.root}/applied"
        ) or ("-1", [str(EPOCH)] * 2)
        prev_watermark, watermark = map(date.fromisoformat, watermarks)
        if int(last_batch_id) < batch_id:
            prev_watermark, watermark = watermark, self._advance(
                counts_df, batch_id, watermark
            )
            storage.write_document(
                self.spark,
                f"{self.root}/applied/{batch_id:012}.json",
                [prev_watermark, watermark],
            )
        self.sums.empty_partitions(
            day for day in self.sums.days() if prev_watermark < day <= watermark
        )
        self.state.empty_partitions(
            day for day in self.state.days() if prev_watermark <= day < watermark
        )

    def _advance(self, counts_df: DataFrame, batch_id: int, watermark: date) -> date:
        """Apply the counts dated after ``watermark`` (the last finalized day), and return the new watermark."""
        batch_days, is_on_time = get_day_range(counts_df), col("ymd") > watermark
        if batch_days and batch_days.first <= watermark:
            log.warning(
                "batch %d has counts of %s, but days up to %s are retired",
                batch_id,
                batch_days.first,
                watermark,
            )
            self.too_late.replace_touched(
                counts_df.filter(~is_on_time).withColumn("batch", lit(batch_id))
            )
            batch_days = get_day_range(counts_df := counts_df.filter(is_on_time))
        if batch_days is None:
            return watermark
        # Ignored counts are stored as one null-key row per day, so that they still advance the latest day.
        has_valid_key = col("device_id").isNotNull() & col("media_bundle").isNotNull()
        key_cols = (
            when(has_valid_key, col(name)).alias(name)
            for name in decay.DEVICE_BUNDLE_KEY
        )
        sums_df = counts_df.groupBy(*key_cols, "ymd").agg(F.sum("cnt").alias("cnt"))
        self.sums.replace_touched(sums_df.withColumn("batch", lit(batch_id)))

        sum_days = self.sums.days()
        snapshot_days = self.state.days()
        base_day = max(
            (day for day in snapshot_days if day < batch_days.first),
            default=sum_days[0] - ONE_DAY,
        )
        stale_days = [day for day in snapshot_days if day > base_day]
        next_watermark = sum_days[-1] - (self.late_days + 1) * ONE_DAY
        output_days = DayRange(
            max(min([*stale_days, next_watermark]), base_day + ONE_DAY), sum_days[-1]
        )
        delta_df = self.sums.read(
            DayRange(base_day + ONE_DAY, output_days.last)
        ).filter(has_valid_key)
        self.state.replace_partitions(
            decay.advance(
                self.state.read([base_day]),
                delta_df,
                base_day,
                output_days,
                self.smoothing,
            ),
            output_days,
        )
        return max(watermark, next_watermark)

    def result(self) -> DataFrame:
        """Return the state snapshot for the latest day that has counts."""
        return self.state.read(self.sums.days()[-1:])
