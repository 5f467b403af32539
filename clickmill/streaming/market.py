"""Streaming jobs for one country's clicks. Rows may arrive out of order and arbitrarily late."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from clickmill.operators import cleaning, devices, encoding, enrichment, trailing
from clickmill.plans.export import CLEANED_SCHEMA
from clickmill.plans.market_statistics import STATS_SCHEMA
from clickmill.schemas import TABLES
from clickmill.sources import storage
from clickmill.sources.tables import StoredTable, create_local_df
from clickmill.streaming import landing
from clickmill.streaming.merging import merge_batch


class CleanExportStream:
    """Cleans incoming lines of the raw dump and appends one country's rows to a table."""

    def __init__(self, spark: SparkSession, root: str, country: str = cleaning.COUNTRY):
        self.spark = spark
        self.root = root
        self.country = country
        self.table = StoredTable(
            spark, f"{root}/clicks", f"{CLEANED_SCHEMA}, batch bigint", ("batch",)
        )

    def start(self, lines_df: DataFrame, **trigger: object) -> StreamingQuery:
        return landing.start(
            lines_df.writeStream.foreachBatch(self.apply), self.root, trigger
        )

    def apply(self, lines_df: DataFrame, batch_id: int) -> None:
        """Overwrite the batch's own partition, so that retries are idempotent, and report row count metrics."""
        self.table.replace_touched(
            cleaning.clean_market(lines_df, self.country).withColumn(
                "batch", lit(batch_id)
            )
        )
        metrics = {
            "rows_read": lines_df.count(),
            "rows_kept": self.table.read([batch_id]).count(),
        }
        storage.report_metrics(self.spark, self.root, f"batch_{batch_id}", metrics)

    def result(self) -> DataFrame:
        return self.table.read().drop("batch")


class TrailingStatsStream:
    """Incrementally maintains daily trailing statistics. A batch rewrites only the date partitions it affects."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        lookback: trailing.LookbackConfig = trailing.DEFAULT_LOOKBACK,
    ):
        self.root, self.history = root, lookback
        self.table = StoredTable(spark, f"{root}/segment_stats", STATS_SCHEMA, ("ymd",))

    def start(self, clicks_df: DataFrame, **trigger: object) -> StreamingQuery:
        return landing.start(
            clicks_df.writeStream.foreachBatch(self.apply), self.root, trigger
        )

    def apply(self, clicks_df: DataFrame, batch_id: int) -> None:
        merge_batch(
            self.table,
            trailing.compute_trailing_stats(clicks_df, None, self.history),
            batch_id,
            trailing.add_up,
        )

    def result(self) -> DataFrame:
        return self.table.read()


class DeviceUpsertStream:
    """Maintains one row per device: first-seen attributes, activity date range and running counts.

    The table is merge-on-read: a batch writes only its own device summaries to ``changes``, and reads merge them with
    the base table. Changes are compacted into a new table generation once they reach ``growth`` times its row count
    or span ``max_batches`` batches, which bounds write amplification.
    """

    SCHEMA = (
        "device_id string, first_line_no bigint, app_platform int, brand string, model string, os_version string, "
        "first_day date, latest_day date, click_cnt bigint, convert_cnt bigint, batch bigint"
    )

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        growth: float = 1.0,
        max_batches: int = 1000,
    ):
        self.spark = spark
        self.root = root
        self.growth = growth
        self.max_batches = max_batches
        self.table = StoredTable(spark, f"{root}/devices", self.SCHEMA, ("batch",))
        self.changes = StoredTable(spark, f"{root}/changes", self.SCHEMA, ("batch",))

    def start(self, clicks_df: DataFrame, **trigger: object) -> StreamingQuery:
        return landing.start(
            clicks_df.writeStream.foreachBatch(self.apply), self.root, trigger
        )

    def apply(self, clicks_df: DataFrame, batch_id: int) -> None:
        """Overwrite the batch's own partition, so that retries are idempotent, and compact if needed."""
        generation, prev_generation = self._generations()
        if generation < batch_id:
            self.changes.replace_touched(
                devices.summarize_devices(clicks_df).withColumn("batch", lit(batch_id))
            )
            change_count, base_count = (
                df.count() for df in self._live_parts(generation)
            )
            if (
                change_count < self.growth * base_count
                and batch_id - generation < self.max_batches
            ):
                return
            self.table.replace_touched(
                self._merged(generation).withColumn("batch", lit(batch_id))
            )
            storage.write_document(
                self.spark, f"{self.root}/generations/{batch_id:012}.json", generation
            )
            generation, prev_generation = batch_id, generation
        self.table.empty_partitions([prev_generation])
        self.changes.empty_partitions(range(prev_generation + 1, generation + 1))

    def _generations(self) -> tuple[int, int]:
        """Return the current and previous generations, each identified by the last batch compacted into it."""
        name, prev_generation = storage.read_latest_json_document(
            self.spark, f"{self.root}/generations"
        ) or (-1, -1)
        return int(name), prev_generation

    def _live_parts(self, generation: int) -> tuple[DataFrame, DataFrame]:
        uncompacted_ids = [
            batch_id
            for batch_id in map(int, self.changes.partitions())
            if batch_id > generation
        ]
        return self.changes.read(uncompacted_ids), self.table.read([generation])

    def _merged(self, generation: int) -> DataFrame:
        return devices.merge_summaries(DataFrame.union(*self._live_parts(generation)))

    def result(self) -> DataFrame:
        return self._merged(self._generations()[0]).drop("first_line_no")


class CandidateFeatureStream:
    """Builds the daily model's features for incoming candidate lines from static lookups, and appends them by day."""

    def __init__(self, spark: SparkSession, root: str, lookups: enrichment.Lookups):
        self.root, self.lookups = root, lookups
        schema = self._features(
            create_local_df(spark, [], TABLES["candidate_lines"]), 0
        ).schema
        self.table = StoredTable(
            spark, f"{root}/features", schema.toNullable(), ("ymd", "batch")
        )

    def start(self, lines_df: DataFrame, **trigger: object) -> StreamingQuery:
        return landing.start(
            lines_df.writeStream.foreachBatch(self.apply), self.root, trigger
        )

    def apply(self, lines_df: DataFrame, batch_id: int) -> None:
        """Overwrite the batch's own partition within each day, so that retries are idempotent."""
        self.table.replace_touched(self._features(lines_df, batch_id))

    def _features(self, lines_df: DataFrame, batch_id: int) -> DataFrame:
        enriched_df = enrichment.enrich(
            cleaning.parse_candidates(lines_df), self.lookups, labelled=False
        )
        return enriched_df.select(
            "line_no",
            "ymd",
            *encoding.MODEL_INPUTS,
            lit(batch_id).cast("bigint").alias("batch"),
        )

    def result(self) -> DataFrame:
        return self.table.read().drop("batch")


class CandidateScoringStream:
    """Enriches incoming candidate lines from static lookups, scores them with a pipeline, and appends them by day."""

    SCHEMA = "line_no bigint, ymd date, score double, predicted int, batch bigint"

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        lookups: enrichment.Lookups,
        pipeline: PipelineModel,
    ):
        self.root = root
        self.lookups = lookups
        self.pipeline = pipeline
        self.table = StoredTable(spark, f"{root}/scores", self.SCHEMA, ("ymd", "batch"))

    def start(self, lines_df: DataFrame, **trigger: object) -> StreamingQuery:
        return landing.start(
            lines_df.writeStream.foreachBatch(self.apply), self.root, trigger
        )

    def apply(self, lines_df: DataFrame, batch_id: int) -> None:
        """Overwrite the batch's own partition within each day, so that retries are idempotent."""
        enriched_df = enrichment.enrich(
            cleaning.parse_candidates(lines_df), self.lookups, labelled=False
        )
        self.table.replace_touched(
            self.pipeline.transform(enriched_df).withColumn("batch", lit(batch_id))
        )

    def result(self) -> DataFrame:
        return self.table.read().drop("batch")
