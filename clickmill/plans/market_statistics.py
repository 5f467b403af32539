"""The statistics stage for one country: trailing statistics, device history and dictionaries."""

from collections.abc import Collection, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from clickmill.functions.labels import click_label
from clickmill.operators import devices, dictionaries, sampling, trailing
from clickmill.operators.cleaning import COUNTRY
from clickmill.session import run_concurrently
from clickmill.sources import storage
from clickmill.sources.tables import StoredTable

STATS_SCHEMA = (
    "seg string, seg_value string, ymd date, req bigint, conv bigint, conv_r double, req_f double, "
    "conv_f double, conv_r_f double"
)

# Metrics reported by ``MarketStatistics.run``: click totals, followed by the row count of each output table.
TOTALS_SCHEMA = (
    "request_cnt bigint, convert_cnt bigint, day_cnt bigint, train_day date, test_day date, stat_cnt bigint, "
    "log_cnt bigint, score_cnt bigint, device_cnt bigint, offer_cnt bigint, con_type_cnt bigint"
)


class MarketStatistics:
    """Statistics tables under ``root``. Names are suffixed with the country so markets can share the folder."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        country: str = COUNTRY,
        lookback: trailing.LookbackConfig = trailing.DEFAULT_LOOKBACK,
    ):
        self.spark = spark
        self.root = root
        self.country = country.lower()
        self.history = lookback
        self.segment_stats = self._table(
            "segment_stats", f"{STATS_SCHEMA}, gap_days int", "seg"
        )
        self.stats_by_day = self._table("stats_by_day", STATS_SCHEMA, "ymd")
        self.device_log = self._table(
            "device_log",
            "ymd date, device_id string, did_last int, did_cnt int, converted_apps array<string>",
        )
        self.bundle_scores = self._table(
            "bundle_scores",
            "ymd date, device_id string, media_bundle string, score double",
        )
        self.devices = self._table(
            "devices",
            "device_id string, device_idx bigint, app_platform int, brand string, model string, os_version string",
        )
        self.offers = self._table(
            "offers",
            "app_id string, advertiser_network_id string, advertiser_id string, click_cnt bigint",
        )
        self.con_types = self._table(
            "con_types", "idx int, con_type int, first_line_no bigint"
        )

    def _path(self, name: str) -> str:
        return f"{self.root}/{name}_{self.country}"

    def _table(self, name: str, schema: str, *partition_by: str) -> StoredTable:
        return StoredTable(self.spark, self._path(name), schema, partition_by)

    def write_segment_stats(self, clicks: DataFrame, days: Collection[date]) -> None:
        self.segment_stats.replace(
            trailing.compute_trailing_stats(clicks, days, self.history)
        )

    def write_device_log(self, clicks: DataFrame, days: Collection[date]) -> None:
        self.device_log.replace(devices.build_trailing_log(clicks, days, self.history))

    def run(self, clicks: DataFrame) -> dict[str, object]:
        """Overwrite all outputs for the two latest days, and report the metrics in ``TOTALS_SCHEMA``."""
        daily_counts = sampling.count_classes_by_day(
            clicks.withColumn("label", click_label())
        )
        days = list(daily_counts)[-trailing.TARGET_DAY_COUNT :]
        run_concurrently(
            self.spark,
            [
                partial(self.write_segment_stats, clicks, days),
                partial(self.write_device_log, clicks, days),
                lambda: self.bundle_scores.replace(
                    devices.bundle_scores(clicks, days, self.history)
                ),
                lambda: self.devices.replace(
                    dictionaries.build_device_dictionary(clicks)
                ),
                lambda: self.offers.replace(dictionaries.count_offer_clicks(clicks)),
                lambda: self.con_types.replace(
                    dictionaries.build_connection_type_dictionary(clicks)
                ),
            ],
        )
        tables_by_metric = {
            "stat_cnt": self.segment_stats,
            "log_cnt": self.device_log,
            "score_cnt": self.bundle_scores,
            "device_cnt": self.devices,
            "offer_cnt": self.offers,
            "con_type_cnt": self.con_types,
        }
        row_counts = run_concurrently(
            self.spark, [table.read().count for table in tables_by_metric.values()]
        )
        train_day, test_day = [None, None, *days][-2:]
        totals = {
            "request_cnt": sum(map(sum, daily_counts.values())),
            "convert_cnt": sum(counts.positives for counts in daily_counts.values()),
            "day_cnt": len(daily_counts),
            "train_day": train_day,
            "test_day": test_day,
            **dict(zip(tables_by_metric, row_counts)),
        }
        storage.report_metrics(self.spark, self.root, f"totals_{self.country}", totals)
        return totals

    def backfill(self, clicks: DataFrame, days: Sequence[date]) -> DataFrame:
        """Write and return the trailing statistics for ``days``, overwriting only those partitions."""
        self.stats_by_day.replace_partitions(
            trailing.compute_trailing_stats(clicks, days, self.history), days
        )
        return self.stats_by_day.read(days)
