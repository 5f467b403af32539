"""Trailing statistics, device history and dictionaries for one country's clicks.

The *target days* are the two latest days with clicks: one for training and one for testing.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import aggregate, lit, map_values, size

from clickmill.days import get_distinct_days
from clickmill.operators import devices, dictionaries, trailing
from clickmill.plans import handover
from clickmill.plans.dictionary_files import DictionaryFiles
from clickmill.plans.market_statistics import TOTALS_SCHEMA, MarketStatistics
from clickmill.sources.storage import materialize, new_folder
from clickmill.sources.tables import read_table, create_local_df


def _read_clicks(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "market_clicks")


def _create_statistics(spark: SparkSession) -> MarketStatistics:
    return MarketStatistics(spark, new_folder(spark, "statistics"))


def market_statistics_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full statistics stage and return a summary row of totals and output row counts."""
    totals = _create_statistics(spark).run(_read_clicks(spark, folder))
    return create_local_df(spark, [list(totals.values())], TOTALS_SCHEMA)


def daily_segment_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count daily requests and conversions for each value of the seven segment columns."""
    return trailing.compute_daily_counts(_read_clicks(spark, folder))


def trailing_segment_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute unweighted and recency-weighted requests, conversions and conversion rates.

    The trailing window covers the five days before each target day.
    """
    clicks = _read_clicks(spark, folder)
    return trailing.compute_trailing_stats(clicks, trailing.get_target_days(clicks))


def trailing_stats_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill trailing statistics for every day with clicks, store them by day and return the stored rows."""
    clicks = _read_clicks(spark, folder)
    return _create_statistics(spark).backfill(clicks, get_distinct_days(clicks))


def segment_maxima(spark: SparkSession, folder: str) -> DataFrame:
    """Return each trailing statistic's maximum across the target days' clicks, and its one-hot encoding width."""
    clicks = _read_clicks(spark, folder)
    target_days = trailing.get_target_days(clicks)
    return trailing.compute_segment_maxima(
        trailing.compute_trailing_stats(clicks, target_days),
        trailing.filter_days(clicks, target_days),
    )


def magnitude_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Bucketize the trailing counts by half orders of magnitude."""
    return trailing.bucketize_by_magnitude(
        materialize(trailing_segment_stats(spark, folder))
    )


def device_daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate click counts per media bundle and converted apps for each device and day."""
    return devices.compute_daily_activity(_read_clicks(spark, folder))


def device_trailing_log(spark: SparkSession, folder: str) -> DataFrame:
    """Return each device's recency, frequency and converted apps in the window before each target day."""
    clicks = _read_clicks(spark, folder)
    return devices.build_trailing_log(clicks, trailing.get_target_days(clicks))


def device_bundle_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a smoothed, time-decayed usage score per device and media bundle before each target day."""
    clicks = _read_clicks(spark, folder)
    return devices.bundle_scores(clicks, trailing.get_target_days(clicks))


def device_log_json(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip the nested device log through JSON and return it with app counts, bundle counts and score sums."""
    clicks = _read_clicks(spark, folder)
    target_days = trailing.get_target_days(clicks)
    device_log = devices.build_trailing_log(clicks, target_days)
    scores = devices.bundle_scores(clicks, target_days)
    score_sum = aggregate(
        map_values("bundle_scores"), lit(0.0), lambda acc, score: acc + score
    )
    summary_columns = {
        "app_cnt": size("converted_apps"),
        "bundle_cnt": size("bundle_scores"),
        "score_sum": score_sum,
    }
    stored_log = handover.write_device_log(
        device_log, scores, new_folder(spark, "statistics")
    )
    return stored_log.withColumns(summary_columns).drop(
        "converted_apps", "bundle_scores"
    )


def device_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Index devices in order of first appearance, keeping each device's first-seen attributes."""
    return dictionaries.build_device_dictionary(_read_clicks(spark, folder))


def connection_type_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Index connection types in order of first appearance."""
    return dictionaries.build_connection_type_dictionary(_read_clicks(spark, folder))


def app_advertiser_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Write click counts per app, network and advertiser to nested JSON and return them."""
    return handover.write_offers(
        dictionaries.count_offer_clicks(_read_clicks(spark, folder)),
        new_folder(spark, "statistics"),
    )


def read_json_dictionaries(spark: SparkSession, folder: str) -> DataFrame:
    """Write the stage's four dictionaries as single-line JSON files, then read back and return all their values."""
    clicks = _read_clicks(spark, folder)
    dictionary_files = DictionaryFiles(spark, new_folder(spark, "dictionaries"))
    target_days = trailing.get_target_days(clicks)
    indexed_devices = dictionaries.build_device_dictionary(clicks)
    device_log = devices.build_trailing_log(clicks, target_days)
    scores = devices.bundle_scores(clicks, target_days)
    dictionary_files.write(
        indexed_devices, dictionaries.count_offer_clicks(clicks), device_log, scores
    )
    return dictionary_files.values()
