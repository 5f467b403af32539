"""Data profiling queries for the raw export, click log, market clicks and app catalog."""

from pyspark.sql import DataFrame, SparkSession

from clickmill.operators import cleaning, profiles
from clickmill.plans import reports
from clickmill.schemas import EXPORT_FIELDS
from clickmill.sources.storage import new_folder
from clickmill.sources.tables import read_table


def export_value_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return row and conversion counts for each export field's 100 most frequent values and its missing values."""
    lines = read_table(spark, folder, "export_lines")
    return reports.write_export_profile(lines, new_folder(spark, "export-report")).drop(
        "distinct_cnt"
    )


def export_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct values per export field, capped at 1,000, to distinguish categorical fields from identifiers."""
    parsed_df = cleaning.parse_export(read_table(spark, folder, "export_lines"))
    return profiles.compute_capped_distinct_counts(parsed_df, EXPORT_FIELDS, cap=1000)


def market_value_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the 1,000 most frequent values and the missing values of each field in one country's clicks."""
    return reports.write_market_profile(
        read_table(spark, folder, "market_clicks"), new_folder(spark, "market-report")
    )


def app_catalog_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count apps by platform, by category and by both."""
    return reports.write_catalog_report(
        read_table(spark, folder, "app_catalog"), new_folder(spark, "catalog-report")
    )


def approx_distinct_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the null count and approximate distinct count of each click log column."""
    return profiles.estimate_distinct_counts(read_table(spark, folder, "click_log"))


def approx_frequent_values(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate which devices, bundles, models and apps each account for at least 1% of the click log."""
    fields = ["device_id", "media_bundle", "model", "app_id"]
    return profiles.estimate_frequent_values(
        read_table(spark, folder, "click_log"), fields
    )
