"""App lookups and feature enrichment for clicks and scoring candidates on a market's two latest days."""

from pyspark.sql import DataFrame, SparkSession

from clickmill.days import latest_day
from clickmill.operators import apps, cleaning, devices, enrichment, trailing
from clickmill.plans import handover
from clickmill.plans.lookups import LookupStore
from clickmill.plans.market_statistics import MarketStatistics
from clickmill.session import run_concurrently
from clickmill.sources.storage import materialize, new_folder
from clickmill.sources.tables import read_table, create_local_df


def _read_target_clicks(spark: SparkSession, folder: str) -> DataFrame:
    clicks = read_table(spark, folder, "market_clicks")
    return trailing.filter_days(clicks, trailing.get_target_days(clicks))


def _read_app_tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "app_catalog"), read_table(
        spark, folder, "app_ranks"
    )


def _create_lookup_store(spark: SparkSession) -> LookupStore:
    return LookupStore(MarketStatistics(spark, new_folder(spark, "lookups")))


def build_stored_lookups(spark: SparkSession, folder: str) -> enrichment.Lookups:
    """Build and store all lookups for the market's two latest days."""
    return _create_lookup_store(spark).build(
        read_table(spark, folder, "market_clicks"), *_read_app_tables(spark, folder)
    )


def build_app_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Write the category index, rating, price and size per platform and app to JSON and return the lookup."""
    return handover.write_app_lookup(
        read_table(spark, folder, "app_catalog"), new_folder(spark, "lookups")
    )


def build_rank_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate ranks by country and app, keeping the last row, then write the lookup to JSON and return it."""
    return handover.write_rank_lookup(
        read_table(spark, folder, "app_ranks"), new_folder(spark, "lookups")
    )


def click_app_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rank, rating, price, category and size of each click's advertised app and media app.

    Missing values are filled with defaults.
    """
    clicks = _read_target_clicks(spark, folder)
    app_facts = _create_lookup_store(spark).write_app_facts(
        clicks, *_read_app_tables(spark, folder)
    )
    return enrichment.with_app_attributes(clicks, app_facts).drop(
        *(set(clicks.columns) - {"line_no"})
    )


def click_device_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return each click's device activity features and flags for prior conversions on the same app or category."""
    clicks = read_table(spark, folder, "market_clicks")
    catalog = read_table(spark, folder, "app_catalog")
    target_days = trailing.get_target_days(clicks)
    device_log, app_lookup = run_concurrently(
        spark,
        [
            lambda: materialize(devices.build_trailing_log(clicks, target_days)),
            lambda: materialize(apps.app_lookup(catalog).apps),
        ],
    )
    target_clicks = trailing.filter_days(clicks, target_days)
    profiles = materialize(enrichment.device_profiles(device_log, app_lookup))
    enriched = enrichment.with_device_features(
        enrichment.with_app_category(target_clicks, app_lookup),
        profiles,
        census=target_clicks,
    )
    return enriched.select(
        "line_no", "did_last", "did_cnt", "did_conv_app", "did_conv_bundle"
    )


def missing_apps(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the apps referenced by clicks but missing from the rank lookup or the app lookup."""
    catalog, ranks = _read_app_tables(spark, folder)
    return handover.write_missing_apps(
        _read_target_clicks(spark, folder),
        apps.get_latest_apps(catalog),
        apps.rank_lookup(ranks),
        new_folder(spark, "lookups"),
    )


def scaling_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Return the minimum, maximum and midpoint of app rating and app size across the target days' clicks."""
    latest_apps = apps.get_latest_apps(read_table(spark, folder, "app_catalog"))
    ranges = enrichment.app_ranges(_read_target_clicks(spark, folder), latest_apps)
    rows = [
        (f"app_{name}", *bounds, bounds.mid)
        for name, bounds in ranges._asdict().items()
    ]
    return create_local_df(
        spark,
        rows,
        "feature string, min_value double, max_value double, mid_value double",
    )


def enrich_market_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the label and all 59 features for each click, and write them to daily feature files."""
    clicks = read_table(spark, folder, "market_clicks")
    enriched = materialize(
        enrichment.enrich(clicks, build_stored_lookups(spark, folder))
    )
    handover.write_feature_files(
        enriched, new_folder(spark, "feature-files"), cleaning.COUNTRY
    )
    return enriched


def enrich_scoring_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each well-formed candidate line with the same features as clicks, setting the label to 0."""
    candidates = cleaning.parse_candidates(read_table(spark, folder, "candidate_lines"))
    return enrichment.enrich(
        candidates, build_stored_lookups(spark, folder), labelled=False
    )


def generate_scoring_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the offers to score for each known device on the latest day, and export them as candidate lines."""
    clicks = read_table(spark, folder, "market_clicks")
    return handover.export_candidates(
        clicks, cleaning.COUNTRY, latest_day(clicks), new_folder(spark, "candidates")
    )
