"""Text, CSV and JSON exports of a market's tables, for consumers that do not read Parquet."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit

from clickmill.functions.text import format_day
from clickmill.operators import apps, candidates, cleaning, devices, enrichment
from clickmill.operators.dictionaries import OFFER_KEY
from clickmill.operators.training_files import FEATURE_SUFFIX
from clickmill.schemas import CANDIDATE_FIELDS, FEATURE_FIELDS
from clickmill.sources import sinks, storage
from clickmill.sources.dictionaries import write_json_dictionary

log = logging.getLogger(__name__)


def write_app_lookup(catalog: DataFrame, folder: str) -> DataFrame:
    """Write the app lookup (keyed by platform and app) and the category indices as JSON; return the lookup."""
    lookup = apps.app_lookup(catalog)
    write_json_dictionary(lookup.categories, f"{folder}/categories_json", ["category"])
    return write_json_dictionary(lookup.apps, f"{folder}/apps_json", ["plat", "app_id"])


def write_rank_lookup(ranks: DataFrame, folder: str) -> DataFrame:
    """Write the rank lookup as JSON, keyed by country and app, and return it."""
    return write_json_dictionary(
        apps.rank_lookup(ranks), f"{folder}/ranks_json", ["country", "app_id"]
    )


def write_missing_apps(
    clicks: DataFrame, known_apps: DataFrame, known_ranks: DataFrame, folder: str
) -> DataFrame:
    """Write the ids missing from the lookups as CSV, partitioned by ``kind``, and return them."""
    missing = storage.materialize(
        enrichment.find_missing_apps(clicks, known_apps, known_ranks)
    )
    sinks.write_csv(missing, f"{folder}/missing_apps", ["kind"])
    return missing


def write_feature_files(enriched: DataFrame, folder: str, country: str) -> None:
    """Write daily feature CSVs with a header, named by country and day. Other existing files are preserved."""
    file_name = concat(lit(f"{country}_"), format_day(col("ymd")), lit(FEATURE_SUFFIX))
    features = enriched.select(file_name.alias("file"), *FEATURE_FIELDS)
    sinks.write_csv(
        features, f"{folder}/features", ["file"], header=True, keep_others=True
    )


def write_candidates(df: DataFrame, folder: str) -> None:
    """Write scoring candidates in the CSV format that the scoring jobs read."""
    sinks.write_text(
        cleaning.to_csv_lines(df, CANDIDATE_FIELDS), f"{folder}/candidates.csv"
    )


def export_candidates(
    clicks: DataFrame, country: str, test_day: date, folder: str
) -> DataFrame:
    """Write and return a day's scoring candidates, and report counts of the clicks that produced none."""
    candidates_df = storage.materialize(
        candidates.build_scoring_candidates(clicks, country, test_day)
    )
    write_candidates(candidates_df, folder)
    metrics = {
        **candidates.count_unused_clicks(clicks, country, test_day),
        "candidates": candidates_df.count(),
    }
    log.info("candidates: %s", metrics)
    storage.write_document(clicks.sparkSession, f"{folder}/_report.json", metrics)
    return candidates_df


def write_offers(counts: DataFrame, folder: str) -> DataFrame:
    """Write offer counts as JSON, one line per app, nested by network and advertiser, and read them back."""
    return write_json_dictionary(
        counts, f"{folder}/offers_json", OFFER_KEY, line_keys=1
    )


def write_device_log(
    device_log: DataFrame, bundle_scores: DataFrame, folder: str
) -> DataFrame:
    """Write the device log with its bundle scores as JSON, by day and device, and read it back."""
    path = f"{folder}/device_log_json"
    sinks.write_text(devices.format_log_lines(device_log, bundle_scores), path, ["ymd"])
    return devices.parse_log(
        device_log.sparkSession.read.schema(devices.LOG_LINE_SCHEMA).json(
            path, mode="FAILFAST"
        )
    )
