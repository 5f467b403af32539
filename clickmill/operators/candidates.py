"""Generate a day's unlabeled scoring candidates: the offers that each known device could be shown."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    explode_outer,
    lit,
    min_by,
    struct,
)

from clickmill.functions.labels import click_label
from clickmill.operators.dictionaries import DEVICE_ATTRIBUTES, OFFER_KEY
from clickmill.operators.joins import lookup_join
from clickmill.schemas import CANDIDATE_FIELDS

# Placeholder ids are shared by many devices, so they cannot be targeted with ads.
PLACEHOLDER_DEVICES = ("", "null", "00000000-0000-0000-0000-000000000000")


def _filter_click_history(clicks: DataFrame, country: str, test_day: date) -> DataFrame:
    return clicks.filter((col("country") == country.lower()) & (col("ymd") < test_day))


def count_unused_clicks(
    clicks: DataFrame, country: str, test_day: date
) -> dict[str, int]:
    """Count the clicks ``build_scoring_candidates`` reads, and those it skips for a placeholder device or no app."""
    is_placeholder = col("device_id").isin(*PLACEHOLDER_DEVICES)
    counts = _filter_click_history(clicks, country, test_day).agg(
        count("*").alias("clicks_read"),
        count_if(is_placeholder).alias("placeholder_device"),
        count_if(~is_placeholder & (col("app_id") == "")).alias("no_app"),
    )
    return counts.first().asDict()


def build_scoring_candidates(
    clicks: DataFrame, country: str, test_day: date
) -> DataFrame:
    """Build rows with the 13 candidate fields from the country's clicks before ``test_day``.

    A device is a candidate for each offer it clicked, unless it has already converted on that offer's app. It
    gets one row per connection type it has used. Device attributes come from its first click; bundle and hour
    come from its latest click on the offer. The output therefore scales with the number of clicks rather than
    with the cross product of devices and offers.
    """
    history = _filter_click_history(clicks, country, test_day).filter(
        ~col("device_id").isin(*PLACEHOLDER_DEVICES)
    )
    devices = history.groupBy("country", "device_id").agg(
        min_by(struct(*DEVICE_ATTRIBUTES), "line_no").alias("first"),
        collect_set("con_type").alias("con_types"),
    )
    last_click = F.max(struct("ymd", "line_no", "media_bundle", "h")).alias("last")
    clicked_offers = (
        history.filter(col("app_id") != "")
        .groupBy("device_id", *OFFER_KEY)
        .agg(last_click)
    )
    converted_apps = (
        history.filter(click_label() == 1).select("device_id", "app_id").distinct()
    )

    eligible_offers = clicked_offers.join(
        converted_apps, ["device_id", "app_id"], "left_anti"
    )
    candidates = lookup_join(
        eligible_offers, devices, ["device_id"], census=history
    ).select(
        "country",
        "device_id",
        *OFFER_KEY,
        "first.*",
        "last.media_bundle",
        "last.h",
        explode_outer("con_types").alias("con_type"),
        lit(test_day).alias("ymd"),
    )
    return candidates.select(*CANDIDATE_FIELDS)
