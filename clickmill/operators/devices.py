"""Recent activity per device: when it was active, which bundles showed it ads and which apps it converted on.

Placeholder ids, such as the all-zero id, are treated as regular devices and account for a large share of clicks.
To limit skew, clicks are always pre-aggregated before being collected per device, so that each device's group
holds one item per app or bundle rather than one per click.
"""

import operator
from collections.abc import Collection
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_min,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count_if,
    from_json,
    greatest,
    lit,
    map_from_entries,
    size,
    sort_array,
    stack,
    struct,
    to_json,
    when,
)

from clickmill.functions.labels import click_label
from clickmill.functions.text import to_json_string
from clickmill.operators.dictionaries import DEVICE_ATTRIBUTES
from clickmill.operators.trailing import DEFAULT_LOOKBACK, SUM_DECIMALS, LookbackConfig

KEY = ("ymd", "device_id")

# Default number of days since last activity for a device with no history.
NEVER_SEEN_DAYS = 7

# Schema of a JSON log line. The four items in ``log`` have different types, so each is first read as a JSON string.
LOG_LINE_SCHEMA = "device_id string, log array<string>, ymd date"


def compute_daily_activity(clicks: DataFrame) -> DataFrame:
    """Return the sorted ``bundles``, their ``bundle_clicks`` and the ``converted_apps`` per day and device."""
    null_string = lit(None).cast("string")
    converted_app = when(click_label() == 1, col("app_id"))
    stacked = clicks.select(
        *KEY,
        stack(lit(2), "media_bundle", null_string, null_string, converted_app).alias(
            "bundle", "app"
        ),
    )
    counts = (
        stacked.dropna(how="all", subset=["bundle", "app"])
        .groupBy(*KEY, "bundle", "app")
        .count()
    )
    bundle_visit = when(col("bundle").isNotNull(), struct("bundle", "count"))
    per_device = counts.groupBy(*KEY).agg(
        sort_array(collect_list(bundle_visit)).alias("visits"),
        sort_array(collect_list("app")).alias("converted_apps"),
    )
    return per_device.select(
        *KEY,
        col("visits.bundle").alias("bundles"),
        col("visits.count").alias("bundle_clicks"),
        "converted_apps",
    )


def build_trailing_log(
    clicks: DataFrame,
    target_days: Collection[date],
    lookback: LookbackConfig = DEFAULT_LOOKBACK,
) -> DataFrame:
    """Return one row per target day and device active on that day or within its lookback window.

    ``did_last`` is the number of days since the most recent prior activity, ``did_cnt`` is the number of prior
    active days, and ``converted_apps`` is the sorted list of apps converted on those days.
    """
    activity = clicks.select(*KEY, when(click_label() == 1, col("app_id")).alias("app"))
    windowed = lookback.toward(
        lookback.before(activity, target_days, min_age=0).distinct(),
        target_days,
        min_age=0,
    )
    is_prior_day = col("age") > 0
    ages = collect_set(when(is_prior_day, col("age")))
    return windowed.groupBy(*KEY).agg(
        coalesce(array_min(ages), lit(NEVER_SEEN_DAYS)).alias("did_last"),
        size(ages).alias("did_cnt"),
        sort_array(collect_set(when(is_prior_day, col("app")))).alias("converted_apps"),
    )


def bundle_scores(
    clicks: DataFrame,
    target_days: Collection[date],
    lookback: LookbackConfig = DEFAULT_LOOKBACK,
) -> DataFrame:
    """Compute an exponentially decayed click ``score`` per target day, device and bundle in the lookback window.

    A device-bundle pair's first day has weight 1 and later days have weight alpha. Each day decays by a factor of
    1 - alpha per day up to the device's latest activity in any bundle. The sum then decays by a factor of alpha
    per inactive day after that.
    """
    alpha = lookback.alpha
    ages = range(1, lookback.days + 1)
    device_bundles = (
        lookback.toward(clicks.select(*KEY, "media_bundle"), target_days)
        .groupBy(*KEY, "media_bundle")
        .agg(
            F.min("age").alias("newest"),
            F.max("age").alias("oldest"),
            *(count_if(col("age") == age).alias(f"clicks_{age}") for age in ages),
        )
        .withColumn("latest", F.min("newest").over(Window.partitionBy(*KEY)))
    )
    last_active_age = col("latest")
    weighted_clicks = (
        col(f"clicks_{age}")
        * when(col("oldest") == age, 1.0).otherwise(alpha)
        * F.pow(1 - alpha, greatest(age - last_active_age, lit(0)))
        for age in ages
    )
    score = reduce(operator.add, weighted_clicks) * F.pow(alpha, last_active_age - 1)
    return device_bundles.select(
        *KEY, "media_bundle", F.round(score, SUM_DECIMALS).alias("score")
    )


def format_log_items(log: DataFrame, scores: DataFrame) -> DataFrame:
    """Serialize the log to a JSON array ``items`` per day and device: [last, days, apps, scores]."""
    entries = sort_array(collect_list(struct("media_bundle", "score")))
    score_maps = scores.groupBy(*KEY).agg(
        to_json(map_from_entries(entries)).alias("scores")
    )
    items = concat_ws(
        ",",
        "did_last",
        "did_cnt",
        to_json("converted_apps"),
        coalesce("scores", lit("{}")),
    )
    return log.join(score_maps, list(KEY), "left").select(
        *KEY, concat(lit("["), items, lit("]")).alias("items")
    )


def format_log_lines(log: DataFrame, scores: DataFrame) -> DataFrame:
    """Return one JSON ``line`` per day and device: {"device_id": ..., "log": [last, days, apps, scores]}."""
    line = concat(
        lit('{"device_id":'),
        to_json_string(col("device_id")),
        lit(',"log":'),
        "items",
        lit("}"),
    )
    return format_log_items(log, scores).select("ymd", line.alias("line"))


def parse_log(records: DataFrame) -> DataFrame:
    """Parse JSON log records read with ``LOG_LINE_SCHEMA`` into typed columns."""
    items = col("log")
    return records.select(
        *KEY,
        concat(lit("["), array_join(items, ","), lit("]")).alias("log_json"),
        items[0].cast("int").alias("did_last"),
        items[1].cast("int").alias("did_cnt"),
        from_json(items[2], "array<string>").alias("converted_apps"),
        from_json(items[3], "map<string, double>").alias("bundle_scores"),
    )


def summarize_devices(clicks: DataFrame) -> DataFrame:
    """Return each device's first-seen attributes, first and latest active day, and click and conversion counts."""
    return merge_summaries(
        clicks.select(
            "device_id",
            col("line_no").alias("first_line_no"),
            *DEVICE_ATTRIBUTES,
            col("ymd").alias("first_day"),
            col("ymd").alias("latest_day"),
            lit(1).alias("click_cnt"),
            click_label().alias("convert_cnt"),
        )
    )


def merge_summaries(summaries: DataFrame) -> DataFrame:
    """Merge device summaries computed from disjoint sets of clicks. The result is independent of their order."""
    merged = summaries.groupBy("device_id").agg(
        F.min(struct("first_line_no", *DEVICE_ATTRIBUTES)).alias("first"),
        F.min("first_day").alias("first_day"),
        F.max("latest_day").alias("latest_day"),
        F.sum("click_cnt").alias("click_cnt"),
        F.sum("convert_cnt").alias("convert_cnt"),
    )
    return merged.select(
        "device_id", "first.*", "first_day", "latest_day", "click_cnt", "convert_cnt"
    )
