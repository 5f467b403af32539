"""Enrich clicks with app attributes, device features and segment statistics.

Every lookup is unique on its join key and unmatched rows get defaults, so enrichment preserves the row count.
Labelled clicks and unlabelled candidates share the same code path.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    array_min,
    col,
    collect_set,
    explode,
    isnull,
    lit,
    when,
)

from clickmill.functions.encoders import FeatureRange
from clickmill.functions.labels import click_label
from clickmill.operators import devices
from clickmill.operators.joins import join_dimension, lookup_join, join_lookups
from clickmill.operators.trailing import filter_days
from clickmill.schemas import FEATURE_FIELDS, STATISTICS

# Feature prefix to id column for a click's two apps: the advertised app and the publisher app that showed the ad.
APP_ROLES = {"app": "app_id", "mb": "media_bundle"}

# Default rank for an app that is not in its country's chart.
MISSING_RANK = 500


class AppRanges(NamedTuple):
    """Min/max ranges of app rating and size. Their midpoints are imputed for unknown apps."""

    rate: FeatureRange = FeatureRange()
    size: FeatureRange = FeatureRange()

    @classmethod
    def measure(
        cls, df: DataFrame, rate_cols: Sequence[str], size_cols: Sequence[str]
    ) -> "AppRanges":
        """Compute the min and max across ``rate_cols`` and across ``size_cols``. All are 0 for empty input."""
        bounds = df.agg(
            *(
                bound
                for cols in (rate_cols, size_cols)
                for bound in (
                    F.min(array_min(array(*cols))),
                    F.max(array_max(array(*cols))),
                )
            )
        ).first()
        min_rate, max_rate, min_size, max_size = (value or 0.0 for value in bounds)
        return cls(FeatureRange(min_rate, max_rate), FeatureRange(min_size, max_size))

    def to_document(self) -> dict:
        return {name: bounds._asdict() for name, bounds in self._asdict().items()}

    @classmethod
    def from_document(cls, document: Mapping) -> "AppRanges":
        return cls(
            **{name: FeatureRange(**bounds) for name, bounds in document.items()}
        )


@dataclass(frozen=True)
class AppLookups:
    """App and rank lookup tables, with the defaults for unmatched apps.

    If ``ranges`` is None, an unknown app's rating and size stay null until ``impute_midpoints`` fills them in.
    """

    apps: DataFrame
    ranks: DataFrame
    category_cnt: int
    ranges: AppRanges | None


@dataclass(frozen=True)
class Lookups:
    """The lookup tables needed to enrich rows for ``days``."""

    days: Sequence[date]
    app_facts: AppLookups
    device_profiles: DataFrame
    segment_stats: Mapping[str, DataFrame]


def _get_referenced_apps(clicks: DataFrame, *extra_cols: str) -> DataFrame:
    df = clicks.withColumnRenamed("app_platform", "plat")
    return df.select(
        *extra_cols, explode(array(*APP_ROLES.values())).alias("app_id")
    ).distinct()


def app_ranges(clicks: DataFrame, apps: DataFrame) -> AppRanges:
    """Compute the rating and size ranges of the apps that ``clicks`` references in either role."""
    referenced_apps = apps.join(
        _get_referenced_apps(clicks, "plat"), ["plat", "app_id"]
    )
    return AppRanges.measure(referenced_apps, ["rate"], ["size_mb"])


def find_missing_apps(
    clicks: DataFrame, apps: DataFrame, ranks: DataFrame
) -> DataFrame:
    """Return each ``app_id`` that a lookup misses for at least one click, with ``kind`` 'rank' or 'attributes'."""
    referenced_apps = _get_referenced_apps(clicks, "country", "plat")
    joined = referenced_apps.join(ranks, ["country", "app_id"], "left").join(
        apps, ["plat", "app_id"], "left"
    )
    missing_kinds = array(
        when(isnull("app_rank"), "rank"), when(isnull("rate"), "attributes")
    )
    return (
        joined.select(explode(missing_kinds).alias("kind"), "app_id")
        .dropna(subset="kind")
        .distinct()
    )


def with_app_attributes(df: DataFrame, lookups: AppLookups) -> DataFrame:
    """Add the rank, rating, price, category index and size of both the advertised and the publisher app."""
    for role, id_col in APP_ROLES.items():
        ranks = lookups.ranks.select("country", "app_id", "app_rank").toDF(
            "country", id_col, f"{role}_rank"
        )
        apps = lookups.apps.select(
            "plat", "app_id", "rate", "price", "category_idx", "size_mb"
        ).toDF(
            "app_platform",
            id_col,
            f"{role}_rate",
            f"{role}_price",
            f"{role}_bundle",
            f"{role}_size",
        )
        df = join_dimension(df, ranks, ["country", id_col])
        df = join_dimension(df, apps, ["app_platform", id_col])
        df = df.fillna(
            {
                f"{role}_rank": MISSING_RANK,
                f"{role}_price": 0.0,
                f"{role}_bundle": lookups.category_cnt,
            }
        )
    return df if lookups.ranges is None else impute_midpoints(df, lookups.ranges)


def impute_midpoints(df: DataFrame, ranges: AppRanges) -> DataFrame:
    """Fill null app ratings and sizes with the midpoints of their ranges."""
    return df.fillna(
        {
            f"{role}_{name}": bounds.mid
            for role in APP_ROLES
            for name, bounds in ranges._asdict().items()
        }
    )


def device_profiles(log: DataFrame, apps: DataFrame) -> DataFrame:
    """Add ``converted_categories`` to the device log: the platform and category of each converted app.

    Precomputing these lets clicks be joined by device once, rather than once per flag.
    """
    conversions = log.select(*devices.KEY, explode("converted_apps").alias("app_id"))
    matched = join_dimension(
        conversions, apps.select("app_id", "plat", "category_idx"), ["app_id"], "inner"
    )
    categories = matched.groupBy(*devices.KEY).agg(
        collect_set(array("plat", "category_idx")).alias("converted_categories")
    )
    return log.join(categories, list(devices.KEY), "left")


def with_app_category(df: DataFrame, apps: DataFrame) -> DataFrame:
    """Add ``app_bundle`` (the category index), the only app attribute that ``with_device_features`` needs."""
    categories = apps.select("plat", "app_id", "category_idx").toDF(
        "app_platform", "app_id", "app_bundle"
    )
    return join_dimension(df, categories, ["app_platform", "app_id"])


def with_device_features(
    df: DataFrame, profiles: DataFrame, census: DataFrame | None = None
) -> DataFrame:
    """Add the device's recent activity and flags for prior conversions on the same app or the same category."""
    return _with_device_flags(lookup_join(df, profiles, devices.KEY, census=census))


def _with_device_flags(df: DataFrame) -> DataFrame:
    same_app = array_contains("converted_apps", col("app_id"))
    same_category = array_contains(
        "converted_categories", array("app_platform", "app_bundle")
    )
    return (
        df.withColumns(
            {
                "did_conv_app": same_app.cast("int"),
                "did_conv_bundle": same_category.cast("int"),
            }
        )
        .fillna(
            {
                "did_last": devices.NEVER_SEEN_DAYS,
                "did_cnt": 0,
                "did_conv_app": 0,
                "did_conv_bundle": 0,
            }
        )
        .drop("converted_apps", "converted_categories")
    )


def enrich(clicks: DataFrame, lookups: Lookups, labelled: bool = True) -> DataFrame:
    """Return ``line_no``, ``ymd`` and the 60 feature fields for the clicks on ``lookups.days``.

    If ``labelled`` is false, the input has no conversion flags and the label is set to 0. Statistics default to 0
    for segment values with no history. Each segment has its own lookup, so that small ones can be broadcast even
    when another is large.
    """
    join_specs = [(lookups.device_profiles, devices.KEY)]
    stat_cols = []
    for segment, stats in lookups.segment_stats.items():
        cols = [f"{segment}_{statistic}" for statistic in STATISTICS]
        join_specs.append(
            (
                stats.select("seg_value", "ymd", *STATISTICS).toDF(
                    segment, "ymd", *cols
                ),
                [segment, "ymd"],
            )
        )
        stat_cols += cols
    df = join_lookups(filter_days(clicks, lookups.days), join_specs).fillna(
        0, stat_cols
    )
    df = _with_device_flags(with_app_attributes(df, lookups.app_facts))
    derived_cols = {
        "convert": click_label() if labelled else lit(0),
        "app_plat": col("app_platform"),
    }
    return df.withColumns(derived_cols).select("line_no", "ymd", *FEATURE_FIELDS)
