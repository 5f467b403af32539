"""Training data for the wide model: sampled clicks enriched with device usage and app metadata."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from clickmill.functions import draws
from clickmill.functions.labels import is_conversion, net_conversions
from clickmill.operators.attribution import CALLBACK_COLUMNS
from clickmill.operators.joins import join_dimension, lookup_join, sieve
from clickmill.operators.log_sampling import sample_log
from clickmill.operators.ordering import get_last_per_key
from clickmill.operators.sampling import ORDER_SEED
from clickmill.sources.storage import materialize

# Sampling rate and seed for unconverted clicks.
NEGATIVE_SAMPLE_RATE = 1 / 10000
SAMPLE_SEED = 1000

# Usage count assigned to the click's own bundle when its device has no state.
DEFAULT_USAGE = 1.0

# A daily average of at least this many events in one bundle indicates a bot and is excluded from the features.
USAGE_LIMIT = 100

# Click columns read during sampling.
SAMPLED_COLUMNS = tuple(
    "click_id click_source device_id model app_id country media_bundle ts ymd h".split()
)


def sample_clicks(
    attributed: DataFrame,
    negative_chance: float = NEGATIVE_SAMPLE_RATE,
    seed: int = SAMPLE_SEED,
) -> DataFrame:
    """Return a materialized sample of clicks with a device ID: all conversions, the rest at ``negative_chance``."""
    clicks_df = attributed.filter(col("device_id").isNotNull()).select(
        *SAMPLED_COLUMNS, *CALLBACK_COLUMNS
    )
    sampled_df = sample_log(clicks_df, is_conversion(), negative_chance, seed)
    conversion = net_conversions().alias("conversion")
    return sampled_df.select(
        "click_id",
        "device_id",
        "model",
        "app_id",
        "country",
        conversion,
        "media_bundle",
        "ymd",
    )


def with_device_usage(
    sampled_df: DataFrame, state: DataFrame, seed: int = ORDER_SEED
) -> DataFrame:
    """Join sampled clicks to their state rows by device and day, and add a random sort key ``r``.

    Falls back to the bundle that showed the ad when the state has no bundle.
    """
    usage_df = state.select(
        "device_id", "ymd", col("media_bundle").alias("used_bundle"), "cnt"
    )
    joined_df = lookup_join(sampled_df, usage_df, ["device_id", "ymd"]).withColumns(
        {
            "media_bundle": coalesce("used_bundle", "media_bundle"),
            "cnt": coalesce("cnt", lit(DEFAULT_USAGE)),
        }
    )
    output_cols = [
        "click_id",
        "device_id",
        "model",
        "app_id",
        "country",
        "conversion",
        "media_bundle",
        "cnt",
    ]
    return joined_df.select(
        *output_cols, draws.uniform(seed, *output_cols, "ymd").alias("r"), "ymd"
    )


def filter_to_sampled_devices(
    rows: DataFrame, sampled_df: DataFrame, *extra_keys: str
) -> DataFrame:
    """Semi-join ``rows`` to the materialized sampled clicks on ``device_id`` and ``extra_keys``."""
    join_keys = ["device_id", *extra_keys]
    rows, _ = sieve(rows, sampled_df.select(join_keys), join_keys)
    # The extra shuffle lets AQE split a skewed placeholder device ID without a separate pass to count keys.
    return rows.join(
        sampled_df.select(join_keys).distinct().hint("rebalance"),
        join_keys,
        "left_semi",
    )


def attach_usage(sampled_df: DataFrame, state: DataFrame) -> DataFrame:
    """Add device usage to materialized clicks. The state is filtered to their devices and days and evaluated once."""
    return with_device_usage(
        sampled_df, materialize(filter_to_sampled_devices(state, sampled_df, "ymd"))
    )


def build_sample(
    attributed: DataFrame,
    state: DataFrame,
    negative_chance: float = NEGATIVE_SAMPLE_RATE,
) -> DataFrame:
    """Sample clicks and enrich them with device usage."""
    return attach_usage(sample_clicks(attributed, negative_chance), state)


def with_category(
    rows: DataFrame, catalog: DataFrame, app_col: str, output_col: str
) -> DataFrame:
    """Add the category ID of the app in ``app_col``, using the last catalog row for each app ID."""
    latest_df = get_last_per_key(
        catalog.select("app_id", "row_no", "category_id"), ["app_id"], ["row_no"]
    )
    lookup_df = latest_df.select(
        col("app_id").alias(app_col), col("category_id").alias(output_col)
    )
    return join_dimension(rows, lookup_df, [app_col])


def with_app_details(
    rows: DataFrame, catalog: DataFrame, ranks_df: DataFrame
) -> DataFrame:
    """Add the advertised app's ``app_category`` and its ``app_rank`` in the click's country."""
    latest_ranks_df = get_last_per_key(
        ranks_df, ["app_id", "country"], ["row_no"]
    ).select("app_id", "country", "app_rank")
    return join_dimension(
        with_category(rows, catalog, "app_id", "app_category"),
        latest_ranks_df,
        ["app_id", "country"],
    )


def is_training_eligible(
    first_day: date, excluded_apps: Collection[str] = ()
) -> Column:
    """Return a predicate for clicks on or after ``first_day`` whose app ID is neither null nor excluded."""
    return (
        (col("ymd") >= first_day)
        & col("app_id").isNotNull()
        & ~col("app_id").isin(list(excluded_apps))
    )


def build_training_rows(
    sample: DataFrame,
    catalog: DataFrame,
    ranks_df: DataFrame,
    first_day: date,
    excluded_apps: Collection[str] = (),
) -> DataFrame:
    """Filter the sample to eligible rows and add categories and rank. The lookups neither add nor drop rows."""
    eligible_df = sample.filter(
        is_training_eligible(first_day, excluded_apps) & (col("cnt") < USAGE_LIMIT)
    )
    enriched_df = with_app_details(
        with_category(eligible_df, catalog, "media_bundle", "bundle_category"),
        catalog,
        ranks_df,
    )
    return enriched_df.select(
        "click_id media_bundle bundle_category model app_id app_category app_rank conversion cnt".split()
    )
