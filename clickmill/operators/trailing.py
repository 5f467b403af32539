"""Trailing-window request counts, conversion counts and conversion rates per segment value.

Clicks are pre-aggregated to daily counts, and only those aggregates are exploded to the target days they
contribute to. This keeps hot keys and long lookback windows from multiplying the raw click rows.
"""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    date_add,
    element_at,
    explode,
    lit,
    sequence,
    when,
)

from clickmill.days import ONE_DAY, DayRange, get_latest_days
from clickmill.functions.encoders import magnitude_bucket, one_hot
from clickmill.functions.labels import click_label
from clickmill.schemas import SEGMENTS, STATISTICS
from clickmill.sources.tables import create_local_df

KEY = ("seg", "seg_value", "ymd")

# The model is trained on the second-to-last day and tested on the last.
TARGET_DAY_COUNT = 2

SUM_DECIMALS = 5
RATE_DECIMALS = 6

# Use decimals so that weighted sums and their rounding do not depend on summation order.
_WEIGHT_TYPE = "decimal(10, 8)"
_WEIGHTED_SUM_TYPE = f"decimal(20, {SUM_DECIMALS})"


@dataclass(frozen=True)
class LookbackConfig:
    """Lookback window length in days, and the smoothing factor that weights recent days more heavily."""

    days: int = 5
    alpha: float = 0.4

    def weight(self, age: Column) -> Column:
        """Return alpha + (1 - alpha)^(age - 1): by default, 1.4 for yesterday and 0.5296 for five days ago."""
        weights = [
            self.alpha + (1 - self.alpha) ** offset for offset in range(self.days)
        ]
        return element_at(lit(weights).cast(f"array<{_WEIGHT_TYPE}>"), age)

    def before(
        self, df: DataFrame, target_days: Collection[date], min_age: int = 1
    ) -> DataFrame:
        """Filter to the date range spanning all target days' lookback windows, pruning other days at the scan."""
        if not target_days:
            return df.filter(lit(False))
        return df.filter(
            DayRange(
                min(target_days) - self.days * ONE_DAY,
                max(target_days) - min_age * ONE_DAY,
            ).covers()
        )

    def toward(
        self, df: DataFrame, target_days: Collection[date] | None, min_age: int = 1
    ) -> DataFrame:
        """Explode each row to the target days it contributes to, shifting ``ymd`` forward by ``age`` days.

        If ``target_days`` is None, every calendar day is a target.
        """
        if target_days is not None:
            df = self.before(df, target_days, min_age)
        exploded_df = df.withColumn(
            "age", explode(sequence(lit(min_age), lit(self.days)))
        )
        exploded_df = exploded_df.withColumn("ymd", date_add("ymd", col("age")))
        return (
            exploded_df
            if target_days is None
            else exploded_df.filter(col("ymd").isin(list(target_days)))
        )


DEFAULT_LOOKBACK = LookbackConfig()


def get_target_days(clicks_df: DataFrame) -> list[date]:
    """Return the training day and the test day, which are the two latest days with clicks."""
    return get_latest_days(clicks_df, TARGET_DAY_COUNT)


def filter_days(clicks_df: DataFrame, days: Collection[date]) -> DataFrame:
    """Return the rows whose ``ymd`` is in ``days``."""
    return clicks_df.filter(col("ymd").isin(list(days)))


def compute_daily_counts(clicks_df: DataFrame) -> DataFrame:
    """Compute ``req`` and ``conv`` per segment, value and day, for all segments in one pass."""
    return (
        clicks_df.withColumn("label", click_label())
        .unpivot(["ymd", "label"], list(SEGMENTS), "seg", "seg_value")
        .groupBy(*KEY)
        .agg(count("*").alias("req"), F.sum("label").alias("conv"))
    )


def add_up(parts: DataFrame, *also: Column) -> DataFrame:
    """Sum the unweighted and weighted counts per key and derive both conversion rates.

    The counts are additive, so this can also merge statistics for new clicks into stored ones. ``also`` holds
    additional aggregate expressions.
    """
    req, conv = F.sum("req"), F.sum("conv")
    weighted_req, weighted_conv = (
        F.sum(name).cast(_WEIGHTED_SUM_TYPE) for name in ("req_f", "conv_f")
    )
    return parts.groupBy(*KEY).agg(
        req.alias("req"),
        conv.alias("conv"),
        F.round(conv / req, RATE_DECIMALS).alias("conv_r"),
        weighted_req.cast("double").alias("req_f"),
        weighted_conv.cast("double").alias("conv_f"),
        F.round(weighted_conv / weighted_req, RATE_DECIMALS)
        .cast("double")
        .alias("conv_r_f"),
        *also,
    )


def compute_trailing_stats(
    clicks_df: DataFrame,
    target_days: Collection[date] | None,
    lookback: LookbackConfig = DEFAULT_LOOKBACK,
) -> DataFrame:
    """Compute the six statistics per segment value and target day, plus ``gap_days`` since the value was last seen.

    The target day's own clicks are excluded to prevent label leakage.
    """
    daily_df = compute_daily_counts(
        clicks_df if target_days is None else lookback.before(clicks_df, target_days)
    )
    weight = lookback.weight(col("age"))
    weighted_df = lookback.toward(daily_df, target_days).withColumns(
        {"req_f": col("req") * weight, "conv_f": col("conv") * weight}
    )
    return add_up(weighted_df, F.min("age").alias("gap_days"))


def compute_segment_maxima(stats_df: DataFrame, clicks_df: DataFrame) -> DataFrame:
    """Return each statistic's per-segment maximum over the clicks' keys, and the width of its magnitude encoding."""
    matched_df = stats_df.join(
        compute_daily_counts(clicks_df).select(*KEY), list(KEY), "left_semi"
    )
    values_df = matched_df.select(
        "seg", *(col(name).cast("double") for name in STATISTICS)
    )
    zero_rows = [
        (segment, statistic, 0.0) for segment in SEGMENTS for statistic in STATISTICS
    ]
    max_value = F.max("value")
    return (
        values_df.unpivot("seg", list(STATISTICS), "stat", "value")
        .unionByName(
            create_local_df(
                stats_df.sparkSession,
                zero_rows,
                "seg string, stat string, value double",
            )
        )
        .groupBy("seg", "stat")
        .agg(
            max_value.alias("max_value"),
            when(max_value > 1, magnitude_bucket(max_value) + 1).alias("width"),
        )
    )


def bucketize_by_magnitude(stats_df: DataFrame) -> DataFrame:
    """Bucket the counts in stored statistics by half order of magnitude, and one-hot encode the request bucket."""
    count_cols = ("req", "conv", "req_f", "conv_f")
    buckets_df = stats_df.select(
        *KEY,
        *(magnitude_bucket(col(name)).alias(f"{name}_bucket") for name in count_cols),
    )
    width_rows = (
        buckets_df.groupBy("seg").agg(F.max("req_bucket") + 1).take(len(SEGMENTS))
    )
    widths_df = create_local_df(
        stats_df.sparkSession, width_rows, "seg string, width int"
    )
    encoded = one_hot(col("req_bucket"), col("width"))
    return (
        buckets_df.join(broadcast(widths_df), "seg")
        .withColumn("req_one_hot", encoded)
        .drop("width")
    )
