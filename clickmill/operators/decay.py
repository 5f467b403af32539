"""Exponential moving average (EMA) of daily counts per device and media bundle.

Each nightly run updates the EMA with the day's count and evicts idle pairs that have decayed to a threshold.
Eviction makes the recurrence non-linear, so missed days cannot be backfilled in closed form. Instead of one join
per day, a single shuffle pivots each pair's daily counts into an array, and the recurrence is folded over it.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    coalesce,
    concat,
    date_add,
    datediff,
    element_at,
    expr,
    lit,
    posexplode,
    when,
)

from clickmill.days import EPOCH, ONE_DAY, DayRange, get_day_range
from clickmill.sources.storage import materialize

DEVICE_BUNDLE_KEY = ("device_id", "media_bundle")

# Maximum number of days processed per shuffle. This bounds the row width regardless of the backfill length.
DAYS_PER_PASS = 45


@dataclass(frozen=True)
class SmoothingConfig:
    """An exponential moving average over ``span_days``. An idle pair is evicted once its EMA is at most ``floor``."""

    span_days: int = 15
    floor: float = 0.01

    def step(self, previous: Column, daily_cnt: Column) -> Column:
        """Return the EMA after one more day, or null if the pair is evicted. Pass 0.0 for missing values."""
        return when(self.keeps(previous, daily_cnt), self.blend(previous, daily_cnt))

    def keeps(
        self, previous: Column | float, daily_cnt: Column | float
    ) -> Column | bool:
        return (daily_cnt > 0.0) | (previous > self.floor)

    def blend(
        self, previous: Column | float, daily_cnt: Column | float
    ) -> Column | float:
        return (2.0 * daily_cnt + (self.span_days - 1.0) * previous) / (
            self.span_days + 1.0
        )


DEFAULT_SMOOTHING = SmoothingConfig()


def get_starting_day(state: DataFrame, counts: DataFrame) -> date:
    """Return the latest day in ``state`` or, if it is empty, the day before the earliest counts."""
    if state_days := get_day_range(state):
        return state_days.last
    count_days = get_day_range(counts)
    return count_days.first - ONE_DAY if count_days else EPOCH


def advance(
    state: DataFrame,
    counts: DataFrame,
    start: date,
    days: DayRange,
    smoothing: SmoothingConfig = DEFAULT_SMOOTHING,
) -> DataFrame:
    """Compute the state for each day in ``days``, starting from the ``state`` snapshot for ``start``.

    The values are bit-identical to those of nightly runs. No rows are returned for days before ``start``.
    """
    current = state.filter(F.col("ymd") == start).select(
        *DEVICE_BUNDLE_KEY, "cnt", "ymd"
    )
    result = current.filter(lit(days.first <= start <= days.last))
    while start < days.last:
        span = DayRange(
            start + ONE_DAY, min(start + DAYS_PER_PASS * ONE_DAY, days.last)
        )
        first_output_day = min(max(days.first, span.first), span.last)
        advanced = _advance_span(current, counts, span, first_output_day, smoothing)
        if span.last < days.last:
            advanced = materialize(advanced)
        result = result.unionByName(advanced.filter(days.covers()))
        current = advanced.filter(F.col("ymd") == span.last)
        start = span.last
    return result


def _advance_span(
    state: DataFrame,
    counts: DataFrame,
    span: DayRange,
    first_output_day: date,
    smoothing: SmoothingConfig,
) -> DataFrame:
    def update_ema(previous: Column, daily_cnt: Column) -> Column:
        return _coalesce_zero(smoothing.step(previous, daily_cnt))

    def append_ema(acc: Column, daily_cnt: Column) -> Column:
        return concat(
            acc, array(smoothing.step(_coalesce_zero(element_at(acc, -1)), daily_cnt))
        )

    warmup_days = (first_output_day - span.first).days
    initial_ema = aggregate(
        F.slice("daily", 1, warmup_days), F.col("previous"), update_ema
    )
    series = aggregate(
        F.slice("daily", warmup_days + 1, len(span) - warmup_days),
        array(initial_ema),
        append_ema,
    )
    return (
        _build_daily_rows(state, counts, span)
        .select(*DEVICE_BUNDLE_KEY, posexplode(series).alias("day_no", "cnt"))
        .filter((F.col("day_no") > 0) & F.col("cnt").isNotNull())
        .select(
            *DEVICE_BUNDLE_KEY,
            "cnt",
            date_add(lit(first_output_day), F.col("day_no") - 1).alias("ymd"),
        )
    )


def _coalesce_zero(col: Column) -> Column:
    return coalesce(col, lit(0.0))


def _build_daily_rows(state: DataFrame, counts: DataFrame, span: DayRange) -> DataFrame:
    """Return each pair's ``previous`` state and an array of its ``daily`` counts over the span.

    A null id means an unknown device or bundle, so null keys do not match each other. Each null-key state row,
    and each day's sum of null-key counts, therefore gets its own row and decays independently.
    """
    has_null_key = F.col("device_id").isNull() | F.col("media_bundle").isNull()
    offset = datediff("ymd", lit(span.first))
    span_counts = counts.filter(span.covers() & F.col("cnt").isNotNull()).select(
        *DEVICE_BUNDLE_KEY,
        when(has_null_key, offset).alias("own_row"),
        offset.alias("offset"),
        "cnt",
    )
    previous = state.select(*DEVICE_BUNDLE_KEY, F.col("cnt").alias("previous"))
    daily = array(
        *(expr(f"double(sum(if(offset = {day}, cnt, 0)))") for day in range(len(span)))
    )
    merged = (
        span_counts.unionByName(
            previous.filter(~has_null_key), allowMissingColumns=True
        )
        .groupBy(*DEVICE_BUNDLE_KEY, "own_row")
        .agg(_coalesce_zero(F.sum("previous")).alias("previous"), daily.alias("daily"))
        .drop("own_row")
    )
    return merged.unionByName(
        previous.filter(has_null_key).withColumn(
            "daily", array_repeat(lit(0.0), len(span))
        )
    )
