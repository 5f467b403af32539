"""Attribute advertiser callbacks, which arrive up to 15 days late, to their originating clicks."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    element_at,
    exists,
    lit,
    posexplode,
    try_divide,
    when,
)

from clickmill.days import ONE_DAY, DayRange
from clickmill.functions.labels import is_conversion
from clickmill.operators.joins import fan_out_join, is_broadcastable, lookup_join, sieve
from clickmill.sources.tables import read_in_splits

# Columns of an attributed row that come from the click (besides day and hour) and from the callback.
CLICK_COLUMNS = tuple("""
    click_id click_source country sdk_version make brand model request_id bid_time advertiser_network_id
    advertiser_id campaign_id exchange_id app_platform app_id inner_subid position_id device_id os_version
    carrier ts media_bundle con_type
    """.split())
CALLBACK_COLUMNS = ("revenue", "install_conversion", "event_conversion")

REVENUE_DECIMALS = 6


@dataclass(frozen=True)
class AttributionRule:
    """The traffic sources to attribute and the attribution window, in days after the click."""

    sources: tuple[int, ...] = (2, 5)
    wait_days: int = 15

    def is_tracked(self) -> Column:
        return col("click_source").isin(*self.sources)

    def can_match(self) -> Column:
        return self.is_tracked() & col("click_id").isNotNull()

    def in_time(
        self,
        click_day: Column | str = "ymd",
        callback_day: Column | str = "callback_ymd",
    ) -> Column:
        return datediff(callback_day, click_day).between(0, self.wait_days)

    def open_days(self, run_day: date) -> DayRange:
        """Return the click days whose attribution window is still open on ``run_day``."""
        return DayRange.ending(run_day, self.wait_days + 1)


DEFAULT_RULE = AttributionRule()


def attribute_clicks(
    clicks: DataFrame,
    callbacks: DataFrame,
    days: DayRange,
    rule: AttributionRule = DEFAULT_RULE,
    *,
    regroup_by: Sequence[str] = (),
    shares: Sequence[Column] = (),
) -> DataFrame:
    """Left join the clicks in ``days`` to their callbacks: one row per match, or one with nulls if there is none.

    All days are matched in one join. Every column of ``clicks`` is retained, so select the required ones
    first. Duplicates on either side multiply the output; use ``attribute_per_click`` to deduplicate them.
    Most clicks have no callback, so ``sieve`` pre-filters them out of the join's shuffle. Shuffled rows are
    rebalanced by the ``regroup_by`` columns. All other rows stay in their input partitions, which are read in
    separate tasks for each of the ``shares`` that ``plan_write_splits`` returned for the clicks.
    """
    arrival_days = DayRange(days.first, days.last + rule.wait_days * ONE_DAY)
    valid_callbacks = callbacks.filter(rule.can_match() & arrival_days.covers()).select(
        "click_id", col("ymd").alias("callback_ymd"), *CALLBACK_COLUMNS
    )
    candidates, unmatched = sieve(
        clicks.filter(rule.is_tracked() & days.covers()), valid_callbacks, ["click_id"]
    )
    joined = fan_out_join(
        candidates, valid_callbacks, ["click_id"], rule.in_time(), ["callback_ymd"]
    ).drop("callback_ymd")
    if is_broadcastable(valid_callbacks):
        joined = read_in_splits(joined, shares)
    elif regroup_by:
        joined = joined.hint("rebalance", *regroup_by)
    return joined.unionByName(
        read_in_splits(unmatched, shares), allowMissingColumns=True
    )


def find_changed_hours(
    clicks: DataFrame,
    callbacks: DataFrame,
    days: DayRange,
    since: date,
    rule: AttributionRule = DEFAULT_RULE,
) -> DataFrame:
    """Return the ``(ymd, h)`` pairs in ``days`` that received new clicks or matching callbacks after ``since``."""
    is_new = col("ymd") > since
    tracked_clicks = clicks.filter(rule.is_tracked() & days.covers()).select(
        "click_id", "ymd", "h"
    )
    new_callbacks = callbacks.filter(rule.can_match() & is_new).select(
        "click_id", col("ymd").alias("callback_ymd")
    )
    candidates, _ = sieve(tracked_clicks.filter(~is_new), new_callbacks, ["click_id"])
    matched = lookup_join(
        candidates,
        new_callbacks.distinct(),
        ["click_id"],
        "left_semi",
        where=rule.in_time(),
    )
    return tracked_clicks.filter(is_new).union(matched).select("ymd", "h").distinct()


def compute_daily_totals(attributed: DataFrame) -> DataFrame:
    """Count attributed rows (``row_cnt``) and conversions (``convert_cnt``) per click day."""
    return attributed.groupBy("ymd").agg(
        count("*").alias("row_cnt"), count_if(is_conversion()).alias("convert_cnt")
    )


def _rounded_revenue() -> Column:
    return F.round(coalesce(F.sum("revenue"), lit(0.0)), REVENUE_DECIMALS).alias(
        "revenue"
    )


def _aggregate_per_click(
    clicks: DataFrame, callbacks: DataFrame, rule: AttributionRule
) -> DataFrame:
    # Pre-aggregate clicks by id and callbacks by id and day, so hot keys cannot skew the join.
    first_seen = (
        clicks.filter(rule.can_match())
        .groupBy("click_id")
        .agg(F.min("ymd").alias("ymd"))
    )
    daily_callbacks = (
        callbacks.filter(rule.can_match())
        .groupBy(col("click_id").alias("reported_id"), col("ymd").alias("callback_ymd"))
        .agg(
            count("*").alias("callback_cnt"),
            F.sum("revenue").alias("revenue"),
            bool_or(is_conversion()).alias("converts"),
        )
    )
    matched = first_seen.join(
        daily_callbacks,
        (col("click_id") == col("reported_id")) & rule.in_time(),
        "left",
    )
    delay = F.min(when(col("converts"), datediff("callback_ymd", "ymd")))
    return matched.groupBy("click_id", "ymd").agg(
        coalesce(F.sum("callback_cnt"), lit(0)).alias("callback_cnt"),
        delay.isNotNull().cast("int").alias("converted"),
        delay.alias("delay_days"),
        _rounded_revenue(),
    )


def attribute_per_click(
    clicks: DataFrame, callbacks: DataFrame, rule: AttributionRule = DEFAULT_RULE
) -> DataFrame:
    """Return one row per click id, dated by its first occurrence. Duplicate callbacks are counted once."""
    return _aggregate_per_click(clicks, callbacks.distinct(), rule)


def compute_conversion_maturity(
    clicks: DataFrame, callbacks: DataFrame, rule: AttributionRule = DEFAULT_RULE
) -> DataFrame:
    """Compute cumulative conversions for each click day, by days elapsed since the click."""
    conversions_by_age = array(
        *(count_if(col("delay_days") <= age) for age in range(rule.wait_days + 1))
    )
    cohorts = _aggregate_per_click(clicks, callbacks, rule).groupBy("ymd")
    cohorts = cohorts.agg(
        count("*").alias("click_cnt"), conversions_by_age.alias("known")
    )
    return cohorts.select(
        "*", posexplode("known").alias("age_days", "convert_cnt")
    ).select(
        "ymd",
        "age_days",
        "click_cnt",
        "convert_cnt",
        (col("convert_cnt") / col("click_cnt")).alias("convert_rate"),
        try_divide("convert_cnt", element_at("known", -1)).alias("share_known"),
    )


def summarize_callback_outcomes(
    clicks: DataFrame, callbacks: DataFrame, rule: AttributionRule = DEFAULT_RULE
) -> DataFrame:
    """Aggregate callback counts and revenue by arrival day and outcome (attributed, or the reason for exclusion)."""
    daily_callbacks = callbacks.groupBy(
        "click_id", "ymd", coalesce(rule.is_tracked(), lit(False)).alias("tracked")
    ).agg(count("*").alias("callback_cnt"), F.sum("revenue").alias("revenue"))
    click_days = (
        clicks.filter(rule.can_match())
        .groupBy("click_id")
        .agg(collect_set("ymd").alias("clicked"))
    )
    outcome = (
        when(~col("tracked"), "other_source")
        .when(col("clicked").isNull(), "no_click")
        .when(exists("clicked", lambda day: rule.in_time(day, "ymd")), "attributed")
        .when(datediff("ymd", array_min("clicked")) > rule.wait_days, "late")
        .otherwise("early")
    )
    return (
        daily_callbacks.join(click_days, "click_id", "left")
        .groupBy("ymd", outcome.alias("outcome"))
        .agg(F.sum("callback_cnt").alias("callback_cnt"), _rounded_revenue())
    )
