"""Queries that build attribution, count tables, decayed state and the training sample from the raw logs."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from clickmill.days import ONE_DAY, DayRange, get_distinct_days, latest_day
from clickmill.operators import attribution, decay, training_sample
from clickmill.plans.warehouse import Logs, Warehouse
from clickmill.sources import catalog
from clickmill.sources.storage import materialize, new_folder
from clickmill.sources.tables import read_table


def read_click_and_callback_logs(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Read the click log and the callback log."""
    return read_table(spark, folder, "click_log"), read_table(
        spark, folder, "callback_log"
    )


def open_days(clicks: DataFrame) -> DayRange:
    """Return the 16-day attribution window ending on the latest click date."""
    return attribution.DEFAULT_RULE.open_days(latest_day(clicks))


def select_attributed_clicks(
    clicks: DataFrame, callbacks: DataFrame, days: DayRange
) -> DataFrame:
    """Return attributed clicks with only the columns needed for counting and sampling."""
    return attribution.attribute_clicks(
        clicks.select(*training_sample.SAMPLED_COLUMNS), callbacks, days
    )


def state_on(
    logs: Logs, days: DayRange, sampled_clicks: DataFrame | None = None
) -> DataFrame:
    """Compute the moving average for each of ``days``, starting from the initial state.

    If ``sampled_clicks`` is given, it should be materialized, and only its devices are included.
    """
    state, counts = logs.initial_state, logs.bundle_counts
    start_day = decay.get_starting_day(state, counts)
    if sampled_clicks is not None:
        state, counts = (
            training_sample.filter_to_sampled_devices(df, sampled_clicks)
            for df in (state, counts)
        )
    return decay.advance(state, counts, start_day, days)


def _create_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, new_folder(spark, "warehouse"))


def nightly_warehouse_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Run the nightly pipeline for the latest click date and return a row count and total per output table."""
    logs = Logs.read(spark, folder)
    warehouse = _create_warehouse(spark)
    run_day = latest_day(logs.clicks)
    warehouse.run_night(logs, run_day)
    return warehouse.totals(run_day)


def catalog_warehouse_nights(spark: SparkSession, folder: str) -> DataFrame:
    """Run the last two nightly loads with catalog tables as input and output, and return per-partition totals."""
    root = new_folder(spark, "warehouse")
    suffix = uuid.uuid4().hex
    logs = Logs.read(
        spark,
        catalog.register_inputs(
            spark, folder, Logs.TABLES, f"logs_{suffix}", f"{root}/logs"
        ),
    )
    warehouse = Warehouse(spark, root, namespace=f"warehouse_{suffix}")
    last_run_day = latest_day(logs.clicks)
    run_days = DayRange.ending(last_run_day, 2)
    for run_day in run_days:
        warehouse.run_night(logs, run_day)
    return warehouse.inventory(state_days=run_days)


def attribute_late_callbacks(spark: SparkSession, folder: str) -> DataFrame:
    """Left join the last 16 days of tracked clicks to callbacks received within 15 days, and store them by hour."""
    (clicks, callbacks), warehouse = read_click_and_callback_logs(
        spark, folder
    ), _create_warehouse(spark)
    days = open_days(clicks)
    warehouse.refresh_attribution(clicks, callbacks, days)
    return warehouse.attributed.read(days)


def _run_two_nightly_merges(
    spark: SparkSession, folder: str, indexed: bool
) -> DataFrame:
    (clicks, callbacks), warehouse = read_click_and_callback_logs(
        spark, folder
    ), _create_warehouse(spark)
    last_run_day = latest_day(clicks)

    warehouse.merge_night(clicks, callbacks, last_run_day - ONE_DAY, indexed=indexed)
    before = attribution.compute_daily_totals(warehouse.attributed.read()).toDF(
        "ymd", "rows_before", "converted_before"
    )
    before = materialize(before)
    warehouse.merge_night(clicks, callbacks, last_run_day, indexed=indexed)
    after = attribution.compute_daily_totals(warehouse.attributed.read()).toDF(
        "ymd", "rows_after", "converted_after"
    )

    comparison = before.join(after, "ymd", "full").fillna(0)
    return comparison.select(
        "ymd", "rows_before", "rows_after", "converted_before", "converted_after"
    )


def attribution_daily_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Run the last two nightly merges into one table and return daily row and conversion counts after each."""
    return _run_two_nightly_merges(spark, folder, indexed=False)


def indexed_attribution_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Like ``attribution_daily_merge``, but the second merge uses the click index to prune hourly partitions."""
    return _run_two_nightly_merges(spark, folder, indexed=True)


def callback_partition_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Find the day and hour partitions each callback may affect, using a stored Bloom filter index of click IDs."""
    (clicks, callbacks), index = (
        read_click_and_callback_logs(spark, folder),
        _create_warehouse(spark).click_index,
    )
    index.add_days(clicks, get_distinct_days(clicks))
    candidate_partitions = materialize(index.lookup(callbacks))
    index.audit(clicks, callbacks, candidate_partitions)
    return candidate_partitions


def attribution_per_click(spark: SparkSession, folder: str) -> DataFrame:
    """Return the callback count, revenue and days to conversion per click ID, counting duplicates once."""
    return attribution.attribute_per_click(*read_click_and_callback_logs(spark, folder))


def conversion_maturity(spark: SparkSession, folder: str) -> DataFrame:
    """Return each click date's cumulative conversions over the 15-day attribution window."""
    return attribution.compute_conversion_maturity(
        *read_click_and_callback_logs(spark, folder)
    )


def callback_outcome_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily callback counts and revenue by outcome: attributed, late, early, no click or other source."""
    return attribution.summarize_callback_outcomes(
        *read_click_and_callback_logs(spark, folder)
    )


def conversion_count_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Store and return the last 16 days' click and conversion counts per media bundle, device model and app."""
    (clicks, callbacks), warehouse = read_click_and_callback_logs(
        spark, folder
    ), _create_warehouse(spark)
    warehouse.refresh_counts(
        select_attributed_clicks(clicks, callbacks, open_days(clicks))
    )
    return warehouse.read_counts()


def load_app_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Load the app table into the warehouse, preserving every row and value, and return the stored copy."""
    warehouse = _create_warehouse(spark)
    warehouse.load_apps(read_table(spark, folder, "app_catalog"))
    return warehouse.apps.read()


def decayed_state_step(spark: SparkSession, folder: str) -> DataFrame:
    """Advance the moving average per device and bundle by one day from the stored state."""
    return _compute_decayed_state(spark, folder, catch_up=False)


def decayed_state_history(spark: SparkSession, folder: str) -> DataFrame:
    """Advance the moving average per device and bundle to the latest day with counts."""
    return _compute_decayed_state(spark, folder, catch_up=True)


def _compute_decayed_state(
    spark: SparkSession, folder: str, catch_up: bool
) -> DataFrame:
    counts, state = (
        read_table(spark, folder, name)
        for name in ("device_bundle_counts", "device_bundle_state")
    )
    start_day = decay.get_starting_day(state, counts)
    target_day = max(latest_day(counts), start_day) if catch_up else start_day + ONE_DAY
    warehouse = _create_warehouse(spark)
    warehouse.advance_state(counts, state, start_day, DayRange.ending(target_day))
    return warehouse.state.read([target_day])


def training_sample_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Sample all conversions and 1 in 10,000 other clicks over 16 days, and join each device's bundle usage."""
    logs = Logs.read(spark, folder)
    warehouse = _create_warehouse(spark)
    days = open_days(logs.clicks)
    sampled = training_sample.sample_clicks(
        select_attributed_clicks(logs.clicks, logs.callbacks, days)
    )
    warehouse.sample.replace_partitions(
        training_sample.attach_usage(sampled, state_on(logs, days, sampled)), days
    )
    return warehouse.sample.read(days)
