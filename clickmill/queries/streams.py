"""Queries that replay stored tables through the streaming jobs over multiple micro-batches and restarts."""

from pyspark.sql import DataFrame, SparkSession

from clickmill.operators import cleaning, encoding, enrichment
from clickmill.plans.daily_model import load_pipeline
from clickmill.queries.daily_model import trained_market
from clickmill.queries.enrichment import build_stored_lookups
from clickmill.sources.storage import new_folder
from clickmill.sources.tables import read_table
from clickmill.streaming import market
from clickmill.streaming.attribution import AttributionStream
from clickmill.streaming.decay import DecayedStateStream
from clickmill.streaming.landing import (
    build_line_no_filters,
    build_date_range_filters,
    replay_history,
    estimate_state_partitions,
)
from clickmill.streaming.state_log import StateChangeLogStream


def _replay_stream(job, spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    replay_history(
        job.start,
        {table_name: read_table(spark, folder, table_name)},
        build_line_no_filters(),
        f"{job.root}/landing",
    )
    return job.result()


def stream_callback_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Stream both logs and return all tracked clicks joined to the callbacks received within 15 days."""
    logs = {
        name: read_table(spark, folder, name) for name in ("click_log", "callback_log")
    }
    job = AttributionStream.sized_for(
        *logs.values(), new_folder(spark, "attribution-stream")
    )
    replay_history(
        job.start,
        logs,
        build_date_range_filters(logs["click_log"]),
        f"{job.root}/landing",
    )
    return job.result()


def stream_attribution_handover(spark: SparkSession, folder: str) -> DataFrame:
    """Return the same rows as ``stream_callback_attribution``, starting with no known hot keys.

    Hot keys detected in the stream's state are redistributed after each date range to reduce skew.
    """
    logs = {
        name: read_table(spark, folder, name) for name in ("click_log", "callback_log")
    }
    num_partitions = estimate_state_partitions(logs["click_log"])
    job = AttributionStream(
        spark, new_folder(spark, "attribution-stream"), partitions=num_partitions
    )
    for date_filter in build_date_range_filters(logs["click_log"]):
        replay_history(job.start, logs, [date_filter], f"{job.root}/landing")
        job.spread_hot_ids()
    return job.result()


def stream_state_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Return a daily change log of device-bundle pairs inserted, updated or expired in the moving average state."""
    counts = read_table(spark, folder, "device_bundle_counts")
    job = StateChangeLogStream(
        spark,
        new_folder(spark, "state-log"),
        partitions=estimate_state_partitions(counts),
        bulk=True,
    )
    replay_history(
        job.start,
        {"device_bundle_counts": counts},
        build_date_range_filters(counts),
        f"{job.root}/landing",
    )
    return job.result()


def stream_decayed_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest day's moving average per device and bundle, computed incrementally from streamed counts."""
    counts = read_table(spark, folder, "device_bundle_counts")
    job = DecayedStateStream(spark, new_folder(spark, "state-stream"))
    replay_history(
        job.start,
        {"device_bundle_counts": counts},
        build_date_range_filters(counts),
        f"{job.root}/landing",
    )
    return job.result()


def stream_clean_export(spark: SparkSession, folder: str) -> DataFrame:
    """Clean one country's export lines as they arrive and append them with exactly-once semantics."""
    job = market.CleanExportStream(spark, new_folder(spark, "export-stream"))
    return _replay_stream(job, spark, folder, "export_lines")


def stream_trailing_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update the trailing statistics for every calendar day, including late-arriving clicks."""
    job = market.TrailingStatsStream(spark, new_folder(spark, "statistics-stream"))
    return _replay_stream(job, spark, folder, "market_clicks")


def stream_device_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert one row per device from the click stream, with its first-seen attributes, activity span and counts."""
    job = market.DeviceUpsertStream(spark, new_folder(spark, "device-stream"))
    return _replay_stream(job, spark, folder, "market_clicks")


def stream_candidate_features(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each incoming candidate line with the daily model's input features from stored lookups."""
    job = market.CandidateFeatureStream(
        spark,
        new_folder(spark, "candidate-stream"),
        build_stored_lookups(spark, folder),
    )
    return _replay_stream(job, spark, folder, "candidate_lines")


def stream_model_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Score streamed candidates with the saved pipeline and join the in-memory model's batch scores for comparison."""
    root = new_folder(spark, "scoring-stream")
    lines = read_table(spark, folder, "candidate_lines")
    lookups, training_result = trained_market(spark, folder, root)
    job = market.CandidateScoringStream(
        spark, root, lookups, load_pipeline(training_result.path)
    )
    stream_scores = _replay_stream(job, spark, folder, "candidate_lines")

    enriched = enrichment.enrich(
        cleaning.parse_candidates(lines), lookups, labelled=False
    )
    batch_scores = training_result.model.score(
        encoding.encode(enriched, lookups.app_facts.ranges, "line_no"), "fresh_score"
    )
    return stream_scores.join(batch_scores, "line_no", "full").select(
        "line_no", "ymd", "fresh_score", "score", "predicted"
    )
