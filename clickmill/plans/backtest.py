"""Walk-forward backtest of the daily pipeline over a market's history, to check day-to-day model stability."""

from dataclasses import replace
from datetime import date
from functools import partial, reduce
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from clickmill.days import get_distinct_days
from clickmill.learning.boosting import ConversionModel
from clickmill.learning.settings import Boosting
from clickmill.operators import encoding, enrichment, evaluation, sampling, trailing
from clickmill.plans import daily_model
from clickmill.plans.lookups import LookupStore
from clickmill.plans.market_statistics import MarketStatistics
from clickmill.session import run_concurrently
from clickmill.sources import sinks, storage
from clickmill.sources.tables import create_local_df, write_table

SCORES_SCHEMA = "line_no bigint, ymd date, train_day date, label int, score double"

_MIN_DAYS_PER_BATCH = 8


def run_backtest(
    clicks_df: DataFrame,
    catalog_df: DataFrame,
    ranks_df: DataFrame,
    output_dir: str,
    model_id: str,
    settings: Boosting = daily_model.LIGHT_STUMPS,
    inputs: daily_model.Inputs = None,
) -> DataFrame:
    """Train on each day with clicks, score the next one, and return the scores written under ``output_dir``.

    Each day's model is saved and its metrics are appended to the run record. A click's features depend only on
    earlier days, so the full history is enriched in one pass. Only the app ranges, used to impute unknown apps
    and scale known ones, are computed and applied per train/test pair.
    """
    spark = clicks_df.sparkSession
    days = get_distinct_days(clicks_df)
    lookups = LookupStore(MarketStatistics(spark, f"{output_dir}/statistics")).build(
        clicks_df, catalog_df, ranks_df, days=days
    )
    enriched_df = enrichment.enrich(
        clicks_df, replace(lookups, app_facts=replace(lookups.app_facts, ranges=None))
    )
    enriched_df = write_table(
        enriched_df.select("line_no", "ymd", *encoding.INPUT_FIELDS),
        f"{output_dir}/enriched",
        ["ymd"],
    )

    def train_and_score(train_day: date, test_day: date) -> DataFrame:
        train_test_df = trailing.filter_days(enriched_df, [train_day, test_day])
        ranges = encoding.compute_scaling_ranges(train_test_df)
        encoded_df = encoding.encode(
            enrichment.impute_midpoints(train_test_df, ranges), ranges, "line_no", "ymd"
        )
        with storage.scratch_scope():
            train_df = storage.materialize(
                sampling.cap_negatives(
                    trailing.filter_days(encoded_df, [train_day]), "line_no"
                )
            )
            model = ConversionModel.fit(train_df, "line_no", settings)
        path = daily_model.model_path(f"{output_dir}/models", train_day, model_id)
        model.save(spark, path, model_id, inputs)
        storage.write_document(spark, f"{path}/scaling.json", ranges.to_document())
        scored_df = model.score(trailing.filter_days(encoded_df, [test_day]))
        return scored_df.select("line_no", "ymd", lit(train_day), "label", "score")

    # Training mostly waits on short Spark jobs, so scale the number of concurrent days with the cluster size.
    max_concurrency = max(spark.sparkContext.defaultParallelism, _MIN_DAYS_PER_BATCH)
    daily_score_dfs = run_concurrently(
        spark,
        [partial(train_and_score, *pair) for pair in pairwise(days)],
        max_concurrency,
    )
    scores_df = reduce(
        DataFrame.union, daily_score_dfs, create_local_df(spark, [], SCORES_SCHEMA)
    )
    scores_df = write_table(scores_df, f"{output_dir}/scores", ["ymd"])
    metrics_df = evaluation.summarize_metrics(
        scores_df, ["ymd", "train_day"], evaluation.STRICT_THRESHOLD
    )
    sinks.append_run_metrics(metrics_df, f"{output_dir}/record")
    return scores_df
