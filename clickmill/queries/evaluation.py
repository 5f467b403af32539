"""Evaluation metrics for the prediction log, grouped by model and dataset."""

from pyspark.sql import DataFrame, SparkSession

from clickmill.operators import evaluation
from clickmill.plans import calibration
from clickmill.sources.sinks import append_run_metrics
from clickmill.sources.storage import materialize, new_folder
from clickmill.sources.tables import read_table

_GROUP_KEYS = ("model_id", "data_set")


def _read_predictions(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.filter_valid_predictions(
        read_table(spark, folder, "prediction_log").withColumnRenamed(
            "converted", "label"
        )
    )


def threshold_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the confusion matrix, accuracy, precision and recall at thresholds 0.5 and 0.8.

    The metrics are also appended to a run record.
    """
    thresholds = (evaluation.DEFAULT_THRESHOLD, evaluation.STRICT_THRESHOLD)
    metrics = materialize(
        evaluation.compute_threshold_metrics(
            _read_predictions(spark, folder), _GROUP_KEYS, thresholds
        )
    )
    append_run_metrics(metrics, new_folder(spark, "run-record"))
    return metrics


def exact_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact ROC AUC, counting each tied positive-negative pair as 0.5."""
    return evaluation.compute_exact_auc(_read_predictions(spark, folder), _GROUP_KEYS)


def approx_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate the ROC AUC to within 0.002 without sorting the scores."""
    return evaluation.compute_approx_auc(_read_predictions(spark, folder), _GROUP_KEYS)


def roc_curve_points(spark: SparkSession, folder: str) -> DataFrame:
    """Return every operating point on the ROC curve, for choosing a decision threshold."""
    return evaluation.compute_roc_points(_read_predictions(spark, folder), _GROUP_KEYS)


def calibrate_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save a calibration curve on each model's training rows, then map all scores to probabilities."""
    predictions = read_table(spark, folder, "prediction_log")
    curves_path = new_folder(spark, "calibration")
    calibration.save_curves(predictions, curves_path)
    return calibration.apply_curves(predictions.drop("converted"), curves_path)
