"""Fit and save calibration curves from a labelled prediction log, and apply them to new scores."""

from pyspark.sql import DataFrame

from clickmill.operators import calibration, sampling
from clickmill.sources.tables import write_table


def save_curves(predictions_df: DataFrame, base_dir: str) -> DataFrame:
    """Fit each model's curve on the 'train' split of a prediction log and overwrite the curves in ``base_dir``."""
    train_df = sampling.filter_split(predictions_df, "train").withColumnRenamed(
        "converted", "label"
    )
    return write_table(calibration.fit_curves(train_df), f"{base_dir}/curves")


def apply_curves(scored_df: DataFrame, base_dir: str) -> DataFrame:
    """Calibrate ``score`` per ``model_id`` using the curves saved in ``base_dir``. Labels are not read."""
    curves_df = scored_df.sparkSession.read.schema(calibration.CURVE_SCHEMA).parquet(
        f"{base_dir}/curves"
    )
    return calibration.calibrate(scored_df, curves_df)
