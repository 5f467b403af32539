"""Tests that calibration curves match the max-min formula of isotonic regression, on one task or many."""

import math

import numpy as np
import pandas as pd
import pytest

from clickmill.operators import calibration
from clickmill.queries.evaluation import calibrate_model_scores
from clickmill.sources.tables import read_table, create_local_df
from tests.support import collect_sorted_rows

SCHEMA = "model_id string, label int, score double"


def brute_force_isotonic(train_pdf: pd.DataFrame, scores) -> np.ndarray:
    """Fit isotonic regression with the max-min formula over interval means and interpolate it at ``scores``."""
    stats_by_score = train_pdf.groupby("score").label.agg(["sum", "size"])
    cum_positives, cum_counts = (
        np.append(0, stats_by_score[name].cumsum()) for name in ("sum", "size")
    )
    fitted_values = np.zeros(len(stats_by_score))
    for start in range(len(fitted_values)):
        means = (cum_positives[start + 1 :] - cum_positives[start]) / (
            cum_counts[start + 1 :] - cum_counts[start]
        )
        fitted_values[start:] = np.maximum(
            fitted_values[start:], np.minimum.accumulate(means[::-1])[::-1]
        )
    return np.interp(scores, stats_by_score.index, fitted_values)


def test_query_matches_brute_force(spark, data):
    predictions_pdf = (
        read_table(spark, data, "prediction_log")
        .toPandas()
        .rename(columns={"converted": "label"})
    )
    predictions_pdf = predictions_pdf[predictions_pdf.score.between(0, 1)].set_index(
        "prediction_id"
    )
    result_pdf = (
        calibrate_model_scores(spark, data).toPandas().set_index("prediction_id")
    )
    assert sorted(result_pdf.index) == sorted(predictions_pdf.index)
    for _, model_pdf in predictions_pdf.groupby("model_id"):
        train_pdf = model_pdf[
            (model_pdf.data_set == "train") & model_pdf.label.isin([0, 1])
        ]
        assert result_pdf.calibrated[model_pdf.index].to_numpy() == pytest.approx(
            brute_force_isotonic(train_pdf, model_pdf.score), abs=1e-12
        )
        assert result_pdf.calibrated[train_pdf.index].sum() == pytest.approx(
            train_pdf.label.sum()
        )


@pytest.mark.usefixtures("as_if_large")
def test_merges_pools_across_tasks_with_closely_spaced_scores(spark, monkeypatch):
    monkeypatch.setattr(calibration, "_FAN_IN", 8)
    rng = np.random.default_rng(0)
    unscaled_scores = rng.integers(0, 400, 1500) / 400
    labels = rng.random(1500) < 0.2 + 0.6 * unscaled_scores + 0.2 * np.sin(
        15 * unscaled_scores
    )
    train_pdf = pd.DataFrame(
        {"label": labels.astype(int), "score": unscaled_scores * 1e-6}
    )
    train_df = create_local_df(
        spark, [("m", *row) for row in train_pdf.itertuples(index=False)], SCHEMA
    )

    test_scores = np.sort(rng.random(300) * 1.1e-6).tolist()
    test_df = create_local_df(
        spark, [("m", None, score) for score in test_scores], SCHEMA
    )
    actual = collect_sorted_rows(
        calibration.calibrate(
            test_df, calibration.fit_curves(train_df, scores_per_task=7)
        ),
        "calibrated",
    )
    assert np.ravel(actual) == pytest.approx(
        brute_force_isotonic(train_pdf, test_scores), abs=1e-12
    )


def test_handles_invalid_rows_and_unseen_models(spark):
    train_rows = [
        ("m", 0, 0.2),
        ("m", 1, 0.6),
        ("m", -1, 0.1),
        ("m", None, 0.9),
        ("m", 0, math.nan),
        ("flat", 1, -0.0),
    ]
    curves = calibration.fit_curves(
        create_local_df(spark, [*train_rows, ("flat", 0, 0.0)], SCHEMA)
    )
    test_data = [
        ("m", None, score) for score in (None, math.nan, -0.1, 1.5, -0.0, 0.3, 1.0)
    ]
    test_data = create_local_df(
        spark, [*test_data, ("flat", 0, 0.7), ("new", 0, 0.5)], SCHEMA
    )
    expected = [
        ("flat", 0.5),
        ("m", 0),
        ("m", pytest.approx(0.25)),
        ("m", 1),
        ("new", None),
    ]
    assert (
        collect_sorted_rows(
            calibration.calibrate(test_data, curves), "model_id", "calibrated"
        )
        == expected
    )
    assert (
        collect_sorted_rows(
            calibration.calibrate(
                test_data, calibration.fit_curves(test_data.limit(0))
            ),
            "calibrated",
        )
        == [(None,)] * 5
    )
