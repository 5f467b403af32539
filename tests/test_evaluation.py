"""Tests for model evaluation metrics against brute-force reference results."""

import random

import pytest
from pyspark.sql.functions import col, expr, rand

from clickmill.operators import evaluation
from clickmill.queries import evaluation as evaluation_queries
from clickmill.queries import evaluation_sql
from clickmill.sources.tables import create_local_df
from tests.support import auc, collect_sorted_rows, run_sql

SCHEMA = "model string, label int, score double"


@pytest.mark.usefixtures("as_if_large")
def test_exact_auc_equals_fraction_of_concordant_pairs(spark):
    rng = random.Random(1)
    rows = [
        ("m", label, round(rng.random() ** (2 - label), 2))
        for label in rng.choices([0, 1], k=600)
    ]
    positives, negatives = (
        [score for _, label, score in rows if label == target] for target in (1, 0)
    )
    concordant_pairs = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    invalid_rows = [
        ("m", None, 0.5),
        ("m", -1, 0.5),
        ("m", 1, None),
        ("m", 0, float("nan")),
        ("m", 0, 1.5),
    ]
    edge_case_rows = [("flat", 0, 0.0), ("flat", 1, -0.0), ("one class", 0, 0.3)]

    predictions_df = evaluation.filter_valid_predictions(
        create_local_df(spark, rows + invalid_rows + edge_case_rows, SCHEMA)
    )
    assert collect_sorted_rows(
        evaluation.compute_exact_auc(predictions_df, ["model"])
    ) == [
        ("flat", 1, 1, 0.5),
        (
            "m",
            len(positives),
            len(negatives),
            concordant_pairs / (len(positives) * len(negatives)),
        ),
        ("one class", 0, 1, None),
    ]


def test_threshold_metrics_are_inclusive_and_handle_zero_denominators(spark):
    predictions_df = create_local_df(spark, [("m", 0, 0.5), ("m", 0, 0.79)], SCHEMA)
    assert collect_sorted_rows(
        evaluation.compute_threshold_metrics(predictions_df, [], [0.5, 0.8])
    ) == [
        (0.5, 0, 2, 0, 0, 0.0, None, 0.0, None),
        (0.8, 0, 0, 0, 2, 1.0, 1.0, 0.0, None),
    ]


@pytest.mark.parametrize(
    "score",
    ["0.5 + lift * 1e-12", "round(lift / 2, 1)", "0.25d"],
    ids=["crowded", "tied", "flat"],
)
def test_approx_auc_is_within_tolerance(spark, score):
    labels_df = spark.range(100_000).select((rand(1) < 0.03).cast("int").alias("label"))
    predictions_df = labels_df.withColumn("lift", rand(2) + 0.3 * col("label")).select(
        "label", expr(score).alias("score")
    )
    predictions_pdf = predictions_df.toPandas()
    estimate = evaluation.compute_approx_auc(predictions_df, []).first()
    assert (estimate.positives, estimate.negatives) == (
        predictions_pdf.label.sum(),
        (1 - predictions_pdf.label).sum(),
    )
    assert estimate.auc == pytest.approx(
        auc(predictions_pdf.label, predictions_pdf.score), abs=0.002
    )


def test_approx_auc_query_is_close_to_exact_sql(spark, data):
    exact_rows = collect_sorted_rows(
        spark.createDataFrame(run_sql(evaluation_sql.EXACT_AUC, data))
    )
    assert collect_sorted_rows(evaluation_queries.approx_auc(spark, data)) == [
        pytest.approx(row, abs=0.002) for row in exact_rows
    ]
