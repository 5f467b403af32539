"""Tests for gradient-boosted models: held-out accuracy, stopping, persistence and hyperparameters."""

import json
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import array, lit, when

from clickmill.functions import draws
from clickmill.learning.boosting import ConversionModel
from clickmill.learning.settings import Boosting
from clickmill.operators import sampling
from clickmill.sources.storage import materialize
from tests.support import assert_same_rows, auc, day, collect_sorted_rows

FAST_SETTINGS = Boosting(max_depth=2).with_rounds(4)


def examples(spark, row_cnt: int):
    """Generate examples labelled by a noisy XOR of the first two features. The third feature is constant."""
    x1, x2, noise = (draws.uniform(seed, "id") for seed in range(3))
    label = noise < when((x1 > 0.6) != (x2 > 0.7), 0.8).otherwise(0.15)
    features = array(x1, x2, lit(1.0))
    df = spark.range(row_cnt).select(
        "id", label.cast("int").alias("label"), features.alias("features")
    )
    return materialize(
        sampling.assign_random_split(
            df.withColumn("ymd", lit(day(0))), "id", test_share=0.3
        )
    )


@pytest.fixture(scope="module")
def rows(spark):
    return examples(spark, 2000)


@pytest.fixture(scope="module")
def model(rows):
    return ConversionModel.fit(
        sampling.filter_split(rows, "train"), "id", FAST_SETTINGS
    )


def test_fit_generalises_and_is_independent_of_partitioning(rows, model):
    scored_pdf = model.score(sampling.filter_split(rows, "test")).toPandas()
    assert auc(scored_pdf.label, scored_pdf.score) > 0.75
    repartitioned_model = ConversionModel.fit(
        sampling.filter_split(rows, "train").repartition(3), "id", FAST_SETTINGS
    )
    assert_same_rows(repartitioned_model.score(rows), model.score(rows))


def test_fit_with_fewer_rounds_matches_first_trees_of_longer_fit(spark, rows, model):
    two_round_model = ConversionModel.fit(
        sampling.filter_split(rows, "train"), "id", FAST_SETTINGS.with_rounds(2)
    )
    assert collect_sorted_rows(two_round_model.nodes(spark)) == collect_sorted_rows(
        model.nodes(spark).where("round_no <= 2")
    )


def test_feature_importances_count_every_split(spark, model):
    importances_pdf = model.importances(spark, 3).toPandas().set_index("slot")
    assert (
        importances_pdf.split_cnt.sum()
        == (model.nodes(spark).count() - model.rounds) / 2
    )
    assert tuple(importances_pdf.loc[2]) == (
        0,
        0.0,
        3,
    ) and importances_pdf.importance.sum() == pytest.approx(1)


@pytest.mark.parametrize(
    ("kept", "score"), [("label = 0", 0.0), ("label = 1", 1.0), ("false", 0.0)]
)
def test_score_is_constant_for_single_class_or_empty_training_data(
    spark, rows, tmp_path, kept, score
):
    ConversionModel.fit(rows.where(kept), "id", FAST_SETTINGS).save(
        spark, str(tmp_path)
    )
    assert set(
        collect_sorted_rows(
            ConversionModel.load(spark, str(tmp_path)).score(rows), "score"
        )
    ) == {(score,)}
