"""Tests for feature files, feature encoding, sparse files and sampling."""

import numpy as np
import pytest
from pyspark.sql.functions import col, date_add, floor, get, lit

from clickmill.functions.encoders import FeatureRange
from clickmill.operators import encoding, sampling
from clickmill.operators.enrichment import AppRanges
from clickmill.sources import storage
from clickmill.sources.tables import create_local_df
from clickmill.sources.text_files import read_lines
from tests.support import (
    assert_same_rows,
    day,
    is_within_binomial_tolerance,
    collect_sorted_rows,
    table,
)


def files(spark, lines_by_file: dict[str, list[str]]):
    rows = [
        {"file_name": name, "line_in_file": line_no, "line": line}
        for name, lines in lines_by_file.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    return table(spark, "training_files", rows)


def read_folder(spark, folder):
    return read_lines(spark, str(folder)).withColumnRenamed("line_no", "line_id")


@pytest.mark.parametrize(
    ("fields", "slots"),
    [
        ({"con_type": -0.9, "h": 1.99}, {"con_type_0": 1, "h_00": 1}),
        (
            {"con_type": 6.5, "h": 23.0, "app_plat": 2.0},
            {"con_type_6": 1, "h_22": 1, "app_plat": 1},
        ),
        ({"con_type": 1e30, "h": 24.0, "app_price": -1.0}, {"con_type_other": 1}),
        (
            {"con_type": 2.0, "h": -0.5, "app_rate": -0.000015},
            {"con_type_2": 1, "app_rate": -0.00002},
        ),
        (
            {"model_conv_r_f": 0.035135, "app_size": 9.0},
            {"con_type_0": 1, "h_00": 1, "model_conv_r_f": 0.03514},
        ),
    ],
)
def test_encoding(spark, fields, slots):
    values = [
        (fields | {"app_rank": 9999.0}).get(name) for name in encoding.INPUT_FIELDS
    ]
    df = create_local_df(
        spark, [values], ", ".join(f"{name} double" for name in encoding.INPUT_FIELDS)
    )
    features = (
        encoding.encode(df, AppRanges(FeatureRange(-1.0, 1.0), FeatureRange(9.0, 9.0)))
        .first()
        .features
    )
    assert {
        name: value
        for name, value in zip(encoding.SLOT_NAMES, features, strict=True)
        if value
    } == slots


@pytest.fixture
def labelled(spark):
    """Return three days of 20,000 rows each, with 0, 40 and 10,000 positives respectively."""
    row_in_day = col("id") % 20_000
    day_offset = floor(col("id") / 20_000).cast("int")
    label = (row_in_day < get(lit([0, 40, 10_000]), day_offset)).cast("int")
    return spark.range(60_000).select(
        "id", date_add(lit(day(0)), day_offset).alias("ymd"), label.alias("label")
    )


def test_cap_negatives_is_exact_uniform_and_deterministic(labelled):
    capped_df = sampling.cap_negatives(labelled, "id")
    assert sampling.count_classes_by_day(capped_df) == {
        day(1): (40, 2000),
        day(2): (10_000, 10_000),
    }
    assert is_within_binomial_tolerance(
        capped_df.filter("label = 0 AND id BETWEEN 20000 AND 30019").count(), 2000, 0.5
    )
    assert_same_rows(capped_df, sampling.cap_negatives(labelled.repartition(3), "id"))


def test_downsample_negatives_approximates_cap(labelled):
    counts = sampling.count_classes_by_day(
        sampling.downsample_negatives(labelled, "id")
    )
    assert list(counts) == [day(1), day(2)] and counts[day(2)] == (10_000, 10_000)
    assert counts[day(1)].positives == 40 and is_within_binomial_tolerance(
        counts[day(1)].negatives, 19_960, 2000 / 19_960
    )


def test_stratified_folds_split_each_label_evenly(labelled):
    folds_df = sampling.assign_stratified_folds(labelled.filter("id < 40000"), "id")
    assert set(
        collect_sorted_rows(folds_df.groupBy("label", "fold").count(), "label", "count")
    ) == {(1, 8), (0, 7992)}
