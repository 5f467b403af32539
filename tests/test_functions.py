"""Tests for column expressions on hand-picked values."""

from datetime import date

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from clickmill.functions import draws, encoders, labels, text, vectors
from clickmill.sources.tables import create_local_df
from tests.support import is_within_binomial_tolerance, collect_sorted_rows


@pytest.fixture
def check(spark):
    def assert_outputs(column_fn, data_type: str, cases: dict) -> None:
        df = create_local_df(spark, [[value] for value in cases], f"value {data_type}")
        assert dict(df.select("value", column_fn(col("value"))).collect()) == cases

    return assert_outputs


def test_only_ascii_is_stripped_and_lowercased(check):
    check(text.strip, "string", {" \t\r\n\v\fa b\r": "a b", " a\x01": " a\x01"})
    check(
        text.lower_ascii,
        "string",
        {"SAU": "sau", "ÉCOLE İ": "École İ", "": "", None: None},
    )


def test_lookup_key_normalizes_missing_values_to_empty_string(check):
    check(
        text.lookup_key,
        "string",
        {None: "", "NULL": "", " null": " null", "null\n": "null\n", "A.b ": "a.b "},
    )


def test_integers_are_parsed_strictly(check):
    invalid_cases = dict.fromkeys(
        ["", "+1", " 1", "1\n", "1.0", "1234567890", "٣", "null"]
    )
    check(
        text.to_integer, "string", {"-007": -7, "999999999": 999999999, **invalid_cases}
    )


def test_to_number_accepts_only_finite_decimals(check):
    invalid_cases = dict.fromkeys(
        ["", ".", "nan", "Infinity", "1e999", "1d", "0x10", "1e", "1 "]
    )
    check(
        text.to_number,
        "string",
        {"+1.": 1.0, "-.5": -0.5, "2E-2": 0.02, **invalid_cases},
    )


def test_date_parsing_accepts_only_valid_dates(check):
    invalid_cases = dict.fromkeys(
        ["20230229", "20241301", "2024031", "2024-03-01", "00000101"]
    )
    check(text.to_day, "string", {"20240229": date(2024, 2, 29), **invalid_cases})
    check(
        text.day_in_name,
        "string",
        {"trial12/x202401159.data": date(2024, 1, 15), "99999999/20240115": None},
    )


def test_is_conversion_and_click_label_differ_on_null_and_negative_flags(spark):
    flags = [(1, 0), (1, None), (-1, 0), (-1, 1), (None, None), (2**31 - 1, 1)]
    df = create_local_df(spark, flags, "install_conversion int, event_conversion int")
    actual = df.select(labels.is_conversion(), labels.click_label()).collect()
    assert actual == [
        (True, 1),
        (False, 1),
        (False, 1),
        (False, 0),
        (False, 0),
        (True, 1),
    ]


def test_magnitude_bucket_counts_the_thresholds_reached(check):
    thresholds = [
        multiplier * 10**exponent for exponent in range(14) for multiplier in (5, 10)
    ]
    values = [
        0.0,
        0.99,
        *(
            threshold + offset
            for threshold in thresholds
            for offset in (-0.25, 0.0, 1.0)
        ),
    ]
    check(
        encoders.magnitude_bucket,
        "double",
        {x: sum(threshold <= x for threshold in thresholds) for x in values},
    )


def test_rank_encodings(check):
    check(
        lambda rank: F.round(encoders.rank_score(rank), 5),
        "int",
        {0: 1.0, 100: 0.56767, 500: 0.00038, 10**9: 0.0},
    )
    check(encoders.inverse_rank, "int", {4: 0.25, 0: 0.005, -3: 0.005, None: 0.005})


def test_min_max_scale_maps_range_onto_minus_one_to_one(check):
    check(
        lambda x: encoders.min_max_scale(x, encoders.FeatureRange(1.0, 5.0)),
        "double",
        {1.0: -1.0, 3.0: 0.0, 5.0: 1.0},
    )
    check(
        lambda x: encoders.min_max_scale(x, encoders.FeatureRange(2.0, 2.0)),
        "double",
        {2.0: 0.0},
    )


def test_one_hot(check):
    check(lambda index: encoders.one_hot(index, 3), "int", {0: [1, 0, 0], 2: [0, 0, 1]})


def test_cosine_and_margin_loss(spark):
    pairs = [
        ([1.0, 0.0], [2.0, 0.0], 0),
        ([1.0, 0.0], [-1.0, 0.0], 0),
        ([0.0, 0.0], [1.0, 1.0], 1),
    ]
    df = create_local_df(spark, pairs, "a array<double>, b array<double>, same int")
    cosine = vectors.cosine_similarity(col("a"), col("b"))
    actual_df = df.select(
        F.round(cosine, 6), F.round(vectors.margin_loss(cosine, col("same")), 6)
    )
    assert actual_df.collect() == [(1.0, 0.8), (-1.0, 0.0), (0.0, 0.8)]


def test_sparse_vector_and_libsvm_line_preserve_full_precision(spark):
    df = create_local_df(
        spark,
        [([1, 3], [0.1 + 0.2, 1e-300]), ([], [])],
        "slots array<int>, amounts array<double>",
    )
    indices, values = col("slots"), col("amounts")
    vector = vectors.sparse_vector(lit(5), indices, values)
    line = vectors.to_libsvm_line(lit(1), indices, values, 1)
    assert df.select(vector, line).collect() == [
        (
            Vectors.sparse(5, [1, 3], [0.1 + 0.2, 1e-300]),
            "1 2:0.30000000000000004 4:1.0E-300",
        ),
        (Vectors.sparse(5, [], []), "1"),
    ]


def test_random_draws_are_uniform_and_independent_of_partitioning(spark):
    def sample_uniform(num_partitions: int, seed: int) -> list[tuple]:
        df = spark.range(0, 20_000, numPartitions=num_partitions)
        return collect_sorted_rows(df.withColumn("u", draws.uniform(seed, "id")))

    baseline = sample_uniform(1, seed=3)
    assert baseline == sample_uniform(7, seed=3) != sample_uniform(1, seed=4)
    assert all(0 <= u < 1 for _, u in baseline)
    assert is_within_binomial_tolerance(
        sum(u < 0.1 for _, u in baseline), len(baseline), 0.1
    )
