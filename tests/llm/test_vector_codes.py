"""Tests that bitmasks select exactly the entries in a hypercube and product quantization codes match brute force."""

import hashlib
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import asc_nulls_last, col, lit

from clickmill.llm import queries
from clickmill.llm.corpus import TABLES, read_corpus_table
from clickmill.llm.slicing import SlicedCodebook
from clickmill.llm.vector_codes import (
    Codebooks,
    QuantizationConfig,
    decode,
    encode_vectors,
    fit_codebooks,
)
from clickmill.sources.tables import create_local_df
from tests.llm.support import add_conflicting_columns
from tests.support import collect_sorted_rows


def make_vectors_df(spark, rows):
    return add_conflicting_columns(
        create_local_df(spark, rows, "vec_id bigint, vector array<bigint>")
    )


def brute_force_quantize(
    vectors: list[list[int]], config: QuantizationConfig
) -> tuple[list, list[tuple[bytes, int]]]:
    """Return the codebooks and each vector's code and squared error. ``vectors`` must be sorted by id."""
    subvector_dim = len(vectors[0]) // config.parts
    subvectors = [
        [vector[part * subvector_dim :][:subvector_dim] for vector in vectors]
        for part in range(config.parts)
    ]
    codebooks = [points[: config.entries] for points in subvectors]

    def find_nearest(point: list[int], codebook: list) -> tuple[int, int]:
        return min(
            (sum((a - b) ** 2 for a, b in zip(point, entry)), entry_idx)
            for entry_idx, entry in enumerate(codebook)
        )

    for _ in range(config.rounds):
        for points, codebook in zip(subvectors, codebooks):
            assignments = [find_nearest(point, codebook)[1] for point in points]
            for entry_idx in set(assignments):
                members = [
                    point
                    for point, assigned_idx in zip(points, assignments)
                    if assigned_idx == entry_idx
                ]
                codebook[entry_idx] = [
                    sum(column) // len(members) for column in zip(*members)
                ]
    matches = zip(
        *(
            [find_nearest(point, codebook) for point in points]
            for points, codebook in zip(subvectors, codebooks)
        )
    )
    return codebooks, [
        (bytes(entry_idx for _, entry_idx in row), sum(error for error, _ in row))
        for row in matches
    ]


@pytest.mark.parametrize("entry_cnt", [1, 16, 64, 65, 256])
def test_masks_and_nearest_entries_match_brute_force_with_ties_and_outliers(entry_cnt):
    rng = np.random.default_rng(entry_cnt)
    entries = rng.integers(-4, 5, (entry_cnt, 3))
    points = rng.integers(-6, 7, (400, 3))
    points[:20] *= 10**7
    index = SlicedCodebook(entries)
    radii = rng.integers(0, 5, len(points))
    candidate_mask = np.unpackbits(
        index.candidates(points, radii).view(np.uint8), axis=1, bitorder="little"
    )[:, :entry_cnt]
    assert (
        candidate_mask
        == (np.abs(points[:, None] - entries).max(axis=2) <= radii[:, None])
    ).all()

    distances = ((points[:, None] - entries) ** 2).sum(axis=2)
    result = index.nearest(points)
    assert (result.entries == distances.argmin(axis=1)).all() and (
        result.distances == distances.min(axis=1)
    ).all()


def test_slicing_prunes_most_distance_computations_for_clustered_points():
    rng = np.random.default_rng(0)
    entries = rng.integers(-1000, 1000, (256, 8))
    points = entries[rng.integers(0, 256, 2000)] + rng.integers(-100, 100, (2000, 8))
    assert SlicedCodebook(entries).nearest(points).comparisons < 0.15 * len(
        points
    ) * len(entries)


def test_round_trip_with_edge_case_vectors(spark, tmp_path):
    valid_rows = [
        (1, [3, -3, 0, 0]),
        (1, [3, -3, 0, 0]),
        (2, [2**40, 1, 1, 0]),
        (3, [-8]),
        (4, []),
        (None, [0, 5, -7]),
    ]
    vectors_df = make_vectors_df(
        spark, [(0, None), (0, [1, None]), *reversed(valid_rows)]
    )
    config = QuantizationConfig(parts=2, entries=4, rounds=2)
    padded_vectors = [[*vector, 0, 0, 0, 0][:4] for _, vector in valid_rows]
    expected_codebooks, expected_codes = brute_force_quantize(padded_vectors, config)

    fit_codebooks(vectors_df, config).save(spark, str(tmp_path / "codebooks.json"))
    codebooks = Codebooks.load(spark, str(tmp_path / "codebooks.json"))
    encoded_df = encode_vectors(vectors_df.withColumn("error", lit("stale")), codebooks)
    assert codebooks.entries == expected_codebooks and encoded_df.columns == [
        *vectors_df.columns,
        "error",
        "code",
    ]
    actual = (
        encoded_df.withColumn("back", decode(col("code"), codebooks))
        .orderBy(asc_nulls_last("vec_id"))
        .collect()
    )
    assert [(row.code, row.error) for row in actual] == expected_codes
    assert all(
        sum((a - b) ** 2 for a, b in zip(row.back, vector)) == row.error
        for row, vector in zip(actual, padded_vectors)
    )


def test_handles_empty_input_and_fewer_vectors_than_entries(spark):
    empty_df = make_vectors_df(spark, [])
    single_row_df = make_vectors_df(spark, [(1, [5])])
    assert encode_vectors(empty_df, fit_codebooks(empty_df)).isEmpty()
    assert collect_sorted_rows(
        encode_vectors(
            single_row_df, fit_codebooks(single_row_df, QuantizationConfig(rounds=1))
        ),
        "code",
        "error",
    ) == [(bytes(8), 0)]


@pytest.mark.parametrize(
    ("vector", "message"),
    [([2**40], "does not fit a bigint"), ([1, 2], "2 components")],
)
def test_encode_raises_on_overflow_or_too_many_dimensions(spark, vector, message):
    with pytest.raises(PythonException, match=message):
        encode_vectors(
            make_vectors_df(spark, [(1, vector)]), Codebooks([[[0]]])
        ).collect()


def test_query_matches_brute_force(spark, data, tmp_path):
    source_rows = collect_sorted_rows(
        read_corpus_table(spark, data, "embeddings"), "vec_id", "embedding", "label"
    )
    valid_rows = [
        (vec_id, source_rows[0][1] if vec_id % 3 == 0 else vector, label or None)
        for vec_id, vector, label in source_rows
    ]
    invalid_rows = [
        (-1, None, 1),
        (-2, [math.nan] * 64, 1),
        (-3, [math.inf] * 64, None),
        (-4, [None] * 64, 2),
    ]
    create_local_df(
        spark, invalid_rows + valid_rows, TABLES["embeddings"]
    ).write.parquet(str(tmp_path / "embeddings.parquet"))

    codebooks, encoded = brute_force_quantize(
        [[math.floor(4096 * x) for x in vector] for _, vector, _ in valid_rows],
        QuantizationConfig(),
    )
    digest = hashlib.sha256(
        ",".join(map(str, np.ravel(codebooks))).encode()
    ).hexdigest()
    error_by_label = Counter()
    for (*_, label), (_, error) in zip(valid_rows, encoded):
        error_by_label[label] += error
    expected = [
        (row[0], code.hex(), error, error_by_label[row[2]], digest)
        for row, (code, error) in zip(valid_rows, encoded)
    ]
    assert (
        collect_sorted_rows(queries.compressed_vectors(spark, str(tmp_path)))
        == expected
    )
