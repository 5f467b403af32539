"""Tests that chunks match the reference tokenizer's IDs and are packed into a near-minimal number of valid sequences."""

import math
import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer

from clickmill.llm import packing, queries, tokenizing
from clickmill.llm.corpus import read_corpus_table
from clickmill.llm.packing import (
    PackingConfig,
    assemble_sequences,
    best_fit,
    chunk_documents,
    pack,
    pack_sequences,
)
from clickmill.sources.tables import create_local_df
from tests.llm.support import (
    make_documents_df,
    decode_token_ids,
    unpack_sequences,
    add_conflicting_columns,
    words,
)
from tests.support import collect_sorted_rows

EDGE_CASE_STRINGS = [
    *" \t\n\r\v\f\x1c\x85\xa0\u2003'sA.,9ÉßµΣİ\u0301😀",
    "<|endoftext|>",
    "the",
]


def validate_and_count_sequences(packed_df, capacity: int) -> int:
    """Assert that each sequence is contiguous from offset 0 and within capacity, and return the sequence count."""
    packed_pdf = packed_df.toPandas().sort_values(["sequence_id", "offset"])
    end_offsets = packed_pdf.groupby("sequence_id").length.cumsum()
    assert (
        packed_pdf.offset + packed_pdf.length == end_offsets
    ).all() and end_offsets.max() <= capacity
    return packed_pdf.sequence_id.nunique()


@pytest.mark.parametrize(
    ("name", "by_word"), [(queries.WORD_TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_word_cache_does_not_change_token_ids(monkeypatch, name, by_word):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_WORDS", 20)
    reference_tokenizer = Tokenizer.from_file(tokenizing.resolve_tokenizer_path(name))
    encoder = tokenizing.TokenEncoder(reference_tokenizer.to_str())
    assert encoder.by_word == encoder.by_letter == by_word

    @settings(deadline=None, database=None, max_examples=200)
    @given(
        strategies.lists(
            strategies.lists(strategies.sampled_from(EDGE_CASE_STRINGS)).map("".join),
            min_size=1,
        )
    )
    def assert_ids_match_reference(texts):
        ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
        expected = [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]
        assert [
            text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])
        ] == expected

    assert_ids_match_reference()


def test_best_fit_selects_fullest_bin_that_fits():
    assert best_fit([6, 8, 2, 4, 1], 10) == ([0, 1, 1, 0, 4], [0, 0, 8, 6, 0])


def test_documents_round_trip_through_packed_sequences(spark, tokenizer, library_ids):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "a " * 63),
        (4, "a " * 64),
        (5, words("w", 20_000)),
    ]
    rows += [(6, "again")] * 2
    packed_df = pack(
        chunk_documents(make_documents_df(spark, rows), tokenizer, 64),
        PackingConfig(capacity=64),
    )
    expected = [
        (doc_id, start // 64, start, ids[start : start + 64])
        for doc_id, ids in ((doc_id, library_ids(text)) for doc_id, text in rows)
        for start in range(0, len(ids), 64)
    ]
    chunks = packed_df.collect()
    sequences = dict(
        assemble_sequences(packed_df).select("sequence_id", "ids").collect()
    )
    actual = [
        (
            *row[:3],
            decode_token_ids(sequences[row.sequence_id])[
                row.offset : row.offset + row.length
            ],
        )
        for row in chunks
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    assert validate_and_count_sequences(packed_df, 64) == math.ceil(
        sum(row.length for row in chunks) / 64
    )


@given(strategies.lists(strategies.integers(1, 20)))
@settings(deadline=None, database=None)
def test_best_fit_matches_reference_implementation(lengths):
    bin_loads, expected_offsets = [], []
    for length in lengths:
        expected_offsets.append(
            max((load for load in bin_loads if load + length <= 20), default=0)
        )
        bin_loads += [] if expected_offsets[-1] else [0]
        bin_loads[bin_loads.index(expected_offsets[-1])] += length
    bins, actual_offsets = best_fit(lengths, 20)
    assert actual_offsets == expected_offsets and sorted(
        filter(None, np.bincount(np.array(bins, int), lengths))
    ) == sorted(bin_loads)


def test_local_packing_preserves_all_token_ids(
    spark, tokenizer, library_ids, monkeypatch
):
    monkeypatch.setattr(packing, "ENCODING_SLICE_BYTES", 50)
    rows = [
        (None, "one"),
        (None, "two"),
        (None, None),
        (1, "again"),
        (1, "again"),
        (1, ""),
        (2, words("w", 500)),
    ]
    rows += [(10 + i, words("x", i % 17)) for i in range(80)]
    sequences = pack_sequences(
        make_documents_df(spark, rows), tokenizer, PackingConfig(64, group_tokens=100)
    ).collect()
    expected = [
        (doc_id, start, ids[start : start + 64])
        for doc_id, ids in ((doc_id, library_ids(text)) for doc_id, text in rows)
        for start in range(0, len(ids), 64)
    ]
    assert sorted(unpack_sequences(sequences), key=str) == sorted(expected, key=str)
    assert all(
        sum(row.lengths) == row.n_tokens == len(row.ids) / 2 <= 64 for row in sequences
    )
    assert len({row.sequence_id for row in sequences}) == len(sequences)
    assert sum(sorted(row.n_tokens for row in sequences)[:2]) > 64


def test_small_bins_merge_across_nearly_full_groups(spark):
    chunks_df = create_local_df(
        spark, zip([*range(960, 990)] * 12 + [550] + [50] * 9), "length int"
    )
    assert (
        validate_and_count_sequences(
            pack(chunks_df, PackingConfig(capacity=1000, group_items=30, fan_in=4)),
            1000,
        )
        == 361
    )


def test_underfull_bins_are_merged_hierarchically(spark):
    lengths = Random(0).choices(range(1, 12), k=1200)
    chunks_df = add_conflicting_columns(
        create_local_df(spark, zip(lengths), "length int")
    )
    packed_df = pack(chunks_df, PackingConfig(capacity=1000, group_items=40, fan_in=6))
    assert collect_sorted_rows(packed_df, "length", "item") == [
        (length, "other") for length in sorted(lengths)
    ]
    assert (
        validate_and_count_sequences(packed_df, 1000)
        <= math.ceil(sum(lengths) / 1000) + 2
    )


def test_large_chunks_are_packed_alone_and_invalid_lengths_are_unassigned(spark):
    chunks_df = create_local_df(spark, zip([6] * 60 + [None, 0, 11]), "length int")
    packed_df = pack(chunks_df, PackingConfig(capacity=10, group_items=20))
    assert validate_and_count_sequences(packed_df.dropna(), 10) == 60
    assert collect_sorted_rows(packed_df.where("sequence_id IS NULL"), "length") == [
        (None,),
        (0,),
        (11,),
    ]


def test_empty_input(spark, tokenizer):
    assert (
        collect_sorted_rows(
            pack(chunk_documents(make_documents_df(spark, []), tokenizer, 64))
        )
        == []
    )


def test_corpus_packing_is_near_optimal(spark, data, library_ids):
    packed_df = queries.packed_sequences(spark, data)
    expected = [
        (doc_id, start, zlib.crc32(ids[start : start + 4096]))
        for doc_id, text in collect_sorted_rows(
            read_corpus_table(spark, data, "documents"), "doc_id", "text"
        )
        for ids in [np.array(library_ids(text, 1), "<u4")]
        for start in range(0, len(ids), 4096)
    ]
    assert collect_sorted_rows(packed_df, "doc_id", "start", "ids_crc32") == expected
    assert validate_and_count_sequences(packed_df, 4096) <= 1.005 * math.ceil(
        packed_df.toPandas().length.sum() / 4096
    )
