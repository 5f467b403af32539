"""Tests that token IDs round-trip losslessly through token files."""

import zlib

import numpy as np
import pytest
import zstandard
from pyspark.errors import AnalysisException

from clickmill.llm import queries
from clickmill.llm.corpus import read_corpus_table
from clickmill.llm.token_files import (
    TokenFileLayout,
    read_documents,
    read_range,
    write_token_files,
)
from tests.llm.support import make_documents_df, decode_token_ids, words
from tests.support import collect_sorted_rows


@pytest.mark.parametrize("plane_bits", [1, 8])
@pytest.mark.parametrize("ids", [[0], [1, 256, 65_535], [2**32 - 1, 0, 70_000] * 7])
def test_plane_compression_round_trip(plane_bits, ids):
    layout = TokenFileLayout(plane_bits=plane_bits)
    assert (
        layout.restore(layout.compress(np.array(ids, "<u4")), len(ids)).tolist() == ids
    )


def test_each_byte_plane_is_a_standard_zstd_frame():
    planes = TokenFileLayout().compress(np.array([0x0102, 0x0304], "<u4"))
    assert list(map(zstandard.decompress, planes)) == [b"\x02\x04", b"\x01\x03"]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "layout",
    [TokenFileLayout(block_ids=64), TokenFileLayout(block_ids=1000, plane_bits=1)],
    ids=str,
)
def test_round_trip_across_multiple_shards_and_chunks(
    spark, tmp_path, tokenizer, library_ids, layout
):
    rows = [
        (None, "no id"),
        (-4, "a " * 60),
        (1, None),
        (2, ""),
        (3, words("w", 5000)),
        (4, "again"),
        (4, "again"),
    ]
    rows += [(doc_id, words("é", doc_id)) for doc_id in range(5, 40)]
    write_token_files(
        make_documents_df(spark, reversed(rows)), tokenizer, str(tmp_path), layout
    )

    expected, token_stream = [], []
    for doc_id, text in rows:
        expected.append(
            (doc_id, len(token_stream), len(library_ids(text)), library_ids(text))
        )
        token_stream += library_ids(text)
    assert [
        (*row[:3], decode_token_ids(row[3]))
        for row in collect_sorted_rows(read_documents(spark, str(tmp_path)))
    ] == expected
    assert (
        decode_token_ids(
            b"".join(
                ids
                for _, ids in collect_sorted_rows(
                    read_range(spark, str(tmp_path), 50, 3000)
                )
            )
        )
        == token_stream[50:3000]
    )

    index_pdf = (
        spark.read.parquet(str(tmp_path / "index")).toPandas().sort_values("start")
    )
    assert (
        index_pdf.file.nunique() > 1
        and (index_pdf.n_ids.cumsum() == index_pdf.start + index_pdf.n_ids).all()
    )
    assert (
        index_pdf.n_ids[index_pdf.shard.duplicated(keep="last")] == layout.block_ids
    ).all()


def test_empty_corpus_is_written_and_cannot_be_overwritten(spark, tmp_path, tokenizer):
    write_token_files(make_documents_df(spark, []), tokenizer, str(tmp_path))
    assert (
        collect_sorted_rows(read_documents(spark, str(tmp_path)))
        == collect_sorted_rows(read_range(spark, str(tmp_path), 0, 9))
        == []
    )
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_token_files(
            make_documents_df(spark, [(1, "later")]), tokenizer, str(tmp_path)
        )


def test_corpus_round_trip(spark, data, library_ids):
    expected, start = [], 0
    for doc_id, text in collect_sorted_rows(
        read_corpus_table(spark, data, "documents"), "doc_id", "text"
    ):
        ids = np.array(library_ids(text, 2), "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert collect_sorted_rows(queries.stored_tokens(spark, data)) == expected
