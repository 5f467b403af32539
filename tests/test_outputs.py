"""Tests that outputs sharing a directory do not overwrite each other and that scratch tables are cleaned up."""

import json
from pathlib import Path
from urllib.parse import urlparse

from clickmill.plans import handover, text_inputs
from clickmill.sources import storage
from clickmill.sources.tables import create_local_df
from clickmill.sources.text_files import read_lines
from tests.support import day, collect_sorted_rows, read_part_file_lines


def test_offers_have_one_line_per_app(spark, tmp_path):
    rows = [
        ("a", "1", "x", 1),
        ("a", "1", "y", 2),
        ("a", "2", "x", 3),
        ("b", "", "0", 4),
    ]
    schema = "app_id string, advertiser_network_id string, advertiser_id string, click_cnt bigint"
    counts_df = create_local_df(spark, rows, schema)
    assert collect_sorted_rows(handover.write_offers(counts_df, str(tmp_path))) == rows
    assert list(map(json.loads, sorted(read_part_file_lines(tmp_path)))) == [
        {"a": {"1": {"x": 1, "y": 2}, "2": {"x": 3}}},
        {"b": {"": {"0": 4}}},
    ]


def test_multipart_market_file_preserves_line_numbers_and_reports_malformed_lines(
    spark, tmp_path
):
    # The second and third lines are deliberately malformed.
    valid_line = ' SAU,"É",null,1,2,x,app,d,9,,6,-1,0,20240301,3\r'
    (tmp_path / "file").mkdir()
    (tmp_path / "file" / "a.txt").write_bytes(f"{valid_line}\ntoo,short\n".encode())
    (tmp_path / "file" / "b.txt").write_bytes(
        f"{valid_line.replace('0301', '0230')}\n{valid_line}\n".encode()
    )
    clicks = text_inputs.read_market_file(
        read_lines(spark, str(tmp_path / "file")), str(tmp_path)
    )
    expected_fields = (
        "sau",
        '"É"',
        "null",
        "1",
        "2",
        None,
        "app",
        "d",
        "9",
        "",
        6,
        -1,
        0,
        day(0),
        3,
    )
    assert collect_sorted_rows(clicks) == [(1, *expected_fields), (4, *expected_fields)]
    assert '2,"too,short"' in read_part_file_lines(tmp_path / "malformed_lines")
    assert json.loads((tmp_path / "reports" / "market_lines.json").read_text()) == {
        "rows_read": 4,
        "rows_kept": 2,
    }


def test_operator_deletes_scratch_tables_but_keeps_result(spark):
    scratch_files = []

    @storage.frees_scratch
    def double_ids(df):
        materialized_df = storage.materialize(df)
        scratch_files.extend(
            Path(urlparse(uri).path) for uri in materialized_df.inputFiles()
        )
        return materialized_df.selectExpr("2 * id AS id")

    assert collect_sorted_rows(double_ids(spark.range(3))) == [(0,), (2,), (4,)]
    assert scratch_files and not any(path.exists() for path in scratch_files)
