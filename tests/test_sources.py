"""Tests for stored tables, JSON documents, text files and the JDBC reader."""

import gzip
from unittest import mock

import pytest
from pyspark.sql.functions import col
from clickmill.sources import sinks, storage
from clickmill.sources.database import read_database_table
from clickmill.sources.dictionaries import read_json_dictionary, write_json_dictionary
from clickmill.sources.tables import StoredTable, create_local_df
from clickmill.sources.text_files import read_lines
from tests.support import day, collect_sorted_rows, read_part_file_lines

SCHEMA = "note string, ymd date, h int"


def test_replace_partitions_drops_stale_hours_and_keeps_other_days(spark, tmp_path):
    table = StoredTable(
        spark, str(tmp_path / "table"), SCHEMA, ("ymd", "h"), gather=True
    )
    assert table.read().isEmpty()
    initial_rows = [
        ("kept", day(0), 1),
        ("old", day(1), 1),
        ("old", day(1), 2),
        ("old", day(2), 3),
    ]
    table.replace_partitions(
        create_local_df(spark, initial_rows, SCHEMA), map(day, range(3))
    )
    for _ in range(2):
        table.replace_partitions(
            create_local_df(spark, [("new", day(1), 1)], SCHEMA), [day(1), day(2)]
        )
        assert collect_sorted_rows(table.read()) == [
            ("kept", day(0), 1),
            ("new", day(1), 1),
        ]
    assert collect_sorted_rows(table.read([day(1), day(9)])) == [("new", day(1), 1)]


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    materialized_df = storage.materialize(spark.range(3))
    assert materialized_df.count() == 3
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    session = mock.Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(session)


def test_json_documents_round_trip(spark, tmp_path):
    path = str(tmp_path / "deep" / "note.json")
    assert storage.read_json_document(spark, path) is None
    with pytest.raises(FileNotFoundError):
        storage.read_required_json_document(spark, path)
    storage.write_document(spark, path, {"名": [None, "", 1.5]})
    assert storage.read_json_document(spark, path) == {"名": [None, "", 1.5]}


def test_lines_are_numbered_across_splits_and_files(spark, tmp_path):
    lines = [f"line {i}\r" if i % 7 else "" for i in range(3000)]
    (tmp_path / "a 20240101+x.txt").write_bytes(
        "".join(f"{line}\n" for line in lines).encode()
    )
    (tmp_path / "b.data").mkdir()
    (tmp_path / "b.data" / "part-00000.txt").write_text("first\n")
    (tmp_path / "b.data" / "part-00001.txt.gz").write_bytes(
        gzip.compress(b"second\nthird")
    )

    spark.conf.set("spark.sql.files.maxPartitionBytes", 4096)
    try:
        rows = collect_sorted_rows(read_lines(spark, str(tmp_path)))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert rows[:3000] == [
        (n, "a 20240101+x.txt", n, line) for n, line in enumerate(lines, start=1)
    ]
    assert rows[3000:] == [
        (3001, "b.data", 1, "first"),
        (3002, "b.data", 1, "second"),
        (3003, "b.data", 2, "third"),
    ]
    assert read_lines(spark, str(tmp_path / "b.data")).first().file_name == "b.data"


def test_nested_dictionaries_are_flattened(spark, tmp_path):
    (tmp_path / "ranks.txt").write_text(
        '{"sau": {"a": 3, "A": null, "": 7}, "kwt": {}}\n{"are": {"a": 1}}'
    )
    ranks_df = read_json_dictionary(spark, str(tmp_path), ["country", "app_id"], "int")
    assert collect_sorted_rows(ranks_df) == [
        ("are", "a", 1),
        ("sau", "", 7),
        ("sau", "A", None),
        ("sau", "a", 3),
    ]


def test_dictionary_round_trip_preserves_types(spark, tmp_path):
    df = create_local_df(
        spark,
        [(1, 'a"', 0.1, None)],
        "plat int, app_id string, rate double, price double",
    )
    assert collect_sorted_rows(
        write_json_dictionary(df, str(tmp_path), ["plat", "app_id"])
    ) == collect_sorted_rows(df)
    assert read_part_file_lines(tmp_path) == [r'{"1":{"a\"":{"rate":0.1}}}']


def test_reports_have_titled_sections_and_keep_earlier_runs(spark, tmp_path):
    df = create_local_df(
        spark,
        [("model", ' 7", black', 1), ("model", "", 5)],
        "field string, value string, n int",
    )
    report_df = sinks.build_report_rows(df, col("field"), col("n"), ["value", "n"])
    for _ in range(2):
        sinks.append_report(
            report_df, {"model": ["value", "n"], "brand": ["value", "n"]}, str(tmp_path)
        )
    lines_per_run = [
        "table model",
        "value,n",
        '"",5',
        '" 7"", black",1',
        "",
        "table brand",
        "value,n",
        "",
    ]
    assert read_part_file_lines(tmp_path) == lines_per_run * 2


def test_jdbc_reads_are_partitioned_by_column_range():
    session = mock.Mock()
    reader = session.read.format.return_value
    reader.options.return_value.load.return_value.first.return_value = (3, 90)
    # Dummy JDBC URL for the test.
    connection = {"url": "jdbc:example://apps.invalid/store"}
    read_database_table(session, connection, "app", split_by="row_no", connections=4)
    session.read.format.assert_called_with("jdbc")
    reader.options.assert_called_with(
        **connection,
        dbtable="app",
        partitionColumn="row_no",
        lowerBound=3,
        upperBound=90,
        numPartitions=4,
    )
