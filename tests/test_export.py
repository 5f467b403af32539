"""Tests for cleaning, profiling and sharding the raw click dump."""

import pytest

from clickmill.operators import cleaning, profiles
from clickmill.plans import reports
from clickmill.plans.export import MarketExport, write_shards
from clickmill.queries import profiles as profile_queries
from clickmill.schemas import EXPORT_FIELDS, MARKET_FIELDS
from clickmill.sources.tables import read_table
from tests.support import day, lines, collect_sorted_rows, table, read_part_file_lines


def make_dump_line(**overrides: str) -> str:
    defaults = {
        "country": "SAU",
        "ymd": "20240301",
        "install_conversion": "0",
        "event_conversion": "0",
    }
    return "\x01".join((defaults | overrides).get(name, "1") for name in EXPORT_FIELDS)


@pytest.fixture
def dump(spark):
    # All lines, including the malformed ones, are synthetic test data.
    return lines(
        spark,
        [
            " "
            + make_dump_line(
                model=' Slate 7,2" ', brand="NULL", con_type="Null", device_id="NULL"
            )
            + "\r",
            make_dump_line(
                brand=" null ",
                device_id=" A,B",
                install_conversion="yes",
                event_conversion="-1",
            ),
            make_dump_line(ymd="20240230", device_id=""),
            make_dump_line(country=" sau"),
            make_dump_line() + "\x01",
            make_dump_line().rpartition("\x01")[0],
            "",
        ],
    )


def test_nulls_are_filled_before_fields_are_stripped(dump):
    assert collect_sorted_rows(
        cleaning.clean_market(dump),
        "line_no",
        "brand",
        "model",
        "con_type",
        "device_id",
    ) == [
        (1, "", 'slate 7.2"', "0", "null"),
        (2, "null", "1", "1", "a.b"),
        (3, "1", "1", "1", ""),
    ]


def test_cast_fields_drops_invalid_dates_and_nulls_invalid_integers(dump):
    typed_df = cleaning.cast_fields(cleaning.clean_market(dump, "SAU"))
    assert collect_sorted_rows(typed_df, "line_no", "ymd", "install_conversion") == [
        (1, day(0), 0),
        (2, day(0), None),
    ]


def test_audit_accounts_for_every_line(dump):
    assert collect_sorted_rows(cleaning.audit_export(dump)) == [
        ("kept", 29, 3, 1),
        ("malformed", 1, 1, 7),
        ("malformed", 28, 1, 6),
        ("malformed", 30, 1, 5),
        ("other_country", 29, 1, 4),
    ]


def test_clean_writes_text_and_devices_idempotently(spark, dump, tmp_path):
    export = MarketExport(spark, str(tmp_path))
    for _ in range(2):
        assert export.clean(dump) == {"rows_read": 7, "rows_kept": 3}
    written_rows = sorted(
        tuple(line.split(",")) for line in read_part_file_lines(export.text_path)
    )
    assert written_rows == collect_sorted_rows(
        cleaning.clean_market(dump), *MARKET_FIELDS
    )
    assert sorted(read_part_file_lines(export.devices_path)) == ['" a,b"', '""', "null"]


def test_profile_always_lists_missing_values(dump, tmp_path):
    profile_df = reports.write_export_profile(
        dump.union(dump.where("line_no = 2")), str(tmp_path), top=1, distinct_cap=3
    )
    device_profile_df = profile_df.where("field_name = 'device_id'").drop("field_name")
    assert collect_sorted_rows(device_profile_df) == [
        ("", 1, 0, 3),
        (" a,b", 2, 2, 3),
        ("null", 1, 0, 3),
    ]
    titles = [
        line for line in read_part_file_lines(tmp_path) if line.startswith("table ")
    ]
    assert titles == [f"table {name}" for name in ("distinct_counts", *EXPORT_FIELDS)]


def test_catalog_report_distinguishes_null_category_from_total(spark, tmp_path):
    catalog_df = table(
        spark,
        "app_catalog",
        [{"plat": 2, "category": "NULL"}, {"category_id": 4, "category": "Cards"}],
    )
    counts_df = reports.write_catalog_report(catalog_df, str(tmp_path)).where(
        "section <> 'platcategory'"
    )
    assert collect_sorted_rows(counts_df) == [
        ("category", None, None, "", 1),
        ("category", None, 4, "cards", 1),
        ("platform", 0, None, None, 1),
        ("platform", 2, None, None, 1),
    ]
    assert (
        sum(line.startswith("table ") for line in read_part_file_lines(tmp_path))
        == 3 + 1 + 7
    )


def test_distinct_counts_are_exact_up_to_the_cap(spark):
    cardinalities = {"one": 1, "below": 999, "at": 1000, "above": 50_000}
    df = spark.range(50_000).selectExpr(
        *(
            f"string(id % {cardinality}) AS `{name}`"
            for name, cardinality in cardinalities.items()
        )
    )
    counts_df = profiles.compute_capped_distinct_counts(
        df.replace("0", ""), list(cardinalities), cap=1000
    )
    assert dict(counts_df.collect()) == cardinalities | {"above": 1000}
    assert dict(
        profiles.compute_capped_distinct_counts(
            df.limit(0), ["one"], cap=1000
        ).collect()
    ) == {"one": 0}


def test_sketches_over_multiple_files_are_close_to_exact_counts(
    spark, large_data, tmp_path
):
    clicks_df = read_table(spark, large_data, "click_log")
    data_dir = str(tmp_path)
    clicks_df.repartition(6).write.parquet(f"{data_dir}/click_log.parquet")
    clicks_pdf = clicks_df.toArrow().to_pandas()
    profile_rows = profile_queries.approx_distinct_profile(spark, data_dir).collect()
    assert [row.field_name for row in profile_rows] == list(clicks_pdf.columns)
    for name, null_cnt, distinct_cnt in profile_rows:
        assert null_cnt == clicks_pdf[name].isna().sum()
        assert distinct_cnt == pytest.approx(clicks_pdf[name].nunique(), rel=0.05)

    frequent_pdf = profile_queries.approx_frequent_values(spark, data_dir).toPandas()
    for name in ("device_id", "media_bundle", "model", "app_id"):
        exact_freq = clicks_pdf[name].value_counts() / len(clicks_pdf)
        approx_freq = frequent_pdf[frequent_pdf.field_name == name].set_index(
            "field_value"
        ).row_cnt / len(clicks_pdf)
        assert (
            set(exact_freq[exact_freq >= 0.01].index)
            <= set(approx_freq.index)
            <= set(exact_freq[exact_freq >= 0.005].index)
        )
        assert (approx_freq - exact_freq[approx_freq.index]).abs().max() <= 0.005


@pytest.mark.usefixtures("as_if_large")
def test_shards_preserve_all_lines_in_order(spark, data, tmp_path):
    dump_df = read_table(spark, data, "export_lines")
    original_lines = [line for _, line in collect_sorted_rows(dump_df)]
    (tmp_path / "notes.txt").write_text("not a shard")
    for shard_size in (100, 300):
        write_shards(dump_df.repartition(5), str(tmp_path), shard_size)
    shards = sorted(tmp_path.glob("shards/shard=*"))
    assert [read_part_file_lines(shard) for shard in shards] == [
        original_lines[start : start + 300]
        for start in range(0, len(original_lines), 300)
    ]
    assert all(len(list(shard.glob("part-*"))) == 1 for shard in shards)
    assert (tmp_path / "notes.txt").exists()
