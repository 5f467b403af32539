"""Parsers for daily feature files and sparse training files.

The input is a DataFrame with ``line_id``, ``file_name``, ``line_in_file`` and ``line``. Each file's date is
parsed from its name, and the latest day's files are held out for testing.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    forall,
    get,
    lit,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
)

from clickmill.days import latest_day
from clickmill.functions import text
from clickmill.functions.vectors import dense_array
from clickmill.operators.encoding import WIDTH
from clickmill.operators.sampling import assign_split_by_day
from clickmill.schemas import FEATURE_FIELDS

FEATURE_SUFFIX = "_combine.csv"
SPARSE_SUFFIX = ".data"

ROW_COLUMNS = ("line_id", "ymd", "data_set")

# A line's original sparse features, with zero-based slots. Unlike the dense form, this distinguishes absent from 0.
SPARSE_COLUMNS = ("slot_cnt", "slots", "slot_values")

_SPARSE_LINE_PATTERN = rf"\A\s*+[01](?:\s++[0-9]++:{text.DECIMAL_PATTERN})*+\s*+\z"


def extract_dated_lines(files_df: DataFrame, suffix: str) -> DataFrame:
    """Return the lines of files whose name has a date and ends with ``suffix``, adding ``ymd`` and ``data_set``."""
    matching_df = files_df.filter(col("file_name").endswith(suffix))
    dated_df = matching_df.withColumn(
        "ymd", text.pushdown_barrier(text.day_in_name(col("file_name")))
    )
    dated_df = dated_df.filter(col("ymd").isNotNull())
    return assign_split_by_day(dated_df, latest_day(dated_df))


def _split_feature_fields(lines_df: DataFrame) -> DataFrame:
    data_lines_df = lines_df.filter(col("line_in_file") != 1)
    return data_lines_df.withColumn("fields", text.pushdown_barrier(split("line", ",")))


def _has_expected_field_count() -> Column:
    return size("fields") == len(FEATURE_FIELDS)


def _to_numeric_cells(fields: Column) -> Column:
    """Parse each field as a number. Non-numeric text becomes a flag: 0 if blank, otherwise 1."""
    stripped = transform(fields, text.strip)
    return transform(
        stripped,
        lambda cell: coalesce(text.to_number(cell), (cell != "").cast("double")),
    )


def parse_feature_cells(lines_df: DataFrame) -> DataFrame:
    """Parse each well-formed line of dated feature files into ``cells``, an array of 60 numbers."""
    valid_df = _split_feature_fields(lines_df).filter(_has_expected_field_count())
    return valid_df.select(
        *ROW_COLUMNS, _to_numeric_cells(col("fields")).alias("cells")
    )


def parse_feature_columns(
    lines_df: DataFrame, field_names: Sequence[str] = FEATURE_FIELDS
) -> DataFrame:
    """Like ``parse_feature_cells``, but parse only ``field_names`` and return one column per field."""
    selected_fields = array(
        *(get("fields", FEATURE_FIELDS.index(name)) for name in field_names)
    )
    parsed_df = (
        _split_feature_fields(lines_df)
        .filter(_has_expected_field_count())
        .withColumn("cells", _to_numeric_cells(selected_fields))
    )
    return parsed_df.selectExpr(
        *ROW_COLUMNS, *(f"cells[{i}] AS `{name}`" for i, name in enumerate(field_names))
    )


def find_malformed_feature_lines(lines_df: DataFrame) -> DataFrame:
    """Return the file name, line number and content of dated feature lines with the wrong field count."""
    return (
        _split_feature_fields(lines_df)
        .filter(~_has_expected_field_count())
        .select("file_name", "line_in_file", "line")
    )


def parse_sparse_rows(
    lines_df: DataFrame, first_slot: int = 0, num_features: int = WIDTH
) -> DataFrame:
    """Parse each valid line of dated sparse files into ``label``, dense ``features`` and ``SPARSE_COLUMNS``.

    A valid line has a 0/1 label followed by slot:value pairs. Values must be finite, and slots must be
    strictly increasing and in the range [``first_slot``, ``first_slot + num_features``).
    """
    line = col("line")
    pairs = struct(
        regexp_extract_all(line, lit(r"\s([0-9]++):"))
        .try_cast("array<int>")
        .alias("slots"),
        regexp_extract_all(line, lit(r":(\S++)"))
        .try_cast("array<double>")
        .alias("values"),
    )
    parsed_df = lines_df.filter(line.rlike(_SPARSE_LINE_PATTERN)).withColumn(
        "pairs", text.pushdown_barrier(pairs)
    )
    slots = col("pairs.slots")
    values = col("pairs.values")
    allowed_slots = sequence(lit(first_slot), lit(first_slot + num_features - 1))
    # The intersection equals the slots only if they are all in range, unique and sorted.
    valid_df = parsed_df.filter(
        (array_intersect(allowed_slots, slots) == slots)
        & forall(values, text.is_finite)
    )
    return valid_df.select(
        *ROW_COLUMNS,
        text.strip(line).startswith("1").cast("int").alias("label"),
        dense_array(allowed_slots, slots, values).alias("features"),
        lit(num_features).alias("slot_cnt"),
        transform(slots, lambda slot: slot - first_slot).alias("slots"),
        values.alias("slot_values"),
    )
