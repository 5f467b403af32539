"""Helpers for building small tables and comparing results."""

import math
from datetime import date, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clickmill.schemas import TABLES
from clickmill.sources.tables import create_local_df


def day(number: int) -> date:
    """Return the date ``number`` days after 1 March 2024."""
    return date(2024, 3, 1) + timedelta(days=number)


def table(spark: SparkSession, name: str, rows: list[dict], **defaults) -> DataFrame:
    """Build an input table. Columns missing from both a row and ``defaults`` are null; ids auto-increment from 1."""
    column_names = StructType.fromDDL(TABLES[name]).names
    records = [
        {
            **dict.fromkeys(("line_no", "row_no", "line_id", "prediction_id"), row_id),
            **defaults,
            **row,
        }
        for row_id, row in enumerate(rows, start=1)
    ]
    return create_local_df(
        spark,
        [[row.get(column) for column in column_names] for row in records],
        TABLES[name],
    )


def lines(spark: SparkSession, texts: list[str]) -> DataFrame:
    return table(spark, "export_lines", [{"line": text} for text in texts])


def make_market_clicks_df(
    spark: SparkSession, rows: list[dict], **defaults
) -> DataFrame:
    text_fields = "brand model advertiser_network_id advertiser_id app_id device_id os_version media_bundle"
    base_defaults = {
        **dict.fromkeys(text_fields.split(), ""),
        "country": "sau",
        "app_platform": 0,
        "ymd": day(0),
    }
    return table(spark, "market_clicks", rows, **base_defaults | defaults)


def _sort_key(value):
    if value is None:
        return (0,)
    if isinstance(value, list | tuple):
        return (1, [_sort_key(item) for item in value])
    return (1, float(f"{value:.7e}")) if isinstance(value, float) else (1, value)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    return sorted(
        map(tuple, df.select(*columns or df.columns).collect()), key=_sort_key
    )


def _is_close(left, right) -> bool:
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and right is not None:
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-7)
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both tables have the same columns and rows, including duplicates and ignoring row order."""
    actual, expected = (
        side.toArrow() if isinstance(side, DataFrame) else side
        for side in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    left, right = (
        sorted(zip(*(column.to_pylist() for column in side.columns)), key=_sort_key)
        for side in (actual, expected)
    )
    differences = [pair for pair in zip(left, right) if not _is_close(*pair)]
    assert (
        not differences
    ), f"{len(differences)} rows differ, the first being {differences[0]}"


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement over the Parquet input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(statement))


def get_physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def read_part_file_lines(directory: Path | str) -> list[str]:
    """Read the lines of all part files under ``directory``, in path order."""
    text = b"".join(
        path.read_bytes() for path in sorted(Path(directory).rglob("part-*"))
    ).decode()
    return text.split("\n")[:-1]


def auc(labels, scores) -> float:
    """Compute the area under the ROC curve, using average ranks for ties."""
    labels = np.asarray(labels)
    ranks = pd.Series(np.asarray(scores)).rank().to_numpy()
    positives = labels.sum()
    return (ranks[labels == 1].sum() - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )


def is_within_binomial_tolerance(count: int, trials: int, probability: float) -> bool:
    """Return whether ``count`` is within five binomial standard deviations of its expected value."""
    return (
        abs(count - trials * probability)
        <= 5 * math.sqrt(trials * probability * (1 - probability)) + 1
    )
