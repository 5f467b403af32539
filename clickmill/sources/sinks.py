"""Sinks for text, CSV, reports and run metrics. Each output is a folder of part files written in parallel."""

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    current_timestamp,
    desc,
    lit,
    struct,
    to_csv,
)

from clickmill.sources.tables import create_local_df

# Escape quotes by doubling them (RFC 4180), and preserve leading and trailing whitespace.
CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _build_overwrite_writer(
    df: DataFrame, partition_by: Sequence[str], keep_others: bool
):
    mode = "dynamic" if keep_others else "static"
    return (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", mode)
        .partitionBy(*partition_by)
    )


def write_text(
    lines: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    *,
    keep_others: bool = False,
) -> None:
    """Overwrite ``path`` with the single non-partition column as text, one line per row.

    With ``keep_others``, only the partitions present in ``lines`` are overwritten (dynamic partition overwrite).
    """
    _build_overwrite_writer(lines, partition_by, keep_others).text(path, lineSep="\n")


def write_csv(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    header: bool = False,
    *,
    keep_others: bool = False,
) -> None:
    """Overwrite ``path`` with CSV. With ``keep_others``, only the partitions present in ``df`` are overwritten."""
    _build_overwrite_writer(df, partition_by, keep_others).options(**CSV_OPTIONS).csv(
        path, header=header
    )


def build_report_rows(
    df: DataFrame, section: Column, weight: Column, columns: Sequence[str]
) -> DataFrame:
    """Build rows for ``append_report``: the section, the sort weight within it (descending) and the CSV line."""
    line = to_csv(struct(*columns), CSV_OPTIONS)
    return df.select(
        section.alias("section"),
        weight.cast("bigint").alias("weight"),
        line.alias("line"),
    )


def append_report(
    body_df: DataFrame, headers: Mapping[str, Sequence[str]], path: str
) -> None:
    """Append a run to a CSV report, keeping earlier runs.

    ``headers`` maps each section, in output order, to its column names. A section consists of a title, a header,
    its rows and a blank line. Reading the report's files in path order yields the runs chronologically.
    """
    title_part, header_part, body_part, separator_part = range(4)
    spark = body_df.sparkSession
    template_rows = [
        (section_index, part, line)
        for section_index, (section, columns) in enumerate(headers.items(), start=1)
        for part, line in (
            (title_part, f"table {section}"),
            (header_part, ",".join(columns)),
            (separator_part, ""),
        )
    ]
    section_index = array_position(lit(list(headers)), col("section"))
    lines_df = body_df.select(
        section_index.alias("place"), lit(body_part).alias("part"), "weight", "line"
    ).unionByName(
        create_local_df(spark, template_rows, "place bigint, part int, line string"),
        allowMissingColumns=True,
    )
    run_id = datetime.now(UTC).strftime("%Y%m%dT%H%M%S%f")
    lines_df.orderBy("place", "part", desc("weight"), "line").select("line").write.text(
        f"{path}/run={run_id}"
    )


def append_run_metrics(metrics_df: DataFrame, path: str) -> None:
    """Append metrics to a JSON run log with a ``recorded_at`` timestamp, keeping earlier entries."""
    metrics_df.withColumn("recorded_at", current_timestamp()).write.mode("append").json(
        path, ignoreNullFields=False
    )
