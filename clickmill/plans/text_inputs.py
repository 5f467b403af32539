"""Parse the numbered lines of a cleaned country file or an app table dump into typed input rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, size, split, when
from pyspark.sql.types import StringType, StructField, StructType

from clickmill import schemas
from clickmill.functions.text import NULL_TEXT
from clickmill.operators import cleaning
from clickmill.sources import sinks, storage

# Numeric dump columns that stay null when missing, because 0 is a valid value for them.
_NULLABLE_NUMERIC_COLUMNS = ("category_id",)


def read_market_file(lines: DataFrame, folder: str) -> DataFrame:
    """Parse a 15-field country file into the 'market_clicks' schema, dropping lines without a valid date.

    Lines with the wrong field count are written to ``folder``, along with the input and output row counts.
    """
    is_malformed = size(split("line", ",")) != len(schemas.MARKET_FIELDS)
    sinks.write_csv(
        lines.filter(is_malformed).select("line_no", "line"),
        f"{folder}/malformed_lines",
        header=True,
    )
    clicks = cleaning.cast_fields(
        cleaning.parse_delimited(lines, schemas.MARKET_FIELDS, ",")
    )
    return _store_and_report_counts(clicks, lines, folder, "market")


def read_dump(lines: DataFrame, table: str, folder: str) -> DataFrame:
    """Parse the complete lines of an 'app_catalog' or 'app_ranks' dump, lowercased, into that table's schema.

    Missing strings default to '' and missing numbers to 0, except in ``_NULLABLE_NUMERIC_COLUMNS``. Input and
    output row counts are reported in ``folder``.
    """
    _, *fields = StructType.fromDDL(schemas.TABLES[table])
    parsed = cleaning.parse_delimited(
        lines, [field.name for field in fields], schemas.EXPORT_SEPARATOR
    )
    return _store_and_report_counts(
        parsed.select(col("line_no").alias("row_no"), *map(_parse_dump_field, fields)),
        lines,
        folder,
        table,
    )


def _parse_dump_field(field: StructField) -> Column:
    fill_value = (
        ""
        if field.dataType == StringType()
        else None if field.name in _NULLABLE_NUMERIC_COLUMNS else "0"
    )
    filled = when(col(field.name) == NULL_TEXT, fill_value).otherwise(col(field.name))
    return filled.try_cast(field.dataType).alias(field.name)


def _store_and_report_counts(
    df: DataFrame, lines: DataFrame, folder: str, name: str
) -> DataFrame:
    materialized = storage.materialize(df)
    metrics = {"rows_read": lines.count(), "rows_kept": materialized.count()}
    storage.report_metrics(df.sparkSession, folder, f"{name}_lines", metrics)
    return materialized
