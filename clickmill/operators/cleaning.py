"""Parse and clean delimited text lines into one country's clicks.

Inputs have ``line_no`` and ``line`` columns. Except for the audit and the device list, all transformations are
stateless and row-wise, so they work on both streaming and batch DataFrames.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    get,
    lit,
    replace,
    size,
    when,
)

from clickmill import schemas
from clickmill.functions import text

COUNTRY = "sau"

# Replacements for the literal string 'null' in the raw export. Fields not listed here keep it.
NULL_REPLACEMENTS = {
    "advertiser_network_id": "0",
    "advertiser_id": "0",
    "app_platform": "0",
    "con_type": "0",
    "install_conversion": "0",
    "event_conversion": "0",
    "brand": "",
    "model": "",
    "app_id": "",
    "os_version": "",
    "media_bundle": "",
}


def _split_fields(lines: DataFrame, separator: str) -> DataFrame:
    return lines.select(
        "line_no",
        text.pushdown_barrier(text.split_line(col("line"), separator)).alias("fields"),
    )


def parse_delimited(
    lines: DataFrame, field_names: Sequence[str], separator: str
) -> DataFrame:
    """Parse stripped, lowercased lines into one string column per field, dropping lines with the wrong field count."""
    well_formed = _split_fields(lines, separator).filter(
        size("fields") == len(field_names)
    )
    return well_formed.selectExpr(
        "line_no",
        *(f"get(fields, {i}) AS `{name}`" for i, name in enumerate(field_names)),
    )


def parse_export(lines: DataFrame) -> DataFrame:
    """Parse the well-formed lines of the raw click export into 29 string columns, filling in missing values."""
    filled_cols = {
        name: when(col(name) == text.NULL_TEXT, replacement).otherwise(col(name))
        for name, replacement in NULL_REPLACEMENTS.items()
    }
    return parse_delimited(
        lines, schemas.EXPORT_FIELDS, schemas.EXPORT_SEPARATOR
    ).withColumns(filled_cols)


def extract_market_rows(lines: DataFrame, country: str = COUNTRY) -> DataFrame:
    """Filter to one country and select the 15 fields used downstream, leaving their whitespace and commas intact."""
    df = parse_export(lines).filter(col("country") == country.lower())
    return df.select("line_no", *schemas.MARKET_FIELDS)


def sanitize_fields(df: DataFrame) -> DataFrame:
    """Strip each field and replace commas with periods, so the rows can be written as unquoted CSV."""
    comma, period = lit(","), lit(".")
    return df.withColumns(
        {
            name: replace(text.strip(col(name)), comma, period)
            for name in schemas.MARKET_FIELDS
        }
    )


def clean_market(lines: DataFrame, country: str = COUNTRY) -> DataFrame:
    """Extract one country's rows from the raw export as 15 sanitized string fields."""
    return sanitize_fields(extract_market_rows(lines, country))


def get_market_devices(df: DataFrame) -> DataFrame:
    """Return the distinct device ids in the output of ``extract_market_rows``, without further normalization."""
    return df.select("device_id").distinct()


def cast_fields(df: DataFrame) -> DataFrame:
    """Cast cleaned string fields to their types. Invalid integers become null; rows without a valid day are dropped."""
    integer_cols = {
        name: text.to_integer(col(name))
        for name in schemas.INTEGER_FIELDS
        if name in df.columns
    }
    return df.withColumns({**integer_cols, "ymd": text.to_day(col("ymd"))}).filter(
        col("ymd").isNotNull()
    )


def parse_candidates(lines: DataFrame) -> DataFrame:
    """Parse the well-formed lines of an unlabeled scoring candidates file, using the same column types as clicks."""
    return cast_fields(parse_delimited(lines, schemas.CANDIDATE_FIELDS, ","))


def format_field(df: DataFrame, name: str) -> Column:
    """Format a typed column for text output: dates as yyyyMMdd and nulls as empty strings."""
    is_date = df.schema[name].dataType.typeName() == "date"
    return coalesce(
        text.format_day(col(name)) if is_date else col(name).cast("string"), lit("")
    )


def to_csv_lines(df: DataFrame, field_names: Sequence[str]) -> DataFrame:
    """Serialize the given fields of each row into an unquoted, comma-separated ``line`` column."""
    return df.select(
        concat_ws(",", *(format_field(df, name) for name in field_names)).alias("line")
    )


def audit_export(lines: DataFrame, country: str = COUNTRY) -> DataFrame:
    """Count all export lines by outcome ('kept', 'other_country' or 'malformed') and number of fields."""
    field_cnt = size("fields")
    outcome = (
        when(field_cnt != len(schemas.EXPORT_FIELDS), "malformed")
        .when(
            get("fields", schemas.EXPORT_FIELDS.index("country")) == country.lower(),
            "kept",
        )
        .otherwise("other_country")
    )
    return (
        _split_fields(lines, schemas.EXPORT_SEPARATOR)
        .groupBy(outcome.alias("outcome"), field_cnt.alias("field_cnt"))
        .agg(count("*").alias("line_cnt"), F.min("line_no").alias("first_line_no"))
    )
