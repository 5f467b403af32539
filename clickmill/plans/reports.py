"""CSV data profiling reports for the raw dump, a market's clicks and the app catalog."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit

from clickmill import schemas
from clickmill.functions.labels import click_label
from clickmill.functions.text import to_integer
from clickmill.operators import apps, cleaning, profiles
from clickmill.sources import sinks
from clickmill.sources.storage import materialize
from clickmill.sources.tables import create_local_df

DISTINCT_SECTION = "distinct_counts"


def _build_profile_sections(
    value_counts: DataFrame,
    distinct_counts: DataFrame,
    fields: Sequence[str],
    measures: Sequence[str],
) -> tuple[DataFrame, dict[str, Sequence[str]]]:
    """Return the rows and headers for a distinct-count section followed by one section per field."""
    distinct_columns = ("field_name", "distinct_cnt")
    value_columns = ("field_value", *measures)
    report_rows = sinks.build_report_rows(
        distinct_counts, lit(DISTINCT_SECTION), col("distinct_cnt"), distinct_columns
    ).union(
        sinks.build_report_rows(
            value_counts, col("field_name"), col("row_cnt"), value_columns
        )
    )
    return report_rows, {
        DISTINCT_SECTION: distinct_columns,
        **dict.fromkeys(fields, value_columns),
    }


def _profile_clicks(
    df: DataFrame, fields: Sequence[str], top: int, distinct_cap: int, path: str
) -> DataFrame:
    value_counts = materialize(profiles.value_counts(df, fields))
    distinct_counts = profiles.count_distinct_values(value_counts, distinct_cap)
    local_distinct_counts = create_local_df(
        df.sparkSession, distinct_counts.take(len(fields)), distinct_counts.schema
    )
    profile = materialize(profiles.get_frequent_values(value_counts, top))
    sinks.append_report(
        *_build_profile_sections(
            profile, local_distinct_counts, fields, ["row_cnt", "conv_cnt"]
        ),
        path,
    )
    return profile.join(broadcast(local_distinct_counts), "field_name")


def write_export_profile(
    lines: DataFrame, path: str, top: int = 100, distinct_cap: int = 1000
) -> DataFrame:
    """Profile all 29 fields of the raw dump, append the profile to a report, and return it."""
    label = click_label(*(to_integer(col(name)) for name in schemas.CONVERSION_FIELDS))
    labelled = cleaning.parse_export(lines).withColumn("label", label)
    return _profile_clicks(labelled, schemas.EXPORT_FIELDS, top, distinct_cap, path)


def write_market_profile(
    clicks: DataFrame, path: str, top: int = 1000, distinct_cap: int = 100_000
) -> DataFrame:
    """Profile all 15 fields of one country's clicks, append the profile to a report, and return it."""
    fields = (
        cleaning.format_field(clicks, name).alias(name)
        for name in schemas.MARKET_FIELDS
    )
    labelled = clicks.select(*fields, click_label().alias("label"))
    return _profile_clicks(labelled, schemas.MARKET_FIELDS, top, distinct_cap, path)


def write_catalog_report(catalog: DataFrame, path: str) -> DataFrame:
    """Append app counts by platform and category, plus per-field value counts, to a report; return the app counts."""
    app_counts = materialize(apps.build_catalog_report(catalog))
    section = col("section")
    # The prefix avoids a name collision between the apps-per-category section and the category field's section.
    headers = {
        f"apps_per_{name}": (*keys, "app_cnt")
        for name, keys in apps.REPORT_SECTIONS.items()
    }
    section_dfs = [
        sinks.build_report_rows(
            app_counts.filter(section == name),
            lit(title),
            col("app_cnt"),
            headers[title],
        )
        for name, title in zip(apps.REPORT_SECTIONS, headers)
    ]

    normalized = apps.normalize_catalog(catalog)
    fields = (
        cleaning.format_field(normalized, name).alias(name)
        for name in apps.CATALOG_FIELDS
    )
    unlabelled = normalized.select(*fields, lit(0).alias("label"))
    value_counts = materialize(profiles.value_counts(unlabelled, apps.CATALOG_FIELDS))
    field_rows, field_headers = _build_profile_sections(
        value_counts,
        profiles.count_distinct_values(value_counts),
        apps.CATALOG_FIELDS,
        ["row_cnt"],
    )
    sinks.append_report(
        reduce(DataFrame.union, [*section_dfs, field_rows]),
        headers | field_headers,
        path,
    )
    return app_counts
