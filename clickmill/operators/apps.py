"""Lookup tables built from the app catalog and app store rankings, for enriching cleaned clicks."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, grouping, when

from clickmill.functions.text import lookup_key
from clickmill.operators.dictionaries import index_by_first_seen
from clickmill.operators.joins import join_dimension
from clickmill.operators.ordering import get_last_per_key

BYTES_PER_MB = 1024 * 1024

CATALOG_FIELDS = (
    "plat",
    "app_id",
    "category",
    "category_id",
    "rating_value",
    "price",
    "file_size",
)

# Grouping columns for each section of the catalog report.
REPORT_SECTIONS = {
    "platform": ("plat",),
    "category": ("category_id", "category"),
    "platcategory": ("plat", "category_id", "category"),
}


@dataclass(frozen=True)
class AppLookup:
    """The ``apps`` dimension table, with one row per platform and app, and its category index."""

    apps: DataFrame
    categories: DataFrame
    category_cnt: int


def normalize_catalog(catalog: DataFrame) -> DataFrame:
    """Normalize the catalog's text to match cleaned clicks, and fill null numeric columns other than ids with 0."""
    normalized = catalog.withColumns(
        {name: lookup_key(col(name)) for name in ("app_id", "category")}
    )
    return normalized.fillna(0, ["plat", "rating_value", "price", "file_size"])


def get_latest_apps(catalog: DataFrame) -> DataFrame:
    """Return ``category``, ``rate``, ``price`` and ``size_mb`` from the latest row for each platform and app."""
    return get_last_per_key(
        normalize_catalog(catalog), ["plat", "app_id"], ["row_no"]
    ).select(
        "plat",
        "app_id",
        "category",
        col("rating_value").alias("rate"),
        "price",
        F.round(col("file_size") / BYTES_PER_MB, 2).alias("size_mb"),
    )


def app_lookup(catalog: DataFrame) -> AppLookup:
    """Build the lookup from ``get_latest_apps``, encoding categories as ``category_idx`` in first-seen order."""
    indexed, sizes = index_by_first_seen(
        normalize_catalog(catalog).select("category", "row_no"), "category", "row_no"
    )
    categories = indexed.select(
        "category", col("idx").cast("int").alias("category_idx")
    )
    apps = join_dimension(get_latest_apps(catalog), categories, ["category"])
    return AppLookup(
        apps.select("plat", "app_id", "category_idx", "rate", "price", "size_mb"),
        categories,
        sizes[()],
    )


def rank_lookup(ranks: DataFrame) -> DataFrame:
    """Return ``app_rank`` from the latest row for each country and app, or 0 if it is null in that row."""
    normalized = ranks.withColumns(
        {name: lookup_key(col(name)) for name in ("country", "app_id")}
    )
    latest = get_last_per_key(normalized, ["country", "app_id"], ["row_no"])
    return latest.select("country", "app_id", "app_rank").fillna({"app_rank": 0})


def build_catalog_report(catalog: DataFrame) -> DataFrame:
    """Count catalog rows by platform, by category and by both, in a single aggregation."""
    section = (
        when(grouping("category") == 1, "platform")
        .when(grouping("plat") == 1, "category")
        .otherwise("platcategory")
    )
    keys = REPORT_SECTIONS["platcategory"]
    grouped = normalize_catalog(catalog).groupingSets(
        [list(cols) for cols in REPORT_SECTIONS.values()], *keys
    )
    return grouped.agg(section.alias("section"), count("*").alias("app_cnt")).select(
        "section", *keys, "app_cnt"
    )
