"""Dictionary tables of devices, offers and connection types, derived from a market's clicks."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from clickmill.operators.ordering import (
    NumberedRows,
    get_first_per_key,
    add_row_numbers,
)

DEVICE_ATTRIBUTES = ("app_platform", "brand", "model", "os_version")

# An offer is an app that an advertiser promotes through a network.
OFFER_KEY = ("app_id", "advertiser_network_id", "advertiser_id")


def index_by_first_seen(df: DataFrame, key: str, order_col: str) -> NumberedRows:
    """Keep the first row per key by the unique ``order_col``, and assign a sequential ``idx`` in that order.

    Indices are stable: appending rows never changes an existing index.
    """
    return add_row_numbers(
        get_first_per_key(df, [key], [order_col]), [order_col], "idx"
    )


def build_device_dictionary(clicks: DataFrame) -> DataFrame:
    """Return each device's index, with the platform, brand, model and OS version from its first click."""
    devices = index_by_first_seen(
        clicks.select("device_id", "line_no", *DEVICE_ATTRIBUTES),
        "device_id",
        "line_no",
    )
    return devices.rows.select(
        "device_id", col("idx").alias("device_idx"), *DEVICE_ATTRIBUTES
    )


def build_connection_type_dictionary(clicks: DataFrame) -> DataFrame:
    """Return each connection type's index and first line number. Null is treated as its own type."""
    connection_types = index_by_first_seen(
        clicks.select("con_type", "line_no"), "con_type", "line_no"
    )
    return connection_types.rows.select(
        col("idx").cast("int"), "con_type", col("line_no").alias("first_line_no")
    )


def count_offer_clicks(clicks: DataFrame) -> DataFrame:
    """Count the clicks per offer as ``click_cnt``."""
    return clicks.groupBy(*OFFER_KEY).agg(count("*").alias("click_cnt"))
