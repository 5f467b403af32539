"""Conversion label definitions.

The warehouse and the per-country files use different rules, and both are supported. A reversed install (-1)
is not a conversion in the warehouse, whereas the files count any non-zero total.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, zeroifnull


def net_conversions() -> Column:
    """Return the sum of a callback's install and in-app event flags, or null if either is null."""
    return col("install_conversion").cast("bigint") + col("event_conversion")


def is_conversion() -> Column:
    """Apply the warehouse rule: true if both flags are non-null and their sum is positive. Never null."""
    return coalesce(net_conversions() > 0, lit(False))


def click_label(
    install_col: Column | str = "install_conversion",
    event_col: Column | str = "event_conversion",
) -> Column:
    """Apply the per-country file rule: 1 if the sum of the flags is non-zero, else 0. Nulls count as 0."""
    total = zeroifnull(install_col).cast("bigint") + zeroifnull(event_col)
    return (total != 0).cast("int")
