"""Helpers for two-stage aggregation of sketches."""

from pyspark.sql import Column
from pyspark.sql.functions import spark_partition_id

NUM_MERGE_GROUPS = 128


def merge_group_key() -> Column:
    """Return a grouping key that assigns each partition's sketch to one of ``NUM_MERGE_GROUPS`` partial merges.

    A large scan has hundreds of thousands of partitions, which yield too many sketches to merge in a single task.
    """
    return (spark_partition_id() % NUM_MERGE_GROUPS).alias("merge_group")
