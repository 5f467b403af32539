"""Read input tables and manage the Parquet tables that jobs maintain."""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickmill import schemas
from clickmill.sources import storage

# Prefix that marks an input source as a namespace in the session catalog, e.g. 'catalog:ads'.
CATALOG_PREFIX = "catalog:"

# Below this average row count, small files cost more to write and open than the shuffle that avoids them.
MIN_FILE_ROWS = 1000

# Each write task sorts its rows by partition. This many clicks take about 220 MB to sort, and do not spill.
MAX_SORTED_ROWS = 500_000

# Every write split scans the full input, so data that needs more splits than this is shuffled instead.
MAX_WRITE_SPLITS = 8

WRITE_SPLIT_SETTINGS = {
    # Otherwise Spark merges co-partitioned splits, such as those of a bucketed table, back into the same tasks.
    "spark.sql.unionOutputPartitioning": "false",
    # The JVM does not JIT-compile methods above this size, which would slow the scan of a split with a long filter.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def get_table_locations(source: str, *names: str) -> dict[str, str]:
    """Map each input table to its path in a folder, or to its qualified name in a catalog namespace."""
    if source.startswith(CATALOG_PREFIX):
        return {name: f"{source.removeprefix(CATALOG_PREFIX)}.{name}" for name in names}
    return {name: f"{source}/{name}.parquet" for name in names}


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, from ``<source>/<name>.parquet`` or 'catalog:<namespace>'."""
    location = get_table_locations(source, name)[name]
    if source.startswith(CATALOG_PREFIX):
        return spark.table(location).to(to_struct_type(schemas.TABLES[name]))
    return spark.read.schema(schemas.TABLES[name]).parquet(location)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame that has size statistics for the optimiser and needs no Python workers."""
    struct = to_struct_type(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def to_struct_type(schema: str | StructType) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and read it back."""
    table = StoredTable(rows.sparkSession, path, rows.schema, tuple(partition_by))
    table.replace(rows)
    return table.read()


def plan_write_splits(
    rows: DataFrame, partition_index: Column, spread_by: Sequence[str]
) -> list[Column]:
    """Return filters that divide the rows into splits writable without a shuffle. Each row matches exactly one.

    A Parquet row group goes to a single task regardless of the input split size, and may be too large to sort in
    memory. It is then read by one task per write split. Output partitions are assigned to splits round-robin by
    ``partition_index``, and are subdivided by a hash of ``spread_by`` only if one would exceed half a split. Returns
    an empty list if a shuffle is preferable, because splitting would produce small files or need too many scans.
    """
    partition_index = coalesce(partition_index, lit(0))
    assignments_df = rows.select(
        spark_partition_id().alias("task"), partition_index.alias("folder")
    )
    tasks = assignments_df.groupBy("task", "folder").count().groupBy("task")
    tasks = tasks.agg(
        F.sum("count").alias("rows"),
        count("*").alias("files"),
        F.max("count").alias("largest"),
    )
    stats_df = tasks.agg(
        F.max("rows"), F.max("largest"), F.sum("rows") / F.sum("files")
    )
    max_task_rows, max_file_rows, mean_file_rows = stats_df.fillna(1).first()

    num_splits = math.ceil(max_task_rows / MAX_SORTED_ROWS)
    num_buckets = min(math.ceil(2 * max_file_rows / MAX_SORTED_ROWS), num_splits)
    if num_splits > MAX_WRITE_SPLITS or mean_file_rows / num_buckets < MIN_FILE_ROWS:
        return []
    bucket = pmod(xxhash64(*spread_by), num_buckets) if num_buckets > 1 else 0
    return [
        pmod(partition_index + bucket, num_splits) == split
        for split in range(num_splits)
    ]


def read_in_splits(rows: DataFrame, shares: Sequence[Column]) -> DataFrame:
    """Union the splits from ``plan_write_splits``, so that each gets its own tasks under ``WRITE_SPLIT_SETTINGS``."""
    return reduce(DataFrame.union, map(rows.where, shares)) if len(shares) > 1 else rows


@dataclass(frozen=True)
class StoredTable:
    """A Parquet table with a declared schema. A table that has never been written reads as empty.

    A *partition* is a value of the first ``partition_by`` column, usually a day. With ``order_by``, the rows of
    each partition are sorted across its files. Set ``gather`` on tables with hundreds of partition folders to
    rebalance by partition before writing, so that tasks do not each leave a small file in every folder.
    ``compression`` defaults to the session's codec.
    """

    spark: SparkSession
    path: str
    schema: str | StructType
    partition_by: tuple[str, ...] = ()
    order_by: tuple[str, ...] = ()
    gather: bool = False
    compression: str | None = None

    @property
    def columns(self) -> list[str]:
        return to_struct_type(self.schema).names

    def partitions(self) -> list[str]:
        """Return the stored partition values as strings, sorted lexicographically."""
        return [
            folder.partition("=")[2]
            for folder in storage.list_names(self.spark, self.path)
        ]

    def days(self) -> list[date]:
        """Return the stored days of a table partitioned by day, oldest first."""
        return list(map(date.fromisoformat, self.partitions()))

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read the whole table or only ``partitions``. The rest are excluded from file listing and size statistics."""
        if partitions is None:
            folders = [self.path] if storage.exists(self.spark, self.path) else []
        else:
            folders = self._folders(partitions)
        if not folders:
            return create_local_df(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*folders).select(self.columns)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the whole table."""
        self._writer(rows).mode("overwrite").option(
            "partitionOverwriteMode", "static"
        ).parquet(self.path)

    def replace_touched(self, rows: DataFrame) -> None:
        """Overwrite only the leaf partitions present in ``rows`` (dynamic partition overwrite)."""
        self._writer(rows).mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).parquet(self.path)

    def replace_partitions(self, rows: DataFrame, partitions: Iterable) -> None:
        """Fully overwrite the given partitions with ``rows``, keeping all others.

        Spark's dynamic overwrite skips a day or hour partition that no longer has any rows. Such a folder
        is detected by its stale files after the write, and is overwritten with an empty DataFrame.
        """
        folders = self._folders(partitions)
        for _ in self.partition_by[1:]:
            folders = [
                f"{parent}/{name}"
                for parent in folders
                for name in storage.list_names(self.spark, parent)
            ]
        previous_files = {
            folder: next(storage.iter_names(self.spark, folder), None)
            for folder in folders
        }
        self.replace_touched(rows)
        for folder, name in previous_files.items():
            if name and storage.exists(self.spark, f"{folder}/{name}"):
                empty_df = create_local_df(self.spark, [], self.schema).drop(
                    *self.partition_by
                )
                empty_df.write.mode("overwrite").parquet(folder)

    def empty_partitions(self, partitions: Iterable) -> None:
        """Truncate the given partitions."""
        if partitions := list(partitions):
            self.replace_partitions(
                create_local_df(self.spark, [], self.schema), partitions
            )

    def _folders(self, partitions: Iterable) -> list[str]:
        folder_names = {f"{self.partition_by[0]}={value}" for value in partitions}
        return [
            f"{self.path}/{name}"
            for name in storage.list_names(self.spark, self.path)
            if name in folder_names
        ]

    def _laid_out(self, rows: DataFrame) -> DataFrame:
        struct = to_struct_type(self.schema)
        rows = rows.select(struct.names).to(struct)
        if self.order_by:
            return rows.orderBy(*self.partition_by, *self.order_by)
        # Unlike repartition, rebalance splits a skewed partition across multiple tasks.
        return rows.hint("rebalance", *self.partition_by) if self.gather else rows

    def _writer(self, rows: DataFrame):
        writer = self._laid_out(rows).write.partitionBy(*self.partition_by)
        return (
            writer.option("compression", self.compression)
            if self.compression
            else writer
        )
