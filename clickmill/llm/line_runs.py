"""Store the hashes of all lines seen so far as an LSM tree of sorted runs (O'Neil, Cheng, Gawlick and O'Neil, 1996).

Each run is a Parquet table bucketed and sorted by hash, so a sort-merge join can read it without a shuffle. Only the
new batch is shuffled. Runs are immutable, and no hash appears in more than one live run.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.operators.joins import shuffle_partitions
from clickmill.sources import storage
from clickmill.sources.tables import create_local_df

# A 128-bit hash in two 64-bit halves, since a single 64-bit hash would collide on a large corpus.
LINE_HASH_COLUMNS = ["hash_high", "hash_low"]

_RUN_SCHEMA = "hash_high bigint, hash_low bigint, doc_key bigint"


class LineHashStore:
    """Maps each line hash to its owner: the largest ``doc_key`` with that line in the first batch that contained it.

    When a level reaches ``runs_per_level`` runs, they are compacted into one run on the next level. A batch is
    committed once its manifest is written, so an interrupted job can reopen the store and retry it. Compacted runs
    remain on disk for readers of older manifests; ``levels`` lists the live runs.
    """

    def __init__(self, spark: SparkSession, path: str, runs_per_level: int = 3):
        if runs_per_level < 2:
            raise ValueError("a level needs room for at least two runs")
        self._spark = spark
        self._folder = path
        self._runs_per_level = runs_per_level
        empty_manifest = {"buckets": shuffle_partitions(spark), "levels": []}
        version, manifest = storage.read_latest_json_document(
            spark, f"{path}/manifests"
        ) or (0, empty_manifest)
        self._version = int(version)
        self._buckets = manifest["buckets"]
        self.levels: list[list[str]] = manifest["levels"]

    def add(self, lines: DataFrame) -> None:
        """Write a new run containing the batch's hashes that are not already in the store."""
        new_hashes = lines.groupBy(*LINE_HASH_COLUMNS).agg(
            F.max("doc_key").alias("doc_key")
        )
        for run in self._runs():
            new_hashes = new_hashes.join(
                run.hint("merge"), LINE_HASH_COLUMNS, "left_anti"
            )

        levels = [list(run_names) for run_names in [*self.levels, []]]
        pending_run = self._write(new_hashes)
        for run_names in levels:
            run_names.append(pending_run)
            if len(run_names) < self._runs_per_level:
                break
            merged = reduce(DataFrame.union, map(self._read, run_names))
            pending_run = self._write(
                merged.repartition(self._buckets, *LINE_HASH_COLUMNS)
            )
            run_names.clear()

        self.levels, self._version = (
            levels if levels[-1] else levels[:-1]
        ), self._version + 1
        manifest = {"buckets": self._buckets, "levels": self.levels}
        storage.write_document(
            self._spark, f"{self._folder}/manifests/{self._version:09}.json", manifest
        )

    def repeats(self, lines: DataFrame) -> DataFrame:
        """Filter already added lines to those owned by another document. Joining on ``doc_key`` too avoids hot keys."""
        owners = reduce(
            DataFrame.union, self._runs(), create_local_df(self._spark, [], _RUN_SCHEMA)
        )
        return lines.join(owners, [*LINE_HASH_COLUMNS, "doc_key"], "left_anti")

    def repeats_in_batch(self, lines: DataFrame) -> DataFrame:
        """Like ``repeats``, for a batch much smaller than the store. Sort-merge joins each run without shuffling it."""
        hashes = lines.select(*LINE_HASH_COLUMNS).distinct()
        owners = (
            hashes.join(run.hint("merge"), LINE_HASH_COLUMNS) for run in self._runs()
        )
        owners = storage.materialize(
            reduce(
                DataFrame.union, owners, create_local_df(self._spark, [], _RUN_SCHEMA)
            )
        )
        return lines.join(owners, [*LINE_HASH_COLUMNS, "doc_key"], "left_anti")

    def _runs(self) -> list[DataFrame]:
        return [
            self._read(run_name)
            for run_names in reversed(self.levels)
            for run_name in run_names
        ]

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name. Spark needs a catalog entry for bucketing, but only until the plan is built."""
        table_name = f"line_run_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {table_name}")

    def _write(self, run_df: DataFrame) -> str:
        with self._table_name() as table_name:
            writer = run_df.write.bucketBy(self._buckets, *LINE_HASH_COLUMNS).sortBy(
                *LINE_HASH_COLUMNS
            )
            writer.saveAsTable(
                table_name, "parquet", path=f"{self._folder}/runs/{table_name}"
            )
        return table_name

    def _read(self, run_name: str) -> DataFrame:
        bucket_cols = ", ".join(LINE_HASH_COLUMNS)
        with self._table_name() as table_name:
            self._spark.sql(
                f"CREATE TABLE {table_name} ({_RUN_SCHEMA}) USING parquet "
                f"CLUSTERED BY ({bucket_cols}) SORTED BY ({bucket_cols}) INTO {self._buckets} BUCKETS LOCATION {{location}}",
                location=f"{self._folder}/runs/{run_name}",
            )
            return self._spark.table(table_name)
