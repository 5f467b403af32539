"""Spark catalog tables used as job inputs and outputs."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import array, col, collect_set

from clickmill.sources import storage
from clickmill.sources.tables import (
    CATALOG_PREFIX,
    StoredTable,
    to_struct_type,
    get_table_locations,
)


def ensure_namespace(spark: SparkSession, namespace: str, location: str) -> None:
    """Create the namespace at ``location`` if it does not exist."""
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION {{at}}",
        at=storage.qualify_path(spark, location),
    )


def register_inputs(
    spark: SparkSession,
    folder: str,
    names: Sequence[str],
    namespace: str,
    location: str,
) -> str:
    """Register a folder's inputs as external tables in ``namespace``, and return it as a table source string."""
    ensure_namespace(spark, namespace, location)
    for name, path in get_table_locations(
        storage.qualify_path(spark, folder), *names
    ).items():
        spark.catalog.createTable(f"{namespace}.{name}", path, "parquet")
        if any(
            column.isPartition
            for column in spark.catalog.listColumns(f"{namespace}.{name}")
        ):
            spark.catalog.recoverPartitions(f"{namespace}.{name}")
    return CATALOG_PREFIX + namespace


@dataclass(frozen=True)
class CatalogTable(StoredTable):
    """A ``StoredTable`` whose ``path`` is a catalog table name. An empty table is created if none exists.

    Partition columns must be non-null dates or numbers.
    """

    def __post_init__(self):
        partitioning = (
            f"PARTITIONED BY ({', '.join(self.partition_by)})"
            if self.partition_by
            else ""
        )
        compression = f", compression '{self.compression}'" if self.compression else ""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.path} ({to_struct_type(self.schema).toDDL()}) USING parquet "
            f"OPTIONS (partitionOverwriteMode 'dynamic'{compression}) {partitioning}"
        )

    def partitions(self) -> list[str]:
        return sorted({top_level for top_level, *_ in self._innermost()})

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        rows = self.spark.table(self.path).select(self.columns)
        return (
            rows
            if partitions is None
            else rows.filter(col(self.partition_by[0]).isin(list(partitions)))
        )

    def replace(self, rows: DataFrame) -> None:
        self._overwrite(rows, self._innermost())

    def replace_touched(self, rows: DataFrame) -> None:
        self._overwrite(rows, set())

    def replace_partitions(self, rows: DataFrame, partitions: Iterable) -> None:
        target_partitions = set(map(str, partitions))
        self._overwrite(
            rows,
            {values for values in self._innermost() if values[0] in target_partitions},
        )

    def _innermost(self) -> set[tuple[str, ...]]:
        partition_rows = (
            self.spark.sql(f"SHOW PARTITIONS {self.path}").collect()
            if self.partition_by
            else []
        )
        return {
            tuple(level.partition("=")[2] for level in name.split("/"))
            for (name,) in partition_rows
        }

    def _overwrite(
        self, rows: DataFrame, stale_partitions: set[tuple[str, ...]]
    ) -> None:
        """Overwrite the partitions present in ``rows``, then truncate any ``stale_partitions`` not written to."""
        rows = self._laid_out(rows).select(self.spark.table(self.path).columns)
        observation = Observation()
        if stale_partitions:
            values = array(*(col(name).cast("string") for name in self.partition_by))
            rows = rows.observe(observation, collect_set(values).alias("written"))
        rows.write.insertInto(self.path, overwrite=True)

        nulls = ", ".join(
            "NULL" for name in self.columns if name not in self.partition_by
        )
        for values in stale_partitions and stale_partitions - set(
            map(tuple, observation.get.get("written", []))
        ):
            partition_spec = ", ".join(
                f"{name} = '{value}'" for name, value in zip(self.partition_by, values)
            )
            self.spark.sql(
                f"INSERT OVERWRITE {self.path} PARTITION ({partition_spec}) SELECT {nulls} WHERE false"
            )
