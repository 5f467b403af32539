"""JDBC reader for the business database. The caller always supplies the URL and credentials."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def read_database_table(
    spark: SparkSession,
    jdbc_options: Mapping[str, str],
    table: str,
    split_by: str | None = None,
    connections: int = 8,
) -> DataFrame:
    """Read a database table. ``jdbc_options`` holds Spark's JDBC options, such as ``url`` and ``user``.

    If ``split_by`` names a numeric or date column, the read is range-partitioned on it across parallel connections.
    """

    def load(**options: object) -> DataFrame:
        return spark.read.format("jdbc").options(**jdbc_options, **options).load()

    if split_by is None:
        return load(dbtable=table)
    low, high = load(
        query=f"SELECT MIN({split_by}) AS low, MAX({split_by}) AS high FROM {table}"
    ).first()
    if low is None:
        return load(dbtable=table)
    return load(
        dbtable=table,
        partitionColumn=split_by,
        lowerBound=low,
        upperBound=high,
        numPartitions=connections,
    )
