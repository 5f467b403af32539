"""Exactly-once upserts of micro-batches into a plain Parquet table."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set

from clickmill.sources import storage
from clickmill.sources.tables import StoredTable


def merge_batch(
    table: StoredTable,
    updates_df: DataFrame,
    batch_id: int,
    merge_fn: Callable[[DataFrame], DataFrame],
) -> None:
    """Upsert ``updates_df`` into the affected partitions. ``merge_fn`` reduces existing and new rows by key.

    Spark replays a batch if the query stopped before committing it, and merging it again would double-count
    its rows. The merged partitions are therefore staged next to the table, tagged with the batch ID, and only
    then copied in. A replayed batch finds the staged data and repeats only the copy.
    """
    spark = table.spark
    staging_dir = f"{table.path}_staged"
    incoming, merged = (
        StoredTable(spark, f"{staging_dir}/{name}", table.schema)
        for name in ("incoming", "merged")
    )
    if storage.read_json_document(spark, f"{staging_dir}/batch.json") != batch_id:
        incoming.replace(updates_df)
        affected_partitions = (
            incoming.read().agg(collect_set(table.partition_by[0])).first()[0]
        )
        merged.replace(merge_fn(incoming.read().union(table.read(affected_partitions))))
        storage.write_document(spark, f"{staging_dir}/batch.json", batch_id)
    table.replace_touched(merged.read())
