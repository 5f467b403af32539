"""Read landing folders as streams, and replay historical data through a streaming job.

Every streaming job has a ``start`` method that takes its input streams and Spark's trigger options, and
checkpoints under its own root folder. On restart, it resumes from that checkpoint.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_seconds, unix_date
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from clickmill import schemas
from clickmill.days import ONE_DAY, get_day_range
from clickmill.functions import draws
from clickmill.session import with_settings
from clickmill.sources import storage

REPLAY_PARTS = 3

# Weeks of clicks or device pairs do not fit on the heap, so keep state on disk in RocksDB.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}

STATE_ROWS_PER_PARTITION = 20_000_000

_SECONDS_PER_DAY = 86400


def read_landing_stream(
    spark: SparkSession, folder: str, table: str, max_files: int | None = None
) -> DataFrame:
    """Stream the Parquet files that land in ``folder``, using the declared schema of ``table``."""
    reader = spark.readStream.schema(schemas.TABLES[table])
    return (
        reader.option("maxFilesPerTrigger", max_files) if max_files else reader
    ).parquet(folder)


def start(
    writer: DataStreamWriter, root: str, trigger: Mapping[str, object]
) -> StreamingQuery:
    """Start a query that checkpoints under ``root``. The default trigger, ``availableNow``, stops once caught up."""
    triggered_writer = writer.trigger(**(trigger or {"availableNow": True}))
    return triggered_writer.option("checkpointLocation", f"{root}/progress").start()


def start_stateful_query(
    df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    root: str,
    trigger: Mapping[str, object],
    num_partitions: int | None,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query that calls ``process_batch``, with RocksDB state in ``num_partitions`` partitions."""
    shuffle_settings = (
        {"spark.sql.shuffle.partitions": str(num_partitions)} if num_partitions else {}
    )
    with with_settings(df.sparkSession, STATE_STORE_SETTINGS | shuffle_settings):
        return start(df.writeStream.foreachBatch(process_batch), root, trigger)


def estimate_state_partitions(history_df: DataFrame) -> int:
    """Return a partition count sufficient for the cluster's cores and for a state the size of ``history_df``."""
    return max(
        history_df.sparkSession.sparkContext.defaultParallelism,
        history_df.count() // STATE_ROWS_PER_PARTITION,
    )


def to_utc_midnight(day: Column) -> Column:
    """Convert a date to its UTC midnight timestamp, for use as an event time."""
    return timestamp_seconds(unix_date(day).cast("bigint") * _SECONDS_PER_DAY)


def build_date_range_filters(
    df: DataFrame, num_parts: int = REPLAY_PARTS
) -> list[Column]:
    """Return filters for consecutive date ranges that evenly divide the days of ``df``. The outer two are open-ended."""
    day_range = get_day_range(df)
    if day_range is None or num_parts == 1:
        return [lit(True)]
    day = col("ymd")
    bounds = [
        day_range.first + (len(day_range) * part // num_parts) * ONE_DAY
        for part in range(1, num_parts)
    ]
    return [
        day < bounds[0],
        *((day >= lower) & (day < upper) for lower, upper in pairwise(bounds)),
        day >= bounds[-1],
    ]


def build_line_no_filters(num_parts: int = REPLAY_PARTS) -> list[Column]:
    """Return filters that split all rows by ``line_no`` into parts of roughly equal size."""
    return [
        draws.below(num_parts, "replay", "line_no") == part for part in range(num_parts)
    ]


def replay_history(
    start_job: Callable[..., StreamingQuery],
    tables: Mapping[str, DataFrame],
    filters: Sequence[Column],
    folder: str,
) -> None:
    """Backfill a new streaming job from historical data, one filter at a time.

    For each filter, the matching rows of ``tables`` are appended unchanged to their landing folders under ``folder``,
    and the job runs until it has caught up. Live files can then land in the same folders.
    """
    spark = next(iter(tables.values())).sparkSession
    for name in tables:
        storage.make_folder(spark, f"{folder}/{name}")
    streams = [read_landing_stream(spark, f"{folder}/{name}", name) for name in tables]
    for condition in filters:
        for name, df in tables.items():
            df.filter(condition).write.mode("append").parquet(f"{folder}/{name}")
        start_job(*streams).awaitTermination()
