"""Spark session configuration and helpers for broadcasting objects and running actions concurrently."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Over TCP, each Python task waits 40 ms for a delayed ACK, which adds up in iterative jobs. Clusters can use
# this setting too if their temp directory path fits within the Unix domain socket path length limit.
LOCAL_SETTINGS = {"spark.python.unix.domain.socket.enabled": "true"}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to ``spark-submit``."""
    local_conf = LOCAL_SETTINGS if (master or "").startswith("local") else {}
    builder = SparkSession.builder.appName("clickmill").config(
        map={**DEFAULT_SETTINGS, **local_conf, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def with_max_partition_bytes(
    spark: SparkSession, max_bytes: int
) -> AbstractContextManager[None]:
    """Temporarily cap ``spark.sql.files.maxPartitionBytes`` at ``max_bytes``."""
    exceeds_cap = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes() > max_bytes
    )
    return with_settings(
        spark,
        {"spark.sql.files.maxPartitionBytes": str(max_bytes)} if exceeds_cap else {},
    )


def broadcast_with_code(spark: SparkSession, value: Result) -> Callable[[], Result]:
    """Broadcast an object and its code with cloudpickle. Return a getter that deserializes it once per worker."""
    broadcast = spark.sparkContext.broadcast({"packed": cloudpickle.dumps(value)})

    def get_value() -> Result:
        if "unpacked" not in broadcast.value:
            broadcast.value["unpacked"] = pickle.loads(broadcast.value["packed"])
        return broadcast.value["unpacked"]

    return get_value


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]], max_workers: int = 8
) -> list[Result]:
    """Run independent Spark actions in a thread pool and return their results in input order."""
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
