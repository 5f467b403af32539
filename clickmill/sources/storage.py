"""Helpers for folders and small JSON documents on the cluster's shared file system."""

import json
import logging
import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from datetime import UTC, datetime
from functools import wraps
from itertools import batched
from typing import Any

from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

SHARED_FOLDER_CONFIG_KEY = "spark.checkpoint.dir"

# Scratch folders created in the innermost ``scratch_scope``, or None outside any scope.
_scope_folders: ContextVar[list | None] = ContextVar("scope_folders", default=None)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def iter_names(spark: SparkSession, folder: str) -> Iterator[str]:
    """Iterate over the entry names in a folder, skipping Spark's marker files. A missing folder yields nothing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    names = (status.getPath().getName() for status in statuses)
    return (name for name in names if not name.startswith(("_", ".")))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names from ``iter_names`` as a sorted list."""
    return sorted(iter_names(spark, folder))


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path within its file system, without scheme or host."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with scheme and host, so that it resolves the same way everywhere."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)


def write_text_chunks(
    spark: SparkSession, path: str, pieces: Iterable[str], *, replace: bool = True
) -> None:
    """Write text chunks to a single file, in batches to limit memory use."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, replace)
    try:
        for batch in batched(pieces, 10_000):
            stream.write("".join(batch).encode())
    finally:
        stream.close()


def concatenate_files(spark: SparkSession, folder: str, path: str) -> None:
    """Concatenate a folder's files in name order into one file, streaming them rather than loading them into memory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as output_stream:
        for name in list_names(spark, folder):
            source_fs, source_path = _resolve_hadoop_path(spark, f"{folder}/{name}")
            with closing(source_fs.open(source_path)) as input_stream:
                input_stream.transferTo(output_stream)


def write_document(
    spark: SparkSession, path: str, content: Any, *, replace: bool = True
) -> None:
    """Write a small document, such as settings, progress or metrics, as a single JSON file."""
    write_text_chunks(
        spark,
        path,
        [json.dumps(content, ensure_ascii=False, indent=1, default=str)],
        replace=replace,
    )


def read_json_document(spark: SparkSession, path: str) -> Any:
    """Parse a JSON file. Return None if it is missing or was left empty by an interrupted write."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        raw_bytes = stream.readAllBytes()
    finally:
        stream.close()
    return json.loads(raw_bytes) if raw_bytes else None


def read_latest_json_document(
    spark: SparkSession, folder: str
) -> tuple[str, Any] | None:
    """Return the name (without '.json') and content of a folder's last complete document in name order, or None.

    Recording each progress update in a new document lets a job recover from an interrupted write.
    """
    for name in reversed(list_names(spark, folder)):
        if (content := read_json_document(spark, f"{folder}/{name}")) is not None:
            return name.removesuffix(".json"), content
    return None


def read_required_json_document(spark: SparkSession, path: str) -> Any:
    """Parse a JSON file written by an upstream job, raising FileNotFoundError if it is missing or empty."""
    content = read_json_document(spark, path)
    if content is None:
        raise FileNotFoundError(
            f"{path} is missing or empty; run the job that writes it first"
        )
    return content


def report_metrics(spark: SparkSession, folder: str, name: str, figures: Any) -> None:
    """Log a job's metrics and save them alongside its output."""
    log.info("%s: %s", name, figures)
    write_document(spark, f"{folder}/reports/{name}.json", figures)


def get_minute_timestamp() -> str:
    """Return the current UTC time as yyyyMMdd_HHmm, for naming a run's outputs."""
    return datetime.now(UTC).strftime("%Y%m%d_%H%M")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, and set it as the checkpoint directory if there is none yet.

    Only a local-mode session may leave it unconfigured, in which case a temporary folder is used.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_CONFIG_KEY, None)
    if sc.getCheckpointDir() is None:
        if folder is None and not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {SHARED_FOLDER_CONFIG_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(folder or tempfile.mkdtemp(prefix="clickmill-"))
    return folder or sc.getCheckpointDir()


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder that is deleted when the enclosing ``scratch_scope`` exits, or else on application exit."""
    folder = new_folder(spark, "scratch")
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    if (tracked_folders := _scope_folders.get()) is None:
        fs.deleteOnExit(hadoop_path)
    else:
        tracked_folders.append((fs, hadoop_path))
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders that this thread created inside the block."""
    token = _scope_folders.set(tracked_folders := [])
    try:
        yield
    finally:
        _scope_folders.reset(token)
        for fs, hadoop_path in tracked_folders:
            fs.delete(hadoop_path, True)


@contextmanager
def rolling_checkpoints(spark: SparkSession) -> Iterator[Callable[[RDD], RDD]]:
    """Yield a function that caches an iterative job's state RDD and checkpoints it to the shared folder.

    Each checkpoint is deleted once the next one is complete. The last one is deleted when the block exits.
    """
    get_shared_folder(spark)
    checkpoints = []

    def release_oldest() -> None:
        rdd, (fs, hadoop_path) = checkpoints.pop(0)
        rdd.unpersist()
        fs.delete(hadoop_path, True)

    def checkpoint(rdd: RDD) -> RDD:
        rdd = rdd.mapPartitions(iter).persist(StorageLevel.MEMORY_AND_DISK)
        rdd.checkpoint()
        rdd.count()
        checkpoints.append((rdd, _resolve_hadoop_path(spark, rdd.getCheckpointFile())))
        if len(checkpoints) > 1:
            release_oldest()
        return rdd

    try:
        yield checkpoint
    finally:
        while checkpoints:
            release_oldest()


def _store(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.mode("append").parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to a scratch table that survives executor loss, and read it back.

    This truncates the lineage, gives the optimiser accurate size statistics and allows column pruning.
    """
    return _store(rows, create_scratch_folder(rows.sparkSession))


def frees_scratch(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an operator to materialize its result and delete its intermediate scratch tables."""

    @wraps(operator)
    def wrapper(rows: DataFrame, *args, **kwargs) -> DataFrame:
        folder = create_scratch_folder(rows.sparkSession)
        with scratch_scope():
            return _store(operator(rows, *args, **kwargs), folder)

    return wrapper
