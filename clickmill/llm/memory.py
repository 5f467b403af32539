"""Helpers that limit off-heap executor memory when processing full document texts."""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager
from functools import wraps

import pyarrow as pa
from pyspark.sql import SparkSession

from clickmill.session import with_settings

# The JVM and the Python worker hold several copies of a batch, and both retain the memory of their largest batch.
BATCH_BYTES = 2 << 20

BatchTransform = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager:
    """Limit Arrow batches sent to Python to ``BATCH_BYTES`` for jobs run in this context. Rows are never split."""
    return with_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES)}
    )


def returns_memory(step: BatchTransform) -> BatchTransform:
    """Release unused Arrow memory when ``step`` finishes, since its worker stays alive during later stages."""

    @wraps(step)
    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from step(batches)
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return wrapper
