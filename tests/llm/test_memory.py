"""Tests that Arrow batches sent to Python workers are size-limited without truncating or dropping texts."""

import pyarrow as pa
import pyarrow.compute as pc

from clickmill.llm.memory import BATCH_BYTES, returns_memory, limit_arrow_batch_size


def test_batch_size_limit_is_scoped_to_context_and_does_not_truncate(spark):
    typical_length = 50_000
    max_length = 2 * BATCH_BYTES
    texts_df = spark.range(200, numPartitions=1).selectExpr(
        f"repeat('x', if(id = 0, {max_length}, {typical_length})) AS text"
    )

    @returns_memory
    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch(
                {"size": [pc.sum(pc.binary_length(batch["text"])).as_py()]}
            )

    def collect_batch_sizes() -> list[int]:
        return [
            size
            for (size,) in texts_df.mapInArrow(measure_batches, "size bigint").collect()
        ]

    with limit_arrow_batch_size(spark):
        first_size, *other_sizes = collect_batch_sizes()
    assert (
        first_size == max_length
        and max(other_sizes) <= BATCH_BYTES + typical_length
        and sum(other_sizes) == 199 * typical_length
    )
    assert collect_batch_sizes() == [max_length + 199 * typical_length]
