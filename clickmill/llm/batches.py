"""Vectorized helpers for a task's Arrow batches. Ragged data is stored as flat values plus offsets, as in Arrow."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clickmill.arrays import lengths_to_offsets, run_start_mask

# Intermediate arrays take tens of bytes per byte of text.
SLICE_BYTES = 1 << 20

# Number of distinct keys that a task pre-aggregates before flushing them to the shuffle.
_MAX_BUFFERED_KEYS = 1 << 20


def slice_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield consecutive row slices holding about ``size`` bytes of a text column. Texts are never split."""
    for batch in batches:
        yield from slice_by_weight(
            batch, pc.binary_length(batch[column]).fill_null(0).to_numpy(), size
        )


def slice_by_weight(
    batch: pa.RecordBatch, weights: np.ndarray, size: int
) -> Iterator[pa.RecordBatch]:
    """Yield consecutive row slices whose weights sum to about ``size``."""
    starts = np.flatnonzero(run_start_mask(lengths_to_offsets(weights)[:-1] // size))
    for start, stop in pairwise([*starts, batch.num_rows]):
        yield batch.slice(start, stop - start)


def flatten_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of an array of non-null texts."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array with one element per offset range, without copying ``values``."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def run_positions(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's run index and its position within that run, for consecutive runs of these lengths."""
    run_ids = np.repeat(np.arange(len(lengths)), lengths)
    return run_ids, np.arange(len(run_ids)) - lengths_to_offsets(lengths)[run_ids]


def value_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    values = np.sort(values)
    starts = np.flatnonzero(run_start_mask(values))
    return values[starts], np.diff(starts, append=len(values))


def sum_by_key(
    chunks: Iterable[tuple[np.ndarray, ...]], names: list[str]
) -> Iterator[pa.RecordBatch]:
    """Partially aggregate ``(keys, *counts)`` arrays by key in bounded memory. A key may be emitted more than once."""

    def combine(buffered: list[tuple[np.ndarray, ...]]) -> list[np.ndarray]:
        keys, *counts = map(np.concatenate, zip(*buffered))
        order = np.argsort(keys, kind="stable")
        starts = np.flatnonzero(run_start_mask(keys[order]))
        return [
            keys[order[starts]],
            *(np.add.reduceat(column[order], starts) for column in counts),
        ]

    buffered = []
    for chunk in chunks:
        buffered.append(chunk)
        if sum(len(keys) for keys, *_ in buffered) > 1.5 * _MAX_BUFFERED_KEYS:
            buffered = [combine(buffered)]
            if len(buffered[0][0]) > _MAX_BUFFERED_KEYS:
                yield pa.record_batch(buffered.pop(), names)
    if buffered:
        yield pa.record_batch(combine(buffered), names)
