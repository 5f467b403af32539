"""Compress integer vectors to one byte per subvector with product quantisation (Jégou, Douze and Schmid, 2011).

Each subspace gets a codebook trained with Lloyd's algorithm (k-means) over all rows. In each iteration, tasks assign
their rows to centroids using ``slicing`` and Spark aggregates one sum per codebook component, so no vectors are
shuffled. All arithmetic uses integers, so the result does not depend on partitioning.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    col,
    conv,
    flatten,
    forall,
    from_json,
    get,
    lit,
    size,
    struct,
    substring,
    transform,
    zip_with,
)

from clickmill.llm.batches import binary_array, slice_by_weight
from clickmill.llm.corpus import unwrap_row
from clickmill.llm.slicing import NearestEntries, SlicedCodebook
from clickmill.sources import storage

# Number of vector components a task processes at a time.
_SLICE_COMPONENTS = 1 << 21


@dataclass(frozen=True)
class QuantizationConfig:
    """The number of subvectors (``parts``), centroids per codebook (``entries``) and iterations (``rounds``)."""

    parts: int = 8
    entries: int = 16
    rounds: int = 6

    def __post_init__(self):
        if self.parts < 1 or not 1 <= self.entries <= 256:
            raise ValueError(
                "there must be at least one part, and from 1 to 256 entries"
            )


@dataclass(frozen=True)
class Codebooks:
    """Centroids indexed as ``entries[subspace][centroid][component]``. Empty if fitted on no vectors."""

    entries: list[list[list[int]]]

    @property
    def sha256(self) -> str:
        """A digest of all components in decimal, used to check that stored codes match these codebooks."""
        components = (
            str(value)
            for codebook in self.entries
            for centroid in codebook
            for value in centroid
        )
        return hashlib.sha256(",".join(components).encode()).hexdigest()

    def save(self, spark: SparkSession, path: str) -> None:
        storage.write_document(spark, path, self.entries)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Codebooks":
        return cls(storage.read_required_json_document(spark, path))


def fit_codebooks(
    vectors: DataFrame, settings: QuantizationConfig = QuantizationConfig()
) -> Codebooks:
    """Fit codebooks on all ``(vec_id, vector)`` rows. The input is scanned once per iteration, so materialize it first.

    Centroids are initialized from the vectors with the smallest ids, so there are never more centroids than rows. Each
    iteration moves a centroid to the floored mean of its assigned subvectors, or leaves it unchanged if it has none.

    Vectors that are null or contain a null are ignored. The rest are zero-padded to the smallest multiple of ``parts``
    that fits the longest. Null ids sort last, ties on id are broken by vector, and rows are not deduplicated.
    """
    vectors = _drop_incomplete_vectors(vectors).select("vec_id", _vector_column())
    seeds = (
        vectors.orderBy(asc_nulls_last("vec_id"), "vector")
        .limit(settings.entries)
        .toArrow()["vector"]
    )
    if not len(seeds):
        return Codebooks([])
    subvector_dim = max(
        math.ceil(vectors.agg(F.max(size("vector"))).first()[0] / settings.parts), 1
    )
    entries = _split_subvectors(seeds.combine_chunks(), settings.parts, subvector_dim)
    for _ in range(settings.rounds):
        entries = _update_codebooks(vectors.select("vector"), entries)
    return Codebooks(entries.tolist())


def encode_vectors(vectors: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Add ``code``, one nearest-centroid byte per subvector, and ``error``, the sum of squared distances.

    Existing columns with these names are replaced. Ties go to the lower centroid index. Rows whose ``vector`` is null
    or contains a null are dropped, as are all rows if the codebooks are empty. Short vectors are zero-padded. The job
    fails if a vector exceeds the codebook dimension or its error overflows a bigint.
    """
    entries = np.array(codebooks.entries or [[[0]]], np.int64)

    @arrow_udf("struct<code: binary, error: bigint>")
    def quantize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        assigner = _CodeAssigner(entries)
        for batch in batches:
            results = [nearest for _, nearest in assigner.assign(batch)]
            codes = np.vstack(
                [
                    np.column_stack([match.entries for match in matches])
                    for matches in results
                ]
            ).astype(np.uint8)
            errors = np.concatenate(
                [sum(match.distances for match in matches) for matches in results]
            )
            if errors.max() >= 1 << 63:
                raise OverflowError(
                    "a squared error does not fit a bigint; quantize the vectors more coarsely"
                )
            code = binary_array(codes.ravel(), np.arange(len(codes) + 1) * len(entries))
            yield pa.record_batch(
                {"code": code, "error": errors.astype(np.int64)}
            ).to_struct_array()

    rows = _drop_incomplete_vectors(vectors).filter(lit(bool(codebooks.entries)))
    rows = rows.select(
        struct("*").alias("row"), quantize(_vector_column()).alias("found")
    )
    return unwrap_row(rows, code=col("found.code"), error=col("found.error"))


def decode(code: Column, codebooks: Codebooks) -> Column:
    """Reconstruct the approximate vector from its code."""
    entries = from_json(lit(str(codebooks.entries)), "array<array<array<bigint>>>")
    centroid_ids = transform(
        entries, lambda _, i: conv(F.hex(substring(code, i + 1, 1)), 16, 10).cast("int")
    )
    return flatten(zip_with(entries, centroid_ids, get))


def _vector_column() -> Column:
    return col("vector").cast("array<bigint>").alias("vector")


def _drop_incomplete_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.filter(forall("vector", lambda component: component.isNotNull()))


def _split_subvectors(
    vectors: pa.Array, n_subvectors: int, subvector_dim: int
) -> np.ndarray:
    """Zero-pad the vectors and split them into an array indexed as ``[subspace, row, component]``."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), n_subvectors * subvector_dim), np.int64)
    if lengths.max() > matrix.shape[1]:
        raise ValueError(
            f"a vector has {lengths.max()} components, but the codebooks hold {matrix.shape[1]}"
        )
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return np.ascontiguousarray(
        matrix.reshape(-1, n_subvectors, subvector_dim).swapaxes(0, 1)
    )


class _CodeAssigner:
    """Per-task search indexes for all codebooks. Falls back to Python integers where int64 could overflow."""

    def __init__(self, entries: np.ndarray):
        self._entries, self._indexes = entries, {}

    def assign(
        self, vectors: pa.Array
    ) -> Iterator[tuple[np.ndarray, list[NearestEntries]]]:
        """Yield the subvectors and their nearest centroids for each slice of ``vectors``."""
        n_subvectors, _, subvector_dim = self._entries.shape
        dims = np.full(len(vectors), n_subvectors * subvector_dim)
        for batch in slice_by_weight(
            pa.record_batch({"vector": vectors}), dims, _SLICE_COMPONENTS
        ):
            subvectors = _split_subvectors(batch["vector"], n_subvectors, subvector_dim)
            max_abs = max(
                abs(int(agg(values)))
                for values in (subvectors, self._entries)
                for agg in (np.min, np.max)
            )
            dtype = (
                np.int64
                if n_subvectors * subvector_dim * (2 * max_abs) ** 2 < 1 << 63
                else object
            )
            if dtype not in self._indexes:
                self._indexes[dtype] = [
                    SlicedCodebook(codebook) for codebook in self._entries.astype(dtype)
                ]
            subvectors = subvectors.astype(dtype, copy=False)
            yield subvectors, [
                index.nearest(points)
                for index, points in zip(self._indexes[dtype], subvectors)
            ]


def _update_codebooks(vectors: DataFrame, entries: np.ndarray) -> np.ndarray:
    """Run one Lloyd iteration. Each centroid's accumulator holds its component sums followed by its subvector count."""
    shape = (*entries.shape[:2], entries.shape[2] + 1)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        assigner = _CodeAssigner(entries)
        sums = np.zeros(shape, object)
        for batch in batches:
            for subvectors, nearest in assigner.assign(batch["vector"]):
                for subspace_sums, points, match in zip(sums, subvectors, nearest):
                    order = np.argsort(match.entries)
                    ids, starts, counts = np.unique(
                        match.entries[order], return_index=True, return_counts=True
                    )
                    subspace_sums[ids] += np.column_stack(
                        [np.add.reduceat(points[order], starts), counts]
                    ).astype(object)
        nonzero = np.flatnonzero(sums)
        yield pa.record_batch(
            {
                "cell": nonzero,
                "sum": pa.array(sums.ravel()[nonzero].tolist(), pa.decimal128(38)),
            }
        )

    sums = np.zeros(shape, object)
    partial_sums = vectors.mapInArrow(sum_partition, "cell bigint, sum decimal(38, 0)")
    for flat_index, total in partial_sums.groupBy("cell").sum("sum").collect():
        sums.flat[flat_index] = int(total)
    sums, counts = sums[..., :-1], sums[..., -1:]
    return np.where(counts > 0, sums // np.maximum(counts, 1), entries).astype(np.int64)
