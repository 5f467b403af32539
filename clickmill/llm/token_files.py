"""Store a corpus as a single stream of token ids, in bit- or byte-shuffled, compressed chunks.

Directory layout:

- ``chunks/``: one file per shard (a range of documents). A chunk is a fixed-size block of ids (a shard's last may be
  shorter), transposed into bit or byte planes, least significant first, each a Zstandard frame. It also lists the
  documents that overlap it. Uncompressed Parquet is the container, so Spark commits the files once on any store.
- ``index/``: each chunk's file, its offset in the stream, and its first and last document.
- ``manifest.json``: the layout and each shard's start offset. It is written last and acts as the completion marker.
"""

from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    element_at,
    expr,
    from_json,
    get,
    lit,
    spark_partition_id,
    xxhash64,
)

from clickmill.llm.batches import binary_array, slice_by_bytes
from clickmill.llm.corpus import text_or_empty
from clickmill.llm.tokenizing import ENCODING_SLICE_BYTES, ID_TYPE, SharedTokenizer
from clickmill.sources import storage

# ``first`` and ``starts`` are token offsets relative to the start of the shard.
_CHUNK_SCHEMA = (
    "first bigint, n_ids bigint, planes array<binary>, "
    "doc_ids array<bigint>, starts array<bigint>, n_tokens array<bigint>"
)

# Small row groups let readers skip to a chunk, and bound the memory use of writers and readers.
_ROW_GROUP_BYTES = 8 << 20


@dataclass(frozen=True)
class TokenFileLayout:
    """Chunk encoding settings: ids per block, bits per plane (1 or 8), and the Zstandard compression level."""

    block_ids: int = 65_536
    plane_bits: int = 8
    level: int = 3

    def __post_init__(self):
        if self.plane_bits not in (1, 8) or self.block_ids < 1:
            raise ValueError("planes have 1 or 8 bits, and a block at least one id")

    def compress(self, ids: np.ndarray) -> list[bytes]:
        """Split a block into planes and compress each. All-zero planes above the largest id are omitted."""
        planes = (
            (ids >> shift).astype(np.uint8)
            for shift in range(0, int(ids.max()).bit_length(), self.plane_bits)
        )
        if self.plane_bits == 1:
            planes = (np.packbits(plane & 1) for plane in planes)
        return [zstandard.compress(plane.tobytes(), self.level) for plane in planes]

    def restore(self, planes: list[bytes], n_ids: int) -> np.ndarray:
        ids = np.zeros(n_ids, ID_TYPE)
        for plane_index, frame in enumerate(planes):
            plane = np.frombuffer(zstandard.decompress(frame), np.uint8)
            if self.plane_bits == 1:
                plane = np.unpackbits(plane, count=n_ids)
            ids |= plane.astype(ID_TYPE) << plane_index * self.plane_bits
        return ids


def write_token_files(
    docs: DataFrame,
    tokenizer: SharedTokenizer,
    folder: str,
    layout: TokenFileLayout = TokenFileLayout(),
) -> None:
    """Tokenize ``(doc_id, text)`` rows and write them in ``doc_id`` order. ``folder`` must not contain token files.

    A null or empty text is written as just the end id, and a long text spans chunks. Null ids sort first. Rows with
    duplicate ids are all written, ordered by text hash. Other columns are ignored. Empty input gives an empty stream.
    """
    spark = docs.sparkSession

    def encode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = _ShardWriter(layout)
        for batch in slice_by_bytes(batches, "text", ENCODING_SLICE_BYTES):
            writer.append(batch["doc_id"], *tokenizer.encode(batch["text"]))
            yield from writer.drain(layout.block_ids)
        yield from writer.drain(1)

    sort_keys = ["doc_id", xxhash64("text")]
    texts = docs.select(col("doc_id").cast("bigint"), text_or_empty())
    chunks = (
        texts.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(encode_chunks, _CHUNK_SCHEMA)
    )
    options = {
        "compression": "none",
        "parquet.block.size": _ROW_GROUP_BYTES,
        "parquet.enable.dictionary": False,
    }
    chunks.withColumn("shard", spark_partition_id()).write.options(**options).parquet(
        f"{folder}/chunks"
    )

    written_chunks = _read_chunks(spark, f"{folder}/chunks")
    shard_sizes = dict(written_chunks.groupBy("shard").sum("n_ids").collect())
    starts = list(
        accumulate(
            (
                shard_sizes.get(shard, 0)
                for shard in range(max(shard_sizes, default=0) + 1)
            ),
            initial=0,
        )
    )
    written_chunks.select(
        col("_metadata.file_name").alias("file"),
        "shard",
        "first",
        (_shard_start(starts) + col("first")).alias("start"),
        "n_ids",
        get("doc_ids", 0).alias("first_doc_id"),
        element_at("doc_ids", -1).alias("last_doc_id"),
    ).write.parquet(f"{folder}/index")
    manifest = {
        "layout": asdict(layout),
        "end_id": tokenizer.end_id,
        "n_ids": starts[-1],
        "shard_starts": starts[:-1],
    }
    storage.write_document(spark, f"{folder}/manifest.json", manifest)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` offset in the stream, ``n_tokens`` and little-endian 32-bit ``ids``.

    Only documents that span a chunk boundary are shuffled, to reassemble their fragments.
    """
    manifest = storage.read_required_json_document(spark, f"{folder}/manifest.json")
    chunks = _read_chunks(spark, f"{folder}/chunks")
    layout = TokenFileLayout(**manifest["layout"])
    columns = [
        "doc_id",
        (_shard_start(manifest["shard_starts"]) + col("start")).alias("start"),
        "n_tokens",
    ]
    unsplit_docs = _read_document_fragments(chunks, layout, whole=True).select(
        *columns, "ids"
    )
    merged_ids = expr("listagg(ids) WITHIN GROUP (ORDER BY first)").alias("ids")
    return unsplit_docs.union(
        _read_document_fragments(chunks, layout, whole=False)
        .groupBy(*columns)
        .agg(merged_ids)
    )


def read_range(spark: SparkSession, folder: str, start: int, stop: int) -> DataFrame:
    """Read the ids in ``[start, stop)`` as one ``(start, ids)`` row per chunk, opening only the overlapping files."""
    manifest = storage.read_required_json_document(spark, f"{folder}/manifest.json")
    layout = TokenFileLayout(**manifest["layout"])
    overlaps = (col("start") < stop) & (col("start") + col("n_ids") > start)
    files = (
        spark.read.parquet(f"{folder}/index")
        .filter(overlaps)
        .select("file")
        .distinct()
        .collect()
    )
    chunks = _read_chunks(spark, *(f"{folder}/chunks/{name}" for (name,) in files))
    chunks = chunks.withColumn(
        "start", _shard_start(manifest["shard_starts"]) + col("first")
    ).filter(overlaps)

    def clip_to_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_rows(batches):
            offset = max(start - chunk["start"], 0)
            ids = layout.restore(chunk["planes"], chunk["n_ids"])[
                offset : stop - chunk["start"]
            ]
            yield pa.record_batch(
                {"start": [chunk["start"] + offset], "ids": [ids.tobytes()]}
            )

    return chunks.select("start", "n_ids", "planes").mapInArrow(
        clip_to_range, "start bigint, ids binary"
    )


class _ShardWriter:
    """Buffers a shard's token ids and document boundaries until they are emitted as chunks."""

    def __init__(self, layout: TokenFileLayout):
        self._layout = layout
        self._first = 0
        self._ids = np.empty(0, ID_TYPE)
        self._doc_ids = pa.array([], pa.int64())
        self._borders = np.zeros(1, np.int64)

    def append(self, doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray) -> None:
        self._ids = np.append(self._ids, ids)
        self._doc_ids = pa.concat_arrays([self._doc_ids, doc_ids])
        self._borders = np.append(self._borders, self._borders[-1] + offsets[1:])

    def drain(self, min_ids: int) -> Iterator[pa.RecordBatch]:
        """Yield chunks while at least ``min_ids`` ids are buffered."""
        while len(self._ids) >= min_ids:
            block, self._ids = np.split(self._ids, [self._layout.block_ids])
            stop = self._first + len(block)
            n_started = np.searchsorted(self._borders, stop)
            yield pa.record_batch(
                {
                    "first": [self._first],
                    "n_ids": [len(block)],
                    "planes": pa.array(
                        [self._layout.compress(block)], pa.list_(pa.binary())
                    ),
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, n_started], self._doc_ids[:n_started]
                    ),
                    "starts": [self._borders[:n_started]],
                    "n_tokens": [np.diff(self._borders[: n_started + 1])],
                }
            )
            n_finished = n_started - (self._borders[n_started] > stop)
            self._first, self._doc_ids, self._borders = (
                stop,
                self._doc_ids[n_finished:],
                self._borders[n_finished:],
            )


def _read_chunks(spark: SparkSession, *paths: str) -> DataFrame:
    return spark.read.schema(f"{_CHUNK_SCHEMA}, shard int").parquet(*paths)


def _shard_start(starts: list[int]) -> Column:
    return get(from_json(lit(str(starts)), "array<bigint>"), "shard")


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (
        batch.slice(i, 1).to_pylist()[0]
        for batch in batches
        for i in range(batch.num_rows)
    )


def _read_document_fragments(
    chunks: DataFrame, layout: TokenFileLayout, whole: bool
) -> DataFrame:
    """Return the documents contained in a single chunk if ``whole``, else the fragments of those that span chunks."""

    def split_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_rows(batches):
            offsets = np.append(
                np.maximum(np.array(chunk["starts"]) - chunk["first"], 0),
                chunk["n_ids"],
            )
            yield pa.record_batch(
                {
                    "shard": np.full(len(offsets) - 1, chunk["shard"], np.int32),
                    "first": np.full(len(offsets) - 1, chunk["first"]),
                    "doc_id": pa.array(chunk["doc_ids"], pa.int64()),
                    "start": chunk["starts"],
                    "n_tokens": chunk["n_tokens"],
                    "ids": binary_array(
                        layout.restore(chunk["planes"], chunk["n_ids"]), offsets
                    ),
                }
            ).filter((np.diff(offsets) == chunk["n_tokens"]) == whole)

    schema = "shard int, first bigint, doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return chunks.mapInArrow(split_chunks, schema)
