"""Pack documents into training sequences with hierarchical best-fit bin packing (based on Ding et al., 2024).

Chunks are partitioned into groups that fit in one task, and each group is packed with best-fit decreasing. Nearly
full bins are final. The rest become the items of the next tree level, where adjacent groups are merged and packed
again. Only lengths are shuffled between levels; the chunks' other columns are joined back once, at the end.

``pack_sequences`` also returns the token IDs. It forms its first groups from the chunks as they are tokenized, so
most token IDs reach their sequence without a shuffle.
"""

import math
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    floor,
    lit,
    monotonically_increasing_id,
    row_number,
    sort_array,
    struct,
    zeroifnull,
)

from clickmill.arrays import lengths_to_offsets
from clickmill.functions import draws
from clickmill.llm.batches import (
    binary_array,
    flatten_text_bytes,
    list_array,
    run_positions,
    slice_by_bytes,
    value_counts,
)
from clickmill.llm.corpus import positional_aliases, text_or_empty, unwrap_row
from clickmill.llm.memory import returns_memory, limit_arrow_batch_size
from clickmill.llm.tokenizing import ENCODING_SLICE_BYTES, ID_TYPE, SharedTokenizer
from clickmill.sources.storage import materialize


@dataclass(frozen=True)
class PackingConfig:
    """A sequence holds up to ``capacity`` tokens and is final once its fill ratio reaches ``full_share``.

    Each task packs about ``group_items`` items, and each level merges up to ``fan_in`` groups into one. A task
    that packs chunks together with their token IDs buffers about ``group_tokens`` tokens.
    """

    capacity: int = 4096
    full_share: float = 0.995
    group_items: int = 50_000
    group_tokens: int = 1 << 23
    fan_in: int = 32

    def __post_init__(self):
        if self.capacity < 1 or self.fan_in < 2:
            raise ValueError(
                "a sequence needs room for a token, and a level must merge at least two groups"
            )


def chunk_documents(
    docs: DataFrame, tokenizer: SharedTokenizer, capacity: int
) -> DataFrame:
    """Tokenize each ``(doc_id, text)`` row, splitting only those longer than ``capacity`` into chunks of that size.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the document), ``length`` and
    ``ids`` (little-endian uint32). A null or empty text yields only the end token. Document IDs are passed through,
    including nulls, and duplicate rows produce duplicate chunks. Other columns are ignored.
    """
    encode_chunks = partial(
        _encode_chunks, tokenizer=tokenizer, capacity=capacity, id_type=ID_TYPE
    )
    return _select_texts(docs).mapInArrow(
        encode_chunks,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack_sequences(
    docs: DataFrame,
    tokenizer: SharedTokenizer,
    settings: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Tokenize each text once, chunk it as in ``chunk_documents``, and return one row per packed training sequence.

    Returns ``sequence_id``, ``n_tokens`` and ``ids`` (little-endian, two bytes per token if the tokenizer allows,
    otherwise four). ``doc_ids``, ``starts`` and ``lengths`` list the chunks in order. Nulls, empty texts and duplicate
    rows are handled as in ``chunk_documents``, and empty input gives empty output.
    """
    id_type = tokenizer.narrowest_type()

    @returns_memory
    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for chunks in _encode_chunks(batches, tokenizer, settings.capacity, id_type):
            if (
                sum(batch["length"].sum().as_py() for batch in buffer)
                >= settings.group_tokens
            ):
                yield _pack_bins(pa.concat_batches(buffer), settings.capacity)
                buffer.clear()
            buffer.append(chunks)
        if buffer:
            yield _pack_bins(pa.concat_batches(buffer), settings.capacity)

    schema = "length bigint, ids binary, pieces array<struct<doc_id: bigint, start: bigint, length: bigint>>"
    bins = _select_texts(docs).mapInArrow(pack_partition, schema)
    with limit_arrow_batch_size(docs.sparkSession):
        bins = materialize(bins.select(monotonically_increasing_id().alias("bin"), "*"))
    is_final = col("length") >= settings.full_share * settings.capacity

    sorted_bins = sort_array(collect_list(struct("offset", "ids", "pieces")))
    merged = pack(bins.filter(~is_final), settings).groupBy("sequence_id")
    merged = merged.agg(
        F.min("bin"),
        F.sum("length"),
        _concat_binaries(sorted_bins["ids"]),
        flatten(sorted_bins["pieces"]),
    )
    sequences = bins.filter(is_final).union(merged.drop("sequence_id"))
    sequences = sequences.select(
        "bin", "length", "ids", "pieces.doc_id", "pieces.start", "pieces.length"
    )
    return sequences.toDF(
        "sequence_id", "n_tokens", "ids", "doc_ids", "starts", "lengths"
    )


def pack(pieces: DataFrame, settings: PackingConfig = PackingConfig()) -> DataFrame:
    """Bin-pack rows by ``length``, assigning each a ``sequence_id`` and an ``offset`` so that sequences have no gaps.

    Existing columns with those names are replaced. Duplicate rows are all assigned. Rows whose length is null,
    below 1 or above the capacity get nulls, and empty input gives empty output.
    """
    length = col("length").cast("bigint")
    aliases = positional_aliases(pieces.columns)
    rows = materialize(
        pieces.select("*", length, monotonically_increasing_id()).toDF(
            *aliases, "length", "item"
        )
    )
    num_groups = max(math.ceil(rows.count() / settings.group_items), 1)
    items = rows.filter(length.between(1, settings.capacity))
    items = items.select(
        draws.below(num_groups, "packing", "item").alias("group"), "item", "length"
    )

    levels = [_pack_groups(items, settings.capacity)]
    while num_groups > 1:
        bins = levels[-1].filter(
            (col("offset") == 0)
            & (col("fill") < settings.full_share * settings.capacity)
        )
        # No two bins in a group fit together, so at most one is half empty, and every merge requires such a bin. A group's
        # emptiest bins can therefore absorb all such bins at higher levels, and the rest could not be merged anyway.
        max_bins = (
            settings.fan_in * math.ceil(math.log(num_groups, settings.fan_in)) + 1
        )
        fill_rank = row_number().over(
            Window.partitionBy("group").orderBy("fill", "item")
        )
        bins = bins.withColumn("place", fill_rank).filter(col("place") <= max_bins)
        items = bins.select(floor(col("group") / settings.fan_in), "item", "fill").toDF(
            "group", "item", "length"
        )
        num_groups = math.ceil(num_groups / settings.fan_in)
        levels.append(_pack_groups(items, settings.capacity))

    assigned = rows.join(reduce(_resolve_placements, reversed(levels)), "item", "left")
    row = struct(*(col(alias).alias(name) for alias, name in aliases.items()))
    return unwrap_row(
        assigned.withColumn("row", row), sequence_id=col("bin"), offset=col("offset")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed ``chunk_documents`` output into one row per sequence, with ``ids``, ``doc_ids`` and ``offsets``."""
    chunks = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(chunks)
        .select(
            "sequence_id",
            _concat_binaries(col("pieces.ids")).alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each item, in order, to the fullest bin it fits. Return each item's bin (its first item's index) and offset."""
    free_sizes = []
    bins_by_free_size = defaultdict(list)
    bins = []
    offsets = []
    for item, length in enumerate(lengths):
        index = bisect_left(free_sizes, length)
        if index == len(free_sizes):
            free_size, bin_id = capacity, item
        else:
            free_size = free_sizes[index]
            bin_id = bins_by_free_size[free_size].pop()
            if not bins_by_free_size[free_size]:
                del free_sizes[index]
        if not bins_by_free_size[free_size - length]:
            insort(free_sizes, free_size - length)
        bins_by_free_size[free_size - length].append(bin_id)
        bins.append(bin_id)
        offsets.append(capacity - free_size)
    return bins, offsets


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(col("doc_id").cast("bigint"), text_or_empty())


def _concat_binaries(binaries: Column) -> Column:
    return aggregate(binaries, lit(b""), lambda acc, x: concat(acc, x))


def _encode_chunks(
    batches: Iterator[pa.RecordBatch],
    tokenizer: SharedTokenizer,
    capacity: int,
    id_type: np.dtype,
) -> Iterator[pa.RecordBatch]:
    for batch in slice_by_bytes(batches, "text", ENCODING_SLICE_BYTES):
        token_ids, offsets = tokenizer.encode(batch["text"])
        doc_lengths = np.diff(offsets)
        row_index, chunk_index = run_positions((doc_lengths + capacity - 1) // capacity)
        lengths = np.minimum(doc_lengths[row_index] - chunk_index * capacity, capacity)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_index),
                "piece": chunk_index.astype(np.int32),
                "start": chunk_index * capacity,
                "length": lengths,
                "ids": binary_array(
                    token_ids.astype(id_type, copy=False), lengths_to_offsets(lengths)
                ),
            }
        )


def _pack_bins(pieces: pa.RecordBatch, capacity: int) -> pa.RecordBatch:
    """Pack chunks with best-fit decreasing, and return each bin's length, token IDs and list of chunks."""
    longest_first = np.argsort(-pieces["length"].to_numpy(), kind="stable")
    bins, _ = best_fit(pieces["length"].take(longest_first).to_pylist(), capacity)
    pieces = pieces.take(longest_first[np.argsort(bins, kind="stable")])
    bin_offsets = lengths_to_offsets(value_counts(np.array(bins))[1])
    id_bytes, id_offsets = flatten_text_bytes(pieces["ids"])
    return pa.record_batch(
        {
            "length": np.add.reduceat(pieces["length"].to_numpy(), bin_offsets[:-1]),
            "ids": binary_array(id_bytes, id_offsets[bin_offsets]),
            "pieces": list_array(
                pieces.select(["doc_id", "start", "length"]).to_struct_array(),
                bin_offsets,
            ),
        }
    )


def _pack_groups(items: DataFrame, capacity: int) -> DataFrame:
    """Pack each group, and return each item's ``bin`` (the ID of its first item), ``offset`` and the bin's ``fill``."""

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "descending"), ("item", "ascending")])
        bins, offsets = best_fit(group["length"].to_pylist(), capacity)
        fills = np.bincount(bins, group["length"].to_numpy()).astype(np.int64)
        placements = {
            "bin": group["item"].take(bins),
            "offset": offsets,
            "fill": fills[bins],
        }
        return pa.table({"group": group["group"], "item": group["item"], **placements})

    schema = "group bigint, item bigint, bin bigint, offset bigint, fill bigint"
    return materialize(items.groupBy("group").applyInArrow(pack_group, schema))


def _resolve_placements(upper: DataFrame, lower: DataFrame) -> DataFrame:
    """Remap the bins and offsets of the items in ``lower`` using their bins' placements in ``upper``."""
    bin_mapping = upper.select(
        col("item").alias("bin"),
        col("bin").alias("target"),
        col("offset").alias("shift"),
    )
    return lower.join(bin_mapping, "bin", "left").select(
        "item",
        coalesce("target", "bin").alias("bin"),
        (col("offset") + zeroifnull("shift")).alias("offset"),
    )
