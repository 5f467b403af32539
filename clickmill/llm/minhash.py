"""Shingling, circulant MinHash signatures (Li and Li, 2021) and exact Jaccard similarity verification."""

import hashlib
import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, collect_list, explode, greatest, least, nullif

from clickmill.arrays import splitmix64, lengths_to_offsets, run_start_mask
from clickmill.llm.batches import list_array, slice_by_bytes
from clickmill.llm.memory import returns_memory
from clickmill.llm.words import find_words

# Number of shingles hashed at a time, so that the working set for a long text fits in the CPU cache.
_SHINGLES_PER_STEP = 1024


@dataclass(frozen=True)
class Similarity:
    """Texts are similar if their ``shingle_words``-word shingle sets have a Jaccard similarity of at least ``percent``.

    Signatures use enough LSH bands of ``band_rows`` hashes that a pair exactly at the threshold is missed with
    probability at most ``miss_chance``. Both permutations have ``2 ** universe_bits`` elements.
    """

    shingle_words: int = 5
    percent: int = 80
    band_rows: int = 5
    miss_chance: float = 1e-7
    universe_bits: int = 20
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.percent <= 100 or self.shingle_words < 1:
            raise ValueError(
                "percent must be from 1 to 100, and a shingle needs at least one word"
            )

    @property
    def bands(self) -> int:
        band_miss_prob = 1 - (self.percent / 100) ** self.band_rows
        return (
            math.ceil(math.log(self.miss_chance) / math.log(band_miss_prob))
            if band_miss_prob
            else 1
        )

    def holds(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether the exact Jaccard similarity of two shingle sets meets the threshold."""
        union_size = np.count_nonzero(
            run_start_mask(np.sort(np.concatenate([left, right])))
        )
        return (
            union_size > 0
            and 100 * (len(left) + len(right) - union_size) >= self.percent * union_size
        )


def _odd_multipliers(count: int) -> np.ndarray:
    return splitmix64(np.arange(1, count + 1, dtype=np.uint64)) | 1


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes. Fewer than ``width`` words form one shingle."""
    words = find_words(texts)
    hashes = words.hashes()
    multipliers = _odd_multipliers(width)
    sets = []
    for start, stop in pairwise(words.offsets.tolist()):
        shingles = hashes[start:stop]
        if len(shingles):
            shingles = np.sort(np.correlate(shingles, multipliers[: len(shingles)]))
        sets.append(shingles[run_start_mask(shingles)])
    return sets


class CirculantMinHash:
    """MinHash from just two permutations: hash k of a signature is the minimum of ``second[first[shingle] - k]``.

    A shingle's values for all shifts are contiguous in memory, so they cost a single read instead of one hash each.
    """

    def __init__(self, num_hashes: int, universe_bits: int, seed: int):
        rng = np.random.default_rng(seed)
        self._first, second = (
            rng.permutation(1 << universe_bits).astype(np.uint32) for _ in range(2)
        )
        wrapped = np.take(second, np.arange(-num_hashes, len(second)), mode="wrap")
        self._shifted = np.lib.stride_tricks.sliding_window_view(wrapped, num_hashes)
        self._spare_bits = 64 - universe_bits

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        positions = self._first[shingles >> self._spare_bits]
        min_hashes = np.full(self._shifted.shape[1], len(self._first), np.uint32)
        for start in range(0, len(positions), _SHINGLES_PER_STEP):
            np.minimum(
                min_hashes,
                self._shifted[positions[start : start + _SHINGLES_PER_STEP]].min(
                    axis=0
                ),
                out=min_hashes,
            )
        return min_hashes


def sign(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """For each ``(doc_id, text)``, return its shingle set's size and 128-bit digest, and its LSH bucket per band."""
    bands = similarity.bands
    band_rows = similarity.band_rows

    @returns_memory
    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        hasher = CirculantMinHash(
            bands * band_rows, similarity.universe_bits, similarity.seed
        )
        for batch in slice_by_bytes(batches, "text"):
            sets = shingle_sets(batch["text"], similarity.shingle_words)
            signatures = np.stack([hasher.signature(shingles) for shingles in sets]) + 1
            buckets = (
                (signatures * _odd_multipliers(bands * band_rows))
                .reshape(-1, band_rows)
                .sum(axis=1)
                .view(np.int64)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": [len(shingles) for shingles in sets],
                    "digest": [
                        hashlib.blake2b(shingles, digest_size=16).digest()
                        for shingles in sets
                    ],
                    "buckets": list_array(buckets, np.arange(len(sets) + 1) * bands),
                }
            )

    return texts.mapInArrow(
        compute_signatures,
        "doc_id bigint, n_shingles bigint, digest binary, buckets array<bigint>",
    )


def with_shingles(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """For each ``(doc_id, text)``, return its full shingle set as the array column ``shingles``."""

    @returns_memory
    def compute_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_by_bytes(batches, "text"):
            sets = shingle_sets(batch["text"], similarity.shingle_words)
            shingles = list_array(
                np.concatenate(sets).view(np.int64),
                lengths_to_offsets([len(s) for s in sets]),
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "shingles": shingles})

    return texts.mapInArrow(compute_shingles, "doc_id bigint, shingles array<bigint>")


def confirm(pairs: DataFrame, texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Keep the ``(doc_id, other_id)`` pairs that pass exact Jaccard verification. Only ``other_id`` may be skewed."""

    @returns_memory
    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_by_bytes(slice_by_bytes(batches, "text"), "other_text"):
            sets_per_side = (
                shingle_sets(batch[name], similarity.shingle_words)
                for name in ("text", "other_text")
            )
            yield batch.select(["doc_id", "other_id"]).filter(
                np.fromiter(map(similarity.holds, *sets_per_side), bool)
            )

    text_pairs = pairs.join(texts, "doc_id").join(
        texts.toDF("other_id", "other_text"), "other_id"
    )
    return text_pairs.mapInArrow(verify_pairs, "doc_id bigint, other_id bigint")


def tile_members(pairs: DataFrame) -> DataFrame:
    """Return one row per ``tile`` and document, with the smaller IDs it is paired with in that tile as ``partners``."""
    low = least("doc_id", "other_id")
    high = greatest("doc_id", "other_id")
    endpoints = pairs.select(
        "tile", low.alias("low"), explode(array(low, high)).alias("doc_id")
    )
    return endpoints.groupBy("tile", "doc_id").agg(
        collect_list(nullif("low", "doc_id")).alias("partners")
    )


def confirm_in_tiles(
    pairs: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Like ``confirm``, for many pairs among few documents: texts are shuffled and shingled per ``tile``, not per pair.

    A task keeps one tile's shingle sets in memory at a time, so the number of shingles per tile must be bounded.
    """

    @returns_memory
    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_tile, sets_by_id = None, {}
        for batch in slice_by_bytes(batches, "text"):
            columns = (
                batch[name].to_pylist() for name in ("tile", "doc_id", "partners")
            )
            edges = []
            for tile, doc_id, partners, shingles in zip(
                *columns, shingle_sets(batch["text"], similarity.shingle_words)
            ):
                if tile != current_tile:
                    current_tile, sets_by_id = tile, defaultdict(list)
                edges += [
                    (doc_id, other_id)
                    for other_id in partners
                    for other_shingles in sets_by_id[other_id]
                    if similarity.holds(shingles, other_shingles)
                ]
                sets_by_id[doc_id].append(shingles)
            yield pa.record_batch(
                list(np.array(edges, np.int64).reshape(-1, 2).T), ["doc_id", "other_id"]
            )

    tiles = (
        tile_members(pairs)
        .join(texts, "doc_id")
        .repartition("tile")
        .sortWithinPartitions("tile", "doc_id")
    )
    return tiles.mapInArrow(verify_pairs, "doc_id bigint, other_id bigint")
