"""Tokenize a batch of texts into 64-bit word hashes without allocating a string per word."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from clickmill.arrays import splitmix64, lengths_to_offsets
from clickmill.llm.batches import flatten_text_bytes, run_positions

# Lookup tables for ``bytes.translate`` that map word bytes to 1. All non-ASCII characters count as letters.
NON_WHITESPACE_BYTES = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC_BYTES = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))


def sliding_uint64(data: bytes) -> np.ndarray:
    """Return the big-endian uint64 starting at each byte offset, zero-padding the end of the data."""
    return np.ndarray(len(data), ">u8", data + bytes(8), strides=1)


def span_hashes(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return an unsigned hash of each span of the data, computed in 8-byte chunks. Spans must be non-empty."""
    chunk_cnts = (lengths + 7) // 8
    span_idx, chunk_idx = run_positions(chunk_cnts)
    excess_bits = 8 * np.maximum(8 * (chunk_idx + 1) - lengths[span_idx], 0).astype(
        np.uint64
    )
    chunks = sliding_uint64(data)[starts[span_idx] + 8 * chunk_idx] >> excess_bits
    sums = np.add.reduceat(
        splitmix64(splitmix64(chunks) + chunk_idx.astype(np.uint64)),
        lengths_to_offsets(chunk_cnts)[:-1],
    )
    return splitmix64(sums + lengths.astype(np.uint64))


class WordSpans(NamedTuple):
    """Concatenated lowercase texts, the start and length of each word, and each text's offset into the words."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Return an unsigned hash of each word, optionally truncated to ``max_bytes``."""
        lengths = (
            self.lengths if max_bytes is None else np.minimum(self.lengths, max_bytes)
        )
        return span_hashes(self.data, self.starts, lengths)


def find_words(texts: pa.Array, word_bytes: bytes = NON_WHITESPACE_BYTES) -> WordSpans:
    """Tokenize each text into maximal runs of ``word_bytes``, lowercasing ASCII letters."""
    data, text_offsets = flatten_text_bytes(texts)
    data = data.tobytes().lower()
    is_word_byte = np.frombuffer(data.translate(word_bytes), bool)
    is_continuation = np.zeros(len(data) + 1, bool)
    is_continuation[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    is_continuation[text_offsets] = False
    starts = np.flatnonzero(is_word_byte & ~is_continuation[:-1])
    stops = np.flatnonzero(is_word_byte & ~is_continuation[1:]) + 1
    return WordSpans(
        data, starts, stops - starts, np.searchsorted(starts, text_offsets)
    )
